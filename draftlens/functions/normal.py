"""Normal quantiles and densities as Column expressions, plus the t and F tail areas.

Spark SQL has no normal quantile, so ``normal_quantile`` writes Wichura's algorithm AS 241 (PPND16,
about 1e-16 relative accuracy) as a Column expression. The t and F distributions are only needed per
model term or per degree of freedom, so they are plain Python functions on the driver, built on the
regularized incomplete beta function (continued fraction, modified Lentz method).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Coefficients of AS 241 (Wichura 1988), in the published order: numerator then denominator of
# the central region (|p - 0.5| <= 0.425), the intermediate tail (r <= 5) and the far tail.
_A = [3.3871328727963666080e0, 1.3314166789178437745e2, 1.9715909503065514427e3,
      1.3731693765509461125e4, 4.5921953931549871457e4, 6.7265770927008700853e4,
      3.3430575583588128105e4, 2.5090809287301226727e3]
_B = [1.0, 4.2313330701600911252e1, 6.8718700749205790830e2, 5.3941960214247511077e3,
      2.1213794301586595867e4, 3.9307895800092710610e4, 2.8729085735721942674e4,
      5.2264952788528545610e3]
_C = [1.42343711074968357734e0, 4.63033784615654529590e0, 5.76949722146069140550e0,
      3.64784832476320460504e0, 1.27045825245236838258e0, 2.41780725177450611770e-1,
      2.27238449892691845833e-2, 7.74545014278341407640e-4]
_D = [1.0, 2.05319162663775882187e0, 1.67638483018380384940e0, 6.89767334985100004550e-1,
      1.48103976427480074590e-1, 1.51986665636164571966e-2, 5.47593808499534494600e-4,
      1.05075007164441684324e-9]
_E = [6.65790464350110377720e0, 5.46378491116411436990e0, 1.78482653991729133580e0,
      2.96560571828504891230e-1, 2.65321895265761230930e-2, 1.24266094738807843860e-3,
      2.71155556874348757815e-5, 2.01033439929228813265e-7]
_F = [1.0, 5.99832206555887937690e-1, 1.36929880922735805310e-1, 1.48753612908506148525e-2,
      7.86869131145613259100e-4, 1.84631831751005468180e-5, 1.42151175831644588870e-7,
      2.04426310338993978564e-15]

_SQRT_2PI = math.sqrt(2.0 * math.pi)


def _poly(coefs: list[float], x: Column) -> Column:
    """Horner evaluation of sum(coefs[i] * x**i)."""
    acc = F.lit(coefs[-1])
    for c in reversed(coefs[:-1]):
        acc = acc * x + F.lit(c)
    return acc


def normal_quantile(p: Column) -> Column:
    """Standard normal quantile of p in (0, 1); null outside it."""
    q = p - F.lit(0.5)
    r_central = F.lit(0.180625) - q * q
    central = q * _poly(_A, r_central) / _poly(_B, r_central)
    r_tail = F.sqrt(-F.log(F.least(p, F.lit(1.0) - p)))
    mid = _poly(_C, r_tail - F.lit(1.6)) / _poly(_D, r_tail - F.lit(1.6))
    far = _poly(_E, r_tail - F.lit(5.0)) / _poly(_F, r_tail - F.lit(5.0))
    tail = F.when(r_tail <= F.lit(5.0), mid).otherwise(far)
    signed_tail = F.when(q < F.lit(0.0), -tail).otherwise(tail)
    return (
        F.when((p <= F.lit(0.0)) | (p >= F.lit(1.0)), F.lit(None).cast("double"))
        .when(F.abs(q) <= F.lit(0.425), central)
        .otherwise(signed_tail)
    )


def with_normal_quantile(df: DataFrame, p: Column, out: str) -> DataFrame:
    """Add ``out``, the standard normal quantile of ``p``, computed in staged projections.

    ``p``, its distance from one half and the tail variable are columns of their own, so the
    polynomials refer to them instead of copying the whole input expression into every term. The
    expression tree (and the generated code) stays small, and ``p`` is evaluated once per row.
    """
    staged = df.withColumn("__nq_p", p).withColumns(
        {
            "__nq_q": F.col("__nq_p") - F.lit(0.5),
            "__nq_r": F.sqrt(-F.log(F.least(F.col("__nq_p"), F.lit(1.0) - F.col("__nq_p")))),
        }
    ).withColumns(
        {
            "__nq_rc": F.lit(0.180625) - F.col("__nq_q") * F.col("__nq_q"),
            "__nq_rm": F.col("__nq_r") - F.lit(1.6),
            "__nq_rf": F.col("__nq_r") - F.lit(5.0),
        }
    )
    p_col, q, r = F.col("__nq_p"), F.col("__nq_q"), F.col("__nq_r")
    rc, rm, rf = F.col("__nq_rc"), F.col("__nq_rm"), F.col("__nq_rf")
    central = q * _poly(_A, rc) / _poly(_B, rc)
    tail = F.when(r <= F.lit(5.0), _poly(_C, rm) / _poly(_D, rm)).otherwise(_poly(_E, rf) / _poly(_F, rf))
    signed_tail = F.when(q < F.lit(0.0), -tail).otherwise(tail)
    z = (
        F.when((p_col <= F.lit(0.0)) | (p_col >= F.lit(1.0)), F.lit(None).cast("double"))
        .when(F.abs(q) <= F.lit(0.425), central)
        .otherwise(signed_tail)
    )
    return staged.withColumn(out, z).drop("__nq_p", "__nq_q", "__nq_r", "__nq_rc", "__nq_rm", "__nq_rf")


def normal_density(x: Column, mean: Column | float = 0.0, sd: Column | float = 1.0) -> Column:
    mean_c = mean if isinstance(mean, Column) else F.lit(float(mean))
    sd_c = sd if isinstance(sd, Column) else F.lit(float(sd))
    z = (x - mean_c) / sd_c
    return F.exp(F.lit(-0.5) * z * z) / (sd_c * F.lit(_SQRT_2PI))


def _log_beta(a: float, b: float) -> float:
    return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)


def _beta_cf(a: float, b: float, x: float) -> float:
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 10000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return h


def regularized_beta(a: float, b: float, x: float) -> float:
    """I_x(a, b), the regularized incomplete beta function."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    front = math.exp(a * math.log(x) + b * math.log1p(-x) - _log_beta(a, b))
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _beta_cf(a, b, x) / a
    return 1.0 - front * _beta_cf(b, a, 1.0 - x) / b


def t_two_sided_p(t: float, df: float) -> float | None:
    """P(|T| > |t|) for Student's t with ``df`` degrees of freedom."""
    if t is None or df is None or df <= 0 or math.isnan(t):
        return None
    if math.isinf(t):
        return 0.0
    return regularized_beta(df / 2.0, 0.5, df / (df + t * t))


def t_quantile(p: float, df: float) -> float | None:
    """Quantile of Student's t, by bisection on the two-sided tail area."""
    if df is None or df <= 0:
        return None
    if p == 0.5:
        return 0.0
    tail = 2.0 * (1.0 - p) if p > 0.5 else 2.0 * p
    lo, hi = 0.0, 1.0
    while t_two_sided_p(hi, df) > tail:
        hi *= 2.0
        if hi > 1e12:
            break
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if t_two_sided_p(mid, df) > tail:
            lo = mid
        else:
            hi = mid
    value = 0.5 * (lo + hi)
    return value if p > 0.5 else -value


def f_upper_p(f: float, df1: float, df2: float) -> float | None:
    """P(F > f) for the F distribution."""
    if f is None or df1 is None or df2 is None or df1 <= 0 or df2 <= 0 or math.isnan(f):
        return None
    if f <= 0:
        return 1.0
    if math.isinf(f):
        return 0.0
    return regularized_beta(df2 / 2.0, df1 / 2.0, df2 / (df2 + df1 * f))
