"""Normalizing transforms of a numeric column, fitted and scored as Spark jobs.

Candidates: identity, shifted log10, shifted square root, exp, arcsinh (each standardized), Box-Cox
and Yeo-Johnson with the exponent fitted by maximum likelihood, and the ordered-quantile (rank)
transform. Every fit works on the table of distinct values and their counts, so each pass over the
data is one aggregation; only fixed-size summaries (moments, a likelihood per grid point, class
counts) reach the driver. The exponent search evaluates a grid of exponents in one aggregation,
then narrows the grid around the best point until the step is below the reported precision.

Candidates are scored with the Pearson chi-square normality statistic divided by its degrees of
freedom: k = ceil(2 n^0.4) equiprobable classes bounded by standard normal quantiles, k - 3 degrees
of freedom.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from draftlens.functions.normal import with_normal_quantile
from draftlens.operators.ranking import average_rank_table

FIXED_METHODS = ["identity", "log_x", "sqrt_x", "exp_x", "arcsinh_x"]
LAMBDA_RANGE = (-5.0, 5.0)
LAMBDA_PRECISION = 1e-4
LOG_SHIFT = 0.001


def finite_values(df: DataFrame, value: str) -> DataFrame:
    """Rows whose value is present and not NaN."""
    return df.where(F.col(value).isNotNull() & ~F.isnan(F.col(value)))


def value_counts(df: DataFrame, value: str) -> DataFrame:
    """Distinct finite values and their row counts, as columns ``v`` and ``c``."""
    return finite_values(df, value).groupBy(F.col(value).alias("v")).agg(F.count(F.lit(1)).alias("c"))


@dataclass(frozen=True)
class Moments:
    n: int
    mean: float | None
    sd: float | None


def weighted_moments(counts: DataFrame, exprs: dict[str, Column]) -> dict[str, Moments]:
    """Count, mean and sample sd of each expression of ``v`` over the rows that ``c`` counts.

    Two aggregations: the means, then the centred squares, so large means do not cancel. Where all values
    are equal the sd is exactly 0, whatever rounding does to their mean.
    """
    first = counts.agg(
        F.sum("c").alias("__n"),
        *[F.sum(F.col("c") * e).alias(name) for name, e in exprs.items()],
        *[(F.min(e) == F.max(e)).alias(f"__same_{name}") for name, e in exprs.items()],
    ).first()
    n = int(first["__n"] or 0)
    if n == 0:
        return {name: Moments(0, None, None) for name in exprs}
    means = {name: first[name] / n for name in exprs}
    second = counts.agg(
        *[F.sum(F.col("c") * F.pow(e - F.lit(means[name]), 2)).alias(name) for name, e in exprs.items()]
    ).first()
    out = {}
    for name in exprs:
        sd = None if n < 2 else 0.0 if first[f"__same_{name}"] else math.sqrt(second[name] / (n - 1))
        out[name] = Moments(n, means[name], sd)
    return out


def fixed_transforms(v: Column, minimum: float) -> dict[str, Column]:
    """The fixed candidates before standardization."""
    log_x = F.log10(v - F.lit(minimum) + F.lit(LOG_SHIFT)) if minimum <= 0 else F.log10(v)
    sqrt_x = F.sqrt(v - F.lit(minimum)) if minimum < 0 else F.sqrt(v)
    return {
        "identity": v,
        "log_x": log_x,
        "sqrt_x": sqrt_x,
        "exp_x": F.exp(v),
        "arcsinh_x": F.asinh(v),
    }


def standardized(expr: Column, m: Moments) -> Column:
    if m.sd is None or m.sd == 0:
        return F.lit(None).cast("double")
    return (expr - F.lit(m.mean)) / F.lit(m.sd)


def fixed_candidates(df: DataFrame, value: str) -> DataFrame:
    """One row per (method, distinct value): each fixed candidate, standardized by its own mean
    and sample sd over all rows (repeats counted). Columns ``method``, ``v``, ``c``, ``value``."""
    counts = value_counts(df, value)
    minimum = counts.agg(F.min("v")).first()[0]
    if minimum is None:
        return counts.select(F.lit(None).cast("string").alias("method"), "v", "c", F.lit(None).cast("double").alias("value")).where(F.lit(False))
    exprs = fixed_transforms(F.col("v"), minimum)
    moments = weighted_moments(counts, exprs)
    parts = [
        counts.select(F.lit(name).alias("method"), "v", "c", standardized(e, moments[name]).alias("value"))
        for name, e in exprs.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def box_cox(v: Column, lam: Column | float) -> Column:
    lam_c = lam if isinstance(lam, Column) else F.lit(float(lam))
    return F.when(F.abs(lam_c) < F.lit(1e-12), F.log(v)).otherwise((F.pow(v, lam_c) - F.lit(1.0)) / lam_c)


def yeo_johnson(z: Column, lam: Column | float) -> Column:
    lam_c = lam if isinstance(lam, Column) else F.lit(float(lam))
    two = F.lit(2.0)
    pos = F.when(F.abs(lam_c) < F.lit(1e-12), F.log1p(z)).otherwise((F.pow(z + F.lit(1.0), lam_c) - F.lit(1.0)) / lam_c)
    neg = F.when(F.abs(lam_c - two) < F.lit(1e-12), -F.log1p(-z)).otherwise(
        -(F.pow(F.lit(1.0) - z, two - lam_c) - F.lit(1.0)) / (two - lam_c)
    )
    return F.when(z >= F.lit(0.0), pos).otherwise(neg)


def centred_sums(transform, v: Column, lam: Column, centre: Column, weight: Column) -> tuple[Column, Column]:
    """Sums of the transformed values and of their squares, both measured from the transform of ``centre``.

    With a centre among the values, the variance follows from these sums without cancellation, and sums of
    different partitions add up.
    """
    y = transform(v, lam) - transform(centre, lam)
    return F.sum(weight * y), F.sum(weight * y * y)


def profile_likelihood(lam: float, n: int, first: float | None, second: float | None, jacobian: float) -> float | None:
    """-n/2 log(variance) + (lambda - 1) * jacobian from centred sums; None where it is undefined."""
    if first is None or second is None:
        return None
    variance = second / n - (first / n) ** 2
    if not 0 < variance < math.inf:
        return None
    return -0.5 * n * math.log(variance) + (lam - 1.0) * jacobian


def _profile_search(counts: DataFrame, transform, jacobian: float, n: int, centre: float) -> float:
    """Exponent in LAMBDA_RANGE maximizing the profile likelihood; values must not all be equal.

    Each round evaluates a grid of exponents in one aggregation over the distinct values.
    """
    lo, hi = LAMBDA_RANGE
    points = 101
    best = None
    while True:
        step = (hi - lo) / (points - 1)
        grid = [lo + i * step for i in range(points)]
        first, second = centred_sums(transform, F.col("v"), F.col("lam"), F.lit(centre), F.col("c"))
        sums = (
            counts.select("v", "c", F.explode(F.array(*[F.lit(g) for g in grid])).alias("lam"))
            .groupBy("lam")
            .agg(first.alias("s1"), second.alias("s2"))
            .collect()
        )
        found = [(profile_likelihood(r["lam"], n, r["s1"], r["s2"], jacobian), -abs(r["lam"]), r["lam"]) for r in sums]
        scored = [f for f in found if f[0] is not None]
        if not scored:
            return best if best is not None else 1.0
        best = max(scored)[2]
        if step < LAMBDA_PRECISION / 10:
            return best
        lo, hi = max(LAMBDA_RANGE[0], best - step), min(LAMBDA_RANGE[1], best + step)
        points = 21


@dataclass(frozen=True)
class PowerFit:
    """An exponent with the moments of the transformed values, and the mean and sd by which values are
    shifted and scaled before."""

    method: str
    lam: float
    n: int
    mean: float
    sd: float
    shift_mean: float
    shift_sd: float


def fit_box_cox(df: DataFrame, value: str) -> tuple[PowerFit | None, DataFrame]:
    """Box-Cox exponent on the positive values, and their distinct counts.

    There is no fit if all values are equal, since every exponent then fits alike. Values are divided by
    their geometric mean, which changes neither the exponent nor the standardized values, but keeps powers
    of large ones apart.
    """
    counts = value_counts(df, value).where(F.col("v") > F.lit(0.0))
    base = weighted_moments(counts, {"x": F.col("v")})["x"]
    if not base.sd:
        return None, counts
    scale = math.exp(counts.agg(F.sum(F.col("c") * F.log("v"))).first()[0] / base.n)
    scaled = counts.select((F.col("v") / F.lit(scale)).alias("v"), "c")
    # The logarithms of the scaled values add up to 0.
    lam = round(_profile_search(scaled, box_cox, 0.0, base.n, base.mean / scale), 4)
    m = weighted_moments(scaled, {"y": box_cox(F.col("v"), lam)})["y"]
    return PowerFit("box_cox", lam, base.n, m.mean, m.sd, 0.0, scale), counts


def fit_yeo_johnson(df: DataFrame, value: str) -> tuple[PowerFit | None, DataFrame]:
    """Yeo-Johnson exponent on the standardized values, and distinct counts; no fit if all are equal."""
    counts = value_counts(df, value)
    base = weighted_moments(counts, {"x": F.col("v")})["x"]
    if not base.sd:
        return None, counts
    z = (F.col("v") - F.lit(base.mean)) / F.lit(base.sd)
    zcounts = counts.withColumn("z", z)
    jac = zcounts.agg(F.sum(F.col("c") * F.signum("z") * F.log1p(F.abs("z")))).first()[0]
    search = zcounts.select(F.col("z").alias("v"), "c")
    lam = round(_profile_search(search, yeo_johnson, jac, base.n, 0.0), 4)
    m = weighted_moments(search, {"y": yeo_johnson(F.col("v"), lam)})["y"]
    return PowerFit("yeo_johnson", lam, base.n, m.mean, m.sd, base.mean, base.sd), counts


def _power_values(fit: PowerFit | None, counts: DataFrame, y: Column | None, value: str) -> DataFrame:
    missing = F.lit(None).cast("double")
    return counts.select(
        F.col("v").alias(value),
        (missing if fit is None else F.lit(fit.lam)).alias("lambda"),
        (missing if fit is None else standardized(y, Moments(fit.n, fit.mean, fit.sd))).alias("value"),
    )


def box_cox_values(df: DataFrame, value: str) -> DataFrame:
    """Per distinct positive value: the exponent and the standardized Box-Cox value.

    Both are null if all positive values are equal.
    """
    fit, counts = fit_box_cox(df, value)
    return _power_values(fit, counts, fit and box_cox(F.col("v") / F.lit(fit.shift_sd), fit.lam), value)


def yeo_johnson_values(df: DataFrame, value: str) -> DataFrame:
    """Per distinct value: the exponent and the standardized Yeo-Johnson value.

    Both are null if all values are equal.
    """
    fit, counts = fit_yeo_johnson(df, value)
    if fit is None:
        return _power_values(None, counts, None, value)
    z = (F.col("v") - F.lit(fit.shift_mean)) / F.lit(fit.shift_sd)
    return _power_values(fit, counts, yeo_johnson(z, fit.lam), value)


def order_quantile_table(df: DataFrame, value: str) -> DataFrame:
    """Per distinct finite value: ``n_rows``, ``avg_rank`` and ``z``, the normal quantile of
    (average rank - 0.5) / n. Ranks come from the distributed rank helper."""
    ranks = average_rank_table(finite_values(df, value), value)
    p = (F.col("avg_rank") - F.lit(0.5)) / F.col("group_rows")
    return with_normal_quantile(ranks.select(value, "n_rows", "avg_rank", "group_rows"), p, "z").drop("group_rows")


def n_classes(n: int) -> int:
    return math.ceil(2 * n ** 0.4)


def class_bounds(k: int) -> list[float]:
    """Inner boundaries of k equiprobable standard normal classes."""
    nd = NormalDist()
    return [nd.inv_cdf(i / k) for i in range(1, k)]


def normal_class(x: Column, bounds: list[float]) -> Column:
    """Class 1..k of a value: one more than the number of boundaries strictly below it, so each
    class is closed on the right."""
    arr = F.array(*[F.lit(b) for b in bounds])
    return F.size(F.filter(arr, lambda b: b < x)) + F.lit(1)


def pearson_scores(values: DataFrame) -> DataFrame:
    """Pearson statistic per method from ``(method, value, c)`` rows (transformed values with counts).

    Empty classes contribute their expected count, so they need no rows. Returns ``method``, ``n``,
    ``k``, ``pearson`` and ``score`` = pearson / (k - 3).
    """
    sizes = {r["method"]: int(r["n"]) for r in values.groupBy("method").agg(F.sum("c").alias("n")).collect()}
    parts = []
    for method, n in sizes.items():
        k = n_classes(n)
        expected = n / k
        counted = (
            values.where(F.col("method") == F.lit(method))
            .groupBy(normal_class(F.col("value"), class_bounds(k)).alias("cls"))
            .agg(F.sum("c").alias("o"))
            .agg(
                F.sum(F.pow(F.col("o") - F.lit(expected), 2) / F.lit(expected)).alias("filled"),
                F.count(F.lit(1)).alias("nonempty"),
            )
        )
        parts.append(
            counted.select(
                F.lit(method).alias("method"),
                F.lit(n).cast("bigint").alias("n"),
                F.lit(k).cast("bigint").alias("k"),
                (F.col("filled") + (F.lit(k) - F.col("nonempty")) * F.lit(expected)).alias("pearson"),
            ).withColumn("score", F.col("pearson") / F.lit(float(k - 3)))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def candidate_values(df: DataFrame, value: str) -> DataFrame:
    """Every candidate's transformed value per distinct finite value: ``(method, v, c, value)``."""
    fixed = fixed_candidates(df, value)
    bc = box_cox_values(df, value).select(F.lit("box_cox").alias("method"), F.col(value).alias("v"), "value")
    yj = yeo_johnson_values(df, value).select(F.lit("yeo_johnson").alias("method"), F.col(value).alias("v"), "value")
    oq = order_quantile_table(df, value).select(
        F.lit("order_quantile").alias("method"), F.col(value).alias("v"), F.col("z").alias("value")
    )
    counts = value_counts(df, value)
    others = bc.unionByName(yj).unionByName(oq).join(counts, "v")
    return fixed.unionByName(others.select("method", "v", "c", "value"))


def in_sample_scores(df: DataFrame, value: str) -> DataFrame:
    """Normality score of every candidate fitted and scored on all values, ranked best first."""
    scores = pearson_scores(candidate_values(df, value).where(F.col("value").isNotNull()))
    rows = sorted(scores.collect(), key=lambda r: (r["score"], r["method"]))
    spark = df.sparkSession
    return spark.createDataFrame(
        [(r["method"], r["n"], r["k"], r["pearson"], r["score"], i + 1) for i, r in enumerate(rows)],
        "method string, n bigint, k bigint, pearson double, score double, rank bigint",
    )


def apply_method(df: DataFrame, value: str, out: str, method: str) -> DataFrame:
    """Add column ``out``: the chosen candidate applied to ``value`` (null where it is undefined)."""
    table = candidate_values(df, value).where(F.col("method") == F.lit(method)).select(
        F.col("v").alias("__v"), F.col("value").alias(out)
    )
    joined = df.join(table, F.col(value) == F.col("__v"), "left")
    return joined.drop("__v")
