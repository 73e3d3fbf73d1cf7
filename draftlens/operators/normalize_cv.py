"""Choosing a normalizing transform by repeated cross-validation, as Spark jobs.

Every candidate of ``normalize`` is fitted on the training part of each fold and scored on the held-out
part with the Pearson statistic per degree of freedom; the candidate with the lowest mean score wins
and is then fitted on all values. Rows get folds from a hash of the whole row and the repeat number,
so the choice is the same on every run and every partitioning.

All folds are handled together: the table of distinct values is expanded once per (repeat, fold), a
fixed number set by the parameters, and each fit is a grouped aggregation keyed by (repeat, fold).
Distinct values are dealt into ranges once, and all that depends on their order is worked out within a
range and carried from range to range, so no task holds all values of a fold.
Nothing scales with the data on the driver except the per-fold summaries (a few numbers per fold and
exponent grid point).

Held-out values of the ordered-quantile transform that the training part lacks are interpolated
linearly between the neighbouring training values, and clamped to the ends outside their range.
"""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from draftlens.functions.normal import with_normal_quantile
from draftlens.operators import normalize as N
from draftlens.storage import ensure_checkpoint_dir

KEYS = ["r", "f"]
METHOD_ORDER = ["order_quantile", "box_cox", "yeo_johnson", *N.FIXED_METHODS]


def fold_counts(df: DataFrame, value: str, folds: int = 10, repeats: int = 5, seed: int = 0) -> DataFrame:
    """``(r, f, b, v, train_c, test_c)``: per repeat and fold, the training and held-out row counts of
    every distinct finite value, and the number of the range that the value is in."""
    finite = N.finite_values(df, value)
    row_key = F.xxhash64(*[F.col(c) for c in df.columns], F.lit(seed))
    assigned = finite.select(
        F.col(value).alias("v"),
        row_key.alias("__k"),
        F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))).alias("r"),
    ).select("v", "r", F.pmod(F.xxhash64("__k", "r"), F.lit(folds)).cast("int").alias("f"))
    per_fold = assigned.groupBy("r", "f", "v").agg(F.count(F.lit(1)).alias("test_c"))
    ensure_checkpoint_dir(df.sparkSession)
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Kept, since the bounds of the ranges come from a sample.
    totals = N.value_counts(df, value).repartitionByRange(ranges, "v").withColumn("b", F.spark_partition_id()).checkpoint()
    splits = [F.struct(F.lit(r).alias("r"), F.lit(f).alias("f")) for r in range(repeats) for f in range(folds)]
    expanded = totals.select("b", "v", "c", F.explode(F.array(*splits)).alias("__s")).select(
        F.col("__s.r").alias("r"), F.col("__s.f").alias("f"), "b", "v", "c"
    )
    joined = expanded.join(per_fold, ["r", "f", "v"], "left")
    return joined.select(
        "r", "f", "b", "v",
        (F.col("c") - F.coalesce(F.col("test_c"), F.lit(0))).alias("train_c"),
        F.coalesce(F.col("test_c"), F.lit(0)).alias("test_c"),
    )


def _grouped_moments(cv: DataFrame, exprs: dict[str, Column], weight: str = "train_c") -> DataFrame:
    """Per (r, f): ``n`` and, for every expression, its weighted mean and sample sd, as columns
    ``<name>_mean`` and ``<name>_sd``. Centred second pass, so large means do not cancel."""
    w = F.col(weight)
    first = cv.groupBy(*KEYS).agg(
        F.sum(w).alias("n"),
        *[F.sum(w * e).alias(f"{name}_s") for name, e in exprs.items()],
        *[(F.min(e) < F.max(e)).cast("int").alias(f"{name}_spread") for name, e in exprs.items()],
    )
    means = first.select(*KEYS, "n", *[(F.col(f"{name}_s") / F.col("n")).alias(f"{name}_mean") for name in exprs],
                         *[f"{name}_spread" for name in exprs])
    with_means = cv.join(F.broadcast(means), KEYS)
    second = with_means.groupBy(*KEYS).agg(
        *[F.sum(w * F.pow(e - F.col(f"{name}_mean"), 2)).alias(f"{name}_ss") for name, e in exprs.items()]
    )
    return means.join(second, KEYS).select(
        *KEYS, "n",
        *[F.col(f"{name}_mean") for name in exprs],
        *[(F.sqrt(F.try_divide(f"{name}_ss", F.col("n") - F.lit(1))) * F.col(f"{name}_spread")).alias(f"{name}_sd") for name in exprs],
    )


def _fixed_held_out(cv: DataFrame) -> DataFrame:
    """Held-out values of the fixed candidates, each standardized by its training moments."""
    mins = cv.where(F.col("train_c") > 0).groupBy(*KEYS).agg(F.min("v").alias("mn"))
    with_min = cv.join(F.broadcast(mins), KEYS)
    v, mn = F.col("v"), F.col("mn")
    exprs = {
        "identity": v,
        "log_x": F.when(mn <= 0, F.log10(v - mn + F.lit(N.LOG_SHIFT))).otherwise(F.log10(v)),
        "sqrt_x": F.when(mn < 0, F.sqrt(v - mn)).otherwise(F.sqrt(v)),
        "exp_x": F.exp(v),
        "arcsinh_x": F.asinh(v),
    }
    train = with_min.where(F.col("train_c") > 0)
    moments = _grouped_moments(train, exprs)
    test = with_min.where(F.col("test_c") > 0).join(F.broadcast(moments), KEYS)
    parts = [
        test.select(
            *KEYS, F.lit(name).alias("method"), F.col("test_c").alias("c"),
            F.try_divide(e - F.col(f"{name}_mean"), F.nullif(F.col(f"{name}_sd"), F.lit(0.0))).alias("value"),
        )
        for name, e in exprs.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _grouped_exponents(train: DataFrame, transform, jacobian: str) -> DataFrame:
    """Per (r, f): the exponent maximizing the profile log-likelihood of the training values.

    ``train`` holds ``r, f, v, train_c`` and the per-fold ``n``, ``centre`` and ``jacobian`` columns. Each round
    scores a grid per fold in one aggregation, then narrows every fold's grid around its best point.
    """
    spark = train.sparkSession
    lo, hi = N.LAMBDA_RANGE
    points = 101
    ranges = {}
    for row in train.select(*KEYS).distinct().collect():
        ranges[(row["r"], row["f"])] = (lo, hi)
    best: dict[tuple[int, int], float] = {}
    while True:
        params = spark.createDataFrame(
            [(r, f, a, (b - a) / (points - 1)) for (r, f), (a, b) in ranges.items()],
            "r int, f int, lo double, step double",
        )
        grid = train.join(F.broadcast(params), KEYS).select(
            *KEYS, "v", "train_c", "n", "centre", jacobian, "lo", "step",
            F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("i"),
        ).withColumn("lam", F.col("lo") + F.col("step") * F.col("i"))
        s1, s2 = N.centred_sums(transform, F.col("v"), F.col("lam"), F.col("centre"), F.col("train_c"))
        sums = grid.groupBy(*KEYS, "lam").agg(
            F.first("n").alias("n"), F.first(jacobian).alias("jac"),
            s1.alias("s1"), s2.alias("s2"),
        ).collect()
        scored: dict[tuple[int, int], tuple] = {}
        for row in sums:
            likelihood = N.profile_likelihood(row["lam"], row["n"], row["s1"], row["s2"], row["jac"])
            if likelihood is None:
                continue
            cand = (likelihood, -abs(row["lam"]), row["lam"])
            key = (row["r"], row["f"])
            if key not in scored or cand > scored[key]:
                scored[key] = cand
        step = (hi - lo) / (points - 1)
        for key, cand in scored.items():
            best[key] = cand[2]
            a, b = ranges[key]
            s = (b - a) / (points - 1)
            ranges[key] = (max(N.LAMBDA_RANGE[0], cand[2] - s), min(N.LAMBDA_RANGE[1], cand[2] + s))
        step = max((b - a) / (points - 1) for a, b in ranges.values()) if ranges else 0.0
        points = 21
        if not scored or step < N.LAMBDA_PRECISION / 10:
            break
        ranges = {k: v for k, v in ranges.items() if k in scored}
    return spark.createDataFrame(
        [(r, f, round(lam, 4)) for (r, f), lam in best.items()], "r int, f int, lam double"
    )


def _power_held_out(cv: DataFrame, method: str) -> DataFrame:
    """Held-out values of Box-Cox or Yeo-Johnson, fitted per fold on the training values."""
    if method == "box_cox":
        base = cv.where(F.col("v") > 0)
        # Any common scale leaves the exponents alone; the geometric mean keeps powers of large values apart.
        logs = base.agg(F.sum(F.col("test_c") * F.log("v")) / F.sum("test_c")).first()[0]
        shifted = base.withColumn("x", F.col("v") / F.lit(math.exp(logs or 0.0)))
        fold_stats = shifted.where(F.col("train_c") > 0).groupBy(*KEYS).agg(
            F.sum("train_c").alias("n"), F.sum(F.col("train_c") * F.log("x")).alias("jac"),
            (F.sum(F.col("train_c") * F.col("x")) / F.sum("train_c")).alias("centre"),
        )
        transform = N.box_cox
    else:
        m = _grouped_moments(cv.where(F.col("train_c") > 0), {"x": F.col("v")})
        shifted = cv.join(F.broadcast(m.select(*KEYS, "x_mean", "x_sd")), KEYS).withColumn(
            "x", F.try_divide(F.col("v") - F.col("x_mean"), F.nullif(F.col("x_sd"), F.lit(0.0)))
        ).where(F.col("x").isNotNull())
        fold_stats = shifted.where(F.col("train_c") > 0).groupBy(*KEYS).agg(
            F.sum("train_c").alias("n"),
            F.sum(F.col("train_c") * F.signum("x") * F.log1p(F.abs("x"))).alias("jac"),
            F.lit(0.0).alias("centre"),
        )
        transform = N.yeo_johnson
    train = shifted.where(F.col("train_c") > 0).join(F.broadcast(fold_stats), KEYS).select(
        *KEYS, F.col("x").alias("v"), "train_c", "n", "jac", "centre"
    )
    lams = _grouped_exponents(train, transform, "jac")
    fitted = shifted.join(F.broadcast(lams), KEYS).withColumn("y", transform(F.col("x"), F.col("lam")))
    moments = _grouped_moments(fitted.where(F.col("train_c") > 0), {"y": F.col("y")})
    test = fitted.where(F.col("test_c") > 0).join(F.broadcast(moments), KEYS)
    return test.select(
        *KEYS, F.lit(method).alias("method"), F.col("test_c").alias("c"),
        F.try_divide(F.col("y") - F.col("y_mean"), F.nullif(F.col("y_sd"), F.lit(0.0))).alias("value"),
    )


def _order_quantile_held_out(cv: DataFrame) -> DataFrame:
    """Held-out ordered-quantile values: the training normal score of the value, interpolated
    between the nearest training values where the training part lacks it.

    Windows hold one range of one fold. What they need from other ranges is one row per range: how many
    training rows it has, and its first and last training value.
    """
    in_range = Window.partitionBy(*KEYS, "b").orderBy("v")
    ranges = Window.partitionBy(*KEYS).orderBy("b")
    earlier, later = ranges.rowsBetween(Window.unboundedPreceding, -1), ranges.rowsBetween(1, Window.unboundedFollowing)
    totals = cv.groupBy(*KEYS, "b").agg(F.sum("train_c").alias("rows")).select(
        *KEYS, "b",
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"),
        F.sum("rows").over(Window.partitionBy(*KEYS)).alias("n"),
    )
    before = F.col("rows_before") + F.sum("train_c").over(in_range) - F.col("train_c")
    avg_rank = before + (F.col("train_c") + F.lit(1)) / F.lit(2.0)
    ranked = cv.join(totals, [*KEYS, "b"]).select(
        *KEYS, "b", "v", "train_c", "test_c", F.try_divide(avg_rank - F.lit(0.5), "n").alias("__p")
    )
    point = F.when(F.col("train_c") > 0, F.struct(F.col("v").alias("x"), F.col("__z").alias("y")))
    scored = with_normal_quantile(ranked, F.col("__p"), "__z").select(*KEYS, "b", "v", "test_c", point.alias("point"))
    borders = scored.groupBy(*KEYS, "b").agg(F.min("point").alias("first"), F.max("point").alias("last")).select(
        *KEYS, "b",
        F.last("last", ignorenulls=True).over(earlier).alias("below"),
        F.first("first", ignorenulls=True).over(later).alias("above"),
    )
    lower = F.last("point", ignorenulls=True).over(in_range.rowsBetween(Window.unboundedPreceding, -1))
    upper = F.first("point", ignorenulls=True).over(in_range.rowsBetween(1, Window.unboundedFollowing))
    near = scored.join(borders, [*KEYS, "b"]).select(
        "*", F.coalesce(lower, "below").alias("lo"), F.coalesce(upper, "above").alias("hi")
    )
    interpolated = (
        F.when(F.col("point").isNotNull(), F.col("point.y"))
        .when(F.col("lo").isNull(), F.col("hi.y"))
        .when(F.col("hi").isNull(), F.col("lo.y"))
        .otherwise(
            F.col("lo.y")
            + (F.col("hi.y") - F.col("lo.y")) * (F.col("v") - F.col("lo.x")) / (F.col("hi.x") - F.col("lo.x"))
        )
    )
    return near.where(F.col("test_c") > 0).select(
        *KEYS, F.lit("order_quantile").alias("method"), F.col("test_c").alias("c"), interpolated.alias("value")
    )


def held_out_values(cv: DataFrame) -> DataFrame:
    """``(r, f, method, c, value)``: every candidate's held-out values with their counts."""
    parts = [_order_quantile_held_out(cv), _power_held_out(cv, "box_cox"), _power_held_out(cv, "yeo_johnson"),
             _fixed_held_out(cv)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("value").isNotNull() & ~F.isnan("value"))


def cross_validated_scores(
    df: DataFrame, value: str, folds: int = 10, repeats: int = 5, seed: int = 0
) -> DataFrame:
    """Mean held-out Pearson statistic per degree of freedom of each candidate, ranked best first.

    Per (method, repeat, fold) with m held-out values: k = ceil(2 m^0.4) equiprobable standard normal
    classes, P = sum (O - m/k)^2 / (m/k), score P / (k - 3). Folds with k <= 3 are left out.
    Columns: ``method``, ``folds`` (scored folds), ``score``, ``rank``.
    """
    spark = df.sparkSession
    cv = fold_counts(df, value, folds, repeats, seed).cache()
    held = held_out_values(cv).cache()
    sizes = held.groupBy("method", *KEYS).agg(F.sum("c").alias("m")).collect()
    schema = "method string, folds bigint, score double, rank bigint"
    if not sizes:
        return spark.createDataFrame([], schema)
    ks = sorted({N.n_classes(int(r["m"])) for r in sizes if r["m"]})
    nd = NormalDist()
    bounds = F.create_map(
        *[x for k in ks for x in (F.lit(k), F.array(*[F.lit(nd.inv_cdf(i / k)) for i in range(1, k)]))]
    )
    fold_k = spark.createDataFrame(
        [(r["method"], r["r"], r["f"], int(r["m"]), N.n_classes(int(r["m"]))) for r in sizes if r["m"]],
        "method string, r int, f int, m bigint, k int",
    ).where(F.col("k") > 3)
    classed = held.join(F.broadcast(fold_k), ["method", *KEYS]).select(
        "method", *KEYS, "m", "k", "c",
        (F.size(F.filter(F.element_at(bounds, F.col("k")), lambda b: b < F.col("value"))) + F.lit(1)).alias("cls"),
    )
    observed = classed.groupBy("method", *KEYS, "m", "k", "cls").agg(F.sum("c").alias("o"))
    expected = F.col("m") / F.col("k")
    per_fold = observed.groupBy("method", *KEYS, "m", "k").agg(
        F.sum(F.pow(F.col("o") - expected, 2) / expected).alias("filled"), F.count(F.lit(1)).alias("nonempty")
    ).select(
        "method",
        ((F.col("filled") + (F.col("k") - F.col("nonempty")) * expected) / (F.col("k") - F.lit(3))).alias("score"),
    )
    rows = per_fold.groupBy("method").agg(F.count(F.lit(1)).alias("folds"), F.avg("score").alias("score")).collect()
    order = sorted(rows, key=lambda r: (r["score"], METHOD_ORDER.index(r["method"])))
    cv.unpersist()
    held.unpersist()
    return spark.createDataFrame(
        [(r["method"], int(r["folds"]), float(r["score"]), i + 1) for i, r in enumerate(order)],
        schema,
    )


def best_method(scores: DataFrame) -> str:
    """The best scored method; the first candidate if the values were too few to score any."""
    best = scores.orderBy("rank").first()
    return best["method"] if best else METHOD_ORDER[0]
