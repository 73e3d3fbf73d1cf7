"""Distribution summaries behind the grade charts: histograms, kernel densities, normal curves.

Each is one aggregation after a pass for its range or bandwidth. Kernel densities work on distinct
values and their counts; each distinct value contributes to every grid point, generated per value
with ``sequence`` and summed with partial aggregation, so the work is distinct values times grid
points and no task holds more than its own values.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from draftlens.functions.normal import normal_density
from draftlens.operators.joins import left_join_null_safe

GRID_POINTS = 512
HISTOGRAM_BINS = 10
_SQRT_2PI = math.sqrt(2.0 * math.pi)


def bandwidth_expr(sd: Column, iqr: Column, n: Column, low: Column) -> Column:
    """Silverman's rule 0.9 min(sd, IQR / 1.34) n^-0.2.

    Where that minimum is 0 the sd stands in for it; where all values equal ``low``, their size does, or 1.
    """
    spread = F.coalesce(F.nullif(F.least(sd, iqr / F.lit(1.34)), F.lit(0.0)), F.nullif(sd, F.lit(0.0)))
    same = F.when(sd == F.lit(0.0), F.coalesce(F.nullif(F.abs(low), F.lit(0.0)), F.lit(1.0)))
    return F.lit(0.9) * F.coalesce(spread, same) * F.pow(n.cast("double"), F.lit(-0.2))


def spread_stats(df: DataFrame, value: str, by: list[str] | None = None) -> DataFrame:
    """Count, sample sd, quartiles (linear interpolation), min and max of a column per group."""
    v = F.col(value)
    q = F.percentile(v, F.array(F.lit(0.25), F.lit(0.75)))
    return (
        df.where(v.isNotNull() & ~F.isnan(v))
        .groupBy(*(by or []))
        .agg(
            F.count(F.lit(1)).alias("n"),
            # Exactly 0 for equal values, whatever rounding does to their mean.
            (F.stddev_samp(v) * (F.min(v) < F.max(v)).cast("int")).alias("sd"),
            F.avg(v).alias("mean"),
            q.alias("__q"),
            F.min(v).alias("lo"),
            F.max(v).alias("hi"),
        )
        .withColumn("iqr", F.col("__q")[1] - F.col("__q")[0])
        .drop("__q")
    )


def _grid_x(lo: Column, hi: Column, point: Column, points: int) -> Column:
    return lo + (point - F.lit(1)).cast("double") * (hi - lo) / F.lit(float(points - 1))


def kernel_density(
    counts: DataFrame, lo: float, hi: float, points: int = GRID_POINTS, by: list[str] | None = None
) -> DataFrame:
    """Gaussian kernel density at ``points`` grid points from ``lo`` to ``hi``.

    ``counts`` holds ``v`` (a value), ``c`` (its count), ``h`` (bandwidth) and ``n`` (values in
    the group) plus the ``by`` columns. Returns ``by``, ``point``, ``x``, ``density``.
    """
    by = by or []
    grid = counts.select(*by, "v", "c", "h", "n", F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point"))
    x = _grid_x(F.lit(lo), F.lit(hi), F.col("point"), points)
    z = F.try_divide(x - F.col("v"), F.col("h"))
    kernel = F.col("c") * F.exp(F.lit(-0.5) * z * z) / F.lit(_SQRT_2PI)
    summed = grid.groupBy(*by, "point").agg(
        F.sum(kernel).alias("__k"), F.first("h").alias("bandwidth"), F.first("n").alias("__n")
    )
    return summed.select(
        *by,
        F.col("point").cast("bigint").alias("point"),
        x.alias("x"),
        F.try_divide(F.col("__k"), F.col("__n") * F.col("bandwidth")).alias("density"),
        "bandwidth",
    )


def density(df: DataFrame, value: str, points: int = GRID_POINTS) -> DataFrame:
    """Kernel density of a column over all rows (repeats counted), bandwidth by Silverman's rule.

    Fewer than two values have no density.
    """
    bandwidth = bandwidth_expr(F.col("sd"), F.col("iqr"), F.col("n"), F.col("lo"))
    stats = spread_stats(df, value).withColumn("h", bandwidth).first()
    spark = df.sparkSession
    if stats["h"] is None:
        return spark.createDataFrame([], "point bigint, x double, density double, bandwidth double")
    v = F.col(value)
    counts = (
        df.where(v.isNotNull() & ~F.isnan(v))
        .groupBy(v.alias("v"))
        .agg(F.count(F.lit(1)).alias("c"))
        .withColumns({"h": F.lit(stats["h"]), "n": F.lit(stats["n"])})
    )
    return kernel_density(counts, stats["lo"], stats["hi"], points)


def density_by_group(
    df: DataFrame, value: str, group: str, panel: str, points: int = GRID_POINTS, min_values: int = 2
) -> DataFrame:
    """One kernel density per group, each using the mean bandwidth of its panel's groups.

    Groups need ``min_values`` values; the grid spans all values of the groups used.
    """
    spark = df.sparkSession
    v = F.col(value)
    present = df.where(v.isNotNull() & ~F.isnan(v))
    panels = present.groupBy(group).agg(F.max(panel).alias(panel))
    stats = spread_stats(present, value, [group]).where(F.col("n") >= min_values)
    stats = stats.withColumn("__bw", bandwidth_expr(F.col("sd"), F.col("iqr"), F.col("n"), F.col("lo")))
    stats = left_join_null_safe(stats, panels, [group])
    panel_bw = stats.groupBy(panel).agg(F.avg("__bw").alias("h"))
    stats = left_join_null_safe(stats, panel_bw, [panel])
    rng = stats.agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")).first()
    schema = f"{group} string, {panel} string, point bigint, x double, density double, bandwidth double"
    if rng is None or rng["lo"] is None:
        return spark.createDataFrame([], schema)
    counts = present.groupBy(F.col(group), v.alias("v")).agg(F.count(F.lit(1)).alias("c"))
    with_bw = left_join_null_safe(counts, stats.select(group, panel, "h", "n"), [group], how="inner")
    dens = kernel_density(with_bw, rng["lo"], rng["hi"], points, by=[group, panel])
    return dens.select(group, panel, "point", "x", "density", "bandwidth")


def normal_curve(df: DataFrame, value: str, points: int = GRID_POINTS) -> DataFrame:
    """Normal density with the column's mean and sample sd, on the kernel density grid."""
    stats = spread_stats(df, value).first()
    spark = df.sparkSession
    if stats is None or not stats["n"]:
        return spark.createDataFrame([], "point bigint, x double, density double, mean double, sd double")
    grid = spark.range(1, points + 1).select(F.col("id").alias("point"))
    x = _grid_x(F.lit(stats["lo"]), F.lit(stats["hi"]), F.col("point"), points)
    ok = stats["n"] >= 2 and stats["sd"] is not None and stats["sd"] > 0
    dens = normal_density(x, stats["mean"], stats["sd"]) if ok else F.lit(None).cast("double")
    return grid.select(
        F.col("point").cast("bigint").alias("point"),
        x.alias("x"),
        dens.alias("density"),
        F.lit(stats["mean"]).cast("double").alias("mean"),
        F.lit(stats["sd"] if ok else None).cast("double").alias("sd"),
    )


def histogram(df: DataFrame, value: str, by: str, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Counts per group in shared right-closed bins of width range / (bins - 1), centred on
    multiples of the width; a zero range puts every value in bin 0."""
    v = F.col(value)
    present = df.where(v.isNotNull() & ~F.isnan(v))
    rng = present.agg(F.min(v).alias("lo"), F.max(v).alias("hi")).first()
    spark = df.sparkSession
    if rng is None or rng["lo"] is None:
        return spark.createDataFrame([], f"{by} string, bin bigint, low double, high double, n bigint")
    width = (rng["hi"] - rng["lo"]) / (bins - 1)
    if width > 0:
        b = F.ceil(v / F.lit(width) - F.lit(0.5))
        counted = present.groupBy(by, b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
        return counted.select(
            by,
            F.col("bin").cast("bigint").alias("bin"),
            ((F.col("bin") - F.lit(0.5)) * F.lit(width)).alias("low"),
            ((F.col("bin") + F.lit(0.5)) * F.lit(width)).alias("high"),
            "n",
        )
    counted = present.groupBy(by).agg(F.count(F.lit(1)).alias("n"))
    return counted.select(
        by, F.lit(0).cast("bigint").alias("bin"), F.lit(rng["lo"]).alias("low"), F.lit(rng["lo"]).alias("high"), "n"
    )
