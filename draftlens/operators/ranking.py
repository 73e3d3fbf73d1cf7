"""Table-wide and grouped ranks without a single-partition window.

``key_ranks`` counts rows per distinct sort key, range-partitions the distinct keys into buckets,
accumulates counts inside each bucket and adds the counts of all earlier buckets. Only the per-bucket
totals (at most ``buckets`` rows per group) are combined across buckets, so no task ever holds more
than one bucket of keys, however large or skewed the table is. Percent rank, average rank, minimum
rank, dense rank and row numbers all derive from its output.

The bucketed key table is checkpointed, because range bounds come from a sample: recomputing it
after an executor loss must not move a key to another bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from draftlens.operators.joins import left_join_null_safe
from draftlens.storage import ensure_checkpoint_dir


# Column that ``with_key_hash`` adds.
KEY_HASH = "__key_hash"


def with_key_hash(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the hash of ``keys`` that ``keyed_window`` sorts by first."""
    return df.withColumn(KEY_HASH, F.xxhash64(*keys))


def keyed_window(keys: Sequence[str]) -> WindowSpec:
    """A window over rows with equal ``keys``, for tables with very many small groups.

    Names and ids often begin alike, so sorting by them compares whole texts. Sorting by their hash first
    compares numbers, and texts only where these are equal.
    """
    return Window.partitionBy(KEY_HASH, *keys)


def first_of_equals(ordered: WindowSpec) -> Column:
    """True on one of the rows that are equal in the window's order, so that keeping it drops repeats."""
    return F.row_number().over(ordered) == F.rank().over(ordered)


def _sort_exprs(keys: Sequence[str], descending: Sequence[bool]) -> list[Column]:
    return [
        F.col(k).desc_nulls_last() if desc else F.col(k).asc_nulls_last()
        for k, desc in zip(keys, descending)
    ]


def key_ranks(
    df: DataFrame,
    keys: Sequence[str],
    descending: Sequence[bool] | None = None,
    by: Sequence[str] = (),
    buckets: int | None = None,
) -> DataFrame:
    """One row per distinct ``(by, keys)``: its row count and its place in the sort order.

    Columns added: ``n_rows`` (rows with this key), ``rows_before`` (rows of the group sorted
    strictly before it), ``keys_before`` (distinct keys before it) and ``group_rows`` (rows of the
    group). Nulls sort last.
    """
    keys = list(keys)
    by = list(by)
    descending = list(descending) if descending is not None else [False] * len(keys)
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    if buckets is None:
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = _sort_exprs(keys, descending)
    counts = df.groupBy(*by, *keys).agg(F.count(F.lit(1)).alias("n_rows"))
    ranged = (
        counts.repartitionByRange(buckets, *[F.col(b).asc_nulls_last() for b in by], *order)
        .withColumn("__bucket", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    in_bucket = Window.partitionBy("__bucket", *by).orderBy(*order)
    running = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.select(
        *by,
        *keys,
        "n_rows",
        "__bucket",
        (F.sum("n_rows").over(running) - F.col("n_rows")).alias("__rows_in"),
        (F.row_number().over(in_bucket) - F.lit(1)).alias("__keys_in"),
    )
    totals = ranged.groupBy("__bucket", *by).agg(
        F.sum("n_rows").alias("__bucket_rows"), F.count(F.lit(1)).alias("__bucket_keys")
    )
    earlier = Window.partitionBy(*by).orderBy("__bucket") if by else Window.orderBy("__bucket")
    before = earlier.rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *by,
        "__bucket",
        F.coalesce(F.sum("__bucket_rows").over(before), F.lit(0)).alias("__rows_off"),
        F.coalesce(F.sum("__bucket_keys").over(before), F.lit(0)).alias("__keys_off"),
        F.sum("__bucket_rows").over(earlier.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias(
            "group_rows"
        ),
    )
    joined = left_join_null_safe(local, offsets, ["__bucket", *by], how="inner")
    return joined.select(
        *by,
        *keys,
        "n_rows",
        (F.col("__rows_off") + F.col("__rows_in")).alias("rows_before"),
        (F.col("__keys_off") + F.col("__keys_in")).alias("keys_before"),
        "group_rows",
    )


def percent_rank_column(
    df: DataFrame, value: str, out: str, by: Sequence[str] = (), buckets: int | None = None
) -> DataFrame:
    """Add ``out`` = (lowest rank among equals - 1) / (non-null count - 1).

    Null values get null, and so does every row when the group has a single non-null value.
    """
    present = df.where(F.col(value).isNotNull())
    ranks = key_ranks(present, [value], by=by, buckets=buckets).select(
        *by,
        value,
        F.try_divide(F.col("rows_before").cast("double"), (F.col("group_rows") - F.lit(1)).cast("double")).alias(out),
    )
    return left_join_null_safe(df, ranks, [*by, value])


def average_rank_table(
    df: DataFrame, value: str, by: Sequence[str] = (), buckets: int | None = None
) -> DataFrame:
    """Per distinct non-null value: ``n_rows``, ``avg_rank`` (ties share the mean position) and
    ``group_rows`` (non-null values in the group)."""
    present = df.where(F.col(value).isNotNull())
    return key_ranks(present, [value], by=by, buckets=buckets).select(
        *by,
        value,
        "n_rows",
        (F.col("rows_before") + (F.col("n_rows") + F.lit(1)) / F.lit(2.0)).alias("avg_rank"),
        "group_rows",
    )


def row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    descending: Sequence[bool],
    out: str,
    buckets: int | None = None,
) -> DataFrame:
    """Number rows 1..n in the given order; the keys must be unique (add a tie-breaker)."""
    ranks = key_ranks(df, keys, descending, buckets=buckets)
    numbered = ranks.select(*keys, (F.col("rows_before") + F.lit(1)).cast("bigint").alias(out))
    return left_join_null_safe(df, numbered, list(keys))
