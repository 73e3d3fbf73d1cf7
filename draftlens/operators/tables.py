"""Generic table operations: column selection, per-column maps, pivots and melts, category orders,
top rows with ties, cohort flags, labelled summaries and text labels.

The study's jobs use the same rules inline; these functions give them a name so that other tables
can be treated alike. Every function returns a lazy DataFrame or Column, except where noted: the
checks that need a count (``select_complete``) run one aggregate whose result is a
single row.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from draftlens.operators.joins import left_join_null_safe
from draftlens.operators.ranking import row_numbers

# Distinct keys above which a lookup is refused as a map column (it would be copied to every task).


# Column selection --------------------------------------------------------------------------------

def select_by_pattern(
    df: DataFrame, contains: str | None = None, starts_with: str | None = None, drop: bool = False
) -> DataFrame:
    """Keep (or, with ``drop``, remove) the columns whose name contains or starts with a text,
    ignoring case. With both tests given, a column must pass both."""
    def hit(name: str) -> bool:
        low = name.lower()
        ok = True
        if contains is not None:
            ok = ok and contains.lower() in low
        if starts_with is not None:
            ok = ok and low.startswith(starts_with.lower())
        return ok

    cols = [c for c in df.columns if hit(c) != drop]
    return df.select(*cols)


def complete_columns(df: DataFrame) -> list[str]:
    """Names of the columns that hold no missing value, from one aggregate over the table."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(df.columns)]).first()
    return [c for i, c in enumerate(df.columns) if counts[f"__n{i}"] == 0]


def select_complete(df: DataFrame) -> DataFrame:
    """Keep only the columns with no missing value; one blank cell drops a whole column."""
    return df.select(*complete_columns(df))


def map_columns(df: DataFrame, fn: Callable[[Column], Column], cols: Sequence[str] | None = None) -> DataFrame:
    """Apply one column expression to the listed columns (all when ``cols`` is None)."""
    names = df.columns if cols is None else list(cols)
    return df.withColumns({c: fn(F.col(c)) for c in names})


def sentinel_to_null(df: DataFrame, sentinel: str = "NA") -> DataFrame:
    """Turn the text ``sentinel`` into a missing value in every text column; others are untouched."""
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return map_columns(df, lambda c: F.nullif(c, F.lit(sentinel)), text)


# Scalar rules -------------------------------------------------------------------------------------

def if_else(test: Column, yes: Column, no: Column) -> Column:
    """Two-way choice in which a missing test gives a missing result (no ``otherwise``)."""
    return F.when(test, yes).when(~test, no)


def replace_non_finite(col: Column, fallback: Column) -> Column:
    """``fallback`` where ``col`` is NaN or infinite; missing stays missing."""
    bad = F.isnan(col) | (F.abs(col) == F.lit(float("inf")))
    return F.when(bad, fallback).otherwise(col)


def censor_range(col: Column, lo: float, hi: float) -> Column:
    """The value where it lies within ``[lo, hi]``, else missing."""
    return F.when(col.between(lo, hi), col)


def concat_labels(*parts: Column | str, sep: str = " ") -> Column:
    """Join parts into one label; a missing part prints as ``NA`` instead of vanishing."""
    cols = [F.coalesce((F.col(p) if isinstance(p, str) else p).cast("string"), F.lit("NA")) for p in parts]
    return F.concat_ws(sep, *cols)


def percent_text(col: Column, digits: int = 0) -> Column:
    """A fraction as percent text with fixed digits and thousands separators: 0.256 -> ``26%``."""
    return F.concat(F.format_number(col * F.lit(100.0), digits), F.lit("%"))


def comma_text(col: Column, digits: int = 0) -> Column:
    """A number as text with thousands separators and fixed digits: 12345.6 -> ``12,346``."""
    return F.format_number(col, digits)


# Reshaping ----------------------------------------------------------------------------------------

def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Stack tables by column name, keeping duplicates; columns absent from a table are missing."""
    if not dfs:
        raise ValueError("nothing to stack")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def append_summary(df: DataFrame, summary: DataFrame, labels: Mapping[str, object] | None = None) -> DataFrame:
    """Stack ``df`` with its own aggregate, the aggregate carrying constant ``labels``."""
    labelled = summary.withColumns({k: F.lit(v) for k, v in (labels or {}).items()})
    return union_by_name(df, labelled)


def _common_value_type(df: DataFrame, cols: Sequence[str]) -> str:
    numeric = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
    types = [df.schema[c].dataType for c in cols]
    if all(isinstance(t, numeric) for t in types):
        return "double"
    return "string"


def unpivot_except(df: DataFrame, ids: Sequence[str], key: str = "key", value: str = "value") -> DataFrame:
    """Melt every non-id column into ``(key, value)`` rows, keeping missing values.

    Values share one type: double when all melted columns are numeric, else text.
    """
    cols = [c for c in df.columns if c not in set(ids)]
    kind = _common_value_type(df, cols)
    typed = df.select(*ids, *[F.col(c).cast(kind).alias(c) for c in cols])
    return typed.unpivot(list(ids), cols, key, value)


def unpivot_prefix(
    df: DataFrame, ids: Sequence[str], prefix: str, key: str = "key", value: str = "value"
) -> DataFrame:
    """Melt the columns whose name starts with ``prefix`` (any case) and drop missing values."""
    cols = [c for c in df.columns if c.lower().startswith(prefix.lower()) and c not in set(ids)]
    if not cols:
        raise ValueError(f"no column starts with {prefix!r}")
    kind = _common_value_type(df, cols)
    typed = df.select(*ids, *[F.col(c).cast(kind).alias(c) for c in cols])
    return typed.unpivot(list(ids), cols, key, value).where(F.col(value).isNotNull())


def pivot_wide(
    df: DataFrame, ids: Sequence[str], key: str, value: str, values: Sequence[object] | None = None
) -> DataFrame:
    """Spread ``key`` into one column per value holding ``value``; absent cells are missing.

    A cell fed by two rows is an error raised by the task that meets it, so a duplicate key is never
    silently merged. Give ``values`` when they are known: otherwise Spark runs one more job to find
    them (bounded by ``spark.sql.pivotMaxValues``).
    """
    grouped = df.groupBy(*ids)
    pivoted = (grouped.pivot(key, list(values)) if values is not None else grouped.pivot(key)).agg(
        F.max(value).alias("v"), F.count(F.lit(1)).alias("n")
    )
    spread = [c[: -len("_v")] for c in pivoted.columns if c.endswith("_v") and c not in ids]
    return pivoted.select(
        *ids,
        *[
            F.when(
                F.col(f"`{k}_n`") > 1,
                F.raise_error(F.lit(f"pivot_wide: two rows for one cell of {k}")),
            )
            .otherwise(F.col(f"`{k}_v`"))
            .alias(k)
            for k in spread
        ],
    )


# Category orders ----------------------------------------------------------------------------------

def levels_by_keys(df: DataFrame, col: str, keys: Sequence[str], out: str = "level") -> DataFrame:
    """Number the distinct values of ``col`` by their first appearance when rows are sorted by
    ``keys`` (missing keys last); ties fall back to the value itself."""
    flags = [F.col(k).isNull().alias(f"__null_{i}") for i, k in enumerate(keys)]
    firsts = df.groupBy(col).agg(
        F.min(F.struct(*[x for i, k in enumerate(keys) for x in (flags[i], F.col(k).alias(f"__k_{i}"))])).alias("__first")
    )
    order = [f"__first.{n}" for i in range(len(keys)) for n in (f"__null_{i}", f"__k_{i}")]
    flat = firsts.select(col, *[F.col(o).alias(o.replace(".", "_")) for o in order])
    sort_cols = [o.replace(".", "_") for o in order] + [col]
    numbered = row_numbers(flat, sort_cols, [False] * len(sort_cols), out)
    return numbered.select(col, out)


def levels_by_value(df: DataFrame, col: str, value: str, out: str = "level") -> DataFrame:
    """Number the distinct values of ``col`` by the mean of ``value`` (ascending, ties by name)."""
    means = df.groupBy(col).agg(F.avg(value).alias("__mean"))
    return row_numbers(means, ["__mean", col], [False, False], out).select(col, "__mean", out)


def levels_baseline(df: DataFrame, col: str, ref: str, out: str = "level") -> DataFrame:
    """The observed values of ``col`` in sorted order with ``ref`` moved to the front (level 1).

    Raises when ``ref`` does not occur, as a baseline that is absent would silently change the
    meaning of every other level.
    """
    distinct = df.where(F.col(col).isNotNull()).select(col).distinct()
    if distinct.where(F.col(col) == F.lit(ref)).limit(1).count() == 0:
        raise ValueError(f"baseline level {ref!r} does not occur in {col}")
    keyed = distinct.withColumn("__not_ref", F.col(col) != F.lit(ref))
    return row_numbers(keyed, ["__not_ref", col], [False, False], out).select(col, out)


# Rows ---------------------------------------------------------------------------------------------

def sort_desc(df: DataFrame, col: str, *tie_keys: str) -> DataFrame:
    """Sort by ``col`` descending with missing values last, then by the tie keys ascending."""
    return df.orderBy(F.desc_nulls_last(col), *[F.asc_nulls_last(k) for k in tie_keys])


def top_with_ties(df: DataFrame, by: Sequence[str], col: str) -> DataFrame:
    """Rows equal to their group's largest ``col``, all of them when several tie.

    The group maxima are an aggregate joined back (null keys match), so a very large group is a
    partial aggregate plus a join rather than one window task.
    """
    tops = df.groupBy(*by).agg(F.max(col).alias("__top"))
    joined = left_join_null_safe(df, tops, list(by), how="inner")
    return joined.where(F.col(col) == F.col("__top")).drop("__top")


def flag_cohorts(
    df: DataFrame,
    cohorts: Mapping[str, Sequence[tuple]],
    keys: Sequence[str],
    out: str = "cohort",
    keep_only: bool = False,
) -> DataFrame:
    """Label rows whose ``keys`` equal one of the listed tuples with their cohort's name.

    The listed pairs become a small table that is joined, so a long list costs a lookup per row, not
    a long OR expression. A row in two cohorts appears once per
    cohort. With ``keep_only`` the unlisted rows are dropped.
    """
    spark = df.sparkSession
    fields = [T.StructField(out, T.StringType())] + [
        T.StructField(k, df.schema[k].dataType) for k in keys
    ]
    rows = [(name, *key) for name, members in cohorts.items() for key in members]
    table = spark.createDataFrame(rows, T.StructType(fields))
    return left_join_null_safe(df, table, list(keys), how="inner" if keep_only else "left")


def weight_schedule(spark, ranks: int = 21, start: float = 1.0, end: float = 0.0):
    """Ranks 1..``ranks`` with weights falling evenly from ``start`` to ``end``."""
    step = (start - end) / (ranks - 1)
    return spark.range(1, ranks + 1).select(
        F.col("id").cast("int").alias("rank"),
        F.bround(F.lit(start) - (F.col("id") - F.lit(1)) * F.lit(step), 10).alias("weight"),
    )
