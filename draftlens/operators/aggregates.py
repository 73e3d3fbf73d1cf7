"""Aggregations with the study's missing-value rules.

* Sums skip missing values and give 0 when all are missing.
* Distinct counts treat a missing value as one more value.
* Strict sums are missing as soon as one term is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sum_or_zero(col: Column | str) -> Column:
    """Sum skipping nulls, 0 when every value is missing; keeps the column's numeric type."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.sum(c), F.lit(0))


def sum_skip_null(col: str) -> Column:
    """``sum_or_zero`` of a named column, under the same name."""
    return sum_or_zero(col).alias(col)


def count_distinct_with_null(*cols: str) -> Column:
    """Exact distinct count in which a missing value counts as one value."""
    return F.count_distinct(F.struct(*[F.col(c) for c in cols]))


def strict_sum(expr: Column) -> Column:
    """Sum that is missing if any term is missing."""
    return F.when(F.count(expr) == F.count(F.lit(1)), F.sum(expr))


def group_keys_except(df: DataFrame, excluded: Sequence[str]) -> list[str]:
    """Every column of ``df`` not listed, in table order."""
    return [c for c in df.columns if c not in set(excluded)]


def medians_except(df: DataFrame, excluded: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Exact medians of ``measures``, grouping by every column that is neither excluded nor measured."""
    keys = group_keys_except(df, list(excluded) + list(measures))
    return df.groupBy(*keys).agg(*[F.median(m).alias(m) for m in measures])


def sum_matching(df: DataFrame, keys: Sequence[str], exclude_substring: str) -> DataFrame:
    """Sum, per group, every non-key column whose name lacks ``exclude_substring``."""
    cols = [c for c in df.columns if c not in keys and exclude_substring not in c]
    return df.groupBy(*keys).agg(*[sum_skip_null(c) for c in cols])


def mean_labelled(
    df: DataFrame, by: Sequence[str], measures: Sequence[str], labels: dict[str, str]
) -> DataFrame:
    """Means of ``measures`` per group, with constant label columns added in front."""
    out = df.groupBy(*by).agg(*[F.avg(m).alias(m) for m in measures])
    return out.select(*[F.lit(v).alias(k) for k, v in labels.items()], *out.columns)


def lookup_map(pairs: DataFrame, key: str, value: str, out: str = "lookup", conflicts: str = "conflicts") -> DataFrame:
    """One row with a map from each key to its value, and a map of the keys that have several values.

    A key with different values gets the smallest in code-point order, and ``conflicts`` maps it to all of them
    in that order. Missing values count only for keys without any other. Rows without a key are left out,
    as a map cannot hold them. The maps are as large as the number of distinct keys, so this is for lookups
    that every reader holds as a whole. No rows give two empty maps.
    """
    keyed = pairs.where(F.col(key).isNotNull()).select(F.col(key).alias("key"), F.col(value).alias("value")).distinct()
    per_key = keyed.groupBy("key").agg(F.sort_array(F.collect_set("value")).alias("values"))
    entry = F.struct("key", F.try_element_at("values", F.lit(1)).alias("value"))
    several = F.when(F.size("values") > 1, F.struct("key", "values"))
    return per_key.agg(F.map_from_entries(F.collect_list(entry)).alias(out), F.map_from_entries(F.collect_list(several)).alias(conflicts))


def correlation(x: str, y: str) -> Column:
    """Pearson correlation of two columns without missing values; null where either is constant."""
    return F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
