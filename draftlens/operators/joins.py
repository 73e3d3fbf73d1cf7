"""Left equi-joins in which missing keys match each other."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join_null_safe(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str] | Mapping[str, str],
    how: str = "left",
    suffix: str = "_y",
) -> DataFrame:
    """Join on equal keys where null matches null, keeping the left key columns only.

    ``on`` is a list of shared names or a mapping from left names to right names. Right-hand
    non-key columns whose names clash with left columns get ``suffix``.
    """
    pairs = list(on.items()) if isinstance(on, Mapping) else [(k, k) for k in on]
    if not pairs:
        raise ValueError("a join needs at least one key")
    right_keys = {r for _, r in pairs}
    aliases = {}
    renamed = right
    for name in right.columns:
        if name in right_keys:
            aliases[name] = f"__rk_{len(aliases)}"
        elif name in left.columns:
            aliases[name] = name + suffix
    renamed = right.withColumnsRenamed(aliases) if aliases else right
    cond = None
    for lkey, rkey in pairs:
        term = left[lkey].eqNullSafe(renamed[aliases.get(rkey, rkey)])
        cond = term if cond is None else cond & term
    joined = left.join(renamed, cond, how)
    drop = [aliases[r] for _, r in pairs]
    return joined.drop(*drop)


def natural_join(left: DataFrame, right: DataFrame, how: str = "left") -> DataFrame:
    """Left join on every shared column name, null matching null; an error if none is shared."""
    shared = [c for c in left.columns if c in right.columns]
    if not shared:
        raise ValueError("the tables share no column name")
    return left_join_null_safe(left, right, shared, how)
