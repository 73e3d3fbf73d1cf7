"""Lookup maps built from pairs, and the colours of the charts."""

from __future__ import annotations

from conftest import data_dirs
from draftlens.operators.aggregates import lookup_map
from draftlens.plans import jobs


def _by_hand(pairs):
    values = {}
    for key, value in pairs:
        if key is not None:
            values.setdefault(key, set()).update({value} - {None})
    return {k: min(v, default=None) for k, v in values.items()}, {k: sorted(v) for k, v in values.items() if len(v) > 1}


def test_conflicts_and_missing_values(spark):
    # Made-up pairs: a repeat, a conflict in case, a missing value beside a known one and alone, and a missing key.
    pairs = [("a", "#b"), ("a", "#b"), ("b", "#c"), ("b", "#C"), ("b", "#d"), ("c", None), ("c", "#e"), ("d", None), (None, "#f"), ("a ", "\U0001f600"), ("a ", "\uffee")]
    for rows in (pairs, pairs[::-1], pairs[:3], []):
        frame = spark.createDataFrame(rows, "team string, color string").repartition(3)
        (row,) = lookup_map(frame, "team", "color").collect()
        assert (row.lookup, row.conflicts) == _by_hand(rows)


def test_chart_colors_cover_every_graded_team(spark):
    for folder in data_dirs():
        (row,) = jobs.run_chart_color_map(spark, folder).collect()
        pairs = [tuple(r) for r in jobs.run_prepare_grades(spark, folder).select("team", "primary").collect()]
        assert (row.colors, row.conflicts) == _by_hand([*pairs, ("Average Football Team", "#000000")])
