"""Generic table operations and file scans, on small tables built here (with nulls and repeats)."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from conftest import rows_of
from draftlens.operators import tables as TB
from draftlens.sources.html_tables import cell, page_table_rows


@pytest.fixture(scope="module")
def usage(spark):
    return spark.createDataFrame(
        [
            ("A", "2015", "off", 10.0, "NA"),
            ("A", "2015", "def", None, "x"),
            ("B", "2015", "off", 7.0, None),
            ("B", None, "st", 3.0, "NA"),
            ("C", "2016", "off", 0.0, "y"),
        ],
        "player string, season string, unit string, snaps double, note string",
    )


def test_select_by_pattern_ignores_case(usage):
    assert TB.select_by_pattern(usage.withColumnRenamed("snaps", "Off_Snaps"), contains="SNAP").columns == ["Off_Snaps"]
    assert TB.select_by_pattern(usage, starts_with="s", drop=True).columns == ["player", "unit", "note"]


def test_select_complete_drops_columns_with_a_blank(usage):
    assert TB.select_complete(usage).columns == ["player", "unit"]


def test_sentinel_to_null_touches_text_only(usage):
    out = TB.sentinel_to_null(usage)
    assert out.where(F.col("note").isNull()).count() == 3
    assert out.schema["snaps"].dataType == usage.schema["snaps"].dataType


def test_map_columns_applies_to_listed_columns(usage):
    out = TB.map_columns(usage, lambda c: F.upper(c), ["unit"])
    assert sorted(r.unit for r in out.collect()) == ["DEF", "OFF", "OFF", "OFF", "ST"]


def test_if_else_keeps_missing_tests_missing(spark):
    df = spark.createDataFrame([(1,), (None,), (-1,)], "x int")
    out = df.select(TB.if_else(F.col("x") > 0, F.lit("pos"), F.lit("neg")).alias("s"))
    assert sorted(out.collect(), key=lambda r: str(r.s)) == sorted(
        [("pos",), (None,), ("neg",)], key=lambda r: str(r[0])
    )


def test_scalar_rules(spark):
    df = spark.createDataFrame([(float("nan"),), (float("inf"),), (2.0,), (None,), (300.0,)], "x double")
    out = df.select(
        TB.replace_non_finite(F.col("x"), F.lit(-1.0)).alias("finite"),
        TB.censor_range(F.col("x"), 0, 250).alias("censored"),
        TB.concat_labels(F.lit("v"), F.col("x")).alias("label"),
    ).collect()
    assert sorted(str(r.finite) for r in out) == sorted(["-1.0", "-1.0", "2.0", "None", "300.0"])
    assert sorted(str(r.censored) for r in out) == sorted(["None", "None", "2.0", "None", "None"])
    assert "v NA" in {r.label for r in out}
    fmt = spark.range(1).select(
        TB.percent_text(F.lit(0.256)).alias("p"), TB.comma_text(F.lit(12345.6)).alias("c")
    ).first()
    assert (fmt.p, fmt.c) == ("26%", "12,346")


def test_pivot_then_unpivot_round_trip(usage):
    clean = usage.where(F.col("season").isNotNull())
    wide = TB.pivot_wide(clean, ["player", "season"], "unit", "snaps", ["off", "def", "st"])
    assert wide.columns == ["player", "season", "off", "def", "st"]
    long = TB.unpivot_except(wide, ["player", "season"], "unit", "snaps")
    assert long.count() == 3 * wide.count()  # missing cells are kept
    back = long.join(clean.select("player", "season", "unit"), ["player", "season", "unit"], "left_semi")
    assert rows_of(back.select("player", "season", "unit", "snaps")) == rows_of(
        clean.select("player", "season", "unit", "snaps")
    )


def test_pivot_wide_refuses_two_rows_for_one_cell(usage):
    doubled = usage.unionByName(usage.limit(1))
    with pytest.raises(PySparkException):
        TB.pivot_wide(doubled, ["player", "season"], "unit", "snaps").collect()


def test_unpivot_prefix_drops_missing(spark):
    wide = spark.createDataFrame([(1, 3.0, None, "z"), (2, 2.0, 1.0, "w")], "row int, Value double, value_2 double, other string")
    out = TB.unpivot_prefix(wide, ["row"], "value", "col", "v")
    assert rows_of(out) == [(1, "Value", 3.0), (2, "Value", 2.0), (2, "value_2", 1.0)]


def test_union_and_append_summary(usage):
    summary = usage.groupBy().agg(F.sum("snaps").alias("snaps"))
    out = TB.append_summary(usage, summary, {"player": "All"})
    assert out.count() == 6
    assert out.where(F.col("player") == "All").first().snaps == 20.0


def test_levels(spark):
    df = spark.createDataFrame(
        [("x", "d2", 3.0), ("y", "d1", 1.0), ("z", None, 0.5), ("y", "d1", 5.0), ("w", "d1", 2.0)],
        "team string, division string, med double",
    )
    by_keys = TB.levels_by_keys(df, "team", ["division", "med"])
    assert [r.team for r in by_keys.orderBy("level").collect()] == ["y", "w", "x", "z"]
    by_value = TB.levels_by_value(df, "team", "med")
    assert [r.team for r in by_value.orderBy("level").collect()] == ["z", "w", "x", "y"]
    base = TB.levels_baseline(df, "team", "x")
    assert [r.team for r in base.orderBy("level").collect()] == ["x", "w", "y", "z"]
    with pytest.raises(ValueError):
        TB.levels_baseline(df, "team", "absent")


def test_top_with_ties_keeps_ties_and_null_groups(spark):
    df = spark.createDataFrame(
        [("t", 5, "a"), ("t", 5, "b"), ("t", 1, "c"), (None, 2, "d"), (None, 2, "e"), ("u", None, "f")],
        "team string, snaps int, player string",
    )
    out = TB.top_with_ties(df, ["team"], "snaps")
    assert sorted(r.player for r in out.collect()) == ["a", "b", "d", "e"]


def test_sort_desc_puts_missing_last(spark):
    df = spark.createDataFrame([(1, None), (2, 3.0), (3, 3.0), (4, 9.0)], "id int, v double")
    assert [r.id for r in TB.sort_desc(df, "v", "id").collect()] == [4, 2, 3, 1]


def test_flag_cohorts(spark):
    df = spark.createDataFrame([("A", 2012), ("A", 2013), ("B", 2012)], "team string, yr int")
    cohorts = {"early": [("A", 2012), ("B", 2012)], "late": [("A", 2013)]}
    flagged = TB.flag_cohorts(df, cohorts, ["team", "yr"])
    assert rows_of(flagged) == [("A", 2012, "early"), ("A", 2013, "late"), ("B", 2012, "early")]
    kept = TB.flag_cohorts(df, {"early": [("A", 2012)]}, ["team", "yr"], keep_only=True)
    assert kept.count() == 1


def test_weight_schedule(spark):
    w = TB.weight_schedule(spark).orderBy("rank").collect()
    assert len(w) == 21
    assert (w[0].weight, w[1].weight, w[-1].weight) == (1.0, 0.95, 0.0)


def test_hot_key_keeps_every_row(spark):
    # One team holds a third of the rows; results must stay whole, ties included.
    rows = [("hot", i % 50, f"p{i}") for i in range(3000)] + [(f"t{i % 40}", i % 7, f"q{i}") for i in range(6000)]
    df = spark.createDataFrame(rows, "team string, snaps int, player string").repartition(8)
    tops = TB.top_with_ties(df, ["team"], "snaps")
    assert tops.where(F.col("team") == "hot").count() == 60
    assert tops.where(F.col("team") != "hot").count() == sum(
        1 for t, s, _ in rows if t != "hot" and s == max(x for u, x, _ in rows if u == t)
    )
    levels = TB.levels_by_value(df, "team", "snaps")
    assert levels.count() == 41 and levels.select(F.max("level")).first()[0] == 41
