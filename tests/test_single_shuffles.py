"""Steps over large tables shuffle whole rows once."""

from __future__ import annotations

import datetime
import io
from contextlib import redirect_stdout

import pytest

from draftlens.operators.regression import Term, fit_ols
from draftlens.plans import classes as C
from draftlens.plans import seasons as S
from draftlens.plans import snaps as SN
from draftlens.plans.run import run_study
from draftlens.plans.study import StudyInputs


@pytest.fixture
def no_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def _plan(df) -> str:
    plan = io.StringIO()
    with redirect_stdout(plan):
        df.explain()
    return plan.getvalue()


def _shuffles(df) -> int:
    return _plan(df).count("Exchange hashpartitioning")


def test_current_seasons_and_their_changes_shuffle_rows_once(spark, small_dir, no_broadcast):
    typed = StudyInputs(spark, small_dir).typed_seasons()
    assert _shuffles(S.current_seasons(typed)) == 1
    assert _shuffles(S.merged_changes(typed, typed)) == 1


def test_snap_shares_shuffle_rows_once(spark, small_dir, no_broadcast):
    inputs = StudyInputs(spark, small_dir)
    assert _shuffles(SN.prepared_snaps(inputs.snap_counts)) == 1
    assert _shuffles(inputs.snap_shares()) == 1


def test_current_seasons_are_sorted_once_and_not_grouped(spark, small_dir, no_broadcast):
    inputs = StudyInputs(spark, small_dir)
    for rows in (inputs.current_seasons(), inputs.class_seasons()):
        plan = _plan(rows)
        assert plan.count("- Sort ") + plan.count(") Sort ") == 1 and "Aggregate" not in plan


def test_snaps_are_sorted_once_and_not_grouped(spark, small_dir, no_broadcast):
    inputs = StudyInputs(spark, small_dir)
    prepared = _plan(inputs.prepared_snaps())
    assert prepared.count("- Sort ") + prepared.count(") Sort ") == 1 and "Aggregate" not in prepared
    totals = inputs.snap_totals()
    shares = _plan(SN.usage_shares(spark.createDataFrame([], totals.schema)))
    assert shares.count("- Sort ") + shares.count(") Sort ") == 1 and shares.count("- Window ") == 1


def test_study_tables_are_not_sorted_into_folders(spark, small_dir, tmp_path):
    manifest = run_study(spark, small_dir, str(tmp_path), until="snaps")
    assert manifest.count() == 3
    assert not [p for p in tmp_path.rglob("*=*") if p.is_dir()]


def test_careers_and_their_snaps_are_sorted_by_what_differs_most(spark, small_dir, no_broadcast):
    inputs = StudyInputs(spark, small_dir)
    seasons = inputs.typed_seasons()
    assert "Sort [__key_hash" in _plan(S.career_value(seasons))
    shares = spark.createDataFrame(
        [("A B", "1-A.B", "RB", "off", "2015", "NFL", "off", 1.0, 1.0)],
        "player string, pbp_name string, position string, position_type string, season string, team string, "
        "snap_type string, snaps double, pct double",
    )
    chart = spark.createDataFrame([(1, 3000.0)], "pick bigint, fs_draft_value double")
    assert "SortMergeJoin [coalesce(pbp_id" in _plan(C.enrich_seasons(seasons, shares, chart, inputs.team_codes))


def test_snap_names_are_parsed_after_the_shuffle(spark, small_dir):
    before_shuffle = _plan(SN.prepared_snaps(StudyInputs(spark, small_dir).snap_counts)).split("Exchange hashpartitioning")[-1]
    assert "regexp_replace" not in before_shuffle


def test_class_seasons_are_the_current_rows_without_shuffling_their_other_columns(spark, small_dir):
    columns = "fo_master_id string, year bigint, av double, age double, notes string, updated_at timestamp_ntz"
    early, late = datetime.datetime(2015, 1, 1), datetime.datetime(2016, 1, 1)
    rows = [
        ("p1", 2014, 1.0, None, "old", early),
        ("p1", 2014, 2.0, None, "x", late), ("p1", 2014, 2.0, None, "x", late),  # an exact repeat
        ("p1", 2014, 2.0, None, "y", late), ("p1", 2014, 2.0, 25.0, None, late), ("p1", 2014, 2.0, None, None, late),
        (None, None, None, None, None, None), (None, None, None, None, None, None),
    ]
    typed = spark.createDataFrame(rows, columns)
    narrow = S.current_seasons(typed, ["fo_master_id", "av"])
    assert sorted(map(str, narrow.collect())) == sorted(map(str, S.current_seasons(typed).select("fo_master_id", "av").collect()))
    assert narrow.count() == 5
    plan = _plan(StudyInputs(spark, small_dir).class_seasons())
    assert "notes" not in plan.split("+- Project")[0] and "xxhash64" in plan


def test_leverage_needs_no_loops_over_the_design(spark):
    rows = [(float(i % 5 + i), float(i), "abc"[i % 3], "xyz"[i % 4 % 3]) for i in range(24)]
    df = spark.createDataFrame(rows, "y double, v double, team string, author string")
    fit = fit_ols(df, "y", [Term.intercept(), Term.numeric("v"), Term.factor("team", "a"), Term.factor("author", "x")])
    scored = fit.augment(df)
    assert "lambda" not in _plan(scored)
    assert sum(r.hat for r in scored.collect()) == pytest.approx(fit.rank)


def test_grade_rows_are_not_shuffled_for_team_medians(spark, small_dir, no_broadcast):
    joins = [line for line in _plan(StudyInputs(spark, small_dir).prepared_grades()).splitlines() if "SortMergeJoin" in line]
    assert joins and not any("team" in line for line in joins)
