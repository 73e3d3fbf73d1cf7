"""Reports that follow from other tables of the study, worked out again with pandas from those tables."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from draftlens.plans import jobs
from draftlens.plans import model as M
from draftlens.plans import snaps as SN
from draftlens.plans.study import StudyInputs


def _pandas(df) -> pd.DataFrame:
    return pd.DataFrame([r.asDict() for r in df.collect()], columns=df.columns)


def _rows(frame: pd.DataFrame) -> list[tuple]:
    plain = lambda v: None if v is None or v != v else round(float(v), 6) if isinstance(v, (float, np.floating)) else v
    return sorted((tuple(plain(v) for v in r) for r in frame.itertuples(index=False)), key=str)


@pytest.fixture(scope="module")
def inputs(spark, small_dir):
    return StudyInputs(spark, small_dir)


@pytest.fixture(scope="module")
def totals(inputs):
    return _pandas(inputs.snap_totals())


def test_snap_counts_in_long_form(spark, small_dir, totals):
    rows = [
        (t.season, t.team, t.pbp_name, t.position, unit, metric, getattr(t, f"{unit}_snap" + {"snaps": "s", "pct": "_pct"}[metric]))
        for t in totals.itertuples() for unit in ("off", "def", "st") for metric in ("snaps", "pct")
    ]
    got = _pandas(jobs.run_snap_unit_long(spark, small_dir))
    expected = pd.DataFrame(rows, columns=got.columns)
    expected["value"] = expected["value"].astype(float)
    assert len(got) == 6 * len(totals) and _rows(got) == _rows(expected)


def test_repaired_and_missing_shares(spark, small_dir, inputs, totals):
    key = ["season", "team", "pbp_name", "position", "off_snaps", "def_snaps", "st_snaps"]
    both = _pandas(inputs.prepared_snaps()).merge(totals, on=key, suffixes=("", "_after"))
    counts: dict = {}
    for row in both.to_dict("records"):
        for unit in ("off", "def", "st"):
            if row[f"{unit}_snap_pct"] == 0 and row[f"{unit}_snaps"] > 0:
                found = counts.setdefault((row["team"], row["season"], unit), [0, 0])
                found[pd.isna(row[f"{unit}_snap_pct_after"])] += 1
    got = {(r.team, r.season, r.unit): [r.repaired, r.left_missing] for r in jobs.run_snap_share_repairs(spark, small_dir).collect()}
    assert got == counts and counts


def test_snap_careers(spark, small_dir, inputs):
    league = _pandas(SN.usage_shares(inputs.snap_totals()).where("team = 'NFL'"))
    rows = []
    for key, group in league.groupby(["pbp_name", "player", "position", "snap_type"], dropna=False):
        whole, seasons = group[group.season == "All"], group[group.season != "All"]
        if len(whole):
            best = seasons.sort_values(["snaps", "season"], ascending=[False, True]).season.iloc[:1]
            rows.append((*key, whole.snaps.iloc[0], len(seasons), *best))
    got = _pandas(jobs.run_player_snap_career(spark, small_dir))
    assert _rows(got) == _rows(pd.DataFrame(rows, columns=got.columns)) and rows


def test_approximate_quantiles_stay_within_their_error(spark, small_dir, inputs):
    grades = _pandas(inputs.loaded_grades().select("team", "number")).dropna(subset=["number"])
    got = jobs.run_approx_grade_quantiles(spark, small_dir).collect()
    assert {r.team: r.n for r in got} == grades.groupby("team", dropna=False).size().to_dict()
    values = _pandas(jobs.run_career_value(spark, small_dir)).dropna(subset=["car_av"]).groupby("fo_master_id").car_av.max()
    checks = [(grades[grades.team == r.team].number, p, q, r.n) for r in got for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75))]
    checks += [(values, r.p, r.value, r.n) for r in jobs.run_approx_career_value_deciles(spark, small_dir).collect()]
    for exact, p, value, n in checks:
        assert len(exact) == n
        assert (exact < value).sum() - 1 - 0.01 * n <= p * n <= (exact <= value).sum() + 1 + 0.01 * n


def test_grader_bias(spark, small_dir):
    rows = _pandas(jobs.run_consensus_grades(spark, small_dir))
    consensus = rows[rows.author == "Median"].set_index(["year", "team"]).number
    others = rows[(rows.author != "Median") & rows.number.notna()].copy()
    others["diff"] = [n - consensus[y, t] for n, y, t in zip(others.number, others.year, others.team)]
    expected = [(a, len(g), g["diff"].mean(), g["diff"].abs().mean(), (g["diff"] > 0).mean()) for a, g in others.groupby("author", dropna=False)]
    got = _pandas(jobs.run_grader_bias(spark, small_dir))
    assert _rows(got) == _rows(pd.DataFrame(expected, columns=got.columns))


def test_completeness_of_each_tab(spark, small_dir, inputs):
    typed = _pandas(inputs.typed_seasons())
    expected = {
        (tab, column): (len(group), int(group[column].notna().sum())) for tab, group in typed.groupby("tab", dropna=False) for column in typed.columns
    }
    got = jobs.run_season_field_completeness(spark, small_dir).collect()
    assert {(r.tab, r.column): (r.n, r.filled) for r in got} == expected
    assert all(r.complete == (r.n == r.filled) for r in got)


def test_value_by_pick(spark, small_dir):
    seasons = _pandas(jobs.run_enrich_seasons(spark, small_dir)).dropna(subset=["pick"])
    expected = [
        (pick, g.fo_master_id.nunique(), len(g), g.av.mean(), g.drop_duplicates("fo_master_id").car_av.mean(), g.fs_draft_value.max())
        for pick, g in seasons.groupby("pick")
    ]
    got = _pandas(jobs.run_pick_value_vs_av(spark, small_dir))
    assert _rows(got.astype(float)) == _rows(pd.DataFrame(expected, columns=got.columns).astype(float))


def test_fitted_trend_and_cohorts(spark):
    # Made-up scores: two fitted values are out of range and one actual value is missing.
    rng = np.random.default_rng(2)
    rows = [(f"t{i % 9}", 2012 + i % 3, float(x), float(2 * x + e)) for i, (x, e) in enumerate(zip(rng.uniform(0, 250, 90), rng.normal(0, 9, 90)))]
    odd = [("t0", 2012, -1.0, 500.0), ("t1", 2012, 250.5, -500.0), ("t2", 2012, 9.0, None)]
    scores = spark.createDataFrame(rows + odd, "drafted_by string, yr bigint, fitted double, av double")
    x, y = np.array([r[2:] for r in rows]).T
    slope, intercept = np.polyfit(x, y, 1)
    line = M.fitted_vs_actual_trend(scores).first()
    assert tuple(line) == (90, pytest.approx(slope), pytest.approx(intercept), pytest.approx(np.corrcoef(x, y)[0, 1] ** 2))

    classes = scores.where(F.col("av").isNotNull()).withColumn("pick_val", F.hash("drafted_by", "yr").cast("double"))
    by_class = _pandas(classes).groupby(["drafted_by", "yr"]).agg({"av": "max", "pick_val": "max"})
    low = by_class[by_class.av < by_class.av.median()].sort_values("pick_val", ascending=False).index[:2]
    chosen = {"best_class": [by_class.av.idxmax()], "low_return": list(low)}
    assert M.default_cohorts(classes) == chosen
    frame = _pandas(scores)
    for r in M.cohort_extent(scores, {**chosen, "nobody": [("t99", 2012)]}).collect():
        mine = frame[[(t, yr) in chosen[r.cohort] for t, yr in zip(frame.drafted_by, frame.yr)]]
        assert tuple(r)[1:] == (len(mine), mine.fitted.min(), mine.fitted.max(), mine.av.min(), mine.av.max())
