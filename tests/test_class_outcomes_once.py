"""Class outcomes with career value counted once per player: a built example and a brute-force check."""

from __future__ import annotations

import math

import pytest

from conftest import data_dirs, rows_of
from draftlens.plans import classes as C
from draftlens.plans.study import StudyInputs


def _enriched_rows(spark, rows):
    cols = ", ".join(
        f"{c} {'string' if c in ('fo_master_id', 'drafted_by', 'team', 'team_name', 'pos2', 'pick') else 'double'}"
        for c in C.ENRICHED_COLUMNS
    )
    return spark.createDataFrame([tuple(r.get(c) for c in C.ENRICHED_COLUMNS) for r in rows], cols)


def test_career_value_counts_once_per_player(spark):
    base = {"drafted_by": "T", "yr": 2012.0, "av": 1.0}
    rows = [
        {**base, "fo_master_id": "p1", "year": 2012.0, "car_av": 10.0},
        {**base, "fo_master_id": "p1", "year": 2013.0, "car_av": 10.0},
        {**base, "fo_master_id": "p1", "year": 2013.0, "car_av": 10.0},  # repeated by two snap matches
        {**base, "fo_master_id": "p2", "year": 2012.0, "car_av": None},
        {**base, "drafted_by": None, "fo_master_id": "p3", "year": 2014.0, "car_av": 4.0},
    ]
    df = _enriched_rows(spark, rows)
    per_season = {(r.drafted_by, r.yr): r.car_av for r in C.class_outcomes(df).collect()}
    once = {(r.drafted_by, r.yr): r for r in C.class_outcomes_once_per_player(df).collect()}
    assert per_season[("T", 2012.0)] == 30.0
    assert once[("T", 2012.0)].car_av == 10.0
    assert once[(None, 2012.0)].car_av == 4.0
    assert once[("T", 2012.0)].n_picks == 2 and once[("T", 2012.0)].av == 4.0


@pytest.mark.parametrize("folder", data_dirs())
def test_matches_brute_force(spark, folder):
    enriched = StudyInputs(spark, folder).enriched_seasons()
    got = C.class_outcomes_once_per_player(enriched)
    pdf = enriched.select("drafted_by", "yr", "fo_master_id", "car_av").toPandas()
    expected = {}
    for (team, yr, _player), group in pdf.groupby(["drafted_by", "yr", "fo_master_id"], dropna=False):
        values = [v for v in group["car_av"] if v is not None and not math.isnan(v)]
        key = (None if team is None or team != team else team, None if yr != yr else yr)
        expected[key] = expected.get(key, 0.0) + (max(values) if values else 0.0)
    assert len(expected) == got.count()
    for r in got.collect():
        assert r.car_av == pytest.approx(expected[(r.drafted_by, r.yr)], rel=1e-9, abs=1e-9)
    other = [c for c in C.CLASS_COLUMNS if c != "car_av"]
    assert rows_of(got.select(*other)) == rows_of(C.class_outcomes(enriched).select(*other))
