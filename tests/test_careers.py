"""Namesakes, split seasons and young classes on small invented tables."""

from __future__ import annotations

import pytest

from draftlens.plans import careers as CA

CODES = [("OTT", "Mill Town Otters"), ("OTR", "Mill Town Otters"), ("HER", "Far Side Herons"), ("2TM", None), ("???", None)]
TEAMS = [("Mill Town Otters", "PFL"), ("Far Side Herons", "PFL"), ("Hill Geese", "Other")]


@pytest.fixture(scope="module")
def codes(spark):
    return spark.createDataFrame(CODES, "team string, team_name string")


def test_namesakes_are_told_apart_by_team(spark, codes):
    current = spark.createDataFrame(
        [
            ("a", "1-A.Otter", "WR", 2015, "OTR"), ("b", "1-A.Otter", "WR", 2015, "HER"), ("a", "1-A.Otter", "WR", 2015, "OTR"),
            ("c", "2-C.Heron", "QB", 2015, "HER"), ("d", "3-D.Goose", "LB", 2015, "2TM"), ("e", "3-D.Goose", "LB", 2015, "2TM"),
            (None, "4-F.Swan", "LB", 2015, "HER"), ("g", None, "LB", 2015, "HER"),
        ],
        "fo_master_id string, pbp_id string, pos2 string, year bigint, team string",
    )
    snaps = spark.createDataFrame(
        [
            ("2015", "1-A.Otter", "OTT", "WR"), ("2015", "1-A.Otter", "OTT", "WR"), ("2015", "1-A.Otter", "HER", "WR"),
            ("2015", "1-A.Otter", "2TM", "WR"), ("2015", "2-C.Heron", "OTT", "QB"), ("2015", "3-D.Goose", "???", "LB"),
            ("2016", "2-C.Heron", "HER", "QB"), ("2015", "4-F.Swan", "HER", "LB"), ("late", None, "HER", "LB"),
        ],
        "season string, player string, team string, position string",
    )
    rows = CA.link_snap_players(current, snaps, codes).collect()
    assert {(r.season, r.player, r.team): (r.fo_master_id, r.link, r.n_candidates) for r in rows} == {
        ("2015", "1-A.Otter", "OTT"): ("a", "team", 2),  # a former code of the same team
        ("2015", "1-A.Otter", "HER"): ("b", "team", 2),
        ("2015", "1-A.Otter", "2TM"): (None, "ambiguous", 2),
        ("2015", "2-C.Heron", "OTT"): ("c", "single", 1),
        ("2015", "3-D.Goose", "???"): (None, "ambiguous", 2),  # codes without a name never match
        ("2016", "2-C.Heron", "HER"): (None, "none", 0),
        ("2015", "4-F.Swan", "HER"): (None, "none", 0),
        ("late", None, "HER"): (None, "none", 0),
    }
    assert len(rows) == 8


def test_value_of_split_seasons_follows_the_plays(spark, codes):
    season = "drafted_by string, yr bigint, year bigint, pbp_id string, pos2 string, team string, av double"
    current = spark.createDataFrame(
        [
            ("Mill Town Otters", 2014, 2014, "1-A", "WR", "OTR", 4.0), ("Mill Town Otters", 2014, 2015, "1-A", "WR", "2TM", 8.0),
            ("Mill Town Otters", 2014, 2016, "1-A", "WR", "2TM", 3.0), ("Far Side Herons", 2015, 2015, "2-B", "QB", "HER", None),
            (None, 2015, 2015, "3-C", "QB", "HER", 9.0), ("Far Side Herons", 2011, 2015, "4-D", "QB", "HER", 9.0),
        ],
        season,
    )
    plays = "season string, player string, team string, position string, off_snaps bigint, def_snaps bigint, st_snaps bigint"
    snaps = spark.createDataFrame(
        [
            ("2015", "1-A", "OTT", "WR", 20, 0, 5), ("2015", "1-A", "HER", "WR", 70, 5, 0), ("2015", "1-A", "HER", "WR", 70, 5, 0),
            ("2015", "1-A", "???", "WR", 500, 0, 0), ("2016", "1-A", "HER", "WR", 0, 0, 0),
        ],
        plays,
    )
    teams = spark.createDataFrame(TEAMS, "name string, league string")
    rows = CA.class_value_by_team(current, snaps, codes, teams).collect()
    assert {(r.drafted_by, r.yr, r.employer): (r.av, r.share) for r in rows} == {
        ("Mill Town Otters", 2014, "Mill Town Otters"): (6.0, 0.4),
        ("Mill Town Otters", 2014, "Far Side Herons"): (6.0, 0.4),
        ("Mill Town Otters", 2014, None): (3.0, 0.2),
        ("Far Side Herons", 2015, "Far Side Herons"): (0.0, None),
    }


def test_young_classes_grow_like_older_ones(spark):
    seasons = [("A", 2010, 2010 + k, 10.0) for k in range(10)] + [("A", 2018, 2018, 5.0), ("A", 2018, 2019, None), ("B", 2009, 2012, 7.0)]
    current = spark.createDataFrame(seasons, "drafted_by string, yr bigint, year bigint, av double")
    grades = spark.createDataFrame([(2018, "A", 2.0), (2018, "A", 3.0)], "year bigint, team string, number double")
    rows = {r.yr: tuple(r)[2:] for r in CA.project_class_value(current, grades).collect()}
    assert rows[2010] == (8, 80.0, 80.0, None) and len(rows) == 2
    assert rows[2018] == (2, 5.0, pytest.approx(5.0 * 80 / 20), 2.5)


def test_careers_that_go_on_are_not_counted_as_ended(spark):
    seasons = [("a", 2015, 2015, 1.0), ("b", 2015, 2016, 1.0), ("c", 2015, 2017, 1.0), ("d", 2017, 2017, 1.0), ("e", 2014, 2015, 1.0), ("f", 2016, 2016, None)]
    current = spark.createDataFrame(seasons, "fo_master_id string, yr bigint, year bigint, draft_round double")
    rows = sorted((tuple(r) for r in CA.career_survival(current).collect()), key=str)
    assert rows == [
        (1.0, 1, 4, 1, 0.75), (1.0, 2, 2, 1, 0.375), (1.0, 3, 1, 0, 0.375),
        (None, 1, 1, 1, 0.0),
    ]
    for result in (CA.career_survival(current.limit(0)), CA.project_class_value(
        current.limit(0).selectExpr("'A' AS drafted_by", "yr", "year", "draft_round AS av"),
        spark.createDataFrame([], "year bigint, team string, number double"),
    )):
        assert result.count() == 0
