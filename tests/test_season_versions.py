"""Season rows that differ anywhere are kept, and other results on small made-up rows."""

from __future__ import annotations

import datetime

import pytest
from conftest import ODD_DIR, rows_of
from pyspark.sql import functions as F
from test_worked_examples import season_rows

from draftlens.operators.normalize_cv import METHOD_ORDER, best_method
from draftlens.plans import grades as G
from draftlens.plans import seasons as S
from draftlens.plans import snaps as SN
from draftlens.sources.tables import read_table

OLD, NEW = datetime.datetime(2020, 1, 1), datetime.datetime(2020, 6, 1)


def _row(year: float | None, updated_at: datetime.datetime = NEW, **values) -> dict:
    return dict(fo_master_id="p", year=year, updated_at=updated_at, **values)


def test_tied_rows_that_differ_only_in_notes_stay(spark):
    raw = season_rows(spark, [_row(2015.0, notes="a"), _row(2015.0, notes="b"), _row(2015.0, notes="b"), _row(2015.0, OLD, notes="c")])
    assert sorted(r.notes for r in S.current_seasons(S.typed_seasons([raw])).collect()) == ["a", "b"]


@pytest.mark.skipif(not ODD_DIR.exists(), reason="no tables with odd rows")
def test_current_rows_of_odd_tables(spark):
    typed = S.typed_seasons([read_table(spark, str(ODD_DIR), "player_seasons")])
    assert S.current_seasons(typed).count() == 12003


def test_missing_year_is_no_season(spark):
    raw = season_rows(spark, [_row(2015.0), _row(None)])
    assert S.player_career_summary(S.current_seasons(S.typed_seasons([raw]))).first().n_seasons == 1


def test_empty_names_count_in_estimates(spark):
    names = spark.createDataFrame([(2015, ""), (2015, "a"), (2015, "b"), (2015, None)], "year int, author string")
    assert G.grader_count_by_year(names).first().n_authors == 3
    players = names.select(F.lit("t").alias("team"), F.lit("2015").alias("season"), F.col("author").alias("player"))
    assert SN.team_player_count(players).first().n_players == 3


def test_traded_players_need_two_teams_in_one_unit(spark):
    schema = "pbp_name string, team string, snap_type string"
    rows = [("a", "T1", "off"), ("a", "T2", "off"), ("b", "T1", "off"), ("b", "T2", "def")]
    shares = spark.createDataFrame(rows, schema).selectExpr(
        "*", "pbp_name player", "'QB' position", "'off' position_type", "'2015' season", "1D snaps", "0.5D pct"
    )
    assert {(r.pbp_name, r.n_teams) for r in SN.traded_players(shares).collect()} == {("a", 2)}


def test_too_few_values_for_any_fold_give_the_first_method(spark):
    assert best_method(spark.createDataFrame([], "method string, rank bigint")) == METHOD_ORDER[0]
