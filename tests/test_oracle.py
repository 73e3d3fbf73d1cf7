"""Each query with reference SQL gives the same rows as DuckDB running that SQL on the raw tables."""

from __future__ import annotations

import math

import duckdb
import pytest

from conftest import data_dirs
from draftlens.plans import careers as CA
from draftlens.plans import classes as C
from draftlens.plans import grades as G
from draftlens.plans import jobs
from draftlens.plans import pages as P
from draftlens.plans import seasons as S
from draftlens.plans import snaps as SN

TABLES = ["player_seasons", "snap_counts", "web_pages", "draft_grades", "teams", "team_codes"]

CASES = {
    "load_draft_grades": (jobs.run_load_draft_grades, G.LOADED_GRADES_SQL),
    "letter_counts": (jobs.run_letter_counts, G.LETTER_COUNTS_SQL),
    "grade_year_summary": (jobs.run_grade_year_summary, G.GRADE_YEAR_SUMMARY_SQL),
    "grader_consensus_spread": (jobs.run_grader_consensus_spread, G.CONSENSUS_SPREAD_SQL),
    "invalid_grade_rows": (jobs.run_invalid_grade_rows, G.INVALID_GRADE_ROWS_SQL),
    "team_display_colors": (jobs.run_team_display_colors, G.TEAM_DISPLAY_COLORS_SQL),
    "team_order": (jobs.run_team_order, G.TEAM_ORDER_SQL),
    "latest_season_rows": (jobs.run_latest_season_rows, S.LATEST_SEASON_ROWS_SQL),
    "career_value": (jobs.run_career_value, S.CAREER_VALUE_SQL),
    "team_code_lookup": (jobs.run_team_code_lookup, S.TEAM_CODE_LOOKUP_SQL),
    "player_career_summary": (jobs.run_player_career_summary, S.PLAYER_CAREER_SUMMARY_SQL),
    "snap_team_totals": (jobs.run_snap_team_totals, SN.SNAP_TEAM_TOTALS_SQL),
    "snap_shares": (jobs.run_snap_shares, SN.SNAP_SHARES_SQL),
    "league_snaps_by_position": (jobs.run_league_snaps_by_position, SN.LEAGUE_SNAPS_BY_POSITION_SQL),
    "snap_share_leaders": (jobs.run_snap_share_leaders, SN.SNAP_SHARE_LEADERS_SQL),
    "snap_share_conflicts": (jobs.run_snap_share_conflicts, SN.SNAP_SHARE_CONFLICTS_SQL),
    "dedupe_fetched_pages": (jobs.run_dedupe_fetched_pages, P.LATEST_FETCHES_SQL),
    "class_outcomes": (jobs.run_class_outcomes, C.CLASS_OUTCOMES_SQL),
    "class_outcomes_once_per_player": (jobs.run_class_outcomes_once_per_player, C.CLASS_OUTCOMES_ONCE_PER_PLAYER_SQL),
    "career_survival": (jobs.run_career_survival, CA.CAREER_SURVIVAL_SQL),
    "project_class_value": (jobs.run_project_class_value, CA.PROJECT_CLASS_VALUE_SQL),
    "class_value_by_team": (jobs.run_class_value_by_team, CA.CLASS_VALUE_BY_TEAM_SQL),
    "link_snap_players": (jobs.run_link_snap_players, CA.LINK_SNAP_PLAYERS_SQL),
    "team_draft_ranking": (jobs.run_team_draft_ranking, C.TEAM_DRAFT_RANKING_SQL),
}


def _norm(v):
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    return v


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module", params=data_dirs())
def folder(request):
    return request.param


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, folder, duck, name):
    run, sql = CASES[name]
    df = run(spark, folder)
    ours = _sorted([tuple(_norm(x) for x in r) for r in df.collect()])
    cols = ", ".join(f'"{c}"' for c in df.columns)
    theirs = _sorted([tuple(_norm(x) for x in r) for r in duck.execute(f"SELECT {cols} FROM ({sql}) q").fetchall()])
    assert len(ours) == len(theirs)
    assert ours == theirs
