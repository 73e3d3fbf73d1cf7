"""Snap counts: inferred team totals, repaired shares, roll-ups to league grains, and reports.

A snap-count table lists, per player, team and season, the plays taken part in per unit (offense,
defense, special teams) and the share of the team's plays as a rounded whole percent. Team totals
are not given, so ``team_totals`` infers them from the rows with the largest share. ``usage_shares``
then rolls players up to a league row per season and one over all seasons, and reshapes to one row
per player, grain and unit with a count and a share.

Team-season groups are large and one franchise holds far more rows than the others, so every
per-team statistic is an aggregate (partial aggregation before the shuffle) joined back to the rows,
never a window over a team.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from draftlens.functions.text import parse_percent, short_player_name
from draftlens.operators.joins import left_join_null_safe
from draftlens.operators.ranking import first_of_equals, keyed_window, with_key_hash

UNITS = ["off", "def", "st"]
DEFENSIVE_POSITIONS = ["DB", "DL", "LB"]
SPECIAL_TEAMS_POSITIONS = ["ST"]
LEAGUE_TEAM = "NFL"
ALL_SEASONS = "All"

# The unit whose total each unit's recomputed share divides by. Special teams divide by the
# offensive total, as the study does; pass {"st": "st"} to use the special-teams total instead.
SHARE_DENOMINATOR = {"off": "off", "def": "def", "st": "off"}

PLAYER_KEY = ["season", "player", "pbp_name", "team", "position", "position_type"]
PLAYER_GRAIN = ["player", "pbp_name", "position", "position_type"]
TEAM_SEASON = ["team", "season"]


def count_col(unit: str) -> str:
    return f"{unit}_snaps"


def share_col(unit: str) -> str:
    return f"{unit}_snap_pct"


def total_col(unit: str) -> str:
    return f"snaps_{unit}"


def unit_of_position(position: Column) -> Column:
    """``def`` for DB, DL and LB; ``st`` for ST; ``off`` for everything else, missing included."""
    return (
        F.when(position.isin(*DEFENSIVE_POSITIONS), F.lit("def"))
        .when(position.isin(*SPECIAL_TEAMS_POSITIONS), F.lit("st"))
        .otherwise(F.lit("off"))
    )


def prepared_snaps(raw: DataFrame) -> DataFrame:
    """One row per distinct (player key, counts): each share becomes its key's largest share.

    Rows that repeat a player, team and season with only a share differing collapse into one. Rows are
    shuffled and sorted once, by player key; a key has few rows, which bounds the window. Short names and
    position types follow from the key's other columns, so they are added after the shuffle.
    """
    counts, shares = [count_col(u) for u in UNITS], [share_col(u) for u in UNITS]
    key = ["season", "pbp_name", "team", "position"]
    parsed = raw.withColumnRenamed("player", "pbp_name").select(
        *key, *counts, *[parse_percent(F.col(c)).alias(c) for c in shares]
    )
    by_counts = keyed_window(key).orderBy(*counts)
    whole_key = by_counts.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    largest = with_key_hash(parsed.repartition(*key), key).withColumns(
        {"__first": first_of_equals(by_counts), **{c: F.max(c).over(whole_key) for c in shares}}
    )
    named = largest.where("__first").withColumns(
        {"player": short_player_name(F.col("pbp_name")), "position_type": unit_of_position(F.col("position"))}
    )
    return named.select(*PLAYER_KEY, *[c for u in UNITS for c in (count_col(u), share_col(u))])


def _team_stats(prepared: DataFrame) -> DataFrame:
    """Per team and season and unit: the largest share, the largest count among rows holding it,
    the largest count overall, and the inferred total.

    Rows are first reduced to the largest count per share, which needs no sorting."""
    units = [
        F.struct(F.lit(u).alias("unit"), F.col(share_col(u)).alias("s"), F.col(count_col(u)).alias("c")) for u in UNITS
    ]
    per_share = (
        prepared.select(*TEAM_SEASON, F.inline(F.array(*units)))
        .groupBy(*TEAM_SEASON, "unit", "s").agg(F.max("c").alias("c"))
    )
    aggs = []
    for u in UNITS:
        own = F.col("unit") == F.lit(u)
        aggs += [
            F.max(F.when(own, F.col("s"))).alias(f"__max_share_{u}"),
            F.max(F.when(own & F.col("s").isNotNull(), F.struct("s", "c"))).alias(f"__top_{u}"),
            F.max(F.when(own, F.col("c"))).alias(f"__max_count_{u}"),
        ]
    stats = per_share.groupBy(*TEAM_SEASON).agg(*aggs)
    totals = {}
    for u in UNITS:
        top_share = F.col(f"__max_share_{u}")
        from_share = F.bround(F.try_divide(F.col(f"__top_{u}.c").cast("double"), top_share), 0)
        totals[total_col(u)] = (
            F.when(top_share > F.lit(0.0), from_share)
            .when(top_share == F.lit(0.0), F.col(f"__max_count_{u}").cast("double"))
        )
    return stats.withColumns(totals).drop(*[f"__top_{u}" for u in UNITS])


def _with_team_stats(prepared: DataFrame) -> DataFrame:
    """The rows with their team's statistics, which are one small row per team and season."""
    return left_join_null_safe(prepared, F.broadcast(_team_stats(prepared)), TEAM_SEASON)


def _repaired_share(u: str) -> Column:
    """A 0% share with a positive count becomes count over the row's own candidate total, which
    exists only when the team's largest share is 0 too (then it is the largest count)."""
    share, count = F.col(share_col(u)), F.col(count_col(u))
    zero_with_plays = (share == F.lit(0.0)) & (count != F.lit(0))
    repaired = F.when(
        F.col(f"__max_share_{u}") == F.lit(0.0),
        F.try_divide(count.cast("double"), F.col(f"__max_count_{u}").cast("double")),
    )
    return F.when(zero_with_plays, repaired).otherwise(share)


TOTALS_COLUMNS = [
    "season", "team", "player", "pbp_name", "position", "position_type",
    "off_snaps", "off_snap_pct", "def_snaps", "def_snap_pct", "st_snaps", "st_snap_pct",
    "snaps_off", "snaps_def", "snaps_st",
]


def team_totals(prepared: DataFrame) -> DataFrame:
    """Each prepared row with its repaired shares and its team's three inferred totals.

    A total is count / share on a row holding the team-season's largest share of that unit,
    taking the largest such value, rounded half to even; where the largest share is 0 it is the
    largest count.
    """
    df = _with_team_stats(prepared)
    df = df.withColumns({share_col(u): _repaired_share(u) for u in UNITS})
    return df.select(*TOTALS_COLUMNS)


def share_repairs(prepared: DataFrame) -> DataFrame:
    """Per team, season and unit: 0% shares with plays that were repaired or left missing."""
    units = [
        F.struct(
            F.lit(u).alias("unit"),
            ((F.col(share_col(u)) == F.lit(0.0)) & (F.col(count_col(u)) > F.lit(0))).alias("found"),
            (F.col(f"__max_share_{u}") == F.lit(0.0)).alias("__repaired"),
        )
        for u in UNITS
    ]
    stacked = _with_team_stats(prepared).select("team", "season", F.inline(F.array(*units))).where("found")
    return stacked.groupBy("team", "season", "unit").agg(
        F.count(F.when(F.col("__repaired"), 1)).alias("repaired"),
        F.count(F.when(~F.col("__repaired"), 1)).alias("left_missing"),
    )


def _recomputed_share(u: str, prefix: str) -> Column:
    return F.try_divide(
        F.col(prefix + count_col(u)).cast("double"), F.col(prefix + total_col(SHARE_DENOMINATOR[u])).cast("double")
    )


def _positive(name: str) -> Column:
    return F.when(F.col(name) > F.lit(0.0), F.col(name))


SHARES_COLUMNS = [
    "player", "pbp_name", "position", "position_type", "season", "team", "snap_type", "snaps", "pct",
]


def usage_shares(totals: DataFrame) -> DataFrame:
    """Roll up to team, league-season and all-season grains, one row per player, grain and unit.

    League rows (team ``NFL``) sum counts and totals per season and over all seasons (``All``). A
    player-season with a single team row keeps that row's share (even when missing); otherwise each
    share is count over the row's own total. Values that are not positive are dropped and the largest
    value per cell is kept.

    Rows are shuffled and sorted once, by player, and every grain is worked out in one pass over a
    player's rows, which are few. Units become rows last.
    """
    counts, shares = [count_col(u) for u in UNITS], [share_col(u) for u in UNITS]
    summed = [*counts, *[total_col(u) for u in UNITS]]
    by_season = keyed_window(PLAYER_GRAIN).orderBy("season")
    season = by_season.rangeBetween(Window.currentRow, Window.currentRow)
    player = by_season.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    def summed_over(window: Window, prefix: str) -> dict[str, Column]:
        return {prefix + c: F.coalesce(F.sum(c).over(window), F.lit(0)) for c in summed}

    rows = totals.select(*PLAYER_GRAIN, "season", "team", *summed, *shares).repartition(*PLAYER_GRAIN)
    rows = with_key_hash(rows, PLAYER_GRAIN).withColumns({
        "__first_of_season": first_of_equals(by_season),
        "__first_of_player": F.row_number().over(by_season) == 1,
        "__team_rows": F.count(F.lit(1)).over(season),
        **summed_over(season, "__season_"),
        **summed_over(player, "__all_"),
    })

    def grain(there: Column, season: Column, team: Column, prefix: str, keeps_share: Column) -> Column:
        share = [F.when(keeps_share, F.col(share_col(u))).otherwise(_recomputed_share(u, prefix)) for u in UNITS]
        return F.struct(
            there.alias("__there"), season.alias("season"), team.alias("team"),
            *[F.col(prefix + c).alias(c) for c in counts],
            *[c.alias(share_col(u)) for u, c in zip(UNITS, share)],
        )

    single_team, league = F.col("__team_rows") == F.lit(1), F.lit(LEAGUE_TEAM)
    grains = [
        grain(F.lit(True), F.col("season"), F.col("team"), "", single_team),
        grain(F.col("__first_of_season"), F.col("season"), league, "__season_", single_team),
        grain(F.col("__first_of_player"), F.lit(ALL_SEASONS), league, "__all_", F.lit(False)),
    ]
    cells = rows.select(*PLAYER_GRAIN, F.inline(F.array(*grains))).where("__there")
    largest = cells.groupBy(*PLAYER_GRAIN, "season", "team").agg(*[F.max(_positive(c)).alias(c) for c in (*counts, *shares)])
    units = [
        F.struct(
            F.lit(u).alias("snap_type"),
            F.col(count_col(u)).cast("double").alias("snaps"),
            F.col(share_col(u)).alias("pct"),
        )
        for u in UNITS
    ]
    out = largest.select(*PLAYER_GRAIN, "season", "team", F.inline(F.array(*units)))
    return out.where(F.col("snaps").isNotNull() | F.col("pct").isNotNull()).select(*SHARES_COLUMNS)


def unit_long(totals: DataFrame) -> DataFrame:
    """Melt the six count and share columns; the unit and metric come from each column name."""
    value_cols = [c for u in UNITS for c in (count_col(u), share_col(u))]
    long = totals.select(
        "season", "team", "pbp_name", "position", *[F.col(c).cast("double").alias(c) for c in value_cols]
    ).unpivot(["season", "team", "pbp_name", "position"], value_cols, "__key", "value")
    key = F.col("__key")
    unit = (
        F.when(key.contains("def"), F.lit("def"))
        .when(key.contains("off"), F.lit("off"))
        .when(key.contains("st"), F.lit("st"))
        .when(key.contains("total"), F.lit("total"))
    )
    return long.select(
        "season", "team", "pbp_name", "position",
        unit.alias("unit"),
        F.substring_index(key, "_", -1).alias("metric"),
        "value",
    )


def share_leaders(shares: DataFrame) -> DataFrame:
    """Per team, season and unit, every player with the largest play count (ties kept)."""
    teams = shares.where(F.col("team") != F.lit(LEAGUE_TEAM))
    group = ["team", "season", "snap_type"]
    best = teams.groupBy(*group).agg(F.max("snaps").alias("snaps"))
    kept = left_join_null_safe(teams, F.broadcast(best), [*group, "snaps"], how="left_semi")
    return kept.where(F.col("snaps").isNotNull()).select(
        "team", "season", "snap_type", "pbp_name", "player", "position", "snaps", "pct"
    )


def league_by_position(shares: DataFrame) -> DataFrame:
    """League plays per season, position and unit, and the players who took part."""
    league = shares.where((F.col("team") == F.lit(LEAGUE_TEAM)) & (F.col("season") != F.lit(ALL_SEASONS)))
    return league.groupBy("season", "position", "snap_type").agg(
        F.count_distinct("pbp_name").alias("n_players"), F.sum("snaps").alias("total_snaps")
    )


def traded_players(shares: DataFrame) -> DataFrame:
    """Player-seasons with rows from two or more teams in one unit, with each team's count per unit.

    ``n_teams`` counts the player-season's teams over all units.
    """
    teams = shares.where((F.col("team") != F.lit(LEAGUE_TEAM)) & (F.col("season") != F.lit(ALL_SEASONS)))
    key = ["pbp_name", "player", "position", "position_type", "season"]
    by_unit = teams.groupBy(*key, "snap_type").agg(F.count_distinct("team").alias("n"))
    traded = by_unit.where(F.col("n") >= 2).select(*key).distinct()
    counts = teams.groupBy(*key).agg(F.count_distinct("team").alias("n_teams"))
    n_teams = left_join_null_safe(counts, traded, key, how="left_semi")
    joined = left_join_null_safe(teams, n_teams, key, how="inner")
    return joined.select(
        "pbp_name", "player", "position", "season", "team", "snap_type", "snaps", "pct", "n_teams"
    )


def share_conflicts(raw: DataFrame) -> DataFrame:
    """Raw rows repeating a player, team and season with different share texts."""
    key = ["season", "player", "team", "position"]
    versions = F.struct(*[F.col(share_col(u)) for u in UNITS])
    return (
        raw.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(versions).alias("n_versions"))
        .where(F.col("n_versions") >= 2)
    )


def player_snap_career(shares: DataFrame) -> DataFrame:
    """Per player and unit: all-season league plays, seasons played, and the best season."""
    is_league = F.col("team") == F.lit(LEAGUE_TEAM)
    is_all = is_league & (F.col("season") == F.lit(ALL_SEASONS))
    is_season = is_league & (F.col("season") != F.lit(ALL_SEASONS))
    best_order = F.when(is_season & F.col("snaps").isNotNull(), F.struct(-F.col("snaps"), F.col("season")))
    out = shares.groupBy("pbp_name", "player", "position", "snap_type").agg(
        F.max(F.when(is_all, F.col("snaps"))).alias("all_snaps"),
        F.count(F.when(is_season, 1)).alias("n_seasons"),
        F.min_by(F.col("season"), best_order).alias("best_season"),
        F.max(F.when(is_all, 1)).alias("__has_all"),
    )
    return out.where(F.col("__has_all") == 1).drop("__has_all")


def team_player_count(raw: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Estimated distinct players per team and season from mergeable HLL sketches.

    The sketch keeps exact coupons for small groups, so counts of a few hundred are exact; larger
    groups have a relative standard error near 1.04 / sqrt(2 ** lg_config_k) (1.6% by default).
    Sketches ignore empty text, so every name gets a prefix.
    """
    return raw.groupBy("team", "season").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), "player"), lg_config_k)).alias("n_players")
    )


# Reference SQL (DuckDB) over the raw snap table, written with windows as the study states the
# steps, to check the aggregate-and-join plans above.
_PREPARED_SNAPS_CTE = """
parsed AS (
  SELECT season,
         regexp_replace(regexp_replace(regexp_replace(player, '[0-9][0-9][-]', '', 'g'),
                                       '[0-9][-]', '', 'g'), '^([^.]*)[.]', '\\1 ') AS player,
         player AS pbp_name, team, position,
         CASE WHEN position IN ('DB', 'DL', 'LB') THEN 'def' WHEN position = 'ST' THEN 'st' ELSE 'off' END
           AS position_type,
         off_snaps, def_snaps, st_snaps,
         try_cast(replace(off_snap_pct, '%', '') AS DOUBLE) / 100 AS off_snap_pct,
         try_cast(replace(def_snap_pct, '%', '') AS DOUBLE) / 100 AS def_snap_pct,
         try_cast(replace(st_snap_pct, '%', '') AS DOUBLE) / 100 AS st_snap_pct
  FROM snap_counts),
prepared AS (
  SELECT DISTINCT season, player, pbp_name, team, position, position_type, off_snaps, def_snaps, st_snaps,
         max(off_snap_pct) OVER k AS off_snap_pct, max(def_snap_pct) OVER k AS def_snap_pct,
         max(st_snap_pct) OVER k AS st_snap_pct
  FROM parsed WINDOW k AS (PARTITION BY season, player, pbp_name, team, position, position_type))
"""

_SNAP_TOTALS_CTE = _PREPARED_SNAPS_CTE + """,
cand AS (
  SELECT *,
    CASE WHEN off_snap_pct = max(off_snap_pct) OVER ts THEN
      CASE WHEN off_snap_pct = 0 THEN max(off_snaps) OVER ts ELSE off_snaps / off_snap_pct END END AS c_off,
    CASE WHEN def_snap_pct = max(def_snap_pct) OVER ts THEN
      CASE WHEN def_snap_pct = 0 THEN max(def_snaps) OVER ts ELSE def_snaps / def_snap_pct END END AS c_def,
    CASE WHEN st_snap_pct = max(st_snap_pct) OVER ts THEN
      CASE WHEN st_snap_pct = 0 THEN max(st_snaps) OVER ts ELSE st_snaps / st_snap_pct END END AS c_st
  FROM prepared WINDOW ts AS (PARTITION BY team, season)),
totals AS (
  SELECT season, team, player, pbp_name, position, position_type,
    off_snaps, CASE WHEN off_snap_pct = 0 AND off_snaps <> 0 THEN off_snaps / c_off ELSE off_snap_pct END
      AS off_snap_pct,
    def_snaps, CASE WHEN def_snap_pct = 0 AND def_snaps <> 0 THEN def_snaps / c_def ELSE def_snap_pct END
      AS def_snap_pct,
    st_snaps, CASE WHEN st_snap_pct = 0 AND st_snaps <> 0 THEN st_snaps / c_st ELSE st_snap_pct END
      AS st_snap_pct,
    CAST(round_even(max(c_off) OVER ts, 0) AS DOUBLE) AS snaps_off,
    CAST(round_even(max(c_def) OVER ts, 0) AS DOUBLE) AS snaps_def,
    CAST(round_even(max(c_st) OVER ts, 0) AS DOUBLE) AS snaps_st
  FROM cand WINDOW ts AS (PARTITION BY team, season))
"""

SNAP_TEAM_TOTALS_SQL = "WITH " + _SNAP_TOTALS_CTE + "SELECT * FROM totals"

_LEAGUE_SUMS = """
  CAST(coalesce(sum(off_snaps), 0) AS BIGINT) AS off_snaps, CAST(coalesce(sum(def_snaps), 0) AS BIGINT) AS def_snaps,
  CAST(coalesce(sum(st_snaps), 0) AS BIGINT) AS st_snaps, coalesce(sum(snaps_off), 0) AS snaps_off,
  coalesce(sum(snaps_def), 0) AS snaps_def, coalesce(sum(snaps_st), 0) AS snaps_st,
  NULL::DOUBLE AS off_snap_pct, NULL::DOUBLE AS def_snap_pct, NULL::DOUBLE AS st_snap_pct
"""

_SNAP_SHARES_CTE = _SNAP_TOTALS_CTE + f""",
stacked AS (
  SELECT player, pbp_name, position, position_type, season, team, off_snaps, def_snaps, st_snaps,
         snaps_off, snaps_def, snaps_st, off_snap_pct, def_snap_pct, st_snap_pct FROM totals
  UNION ALL
  SELECT player, pbp_name, position, position_type, season, 'NFL' AS team, {_LEAGUE_SUMS}
  FROM totals GROUP BY player, pbp_name, position, position_type, season
  UNION ALL
  SELECT player, pbp_name, position, position_type, 'All' AS season, 'NFL' AS team, {_LEAGUE_SUMS}
  FROM totals GROUP BY player, pbp_name, position, position_type),
grouped AS (
  SELECT *, count(*) OVER k AS n_rows, max(off_snap_pct) OVER k AS m_off, max(def_snap_pct) OVER k AS m_def,
         max(st_snap_pct) OVER k AS m_st
  FROM stacked WINDOW k AS (PARTITION BY player, pbp_name, position, position_type, season)),
shared AS (
  SELECT player, pbp_name, position, position_type, season, team, off_snaps, def_snaps, st_snaps,
    CASE WHEN n_rows = 2 THEN m_off ELSE off_snaps / nullif(snaps_off, 0) END AS off_pct,
    CASE WHEN n_rows = 2 THEN m_def ELSE def_snaps / nullif(snaps_def, 0) END AS def_pct,
    CASE WHEN n_rows = 2 THEN m_st ELSE st_snaps / nullif(snaps_off, 0) END AS st_pct
  FROM grouped),
long AS (
  SELECT player, pbp_name, position, position_type, season, team, 'off' AS snap_type,
         CAST(off_snaps AS DOUBLE) AS snaps, off_pct AS pct FROM shared
  UNION ALL
  SELECT player, pbp_name, position, position_type, season, team, 'def', CAST(def_snaps AS DOUBLE), def_pct
  FROM shared
  UNION ALL
  SELECT player, pbp_name, position, position_type, season, team, 'st', CAST(st_snaps AS DOUBLE), st_pct
  FROM shared),
shares AS (
  SELECT * FROM (
    SELECT player, pbp_name, position, position_type, season, team, snap_type,
           max(CASE WHEN snaps > 0 THEN snaps END) AS snaps, max(CASE WHEN pct > 0 THEN pct END) AS pct
    FROM long GROUP BY player, pbp_name, position, position_type, season, team, snap_type) s
  WHERE snaps IS NOT NULL OR pct IS NOT NULL)
"""

SNAP_SHARES_SQL = "WITH " + _SNAP_SHARES_CTE + "SELECT * FROM shares"

LEAGUE_SNAPS_BY_POSITION_SQL = "WITH " + _SNAP_SHARES_CTE + """
SELECT season, position, snap_type, CAST(count(DISTINCT pbp_name) AS BIGINT) AS n_players,
       sum(snaps) AS total_snaps
FROM shares WHERE team = 'NFL' AND season <> 'All'
GROUP BY season, position, snap_type
"""

SNAP_SHARE_LEADERS_SQL = "WITH " + _SNAP_SHARES_CTE + """
SELECT team, season, snap_type, pbp_name, player, position, snaps, pct FROM (
  SELECT *, max(snaps) OVER (PARTITION BY team, season, snap_type) AS best
  FROM shares WHERE team <> 'NFL') s
WHERE snaps = best
"""

SNAP_SHARE_CONFLICTS_SQL = """
SELECT season, player, team, position, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT (off_snap_pct, def_snap_pct, st_snap_pct)) AS BIGINT) AS n_versions
FROM snap_counts GROUP BY season, player, team, position
HAVING count(DISTINCT (off_snap_pct, def_snap_pct, st_snap_pct)) >= 2
"""

TEAM_PLAYER_COUNT_SQL = """
SELECT team, season, CAST(count(DISTINCT player) AS BIGINT) AS n_players FROM snap_counts GROUP BY team, season
"""
