"""Draft classes: enriched draftee seasons, class outcomes, draft capital and graded classes.

A class is one drafting team's picks in one draft year. ``enrich_seasons`` adds to each draftee
season its career value, canonical drafting team, team name, league snaps in the player's own unit
and the chart value of the pick. ``class_outcomes`` aggregates a class; ``graded_classes`` pairs it
with each published grade and adds table-wide percentiles.

All joins are left joins in which missing keys match each other. The team-code table is a fixed
dimension and is broadcast; the other joins leave their strategy to Spark's adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftlens.functions.grades import canonical_drafted_by
from draftlens.operators.aggregates import count_distinct_with_null, sum_or_zero
from draftlens.operators.joins import left_join_null_safe
from draftlens.operators.ranking import key_ranks, percent_rank_column
from draftlens.plans.grades import CONSENSUS_GRADER
from draftlens.plans.seasons import career_value, team_names
from draftlens.plans.snaps import ALL_SEASONS, LEAGUE_TEAM, unit_of_position
from draftlens.storage import ensure_checkpoint_dir

ENRICHED_COLUMNS = [
    "fo_master_id", "year", "yr", "drafted_by", "team", "team_name", "pos2", "pick",
    "av", "g", "gs", "pb", "ap1", "car_av", "snaps", "fs_draft_value",
]
CLASS_KEY = ["drafted_by", "yr"]
CLASS_COLUMNS = [
    "drafted_by", "yr", "n_year", "n_picks", "n_games", "n_starts", "av", "car_av", "snaps", "pb", "ap1",
]
GRADED_COLUMNS = [
    "drafted_by", "yr", "author", "site", "number", "norm", "letter", "n_year", "n_picks",
    "av", "car_av", "snaps", "pb", "ap1", "pick_val", "pick_sum", "av_per_year_pick",
    "pct_av", "pct_snaps", "pct_picks",
]
# Measures averaged into the yearly average-team rows.
BASELINE_MEASURES = [
    "n_picks", "av", "car_av", "snaps", "pb", "ap1", "norm", "number", "pick_val", "pick_sum",
    "n_year", "n_games", "n_starts",
]
BASELINE_TEAM = "Average Football Team"
BASELINE_GRADER = "Average"
BASELINE_SITE = "Grader"
BASELINE_COLOR = "#000000"


def league_season_snaps(shares: DataFrame) -> DataFrame:
    """League rows of single seasons, keyed as season rows are: (year, pbp_id, pos2, unit)."""
    league = shares.where(
        (F.col("team") == F.lit(LEAGUE_TEAM)) & (F.col("season") != F.lit(ALL_SEASONS))
    )
    return league.select(
        F.col("season").try_cast("bigint").alias("year"),
        F.col("pbp_name").alias("pbp_id"),
        F.col("position").alias("pos2"),
        F.col("snap_type").alias("__unit"),
        "snaps",
    ).where(F.col("year").isNotNull())


def priced_seasons(current: DataFrame, chart: DataFrame) -> DataFrame:
    """Draftee seasons with career value, canonical drafting team and the chart value of the pick."""
    valued = career_value(current).withColumn("drafted_by", canonical_drafted_by(F.col("drafted_by")))
    return left_join_null_safe(valued, chart.select("pick", "fs_draft_value"), ["pick"])


def enrich_seasons(
    current: DataFrame, shares: DataFrame, chart: DataFrame, team_codes: DataFrame
) -> DataFrame:
    """Draftee seasons with career value, canonical team, team name, league snaps and pick value.

    A season matching several snap rows repeats per match.
    """
    named = team_names(priced_seasons(current, chart), team_codes)
    with_unit = named.withColumn("__unit", unit_of_position(F.col("pos2")))
    # Names first: the join sorts by its keys in this order, and they differ most.
    with_snaps = left_join_null_safe(with_unit, league_season_snaps(shares), ["pbp_id", "year", "pos2", "__unit"])
    return with_snaps.select(*ENRICHED_COLUMNS)


def class_outcomes(enriched: DataFrame) -> DataFrame:
    """Per class: distinct seasons and players, and totals of games, starts, value, snaps, honours.

    Career value is summed once per season row, so a player counts once per season.
    """
    return enriched.groupBy(*CLASS_KEY).agg(
        count_distinct_with_null("year").alias("n_year"),
        count_distinct_with_null("fo_master_id").alias("n_picks"),
        sum_or_zero("g").alias("n_games"),
        sum_or_zero("gs").alias("n_starts"),
        sum_or_zero("av").alias("av"),
        sum_or_zero("car_av").alias("car_av"),
        sum_or_zero("snaps").alias("snaps"),
        sum_or_zero("pb").alias("pb"),
        sum_or_zero("ap1").alias("ap1"),
    ).select(*CLASS_COLUMNS)


def class_outcomes_once_per_player(enriched: DataFrame) -> DataFrame:
    """``class_outcomes`` with each player's career value counted once instead of once per season row.

    Career value repeats on every season row of a player (and on rows repeated by snap matches), so
    the per-season sum grows with career length. Here it is first reduced to one value per (class,
    player), then summed per class; both steps aggregate partially before their shuffle, so a
    franchise that drafts many players is no hot spot.
    """
    per_player = enriched.groupBy(*CLASS_KEY, "fo_master_id").agg(F.max("car_av").alias("car_av"))
    once = per_player.groupBy(*CLASS_KEY).agg(sum_or_zero("car_av").alias("car_av_once"))
    outcomes = class_outcomes(enriched)
    joined = left_join_null_safe(outcomes, once, CLASS_KEY)
    return joined.select(
        *[F.coalesce(F.col("car_av_once"), F.lit(0.0)).alias("car_av") if c == "car_av" else F.col(c) for c in CLASS_COLUMNS]
    )


def class_draft_capital(seasons: DataFrame) -> DataFrame:
    """Per class: summed chart value and summed pick numbers of its distinct picks."""
    picks = seasons.select(*CLASS_KEY, "pick", "fs_draft_value").distinct()
    return picks.groupBy(*CLASS_KEY).agg(
        sum_or_zero("fs_draft_value").alias("pick_val"), sum_or_zero("pick").alias("pick_sum")
    )


def graded_classes(classes: DataFrame, consensus: DataFrame, capital: DataFrame) -> DataFrame:
    """Each class paired with each of its grades and its draft capital, with table-wide percentiles.

    Rows whose grade number is missing are dropped. Percentiles are taken over the paired rows, so
    classes with more graders weigh more. ``n_games`` and ``n_starts`` are kept for the baseline.
    """
    grades = consensus.select(
        F.col("year").alias("yr"), F.col("team").alias("drafted_by"), "author", "site", "number", "norm", "letter"
    )
    paired = left_join_null_safe(classes, grades, CLASS_KEY, how="inner").where(F.col("number").isNotNull())
    with_capital = left_join_null_safe(paired, capital, CLASS_KEY)
    # Three table-wide ranks read these rows again; checkpointing them once keeps the classes and
    # grades upstream from being recomputed for each rank.
    ensure_checkpoint_dir(with_capital.sparkSession)
    rated = with_capital.checkpoint(eager=True).withColumn(
        "av_per_year_pick",
        F.try_divide(F.try_divide(F.col("av"), F.col("n_year").cast("double")), F.col("n_picks").cast("double")),
    )
    rated = percent_rank_column(rated, "av", "pct_av")
    rated = percent_rank_column(rated, "snaps", "pct_snaps")
    rated = percent_rank_column(rated, "n_picks", "pct_picks")
    return rated.select(*GRADED_COLUMNS, "n_games", "n_starts")


def yearly_baseline_rows(graded: DataFrame) -> DataFrame:
    """Per draft year, an average-team row of mean class measures over graded rows (no consensus)."""
    rows = graded.where(F.col("author").isNotNull() & (F.col("author") != F.lit(CONSENSUS_GRADER)))
    means = rows.groupBy("yr").agg(*[F.avg(m).alias(m) for m in BASELINE_MEASURES])
    return means.select(
        "yr",
        F.lit(BASELINE_TEAM).alias("drafted_by"),
        F.lit(BASELINE_GRADER).alias("author"),
        F.lit(BASELINE_SITE).alias("site"),
        F.lit(BASELINE_COLOR).alias("primary"),
        F.lit(BASELINE_COLOR).alias("secondary"),
        *BASELINE_MEASURES,
    )


def pick_value_vs_av(seasons: DataFrame) -> DataFrame:
    """Per pick number: players, seasons, mean season value, mean career value and chart value."""
    picked = seasons.where(F.col("pick").isNotNull())
    per_player = picked.groupBy("pick", "fo_master_id").agg(F.max("car_av").alias("__car"))
    players = per_player.groupBy("pick").agg(
        F.count(F.lit(1)).alias("n_players"), F.avg("__car").alias("mean_car_av")
    )
    seasons = picked.groupBy("pick").agg(
        F.count(F.lit(1)).alias("n_seasons"),
        F.avg("av").alias("mean_av"),
        F.max("fs_draft_value").alias("fs_draft_value"),
    )
    return left_join_null_safe(players, seasons, ["pick"]).select(
        "pick", "n_players", "n_seasons", "mean_av", "mean_car_av", "fs_draft_value"
    )


def team_draft_ranking(classes: DataFrame) -> DataFrame:
    """Drafting teams ranked by the total value of their classes (ties share the lowest rank)."""
    teams = classes.where(F.col("drafted_by").isNotNull()).groupBy("drafted_by").agg(
        F.count(F.lit(1)).alias("n_classes"),
        F.sum("av").alias("total_av"),
        F.sum("n_picks").alias("__picks"),
    )
    ranks = key_ranks(teams, ["total_av"], [True]).select(
        "total_av", (F.col("rows_before") + F.lit(1)).alias("rank")
    )
    ranked = left_join_null_safe(teams, ranks, ["total_av"])
    return ranked.select(
        "drafted_by",
        "n_classes",
        "total_av",
        F.try_divide(F.col("total_av"), F.col("__picks").cast("double")).alias("av_per_pick"),
        "rank",
    )


def _enriched_sql(final: str) -> str:
    from draftlens.plans.seasons import CAREER_VALUE_ROWS_SQL
    from draftlens.plans.snaps import _SNAP_SHARES_CTE

    return "WITH " + _SNAP_SHARES_CTE + f""",
cv AS ({CAREER_VALUE_ROWS_SQL}),
nfl AS (SELECT try_cast(season AS BIGINT) AS year, pbp_name, position, snap_type, snaps
        FROM shares WHERE team = 'NFL' AND season <> 'All'),
enriched AS (
  SELECT CASE WHEN cv.drafted_by LIKE '%Ravens%' THEN 'Redwater Ravens'
              WHEN cv.drafted_by LIKE '%Lowfield%' THEN 'Riverton Badgers' ELSE cv.drafted_by END AS drafted_by,
         cv.yr, cv.year, cv.fo_master_id, cv.g, cv.gs, cv.av, cv.car_av, cv.pb, cv.ap1, nfl.snaps
  FROM cv LEFT JOIN nfl
    ON cv.year IS NOT DISTINCT FROM nfl.year AND cv.pbp_id IS NOT DISTINCT FROM nfl.pbp_name
   AND cv.pos2 IS NOT DISTINCT FROM nfl.position
   AND (CASE WHEN cv.pos2 IN ('DB', 'DL', 'LB') THEN 'def' WHEN cv.pos2 = 'ST' THEN 'st' ELSE 'off' END)
       = nfl.snap_type)
""" + final


_CLASS_AGGREGATE_SQL = """
SELECT drafted_by, yr, CAST(count(DISTINCT year) AS BIGINT) AS n_year,
       CAST(count(DISTINCT fo_master_id) AS BIGINT) AS n_picks,
       coalesce(sum(g), 0) AS n_games, coalesce(sum(gs), 0) AS n_starts, coalesce(sum(av), 0) AS av,
       coalesce(sum(car_av), 0) AS car_av, coalesce(sum(snaps), 0) AS snaps,
       coalesce(sum(pb), 0) AS pb, coalesce(sum(ap1), 0) AS ap1
FROM enriched GROUP BY drafted_by, yr
"""

# Reference SQL (DuckDB): class outcomes from the raw season and snap tables.
CLASS_OUTCOMES_SQL = _enriched_sql(_CLASS_AGGREGATE_SQL)

# Reference SQL (DuckDB): the same, with each player's career value counted once per class.
CLASS_OUTCOMES_ONCE_PER_PLAYER_SQL = _enriched_sql(f"""
, outcomes AS ({_CLASS_AGGREGATE_SQL}),
per_player AS (SELECT drafted_by, yr, fo_master_id, max(car_av) AS car_av
               FROM enriched GROUP BY drafted_by, yr, fo_master_id),
once AS (SELECT drafted_by, yr, coalesce(sum(car_av), 0) AS car_av FROM per_player GROUP BY drafted_by, yr)
SELECT o.drafted_by, o.yr, o.n_year, o.n_picks, o.n_games, o.n_starts, o.av,
       coalesce(once.car_av, 0) AS car_av, o.snaps, o.pb, o.ap1
FROM outcomes o LEFT JOIN once
  ON o.drafted_by IS NOT DISTINCT FROM once.drafted_by AND o.yr IS NOT DISTINCT FROM once.yr
""")

TEAM_DRAFT_RANKING_SQL = f"""
SELECT drafted_by, CAST(count(*) AS BIGINT) AS n_classes, sum(av) AS total_av,
       sum(av) / sum(n_picks) AS av_per_pick,
       CAST(rank() OVER (ORDER BY sum(av) DESC) AS BIGINT) AS rank
FROM ({CLASS_OUTCOMES_SQL}) c WHERE drafted_by IS NOT NULL GROUP BY drafted_by
"""
