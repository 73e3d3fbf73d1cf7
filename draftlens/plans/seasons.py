"""Player seasons: typed load, current versions, career value and per-player summaries.

The player-season exports come as several tabs with overlapping rows, late corrections and text
placeholders. ``typed_seasons`` stacks and types them, ``current_seasons`` keeps the newest version
of each player season, and ``career_value`` weights each player's seasons by rank.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from draftlens.functions.text import clean_names, nan_to_null, null_if_text, parse_int_text, whole_number
from draftlens.operators.aggregates import sum_or_zero
from draftlens.operators.joins import left_join_null_safe
from draftlens.operators.ranking import KEY_HASH, first_of_equals, keyed_window, with_key_hash

# The columns that the study's later steps use; typed rows keep all others after them.
TYPED_COLUMNS = [
    "fo_master_id", "pbp_id", "pos2", "team", "drafted_by", "pick", "yr", "year",
    "av", "g", "gs", "pb", "ap1", "tab", "updated_at",
]
MEASURES = ["av", "g", "gs", "pb", "ap1"]
# What draft classes are worked out from.
CLASS_SEASON_COLUMNS = [c for c in TYPED_COLUMNS if c not in ("tab", "updated_at")]
SEASON_KEY = ["fo_master_id", "year"]

# Draft years whose classes the study follows.
STUDY_FIRST_DRAFT_YEAR = 2012
STUDY_LAST_DRAFT_YEAR = 2017

# Career weights: the best season weighs 1, each next one 0.05 less, down to 0 at rank 21.
WEIGHTED_RANKS = 21


def stack_tabs(tabs: Sequence[DataFrame]) -> DataFrame:
    """Stack export tabs by column name after cleaning the headers; absent columns become null."""
    cleaned = [t.toDF(*clean_names(t.columns)) for t in tabs]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), cleaned)


def typed_seasons(tabs: Sequence[DataFrame]) -> DataFrame:
    """Stacked, typed season rows: ``NA`` text is null, pick is an integer, years are integers.

    Every input row is kept, repeats included.
    """
    df = stack_tabs(tabs)
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    df = df.withColumns({c: null_if_text(F.col(c)) for c in strings})
    df = df.withColumns(
        {
            "pick": parse_int_text(F.col("pick").cast("string")),
            "yr": whole_number(F.col("yr").cast("double")),
            "year": whole_number(F.col("year").cast("double")),
            **{m: nan_to_null(F.col(m).cast("double")) for m in MEASURES},
        }
    )
    return df.select(*TYPED_COLUMNS, *[c for c in df.columns if c not in TYPED_COLUMNS])


def current_seasons(typed: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Newest version of each player season: the rows with the latest ``updated_at`` per
    (fo_master_id, year), exact repeats once. Rows tied at the latest all stay if they differ in any
    column, so repeats are judged before anything is projected away.

    Missing keys form their own groups. Running it on its own output changes nothing. Rows are shuffled and
    sorted once, by key, for both the latest time and the repeats; a player season has few versions, which
    bounds the window. Repeats have equal 64-bit hashes of their other columns, which are compared within a
    player season and time only, so that wide rows are never grouped.

    With ``columns``, only these are returned and shuffled. The rows are the same.
    """
    columns = list(columns if columns is not None else typed.columns)
    kept = list(dict.fromkeys([*SEASON_KEY, "updated_at", *columns]))
    others = [x for c in typed.columns if c not in (*SEASON_KEY, "updated_at") for x in (F.col(c), F.col(c).isNull())]
    rows = typed.select(*kept, F.xxhash64(*others).alias("__others")).repartition(*SEASON_KEY)
    versions = keyed_window(SEASON_KEY).orderBy(F.col("updated_at").desc_nulls_last(), "__others")
    ranked = with_key_hash(rows, SEASON_KEY).withColumns({
        "__latest": F.max("updated_at").over(versions.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)),
        "__first": first_of_equals(versions),
    })
    return ranked.where(F.col("updated_at").eqNullSafe(F.col("__latest")) & F.col("__first")).select(*columns)


def merge_current(current: DataFrame, arriving: DataFrame) -> DataFrame:
    """Merge newly exported rows into the current table: the newest ``updated_at`` wins per key."""
    return current_seasons(current.unionByName(arriving.select(*current.columns)))


def merged_changes(stored: DataFrame, merged: DataFrame) -> DataFrame:
    """Rows that a merge puts into or takes out of the current table, with ``change``.

    ``inserted`` rows have a player season that was not stored, ``updated`` rows one that was, and
    ``superseded`` rows were stored and are gone. Rows are compared over all columns, and both tables
    are shuffled once, by key.
    """
    yes, no = F.lit(True), F.lit(False)
    both = stored.withColumns({"__old": yes, "__new": no}).unionByName(merged.withColumns({"__old": no, "__new": yes}))
    rows = both.repartition(*SEASON_KEY).groupBy(*stored.columns).agg(F.bool_or("__old").alias("__old"), F.bool_or("__new").alias("__new"))
    known = F.bool_or("__old").over(Window.partitionBy(*SEASON_KEY))
    change = F.when(F.col("__old"), F.lit("superseded")).when(known, F.lit("updated")).otherwise(F.lit("inserted"))
    return rows.withColumn("change", change).where(F.col("__old") != F.col("__new")).drop("__old", "__new")


def study_draftees(current: DataFrame) -> DataFrame:
    return current.where(F.col("yr").between(STUDY_FIRST_DRAFT_YEAR, STUDY_LAST_DRAFT_YEAR))


def career_value(current: DataFrame) -> DataFrame:
    """Add ``av_rank``, ``av_weight`` and ``car_av`` to each draftee season.

    ``av_rank`` is the dense rank of av times season, descending, among the player's seasons with a
    known av; ``av_weight`` = (21 - rank) / 20 for ranks 1-21; ``car_av`` sums av times weight over
    the player and is missing if any weight is. Both windows share one partitioning by player, so
    the rows are shuffled once; a player's current rows are one per season, which bounds the
    window. The sum is of av * (21 - rank), divided by 20 last, so it does not depend on order.
    """
    rows = with_key_hash(study_draftees(current).withColumn("__v", F.col("av") * F.col("year")), ["fo_master_id"])
    player = keyed_window(["fo_master_id"])
    ordered = player.orderBy(F.col("__v").desc_nulls_last())
    ranked = rows.withColumn(
        "av_rank", F.when(F.col("av").isNotNull(), F.dense_rank().over(ordered).cast("bigint"))
    )
    in_range = F.col("av_rank").between(1, WEIGHTED_RANKS)
    weighted = ranked.withColumn(
        "av_weight",
        F.when(in_range, (F.lit(WEIGHTED_RANKS) - F.col("av_rank")) / F.lit(float(WEIGHTED_RANKS - 1))),
    )
    term = F.col("av") * (F.lit(WEIGHTED_RANKS) - F.col("av_rank"))
    car = F.when(
        F.count("av_weight").over(player) == F.count(F.lit(1)).over(player),
        F.sum(F.when(in_range, term)).over(player) / F.lit(float(WEIGHTED_RANKS - 1)),
    )
    return weighted.withColumn("car_av", car).drop("__v", KEY_HASH)


def team_names(current: DataFrame, team_codes: DataFrame) -> DataFrame:
    """Attach the franchise name of each season's team code; the code table is a fixed dimension."""
    codes = F.broadcast(team_codes.select("team", "team_name"))
    return left_join_null_safe(current, codes, ["team"])


def player_career_summary(current: DataFrame) -> DataFrame:
    """Per player over all current seasons: seasons, first and last season, value, games, teams."""
    return current.groupBy("fo_master_id").agg(
        F.count_distinct("year").alias("n_seasons"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        sum_or_zero("av").alias("total_av"),
        sum_or_zero("g").alias("total_g"),
        F.count_distinct("team").alias("n_teams"),
    )


def field_completeness(typed: DataFrame, by: str = "tab") -> DataFrame:
    """Per export tab and column: rows, non-missing values and whether the column is complete.

    One aggregation counts every column at once; the result is melted to one row per column.
    """
    cols = [c for c in typed.columns]
    counts = typed.groupBy(by).agg(
        F.count(F.lit(1)).alias("__n"), *[F.count(F.col(c)).alias(f"__f_{i}") for i, c in enumerate(cols)]
    )
    long = counts.unpivot(
        [by, "__n"], [f"__f_{i}" for i in range(len(cols))], "__slot", "filled"
    )
    names = F.create_map(*[x for i, c in enumerate(cols) for x in (F.lit(f"__f_{i}"), F.lit(c))])
    return long.select(
        F.col(by),
        names[F.col("__slot")].alias("column"),
        F.col("__n").alias("n"),
        F.col("filled"),
        (F.col("filled") == F.col("__n")).alias("complete"),
    )


# Reference SQL (DuckDB) over the raw tables, stating what the season queries return.
TYPED_SEASONS_SQL = """
SELECT * REPLACE (
  nullif(fo_master_id, 'NA') AS fo_master_id, nullif(pbp_id, 'NA') AS pbp_id, nullif(player, 'NA') AS player,
  nullif(pos, 'NA') AS pos, nullif(pos2, 'NA') AS pos2, nullif(team, 'NA') AS team,
  nullif(drafted_by, 'NA') AS drafted_by, nullif(college, 'NA') AS college, nullif(height, 'NA') AS height,
  nullif(notes, 'NA') AS notes, nullif(tab, 'NA') AS tab,
  CASE WHEN trim(pick) = 'NA' THEN NULL ELSE try_cast(trim(pick) AS BIGINT) END AS pick,
  CASE WHEN NOT isnan(yr) AND yr = floor(yr) THEN CAST(yr AS BIGINT) END AS yr,
  CASE WHEN NOT isnan(year) AND year = floor(year) THEN CAST(year AS BIGINT) END AS year,
  CASE WHEN NOT isnan(av) THEN av END AS av, CASE WHEN NOT isnan(g) THEN g END AS g,
  CASE WHEN NOT isnan(gs) THEN gs END AS gs, CASE WHEN NOT isnan(pb) THEN pb END AS pb,
  CASE WHEN NOT isnan(ap1) THEN ap1 END AS ap1)
FROM player_seasons
"""

CURRENT_SEASONS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM ({TYPED_SEASONS_SQL}) t),
l AS (SELECT fo_master_id, year, max(updated_at) AS latest FROM d GROUP BY fo_master_id, year)
SELECT d.* FROM d JOIN l
  ON d.fo_master_id IS NOT DISTINCT FROM l.fo_master_id AND d.year IS NOT DISTINCT FROM l.year
 AND d.updated_at IS NOT DISTINCT FROM l.latest
"""

LATEST_SEASON_ROWS_SQL = f"""
SELECT fo_master_id, year, team, av, g, gs, updated_at FROM ({CURRENT_SEASONS_SQL}) c
"""

CAREER_VALUE_ROWS_SQL = f"""
WITH r AS (
  SELECT *, CASE WHEN av IS NOT NULL THEN
              dense_rank() OVER (PARTITION BY fo_master_id ORDER BY av * year DESC NULLS LAST) END AS av_rank
  FROM ({CURRENT_SEASONS_SQL}) c WHERE yr BETWEEN 2012 AND 2017),
w AS (SELECT *, CASE WHEN av_rank BETWEEN 1 AND 21 THEN (21 - av_rank) / 20.0::DOUBLE END AS av_weight FROM r)
SELECT *, CASE WHEN count(av_weight) OVER p = count(*) OVER p
               THEN sum(CASE WHEN av_rank BETWEEN 1 AND 21 THEN av * (21 - av_rank) END) OVER p / 20.0::DOUBLE
          END AS car_av
FROM w WINDOW p AS (PARTITION BY fo_master_id)
"""

CAREER_VALUE_SQL = f"""
SELECT fo_master_id, year, yr, av, CAST(av_rank AS BIGINT) AS av_rank, av_weight, car_av
FROM ({CAREER_VALUE_ROWS_SQL}) v
"""

TEAM_CODE_LOOKUP_SQL = f"""
SELECT c.fo_master_id, c.year, c.team, k.team_name
FROM ({CURRENT_SEASONS_SQL}) c LEFT JOIN team_codes k ON c.team IS NOT DISTINCT FROM k.team
"""

PLAYER_CAREER_SUMMARY_SQL = f"""
SELECT fo_master_id, CAST(count(DISTINCT year) AS BIGINT) AS n_seasons,
       min(year) AS first_year, max(year) AS last_year,
       coalesce(sum(av), 0) AS total_av, coalesce(sum(g), 0) AS total_g,
       CAST(count(DISTINCT team) AS BIGINT) AS n_teams
FROM ({CURRENT_SEASONS_SQL}) c GROUP BY fo_master_id
"""
