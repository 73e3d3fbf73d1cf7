"""Typed scans of the study's input tables.

Each table is read with a declared schema rather than an inferred one, so that a changed export fails
loudly instead of shifting types. ``read_table`` reads ``<root>/<name>.parquet``; the folder is always
an argument.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PLAYER_SEASONS = T.StructType(
    [
        T.StructField("fo_master_id", T.StringType()),
        T.StructField("pbp_id", T.StringType()),
        T.StructField("player", T.StringType()),
        T.StructField("pos", T.StringType()),
        T.StructField("pos2", T.StringType()),
        T.StructField("team", T.StringType()),
        T.StructField("drafted_by", T.StringType()),
        T.StructField("draft_round", T.DoubleType()),
        T.StructField("pick", T.StringType()),
        T.StructField("yr", T.DoubleType()),
        T.StructField("year", T.DoubleType()),
        T.StructField("age", T.DoubleType()),
        T.StructField("college", T.StringType()),
        T.StructField("height", T.StringType()),
        T.StructField("weight", T.DoubleType()),
        T.StructField("g", T.DoubleType()),
        T.StructField("gs", T.DoubleType()),
        T.StructField("av", T.DoubleType()),
        T.StructField("pb", T.DoubleType()),
        T.StructField("ap1", T.DoubleType()),
        T.StructField("pass_yds", T.DoubleType()),
        T.StructField("rush_yds", T.DoubleType()),
        T.StructField("rec_yds", T.DoubleType()),
        T.StructField("tackles", T.DoubleType()),
        T.StructField("sacks", T.DoubleType()),
        T.StructField("ints", T.DoubleType()),
        T.StructField("fg_made", T.DoubleType()),
        T.StructField("notes", T.StringType()),
        T.StructField("tab", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

SNAP_COUNTS = T.StructType(
    [
        T.StructField("season", T.StringType()),
        T.StructField("player", T.StringType()),
        T.StructField("team", T.StringType()),
        T.StructField("position", T.StringType()),
        T.StructField("total_snaps", T.LongType()),
        T.StructField("off_snaps", T.LongType()),
        T.StructField("off_snap_pct", T.StringType()),
        T.StructField("def_snaps", T.LongType()),
        T.StructField("def_snap_pct", T.StringType()),
        T.StructField("st_snaps", T.LongType()),
        T.StructField("st_snap_pct", T.StringType()),
        T.StructField("scraped_at", T.TimestampType()),
    ]
)

WEB_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("season", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.LongType()),
        T.StructField("html", T.StringType()),
    ]
)

DRAFT_GRADES = T.StructType(
    [
        T.StructField("year", T.LongType()),
        T.StructField("team", T.StringType()),
        T.StructField("site", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("letter", T.StringType()),
        T.StructField("number", T.DoubleType()),
        T.StructField("published_at", T.TimestampType()),
    ]
)

TEAMS = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("league", T.StringType()),
        T.StructField("primary", T.StringType()),
        T.StructField("secondary", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("mascot", T.StringType()),
        T.StructField("division", T.StringType()),
    ]
)

TEAM_CODES = T.StructType(
    [
        T.StructField("team", T.StringType()),
        T.StructField("team_name", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "player_seasons": PLAYER_SEASONS,
    "snap_counts": SNAP_COUNTS,
    "web_pages": WEB_PAGES,
    "draft_grades": DRAFT_GRADES,
    "teams": TEAMS,
    "team_codes": TEAM_CODES,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, name) for name in names]
