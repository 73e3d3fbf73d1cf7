"""Incremental jobs on Structured Streaming: snap pages, current season versions, consensus grades.

Each ``start_*`` function takes a streaming DataFrame of raw rows (see ``read_table_stream``), a
table folder and a checkpoint folder, and returns the running ``StreamingQuery``. Progress lives in
the checkpoint folder, so a stopped query restarted with the same folders resumes where it stopped:

* snap pages append parsed rows through the file sink, whose commit log makes each micro-batch
  visible exactly once;
* season exports append typed rows through the same sink, and the current version of each player
  season is worked out on reading, so rows may arrive in any order;
* consensus grades keep, in the stream's state store, one count per (class, grade value). That
  state is bounded by classes times the grade scale, whatever the number of grade rows, and each
  batch writes the small consensus table anew from the full counts, so late rows always count.

The file sink numbers its batches by checkpoint and skips numbers it has seen. So each new checkpoint
writes to a folder of its own inside the table, and a table can be continued by a new stream.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from draftlens.functions.grades import band_letter, rename_franchise
from draftlens.operators.joins import left_join_null_safe
from draftlens.plans import pages as P
from draftlens.plans import seasons as S
from draftlens.sources.tables import PLAYER_SEASONS, SCHEMAS
from draftlens.storage import committed_attempt, list_children, make_folder, new_attempt_name, path_exists

CONSENSUS_STREAM_COLUMNS = ["year", "team", "number", "letter"]


def read_table_stream(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files that arrive in ``folder`` as rows of input table ``name``."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer


# Appended tables ----------------------------------------------------------------------------------

def _sink_folder(spark: SparkSession, table: str, checkpoint: str) -> str:
    """The folder inside ``table`` for the rows of one checkpoint; a checkpoint without progress gets a new one."""
    name = f"stream-{hashlib.sha256(checkpoint.rstrip('/').encode()).hexdigest()[:16]}"
    earlier = [c for c in list_children(spark, table) if c.startswith(name)]
    if earlier and path_exists(spark, f"{checkpoint}/metadata"):
        return f"{table}/{earlier[-1]}"
    folder = f"{table}/{name}-{len(earlier):06d}"
    make_folder(spark, folder)
    return folder


def _append_stream(rows: DataFrame, table: str, checkpoint: str, partition_by: str, available_now: bool) -> StreamingQuery:
    writer = (
        rows.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy(partition_by)
        .outputMode("append")
    )
    return _trigger(writer, available_now).start(_sink_folder(rows.sparkSession, table, checkpoint))


def _read_appended(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """The rows that all streams into ``table`` have committed."""
    parts = [spark.read.schema(schema).parquet(f"{table}/{c}") for c in list_children(spark, table) if c.startswith("stream-")]
    return reduce(DataFrame.unionByName, parts, spark.createDataFrame([], schema)).select(*schema.fieldNames())


# Snap pages ---------------------------------------------------------------------------------------

def start_snap_page_stream(
    pages: DataFrame, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Parse arriving snap-count pages exactly as the batch job does and append the rows to
    ``table``, partitioned by season.

    The pages of a batch are spread over all cores first, as a few large files would otherwise be
    parsed by as few tasks.
    """
    spread = pages.repartition(pages.sparkSession.sparkContext.defaultParallelism, "page_id")
    rows = P.snap_page_rows(spread).select(*P.SNAP_PAGE_COLUMNS)
    return _append_stream(rows, table, checkpoint, "season", available_now)


def read_snap_page_table(spark: SparkSession, table: str) -> DataFrame:
    """The rows the snap page stream has committed, with season read back as text."""
    counts = {"page_id", "total_snaps", "off_snaps", "def_snaps", "st_snaps"}
    schema = ", ".join(f"{c} {'bigint' if c in counts else 'string'}" for c in P.SNAP_PAGE_COLUMNS)
    return _read_appended(spark, table, StructType.fromDDL(schema))


# Season versions ----------------------------------------------------------------------------------

def start_season_version_stream(
    seasons: DataFrame, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append arriving exports of player seasons to ``table`` as typed rows, partitioned by season."""
    return _append_stream(S.typed_seasons([seasons]), table, checkpoint, "year", available_now)


def read_current_seasons(spark: SparkSession, table: str) -> DataFrame:
    """The current version of each player season among all committed rows.

    A filter on ``year`` reads only the folders of those seasons.
    """
    typed = S.typed_seasons([spark.createDataFrame([], PLAYER_SEASONS)]).schema
    return S.current_seasons(_read_appended(spark, table, typed))


# Consensus grades ---------------------------------------------------------------------------------

def grade_value_counts(grades: DataFrame) -> DataFrame:
    """Rows per (year, renamed team, number); the stream keeps these counts as its state."""
    return grades.select("year", rename_franchise(F.col("team")).alias("team"), "number").groupBy(
        "year", "team", "number"
    ).agg(F.count(F.lit(1)).alias("n"))


def median_from_counts(counts: DataFrame, keys: list[str], value: str = "number", count: str = "n") -> DataFrame:
    """Exact median of ``value`` per group from (value, count) rows; missing values are skipped and
    a group with none gets null. Even totals average the two middle values."""
    present = counts.where(F.col(value).isNotNull())
    w = Window.partitionBy(*keys)
    running = present.select(
        *keys, value,
        F.sum(count).over(w.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("__cum"),
        F.sum(count).over(w).alias("__n"),
    )
    lo = F.floor((F.col("__n") + F.lit(1)) / F.lit(2))
    hi = F.floor(F.col("__n") / F.lit(2)) + F.lit(1)
    medians = running.groupBy(*keys).agg(
        F.min(F.when(F.col("__cum") >= lo, F.col(value))).alias("__lo"),
        F.min(F.when(F.col("__cum") >= hi, F.col(value))).alias("__hi"),
    ).select(*keys, ((F.col("__lo") + F.col("__hi")) / F.lit(2.0)).alias(value))
    groups = counts.select(*keys).distinct()
    return left_join_null_safe(groups, medians, keys).select(*keys, value)


def consensus_from_counts(counts: DataFrame) -> DataFrame:
    """Consensus grade per class from the value counts: median number and its banded letter."""
    med = median_from_counts(counts, ["year", "team"])
    return med.select("year", "team", "number", band_letter(F.col("number")).alias("letter"))


def start_consensus_stream(
    grades: DataFrame, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the consensus table at ``table`` current as grade rows arrive, in any order.

    Each batch writes the small table to a new folder, so readers always find a whole one.
    """

    def write(batch: DataFrame, _batch_id: int) -> None:
        consensus_from_counts(batch).write.parquet(f"{table}/{new_attempt_name()}")

    writer = (
        grade_value_counts(grades).writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
    )
    return _trigger(writer, available_now).start()


def read_consensus_table(spark: SparkSession, table: str) -> DataFrame:
    """The consensus grades as of the last finished batch."""
    newest = committed_attempt(spark, table, newest=True)
    if newest is None:
        raise FileNotFoundError(f"no finished consensus table at {table}")
    return spark.read.parquet(newest).select(*CONSENSUS_STREAM_COLUMNS)
