"""Where jobs write their tables, and how stage outputs are committed.

Every job writes to a fresh folder under a shared root and never overwrites or deletes an existing
path. The root is the cluster's ``spark.checkpoint.dir``; only a local session without one gets a new
scratch folder of its own. Stage tables of a study run are committed by Spark's ``_SUCCESS`` marker:
an attempt without it was interrupted and is never read, so a resumed run can simply write a new
attempt beside it.
"""

from __future__ import annotations

import datetime
import json
import tempfile
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SUCCESS_MARKER = "_SUCCESS"


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty when it does not exist."""
    fs, hpath = _hadoop_fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(status.getPath().getName()) for status in fs.listStatus(hpath))


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables: ``spark.checkpoint.dir`` of the session.

    A local session that has none gets a fresh scratch folder, which also becomes its checkpoint
    directory. A cluster session without the setting is an error, since executors cannot share a
    machine-local folder.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sc.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable, keeping a directory the session already has."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(work_root(spark) + "/checkpoints")


def new_attempt_name() -> str:
    stamp = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"attempt-{stamp}-{uuid.uuid4().hex[:8]}"


def job_output_path(spark: SparkSession, table: str) -> str:
    """A folder that no earlier run used, for one written table."""
    return f"{work_root(spark)}/draftlens/{table}/{new_attempt_name()}"


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    fmt: str = "parquet",
) -> DataFrame:
    """Write ``df`` to a new folder and return the table read back with the same schema and order.

    Reading back cuts the lineage, so later stages do not recompute the inputs if an executor is
    lost. Partition columns keep their declared types.
    """
    schema: StructType = df.schema
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    spark = df.sparkSession
    return spark.read.format(fmt).schema(schema).load(path).select(*df.columns)


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hpath = _hadoop_fs(spark, path)
    out = fs.create(hpath, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hpath = _hadoop_fs(spark, path)
    stream = fs.open(hpath)
    try:
        jvm = spark.sparkContext._jvm
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def committed_attempt(spark: SparkSession, stage_dir: str, newest: bool = False) -> str | None:
    """The first (or ``newest``) committed attempt under a stage folder, or ``None`` if none ever finished."""
    names = list_children(spark, stage_dir)
    for name in reversed(names) if newest else names:
        if name.startswith("attempt-") and path_exists(spark, f"{stage_dir}/{name}/{SUCCESS_MARKER}"):
            return f"{stage_dir}/{name}"
    return None


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hpath = _hadoop_fs(spark, path)
    fs.mkdirs(hpath)


def stage_table(
    spark: SparkSession,
    stage_dir: str,
    build: Callable[[], DataFrame],
    partition_by: Sequence[str] = (),
) -> tuple[DataFrame, bool]:
    """Return a stage's committed table, building and committing it only if no attempt finished.

    The second value tells whether the stage ran now.
    """
    done = committed_attempt(spark, stage_dir)
    if done is not None:
        schema = StructType.fromJson(json.loads(read_text(spark, done + ".schema.json")))
        return spark.read.schema(schema).parquet(done).select(*schema.fieldNames()), False
    df = build()
    attempt = f"{stage_dir}/{new_attempt_name()}"
    _write_text(spark, attempt + ".schema.json", df.schema.json())
    return write_table(df, attempt, partition_by), True
