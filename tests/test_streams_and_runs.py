"""Stream jobs match their batch jobs after a stop and restart, and a stopped study run resumes to
the same tables as a clean run."""

from __future__ import annotations

import datetime
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import rows_of
from test_worked_examples import season_rows
from draftlens.plans import grades as G
from draftlens.plans import pages as P
from draftlens.plans import seasons as S
from draftlens.plans.run import STAGES, run_study
from draftlens.sources.tables import WEB_PAGES, read_table
from draftlens.streaming import jobs as J

WAVES = 2


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _run_waves(spark, folder, name, start):
    """Feed the table in two waves of files; restart the query on the same checkpoint after each."""
    base = _scratch()
    incoming, table, checkpoint = f"{base}/in", f"{base}/table", f"{base}/cp"
    source = read_table(spark, folder, name)
    wave = F.pmod(F.xxhash64(*[F.col(c) for c in source.columns]), F.lit(WAVES))
    for w in range(WAVES):
        source.where(wave == w).repartition(3).write.mode("append").parquet(incoming)
        start(J.read_table_stream(spark, incoming, name, files_per_batch=1), table, checkpoint).awaitTermination()
    return table


def test_snap_page_stream_equals_batch(spark, small_dir):
    table = _run_waves(spark, small_dir, "web_pages", J.start_snap_page_stream)
    streamed = J.read_snap_page_table(spark, table)
    batch = P.snap_page_rows(read_table(spark, small_dir, "web_pages")).select(*P.SNAP_PAGE_COLUMNS)
    assert rows_of(streamed) == rows_of(batch)


def test_season_version_stream_equals_batch(spark, small_dir):
    table = _run_waves(spark, small_dir, "player_seasons", J.start_season_version_stream)
    streamed = J.read_current_seasons(spark, table)
    batch = S.current_seasons(S.typed_seasons([read_table(spark, small_dir, "player_seasons")]))
    assert rows_of(streamed) == rows_of(batch.select(*streamed.columns))


def _arrive(spark, rows, base, wave, start, table, checkpoint):
    """Stream one wave of rows from a folder of its own."""
    rows.write.parquet(f"{base}/in-{wave}")
    start(J.read_table_stream(spark, f"{base}/in-{wave}", "player_seasons"), table, checkpoint).awaitTermination()


def test_late_and_older_versions_from_new_streams(spark):
    # Made-up season rows: a correction, then an older version arriving after it, each with a new checkpoint.
    old, new = datetime.datetime(2020, 1, 1), datetime.datetime(2020, 6, 1)
    first = [dict(year=2015.0, av=3.0, updated_at=old), dict(year=2016.0, av=1.0, updated_at=old), dict(year=None, av=9.0, updated_at=old)]
    second = [dict(year=2015.0, av=5.0, updated_at=new)]
    base = _scratch()
    for wave, rows in enumerate((first, second, first)):
        frame = season_rows(spark, [dict(r, fo_master_id="p") for r in rows])
        _arrive(spark, frame, base, wave, J.start_season_version_stream, f"{base}/table", f"{base}/cp-{wave}")
    got = sorted((str(r.year), r.av) for r in J.read_current_seasons(spark, f"{base}/table").collect())
    assert got == [("2015", 5.0), ("2016", 1.0), ("None", 9.0)]


def test_new_checkpoint_continues_a_table(spark, small_dir):
    seasons = read_table(spark, small_dir, "player_seasons")
    half = F.pmod(F.xxhash64("fo_master_id"), F.lit(2))
    base = _scratch()
    for wave in range(2):
        _arrive(spark, seasons.where(half == wave), base, wave, J.start_season_version_stream, f"{base}/table", f"{base}/cp-{wave}")
    streamed = J.read_current_seasons(spark, f"{base}/table")
    assert rows_of(streamed) == rows_of(S.current_seasons(S.typed_seasons([seasons])).select(*streamed.columns))


def test_consensus_stream_equals_batch(spark, small_dir):
    table = _run_waves(spark, small_dir, "draft_grades", J.start_consensus_stream)
    streamed = J.read_consensus_table(spark, table)
    prepared = G.prepare_grades(G.loaded_grades(read_table(spark, small_dir, "draft_grades")),
                                read_table(spark, small_dir, "teams"))
    batch = G.consensus_rows(prepared).select(*J.CONSENSUS_STREAM_COLUMNS)
    assert rows_of(streamed) == rows_of(batch)


def test_median_from_counts(spark):
    counts = spark.createDataFrame(
        [("a", 1.0, 2), ("a", 3.0, 1), ("b", 2.0, 1), ("b", 4.0, 1), ("c", None, 3), ("d", None, 1), ("d", 7.0, 1)],
        "k string, number double, n bigint",
    )
    got = {r["k"]: r["number"] for r in J.median_from_counts(counts, ["k"]).collect()}
    assert got == {"a": 1.0, "b": 3.0, "c": None, "d": 7.0}


def test_study_resumes_after_stop(spark, small_dir):
    clean_out, resumed_out = _scratch(), _scratch()
    clean = {r["stage"]: r for r in run_study(spark, small_dir, clean_out).collect()}
    first = run_study(spark, small_dir, resumed_out, until="classes").collect()
    assert [r["stage"] for r in first] == STAGES[: STAGES.index("classes") + 1]
    # An attempt of the next stage that died before committing: it must be ignored.
    os.makedirs(f"{resumed_out}/grades_with_consensus/attempt-00000000-interrupted")
    with open(f"{resumed_out}/grades_with_consensus/attempt-00000000-interrupted/part-0.parquet", "wb") as fh:
        fh.write(b"not a finished table")
    resumed = {r["stage"]: r for r in run_study(spark, small_dir, resumed_out).collect()}
    done = STAGES.index("classes")
    assert all(not resumed[s]["ran_now"] for s in STAGES[: done + 1])
    assert all(resumed[s]["ran_now"] for s in STAGES[done + 1:])
    for stage in ("graded_classes", "model_coefficients", "model_scores"):
        assert resumed[stage]["n_rows"] == clean[stage]["n_rows"]
    for stage in ("model_coefficients", "model_summary"):
        clean_rows = rows_of(spark.read.parquet(_committed(clean_out, stage)))
        assert rows_of(spark.read.parquet(_committed(resumed_out, stage))) == clean_rows


def _committed(out: str, stage: str) -> str:
    for name in sorted(os.listdir(f"{out}/{stage}")):
        if os.path.exists(f"{out}/{stage}/{name}/_SUCCESS"):
            return f"{out}/{stage}/{name}"
    raise AssertionError(f"no committed attempt of {stage}")


def test_pages_of_one_file_are_parsed_by_several_tasks(spark, tmp_path):
    # Made-up pages, all in one file.
    page = "<table></table><table><tr><th>player</th></tr><tr><td>P{0}</td></tr></table>"
    rows = [(i, "snaps", "2019", f"http://a.example/{i}", None, 200, page.format(i)) for i in range(40)]
    spark.createDataFrame(rows, WEB_PAGES).coalesce(1).write.parquet(str(tmp_path / "in"))
    table = str(tmp_path / "table")
    stream = spark.readStream.schema(WEB_PAGES).parquet(str(tmp_path / "in"))
    J.start_snap_page_stream(stream, table, str(tmp_path / "progress")).awaitTermination()
    found = J.read_snap_page_table(spark, table)
    assert sorted(r.player for r in found.collect()) == sorted(f"P{i}" for i in range(40))
    assert found.select(F.input_file_name()).distinct().count() > 1
