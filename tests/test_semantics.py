"""Rules where Spark and the study's own conventions differ, HTML edge cases, and properties."""

from __future__ import annotations

import statistics

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conftest import rows_of
from draftlens.functions.grades import band_letter
from draftlens.operators.aggregates import count_distinct_with_null, sum_or_zero
from draftlens.operators.distributions import histogram
from draftlens.operators.joins import left_join_null_safe
from draftlens.operators.ranking import average_rank_table, percent_rank_column
from draftlens.plans import pages as P
from draftlens.sources.html_tables import parse_tables
from draftlens.sources.tables import WEB_PAGES
from draftlens.streaming.jobs import median_from_counts

SETTINGS = settings(max_examples=8, deadline=None)


def test_missing_join_keys_match(spark):
    left = spark.createDataFrame([(None, 1), ("a", 2)], "k string, x int")
    right = spark.createDataFrame([(None, "n"), ("a", "y")], "k string, y string")
    got = sorted((r["x"], r["y"]) for r in left_join_null_safe(left, right, ["k"]).collect())
    assert got == [(1, "n"), (2, "y")]


def test_distinct_count_includes_missing_and_sum_of_nothing_is_zero(spark):
    df = spark.createDataFrame([("g", None, None), ("g", "a", None), ("g", "a", None)], "g string, v string, m double")
    r = df.groupBy("g").agg(count_distinct_with_null("v").alias("n"), sum_or_zero("m").alias("s")).first()
    assert (r["n"], r["s"]) == (2, 0.0)


def test_percent_rank_skips_missing_and_lone_row_is_null(spark):
    df = spark.createDataFrame([(1.0,), (None,)], "v double")
    got = [r["p"] for r in percent_rank_column(df, "v", "p").collect()]
    assert got == [None, None]


def test_halves_round_to_even_before_banding(spark):
    df = spark.createDataFrame([(2.65,), (2.25,), (0.95,)], "m double")
    assert [r[0] for r in df.select(band_letter(F.col("m"))).collect()] == ["C+", "C", "D"]


def test_html_tables_with_omitted_end_tags_entities_and_nesting():
    # Made-up page: an unclosed cell and row, entities, and a table nested in a cell.
    html = (
        "<table><tr><th>A</th><th>B</th></tr><tr><td>x &amp; y<td>O&#39;Neil</table>"
        "<table><tr><th>Player</th></tr><tr><td><table><tr><td>inner</td></tr></table>outer</td></tr></table>"
    )
    tables = parse_tables(html)
    assert len(tables) == 3
    first_body = [[text for _, text in row] for row in tables[0]][1]
    assert first_body == ["x & y", "O'Neil"]
    assert parse_tables("<html>404 not found</html>") == []
    assert parse_tables(None) == []


def test_snap_pages_without_second_table_give_nothing(spark):
    # Made-up pages: an error page and a page with only a legend table.
    stamp = pd.Timestamp("2020-01-01").to_pydatetime()
    pages = spark.createDataFrame(
        [(1, "snaps", "2018", "u1", stamp, 404, "<html>gone</html>"),
         (2, "snaps", "2018", "u2", stamp, 200, "<table><tr><th>Key</th></tr><tr><td>1</td></tr></table>")],
        WEB_PAGES,
    )
    assert P.snap_page_rows(pages).count() == 0


@SETTINGS
@given(st.lists(st.integers(min_value=0, max_value=6), min_size=1, max_size=25), st.integers(1, 5))
def test_average_ranks_match_pandas_and_ignore_partitioning(spark, values, parts):
    df = spark.createDataFrame([(float(v),) for v in values], "v double").repartition(parts)
    got = {r["v"]: r["avg_rank"] for r in average_rank_table(df, "v").collect()}
    expected = pd.Series(values, dtype=float).rank(method="average")
    for v, r in zip(values, expected):
        assert got[float(v)] == r


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from("abc"), st.one_of(st.none(), st.integers(0, 9))), min_size=1, max_size=30))
def test_median_from_counts_is_exact(spark, pairs):
    rows = spark.createDataFrame([(k, None if v is None else float(v)) for k, v in pairs], "k string, number double")
    counts = rows.groupBy("k", "number").agg(F.count(F.lit(1)).alias("n"))
    got = {r["k"]: r["number"] for r in median_from_counts(counts, ["k"]).collect()}
    for k in {k for k, _ in pairs}:
        present = [v for kk, v in pairs if kk == k and v is not None]
        assert got[k] == (statistics.median(present) if present else None)


@SETTINGS
@given(st.lists(st.floats(min_value=0, max_value=4.3, allow_nan=False), min_size=2, max_size=40))
def test_histogram_counts_every_value_once(spark, values):
    df = spark.createDataFrame([("g", v) for v in values], "author string, norm double")
    assert sum(r["n"] for r in histogram(df, "norm", "author").collect()) == len(values)


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    from draftlens.plans import seasons as S
    from draftlens.sources.tables import read_table

    raw = read_table(spark, small_dir, "player_seasons")
    one = S.career_value(S.current_seasons(S.typed_seasons([raw.coalesce(1)])))
    many = S.career_value(S.current_seasons(S.typed_seasons([raw.repartition(7)])))
    assert rows_of(one) == rows_of(many)
