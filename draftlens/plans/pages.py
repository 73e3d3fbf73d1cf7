"""Stored web pages: snap-count tables, the draft value chart, and de-duplicated fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftlens.functions.text import empty_to_null, parse_count_text
from draftlens.operators.ranking import row_numbers
from draftlens.sources.html_tables import cell, page_table_rows

OK_STATUS = 200
SNAP_PAGE_KIND = "snaps"
VALUE_CHART_KIND = "value_chart"

# Position of the snap table on a snap-count page; the first table is a legend.
SNAP_TABLE_POSITION = 2

SNAP_PAGE_COLUMNS = [
    "page_id", "season", "player", "team", "position", "total_snaps",
    "off_snaps", "off_snap_pct", "def_snaps", "def_snap_pct", "st_snaps", "st_snap_pct",
]
_COUNT_CELLS = ["total_snaps", "off_snaps", "def_snaps", "st_snaps"]
_TEXT_CELLS = ["player", "team", "position", "off_snap_pct", "def_snap_pct", "st_snap_pct"]


def successful_pages(pages: DataFrame, kind: str | None = None) -> DataFrame:
    ok = F.col("status") == F.lit(OK_STATUS)
    if kind is not None:
        ok = ok & (F.col("kind") == F.lit(kind))
    return pages.where(ok)


def snap_page_rows(pages: DataFrame) -> DataFrame:
    """Typed rows of the snap table of every successful snap-count page.

    Counts lose their thousands commas and become integers; shares stay text as shown; empty cells
    are null. A page without a second table gives no rows; a re-fetched page gives its rows again
    under its own ``page_id``.
    """
    wanted = successful_pages(pages, SNAP_PAGE_KIND)
    rows = page_table_rows(wanted, nth=SNAP_TABLE_POSITION, keep=("season",))
    return rows.select(
        "page_id",
        "season",
        *[empty_to_null(cell(c)).alias(c) for c in ["player", "team", "position"]],
        parse_count_text(cell("total_snaps")).alias("total_snaps"),
        *[
            c
            for u in ["off", "def", "st"]
            for c in (
                parse_count_text(cell(f"{u}_snaps")).alias(f"{u}_snaps"),
                empty_to_null(cell(f"{u}_snap_pct")).alias(f"{u}_snap_pct"),
            )
        ],
    )


def latest_page(pages: DataFrame, kind: str) -> DataFrame:
    """The successful page of a kind with the latest ``fetched_at`` (smallest ``page_id`` on a tie).

    Only the chosen id reaches the driver; the page itself is then read with a pushed-down filter.
    """
    ok = successful_pages(pages, kind)
    chosen = ok.agg(F.max_by("page_id", F.struct(F.col("fetched_at"), -F.col("page_id"))).alias("id")).first()
    if chosen is None or chosen["id"] is None:
        return ok.where(F.lit(False))
    return ok.where(F.col("page_id") == F.lit(chosen["id"]))


def value_chart_cells(page: DataFrame) -> DataFrame:
    """Every cell of every table on the page, stacked by cleaned header name, in page order."""
    rows = page_table_rows(page)
    return rows.select(
        "table_index",
        "row_index",
        F.posexplode("cells").alias("col_index", "text"),
        "header",
    ).select(
        "table_index",
        "row_index",
        "col_index",
        F.try_element_at(F.col("header"), (F.col("col_index") + 1).cast("int")).alias("name"),
        empty_to_null(F.trim(F.col("text"))).alias("text"),
    )


def pick_values(page: DataFrame) -> DataFrame:
    """Pick-to-value table from a page of side-by-side Pick, Value and spacer columns.

    A column with a missing cell in any stacked row is dropped whole (so is every spacer and the
    short last block); the remaining value columns are melted, sorted by descending value with ties
    in page order (row, then column), and numbered from 1. The page's own pick numbers are ignored.
    """
    cells = value_chart_cells(page)
    n_rows = cells.select("table_index", "row_index").distinct()
    total = n_rows.count()
    complete = (
        cells.where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.count("text").alias("filled"))
        .where((F.col("filled") == F.lit(total)) & F.col("name").startswith("value"))
        .select("name")
    )
    values = cells.join(F.broadcast(complete), "name", "left_semi").select(
        F.col("text").try_cast("double").alias("fs_draft_value"), "table_index", "row_index", "col_index"
    ).where(F.col("fs_draft_value").isNotNull())
    numbered = row_numbers(
        values,
        ["fs_draft_value", "table_index", "row_index", "col_index"],
        [True, False, False, False],
        "pick",
    )
    return numbered.select("pick", "fs_draft_value")


def value_chart(pages: DataFrame) -> DataFrame:
    """The pick-to-value table of the latest stored value chart."""
    return pick_values(latest_page(pages, VALUE_CHART_KIND))


def latest_fetches(pages: DataFrame) -> DataFrame:
    """The newest successful fetch of each address and how many successful fetches it had."""
    ok = successful_pages(pages)
    order = F.struct(F.col("fetched_at"), -F.col("page_id"))
    kept = F.struct("page_id", "kind", "season", "url", "fetched_at")
    return (
        ok.groupBy("url")
        .agg(F.max_by(kept, order).alias("__kept"), F.count(F.lit(1)).alias("n_fetches"))
        .select(
            "__kept.page_id", "__kept.kind", "__kept.season", "__kept.url", "__kept.fetched_at", "n_fetches"
        )
    )


# Reference SQL (DuckDB) over the raw page table.
LATEST_FETCHES_SQL = """
SELECT page_id, kind, season, url, fetched_at, n_fetches FROM (
  SELECT page_id, kind, season, url, fetched_at,
         row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id) AS k,
         CAST(count(*) OVER (PARTITION BY url) AS BIGINT) AS n_fetches
  FROM web_pages WHERE status = 200) p
WHERE k = 1
"""
