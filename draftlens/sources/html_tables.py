"""Tables extracted from stored web pages, on the executors.

Stored pages are a column of HTML text. ``page_table_rows`` parses them with ``mapInPandas`` (Arrow
batches, one Python worker per task) and emits one row per table row: the page, the table's position
in document order, the row's position, the cleaned header of its table and the row's cell texts.
Everything after that, typing, stacking by header name and reshaping, is ordinary Spark SQL.

The parser is tolerant in the ways real pages need: omitted end tags close at the next cell, row or
table; entities are decoded; nested tables are numbered by their start tags and keep their own
cells; a page without tables yields nothing.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import chain, islice

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from draftlens.functions.text import clean_names

# Send this package's code to the Python workers with each task, so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules["draftlens"])

ROW_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("table_index", T.IntegerType()),
        T.StructField("row_index", T.IntegerType()),
        T.StructField("header", T.ArrayType(T.StringType())),
        T.StructField("cells", T.ArrayType(T.StringType())),
    ]
)

# Rows a Python worker holds before it hands them to Spark.
ROWS_PER_CHUNK = 5_000

_SECTION_TAGS = {"thead", "tbody", "tfoot"}


class _Table:
    __slots__ = ("rows", "row", "cell", "cell_tag")

    def __init__(self) -> None:
        self.rows: list[list[tuple[str, str]]] = []
        self.row: list[tuple[str, str]] | None = None
        self.cell: list[str] | None = None
        self.cell_tag = "td"

    def close_cell(self) -> None:
        if self.cell is not None:
            if self.row is None:
                self.row = []
            self.row.append((self.cell_tag, "".join(self.cell).strip()))
            self.cell = None

    def close_row(self) -> None:
        self.close_cell()
        if self.row:
            self.rows.append(self.row)
        self.row = None


class TableParser(HTMLParser):
    """Collects every ``<table>`` of a document as rows of ``(tag, text)`` cells."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tables: list[_Table] = []
        self._open: list[_Table] = []

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            table = _Table()
            self.tables.append(table)
            self._open.append(table)
            return
        if not self._open:
            return
        top = self._open[-1]
        if tag == "tr" or tag in _SECTION_TAGS:
            top.close_row()
        elif tag in ("td", "th"):
            top.close_cell()
            if top.row is None:
                top.row = []
            top.cell = []
            top.cell_tag = tag
        elif tag == "br" and top.cell is not None:
            top.cell.append(" ")

    def handle_endtag(self, tag):
        if not self._open:
            return
        top = self._open[-1]
        if tag == "table":
            top.close_row()
            self._open.pop()
        elif tag == "tr" or tag in _SECTION_TAGS:
            top.close_row()
        elif tag in ("td", "th"):
            top.close_cell()

    def handle_data(self, data):
        if self._open and self._open[-1].cell is not None:
            self._open[-1].cell.append(data)

    def finish(self) -> list[list[list[tuple[str, str]]]]:
        self.close()
        while self._open:
            self._open.pop().close_row()
        return [t.rows for t in self.tables]


def parse_tables(html: str | None) -> list[list[list[tuple[str, str]]]]:
    """All tables of a page, in start-tag order, as rows of ``(tag, text)`` cells."""
    if not html:
        return []
    parser = TableParser()
    parser.feed(html)
    return parser.finish()


def _split_header(rows: list[list[tuple[str, str]]]) -> tuple[list[str], list[list[str]]]:
    """Header texts and body rows: the header is the first all-``th`` row; body rows hold a ``td``."""
    header: list[str] = []
    body: list[list[str]] = []
    for row in rows:
        tags = {tag for tag, _ in row}
        if not header and tags == {"th"} and not body:
            header = [text for _, text in row]
        elif "td" in tags:
            body.append([text for _, text in row])
    return header, body


def _rows_of_pages(nth: int | None, keep: list[str], schema: T.StructType):
    def table_rows(batch: pd.DataFrame) -> Iterator[tuple]:
        for page_id, html, *kept in zip(batch["page_id"], batch["html"], *[batch[k] for k in keep]):
            tables = parse_tables(html)
            for t_index in range(len(tables)) if nth is None else range(nth - 1, min(nth, len(tables))):
                header, body = _split_header(tables[t_index])
                names = clean_names(header)
                for r_index, cells in enumerate(body):
                    yield (int(page_id), t_index + 1, r_index + 1, names, cells, *kept)

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = chain.from_iterable(map(table_rows, batches))
        while chunk := list(islice(rows, ROWS_PER_CHUNK)):
            yield pd.DataFrame(chunk, columns=schema.names)

    return extract


def page_table_rows(pages: DataFrame, nth: int | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per body row of each page's tables (or only of its ``nth`` table, counted from 1).

    ``pages`` needs ``page_id`` and ``html``; filter it before calling, so that only wanted pages
    reach Python. Columns named in ``keep`` (strings or numbers of the page) are carried along.
    """
    keep_fields = [pages.schema[k] for k in keep]
    schema = T.StructType(ROW_SCHEMA.fields + [T.StructField(f.name, f.dataType) for f in keep_fields])
    return pages.select("page_id", "html", *keep).mapInPandas(
        _rows_of_pages(nth, list(keep), schema), schema
    )


def cell(name: str) -> F.Column:
    """The text of the cell under header ``name`` (null if the table has no such column)."""
    pos = F.array_position(F.col("header"), F.lit(name))
    return F.when(pos > 0, F.try_element_at(F.col("cells"), pos.cast("int")))
