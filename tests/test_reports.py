"""Reports beside the study's tables, against small examples and brute force. All rows are made up."""

from __future__ import annotations

import datetime
from itertools import permutations

import numpy as np
import pytest

from draftlens.plans import grades as G
from draftlens.plans import seasons as S
from draftlens.sources import html_tables as H
from draftlens.sources.tables import DRAFT_GRADES

GRADED = (
    "drafted_by string, yr bigint, author string, site string, number double, norm double, letter string, "
    "n_picks bigint, n_year bigint, av double, snaps double, pick_val double, pct_av double, pct_snaps double"
)


def test_agreement_equals_all_pairs(spark):
    rng = np.random.default_rng(3)
    classes = {("Foxes", 0): [3.0, 2.0, 2.5], ("Owls ", 0): [1.0, 1.3], (" Owls", 0): [4.0], ("Bats", 0): [2.0]}
    classes |= {(f"T{i}", 1): rng.integers(0, 5, 4).astype(float).tolist() for i in range(6)}
    rows = [
        (2010 + y, team, "s", f"g{i}", None, None, "B", v, None)
        for (team, y), values in classes.items() for i, v in enumerate(values)
    ]
    rows += [rows[0], (2010, "Foxes", "s", "late", None, None, "B", float("nan"), None)]
    got = {r["year"]: r for r in G.grader_agreement_by_year(spark.createDataFrame(rows, DRAFT_GRADES)).collect()}
    for y in (0, 1):
        merged: dict[str, list] = {}
        for (team, year), values in classes.items():
            if year == y:
                merged.setdefault(team.strip(), []).extend(values)
        rated = [v for v in merged.values() if len(v) > 1]
        flat = [x for v in rated for x in v]
        observed = sum(sum((a - b) ** 2 for a, b in permutations(v, 2)) / (len(v) - 1) for v in rated) / len(flat)
        expected = sum((a - b) ** 2 for a, b in permutations(flat, 2)) / len(flat) / (len(flat) - 1)
        row = got[2010 + y]
        assert (row["n_classes"], row["n_ratings"]) == (len(rated), len(flat))
        assert row["observed"] == pytest.approx(observed) and row["expected"] == pytest.approx(expected)
        assert row["alpha"] == pytest.approx(1 - observed / expected)


def test_merge_lists_each_change(spark):
    schema = "fo_master_id string, year bigint, av double, notes string, updated_at timestamp"
    old, new = datetime.datetime(2019, 1, 1), datetime.datetime(2021, 1, 1)
    stored = spark.createDataFrame(
        [("p1", 2018, 1.0, "a", old), ("p1", 2018, 1.0, "b", old), ("p2", 2018, 2.0, None, old), (None, 2018, 0.0, None, old)],
        schema,
    )
    later = spark.createDataFrame(
        [("p1", 2018, 5.0, None, new), ("p3", 2018, 3.0, None, new), (None, 2018, 4.0, None, new), ("p2", 2018, 9.0, None, datetime.datetime(2018, 1, 1))],
        schema,
    )
    merged = S.merge_current(stored, later)
    changes = sorted((r["change"], str(r["fo_master_id"]), r["av"]) for r in S.merged_changes(stored, merged).collect())
    assert changes == [
        ("inserted", "p3", 3.0), ("superseded", "None", 0.0), ("superseded", "p1", 1.0), ("superseded", "p1", 1.0),
        ("updated", "None", 4.0), ("updated", "p1", 5.0),
    ]
    assert S.merged_changes(merged, S.merge_current(merged, later)).isEmpty()


def test_every_row_of_many_large_pages(spark):
    body = "".join(f"<tr><td>{i}</td><td>x</td></tr>" for i in range(400))
    html = f"<table><tr><th>N</th><th>V</th></tr>{body}</table>"
    pages = spark.createDataFrame([(i, html) for i in range(60)], "page_id bigint, html string").coalesce(1)
    assert 60 * 400 > 4 * H.ROWS_PER_CHUNK
    rows = H.page_table_rows(pages)
    assert rows.distinct().count() == 60 * 400
    assert rows.where("cells[0] = cast(row_index - 1 as string)").count() == 60 * 400
