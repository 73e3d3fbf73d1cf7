"""Word signals of reviews against plain numpy over the same texts."""

from __future__ import annotations

import duckdb
import numpy as np
import pytest
import regex
from pyspark.sql import functions as F

from conftest import data_dirs
from draftlens.plans import jobs
from draftlens.plans import reviews as RV

RENAMED = {"Old Harbor Ravens": "Redwater Ravens", "Lowfield Titans": "Riverton Badgers"}
TEAMS = [("Mill Town Otters", "PFL"), ("Far Side Herons", "Other")]


def _words(text: str | None) -> set[str]:
    return {w.lower() for w in regex.findall(r"(?:\p{L}|\p{M})+(?:'(?:\p{L}|\p{M})+)*", text or "")}


def _correlation(x, y) -> float | None:
    return float(np.corrcoef(x, y)[0, 1]) if len(set(x)) > 1 and len(set(y)) > 1 else None


def _expected(reviews: list[tuple], team_words: set[str]) -> dict:
    """``reviews`` are (words, number, value)."""
    number, value = (np.array([r[i] for r in reviews], float) for i in (1, 2))
    given = np.c_[np.ones(len(reviews)), number]
    rest = lambda y: y - given @ np.linalg.lstsq(given, y, rcond=None)[0]
    out = {}
    for word in set().union(*[r[0] for r in reviews]) - team_words:
        x = np.array([word in r[0] for r in reviews], float)
        grade, worth, extra = _correlation(x, number), _correlation(x, value), None
        if None not in (grade, worth) and np.abs(rest(x)).max() > 1e-9 and np.abs(rest(value)).max() > 1e-9:
            extra = _correlation(rest(x), rest(value))
        out[word] = (int(x.sum()), grade, worth, extra)
    return out


def _check(df, expected: dict) -> None:
    got = {r.word: tuple(r)[1:] for r in df.collect()}
    assert got.keys() == expected.keys()
    for word, row in got.items():
        for ours, theirs in zip(row, expected[word]):
            assert (ours is None) == (theirs is None), word
            assert ours is None or ours == pytest.approx(theirs, abs=1e-7), word


@pytest.mark.parametrize("folder", data_dirs())
def test_words_of_the_reviews(spark, folder):
    classes = {(r.yr, r.drafted_by): r.av / r.n_year / r.n_picks for r in jobs.run_class_outcomes(spark, folder).collect()}
    raw = duckdb.sql(f"SELECT DISTINCT * FROM '{folder}/draft_grades.parquet'")
    reviews = []
    for row in raw.fetchall():
        r = dict(zip(raw.columns, row))
        key = (r["year"], RENAMED.get(r["team"], r["team"]))
        if r["number"] is not None and r["number"] == r["number"] and key in classes:
            reviews.append((_words((r["text"] or "").replace("â€™", "'")), r["number"], classes[key]))
    names = duckdb.sql(f"SELECT name FROM '{folder}/teams.parquet' WHERE league = 'PFL'").fetchall()
    _check(jobs.run_review_word_signals(spark, folder), _expected(reviews, set().union(*[_words(n) for n, in names])))


def test_odd_texts_and_undefined_correlations(spark):
    # Invented reviews: one in every text, accents as marks, doubled apostrophes, no text at all.
    texts = [
        ("A steal, a STEAL for the Otters", 3.0, 1.0),
        ("a reach... d'éjà vu ''again''", 2.0, 4.0),
        ("A café of herons' nests", 1.0, 2.0),
        ("a", 2.5, 2.5),
    ]
    teams = spark.createDataFrame(TEAMS, "name string, league string")

    def signals(rows):
        df = spark.createDataFrame(rows, "text string, number double, value double")
        return RV.word_signals(df.select(RV.distinct_words(F.col("text")).alias("words"), "number", "value"), teams)

    team_words = {"mill", "town", "otters"}
    expected = _expected([(_words(t), n, v) for t, n, v in texts], team_words)
    assert expected["a"] == (4, None, None, None) and {"d'éjà", "café", "again", "herons"} <= expected.keys()
    _check(signals(texts), expected)
    same_grade = [(t, 2.1, v) for t, _, v in texts]
    _check(signals(same_grade), _expected([(_words(t), n, v) for t, n, v in same_grade], team_words))
    assert signals([(None, 1.0, 1.0)]).count() == 0
    assert signals([]).count() == 0
