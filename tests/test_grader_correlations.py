"""Grader correlations overall and per draft year: built examples and brute-force checks against pandas."""

from __future__ import annotations

import math

import pytest

from conftest import data_dirs
from draftlens.plans import model as M
from draftlens.plans.jobs import _graded


def _missing(v) -> bool:
    return v is None or (isinstance(v, float) and math.isnan(v))


def _same(a, b):
    if _missing(a) or _missing(b):
        return _missing(a) and _missing(b)
    return a == pytest.approx(b, rel=1e-9, abs=1e-12)


def test_built_example(spark):
    rows = []
    for yr, values in ((2012, [1, 2, 3, 4, 5]), (2013, [5, 4, 3, 2, 1]), (2014, [1, 2])):
        for i, v in enumerate(values):
            rows.append(("g", float(yr), float(i), float(v)))
    rows.append(("Median", 2012.0, 1.0, 1.0))  # consensus rows are left out
    rows.append(("g", 2012.0, None, 3.0))  # a missing grade is left out
    df = spark.createDataFrame(rows, "author string, yr double, number double, av_per_year_pick double")
    out = {r.yr: r for r in M.grader_calibration_by_year(df).collect()}
    assert sorted(out) == [2012.0, 2013.0, 2014.0]
    assert out[2014.0].n == 2 and out[2014.0].spearman is None  # too few rows to be scored
    assert out[2012.0].n == 5 and out[2012.0].spearman == pytest.approx(1.0)
    assert out[2013.0].spearman == pytest.approx(-1.0)
    assert out[2012.0].prior_yr is None and out[2013.0].prior_yr == 2012.0
    assert out[2013.0].spearman_change == pytest.approx(-2.0)


def test_constant_grades_have_no_correlation(spark):
    rows = [(a, 2012.0, float(i) if a == "varied" else 2.3, 2.3, float(i)) for a in ("varied", "constant") for i in range(30)]
    df = spark.createDataFrame(rows, "author string, yr double, number double, norm double, av_per_year_pick double")
    for result in (M.grader_predictive_power(df), M.grader_calibration_by_year(df)):
        found = {r.author: (r.n, r.pearson, r.spearman) for r in result.collect()}
        assert found == {"varied": (30, pytest.approx(1.0), pytest.approx(1.0)), "constant": (30, None, None)}
    line = M.trend_line(df).first()
    assert (line.n, line.slope, line.intercept, line.r) == (60, None, None, None)


@pytest.mark.parametrize("folder", data_dirs())
def test_matches_brute_force(spark, folder):
    graded = _graded(spark, folder)
    got = {(r.author, r.yr): r for r in M.grader_calibration_by_year(graded).collect()}
    pdf = graded.select("author", "yr", "number", "av_per_year_pick").toPandas()
    pdf = pdf[pdf["number"].notna() & pdf["av_per_year_pick"].notna() & (pdf["author"] != "Median")]
    expected = {}
    for (author, yr), g in pdf.groupby(["author", "yr"], dropna=False):
        key = (None if author != author else author, yr)
        if len(g) < 5:
            expected[key] = (len(g), None, None)
            continue
        x, y = g["number"].astype(float), g["av_per_year_pick"].astype(float)
        expected[key] = (
            len(g), x.corr(y), x.rank(method="average").corr(y.rank(method="average"))
        )
    assert expected
    assert set(got) == set(expected)
    for key, (n, pearson, spearman) in expected.items():
        row = got[key]
        assert row.n == n
        assert _same(row.pearson, pearson) and _same(row.spearman, spearman)


@pytest.mark.parametrize("folder", data_dirs())
def test_predictive_power_matches_brute_force(spark, folder):
    graded = _graded(spark, folder)
    got = {r.author: r for r in M.grader_predictive_power(graded).collect()}
    pdf = graded.select("author", "number", "av_per_year_pick").toPandas()
    pdf = pdf[pdf["number"].notna() & pdf["av_per_year_pick"].notna() & (pdf["author"] != "Median")]
    expected = {}
    for author, g in pdf.groupby("author", dropna=False):
        if len(g) < 5:
            continue
        x, y = g["number"].astype(float), g["av_per_year_pick"].astype(float)
        expected[None if author != author else author] = (
            len(g), x.corr(y), x.rank(method="average").corr(y.rank(method="average"))
        )
    assert expected and set(got) == set(expected)

    def sort_key(author):
        s = expected[author][2]
        return (_missing(s), 0.0 if _missing(s) else -s, author is None, author or "")

    for position, author in enumerate(sorted(expected, key=sort_key), start=1):
        n, pearson, spearman = expected[author]
        row = got[author]
        assert row.n == n and row.rank == position
        assert _same(row.pearson, pearson) and _same(row.spearman, spearman)
