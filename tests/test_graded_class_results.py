"""Graded classes, baseline rows, trend lines and the model's design against NumPy and pandas."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from conftest import data_dirs
from draftlens.plans import classes as C
from draftlens.plans import jobs
from draftlens.plans import model as M


@pytest.fixture(scope="module", params=data_dirs(), ids=lambda d: d.rsplit("/", 1)[-1])
def graded(request, spark):
    table = jobs._graded(spark, request.param)
    return table, pd.DataFrame([r.asDict() for r in table.collect()])


def rated(pdf):
    return pdf[pdf["norm"].notna() & pdf["av_per_year_pick"].notna()]


def test_percentiles_and_value_per_pick(graded):
    _, pdf = graded
    for source, out in (("av", "pct_av"), ("snaps", "pct_snaps"), ("n_picks", "pct_picks")):
        expected = (pdf[source].rank(method="min") - 1) / (len(pdf) - 1)
        assert np.allclose(pdf[out].astype(float), expected)
    assert np.allclose(pdf["av_per_year_pick"].astype(float), pdf["av"] / pdf["n_year"] / pdf["n_picks"])


def test_baseline_rows_are_yearly_means(graded):
    table, pdf = graded
    used = pdf[pdf["author"].notna() & (pdf["author"] != "Median")]
    rows = {r["yr"]: r for r in C.yearly_baseline_rows(table).collect()}
    assert set(rows) == set(used["yr"])
    for yr, group in used.groupby("yr"):
        for measure in C.BASELINE_MEASURES:
            assert rows[yr][measure] == pytest.approx(group[measure].astype(float).mean()), measure


def test_trend_lines(graded):
    table, pdf = graded
    pdf = rated(pdf)
    slope, intercept = np.polyfit(pdf["norm"], pdf["av_per_year_pick"], 1)
    line = M.trend_line(table).first()
    assert (line["n"], line["slope"], line["intercept"]) == (len(pdf), pytest.approx(slope), pytest.approx(intercept))

    bands = pd.DataFrame([r.asDict() for r in M.trend_by_grader(table).collect()])
    for author, band in bands.groupby("author"):
        mine = pdf[pdf["author"] == author]
        x, y = mine["norm"].to_numpy(float), mine["av_per_year_pick"].to_numpy(float)
        b, a = np.polyfit(x, y, 1)
        assert np.allclose(band["fit"], a + b * band["x"]) and len(band) == M.TREND_POINTS
        assert band["x"].min() == pytest.approx(x.min()) and band["x"].max() == pytest.approx(x.max())
        sigma = np.sqrt(((y - a - b * x) ** 2).sum() / (len(x) - 2))
        error = sigma * np.sqrt(1 / len(x) + (band["x"] - x.mean()) ** 2 / ((x - x.mean()) ** 2).sum())
        # The half width is one t quantile times the standard error, whatever the point.
        ratio = (band["upper"] - band["fit"]) / error
        assert np.allclose(ratio, ratio.iloc[0]) and ratio.iloc[0] > 1.959
        assert np.allclose(band["upper"] - band["fit"], band["fit"] - band["lower"])


def test_fitted_values_follow_from_design_and_coefficients(spark, graded):
    table, _ = graded
    rows = jobs._write(M.model_rows(table, C.yearly_baseline_rows(table)), "model_input")
    model = M.fit_outcome_model(rows)
    coef = {r["term"]: r["estimate"] for r in model.coefficients(spark).collect()}
    fitted: dict = {}
    for r in M.design_matrix(rows.dropDuplicates(["drafted_by", "yr", "author"])).collect():
        key = (r["drafted_by"], r["yr"], r["author"])
        fitted[key] = fitted.get(key, 0.0) + r["value"] * (coef[r["column"]] or 0.0)
    keys = rows.groupBy("drafted_by", "yr", "author").count().where("count = 1").drop("count")
    scores = model.scores().join(keys, ["drafted_by", "yr", "author"]).collect()
    assert scores
    for r in scores:
        assert r["fitted"] == pytest.approx(fitted[r["drafted_by"], r["yr"], r["author"]], abs=1e-6)

    ranking = M.effect_ranking(model.coefficients(spark)).orderBy("position").collect()
    expected = sorted((v for k, v in coef.items() if v is not None and not k.startswith("author")), reverse=True)
    assert [r["estimate"] for r in ranking] == pytest.approx(expected)
