"""The least-squares fit against NumPy on the full design matrix, with many and with tied groups."""

from __future__ import annotations

import numpy as np
import pytest

from draftlens.operators.regression import Term, fit_ols

TERMS = [Term.intercept(), Term.numeric("x"), Term.factor("team", "Base"), Term.factor("author", "Avg")]


def in_order_fit(rows, teams, authors):
    """Coefficients by name (aliased ones left out) and leverages, keeping columns in term order."""
    columns = {"intercept": np.ones(len(rows)), "x": np.array([r[2] for r in rows])}
    columns |= {f"team{t}": np.array([float(r[0] == t) for r in rows]) for t in sorted(teams - {"Base"})}
    columns |= {f"author{a}": np.array([float(r[1] == a) for r in rows]) for a in sorted(authors - {"Avg"})}
    kept, basis = [], np.zeros((len(rows), 0))
    for name, col in columns.items():
        rest = col - basis @ (basis.T @ col)
        rest = rest - basis @ (basis.T @ rest)
        if np.linalg.norm(rest) > 1e-8 * np.linalg.norm(col):
            kept.append(name)
            basis = np.column_stack([basis, rest / np.linalg.norm(rest)])
    design = np.column_stack([columns[k] for k in kept])
    beta = np.linalg.lstsq(design, np.array([r[3] for r in rows]), rcond=None)[0]
    return dict(zip(kept, beta)), (basis**2).sum(axis=1)


def check(spark, rows):
    df = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)],
                               "team string, author string, x double, y double, id int")
    fit = fit_ols(df, "y", TERMS)
    expected, hats = in_order_fit(rows, {r[0] for r in rows}, {r[1] for r in rows})
    got = {r["term"]: r["estimate"] for r in fit.coefficients(spark).collect()}
    assert {k for k, v in got.items() if v is not None} == set(expected)
    for name, value in expected.items():
        assert got[name] == pytest.approx(value, abs=1e-7), name
    assert fit.rank == len(expected)
    scored = {r["id"]: r["hat"] for r in fit.augment(df).collect()}
    assert [scored[i] for i in range(len(rows))] == pytest.approx(hats.tolist(), abs=1e-8)


def test_several_tied_groups_are_aliased_last(spark):
    # Cy alone grades T3 and nothing else, so T3's indicator equals Cy's: a second tie beside the
    # one of the baseline team with the baseline author.
    rng = np.random.default_rng(5)
    rows = [("Base", "Avg", float(x), float(rng.normal())) for x in range(4)]
    rows += [(t, a, float(rng.normal()), float(rng.normal())) for t in ("T1", "T2") for a in ("Ann", "Bo", "Di") for _ in range(3)]
    rows += [("T3", "Cy", float(rng.normal()), float(rng.normal())) for _ in range(3)]
    check(spark, rows)


def test_hot_group_holds_a_third_of_the_rows(spark):
    rng = np.random.default_rng(6)
    rows = [("Base", "Avg", float(rng.normal()), float(rng.normal())) for _ in range(10)]
    authors = ["Hot"] * 200 + [f"a{i % 90:02d}" for i in range(400)]
    rows += [(f"T{rng.integers(5)}", a, float(rng.normal()), float(rng.normal())) for a in authors]
    check(spark, rows)


def test_thousands_of_groups_recover_their_effects(spark):
    # Without noise, the fit must return the effects that made the response; the last author is tied.
    rng = np.random.default_rng(7)
    effect = {f"a{i:04d}": float(i % 17) for i in range(4000)}
    last = max(effect)
    effect[last] = 0.0
    team = {"T0": 3.0, "T1": -2.0, "T2": 5.0}
    rows = [("Base", "Avg", float(x), 1.0 + 2.0 * x) for x in range(5)]
    for a, e in effect.items():
        for t, v in team.items():
            x = float(rng.normal())
            rows.append((t, a, x, 1.0 + 2.0 * x + v + e))
    df = spark.createDataFrame(rows, "team string, author string, x double, y double")
    fit = fit_ols(df, "y", TERMS)
    got = {r["term"]: r["estimate"] for r in fit.coefficients(spark).collect()}
    assert got["intercept"] == pytest.approx(1.0) and got["x"] == pytest.approx(2.0)
    assert [got[f"team{t}"] for t in team] == pytest.approx(list(team.values()))
    assert got.pop(f"author{last}") is None
    assert all(got[f"author{a}"] == pytest.approx(e, abs=1e-7) for a, e in effect.items() if a != last)


def test_baseline_must_be_present(spark):
    df = spark.createDataFrame([("Base", "Ann", 1.0, 2.0)], "team string, author string, x double, y double")
    with pytest.raises(ValueError, match="baseline 'Avg'"):
        fit_ols(df, "y", TERMS)
