"""Normalizing transforms and densities against plain numpy on made-up values."""

from __future__ import annotations

import math
from collections import defaultdict
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql import functions as F

from draftlens.operators import distributions as D
from draftlens.operators import normalize as N
from draftlens.operators import normalize_cv as CV

NORMAL = NormalDist()


def _frame(spark, values):
    return spark.createDataFrame([(None if v is None else float(v),) for v in values], "x double").repartition(3)


@pytest.fixture(scope="module")
def grades():
    rng = np.random.default_rng(5)
    return np.round(np.exp(rng.normal(0.8, 0.4, 400)), 2)


def _box_cox(x, lam):
    return np.log(x) if lam == 0 else (x**lam - 1) / lam


def _yeo_johnson(z, lam):
    up, down = np.maximum(z, 0), np.maximum(-z, 0)
    high = np.log1p(up) if lam == 0 else ((up + 1) ** lam - 1) / lam
    low = np.log1p(down) if lam == 2 else ((down + 1) ** (2 - lam) - 1) / (2 - lam)
    return np.where(z >= 0, high, -low)


def _standard(y):
    return (y - y.mean()) / y.std(ddof=1)


def _best_exponent(x, transform, jacobian):
    def likelihood(lam):
        return -len(x) / 2 * math.log(transform(x, lam).var()) + (lam - 1) * jacobian

    low, high = -5.0, 5.0
    while high - low > 1e-7:
        a, b = low + (high - low) / 3, high - (high - low) / 3
        low, high = (a, high) if likelihood(a) < likelihood(b) else (low, b)
    return (low + high) / 2


@pytest.mark.parametrize("shift", [0, 1000])
def test_exponents_equal_an_independent_fit(spark, grades, shift):
    x = grades + shift
    frame = _frame(spark, [*x, None, float("nan")])
    rows = sorted(N.box_cox_values(frame, "x").collect())
    scaled = x / np.exp(np.log(x).mean())
    lam = _best_exponent(scaled, _box_cox, 0)
    assert {r["lambda"] for r in rows} == {rows[0]["lambda"]} and abs(rows[0]["lambda"] - lam) < 2e-4
    expected = dict(zip(x, _standard(_box_cox(scaled, rows[0]["lambda"]))))
    assert [r.x for r in rows] == sorted(expected)
    assert [r.value for r in rows] == pytest.approx([expected[r.x] for r in rows], abs=1e-6)

    z = _standard(x)
    rows = sorted(N.yeo_johnson_values(frame, "x").collect())
    lam = _best_exponent(z, _yeo_johnson, (np.sign(z) * np.log1p(np.abs(z))).sum())
    assert abs(rows[0]["lambda"] - lam) < 2e-4
    expected = dict(zip(x, _standard(_yeo_johnson(z, rows[0]["lambda"]))))
    assert [r.value for r in rows] == pytest.approx([expected[r.x] for r in rows], abs=1e-6)


def test_equal_values_have_no_exponent(spark):
    for values in ([2.3] * 3, [2.3], [0.1] * 7 + [None]):
        for fit in (N.box_cox_values, N.yeo_johnson_values):
            assert [tuple(r) for r in fit(_frame(spark, values), "x").collect()] == [(values[0], None, None)]
        assert {r.value for r in N.fixed_candidates(_frame(spark, values), "x").collect()} == {None}
    assert N.box_cox_values(_frame(spark, [-1.0, 0.0]), "x").count() == 0


def test_fixed_candidates_are_standardized(spark, grades):
    for x in (grades, grades - 2):
        low = x.min()
        plain = {
            "identity": x, "log_x": np.log10(x - low + 0.001) if low <= 0 else np.log10(x), "sqrt_x": np.sqrt(x - low if low < 0 else x),
            "exp_x": np.exp(x), "arcsinh_x": np.arcsinh(x),
        }
        expected = {(name, v): y for name, values in plain.items() for v, y in zip(x, _standard(values))}
        got = {(r.method, r.v): r.value for r in N.fixed_candidates(_frame(spark, x), "x").collect()}
        assert got.keys() == expected.keys()
        assert all(abs(got[k] - expected[k]) < 1e-8 for k in got)


def test_normality_scores_count_classes(spark, grades):
    rows = {r.method: r for r in N.in_sample_scores(_frame(spark, grades), "x").collect()}
    k = math.ceil(2 * len(grades) ** 0.4)
    bounds = [NORMAL.inv_cdf(i / k) for i in range(1, k)]
    for method, values in (("identity", _standard(grades)), ("exp_x", _standard(np.exp(grades)))):
        observed = np.bincount(np.searchsorted(bounds, values), minlength=k)
        assert rows[method].pearson == pytest.approx((((observed - len(grades) / k) ** 2) / (len(grades) / k)).sum())
    assert [r.rank for r in sorted(rows.values(), key=lambda r: (r.score, r.method))] == list(range(1, len(rows) + 1))


def _held_out_by_hand(train: list[float], v: float) -> float:
    """The normal score of ``v``, or a value between those of its nearest neighbours."""
    score = {u: NORMAL.inv_cdf((sum(t < u for t in train) + (train.count(u) + 1) / 2 - 0.5) / len(train)) for u in set(train)}
    if v in score:
        return score[v]
    below, above = [u for u in score if u < v], [u for u in score if u > v]
    if not below or not above:
        return score[min(above) if above else max(below)]
    a, b = max(below), min(above)
    return score[a] + (score[b] - score[a]) * (v - a) / (b - a)


def test_held_out_ranks_carry_neighbours_across_ranges(spark, grades):
    values = grades[:60]
    cv = CV.fold_counts(_frame(spark, values), "x", folds=3, repeats=2)
    assert cv.select("b").distinct().count() > 3
    rows = cv.collect()
    train, expected = defaultdict(list), defaultdict(list)
    for r in rows:
        train[r.r, r.f] += [r.v] * r.train_c
    for r in rows:
        if r.test_c:
            expected[r.r, r.f].append((_held_out_by_hand(train[r.r, r.f], r.v), r.test_c))
    assert all(len(t) + sum(c for _, c in expected[key]) == len(values) for key, t in train.items())
    got = defaultdict(list)
    for r in CV._order_quantile_held_out(cv).collect():
        got[r.r, r.f].append((r.value, r.c))
    assert got.keys() == expected.keys()
    for key in got:
        assert np.array(sorted(got[key])) == pytest.approx(np.array(sorted(expected[key])), abs=1e-7)


def test_cross_validation_of_few_and_equal_values(spark):
    for values in ([2.3] * 30, [1.0, 2.0], []):
        assert CV.best_method(CV.cross_validated_scores(_frame(spark, values), "x", folds=3, repeats=1)) in CV.METHOD_ORDER


def _density_by_hand(x, h, grid):
    return [float(np.exp(-0.5 * ((g - x) / h) ** 2).sum() / (len(x) * h * math.sqrt(2 * math.pi))) for g in grid]


def test_bandwidth_of_concentrated_and_equal_values(spark, grades):
    concentrated = np.array([1.0] * 20 + [2.0, 0.5, 3.0])
    spread = min(grades.std(ddof=1), np.subtract(*np.quantile(grades, [0.75, 0.25])) / 1.34)
    for x, s in ((grades, spread), (concentrated, concentrated.std(ddof=1)), (np.array([-2.3] * 3), 2.3), (np.zeros(4), 1.0)):
        rows = sorted(D.density(_frame(spark, x), "x").collect())
        h = 0.9 * s * len(x) ** -0.2
        assert rows[0].bandwidth == pytest.approx(h) and len(rows) == 512
        grid = np.linspace(x.min(), x.max(), 512)
        assert [r.x for r in rows] == pytest.approx(list(grid))
        assert [r.density for r in rows] == pytest.approx(_density_by_hand(x, h, grid))


def test_team_densities_share_their_division_bandwidth(spark, grades):
    rows = [(f"t{i % 4}", "east" if i % 4 < 2 else None, float(v) + i % 4) for i, v in enumerate(grades)] + [("one", "east", 2.0)]
    frame = spark.createDataFrame(rows, "team string, division string, number double")
    values = {t: np.array([v for u, _, v in rows if u == t]) for t in ("t0", "t1", "t2", "t3")}
    own = {t: 0.9 * min(v.std(ddof=1), np.subtract(*np.quantile(v, [0.75, 0.25])) / 1.34) * len(v) ** -0.2 for t, v in values.items()}
    grid = np.linspace(min(v.min() for v in values.values()), max(v.max() for v in values.values()), 512)
    got = D.density_by_group(frame, "number", "team", "division").where(F.col("point") % 50 == 1).collect()
    assert {r.team for r in got} == set(values)
    for r in got:
        h = (own["t0"] + own["t1"]) / 2 if r.division else (own["t2"] + own["t3"]) / 2
        assert r.bandwidth == pytest.approx(h)
        assert r.density == pytest.approx(_density_by_hand(values[r.team], h, grid[r.point - 1 : r.point])[0])


def test_normal_curve_has_the_values_moments(spark, grades):
    rows = sorted(D.normal_curve(_frame(spark, grades), "x").collect())
    curve = NormalDist(grades.mean(), grades.std(ddof=1))
    assert [r.density for r in rows] == pytest.approx([curve.pdf(x) for x in np.linspace(grades.min(), grades.max(), 512)])
    assert {r.density for r in D.normal_curve(_frame(spark, [2.0]), "x").collect()} == {None}
