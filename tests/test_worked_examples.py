"""Small worked examples, computed by hand, for the study's core steps."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from draftlens.functions.grades import band_letter, brightness
from draftlens.functions.normal import normal_density
from draftlens.operators.distributions import bandwidth_expr, kernel_density, spread_stats
from draftlens.operators.normalize import order_quantile_table
from draftlens.operators.ranking import percent_rank_column
from draftlens.operators.regression import Term, fit_ols
from draftlens.plans import classes as C
from draftlens.plans import pages as P
from draftlens.plans import seasons as S
from draftlens.plans import snaps as SN
from draftlens.sources.tables import PLAYER_SEASONS, SNAP_COUNTS, TEAM_CODES, WEB_PAGES

STAMP = datetime.datetime(2020, 1, 1)


def season_rows(spark, rows):
    names = PLAYER_SEASONS.fieldNames()
    full = []
    for r in rows:
        base = dict.fromkeys(names)
        base.update(pos2="QB", team="AAA", drafted_by="Team X", yr=2012.0, tab="t1", updated_at=STAMP)
        base.update(r)
        full.append(tuple(base[n] for n in names))
    return spark.createDataFrame(full, PLAYER_SEASONS)


def snap_rows(spark, rows):
    out = []
    for player, team, position, off, deff, st in rows:
        out.append(("2018", player, team, position, off[0] + deff[0] + st[0], off[0], off[1], deff[0], deff[1],
                    st[0], st[1], STAMP))
    return spark.createDataFrame(out, SNAP_COUNTS)


@pytest.fixture(scope="module")
def example_seasons(spark):
    rows = [
        ("p1", "1", 2012.0, 10.0), ("p1", "1", 2013.0, 10.0), ("p1", "1", 2014.0, 4.0),
        ("p2", "3", 2012.0, 0.0), ("p2", "3", 2013.0, 0.0), ("p2", "3", 2014.0, 6.0),
        ("p3", "NA", 2012.0, 5.0), ("p3", "NA", 2013.0, None),
    ]
    raw = season_rows(spark, [dict(fo_master_id=p, pbp_id=p, pick=k, year=y, av=a, g=1.0, gs=1.0) for p, k, y, a in rows])
    return S.current_seasons(S.typed_seasons([raw]))


def test_career_value_ranks_and_sums(example_seasons):
    got = {
        (r["fo_master_id"], r["year"]): (r["av_rank"], r["car_av"])
        for r in S.career_value(example_seasons).collect()
    }
    assert got[("p1", 2012)][0] == 2 and got[("p1", 2013)][0] == 1 and got[("p1", 2014)][0] == 3
    assert got[("p2", 2012)][0] == 2 and got[("p2", 2013)][0] == 2 and got[("p2", 2014)][0] == 1
    assert got[("p3", 2012)][0] == 1 and got[("p3", 2013)][0] is None
    assert got[("p1", 2012)][1] == pytest.approx(23.1)
    assert got[("p2", 2014)][1] == pytest.approx(6.0)
    assert got[("p3", 2012)][1] is None


def test_class_outcome_and_capital(spark, example_seasons):
    chart = spark.createDataFrame([(1, 100.0), (2, 80.0), (3, 60.0), (4, 50.0)], "pick bigint, fs_draft_value double")
    no_snaps = SN.usage_shares(SN.team_totals(SN.prepared_snaps(spark.createDataFrame([], SNAP_COUNTS))))
    codes = spark.createDataFrame([], TEAM_CODES)
    enriched = C.enrich_seasons(example_seasons, no_snaps, chart, codes)
    cls = C.class_outcomes(enriched).first()
    assert (cls["n_year"], cls["n_picks"], cls["av"]) == (3, 3, 35.0)
    assert cls["car_av"] == pytest.approx(87.3)
    cap = C.class_draft_capital(enriched).first()
    assert (cap["pick_val"], cap["pick_sum"]) == (160.0, 4)


def test_pick_chart_drops_ragged_column(spark):
    # A made-up value chart page: three Pick/Value blocks side by side, the last one short.
    html = (
        "<html><body><table><tr><th>Pick</th><th>Value</th><th>Pick</th><th>Value</th><th>Pick</th>"
        "<th>Value</th></tr><tr><td>1</td><td>100</td><td>3</td><td>60</td><td>5</td><td>40</td></tr>"
        "<tr><td>2</td><td>80</td><td>4</td><td>50</td><td></td><td></td></tr></table></body></html>"
    )
    page = spark.createDataFrame([(1, "value_chart", None, "u", STAMP, 200, html)], WEB_PAGES)
    got = sorted((r["pick"], r["fs_draft_value"]) for r in P.pick_values(page).collect())
    assert got == [(1, 100.0), (2, 80.0), (3, 60.0), (4, 50.0)]


def test_snap_shares_example(spark):
    raw = snap_rows(spark, [
        ("12-A.Alder", "AAA", "QB", (900, "90%"), (0, "0%"), (0, "0%")),
        ("7-B.Birch", "AAA", "WR", (200, "20%"), (0, "0%"), (100, "25%")),
        ("7-B.Birch", "BBB", "WR", (400, "50%"), (0, "0%"), (50, "10%")),
        ("88-C.J.Cedar", "AAA", "TE", (3, "0%"), (0, "0%"), (0, "0%")),
        ("55-D.Dogwood", "AAA", "LB", (0, "0%"), (4, "0%"), (0, "0%")),
    ])
    totals = SN.team_totals(SN.prepared_snaps(raw))
    t = {r["team"]: (r["snaps_off"], r["snaps_def"], r["snaps_st"]) for r in totals.collect()}
    assert t["AAA"] == (1000.0, 4.0, 400.0) and t["BBB"] == (800.0, 0.0, 500.0)
    shares = SN.usage_shares(totals).collect()
    assert len(shares) == 17
    got = {(r["player"], r["snap_type"], r["season"], r["team"]): (r["snaps"], r["pct"]) for r in shares}
    assert got[("B Birch", "off", "2018", "NFL")][1] == pytest.approx(600 / 1800)
    assert got[("B Birch", "st", "2018", "BBB")] == (50.0, pytest.approx(0.0625))
    assert got[("B Birch", "st", "All", "NFL")][1] == pytest.approx(150 / 1800)
    assert got[("C J.Cedar", "off", "2018", "AAA")] == (3.0, None)
    assert got[("C J.Cedar", "off", "2018", "NFL")] == (3.0, None)
    assert got[("C J.Cedar", "off", "All", "NFL")][1] == pytest.approx(0.003)
    assert got[("D Dogwood", "def", "2018", "AAA")] == (4.0, 1.0)


def test_consensus_letters_round_half_even(spark):
    df = spark.createDataFrame([(3.0,), (2.25,), (0.7,), (4.3,), (None,)], "m double")
    got = [r[0] for r in df.select(band_letter(F.col("m"))).collect()]
    assert got == ["B", "C", "F", "A", "A"]


def test_brightness_per_digit(spark):
    df = spark.createDataFrame([("#000000",), ("#FFffFF",), ("#00008C",), ("#00008D",), ("#1G0000",), (None,)], "c string")
    assert [r[0] for r in df.select(brightness(F.col("c"))).collect()] == [0, 765, 140, 141, 16, 0]


def test_normalization_and_density(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (2.0,), (3.0,), (4.0,), (None,)], "number double")
    z = {r["number"]: r["z"] for r in order_quantile_table(df, "number").collect()}
    assert [round(z[v], 6) for v in (1.0, 2.0, 3.0, 4.0)] == [-1.281552, -0.253347, 0.524401, 1.281552]
    pr = sorted((r["number"], r["pr"]) for r in percent_rank_column(df, "number", "pr").collect() if r["number"])
    assert [p for _, p in pr] == [0.0, 0.25, 0.25, 0.75, 1.0]
    st = spread_stats(df, "number").select("*", bandwidth_expr(F.col("sd"), F.col("iqr"), F.col("n"), F.col("lo")).alias("h")).first()
    assert st["mean"] == pytest.approx(2.4) and st["sd"] == pytest.approx(1.140175, abs=1e-6)
    assert st["h"] == pytest.approx(0.486792, abs=1e-6)
    counts = df.where("number is not null").groupBy(F.col("number").alias("v")).count().select(
        "v", F.col("count").alias("c"), F.lit(st["h"]).alias("h"), F.lit(5).alias("n")
    )
    at_two = kernel_density(counts, 2.0, 3.0, points=2).where("point = 1").first()["density"]
    assert at_two == pytest.approx(0.367592, abs=1e-6)
    nd = spark.range(1).select(normal_density(F.lit(2.0), 2.4, st["sd"])).first()[0]
    assert nd == pytest.approx(0.329013, abs=1e-6)


def test_regression_with_aliased_term(spark):
    rows = [
        ("Base", "Avg", 0, 20), ("Base", "Avg", 1, 23), ("T1", "Ann", -1, 18), ("T1", "Ann", 1, 25),
        ("T1", "Bo", 0, 22), ("T1", "Bo", 2, 27), ("T2", "Ann", 0, 15), ("T2", "Ann", 2, 22),
        ("T2", "Bo", -1, 14), ("T2", "Bo", 1, 18),
    ]
    df = spark.createDataFrame([(t, a, float(x), float(y), i) for i, (t, a, x, y) in enumerate(rows)],
                               "team string, author string, x double, y double, id int")
    fit = fit_ols(df, "y", [Term.intercept(), Term.numeric("x"), Term.factor("team", "Base"), Term.factor("author", "Avg")])
    coef = {r["term"]: r for r in fit.coefficients(spark).collect()}
    assert coef["intercept"]["estimate"] == pytest.approx(20.071429, abs=1e-6)
    assert coef["intercept"]["std_error"] == pytest.approx(0.597757, abs=1e-6)
    assert coef["x"]["estimate"] == pytest.approx(2.857143, abs=1e-6)
    assert coef["teamT1"]["estimate"] == pytest.approx(1.625) and coef["teamT1"]["std_error"] == pytest.approx(0.772577, abs=1e-6)
    assert coef["teamT1"]["p_value"] == pytest.approx(0.089372, abs=1e-6)
    assert coef["teamT2"]["estimate"] == pytest.approx(-4.125)
    assert coef["authorAnn"]["estimate"] == pytest.approx(-0.25) and coef["authorAnn"]["std_error"] == pytest.approx(0.584013, abs=1e-6)
    assert coef["authorBo"]["estimate"] is None and coef["authorBo"]["std_error"] is None
    s = fit.summary(spark).first()
    assert s["r_squared"] == pytest.approx(0.978468, abs=1e-6)
    assert s["adj_r_squared"] == pytest.approx(0.961242, abs=1e-6)
    assert s["sigma"] == pytest.approx(0.825919, abs=1e-6)
    assert s["statistic"] == pytest.approx(56.802356, abs=1e-5)
    assert (s["df"], s["df_residual"]) == (4, 5)
    assert s["aic"] == pytest.approx(29.622137, abs=1e-6)
    first = fit.augment(df).where("id = 0").first()
    assert first["fitted"] == pytest.approx(20.071429, abs=1e-6)
    assert first["resid"] == pytest.approx(-0.071429, abs=1e-6)
    assert first["hat"] == pytest.approx(0.523810, abs=1e-6)
    assert first["cooksd"] == pytest.approx(0.003455, abs=1e-6)
    hats = fit.augment(df).agg(F.sum("hat")).first()[0]
    assert hats == pytest.approx(5.0)
