"""The staged normal quantile against the standard library's inverse normal, in all three regions."""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import functions as F

from draftlens.functions.normal import normal_quantile, with_normal_quantile

PROBS = [1e-300, 1e-20, 1e-9, 0.001, 0.02, 0.075, 0.2, 0.5, 0.7, 0.924, 0.99, 1 - 1e-12]


def test_staged_quantile_matches_inverse_normal(spark):
    df = spark.createDataFrame([(p,) for p in PROBS] + [(0.0,), (1.0,), (None,), (1.5,)], "p double")
    out = with_normal_quantile(df, F.col("p"), "z").withColumn("z_inline", normal_quantile(F.col("p")))
    assert out.columns == ["p", "z", "z_inline"]
    nd = NormalDist()
    for row in out.collect():
        if row.p is not None and 0.0 < row.p < 1.0:
            assert abs(row.z - nd.inv_cdf(row.p)) <= 1e-9 * max(1.0, abs(row.z))
            assert row.z == row.z_inline
        else:
            assert row.z is None and row.z_inline is None
