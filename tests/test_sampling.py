"""Seeded samples and the stratified split: exact sizes, class shares, and
independence from row order and partitioning."""

import math

import pytest
from churnlens.functions.ranking import exact_quantile, order_statistics


def frame(spark, n=5000, churn_every=3):
    return spark.createDataFrame([(i * 7 + 1, int(i % churn_every == 0)) for i in range(n)],
                                 "user_id bigint, churn_label int")


def test_order_statistics_with_ties(spark):
    vals = [0.0] * 500 + [1.0, 2.0, 2.0, 3.0] * 100 + [-4.0] * 7
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    s = sorted(vals)
    got = order_statistics(df, "v", [0, 6, 7, 506, len(vals) - 1], buckets=8)
    assert got == {0: s[0], 6: s[6], 7: s[7], 506: s[506], len(vals) - 1: s[-1]}
    import numpy as np
    for q in (0.1, 0.5, 0.9):
        assert exact_quantile(df, "v", q) == pytest.approx(float(np.quantile(vals, q)))
