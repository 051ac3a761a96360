"""Odd request bodies and constant missing-value masks. All rows are made up for the tests."""

from __future__ import annotations

from leadscope.operators.profiling import missingness_correlation


def test_constant_masks_have_no_correlation(spark):
    rows = [(1.0, None, 1.0), (1.0, 2.0, None), (1.0, None, 3.0)]
    df = spark.createDataFrame(rows, "full double, a double, b double")
    got = {(r.col_a, r.col_b): r.r for r in missingness_correlation(df, ["full", "a", "b"]).collect()}
    assert got["full", "full"] is None and got["a", "full"] is None and got["a", "a"] == 1.0 and got["a", "b"] < 0
    assert all(r.r is None for r in missingness_correlation(df.limit(1), ["full", "a", "b"]).collect())
