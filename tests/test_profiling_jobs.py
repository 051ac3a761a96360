"""Profiling jobs agree with their reference SQL; approximations stay within their bounds."""

from __future__ import annotations

import json
import math
import tempfile

import pytest

from leadscope.operators import profiling
from leadscope.plans import profiling as pr
from tests.compare import assert_same_rows, duckdb_result

CASES = [
    (pr.dataset_summary, pr.DATASET_SUMMARY_SQL, ["split"]),
    (pr.daily_target_rate, pr.DAILY_TARGET_RATE_SQL, ["assignment_date"]),
    (pr.category_target_rate, pr.CATEGORY_TARGET_RATE_SQL, ["column", "level"]),
    (pr.split_user_overlap, pr.SPLIT_USER_OVERLAP_SQL, None),
    (pr.missing_share, pr.MISSING_SHARE_SQL, ["column"]),
    (pr.median_by_missingness, pr.MEDIAN_BY_MISSINGNESS_SQL, ["item_views_30d_missing"]),
    (pr.mann_whitney_missingness, pr.MANN_WHITNEY_MISSINGNESS_SQL, None),
    (pr.missingness_correlation, pr.MISSINGNESS_CORRELATION_SQL, ["col_a", "col_b"]),
    (pr.missing_row_counts, pr.MISSING_ROW_COUNTS_SQL, None),
    (pr.missing_without_events, pr.MISSING_WITHOUT_EVENTS_SQL, None),
    (pr.lead_table_checks, pr.LEAD_TABLE_CHECKS_SQL, ["split", "check"]),
    (pr.categorical_codes, pr.CATEGORICAL_CODES_SQL, ["column", "level"]),
    (pr.class_weights, pr.CLASS_WEIGHTS_SQL, ["scheme", "target"]),
    (pr.feature_roles, pr.FEATURE_ROLES_SQL, ["feature"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, job, sql, key):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(job(spark, data_dir), sql, data_dir, key, rel=1e-7, abs_tol=1e-9)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_median_within_rank_band(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    values = duckdb_result(pr._MEDIAN_BASE + "SELECT item_views_30d_missing AS g, v FROM g WHERE v IS NOT NULL",
                           data_dir)
    got = {r[0]: r for r in pr.approx_median_by_missingness(spark, data_dir).collect()}
    for g, part in values.groupby("g"):
        vals = sorted(part["v"])
        n = len(vals)
        row = got[bool(g)]
        assert row["n"] == n
        m = row["median_user_age_days"]
        band = max(1.0, 0.01 * n)
        ranks = [i + 1 for i, v in enumerate(vals) if v == m]
        assert ranks and any(abs(r - (n + 1) / 2) <= band for r in ranks), (g, m)


def test_mann_whitney_example(spark):
    rows = [(None, 1.0), (None, 2.0), (float("nan"), 2.0), (1.0, 2.0), (2.0, 3.0), (3.0, 4.0), (4.0, 5.0)]
    df = spark.createDataFrame(rows, "item_views_30d double, user_age_days double")
    df = df.selectExpr("CASE WHEN isnan(item_views_30d) THEN NULL ELSE item_views_30d END AS item_views_30d",
                       "user_age_days")
    r = profiling.mann_whitney(df).collect()[0]
    assert (r["n1"], r["n2"]) == (3, 4)
    assert math.isclose(r["u"], 1.0)
    assert math.isclose(r["z"], 1.651049, abs_tol=1e-6)
    assert math.isclose(r["p_value"], 0.0987, abs_tol=1e-4)
