"""Lead-table jobs agree with their reference SQL; approximations stay within their bounds."""

from __future__ import annotations

import math

import pytest

from leadscope.plans import leads as ld
from tests.compare import assert_same_rows

CASES = [
    (ld.user_ratios, ld.USER_RATIOS_SQL),
    (ld.prior_conversion_ratios, ld.PRIOR_CONVERSION_RATIOS_SQL),
    (ld.seller_metrics, ld.SELLER_METRICS_SQL),
    (ld.item_economics, ld.ITEM_ECONOMICS_SQL),
    (ld.daily_rates, ld.DAILY_RATES_SQL),
    (ld.funnel_ratios, ld.FUNNEL_RATIOS_SQL),
    (ld.contact_mix, ld.CONTACT_MIX_SQL),
    (ld.window_trends, ld.WINDOW_TRENDS_SQL),
    (ld.interaction_terms, ld.INTERACTION_TERMS_SQL),
    (ld.engagement_totals, ld.ENGAGEMENT_TOTALS_SQL),
    (ld.price_percentile_in_group, ld.PRICE_PERCENTILE_IN_GROUP_SQL),
    (ld.price_percentile_vs_train, ld.PRICE_PERCENTILE_VS_TRAIN_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(job(spark, data_dir), sql, data_dir, ["lead_id"])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_percentile_within_bound(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    exact = {r["lead_id"]: r for r in ld.price_percentile_in_group(spark, data_dir).collect()}
    approx = {r["lead_id"]: r for r in ld.approx_price_percentile(spark, data_dir).collect()}
    assert exact.keys() == approx.keys()
    for lead, e in exact.items():
        for c in ("price_pct_in_segment", "price_pct_in_region"):
            a = approx[lead][c]
            if e[c] is None:
                assert a is None
            else:
                assert 0.0 <= a <= 1.0 and math.isclose(a, e[c], abs_tol=0.01), (lead, c, a, e[c])


def test_percentile_example(spark):
    from leadscope.operators.percentiles import percentile_in_group
    rows = [("a", "g", 1.0), ("b", "g", 2.0), ("c", "g", 2.0), ("d", "g", 3.0), ("e", "g", None), ("f", None, 1.0)]
    df = spark.createDataFrame(rows, "lead_id string, grp string, price double")
    got = {r["lead_id"]: r["pct"] for r in percentile_in_group(df, "grp", "price", "pct").collect()}
    assert got == {"a": 0.25, "b": 0.625, "c": 0.625, "d": 1.0, "e": None, "f": None}
