"""Jobs over the lead tables: typed load, derived business features,
price percentiles and the wide per-lead feature table.

The ``*_SQL`` constants state the same results in DuckDB SQL over the raw
tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadscope.operators import derived, percentiles
from leadscope.operators.event_features import event_block
from leadscope.sources import tables

PERCENTILE_GROUPS = [("car_segment", "price_pct_in_segment"), ("region", "price_pct_in_region")]


def load_leads_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and test leads in one typed table with a ``split`` column."""
    return tables.read_leads(spark, data_dir)


def _all_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.distinct_leads(tables.read_leads(spark, data_dir))


def _group_job(group: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return derived.derived_features(_all_leads(spark, data_dir), group)
    job.__name__ = group
    job.__doc__ = f"The {group.replace('_', ' ')} of every distinct training and test lead."
    return job


user_ratios = _group_job("user_ratios")
prior_conversion_ratios = _group_job("prior_conversion_ratios")
seller_metrics = _group_job("seller_metrics")
item_economics = _group_job("item_economics")
daily_rates = _group_job("daily_rates")
funnel_ratios = _group_job("funnel_ratios")
contact_mix = _group_job("contact_mix")
window_trends = _group_job("window_trends")
interaction_terms = _group_job("interaction_terms")
engagement_totals = _group_job("engagement_totals")


def price_percentiles(batch: DataFrame, batch_col: str | None = None) -> DataFrame:
    """(lead_id, price_pct_in_segment, price_pct_in_region) ranked within ``batch``.

    With ``batch_col``, each value of that column is its own batch.
    """
    return percentiles.percentiles_in_groups(batch, PERCENTILE_GROUPS, "item_price_log", batch_col)


def price_percentiles_against(reference: DataFrame, batch: DataFrame) -> DataFrame:
    """Percentiles of ``batch`` leads against the ``reference`` leads' distribution."""
    out = batch.select("lead_id")
    for group, name in PERCENTILE_GROUPS:
        out = out.join(percentiles.percentile_against(reference, batch, group, "item_price_log", name),
                       "lead_id", "left")
    return out


def price_percentile_in_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price percentile of each training lead within its segment and its region."""
    return price_percentiles(tables.distinct_leads(tables.read_train_leads(spark, data_dir)))


def price_percentile_vs_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price percentile of each test lead against the training leads of its segment and region."""
    train = tables.distinct_leads(tables.read_train_leads(spark, data_dir))
    test = tables.distinct_leads(tables.read_test_leads(spark, data_dir))
    return price_percentiles_against(train, test)


def approx_price_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based price percentile of each training lead, within 0.01 of the exact value."""
    train = tables.distinct_leads(tables.read_train_leads(spark, data_dir))
    out = train.select("lead_id")
    for group, name in PERCENTILE_GROUPS:
        out = out.join(percentiles.approx_percentile_in_group(train, group, "item_price_log", name),
                       "lead_id", "left")
    return out


def business_features_of(batch: DataFrame, keep: list[str] | None = None, batch_col: str | None = None) -> DataFrame:
    """All derived business features of ``batch``, percentiles ranked within the batch.

    With ``batch_col``, each value of that column is its own percentile batch.
    """
    keep = keep if keep is not None else ["lead_id"]
    return derived.derived_features(batch, None, keep).join(price_percentiles(batch, batch_col), "lead_id", "left")


def business_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every derived business feature of every lead; each split is its own percentile batch."""
    leads = tables.distinct_leads(tables.read_leads(spark, data_dir))
    return business_features_of(leads, ["lead_id", "split"], batch_col="split")


def lead_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide model input of every training and test lead (version-2 event features).

    Event features are per lead, so one block serves both splits; business
    features rank percentiles within each split.
    """
    from leadscope.session import cut_lineage
    events = tables.read_events(spark, data_dir)
    train = tables.distinct_leads(tables.read_train_leads(spark, data_dir))
    test = tables.distinct_leads(tables.read_test_leads(spark, data_dir))
    keys = tables.read_lead_keys(spark, data_dir)
    ev, _ = event_block(keys, events, keys.filter(F.col("split") == "train"), version=2)
    ev = cut_lineage(ev)
    raw = tables.union_leads(train, test)
    biz = cut_lineage(business_features_of(raw, batch_col="split"))
    return raw.join(biz, "lead_id", "left").join(ev, "lead_id", "left")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables.

_DOUBLE_COLUMNS = tables.BASE_NUMERIC_COLUMNS + tables.WINDOW_AGGREGATE_COLUMNS


def _clean_select(table: str) -> str:
    cols = ["lead_id", "user_id", "assignment_ts", "assignment_date"] + tables.CATEGORY_COLUMNS
    cols += [f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in _DOUBLE_COLUMNS]
    return f"SELECT {', '.join(cols)} FROM {table}"


# Distinct training and test leads with NaN read as null.
LEADS_CTE = f"""
WITH l AS (
  SELECT DISTINCT * FROM ({_clean_select('train_leads')} UNION ALL {_clean_select('test_leads')})
)
"""

TRAIN_CTE = f"""
WITH l AS (SELECT DISTINCT * FROM ({_clean_select('train_leads')}))
"""


def _div(num: str, den: str) -> str:
    return f"({num}) / NULLIF({den}, 0)"


# The derived features in SQL, written independently of the Spark expressions.
_SQL_FORMULAS = {
    "user_ratios": [
        ("user_active_ratio", _div("user_active_days_30d", "user_age_days + 1")),
        ("user_activity_per_lead", _div("user_active_days_30d", "prior_assignments_30d + 1")),
        ("prior_experience", _div("prior_assignments_30d", "user_age_days + 1")),
    ],
    "prior_conversion_ratios": [
        ("prior_success_ratio_30d", _div("leadgen_prev_positive_30d", "leadgen_prev_assigned_30d + 1")),
        ("prior_answer_ratio_30d", _div("leadgen_prev_answered_30d", "leadgen_prev_assigned_30d + 1")),
    ],
    "seller_metrics": [
        ("seller_quality", "seller_response_rate_30d * seller_inventory_count"),
        ("seller_activity", _div("seller_page_views_30d", "seller_inventory_count + 1")),
    ],
    "item_economics": [
        ("price_per_year", _div("item_price_log", "car_age_years + 1")),
        ("mileage_per_year", _div("mileage_km_log", "car_age_years + 1")),
        ("price_per_mileage", _div("item_price_log", "mileage_km_log + 1")),
        ("car_age_log", "CASE WHEN car_age_years > -1 THEN ln(1 + car_age_years) END"),
    ],
    "daily_rates": [
        ("views_per_day_30d", "item_views_30d / 30"),
        ("views_per_day_7d", "item_views_7d / 7"),
        ("search_per_day_30d", "search_views_30d / 30"),
    ],
    "funnel_ratios": [
        ("favorites_per_view_30d", _div("item_favorites_30d", "item_views_30d + 1")),
        ("detail_expands_per_view_30d", _div("detail_expands_30d", "item_views_30d + 1")),
        ("photo_swipes_per_view_30d", _div("photo_swipes_30d", "item_views_30d + 1")),
        ("search_to_views_ratio", _div("search_views_30d", "item_views_30d + 1")),
        ("refinements_per_search", _div("query_refinements_30d", "search_views_30d + 1")),
        ("contacts_per_view_30d", _div("user_contacts_30d", "item_views_30d + 1")),
    ],
    "contact_mix": [
        ("chat_per_contact_30d", _div("chat_opens_30d", "user_contacts_30d + 1")),
        ("call_per_contact_30d", _div("call_clicks_30d", "user_contacts_30d + 1")),
        ("chat_call_ratio_30d", _div("chat_opens_30d", "call_clicks_30d + 1")),
    ],
    "window_trends": [
        ("views_trend_7d_to_30d", _div("item_views_7d", "item_views_30d + 1")),
        ("views_trend_1d_to_7d", _div("item_views_1d", "item_views_7d + 1")),
        ("contacts_trend_7d_to_30d", _div("user_contacts_7d", "user_contacts_30d + 1")),
        ("search_trend_7d_to_30d", _div("search_views_7d", "search_views_30d + 1")),
    ],
    "interaction_terms": [
        ("age_price_interaction", "user_age_days * item_price_log"),
        ("inventory_price_interaction", "seller_inventory_count * item_price_log"),
        ("activity_seller_interaction", "user_active_days_30d * seller_response_rate_30d"),
    ],
    "engagement_totals": [
        ("user_total_views_30d", "item_views_30d + search_views_30d + seller_page_views_30d"),
        ("user_total_actions_30d",
         "item_views_30d + search_views_30d + seller_page_views_30d + user_contacts_30d + chat_opens_30d"),
        ("user_engagement_score",
         _div("item_favorites_30d + detail_expands_30d + photo_swipes_30d", "item_views_30d + 1")),
    ],
}


def _group_sql(group: str) -> str:
    cols = ", ".join(f"CAST({expr} AS DOUBLE) AS {name}" for name, expr in _SQL_FORMULAS[group])
    return LEADS_CTE + f"SELECT lead_id, {cols} FROM l"


USER_RATIOS_SQL = _group_sql("user_ratios")
PRIOR_CONVERSION_RATIOS_SQL = _group_sql("prior_conversion_ratios")
SELLER_METRICS_SQL = _group_sql("seller_metrics")
ITEM_ECONOMICS_SQL = _group_sql("item_economics")
DAILY_RATES_SQL = _group_sql("daily_rates")
FUNNEL_RATIOS_SQL = _group_sql("funnel_ratios")
CONTACT_MIX_SQL = _group_sql("contact_mix")
WINDOW_TRENDS_SQL = _group_sql("window_trends")
INTERACTION_TERMS_SQL = _group_sql("interaction_terms")
ENGAGEMENT_TOTALS_SQL = _group_sql("engagement_totals")

PRICE_PERCENTILE_IN_GROUP_SQL = TRAIN_CTE + """
, seg AS (SELECT lead_id, (count(*) OVER (PARTITION BY car_segment ORDER BY item_price_log
                                          RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                           - count(*) OVER (PARTITION BY car_segment, item_price_log)
                           + (count(*) OVER (PARTITION BY car_segment, item_price_log) + 1) / 2.0)
                          / count(*) OVER (PARTITION BY car_segment) AS p
          FROM l WHERE car_segment IS NOT NULL AND item_price_log IS NOT NULL),
reg AS (SELECT lead_id, (count(*) OVER (PARTITION BY region ORDER BY item_price_log
                                        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                         - count(*) OVER (PARTITION BY region, item_price_log)
                         + (count(*) OVER (PARTITION BY region, item_price_log) + 1) / 2.0)
                        / count(*) OVER (PARTITION BY region) AS p
        FROM l WHERE region IS NOT NULL AND item_price_log IS NOT NULL)
SELECT l.lead_id, seg.p AS price_pct_in_segment, reg.p AS price_pct_in_region
FROM l LEFT JOIN seg USING (lead_id) LEFT JOIN reg USING (lead_id)
"""

PRICE_PERCENTILE_VS_TRAIN_SQL = f"""
WITH tr AS (SELECT DISTINCT * FROM ({_clean_select('train_leads')})),
te AS (SELECT DISTINCT * FROM ({_clean_select('test_leads')}))
SELECT te.lead_id,
  CASE WHEN te.item_price_log IS NULL OR te.car_segment IS NULL THEN NULL ELSE
    ((SELECT count(*) FROM tr WHERE tr.car_segment = te.car_segment AND tr.item_price_log < te.item_price_log)
     + ((SELECT count(*) FROM tr WHERE tr.car_segment = te.car_segment AND tr.item_price_log = te.item_price_log)
        + 2) / 2.0)
    / ((SELECT count(*) FROM tr WHERE tr.car_segment = te.car_segment AND tr.item_price_log IS NOT NULL) + 1)
  END AS price_pct_in_segment,
  CASE WHEN te.item_price_log IS NULL OR te.region IS NULL THEN NULL ELSE
    ((SELECT count(*) FROM tr WHERE tr.region = te.region AND tr.item_price_log < te.item_price_log)
     + ((SELECT count(*) FROM tr WHERE tr.region = te.region AND tr.item_price_log = te.item_price_log)
        + 2) / 2.0)
    / ((SELECT count(*) FROM tr WHERE tr.region = te.region AND tr.item_price_log IS NOT NULL) + 1)
  END AS price_pct_in_region
FROM te
"""


def feature_table_path(spark, data_dir: str) -> str:
    """Stable output folder of the feature table of one input folder, below the shared folder."""
    import hashlib
    import os

    from leadscope.session import shared_dir
    key = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/leadscope/feature_tables/{key}"


def write_feature_table(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the wide feature table partitioned by split and assignment date; rerun overwrites.

    Returns one row per written partition with its number of leads, read
    back from the folder.
    """
    from leadscope.sources.sinks import write_partitioned
    path = path or feature_table_path(spark, data_dir)
    write_partitioned(lead_feature_table(spark, data_dir), path, ["split", "assignment_date"])
    return (spark.read.parquet(path).groupBy("split", "assignment_date")
            .agg(F.count_distinct("lead_id").cast("bigint").alias("n_leads")))
