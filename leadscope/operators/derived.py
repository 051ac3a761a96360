"""Derived business features of a lead: ratios, rates, trends, interactions, totals.

All of them are row-local arithmetic over the raw lead columns, computed in
one projection. Nulls propagate, and a zero denominator gives null
(``try_divide``) instead of an error or an infinity. The ``+ 1`` in most
denominators guards against a zero count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadscope.functions.columns import ratio


def _c(name: str) -> Column:
    return F.col(name)


def _per1(num: str, den: str) -> Column:
    return ratio(_c(num), _c(den) + F.lit(1.0))


def _groups() -> dict[str, list[tuple[str, Column]]]:
    views30, views7 = _c("item_views_30d"), _c("item_views_7d")
    total_views = _c("item_views_30d") + _c("search_views_30d") + _c("seller_page_views_30d")
    return {
        "user_ratios": [
            ("user_active_ratio", _per1("user_active_days_30d", "user_age_days")),
            ("user_activity_per_lead", _per1("user_active_days_30d", "prior_assignments_30d")),
            ("prior_experience", _per1("prior_assignments_30d", "user_age_days")),
        ],
        "prior_conversion_ratios": [
            ("prior_success_ratio_30d", _per1("leadgen_prev_positive_30d", "leadgen_prev_assigned_30d")),
            ("prior_answer_ratio_30d", _per1("leadgen_prev_answered_30d", "leadgen_prev_assigned_30d")),
        ],
        "seller_metrics": [
            ("seller_quality", _c("seller_response_rate_30d") * _c("seller_inventory_count")),
            ("seller_activity", _per1("seller_page_views_30d", "seller_inventory_count")),
        ],
        "item_economics": [
            ("price_per_year", _per1("item_price_log", "car_age_years")),
            ("mileage_per_year", _per1("mileage_km_log", "car_age_years")),
            ("price_per_mileage", _per1("item_price_log", "mileage_km_log")),
            ("car_age_log", F.when(_c("car_age_years") > -1, F.log1p(_c("car_age_years")))),
        ],
        "daily_rates": [
            ("views_per_day_30d", views30 / F.lit(30.0)),
            ("views_per_day_7d", views7 / F.lit(7.0)),
            ("search_per_day_30d", _c("search_views_30d") / F.lit(30.0)),
        ],
        "funnel_ratios": [
            ("favorites_per_view_30d", _per1("item_favorites_30d", "item_views_30d")),
            ("detail_expands_per_view_30d", _per1("detail_expands_30d", "item_views_30d")),
            ("photo_swipes_per_view_30d", _per1("photo_swipes_30d", "item_views_30d")),
            ("search_to_views_ratio", _per1("search_views_30d", "item_views_30d")),
            ("refinements_per_search", _per1("query_refinements_30d", "search_views_30d")),
            ("contacts_per_view_30d", _per1("user_contacts_30d", "item_views_30d")),
        ],
        "contact_mix": [
            ("chat_per_contact_30d", _per1("chat_opens_30d", "user_contacts_30d")),
            ("call_per_contact_30d", _per1("call_clicks_30d", "user_contacts_30d")),
            ("chat_call_ratio_30d", _per1("chat_opens_30d", "call_clicks_30d")),
        ],
        "window_trends": [
            ("views_trend_7d_to_30d", _per1("item_views_7d", "item_views_30d")),
            ("views_trend_1d_to_7d", _per1("item_views_1d", "item_views_7d")),
            ("contacts_trend_7d_to_30d", _per1("user_contacts_7d", "user_contacts_30d")),
            ("search_trend_7d_to_30d", _per1("search_views_7d", "search_views_30d")),
        ],
        "interaction_terms": [
            ("age_price_interaction", _c("user_age_days") * _c("item_price_log")),
            ("inventory_price_interaction", _c("seller_inventory_count") * _c("item_price_log")),
            ("activity_seller_interaction", _c("user_active_days_30d") * _c("seller_response_rate_30d")),
        ],
        "engagement_totals": [
            ("user_total_views_30d", total_views),
            ("user_total_actions_30d", total_views + _c("user_contacts_30d") + _c("chat_opens_30d")),
            ("user_engagement_score",
             ratio(_c("item_favorites_30d") + _c("detail_expands_30d") + _c("photo_swipes_30d"),
                   views30 + F.lit(1.0))),
        ],
    }


# Feature groups in output order.
FEATURE_GROUPS = ["user_ratios", "prior_conversion_ratios", "seller_metrics", "item_economics", "daily_rates",
                  "funnel_ratios", "contact_mix", "window_trends", "interaction_terms", "engagement_totals"]


def derived_columns(group: str | None = None) -> list[str]:
    """Names of the derived columns of one group, or of all groups in order."""
    groups = _groups()
    names = groups[group] if group else [x for g in groups.values() for x in g]
    return [n for n, _ in names]


def derived_features(leads: DataFrame, group: str | None = None, keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns (default ``lead_id``) plus the derived columns of ``group`` (default all)."""
    groups = _groups()
    pairs = groups[group] if group else [x for g in groups.values() for x in g]
    keep = keep if keep is not None else ["lead_id"]
    return leads.select(*[F.col(k) for k in keep], *[expr.cast("double").alias(name) for name, expr in pairs])
