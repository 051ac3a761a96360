"""Golden edge cases of the event features, on rows built by the test."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from leadscope.operators.event_features import Vocabulary, event_features

T = dt.datetime


@pytest.fixture(scope="module")
def features(spark):
    # Leads and events made up for the test; each row exercises one edge of the rules.
    assigned = T(2026, 4, 27, 12, 0)
    leads = spark.createDataFrame([("L1", assigned), ("L2", assigned), ("L3", assigned), ("L4", assigned),
                                   ("L5", assigned)],
                                  "lead_id string, assignment_ts timestamp_ntz")
    rows = [
        (1, "L1", T(2026, 4, 27, 10), "item_view", None, 2.0, 10.0),
        (2, "L1", T(2026, 4, 27, 4), "search", "b", 1.0, 12.0),
        (3, "L1", T(2026, 4, 27, 0), "item_view", "a", 2.0, 14.0),
        (4, "L1", T(2026, 4, 25, 12), "favorite", None, 1.0, None),
        (5, "L1", T(2026, 4, 27, 12), "call_click", "b", 9.0, 99.0),
        (6, "L2", T(2026, 4, 26, 12), "search", "a", 3.0, 11.0),
        (7, "L3", T(2026, 4, 28, 9), "item_view", "a", 1.0, 10.0),
        # L4: the two latest events share a timestamp; the greater event_id wins.
        (20, "L4", T(2026, 4, 27, 9), "search", "x", 5.0, 1.0),
        (21, "L4", T(2026, 4, 27, 9), "favorite", "y", 6.0, 1.0),
        # L5: no event carries a context or a slot.
        (30, "L5", T(2026, 4, 27, 8), "search", None, None, None),
        (31, "L5", T(2026, 4, 27, 7), None, None, None, None),
    ]
    events = spark.createDataFrame(rows, "event_id long, lead_id string, event_ts timestamp_ntz, event_type string, "
                                         "ctx_seq string, src_slot double, item_price_log double")
    vocab = Vocabulary(["favorite", "item_view", "search"], ["a", "b"])
    return {r["lead_id"]: r.asDict() for r in event_features(leads, events, vocab, 2).collect()}


EXPECTED = {
    "ev_cnt": (4, 1, 0), "ev_item_view_c_12h": (2, 0, 0), "ev_search_c_1d": (1, 1, 0), "ev_has_12h": (1, 0, 0),
    "ev_favorite_r": (48, 0, 0), "ev_unique_days": (2, 1, 0), "ev_weekend_ratio": (0.25, 1, 0),
    "ev_avg_interval": (15.333333333, 9999, 0), "ev_price_std": (2, 0, 0), "slot_mode": (1, 3, 0),
    "ctx_mode": ("a", "a", "0"), "ctx_mode_ratio": (0.25, 1, 0), "ctx_share_a": (0.5, 1, 0),
    "ratio_search_to_total": (0.25, 0.999999, 0), "ev_decay_sum_24h": (2.694682, 0.5, 0), "n_sessions": (2, 1, 0),
    "last_ctx_seq": ("b", "a", "missing"), "last_src_slot": (2, 3, -1),
    "last_event_type": ("item_view", "search", "missing"),
}


@pytest.mark.parametrize("feature", sorted(EXPECTED))
def test_golden_values(features, feature):
    for lead, want in zip(("L1", "L2", "L3"), EXPECTED[feature]):
        got = features[lead][feature]
        if isinstance(want, str):
            assert got == want, (lead, feature, got)
        else:
            assert math.isclose(got, want, abs_tol=1e-6), (lead, feature, got)


def test_ties_and_all_null_values(features):
    assert features["L4"]["last_event_type"] == "favorite" and features["L4"]["last_ctx_seq"] == "y"
    assert features["L4"]["last_src_slot"] == 6.0
    l5 = features["L5"]
    assert l5["ctx_mode"] == "missing" and l5["ctx_mode_ratio"] == 0 and l5["ctx_nunique"] == 0
    assert l5["slot_mode"] == -1 and l5["slot_mode_ratio"] == 0
    assert l5["last_ctx_seq"] == "missing" and l5["last_src_slot"] == -1 and l5["ev_cnt"] == 1


def test_every_type_and_context_changes_a_feature(spark):
    """Made-up events: one lead for each of 40 types and 40 contexts that the vocabulary lacks."""
    at = T(2026, 4, 27, 12)
    leads = spark.createDataFrame([(f"{k}{i}", at) for k in "tcn" for i in range(40)],
                                  "lead_id string, assignment_ts timestamp_ntz")
    rows = [(i, f"t{i}", at - dt.timedelta(hours=2), f"type {i}", None) for i in range(40)]
    rows += [(i + 40, f"c{i}", at - dt.timedelta(hours=2), None, f"context {i}") for i in range(40)]
    events = spark.createDataFrame(rows, "event_id long, lead_id string, event_ts timestamp_ntz, event_type string, "
                                         "ctx_seq string").selectExpr("*", "double(null) src_slot", "double(null) item_price_log")
    for vocab in (Vocabulary(["search"], ["a"]), Vocabulary()):
        for r in event_features(leads, events, vocab, 1).collect():
            row = r.asDict()
            counts = sum(v for k, v in row.items() if k.startswith("ev_rare_") and k.endswith("_c_12h"))
            shares = sum(v for k, v in row.items() if k.startswith("ctx_share_rare_"))
            assert (counts, shares) == (r.lead_id[0] == "t", r.lead_id[0] == "c")
