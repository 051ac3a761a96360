"""Event-history jobs agree with their reference SQL on the small and the odd tables."""

from __future__ import annotations

import pytest

from leadscope.plans import events as ev
from tests.compare import assert_same_rows

CASES = [
    (ev.load_events_typed, ev.LOAD_EVENTS_TYPED_SQL, None),
    (ev.event_calendar, ev.EVENT_CALENDAR_SQL, None),
    (ev.point_in_time_history, ev.POINT_IN_TIME_HISTORY_SQL, None),
    (ev.window_type_counts, ev.WINDOW_TYPE_COUNTS_SQL, ["lead_id", "event_type", "window"]),
    (ev.type_recency, ev.TYPE_RECENCY_SQL, ["lead_id", "event_type"]),
    (ev.context_shares, ev.CONTEXT_SHARES_SQL, ["lead_id", "ctx_seq"]),
    (ev.history_vocabularies, ev.HISTORY_VOCABULARIES_SQL, ["kind", "value"]),
    (ev.event_activity_summary, ev.EVENT_ACTIVITY_SUMMARY_SQL, ["lead_id"]),
    (ev.event_price_stats, ev.EVENT_PRICE_STATS_SQL, ["lead_id"]),
    (ev.modal_slot_context, ev.MODAL_SLOT_CONTEXT_SQL, ["lead_id"]),
    (ev.window_activity_flags, ev.WINDOW_ACTIVITY_FLAGS_SQL, ["lead_id"]),
    (ev.type_share_of_total, ev.TYPE_SHARE_OF_TOTAL_SQL, ["lead_id"]),
    (ev.decayed_activity, ev.DECAYED_ACTIVITY_SQL, ["lead_id"]),
    (ev.session_count, ev.SESSION_COUNT_SQL, ["lead_id"]),
    (ev.last_event_context, ev.LAST_EVENT_CONTEXT_SQL, ["lead_id"]),
    (ev.last_context_conversion, ev.LAST_CONTEXT_CONVERSION_SQL, ["feature", "text_value", "slot_value"]),
    (ev.daily_activity_ranking, ev.DAILY_ACTIVITY_RANKING_SQL, ["lead_id"]),
    (ev.event_log_audit, ev.EVENT_LOG_AUDIT_SQL, None),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, job, sql, key):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(job(spark, data_dir), sql, data_dir, key, rel=1e-9, abs_tol=1e-9)
