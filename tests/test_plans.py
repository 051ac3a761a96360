"""Plan shapes: no Python UDFs, no Cartesian products, one event-log scan, pushed-down columns."""

from __future__ import annotations

from pyspark.sql import functions as F

from leadscope.operators import activity, event_features, history
from leadscope.plans import events as event_jobs
from leadscope.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_event_statistics_plan(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    keys = tables.read_lead_keys(spark, data_dir)
    events = tables.read_events(spark, data_dir)
    stats = activity.history_stats(history.point_in_time_history(keys, events))
    plan = _plan(activity.lead_summary(stats))
    assert "EvalPython" not in plan and "CartesianProduct" not in plan
    assert plan.count("lead_events.parquet") == 1
    assert "HashAggregate" in plan
    scan = [line for line in plan.splitlines() if "lead_events.parquet" in line][0]
    assert "ingest_ts" not in scan


def test_large_lead_side_is_shuffled_not_broadcast(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    keys = tables.read_lead_keys(spark, data_dir)
    events = tables.read_events(spark, data_dir)
    small = _plan(history.point_in_time_history(keys, events))
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        large = _plan(history.point_in_time_history(keys, events, max_broadcast_bytes=1))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert "BroadcastHashJoin" in small
    assert "SortMergeJoin" in large or "ShuffledHashJoin" in large


def test_history_is_grouped_only_by_what_a_job_needs(spark, data_root):
    """One row per lead is enough for flags, sums and prices; sessions need buckets, but no copies of the events."""
    for name in ("window_activity_flags", "decayed_activity", "session_count", "event_price_stats"):
        assert "Generate" not in _plan(getattr(event_jobs, name)(spark, f"{data_root}/sf0.01")), name


def test_statistics_hold_only_what_their_kind_is_asked_for(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    stats = activity.value_stats(history.point_in_time_history(
        tables.read_lead_keys(spark, data_dir), tables.read_events(spark, data_dir)))
    filled = {r["kind"]: r for r in stats.groupBy("kind").agg(
        *[F.count(c).alias(c) for c in ("min_h", "max_h", "min_ts", "max_key")]).collect()}
    assert {k for k, r in filled.items() if r["min_h"]} == {"all", "event_type"}
    assert {k for k, r in filled.items() if r["max_h"]} == {"all"}
    assert {k for k, r in filled.items() if r["min_ts"]} == {"gap_bucket"}
    assert {k for k, r in filled.items() if r["max_key"]} == {"event_type", "ctx_seq", "src_slot"}


def test_events_are_shuffled_once_for_all_statistics(spark, data_root):
    """Gathered by lead, the history is grouped in place, by values as well as by lead."""
    data_dir = f"{data_root}/sf0.001"
    stats = activity.history_stats(history.point_in_time_history(
        tables.read_lead_keys(spark, data_dir), tables.read_events(spark, data_dir), by_lead=True))
    above_events = _plan(stats).split("BroadcastHashJoin")[0]
    assert "HashAggregate" in above_events and "Exchange" not in above_events


def test_stored_statistics_are_grouped_in_place_by_tasks_of_bounded_size(spark, data_root, monkeypatch):
    data_dir = f"{data_root}/sf0.001"
    events = tables.read_events(spark, data_dir)
    monkeypatch.setattr(event_features, "EVENTS_PER_TASK", -(-events.count() // 4))
    stats = event_features.event_stats(tables.read_lead_keys(spark, data_dir), events)
    assert stats.rdd.getNumPartitions() == 4
    assert "Exchange" not in _plan(stats.groupBy("lead_id").count())


def test_large_and_small_histories_have_the_same_statistics(spark, data_root, monkeypatch):
    """Whether a lead counts as large only decides how its events are summed up."""
    data_dir = f"{data_root}/sf0.001"
    leads, events = tables.read_lead_keys(spark, data_dir), tables.read_events(spark, data_dir)
    columns = ["lead_id", "kind", "text", "num", "n", "win_7d", "max_key", "new_session"]
    want = activity.history_stats(history.point_in_time_history(leads, events)).select(columns)
    assert want.count() > 0
    for share in (0.02, 0.5):
        monkeypatch.setattr(event_features, "LARGE_SHARE", share)
        got = event_features.event_stats(leads, events).select(columns)
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_conversion_by_last_event_reads_the_history_of_training_leads_only(spark, data_root):
    assert "test_leads.parquet" not in _plan(event_jobs.last_context_conversion(spark, f"{data_root}/sf0.001"))
