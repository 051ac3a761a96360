"""Model mechanics on a small ensemble: round trip, seeds, leakage, streaming."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F
from leadscope.operators.event_features import Vocabulary, event_features
from leadscope.sources import tables


def test_future_and_unknown_events_change_nothing(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    leads = tables.read_lead_keys(spark, data_dir)
    ev = tables.read_events(spark, data_dir)
    vocab = Vocabulary(["item_view", "search"], ["feed", "card"])
    # Made-up extra rows: copies of real events moved to after assignment, and a lead that does not exist.
    later = ev.join(leads.select("lead_id", "assignment_ts"), "lead_id").select(
        *[F.col(c) for c in ev.columns if c != "event_ts"],
        (F.col("assignment_ts") + F.expr("INTERVAL 1 HOUR")).alias("event_ts")).select(*ev.columns)
    ghost = ev.limit(20).withColumn("lead_id", F.lit("lead_not_a_lead"))
    base = event_features(leads, ev, vocab, 2).orderBy("lead_id").collect()
    more = event_features(leads, ev.unionByName(later).unionByName(ghost), vocab, 2).orderBy("lead_id").collect()
    assert base == more
