"""Wide event-feature blocks (version 1 and version 2) with their defaults.

A block has one row per lead of the given lead table. Leads without history
get the defaults of the scoring model: 0 for every count, share, recency and
sum, ``'0'`` for the modal context, ``'missing'`` and -1 for the last
context, type and slot.

The per-type and per-context columns are named after vocabularies learned
from the training history (``learn_vocabularies``), so the column set is
fixed once and a scored batch never changes it. All other types and contexts,
new ones included, are hashed into a fixed set of shared columns.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadscope.operators.activity import (
    RATIO_TYPES,
    WINDOWS,
    context_features,
    history_stats,
    history_vocabularies,
    lead_summary,
    type_features,
    value_stats,
    with_sessions,
)
from leadscope.operators.history import point_in_time_history
from leadscope.session import cut_lineage

# Fixed version-1 columns, in output order.
V1_FIXED = (
    ["ev_cnt", "ev_ctx", "ev_slot", "ev_unique_days", "ev_unique_types", "ev_weekend_ratio",
     "ev_avg_interval", "ev_first_hours", "ev_last_hours",
     "ev_price_mean", "ev_price_std", "ev_price_max", "ev_price_min",
     "slot_mode", "slot_mode_ratio", "slot_nunique", "ctx_mode", "ctx_mode_ratio", "ctx_nunique"]
    + [f"ev_has_{label}" for label, _ in WINDOWS]
    + [f"ratio_{t}_to_total" for t in RATIO_TYPES]
    + ["ev_decay_sum_24h", "ev_decay_sum_168h", "last_ctx_seq", "last_src_slot"]
)
# Columns that version 2 adds.
V2_EXTRA = ["n_sessions", "decay_momentum_ratio", "last_event_type"]

# Defaults for leads without history; any other column defaults to 0.
NO_HISTORY_DEFAULTS = {"ctx_mode": "0", "last_ctx_seq": "missing", "last_src_slot": -1.0,
                       "last_event_type": "missing"}
# Share of the event log from which a lead's events are not gathered in one task.
LARGE_SHARE = 0.01
# Events that one task groups; it needs about 1 KB of memory for each.
EVENTS_PER_TASK = 100_000
CATEGORICAL_EVENT_FEATURES = ["ctx_mode", "last_ctx_seq", "last_event_type"]


@dataclass
class Vocabulary:
    """Event types and contexts that get their own wide columns."""

    event_types: list[str] = field(default_factory=list)
    contexts: list[str] = field(default_factory=list)

    def to_json(self) -> dict:
        return {"event_types": list(self.event_types), "contexts": list(self.contexts)}

    @classmethod
    def from_json(cls, data: dict) -> "Vocabulary":
        return cls(list(data.get("event_types", [])), list(data.get("contexts", [])))


def learn_vocabularies(train_leads: DataFrame, events: DataFrame, min_leads: int = 5,
                       max_values: int = 32) -> Vocabulary:
    """Event types and contexts seen in at least ``min_leads`` training histories.

    At most ``max_values`` of each kind are kept, the most widespread first;
    rarer values share the hashed columns. Only the chosen values (a bounded
    list) reach the driver.
    """
    return vocabulary_from_stats(history_stats(point_in_time_history(train_leads, events)), min_leads, max_values)


def vocabulary_from_stats(stats: DataFrame, min_leads: int = 5, max_values: int = 32) -> Vocabulary:
    """``learn_vocabularies`` on already computed statistics of the training leads."""
    vocab = history_vocabularies(stats)
    w = Window.partitionBy("kind").orderBy(F.desc("n_leads"), "value")
    top = (vocab.filter(F.col("n_leads") >= min_leads)
           .withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= max_values))
    chosen: dict[str, list[str]] = {"event_type": [], "ctx_seq": []}
    for r in top.select("kind", "value").collect():
        chosen[r["kind"]].append(r["value"])
    return Vocabulary(sorted(chosen["event_type"]), sorted(chosen["ctx_seq"]))


def event_feature_columns(version: int, vocab: Vocabulary) -> list[str]:
    """Ordered output columns of a block (without ``lead_id``)."""
    cols = list(V1_FIXED)
    if version >= 2:
        cols += V2_EXTRA
    for name in type_features(vocab.event_types):
        cols += [f"{name}_c_{label}" for label, _ in WINDOWS] + [f"{name}_r"]
    return cols + context_features(vocab.contexts)


def attach_with_defaults(leads: DataFrame, summary: DataFrame, columns: list[str]) -> DataFrame:
    """Left-join ``summary`` to the leads; leads without history get the defaults."""
    joined = leads.select("lead_id").join(summary, "lead_id", "left")
    out = [F.col("lead_id")]
    for c in columns:
        default = NO_HISTORY_DEFAULTS.get(c, 0)
        out.append(F.coalesce(F.col(c), F.lit(default)).alias(c))
    return joined.select(*out)


def event_stats(leads: DataFrame, events: DataFrame, event_lead_col: str = "lead_id") -> DataFrame:
    """Checkpointed per-(lead, value) statistics of the leads' histories.

    Most leads have few events, fewer than there are values to group them by. Their events are
    shuffled once, as they are, and all statistics of a lead come from one task. Leads that hold
    a large share of the log are summed up before the shuffle instead. The number of tasks grows
    with the log, so that each one groups its events in memory.
    """
    if event_lead_col != "lead_id":
        return cut_lineage(history_stats(point_in_time_history(leads, events, event_lead_col=event_lead_col)))
    top, n = events.agg(F.expr(f"approx_top_k(lead_id, {int(1 / LARGE_SHARE)})"), F.count("*")).first()
    large = F.col("lead_id").isin([r["item"] for r in top or [] if r["item"] is not None and r["count"] >= n * LARGE_SHARE])
    tasks = max(1, math.ceil(n / EVENTS_PER_TASK))
    stats = value_stats(point_in_time_history(leads, events.where(~large), by_lead=True, tasks=tasks)).unionByName(
        value_stats(point_in_time_history(leads, events.where(large))).repartition(tasks, "lead_id"))
    return cut_lineage(with_sessions(stats), keep_partitioning=True)


def event_block(leads: DataFrame, events: DataFrame, train_ids: DataFrame, version: int = 2) -> tuple[DataFrame, Vocabulary]:
    """Event features of all ``leads`` with the vocabulary learned from the ``train_ids`` among them.

    One pass over the event log serves both: the statistics are computed once,
    the vocabulary reads the training leads' rows of them.
    """
    stats = event_stats(leads, events)
    vocab = vocabulary_from_stats(stats.join(train_ids.select("lead_id"), "lead_id", "left_semi"))
    summary = lead_summary(stats, vocab.event_types, vocab.contexts)
    return attach_with_defaults(leads, summary, event_feature_columns(version, vocab)), vocab


def event_features(leads: DataFrame, events: DataFrame, vocab: Vocabulary, version: int = 2,
                   event_lead_col: str = "lead_id") -> DataFrame:
    """Version-1 or version-2 event features for every distinct lead of ``leads``.

    The per-(lead, value) statistics feed the summary and both vocabulary
    pivots, so they are checkpointed once in the shared folder rather than
    recomputed from the event log for each.
    """
    stats = event_stats(leads, events, event_lead_col)
    summary = lead_summary(stats, vocab.event_types, vocab.contexts)
    return attach_with_defaults(leads, summary, event_feature_columns(version, vocab))
