"""Point-in-time history: each lead joined to its events strictly before assignment.

The history is the one input of every event feature. The join is an equi-join
on ``lead_id`` with ``event_ts < assignment_ts`` folded into the join
condition, so future events never leave the join. The lead side is projected
to two columns first; it is broadcast only when its counted size is below a
bound, otherwise both sides are shuffled on ``lead_id`` and AQE splits the
partitions of very hot leads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadscope.functions.columns import hours_between, weekend_flag
from leadscope.functions.frames import spread

# Generous estimate of one (lead_id, assignment_ts) row in a broadcast relation.
SPINE_ROW_BYTES = 96
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024


def lead_spine(leads: DataFrame, event_lead_col: str = "lead_id") -> DataFrame:
    """Distinct (lead_id, event lead id, assignment_ts) of the given leads.

    ``lead_id`` keys the output; ``event_lead_col`` names the column matched
    against the event log's ``lead_id`` (the same column unless the rows are,
    say, request records keyed by request and position).
    """
    return leads.select("lead_id", F.col(event_lead_col).alias("_event_lead"), "assignment_ts").dropDuplicates(
        ["lead_id"])


def maybe_broadcast(df: DataFrame, row_bytes: int, max_bytes: int) -> DataFrame:
    """Broadcast ``df`` only when its counted rows times ``row_bytes`` fit in ``max_bytes``."""
    if max_bytes <= 0:
        return df
    n = df.count()
    return F.broadcast(df) if n * row_bytes <= max_bytes else df


def point_in_time_history(leads: DataFrame, events: DataFrame,
                          max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
                          event_lead_col: str = "lead_id", by_lead: bool = False,
                          tasks: int | None = None) -> DataFrame:
    """Events of each lead strictly before its assignment, with ``hours_before``.

    Repeated event rows stay repeated; events of unknown leads and events at or
    after the assignment are dropped. There is no lower time bound. With ``by_lead``
    the events are shuffled on ``lead_id`` first, into ``tasks`` partitions if given, so that all later
    grouping by lead finds them in place; no lead may then hold a large share of the log.
    """
    spine = maybe_broadcast(lead_spine(leads, event_lead_col), SPINE_ROW_BYTES, max_broadcast_bytes)
    ev = events.select("lead_id", "event_id", "event_ts", "event_type", "ctx_seq", "src_slot", "item_price_log")
    ev = ev.repartition(*([tasks] if tasks else []), "lead_id") if by_lead else spread(ev)
    joined = ev.alias("e").join(
        spine.alias("s"),
        (F.col("e.lead_id") == F.col("s._event_lead")) & (F.col("e.event_ts") < F.col("s.assignment_ts")),
        "inner",
    )
    return joined.select(
        F.col("e.lead_id" if event_lead_col == "lead_id" else "s.lead_id").alias("lead_id"),
        "e.event_id", "e.event_ts", "e.event_type", "e.ctx_seq", "e.src_slot", "e.item_price_log",
        F.col("s.assignment_ts").alias("assignment_ts"),
        hours_between(F.col("e.event_ts"), F.col("s.assignment_ts")).alias("hours_before"),
    )


def event_calendar(events: DataFrame) -> DataFrame:
    """Weekend flag (Saturday, Sunday) and hour of day of each event, wall-clock."""
    return events.select(
        "event_id", "lead_id", "event_ts",
        weekend_flag(F.col("event_ts")).alias("is_weekend"),
        F.hour("event_ts").alias("hour"),
    )
