"""Event-history features of each lead, computed in one pass over the history.

``value_stats`` explodes every history row into a few facets -- the row
itself, its event type, its context, its slot and its six-hour bucket --
and aggregates once by (lead, facet kind, facet value); calendar days are
the buckets' days.
All aggregates are algebraic (counts, sums, min/max, max of a struct), so
Spark combines them map-side before the shuffle: a lead holding a large
share of the log costs one small buffer per task, not one huge group.

Everything else is derived from that small statistics table:

* per-lead summaries (volume, recency span, decayed activity, price
  statistics, window flags, modal values, last context, sessions);
* long per-(lead, value) outputs (type counts per window, type recency,
  context shares, vocabularies);
* the wide feature columns named after the learned vocabularies.

Sessions use the six-hour buckets: two timestamps in the same bucket are
less than six hours apart, so a gap of more than six hours can only sit
between the last event of one non-empty bucket and the first event of the
next. A lead therefore needs one row per non-empty bucket, which is bounded
by its time span, not by its event count.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadscope.functions.columns import MICROS_PER_HOUR, weekend_flag

# Look-back windows: label and length in hours; the far edge is inclusive.
WINDOWS = [("12h", 12), ("1d", 24), ("3d", 72), ("7d", 168), ("14d", 336), ("30d", 720)]
# Half-lives of the decayed activity sums, in hours.
HALF_LIVES = [("24h", 24.0), ("168h", 168.0)]
# Event types whose share of all typed events is a feature.
RATIO_TYPES = ["item_view", "search", "favorite", "chat_open", "call_click", "detail_expand", "photo_swipe"]
# Groups of columns into which event types and contexts outside the vocabularies are hashed.
RARE_TYPE_GROUPS, RARE_CONTEXT_GROUPS = 4, 16
# A new session starts after a gap of strictly more than this many hours.
SESSION_GAP_HOURS = 6
# Epsilon in the denominators of type shares and decay momentum.
EPS = 1e-6
# Mean gap reported for a lead with exactly one history event.
SINGLE_EVENT_INTERVAL = 9999.0

FACET_KINDS = ["all", "event_type", "ctx_seq", "src_slot", "gap_bucket"]
# Six-hour buckets per calendar day; a bucket's day is its number divided by this.
BUCKETS_PER_DAY = 24 // SESSION_GAP_HOURS


def _facets(kinds: list[str]) -> F.Column:
    text_null = F.lit(None).cast("string")
    num_null = F.lit(None).cast("double")
    day = F.datediff(F.to_date("event_ts"), F.lit("1970-01-01").cast("date"))
    bucket = day * F.lit(BUCKETS_PER_DAY) + F.floor(F.hour("event_ts") / F.lit(SESSION_GAP_HOURS))

    def facet(kind, text, num):
        return F.struct(F.lit(kind).alias("kind"), text.alias("text"), num.alias("num"))

    facets = {
        "all": (text_null, num_null),
        "event_type": (F.col("event_type"), num_null),
        "ctx_seq": (F.col("ctx_seq"), num_null),
        "src_slot": (text_null, F.col("src_slot")),
        "gap_bucket": (text_null, bucket.cast("double")),
    }
    found = [facet(kind, *facets[kind]) for kind in kinds]
    # Grouped by one kind, the history needs neither copies of its rows nor the kind in its keys.
    return found[0] if len(found) == 1 else F.explode(F.array(*found))


def value_stats(history: DataFrame, kinds: list[str] = FACET_KINDS) -> DataFrame:
    """Aggregate the history once by (lead_id, kind, text, num), for the given kinds.

    Columns: n (rows), n_typed (rows with a type), min_h, max_h,
    win_<w> (rows with hours_before <= w), decay_<hl>, weekend, price_*,
    min_ts, max_ts and max_key, the (event_ts, event_id) order key of the
    latest row of the group (``order_key``).

    A kind has only the columns that features take from it, which keeps the shuffled rows small:
    every column but the last three for 'all', n, min_h, win_<w> and max_key for types, n and
    max_key for contexts and slots, n, min_ts and max_ts for buckets. The others are null or 0.
    """
    exploded = history.select(
        "lead_id", "event_id", "event_ts", "event_type", "ctx_seq", "src_slot", "item_price_log",
        "hours_before", _facets(kinds).alias("f"),
    ).select("*", "f.kind", "f.text", "f.num").drop("f").where("kind = 'all' or text is not null or num is not null")

    h = F.col("hours_before")
    is_all = F.col("kind") == "all"

    def only_all(c):
        return F.when(is_all, c)

    def of(kinds, c):
        return F.when(F.col("kind").isin(*kinds), c)

    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.count(only_all(F.col("event_type"))).alias("n_typed"),
        F.min(of(["all", "event_type"], h)).alias("min_h"),
        F.max(only_all(h)).alias("max_h"),
    ]
    aggs += [F.count(of(["all", "event_type"], F.when(h <= F.lit(float(hours)), 1))).alias(f"win_{label}") for label, hours in WINDOWS]
    aggs += [F.sum(only_all(F.exp(F.lit(-math.log(2.0)) * h / F.lit(hl)))).alias(f"decay_{label}")
             for label, hl in HALF_LIVES]
    price = only_all(F.col("item_price_log"))
    aggs += [
        F.sum(only_all(weekend_flag(F.col("event_ts")))).alias("weekend"),
        F.avg(price).alias("price_mean"),
        F.stddev_samp(price).alias("price_std"),
        F.max(price).alias("price_max"),
        F.min(price).alias("price_min"),
        F.count(price).alias("n_price"),
        F.min(of(["gap_bucket"], F.col("event_ts"))).alias("min_ts"),
        F.max(of(["gap_bucket"], F.col("event_ts"))).alias("max_ts"),
        F.max(of(["event_type", "ctx_seq", "src_slot"], order_key())).alias("max_key"),
    ]
    return exploded.groupBy("lead_id", "kind", "text", "num").agg(*aggs)


def order_key() -> F.Column:
    """An exact decimal key ordered like (event_ts, event_id).

    Microseconds since the epoch times 10^20, plus event_id shifted to be
    non-negative (below 2^64 < 10^20), fits in decimal(38, 0). Unlike a
    struct it is a fixed-width aggregation buffer, so the statistics stay a
    hash aggregation.
    """
    dec = "decimal(38,0)"
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("event_ts"))
    shift = F.lit(str(2 ** 63)).cast(dec)
    scale = F.lit(str(10 ** 20)).cast(dec)
    return (micros.cast(dec) * scale + (F.col("event_id").cast(dec) + shift)).cast(dec)


def history_stats(history: DataFrame, kinds: list[str] = FACET_KINDS) -> DataFrame:
    """``value_stats`` plus, on each six-hour bucket row, whether a session starts there."""
    return with_sessions(value_stats(history, kinds))


def with_sessions(stats: DataFrame) -> DataFrame:
    """``stats`` plus, on each six-hour bucket row, whether a session starts there."""
    w = Window.partitionBy("lead_id").orderBy("kind", "num", "text")
    prev_kind = F.lag("kind").over(w)
    prev_max = F.lag("max_ts").over(w)
    gap_micros = F.timestamp_diff("MICROSECOND", prev_max, F.col("min_ts"))
    new_session = (
        (F.col("kind") == "gap_bucket") & (prev_kind == "gap_bucket")
        & (gap_micros > F.lit(int(SESSION_GAP_HOURS * MICROS_PER_HOUR)))
    )
    return stats.withColumn("new_session", new_session.cast("int"))


# ---------------------------------------------------------------------------
# Long outputs, one row per (lead, value)


def window_type_counts(stats: DataFrame) -> DataFrame:
    """(lead_id, event_type, window, n): typed history rows inside each window."""
    typed = stats.filter(F.col("kind") == "event_type")
    stack = F.explode(F.array(*[
        F.struct(F.lit(label).alias("window"), F.col(f"win_{label}").alias("n")) for label, _ in WINDOWS
    ])).alias("w")
    return typed.select(F.col("lead_id"), F.col("text").alias("event_type"), stack).select(
        "lead_id", "event_type", "w.window", F.col("w.n").cast("bigint").alias("n"))


def type_recency(stats: DataFrame) -> DataFrame:
    """(lead_id, event_type, recency_hours): hours since the latest event of each type."""
    return stats.filter(F.col("kind") == "event_type").select(
        "lead_id", F.col("text").alias("event_type"), F.col("min_h").alias("recency_hours"))


def context_shares(stats: DataFrame) -> DataFrame:
    """(lead_id, ctx_seq, share): share of each context among rows that carry one."""
    ctx = stats.filter(F.col("kind") == "ctx_seq")
    total = F.sum("n").over(Window.partitionBy("lead_id"))
    return ctx.select("lead_id", F.col("text").alias("ctx_seq"), (F.col("n") / total).alias("share"))


def history_vocabularies(stats: DataFrame) -> DataFrame:
    """(kind, value, n_rows, n_leads) for every event type and context in the history."""
    return (stats.filter(F.col("kind").isin("event_type", "ctx_seq"))
            .groupBy("kind", F.col("text").alias("value"))
            .agg(F.sum("n").cast("bigint").alias("n_rows"), F.count(F.lit(1)).cast("bigint").alias("n_leads")))


# ---------------------------------------------------------------------------
# Per-lead summaries


def _kind(kind: str, c: F.Column) -> F.Column:
    return F.when(F.col("kind") == kind, c)


def _all(name: str) -> F.Column:
    return F.max(_kind("all", F.col(name)))


def sanitize(value: str) -> str:
    """A column-name fragment for a vocabulary value."""
    return re.sub(r"[^0-9A-Za-z_]", "_", value)


def feature_names(prefix: str, values: list[str], suffix: str = "") -> list[tuple[str, str]]:
    """(value, column name) pairs with unique sanitised names."""
    seen: dict[str, int] = {}
    out = []
    for v in values:
        base = f"{prefix}{sanitize(v)}{suffix}"
        k = seen.get(base, 0)
        seen[base] = k + 1
        out.append((v, base if k == 0 else f"{base}_{k}"))
    return out


def type_features(event_types: list[str]) -> list[str]:
    """Column-name stems of the vocabulary event types, then of the groups that the other types share."""
    return [name for _, name in feature_names("ev_", event_types + [f"rare_{i}" for i in range(RARE_TYPE_GROUPS)])]


def context_features(contexts: list[str]) -> list[str]:
    """Share columns of the vocabulary contexts, then of the groups that the other contexts share."""
    return [name for _, name in feature_names("ctx_share_", contexts + [f"rare_{i}" for i in range(RARE_CONTEXT_GROUPS)])]


def lead_summary(stats: DataFrame, event_types: list[str] | None = None,
                 contexts: list[str] | None = None) -> DataFrame:
    """One row per lead with history: every event feature that needs no default.

    ``event_types`` and ``contexts`` are the learned vocabularies that name the
    wide per-type and per-context columns; values outside them are hashed into a
    fixed number of shared columns. ``None`` leaves those columns out.
    """
    rows = _all("n")
    ev_cnt = _all("n_typed")
    n_rows = F.col("_rows")
    typed_n = {t: F.max(_kind("event_type", F.when(F.col("text") == t, F.col("n")))) for t in RATIO_TYPES}

    slot_top = F.min(_kind("src_slot", F.struct((-F.col("n")).alias("neg_n"), F.col("num").alias("v"))))
    ctx_top = F.min(_kind("ctx_seq", F.struct((-F.col("n")).alias("neg_n"), F.col("text").alias("v"))))

    aggs = [
        rows.alias("_rows"),
        ev_cnt.cast("bigint").alias("ev_cnt"),
        F.count(_kind("ctx_seq", F.lit(1))).cast("bigint").alias("ev_ctx"),
        F.count(_kind("src_slot", F.lit(1))).cast("bigint").alias("ev_slot"),
        F.count(_kind("event_type", F.lit(1))).cast("bigint").alias("ev_unique_types"),
        F.count_distinct(_kind("gap_bucket", F.floor(F.col("num") / F.lit(BUCKETS_PER_DAY)))).cast("bigint")
         .alias("ev_unique_days"),
        _all("weekend").alias("_weekend"),
        _all("min_h").alias("ev_last_hours"),
        _all("max_h").alias("ev_first_hours"),
        _all("price_mean").alias("_price_mean"),
        _all("price_std").alias("_price_std"),
        _all("price_max").alias("_price_max"),
        _all("price_min").alias("_price_min"),
        _all("n_price").alias("_n_price"),
        _all("decay_24h").alias("ev_decay_sum_24h"),
        _all("decay_168h").alias("ev_decay_sum_168h"),
        slot_top.alias("_slot_top"),
        ctx_top.alias("_ctx_top"),
        F.max(_kind("ctx_seq", F.struct(F.col("max_key"), F.col("text").alias("value")))).alias("_last_ctx"),
        F.max(_kind("src_slot", F.struct(F.col("max_key"), F.col("num").alias("value")))).alias("_last_slot"),
        F.max(_kind("event_type", F.struct(F.col("max_key"), F.col("text").alias("value")))).alias("_last_type"),
        F.sum(_kind("gap_bucket", F.col("new_session"))).alias("_new_sessions"),
        F.sum(_kind("event_type", F.col("win_1d"))).alias("_typed_1d"),
    ]
    aggs += [_all(f"win_{label}").alias(f"_win_{label}") for label, _ in WINDOWS]
    aggs += [typed_n[t].alias(f"_typed_{t}") for t in RATIO_TYPES]

    agg = stats.groupBy("lead_id").agg(*aggs)

    n_price = F.col("_n_price")
    out = [
        F.col("lead_id"),
        F.col("_rows").cast("bigint").alias("n_history"),
        "ev_cnt", "ev_ctx", "ev_slot", "ev_unique_types", "ev_unique_days",
        F.coalesce(F.col("_typed_1d"), F.lit(0)).cast("bigint").alias("ev_c_1d"),
        (F.col("_weekend") / n_rows).alias("ev_weekend_ratio"),
        F.when(n_rows > 1, (F.col("ev_first_hours") - F.col("ev_last_hours")) / (n_rows - 1))
         .otherwise(F.lit(SINGLE_EVENT_INTERVAL)).alias("ev_avg_interval"),
        "ev_first_hours", "ev_last_hours",
        F.when(n_price > 0, F.col("_price_mean")).otherwise(0.0).alias("ev_price_mean"),
        F.when(n_price > 0, F.coalesce(F.col("_price_std"), F.lit(0.0))).otherwise(0.0).alias("ev_price_std"),
        F.when(n_price > 0, F.col("_price_max")).otherwise(0.0).alias("ev_price_max"),
        F.when(n_price > 0, F.col("_price_min")).otherwise(0.0).alias("ev_price_min"),
        F.coalesce(F.col("_slot_top.v"), F.lit(-1.0)).alias("slot_mode"),
        F.coalesce(-F.col("_slot_top.neg_n") / n_rows, F.lit(0.0)).alias("slot_mode_ratio"),
        F.col("ev_slot").alias("slot_nunique"),
        F.coalesce(F.col("_ctx_top.v"), F.lit("missing")).alias("ctx_mode"),
        F.coalesce(-F.col("_ctx_top.neg_n") / n_rows, F.lit(0.0)).alias("ctx_mode_ratio"),
        F.col("ev_ctx").alias("ctx_nunique"),
    ]
    out += [(F.col(f"_win_{label}") > 0).cast("int").alias(f"ev_has_{label}") for label, _ in WINDOWS]
    out += [(F.coalesce(F.col(f"_typed_{t}"), F.lit(0)) / (F.col("ev_cnt") + F.lit(EPS))).alias(f"ratio_{t}_to_total")
            for t in RATIO_TYPES]
    out += [
        "ev_decay_sum_24h", "ev_decay_sum_168h",
        (F.col("ev_decay_sum_24h") / (F.col("ev_decay_sum_168h") + F.lit(EPS))).alias("decay_momentum_ratio"),
        (F.lit(1) + F.coalesce(F.col("_new_sessions"), F.lit(0))).cast("bigint").alias("n_sessions"),
        F.coalesce(F.col("_last_ctx.value"), F.lit("missing")).alias("last_ctx_seq"),
        F.coalesce(F.col("_last_slot.value"), F.lit(-1.0)).alias("last_src_slot"),
        F.coalesce(F.col("_last_type.value"), F.lit("missing")).alias("last_event_type"),
    ]
    summary = agg.select(*out)
    if event_types is not None:
        summary = summary.join(_type_pivot(stats, event_types), "lead_id", "left")
    if contexts is not None:
        summary = summary.join(_context_pivot(stats, contexts), "lead_id", "left").select(
            *[c for c in summary.columns if c != "_ctx_rows"],
            *[F.coalesce(F.try_divide(F.col(f"_ctxn_{i}"), F.col("_ctx_rows")), F.lit(0.0)).alias(name)
              for i, name in enumerate(context_features(contexts))])
    return summary.drop("_ctx_rows")


def _value_index(values: list[str], groups: int) -> F.Column:
    """1-based position of ``text`` in ``values``; other texts are hashed into the ``groups`` positions after them."""
    known = F.array_position(F.array(*[F.lit(v) for v in values]).cast("array<string>"), F.col("text"))
    group = F.pmod(F.xxhash64("text"), F.lit(groups)) + F.lit(len(values) + 1)
    return F.when(known > 0, known).otherwise(group)


def _type_pivot(stats: DataFrame, event_types: list[str]) -> DataFrame:
    """Per lead, window counts and recency of each vocabulary event type and group of other types, one column each."""
    names = type_features(event_types)
    typed = stats.filter(F.col("kind") == "event_type").withColumn("_i", _value_index(event_types, RARE_TYPE_GROUPS))
    aggs = [F.sum(f"win_{label}").alias(f"c_{label}") for label, _ in WINDOWS] + [F.min("min_h").alias("r")]
    piv = typed.groupBy("lead_id").pivot("_i", list(range(1, len(names) + 1))).agg(*aggs)
    cols = [F.col("lead_id")]
    for i, name in enumerate(names, start=1):
        cols += [F.col(f"{i}_c_{label}").cast("bigint").alias(f"{name}_c_{label}") for label, _ in WINDOWS]
        cols.append(F.col(f"{i}_r").alias(f"{name}_r"))
    return piv.select(*cols)


def _context_pivot(stats: DataFrame, contexts: list[str]) -> DataFrame:
    """Per lead, rows of each vocabulary context and group of others (``_ctxn_<i>``) and rows with any context."""
    n = len(contexts) + RARE_CONTEXT_GROUPS
    ctx = stats.filter(F.col("kind") == "ctx_seq").withColumn("_i", _value_index(contexts, RARE_CONTEXT_GROUPS))
    total = ctx.groupBy("lead_id").agg(F.sum("n").alias("_ctx_rows"))
    piv = ctx.groupBy("lead_id").pivot("_i", list(range(1, n + 1))).agg(F.sum("n"))
    piv = piv.select("lead_id", *[F.col(str(i + 1)).alias(f"_ctxn_{i}") for i in range(n)])
    return total.join(piv, "lead_id", "left")
