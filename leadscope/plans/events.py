"""Jobs over the event log: typed snapshot, calendar, point-in-time history,
per-lead activity features and the event-log audit.

Each job takes a session and the folder holding the tables and returns a
lazy DataFrame. The ``*_SQL`` constants state the same results in plain SQL
over the raw tables (DuckDB dialect); the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadscope.functions.frames import attach_scalars
from leadscope.operators import activity, history
from leadscope.operators.ranking import ranks_within
from leadscope.operators.event_features import event_block
from leadscope.sources import tables


def _leads_and_events(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.read_lead_keys(spark, data_dir), tables.read_events(spark, data_dir)


def _stats(spark: SparkSession, data_dir: str, kinds: list[str]) -> DataFrame:
    leads, events = _leads_and_events(spark, data_dir)
    return activity.history_stats(history.point_in_time_history(leads, events), kinds)


def _summary(spark: SparkSession, data_dir: str, kinds: list[str],
             splits: tuple[str, ...] = ("train", "test")) -> tuple[DataFrame, DataFrame]:
    """All leads, and the summary of those with history as far as statistics of these kinds give it."""
    leads, events = tables.read_lead_keys(spark, data_dir, splits), tables.read_events(spark, data_dir)
    stats = activity.history_stats(history.point_in_time_history(leads, events), kinds)
    return leads, activity.lead_summary(stats)


def _per_lead(spark: SparkSession, data_dir: str, columns: list[str], defaults: dict | None = None,
              kinds: list[str] = activity.FACET_KINDS, splits: tuple[str, ...] = ("train", "test")) -> DataFrame:
    """Selected summary columns for every lead; leads without history get defaults (0).

    ``kinds`` are the statistics that the columns come from; the history is grouped by no others.
    """
    leads, summary = _summary(spark, data_dir, kinds, splits)
    joined = leads.select("lead_id").join(summary.select("lead_id", *columns), "lead_id", "left")
    defaults = defaults or {}
    return joined.select("lead_id", *[F.coalesce(F.col(c), F.lit(defaults.get(c, 0))).alias(c) for c in columns])


def load_events_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event log read once with its declared schema, NaN as null."""
    return tables.read_events(spark, data_dir)


def event_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekend flag and hour of day of every logged event."""
    return history.event_calendar(tables.read_events(spark, data_dir))


def point_in_time_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every lead's events strictly before its assignment, with hours before it."""
    leads, events = _leads_and_events(spark, data_dir)
    return history.point_in_time_history(leads, events).select(
        "lead_id", "event_id", "event_ts", "event_type", "hours_before")


def window_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows per lead, event type and look-back window."""
    return activity.window_type_counts(_stats(spark, data_dir, ["event_type"]))


def type_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours since each lead's latest history event of each type."""
    return activity.type_recency(_stats(spark, data_dir, ["event_type"]))


def context_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each screen context in each lead's history."""
    return activity.context_shares(_stats(spark, data_dir, ["ctx_seq"]))


def history_vocabularies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event types and contexts of the training leads' pre-assignment history."""
    train = tables.read_lead_keys(spark, data_dir, ("train",))
    stats = activity.history_stats(history.point_in_time_history(train, tables.read_events(spark, data_dir)))
    return activity.history_vocabularies(stats)


def event_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, distinct counts, weekend share, mean gap and span of each lead's history."""
    return _per_lead(spark, data_dir, [
        "ev_cnt", "ev_ctx", "ev_slot", "ev_unique_types", "ev_unique_days", "ev_weekend_ratio",
        "ev_avg_interval", "ev_first_hours", "ev_last_hours"])


def event_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, sample deviation, max and min of the item log prices in each history."""
    return _per_lead(spark, data_dir, ["ev_price_mean", "ev_price_std", "ev_price_max", "ev_price_min"],
                     kinds=["all"])


def modal_slot_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modal slot and context of each history, their shares and distinct counts."""
    return _per_lead(spark, data_dir,
                     ["slot_mode", "slot_mode_ratio", "slot_nunique", "ctx_mode", "ctx_mode_ratio", "ctx_nunique"],
                     {"ctx_mode": "0"}, ["all", "ctx_seq", "src_slot"])


def window_activity_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 when any history event falls inside each look-back window."""
    return _per_lead(spark, data_dir, [f"ev_has_{label}" for label, _ in activity.WINDOWS], kinds=["all"])


def type_share_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of seven named event types among each lead's typed history events."""
    return _per_lead(spark, data_dir, [f"ratio_{t}_to_total" for t in activity.RATIO_TYPES],
                     kinds=["all", "event_type"])


def decayed_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decayed activity with 24 h and 168 h half-lives and their ratio."""
    return _per_lead(spark, data_dir, ["ev_decay_sum_24h", "ev_decay_sum_168h", "decay_momentum_ratio"],
                     kinds=["all"])


def session_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per history, split by gaps of more than six hours."""
    return _per_lead(spark, data_dir, ["n_sessions"], kinds=["gap_bucket"])


def last_event_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest non-null context, slot and type of each history, column by column."""
    return _last_events(spark, data_dir, ("train", "test"))


def _last_events(spark: SparkSession, data_dir: str, splits: tuple[str, ...]) -> DataFrame:
    return _per_lead(spark, data_dir, ["last_ctx_seq", "last_src_slot", "last_event_type"],
                     {"last_ctx_seq": "missing", "last_src_slot": -1.0, "last_event_type": "missing"},
                     ["event_type", "ctx_seq", "src_slot"], splits)


LAST_EVENT_COLUMNS = ["last_ctx_seq", "last_src_slot", "last_event_type"]


def last_context_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion rate of training leads by the context, slot and type of their last event."""
    train = tables.distinct_leads(tables.read_train_leads(spark, data_dir)).select("lead_id", "target")
    values = F.inline(F.array(*[F.struct(
        F.lit(c).alias("feature"),
        (F.lit(None).cast("string") if c == "last_src_slot" else F.col(c)).alias("text_value"),
        (F.col(c) if c == "last_src_slot" else F.lit(None).cast("double")).alias("slot_value"))
        for c in LAST_EVENT_COLUMNS]))
    return (_last_events(spark, data_dir, ("train",)).join(train, "lead_id").select("target", values)
            .groupBy("feature", "text_value", "slot_value")
            .agg(F.count("*").alias("n_leads"), F.avg("target").alias("target_rate")))


def daily_activity_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads of each assignment day ranked by decayed 24-hour activity before assignment."""
    leads, summary = _summary(spark, data_dir, ["all", "event_type"])
    per_lead = (leads.select("lead_id", "assignment_date")
                .join(summary.select("lead_id", "ev_cnt", "ev_c_1d", "ev_decay_sum_24h"), "lead_id", "left")
                .select("assignment_date", "lead_id",
                        F.coalesce("ev_cnt", F.lit(0)).cast("bigint").alias("ev_cnt"),
                        F.coalesce("ev_c_1d", F.lit(0)).cast("bigint").alias("ev_c_1d"),
                        F.coalesce("ev_decay_sum_24h", F.lit(0.0)).alias("ev_decay_sum_24h")))
    ranked = ranks_within(per_lead, "assignment_date", [F.desc(F.round("ev_decay_sum_24h", 9)), F.col("lead_id")])
    return ranked.select("assignment_date", "lead_id", "ev_cnt", "ev_c_1d", "ev_decay_sum_24h", "rank")


def event_features_v1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version-1 event features of every training and test lead."""
    leads, events = _leads_and_events(spark, data_dir)
    return event_block(leads, events, leads.filter(F.col("split") == "train"), version=1)[0]


def event_features_v2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version-2 event features: version 1 plus sessions, momentum and last type."""
    leads, events = _leads_and_events(spark, data_dir)
    return event_block(leads, events, leads.filter(F.col("split") == "train"), version=2)[0]


def event_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of repeated, unknown, post-assignment, untyped and late event rows."""
    events = tables.read_events(spark, data_dir)
    leads = tables.read_lead_keys(spark, data_dir).select("lead_id", F.col("assignment_ts").alias("_a_ts"))
    tagged = events.join(leads, "lead_id", "left")
    late = F.timestamp_diff("MICROSECOND", F.col("event_ts"), F.col("ingest_ts")) > F.lit(3_600_000_000)
    counts = tagged.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("event_id").alias("n_distinct_event_id"),
        F.count_if(F.col("_a_ts").isNull()).alias("n_unknown_lead"),
        F.count_if(F.col("_a_ts").isNotNull() & (F.col("event_ts") >= F.col("_a_ts"))).alias("n_not_before"),
        F.count_if(F.col("event_type").isNull()).alias("n_null_type"),
        F.count_if(late).alias("n_late_1h"),
        F.min("event_ts").alias("min_event_ts"),
        F.max("event_ts").alias("max_event_ts"),
    )
    distinct_rows = events.distinct().agg(F.count(F.lit(1)).alias("n_distinct_rows"))
    return attach_scalars(counts, distinct_rows).select(
        F.col("n_rows").cast("bigint"), F.col("n_distinct_event_id").cast("bigint"),
        (F.col("n_rows") - F.col("n_distinct_rows")).cast("bigint").alias("n_exact_repeats"),
        F.col("n_unknown_lead").cast("bigint"), F.col("n_not_before").cast("bigint"),
        F.col("n_null_type").cast("bigint"), F.col("n_late_1h").cast("bigint"),
        "min_event_ts", "max_event_ts")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables.

# Distinct leads of both tables and their events strictly before assignment.
HISTORY_CTE = """
WITH leads AS (
  SELECT lead_id, min(assignment_ts) AS assignment_ts, min(assignment_date) AS assignment_date
  FROM (SELECT lead_id, assignment_ts, assignment_date FROM train_leads
        UNION ALL SELECT lead_id, assignment_ts, assignment_date FROM test_leads)
  GROUP BY lead_id
),
h AS (
  SELECT e.lead_id, e.event_id, e.event_ts, e.event_type, e.ctx_seq,
         CASE WHEN isnan(e.src_slot) THEN NULL ELSE e.src_slot END AS src_slot,
         CASE WHEN isnan(e.item_price_log) THEN NULL ELSE e.item_price_log END AS item_price_log,
         (epoch_us(l.assignment_ts) - epoch_us(e.event_ts)) / 3600000000.0 AS h
  FROM lead_events e JOIN leads l ON e.lead_id = l.lead_id AND e.event_ts < l.assignment_ts
)
"""

POINT_IN_TIME_HISTORY_SQL = HISTORY_CTE + """
SELECT lead_id, event_id, event_ts, event_type, h AS hours_before FROM h
"""

WINDOW_TYPE_COUNTS_SQL = HISTORY_CTE + "\n" + " UNION ALL ".join(
    f"SELECT lead_id, event_type, '{label}' AS \"window\", CAST(count(*) FILTER (WHERE h <= {hours}) AS BIGINT) AS n "
    f"FROM h WHERE event_type IS NOT NULL GROUP BY lead_id, event_type"
    for label, hours in [("12h", 12), ("1d", 24), ("3d", 72), ("7d", 168), ("14d", 336), ("30d", 720)])

TYPE_RECENCY_SQL = HISTORY_CTE + """
SELECT lead_id, event_type, min(h) AS recency_hours FROM h
WHERE event_type IS NOT NULL GROUP BY lead_id, event_type
"""

CONTEXT_SHARES_SQL = HISTORY_CTE + """
SELECT lead_id, ctx_seq, count(*) / sum(count(*)) OVER (PARTITION BY lead_id) AS share
FROM h WHERE ctx_seq IS NOT NULL GROUP BY lead_id, ctx_seq
"""

HISTORY_VOCABULARIES_SQL = """
WITH leads AS (SELECT lead_id, min(assignment_ts) AS assignment_ts FROM train_leads GROUP BY lead_id),
h AS (SELECT e.* FROM lead_events e JOIN leads l ON e.lead_id = l.lead_id AND e.event_ts < l.assignment_ts)
SELECT 'event_type' AS kind, event_type AS value, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT lead_id) AS BIGINT) AS n_leads
FROM h WHERE event_type IS NOT NULL GROUP BY event_type
UNION ALL
SELECT 'ctx_seq', ctx_seq, CAST(count(*) AS BIGINT), CAST(count(DISTINCT lead_id) AS BIGINT)
FROM h WHERE ctx_seq IS NOT NULL GROUP BY ctx_seq
"""

EVENT_ACTIVITY_SUMMARY_SQL = HISTORY_CTE + """
, s AS (
  SELECT lead_id, count(event_type) AS ev_cnt, count(DISTINCT ctx_seq) AS ev_ctx,
         count(DISTINCT src_slot) AS ev_slot, count(DISTINCT event_type) AS ev_unique_types,
         count(DISTINCT CAST(event_ts AS DATE)) AS ev_unique_days,
         avg(CASE WHEN isodow(event_ts) IN (6, 7) THEN 1.0 ELSE 0.0 END) AS ev_weekend_ratio,
         CASE WHEN count(*) > 1 THEN (max(h) - min(h)) / (count(*) - 1) ELSE 9999.0 END AS ev_avg_interval,
         max(h) AS ev_first_hours, min(h) AS ev_last_hours
  FROM h GROUP BY lead_id
)
SELECT l.lead_id,
       CAST(coalesce(ev_cnt, 0) AS BIGINT) AS ev_cnt, CAST(coalesce(ev_ctx, 0) AS BIGINT) AS ev_ctx,
       CAST(coalesce(ev_slot, 0) AS BIGINT) AS ev_slot,
       CAST(coalesce(ev_unique_types, 0) AS BIGINT) AS ev_unique_types,
       CAST(coalesce(ev_unique_days, 0) AS BIGINT) AS ev_unique_days,
       coalesce(ev_weekend_ratio, 0) AS ev_weekend_ratio, coalesce(ev_avg_interval, 0) AS ev_avg_interval,
       coalesce(ev_first_hours, 0) AS ev_first_hours, coalesce(ev_last_hours, 0) AS ev_last_hours
FROM leads l LEFT JOIN s USING (lead_id)
"""

EVENT_PRICE_STATS_SQL = HISTORY_CTE + """
, s AS (
  SELECT lead_id, avg(item_price_log) AS m, stddev_samp(item_price_log) AS sd,
         max(item_price_log) AS mx, min(item_price_log) AS mn, count(item_price_log) AS n
  FROM h GROUP BY lead_id
)
SELECT l.lead_id, coalesce(m, 0) AS ev_price_mean,
       CASE WHEN coalesce(n, 0) = 0 THEN 0 ELSE coalesce(sd, 0) END AS ev_price_std,
       coalesce(mx, 0) AS ev_price_max, coalesce(mn, 0) AS ev_price_min
FROM leads l LEFT JOIN s USING (lead_id)
"""

MODAL_SLOT_CONTEXT_SQL = HISTORY_CTE + """
, tot AS (SELECT lead_id, count(*) AS n FROM h GROUP BY lead_id),
slot_n AS (SELECT lead_id, src_slot, count(*) AS c FROM h WHERE src_slot IS NOT NULL GROUP BY ALL),
slot_top AS (SELECT lead_id, arg_min(src_slot, (-c, src_slot)) AS v, max(c) AS c, count(*) AS k
             FROM slot_n GROUP BY lead_id),
ctx_n AS (SELECT lead_id, ctx_seq, count(*) AS c FROM h WHERE ctx_seq IS NOT NULL GROUP BY ALL),
ctx_top AS (SELECT lead_id, arg_min(ctx_seq, (-c, encode(ctx_seq))) AS v, max(c) AS c, count(*) AS k
            FROM ctx_n GROUP BY lead_id)
SELECT l.lead_id,
       CASE WHEN t.n IS NULL THEN 0 ELSE coalesce(s.v, -1) END AS slot_mode,
       CASE WHEN t.n IS NULL THEN 0 ELSE coalesce(s.c / t.n, 0) END AS slot_mode_ratio,
       CAST(coalesce(s.k, 0) AS BIGINT) AS slot_nunique,
       CASE WHEN t.n IS NULL THEN '0' ELSE coalesce(c.v, 'missing') END AS ctx_mode,
       CASE WHEN t.n IS NULL THEN 0 ELSE coalesce(c.c / t.n, 0) END AS ctx_mode_ratio,
       CAST(coalesce(c.k, 0) AS BIGINT) AS ctx_nunique
FROM leads l LEFT JOIN tot t USING (lead_id) LEFT JOIN slot_top s USING (lead_id)
LEFT JOIN ctx_top c USING (lead_id)
"""

WINDOW_ACTIVITY_FLAGS_SQL = HISTORY_CTE + """
, s AS (SELECT lead_id, min(h) AS mh FROM h GROUP BY lead_id)
SELECT l.lead_id,
       CAST(coalesce(mh <= 12, false) AS INT) AS ev_has_12h, CAST(coalesce(mh <= 24, false) AS INT) AS ev_has_1d,
       CAST(coalesce(mh <= 72, false) AS INT) AS ev_has_3d, CAST(coalesce(mh <= 168, false) AS INT) AS ev_has_7d,
       CAST(coalesce(mh <= 336, false) AS INT) AS ev_has_14d, CAST(coalesce(mh <= 720, false) AS INT) AS ev_has_30d
FROM leads l LEFT JOIN s USING (lead_id)
"""

TYPE_SHARE_OF_TOTAL_SQL = HISTORY_CTE + """
, s AS (
  SELECT lead_id, count(event_type) + 0.000001 AS d,
         count(*) FILTER (WHERE event_type = 'item_view') AS item_view,
         count(*) FILTER (WHERE event_type = 'search') AS search,
         count(*) FILTER (WHERE event_type = 'favorite') AS favorite,
         count(*) FILTER (WHERE event_type = 'chat_open') AS chat_open,
         count(*) FILTER (WHERE event_type = 'call_click') AS call_click,
         count(*) FILTER (WHERE event_type = 'detail_expand') AS detail_expand,
         count(*) FILTER (WHERE event_type = 'photo_swipe') AS photo_swipe
  FROM h GROUP BY lead_id
)
SELECT l.lead_id,
       coalesce(item_view / d, 0) AS ratio_item_view_to_total, coalesce(search / d, 0) AS ratio_search_to_total,
       coalesce(favorite / d, 0) AS ratio_favorite_to_total, coalesce(chat_open / d, 0) AS ratio_chat_open_to_total,
       coalesce(call_click / d, 0) AS ratio_call_click_to_total,
       coalesce(detail_expand / d, 0) AS ratio_detail_expand_to_total,
       coalesce(photo_swipe / d, 0) AS ratio_photo_swipe_to_total
FROM leads l LEFT JOIN s USING (lead_id)
"""

DECAYED_ACTIVITY_SQL = HISTORY_CTE + """
, s AS (SELECT lead_id, sum(exp(-ln(2) * h / 24)) AS d24, sum(exp(-ln(2) * h / 168)) AS d168
        FROM h GROUP BY lead_id)
SELECT l.lead_id, coalesce(d24, 0) AS ev_decay_sum_24h, coalesce(d168, 0) AS ev_decay_sum_168h,
       coalesce(d24 / (d168 + 0.000001), 0) AS decay_momentum_ratio
FROM leads l LEFT JOIN s USING (lead_id)
"""

SESSION_COUNT_SQL = HISTORY_CTE + """
, g AS (SELECT lead_id, epoch_us(event_ts) - lag(epoch_us(event_ts)) OVER (PARTITION BY lead_id ORDER BY event_ts) AS gap
        FROM h),
s AS (SELECT lead_id, 1 + count(*) FILTER (WHERE gap > 6 * 3600000000) AS n FROM g GROUP BY lead_id)
SELECT l.lead_id, CAST(coalesce(n, 0) AS BIGINT) AS n_sessions FROM leads l LEFT JOIN s USING (lead_id)
"""

LAST_EVENT_CONTEXT_SQL = HISTORY_CTE + """
, s AS (
  SELECT lead_id,
         arg_max(ctx_seq, (event_ts, event_id, encode(ctx_seq))) FILTER (WHERE ctx_seq IS NOT NULL) AS c,
         arg_max(src_slot, (event_ts, event_id, src_slot)) FILTER (WHERE src_slot IS NOT NULL) AS s,
         arg_max(event_type, (event_ts, event_id, encode(event_type))) FILTER (WHERE event_type IS NOT NULL) AS t
  FROM h GROUP BY lead_id
)
SELECT l.lead_id, coalesce(c, 'missing') AS last_ctx_seq, coalesce(s, -1) AS last_src_slot,
       coalesce(t, 'missing') AS last_event_type
FROM leads l LEFT JOIN s USING (lead_id)
"""

LAST_CONTEXT_CONVERSION_SQL = f"""
WITH x AS ({LAST_EVENT_CONTEXT_SQL}),
t AS (SELECT lead_id, any_value(target) AS target FROM train_leads GROUP BY lead_id),
v AS (SELECT 'last_ctx_seq' AS feature, last_ctx_seq AS text_value, NULL::DOUBLE AS slot_value, target FROM x JOIN t USING (lead_id)
      UNION ALL SELECT 'last_event_type', last_event_type, NULL, target FROM x JOIN t USING (lead_id)
      UNION ALL SELECT 'last_src_slot', NULL, last_src_slot, target FROM x JOIN t USING (lead_id))
SELECT feature, text_value, slot_value, count(*) AS n_leads, avg(target) AS target_rate FROM v GROUP BY ALL
"""

DAILY_ACTIVITY_RANKING_SQL = HISTORY_CTE + """
, s AS (SELECT lead_id, count(event_type) AS ev_cnt, count(event_type) FILTER (WHERE h <= 24) AS ev_c_1d,
               sum(exp(-ln(2) * h / 24)) AS d FROM h GROUP BY lead_id),
r AS (SELECT l.assignment_date, l.lead_id, CAST(coalesce(ev_cnt, 0) AS BIGINT) AS ev_cnt,
             CAST(coalesce(ev_c_1d, 0) AS BIGINT) AS ev_c_1d, coalesce(d, 0) AS ev_decay_sum_24h
      FROM leads l LEFT JOIN s USING (lead_id))
SELECT *, CAST(row_number() OVER (PARTITION BY assignment_date
                                  ORDER BY round(ev_decay_sum_24h, 9) DESC, encode(lead_id)) AS INT) AS rank
FROM r
"""

EVENT_CALENDAR_SQL = """
SELECT event_id, lead_id, event_ts, CAST(isodow(event_ts) IN (6, 7) AS INT) AS is_weekend,
       CAST(hour(event_ts) AS INT) AS hour
FROM lead_events
"""

LOAD_EVENTS_TYPED_SQL = """
SELECT event_id, lead_id, event_ts, ingest_ts, event_type, ctx_seq,
       CASE WHEN isnan(src_slot) THEN NULL ELSE src_slot END AS src_slot,
       CASE WHEN isnan(item_price_log) THEN NULL ELSE item_price_log END AS item_price_log
FROM lead_events
"""

EVENT_LOG_AUDIT_SQL = """
WITH leads AS (
  SELECT lead_id, min(assignment_ts) AS assignment_ts
  FROM (SELECT lead_id, assignment_ts FROM train_leads UNION ALL SELECT lead_id, assignment_ts FROM test_leads)
  GROUP BY lead_id
)
SELECT CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT e.event_id) AS BIGINT) AS n_distinct_event_id,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM lead_events)) AS BIGINT) AS n_exact_repeats,
       CAST(count(*) FILTER (WHERE l.lead_id IS NULL) AS BIGINT) AS n_unknown_lead,
       CAST(count(*) FILTER (WHERE l.lead_id IS NOT NULL AND e.event_ts >= l.assignment_ts) AS BIGINT) AS n_not_before,
       CAST(count(*) FILTER (WHERE e.event_type IS NULL) AS BIGINT) AS n_null_type,
       CAST(count(*) FILTER (WHERE epoch_us(e.ingest_ts) - epoch_us(e.event_ts) > 3600000000) AS BIGINT) AS n_late_1h,
       min(e.event_ts) AS min_event_ts, max(e.event_ts) AS max_event_ts
FROM lead_events e LEFT JOIN leads l ON e.lead_id = l.lead_id
"""
