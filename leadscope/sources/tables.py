"""Typed readers for the lead tables, the event log, stored scores and tuning reports.

Every table is read with an explicit schema (types never come from
inference) and every double column has NaN turned into SQL NULL, so that
later aggregates treat a NaN exactly like a missing value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadscope.functions.columns import nan_to_null

# Raw categorical columns of a lead.
CATEGORY_COLUMNS = [
    "lead_source", "call_center", "region", "car_segment",
    "lead_channel", "user_tenure_bucket", "price_bucket",
]

# Raw numeric columns of a lead that are not window aggregates.
BASE_NUMERIC_COLUMNS = [
    "assignment_hour", "assignment_weekday", "is_weekend",
    "user_active_days_30d", "user_age_days", "prior_assignments_30d",
    "seller_inventory_count", "seller_response_rate_30d",
    "item_price_log", "car_age_years", "mileage_km_log",
]

# Families of window aggregates computed upstream, and their windows.
WINDOW_FAMILIES = [
    "item_views", "item_favorites", "detail_expands", "photo_swipes",
    "seller_page_views", "search_views", "query_refinements",
    "similar_item_clicks", "saved_search_matches", "user_contacts",
    "chat_opens", "call_clicks", "leadgen_prev_assigned",
    "leadgen_prev_answered", "leadgen_prev_positive", "active_days_auto",
]
WINDOW_SUFFIXES = ["1d", "3d", "7d", "14d", "30d", "90d"]

WINDOW_AGGREGATE_COLUMNS = [f"{fam}_{w}" for fam in WINDOW_FAMILIES for w in WINDOW_SUFFIXES]

ID_COLUMNS = ["lead_id", "user_id", "assignment_ts", "assignment_date"]
LABEL_COLUMN = "target"


def lead_schema(with_target: bool) -> T.StructType:
    """Schema of a lead export; the training export also carries ``target``."""
    fields = [
        T.StructField("lead_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("assignment_ts", T.TimestampNTZType()),
        T.StructField("assignment_date", T.DateType()),
    ]
    fields += [T.StructField(c, T.StringType()) for c in CATEGORY_COLUMNS]
    fields += [T.StructField(c, T.DoubleType()) for c in BASE_NUMERIC_COLUMNS + WINDOW_AGGREGATE_COLUMNS]
    if with_target:
        fields.append(T.StructField(LABEL_COLUMN, T.IntegerType()))
    return T.StructType(fields)


EVENT_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("lead_id", T.StringType()),
    T.StructField("event_ts", T.TimestampNTZType()),
    T.StructField("ingest_ts", T.TimestampNTZType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("ctx_seq", T.StringType()),
    T.StructField("src_slot", T.DoubleType()),
    T.StructField("item_price_log", T.DoubleType()),
])

REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_ts", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

SCORE_SCHEMA = T.StructType([
    T.StructField("lead_id", T.StringType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("scored_ts", T.TimestampNTZType()),
    T.StructField("score", T.DoubleType()),
])

TRIAL_SCHEMA = T.StructType([
    T.StructField("study_id", T.LongType()),
    T.StructField("trial_number", T.IntegerType()),
    T.StructField("step", T.IntegerType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("params", T.StringType()),
    T.StructField("reported_ts", T.TimestampNTZType()),
])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def clean_doubles(df: DataFrame) -> DataFrame:
    """Turn NaN into null in every double column, in one projection."""
    return df.select([
        nan_to_null(f.name).alias(f.name) if isinstance(f.dataType, T.DoubleType) else F.col(f.name)
        for f in df.schema.fields
    ])


def read_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table with ``schema`` and NaN read as null."""
    return clean_doubles(spark.read.schema(schema).parquet(path))


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headered CSV exports with ``schema``; 'NaN' text and empty fields become null.

    Timestamps are zone-less text ('YYYY-MM-DD HH:MM:SS', or with 'T'), read as wall-clock
    values; a malformed field becomes null rather than failing the scan.
    """
    reader = (spark.read.schema(schema).option("header", True).option("mode", "PERMISSIVE")
              .option("nanValue", "NaN").option("timestampNTZFormat", "yyyy-MM-dd[' ']['T']HH:mm:ss[.SSSSSS]")
              .option("dateFormat", "yyyy-MM-dd"))
    return clean_doubles(reader.csv(path))


def read_train_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_typed(spark, table_path(data_dir, "train_leads"), lead_schema(True))


def read_test_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_typed(spark, table_path(data_dir, "test_leads"), lead_schema(False))


def read_all_lead_columns(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """``train_leads`` or ``test_leads`` with every column of the file, also those that no job knows by name."""
    known = {f.name: f for f in lead_schema(name == "train_leads").fields}
    path = table_path(data_dir, name)
    stored = spark.read.parquet(path).schema.fields
    return read_typed(spark, path, T.StructType([known.get(f.name, f) for f in stored]))


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_typed(spark, table_path(data_dir, "lead_events"), EVENT_SCHEMA)


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_typed(spark, table_path(data_dir, "score_requests"), REQUEST_SCHEMA)


def read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_typed(spark, table_path(data_dir, "lead_scores"), SCORE_SCHEMA)


def read_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_typed(spark, table_path(data_dir, "tuning_trials"), TRIAL_SCHEMA)


def union_leads(train: DataFrame, test: DataFrame) -> DataFrame:
    """One lead table with a ``split`` column; test rows get a null ``target``."""
    return (train.withColumn("split", F.lit("train"))
            .unionByName(test.withColumn("split", F.lit("test")), allowMissingColumns=True))


def read_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and test leads as one typed table with a ``split`` column."""
    return union_leads(read_train_leads(spark, data_dir), read_test_leads(spark, data_dir))


def read_lead_keys(spark: SparkSession, data_dir: str, splits: tuple[str, ...] = ("train", "test")) -> DataFrame:
    """Distinct (lead_id, assignment_ts, assignment_date, split) of the lead tables.

    The narrow read that event-history jobs need: no double column, so no
    NaN cleaning, and only three columns leave the Parquet scan.
    """
    parts = []
    for split in splits:
        name = "train_leads" if split == "train" else "test_leads"
        df = spark.read.schema(lead_schema(split == "train")).parquet(table_path(data_dir, name))
        parts.append(df.select("lead_id", "assignment_ts", "assignment_date", F.lit(split).alias("split")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.dropDuplicates(["lead_id"])


def distinct_leads(leads: DataFrame) -> DataFrame:
    """One row per ``lead_id``: repeated export rows are identical copies."""
    return leads.dropDuplicates(["lead_id"])


def distinct_scores(scores: DataFrame) -> DataFrame:
    """One row per (lead_id, model_version): repeated score rows are copies."""
    return scores.dropDuplicates(["lead_id", "model_version"])
