"""Typed sources: explicit schemas, NaN as null, CSV exports read back as the Parquet tables."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from leadscope.sources import tables


def test_parquet_reads_take_declared_types(spark, data_root):
    data_dir = f"{data_root}/odd"
    ev = tables.read_events(spark, data_dir)
    assert [f.dataType.simpleString() for f in ev.schema.fields] == [
        "bigint", "string", "timestamp_ntz", "timestamp_ntz", "string", "string", "double", "double"]
    assert ev.filter(F.isnan("src_slot") | F.isnan("item_price_log")).count() == 0
    leads = tables.read_train_leads(spark, data_dir)
    assert leads.filter(F.isnan("seller_response_rate_30d")).count() == 0
    assert len(leads.columns) == 119


def test_csv_export_round_trip(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    src = tables.read_train_leads(spark, data_dir)
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/train_csv"
    src.write.option("header", True).option("ignoreLeadingWhiteSpace", False).option(
        "ignoreTrailingWhiteSpace", False).csv(path)
    back = tables.read_csv_typed(spark, path, tables.lead_schema(True))
    assert back.schema == src.schema
    key = ["lead_id", "assignment_ts", "assignment_date", "region", "item_views_30d", "target"]
    assert sorted(map(tuple, back.select(*key).collect())) == sorted(map(tuple, src.select(*key).collect()))
