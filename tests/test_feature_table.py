"""The written feature table: one row per lead across partitions, rerun overwrites, read-back equals memory."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from leadscope.plans import leads as ld


def test_partitioned_write_is_whole_and_idempotent(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/features"
    first = {(r["split"], r["assignment_date"]): r["n_leads"] for r in
             ld.write_feature_table(spark, data_dir, path).collect()}
    again = {(r["split"], r["assignment_date"]): r["n_leads"] for r in
             ld.write_feature_table(spark, data_dir, path).collect()}
    assert first == again
    back = spark.read.parquet(path)
    n = back.count()
    assert n == back.select("lead_id").distinct().count() == sum(first.values())
    memory = ld.lead_feature_table(spark, data_dir)
    cols = ["lead_id", "ev_cnt", "n_sessions", "price_pct_in_segment", "item_price_log"]
    a = sorted(tuple(r) for r in memory.select(*cols).collect())
    b = sorted(tuple(r) for r in back.select(*cols).collect())
    assert a == b
    assert back.filter(F.col("split") == "train").filter(F.col("target").isNull()).count() == 0
