"""Consecutive ranks within groups without putting a group into one task.

A window ``row_number() over (partition by g order by ...)`` sorts each
group in one task. Here a global ``orderBy`` on (group, order keys, a unique
tie-break) range-partitions the rows by sampling the full key, so even a
group holding a third of the rows -- or one huge tie -- is split across
tasks. Each row's global position is its partition's offset (from a small
per-partition count table) plus its index inside the partition; its rank is
that position minus the first position of its group, plus one. The sorted,
indexed rows are checkpointed once, so every branch reads the same
partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadscope.session import cut_lineage

ROW_BITS = 33


def ranks_within(df: DataFrame, group: str, order: list[Column], out: str = "rank") -> DataFrame:
    """``df`` plus ``out``: 1-based consecutive rank within ``group`` by ``order``.

    ``order`` must make rows unique within a group (end it with a key).
    """
    sorted_rows = df.orderBy(F.col(group), *order).select(
        "*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid"))
    indexed = sorted_rows.withColumn("_idx", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), ROW_BITS))
    # Materialise once: the counts and the positions must see the same sampled range bounds.
    indexed = cut_lineage(indexed)
    per_part = indexed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = per_part.select("_pid", F.coalesce(F.sum("_n").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    positioned = indexed.join(F.broadcast(offsets), "_pid").withColumn("_pos", F.col("_off") + F.col("_idx"))
    starts = positioned.groupBy(group).agg(F.min("_pos").alias("_start"))
    return (positioned.join(starts, group)
            .withColumn(out, (F.col("_pos") - F.col("_start") + F.lit(1)).cast("int"))
            .drop("_pid", "_mid", "_idx", "_off", "_pos", "_start"))
