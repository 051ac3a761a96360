"""Small DataFrame helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row frame (an aggregate) to every row of ``df``.

    An equi-join on a constant key with the one-row side broadcast: each row
    of ``df`` meets exactly one row.
    """
    left = df.withColumn("_one", F.lit(1))
    right = F.broadcast(one_row.withColumn("_one", F.lit(1)))
    return left.join(right, "_one").drop("_one")


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over at least ``min_partitions`` tasks when its scan yields fewer.

    A large input already arrives in many splits and is returned as it is;
    a small input stored as one unsplittable file would otherwise put all of
    a stage's work into one task.
    """
    sc = df.sparkSession.sparkContext
    target = min_partitions or sc.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df
