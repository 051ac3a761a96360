"""Result columns, bounded samples and content keys for the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Granularity of hash-based sampling.
SLOTS = 1 << 30
_HELD = "__corpus_result"


def add_fields(df: DataFrame, result: Column, names: list[str]) -> DataFrame:
    """``df`` plus the fields ``names`` of the struct ``result``; columns of those names are replaced."""
    taken = {n.lower() for n in names}
    kept = [F.col(f"`{c}`") for c in df.columns if c.lower() not in taken]
    return df.withColumn(_HELD, result).select(*kept, *[F.col(_HELD)[n].alias(n) for n in names])


def share_below(key: Column, share: float) -> Column:
    """True for about ``share`` of all keys, always the same ones."""
    return F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(SLOTS)) < F.lit(int(min(1.0, share) * SLOTS))


def label_sample(labels: DataFrame, doc_id: str, label: str, usable: Column, per_class: int) -> DataFrame:
    """About ``per_class`` labelled ids of each class as (doc_id, label), chosen by a hash of the id.

    Rows without id or label are left out, as are ids whose rows disagree. The
    result has a bounded number of rows, so it may be broadcast.
    """
    known = (labels.where(F.col(doc_id).isNotNull() & F.col(label).isNotNull() & usable)
             .groupBy(F.col(doc_id).alias("doc_id"))
             .agg(F.min(label).cast("int").alias("label"), F.max(label).cast("int").alias("_other"))
             .where("label = _other").drop("_other"))
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    chosen = F.lit(False)
    for value, n in counts.items():
        chosen = chosen | ((F.col("label") == value) & share_below(F.col("doc_id"), per_class / n))
    return known.where(chosen)


def in_training_fold(doc_id: Column) -> Column:
    """Ids whose labels may be learnt from; the other fifth is held out for measuring."""
    return F.crc32(doc_id.cast("string")) % 5 != 0


@contextmanager
def small_batches(spark: SparkSession, rows: int) -> Iterator[None]:
    """Run jobs with at most ``rows`` rows in an Arrow batch, for rows that are large; then restore the setting."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, str(rows))
    try:
        yield
    finally:
        spark.conf.set(key, before)
