"""Boosted-tree ensemble: three families times several seeds.

The families differ in class weighting, regularisation and leaf limits:

* ``a`` weights each class by (largest class count / its count) and combines categories;
* ``b`` weights each class by n / (2 x its count) and limits leaves and their rows;
* ``c`` weights positives by a fixed factor.

Members are independent fits over one binned table, so they run as concurrent jobs. Scores are
the equal-weight mean of the members' positive-class probabilities.
"""

from __future__ import annotations

import sys
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadscope.models.boosting import BoostParams, Forest, Layout, fit_forest, probability
from leadscope.operators.profiling import POSITIVE_BOOST

# Tasks get this module's code with them, so executors need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Shared boosting settings of the final ensemble.
TREES = 713
MAX_DEPTH = 4
LEARNING_RATE = 0.11197039245696323
SEEDS = [42, 43, 44]
# Rows per tree, so that members differing only in seed differ.
ROW_SHARE = 0.8


@dataclass(frozen=True)
class Family:
    """Class weighting of a family and its fit settings."""

    weighting: str | None
    params: BoostParams
    positive_weight: float = POSITIVE_BOOST


def families(trees: int = TREES, max_depth: int = MAX_DEPTH, learning_rate: float = LEARNING_RATE) -> dict[str, Family]:
    """The three families with the settings of the final ensemble."""
    shared = BoostParams(trees, max_depth, learning_rate, row_share=ROW_SHARE)
    return {
        "a": Family("max_ratio", replace(shared, l2=12.947138543838287, crossed=4)),
        "b": Family("balanced", replace(shared, l2=0.0, leaves=52, min_rows=19)),
        "c": Family("positive_boost", replace(shared, l2=0.8808020704774955, min_weight=6.0)),
    }


SINGLE = Family(None, BoostParams(TREES, MAX_DEPTH, LEARNING_RATE))


def class_weights(counts: dict[int, int], family: Family) -> tuple[float, float]:
    """Weights of negatives and positives, given the rows of each class."""
    rows = [max(1, counts.get(k, 0)) for k in (0, 1)]
    if family.weighting is None:
        return 1.0, 1.0
    if family.weighting == "positive_boost":
        return 1.0, family.positive_weight
    top = max(rows) if family.weighting == "max_ratio" else sum(rows) / 2
    return top / rows[0], top / rows[1]


def class_counts(rows: DataFrame) -> dict[int, int]:
    return {r["target"]: r["count"] for r in rows.groupBy("target").count().collect()}


def fit_member(rows: DataFrame, counts: dict[int, int], layout: Layout, family: Family, seed: int) -> DataFrame:
    """The forest of one member, as a row that is fitted when it is read."""
    return fit_forest(rows, sum(counts.values()), class_weights(counts, family), layout, family.params, seed)


def run_together(spark: SparkSession, tasks: list, fn) -> list:
    """``fn`` of each task, run as concurrent jobs, one for each core; results keep the order of the tasks."""
    with ThreadPoolExecutor(max_workers=max(1, min(spark.sparkContext.defaultParallelism, len(tasks)))) as pool:
        return list(pool.map(fn, tasks))


def member_probabilities(binned: DataFrame, forests: list[Forest], out: str = "members") -> DataFrame:
    """``binned`` without its bins, plus each forest's positive-class probability as an array.

    All forests are applied in one pass. They are sent to every task; their size depends on the
    number of trees only.
    """
    held = binned.sparkSession.sparkContext.broadcast(forests)
    keep = [c for c in binned.columns if c not in ("bins", "row_key")]

    def score(batches):
        for batch in batches:
            codes = np.frombuffer(b"".join(batch["bins"].to_pylist()), np.uint8).reshape(len(batch), -1)
            scores = np.stack([probability(f.log_odds(codes)) for f in held.value], 1)
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in keep], pa.array(list(scores), pa.list_(pa.float64()))],
                                             [*keep, out])

    kinds = ", ".join(f"{c} {binned.schema[c].dataType.simpleString()}" for c in keep)
    return binned.mapInArrow(score, f"{kinds}, {out} array<double>")


def mean_of(members: str) -> F.Column:
    """Equal-weight mean of an array of probabilities."""
    return F.aggregate(members, F.lit(0.0), lambda total, p: total + p) / F.size(members)
