"""Fit a small model in one task on a bounded sample of rows."""

import pickle

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_in_one_task(sample: DataFrame, fit):
    """The object that ``fit`` makes of the whole ``sample``, an Arrow table.

    Without rows ``fit`` gets None. The sample must have a bounded number of rows: one task reads them all. Only
    the fitted object reaches the driver.
    """
    def run(batches):
        held = list(batches)
        rows = pa.Table.from_batches(held) if held else None
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(fit(rows))], pa.binary())], ["model"])

    ordered = sample.repartition(1).sortWithinPartitions(*[F.col(c) for c in sample.columns])
    fitted = ordered.mapInArrow(run, "model binary").first()
    return pickle.loads(fitted["model"]) if fitted else fit(None)  # without rows Spark may run no task
