"""Jobs over recorded tuning reports: median-pruning replay and study summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadscope.operators import pruning
from leadscope.sources import tables


def median_pruning(spark: SparkSession, data_dir: str) -> DataFrame:
    """State of every recorded trial under the median pruning rule."""
    return pruning.trial_states(tables.read_trials(spark, data_dir))


def tuning_study_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trial counts by state and the best complete trial of each study."""
    return pruning.study_summary(tables.read_trials(spark, data_dir))
