"""leadscope: lead-conversion analytics on Apache Spark.

Builds leakage-free point-in-time features from a lead table and its event
log, profiles the data, validates models on expanding date folds with daily
Average Precision, trains a boosted-tree ensemble and scores new leads in
batch or as a stream, using DataFrames, Spark SQL, Spark ML and Structured
Streaming.
"""

__version__ = "0.2.0"
