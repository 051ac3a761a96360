"""Feature roles: which lead columns are model features, and which are categorical.

Roles depend only on the schemas, never on values, so a batch to score can
be checked against the training roles before any data is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Columns that identify or label a lead and are never features.
NON_FEATURE_COLUMNS = ["lead_id", "user_id", "assignment_ts", "assignment_date", "target"]


def is_numeric_type(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.NumericType, T.BooleanType))


def feature_roles(train_schema: T.StructType, test_schema: T.StructType | None = None,
                  exclude: list[str] = NON_FEATURE_COLUMNS) -> list[tuple[int, str, str]]:
    """(position, feature, role) for training columns that are also in the test schema."""
    test_names = set(test_schema.names) if test_schema is not None else None
    out = []
    for f in train_schema.fields:
        if f.name in exclude or (test_names is not None and f.name not in test_names):
            continue
        out.append((len(out), f.name, "numeric" if is_numeric_type(f.dataType) else "categorical"))
    return out


def feature_roles_frame(spark: SparkSession, rows: list[tuple[int, str, str]]) -> DataFrame:
    return spark.createDataFrame(rows, "position int, feature string, role string")
