"""Column-expression helpers built from ``pyspark.sql.functions``."""

from leadscope.functions.columns import (
    MICROS_PER_HOUR,
    erfc,
    hours_between,
    nan_to_null,
    ratio,
    weekend_flag,
)

__all__ = ["MICROS_PER_HOUR", "erfc", "hours_between", "nan_to_null", "ratio", "weekend_flag"]
