"""Tests for the finite-number check, which runs on every input value of every row."""

import math
import sys

from pyspark.sql.functions import col

from pitchwork.functions.parsing import finite_or_null


def test_keeps_only_finite_values_without_expensive_modulo(spark):
    finite_values = [0.0, -0.0, -2.5, 5e-324, sys.float_info.max, -sys.float_info.max]
    values = [*finite_values, math.inf, -math.inf, math.nan, None]
    df = spark.createDataFrame([(value,) for value in values], "value double")
    finite_col = finite_or_null(col("value"))
    actual = [value for (value,) in df.select(finite_col).collect()]
    assert repr(actual) == repr([*finite_values, None, None, None, None])
    assert "%" not in str(finite_col)
