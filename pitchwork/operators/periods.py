"""Validity intervals (SCD Type 2) built from observations of a changing state."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lag, lead, struct, when

from pitchwork.functions.parsing import utc_day


def build_validity_intervals(
    observations: DataFrame, key: str, time_col: str, state_cols: Sequence[str]
) -> DataFrame:
    """Return (key, valid_from, valid_to, *state_cols) for each run of consecutive equal states.

    Comparisons are null-safe. Observations must be unique per key and timestamp. `valid_to` is the
    start of the next interval, or null for the last. Changes are detected per day, and only each
    day's first and last intervals are merged in a cross-day window, so no single task processes a
    hot key's entire history.
    """
    states_df = observations.select(
        key,
        col(time_col).alias("valid_from"),
        struct(*state_cols).alias("state"),
        utc_day(col(time_col)).alias("day"),
    )
    day_window = Window.partitionBy(key, "day").orderBy("valid_from")
    daily_intervals = (
        states_df.withColumn("previous", lag("state").over(day_window))
        .where(~col("state").eqNullSafe(col("previous")))
        .withColumn("valid_to", lead("valid_from").over(day_window))
    )

    is_interior = col("previous").isNotNull() & col("valid_to").isNotNull()
    cross_day_window = Window.partitionBy(key, "inner_day").orderBy(desc("valid_from"))
    previous_state = coalesce("previous", lead("state").over(cross_day_window))
    first_change = when(col("starts"), col("valid_from")).otherwise(col("valid_to"))
    next_change = F.min(first_change).over(
        cross_day_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        daily_intervals.withColumn("inner_day", when(is_interior, col("day")))
        .withColumn("starts", ~col("state").eqNullSafe(previous_state))
        .withColumn("valid_to", coalesce("valid_to", next_change))
        .where("starts")
        .select(key, "valid_from", "valid_to", "state.*")
    )
