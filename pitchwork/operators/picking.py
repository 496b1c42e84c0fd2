"""Per-key deduplication and top-N selection.

Each operator prunes rows map-side before the shuffle, so even a heavily skewed key shuffles only
a few rows per task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, max_by, min_by, struct


def first_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **aggregates: Column,
) -> DataFrame:
    """Return the full first row per key by `order`, plus `aggregates` over all the key's rows.

    Null keys are grouped together, and nulls sort first. An aggregate replaces any existing column
    with the same name.
    """
    if aggregates or rows.isStreaming:
        return _select_row_per_key(rows, keys, order, min_by, aggregates)
    return top_per_key(rows, keys, [*map(asc, order)], 1, "_rank").drop("_rank")


def last_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **aggregates: Column,
) -> DataFrame:
    """Return the last row per key by `order`. Otherwise the same as `first_per_key`."""
    if aggregates or rows.isStreaming:
        return _select_row_per_key(rows, keys, order, max_by, aggregates)
    return top_per_key(rows, keys, [*map(desc, order)], 1, "_rank").drop("_rank")


def top_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows per key by `order`, numbered from 1 in `rank_col`.

    Spark plans this filter as a `WindowGroupLimit` on both sides of the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_col, row_number).where(col(rank_col) <= limit)


def _select_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    select_fn: Callable[[Column, Column], Column],
    aggregates: dict[str, Column],
) -> DataFrame:
    value_cols = [
        name for name in rows.columns if name not in keys and name not in aggregates
    ]
    aggregated_df = rows.groupBy(*keys).agg(
        select_fn(struct(*value_cols), struct(*order)).alias("_row"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    output_cols = dict.fromkeys([*rows.columns, *aggregates])
    return aggregated_df.select(*keys, "_row.*", *aggregates).select(*output_cols)
