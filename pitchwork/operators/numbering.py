"""Exact row numbering, ranking and sampling without moving all rows to a single partition."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
    xxhash64,
)

from pitchwork.operators.joins import lookup
from pitchwork.sources.scratch import materialize

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_ROW_BITS = 33

_BITS_PER_STEP = 10
_SORTABLE_ROWS = 10_000


def number_rows(
    rows: DataFrame,
    order: Sequence[Column | str],
    name: str,
    ties: Sequence[Column | str] = (),
) -> DataFrame:
    """Add a global 1-based row number as column `name`, sorted by `order` and then `ties`.

    Only exact duplicates may tie on both. Rows are numbered within sorted range partitions and
    offset by the sizes of the preceding ones. The partitions are materialized first so that a task
    retry cannot change their boundaries. Boundaries are sampled from `order` only, so `ties` may
    be wide.
    """
    sorted_df = rows.repartitionByRange(*order).sortWithinPartitions(*order, *ties)
    indexed_df = materialize(sorted_df.withColumn(name, monotonically_increasing_id()))
    partition_id = shiftright(name, _ROW_BITS).cast("int")
    partition_sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets, position = [], 1
    for partition_index in range(max(partition_sizes, default=0) + 1):
        offsets.append(position - (partition_index << _ROW_BITS))
        position += partition_sizes.get(partition_index, 0)
    offset = get(from_json(lit(str(offsets)), "array<bigint>"), partition_id)
    return indexed_df.withColumn(name, col(name) + offset)


def rank_within(
    rows: DataFrame, keys: Sequence[str], scores: Sequence[str], name: str
) -> DataFrame:
    """Add each row's rank within its key as column `name`, ordered by `scores` descending.

    Ties share a rank and leave a gap after it. Keys and scores must not be null. Only a key's
    distinct scores are processed in one task, so this suits low-cardinality scores such as points.
    """
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(*map(desc, scores))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank = coalesce(F.sum("count").over(preceding_window), lit(0)) + 1
    ranks_df = (
        rows.groupBy(*keys, *scores).count().select(*keys, *scores, rank.alias(name))
    )
    return lookup(rows, ranks_df, [*keys, *scores])


def exact_sample_condition(
    rows: DataFrame, id_column: str, fraction: Fraction, seed: int
) -> Column:
    """Return a predicate that randomly samples exactly ceil(fraction * n) of the n `rows`.

    The rows with the lowest hashes are selected, so the sample depends only on the seed and the
    set of ids. The ids must be distinct bigints, for which the hash is collision-free. The cutoff
    hash is found by iteratively refining a fixed-size histogram, so only one bin is sorted.
    """
    id_hash = xxhash64(lit(seed), col(id_column))
    candidates = rows.select(id_hash.alias("ticket"))
    target_rank = None
    for shift in range(64 - _BITS_PER_STEP, 0, -_BITS_PER_STEP):
        hash_bin = shiftright("ticket", shift)
        histogram = sorted(candidates.groupBy(hash_bin).count().collect())
        if not histogram:
            return lit(False)
        if target_rank is None:
            target_rank = math.ceil(
                fraction * sum(bin_size for _, bin_size in histogram)
            )
        bin_id, bin_size, target_rank = _find_histogram_bin(histogram, target_rank)
        candidates = candidates.where(hash_bin == bin_id)
        if bin_size <= _SORTABLE_ROWS:
            break
    cutoff_row = candidates.orderBy("ticket").offset(target_rank - 1).first()
    return id_hash <= cutoff_row["ticket"]


def _find_histogram_bin(
    histogram: Sequence[tuple[int, int]], position: int
) -> tuple[int, int, int]:
    """Return the id and size of the bin containing `position`, and the position within it."""
    for bin_id, bin_size in histogram:
        if position <= bin_size:
            return bin_id, bin_size, position
        position -= bin_size
    raise ValueError("the share to draw must not be above 1")
