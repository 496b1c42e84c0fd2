"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from pitchwork.operators.picking import top_per_key
from pitchwork.sources.scratch import materialize, staged

Stage = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BLOOM_WORDS = 1 << 20


@contextmanager
def staging() -> Iterator[Stage]:
    """Yield a function that materializes DataFrames in shared storage until the context exits.

    Writes use `shuffles_freed`, so an operator needs disk space for its largest step rather than
    for all steps combined.
    """
    with ExitStack() as stack:

        def stage(df: DataFrame) -> DataFrame:
            with shuffles_freed(df.sparkSession):
                return stack.enter_context(staged(df))

        yield stage


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Eagerly clean up shuffle files from writes in this context, since they are never reread."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def select_keyed_texts(
    documents: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Select only (id, version, text): the `text_key` columns and the text."""
    key = text_key(id_column, text_column)
    return documents.select(
        *(column.alias(name) for name, column in key.items()),
        col(text_column).alias("text"),
    )


def text_key(id_column: str, text_column: str) -> dict[str, Column]:
    """Return an (id, text hash) key that identifies documents even with null or duplicate ids."""
    return {"id": col(id_column), "version": xxhash64(text_column)}


def join_results(
    df: DataFrame,
    results: DataFrame,
    join_keys: Mapping[str, Column],
    how: str = "left",
) -> DataFrame:
    """Join the non-key columns of `results` onto `df`, overwriting columns with the same names.

    `join_keys` maps the key columns of `results` to expressions over `df`. The join is null-safe.
    """
    left_aliases = {name: unique_column_name() for name in join_keys}
    right_aliases = {name: unique_column_name() for name in results.columns}
    condition = [
        col(left_aliases[name]).eqNullSafe(col(right_aliases[name]))
        for name in join_keys
    ]
    return (
        df.withColumns(
            {left_aliases[name]: column for name, column in join_keys.items()}
        )
        .join(results.withColumnsRenamed(right_aliases), condition, how)
        .withColumns(
            {
                name: col(right_aliases[name])
                for name in right_aliases
                if name not in join_keys
            }
        )
        .drop(*left_aliases.values(), *right_aliases.values())
    )


def bloom_semi_join(
    df: DataFrame, keys_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `df` whose key is in `keys_df`. Intended for wide rows with few matches.

    A fixed-size Bloom filter is broadcast first, so most non-matching rows are never shuffled. Its
    false positive rate rises beyond roughly ten million keys, but the final join is always exact.
    """
    index_col = unique_column_name()
    bits_col = unique_column_name()
    key_hash = xxhash64(*join_keys)
    word_index = pmod(key_hash, lit(_BLOOM_WORDS))
    # Shift distances are taken modulo 64, so each position uses six hash bits to set one bit.
    bit_positions = (shiftright(key_hash, shift).cast("int") for shift in (40, 48, 56))
    bit_mask = reduce(
        Column.bitwiseOR,
        (call_function("shiftleft", lit(1).cast("long"), pos) for pos in bit_positions),
    )
    bloom = keys_df.groupBy(word_index.alias(index_col)).agg(
        bit_or(bit_mask).alias(bits_col)
    )
    might_match = (word_index == col(index_col)) & (
        bit_mask.bitwiseAND(col(bits_col)) == bit_mask
    )
    return df.join(broadcast(bloom), might_match, "left_semi").join(
        keys_df, list(join_keys), "left_semi"
    )


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[Column], order_by: Column
) -> DataFrame:
    """Keep the first row per key, sorted by `order_by`. Safe for any input column names."""
    rank_col = unique_column_name()
    return top_per_key(df, keys, [order_by], 1, rank_col).drop(rank_col)


def running_totals(
    df: DataFrame,
    order_by: Sequence[str],
    measures: Mapping[str, Column],
    group_by: Sequence[str] = (),
    stage: Stage = materialize,
) -> DataFrame:
    """Add inclusive running totals of `measures` per `group_by` group, ordered by `order_by`.

    Rows are range-partitioned, so a large group spans many tasks; each adds the totals of the
    preceding partitions. Partitions are materialized first, so a retry cannot change their bounds.
    """
    partition_cols = [*group_by, "_range"]
    partitioned = stage(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    range_window = Window.partitionBy(*group_by).orderBy("_range")
    preceding_window = range_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        partitioned.groupBy(*partition_cols)
        .agg(*(F.sum(measure).alias(name) for name, measure in measures.items()))
        .withColumns(
            {
                name: coalesce(F.sum(name).over(preceding_window), lit(0))
                for name in measures
            }
        )
    )
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: col(name) + F.sum(measure).over(running_window)
        for name, measure in measures.items()
    }
    with_offsets = join_results(
        partitioned, offsets, {name: col(name) for name in partition_cols}
    )
    return with_offsets.withColumns(totals).drop("_range")


def unique_column_name() -> str:
    """Generate a temporary column name that will not collide with any input column."""
    return f"_{uuid.uuid4().hex}"
