"""Skew-tolerant joins."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    sqrt,
    xxhash64,
)

# A key is hot if it has more than 1 / HOT_KEYS of the rows, so this also bounds the hot key count.
HOT_KEYS = 10_000


def content_hash(*columns: Column | str) -> Column:
    """Return a 64-bit hash that, unlike Spark's built-in, distinguishes (null, x) from (x, null)."""
    return xxhash64(*columns, *map(isnull, columns))


def lookup(
    fact_df: DataFrame, dim_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `fact_df` to `dim_df`, which must have one row per join key. Null keys never match.

    There is no broadcast hint because every dimension here grows with the data: Spark broadcasts
    small ones and otherwise splits skewed partitions. Skew join optimization requires a shuffle
    directly on both sides, which a dimension just grouped by `keys` would not get. A null-safe
    condition is hashed differently, so it always forces that shuffle.
    """
    dim_df = dim_df.where(reduce(and_, (col(key).isNotNull() for key in keys)))
    aliases = {key: f"_their_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return fact_df.join(dim_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def salted_lookup(
    fact_df: DataFrame,
    dim_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Run a `lookup` that salts hot keys regardless of session config, using one extra pass.

    The n fact rows of a hot key are hashed by content into sqrt(n) salt buckets, and its dimension
    rows are replicated to each. Only the hot key hashes, fewer than `HOT_KEYS`, are broadcast.
    Join keys must have the same types on both sides. To skip the extra pass, supply the fact
    rows' precomputed `count` by `keys` as `sizes`; it may omit infrequent keys.
    """
    sizes = fact_df.groupBy(*keys).count() if sizes is None else sizes
    hot_keys_df = broadcast(
        sizes.where(col("count") * HOT_KEYS > sizes.select(F.sum("count")).scalar())
        .where(col("count") > 1)
        .select(content_hash(*keys).alias("_hot"), ceil(sqrt("count")).alias("_salts"))
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.join(hot_keys_df, content_hash(*keys) == col("_hot"), "left")
        return joined_df.withColumn("_salt", salt).drop("_hot", "_salts")

    num_salts = coalesce("_salts", lit(1))
    salted_fact_df = add_salt(fact_df, pmod(xxhash64(*fact_df.columns), num_salts))
    salted_dim_df = add_salt(dim_df, explode(sequence(lit(0), num_salts - 1)))
    return lookup(salted_fact_df, salted_dim_df, [*keys, "_salt"], how).drop("_salt")


def without(df: DataFrame, exclude_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Anti-join `df` against `exclude_df` on `keys`. Either side may contain duplicate keys."""
    return lookup(df, exclude_df.select(*keys).distinct(), keys, "left_anti")


def totals_before(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    date_col: str,
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add to each row of `df` the sums of `measures` over its key's events on strictly prior days.

    A sum is null when there are no values to add, such as for a row with a null key or date. Both
    sides are pre-aggregated to one row per key and day, so even a hot key's window is bounded by
    the number of days, and rows are never joined to individual events.
    """
    grain = [*keys, date_col]
    daily_totals = (
        events.select(
            *grain, *(measure.alias(name) for name, measure in measures.items())
        )
        .unionByName(df.select(*grain), allowMissingColumns=True)
        .dropna(subset=grain)
        .groupBy(*grain)
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
    window = (
        Window.partitionBy(*keys)
        .orderBy(date_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_totals = daily_totals.withColumns(
        {name: F.sum(name).over(window) for name in measures}
    )
    return lookup(df, running_totals, grain)
