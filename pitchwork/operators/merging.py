"""Batch and streaming upserts into stored tables.

A merge writes only the affected keys, regardless of table size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    percentile_approx,
    timestamp_micros,
    unix_micros,
)

from pitchwork.operators.joins import lookup, without
from pitchwork.sources.scratch import staged
from pitchwork.sources.warehouse import StoredTable

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Summary:
    """A table whose rows for each `key` are derived from the upsert target's rows with that key."""

    table: StoredTable
    key: Sequence[str]
    derive: Transform


def upsert(
    table: StoredTable,
    updates_df: DataFrame,
    key: Sequence[str],
    resolve: Transform,
    summary: Summary | None = None,
) -> None:
    """Upsert `updates_df` into `table` and recompute the affected rows of `summary`, if given.

    `resolve` combines the existing and new rows for each `key`. If duplicates do not affect its
    result, as when keeping the latest row, loads are idempotent and may arrive in any order. If it
    counts rows, deduplicate with `register_new_records` first. Rerun the load if interrupted.
    """
    if not table.exists():
        table.put_changes(resolve(updates_df), key)
        if summary:
            summary.table.put_changes(summary.derive(table.read()), summary.key)
        return
    target_df = table.read()
    with staged(updates_df) as source_df:
        matched_df = _filter_by_keys(target_df, source_df, key)
        merged_df = resolve(matched_df.select(*source_df.columns).union(source_df))
        if not summary:
            table.put_changes(merged_df, key)
            return
        # Write the summary first: once rows are overwritten, their previous summary keys are lost.
        group_keys = (
            matched_df.select(*summary.key)
            .union(source_df.select(*summary.key))
            .distinct()
        )
        with staged(merged_df) as changed_df, staged(group_keys) as affected_keys:
            unchanged_df = without(
                _filter_by_keys(target_df, affected_keys, summary.key), changed_df, key
            )
            summary_df = summary.derive(unchanged_df.unionByName(changed_df))
            summary.table.put_changes(summary_df, summary.key, removed=affected_keys)
            table.put_changes(changed_df, key)


def register_new_records(
    keys_df: DataFrame, ledger: StoredTable, table: StoredTable
) -> DataFrame:
    """Record and return the distinct keys not yet ingested into `table`.

    The next write to `table` must include them. They are stored in `ledger` under the table's
    current revision and count as ingested only once that write advances the revision. The ledger
    is append-only and stores only keys.
    """
    new_keys_df = keys_df.distinct()
    if table.exists():
        new_keys_df = without(
            new_keys_df, ledger.read(range(table.revision)), new_keys_df.columns
        )
    return ledger.put_batch(new_keys_df, table.revision)


def split_batches_by_time(
    df: DataFrame, time_col: str, num_batches: int
) -> Iterator[DataFrame]:
    """Split `df` into batches of similar size, oldest first, keeping equal timestamps together."""
    quantiles = [i / num_batches for i in range(1, num_batches)]
    cutoffs = (
        df.agg(percentile_approx(unix_micros(time_col), quantiles)).first()[0]
        if quantiles
        else []
    )
    boundaries = [
        None,
        *(timestamp_micros(lit(cutoff)) for cutoff in cutoffs or []),
        None,
    ]
    for lower_bound, upper_bound in pairwise(boundaries):
        batch_df = df if lower_bound is None else df.where(col(time_col) > lower_bound)
        yield (
            batch_df
            if upper_bound is None
            else batch_df.where(col(time_col) <= upper_bound)
        )


def _filter_by_keys(
    target_df: DataFrame, keys_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows of `target_df` whose key is in `keys_df`.

    Files are sorted by key, so a range filter on the first key column enables data skipping.
    """
    min_key, max_key = keys_df.select(F.min(key[0]), F.max(key[0])).first()
    in_range_df = target_df.where(col(key[0]).between(min_key, max_key))
    return lookup(in_range_df, keys_df.select(*key).distinct(), key, "left_semi")
