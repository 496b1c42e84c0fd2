"""Cluster blocks of similar items into near-duplicate groups without materializing pairs.

Exact duplicates are first collapsed into one item, with their count in `copies`. Candidate items
share a block, and large blocks are split into tiles of bounded size. Each task emits only an
item's link count and component root within its tile.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from pitchwork.llm.steps import Stage
from pitchwork.operators.components import connected_components
from pitchwork.operators.joins import salted_lookup

Pairs = tuple[np.ndarray, np.ndarray]

# Takes a tile's rows and the row count of its first part, and returns the row indices of linked
# pairs: pairs across the two parts, or within the tile if it has only one part.
PairFinder = Callable[[pa.Table, int], Pairs]

# Relative offsets of the parts each part is compared with first when only components are needed.
_NEIGHBOURS = (-1, 0, 1)


def distinct_items(members: DataFrame) -> DataFrame:
    """Deduplicate `members` (id, fingerprint) to (fingerprint, id, copies), keeping the lowest id.

    Members with a null fingerprint are dropped: they never link, even to identical members.
    """
    by_fingerprint = members.where(col("fingerprint").isNotNull()).groupBy(
        "fingerprint"
    )
    return by_fingerprint.agg(F.min("id").alias("id"), F.count("*").alias("copies"))


def assign_tiles(
    df: DataFrame, block_keys: Sequence[str], weight: Column, limit: int
) -> DataFrame:
    """Add `part` and `tile`, replicating rows so that any two in a block share exactly one tile.

    Each block is hash-partitioned by `id` into parts with a total weight of at most about `limit`,
    and each pair of parts forms a tile. Nearly all blocks have one part and need no replication.
    """
    all_parts = sequence(lit(0), col("parts") - 1)
    return _replicate_to_tiles(
        _split_into_parts(df, block_keys, weight, limit), block_keys, all_parts
    )


def aggregate_spanning_links(
    df: DataFrame,
    block_keys: Sequence[str],
    weight: Column,
    limit: int,
    aggregate_links: Callable[[DataFrame], DataFrame],
    stage: Stage,
) -> DataFrame:
    """Apply `aggregate_links` to a subset of tiles that yields the same components as all tiles.

    The first pass compares each part with itself and its two neighbours, which connects a large
    near-duplicate cluster in linear time. In blocks with more parts, a second pass compares rows
    outside the largest component with every row in the block. All skipped pairs are already
    connected, so the components are exact, but `links` may be undercounted.
    """
    part, num_parts = col("part"), col("parts")
    partitioned = stage(_split_into_parts(df, block_keys, weight, limit))
    adjacent_parts = array_distinct(
        array(*(pmod(part + offset, num_parts) for offset in _NEIGHBOURS))
    )
    first_pass = stage(
        aggregate_links(_replicate_to_tiles(partitioned, block_keys, adjacent_parts))
    )
    large_blocks = partitioned.where(num_parts > len(_NEIGHBOURS)).select(*df.columns)
    if large_blocks.isEmpty():
        return first_pass
    roots = connected_components(first_pass.select("id", "root")).withColumnRenamed(
        "node", "id"
    )
    with_roots = large_blocks.join(roots, "id", "left").withColumn(
        "root", coalesce("root", "id")
    )
    return first_pass.union(
        stage(
            aggregate_links(
                _tile_remaining_pairs(with_roots, block_keys, weight, limit, stage)
            )
        )
    )


def aggregate_tile_links(tiled: DataFrame, find_pairs: PairFinder) -> DataFrame:
    """Return (id, root, links) per linked item and tile; `links` sums its neighbours' `copies`."""

    def aggregate_tile(table: pa.Table) -> pa.Table:
        tile = table["tile"][0].as_py()
        table = table.sort_by([("part", "ascending"), ("id", "ascending")])
        split = int(np.count_nonzero(table["part"].to_numpy() == tile["low"]))
        has_empty_part = tile["low"] != tile["high"] and split in (0, len(table))
        left, right = (
            np.empty((2, 0), np.int64) if has_empty_part else find_pairs(table, split)
        )
        copies = table["copies"].to_numpy()
        links = np.zeros(len(table), np.int64)
        np.add.at(links, left, copies[right])
        np.add.at(links, right, copies[left])
        linked = np.flatnonzero(links)
        roots = _component_roots(len(table), left, right)[linked]
        ids = table["id"]
        return pa.table(
            {"id": ids.take(linked), "root": ids.take(roots), "links": links[linked]}
        )

    id_type = tiled.schema["id"].dataType.simpleString()
    return tiled.groupBy("tile").applyInArrow(
        aggregate_tile, f"id {id_type}, root {id_type}, links bigint"
    )


def with_components(members: DataFrame, tile_links: DataFrame) -> DataFrame:
    """Add `n_links` and `component_id`, the lowest id in the connected component, to `members`."""
    links = tile_links.groupBy("id").agg(F.sum("links").alias("links"))
    roots = connected_components(tile_links.select("id", "root")).withColumnRenamed(
        "node", "id"
    )
    items = (
        distinct_items(members)
        .join(links, "id", "left")
        .join(roots, "id", "left")
        .select(
            "fingerprint",
            (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
            coalesce("root", "id").alias("component_id"),
        )
        .where(col("n_links") > 0)
    )
    return salted_lookup(members, items, ["fingerprint"]).withColumns(
        {
            "n_links": coalesce("n_links", lit(0)),
            "component_id": coalesce("component_id", "id"),
        }
    )


def _split_into_parts(
    df: DataFrame, block_keys: Sequence[str], weight: Column, limit: int
) -> DataFrame:
    """Drop single-row blocks, then add each row's `part` and its block's part count, `parts`."""
    num_parts = _parts_needed(F.count("*"), F.sum(weight), limit)
    blocks = df.groupBy(*block_keys).agg(
        F.count("*").alias("count"), num_parts.alias("parts")
    )
    multi_row_blocks = blocks.where(col("count") > 1)
    joined = salted_lookup(
        df, multi_row_blocks.drop("count"), block_keys, "inner", sizes=multi_row_blocks
    )
    return joined.withColumn("part", pmod(xxhash64("id"), col("parts")))


def _parts_needed(count: Column, weight: Column, limit: int) -> Column:
    return least(count, ceil(weight / limit))


def _replicate_to_tiles(
    df: DataFrame, block_keys: Sequence[str], other_parts: Column
) -> DataFrame:
    """Replicate each row once per part in `other_parts`, adding the `tile` for that part pair."""
    low = least("part", "other")
    high = greatest("part", "other")
    return (
        df.withColumn("other", explode(other_parts))
        .withColumn("tile", struct(*block_keys, low.alias("low"), high.alias("high")))
        .drop("parts", "other")
    )


def _tile_remaining_pairs(
    with_roots: DataFrame,
    block_keys: Sequence[str],
    weight: Column,
    limit: int,
    stage: Stage,
) -> DataFrame:
    """Assign tiles for all pairs in a block except those within its largest component, by `root`.

    Rows outside that component fill the first `num_outer` parts. The remaining parts are paired
    only with those.
    """
    count = col("count")
    load = col("load")
    largest = col("largest")
    component_sizes = with_roots.groupBy(*block_keys, "root").agg(
        F.count("*").alias("count"), F.sum(weight).alias("load")
    )
    blocks = stage(
        component_sizes.groupBy(*block_keys)
        .agg(
            F.sum(count).alias("count"),
            F.sum(load).alias("load"),
            F.max(struct(load, count, "root")).alias("largest"),
        )
        .where(count > largest["count"])
    )
    num_outer = _parts_needed(count - largest["count"], load - largest["load"], limit)
    num_inner = _parts_needed(largest["count"], largest["load"], limit)
    in_largest = col("root") == largest["root"]
    id_hash = xxhash64("id")
    part = when(in_largest, num_outer + pmod(id_hash, num_inner)).otherwise(
        pmod(id_hash, num_outer)
    )
    other_parts = sequence(
        lit(0), when(in_largest, num_outer).otherwise(num_outer + num_inner) - 1
    )
    partitioned = salted_lookup(
        with_roots, blocks, block_keys, "inner", sizes=blocks
    ).withColumn("part", part)
    return _replicate_to_tiles(partitioned, block_keys, other_parts).drop(
        "root", "count", "load", "largest"
    )


def _component_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the lowest node in each node's connected component, given edges (left, right)."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
