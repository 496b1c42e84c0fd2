"""Tests that connected components stay exact without comparing every pair in a dense cluster."""

import numpy as np
from pyspark.sql.functions import lit

from pitchwork.llm.links import aggregate_spanning_links, aggregate_tile_links
from pitchwork.operators.components import connected_components
from pitchwork.sources.scratch import materialize
from tests.support import assert_same_rows

CROWD, PART_ROWS = 600, 20

# A two-node chain attached to a single member of the dense cluster, plus an isolated pair.
OTHER_LINKS = [(317, 600), (600, 601), (602, 603)]
ROW_COUNT = 605


def linked_pairs(rows, split):
    adjacency = np.zeros((ROW_COUNT, ROW_COUNT), bool)
    adjacency[:CROWD, :CROWD] = adjacency[tuple(zip(*OTHER_LINKS))] = True
    ids = rows["id"].to_numpy()
    start = split % len(rows)
    tile_adjacency = (adjacency | adjacency.T)[np.ix_(ids[:split], ids[start:])]
    left, right = np.nonzero(tile_adjacency if start else np.triu(tile_adjacency, 1))
    return left, right + start


def test_dense_cluster_uses_few_tiles_per_row_and_preserves_components(spark):
    nodes_df = spark.range(ROW_COUNT).withColumns({"block": lit(0), "copies": lit(1)})
    tiled_row_counts = []

    def count_and_aggregate(tiled_df):
        tiled_row_counts.append(tiled_df.count())
        return aggregate_tile_links(tiled_df, linked_pairs)

    links_df = aggregate_spanning_links(
        nodes_df, ["block"], lit(1), PART_ROWS, count_and_aggregate, materialize
    )
    expected = [*((node, 0) for node in range(1, 602)), (603, 602)]
    assert_same_rows(connected_components(links_df.select("id", "root")), expected)
    assert sum(tiled_row_counts) < 5 * ROW_COUNT
