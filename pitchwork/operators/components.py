"""Connected components of a graph of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    when,
)

from pitchwork.operators.joins import lookup, salted_lookup
from pitchwork.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, root) for each non-root node, where root is the minimum id in its component.

    `edges` has two id columns. Implements the alternating algorithm of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014): the iteration count is logarithmic in
    the longest path, and the edge count never grows. Neighbourhoods are aggregated rather than
    collected, so high-degree nodes are not a bottleneck.
    """
    src, dst = edges.columns
    directed_edges = materialize(
        edges.select(greatest(src, dst).alias("node"), least(src, dst).alias("root"))
        .where(col("node") != col("root"))
        .distinct()
    )
    while not _is_star_forest(directed_edges):
        directed_edges = materialize(_small_star(_large_star(directed_edges)))
    return directed_edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum id among the node and its neighbours."""
    min_roots = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    return salted_lookup(
        edges, min_roots.withColumnRenamed("node", "root"), ["root"]
    ).select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum id among them."""
    min_roots = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    new_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return (
        lookup(edges, min_roots, ["node"], "inner")
        .select(new_node.alias("node"), col("lowest").alias("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root appears in exactly one edge."""
    endpoints = edges.select("node", lit(True).alias("points")).union(
        edges.select("root", lit(False))
    )
    unconverged = bool_or("points") & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(unconverged.alias("unsettled"))
        .where("unsettled")
        .isEmpty()
    )
