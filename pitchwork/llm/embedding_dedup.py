"""Detect near-duplicate vectors using random-hyperplane LSH (Charikar, 2002).

Each hash table buckets a vector by the signs of its random projections. Vectors that collide in
any table are compared by exact cosine similarity, and the resulting links are grouped with
distributed connected components. A pair is counted only in the first table in which it collides.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    concat,
    count,
    exists,
    first,
    forall,
    inline,
    lit,
    lpad,
    posexplode,
    struct,
    unhex,
    when,
    xxhash64,
)

from pitchwork.llm.links import (
    Pairs,
    assign_tiles,
    aggregate_tile_links,
    with_components,
)
from pitchwork.llm.steps import deduplicate_by_key, staging
from pitchwork.llm.words import RaggedArray
from pitchwork.sources.scratch import materialize

_MIN_BITS = 8


@dataclass(frozen=True)
class SignHashing:
    """LSH scheme with `tables` hash tables of `bits` random hyperplanes each."""

    bits: int
    tables: int
    seed: int = 0

    @classmethod
    def plan(
        cls,
        rows: int,
        rows_per_bucket: int,
        threshold: float,
        miss_rate: float,
        seed: int = 0,
    ) -> SignHashing:
        """Choose enough bits to target `rows_per_bucket` and enough tables to meet `miss_rate`.

        A random hyperplane separates two vectors with probability angle / pi.
        """
        bits = max(_MIN_BITS, math.ceil(math.log2(max(rows, 1) / rows_per_bucket)))
        miss_prob = 1 - (1 - math.acos(threshold) / math.pi) ** bits
        return cls(
            bits, math.ceil(math.log(miss_rate, miss_prob)) if miss_prob else 1, seed
        )

    def buckets(self, vectors: RaggedArray) -> np.ndarray:
        """Return each vector's bucket per table. Vectors of different dimensions never collide."""
        buckets = np.empty((len(vectors), self.tables), np.int64)
        for dim in np.unique(vectors.lengths):
            row_indices = np.flatnonzero(vectors.lengths == dim)
            matrix = _as_matrix(vectors.take(row_indices))
            rng = np.random.default_rng([self.seed, dim])
            for table in range(self.tables):
                signs = matrix @ rng.standard_normal((dim, self.bits)) >= 0
                buckets[row_indices, table] = signs @ (1 << np.arange(self.bits)) + (
                    dim << self.bits
                )
        return buckets


def embedding_classes(
    embeddings: DataFrame,
    *,
    threshold: float = 0.9,
    miss_rate: float = 0.005,
    tile_rows: int = 1024,
    tables_per_pass: int = 4,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return one row per id with `n_links`, `component_id` (the minimum connected id) and `kept`.

    Vectors are linked only if their double-precision cosine similarity is at least `threshold`.
    The false negative probability is `miss_rate` at the threshold regardless of row count, much
    lower for more similar pairs, and zero for identical vectors. Null, empty and zero vectors, and
    those with null or non-finite elements, are never linked, nor are vectors of different
    dimensions. Rows with a null id are dropped, and ids are deduplicated by keeping the vector
    with the highest hash. Other columns are ignored.

    `tile_rows` bounds the number of vectors a task compares at once, and `tables_per_pass` bounds
    the number of copies of each vector being shuffled at any time.
    """
    if not (0 < threshold <= 1 and 0 < miss_rate < 1):
        raise ValueError("the threshold must lie in (0, 1] and the miss rate in (0, 1)")
    with staging() as stage_outer:
        with staging() as stage_inner:
            vectors_df = stage_inner(
                _fingerprint_vectors(embeddings, id_column, vector_column)
            )
            members_df = stage_outer(vectors_df.drop("vector"))
            lsh = SignHashing.plan(
                members_df.count(), tile_rows / 2, threshold, miss_rate, seed
            )
            routed_df = stage_outer(
                _route_to_tiles(
                    stage_inner(_assign_buckets(vectors_df, lsh)), tile_rows
                )
            )

        def compute_pass_links(start_table: int) -> DataFrame:
            tiled_df = routed_df.select(
                "id", "copies", "vector", "buckets", inline("routes")
            )
            in_pass = col("tile.table").between(
                start_table, start_table + tables_per_pass - 1
            )
            return aggregate_tile_links(
                tiled_df.where(in_pass), partial(_pairs_in_tile, threshold=threshold)
            )

        link_dfs = [
            stage_outer(compute_pass_links(start_table))
            for start_table in range(0, lsh.tables, tables_per_pass)
        ]
        return materialize(
            with_components(members_df, reduce(DataFrame.union, link_dfs)).select(
                col("id").alias(id_column),
                "n_links",
                "component_id",
                (col("id") == col("component_id")).alias("kept"),
            )
        )


def _fingerprint_vectors(
    embeddings: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Return (id, vector, fingerprint) per id. Only finite, nonzero vectors get a fingerprint."""
    vectors_df = embeddings.select(
        col(id_column).alias("id"), col(vector_column).alias("vector")
    )
    is_finite = forall("vector", lambda x: F.abs(x) < math.inf)
    is_valid = is_finite & exists("vector", lambda x: x != 0)
    hex_hashes = (
        lpad(F.hex(xxhash64(lit(salt), "vector")), 16, "0") for salt in (0, 1)
    )
    return deduplicate_by_key(
        vectors_df.where(col("id").isNotNull()), [col("id")], xxhash64("vector").desc()
    ).withColumn("fingerprint", when(is_valid, unhex(concat(*hex_hashes))))


def _assign_buckets(vectors_df: DataFrame, lsh: SignHashing) -> DataFrame:
    """Return (id, copies, vector, buckets) for each distinct valid vector."""

    @arrow_udf("array<bigint>")
    def compute_buckets(vectors: pa.Array) -> pa.Array:
        bucket_ids = lsh.buckets(RaggedArray.of_lists(vectors))
        return RaggedArray.of_lengths(
            bucket_ids.ravel(), np.full(len(bucket_ids), lsh.tables)
        ).to_lists()

    return (
        vectors_df.where(col("fingerprint").isNotNull())
        .groupBy("fingerprint")
        .agg(
            F.min("id").alias("id"),
            count("*").alias("copies"),
            first("vector").alias("vector"),
        )
        .select("id", "copies", "vector", compute_buckets("vector").alias("buckets"))
    )


def _route_to_tiles(bucketed_df: DataFrame, tile_rows: int) -> DataFrame:
    """Keep vectors that share a bucket and add `routes`, their tile assignments in all tables."""
    exploded_df = bucketed_df.select(
        "id", posexplode("buckets").alias("table", "bucket")
    )
    tiled_df = assign_tiles(exploded_df, ["table", "bucket"], lit(1), tile_rows)
    routes_df = tiled_df.groupBy("id").agg(
        collect_list(struct("tile", "part")).alias("routes")
    )
    return bucketed_df.join(routes_df, "id")


def _pairs_in_tile(rows: pa.Table, split: int, threshold: float) -> Pairs:
    """Return the tile's similar pairs, excluding those that collide in an earlier table."""
    matrix = _as_matrix(RaggedArray.of_lists(rows["vector"]))
    norms = np.sqrt((matrix * matrix).sum(axis=1))
    start = split % len(rows)
    is_similar = (
        matrix[:split] @ matrix[start:].T / np.outer(norms[:split], norms[start:])
        >= threshold
    )
    left, right = np.nonzero(is_similar if start else np.triu(is_similar, 1))
    right = right + start
    buckets = RaggedArray.of_lists(rows["buckets"]).values.reshape(len(rows), -1)
    for earlier_buckets in buckets.T[: rows["tile"][0]["table"].as_py()]:
        is_new = earlier_buckets[left] != earlier_buckets[right]
        left, right = left[is_new], right[is_new]
    return left, right


def _as_matrix(vectors: RaggedArray) -> np.ndarray:
    """Stack equal-length vectors as float64 rows, scaled by powers of two to avoid overflow."""
    matrix = vectors.values.astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
