"""Exact Jaccard similarity self-join of documents on their word shingles.

1. Deduplicate documents with identical shingle sets.
2. Prune documents with too many unshared shingles to reach the threshold. Counting one range of
   hash values across all documents rules out most of a corpus; the rest are candidates.
3. Sort each candidate set in one global order, rarest shingle first, for prefix filtering. Similar
   sets must share a prefix shingle, so common boilerplate does not generate candidate pairs.
4. Assign each prefix shingle to the block of the minimum id that has it, and route each set to the
   blocks of its prefix shingles. Fan-out is low because near-duplicates tend to share that id.
5. Join each tile of a block using a prefix tree. A pair is counted exactly once, in the block that
   owns its first common shingle.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    size,
    sort_array,
    struct,
    xxhash64,
)

from pitchwork.llm.links import (
    Pairs,
    assign_tiles,
    distinct_items,
    aggregate_spanning_links,
    aggregate_tile_links,
    with_components,
)
from pitchwork.llm.prefix_tree import similar_sets
from pitchwork.llm.steps import (
    Stage,
    bloom_semi_join,
    select_keyed_texts,
    deduplicate_by_key,
    staging,
)
from pitchwork.llm.words import (
    RaggedArray,
    as_sets,
    shingles,
    iter_slices,
    tokenize_whitespace,
)
from pitchwork.operators.joins import salted_lookup
from pitchwork.sources.scratch import materialize

# Step 2 prunes documents in which more than roughly this fraction of shingles is unshared.
_SCREENING_FRACTION = Fraction(3, 5)

# Fixed overhead added to each set's shingle count, to limit the number of tiny sets in a tile.
_SET_WEIGHT = 256


@dataclass(frozen=True)
class Similarity:
    """Jaccard similarity settings for linking documents by their `shingle_words`-word shingles.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than `shingle_words`
    words produces one shingle. The `threshold` is compared exactly, to six decimal places.
    """

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.ratio <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must lie in (0, 1]"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction."""
        return Fraction(self.threshold).limit_denominator(10**6)

    def sets(self, texts: pa.Array) -> RaggedArray:
        """Return the sorted hashes of each text's distinct shingles."""
        return as_sets(shingles(tokenize_whitespace(texts), self.shingle_words))

    def most_unshared(self, set_size: Column) -> Column:
        """Return the maximum number of a set's shingles that a similar set can be missing."""
        max_distance = 1 - self.ratio
        return call_function(
            "div", set_size * max_distance.numerator, lit(max_distance.denominator)
        )


def jaccard_classes(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    *,
    count_links: bool = True,
    tile_shingles: int = 1 << 18,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per id with `n_shingles`, `n_links` to other documents, and `component_id`.

    `component_id` is the minimum id in the document's connected component, including its own.
    The join is exact; `tile_shingles` only bounds the data held per task. Null, empty and blank
    texts have no shingles and are never linked. Rows with a null id are dropped, and ids are
    deduplicated by keeping the text with the highest hash. Other columns are ignored.

    Counting the links among n mutually similar texts takes O(n^2) comparisons. With
    `count_links=False`, `n_links` is omitted and the same components are found in O(n) work.
    """
    texts_df = select_keyed_texts(documents, id_column, text_column).where(
        col("id").isNotNull()
    )
    with staging() as stage_outer:
        with staging() as stage_inner:
            sketches_df = stage_inner(_build_sketches(texts_df, similarity))
            max_version = F.max(struct("version", "size", "fingerprint")).alias(
                "chosen"
            )
            members_df = stage_outer(
                sketches_df.groupBy("id").agg(max_version).select("id", "chosen.*")
            )
            candidates_df = stage_outer(
                _filter_candidate_sets(members_df, sketches_df, similarity)
            )
        with staging() as stage_inner:
            ordered_df = stage_outer(
                _order_shingles_by_frequency(
                    texts_df, candidates_df, similarity, stage_inner
                )
            )
        tiling_args = (
            stage_outer(_route_to_blocks(ordered_df, stage_outer)),
            ["leader"],
            col("weight"),
            tile_shingles,
        )
        find_pairs = partial(_pairs_in_tile, threshold=similarity.ratio)

        def aggregate_links(tiled_df: DataFrame) -> DataFrame:
            return aggregate_tile_links(tiled_df.join(ordered_df, "id"), find_pairs)

        if count_links:
            links_df = stage_outer(aggregate_links(assign_tiles(*tiling_args)))
        else:
            links_df = aggregate_spanning_links(
                *tiling_args, aggregate_links, stage_outer
            )
        return materialize(
            with_components(members_df, links_df).select(
                col("id").alias(id_column),
                col("size").alias("n_shingles"),
                *(["n_links"] if count_links else []),
                "component_id",
            )
        )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one row for the minimum id of each `jaccard_classes` component, with all its columns.

    Documents without words and rows with a null id are never linked, so they are retained.
    """
    components_df = jaccard_classes(
        documents,
        similarity,
        count_links=False,
        id_column=id_column,
        text_column=text_column,
    )
    doc_id = col(id_column)
    duplicates_df = components_df.where(doc_id != col("component_id")).select(id_column)
    unique_by_id_df = deduplicate_by_key(
        documents.where(doc_id.isNotNull()), [doc_id], xxhash64(text_column).desc()
    )
    deduplicated_df = unique_by_id_df.join(
        duplicates_df,
        unique_by_id_df[id_column] == duplicates_df[id_column],
        "left_anti",
    )
    return deduplicated_df.union(documents.where(doc_id.isNull()))


def _build_sketches(texts_df: DataFrame, similarity: Similarity) -> DataFrame:
    """Return (id, version, size, fingerprint, screen), with a set digest and low-hash shingles."""
    sample_fraction = min((1 - similarity.ratio) / _SCREENING_FRACTION, 1)
    max_hash = np.uint64(int(sample_fraction * (2**64 - 1)))

    def sketch_slice(texts: pa.Array) -> pa.Array:
        shingle_sets = similarity.sets(texts)
        digests = [
            hashlib.sha256(row).digest()[:16] if len(row) else None
            for row in shingle_sets
        ]
        sampled_shingles = shingle_sets.where(
            shingle_sets.values <= max_hash
        ).to_lists()
        columns = [
            pa.array(shingle_sets.lengths),
            pa.array(digests, pa.binary()),
            sampled_shingles,
        ]
        return pa.StructArray.from_arrays(columns, ["size", "fingerprint", "screen"])

    @arrow_udf("size bigint, fingerprint binary, screen array<bigint>")
    def sketch_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([sketch_slice(chunk) for chunk in iter_slices(texts)])

    return texts_df.withColumn("sketch", sketch_batch("text")).select(
        "id", "version", "sketch.*"
    )


def _filter_candidate_sets(
    members_df: DataFrame, sketches_df: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return (id, version, size, copies) per distinct set, pruning sets that cannot match another."""
    distinct_sets_df = distinct_items(members_df)
    samples_df = sketches_df.select("fingerprint", "screen").dropDuplicates(
        ["fingerprint"]
    )
    unshared_counts_df = (
        distinct_sets_df.join(samples_df, "fingerprint")
        .select("id", explode("screen").alias("shingle"))
        .groupBy("shingle")
        .agg(count("*").alias("holders"), F.min("id").alias("id"))
        .where(col("holders") == 1)
        .groupBy("id")
        .count()
    )
    return (
        distinct_sets_df.join(members_df, "id")
        .join(unshared_counts_df, "id", "left")
        .where(coalesce("count", lit(0)) <= similarity.most_unshared(col("size")))
        .select("id", "version", "size", "copies")
    )


def _order_shingles_by_frequency(
    texts_df: DataFrame, candidates_df: DataFrame, similarity: Similarity, stage: Stage
) -> DataFrame:
    """Return (id, size, copies, shingles, counts, prefix), with shared shingles sorted rarest first.

    `prefix` is the number of leading `shingles` that any similar set must overlap. Shingles unique
    to one set would sort first and never match, so they only reduce `prefix`. Sets with an empty
    prefix are dropped.
    """

    @arrow_udf("array<bigint>")
    def compute_shingle_sets(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [similarity.sets(chunk).to_lists() for chunk in iter_slices(texts)]
        )

    candidate_texts_df = bloom_semi_join(
        texts_df, candidates_df, ["id", "version"]
    ).distinct()
    sets_df = stage(
        candidate_texts_df.select("id", compute_shingle_sets("text").alias("shingles"))
    )
    postings_df = sets_df.select("id", explode("shingles").alias("shingle"))
    frequencies_df = stage(
        postings_df.groupBy("shingle").count().where(col("count") > 1)
    )
    num_unshared = col("size") - size("ranked")
    return (
        salted_lookup(
            postings_df, frequencies_df, ["shingle"], "inner", sizes=frequencies_df
        )
        .groupBy("id")
        .agg(sort_array(collect_list(struct("count", "shingle"))).alias("ranked"))
        .join(candidates_df, "id")
        .select(
            "id",
            "size",
            "copies",
            col("ranked.shingle").alias("shingles"),
            col("ranked.count").alias("counts"),
            (similarity.most_unshared(col("size")) + 1 - num_unshared)
            .cast("int")
            .alias("prefix"),
        )
        .where(col("prefix") > 0)
    )


def _route_to_blocks(ordered_df: DataFrame, stage: Stage) -> DataFrame:
    """Return (id, weight, leader, owned): each set's blocks and its prefix shingles in each."""
    prefixes_df = ordered_df.select(
        "id",
        (size("shingles") + _SET_WEIGHT).alias("weight"),
        explode(F.slice("shingles", 1, col("prefix"))).alias("shingle"),
    )
    block_keys_df = stage(
        prefixes_df.groupBy("shingle")
        .agg(F.min("id").alias("leader"), count("*").alias("count"))
        .where(col("count") > 1)
    )
    return (
        salted_lookup(
            prefixes_df,
            block_keys_df.drop("count"),
            ["shingle"],
            "inner",
            sizes=block_keys_df,
        )
        .groupBy("id", "weight", "leader")
        .agg(collect_list("shingle").alias("owned"))
    )


def _pairs_in_tile(rows: pa.Table, split: int, threshold: Fraction) -> Pairs:
    """Return the tile's similar pairs whose first common shingle belongs to the tile's block."""
    shingle_sets = RaggedArray.of_lists(rows["shingles"])
    hashes, first_indices, token_ids, tile_counts = np.unique_all(shingle_sets.values)
    shared_tokens = np.flatnonzero(tile_counts > 1)
    global_counts = RaggedArray.of_lists(rows["counts"]).values[
        first_indices[shared_tokens]
    ]
    tokens_by_rank = shared_tokens[np.argsort(global_counts, kind="stable")]
    ranks = np.full(len(hashes), -1)
    ranks[tokens_by_rank] = np.arange(len(tokens_by_rank))
    ranked_sets = RaggedArray(ranks[token_ids], shingle_sets.bounds).where(
        tile_counts[token_ids] > 1
    )
    in_block = np.zeros(len(hashes), bool)
    in_block[np.searchsorted(hashes, RaggedArray.of_lists(rows["owned"]).values)] = True

    pairs = [np.empty((2, 0), np.int64)]
    for row_index, matches, first_common_ranks in similar_sets(
        ranked_sets, rows["size"].to_numpy(), split, threshold
    ):
        block_matches = matches[in_block[tokens_by_rank[first_common_ranks]]]
        pairs.append(np.stack((block_matches, np.full_like(block_matches, row_index))))
    left, right = np.concatenate(pairs, axis=1)
    return left, right
