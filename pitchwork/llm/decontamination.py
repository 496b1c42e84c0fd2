"""Detect benchmark contamination in documents using size-partitioned MinHash.

MinHash estimates Jaccard similarity, which is near zero between a short item and a long document
that contains it. Items are therefore partitioned by size, as in Zhu et al., "LSH Ensemble" (2016),
and each document is split into windows of each partition's minimum item size. This converts the
containment threshold into a lower bound on the MinHash collision probability between an item and
some window, which determines the number of hash functions per partition. Every candidate is
verified exactly against the whole document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    floor,
    make_valid_utf8,
    octet_length,
    size,
    sort_array,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from pitchwork.llm.steps import (
    join_results,
    unique_column_name,
    running_totals,
    staging,
    text_key,
)
from pitchwork.llm.words import (
    RaggedArray,
    as_sets,
    find_indices,
    tokenize_alphanumeric,
    concat_ranges,
    shingles,
    iter_slices,
)
from pitchwork.sources.scratch import materialize

# Index overhead of one item's MinHash signature, expressed in equivalent bytes of text.
_ITEM_BYTES = 512


@dataclass(frozen=True)
class Containment:
    """A document contains an item if it has at least `threshold` of its distinct word shingles.

    Words are lowercased alphanumeric runs, so matching ignores case and punctuation. An item with
    fewer than `shingle_words` words is too short to indicate contamination and only matches a
    document of exactly those words. The false negative probability for an item at the threshold
    is below `miss_rate`, regardless of where its shingles occur in the document.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not (
            0 < self.threshold <= 1 and 0 < self.miss_rate < 1
        ):
            raise ValueError(
                "shingles need a word, and threshold and miss rate must be shares"
            )

    def shingles(self, texts: pa.Array) -> RaggedArray:
        """Return the shingle hashes of each text, in order of occurrence."""
        return shingles(tokenize_alphanumeric(texts), self.shingle_words)

    def hash_functions(self, window_size: int) -> int:
        """Return the number of hash functions needed for items of at least `window_size` shingles.

        An item's minimum-hash shingle is in the document with probability `threshold`. It is then
        also the minimum of its window unless one of the other `window_size` - 1 hashes is smaller.
        """
        miss_prob = 1 - self.threshold * window_size / (2 * window_size - 1)
        return math.ceil(math.log(self.miss_rate, miss_prob)) if miss_prob else 1


def flag_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    containment: Containment = Containment(),
    *,
    block_bytes: int = 16 << 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add `leaks`, the (item_id, containment) of each matched item, and a `contaminated` flag.

    `benchmark` must have `item_id` and `text` columns. It is indexed and sent to tasks in blocks
    of `block_bytes` (plus at most one item). Each block requires one scan of the documents, so
    neither input has a size limit. Null texts and texts without words never match. Duplicate items
    count once. Document rows are preserved regardless of their ids, except that existing `leaks`
    and `contaminated` columns are overwritten.
    """
    leaks_column = unique_column_name()
    indexes = _build_block_indexes(benchmark, containment, block_bytes)
    annotated_df = _with_leaks(
        documents, leaks_column, benchmark, indexes, id_column, text_column
    )
    output_columns = {
        "leaks": sort_array(leaks_column),
        "contaminated": size(leaks_column) > 0,
    }
    return annotated_df.withColumns(output_columns).drop(leaks_column)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    containment: Containment = Containment(),
    *,
    block_bytes: int = 16 << 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows that `flag_contaminated` would flag, preserving the input schema."""
    leaks_column = unique_column_name()
    indexes = _build_block_indexes(benchmark, containment, block_bytes)
    annotated_df = _with_leaks(
        documents, leaks_column, benchmark, indexes, id_column, text_column
    )
    return annotated_df.where(size(leaks_column) == 0).drop(leaks_column)


class ItemIndex:
    """Shingle sets and a size-partitioned MinHash index for a block of benchmark items."""

    def __init__(self, ids: pa.Array, texts: pa.Array, containment: Containment):
        self._ids, self._containment = ids, containment
        chunks = [as_sets(containment.shingles(chunk)) for chunk in iter_slices(texts)]
        sizes = np.concatenate([chunk.lengths for chunk in chunks])
        self._sets = RaggedArray.of_lengths(
            np.concatenate([chunk.values for chunk in chunks]), sizes
        )
        self._partitions = []
        for exponent in range(int(sizes.max(initial=0)).bit_length()):
            if len(item_indices := np.flatnonzero(sizes >> exponent == 1)):
                self._partitions.append(
                    _SizePartition(self._sets, item_indices, 1 << exponent, containment)
                )

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the (item_id, containment) of the items contained in each text."""
        doc_shingles = self._containment.shingles(texts)
        collisions = [
            partition.collisions(doc_shingles) for partition in self._partitions
        ]
        counts = np.zeros(len(texts) + 1, np.int32)
        item_indices = []
        scores = []
        for row in np.flatnonzero(sum(hits.lengths for hits in collisions)):
            postings = (
                partition.holders.take(hits[row])
                for partition, hits in zip(self._partitions, collisions)
            )
            candidates = np.unique(
                np.concatenate([posting_lists.values for posting_lists in postings])
            )
            candidate_sets = self._sets.take(candidates)
            is_present = (
                find_indices(np.sort(doc_shingles[row]), candidate_sets.values) >= 0
            )
            exact_scores = (
                candidate_sets.where(is_present).lengths / candidate_sets.lengths
            )
            is_contained = exact_scores >= self._containment.threshold
            counts[row + 1] = is_contained.sum()
            item_indices += candidates[is_contained].tolist()
            scores += exact_scores[is_contained].tolist()
        columns = [
            self._ids.take(pa.array(item_indices, pa.int64())),
            pa.array(scores, pa.float64()),
        ]
        leaks = pa.StructArray.from_arrays(columns, ["item_id", "containment"])
        return pa.ListArray.from_arrays(counts.cumsum(dtype=np.int32), leaks)


class _SizePartition:
    """Inverted MinHash index of the items with a shingle count in [window_size, 2 * window_size)."""

    def __init__(
        self,
        shingle_sets: RaggedArray,
        item_indices: np.ndarray,
        window_size: int,
        containment: Containment,
    ):
        self._window = window_size
        self._threshold = containment.threshold
        num_hashes = containment.hash_functions(window_size)
        # Shingle hashes are uniformly distributed, so an odd multiplier acts as a random permutation.
        self._multipliers = (
            np.random.default_rng(window_size).bit_generator.random_raw(num_hashes) | 1
        )
        item_sets = shingle_sets.take(item_indices)
        minhashes = np.concatenate(
            [
                np.minimum.reduceat(
                    item_sets.values * multiplier, item_sets.bounds[:-1]
                )
                for multiplier in self._multipliers
            ]
        )
        self._values, counts = np.unique(minhashes, return_counts=True)
        self.holders = RaggedArray.of_lengths(
            np.tile(item_indices, num_hashes)[np.argsort(minhashes)], counts
        )
        self._endings = np.zeros(16 << len(self._values).bit_length(), bool)
        self._endings[self._ending(self._values)] = True

    def collisions(self, doc_shingles: RaggedArray) -> RaggedArray:
        """Return, per document, the `holders` rows whose MinHash value matches one of its windows.

        Documents too short to contain an item of the partition's minimum size are skipped.
        """
        size_ratios = doc_shingles.lengths / self._window
        window_counts = np.where(
            size_ratios >= self._threshold, np.ceil(size_ratios), 0
        ).astype(np.int64)
        doc_indices = np.repeat(np.arange(len(doc_shingles)), window_counts)
        starts = doc_shingles.bounds[doc_indices] + self._window * concat_ranges(
            0, window_counts
        )
        positions = starts + np.arange(self._window)[:, None]
        windows = doc_shingles.values[
            np.minimum(positions, doc_shingles.bounds[doc_indices + 1] - 1)
        ]
        minhashes = np.array(
            [(windows * multiplier).min(axis=0) for multiplier in self._multipliers]
        )
        hash_indices, window_indices = np.nonzero(
            self._endings[self._ending(minhashes)]
        )
        value_indices = find_indices(
            self._values, minhashes[hash_indices, window_indices]
        )
        hits_by_document = RaggedArray.of_lengths(
            value_indices[np.argsort(window_indices)],
            np.bincount(doc_indices[window_indices], minlength=len(doc_shingles)),
        )
        return as_sets(hits_by_document.where(hits_by_document.values >= 0))

    def _ending(self, hashes: np.ndarray) -> np.ndarray:
        """Return the low bits of `hashes`, used as a prefilter to skip most index lookups."""
        return hashes.view(np.int64) & (len(self._endings) - 1)


def _with_leaks(
    documents: DataFrame,
    output_column: str,
    benchmark: DataFrame,
    indexes: Iterator[ItemIndex],
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Add `output_column` with the leaks found across all benchmark blocks.

    A task holds one index at a time. The first is searched in the scan that returns the rows. For
    the remaining indexes only the matches are materialized, so the corpus is never written out.
    """
    leak_schema = StructType().add("item_id", benchmark.schema["item_id"].dataType)
    leaks_type = ArrayType(leak_schema.add("containment", "double"))

    def find_leaks(index: ItemIndex) -> Column:
        @arrow_udf(leaks_type)
        def search(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [index.search(chunk) for chunk in iter_slices(texts)]
            )

        return search(make_valid_utf8(text_column))

    join_keys = text_key(id_column, text_column)
    extra_leaks_column = unique_column_name()
    key_columns = [column.alias(name) for name, column in join_keys.items()]
    annotated_df = documents.withColumn(output_column, find_leaks(next(indexes)))
    block_leak_dfs = [
        materialize(
            documents.select(*key_columns, explode(find_leaks(index)).alias("leak"))
        )
        for index in indexes
    ]
    if not block_leak_dfs:
        return annotated_df
    extra_leaks_df = (
        reduce(DataFrame.union, block_leak_dfs)
        .groupBy(*join_keys)
        .agg(collect_set("leak").alias(extra_leaks_column))
    )
    all_leaks = concat(output_column, coalesce(extra_leaks_column, array()))
    return (
        join_results(annotated_df, extra_leaks_df, join_keys)
        .withColumn(output_column, all_leaks)
        .drop(extra_leaks_column)
    )


def _build_block_indexes(
    benchmark: DataFrame, containment: Containment, block_bytes: int
) -> Iterator[ItemIndex]:
    """Yield an index per block of deduplicated items, or one empty index if there are no items."""
    items_df = benchmark.select("item_id", make_valid_utf8("text").alias("text"))
    item_bytes = octet_length("text") + _ITEM_BYTES
    with staging() as stage:
        distinct_df = (
            items_df.dropna(subset="text")
            .distinct()
            .withColumn("hash", xxhash64("text"))
        )
        offsets_df = running_totals(
            distinct_df, ["hash", "item_id"], {"end": item_bytes}, stage=stage
        )
        blocks_df = stage(
            offsets_df.withColumn(
                "block", floor((col("end") - item_bytes) / block_bytes)
            )
        )
        for (block_id,) in blocks_df.select("block").distinct().collect() or [(0,)]:
            block = (
                blocks_df.where(col("block") == block_id)
                .select(*items_df.columns)
                .toArrow()
            )
            yield ItemIndex(
                *(column.combine_chunks() for column in block.columns), containment
            )
