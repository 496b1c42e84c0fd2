"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent n-grams of one to three characters, extracted from lowercased
words padded with a space on each side. Ties are broken by code point order. The distance between
a document and a language is the out-of-place measure: the sum of their n-gram rank differences.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Mapping, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    desc,
    make_valid_utf8,
    row_number,
    sort_array,
    struct,
)

from pitchwork.llm.words import RaggedArray, find_indices, concat_ranges, iter_slices

UNDETERMINED = "und"

Profiles = Mapping[str, Sequence[str]]

# An n-gram is packed into one integer, 21 bits per code point, starting from the high bits.
_SHIFTS = (42, 21, 0)
_SPACE = ord(" ")
_SLICES_PER_SUM = 16
_BLOCK_CHARACTERS = 1 << 18


def learn_profiles(
    documents: DataFrame,
    *,
    profile_size: int = 400,
    max_languages: int = 2_000,
    language_column: str = "lang",
    text_column: str = "text",
) -> dict[str, list[str]]:
    """Return each language's top `profile_size` n-grams, counted over all its texts in full.

    Rows with a null language or no letters are ignored, and duplicate rows count each time.
    Profiles are sent to every task, so more than `max_languages` languages raise a ValueError.
    """

    def count_batch_ngrams(batch: pa.RecordBatch) -> Iterator[pa.Table]:
        for language in pc.unique(batch["language"]):
            for chunk in iter_slices(
                batch["text"].filter(pc.equal(batch["language"], language))
            ):
                codes, counts = _count_ngrams(_to_code_points(chunk).values)
                languages = pa.repeat(language, len(codes))
                yield pa.table({"language": languages, "code": codes, "count": counts})

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tables = (table for batch in batches for table in count_batch_ngrams(batch))
        while partial_counts := list(islice(tables, _SLICES_PER_SUM)):
            groups = pa.concat_tables(partial_counts).group_by(
                ["language", "code"], use_threads=False
            )
            yield from groups.aggregate([("count", "sum")]).to_batches()

    rank_window = Window.partitionBy("language").orderBy(desc("count"), "code")
    rows = (
        documents.select(
            col(language_column).cast("string").alias("language"),
            make_valid_utf8(text_column).alias("text"),
        )
        .where(col("language").isNotNull())
        .mapInArrow(
            count_partition_ngrams, "language string, code bigint, count_sum bigint"
        )
        .groupBy("language", "code")
        .agg(F.sum("count_sum").alias("count"))
        .withColumn("rank", row_number().over(rank_window))
        .where(col("rank") <= profile_size)
        .groupBy("language")
        .agg(sort_array(collect_list(struct("rank", "code")))["code"])
        .take(max_languages + 1)
    )
    if len(rows) > max_languages:
        raise ValueError(f"{language_column} has more than {max_languages} values")
    return {
        language: [_decode_ngram(code) for code in codes]
        for language, codes in sorted(rows)
    }


def identify_language(
    documents: DataFrame, profiles: Profiles, *, text_column: str = "text"
) -> DataFrame:
    """Add `lang_pred`, the nearest language, and `score`, 1 - distance / maximum possible distance.

    A document's profile is built from its full text and truncated to the length of the longest of
    `profiles`. That length is also the penalty for an n-gram missing from a language. Ties are
    broken by language name. Null texts and texts without letters get `und` with score 0, as do all
    texts if `profiles` is empty. Duplicate rows are preserved, and existing `lang_pred` and
    `score` columns are overwritten.
    """
    profile_index = _ProfileIndex(profiles)

    @arrow_udf("language string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [profile_index.nearest(chunk) for chunk in iter_slices(texts)]
        )

    predictions_df = documents.withColumn(
        "lang_pred", predict_language(make_valid_utf8(text_column))
    )
    return predictions_df.withColumns(
        {"lang_pred": col("lang_pred")["language"], "score": col("lang_pred")["score"]}
    )


class _ProfileIndex:
    """Language profiles stored as indices into a shared, sorted n-gram vocabulary."""

    def __init__(self, profiles: Profiles):
        self._names = [UNDETERMINED, *sorted(profiles)]
        encoded_profiles = [
            [_encode_ngram(ngram) for ngram in profiles[name]]
            for name in self._names[1:]
        ]
        self._size = max(map(len, encoded_profiles), default=0)
        self._vocabulary = np.array(
            sorted({code for profile in encoded_profiles for code in profile}), np.int64
        )
        self._profiles = [
            np.searchsorted(self._vocabulary, profile) for profile in encoded_profiles
        ]

    def nearest(self, texts: pa.Array) -> pa.Array:
        """Return the nearest language and its score for each text."""
        ngram_counts = map(_count_ngrams, _to_code_points(texts))
        doc_profiles = [
            codes[np.argsort(-counts, kind="stable")[: self._size]]
            for codes, counts in ngram_counts
        ]
        ngrams = RaggedArray.of_lengths(
            np.concatenate(doc_profiles),
            np.array([len(codes) for codes in doc_profiles]),
        )
        vocab_indices = find_indices(self._vocabulary, ngrams.values)
        doc_ranks = concat_ranges(0, ngrams.lengths)
        doc_indices = ngrams.row_numbers()
        max_distance = ngrams.lengths * self._size
        best_language = np.zeros(len(texts), np.int64)
        min_distance = np.where(max_distance > 0, np.inf, 0)
        ranks = np.full(len(self._vocabulary) + 1, -self._size)
        for language_index, profile in enumerate(self._profiles, 1):
            ranks[profile] = np.arange(len(profile))
            out_of_place = np.minimum(
                np.abs(ranks[vocab_indices] - doc_ranks), self._size
            )
            ranks[profile] = -self._size
            distance = np.bincount(doc_indices, out_of_place, len(texts))
            best_language[distance < min_distance] = language_index
            min_distance = np.minimum(min_distance, distance)
        columns = [
            pa.array(self._names).take(best_language),
            (max_distance - min_distance) / np.maximum(max_distance, 1),
        ]
        return pa.StructArray.from_arrays(columns, ["language", "score"])


def _to_code_points(texts: pa.Array) -> RaggedArray:
    """Convert each text to lowercase code points, with one leading and two trailing spaces.

    Characters other than letters and combining marks become spaces, as does every character of a
    text with no letters.
    """
    padded = [f" {text}  " for text in pc.utf8_lower(texts).fill_null("").to_pylist()]
    points = np.frombuffer("".join(padded).encode("utf-32-le"), np.int32)
    category_lookup = np.zeros(points.max() + 1, np.int8)
    category_lookup[points] = -1
    for point in np.flatnonzero(category_lookup):
        category_lookup[point] = {"M": 1, "L": 2}.get(
            unicodedata.category(chr(point))[0], 0
        )
    categories = RaggedArray.of_lengths(
        category_lookup[points], np.array([len(text) for text in padded])
    )
    has_letter = np.maximum.reduceat(categories.values, categories.bounds[:-1]) == 2
    in_word = (categories.values > 0) & has_letter.repeat(categories.lengths)
    return RaggedArray(np.where(in_word, points, _SPACE), categories.bounds)


def _count_ngrams(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted n-gram codes and counts for `_to_code_points` output, processed in blocks."""
    block_counts = []
    for start in range(0, len(points) - 2, _BLOCK_CHARACTERS):
        block = points[start : start + _BLOCK_CHARACTERS + 2].astype(np.int64)
        first_in_word = block[:-2] != _SPACE
        second_in_word = block[1:-1] != _SPACE
        unigrams = block[:-2] << _SHIFTS[0]
        bigrams = unigrams | block[1:-1] << _SHIFTS[1]
        ngrams = (
            unigrams[first_in_word],
            bigrams[first_in_word | second_in_word],
            (bigrams | block[2:])[second_in_word],
        )
        block_counts.append(np.unique(np.concatenate(ngrams), return_counts=True))
    if len(block_counts) == 1:
        return block_counts[0]
    codes, counts = map(np.concatenate, zip(*block_counts))
    unique_codes, inverse_indices = np.unique(codes, return_inverse=True)
    return unique_codes, np.bincount(inverse_indices, counts).astype(np.int64)


def _encode_ngram(ngram: str) -> int:
    return sum(
        ord(character) << shift
        for character, shift in zip(ngram, _SHIFTS, strict=False)
    )


def _decode_ngram(code: int) -> str:
    return "".join(chr(code >> shift & 0x1FFFFF) for shift in _SHIFTS).rstrip("\0")
