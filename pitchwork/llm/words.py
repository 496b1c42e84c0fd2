"""Vectorised tokenisation and shingling of text batches, using flat NumPy arrays within a task.

Words and shingles are represented as 64-bit hashes, with a collision probability of about 1 in
10^19 per comparison. Null text is treated as empty.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process text in slices small enough to fit in the CPU cache.
_SLICE_BYTES = 1 << 18

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows: row i is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        """Split `values` into rows of the given lengths."""
        return cls(values, np.concatenate(([0], np.cumsum(lengths, dtype=np.int64))))

    @classmethod
    def of_lists(cls, lists: pa.Array | pa.ChunkedArray) -> RaggedArray:
        """Build from an Arrow list column, which must not contain nulls."""
        lengths = pc.list_value_length(lists).to_numpy()
        return cls.of_lengths(pc.list_flatten(lists).to_numpy(), lengths)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self.values[start:end] for start, end in pairwise(self.bounds.tolist()))

    @property
    def lengths(self) -> np.ndarray:
        """The length of every row."""
        return np.diff(self.bounds)

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter values by a boolean mask, keeping every row."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.bounds))

    def take(self, rows: np.ndarray) -> RaggedArray:
        """Select rows by index, in the given order."""
        lengths = self.bounds[rows + 1] - self.bounds[rows]
        return RaggedArray.of_lengths(
            self.values[concat_ranges(self.bounds[rows], lengths)], lengths
        )

    def to_lists(self) -> pa.Array:
        """Convert rows of hashes to an Arrow column of type array<bigint>."""
        return pa.ListArray.from_arrays(
            self.bounds.astype(np.int32), self.values.view(np.int64)
        )


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[starts[i], starts[i] + lengths[i])`."""
    offsets = np.cumsum(lengths) - lengths
    return np.repeat(starts - offsets, lengths) + np.arange(lengths.sum())


def find_indices(sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in `sorted_keys`, or -1 if it is not found."""
    if not len(sorted_keys):
        return np.full(values.shape, -1)
    indices = np.minimum(np.searchsorted(sorted_keys, values), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == values, indices, -1)


def iter_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield slices of whole texts, so memory scales with the longest text, not the batch size."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    split_points = np.flatnonzero(np.diff(ends // _SLICE_BYTES)) + 1
    return (
        texts[start:end]
        for start, end in pairwise([0, *split_points.tolist(), len(texts)])
    )


def utf8(texts: pa.Array) -> RaggedArray:
    """Return the UTF-8 bytes of each text."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def tokenize_whitespace(texts: pa.Array) -> RaggedArray:
    """Lowercase A-Z, split on ASCII whitespace and return the token hashes."""
    text = utf8(texts)
    lowered = text.values + _in_char_range(text.values, "A", "Z") * np.uint8(32)
    is_whitespace = _in_char_range(lowered, "\t", "\r") | (lowered == ord(" "))
    starts, lengths = _find_runs(~is_whitespace, text.bounds)
    return RaggedArray(_hash_runs(lowered, starts.values, lengths), starts.bounds)


def tokenize_alphanumeric(texts: pa.Array) -> RaggedArray:
    """Return a token hash for each lowercased run of Unicode letters and digits."""
    text = _normalize_bytes(texts)
    starts, lengths = _find_runs(_is_alphanumeric(text.values), text.bounds)
    return RaggedArray(_hash_runs(text.values, starts.values, lengths), starts.bounds)


@dataclass(frozen=True)
class Sentences:
    """`tokenize_alphanumeric` tokens in non-empty sentences, delimited by a newline or `.!?`.

    Attributes:
        forms: Each word's hash, followed by the hashes of its stems.
        of_word: The sentence index of each word.
        per_text: The sentence count of each text.
    """

    forms: np.ndarray
    of_word: np.ndarray
    per_text: np.ndarray


def split_sentences(texts: pa.Array, stem_lengths: Sequence[int] = ()) -> Sentences:
    """Split `texts` into tokenised sentences. `stem_lengths` are word prefix lengths in bytes."""
    text = _normalize_bytes(texts)
    starts, lengths = _find_runs(_is_alphanumeric(text.values), text.bounds)
    hashes = [_hash_runs(text.values, starts.values, lengths)] + [
        _hash_runs(text.values, starts.values, np.minimum(lengths, stem_length))
        + np.uint64(stem_length)
        for stem_length in stem_lengths
    ]
    delimiters = np.flatnonzero(
        np.logical_or.reduce([text.values == char for char in b"\n.!?"])
    )
    is_start = np.zeros(len(lengths) + 1, bool)
    is_start[np.searchsorted(starts.values, delimiters)] = is_start[starts.bounds] = (
        True
    )
    sentence_ids = np.cumsum(is_start) - 1
    return Sentences(
        np.column_stack(hashes), sentence_ids[:-1], np.diff(sentence_ids[starts.bounds])
    )


def shingles(words: RaggedArray, size: int) -> RaggedArray:
    """Hash each n-gram of `size` words, in order. A shorter non-empty text yields one shingle."""
    lengths = words.lengths
    starts = words.bounds[:-1] + size * np.arange(len(words))
    padded = np.zeros(len(words.values) + size * (len(words) + 1), np.uint64)
    padded[concat_ranges(starts, lengths)] = words.values
    hashes = padded[:-size].copy()
    for offset in range(1, size):
        hashes *= _HASH_MULTIPLIER
        hashes += padded[offset : offset - size]
    counts = np.maximum(lengths - size + 1, np.minimum(lengths, 1))
    return RaggedArray.of_lengths(_mix64(hashes[concat_ranges(starts, counts)]), counts)


def as_sets(rows: RaggedArray) -> RaggedArray:
    """Sort and deduplicate the values in each row."""
    sorted_rows = RaggedArray(rows.values.copy(), rows.bounds)
    for row in sorted_rows:
        row.sort()
    is_first = np.ones(len(sorted_rows.values) + 1, bool)
    is_first[1:-1] = sorted_rows.values[1:] != sorted_rows.values[:-1]
    is_first[sorted_rows.bounds] = True
    return sorted_rows.where(is_first[:-1])


def _in_char_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def _normalize_bytes(texts: pa.Array) -> RaggedArray:
    """Return lowercased bytes, with non-alphanumeric characters outside ASCII replaced by spaces."""
    cleaned = pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]", " ")
    return utf8(pc.utf8_lower(cleaned))


def _is_alphanumeric(lowered: np.ndarray) -> np.ndarray:
    return (
        _in_char_range(lowered, "a", "z")
        | _in_char_range(lowered, "0", "9")
        | (lowered > 127)
    )


def _find_runs(mask: np.ndarray, bounds: np.ndarray) -> tuple[RaggedArray, np.ndarray]:
    """Return the start offsets, grouped by text, and the lengths of the True runs in `mask`."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[bounds] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    lengths = np.flatnonzero(mask & ~continues_run[1:]) + 1 - starts
    return RaggedArray(starts, np.searchsorted(starts, bounds)), lengths


def _hash_runs(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each run of bytes by summing its 8-byte chunks, each mixed with its offset."""
    counts = (lengths + 7) >> 3
    run_ids = np.repeat(np.arange(len(starts)), counts)
    offsets = concat_ranges(0, counts) << 3
    chunk_sizes = np.minimum(lengths[run_ids] - offsets, 8)
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    chunks = np.ndarray(len(data), "<u8", padded, strides=(1,))[
        starts[run_ids] + offsets
    ]
    chunks <<= (64 - 8 * chunk_sizes).view(np.uint64)
    chunks += (offsets + chunk_sizes).view(np.uint64) * _HASH_MULTIPLIER
    prefix_sums = np.cumsum(_mix64(chunks))[np.cumsum(counts) - 1]
    return np.diff(prefix_sums, prepend=np.uint64(0))


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser in place."""
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values
