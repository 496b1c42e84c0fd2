"""Set similarity join over one tile of ordered sets, using a prefix tree."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import pairwise

import numpy as np

from pitchwork.llm.words import RaggedArray


@dataclass
class Node:
    """A node in a path-compressed trie of token sets sorted ascending. Every set ends in a leaf.

    Attributes:
        edge: The tokens between the parent and this node.
        last_set: The highest set index in this subtree; for a leaf, the index of its own set.
        longest_rest: The maximum number of tokens after `edge` for any set in this subtree.
        smallest: The minimum full set size in this subtree.
    """

    edge: np.ndarray
    last_set: int
    longest_rest: int
    smallest: int
    children: list[Node] = field(default_factory=list)


def build_tree(sets: RaggedArray, sizes: np.ndarray, indices: range) -> Node:
    """Build a trie from the `sets` at `indices` and return its root."""
    order = np.array(
        sorted(indices, key=lambda index: sets[index].astype(">u4").tobytes())
    )
    prefix_lengths = np.array(
        [
            _common_prefix_length(sets[left], sets[right])
            for left, right in pairwise(order)
        ]
    )
    lengths, roots = sets.lengths, []
    stack = [(roots, 0, len(order), 0)]
    while stack:
        siblings, start, end, parent_depth = stack.pop()
        subtree_sets = order[start:end]
        shared_lengths = prefix_lengths[start : end - 1]
        depth = (
            shared_lengths.min() if len(shared_lengths) else lengths[subtree_sets[0]]
        )
        edge = sets[subtree_sets[0]][parent_depth:depth]
        node = Node(
            edge,
            subtree_sets.max(),
            lengths[subtree_sets].max() - depth,
            sizes[subtree_sets].min(),
        )
        siblings.append(node)
        if len(shared_lengths):
            bounds = [
                start,
                *(start + 1 + np.flatnonzero(shared_lengths == depth)),
                end,
            ]
            stack += [
                (node.children, low, high, depth) for low, high in pairwise(bounds)
            ]
    return roots[0]


def similar_sets(
    sets: RaggedArray, sizes: np.ndarray, split: int, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (set index, indices of earlier similar sets, first token shared with each).

    Sets from `split` onward are indexed in a trie, and the sets before `split` probe it. If `split`
    equals the number of sets, this is a self-join. `sizes` includes tokens pruned as unshared.

    All probes traverse the trie together, so overlap with an edge is computed once for the whole
    subtree. A probe is pruned when its overlap, plus the shorter of its own suffix and the
    subtree's longest suffix, cannot reach the Jaccard `threshold` with the subtree's smallest set.
    """
    width = int(sets.values.max(initial=0)) // 64 + 1
    bitsets = np.array([_bitset(tokens, width) for tokens in sets])
    tree = build_tree(sets, sizes, range(split % len(sets), len(sets)))
    numerator, denominator = threshold.as_integer_ratio()

    stack = [
        (tree, 0, np.arange(split), np.zeros(split, np.int64), sets.lengths[:split])
    ]
    while stack:
        node, next_token, probes, overlap, remaining = stack.pop()
        if len(node.edge):
            low = next_token // 64
            high = node.edge[-1] // 64 + 1
            window = bitsets[probes, low:high]
            overlap = overlap + _intersection_sizes(window, node.edge - 64 * low)
            if node.children:
                remaining = remaining - _intersection_sizes(
                    window, np.arange(next_token, node.edge[-1] + 1) - 64 * low
                )
                next_token = node.edge[-1] + 1
        max_overlap = overlap + np.minimum(remaining, node.longest_rest)
        is_candidate = (numerator + denominator) * max_overlap >= numerator * (
            sizes[probes] + node.smallest
        )
        is_candidate &= probes < node.last_set
        if not is_candidate.any():
            continue
        probes = probes[is_candidate]
        if node.children:
            state = (next_token, probes, overlap[is_candidate], remaining[is_candidate])
            stack += [(child, *state) for child in node.children]
        else:
            yield node.last_set, probes, _lowest_set_bits(
                bitsets[probes] & bitsets[node.last_set]
            )


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    min_length = min(len(left), len(right))
    return int(np.append(left[:min_length] != right[:min_length], True).argmax())


def _bitset(tokens: np.ndarray, width: int) -> np.ndarray:
    mask = np.zeros(64 * width, bool)
    mask[tokens] = True
    return np.packbits(mask, bitorder="little").view("<u8")


def _intersection_sizes(bitsets: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    intersections = bitsets & _bitset(tokens, bitsets.shape[1])
    return np.bitwise_count(intersections).sum(axis=1, dtype=np.int64)


def _lowest_set_bits(bitsets: np.ndarray) -> np.ndarray:
    word_index = (bitsets != 0).argmax(axis=1)
    word = bitsets[np.arange(len(bitsets)), word_index]
    return 64 * word_index + np.bitwise_count(~word & (word - np.uint64(1)))
