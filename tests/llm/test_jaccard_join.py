"""Tests that the prefix-tree Jaccard join finds exactly the same links as an all-pairs comparison."""

import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from pitchwork.llm import jobs, sql
from pitchwork.llm.jaccard_join import Similarity, drop_near_duplicates, jaccard_classes
from pitchwork.llm.prefix_tree import build_tree, similar_sets
from pitchwork.llm.words import RaggedArray
from tests.llm.support import (
    find_connected_components,
    documents,
    replace_random_words,
    generate_words,
    sentence,
    shingle_set,
    spaced_words,
)
from tests.support import assert_same_rows


def make_ragged(sets):
    values = np.array([token for tokens in sets for token in sorted(tokens)], np.int64)
    return RaggedArray.of_lengths(values, np.array([len(tokens) for tokens in sets]))


def brute_force_jaccard_join(rows, similarity):
    shingles = {
        doc_id: shingle_set(spaced_words(text), similarity.shingle_words)
        for doc_id, text in rows
    }
    components = find_connected_components(
        shingles, lambda a, b: bool(a) and len(a & b) >= similarity.ratio * len(a | b)
    )
    return [(doc_id, len(shingles[doc_id]), *components[doc_id]) for doc_id in shingles]


def make_edge_case_corpus():
    """Build exact and near duplicates, a transitive chain, a shared passage, and short, blank and long texts."""
    rng = random.Random(1)
    original = generate_words("original", 120)
    passage = sentence("passage", 60)
    chain_words = generate_words("chain", 400)
    long_doc_words = generate_words("long", 60_000)
    texts = [
        *[" ".join(original)] * 30,
        *(replace_random_words(original, rng.randint(1, 4), rng) for _ in range(80)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)),
        *(f"{passage} {sentence(n, rng.choice([1, 3, 8, 90]))}" for n in range(60)),
        *(
            replace_random_words(long_doc_words, edits, rng)
            for edits in (0, 200, 9_000)
        ),
        *(
            None,
            None,
            "",
            " \t\n",
            "one",
            "ONE",
            "one two",
            "one\ttwo ",
            "É",
            "é",
            "a a a a a a a",
        ),
    ]
    return list(zip(rng.sample(range(-50, 5_000), len(texts)), texts))


@given(
    st.lists(
        st.sets(st.sampled_from([0, 1, 2, 63, 64, 65, 127, 128, 300])), min_size=1
    ),
    st.fractions(Fraction(1, 10), 1, max_denominator=10),
    st.data(),
)
def test_tree_search_matches_brute_force(sets, threshold, data):
    split = data.draw(st.integers(1, len(sets)))
    sizes = np.array(
        [len(tokens) + data.draw(st.integers(int(not tokens), 2)) for tokens in sets]
    )
    pairs = [
        (match, probe, first_token)
        for probe, matches, first_tokens in similar_sets(
            make_ragged(sets), sizes, split, threshold
        )
        for match, first_token in zip(matches, first_tokens)
    ]
    assert sorted(pairs) == [
        (a, b, min(common))
        for a in range(split)
        for b in range(max(a + 1, split % len(sets)), len(sets))
        if len(common := sets[a] & sets[b])
        >= threshold * (sizes[a] + sizes[b] - len(common))
    ]


def test_sets_with_common_prefix_share_an_edge():
    tree = build_tree(
        make_ragged([{1, 2, 3}, {1, 2, 7, 8}, {1, 2}]), np.array([3, 4, 2]), range(3)
    )
    assert (tree.edge.tolist(), tree.longest_rest, tree.smallest) == ([1, 2], 2, 2)
    assert sorted(child.edge.tolist() for child in tree.children) == [[], [3], [7, 8]]


@pytest.mark.parametrize(
    ("similarity", "tile_shingles"),
    [(Similarity(), 1 << 18), (Similarity(4, 0.85), 4_000)],
)
def test_components_match_brute_force_across_tile_sizes(
    spark, similarity, tile_shingles
):
    rows = make_edge_case_corpus()
    components_df = jaccard_classes(
        documents(spark, rows), similarity, tile_shingles=tile_shingles
    )
    assert_same_rows(components_df, brute_force_jaccard_join(rows, similarity))


def test_components_match_brute_force_without_link_counts(spark):
    rows = make_edge_case_corpus()
    components_df = jaccard_classes(
        documents(spark, rows), count_links=False, tile_shingles=1_000
    )
    expected = [
        (doc_id, size, root)
        for doc_id, size, _, root in brute_force_jaccard_join(rows, Similarity())
    ]
    assert_same_rows(components_df, expected)


def test_threshold_is_inclusive_and_string_ids_are_supported(spark):
    words = [f"w{i}" for i in range(40)]
    words_by_name = {
        "a": words[:20],
        "b": words[:17],
        "c": words[20:],
        "d": words[20:36],
    }
    rows = [(name, " ".join(doc_words)) for name, doc_words in words_by_name.items()]
    docs_df = documents(
        spark, [*rows, rows[0], (None, "w1")], "name string, body string"
    )
    assert_same_rows(
        jaccard_classes(
            docs_df, Similarity(1, 0.85), id_column="name", text_column="body"
        ),
        [("a", 20, 1, "a"), ("b", 17, 1, "a"), ("c", 20, 0, "c"), ("d", 16, 0, "d")],
    )


def test_deduplication_keeps_one_document_per_component(spark):
    text = sentence(1, 200)
    rows = [
        (3, text),
        (2, f"{text} more"),
        (2, f"{text} more"),
        (4, None),
        (5, None),
        (6, ""),
    ]
    docs_df = documents(spark, [*rows, (None, text), (None, text)])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id"), [(2,), (4,), (5,), (6,), (None,), (None,)]
    )


def test_empty_table(spark):
    components_df = jaccard_classes(documents(spark, []))
    assert (
        components_df.columns == ["doc_id", "n_shingles", "n_links", "component_id"]
        and components_df.isEmpty()
    )


def test_rejects_invalid_threshold():
    with pytest.raises(ValueError, match="threshold"):
        Similarity(5, 0)


def test_job_matches_reference_sql(spark, corpus_dir, corpus_duck):
    expected = corpus_duck.sql(sql.get_query("near_duplicate_texts")).to_arrow_table()
    assert_same_rows(jobs.near_duplicate_texts(spark, corpus_dir), expected)
