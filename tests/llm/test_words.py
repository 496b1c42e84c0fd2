"""Hashed tokens, shingles and sentences match a pure-Python reference exactly."""

import re

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from pitchwork.llm import words
from tests.llm.support import shingle_set, spaced_words

TEXTS = st.lists(
    st.none() | st.text("abAZ09É é\0\t\n\r\x0b\x1c\xa0.!“🙂", max_size=40), min_size=1
)


def assert_one_to_one(hashed_rows, token_rows):
    pairs = {
        pair
        for hashes, tokens in zip(hashed_rows, token_rows, strict=True)
        for pair in zip(hashes.tolist(), tokens, strict=True)
    }
    assert (
        len(pairs)
        == len({hashed for hashed, _ in pairs})
        == len({token for _, token in pairs})
    )


@given(TEXTS)
def test_tokenize_whitespace(texts):
    actual = words.tokenize_whitespace(pa.array(["skipped", *texts], pa.string())[1:])
    assert_one_to_one(actual, map(spaced_words, texts))


@given(TEXTS)
def test_tokenize_alphanumeric(texts):
    expected = [re.findall(r"[^\W_]+", (text or "").lower()) for text in texts]
    assert_one_to_one(
        words.tokenize_alphanumeric(pa.array(texts, pa.string())), expected
    )


def test_long_token_hashes_depend_on_chunk_content_and_order():
    texts = [
        "a" * 8 + "b" * 8,
        "b" * 8 + "a" * 8,
        "a" * 8,
        "a" * 9,
        "a" * 8 + "\0",
        "a" * 99_999,
    ]
    assert len(set(words.tokenize_whitespace(pa.array(texts)).values)) == len(texts)


@given(TEXTS, st.integers(1, 5))
def test_shingle_set_sizes_and_overlaps_match_reference(texts, size):
    hashed = words.shingles(
        words.tokenize_whitespace(pa.array(texts, pa.string())), size
    )
    actual = [set(row.tolist()) for row in words.as_sets(hashed)]
    expected = [shingle_set(spaced_words(text), size) for text in texts]
    assert words.as_sets(hashed).lengths.tolist() == [
        len(shingles) for shingles in expected
    ]
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


def test_sentences_split_at_terminators_and_text_boundaries():
    sentences = words.split_sentences(
        pa.array(["One two... Three!\nfour", None, "?!", "five, six"]), [3]
    )
    assert sentences.of_word.tolist() == [0, 0, 1, 2, 3, 3]
    assert sentences.per_text.tolist() == [3, 0, 0, 1]


def test_iter_slices_preserves_texts_and_order():
    texts = ["a" * 200_000, None, "b" * 900_000, "", "c" * 100_000, "d"]
    batches = [batch.to_pylist() for batch in words.iter_slices(pa.array(texts))]
    assert len(batches) > 1 and sum(batches, []) == texts
