"""Tests for language ID: n-gram profiles and distances against the textbook algorithm, and held-out accuracy."""

import unicodedata
from collections import Counter

import pytest

from pitchwork.llm import jobs
from pitchwork.llm.language_id import identify_language, learn_profiles
from tests.llm.support import documents
from tests.support import assert_same_rows, read_raw_rows, records

SCHEMA = "lang string, text string"
TRAINING_ROWS = [
    ("en", "The weather is fine, and the children play in the garden."),
    ("en", "They think that this is the thing."),
    ("de", "Die Kinder spielen schön im Garten; das Wetter ist nicht schlecht."),
    ("hi", "बच्चे बगीचे में खेलते हैं"),
    ("zh", "孩子们在花园里玩 𠀀"),
]


def profile(texts, size):
    counts = Counter()
    for text in texts:
        letters = (
            c if unicodedata.category(c)[0] in "LM" else " " for c in text.lower()
        )
        for word in (f" {word} " for word in "".join(letters).split()):
            counts.update(
                word[i : i + n] for n in (1, 2, 3) for i in range(len(word) - n + 1)
            )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], ngram))[:size]


def nearest(text, profiles, size):
    if not any(map(str.isalpha, text or "")):
        return "und", 0.0
    text_profile = profile([text], size)
    distance, language = min(
        (
            sum(
                abs(ngrams.index(g) - rank) if g in ngrams else size
                for rank, g in enumerate(text_profile)
            ),
            name,
        )
        for name, ngrams in profiles.items()
    )
    return language, 1 - distance / (len(text_profile) * size)


def test_profiles_and_predictions_match_python_reference(spark):
    valid_rows = [*TRAINING_ROWS, TRAINING_ROWS[1], ("twin", TRAINING_ROWS[2][1])]
    invalid_rows = [(None, "no language"), ("en", None), ("xx", "12 + 3"), ("xx", "")]
    profiles = learn_profiles(
        documents(spark, valid_rows + invalid_rows, SCHEMA), profile_size=60
    )
    assert profiles == {
        name: profile([text for language, text in valid_rows if language == name], 60)
        for name, _ in valid_rows
    }

    long_text = TRAINING_ROWS[0][1] * 300 + TRAINING_ROWS[2][1] * 9_000
    texts = [
        None,
        "",
        "42 !",
        "\u0301",
        "a",
        "THE THING",
        "THE THING",
        "花园",
        "में",
        "ψ",
        long_text,
    ]
    docs_df = documents(spark, list(enumerate(texts))).withColumnRenamed(
        "size", "score"
    )
    predictions_df = identify_language(docs_df, profiles)
    assert predictions_df.columns == [*docs_df.columns, "lang_pred"]
    assert nearest(long_text, profiles, 60)[0] == "de"
    assert_same_rows(
        predictions_df.select("doc_id", "lang_pred", "score"),
        [(doc_id, *nearest(text, profiles, 60)) for doc_id, text in enumerate(texts)],
    )


def test_empty_tables(spark):
    assert learn_profiles(documents(spark, [], SCHEMA)) == {}
    undetermined_df = identify_language(documents(spark, TRAINING_ROWS[:1], SCHEMA), {})
    assert_same_rows(undetermined_df.select("lang_pred", "score"), [("und", 0.0)])
    assert identify_language(documents(spark, []), {"en": ["e"]}).collect() == []


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 3"):
        learn_profiles(documents(spark, TRAINING_ROWS, SCHEMA), max_languages=3)


def test_held_out_accuracy(spark, corpus_dir):
    true_labels = {
        row.doc_id: row.lang for row in read_raw_rows(corpus_dir, "documents")
    }
    predictions = records(jobs.document_languages(spark, corpus_dir))
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert len(predictions) == len(true_labels) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert 0.2 < len(is_correct) / len(predictions) < 0.3 and sum(
        is_correct
    ) >= 0.95 * len(is_correct)
