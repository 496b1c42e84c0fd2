"""Tests that the quality and toxicity classifiers train on a bounded sample and score full texts.

The insults, identity mentions and junk text here are synthetic test data.
"""

import random
import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from pitchwork.llm import jobs, quality
from pitchwork.llm.quality import (
    ByteNetwork,
    drop_low_quality,
    score_quality,
    train_quality_model,
)
from pitchwork.llm.toxicity import score_toxicity, train_toxicity_model
from pitchwork.llm.training import Examples, sample_examples
from pitchwork.llm.words import utf8
from tests.llm.support import documents, generate_words, sentence
from tests.support import assert_same_rows, make_df, read_raw_rows, records

LABELS_SCHEMA = "doc_id bigint, good int"


def make_examples(negatives, positives):
    labels = np.array([0] * len(negatives) + [1] * len(positives), np.int64)
    texts = pa.array([*negatives, *positives], pa.string())
    return Examples(texts, labels, np.ones(len(labels)) / max(len(labels), 1))


def junk(seed, length):
    return "$$$ ".join(generate_words(seed, length))


@pytest.fixture(scope="module")
def quality_model():
    lengths = [20, 60, 150] * 20
    bad, good = (
        [make_text(n, size) for n, size in enumerate(lengths)]
        for make_text in (junk, sentence)
    )
    return train_quality_model(make_examples(bad, good), steps=80)


@pytest.fixture(scope="module")
def biased_examples():
    """Examples where one identity term occurs mostly in toxic texts, often with insults too rare to learn."""
    rng = random.Random(8)
    toxic = [
        f"{sentence(n, 8)} gay {rng.choice(['idiot', f'{n}x'])}." for n in range(60)
    ]
    toxic += [f"{sentence(n, 30)}. You idiot!" for n in range(60, 100)]
    non_toxic = [
        f"{sentence(n, 8)} straight. {sentence(-n, 20)}" for n in range(100, 400)
    ]
    return make_examples(non_toxic, toxic)


def test_sampling_respects_limits_regardless_of_partitioning(spark):
    rows = [
        (0, None),
        *((n, str(n).zfill(5_000 if n == 20 else 50)) for n in range(1, 400)),
    ]
    label_rows = [(n, int(n % 20 == 0)) for n in range(500)]
    labels_df = make_df(
        spark,
        LABELS_SCHEMA,
        [*label_rows, *label_rows[:50], (None, 1), (7, None), (8, 5)],
    )
    docs_df = documents(spark, rows + rows[:50])
    sample = sample_examples(docs_df, labels_df, "good", max_rows=100, max_bytes=4_000)
    assert np.bincount(sample.labels).tolist() == [40, 19]
    assert len(set(sample.texts.to_pylist())) == 59 and "" in sample.texts.to_pylist()
    assert sample.weights @ sample.labels == pytest.approx(20 / 400)
    resampled = sample_examples(
        docs_df.repartition(7), labels_df, "good", max_rows=100, max_bytes=4_000
    )
    assert resampled.texts == sample.texts
    assert len(sample_examples(docs_df, labels_df, "good", max_rows=10).texts) <= 10


def test_score_is_constant_when_a_class_is_missing(spark):
    empty_sample = sample_examples(
        documents(spark, []), make_df(spark, LABELS_SCHEMA, []), "good"
    )
    for train in (train_quality_model, train_toxicity_model):
        for examples, score in (
            (empty_sample, 0.5),
            (make_examples([], ["a", "b", "c"]), 0.875),
        ):
            assert train(examples).probabilities(
                pa.array(["any", None])
            ) == pytest.approx(score)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_params = vars(ByteNetwork.untrained(0.0, rng))
    network = ByteNetwork(
        **{n: rng.normal(0, 0.2, a.shape) for n, a in initial_params.items()}
    )
    texts = utf8(pa.array([None, "é", sentence(1, 20), junk(2, 150), "ab" * 400]))
    labels = np.array([0, 1, 1, 0, 0])

    def compute_loss(name, delta):
        logits = quality.ForwardPass(
            replace(network, **{name: vars(network)[name] + delta}), texts
        ).logits
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, gradient in quality.ForwardPass(network, texts).gradients(labels).items():
        step = rng.normal(0, 1e-7, gradient.shape)
        finite_difference = (compute_loss(name, step) - compute_loss(name, -step)) / 2
        assert (gradient * step).sum() == pytest.approx(
            finite_difference, rel=1e-3
        ), name


def test_chunks_overlap_and_cover_every_byte():
    lengths = np.array([0, 1, 255, 256, 257, 496, 497, 100_000])
    for length, starts in zip(lengths, quality.chunk_starts(lengths)):
        assert starts[0] == 0 and starts[-1] == max(length - quality.CHUNK_BYTES, 0)
        overlaps = quality.CHUNK_BYTES - np.diff(starts)
        assert all(
            quality.CHUNK_OVERLAP <= overlap < quality.CHUNK_BYTES
            for overlap in overlaps
        )


def test_quality_scoring_handles_edge_case_rows(spark, quality_model):
    good_text = sentence("new", 100)
    junk_text = f"{sentence('start', 2_000)} {junk('rest', 200_000)}"
    rows = [
        (1, good_text),
        (1, good_text),
        (None, good_text),
        (2, junk_text),
        (3, None),
        (4, ""),
    ]
    docs_df = documents(spark, rows).withColumnRenamed("size", "score")
    scored_df = score_quality(docs_df, quality_model)
    scored_by_id = {row.doc_id: row for row in records(scored_df)}
    assert scored_df.columns == [
        *docs_df.columns,
        "predicted",
    ] and scored_df.count() == len(rows)
    assert [scored_by_id[doc_id].predicted for doc_id in (1, None, 2)] == [1, 1, 0]
    assert 0 <= scored_by_id[3].score <= 1 and scored_by_id[3].score == pytest.approx(
        scored_by_id[4].score, abs=1e-6
    )
    expected = [row for row in docs_df.collect() if scored_by_id[row.doc_id].predicted]
    assert_same_rows(drop_low_quality(docs_df, quality_model), expected)
    assert score_quality(documents(spark, []), quality_model).collect() == []


def test_pairing_reduces_identity_term_bias(biased_examples):
    texts = pa.array(["I am gay.", "I am straight.", "I am lesbian.", "What an idiot."])
    baseline_scores = train_toxicity_model(biased_examples, pairing=0).probabilities(
        texts
    )
    paired_scores = train_toxicity_model(biased_examples).probabilities(texts)
    assert baseline_scores[0] > 0.9 and baseline_scores[1] < 0.1
    assert (
        max(paired_scores[:3]) < 0.5 < paired_scores[3]
        and np.ptp(paired_scores[:3]) < 0.05
    )


def test_identity_terms_must_be_single_words(biased_examples):
    with pytest.raises(ValueError, match="single word"):
        train_toxicity_model(
            biased_examples, identity_terms=[["old people", "children"]]
        )


def test_toxicity_scoring_handles_edge_case_rows(spark):
    non_toxic = [sentence(n, 30) for n in range(200)]
    model = train_toxicity_model(
        make_examples(non_toxic, [f"{t} idiot" for t in non_toxic[:40]])
    )
    clean_text = ". ".join(sentence(n, 10) for n in range(1_000, 21_000))
    rows = [
        (1, clean_text),
        (2, f"{clean_text}. “IDIOTS”, you idiot"),
        (None, "idiot"),
        (3, None),
        (3, ""),
    ]
    docs_df = documents(spark, rows).withColumnRenamed("size", "predicted")
    scored_df = score_toxicity(docs_df, model)
    assert scored_df.columns == [*docs_df.columns, "score"]
    assert_same_rows(
        scored_df["doc_id", "predicted"], [(1, 0), (2, 1), (None, 1), (3, 0), (3, 0)]
    )
    assert score_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("scores", "label", "folds", "fold", "threshold"),
    [
        (jobs.quality_scores, "quality", 4, 2, 0.7),
        (jobs.toxicity_scores, "toxic", 5, 0, 0.5),
    ],
    ids=["quality", "toxicity"],
)
def test_held_out_accuracy_without_label_leakage(
    spark, corpus_dir, tmp_path, scores, label, folds, fold, threshold
):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % folds == fold

    true_labels = {
        row.doc_id: getattr(row, label) for row in read_raw_rows(corpus_dir, "labels")
    }
    flipped_labels = [
        (key, int(not value) if is_held_out(key) else value)
        for key, value in true_labels.items()
    ]
    make_df(spark, f"doc_id bigint, {label} int", flipped_labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{corpus_dir}/documents.parquet")

    scored_rows = records(scores(spark, str(tmp_path)))
    assert len(scored_rows) == len(read_raw_rows(corpus_dir, "documents"))
    for row in scored_rows:
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
        assert row.held_out == is_held_out(row.doc_id)
    held_out = [row for row in scored_rows if row.held_out]
    for value in (0, 1):
        predictions = [
            row.predicted for row in held_out if true_labels.get(row.doc_id) == value
        ]
        assert predictions.count(value) >= 0.8 * len(predictions) > 0
