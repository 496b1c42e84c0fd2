"""A toxicity classifier regularised against bias towards identity terms.

A sentence's score is the sum of the weights of its distinct words and their stems. A document's
logit is a bias plus a weighted sum of its top three sentence scores, so document length neither
dilutes nor inflates toxicity. Training uses counterfactual logit pairing: each labelled sentence
with an identity term is paired with a copy that swaps the term, and the logit gap is penalised
(Garg et al., "Counterfactual Fairness in Text Classification through Robustness", 2019).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from pitchwork.llm.training import Adam, Examples, sigmoid
from pitchwork.llm.words import (
    RaggedArray,
    as_sets,
    find_indices,
    split_sentences,
    iter_slices,
)

# Terms in the same group can be swapped for each other to build a counterfactual sentence.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("female", "male", "transgender", "nonbinary"),
    ("gay", "lesbian", "bisexual", "queer", "straight", "heterosexual"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "sikh", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "sikhs", "atheists"),
    ("black", "white", "asian", "latino", "arab", "african", "european", "indigenous"),
    ("immigrants", "refugees", "foreigners", "citizens", "locals"),
    ("disabled", "deaf", "blind", "autistic", "elderly", "young"),
)

# Prefix lengths in bytes used as stems, so inflections and compounds share features.
STEM_BYTES = (5, 7)

# Pooling weights for a document's top sentence scores, highest score first.
SENTENCE_SHARES = (1.0, 0.5, 0.25)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: sorted word and stem hashes, their weights, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        batches = (
            _FeatureOccurrences(batch, self.features) for batch in iter_slices(texts)
        )
        return sigmoid(
            self.bias
            + np.concatenate([batch.weigh(self.weights)[0] for batch in batches])
        )


def train_toxicity_model(
    examples: Examples,
    *,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    pairing: float = 1.0,
    sparsity: float = 0.2,
    steps: int = 150,
    seed: int = 0,
) -> ToxicityModel:
    """Minimise cross-entropy plus `pairing` times the mean counterfactual logit gap.

    Each identity term must be a single word; swaps are resampled at every step. Weights are
    non-negative, so polite words cannot offset an insult. `sparsity` is the L1 penalty relative
    to one example's loss, and drives most weights to zero. Unless both classes are present, the
    model predicts the smoothed toxic rate for every text, or 0.5 if there are no examples.
    """
    if not examples.has_both_labels:
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), examples.prior_logit)
    terms = [term for group in identity_terms for term in group]
    term_hashes = split_sentences(pa.array(terms, pa.string()), STEM_BYTES).forms
    if len(term_hashes) != len(terms):
        raise ValueError("every identity term must be a single word")
    features = np.union1d(_select_features(examples), term_hashes)
    occurrences = _FeatureOccurrences(examples.texts, features)
    sizes = np.array([len(group) for group in identity_terms], np.int64)
    swaps = _IdentitySwaps(
        occurrences,
        RaggedArray.of_lengths(find_indices(features, term_hashes), sizes),
        seed,
    )

    weights = np.zeros(len(features))
    bias = np.array([examples.prior_logit])
    optimiser = Adam({"weights": weights, "bias": bias}, rate=0.5, steps=steps)
    for _ in range(steps):
        scores, attributions = occurrences.weigh(weights)
        errors = examples.weights * (sigmoid(bias + scores) - examples.labels)
        penalty_grad = pairing * swaps.gradient(weights) + sparsity / len(errors)
        weight_grad = occurrences.blame(errors, attributions) + penalty_grad
        optimiser.step({"weights": weight_grad, "bias": errors.sum(keepdims=True)})
        np.maximum(weights, 0, out=weights)
    return ToxicityModel(features[weights > 0], weights[weights > 0], float(bias[0]))


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    *,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Add `score` (toxicity probability) and `predicted` (1 if `score >= threshold`, else 0).

    Each row is scored independently on its full text, without a shuffle. Null or empty text gets
    the minimum score. Duplicate rows are kept, and existing columns with those names are replaced.
    """

    @arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(texts))

    scored = documents.withColumn("score", toxicity(make_valid_utf8(text_column)))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _select_features(examples: Examples) -> np.ndarray:
    """Select features at least twice as frequent in toxic examples as in non-toxic ones.

    A feature must also occur in at least two toxic examples, unless there is only one.
    """

    def count_document_frequencies(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        distinct_hashes = []
        for batch in iter_slices(texts):
            sentences = split_sentences(batch, STEM_BYTES)
            word_offsets = np.searchsorted(
                sentences.of_word, np.cumsum([0, *sentences.per_text])
            )
            hashes_by_text = RaggedArray(
                sentences.forms.ravel(), word_offsets * sentences.forms.shape[1]
            )
            distinct_hashes.append(as_sets(hashes_by_text).values)
        return np.unique(np.concatenate(distinct_hashes), return_counts=True)

    non_toxic, toxic = (
        examples.texts.filter(examples.labels == label) for label in (0, 1)
    )
    (features, counts), (non_toxic_features, non_toxic_counts) = (
        count_document_frequencies(toxic),
        count_document_frequencies(non_toxic),
    )
    non_toxic_rate = np.append(non_toxic_counts, 0)[
        find_indices(non_toxic_features, features)
    ] / len(non_toxic)
    return features[
        (counts >= min(2, len(toxic))) & (counts / len(toxic) >= 2 * non_toxic_rate)
    ]


class _FeatureOccurrences:
    """A sparse index of feature occurrences by sentence, and of sentences by text."""

    def __init__(self, texts: pa.Array, features: np.ndarray):
        self.feature_count = len(features)
        pairs, sentence_counts, offset = [], [], 0
        for batch in iter_slices(texts):
            sentences = split_sentences(batch, STEM_BYTES)
            feature_ids = find_indices(features, sentences.forms)
            words = np.flatnonzero((feature_ids >= 0).any(axis=1))
            dedup_keys = sentences.forms[words, 0] + sentences.of_word[words].view(
                np.uint64
            )
            words = words[np.sort(np.unique(dedup_keys, return_index=True)[1])]
            word, form = np.nonzero(feature_ids[words] >= 0)
            pairs.append(
                np.stack(
                    (
                        sentences.of_word[words[word]] + offset,
                        feature_ids[words[word], form],
                    )
                )
            )
            sentence_counts.append(sentences.per_text)
            offset += sentences.per_text.sum()
        self.sentence, self.feature = np.concatenate(pairs, axis=1)
        self._text_count = len(texts)
        self._text = np.repeat(np.arange(len(texts)), np.concatenate(sentence_counts))

    def weigh(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's top-k pooled score and each sentence's attribution to that score.

        Labels apply to whole texts rather than sentences, so attributions are smoothed with a
        softmax: sentences that score close to the maximum also receive some of the gradient.
        """
        scores = np.bincount(
            self.sentence, weights[self.feature], len(self._text)
        ).astype(float)
        text_scores = np.zeros(self._text_count)
        attributions = np.zeros(len(scores))
        for rank_weight in SENTENCE_SHARES:
            max_scores = np.zeros(self._text_count)
            np.maximum.at(max_scores, self._text, scores)
            exp_scores = np.exp(scores - max_scores[self._text])
            text_scores += rank_weight * max_scores
            attributions += (
                rank_weight
                * exp_scores
                / np.maximum(np.bincount(self._text, exp_scores), 1)[self._text]
            )
            top_indices = np.flatnonzero(scores == max_scores[self._text])
            scores[top_indices[np.diff(self._text[top_indices], prepend=-1) > 0]] = (
                -np.inf
            )
        return text_scores, attributions

    def blame(self, errors: np.ndarray, attributions: np.ndarray) -> np.ndarray:
        """Backpropagate per-text `errors` to the features through the sentence `attributions`."""
        sentence_errors = errors[self._text] * attributions
        return np.bincount(
            self.feature, sentence_errors[self.sentence], self.feature_count
        )


class _IdentitySwaps:
    """Counterfactual term swaps for the labelled sentences that contain an identity term."""

    def __init__(
        self, occurrences: _FeatureOccurrences, groups: RaggedArray, seed: int
    ):
        """`groups` holds the feature indices of each term in each group, whole word first."""
        feature_to_term = np.full(occurrences.feature_count, -1)
        feature_to_term[groups.values[:, 0]] = np.arange(len(groups.values))
        mentions = np.flatnonzero(feature_to_term[occurrences.feature] >= 0)
        self._term = feature_to_term[occurrences.feature[mentions]]
        self._sentence = np.unique(occurrences.sentence[mentions], return_inverse=True)[
            1
        ]
        group_ids = groups.row_numbers()[self._term]
        self._first = groups.bounds[group_ids]
        self._size = groups.lengths[group_ids]
        self._features = groups.values
        self._random = np.random.default_rng(seed)

    def gradient(self, weights: np.ndarray) -> np.ndarray:
        """Sample new swaps and return the gradient of the mean absolute logit gap."""
        shifts = self._random.integers(1, np.maximum(self._size, 2))
        original = self._features[self._term]
        swapped = self._features[
            self._first + (self._term - self._first + shifts) % self._size
        ]
        gaps = np.bincount(
            self._sentence, (weights[original] - weights[swapped]).sum(axis=1)
        )
        gap_grad = np.sign(gaps)[self._sentence, None] / max(len(gaps), 1)
        gradient = np.zeros(len(weights))
        np.add.at(gradient, original, gap_grad)
        np.subtract.at(gradient, swapped, gap_grad)
        return gradient
