"""Document quality classifier based on a small byte-level convolutional network.

Each document is split into overlapping chunks that cover the full text. Learned filters are
convolved with each chunk's byte embeddings and max-pooled per chunk. A hidden layer maps the mean
and maximum of the chunk features, plus the document length, to a probability. The maximum detects
patterns present anywhere; the mean detects patterns missing from most chunks, as in a text that
repeats one word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from pitchwork.llm.training import Adam, Examples, sigmoid
from pitchwork.llm.words import RaggedArray, concat_ranges, iter_slices, utf8

CHUNK_BYTES, CHUNK_OVERLAP = 256, 16

_PADDING = 256
_EMBEDDING = 8
_WIDTH = 5
_FILTERS = 32
_HIDDEN = 32
_CHUNK_BATCH_SIZE = 16


@dataclass(frozen=True)
class ByteNetwork:
    """The network weights: a few thousand parameters, regardless of the training data."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, logit: float, rng: np.random.Generator) -> ByteNetwork:
        """Create a network with random filters that outputs the same `logit` for every text."""

        def sample_normal(std: float, *shape: int) -> np.ndarray:
            return rng.normal(0, std, shape).astype(np.float32)

        filter_size = _WIDTH * _EMBEDDING
        num_features = 2 * _FILTERS + 1
        return cls(
            embedding=sample_normal(0.3, _EMBEDDING, _PADDING + 1),
            filters=sample_normal(filter_size**-0.5, _FILTERS, filter_size),
            hidden=sample_normal(num_features**-0.5, num_features, _HIDDEN),
            hidden_bias=np.zeros(_HIDDEN, np.float32),
            output=np.zeros(_HIDDEN, np.float32),
            output_bias=np.full(1, logit, np.float32),
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        return sigmoid(
            np.concatenate(
                [ForwardPass(self, utf8(batch)).logits for batch in iter_slices(texts)]
            )
        )


def train_quality_model(
    examples: Examples, *, steps: int = 600, batch_size: int = 32, seed: int = 0
) -> ByteNetwork:
    """Train all layers, including the filters, on `examples` with cross-entropy loss.

    Batches use class-balanced sampling, and the prior log-odds are then added to the output bias.
    If either class is missing, the model predicts the smoothed rate of label 1 for every text, or
    0.5 if there are no examples.
    """
    rng = np.random.default_rng(seed)
    if not examples.has_both_labels:
        return ByteNetwork.untrained(examples.prior_logit, rng)
    network = ByteNetwork.untrained(0.0, rng)
    texts = utf8(examples.texts)
    labels = examples.labels
    sampling_probs = 0.5 / np.bincount(labels)[labels]
    optimiser = Adam(vars(network), rate=0.01, steps=steps)
    for batch in rng.choice(len(labels), (steps, batch_size), p=sampling_probs):
        optimiser.step(ForwardPass(network, texts.take(batch)).gradients(labels[batch]))
    network.output_bias[...] += examples.prior_logit
    return network


def score_quality(
    documents: DataFrame,
    model: ByteNetwork,
    *,
    threshold: float = 0.7,
    text_column: str = "text",
) -> DataFrame:
    """Add `score` (probability of good quality) and `predicted` (1 if score >= threshold, else 0).

    Each row is scored independently on its full text, without a shuffle. Null text is scored as
    empty, duplicate rows are kept, and existing `score` and `predicted` columns are overwritten.
    """
    scored = documents.withColumn("score", _probability(model, text_column))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_low_quality(
    documents: DataFrame,
    model: ByteNetwork,
    *,
    threshold: float = 0.7,
    text_column: str = "text",
) -> DataFrame:
    """Keep the rows for which `score_quality` would predict 1, leaving their columns unchanged."""
    return documents.where(_probability(model, text_column) >= threshold)


def _probability(model: ByteNetwork, text_column: str) -> Column:
    @arrow_udf("double")
    def predict_quality(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(texts))

    return predict_quality(text_column)


def chunk_starts(lengths: np.ndarray) -> RaggedArray:
    """Return the chunk start offsets for each text length. The last chunk ends with the text."""
    stride = CHUNK_BYTES - CHUNK_OVERLAP
    last_starts = np.maximum(lengths - CHUNK_BYTES, 0)
    counts = -(-last_starts // stride) + 1
    return RaggedArray.of_lengths(
        np.minimum(concat_ranges(0, counts) * stride, last_starts.repeat(counts)),
        counts,
    )


class ForwardPass:
    """A forward pass over a batch of texts, with activations cached for backpropagation."""

    def __init__(self, network: ByteNetwork, texts: RaggedArray):
        self._network, self._texts = network, texts
        chunks = chunk_starts(texts.lengths)
        self._text_of = chunks.row_numbers()
        self._counts = chunks.lengths[:, None]
        self._starts = texts.bounds[self._text_of] + chunks.values
        self._bytes = np.append(texts.values, np.uint16(_PADDING))

        self._pooled = np.empty((len(self._starts), _FILTERS), network.filters.dtype)
        self._peaks = np.empty(self._pooled.shape, np.int16)
        for batch_start in range(0, len(self._starts), _CHUNK_BATCH_SIZE):
            self._convolve(slice(batch_start, batch_start + _CHUNK_BATCH_SIZE))

        mean = (
            np.add.reduceat(self._pooled, chunks.bounds[:-1], dtype=np.float64)
            / self._counts
        )
        self._highest = np.maximum.reduceat(self._pooled, chunks.bounds[:-1])
        length_feature = np.log(CHUNK_BYTES / np.clip(texts.lengths, 1, CHUNK_BYTES))
        self._features = np.column_stack((mean, self._highest, length_feature))
        self._hidden = np.tanh(self._features @ network.hidden + network.hidden_bias)
        self.logits = self._hidden @ network.output + network.output_bias

    def gradients(self, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Return the gradients of the mean cross-entropy loss, keyed by parameter name."""
        network = self._network
        grad_logits = (sigmoid(self.logits) - labels) / len(labels)
        grad_hidden = np.outer(grad_logits, network.output) * (1 - self._hidden**2)
        grad_mean, grad_max = np.hsplit(grad_hidden @ network.hidden[:-1].T, 2)
        is_max = self._pooled == self._highest[self._text_of]
        tie_counts = np.add.reduceat(
            is_max, np.flatnonzero(np.diff(self._text_of, prepend=-1))
        )
        grad_pooled = (grad_mean / self._counts)[self._text_of]
        grad_pooled += (grad_max / tie_counts)[self._text_of] * is_max

        # Only bytes in a filter's argmax window contribute: sum by filter, offset and byte value.
        peak_symbols = self._symbols(
            slice(None), (self._peaks[..., None] + np.arange(_WIDTH))
        )
        bins = (
            np.arange(_FILTERS * _WIDTH).reshape(_FILTERS, _WIDTH) * (_PADDING + 1)
            + peak_symbols
        )
        grad_symbols = np.bincount(
            bins.ravel(), grad_pooled.repeat(_WIDTH), _FILTERS * _WIDTH * (_PADDING + 1)
        ).reshape(-1, _PADDING + 1)
        return {
            "embedding": network.filters.reshape(-1, _EMBEDDING).T @ grad_symbols,
            "filters": (grad_symbols @ network.embedding.T).reshape(
                network.filters.shape
            ),
            "hidden": self._features.T @ grad_hidden,
            "hidden_bias": grad_hidden.sum(axis=0),
            "output": self._hidden.T @ grad_logits,
            "output_bias": grad_logits.sum(keepdims=True),
        }

    def _convolve(self, chunks: slice) -> None:
        """Store each filter's maximum activation and its position for each of the given chunks.

        Each chunk uses its own small matrix product, so results are bitwise identical regardless
        of the other chunks in the batch or the thread count.
        """
        symbols = self._symbols(chunks, np.arange(CHUNK_BYTES).reshape(1, 1, -1))[:, 0]
        embedded = self._network.embedding.take(symbols, axis=1)
        num_windows = CHUNK_BYTES - _WIDTH + 1
        windows = np.concatenate(
            [embedded[..., offset : offset + num_windows] for offset in range(_WIDTH)]
        )
        activations = (self._network.filters @ windows.swapaxes(0, 1)).reshape(
            -1, num_windows
        )
        peaks = activations.argmax(axis=1)
        self._pooled[chunks] = activations[np.arange(len(peaks)), peaks].reshape(
            -1, _FILTERS
        )
        self._peaks[chunks] = peaks.reshape(-1, _FILTERS)

    def _symbols(self, chunks: slice, offsets: np.ndarray) -> np.ndarray:
        """Return the bytes at `offsets[chunk, :, :]` from each chunk start, padded past the text."""
        positions = self._starts[chunks, None, None] + offsets
        ends = self._texts.bounds[self._text_of[chunks] + 1, None, None]
        return self._bytes[np.where(positions < ends, positions, -1)]
