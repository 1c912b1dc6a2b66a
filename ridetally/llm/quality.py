"""Document quality classifier based on random-indexing word vectors.

Every word has a fixed, sparse, random index vector, and its word vector is the sum of its
neighbours' index vectors over the whole corpus (Sahlgren, 2005). This takes one unsupervised pass.
Documents are represented by the mean and standard deviation of their word vectors. A two-layer
network predicts quality from these features, and temperature scaling calibrates its probabilities.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ridetally.llm.arrays import count_pairs, weighted_rows
from ridetally.llm.batches import list_array, map_text, aggregate_counts
from ridetally.llm.training import (
    collect_at_most,
    hash_uniform,
    fit_temperature,
    calibration_mask,
    sample_labelled_docs,
    sigmoid,
)
from ridetally.llm.words import as_written, hash_words

# Words are hashed into a fixed number of vectors, so the table has the same size for any corpus.
VOCABULARY_BITS = 15
DIMENSION_BITS = 6
DIMENSIONS = 1 << DIMENSION_BITS
FEATURES = 2 * DIMENSIONS + 3
HIDDEN_UNITS = 32

_EPOCHS = 30
_MIN_STEPS = 600
_BATCH_SIZE = 128
_LEARNING_RATE = 0.01
_PRIOR_PRECISION = 8.0


@dataclass(frozen=True)
class Network:
    """An MLP with standardised inputs, one hidden ReLU layer and a single output."""

    centre: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, ...]

    def inputs(self, features: np.ndarray) -> np.ndarray:
        return (features - self.centre) / self.scale

    def logits(self, features: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        hidden = np.einsum("tf,fh->th", self.inputs(features), w1) + b1
        return (hidden.clip(min=0) * w2).sum(axis=1) + b2


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier with a fixed size of 8 MB."""

    vectors: np.ndarray
    network: Network
    temperature: float

    def predict(self, texts: Sequence[str]) -> tuple[np.ndarray]:
        return (
            sigmoid(
                self.network.logits(pool_word_vectors(self.vectors, texts))
                / self.temperature
            ),
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    *,
    max_examples: int = 20_000,
    seed: int = 0,
) -> QualityModel:
    """Fit word vectors on all documents and a classifier on at most ``max_examples`` of them.

    ``labels`` contains ``doc_id`` and the column named by ``label``, where values above 0 mark good
    documents. Null labels and labels with no matching document are ignored. A fifth of the examples
    is held out for temperature calibration. With no examples, every text scores 0.5.
    """
    vectors = word_vectors(docs)
    pooled = map_text(partial(_pooled_lists, vectors), "features array<float>", "text")
    examples = collect_at_most(
        sample_labelled_docs(docs, labels, label, max_examples),
        hash_uniform("doc_id", "text"),
        max_examples,
        features=pooled["features"],
        good=(col("label") > 0).cast("long"),
    )
    features = (
        examples["features"].combine_chunks().flatten().to_numpy().reshape(-1, FEATURES)
    )
    targets = examples["good"].to_numpy()
    holdout_mask = calibration_mask(len(features))
    network = _train(
        features[~holdout_mask], targets[~holdout_mask], np.random.default_rng(seed)
    )
    logits = np.outer(network.logits(features[holdout_mask]), [0, 1])
    return QualityModel(
        vectors, network, fit_temperature(logits, targets[holdout_mask])
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability that a document is good, based only on its full ``text``.

    Null text is treated as empty. Rows are scored independently, so null ids, duplicate rows and
    empty inputs pass through, and identical texts get the same score. An existing ``score`` column
    is replaced.
    """
    return docs.withColumn(
        "score", map_text(model.predict, "score double", "text")["score"]
    )


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Return a unit vector per hashed word. Words are case-sensitive and include symbol runs."""
    sums = aggregate_counts(docs, _add_contexts, DIMENSIONS << VOCABULARY_BITS).reshape(
        -1, DIMENSIONS
    )
    return (sums / np.linalg.norm(sums, axis=1, keepdims=True).clip(min=1)).astype(
        np.float32
    )


def pool_word_vectors(vectors: np.ndarray, texts: Sequence[str]) -> np.ndarray:
    """Return each text's word-vector mean and std, log length, lexical diversity and repetition."""
    text_ids, hashes = hash_words(texts, as_written)
    pair_text_ids, word_ids, counts = count_pairs(text_ids, _vector_index(hashes))
    moments = np.zeros((2, len(texts), DIMENSIONS))
    for index, weights, rows in weighted_rows(vectors, pair_text_ids, word_ids, counts):
        moments[:, index] = weights @ rows, weights @ (rows * rows)
    sizes = np.stack(
        [np.bincount(ids, minlength=len(texts)) for ids in (text_ids, pair_text_ids)],
        axis=1,
    )
    mean, mean_square = moments / sizes[:, :1].clip(min=1)
    std = np.sqrt((mean_square - mean**2).clip(min=0))
    log_len, log_unique = np.log1p(sizes).T
    repeat_text_ids = text_ids[1:][
        (hashes[1:] == hashes[:-1]) & (text_ids[1:] == text_ids[:-1])
    ]
    repetition = np.bincount(repeat_text_ids, minlength=len(texts)) / sizes[:, 0].clip(
        min=1
    )
    return np.column_stack(
        [mean, std, log_len, log_unique - log_len, repetition]
    ).astype(np.float32)


def _pooled_lists(vectors: np.ndarray, texts: Sequence[str]) -> tuple:
    return (
        list_array(
            np.full(len(texts), FEATURES), pool_word_vectors(vectors, texts).ravel()
        ),
    )


def _vector_index(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 64 - VOCABULARY_BITS).view(np.int64)


def _add_contexts(table: np.ndarray, texts: list[str]) -> None:
    """Accumulate the index vectors of each word's neighbours into ``table``.

    An index vector has a +1 and a -1 at positions derived from the neighbour's hash. Left and right
    neighbours use different hash bits.
    """
    text_ids, hashes = hash_words(texts, as_written)
    same_text = text_ids[1:] == text_ids[:-1]
    left = hashes[:-1][same_text]
    right = hashes[1:][same_text]
    for word_hashes, context_bits in (
        (left, right),
        (right, left >> 2 * DIMENSION_BITS),
    ):
        offsets = _vector_index(word_hashes) * DIMENSIONS
        context_bits = context_bits.view(np.int64)
        np.add.at(table, offsets + (context_bits & DIMENSIONS - 1), 1)
        np.add.at(
            table, offsets + (context_bits >> DIMENSION_BITS & DIMENSIONS - 1), -1
        )


def _train(
    features: np.ndarray, targets: np.ndarray, rng: np.random.Generator
) -> Network:
    """Minimise log loss with Adam. Weight decay acts as a prior that weakens with more examples."""
    n_examples = len(targets)
    w1 = rng.normal(0, FEATURES**-0.5, (FEATURES, HIDDEN_UNITS))
    b1 = np.zeros(HIDDEN_UNITS)
    w2 = np.zeros(HIDDEN_UNITS)
    b2 = np.zeros(1)
    params = (w1, b1, w2, b2)
    if not n_examples:
        return Network(np.zeros(FEATURES), np.ones(FEATURES), params)
    network = Network(
        features.mean(axis=0, dtype=float), features.std(axis=0) + 1e-3, params
    )
    inputs = network.inputs(features)
    weight_decay = _PRIOR_PRECISION / n_examples
    exp_avgs, exp_avg_sqs = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )
    steps = max(_EPOCHS * n_examples // _BATCH_SIZE, _MIN_STEPS)
    for step in range(1, steps + 1):
        batch = rng.integers(n_examples, size=_BATCH_SIZE)
        hidden = (inputs[batch] @ w1 + b1).clip(min=0)
        grad_logits = (sigmoid(hidden @ w2 + b2) - targets[batch]) / _BATCH_SIZE
        grad_hidden = np.outer(grad_logits, w2) * (hidden > 0)
        gradients = (
            inputs[batch].T @ grad_hidden + weight_decay * w1,
            grad_hidden.sum(axis=0),
            hidden.T @ grad_logits + weight_decay * w2,
            grad_logits.sum(),
        )
        lr = (
            _LEARNING_RATE
            * (1 - step / steps)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, exp_avg, exp_avg_sq, gradient in zip(
            params, exp_avgs, exp_avg_sqs, gradients
        ):
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.001 * (gradient**2 - exp_avg_sq)
            param -= lr * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)
    return network
