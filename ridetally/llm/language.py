"""Language identification using averaged subword embeddings (Joulin et al., 2017).

Each text is represented by the mean embedding of its hashed letter n-grams and classified by a
linear softmax layer. Both are trained with stochastic gradient descent on a bounded sample. Every
text is then scored in full on the executors, without a shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    greatest,
    isnotnull,
    length,
    lit,
    make_valid_utf8,
    substring,
)

from ridetally.llm.arrays import count_pairs, weighted_rows
from ridetally.llm.batches import map_text
from ridetally.llm.training import (
    collect_at_most,
    hash_uniform,
    fit_temperature,
    calibration_mask,
    softmax,
)
from ridetally.llm.words import letters, iter_text_blocks
from ridetally.operators.joins import broadcast_if_small
from ridetally.workspace import stage

UNDETERMINED = "und"
MAX_SUBWORD_LENGTH = 4
BUCKET_BITS = 17
DIMENSIONS = 16
CONFIDENCE_FLOOR = 0.5

_EPOCHS = 8
_MIN_STEPS = 600
_BATCH_SIZE = 16
_LEARNING_RATE = 4.0


@dataclass(frozen=True)
class LanguageModel:
    """A fixed-size (9 MB) model. The last column of ``subwords`` flags subwords seen in training."""

    languages: tuple[str, ...]
    subwords: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0
    min_confidence: float = CONFIDENCE_FLOOR
    min_familiarity: float = 0.0

    def read(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's logits and coverage (the fraction of its subwords seen in training)."""
        totals = np.zeros((len(texts), DIMENSIONS + 1))
        counts = np.zeros(len(texts))
        for text_idx, bucket, count in _subword_counts(texts):
            for i, weights, embeddings in weighted_rows(
                self.subwords, text_idx, bucket, count
            ):
                totals[i] += weights @ embeddings
                counts[i] += weights.sum()
        means = totals / np.maximum(counts, 1)[:, None]
        return np.einsum("td,dl->tl", means[:, :-1], self.weights), means[:, -1]

    def predict(self, texts: Sequence[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Return the predicted language, its probability and a rejection flag for each text."""
        logits, coverage = self.read(texts)
        probabilities = softmax(logits / self.temperature)
        predictions = [
            self.languages[class_id] if any(map(str.isalpha, text)) else UNDETERMINED
            for text, class_id in zip(texts, probabilities.argmax(axis=1))
        ]
        score = probabilities.max(axis=1) * [
            lang != UNDETERMINED for lang in predictions
        ]
        return (
            predictions,
            score,
            (score < self.min_confidence) | (coverage < self.min_familiarity),
        )


def fit_language_model(
    docs: DataFrame,
    *,
    max_examples: int = 6000,
    excerpt_chars: int = 400,
    max_error: float = 0.01,
    max_rejected: float = 0.005,
    seed: int = 0,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text`` on at most ``max_examples`` documents.

    The sample is balanced across languages and uses one excerpt per document. Rows with no label
    or no letters are ignored. Without training data, the model predicts every text as undetermined.

    A fifth of the sample is held out to calibrate the temperature and the confidence threshold.
    The threshold keeps the error rate of accepted predictions within ``max_error``, provided the
    rejection rate does not exceed ``max_rejected``. Predictions with a probability below 0.5 are
    always rejected, as are texts with less than half the subword coverage of the held-out
    excerpts, such as those in an unknown script.
    """
    texts, labels = _sample_excerpts(docs, max_examples, excerpt_chars)
    languages, class_ids = np.unique(labels or [UNDETERMINED], return_inverse=True)
    class_ids = class_ids[: len(texts)]
    rng = np.random.default_rng(seed)
    is_holdout = calibration_mask(len(texts))
    is_holdout[np.unique(class_ids, return_index=True)[1]] = False
    texts = np.array(texts, dtype=object)
    subwords, weights = _train_sgd(
        texts[~is_holdout], class_ids[~is_holdout], len(languages), rng
    )
    model = LanguageModel(tuple(languages.tolist()), subwords, weights)
    if not is_holdout.any():
        return model
    return _calibrate(
        model, texts[is_holdout], class_ids[is_holdout], max_error, max_rejected, rng
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its calibrated probability ``score``, and ``rejected``.

    Only ``text`` is read. A text that is null or has no letters is labelled ``und``, scores 0 and
    is rejected. Rows are processed independently, so null ids, duplicate rows and empty DataFrames
    pass through. Ties go to the language that sorts first. Existing output columns are overwritten.
    """
    prediction = _prediction_column(model)
    return docs.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "rejected")}
    )


def drop_rejected(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Filter out the rows that :func:`identify_languages` rejects, leaving all columns unchanged."""
    return docs.filter(~_prediction_column(model)["rejected"])


def rejection_threshold(
    confidence: np.ndarray, is_wrong: np.ndarray, max_error: float, max_rejected: float
) -> float:
    """Return the lowest threshold (at least 0.5) that keeps the error rate within ``max_error``.

    If that requires a rejection rate above ``max_rejected``, the errors are high-confidence ones,
    for example from label noise. A higher threshold would only drop good texts, so it is not raised.
    """
    order = np.argsort(confidence, kind="stable")
    error_rates = np.cumsum(is_wrong[order][::-1])[::-1] / np.arange(len(order), 0, -1)
    valid_cutoffs = np.flatnonzero(
        error_rates[: int(max_rejected * len(order)) + 1] <= max_error
    )
    if not len(valid_cutoffs) or not valid_cutoffs[0]:
        return CONFIDENCE_FLOOR
    return max(
        CONFIDENCE_FLOOR,
        float(np.nextafter(confidence[order[valid_cutoffs[0] - 1]], 1)),
    )


def _prediction_column(model: LanguageModel) -> Column:
    return map_text(
        model.predict, "lang_pred string, score double, rejected boolean", "text"
    )


def _subword_counts(
    texts: Sequence[str],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (text index, hash bucket, count) arrays for the n-grams within words.

    The boundaries at the start and end of a word count as characters.
    """
    for block in iter_text_blocks(texts, letters):
        codes = block.codes.view(np.uint32)
        is_letter = block.codes != 0
        text_idx = block.owners(np.arange(len(codes) - 1))
        hashes = codes * np.uint32(0x9E3779B1)
        within_word = is_letter[:-1] | is_letter[1:]
        ngram_text_idx, buckets = [], []
        for size in range(2, MAX_SUBWORD_LENGTH + 1):
            hashes = (
                (hashes[:-1] ^ hashes[:-1] >> 15) + codes[size - 1 :] + np.uint32(size)
            )
            hashes *= np.uint32(0x85EBCA6B)
            starts = np.flatnonzero(within_word)
            ngram_text_idx.append(text_idx.take(starts))
            buckets.append(hashes.take(starts) >> 32 - BUCKET_BITS)
            within_word = within_word[:-1] & is_letter[size - 1 : -1]
        yield count_pairs(np.concatenate(ngram_text_idx), np.concatenate(buckets))


def _sample_excerpts(
    docs: DataFrame, max_examples: int, max_chars: int
) -> tuple[list[str], list[str]]:
    labelled = docs.select("doc_id", "text", "lang").filter(isnotnull("lang"))
    lang_counts = stage(labelled.groupBy("lang").count())
    sampled = labelled.join(broadcast_if_small(lang_counts), "lang").filter(
        hash_uniform("doc_id") * col("count") * lang_counts.count() < max_examples
    )
    start = 1 + (
        hash_uniform("text") * greatest(length("text") - max_chars, lit(0))
    ).cast("int")
    excerpt = make_valid_utf8(substring("text", start, max_chars))
    sort_key = hash_uniform("doc_id", "text", "lang")
    rows = collect_at_most(
        sampled, sort_key, max_examples, text=excerpt, lang=col("lang")
    ).to_pylist()
    rows = [row for row in rows if any(map(str.isalpha, row["text"] or ""))]
    return [row["text"] for row in rows], [row["lang"] for row in rows]


def _random_crop(texts: Sequence[str], rng: np.random.Generator) -> list[str]:
    """Crop each text to a random word span of log-uniform length, as short texts are the hardest."""
    crops = []
    for words in map(str.split, texts):
        size = round(len(words) ** rng.random())
        start = rng.integers(len(words) - size + 1)
        crops.append(" ".join(words[start : start + size]))
    return crops


def _train_sgd(
    texts: np.ndarray, class_ids: np.ndarray, n_classes: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Train subword embeddings and softmax weights using mini-batch SGD with learning rate decay."""
    subwords = np.zeros((1 << BUCKET_BITS, DIMENSIONS + 1), np.float32)
    weights = rng.normal(size=(DIMENSIONS, n_classes)).astype(np.float32)
    batches = []
    for start in range(0, len(texts), _BATCH_SIZE):
        batch_texts = texts[start : start + _BATCH_SIZE]
        count_chunks = _subword_counts([*batch_texts, *_random_crop(batch_texts, rng)])
        text_idx, bucket, count = map(np.concatenate, zip(*count_chunks))
        buckets, col_idx = np.unique(bucket, return_inverse=True)
        frequencies = (count / np.bincount(text_idx, count)[text_idx]).astype(
            np.float32
        )
        targets = np.tile(class_ids[start : start + _BATCH_SIZE], 2)
        batches.append(
            (
                buckets,
                (text_idx * len(buckets) + col_idx).astype(np.int32),
                frequencies,
                targets,
            )
        )
        subwords[buckets, -1] = 1
    n_steps = max(_EPOCHS * len(batches), _MIN_STEPS) if batches else 0
    for step, batch_idx in enumerate(rng.permutation(n_steps)):
        buckets, flat_idx, frequencies, targets = batches[batch_idx % len(batches)]
        features = np.zeros((len(targets), len(buckets)), np.float32)
        np.add.at(features.ravel(), flat_idx, frequencies)
        means = features @ subwords[buckets, :-1]
        error = softmax(means @ weights)
        error[np.arange(len(targets)), targets] -= 1
        error *= _LEARNING_RATE * (1 - step / n_steps) / len(targets)
        subwords[buckets, :-1] -= features.T @ (error @ weights.T)
        weights -= means.T @ error
    return subwords, weights


def _calibrate(
    model: LanguageModel,
    texts: np.ndarray,
    class_ids: np.ndarray,
    max_error: float,
    max_rejected: float,
    rng: np.random.Generator,
) -> LanguageModel:
    logits, coverage = model.read(texts)
    cropped_logits, _ = model.read(_random_crop(texts, rng))
    temperature = fit_temperature(
        np.vstack([logits, cropped_logits]), np.tile(class_ids, 2)
    )
    confidence = softmax(logits / temperature).max(axis=1)
    is_wrong = logits.argmax(axis=1) != class_ids
    return replace(
        model,
        temperature=temperature,
        min_confidence=rejection_threshold(
            confidence, is_wrong, max_error, max_rejected
        ),
        min_familiarity=float(np.quantile(coverage, max_rejected)) / 2,
    )
