"""Toxicity severity scoring using ordinal regression on word and stem features.

Each binary feature indicates that a word or stem occurs at least once, twice or three times.
Weights are non-negative, so an insult contributes equally in long and short texts, and adding
non-toxic text cannot lower the score.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ridetally.llm.arrays import count_pairs, expand_ranges
from ridetally.llm.batches import list_array, map_text, aggregate_counts
from ridetally.llm.ordinal import (
    SparseExamples,
    exceedance_probabilities,
    fit_cumulative_link,
)
from ridetally.llm.training import collect_at_most, hash_uniform, sample_labelled_docs
from ridetally.llm.words import letters_and_digits, iter_text_blocks
from ridetally.workspace import temporary_stage

# Word prefixes of these lengths serve as stems, matching inflections and compounds.
STEM_LENGTHS = range(3, 8)
MAX_TERM_OCCURRENCES = 3
# Toxic terms tend to co-occur, so a plain fit underestimates their individual weights. To compensate,
# each example is augmented with copies that keep a random subset of its features (feature dropout).
DROPOUT_COPIES = 3
DROPOUT_KEEP_PROB = 0.7

# Terms and features are 32-bit hashes. The high bits give the bucket used for feature selection.
_BUCKET_SHIFT = 11
_NUM_BUCKETS = 1 << 32 - _BUCKET_SHIFT
_MIN_Z_SCORE = 4.0


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted ``features`` with their ``weights``, and the thresholds between ``grades``."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    def predict(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the expected grade and the median grade of each text."""
        text_idx, feature_hashes = _features(texts, self.features >> _BUCKET_SHIFT)
        col_idx = np.searchsorted(self.features, feature_hashes).clip(
            max=len(self.features) - 1
        )
        weights = self.weights[col_idx] * (self.features[col_idx] == feature_hashes)
        exceedance = exceedance_probabilities(
            np.bincount(text_idx, weights, len(texts)), self.thresholds
        )
        expected = self.grades[0] + (exceedance * np.diff(self.grades)).sum(axis=1)
        return expected, self.grades[(exceedance >= 0.5).sum(axis=1)]


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    grade_col: str = "toxic",
    *,
    max_examples: int = 30_000,
    max_terms: int = 2000,
    penalty: float = 0.05,
) -> ToxicityModel:
    """Fit a model to the integer ``grade_col`` of ``labels`` on at most ``max_examples`` documents.

    A small number of grades is supported, with 0 meaning non-toxic. Null grades and labels with no
    matching document are ignored. With a single grade the model always predicts it; with none, 0.

    The executors first test all hashed features for association with the higher grades, which also
    detects words that are toxic only when repeated. Only the top ``max_terms`` are used in the
    regression, and no text is collected to the driver.
    """
    with temporary_stage(
        sample_labelled_docs(docs, labels, grade_col, max_examples)
    ) as sample:
        extract_features = partial(
            _feature_lists, _select_top_buckets(sample, max_terms)
        )
        examples = collect_at_most(
            sample,
            hash_uniform("doc_id", "text"),
            max_examples,
            features=map_text(extract_features, "features array<long>", "text")[
                "features"
            ],
            grade=col("label").cast("int"),
        )
    feature_lists = examples["features"].combine_chunks()
    features, col_idx = np.unique(
        feature_lists.flatten().to_numpy(), return_inverse=True
    )
    grades, ranks = np.unique(examples["grade"].to_numpy(), return_inverse=True)
    row_idx = pc.list_parent_indices(feature_lists).to_numpy()
    augmented = _augment_with_dropout(SparseExamples(row_idx, col_idx, ranks))
    weights, thresholds = fit_cumulative_link(augmented, penalty * (1 + DROPOUT_COPIES))
    grades = grades if len(grades) else np.zeros(1, np.int32)
    return ToxicityModel(
        features[weights > 0], weights[weights > 0], thresholds, grades
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add the expected ``severity`` and the median ``grade``, based only on the full ``text``.

    Null and empty texts get the model's minimum severity, and ties resolve to the higher grade.
    Rows are scored independently, so null ids, duplicate rows and empty tables pass through.
    Existing columns with the same names are overwritten.
    """
    prediction = map_text(model.predict, "severity double, grade int", "text")
    return docs.withColumns({name: prediction[name] for name in ("severity", "grade")})


def _augment_with_dropout(examples: SparseExamples) -> SparseExamples:
    row_idx, col_idx, ranks = examples
    keep_mask = (
        np.random.default_rng(0).random((1 + DROPOUT_COPIES, len(row_idx)))
        < DROPOUT_KEEP_PROB
    )
    keep_mask[0] = True
    copy_idx, entry_idx = np.nonzero(keep_mask)
    return SparseExamples(
        copy_idx * len(ranks) + row_idx[entry_idx],
        col_idx[entry_idx],
        np.tile(ranks, len(keep_mask)),
    )


def _features(texts: Sequence[str], cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the text indices and features for the hash buckets in ``cells``, ordered by text."""
    term_buckets = cells[:, None] ^ np.arange(MAX_TERM_OCCURRENCES)
    text_idx, features = _occurrence_features(
        *_term_counts(texts, _bucket_mask(term_buckets))
    )
    selected = _bucket_mask(cells)[features >> _BUCKET_SHIFT]
    return text_idx[selected], features[selected]


def _occurrence_features(
    text_idx: np.ndarray, terms: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Expand capped term counts into one feature per occurrence, each in a separate bucket."""
    pair_idx, occurrence = expand_ranges(
        np.zeros_like(counts), counts.clip(max=MAX_TERM_OCCURRENCES)
    )
    return text_idx[pair_idx], terms[pair_idx] ^ occurrence << _BUCKET_SHIFT


def _term_counts(
    texts: Sequence[str], cells: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """Return text index, hash and count per word or stem. ``cells`` is an optional bucket mask."""
    text_indices = [np.empty(0, np.int32)]
    terms = [np.empty(0, np.int64)]
    for block in iter_text_blocks(texts, letters_and_digits):
        starts, ends = block.word_spans()
        words_to_stem = [
            np.flatnonzero(ends - starts > length) for length in STEM_LENGTHS
        ]
        word_idx = np.concatenate([np.arange(len(starts)), *words_to_stem])
        stem_ends = [
            starts[words] + length for words, length in zip(words_to_stem, STEM_LENGTHS)
        ]
        hashes = (
            block.hashes(starts[word_idx], np.concatenate([ends, *stem_ends])) >> 32
        ).view(np.int64)
        selected = (
            slice(None)
            if cells is None
            else np.flatnonzero(cells[hashes >> _BUCKET_SHIFT])
        )
        text_indices.append(block.owners(starts)[word_idx[selected]])
        terms.append(hashes[selected])
    return count_pairs(np.concatenate(text_indices), np.concatenate(terms))


def _feature_lists(cells: np.ndarray, texts: Sequence[str]) -> tuple:
    text_idx, features = _features(texts, cells)
    return (list_array(np.bincount(text_idx, minlength=len(texts)), features),)


def _bucket_mask(cells: np.ndarray) -> np.ndarray:
    mask = np.zeros(_NUM_BUCKETS, bool)
    mask[cells] = True
    return mask


def _select_top_buckets(sample: DataFrame, limit: int) -> np.ndarray:
    """Select the hash buckets most significantly overrepresented above any grade threshold.

    Buckets are ranked by likelihood ratio, expressed as a z-score. A normal approximation would
    give false positives on rare terms, and long non-toxic texts contain many of those.
    """

    def update_counts(bucket_counts: np.ndarray, texts: list[str]) -> None:
        np.add.at(
            bucket_counts,
            _occurrence_features(*_term_counts(texts))[1] >> _BUCKET_SHIFT,
            1,
        )

    class_sizes = dict(sorted(sample.groupBy("label").count().collect(), reverse=True))
    if len(class_sizes) < 2:
        return np.empty(0, np.int64)
    counts_by_grade = [
        aggregate_counts(
            sample.filter(col("label") == grade), update_counts, _NUM_BUCKETS
        )
        for grade in class_sizes
    ]
    *counts_above, support = np.cumsum(counts_by_grade, axis=0, dtype=np.float32)
    buckets = np.flatnonzero(support > 1)
    support = support[buckets]
    z_scores = np.zeros(len(buckets))
    for counts, num_docs in zip(counts_above, accumulate(class_sizes.values())):
        base_rate = num_docs / sum(class_sizes.values())
        observed = np.stack([counts[buckets], support - counts[buckets]])
        expected = np.outer([base_rate, 1 - base_rate], support)
        log_ratio = (observed * np.log(observed.clip(min=1) / expected)).sum(axis=0) * (
            observed[0] > expected[0]
        )
        z_scores = np.maximum(z_scores, np.sqrt(2 * log_ratio.clip(min=0)))
    significant = np.flatnonzero(z_scores >= _MIN_Z_SCORE)
    return buckets[
        significant[np.argsort(-z_scores[significant], kind="stable")[:limit]]
    ]
