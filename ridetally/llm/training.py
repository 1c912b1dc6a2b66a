"""Shared training utilities for the small models: bounded sampling and calibration."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, shiftrightunsigned, xxhash64

from ridetally.workspace import stage

_TEMPERATURES = np.geomspace(0.05, 20, 121)


def hash_uniform(*keys: Column | str) -> Column:
    """Hash the keys to a deterministic pseudo-random value in [0, 1)."""
    return shiftrightunsigned(xxhash64(*keys), 11) / float(1 << 53)


def sample(df: DataFrame, key: str, size: int) -> DataFrame:
    """Sample about ``size`` rows uniformly by hashing ``key``, or all rows if there are fewer."""
    return df.filter(hash_uniform(key) * df.count() < size)


def collect_at_most(
    df: DataFrame, sort_key: Column, max_rows: int, **columns: Column
) -> pa.Table:
    """Compute ``columns`` on the executors and collect up to ``max_rows`` in deterministic order."""
    aliased_cols = [column.alias(name) for name, column in columns.items()]
    return (
        df.select(sort_key.alias("order"), *aliased_cols)
        .orderBy("order")
        .limit(max_rows)
        .toArrow()
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_docs: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for up to ``max_docs`` ids, without shuffling text.

    Null ids and labels are ignored. If an id has several labels, the highest is used.
    """
    valid_labels = labels.dropna(subset=["doc_id", label_col])
    sampled_labels = (
        sample(valid_labels, "doc_id", max_docs)
        .groupBy("doc_id")
        .agg(F.max(label_col).alias("label"))
    )
    sampled_labels = stage(
        sampled_labels.orderBy(hash_uniform("doc_id")).limit(max_docs)
    )
    return docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")


def calibration_mask(num_examples: int) -> np.ndarray:
    """Return a mask that holds out every fifth example from training, for calibration."""
    return np.arange(num_examples) % 5 == 4


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the softmax temperature that minimises cross-entropy, or 1 if there are no examples.

    Targets use Laplace smoothing so that a small sample with no misclassifications does not make
    the model overconfident.
    """
    num_examples, num_classes = logits.shape
    if not num_examples:
        return 1.0
    targets = (np.eye(num_classes)[labels] * num_examples + 1) / (
        num_examples + num_classes
    )
    losses = [
        -np.sum(targets * np.log(softmax(logits.astype(float) / temperature) + 1e-300))
        for temperature in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])
