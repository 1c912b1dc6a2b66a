"""Fuzzy fingerprints using context-triggered piecewise hashing (Kornblum, 2006).

A rolling hash splits the text into pieces wherever it hits a trigger value. Each boundary depends
only on the few preceding bytes, so an edit changes only the pieces it touches. Each piece maps to
one signature character, and the edit distance between two signatures measures the similarity of
their texts. The fingerprint format is ``block size:signature:signature at twice the block size``.
"""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from ridetally.llm.arrays import splitmix64
from ridetally.llm.batches import map_text

WINDOW_BYTES = 7
TARGET_PIECES = 64
MIN_PIECES = 12
MAX_PIECES = 128
# Unrelated signatures share single characters by chance, but rarely a substring of this length.
COMMON_RUN = 4

_SYMBOLS = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"


def fingerprint(text: Column | str) -> Column:
    """Return the full text's fingerprint (up to about 270 characters). Null is treated as empty."""

    def fingerprint_batch(texts: list[str]) -> tuple[list[str]]:
        return ([compute_fingerprint(text.encode()) for text in texts],)

    return map_text(fingerprint_batch, "fingerprint string", text)["fingerprint"]


def likeness(left: Column | str, right: Column | str) -> Column:
    """Return the similarity of two fingerprints from 0 to 1, or null if either is null."""

    def compare_batch(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        pairs = zip(left_batch.to_pylist(), right_batch.to_pylist())
        return pa.array(
            [None if None in pair else fingerprint_similarity(*pair) for pair in pairs],
            pa.float64(),
        )

    return arrow_udf(compare_batch, "double")(left, right)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Add a ``fingerprint`` column computed from ``text``.

    Identical texts get the same fingerprint, and null is treated as empty. Rows are processed
    independently without a shuffle, so null ids, duplicate rows and empty DataFrames pass through.
    An existing ``fingerprint`` column is overwritten.
    """
    return docs.withColumn("fingerprint", fingerprint("text"))


def compare_revisions(docs: DataFrame, revised_text: Column | str) -> DataFrame:
    """Compare each document's stored ``fingerprint`` with that of its revised text.

    Adds ``revised_fingerprint`` and ``likeness``, its similarity to the stored fingerprint. Rows
    and existing columns are handled as in :func:`fingerprint_documents`.
    """
    return docs.withColumn("revised_fingerprint", fingerprint(revised_text)).withColumn(
        "likeness", likeness("fingerprint", "revised_fingerprint")
    )


def compute_fingerprint(data: bytes) -> str:
    """Compute the fingerprint of a byte string.

    The block size is derived from the length, then adjusted if it gives too few or too many pieces.
    """
    if not data:
        return "1::"
    padded = b"\xff" * 7 + data
    windows = np.ndarray(len(data), "<u8", padded, strides=1)
    rolling_hashes = splitmix64(~windows >> 8 * (8 - WINDOW_BYTES))
    level = ((len(data) - 1) // TARGET_PIECES).bit_length()
    while len(signature := _signature(rolling_hashes, level)) < MIN_PIECES and level:
        level -= 1
    while len(signature) > MAX_PIECES:
        level += 1
        signature = _signature(rolling_hashes, level)
    return f"{1 << level}:{signature}:{_signature(rolling_hashes, level + 1)}"


def fingerprint_similarity(left: str, right: str) -> float:
    """Return 1 for equal fingerprints, else the best similarity at a shared block size (0 if none)."""
    if left == right:
        return 1.0
    left_sigs = _parse_fingerprint(left)
    right_sigs = _parse_fingerprint(right)
    return max(
        (
            _signature_similarity(left_sigs[size], right_sigs[size])
            for size in left_sigs.keys() & right_sigs
        ),
        default=0.0,
    )


def edit_distance(left: str, right: str) -> int:
    """Return the edit distance using only insertions and deletions.

    Uses a bit-parallel algorithm that stores a row of the dynamic programming table in one integer.
    """
    position_masks: dict[str, int] = {}
    for i, symbol in enumerate(left):
        position_masks[symbol] = position_masks.get(symbol, 0) | 1 << i
    unmatched = full_mask = (1 << len(left)) - 1
    for symbol in right:
        matches = unmatched & position_masks.get(symbol, 0)
        unmatched = ((unmatched + matches) | (unmatched - matches)) & full_mask
    return len(right) - len(left) + 2 * unmatched.bit_count()


def _signature(rolling_hashes: np.ndarray, level: int) -> str:
    """Build a signature with one symbol per distinct piece of about ``2 ** level`` bytes."""
    boundaries = np.flatnonzero(rolling_hashes[:-1] < (1 << 64) - 1 >> level) + 1
    piece_hashes = np.add.reduceat(rolling_hashes, np.concatenate([[0], boundaries]))
    if len(piece_hashes) > MAX_PIECES:
        piece_hashes = piece_hashes[
            np.sort(np.unique(piece_hashes, return_index=True)[1])
        ]
    return "".join(
        [
            _SYMBOLS[piece_hash & 63]
            for piece_hash in dict.fromkeys(piece_hashes.tolist())
        ]
    )


def _parse_fingerprint(encoded: str) -> dict[int, str]:
    block_size, signature, coarse_signature = encoded.split(":")
    return {int(block_size): signature, 2 * int(block_size): coarse_signature}


def _signature_similarity(left: str, right: str) -> float:
    min_run = min(COMMON_RUN, max(len(left), len(right), 3) - 1)
    if not any(left[i : i + min_run] in right for i in range(len(left) - min_run + 1)):
        return 0.0
    return 1 - edit_distance(left, right) / (len(left) + len(right))
