"""Near-duplicate detection using SimHash and exact Hamming search by multi-index hashing.

Fingerprints that differ in at most ``d`` bits differ in at most ``d // m`` bits in one of their
``m`` segments (Norouzi et al., 2012). Each segment is indexed separately, every fingerprint probes
a small Hamming ball around each of its segments, and candidates are verified on all 64 bits.
"""

import re
from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from ridetally.llm.batches import map_text
from ridetally.llm.buckets import BLOCK_ROWS, Rows, compare_in_tiles, iter_range_pairs
from ridetally.llm.components import component_roots, union_sets
from ridetally.llm.corpus import text_hash, unique_column_name
from ridetally.llm.decisions import with_decisions
from ridetally.operators.joins import broadcast_if_small
from ridetally.workspace import stage, stage_with_cleanup

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
HASH_SEED = 42
_BYTES_PER_CHUNK = 1 << 18
_SPACE = re.compile(rb"\s")


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return a text's 64-bit SimHash as a long, or zero if the text is null or has no words.

    Words are split on ASCII whitespace, and A to Z are lowercased. A bit is set if it is set in the
    XXH64 of more than half the shingles. A text shorter than a shingle counts as a single shingle.
    """

    def compute_fingerprints(texts: list[str]) -> tuple[np.ndarray]:
        majority = np.array(
            [_bit_margins(text.encode(), shingle_words) > 0 for text in texts]
        )
        return (np.packbits(majority, axis=1).view(np.int64).ravel(),)

    return map_text(compute_fingerprints, "fingerprint long", text)["fingerprint"]


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size`` for each row.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, and each
    connected component is identified by its smallest id. Null and empty texts have fingerprint zero
    and are linked as usual. Rows with null or duplicate ids are grouped by their text, and a
    component with only null ids has a null ``component_id``. Other columns are ignored, and empty
    input returns no rows.
    """
    groups = _assign_components(docs, shingle_words, max_distance)
    return groups.select("row.doc_id", "fingerprint", "component_id", "component_size")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep one row, with all its columns, per group from :func:`near_duplicate_groups`.

    The row with the smallest id is kept, with nulls ordered last. Exact duplicates are also removed.
    """
    is_first = unique_column_name(docs, "is_first")

    def find_duplicate_rows() -> DataFrame:
        return (
            _assign_components(docs, shingle_words, max_distance)
            .filter("component_size > 1")
            .groupBy("row", (col("row") == col("first_row")).alias("is_first"))
            .count()
            .filter("NOT is_first OR count > 1")
            .drop("count")
        )

    duplicates = stage_with_cleanup(docs.sparkSession, find_duplicate_rows)
    flagged = with_decisions(docs, _row_identity(), duplicates, is_first)
    deduped = flagged.filter(isnull(is_first))
    if duplicates.filter("is_first").count():
        deduped = deduped.union(
            flagged.filter(col(is_first)).dropDuplicates(["doc_id", "text"])
        )
    return deduped.drop(is_first)


def spanning_links(
    fingerprints: DataFrame,
    max_distance: int = MAX_HAMMING_DISTANCE,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``fingerprint`` edges with the same connected components as the near-duplicate graph.

    Fingerprints are deduplicated first, and each task reduces its matching pairs to one edge per
    fingerprint, so large duplicate groups do not produce a quadratic number of edges.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("The distance must be from 0 to 63 bits.")
    lookups = _multi_probe_keys(
        fingerprints.select("fingerprint").distinct(), max_distance
    )
    verify = partial(_verified_links, max_distance)
    salt = xxhash64("fingerprint")
    return compare_in_tiles(
        lookups, salt, verify, "fingerprint long, linked long", block_rows
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    fingerprints = stage(docs.select(_row_identity().alias("row"), fingerprint))
    roots = component_roots(spanning_links(fingerprints, max_distance)).toDF(
        "fingerprint", "root"
    )
    members = stage(
        fingerprints.join(broadcast_if_small(roots), "fingerprint", "left").withColumn(
            "root", coalesce("root", "fingerprint")
        )
    )
    groups = members.groupBy("root").agg(
        F.min("row").alias("first_row"), count("*").alias("size")
    )
    return members.join(
        broadcast_if_small(groups.filter("size > 1")), "root", "left"
    ).withColumns(
        {
            "component_id": coalesce("first_row", "row")["doc_id"],
            "component_size": coalesce("size", lit(1)),
        }
    )


def _row_identity() -> Column:
    return struct(
        isnull("doc_id").alias("unnamed"), "doc_id", text_hash().alias("text_hash")
    )


def _multi_probe_keys(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Emit an index entry for each fingerprint segment and probe keys for its Hamming ball.

    Segments are as wide as a search radius of one allows, since wider segments give sparser tables.
    When two segment values differ, only the larger probes for the smaller, which halves the lookups.
    """
    n_segments = max(2, max_distance // 2 + 1)
    width = 64 // n_segments
    radius = max_distance // n_segments
    flip_masks = [
        sum(1 << bit for bit in bits)
        for distance in range(radius + 1)
        for bits in combinations(range(width), distance)
    ]
    segment_keys = [
        shiftrightunsigned("fingerprint", segment * width).bitwiseAND((1 << width) - 1)
        + (segment << width)
        for segment in range(n_segments)
    ]
    segment_key = col("own")
    probe_key = col("own").bitwiseXOR(col("flip"))
    return (
        fingerprints.withColumn("own", explode(array(*segment_keys)))
        .withColumn("flip", explode(lit(flip_masks)))
        .filter(probe_key <= segment_key)
        .select(
            probe_key.alias("key"),
            "fingerprint",
            (probe_key == segment_key).alias("is_entry"),
        )
        .withColumn("is_probe", lit(True))
    )


def _verified_links(max_distance: int, rows: Rows) -> Iterator[Rows]:
    key = rows["key"]
    entries = np.flatnonzero(rows["is_entry"])
    probes = np.flatnonzero(rows["is_probe"])
    start, stop = (
        np.searchsorted(key[entries], key[probes], side) for side in ("left", "right")
    )
    fingerprints, node_ids = np.unique(rows["fingerprint"], return_inverse=True)
    bits = fingerprints.view(np.uint64)
    roots = np.arange(len(fingerprints))
    for probe, entry in iter_range_pairs(start, stop):
        left = node_ids[probes[probe]]
        right = node_ids[entries[entry]]
        is_match = np.bitwise_count(bits[left] ^ bits[right]) <= max_distance
        union_sets(roots, left[is_match], right[is_match])
    is_non_root = roots != np.arange(len(fingerprints))
    yield {
        "fingerprint": fingerprints[is_non_root],
        "linked": fingerprints[roots[is_non_root]],
    }


def _bit_margins(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the count of ones minus zeros at each bit position across all shingle hashes."""
    margins = np.zeros(64, np.int64)
    for shingles in _shingles(text, shingle_words):
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
        margins += 2 * bits.sum(axis=0, dtype=np.int32) - len(hashes)
    return margins


def _shingles(text: bytes, size: int) -> Iterator[Iterator[bytes]]:
    """Yield all shingles in batches, splitting one chunk of text at a time to bound memory use."""
    words, start, has_yielded = [], 0, False
    while start < len(text):
        space = _SPACE.search(text, start + _BYTES_PER_CHUNK)
        end = space.end() if space else len(text)
        words, start = words + text[start:end].lower().split(), end
        if len(words) >= size:
            yield map(b" ".join, zip(*(words[offset:] for offset in range(size))))
            words, has_yielded = words[len(words) - size + 1 :], True
    if words and not has_yielded:
        yield iter([b" ".join(words)])
