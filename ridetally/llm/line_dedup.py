"""Deduplicate lines across a corpus using an exact set-similarity join.

Each line is represented as a set of words: case-insensitive runs of letters and digits, compared by
their 64-bit hashes. A line is removed if its Jaccard similarity to any earlier line (ordered by
``doc_id`` and line number) reaches the threshold, even if that earlier line is also removed.

The join follows PPJoin (Xiao et al., 2008). With words sorted rarest first, two similar lines must
share a word in their short prefixes, so only lines in the same posting list are compared. Candidate
pairs must pass the length, positional and bitmap filters before their words are fetched for
verification. None of the filters produces false negatives.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    floor,
    get,
    inline_outer,
    isnotnull,
    length,
    lit,
    posexplode,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from ridetally.llm.arrays import count_pairs, expand_ranges, run_starts
from ridetally.llm.batches import (
    decode_chunks,
    list_array,
    pack_array,
    aggregate_counts,
    unpack_array,
    encode_utf8,
)
from ridetally.llm.buckets import (
    BLOCK_ROWS,
    Rows,
    compare_in_blocks,
    compare_in_tiles,
    iter_range_pairs,
)
from ridetally.llm.corpus import text_hash, unique_column_name
from ridetally.llm.decisions import with_decisions
from ridetally.llm.words import hash_words_by_line
from ridetally.operators.bands import log_band
from ridetally.operators.joins import broadcast_if_small
from ridetally.workspace import stage, stage_with_cleanup

THRESHOLD = 0.8

# Words are counted in a fixed-size hash table. Collisions overestimate a word's frequency, which
# adds comparisons but never loses a match, since any fixed ordering of the words is valid.
_COUNT_BITS = 21
_LINE_KEYS = ("doc_id", "line_no", "text_hash")
_POSITION_KEYS = ("doc_id", "line_no")
_MATCH_KEYS = ("match_doc_id", "match_line_no")
_WORD_SET_KEYS = ("set_hash", "size", "low_bits", "high_bits")
_POSTING_COLUMNS = (*_POSITION_KEYS, "size", "low_bits", "high_bits")
_LINE_FIELDS = (
    "doc_id long, line_no int, text_hash long, "
    "set_hash long, size int, low_bits long, high_bits long, prefix array<int>"
)
_PAIR_FIELDS = "doc_id long, line_no int, match_doc_id long, match_line_no int"
# A line's first-pass search stops at a candidate within this fraction of the allowed difference.
_EARLY_STOP_DISTANCE = 0.6
_BANDS_PER_DOUBLING = 8


def remove_duplicate_lines(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    block_rows: int = BLOCK_ROWS,
    count_as: str = "lines_removed",
) -> DataFrame:
    """Remove :func:`duplicate_lines` from each row's ``text`` and add their count as ``count_as``.

    Lines are split on ``\\n``, and lines without words are always kept. A text becomes empty if all
    its lines are removed; null and empty texts are unchanged. Rows with a null id cannot be
    ordered, so they are excluded from matching and left intact. Duplicate rows get the same result.
    An existing ``count_as`` column is overwritten and all others are preserved. An empty DataFrame
    returns no rows.
    """
    removed_col = unique_column_name(docs, "removed")

    def find_lines_to_remove() -> DataFrame:
        return (
            duplicate_lines(docs, threshold, block_rows)
            .groupBy("doc_id", "text_hash")
            .agg(collect_set("line_no").alias("lines"))
            .select(struct("doc_id", "text_hash").alias("owner"), "lines")
        )

    def rebuild_text(lines: Column) -> Column:
        kept_line_nos = array_except(sequence(lit(0), F.size(lines) - 1), removed_col)
        return array_join(
            transform(kept_line_nos, lambda line_no: get(lines, line_no)), "\n"
        )

    join_key = struct(
        col("doc_id").cast("long").alias("doc_id"), text_hash().alias("text_hash")
    )
    deduped_text = _apply_to_lines(rebuild_text)
    return (
        with_decisions(
            docs,
            join_key,
            stage_with_cleanup(docs.sparkSession, find_lines_to_remove),
            removed_col,
        )
        .withColumns(
            {
                "text": when(isnotnull(removed_col), deduped_text).otherwise(
                    col("text")
                ),
                count_as: zeroifnull(array_size(removed_col)).cast("long"),
            }
        )
        .drop(removed_col)
    )


def duplicate_lines(
    docs: DataFrame, threshold: float = THRESHOLD, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return the lines that match an earlier line, each paired with one such match.

    Columns: ``doc_id``, ``line_no`` (zero-based), ``text_hash``, ``match_doc_id``, ``match_line_no``
    and ``jaccard``. ``block_rows`` limits how many lines of a posting list a task compares at once.

    One match is enough to flag a line, so duplicate groups are never expanded into all pairs.
    Identical word sets are deduplicated first. Each remaining line is verified against its best
    candidate, and only the lines still unresolved are compared with all their candidates.
    """
    similarity = Fraction(threshold).limit_denominator(10_000)
    if not 0 < similarity <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    docs = docs.where(isnotnull("doc_id")).select(col("doc_id").cast("long"), "text")
    compute_features = partial(
        _compute_line_features, _rarity_classes(docs), similarity
    )
    texts = docs.select("doc_id", text_hash(), encode_utf8("text"))
    lines = stage(texts.mapInArrow(compute_features, _LINE_FIELDS), dictionaries=False)
    unique_sets = stage(
        lines.groupBy(*_WORD_SET_KEYS)
        .agg(
            F.min(struct(*_LINE_KEYS, "prefix")).alias("first"),
            count("*").alias("copies"),
        )
        .select(*_WORD_SET_KEYS, "copies", "first.*"),
        dictionaries=False,
    )
    best_candidates = _nearest_candidates(unique_sets, similarity, block_rows)
    matched = _verify_candidates(
        docs, best_candidates.where(col("distance") <= 1), similarity
    )
    unresolved = stage(
        unique_sets.join(
            broadcast_if_small(best_candidates.select(*_POSITION_KEYS)),
            list(_POSITION_KEYS),
            "semi",
        )
        .join(broadcast_if_small(matched.select(*_LINE_KEYS)), list(_LINE_KEYS), "anti")
        .hint("rebalance")
    )
    if not unresolved.isEmpty():
        candidates = _all_candidates(unresolved, unique_sets, similarity, block_rows)
        matched = matched.union(_verify_candidates(docs, candidates, similarity))
    return _find_exact_duplicates(lines, unique_sets).union(matched)


def _rarity_classes(docs: DataFrame) -> np.ndarray:
    """Return the corpus-wide word count of each hash bucket, log-scaled to fit in one byte."""

    def count_words(counts: np.ndarray, texts: list[str]) -> None:
        np.add.at(counts, _count_bucket_index(hash_words_by_line(texts)[1]), 1)

    return (
        (5 * np.log2(1 + aggregate_counts(docs, count_words, 1 << _COUNT_BITS)))
        .clip(max=255)
        .astype(np.uint8)
    )


def _count_bucket_index(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 64 - _COUNT_BITS).view(np.int64)


def _compute_line_features(
    rarity: np.ndarray, similarity: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute the features used by the filters for each line with at least one word.

    Each word flips one bit of a 128-bit bitmap, so the Hamming distance between two bitmaps is a
    lower bound on the number of words in which the lines differ.
    """
    for batch in batches:
        for rows, texts in decode_chunks(batch.column(2)):
            line_counts = np.array([text.count("\n") + 1 for text in texts])
            row_idx, line_no = expand_ranges(np.zeros_like(line_counts), line_counts)
            line_idx, words = _sort_words_by_rarity(rarity, texts)
            starts = np.flatnonzero(run_starts(line_idx))
            size = np.diff(starts, append=len(words))
            prefix_size = size - _ceil_multiply(size, similarity) + 1
            prefix = words[expand_ranges(starts, prefix_size)[1]] >> 7
            bit_mask = np.uint64(1) << (words & 63)
            is_high = words >> 6 & 1
            bitmap = np.bitwise_xor.reduceat(
                bit_mask * [1 - is_high, is_high], starts, axis=1
            )
            yield pa.record_batch(
                {
                    "doc_id": batch.column(0)[rows].take(row_idx[line_idx[starts]]),
                    "line_no": line_no[line_idx[starts]].astype(np.int32),
                    "text_hash": batch.column(1)[rows].take(row_idx[line_idx[starts]]),
                    "set_hash": np.add.reduceat(words, starts).view(np.int64),
                    "size": size.astype(np.int32),
                    "low_bits": bitmap[0].view(np.int64),
                    "high_bits": bitmap[1].view(np.int64),
                    "prefix": list_array(prefix_size, prefix.astype(np.int32)),
                }
            )


def _sort_words_by_rarity(
    rarity: np.ndarray, texts: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each line's distinct words as (line index, hash) arrays, by rarity and then by hash."""
    line_idx, hashes = hash_words_by_line(texts)
    word_ids, vocabulary = pd.factorize(hashes)
    order = np.argsort(vocabulary)
    order = order[
        np.argsort(rarity[_count_bucket_index(vocabulary[order])], kind="stable")
    ]
    rank = np.empty(len(order), np.uint32)
    rank[order] = np.arange(len(order))
    line_idx, word_ranks, _ = count_pairs(line_idx, rank[word_ids])
    return line_idx, vocabulary[order][word_ranks]


def _find_exact_duplicates(lines: DataFrame, unique_sets: DataFrame) -> DataFrame:
    duplicated_sets = unique_sets.where("copies > 1").select(
        *_WORD_SET_KEYS, struct(*_LINE_KEYS).alias("first")
    )
    return (
        lines.join(broadcast_if_small(duplicated_sets), list(_WORD_SET_KEYS))
        .where(struct(*_LINE_KEYS) != col("first"))
        .select(*_LINE_KEYS, "first.doc_id", "first.line_no", lit(1.0))
        .toDF(*_LINE_KEYS, *_MATCH_KEYS, "jaccard")
    )


def _postings(unique_sets: DataFrame, *further: str) -> DataFrame:
    exploded_prefix = posexplode("prefix").alias("position", "key")
    return unique_sets.select(*_POSTING_COLUMNS, *further, exploded_prefix)


def _nearest_candidates(
    unique_sets: DataFrame, similarity: Fraction, block_rows: int
) -> DataFrame:
    """Return each line that may have a match, with its nearest first-pass candidate and ``distance``.

    The distance is infinite if no candidate was found but the line's search was not exhaustive.
    """
    schema = f"{_PAIR_FIELDS}, distance double"
    search = partial(_nearest_in_block, similarity)
    rows = unique_sets.select(*_POSTING_COLUMNS, "prefix")
    candidates = compare_in_blocks(
        rows, "prefix", xxhash64(*_POSITION_KEYS), search, schema, block_rows
    )
    nearest = candidates.groupBy(*_POSITION_KEYS).agg(
        F.min(struct("distance", *_MATCH_KEYS)).alias("lead")
    )
    return stage(nearest.select(*_POSITION_KEYS, "lead.*"))


def _all_candidates(
    unresolved: DataFrame, unique_sets: DataFrame, similarity: Fraction, block_rows: int
) -> DataFrame:
    """Return all candidate pairs for the unresolved lines.

    Only postings whose word and size could match an unresolved line are shuffled again.
    """
    probes = _postings(unresolved)
    size = col("size")
    min_size = floor(size * float(similarity))
    max_size = ceil((size - col("position")) * float(1 + 1 / similarity)) - size
    bands = sequence(_size_band(min_size), _size_band(max_size))
    probe_keys = stage(probes.select("key", explode(bands).alias("band")).distinct())
    entries = (
        _postings(unique_sets.withColumn("band", _size_band(size)), "band")
        .join(broadcast_if_small(probe_keys), ["key", "band"], "semi")
        .drop("band")
    )
    rows = (
        probes.withColumn("is_probe", lit(True))
        .unionByName(entries.withColumn("is_probe", lit(False)))
        .withColumn("is_entry", ~col("is_probe"))
    )
    search = partial(_all_in_tile, similarity)
    candidates = compare_in_tiles(
        rows, xxhash64(*_POSITION_KEYS), search, _PAIR_FIELDS, block_rows
    )
    return stage(candidates.distinct())


def _size_band(size: Column) -> Column:
    """Return the size band as a 32-bit int, so Spark can pack (key, band) into a single join key."""
    return log_band(size + 1, _BANDS_PER_DOUBLING).cast("int")


def _nearest_in_block(similarity: Fraction, rows: Rows) -> Iterator[Rows]:
    full_mask = np.ones(len(rows["key"]), bool)
    nearest = np.arange(len(full_mask))
    min_distance = np.full(len(full_mask), np.inf)
    for line_idx, match_idx, distance in _filter_pairs(
        rows, full_mask, full_mask, similarity, _EARLY_STOP_DISTANCE
    ):
        np.minimum.at(min_distance, line_idx, distance)
        is_nearest = distance == min_distance[line_idx]
        nearest[line_idx[is_nearest]] = match_idx[is_nearest]
    pending_idx = np.flatnonzero(np.isfinite(min_distance) | rows["split"])
    yield _pair_rows(rows, pending_idx, nearest[pending_idx]) | {
        "distance": min_distance[pending_idx]
    }


def _all_in_tile(similarity: Fraction, rows: Rows) -> Iterator[Rows]:
    for line_idx, match_idx, _ in _filter_pairs(
        rows, rows["is_probe"], rows["is_entry"], similarity
    ):
        yield _pair_rows(rows, line_idx, match_idx)


def _pair_rows(rows: Rows, line_idx: np.ndarray, match_idx: np.ndarray) -> Rows:
    columns = [
        rows[name][indices]
        for indices in (line_idx, match_idx)
        for name in _POSITION_KEYS
    ]
    return dict(zip(_POSITION_KEYS + _MATCH_KEYS, columns))


def _filter_pairs(
    rows: Rows,
    is_probe: np.ndarray,
    is_entry: np.ndarray,
    similarity: Fraction,
    early_stop_distance: float = -1,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (line, earlier line, distance) for pairs in a posting list that pass all filters.

    The distance is the bitmaps' Hamming distance as a fraction of the allowed difference. A line's
    search stops once it finds a distance of at most ``early_stop_distance``.
    """
    # Minimum overlap between similar lines, as a fraction of their combined size.
    overlap_ratio = similarity / (1 + similarity)
    size = rows["size"].astype(np.int64)
    word_offset = np.cumsum(run_starts(rows["key"])) << 32
    # The length filter gives the candidate's minimum size. The positional filter gives its maximum:
    # if this is the first shared word, only the words from this position on can overlap.
    min_size = _ceil_multiply(size, similarity)
    max_size = (
        size - rows["position"]
    ) * overlap_ratio.denominator // overlap_ratio.numerator - size
    order = np.argsort(word_offset + size)
    probes = order[is_probe[order]]
    entries = order[is_entry[order]]
    entry_keys = (word_offset + size)[entries]
    start = np.searchsorted(entry_keys, (word_offset + min_size)[probes])
    stop = np.searchsorted(
        entry_keys, (word_offset + max_size.clip(max=1 << 31))[probes], "right"
    )
    low = rows["low_bits"].view(np.uint64)
    high = rows["high_bits"].view(np.uint64)
    doc_id, line_no = rows["doc_id"], rows["line_no"]
    max_diff = size + max_size - _ceil_multiply(size + max_size, 2 * overlap_ratio)
    probe_low = low[probes]
    entry_low = low[entries]
    probe_max_diff = max_diff[probes]
    for probe, entry in iter_range_pairs(start, stop):
        # The low 64 bits prune nearly all pairs, much faster than the full check below.
        hamming = np.bitwise_count(probe_low[probe] ^ entry_low[entry])
        close_idx = np.flatnonzero(hamming <= probe_max_diff[probe])
        probe, line_idx, match_idx = (
            probe[close_idx],
            probes[probe[close_idx]],
            entries[entry[close_idx]],
        )
        hamming = hamming[close_idx] + np.bitwise_count(
            high[line_idx] ^ high[match_idx]
        )
        combined_size = size[line_idx] + size[match_idx]
        allowed_diff = combined_size - 2 * _ceil_multiply(combined_size, overlap_ratio)
        same_doc = doc_id[match_idx] == doc_id[line_idx]
        is_earlier = np.where(
            same_doc,
            line_no[match_idx] < line_no[line_idx],
            doc_id[match_idx] < doc_id[line_idx],
        )
        passed = (
            is_earlier
            & (hamming <= allowed_diff)
            & (size[line_idx] <= max_size[match_idx])
        )
        distance = hamming[passed] / np.maximum(allowed_diff[passed], 1)
        stop[probe[passed][distance <= early_stop_distance]] = 0
        yield line_idx[passed], match_idx[passed], distance


def _verify_candidates(
    docs: DataFrame, candidates: DataFrame, similarity: Fraction
) -> DataFrame:
    """Return each line's earliest candidate whose exact Jaccard similarity meets the threshold."""
    positions = candidates.select(*_POSITION_KEYS).union(
        candidates.select(*_MATCH_KEYS)
    )
    words = _word_sets(docs, positions)
    match_words = words.select(*_POSITION_KEYS, "words").toDF(
        *_MATCH_KEYS, "match_words"
    )
    verified_pairs = (
        candidates.join(match_words, list(_MATCH_KEYS))
        .join(words.where(length("words") > 0), list(_POSITION_KEYS))
        .select(*_POSITION_KEYS, *_MATCH_KEYS, "text_hash", "words", "match_words")
        .mapInArrow(
            partial(_similar_pairs, similarity),
            f"{_PAIR_FIELDS}, text_hash long, jaccard double",
        )
    )
    earliest_match = F.min(struct(*_MATCH_KEYS, "jaccard")).alias("match")
    return stage(
        verified_pairs.groupBy(*_LINE_KEYS)
        .agg(earliest_match)
        .select(*_LINE_KEYS, "match.*")
    )


def _similar_pairs(
    similarity: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the pairs that meet the threshold, replacing both word set columns with ``jaccard``."""
    word_cols = ["words", "match_words"]
    for batch in batches:
        sizes, words = unpack_array(
            pa.concat_arrays(batch.select(word_cols).columns), np.uint64
        )
        pair_idx = np.repeat(np.tile(np.arange(len(batch)), 2), sizes)
        pair_idx, _, _ = count_pairs(pair_idx, pd.factorize(words)[0])
        union = np.bincount(pair_idx, minlength=len(batch))
        intersection = sizes[: len(batch)] + sizes[len(batch) :] - union
        scored = batch.drop_columns(word_cols).append_column(
            "jaccard", pa.array(intersection / union)
        )
        yield scored.filter(intersection >= _ceil_multiply(union, similarity))


def _word_sets(docs: DataFrame, positions: DataFrame) -> DataFrame:
    """Re-read the documents to get the ``words`` of the lines at the given positions."""
    line_nos_by_doc = (
        positions.distinct()
        .groupBy("doc_id")
        .agg(collect_list("line_no").alias("wanted"))
    )

    def select_lines(lines: Column) -> Column:
        return transform(
            "wanted",
            lambda line_no: struct(
                line_no.alias("line_no"), get(lines, line_no).alias("line")
            ),
        )

    selected_lines = _apply_to_lines(select_lines)
    return stage(
        with_decisions(docs, col("doc_id"), stage(line_nos_by_doc), "wanted")
        .where(isnotnull("wanted"))
        .select(
            "doc_id", text_hash().alias("text_hash"), selected_lines.alias("picked")
        )
        .select("doc_id", "text_hash", inline_outer("picked"))
        .select(*_LINE_KEYS, encode_utf8("line").alias("line"))
        .hint("rebalance")
        .mapInArrow(
            _distinct_words, "doc_id long, line_no int, text_hash long, words binary"
        )
    )


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, lines in decode_chunks(batch["line"]):
            line_idx, hashes = hash_words_by_line(lines)
            word_ids, vocabulary = pd.factorize(hashes)
            line_idx, word_ids, _ = count_pairs(line_idx, word_ids)
            words = pack_array(
                np.bincount(line_idx, minlength=len(lines)), vocabulary[word_ids]
            )
            yield batch[rows].select(_LINE_KEYS).append_column("words", words)


def _apply_to_lines(func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to the array of lines in ``text``, splitting the text only once.

    The lines are bound to a lambda variable. If they were a separate column, the optimiser could
    inline the split expression into a loop over the lines and re-evaluate it for every line.
    """
    return transform(array(split("text", "\n")), func)[0]


def _ceil_multiply(values: np.ndarray, factor: Fraction) -> np.ndarray:
    """Return ``ceil(values * factor)`` using exact integer arithmetic."""
    return -(-values * factor.numerator // factor.denominator)
