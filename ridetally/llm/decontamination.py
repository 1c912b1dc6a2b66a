"""Detect benchmark contamination: documents that leak benchmark items.

Items are indexed with BM25, and each document queries the index with overlapping passages. An
item's threshold is the score of its lowest-scoring 13-word window, or of its question if that is
shorter, so a verbatim copy of either is always retrieved, regardless of position. Candidates are
then verified by shingle overlap with the question and the answer.

Words are runs of letters and digits, so matching ignores case, punctuation and line breaks.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    inline,
    length,
    lit,
    make_valid_utf8,
    pmod,
    size,
    xxhash64,
)

from ridetally.llm.arrays import (
    count_pairs,
    expand_ranges,
    splitmix64,
    lengths_to_offsets,
    slices_by_size,
)
from ridetally.llm.batches import map_text
from ridetally.llm.bm25 import BlockMaxIndex, bm25_postings
from ridetally.llm.words import hash_words
from ridetally.workspace import StagingTables, stage

# Approximate cap on item text per index, since the index is sent to every task. A larger benchmark
# is sharded into several indexes, and the corpus is scanned once per shard.
INDEX_CHARS = 4_000_000

_LEAK_FIELDS = "item_id long, bm25 double, question_overlap double, answer_overlap double, longest_run int"
_WORDS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for classifying a retrieved item as leaked.

    An item's word overlaps if it is in a shingle of ``shingle_words`` words that also occurs in the
    document. The item is leaked if the overlap covers ``run_words`` consecutive words,
    ``question_share`` of its question, or ``both_share`` of both its question and its answer. Items
    shorter than a shingle never match, as their overlap is indistinguishable from chance.
    """

    shingle_words: int = 5
    run_words: int = 13
    question_share: float = 0.8
    both_share: float = 0.5
    passage_words: int = 64

    def __post_init__(self):
        if not 0 < self.shingle_words <= self.run_words <= self.passage_words:
            raise ValueError(
                "A passage must hold a run, and a run must hold a shingle."
            )


def find_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: LeakRule = LeakRule(),
    index_chars: int = INDEX_CHARS,
) -> DataFrame:
    """Return one row per (document, leaked benchmark item) pair.

    Columns: ``doc_id``, ``item_id``, the best passage's ``bm25``, ``question_overlap``,
    ``answer_overlap`` (null for an item without an answer) and ``longest_run`` in words.

    ``benchmark_df`` has an ``item_id`` and either ``question`` and ``answer``, or a single ``text``
    whose last quarter is treated as the answer. Null or empty texts and items never match, and
    either table may be empty. Null IDs and duplicate rows in either table are reported like any
    other row. Extra columns are ignored.
    """
    shard_dfs = [
        stage(docs_df.select("doc_id", inline(_leaks_column(index))))
        for index in _build_index_shards(benchmark_df, rule, index_chars)
    ]
    return reduce(DataFrame.union, shard_dfs)


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: LeakRule = LeakRule(),
    index_chars: int = INDEX_CHARS,
) -> DataFrame:
    """Drop the rows :func:`find_leaks` would flag, without a shuffle. Other rows are unchanged."""
    staging = StagingTables(docs_df.sparkSession)
    for shard, index in enumerate(_build_index_shards(benchmark_df, rule, index_chars)):
        docs_df = (staging.write(docs_df) if shard else docs_df).where(
            size(_leaks_column(index)) == 0
        )
    return docs_df


class LeakIndex:
    """Search index for detecting benchmark items in document texts."""

    def __init__(self, items: Sequence[dict], rule: LeakRule):
        token_item, hashes = hash_words([item["text"] for item in items])
        lengths = np.bincount(token_item, minlength=len(items))
        valid_idx = np.flatnonzero(lengths >= rule.shingle_words)
        items, hashes = [items[i] for i in valid_idx], hashes[
            np.isin(token_item, valid_idx)
        ]
        lengths = lengths[valid_idx]
        questions = [item["question"] for item in items]
        question_lengths = np.bincount(
            hash_words([q or "" for q in questions])[0], minlength=len(items)
        )
        self._rule = rule
        self._ids = [item["item_id"] for item in items]
        self._asked = np.where(
            [q is None for q in questions], lengths - lengths // 4, question_lengths
        )
        self._hashes = hashes
        self._starts = lengths_to_offsets(lengths)
        terms, vocabulary = pd.factorize(hashes)
        self._vocabulary = pd.Index(vocabulary)
        self._postings = self._build_postings(terms, lengths) if items else None

    def leaks(self, texts: Sequence[str]) -> tuple[list[list[tuple]]]:
        """Return the leaked items for each text, with their BM25 scores and overlap metrics."""
        matches = [[] for _ in texts]
        token_doc, hashes = hash_words(texts)
        offsets = lengths_to_offsets(np.bincount(token_doc, minlength=len(texts)))
        candidates = self._retrieve(hashes, offsets) if self._postings else {}
        for doc_idx, pairs in groupby(sorted(candidates), itemgetter(0)):
            doc_shingles = np.sort(
                self._shingles(hashes[offsets[doc_idx] : offsets[doc_idx + 1]])
            )
            for _, item in pairs:
                if overlap := self._verify(item, doc_shingles):
                    matches[doc_idx].append(
                        (self._ids[item], candidates[doc_idx, item], *overlap)
                    )
        return (matches,)

    def _build_postings(self, terms: np.ndarray, lengths: np.ndarray) -> BlockMaxIndex:
        num_items = len(lengths)
        token_item = np.repeat(np.arange(len(lengths)), lengths)
        term, item, weight = bm25_postings(token_item, terms)
        posting_idx = np.searchsorted(
            term * num_items + item, terms * num_items + token_item
        )
        prefix_lengths = self._asked.clip(
            self._rule.shingle_words, self._rule.run_words
        )
        thresholds = np.empty(num_items)
        for i, postings in enumerate(np.split(posting_idx, self._starts[1:-1])):
            windows = np.sort(
                sliding_window_view(postings, min(self._rule.run_words, len(postings)))
            )
            scores = (weight[windows] * (np.diff(windows, prepend=-1) > 0)).sum(axis=1)
            thresholds[i] = min(
                scores.min(), weight[np.unique(postings[: prefix_lengths[i]])].sum()
            )
        return BlockMaxIndex(term, item, weight, thresholds)

    def _retrieve(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> dict[tuple[int, int], float]:
        """Return the best passage score for each candidate (document, item) pair."""
        passage_words = self._rule.passage_words
        overlap = self._rule.run_words - 1
        stride = passage_words - overlap
        lengths = np.diff(offsets)
        passage_counts = -(-(lengths - overlap).clip(min=1) // stride)
        doc_idx, passage_number = expand_ranges(
            np.zeros_like(passage_counts), passage_counts
        )
        passage_starts = offsets[doc_idx] + passage_number * stride
        passage_lengths = np.minimum(
            offsets[doc_idx + 1] - passage_starts, passage_words
        )
        terms = self._vocabulary.get_indexer(hashes)
        best_scores = {}
        for batch in slices_by_size(passage_lengths, _WORDS_PER_BATCH):
            passage_idx, token_idx = expand_ranges(
                passage_starts[batch], passage_lengths[batch]
            )
            in_vocab = np.flatnonzero(terms[token_idx] >= 0)
            query, term, _ = count_pairs(
                passage_idx[in_vocab], terms[token_idx[in_vocab]]
            )
            for hit, item, scores in self._postings.search(query, term):
                pairs = zip(doc_idx[batch][hit].tolist(), item.tolist())
                for pair, score in zip(pairs, scores.tolist()):
                    best_scores[pair] = max(score, best_scores.get(pair, 0))
        return best_scores

    def _verify(
        self, item: int, doc_shingles: np.ndarray
    ) -> tuple[float, float | None, int] | None:
        rule = self._rule
        item_shingles = self._shingles(
            self._hashes[self._starts[item] : self._starts[item + 1]]
        )
        is_shared = doc_shingles.searchsorted(
            item_shingles, "right"
        ) > doc_shingles.searchsorted(item_shingles)
        if not is_shared.any():
            return None
        overlap_mask = np.convolve(is_shared, np.ones(rule.shingle_words)) > 0
        question_overlap, answer_overlap = (
            float(segment.mean()) if len(segment) else None
            for segment in np.split(overlap_mask, [self._asked[item]])
        )
        run_boundaries = np.flatnonzero(~np.concatenate([[False], is_shared, [False]]))
        longest_run = int(np.diff(run_boundaries).max()) + rule.shingle_words - 2
        is_leaked = (
            longest_run >= rule.run_words
            or (question_overlap or 0) >= rule.question_share
            or min(question_overlap or 0, answer_overlap or 0) >= rule.both_share
        )
        return (question_overlap, answer_overlap, longest_run) if is_leaked else None

    def _shingles(self, hashes: np.ndarray) -> np.ndarray:
        shingles = hashes
        for offset in range(1, self._rule.shingle_words):
            shingles = splitmix64(shingles[:-1]) + hashes[offset:]
        return shingles


def _leaks_column(index: LeakIndex) -> Column:
    return map_text(index.leaks, f"leaks array<struct<{_LEAK_FIELDS}>>", "text")[
        "leaks"
    ]


def _build_index_shards(
    benchmark_df: DataFrame, rule: LeakRule, index_chars: int
) -> Iterator[LeakIndex]:
    if {"question", "answer"} <= set(
        benchmark_df.columns
    ) and "text" not in benchmark_df.columns:
        text = concat_ws("\n", "question", "answer")
        question = col("question")
    else:
        text = coalesce("text", lit(""))
        question = lit(None).cast("string")
    items_df = benchmark_df.select(
        col("item_id").cast("long"),
        make_valid_utf8(text).alias("text"),
        make_valid_utf8(question).alias("question"),
    )
    num_shards = math.ceil(
        (items_df.agg(F.sum(length("text") + 1)).first()[0] or 1) / index_chars
    )
    for shard in range(num_shards):
        shard_df = items_df.where(
            pmod(xxhash64("item_id", "text"), lit(num_shards)) == shard
        )
        yield LeakIndex(shard_df.toArrow().to_pylist(), rule)
