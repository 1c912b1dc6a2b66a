"""A BM25 inverted index for batch retrieval of all items that meet their score thresholds.

The search is block-max WAND (Ding and Suel, 2011) with blocks aligned on item IDs
(Dimopoulos et al., 2013). The block maxima of a query's terms are summed first, and blocks that
cannot reach the threshold are pruned. In the remaining blocks, WAND uses the same maxima to
select pivots and advance its cursors, scoring an item only when enough cursors point to it.
"""

from collections.abc import Iterator

import numpy as np

from ridetally.llm.arrays import (
    count_pairs,
    expand_ranges,
    lengths_to_offsets,
    slices_by_size,
    run_starts,
)

K1 = 1.2
B = 0.75
BLOCK_ITEMS = 4

_DENSE_TERMS = 64
_CELLS_PER_BATCH = 1 << 19
# Scores are normalised by each item's threshold. Allow for rounding so exact ties still match.
_THRESHOLD_TOLERANCE_FACTOR = 1 - 1e-5

Hits = tuple[np.ndarray, np.ndarray, np.ndarray]


def bm25_postings(
    item: np.ndarray, term: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each posting's term, item and BM25 weight, given one (item, term) pair per token."""
    lengths = np.bincount(item)
    term, item, term_freq = count_pairs(term, item)
    doc_freq = np.bincount(term)[term]
    idf = np.log1p((len(lengths) - doc_freq + 0.5) / (doc_freq + 0.5))
    length_norm = K1 * (1 - B + B * lengths[item] / lengths.mean())
    return term, item, idf * term_freq * (K1 + 1) / (term_freq + length_norm)


class BlockMaxIndex:
    """Block-max inverted index. Items are renumbered by threshold to keep block bounds tight."""

    def __init__(
        self,
        term: np.ndarray,
        item: np.ndarray,
        weight: np.ndarray,
        thresholds: np.ndarray,
    ):
        self._thresholds = thresholds
        self._item_of_slot = np.argsort(thresholds, kind="stable")
        self._blocks = -(-len(thresholds) // BLOCK_ITEMS)
        self._slots = self._blocks * BLOCK_ITEMS
        keys = term * self._slots + np.argsort(self._item_of_slot)[item]
        order = np.argsort(keys)
        self._weights = (weight / thresholds[item])[order]
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)

        starts = np.flatnonzero(run_starts(keys[order] // BLOCK_ITEMS))
        block_term, block = np.divmod(self._keys[starts] // BLOCK_ITEMS, self._blocks)
        maxima = np.maximum.reduceat(self._weights, starts)
        self._block_maximum = np.repeat(maxima, np.diff(starts, append=len(keys)))
        # The most frequent terms occur in most blocks, so sum their maxima with a matrix product.
        blocks_per_term = np.bincount(block_term)
        dense_terms = np.argsort(-blocks_per_term, kind="stable")[:_DENSE_TERMS]
        self._dense_row = np.zeros(len(blocks_per_term), np.int64)
        self._dense_row[dense_terms] = 1 + np.arange(len(dense_terms))
        is_dense = self._dense_row[block_term] > 0
        self._dense_maxima = np.zeros((_DENSE_TERMS + 1, self._blocks), np.float32)
        self._dense_maxima[self._dense_row[block_term[is_dense]], block[is_dense]] = (
            maxima[is_dense]
        )
        self._sparse_sizes = np.bincount(
            block_term[~is_dense], minlength=len(blocks_per_term)
        )
        self._sparse_starts = lengths_to_offsets(self._sparse_sizes)
        self._sparse_block = block[~is_dense]
        self._sparse_maxima = maxima[~is_dense]

    def search(self, query: np.ndarray, term: np.ndarray) -> Iterator[Hits]:
        """Yield (query, item, score) hits, given distinct (query, term) pairs sorted by query."""
        sizes = np.bincount(query)
        offsets = lengths_to_offsets(sizes)
        query_costs = (
            self._blocks + _DENSE_TERMS + np.bincount(query, self._sparse_sizes[term])
        )
        for batch in slices_by_size(query_costs, _CELLS_PER_BATCH):
            pair_slice = slice(offsets[batch.start], offsets[batch.stop])
            bounds = self._block_bounds(
                query[pair_slice] - batch.start,
                term[pair_slice],
                batch.stop - batch.start,
            )
            lane_query, lane_block = np.nonzero(bounds >= _THRESHOLD_TOLERANCE_FACTOR)
            lane_query += batch.start
            for lanes in slices_by_size(sizes[lane_query], _CELLS_PER_BATCH):
                lane, pair_idx = expand_ranges(
                    offsets[lane_query[lanes]], sizes[lane_query[lanes]]
                )
                first_slot = lane_block[lanes] * BLOCK_ITEMS
                block_key = term[pair_idx] * self._slots + first_slot[lane]
                for hit_lane, position, score in self._wand(lane, block_key):
                    item = self._item_of_slot[first_slot[hit_lane] + position]
                    yield lane_query[lanes][hit_lane], item, score * self._thresholds[
                        item
                    ]

    def _block_bounds(
        self, query: np.ndarray, term: np.ndarray, num_queries: int
    ) -> np.ndarray:
        has_term = np.zeros((num_queries, _DENSE_TERMS + 1), np.float32)
        has_term[query, self._dense_row[term]] = 1
        pair_idx, sparse_idx = expand_ranges(
            self._sparse_starts[term], self._sparse_sizes[term]
        )
        flat_idx = query[pair_idx] * self._blocks + self._sparse_block[sparse_idx]
        sparse_bounds = np.bincount(
            flat_idx, self._sparse_maxima[sparse_idx], num_queries * self._blocks
        )
        return has_term @ self._dense_maxima + sparse_bounds.reshape(
            num_queries, self._blocks
        )

    def _wand(self, lane: np.ndarray, block_key: np.ndarray) -> Iterator[Hits]:
        """Run WAND vectorised over lanes: (query, block) pairs with one cursor per term."""
        cursor = np.searchsorted(self._keys, block_key)
        in_block = self._keys[cursor] - block_key < BLOCK_ITEMS
        lane, block_key, cursor = lane[in_block], block_key[in_block], cursor[in_block]
        bound = self._block_maximum[cursor]
        while len(lane):
            position = self._keys[cursor] - block_key
            order = np.argsort(lane * BLOCK_ITEMS + position, kind="stable")
            lane, block_key, cursor, bound, position = (
                values[order] for values in (lane, block_key, cursor, bound, position)
            )
            is_lane_start = run_starts(lane)
            lane_starts = np.flatnonzero(is_lane_start)
            group = np.cumsum(is_lane_start) - 1
            cumulative_bound = np.cumsum(bound)
            cumulative_bound -= (cumulative_bound - bound)[lane_starts][group]
            # No item before the pivot can reach the threshold; a lane without a pivot is done.
            pivots = np.minimum.reduceat(
                np.where(
                    cumulative_bound >= _THRESHOLD_TOLERANCE_FACTOR,
                    position,
                    BLOCK_ITEMS,
                ),
                lane_starts,
            )
            pivot = pivots[group]
            is_scored = (position == pivot) & (position[lane_starts] == pivots)[group]
            scores = np.bincount(
                group[is_scored], self._weights[cursor[is_scored]], len(lane_starts)
            )
            hits = np.flatnonzero(scores >= _THRESHOLD_TOLERANCE_FACTOR)
            yield lane[lane_starts[hits]], pivots[hits], scores[hits]
            before_pivot = np.flatnonzero((position < pivot) & (pivot < BLOCK_ITEMS))
            cursor[before_pivot] = np.searchsorted(
                self._keys, block_key[before_pivot] + pivot[before_pivot]
            )
            cursor[is_scored] += 1
            is_active = (pivot < BLOCK_ITEMS) & (
                self._keys[cursor] - block_key < BLOCK_ITEMS
            )
            lane, block_key, cursor, bound = (
                values[is_active] for values in (lane, block_key, cursor, bound)
            )
