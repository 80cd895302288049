"""A BM25 inverted index that uses block-max WAND to find all entries that meet a score threshold.

The traversal follows Ding and Suel (2011), vectorized across queries so that each step is a few
array operations. An entry's score is its BM25 for the query's distinct terms, normalized by its
BM25 for its own terms, so it is 1 if the query contains all of them.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from fleetlake.llm.batches import (
    lengths_to_offsets,
    offsets_to_run_ids,
    find_run_offsets,
)

BM25_K1 = 1.2
BM25_B = 0.75
POSTINGS_PER_BLOCK = 8
# Scores are fixed-point integers at this scale, so upper bounds and sums compare exactly.
FULL_SCORE = 1 << 24


class CollectionStatistics(NamedTuple):
    """A collection's entry count, mean entry length and document frequencies (``spread``)."""

    entries: int
    mean_length: float
    spread: np.ndarray


class Bm25Index:
    """An inverted index of ``entries``, each a non-empty array of term IDs below ``term_count``.

    ``threshold`` is a scalar or one value per entry. When indexing a subset of a collection, pass
    the collection's ``statistics`` to get the same scores as a full index would.

    Stop words like "the" would force a cursor to visit every entry. Each entry's most common terms,
    worth up to three quarters of its threshold, are therefore excluded from the posting lists. The
    traversal assumes that every query contains them, and they are looked up only for the candidates
    it returns. No matches are missed.
    """

    def __init__(
        self,
        entries: Sequence[np.ndarray],
        term_count: int,
        threshold: float | np.ndarray,
        statistics: CollectionStatistics | None = None,
    ):
        threshold = np.broadcast_to(threshold, len(entries))
        if not ((threshold > 0) & (threshold <= 1)).all():
            raise ValueError("the threshold must lie above 0 and at most at 1")
        self._entry_count = len(entries)
        self._term_count = term_count
        self._thresholds = np.maximum(1, (threshold * FULL_SCORE).astype(np.int64))

        entry_ids, term_ids, impacts = _impacts(entries, term_count, statistics)
        cum_impacts = lengths_to_offsets(impacts)
        is_common = (
            cum_impacts[1:] - cum_impacts[find_run_offsets(entry_ids)[entry_ids]]
            <= self._thresholds[entry_ids] * 3 // 4
        )
        self._needed = self._thresholds - np.bincount(
            entry_ids, impacts * is_common
        ).astype(np.int64)
        self._common_bounds = np.searchsorted(
            entry_ids[is_common], np.arange(len(entries) + 1)
        )
        self._common_terms = term_ids[is_common]
        self._common_impacts = impacts[is_common]

        # Each posting list ends with a sentinel past the last entry, where exhausted cursors stop.
        sentinel_keys = self._key(np.arange(term_count), len(entries))
        keys = np.concatenate(
            (self._key(term_ids[~is_common], entry_ids[~is_common]), sentinel_keys)
        )
        order = np.argsort(keys)
        self._keys = keys[order]
        self._impacts = np.pad(impacts[~is_common], (0, term_count))[order]
        self._terms, self._entries = np.divmod(self._keys, len(entries) + 1)
        self._heads = find_run_offsets(self._terms)[:-1]
        # Normalize upper bounds by each entry's required score, so one cutoff works for all entries.
        normalized_impacts = -(
            -self._impacts * FULL_SCORE // self._needed.take(self._entries, mode="clip")
        )
        normalized_impacts = np.minimum(normalized_impacts, FULL_SCORE)
        self._list_maxima = np.maximum.reduceat(normalized_impacts, self._heads)

        list_positions = np.arange(len(keys)) - self._heads[self._terms]
        block_starts = np.flatnonzero(list_positions % POSTINGS_PER_BLOCK == 0)
        block_ends = np.append(block_starts[1:], len(keys)) - 1
        self._block_maxima = np.maximum.reduceat(normalized_impacts, block_starts)
        self._block_keys, self._block_last = (
            self._keys[block_ends],
            self._entries[block_ends],
        )

    def search(
        self, query_ids: np.ndarray, term_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query ID, entry ID and score of each match, given (query, term) pairs."""
        query_keys = np.sort(query_ids << 32 | term_ids)
        indexed_keys = query_keys[self._list_maxima[query_keys & 0xFFFFFFFF] > 0]
        indexed_keys = indexed_keys[find_run_offsets(indexed_keys)[:-1]]
        candidate_queries, candidate_entries, scores = self._traverse(
            indexed_keys >> 32, self._heads[indexed_keys & 0xFFFFFFFF]
        )

        offsets = lengths_to_offsets(np.diff(self._common_bounds)[candidate_entries])
        candidate_idx = offsets_to_run_ids(offsets)
        common_idx = (
            np.arange(len(candidate_idx))
            - offsets[candidate_idx]
            + self._common_bounds[candidate_entries[candidate_idx]]
        )
        lookup_keys = (
            candidate_queries[candidate_idx] << 32 | self._common_terms[common_idx]
        )
        in_query = (
            query_keys.take(np.searchsorted(query_keys, lookup_keys), mode="clip")
            == lookup_keys
        )
        scores += np.diff(
            lengths_to_offsets(self._common_impacts[common_idx] * in_query)[offsets]
        )
        is_match = scores >= self._thresholds[candidate_entries]
        return (
            candidate_queries[is_match],
            candidate_entries[is_match],
            np.minimum(scores[is_match] / FULL_SCORE, 1),
        )

    def _traverse(self, query_ids: np.ndarray, cursors: np.ndarray) -> np.ndarray:
        """Collect candidates by advancing one cursor per query term through its posting list."""
        candidates = [np.empty((3, 0), np.int64)]
        while len(cursors):
            order = np.argsort(
                self._key(query_ids, self._entries[cursors]), kind="stable"
            )
            query_ids = query_ids[order]
            cursors = cursors[order]
            entry_ids = self._entries[cursors]
            term_ids = self._terms[cursors]
            offsets = find_run_offsets(query_ids)

            # The pivot is the first entry at which the cumulative list maxima reach the threshold.
            cum_maxima = lengths_to_offsets(self._list_maxima[term_ids])
            pivot_idx = (
                np.searchsorted(cum_maxima, cum_maxima[offsets[:-1]] + FULL_SCORE) - 1
            )
            pivots = entry_ids.take(pivot_idx, mode="clip")
            has_pivot = (pivot_idx < offsets[1:]) & (pivots < self._entry_count)
            if not has_pivot.any():
                break
            is_active = has_pivot.repeat(np.diff(offsets))
            pivots = pivots[has_pivot]
            query_ids = query_ids[is_active]
            cursors = cursors[is_active]
            entry_ids = entry_ids[is_active]
            term_ids = term_ids[is_active]
            offsets = find_run_offsets(query_ids)
            query_idx = offsets_to_run_ids(offsets)

            # The block maxima at the pivot give a tighter upper bound, valid until the first of
            # those blocks ends or the next cursor's entry is reached.
            leading_idx = np.flatnonzero(entry_ids <= pivots[query_idx])
            term_ids = term_ids[leading_idx]
            query_idx = query_idx[leading_idx]
            query_starts = find_run_offsets(query_idx)[:-1]
            pivot_keys = self._key(term_ids, pivots[query_idx])
            blocks = np.searchsorted(self._block_keys, pivot_keys)
            may_match = (
                np.add.reduceat(self._block_maxima[blocks], query_starts) >= FULL_SCORE
            )
            entry_ids[leading_idx] = np.minimum(
                self._block_last[blocks] + 1, self._entry_count
            )
            next_entries = np.where(
                may_match, pivots + 1, np.minimum.reduceat(entry_ids, offsets[:-1])
            )

            should_score = may_match[query_idx]
            postings = np.searchsorted(self._keys, pivot_keys[should_score])
            term_scores = np.zeros(len(leading_idx), np.int64)
            term_scores[should_score] = self._impacts[postings] * (
                self._keys[postings] == pivot_keys[should_score]
            )
            scores = np.add.reduceat(term_scores, query_starts)
            is_candidate = scores >= self._needed[pivots]
            candidates.append(
                np.stack((query_ids[offsets[:-1]], pivots, scores))[:, is_candidate]
            )

            cursors[leading_idx] = np.searchsorted(
                self._keys, self._key(term_ids, next_entries[query_idx])
            )
            has_postings = self._entries[cursors] < self._entry_count
            query_ids = query_ids[has_postings]
            cursors = cursors[has_postings]
        return np.hstack(candidates)

    def _key(self, prefix: np.ndarray, entries: np.ndarray | int) -> np.ndarray:
        return prefix * (self._entry_count + 1) + entries


def compute_word_score_shares(
    entries: Sequence[np.ndarray],
    term_count: int,
    statistics: CollectionStatistics | None = None,
) -> list[np.ndarray]:
    """Return each word's share of its entry's score.

    A query scores at least the sum of the shares of the words it contains.
    """
    entry_ids, term_ids, impacts = _impacts(entries, term_count, statistics)
    offsets = lengths_to_offsets([len(entry) for entry in entries])
    occurrences = offsets_to_run_ids(offsets) * term_count + np.concatenate(entries)
    _, posting_idx, term_freq = np.unique(
        occurrences, return_inverse=True, return_counts=True
    )
    shares = impacts[np.lexsort((term_ids, entry_ids))] / term_freq / FULL_SCORE
    return np.split(shares[posting_idx], offsets[1:-1])


def _impacts(
    entries: Sequence[np.ndarray],
    term_count: int,
    statistics: CollectionStatistics | None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the entry ID, term ID and normalized BM25 impact of each posting.

    Postings are sorted by entry, then by descending document frequency.
    """
    lengths = np.array([len(entry) for entry in entries])
    occurrences = offsets_to_run_ids(
        lengths_to_offsets(lengths)
    ) * term_count + np.concatenate(entries)
    postings, term_freq = np.unique(occurrences, return_counts=True)
    entry_ids, term_ids = np.divmod(postings, term_count)
    collection_stats = statistics or CollectionStatistics(
        len(entries), lengths.mean(), np.bincount(term_ids)
    )
    doc_freq = collection_stats.spread[term_ids]
    idf = np.log1p((collection_stats.entries - doc_freq + 0.5) / (doc_freq + 0.5))
    length_norm = BM25_K1 * (
        1 - BM25_B + BM25_B * lengths / collection_stats.mean_length
    )
    weights = idf * term_freq * (BM25_K1 + 1) / (term_freq + length_norm[entry_ids])
    impacts = np.ceil(
        FULL_SCORE * weights / np.bincount(entry_ids, weights)[entry_ids]
    ).astype(np.int64)
    order = np.lexsort((-doc_freq, entry_ids))
    return entry_ids[order], term_ids[order], impacts[order]
