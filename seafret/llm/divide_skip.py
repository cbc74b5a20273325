"""T-occurrence search over inverted lists using DivideSkip (Li, Lu and Lu, ICDE 2008)."""

import math
from bisect import bisect_left
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np

from seafret.llm.words import sizes_to_offsets

# Cost of a binary search probe relative to a heap operation. Determines the number of long lists.
_LOOKUP_COST = 0.0085
# Tokens per 64-bit signature word, for a record of average length.
_TOKENS_PER_WORD = 8


class InvertedIndex:
    """Maps each token to a sorted posting list of the ids of the records that contain it."""

    def __init__(self, tokens: np.ndarray, record_ids: np.ndarray, n_records: int):
        self._n_records = n_records
        self._lengths = np.bincount(tokens)
        self._offsets = sizes_to_offsets(self._lengths)
        self._postings = np.sort(tokens * n_records + record_ids)
        self._records = memoryview(self._postings % n_records)

        # The most frequent tokens get dedicated bits in one half of the signature. All other
        # tokens share the second half.
        self._n_bits = 64 * (len(tokens) // (n_records * _TOKENS_PER_WORD) + 1)
        ranks = np.argsort(np.argsort(-self._lengths))
        half = self._n_bits // 2
        self._bits = np.where(ranks < half, ranks, half + ranks % half)
        self._signatures = self._signatures_of(tokens, record_ids, n_records)
        self._n_hidden = np.bincount(record_ids, minlength=n_records) - _popcount(
            self._signatures
        )

    def search(
        self, tokens: np.ndarray, candidates: np.ndarray, min_overlap: np.ndarray
    ) -> Iterator[int]:
        """Yield the ``candidates`` that contain at least ``min_overlap[record_id]`` of ``tokens``.

        ``candidates`` must be sorted in ascending order. A record in T posting lists is in at least
        T - L of them once the L longest are excluded. The short lists are merged to find these
        records, and only those are looked up in the long lists.
        """
        candidates = candidates[
            self._overlap_bounds(tokens, candidates) >= min_overlap[candidates]
        ]
        if not len(candidates):
            return
        threshold = int(min_overlap[candidates].min())
        tokens = tokens[np.argsort(self._lengths[tokens])]
        cost_factor = _LOOKUP_COST * math.log2(self._lengths[tokens[-1]]) + 1
        n_long = min(threshold - 1, int(threshold / cost_factor))
        rare_tokens = tokens[: len(tokens) - n_long]
        frequent_tokens = tokens[len(tokens) - n_long :]
        for record_id, count in self._merge_skip(
            rare_tokens, threshold - n_long, memoryview(candidates)
        ):
            probes = frequent_tokens * self._n_records + record_id
            found = self._postings.take(
                self._postings.searchsorted(probes), mode="clip"
            )
            if count + np.count_nonzero(found == probes) >= min_overlap[record_id]:
                yield record_id

    def _overlap_bounds(self, tokens: np.ndarray, record_ids: np.ndarray) -> np.ndarray:
        """Return an upper bound on each record's overlap with ``tokens``.

        Near duplicates share most of their posting lists, so the merge cannot skip them even when
        they are below the threshold. Each shared token either accounts for a bit set in both
        signatures or collides in both with another token mapped to the same bit.
        """
        (query_signature,) = self._signatures_of(tokens, np.zeros_like(tokens), 1)
        n_collisions = np.minimum(
            self._n_hidden[record_ids], len(tokens) - _popcount(query_signature)
        )
        return _popcount(self._signatures[record_ids] & query_signature) + n_collisions

    def _signatures_of(
        self, tokens: np.ndarray, record_ids: np.ndarray, n_records: int
    ) -> np.ndarray:
        bits = np.zeros((n_records, self._n_bits), bool)
        bits[record_ids, self._bits[tokens]] = True
        return np.packbits(bits, axis=1).view(np.uint64)

    def _merge_skip(
        self, tokens: np.ndarray, threshold: int, candidates: memoryview
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(record_id, count)`` for candidates in at least ``threshold`` of the tokens' lists."""
        record_ids = self._records
        heap = []
        lower_bound = 0
        pending = list(
            zip(self._offsets[tokens].tolist(), self._offsets[tokens + 1].tolist())
        )
        while (index := bisect_left(candidates, lower_bound)) < len(candidates):
            record_id = candidates[index]
            while heap and heap[0][0] < record_id:
                pending.append(heappop(heap)[1:])
            for cursor, end in pending:
                cursor = bisect_left(record_ids, record_id, cursor, end)
                if cursor < end:
                    heappush(heap, (record_ids[cursor], cursor, end))
            if len(heap) < threshold:
                return
            pending = []
            while heap and heap[0][0] == record_id:
                pending.append(heappop(heap)[1:])
            if len(pending) >= threshold:
                yield record_id, len(pending)
                lower_bound = record_id + 1
            else:
                # Skip to the head of the T-th list, since earlier records cannot meet the threshold.
                while len(pending) < threshold - 1:
                    pending.append(heappop(heap)[1:])
                lower_bound = heap[0][0]


def _popcount(signatures: np.ndarray) -> np.ndarray:
    return np.bitwise_count(signatures).sum(axis=-1, dtype=np.int64)
