"""T-occurrence search: find the sets that appear in at least T of a query's posting lists.

DivideSkip, from Li, Lu and Lu, "Efficient merging and filtering algorithms for approximate string searches" (2008),
excludes the L longest lists from the merge. A set with T occurrences must appear in at least T - L of the short lists,
which are merged using a heap with skipping. Only the resulting candidates are binary-searched in the long lists.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import islice

import numpy as np

from haulbook.llm.batches import lengths_to_offsets, segment_sums

# The coefficient mu from the paper. It is low here because probes are vectorised and heap operations are not.
_MU = 0.002
_PROBE_BATCH_SIZE = 2**16


class InvertedIndex:
    """Maps each element to a sorted posting list of the IDs of the sets that contain it.

    Sets are numbered from 0 and passed as a flat ``elements`` array delimited by ``offsets``.
    """

    def __init__(self, elements: np.ndarray, offsets: np.ndarray):
        self._bounds = offsets
        self._count = len(offsets) - 1
        _, self._lists, self._lengths = np.unique(
            elements, return_inverse=True, return_counts=True
        )
        self._starts = lengths_to_offsets(self._lengths)
        # All posting lists are stored in one sorted array, encoded as list ID * set count + set ID.
        self._postings = np.sort(
            self._lists * self._count
            + np.repeat(np.arange(self._count), np.diff(offsets))
        )
        self._members = memoryview(self._postings % self._count)
        # Number of elements in each set that also occur in another set: an upper bound on any of its overlaps.
        self.shared = segment_sums(
            (self._lengths > 1).astype(np.int64)[self._lists], offsets
        )

    def search(
        self, query: int, threshold: int, mask: bytearray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (set IDs, overlaps) batches for the sets that share at least ``threshold`` elements with ``query``.

        Only sets flagged in ``mask`` are considered. The caller may clear entries between batches to skip those sets.
        """
        list_ids = self._lists[self._bounds[query] : self._bounds[query + 1]]
        list_ids = list_ids[self._lengths[list_ids] > 1]
        if len(list_ids) < threshold:
            return
        list_ids = list_ids[np.argsort(-self._lengths[list_ids])]
        num_long = min(
            int(threshold / (_MU * math.log2(self._lengths[list_ids[0]]) + 1)),
            threshold - 1,
        )
        long_list_bases = np.sort(list_ids[:num_long])[:, None] * self._count
        merged = self._merge_skip(list_ids[num_long:], threshold - num_long, mask)
        batch_size = 1
        while batch := list(islice(merged, batch_size)):
            candidates, overlaps = np.array(batch).T
            probes = long_list_bases + candidates
            probe_results = self._postings.take(
                np.searchsorted(self._postings, probes), mode="clip"
            )
            overlaps += (probe_results == probes).sum(axis=0)
            yield candidates[overlaps >= threshold], overlaps[overlaps >= threshold]
            batch_size = min(4 * batch_size, _PROBE_BATCH_SIZE // threshold + 1)

    def _merge_skip(
        self, list_ids: np.ndarray, threshold: int, mask: bytearray
    ) -> Iterator[tuple[int, int]]:
        """Yield (set ID, count) in ID order for the sets in ``mask`` that occur in at least ``threshold`` lists."""
        members, heap = self._members, []
        popped = [
            (0, *span)
            for span in zip(
                self._starts[list_ids].tolist(), self._starts[list_ids + 1].tolist()
            )
        ]
        target = 0
        while (target := mask.find(1, target)) >= 0:
            for _, pos, end in popped:
                if (pos := bisect_left(members, target, pos, end)) < end:
                    heappush(heap, (members[pos], pos, end))
            if len(heap) < threshold:
                return
            set_id, popped = heap[0][0], []
            while heap and heap[0][0] == set_id:
                popped.append(heappop(heap))
            if len(popped) >= threshold:
                if mask[set_id]:
                    yield set_id, len(popped)
                target = set_id + 1
            else:
                # IDs below the new heap minimum can occur only in these threshold - 1 lists, so skip them.
                popped += [heappop(heap) for _ in range(threshold - 1 - len(popped))]
                target = heap[0][0]
