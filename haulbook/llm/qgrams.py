"""Approximate string matching of many passages against a text: a lossless q-gram filter, then banded alignment.

If a passage of m characters occurs with at most k edits, then at least m - q + 1 - k * q of its q-grams match exactly
(the q-gram lemma), on at most k + 1 adjacent diagonals of the alignment matrix. Shared q-grams are therefore counted in
overlapping bands of diagonals, and only bands that reach this threshold are aligned. See Rasmussen, Stoye and Myers,
"Efficient q-gram filters for finding all epsilon-matches over a given length" (2006).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from haulbook.llm.batches import lengths_to_offsets, segment_positions
from haulbook.llm.words import GOLDEN_32

_SLICE_CHARS = 2**16
_MAX_HITS = 2**21
_ALIGNMENT_BATCH_SIZE = 2048


class Occurrence(NamedTuple):
    """The location of a passage match in the text, with an exclusive end."""

    passage: int
    start: int
    end: int
    edits: int


class PassageIndex:
    """A q-gram index built from passages' concatenated ``code_points``, boundary offsets and per-passage ``max_edits``."""

    def __init__(
        self,
        code_points: np.ndarray,
        passage_offsets: np.ndarray,
        max_edits: np.ndarray,
        q: int,
    ):
        self._points = code_points
        self._starts = passage_offsets[:-1]
        self._lengths = np.diff(passage_offsets)
        self._budgets, self._q = max_edits, q
        self._needed = self._lengths - q + 1 - max_edits * q
        if (self._needed < 1).any():
            raise ValueError(
                "With so many edits, a passage could occur without any intact q-gram"
            )
        # A band spans two adjacent bins of diagonals, so any k + 1 adjacent diagonals fall within one band.
        self._bin_bits = int(max(max_edits.max() - 1, 0)).bit_length()
        self._reach = int((self._lengths + max_edits).max())
        self._bins_per_passage = (_SLICE_CHARS + 2 * self._reach >> self._bin_bits) + 3

        qgram_counts = self._lengths - q + 1
        passages = np.repeat(np.arange(len(qgram_counts)), qgram_counts)
        offsets = segment_positions(qgram_counts)
        self._slot_bits = min(int(qgram_counts.sum()).bit_length() + 4, 23)
        slots = self._slots(code_points)[self._starts[passages] + offsets]
        self._entries = lengths_to_offsets(
            np.bincount(slots, minlength=2**self._slot_bits)
        ).astype(np.int32)
        self._occupied = np.diff(self._entries) > 0
        # Adding a shift to a text position gives a key that encodes both the passage and the diagonal.
        shifts = (
            (passages * self._bins_per_passage << self._bin_bits)
            + self._reach
            - offsets
        )
        self._shifts = shifts[np.argsort(slots)]

    def search(self, text: np.ndarray) -> Iterator[Occurrence]:
        """Yield matches within each passage's maximum edit distance. Duplicates are possible, but no match is missed."""
        starts = range(0, len(text), _SLICE_CHARS)
        candidates = [
            bands
            for start in starts
            for bands in self._filter(text, start, _SLICE_CHARS)
        ]
        bands = (
            np.concatenate(candidates, axis=1) if candidates else np.empty((2, 0), int)
        )
        for batch_start in range(0, bands.shape[1], _ALIGNMENT_BATCH_SIZE):
            yield from self._align(
                text, *bands[:, batch_start : batch_start + _ALIGNMENT_BATCH_SIZE]
            )

    def _slots(self, code_points: np.ndarray) -> np.ndarray:
        """Return the hash slot of each q-gram. Collisions only add hits, so they never cause false negatives."""
        hashes = np.zeros(max(len(code_points) - self._q + 1, 0), np.uint32)
        for offset in range(self._q):
            hashes += code_points[offset : offset + len(hashes)]
            hashes *= GOLDEN_32
        return (hashes >> np.uint32(32 - self._slot_bits)).astype(np.intp)

    def _filter(
        self, text: np.ndarray, start: int, length: int
    ) -> Iterator[np.ndarray]:
        """Yield the passage and lowest diagonal of each candidate band for matches that start in the given slice."""
        slots = self._slots(text[start : start + length + self._reach])
        positions = np.flatnonzero(self._occupied.take(slots))
        slots = slots.take(positions)
        entry_starts = self._entries.take(slots)
        hit_counts = self._entries.take(slots + 1) - entry_starts
        hit_offsets = lengths_to_offsets(hit_counts)
        if hit_offsets[-1] > _MAX_HITS and length > self._reach:
            yield from self._filter(text, start, length // 2)
            yield from self._filter(text, start + length // 2, length // 2)
            return
        hits = np.repeat(np.arange(len(hit_counts)), hit_counts)
        bins = self._shifts.take(
            (entry_starts - hit_offsets[:-1]).take(hits) + np.arange(len(hits))
        ) + positions.take(hits)
        bins = (bins >> self._bin_bits).astype(
            np.min_scalar_type(len(self._needed) * self._bins_per_passage)
        )
        bins.sort()

        min_hits = self._needed.min()
        lookahead = bins[min_hits - 1 :]
        lower_bins = np.unique(
            bins[: len(lookahead)][lookahead - bins[: len(lookahead)] <= 1]
        )
        band_hits = np.searchsorted(bins, lower_bins + 1, "right") - np.searchsorted(
            bins, lower_bins
        )
        passages, lower_bins = np.divmod(
            lower_bins.astype(np.int64), self._bins_per_passage
        )
        diagonals = (lower_bins << self._bin_bits) - self._reach + start
        yield np.stack([passages, diagonals])[:, band_hits >= self._needed[passages]]

    def _align(
        self, text: np.ndarray, passages: np.ndarray, diagonals: np.ndarray
    ) -> Iterator[Occurrence]:
        """Run a semi-global alignment of each passage within its band and the bin below it."""
        diagonals = diagonals - (1 << self._bin_bits)
        # Each matrix cell encodes edit distance * width + the start column of its path.
        width = 3 << self._bin_bits
        columns = np.arange(width, dtype=np.int32)[:, None]
        lengths = self._lengths[passages]
        positions = diagonals + np.arange(lengths.max() + width)[:, None]
        window = np.where(
            (positions >= 0) & (positions < len(text)),
            text.take(positions, mode="clip"),
            0,
        )
        row = np.repeat(columns, len(passages), axis=1)
        last_row = row.copy()
        for i in range(lengths.max()):
            is_mismatch = window[i : i + width] != self._points.take(
                self._starts[passages] + i, mode="clip"
            )
            deletion_costs = row[1:] + width
            row += is_mismatch * np.int32(width)
            np.minimum(row[:-1], deletion_costs, out=row[:-1])
            row = np.minimum.accumulate(row - columns * width) + columns * width
            np.copyto(last_row, row, where=lengths == i + 1)
        edits, start_columns = np.divmod(last_row.min(axis=0), width)
        alignments = np.stack(
            [
                passages,
                diagonals + start_columns,
                diagonals + lengths + last_row.argmin(axis=0),
                edits,
            ],
            axis=1,
        )
        return map(
            Occurrence._make, alignments[edits <= self._budgets[passages]].tolist()
        )
