"""Vectorised tokenisation of text batches, and hashing of word and character n-grams."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from haulbook.llm.batches import lengths_to_offsets, code_points, utf8_bytes

# Odd multipliers derived from the golden ratio (Fibonacci hashing), which mix the low bits into the high bits.
GOLDEN_64 = np.uint64(0x9E3779B97F4A7C15)
GOLDEN_32 = np.uint32(0x9E3779B1)

# Words of up to this many bytes use vectorised hashing in 8-byte blocks; longer words are hashed individually.
_SHORT_WORD_BYTES = 64
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. The words of text ``i`` are ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Tokenise on ASCII whitespace (space, and tab through carriage return)."""
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        offsets = lengths_to_offsets(tokens.value_lengths().to_numpy())
        empty_idx = np.flatnonzero(codes == pc.index(encoded.dictionary, "").as_py())
        return cls(
            encoded.dictionary,
            np.delete(codes, empty_idx),
            offsets - np.searchsorted(empty_idx, offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def respelt(self, replacements: pa.Array) -> Words:
        """Return a copy with each vocabulary entry replaced, merging entries that become duplicates."""
        encoded = replacements.dictionary_encode()
        return Words(
            encoded.dictionary, encoded.indices.to_numpy()[self.codes], self.bounds
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        entries = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, entries), np.uint64, len(entries)
        )[self.codes]

    def begins_ngram(self, size: int) -> np.ndarray:
        """Return a mask of the words that start a complete n-gram of ``size`` words within their text."""
        mask = np.ones(len(self.codes), bool)
        mask[_segment_tail_indices(self.bounds, size - 1)] = False
        return mask


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each word and the word offsets of each text.

    Tokenises like `Words`, but hashes the raw bytes without building a vocabulary.
    """
    data, text_offsets = utf8_bytes(texts)
    is_word_byte = np.pad((data != 32) & (data - np.uint8(9) > 4), 1)
    continues_word = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(is_word_byte[1:] ^ continues_word)
    lengths = np.flatnonzero(is_word_byte[:-1] ^ continues_word) - starts

    uint64_view = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))
    hashes = _splitmix64_finalize(lengths.astype(np.uint64))
    pending_idx = np.arange(len(starts))
    for offset in range(0, _SHORT_WORD_BYTES, 8):
        active_idx = pending_idx if offset else slice(None)
        remaining_bytes = lengths[active_idx] - offset
        block = uint64_view[starts[active_idx] + offset] & _LOW_BYTE_MASKS.take(
            remaining_bytes, mode="clip"
        )
        hashes[active_idx] = _splitmix64_finalize(hashes[active_idx] ^ block)
        pending_idx = pending_idx[remaining_bytes > 8]
    for word_idx in pending_idx.tolist():
        hashes[word_idx] = xxhash.xxh3_64_intdigest(
            data[starts[word_idx] : starts[word_idx] + lengths[word_idx]]
        )
    return hashes, np.searchsorted(starts, text_offsets)


def ngram_hashes(hashes: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """Hash the n-gram of ``size`` words starting at each word, truncating it at the end of the text."""
    combined = hashes.copy()
    for shift in range(1, size):
        shifted = np.roll(hashes, -shift)
        shifted[_segment_tail_indices(offsets, shift)] = 0
        combined ^= combined >> np.uint64(32)
        combined *= GOLDEN_64
        combined += shifted
    return combined


def character_ngrams(
    vocabulary: pa.Array, sizes: Sequence[int], bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash the character n-grams of each word into buckets, after padding the word with a space on both sides.

    Returns a bucket matrix with one row per size and one column per character, and the column offsets of each word.
    An n-gram that would extend past the end of its word is assigned to bucket 0.
    """
    space = pa.scalar(" ", vocabulary.type)
    char_codes, offsets = code_points(
        pc.binary_join_element_wise(space, space, vocabulary)
    )
    rolling_hash = np.zeros(len(char_codes), np.uint32)
    buckets = []
    for size in range(1, max(sizes) + 1):
        rolling_hash += np.roll(char_codes, 1 - size)
        rolling_hash *= GOLDEN_32
        if size in sizes:
            buckets.append((rolling_hash >> np.uint32(32 - bits)).astype(np.intp))
            buckets[-1][_segment_tail_indices(offsets, size - 1)] = 0
    return np.stack(buckets), offsets


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser in place. It is bijective, and every input bit affects every output bit."""
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    values ^= values >> np.uint64(31)
    return values


def _segment_tail_indices(offsets: np.ndarray, length: int) -> np.ndarray:
    """Return the last ``length`` indices of each segment delimited by ``offsets``."""
    indices = offsets[1:, None] - np.arange(1, length + 1)
    return indices[indices >= offsets[:-1, None]]
