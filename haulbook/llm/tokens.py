"""Token counts from a published tokenizer, encoded in batches inside Arrow functions. Only lengths come back.

Texts are cut where no token can span the cut, so that no call to the tokenizer holds a long text and the counts still
add up exactly. Equal pieces within an Arrow batch are encoded once.
"""

from __future__ import annotations

import base64
import os
import re
import string
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from haulbook.llm.batches import (
    ARROW_BATCH_BYTES,
    MetricsFn,
    split_by_bytes,
    segment_sums,
    utf8_bytes,
    with_text_metrics,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# The same vocabulary as a rank file, which encodes several times faster and takes special strings for ordinary text.
TRAINING_TOKENIZER = "byte_bpe_50k.tiktoken"

_ENCODE_BATCH_BYTES = 2**16
# As a special token, this lets one call encode many texts, each by itself, provided that none of them holds it.
_TEXT_END = "\0"
# The first UTF-8 bytes of all white space beyond ASCII, and of the mark that SentencePiece writes for a space.
_TWO_BYTE_BLANK = 0xC2
_THREE_BYTE_BLANKS = (0xE1, 0xE3)
# An ideographic comma or full stop after a character from U+5000 to U+9FFF, in UTF-8.
_STOP_AFTER_IDEOGRAPH = re.compile(rb"\xe3\x80[\x81\x82](?<=[\xe5-\xe9].....)")
_SPLIT_CHARS = string.punctuation + string.digits
_PROBE_TEXT = " It's 12.5 km,\n\nof the   naïve\tone (in a day) - 中文。 \n and  so on, e.g. mp3 here!\n"
# How byte-level BPE divides a text before it merges, which a rank file does not say. Long white space is taken 64
# characters at a time, which matches the same and keeps the library's backtracking stack from overflowing.
_RANK_FILE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?:\s{64}(?=\s\s))*\s+(?!\S)|\s+"

# Gives the number of tokens in each of some texts.
TokenCountFn = Callable[[list[str]], list[int]]
# Gives the pieces of some texts, and the offsets that divide those among the texts.
SplitFn = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]


def tokenizer_path(name: str = DEFAULT_TOKENIZER, folder: str | None = None) -> str:
    """The path of a vocabulary file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def with_token_counts(
    docs: DataFrame, tokenizer: str, batch_bytes: int = 2 * ARROW_BATCH_BYTES
) -> DataFrame:
    """``docs`` with ``n_tokens``, in place of any column of that name.

    ``tokenizer`` is a ``.json`` file for tokenizers, a ``.model`` for SentencePiece or a ``.tiktoken`` file. Only the
    application reads it. No begin or end token is added and nothing is truncated or padded; special strings inside a
    text count as the library counts them. A null or empty text has 0 tokens. Long texts are counted whole, though a
    single word is always encoded in one piece. Repeated rows stay repeated, and no rows give no rows.
    """
    path = Path(tokenizer)
    loaders = {
        ".json": _from_tokenizers,
        ".model": _from_sentencepiece,
        ".tiktoken": _from_ranks,
    }
    if path.suffix not in loaders:
        raise ValueError(
            f"A tokenizer file ends in one of {', '.join(loaders)}; {path.name} does not"
        )
    load = loaders[path.suffix]
    content = path.read_bytes()

    def start() -> MetricsFn:
        counter = load(content)
        return lambda texts: {"n_tokens": counter.count(texts)}

    return with_text_metrics(docs, start, "n_tokens long", batch_bytes)


@dataclass(frozen=True)
class _TokenCounter:
    """A library's batch encoder, and a way to cut texts that changes none of its counts."""

    lengths: TokenCountFn
    split: SplitFn

    def count(self, texts: pa.Array) -> np.ndarray:
        pieces, bounds = self.split(texts)
        distinct = pieces.dictionary_encode()
        batches = split_by_bytes(distinct.dictionary, _ENCODE_BATCH_BYTES)
        # By way of NumPy, strings reach Python in a tenth of the time that ``to_pylist`` takes.
        listed = (batch.to_numpy(zero_copy_only=False).tolist() for batch in batches)
        lengths = np.array(
            [length for batch in listed for length in self.lengths(batch)], np.int64
        )
        return segment_sums(lengths[distinct.indices.to_numpy()], bounds)


def _build_validated_counter(
    lengths: TokenCountFn, *splits: SplitFn, probe: str = _PROBE_TEXT
) -> _TokenCounter:
    """The counter with the first of ``splits`` that keeps the count of ``probe``, or else one that never cuts."""
    counters = (
        _TokenCounter(lengths, split)
        for split in (*splits, lambda texts: (texts, np.arange(len(texts) + 1)))
    )
    return next(
        counter
        for counter in counters
        if counter.count(pa.array([probe])).tolist() == lengths([probe])
    )


def _from_tokenizers(content: bytes) -> _TokenCounter:
    from tokenizers import Tokenizer

    # A task owns one core; the library would otherwise start a thread for each of the machine's.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    special = " a ".join(
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    return _build_validated_counter(
        lambda texts: list(
            map(len, tokenizer.encode_batch_fast(texts, add_special_tokens=False))
        ),
        partial(_split_after_words, marks="".join(set(_SPLIT_CHARS) - set(special))),
        _split_after_words,
        probe=_PROBE_TEXT + special + _PROBE_TEXT,
    )


def _from_ranks(content: bytes) -> _TokenCounter:
    from tiktoken import Encoding

    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    end = max(ranks.values()) + 1
    encoding = Encoding(
        "ranks",
        pat_str=_RANK_FILE_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={_TEXT_END: end},
    )

    def lengths(texts: list[str]) -> list[int]:
        joined = _TEXT_END.join([*texts, ""])
        if joined.count(_TEXT_END) > len(texts):
            return list(map(len, map(encoding.encode_ordinary, texts)))
        ends = np.flatnonzero(
            encoding.encode_to_numpy(joined, allowed_special="all") == end
        )
        return (np.diff(ends, prepend=-1) - 1).tolist()

    return _build_validated_counter(
        lengths, partial(_split_after_words, marks=_SPLIT_CHARS)
    )


def _from_sentencepiece(content: bytes) -> _TokenCounter:
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=content)
    return _build_validated_counter(
        lambda texts: list(map(len, processor.encode(texts, num_threads=1))),
        _split_on_single_spaces,
    )


def _split_after_words(texts: pa.Array, marks: str = "") -> tuple[pa.Array, np.ndarray]:
    """Cut where ASCII white space follows anything but white space.

    With ``marks``, also cut where one of them follows a letter and where a stop follows an ideograph, which divides
    texts that have no spaces.
    """
    data, bounds = utf8_bytes(texts)
    is_space = (data == 32) | ((data >= 9) & (data <= 13))
    starts = np.zeros(len(data) + 1, bool)
    starts[1:-1] = is_space[1:] & ~_possible_whitespace_mask(data)[:-1]
    is_letter = (data | 32) - np.uint8(ord("a")) < 26
    word_ends = np.flatnonzero(is_letter[:-1] & ~(is_letter | is_space)[1:]) + 1
    starts[word_ends] = np.isin(data[word_ends], list(marks.encode()))
    if marks:
        starts[[stop.start() for stop in _STOP_AFTER_IDEOGRAPH.finditer(data)]] = True
    return _split_at_offsets(data, bounds, starts)


def _split_on_single_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Cut at each single space between two words and leave it out: SentencePiece puts one before every input."""
    data, bounds = utf8_bytes(texts)
    solid = np.pad(~_possible_whitespace_mask(data), 1)
    lone = np.append((data == 32) & solid[:-2] & solid[2:], False)
    lone[bounds] = lone[bounds - 1] = False
    return _split_at_offsets(
        data[~lone[:-1]],
        bounds - np.searchsorted(np.flatnonzero(lone), bounds),
        np.roll(lone, 1)[~lone],
    )


def _possible_whitespace_mask(data: np.ndarray) -> np.ndarray:
    """Marks the first and last byte of every white space character, and of some others."""
    two = data == _TWO_BYTE_BLANK
    three = (data >= _THREE_BYTE_BLANKS[0]) & (data <= _THREE_BYTE_BLANKS[1])
    blank = (data <= 32) | two | three
    blank[1:] |= two[:-1]
    blank[2:] |= three[:-2]
    return blank


def _split_at_offsets(
    data: np.ndarray, bounds: np.ndarray, starts: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    starts[bounds] = True
    offsets = np.flatnonzero(starts)
    pieces = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    return pieces, np.searchsorted(offsets, bounds)
