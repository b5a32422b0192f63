"""Tests for byte-level word hashing against dictionary-encoded words."""

import pyarrow as pa
import pytest

from haulbook.llm.words import Words, hash_words
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text

ONE_BYTE_APART = [
    " ".join("a" * pos + "b" + "a" * (size - pos) for pos in range(size + 1))
    for size in range(80)
]
CONTROL_CHAR_TEXTS = ["a", "b", "", "ab", "a\0 a\0\0 \0 \x08a\x0ea\x0ba"]


@pytest.mark.parametrize(
    "texts",
    [
        [""],
        [" \t", "\r"],
        CONTROL_CHAR_TEXTS,
        ONE_BYTE_APART * 2,
        [generate_text(1, 9000)],
        EDGE_CASE_TEXTS,
    ],
)
def test_hashes_match_if_and_only_if_words_are_equal(texts):
    batch = pa.array(["left out", *(text or "" for text in texts)])[1:]
    (hashes, bounds), words = hash_words(batch), Words.of(batch)
    assert bounds.tolist() == words.bounds.tolist()
    assert (
        len(set(hashes)) == len(set(words.codes)) == len(set(zip(hashes, words.codes)))
    )
    assert hashes[bounds[-2] :].tolist() == hash_words(batch[-1:])[0].tolist()
