"""Tests for token counts against a reference that encodes each text without chunking."""

import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from haulbook.llm import plans
from haulbook.llm.batches import split_by_bytes
from haulbook.llm.tokens import (
    DEFAULT_TOKENIZER,
    TRAINING_TOKENIZER,
    tokenizer_path,
    with_token_counts,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    generate_text,
)

FRAGMENTS = [
    *"ab1.'é中 \n\t\r\x1c\x85\xa0   ",
    "'s",
    "<|endoftext|>",
    "<s>",
    "the",
    "文",
    "。",
]
FRAGMENTS += map(chr, (0x301, 0x2581, 0x3000))


def count_tokens_unchunked(path, texts):
    if path.endswith(".model"):
        return [
            len(ids)
            for ids in SentencePieceProcessor(model_file=path).encode(
                [text or "" for text in texts]
            )
        ]
    tokenizer = Tokenizer.from_file(path.replace(".tiktoken", ".json"))
    tokenizer.encode_special_tokens = path.endswith(".tiktoken")
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


@pytest.mark.parametrize(
    "name",
    [DEFAULT_TOKENIZER, TRAINING_TOKENIZER, "word_bpe_49k.json", "piece_bpe_32k.model"],
)
def test_chunking_preserves_token_counts(spark, name):
    rng, path = random.Random(1), tokenizer_path(name)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 30_000),
        *("".join(rng.choices(FRAGMENTS, k=n % 16)) for n in range(5000)),
    ]
    texts += ["\n" * count + "a" for count in (64, 65, 66, 67, 130, 1_100_000)]
    result = with_token_counts(
        make_documents_df(spark, texts).withColumn("n_tokens", lit("old")),
        path,
        batch_bytes=9000,
    )
    assert [
        row["n_tokens"] for row in collect_sorted_by_id(result)
    ] == count_tokens_unchunked(path, texts)


def test_skips_chunking_when_vocabulary_tokens_span_spaces(spark, tmp_path):
    Tokenizer(models.BPE({"a": 0, " ": 1, "a ": 2}, [("a", " ")])).save(
        path := f"{tmp_path}/spanning.json"
    )
    assert (
        with_token_counts(make_documents_df(spark, ["a a a "]), path).first().n_tokens
        == 3
    )


def test_batches_are_balanced_by_bytes_and_preserve_all_texts():
    texts = ["x" * 99] * 10 + ["é" * 4 + "x"] * 100
    batches = [batch.to_pylist() for batch in split_by_bytes(pa.array(texts), 600)]
    assert sum(batches, []) == texts and list(map(len, batches)) == [5, 5, 50, 50]


def test_plan_counts_tokens_for_every_document(spark, sample):
    texts = [
        doc["text"]
        for doc in collect_sorted_by_id(
            plans.read_corpus_table(spark, sample, "documents")
        )
    ]
    expected = [
        (len(text.encode()), n, n > 1024)
        for text, n in zip(texts, count_tokens_unchunked(tokenizer_path(), texts))
    ]
    assert [
        tuple(row.values())[1:]
        for row in collect_sorted_by_id(plans.token_counts(spark, sample))
    ] == expected


def test_counts_are_correct_for_texts_containing_the_separator(spark):
    path = tokenizer_path(TRAINING_TOKENIZER)
    texts = ["\0", "one\0two \0\0 three\0", generate_text(1, 50)]
    result = with_token_counts(make_documents_df(spark, texts).coalesce(1), path)
    assert [
        row["n_tokens"] for row in collect_sorted_by_id(result)
    ] == count_tokens_unchunked(path, texts)
