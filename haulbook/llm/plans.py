"""Plans that run each operator with its production settings on a folder of tables: ``plan(spark, folder)``.

The folder holds ``documents``, ``labels``, ``benchmark`` and ``pages``, each as a ``NAME.parquet`` file or directory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
    xxhash64,
)

from haulbook.llm.batches import sanitize_text
from haulbook.llm.decontamination import with_contamination
from haulbook.llm.jaccard import jaccard_groups
from haulbook.llm.packing import pack_sequences
from haulbook.llm.personal_data import PII_TYPES, with_personal_data
from haulbook.llm.quality import fit_quality, with_quality
from haulbook.llm.sharding import assign_shards
from haulbook.llm.tokens import TRAINING_TOKENIZER, tokenizer_path, with_token_counts
from haulbook.llm.toxicity import ToxicityModel, fit_toxicity, with_toxicity
from haulbook.llm.training import is_held_out
from haulbook.llm.urls import UrlRule, classify_urls, mine_block_rules
from haulbook.llm.warc import read_chunks, summarize_records, write_archives
from haulbook.operators.skew import join_lookup, repartition_small_input
from haulbook.sources.scratch import create_scratch_dir

URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fit_corpus_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Fit the toxicity model on the folder's labelled documents, excluding the 20% holdout set."""
    return fit_toxicity(
        read_corpus_table(spark, folder, "documents"),
        _read_training_labels(spark, folder),
    )


def pack_documents(
    docs: DataFrame, capacity: int = 2048, tokenizer: str | None = None
) -> DataFrame:
    """Pack documents by token count so that no source or text appears twice in a sequence."""
    docs_with_counts = _with_training_tokens(
        docs.select("doc_id", "source", "text"), tokenizer
    )
    return pack_sequences(
        docs_with_counts,
        capacity,
        col("n_tokens"),
        col("source"),
        xxhash64(sanitize_text()),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity ``score``, predicted label at a 0.5 threshold, and holdout flag."""
    return with_toxicity(
        _read_texts(spark, folder), fit_corpus_toxicity_model(spark, folder)
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-kind counts and a digest of each document's plain PII, plus all ``spans``, including obfuscated ones."""

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_plain_spans(kind: str) -> Column:
        return (
            size(F.filter(plain_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    all_spans = col("personal_data")
    plain_spans = F.filter(all_spans, lambda span: ~span.disguised)
    return with_personal_data(_read_texts(spark, folder)).select(
        "doc_id",
        *map(count_plain_spans, PII_TYPES),
        sha2(serialize_spans(plain_spans), 256).alias("base_sha256"),
        serialize_spans(all_spans).alias("spans"),
        (size(all_spans) - size(plain_spans)).cast("long").alias("n_disguised"),
    )


def classify_pages(
    spark: SparkSession, folder: str, labelled_urls: DataFrame
) -> DataFrame:
    """Classify pages by `URL_RULES`, falling back to rules mined from ``labelled_urls`` (``url``, ``blocked``)."""
    pages = read_corpus_table(spark, folder, "pages").select("page_id", "url")
    classified_pages = classify_urls(pages, URL_RULES, mine_block_rules(labelled_urls))
    return classified_pages.select(
        "page_id", "host", "path", "rule", "verdict", "mined_rule"
    )


def warc_round_trip(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the pages as WARC archives to ``output`` or a scratch directory, then read back and summarize each record."""
    archives = write_archives(
        read_corpus_table(spark, folder, "pages"),
        output or create_scratch_dir(spark, "warc"),
    )
    return summarize_records(read_chunks(archives)).select(
        col("headers")["page-id"].cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        col("original_headers")["page-id"].cast("long").alias("refers_to"),
        "intact",
    )


def balanced_shards(
    spark: SparkSession, folder: str, shards: int = 24, tokenizer: str | None = None
) -> DataFrame:
    """Assign each document a shard and slot, co-locating identical texts. Row size is the text's byte length plus 8."""
    doc_sizes = _with_training_tokens(_read_texts(spark, folder), tokenizer).select(
        "doc_id",
        (coalesce(octet_length("text"), lit(0)).cast("long") + 8).alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        xxhash64(coalesce("text", lit(""))).alias("text_hash"),
        "n_tokens",
    )
    return assign_shards(
        doc_sizes, shards, col("size"), col("n_tokens"), col("text_hash")
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "n_tokens",
    )


def jaccard_join(
    spark: SparkSession, folder: str, shingle_words: int = 4, similarity: float = 0.85
) -> DataFrame:
    """Return each document's shingle count and the smallest id in its near-duplicate cluster."""
    return jaccard_groups(_read_texts(spark, folder), shingle_words, similarity)


def packed_sequences(
    spark: SparkSession, folder: str, capacity: int = 2048, tokenizer: str | None = None
) -> DataFrame:
    """Return each document piece's placement. No source or near-duplicate cluster appears twice in a sequence."""
    docs = repartition_small_input(
        read_corpus_table(spark, folder, "documents")
    ).select("doc_id", "source", "text")
    docs_with_counts = (
        _with_training_tokens(docs, tokenizer)
        .withColumn("text_hash", xxhash64(sanitize_text()))
        .drop("text")
    )
    clustered_docs = join_lookup(
        docs_with_counts, _find_near_duplicates(docs), "text_hash", "left"
    )
    cluster = coalesce("component_id", "text_hash")
    return pack_sequences(
        clustered_docs, capacity, col("n_tokens"), col("source"), cluster
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, and list the matched passages and their locations."""
    flagged_docs = with_contamination(
        _read_texts(spark, folder), read_corpus_table(spark, folder, "benchmark")
    )
    return flagged_docs.select("doc_id", "contaminated", "leaks")


def token_counts(
    spark: SparkSession, folder: str, limit: int = 1024, tokenizer: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether the token count exceeds ``limit``."""
    return with_token_counts(
        _read_texts(spark, folder), tokenizer or tokenizer_path()
    ).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > limit).alias("over_limit"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts, calibrated quality score and filter result. Training excludes the 20% holdout set."""
    model = fit_quality(
        read_corpus_table(spark, folder, "documents"),
        _read_training_labels(spark, folder),
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return with_quality(_read_texts(spark, folder), model).select(
        "doc_id", *count_columns, "base_failed", "kept", "quality_score"
    )


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_small_input(
        read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    )


def _with_training_tokens(docs: DataFrame, tokenizer: str | None) -> DataFrame:
    return with_token_counts(docs, tokenizer or tokenizer_path(TRAINING_TOKENIZER))


def _find_near_duplicates(docs: DataFrame) -> DataFrame:
    """Map each ``text_hash`` to ``component_id``, the smallest hash in its near-duplicate cluster.

    Hashes that map to themselves are omitted. Texts are keyed by hash because ids may be null or duplicated, and
    identical texts with no words are also duplicates.
    """
    texts = docs.select(xxhash64(sanitize_text()).alias("doc_id"), "text")
    components = jaccard_groups(
        texts, shingle_words=5, similarity=0.8
    ).withColumnRenamed("doc_id", "text_hash")
    return (
        components.where(col("text_hash") != col("component_id"))
        .select("text_hash", "component_id")
        .distinct()
    )


def _read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_corpus_table(spark, folder, "labels").where(~is_held_out())
