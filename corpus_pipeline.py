"""Pipeline that turns raw documents into packed training sequences.

The stages are toxicity filtering, near-duplicate removal, benchmark decontamination, PII redaction and sequence
packing. Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of input tables. Every stage
except packing preserves its input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haulbook.llm.decontamination import without_contaminated
from haulbook.llm.jaccard import without_near_duplicates
from haulbook.llm.personal_data import redact_personal_data
from haulbook.llm.plans import (
    pack_documents,
    read_corpus_table,
    fit_corpus_toxicity_model,
)
from haulbook.llm.toxicity import without_toxic
from haulbook.operators.skew import repartition_small_input
from haulbook.sources.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents scoring below 0.5 on a toxicity model fit to ``sf_dir``'s labels. Null and empty texts pass."""
    return without_toxic(
        repartition_small_input(docs), fit_corpus_toxicity_model(spark, sf_dir)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at a Jaccard similarity of 0.8 on 5-word shingles, keeping the smallest id in each cluster.

    Texts with no words are always kept.
    """
    return without_near_duplicates(
        repartition_small_input(docs), shingle_words=5, similarity=0.8
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table. Null and empty texts are kept."""
    return without_contaminated(
        repartition_small_input(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with tags and recompute ``n_chars``. Rows with null, empty or PII-free text are unchanged."""
    return redact_personal_data(repartition_small_input(docs), length_column="n_chars")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences. A null or empty text becomes one empty chunk."""
    return pack_documents(repartition_small_input(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing each output as Parquet in the shared scratch directory.

    Texts are never truncated, rows that share an id are kept or dropped together, and empty input gives empty output.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
