"""Exact Jaccard similarity self-join of documents on word shingles, and the resulting connected components.

1. Deduplicate: documents with identical shingle sets collapse into one node, so duplicates add no further work.
2. Prefilter: a shingle unique to one node contributes to no overlap. Counting over a fixed fraction of the hash space
   proves that most nodes have too many such shingles to match. This has no false negatives and avoids most of the shuffle.
3. Prefix filter: the remaining nodes list their shared shingles, rarest first. Matching nodes share a shingle in their
   prefixes, and all nodes with that prefix shingle go to the same cell. Boilerplate sorts last and creates no cell.
4. Verify: in each cell, a T-occurrence search over inverted lists computes the overlaps (`haulbook.llm.cells`).

Shingles are compared by 64-bit hashes and whole sets by 128-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from fractions import Fraction
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    when,
)

from haulbook.llm.batches import lengths_to_offsets, with_text_metrics
from haulbook.llm.cells import BlockSize, CellSearch
from haulbook.llm.holders import (
    count_unshared_shingles,
    list_shared_shingles,
    pack_numbers,
)
from haulbook.llm.words import hash_words, ngram_hashes
from haulbook.operators.skew import join_lookup
from haulbook.sources.scratch import materialize, materialize_and_clean_up

_SHINGLE_SET_SCHEMA = "n_shingles long, fingerprint binary, shingles binary"
# The prefilter samples this multiple of (1 - threshold), the fraction of a set that a matching set may lack.
_PREFILTER_MARGIN = Fraction(8, 5)
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def jaccard_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    count_links: bool = False,
    block: BlockSize = BlockSize(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    A shingle set holds the distinct n-grams of ``shingle_words`` words in the full, ASCII-lowercased text; a shorter
    text is one shingle. Two rows are linked if the exact Jaccard similarity of their sets is at least ``similarity``.
    ``count_links`` adds ``n_links``, the number of other rows linked to each row. This is quadratic in the number of
    distinct texts in a component, whereas computing only the components skips pairs that are already connected.

    A text that is null or has no words has no links. Neither does a row with a null id, whose component is null.
    Duplicate rows are preserved and linked like any identical texts. Other columns are ignored, and empty input gives
    empty output.
    """
    threshold = Fraction(similarity).limit_denominator(10**6)
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "The similarity must be above 0 and at most 1, and a shingle has at least one word"
        )
    with _eager_shuffle_cleanup(docs.sparkSession):
        return materialize_and_clean_up(
            partial(
                _similarity_join, docs, shingle_words, threshold, count_links, block
            ),
            "jaccard-groups",
        )


def without_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Drop near duplicates, keeping the rows with the smallest ``doc_id`` in each `jaccard_groups` component.

    Columns are unchanged. Rows that share an id are kept or dropped together, and rows with a null id are kept.
    """
    components = jaccard_groups(docs, shingle_words, similarity)
    duplicate_ids = components.where(col("doc_id") != col("component_id")).select(
        "doc_id"
    )
    return join_lookup(docs, duplicate_ids, "doc_id", "left_anti").to(docs.schema)


def shingle_sets(
    texts: pa.Array, shingle_words: int, share: Fraction
) -> dict[str, object]:
    """Return the size, fingerprint and a sample of each text's shingle set.

    The sample holds the shingles in the lowest ``share`` of the hash space, serialized with `pack_numbers`.
    """
    word_hashes, offsets = hash_words(pc.ascii_lower(texts))
    hashes = ngram_hashes(word_hashes, offsets, shingle_words)
    n_words = np.diff(offsets)
    counts = np.minimum(n_words, np.maximum(n_words - shingle_words + 1, 1))
    max_hash = np.uint64(int(share * (2**64 - 1)))
    sizes, fingerprints, samples = [], [], []
    for start, count in zip(offsets.tolist(), counts.tolist()):
        shingles = np.sort(hashes[start : start + count])
        shingles = np.concatenate(
            [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
        )
        sizes.append(len(shingles))
        fingerprints.append(xxhash.xxh3_128_digest(shingles))
        samples.append(shingles[: shingles.searchsorted(max_hash, "right")])
    packed_samples = pack_numbers(
        np.concatenate(samples), lengths_to_offsets(list(map(len, samples)))
    )
    return {
        "n_shingles": sizes,
        "fingerprint": fingerprints,
        "shingles": packed_samples,
    }


def _similarity_join(
    docs: DataFrame,
    shingle_words: int,
    threshold: Fraction,
    count_links: bool,
    block: BlockSize,
) -> DataFrame:
    sample_fraction = min(_PREFILTER_MARGIN * (1 - threshold), 1)
    sampled_sets = _with_shingle_sets(
        docs.select("doc_id", "text"), shingle_words, sample_fraction
    )
    doc_sets = materialize(
        sampled_sets.withColumn("node", monotonically_increasing_id()), "shingle-screen"
    )
    can_link = (col("n_shingles") > 0) & col("doc_id").isNotNull()
    nodes = doc_sets.where(can_link).groupBy("fingerprint", "n_shingles")
    nodes = nodes.agg(
        F.min("node").alias("node"),
        F.min("doc_id").alias("doc_id"),
        F.count("*").alias("copies"),
    )
    nodes = materialize(nodes, "shingle-sets")

    candidates = materialize(
        _prefilter_candidates(
            doc_sets, nodes, threshold, _num_buckets(nodes, sample_fraction, block)
        ),
        "suspects",
    )
    build_shared_sets = partial(
        _shared_shingles,
        docs,
        candidates,
        shingle_words,
        threshold,
        _num_buckets(candidates, Fraction(1), block),
    )
    shared_sets = materialize_and_clean_up(build_shared_sets, "shared-shingles")
    search = CellSearch(
        shared_sets, _assign_cells(shared_sets, threshold), threshold, block
    )
    roots, link_counts = (
        search.count_links() if count_links else (search.connect(), None)
    )

    nodes_with_roots = join_lookup(nodes, roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    components = join_lookup(
        nodes_with_roots,
        nodes_with_roots.groupBy("root").agg(F.min("doc_id").alias("component_id")),
        "root",
    )
    components = components.select("fingerprint", "component_id", "node", "copies")
    result = join_lookup(
        doc_sets.select("doc_id", "n_shingles", "fingerprint"),
        components,
        "fingerprint",
        "left",
    )
    columns = {
        "component_id": when(can_link, col("component_id")).otherwise(col("doc_id"))
    }
    if count_links:
        result = join_lookup(result, link_counts, "node", "left")
        columns["n_links"] = when(
            can_link, col("copies") - 1 + coalesce("links", lit(0))
        ).otherwise(0)
    return result.withColumns(columns).select("doc_id", "n_shingles", *columns)


def _with_shingle_sets(
    docs: DataFrame, shingle_words: int, share: Fraction
) -> DataFrame:
    compute_sets = partial(shingle_sets, shingle_words=shingle_words, share=share)
    return with_text_metrics(
        docs, lambda: compute_sets, _SHINGLE_SET_SCHEMA, 2**22
    ).drop("text")


def _min_overlap(threshold: Fraction) -> Column:
    """Return the minimum number of shingles that a set must share with any matching set."""
    return expr(
        f"(n_shingles * {threshold.numerator} + {threshold.denominator - 1}) DIV {threshold.denominator}"
    )


def _num_buckets(nodes: DataFrame, share: Fraction, block: BlockSize) -> int:
    """Return the number of block-sized buckets needed to hold the fraction ``share`` of the nodes' shingles."""
    (total_shingles,) = nodes.agg(F.sum("n_shingles")).first()
    return max(ceil(share * (total_shingles or 0) / block.shingles), 1)


def _prefilter_candidates(
    doc_sets: DataFrame, nodes: DataFrame, threshold: Fraction, buckets: int
) -> DataFrame:
    """Return the nodes that can still reach the minimum overlap after excluding shingles known to be unshared."""
    unshared_counts = count_unshared_shingles(
        join_lookup(doc_sets, nodes.select("node"), "node", "left_semi"), buckets
    )
    max_overlap = col("n_shingles") - coalesce("alone", lit(0))
    return (
        nodes.join(unshared_counts, "node", "left")
        .where(max_overlap >= _min_overlap(threshold))
        .drop("alone")
    )


def _shared_shingles(
    docs: DataFrame,
    suspects: DataFrame,
    shingle_words: int,
    threshold: Fraction,
    buckets: int,
) -> DataFrame:
    """Return the candidate nodes with enough shared shingles to match, listing those ``shingles`` rarest first."""
    candidate_keys = suspects.select(
        "doc_id", "node", col("fingerprint").alias("wanted")
    )
    full_sets = _with_shingle_sets(
        join_lookup(docs.select("doc_id", "text"), candidate_keys, "doc_id"),
        shingle_words,
        Fraction(1),
    )
    full_sets = (
        full_sets.where(col("fingerprint") == col("wanted"))
        .select("node", "shingles")
        .dropDuplicates(["node"])
    )
    shared_shingles = list_shared_shingles(
        materialize(full_sets, "whole-sets"), buckets
    )
    shared_sets = join_lookup(
        shared_shingles, suspects.select("node", "n_shingles", "copies"), "node"
    )
    return shared_sets.where(size("shingles") >= _min_overlap(threshold))


def _assign_cells(shared_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``cell`` and ``node`` assignments such that any two matching nodes share at least one cell.

    A shingle's cell id is the smallest node with that shingle in its prefix, so shingles shared by the same nodes map
    to a single cell. From the first shingle that two nodes share, their overlap is bounded by the remaining length of
    either list (``reach``). This positional filter excludes a node from cells where the bound is too low for any match.
    """
    numerator, denominator = threshold.as_integer_ratio()

    def can_meet_threshold(other_size_col: str) -> Column:
        return col("reach") * (numerator + denominator) >= numerator * (
            col("n_shingles") + col(other_size_col)
        )

    prefix = F.slice(
        "shingles", 1, (size("shingles") - _min_overlap(threshold) + 1).cast("int")
    )
    postings = shared_sets.select(
        "node", "n_shingles", size("shingles").alias("listed"), posexplode(prefix)
    )
    postings = postings.selectExpr(
        "node", "n_shingles", "col AS shingle", "bigint(listed - pos) AS reach"
    )
    # A node can only be the smaller set of a matching pair if it could match a set of its own size.
    min_size = F.min(when(can_meet_threshold("n_shingles"), col("n_shingles"))).alias(
        "smallest"
    )
    cells = postings.groupBy("shingle").agg(
        F.min("node").alias("cell"), min_size, F.count("*").alias("holders")
    )
    cells = materialize(
        cells.where("holders > 1 AND smallest IS NOT NULL").drop("holders"),
        "shingle-cells",
    )
    return (
        postings.join(cells, "shingle")
        .where(can_meet_threshold("smallest"))
        .select("cell", "node", "n_shingles")
        .distinct()
    )


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files as soon as each step is materialized instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
