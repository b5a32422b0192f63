"""Tests for bucketed shingle document-frequency counting, checked against a naive count."""

import random
from collections import Counter

import numpy as np
import pytest

from haulbook.llm.holders import count_unshared_shingles, list_shared_shingles

BOILERPLATE_SHINGLE = 2**64 - 1


@pytest.fixture(scope="module")
def sets():
    rng = random.Random(1)
    pool = [0, *(rng.getrandbits(64) for _ in range(900))]
    random_sets = {
        i << 33: {BOILERPLATE_SHINGLE, *rng.sample(pool, rng.randint(0, 40))}
        for i in range(60)
    }
    return random_sets | {1: set(), 2: {5, 6}}


def make_shingles_df(spark, sets):
    rows = [
        (node, np.array(list(shingles), np.uint64).tobytes())
        for node, shingles in sets.items()
    ]
    return spark.createDataFrame(rows, "node long, shingles binary")


@pytest.mark.parametrize("buckets", [1, 100])
def test_counts_unshared_shingles_per_set(spark, sets, buckets):
    doc_freq = Counter(shingle for shingles in sets.values() for shingle in shingles)
    expected = Counter(
        node
        for node, shingles in sets.items()
        for shingle in shingles
        if doc_freq[shingle] == 1
    )
    assert (
        dict(count_unshared_shingles(make_shingles_df(spark, sets), buckets).collect())
        == expected
    )


@pytest.mark.parametrize("buckets", [1, 100])
def test_lists_shared_shingles_in_global_ascending_frequency_order(
    spark, sets, buckets
):
    doc_freq = Counter(shingle for shingles in sets.values() for shingle in shingles)
    global_order = [
        shingle
        for count, shingle in sorted(zip(doc_freq.values(), doc_freq))
        if count > 1
    ]
    rows = list_shared_shingles(make_shingles_df(spark, sets), buckets).collect()
    actual = {
        node: [shingle % 2**64 for shingle in shingles] for node, shingles in rows
    }
    assert actual == {
        node: [shingle for shingle in global_order if shingle in shingles]
        for node, shingles in sets.items()
    }
