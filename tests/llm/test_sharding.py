"""Tests for balancing shards by bytes, tokens and row count."""

import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from haulbook.llm import plans
from haulbook.llm.sharding import assign_shards, dot_product_packing, write_shards
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted_by_id, write_corpus


def run_sharding(spark, rows, num_shards, num_partitions=2, **options):
    docs = spark.createDataFrame(
        rows, "doc_id long, bytes long, tokens long, group long"
    ).repartition(num_partitions)
    docs = docs.withColumns({"shard": lit("old"), "draw": lit("mine")})
    return assign_shards(
        docs, num_shards, col("bytes"), col("tokens"), col("group"), **options
    )


def assert_contiguous_slots(assignments):
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in assignments.groupby("shard").slot
    )


def test_packing_picks_highest_dot_product_among_bins_with_capacity():
    capacity = np.array([[5.0, 1, 9], [5, 9, 1], [0.5, 50, 50]])
    demands = np.array([[1.0, 4, 0], [2, 0, 4], [9, 1, 1], [0.5, 1, 1]])
    assert dot_product_packing(demands, capacity).tolist() == [1, 0, 1, 2]


def test_balances_bytes_tokens_and_rows_with_many_lanes_regardless_of_partitioning(
    spark,
):
    rng = random.Random(1)
    sizes = [int(rng.lognormvariate(6, 1)) for _ in range(6000)]
    rows = [
        (n, size, size // rng.randint(1, 6), n if n % 3 else n % 40)
        for n, size in enumerate(sizes)
    ]
    first, second = (
        run_sharding(spark, rows, 6, num_partitions, groups_per_lane=500)
        for num_partitions in (2, 5)
    )
    assignments = first.toPandas()
    loads = assignments.groupby("shard").agg(
        {"bytes": "sum", "tokens": "sum", "slot": "count"}
    )
    assert ((loads.max() / loads.min()) < [1.01, 1.1, 1.1]).all()
    assert (
        assignments.groupby("group").shard.nunique() == 1
    ).all() and collect_sorted_by_id(first) == collect_sorted_by_id(second)
    assert_contiguous_slots(assignments)


@pytest.mark.parametrize(("size", "shards_of_group"), [(500, 8), (8, 1)])
def test_skewed_group_is_split_only_if_it_exceeds_shard_capacity(
    spark, size, shards_of_group
):
    rows = [
        (n, size, 0, None) if n % 3 == 0 else (n, 10 + n % 997, n % 300, n)
        for n in range(3000)
    ]
    assignments = run_sharding(spark, rows, 8).toPandas()
    loads = assignments.groupby("shard").bytes.sum()
    assert len(loads) == 8 and loads.max() / loads.min() < 1.02
    assert assignments[assignments.group.isna()].shard.nunique() == shards_of_group


def test_null_and_duplicate_rows_get_slots_and_files_are_sorted_by_slot(
    spark, tmp_path
):
    result = run_sharding(
        spark,
        [(None, None, None, None), (1, 5, 1, 1), (1, 5, 1, 1), (2, 10**12, 1, 2)],
        2,
    )
    assert len(assignments := result.toPandas()) == 4 and set(assignments.draw) == {
        "mine"
    }
    write_shards(result, f"{tmp_path}/shards")
    for shard, rows in assignments.groupby("shard"):
        assert pq.read_table(f"{tmp_path}/shards/shard={shard}")[
            "slot"
        ].to_pylist() == list(range(len(rows)))


def test_plan_computes_size_and_checksum_of_edge_cases_and_colocates_duplicates(
    spark, tmp_path
):
    rows = collect_sorted_by_id(
        plans.balanced_shards(
            spark, write_corpus(tmp_path, documents=enumerate(EDGE_CASE_TEXTS))
        )
    )
    encoded = [(text or "").encode() for text in EDGE_CASE_TEXTS]
    assert [(row["size"], row["text_crc32"]) for row in rows] == [
        (len(b) + 8, zlib.crc32(b)) for b in encoded
    ]
    assert rows[3]["shard"] == rows[4]["shard"]


def test_plan_produces_24_balanced_shards(spark, sample):
    assignments = plans.balanced_shards(spark, sample).toPandas()
    loads = assignments.groupby("shard")["size"].sum()
    assert list(loads.index) == list(range(24)) and loads.max() / loads.min() < 1.01
    assert_contiguous_slots(assignments)
