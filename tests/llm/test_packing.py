"""Tests for packing documents into sequences."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from haulbook.llm import plans
from haulbook.llm.packing import best_fit, pack_sequences
from tests.llm.corpus import generate_text, write_corpus


def run_packing(spark, rows, capacity, **options):
    docs_df = spark.createDataFrame(
        rows, "doc_id long, n_tokens long, source string, piece long"
    )
    return pack_sequences(
        docs_df, capacity, col("n_tokens"), col("source"), col("piece"), **options
    ).toPandas()


def assert_valid_packing(chunks, capacity):
    for _, sequence in chunks.sort_values(["position", "n_tokens"]).groupby(
        "sequence_id"
    ):
        assert list(sequence.position) == [0, *sequence.n_tokens.cumsum()[:-1]]
        assert sequence.n_tokens.sum() <= capacity
        assert (
            sequence.source.dropna().is_unique and sequence.cluster.dropna().is_unique
        )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 10), *[st.sampled_from([0, 0, 1, 2, 4])] * 2),
        min_size=1,
        max_size=40,
    )
)
def test_best_fit_assigns_each_item_to_fullest_compatible_bin(items):
    bins, expected = [], []
    for size, source, cluster in items:
        loads = {
            n: sum(item[0] for item in bin_items) for n, bin_items in enumerate(bins)
        }
        compatible_bins = [
            n
            for n, bin_items in enumerate(bins)
            if not any(s & source or c & cluster for _, s, c in bin_items)
        ]
        best_bin = max(
            (n for n in compatible_bins if loads[n] + size <= 10),
            key=loads.get,
            default=len(bins),
        )
        bins += [[]] * (best_bin == len(bins))
        bins[best_bin].append((size, source, cluster))
        expected.append((best_bin, loads.get(best_bin, 0)))
    assert best_fit(*zip(*items), 10) == expected


def test_skewed_source_and_cluster_never_repeat_within_a_sequence(spark):
    rng = random.Random(1)
    rows = [
        (n, rng.randint(1, 99), str(n % 3 and n % 50), n if n % 9 > 2 else -1)
        for n in range(1500)
    ]
    chunks = run_packing(spark, rows, 100, pieces_per_lane=300)
    assert sorted(chunks.doc_id) == list(range(1500))
    assert chunks.n_tokens.sum() / (100 * chunks.sequence_id.nunique()) > 0.9
    assert_valid_packing(chunks, 100)


def test_splits_only_oversized_documents_and_packs_edge_case_rows(spark):
    rows = [
        (1, 25, "a", 1),
        (2, 10, "a", 2),
        (3, 0, None, None),
        (4, None, None, None),
        *[(5, 2, "b", 5)] * 2,
    ]
    chunks = run_packing(spark, [*rows, (None, 1, None, None)], 10)
    token_spans = chunks.fillna({"doc_id": 0})[
        ["doc_id", "first_token", "n_tokens"]
    ].itertuples(index=False, name=None)
    unsplit_spans = [(2, 0, 10), (3, 0, 0), (4, 0, 0), (5, 0, 2), (5, 0, 2)]
    assert sorted(token_spans) == [
        (0, 0, 1),
        (1, 0, 10),
        (1, 10, 10),
        (1, 20, 5),
        *unsplit_spans,
    ]
    assert_valid_packing(chunks, 10)


def test_plan_separates_near_and_exact_duplicates_regardless_of_id(spark, tmp_path):
    text_a = generate_text(1, 60)
    text_b = generate_text(2, 60)
    groups = [
        [(1, text_a), (2, f"{text_a} more"), (None, f"{text_a} again"), (3, text_a)],
        [(3, text_b), (4, f"{text_b} more")],
        [(5, ""), (6, None)],
        [(7, generate_text(3, 60))],
    ]
    docs = [
        (*doc, "xx", f"{group_id}-{n}")
        for group_id, group in enumerate(groups)
        for n, doc in enumerate(group)
    ]
    chunks = plans.packed_sequences(
        spark, write_corpus(tmp_path, documents=docs)
    ).toPandas()
    assert sorted(chunks.source) == [
        doc[3] for doc in docs
    ] and chunks.cluster.nunique() == len(groups)
    for _, duplicates in chunks.groupby(chunks.source.str[0]):
        assert duplicates.sequence_id.is_unique and duplicates.cluster.nunique() == 1


def test_plan_packs_all_tokens_with_high_efficiency(spark, sample):
    chunks = plans.packed_sequences(spark, sample).toPandas()
    token_counts = plans.token_counts(spark, sample).toPandas()
    assert chunks.groupby("doc_id").n_tokens.sum().to_dict() == dict(
        zip(token_counts.doc_id, token_counts.n_tokens)
    )
    assert chunks.n_tokens.sum() / (2048 * chunks.sequence_id.nunique()) > 0.98
    assert_valid_packing(chunks, 2048)
