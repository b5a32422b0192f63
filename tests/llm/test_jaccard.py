"""Tests for the Jaccard similarity join, checked against a brute-force pairwise comparison."""

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from haulbook.llm.batches import lengths_to_offsets
from haulbook.llm.cells import BlockSize, CellSearch
from haulbook.llm.components import connected_components
from haulbook.llm.divide_skip import InvertedIndex
from haulbook.llm.jaccard import jaccard_groups, without_near_duplicates
from haulbook.operators.skew import BROADCAST_BYTES
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    generate_text,
    table,
    insert_words,
)


def make_similar_texts():
    """Generate chains of diverging near-duplicates, texts with a shared passage, small-vocabulary texts and edge cases."""
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, "ONE", "É a", "é a", "a  b\tc", "A b c", "a b c d"]
    for group_id in range(12):
        variants = [generate_text(group_id, rng.choice([8, 30, 90]))]
        for i in range(rng.choice([1, 5, 30])):
            variants.append(
                insert_words(
                    rng.choice(variants), rng.random(), *generate_text(i, i % 3).split()
                )
            )
        texts += variants
    texts += [
        f"{generate_text('passage', 60)} {generate_text(f'own {n}', n // 2)}"
        for n in range(40)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randint(3, 40))) for _ in range(60)]
    rng.shuffle(texts)
    return texts


def brute_force_jaccard(texts, shingle_size, threshold):
    shingle_sets = []
    for text in texts:
        words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
        shingle_sets.append(
            {
                tuple(words[i : i + shingle_size])
                for i in range(max(len(words) - shingle_size + 1, 1))
            }
            - {()}
        )
    groups, link_counts = list(range(len(shingle_sets))), [0] * len(shingle_sets)
    for (a, set_a), (b, set_b) in combinations(enumerate(shingle_sets), 2):
        if set_a and len(set_a & set_b) >= Fraction(str(threshold)) * len(
            set_a | set_b
        ):
            low, high = sorted((groups[a], groups[b]))
            groups = [low if group == high else group for group in groups]
            link_counts[a] += 1
            link_counts[b] += 1
    return [
        (n, len(shingle_sets[n]), groups[n], link_counts[n])
        for n in range(len(shingle_sets))
    ]


@pytest.mark.parametrize(
    ("size", "similarity", "block", "count_links"),
    [
        (4, 0.85, BlockSize(sets=4), False),
        (5, 0.8, BlockSize(shingles=500), True),
        (2, 0.3, BlockSize(), True),
    ],
)
def test_groups_and_link_counts_match_brute_force(
    spark, settings, size, similarity, block, count_links
):
    settings({BROADCAST_BYTES[0]: "0"})
    rows = collect_sorted_by_id(
        jaccard_groups(
            make_documents_df(spark, make_similar_texts()),
            size,
            similarity,
            count_links,
            block,
        )
    )
    expected = [
        row[: 3 + count_links]
        for row in brute_force_jaccard(make_similar_texts(), size, similarity)
    ]
    assert [tuple(row.values()) for row in rows] == expected


def test_threshold_is_inclusive_and_edge_case_rows_are_grouped(spark):
    def make_number_text(start, count):
        return " ".join(map(str, range(start, start + count)))

    rows = [
        (1, make_number_text(0, 17)),
        (2, make_number_text(0, 20)),
        (3, make_number_text(100, 16)),
        (4, make_number_text(100, 19)),
    ]
    rows += [
        (5, make_number_text(200, 50_000)),
        (6, make_number_text(201, 50_000)),
        (7, make_number_text(200, 40_000)),
    ]
    rows += [rows[1], (None, rows[0][1])]
    actual = collect_sorted_by_id(
        jaccard_groups(table(spark, "documents", rows), 1, 0.85)
    )
    assert [row["component_id"] for row in actual] == [1, 1, 1, 3, 4, 5, 5, 7, None]


def test_large_near_duplicate_group_is_connected_in_one_linear_pass(spark, monkeypatch):
    search_calls = []
    original_search = CellSearch._search
    monkeypatch.setattr(
        CellSearch,
        "_search",
        lambda *args: search_calls.append(1) or original_search(*args),
    )
    texts = [f"{generate_text('template', 60)} {i}" for i in range(3000)]
    groups_df = jaccard_groups(
        make_documents_df(spark, texts), block=BlockSize(sets=100)
    )
    assert (
        groups_df.where("component_id = 0").count() == 3000 and len(search_calls) == 1
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    texts = [
        None,
        None,
        "",
        generate_text(1, 99),
        generate_text(1, 100),
        generate_text(1, 99).upper().lower(),
        generate_text(2, 100),
    ]
    docs_df = make_documents_df(spark, texts).select(
        lit("mine").alias("component_id"), lit(1).alias("node"), "*"
    )
    assert collect_sorted_by_id(
        deduplicated_df := without_near_duplicates(docs_df)
    ) == collect_sorted_by_id(docs_df.where("doc_id NOT IN (4, 5)"))
    assert deduplicated_df.columns == docs_df.columns


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.sets(st.integers(0, 12), min_size=1), min_size=2, max_size=25),
    st.integers(1, 8),
    st.randoms(),
)
def test_divide_skip_returns_exactly_the_candidates_meeting_overlap_threshold(
    sets, threshold, rng
):
    index = InvertedIndex(
        np.array([element for elements in sets for element in elements]),
        lengths_to_offsets(list(map(len, sets))),
    )
    candidate_mask = bytearray([0, *(rng.random() < 0.8 for _ in sets[1:])])
    overlaps = [
        (set_id, len(elements & sets[0]))
        for set_id, elements in enumerate(sets)
        if candidate_mask[set_id]
    ]
    actual = [
        pair
        for batch in index.search(0, threshold, candidate_mask)
        for pair in zip(*batch)
    ]
    assert actual == [pair for pair in overlaps if pair[1] >= threshold]


def test_connected_components_on_shuffled_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 520)),
        (7777, 7777),
    ]
    roots = dict(
        connected_components(
            spark.createDataFrame(edges, "node long, other long")
        ).collect()
    )
    assert roots == dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(501, 520), 999], 500
    )
