"""Tests for benchmark contamination detection, checked against a full alignment. Items and corrupted copies are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from haulbook.llm import plans, qgrams
from haulbook.llm.batches import lengths_to_offsets
from haulbook.llm.decontamination import (
    LeakRules,
    find_leaks,
    with_contamination,
    without_contaminated,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    generate_text,
    table,
)

BENCHMARK_ITEM = generate_text("item", 40).replace(" ", "_")[:100]


def to_code_points(text):
    return np.array(list(map(ord, text)), np.uint32)


def substring_edit_distance(passage, text):
    """Return the minimum edit distance between the passage and any substring of the text."""
    offsets = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    code_points = to_code_points(text)
    for i, code_point in enumerate(to_code_points(passage), 1):
        row = np.concatenate(
            [[i], np.minimum(row[:-1] + (code_points != code_point), row[1:] + 1)]
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row.min()


def apply_random_edits(text, num_edits, rng):
    edit_ops = rng.choice([[(1, "")], [(0, "x")], [(1, ""), (0, "x"), (1, "x")]])
    for num_deleted, inserted in rng.choices(edit_ops, k=num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + inserted + text[pos + num_deleted :]
    return text


@pytest.mark.parametrize("seed", range(40))
def test_qgram_filter_finds_all_matches_across_slice_and_band_boundaries(
    seed, monkeypatch
):
    monkeypatch.setattr(qgrams, "_SLICE_CHARS", 256)
    monkeypatch.setattr(qgrams, "_MAX_HITS", 100)
    rng = random.Random(seed)
    alphabet = "ab" if seed % 2 else "abcdefg"
    passages = [
        "".join(rng.choices(alphabet, k=rng.randint(30, 160))) for _ in range(8)
    ]
    edit_budgets = np.array([len(passage) // 10 for passage in passages])
    copies = (
        apply_random_edits(passage, budget + rng.randint(-1, 2), rng)
        for passage, budget in zip(passages, edit_budgets)
    )
    text = ("z" * seed).join(copies)
    index = qgrams.PassageIndex(
        to_code_points("".join(passages)),
        lengths_to_offsets(list(map(len, passages))),
        edit_budgets,
        7,
    )
    actual = {
        hit.passage: hit.edits
        for hit in sorted(
            index.search(to_code_points(text)), key=lambda hit: -hit.edits
        )
    }
    distances = enumerate(
        substring_edit_distance(passage, text) for passage in passages
    )
    assert actual == {
        passage_id: edits
        for passage_id, edits in distances
        if edits <= edit_budgets[passage_id]
    }


def test_leaks_match_full_alignment_when_benchmark_is_split_into_blocks(spark):
    rng = random.Random(1)
    items = [
        generate_text(f"item {n}", 40).replace(" ", "_")[:size]
        for n, size in enumerate([25, 30, 31, 77, 160])
    ]
    texts = [
        generate_text(n, n % 9)
        + apply_random_edits(items[n % 5], n // 5, rng)
        + generate_text(-n, n % 4)
        for n in range(100)
    ]
    passages = {(i, 0): item for i, item in enumerate(items)}
    passages |= {
        (4, n): items[4][start : start + 80]
        for n, start in enumerate(range(0, 81, 16), 1)
    }
    distances = {
        (doc_id, key): substring_edit_distance(passages[key], text)
        for doc_id, text in enumerate(texts)
        for key in passages
    }
    leaks_df = find_leaks(
        make_documents_df(spark, texts),
        table(spark, "benchmark", enumerate(items)),
        LeakRules(block_chars=120),
    )
    actual = {
        (leak.doc_id, (leak.item_id, leak.passage)): leak for leak in leaks_df.collect()
    }
    assert actual.keys() == {
        (doc_id, key)
        for (doc_id, key), edits in distances.items()
        if edits <= len(passages[key]) // 10
    }
    for (doc_id, key), leak in actual.items():
        assert (
            leak.edits
            == distances[doc_id, key]
            == substring_edit_distance(
                passages[key], texts[doc_id][leak.start : leak.end]
            )
        )


def test_flags_reformatted_embedded_and_partial_copies_but_not_halves_split_across_documents(
    spark,
):
    long_item = generate_text("long item", 90)
    filler = generate_text("filler", 40_000)
    reformatted = long_item[:200].upper().replace(" ", " \n\t ")
    texts = [
        f"\U0001f69a   {BENCHMARK_ITEM} and {BENCHMARK_ITEM}",
        filler + BENCHMARK_ITEM,
        reformatted,
        BENCHMARK_ITEM[:50],
        BENCHMARK_ITEM[50:],
        "yes",
        *EDGE_CASE_TEXTS,
    ]
    benchmark_df = table(
        spark,
        "benchmark",
        [
            (1, BENCHMARK_ITEM),
            (1, BENCHMARK_ITEM),
            (None, long_item),
            (3, None),
            (4, ""),
            (5, "yes"),
        ],
    )
    docs_df = make_documents_df(spark, texts).withColumns(
        {"leaks": lit(1), "item_id": lit(2)}
    )
    rows = collect_sorted_by_id(with_contamination(docs_df, benchmark_df))
    assert [row["doc_id"] for row in rows if row["contaminated"]] == [0, 1, 2]
    passage_spans = list(enumerate([(0, 100), (0, 80), (10, 90), (20, 100)]))
    assert [row["leaks"] for row in rows[:2]] == [
        [
            {
                "item_id": 1,
                "passage": n,
                "start": offset + start,
                "end": offset + end,
                "edits": 0,
            }
            for n, (start, end) in passage_spans
        ]
        for offset in (4, len(filler))
    ]
    assert (
        collect_sorted_by_id(without_contaminated(docs_df.union(docs_df), benchmark_df))
        == collect_sorted_by_id(docs_df.union(docs_df))[6:]
    )


def test_detects_excerpts_of_at_least_80_chars_at_any_offset(spark):
    items = [
        generate_text(f"item of {size}", 200).replace(" ", "_")[:size]
        for size in (80, 81, 97, 160, 320, 640)
    ]
    excerpts = [
        item[start : start + size]
        for item in items
        for size in (80, 240)
        for start in range(len(item) - size + 1)
    ]
    docs_df = make_documents_df(spark, [items[-1][250:310], *excerpts])
    clean_df = without_contaminated(
        docs_df, table(spark, "benchmark", enumerate(items))
    )
    assert [row["doc_id"] for row in collect_sorted_by_id(clean_df)] == [0]


def test_detects_mid_item_excerpts_and_copies_with_clustered_edits(spark):
    item = generate_text("quoted item", 60)
    copies = [
        " ".join(item.split()[20:40]),
        item[25:215],
        BENCHMARK_ITEM[:45] + "#" * 10 + BENCHMARK_ITEM[55:],
        "",
    ]
    docs_df = make_documents_df(
        spark,
        [f"{generate_text(1, 30)} {copy} {generate_text(2, 30)}" for copy in copies],
    )
    rows = collect_sorted_by_id(
        with_contamination(
            docs_df, table(spark, "benchmark", [(1, item), (2, BENCHMARK_ITEM)])
        )
    )
    assert [row["contaminated"] for row in rows] == [True, True, True, False]


def test_plan_flags_all_verbatim_matches_and_few_other_documents(spark, sample):
    items = [
        row.text
        for row in plans.read_corpus_table(spark, sample, "benchmark").collect()
    ]
    docs = collect_sorted_by_id(plans.read_corpus_table(spark, sample, "documents"))
    verbatim_ids = {
        doc["doc_id"] for doc in docs if any(item in doc["text"] for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in plans.benchmark_contamination(spark, sample)
        .where("contaminated")
        .collect()
    }
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) <= 1.1 * len(verbatim_ids)
    )
