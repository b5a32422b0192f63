"""Tests for the quality rules against a brute-force reference, and for the model on held-out documents."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from haulbook.llm import plans
from haulbook.llm.quality import fit_quality, platt_scaling, with_quality
from haulbook.llm.training import is_held_out, sigmoid
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    generate_text,
    table,
)

WORD_PATTERN = re.compile(r"[^ \t-\r]+")


def brute_force_quality_metrics(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat_words,
        "base_failed": len(words) < 10 or 100 * n_repeat_words > 20 * len(words),
    }


def test_metrics_match_brute_force_and_filter_falls_back_to_rules_without_labels(spark):
    rng = random.Random(1)
    numbers = [" ".join(map(str, range(count))) for count in (9, 10, 39, 40)]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 30_000) * 2,
        *numbers,
        *(f"a b c d e {middle} a b c d e" for middle in numbers),
    ]
    texts += [
        "".join(rng.choices(["a ", "a ", "A\n", "#é\r\n", "\n", " ", "\xa0"], k=n % 60))
        for n in range(600)
    ]
    docs = make_documents_df(spark, texts).withColumns(
        {"kept": lit("old"), "n_words": lit("old")}
    )
    for row in collect_sorted_by_id(
        with_quality(docs, fit_quality(docs, table(spark, "labels", [])))
    ):
        expected = brute_force_quality_metrics(row["text"] or "")
        assert {name: row[name] for name in expected} == expected and row[
            "kept"
        ] != row["base_failed"]


def test_platt_scaling_recovers_true_parameters():
    rng = np.random.default_rng(0)
    margins = rng.normal(0, 10, 20_000)
    labels = (rng.random(len(margins)) < sigmoid(0.2 * margins - 1)).astype(int)
    assert platt_scaling(margins, labels) == pytest.approx((0.2, -1), rel=0.1)


def test_fits_with_one_example_per_class(spark):
    docs = make_documents_df(
        spark, [generate_text(1, 50), generate_text(2, 50).replace(" ", "### ")]
    )
    model = fit_quality(docs, table(spark, "labels", [(0, 1), (1, 0)]))
    assert [row["kept"] for row in collect_sorted_by_id(with_quality(docs, model))] == [
        True,
        False,
    ]


def test_model_is_accurate_and_calibrated_on_held_out_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    scored = plans.quality_verdicts(spark, folder).where(
        is_held_out() & ~col("base_failed")
    )
    rows = scored.join(
        plans.read_corpus_table(spark, folder, "labels"), "doc_id"
    ).toPandas()
    assert (
        rows.kept[rows.quality == 1].mean() >= 0.99
        and rows.kept[rows.quality == 0].mean() <= 0.1
    )
    assert rows.quality_score.mean() == pytest.approx(rows.quality.mean(), abs=0.02)
