"""Tests for the toxicity classifier. The insults are made-up words."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from haulbook.llm import plans
from haulbook.llm.gru import ForwardPass, init_weights
from haulbook.llm.toxicity import (
    ToxicitySettings,
    fit_toxicity,
    train,
    with_toxicity,
    without_toxic,
)
from haulbook.llm.training import Sample, labelled_sample
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    generate_text,
    table,
    insert_words,
    write_corpus,
)

INSULTS = ("zorgwick", "zorgblat", "quaxnard")
LABELS = [int(n % 4 == 0) for n in range(240)]
TEXTS = [
    insert_words(generate_text(n, 30 + n), n, *(INSULTS * 2)[n % 3 : n % 3 + 2 * label])
    for n, label in enumerate(LABELS)
]


@pytest.fixture(scope="module")
def model():
    return train(
        Sample(pa.array(TEXTS), np.array(LABELS), 0.25), ToxicitySettings(steps=80)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.7, value.shape)
        for name, value in init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    d_logits = rng.normal(size=4)
    gradients, d_inputs = ForwardPass(weights, inputs, training=True).backward(d_logits)
    for value, gradient in [
        (inputs, d_inputs),
        *((weights[name], gradients[name]) for name in weights),
    ]:
        perturbation = 1e-6 * rng.normal(size=value.shape)
        losses = []
        for factor in (1, -2, 1):
            value += factor * perturbation
            losses.append(ForwardPass(weights, inputs).logits @ d_logits)
        assert (losses[0] - losses[1]) / 2 == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-5
        )


def test_detects_insults_at_any_position_without_flagging_long_clean_text(model):
    words = generate_text("long", 30_000).split()
    toxic_texts = [
        " ".join([*words[:pos], *INSULTS, *words[pos:]])
        for pos in (0, 39, 47, 15_001, 30_000)
    ]
    *toxic_scores, clean_score = model.scores(pa.array([*toxic_texts, " ".join(words)]))
    assert min(toxic_scores) > 0.5 > clean_score


def test_character_features_generalize_to_unseen_spellings(model):
    assert (
        model.scores(
            pa.array(
                [
                    insert_words(
                        generate_text("new", 20),
                        0,
                        "ZORGWICKS!",
                        "zorgblatty",
                        "quaxnards",
                    )
                ]
            )
        )
        > 0.5
    )


def test_scores_are_independent_of_batching(model):
    texts = [text or "" for text in (*TEXTS[:4], *EDGE_CASE_TEXTS)]
    unbatched_scores = [model.scores(pa.array([text]))[0] for text in texts]
    assert model.scores(pa.array(texts)) == pytest.approx(unbatched_scores, abs=1e-5)


def test_scores_edge_cases_and_drops_only_toxic_rows(spark, model):
    docs = make_documents_df(spark, [*EDGE_CASE_TEXTS, TEXTS[0]]).withColumns(
        {"toxicity": lit("mine"), "row": lit(1)}
    )
    scores = [
        row["toxicity"] for row in collect_sorted_by_id(with_toxicity(docs, model))
    ]
    assert scores[0] == scores[1] == scores[2] == min(scores) >= 0 and scores[
        3
    ] == pytest.approx(scores[4])
    assert (
        collect_sorted_by_id(without_toxic(docs, model))
        == collect_sorted_by_id(docs)[:-1]
    )


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 0), ([(0, 1, 0), (1, 1, None)], 0), ([(0, 1, 1), (9, 1, 0)], 1)],
)
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, labels, score):
    fitted_model = fit_toxicity(
        make_documents_df(spark, [None, "a b"]), table(spark, "labels", labels)
    )
    assert fitted_model.scores(pa.array(["", "a b"])) == pytest.approx(
        [score] * 2, abs=1e-4
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = make_documents_df(spark, TEXTS)
    labels = table(spark, "labels", [(n, 1, label) for n, label in enumerate(LABELS)])
    first, second = (
        labelled_sample(df, labels, "toxic", 10, 900)
        for df in (docs, docs.repartition(5))
    )
    assert first.texts == second.texts and first.prior == 0.25
    assert 0 < len(first.texts) <= 20 and all(
        text in TEXTS and len(text) <= 900 for text in first.texts.to_pylist()
    )


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    held_out = [
        (n, 1, label)
        for n, label in enumerate(LABELS)
        if zlib.crc32(str(n).encode()) % 5 == 0
    ]
    rows = collect_sorted_by_id(
        plans.toxicity_scores(
            spark, write_corpus(tmp_path, documents=enumerate(TEXTS), labels=held_out)
        )
    )
    assert [row["doc_id"] for row in rows if row["held_out"]] == [
        n for n, _, _ in held_out
    ]
    assert max(row["score"] for row in rows) < 1e-4


def test_held_out_recall_and_false_positive_rate_meet_thresholds(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    scored = plans.toxicity_scores(spark, folder).where("held_out")
    rows = scored.join(
        plans.read_corpus_table(spark, folder, "labels"), "doc_id"
    ).toPandas()
    assert rows.predicted[rows.toxic == 1].mean() >= 0.8
    assert rows.predicted[rows.toxic == 0].mean() <= 0.01
