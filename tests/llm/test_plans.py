"""Tests for plans (against reference SQL and on empty tables) and the pipeline. All injected text is synthetic."""

import duckdb
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from haulbook.llm import plans, plans_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    generate_text,
    table,
    insert_words,
    write_corpus,
)
from tests.support import assert_same_rows, computed_ahead

PLANS = [
    plans.toxicity_scores,
    plans.personal_data_spans,
    plans.warc_round_trip,
    plans.balanced_shards,
    plans.jaccard_join,
    plans.packed_sequences,
    plans.benchmark_contamination,
    plans.token_counts,
    plans.quality_verdicts,
    corpus_pipeline.run,
]
REFERENCE_SQL = {
    plans.warc_round_trip: plans_sql.WARC_ROUND_TRIP,
    plans.jaccard_join: plans_sql.JACCARD_JOIN,
}


@pytest.fixture(scope="module")
def empty(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("stated", REFERENCE_SQL, ids=lambda plan: plan.__name__)
def test_plan_matches_reference_sql(spark, sample, stated):
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{sample}/{name}.parquet')"
            )
        assert_same_rows(
            stated(spark, sample),
            connection.sql(REFERENCE_SQL[stated]).to_arrow_table(),
        )


def test_each_stage_removes_only_its_target_content(spark, tmp_path, monkeypatch):
    benchmark_text = generate_text("item", 30)
    clean = {n: generate_text(n, 120) for n in range(150)}
    toxic = {
        n: insert_words(generate_text(n, 120), n, "zorgwick", "quaxnard")
        for n in range(200, 250)
    }
    injected = {
        300: clean[0],
        301: clean[1] + " more",
        400: f"{generate_text(400, 50)} {benchmark_text}",
        500: "mail ann@example.com",
    }
    docs = [
        (n, text, "xx", f"source {n % 7}", len(text))
        for n, text in (clean | toxic | injected).items()
    ]
    labels = [(n, 1, int(n in toxic)) for n in (*clean, *toxic)]
    folder = write_corpus(
        tmp_path, documents=docs, labels=labels, benchmark=[(1, benchmark_text)]
    )

    results = {}
    original_materialize = corpus_pipeline.materialize
    monkeypatch.setattr(
        corpus_pipeline,
        "materialize",
        lambda df, name: results.setdefault(name, original_materialize(df, name)),
    )
    assert corpus_pipeline.run(spark, folder) is results["packing"]
    retained_ids = [
        [row["doc_id"] for row in collect_sorted_by_id(result)]
        for result in results.values()
    ]
    assert retained_ids == [
        [*clean, *extra_ids]
        for extra_ids in ([300, 301, 400, 500], [400, 500], [500], [500], [500])
    ]
    assert tuple(collect_sorted_by_id(results["personal_data"])[-1].values()) == (
        500,
        "mail [EMAIL]",
        "xx",
        "source 3",
        12,
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_preserves_edge_case_rows_and_columns_with_conflicting_names(
    spark, empty, name, stage
):
    rows = [
        (n, text, None, None, len(text or ""))
        for n, text in enumerate(dict.fromkeys(EDGE_CASE_TEXTS))
    ]
    conflicting_columns = "row toxicity node fingerprint component_id leaks redacted n_tokens cluster length a.b".split()
    docs = table(spark, "documents", [*rows, rows[3], (None,)]).withColumns(
        dict.fromkeys(conflicting_columns, lit("mine"))
    )
    result = stage(spark, docs, empty)
    if name == "packing":
        assert_same_rows(
            result.where("piece = 0").select("doc_id"), docs.select("doc_id")
        )
    else:
        assert result.columns == docs.columns and collect_sorted_by_id(
            result
        ) == collect_sorted_by_id(docs)


@pytest.fixture(scope="module")
def result_of(request, spark, empty):
    with computed_ahead(request, spark, empty) as get_result:
        yield get_result


@pytest.mark.parametrize("plan", PLANS, ids=lambda plan: plan.__name__)
def test_plan_runs_on_empty_tables(result_of, plan):
    assert len(result_of(plan)) == 0
