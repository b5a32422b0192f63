"""Plans expressible in SQL must match their reference queries on both typical and edge-case tables."""

import json

import pytest

from haulbook.plans import (
    history,
    history_sql,
    responses,
    responses_sql,
    steps,
)
from tests.support import assert_same_rows, computed_ahead, query_tables


@pytest.fixture(scope="module")
def result_of(request, spark, tables):
    with computed_ahead(request, spark, tables) as get_result:
        yield get_result


def test_quarantined_records_match_sql_ignoring_json_formatting(spark, tables):
    def normalize_json(table):
        rows = table.to_pylist()
        json_strings = (
            json.dumps(json.loads(row["raw_element"], parse_int=float), sort_keys=True)
            for row in rows
        )
        return [
            row | {"raw_element": json_string}
            for row, json_string in zip(rows, json_strings)
        ]

    actual = responses.quarantine_bad_records(spark, tables).toArrow()
    assert_same_rows(
        normalize_json(actual),
        normalize_json(query_tables(tables, responses_sql.QUARANTINE_BAD_RECORDS)),
    )


def test_manifest_matches_input_after_second_load(spark, tables):
    manifest_df = history.history_partitioned_load(spark, tables)
    assert_same_rows(
        manifest_df.drop("data_files"),
        query_tables(tables, history_sql.MONTH_CONTROL_TOTALS),
    )
    assert manifest_df.where("data_files < 1").isEmpty()


def test_compaction_preserves_rows_and_leaves_no_stale_data(spark, tables):
    report_df = history.history_compaction(spark, tables)
    assert_same_rows(
        report_df.drop("files_before", "files_after"),
        query_tables(tables, history_sql.COMPACTED_TOTALS),
    )
    assert (
        report_df.where("files_after <> 1").isEmpty()
        and not report_df.where("files_before > 1").isEmpty()
    )
