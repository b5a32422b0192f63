"""Tests for the tables exported to the provider and auditors."""

from urllib.parse import urlsplit

import pyarrow.parquet as pq

from haulbook.jobs.exports import quarantine_records
from haulbook.plans.status import ordered_status_log
from tests.crafted import make_response
from tests.support import FORCE_SKEW_SPLIT_CONFIG, day, make_df, values


def test_status_log_is_sorted_across_files_and_overwrites_previous_export(
    spark, settings, sample, tmp_path
):
    settings(FORCE_SKEW_SPLIT_CONFIG)
    ordered_status_log(spark, sample, output=str(tmp_path))
    exported = ordered_status_log(spark, sample, day("2023-06-30"), str(tmp_path))
    files = (
        pq.ParquetFile(urlsplit(file).path) for file in sorted(exported.inputFiles())
    )
    line_numbers = [
        line_no for file in files for line_no in file.read()["line_no"].to_pylist()
    ]
    assert len(exported.inputFiles()) == 8
    assert line_numbers == list(range(1, exported.count() + 1))
    assert max(values(exported, "status_ts")).date() <= day("2023-06-30")


def test_quarantine_rerun_overwrites_only_its_run_date(spark, tmp_path):
    def quarantine(run_date, body):
        responses = make_df(
            spark, "api_responses", [make_response("A", body, run_date=run_date)]
        )
        return values(
            quarantine_records(responses, str(tmp_path)), "run_date", "raw_element"
        )

    first = (day("2024-01-11"), "null")
    second = (day("2024-01-21"), '"x"')
    assert quarantine("2024-01-11", {"data": [None]}) == [first]
    for _ in range(2):
        assert quarantine("2024-01-21", {"data": [{}, "x"]}) == [first, second]
    assert quarantine("2024-01-21", {}) == [first]
