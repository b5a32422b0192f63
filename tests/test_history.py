"""Tests for history writes (Parquet and database) and the tables derived from the history."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from haulbook.jobs.history import StoredHistory, refresh_summary
from haulbook.operators.usage import MONTHLY_SUMMARY_SCHEMA, monthly_summary
from haulbook.plans import history as plans
from haulbook.schemas import MONTH_COLUMNS
from haulbook.sources.storage import SnapshotTable
from tests.crafted import make_fact
from tests.support import (
    NAN,
    make_arrow_table,
    assert_same_rows,
    make_df,
    values,
    write_tables,
)

EXISTING_FACTS = [
    make_fact("A", "2023-12-31"),
    make_fact("A", "2024-01-05", traction=None),
    make_fact("B", "2024-01-05"),
]


def make_pending_df(spark, *facts):
    rows = [
        row | {"write_seq": seq, "load_date": row["record_date"].replace(day=1)}
        for seq, row in enumerate(facts)
    ]
    return make_df(spark, "pending_facts", rows)


@pytest.fixture
def stored(spark, tmp_path):
    history = StoredHistory(spark, f"{tmp_path}/history")
    history.load(make_df(spark, "telemetry_history", EXISTING_FACTS))
    return history


@pytest.fixture(params=["stored", "in_database"])
def target(request, spark):
    """Return a history store and a function that reads it, for each storage backend."""
    history = request.getfixturevalue(request.param)
    return history, (
        history.read if request.param == "stored" else lambda: history.read(spark)
    )


def test_save_does_not_rewrite_unaffected_partitions(spark, stored):
    december_files = stored.read([("2023", "12")]).inputFiles()
    stored.save(make_pending_df(spark, make_fact("C", "2024-01-06")))
    assert stored.read([("2023", "12")]).inputFiles() == december_files
    assert stored.partitions(since=1) == [("2024", "1")]


def test_reload_overwrites_only_affected_partitions_and_empty_load_is_noop(
    spark, stored
):
    stored.load(make_df(spark, "telemetry_history", [make_fact("C", "2024-01-01")]))
    files = sorted(Path(stored.path).rglob("*"))
    stored.load(make_df(spark, "telemetry_history", []))
    assert sorted(Path(stored.path).rglob("*")) == files
    assert_same_rows(stored.read(), [EXISTING_FACTS[0], make_fact("C", "2024-01-01")])


def test_load_of_unclustered_input_writes_one_file_per_month(spark, tmp_path):
    rows = [
        make_fact(f"P{n}", f"{2020 + n % 3}-{1 + n // 3 % 12:02d}-01")
        for n in range(720)
    ]
    history = StoredHistory(spark, str(tmp_path))
    history.load(make_df(spark, "telemetry_history", rows).repartition(8))
    assert len(history.read().inputFiles()) == len(history.partitions()) == 36
    assert_same_rows(history.read(), rows)


def test_partition_is_derived_from_record_date_for_edge_case_rows(spark, stored):
    min_date_fact = make_fact("A", "0001-01-01")
    wrong_month_fact = make_fact("A", "2023-12-31", year=2024, month=1, score=1.0)
    stored.save(make_pending_df(spark, min_date_fact, wrong_month_fact))
    assert_same_rows(
        stored.read(),
        [min_date_fact, EXISTING_FACTS[0] | {"score": 1.0}, *EXISTING_FACTS[1:]],
    )


def test_load_rejects_files_with_missing_column(spark, tmp_path):
    pq.write_table(
        make_arrow_table("telemetry_history", EXISTING_FACTS).drop(["odometer"]),
        tmp_path / "telemetry_history.parquet",
    )
    with pytest.raises(ValueError, match="odometer"):
        plans.history_partitioned_load(spark, str(tmp_path))


def test_incremental_summary_includes_all_saves_since_last_refresh(
    spark, stored, tmp_path
):
    summary = SnapshotTable(
        spark, f"{tmp_path}/summary", MONTHLY_SUMMARY_SCHEMA, MONTH_COLUMNS
    )
    refresh_summary(stored, summary, monthly_summary)
    stored.save(make_pending_df(spark, make_fact("A", "2024-01-05", distance_km=7.0)))
    stored.save(make_pending_df(spark, make_fact("A", "2024-02-01")))
    for _ in range(2):
        refresh_summary(stored, summary, monthly_summary)
    assert_same_rows(summary.read(), monthly_summary(stored.read()))
    assert (summary.commit.version, sorted(summary.partitions(since=1))) == (
        2,
        [("2024", "1"), ("2024", "2")],
    )


def test_unit_repair_changes_only_confirmed_distances(spark, tmp_path):
    rows = [
        make_fact(plate, "2024-01-05", distance_km=km)
        for plate, km in zip("ABCD", (90_000.0, 3000.0, 104_000.0, NAN))
    ]
    plans.distance_unit_repair(
        spark, write_tables(tmp_path, telemetry_history=rows), output=str(tmp_path)
    )
    repaired = StoredHistory(spark, f"{tmp_path}/repaired_history").read()
    assert_same_rows(repaired, [rows[0] | {"distance_km": 90.0}, *rows[1:]])
