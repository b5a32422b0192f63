"""Test a shared history table with multiple writers, external readers, crash recovery and compaction."""

import re
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, udf

from haulbook.jobs.compaction import compact_history
from haulbook.jobs.history import StoredHistory
from haulbook.operators.skew import BROADCAST_BYTES
from haulbook.plans import streams, sync_sql
from haulbook.schemas import HISTORY
from haulbook.sources import files
from haulbook.sources.files import Folder
from haulbook.sources.tables import read_registry, read_table_stream
from haulbook.streaming import history as history_streams
from haulbook.streaming.history import HistoryUpsert, ResponseSync
from haulbook.streaming.readings import DailyRollup
from haulbook.streaming.status import CurrentStatus
from tests.crafted import (
    LOOKUP_TABLES,
    make_response_body,
    make_fact,
    registry,
    make_response,
)
from tests.support import (
    assert_same_rows,
    at,
    day,
    make_df,
    query_tables,
    values,
    write_tables,
)
from tests.test_physical_plans import get_physical_plan
from tests.test_streams import FileFeed, make_reading

NO_BROADCAST_CONFIG = {
    BROADCAST_BYTES[0]: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def write(plate, record_date, distance_km, seq=1, load_date="2024-01-13"):
    return make_fact(
        plate,
        record_date,
        distance_km=distance_km,
        write_seq=seq,
        load_date=day(load_date),
    )


class HistoryWriters:
    """A history table seeded with one row, and its three write paths. Each call creates a new job."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.folder = base_dir
        self.path = f"{base_dir}/history"
        self.registry = read_registry(
            spark, write_tables(base_dir / "tables", **registry("A", "B"))
        )
        self.history().load(
            make_df(spark, "telemetry_history", [make_fact("A", "2024-01-05")])
        )

    def history(self):
        return StoredHistory(self.spark, self.path)

    def save(self, *rows):
        self.history().save(make_df(self.spark, "pending_facts", rows))

    def stream_rows(self, *rows):
        job = HistoryUpsert(self.spark, self.path, f"{self.folder}/upsert")
        job.apply(job.prepare(make_df(self.spark, "pending_facts", rows)))

    def stream_responses(self, *rows):
        job = ResponseSync(self.registry, self.path, "NEW", f"{self.folder}/sync")
        job.apply(job.prepare(make_df(self.spark, "api_responses", rows)))

    def as_outsider(self):
        """Read the Parquet files directly, as an external reader unaware of commits would."""
        rows = values(pq.read_table(self.path), "plate", "record_date", "distance_km")
        return [(plate, record_date.day, km) for plate, record_date, km in rows]

    def on_storage(self):
        return sorted(Path(self.path).rglob("*"))


@pytest.fixture
def writers(spark, tmp_path):
    return HistoryWriters(spark, tmp_path)


def test_handles_redelivery_and_superseded_responses_with_stream_and_batch_writers(
    writers,
):
    writers.stream_rows(write("C", "2024-01-07", 1.0, seq=1))
    writers.stream_responses(
        make_response("A", make_response_body(d5=50, d6=60), attempt=2)
    )
    writers.stream_rows(write("C", "2024-01-07", 2.0, seq=2))
    writers.save(write("B", "2024-01-05", 7.0))
    assert writers.as_outsider() == [
        ("A", 5, 50.0),
        ("A", 6, 60.0),
        ("B", 5, 7.0),
        ("C", 7, 2.0),
    ]

    writers.stream_rows(write("C", "2024-01-07", 1.0, seq=1))
    writers.stream_responses(make_response("A", {}, attempt=1))
    assert writers.as_outsider() == [("A", 5, 100.0), ("B", 5, 7.0), ("C", 7, 2.0)]
    assert set(duckdb.sql(f"FROM '{writers.path}/*/*/*.parquet'").columns) == set(
        HISTORY.names
    )


def test_batch_load_over_streamed_rows_is_overwritten_only_by_later_run(writers):
    response = make_response(
        "A", make_response_body(d5=50, d6=60), attempt=2, run_date="2024-01-11"
    )
    writers.stream_responses(response)
    writers.save(write("A", "2024-01-05", 7.0), write("A", "2024-01-06", 8.0))
    paths_before = writers.on_storage()
    writers.stream_responses(response)
    assert writers.on_storage() == paths_before

    writers.stream_responses(make_response("A", make_response_body(d5=55), attempt=2))
    assert writers.as_outsider() == [("A", 5, 55.0), ("A", 6, 8.0)]
    writers.stream_responses(
        make_response("A", {}),
        make_response("A", make_response_body(d5=51), run_date="2024-01-11"),
    )
    assert writers.as_outsider() == [("A", 5, 7.0), ("A", 6, 8.0)]


def test_consolidation_applies_runs_and_loads_in_date_order_and_is_idempotent(
    spark, tmp_path
):
    pending_rows = [
        write("A", f"2024-01-0{n}", 7.0, seq=n, load_date="2024-01-11") for n in (5, 6)
    ]
    api_responses = [
        make_response("A", make_response_body(d6=61)),
        make_response(
            "A", make_response_body(d4=40, d5=50, d6=60), run_date="2024-01-11"
        ),
    ]
    feed = FileFeed(
        tmp_path, "api_responses", pending_facts=pending_rows, **registry("A")
    )
    for _ in range(2):
        feed.land(api_responses)
        history_df = streams.consolidate_history_sources(
            spark, feed.folder, output=feed.output
        )
        assert [km for _, km in values(history_df, "record_date", "distance_km")] == [
            40.0,
            7.0,
            61.0,
        ]


@pytest.mark.parametrize("between_loads", [False, True])
def test_streamed_response_body_is_read_once(
    spark, writers, settings, tmp_path, between_loads
):
    # Simulate a new session in which no response body has been parsed yet.
    settings({"spark.sql.variant.allowDuplicateKeys": "false"})
    read_count = spark.sparkContext.accumulator(0)
    count_reads_udf = udf(lambda body: read_count.add(1) or body, "string")
    feed = FileFeed(tmp_path / "feed", "api_responses")
    feed.land(
        [
            make_response("A", make_response_body(d5=50)),
            make_response("B", make_response_body(d6=60)),
        ]
    )
    stream_df = read_table_stream(spark, feed.folder, "api_responses").withColumn(
        "body", count_reads_udf("body")
    )
    job = ResponseSync(writers.registry, writers.path, "NEW", feed.output)
    if between_loads:
        job.drain_between_loads(
            stream_df, make_df(spark, "pending_facts", [write("A", "2024-01-05", 7.0)])
        )
    else:
        job.drain(stream_df)
    assert writers.as_outsider() == [("A", 5, 50.0), ("B", 6, 60.0)]
    assert read_count.value == 2


def test_consolidated_history_matches_sql_with_broadcast_disabled(
    spark, crafted, settings
):
    settings(NO_BROADCAST_CONFIG)
    history_df = streams.consolidate_history_sources(spark, crafted)
    assert_same_rows(history_df, query_tables(crafted, sync_sql.CONSOLIDATED_HISTORY))


def test_large_batch_supersedes_responses_without_affecting_other_plates(
    writers, settings
):
    settings(NO_BROADCAST_CONFIG)
    writers.stream_responses(
        *(
            make_response(plate, make_response_body(d5=50, d6=60), attempt=2)
            for plate in "AB"
        )
    )
    writers.save(write("B", "2024-01-05", 7.0))
    writers.stream_responses(make_response("A", make_response_body(d5=51)))
    assert writers.as_outsider() == [("A", 5, 51.0), ("B", 5, 7.0), ("B", 6, 60.0)]


def test_response_sync_writes_balanced_files_and_shuffles_and_sorts_once(
    writers, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        ResponseSync,
        "write",
        lambda _, writes_df, *__: plans.append(get_physical_plan(writes_df)),
    )
    monkeypatch.setattr(history_streams, "_LEAST_FILE_DAYS", 1, raising=False)
    writers.stream_responses(
        make_response("A", make_response_body(d5=50, d6=60, d7=70))
    )
    (plan,) = plans
    assert plan.count("Exchange hashpartitioning") == plan.count("Sort [") == 1
    assert (
        len(list(writers.folder.glob("sync/answered_days/run_date=*/*/*/*.parquet")))
        == 3
    )


@pytest.mark.parametrize(("plates", "broadcast"), [(10, True), (20_000, False)])
def test_changed_keys_are_broadcast_only_below_size_threshold(
    spark, writers, settings, monkeypatch, plates, broadcast
):
    settings({BROADCAST_BYTES[0]: "200000"})
    plans = []
    original_files_with = StoredHistory.files_with

    def spy_files_with(history, df, keys_df):
        plans.append(get_physical_plan(df.join(keys_df, keys_df.columns, "left_semi")))
        return original_files_with(history, df, keys_df)

    monkeypatch.setattr(StoredHistory, "files_with", spy_files_with)
    template_df = make_df(spark, "pending_facts", [write("A", "2024-01-05", 1.0)]).drop(
        "plate"
    )
    job = HistoryUpsert(spark, writers.path, f"{writers.folder}/upsert")
    job.apply(
        template_df.selectExpr(
            "*", f"explode(transform(sequence(1, {plates}), n -> string(n))) AS plate"
        )
    )
    assert ["Broadcast" in plan for plan in plans] == [broadcast]
    assert writers.history().read().count() == plates + 1


def test_save_to_large_history_writes_updated_and_untouched_dates_to_separate_files(
    writers, settings
):
    writers.save(
        *(write(plate, f"2024-01-0{n}", 1.0) for plate in "AB" for n in (5, 6))
    )
    settings(NO_BROADCAST_CONFIG)
    writers.save(write("A", "2024-01-06", 2.0))
    version_before = writers.history().commit.version
    writers.stream_rows(write("B", "2024-01-06", 3.0))
    assert values(
        writers.history().read(since=version_before), "plate", "distance_km"
    ) == [("A", 2.0), ("B", 3.0)]
    assert writers.as_outsider() == [
        ("A", 5, 1.0),
        ("A", 6, 2.0),
        ("B", 5, 1.0),
        ("B", 6, 3.0),
    ]


def test_single_row_upsert_rewrites_one_small_file_and_redelivery_is_noop(
    spark, writers
):
    template_df = make_df(
        spark, "telemetry_history", [make_fact("A", "2024-01-05")]
    ).drop("plate")
    writers.history().load(
        template_df.selectExpr(
            "*", "explode(transform(sequence(1, 40000), n -> string(n))) AS plate"
        )
    )
    files_before = set(writers.history().read().inputFiles())
    writers.stream_rows(write("7", "2024-01-05", 1.0))
    assert (
        len(files_before) == 4
        and len(files_before - set(writers.history().read().inputFiles())) == 1
    )
    assert writers.history().read(since=2).count() == 10_000

    paths_before = writers.on_storage()
    writers.stream_rows(write("7", "2024-01-05", 1.0))
    assert writers.on_storage() == paths_before


def test_stream_keeps_each_date_in_one_file_when_multiple_tasks_write_partition(
    writers, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    writers.stream_rows(
        *(
            write(plate, f"2024-02-{n:02d}", 1.0)
            for plate in "ABCDEF"
            for n in range(1, 29)
        )
    )
    files_before = set(writers.history().files([("2024", "2")]))
    writers.stream_rows(*(write(plate, "2024-02-10", 2.0, seq=2) for plate in "ABCDEF"))
    assert (
        len(files_before) > 1
        and len(files_before - set(writers.history().files())) == 1
    )


def test_single_status_change_rewrites_one_partition_and_redelivery_is_noop(
    spark, tmp_path
):
    job = CurrentStatus(
        make_df(spark, "vehicle_status", LOOKUP_TABLES["vehicle_status"]), str(tmp_path)
    )
    file_sets = []
    initial_entries = [(n, f"P{n}", 1, at("2024-01-01")) for n in range(200)]
    for entries in (
        initial_entries,
        *[[initial_entries[7], (999, "P7", 4, at("2024-01-02"))]] * 2,
    ):
        job.apply(job.prepare(make_df(spark, "status_history", entries)))
        file_sets.append(set(job.result().inputFiles()))
    assert (
        len(file_sets[0]) == job.parts
        and len(file_sets[0] - file_sets[1]) == 1
        and file_sets[1] == file_sets[2]
    )
    assert values(job.result().where("NOT reads_active"), "plate", "entries") == [
        ("P7", 2)
    ]


def test_daily_rollup_can_resume_with_different_fleet(spark, tmp_path):
    def resume_rollup(plate, *readings):
        job = DailyRollup(
            spark.sql(f"SELECT '{plate}' AS plate, 'TRUCK' AS vehicle_group"),
            str(tmp_path),
        )
        job.apply(job.prepare(make_df(spark, "tracker_readings", readings)))
        return values(job.result(), "plate", "readings", "distance_km")

    assert resume_rollup("A", make_reading(1, "2024-01-05 08:00")) == [("A", 1, 0.0)]
    assert resume_rollup("B", make_reading(2, "2024-01-05 09:00", 50_000)) == []
    assert resume_rollup("A", make_reading(3, "2024-01-05 10:00", 90_000)) == [
        ("A", 3, 90.0)
    ]


@pytest.mark.parametrize("moves_done", range(3))
def test_compaction_recovers_from_crash_during_renames_without_duplicates_or_data_loss(
    writers, monkeypatch, moves_done
):
    writers.stream_rows(write("B", "2024-01-06", 1.0), write("C", "2024-02-01", 2.0))
    expected = writers.as_outsider()
    history = writers.history()
    original_finish_moves = Folder.finish_moves
    assert len(history.files()) == 3

    def fail_during_moves(folder, moves):
        original_finish_moves(folder, moves[:moves_done])
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(Folder, "finish_moves", fail_during_moves)
        history.compact()
    assert (
        len(writers.as_outsider()) == len(set(writers.as_outsider())) == 3 - moves_done
    )

    report_df = compact_history(writers.history())
    assert values(report_df, "month", "rows_on_storage", "files_after") == [
        (1, 2, 1),
        (2, 1, 1),
    ]
    assert writers.as_outsider() == expected


def test_compaction_uses_one_task_per_month_without_sorting(
    spark, writers, monkeypatch
):
    rows = [make_fact("B", f"2024-0{month}-06") for month in (1, 2, 3)]
    for plate in "BC":
        writers.history().append(
            make_df(spark, "telemetry_history", rows).withColumn("plate", lit(plate))
        )
    expected = writers.as_outsider()
    history = writers.history()
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    writer_limits, original_stage = [], history._stage
    monkeypatch.setattr(
        history,
        "_stage",
        lambda df: writer_limits.append(spark.conf.get(config_key))
        or original_stage(df),
    )
    history.compact()
    task_ids = [re.search(r"part-(\d+)", name)[1] for name in history.files()]
    assert (
        len(task_ids) == len(set(task_ids)) == 3 and writers.as_outsider() == expected
    )
    assert writer_limits == ["2"] and spark.conf.get(config_key) == "0"


def test_compaction_is_idempotent_and_subsequent_writes_succeed(spark, writers):
    writers.stream_rows(write("B", "2024-01-06", 2.0, seq=2))
    writers.history()._write(
        make_df(
            spark, "telemetry_history", [make_fact("NEVER COMMITTED", "2024-01-05")]
        )
    )
    assert values(
        compact_history(writers.history()),
        "rows_on_storage",
        "files_before",
        "files_after",
    ) == [(2, 3, 1)]
    paths_before = writers.on_storage()
    writers.history().compact()
    assert writers.on_storage() == paths_before

    writers.stream_rows(write("B", "2024-01-06", 1.0, seq=1))
    writers.save(write("C", "2024-01-07", 3.0))
    assert writers.as_outsider() == [("A", 5, 100.0), ("B", 6, 2.0), ("C", 7, 3.0)]


def test_obsolete_files_from_earlier_applications_are_hidden_and_reported_but_not_deleted(
    writers, monkeypatch
):
    monkeypatch.setattr(files, "_OWN_PATHS", set())
    writers.save(write("A", "2024-01-05", 7.0))
    _, obsolete_files = writers.history().compact()
    assert values(pq.read_table(obsolete_files), "distance_km") == [
        100.0
    ] and writers.as_outsider() == [("A", 5, 7.0)]


def test_save_upserts_into_externally_written_table(spark, tmp_path):
    df = make_df(
        spark,
        "telemetry_history",
        [make_fact("A", "2024-01-05"), make_fact("A", "2023-12-05")],
    )
    df.write.partitionBy("year", "month").parquet(path := f"{tmp_path}/theirs")
    StoredHistory(spark, path).save(
        make_df(spark, "pending_facts", [write("A", "2024-01-05", 7.0)])
    )
    assert values(spark.read.parquet(path), "month", "distance_km") == [
        (1, 7.0),
        (12, 100.0),
    ]
