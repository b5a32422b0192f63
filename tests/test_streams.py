"""Streams end with the batch result however their rows arrive and wherever they are stopped."""

import itertools

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from haulbook.plans import history_sql, streams, streams_sql, sync_sql
from haulbook.sources.storage import PartitionedTable
from haulbook.sources.tables import read_table_stream
from haulbook.streaming import batches
from haulbook.streaming.readings import ReadingIngestion, TripSessionizer
from tests.crafted import make_fact, random_tables, registry
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    at,
    day,
    query_tables,
    values,
    write_tables,
)

STREAMS = {
    streams.stream_sync_responses: ("api_responses", sync_sql.SYNC_SUCCESSIVE_RUNS),
    streams.stream_history_upsert: ("pending_facts", history_sql.SAVE_HISTORY),
    streams.stream_current_status: ("status_history", streams_sql.CURRENT_STATUS),
    streams.stream_reading_intake: ("tracker_readings", streams_sql.ROUTED_READINGS),
    streams.stream_daily_rollup: ("tracker_readings", streams_sql.FLEET_DAILY_ROLLUP),
    streams.stream_trip_sessions: ("tracker_readings", streams_sql.TRIP_SESSIONS),
    streams.stream_request_health: ("api_responses", streams_sql.REQUEST_HEALTH),
}


class FileFeed:
    """A folder of input tables in which the files of one table land one by one."""

    def __init__(self, root, streamed, **tables):
        self.streamed = streamed
        self.landing = root / "tables" / f"{streamed}.parquet"
        self.landing.mkdir(parents=True)
        self.folder = write_tables(root / "tables", **tables)
        self.output = str(root / "output")
        self.numbers = itertools.count()

    def land(self, rows):
        pq.write_table(make_arrow_table(self.streamed, rows), self.landing / "_landing")
        (self.landing / "_landing").rename(
            self.landing / f"{next(self.numbers)}.parquet"
        )


@pytest.mark.parametrize("plan", STREAMS, ids=lambda plan: plan.__name__)
def test_shuffled_batches_with_a_stop_after_every_commit(
    spark, crafted, tmp_path, monkeypatch, plan
):
    monkeypatch.setattr(batches, "BATCHES_PER_COMPACTION", 2)
    streamed, sql = STREAMS[plan]
    tables = random_tables(seed=1)
    rows = tables.pop(streamed)
    feed = FileFeed(tmp_path, streamed, **tables)
    feed.land(rows[0::3])
    plan(spark, feed.folder, output=feed.output)

    feed.land(rows[1::3])
    publish = PartitionedTable._publish
    stopped_at = set()

    def publish_and_stop_once(table, *arguments):
        publish(table, *arguments)
        if table.path not in stopped_at:
            stopped_at.add(table.path)
            raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patch:
        patch.setattr(PartitionedTable, "_publish", publish_and_stop_once)
        while True:
            try:
                plan(spark, feed.folder, output=feed.output)
                break
            except StreamingQueryException as stop:
                assert "stopped for the test" in str(stop)
    assert stopped_at

    feed.land(rows[2::3])
    assert_same_rows(
        plan(spark, feed.folder, output=feed.output), query_tables(crafted, sql)
    )


def test_daily_rows_delivered_twice_or_late_take_effect_in_their_turn(spark, tmp_path):
    feed = FileFeed(tmp_path, "pending_facts")
    first, second, third = (
        make_fact(
            "A",
            "2024-01-05",
            write_seq=seq,
            load_date=day("2024-01-10"),
            distance_km=seq,
            vehicle_group=f"G{seq}",
        )
        for seq in (1, 2, 3)
    )
    for batch in ([second], [third], [first, second]):
        feed.land(batch)
        history = streams.stream_history_upsert(spark, feed.folder, output=feed.output)
    assert values(history, "vehicle_group", "distance_km") == [("G1", 3.0)]


def make_reading(reading_id, time, metres=0):
    return reading_id, "A", at(time), at(time), metres, None, 50.0


def test_a_late_reading_joins_two_trips_across_midnight_and_leaves_other_days_alone(
    spark, tmp_path
):
    feed = FileFeed(tmp_path, "tracker_readings")
    feed.land(
        [make_reading(1, "2024-01-01 12:00"), make_reading(2, "2024-01-04 23:30", 1000)]
    )
    feed.land([make_reading(3, "2024-01-05 00:30", 9000)])
    job = TripSessionizer(spark, feed.output)
    stream = read_table_stream(
        spark, feed.folder, "tracker_readings", files_per_batch=1
    )
    assert job.drain(stream).count() == 3

    feed.land([make_reading(4, "2024-01-05 00:00", 5000)])
    assert values(
        job.drain(stream), "trip_start", "trip_end", "readings", "distance_km"
    ) == [
        (at("2024-01-01 12:00"), at("2024-01-01 12:00"), 1, 0.0),
        (at("2024-01-04 23:30"), at("2024-01-05 00:30"), 3, 8.0),
    ]
    assert job.summaries.partitions(since=2) == [("2024-01-04", "2024-01-05")]


def test_a_stream_merges_the_files_of_its_ledger_and_counts_no_row_twice_for_it(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "BATCHES_PER_COMPACTION", 3)
    feed = FileFeed(tmp_path, "tracker_readings")
    for number in range(4):
        feed.land(
            [
                make_reading(number, f"2024-01-05 10:0{number}"),
                make_reading(0, "2024-01-05 10:00"),
            ]
        )
    job = TripSessionizer(spark, feed.output)
    assert values(
        job.drain(
            read_table_stream(spark, feed.folder, "tracker_readings", files_per_batch=1)
        ),
        "readings",
    ) == [4]
    assert len(job.ledger.files()) == 2 and job.ledger.hidden_files() == []


def test_a_running_intake_stores_whole_readings_as_they_land(spark, tmp_path):
    feed = FileFeed(tmp_path, "tracker_readings")
    job = ReadingIngestion(spark, feed.output)
    query = job.start(
        read_table_stream(spark, feed.folder, "tracker_readings"), interval="1 second"
    )
    try:
        good = make_reading(1, "2024-01-05 10:00", 7)
        unplated = (2, " ", None, at("2024-01-05"), None, None, None)
        for batch in ([good], [good, unplated]):
            feed.land(batch)
            query.processAllAvailable()
    finally:
        query.stop()
    assert values(job.accepted.read(), "reading_id", "odometer_m", "speed_kmh") == [
        (1, 7, 50.0)
    ]
    assert values(job.quarantine.read(), "reading_id", "route") == [(2, "no_plate")]
