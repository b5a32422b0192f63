"""Health metrics for the telemetry service, computed from the request log stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import window

from haulbook.schemas import ATTEMPT_KEY, DATE, INT, LOCAL_TIME, LONG, STRING, struct
from haulbook.sources.storage import Partition
from haulbook.streaming.batches import IncrementalAggregationStream

WINDOW_DURATION = "10 minutes"
SLIDE_DURATION = "5 minutes"

# Per-request expressions that are summed over each window.
_COUNT_EXPRS = {
    "requests": "1",
    "retries": "attempt > 1",
    "failures": "http_status IS DISTINCT FROM 200",
    "unanswered": "http_status IS NULL",
    "throttled": "http_status <=> 429",
    "unauthorized": "http_status <=> 401",
}
_SUM_EXPRS = _COUNT_EXPRS | {
    "timed_requests": "elapsed_ms IS NOT NULL",
    "total_elapsed_ms": "elapsed_ms",
}
_WINDOW_SCHEMA = struct(window_start=LOCAL_TIME, window_end=LOCAL_TIME, day=DATE)
_LEDGER_SCHEMA = struct(
    run_date=DATE,
    plate=STRING,
    attempt=INT,
    fetched_at=LOCAL_TIME,
    elapsed_ms=INT,
    http_status=INT,
)


def _explode_sliding_windows(requests_df: DataFrame) -> DataFrame:
    """Return one row for each request and each sliding window that contains it."""
    return requests_df.withColumn(
        "window", window("fetched_at", WINDOW_DURATION, SLIDE_DURATION)
    ).selectExpr(
        "window.start AS window_start",
        "window.end AS window_end",
        "date(window.start) AS day",
        *(f"bigint({expr}) AS {name}" for name, expr in _SUM_EXPRS.items()),
    )


class RequestHealth(IncrementalAggregationStream):
    """Track failures, throttling, auth errors and latency over sliding windows. Response bodies are not read."""

    key = ATTEMPT_KEY

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.ledger = self.new_ledger("requests", _LEDGER_SCHEMA, "run_date")
        self.summaries = self.table(
            "windows", struct(_WINDOW_SCHEMA, **dict.fromkeys(_SUM_EXPRS, LONG)), "day"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*_LEDGER_SCHEMA.names)

    def affected(self, new_df: DataFrame) -> list[Partition]:
        return super().affected(_explode_sliding_windows(new_df))

    def merge(self, existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        combined_df = existing_df.unionByName(_explode_sliding_windows(new_df))
        return combined_df.groupBy(*_WINDOW_SCHEMA.names).agg(
            *(F.sum(name).alias(name) for name in _SUM_EXPRS)
        )

    def result(self) -> DataFrame:
        return self.summaries.read().selectExpr(
            "window_start",
            "window_end",
            *_COUNT_EXPRS,
            "failures / requests AS failure_rate",
            "try_divide(total_elapsed_ms, timed_requests) AS mean_elapsed_ms",
        )
