"""Streaming upserts into the history table, which may be shared with other streams and batch jobs.

The history table stores only its sixteen columns. Each stream keeps the state it needs to handle out-of-order data in
its own journal, a change log with one row per change to a daily record. Each batch appends to the journal first. The
new entries are then applied to the history, with the journal offset recorded in the same commit. Every change is
therefore applied exactly once, and a batch with no changes writes nothing.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Collection
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, inline_outer, lit, max_by
from pyspark.sql.types import BooleanType, StructType

from haulbook.functions.periods import is_in_dates, year_month_columns, window_last_day
from haulbook.functions.values import active_records, has_activity, sum_or_zero
from haulbook.jobs.history import (
    StoredHistory,
    count_by_day,
    get_load_dates,
    get_month_partitions,
    read_days,
)
from haulbook.jobs.overlap import together
from haulbook.jobs.sync import RECORD_ORDER, rejected_responses
from haulbook.operators.fleet import get_fleet_by_run
from haulbook.operators.responses import (
    filter_allowed_attempts,
    is_terminal_verdict,
    classify_responses,
    get_logged_run_dates,
    resolve_attempts,
)
from haulbook.operators.skew import (
    broadcast_keys_if_small,
    prefilter_by_keys,
    repartition_small_input,
)
from haulbook.operators.upsert import (
    INSERT_ONLY_STRUCT_SQL,
    UPDATED_STRUCT_SQL,
    collapse_writes,
)
from haulbook.rules import (
    DEFAULT_FLEET_RULES,
    DEFAULT_RESPONSE_RULES,
    FleetRules,
    ResponseRules,
)
from haulbook.schemas import (
    ATTEMPT_KEY,
    DATE,
    HISTORY,
    HISTORY_KEY,
    INT,
    INSERT_ONLY_COLUMNS,
    LOAD_ORDER,
    LONG,
    MONTH_COLUMNS,
    REQUEST_KEY,
    UPDATED_COLUMNS,
    struct,
)
from haulbook.sources.scratch import stored_briefly
from haulbook.sources.tables import Registry
from haulbook.streaming.batches import StreamJob, insert_new_rows

_DAY, _KEPT, _UPDATED = (
    StructType([HISTORY[name] for name in names])
    for names in ((*HISTORY_KEY, *MONTH_COLUMNS), INSERT_ONLY_COLUMNS, UPDATED_COLUMNS)
)
_LOAD_ORDER_SCHEMA = struct(load_date=DATE, write_seq=LONG)
_RESPONSE_RECORDS_SCHEMA = struct(HISTORY, run_date=DATE, attempt=INT, pos=INT)
_FILES_PER_CORE = 8
_LEAST_FILE_DAYS = 20_000


class HistoryStream(StreamJob):
    """A stream that journals the values written to each daily record, plus the state columns in ``remembered``."""

    remembered: StructType

    def __init__(self, spark: SparkSession, history_path: str, folder: str):
        super().__init__(spark, folder)
        self.history = StoredHistory(spark, history_path)
        journal_schema = struct(
            _DAY, self.remembered, kept=_KEPT, updated=_UPDATED, turn=INT
        )
        self.journal = self.new_ledger("journal", journal_schema, *MONTH_COLUMNS)

    @abstractmethod
    def changes(self, joined_df: DataFrame) -> DataFrame:
        """Compute journal entries from collapsed writes.

        ``joined_df`` also has the current history values (``stored_kept``, ``stored_updated``) and the previous
        journal entry (``earlier``).
        """

    def write(
        self, writes: DataFrame, days: Collection[date], plates: DataFrame
    ) -> None:
        """Journal and apply the `changes` for collapsed ``writes``, which must cover only ``days`` and ``plates``."""
        self._catch_up()
        if not days:
            return
        history_df, journal_df = (
            prefilter_by_keys(read_days(table, days), plates)
            for table in (self.history, self.journal)
        )
        history_df = history_df.selectExpr(
            *HISTORY_KEY,
            f"{INSERT_ONLY_STRUCT_SQL} AS stored_kept",
            f"{UPDATED_STRUCT_SQL} AS stored_updated",
        )
        previous_df = journal_df.groupBy(*HISTORY_KEY).agg(
            max_by(F.struct("*"), "turn").alias("earlier")
        )
        changes_df = self.changes(
            writes.join(history_df, list(HISTORY_KEY), "left").join(
                previous_df, list(HISTORY_KEY), "left"
            )
        )
        changes_df = changes_df.withColumns(
            {
                "turn": lit(self.journal.commit.version),
                **year_month_columns("record_date"),
            }
        )
        # Give the journal a stable ID so that the history can track its offset even if its directory is moved.
        identity = (
            {} if self.journal.reflects("identity") else {"identity": uuid4().int}
        )
        self.journal.replace_files([], changes_df, followed=identity)
        self._catch_up()

    def result(self) -> DataFrame:
        self.history.reopen()
        return self.history.read()

    def _catch_up(self) -> None:
        """Apply the latest journal batch to the history if it has not been applied yet."""
        self.history.reopen()
        source_name = f"journal {self.journal.reflects('identity')}"
        latest_version = self.journal.commit.version
        if latest_version > self.history.reflects(source_name):
            self.history.patch(
                self.journal.read(since=latest_version - 1),
                {source_name: latest_version},
            )


class HistoryUpsert(HistoryStream):
    """Upserts typed daily records as if they had arrived in ``load_date``, ``write_seq`` order.

    The journal tracks the load order of the rows that inserted and last updated each record, so late or duplicate
    rows produce the same result as in-order processing.
    """

    remembered = struct(inserted_at=_LOAD_ORDER_SCHEMA, updated_at=_LOAD_ORDER_SCHEMA)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.where(has_activity()).withColumns(
            year_month_columns("record_date")
        )

    def apply(self, batch_df: DataFrame) -> None:
        self.write(
            collapse_writes(batch_df, LOAD_ORDER),
            count_by_day(batch_df),
            batch_df.select("plate"),
        )

    def changes(self, joined_df: DataFrame) -> DataFrame:
        insert_condition = "stored_kept IS NULL OR first_at < earlier.inserted_at"
        update_condition = (
            "stored_kept IS NULL OR earlier IS NULL OR last_at > earlier.updated_at"
        )
        return joined_df.where(f"{insert_condition} OR {update_condition}").selectExpr(
            *HISTORY_KEY,
            f"if({insert_condition}, kept, stored_kept) AS kept",
            f"if({insert_condition}, first_at, earlier.inserted_at) AS inserted_at",
            f"if({update_condition}, updated, stored_updated) AS updated",
            f"if({update_condition}, last_at, earlier.updated_at) AS updated_at",
        )


class ResponseSync(HistoryStream):
    """Streaming version of the sync job, which processes responses as they arrive.

    A response that was already written can be superseded by a late, lower-numbered attempt from the same run. The
    ``answered`` ledger therefore retains the daily records of every response ever accepted, and each batch recomputes
    the values to write (``claim``) for its plates. The journal tracks the values each record would have without this
    stream (``without_stream``). If another writer overwrites the stream's values, the runs up to that point are marked
    ``overtaken``, and only a later run can write the record again.
    """

    remembered = struct(
        claim=struct(kept=_KEPT, updated=_UPDATED, run_date=DATE),
        without_stream=_UPDATED,
        overtaken=DATE,
        inserted=BooleanType(),
    )

    def __init__(
        self,
        registry: Registry,
        history_path: str,
        source_tag: str,
        folder: str,
        fleet_rules: FleetRules = DEFAULT_FLEET_RULES,
        response_rules: ResponseRules = DEFAULT_RESPONSE_RULES,
    ):
        super().__init__(registry.vehicle.sparkSession, history_path, folder)
        self.registry = registry
        self.source_tag = source_tag
        self.fleet_rules = fleet_rules
        self.response_rules = response_rules
        self.answered = self.new_ledger(
            "answered_days", _RESPONSE_RECORDS_SCHEMA, "run_date", *MONTH_COLUMNS
        )
        self.rejected = rejected_responses(self.spark, folder)
        self.ledgers.append(self.rejected)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_allowed_attempts(stream_df, self.response_rules).select(
            *ATTEMPT_KEY, "http_status", "body"
        )

    def apply(self, batch_df: DataFrame) -> None:
        parsed_df = classify_responses(
            repartition_small_input(batch_df), self.response_rules
        ).select(*ATTEMPT_KEY, "verdict", "detail", "records")
        # Each micro-batch has its own session, so joins with the job's tables can miss the cache and re-parse it.
        with stored_briefly(parsed_df, "judged") as classified_df:
            terminal_df = classified_df.where(is_terminal_verdict())
            run_dates = get_logged_run_dates(classified_df)
            if not run_dates:
                return
            together(
                self.spark,
                lambda: insert_new_rows(
                    self.rejected,
                    classified_df.where(~is_terminal_verdict()),
                    ATTEMPT_KEY,
                ),
                lambda: self.answered.replace_files(
                    [],
                    self._answered_days(terminal_df, run_dates),
                    _compute_records_per_file(terminal_df),
                ),
            )
            requests_df = terminal_df.select(*REQUEST_KEY)
            plates = terminal_df.select("plate")
            days = count_by_day(
                prefilter_by_keys(self._answers_of(run_dates), requests_df).where(
                    "pos IS NOT NULL"
                )
            )
            self._write_claims(days, plates)

    def changes(self, joined_df: DataFrame) -> DataFrame:
        is_external_update = "stored_updated IS DISTINCT FROM earlier.updated"
        state_df = joined_df.selectExpr(
            "*",
            "if(updated IS NULL, NULL, struct(kept, updated, last_at.run_date)) AS claim",
            f"if({is_external_update}, stored_updated, earlier.without_stream) AS without_stream",
            f"greatest(if({is_external_update}, earlier.claim.run_date, NULL), earlier.overtaken) AS overtaken",
            "stored_kept IS NULL OR (earlier.inserted AND earlier.updated IS NOT NULL) AS inserted",
        )
        return state_df.where("claim IS DISTINCT FROM earlier.claim").selectExpr(
            *HISTORY_KEY,
            *self.remembered.names,
            "if(inserted, coalesce(kept, stored_kept), stored_kept) AS kept",
            "if(claim IS NULL OR claim.run_date <= overtaken, without_stream, updated) AS updated",
        )

    def drain_between_loads(
        self, responses_df: DataFrame, pending_df: DataFrame
    ) -> DataFrame:
        """Interleave responses with pending loads, saving each load after runs up to its date and before later runs.

        Each run date range has its own checkpoint and the history records the last applied load, so repeated calls
        process only new data.
        """
        prev_date = date.min
        for load_date in get_load_dates(pending_df):
            range_df = responses_df.where(
                f"run_date > DATE '{prev_date}' AND run_date <= DATE '{load_date}'"
            )
            self.drain(range_df, f"checkpoint_{prev_date}_{load_date}")
            if load_date.toordinal() > self.history.reflects("loads"):
                load_df = pending_df.where(col("load_date") == load_date)
                self.history.save(load_df, followed={"loads": load_date.toordinal()})
            prev_date = load_date
        return self.drain(
            responses_df.where(f"run_date > DATE '{prev_date}'"),
            f"checkpoint_{prev_date}",
        )

    def _answers_of(self, run_dates: Collection[date | str]) -> DataFrame:
        date_strs = set(map(str, run_dates))
        return self.answered.read(
            partition
            for partition in self.answered.partitions()
            if partition[0] in date_strs
        )

    def _answered_days(
        self, terminal_df: DataFrame, run_dates: list[date]
    ) -> DataFrame:
        """Explode the fleet's newly accepted responses into daily records with activity.

        A response with no such records can still supersede others, so it produces one placeholder row.
        """
        existing_df = prefilter_by_keys(
            self._answers_of(run_dates), terminal_df.select("plate")
        )
        accepted_df = existing_df.groupBy(*REQUEST_KEY).agg(
            F.min("attempt").alias("accepted")
        )
        new_df = terminal_df.join(accepted_df, list(REQUEST_KEY), "left").where(
            "accepted IS NULL OR attempt < accepted"
        )
        return (
            get_fleet_by_run(self.registry, run_dates, self.fleet_rules)
            .join(resolve_attempts(new_df, self.response_rules), list(REQUEST_KEY))
            .select("*", inline_outer(active_records()))
            .withColumns(
                {
                    "source": lit(self.source_tag),
                    **year_month_columns(coalesce("record_date", window_last_day())),
                }
            )
            .withColumnRenamed("accepted_attempt", "attempt")
        )

    def _write_claims(self, days: Collection[date], plates: DataFrame) -> None:
        """Recompute every record ever received for ``days`` and ``plates`` from the currently accepted responses.

        The response records are shuffled only to collapse them by key. Prefiltering is not worthwhile when ``plates``
        is large, since the values for other plates are unchanged and produce no writes.
        """
        months = get_month_partitions(days)
        run_dates = {
            partition[0]
            for partition in self.answered.partitions()
            if partition[1:] in months
        }
        records_df = prefilter_by_keys(self._answers_of(run_dates), plates)
        with stored_briefly(
            _get_superseding_attempts(records_df), "displacing"
        ) as superseding_df:
            records_df = records_df.where(is_in_dates("record_date", days))
            joined_df = records_df.join(
                broadcast_keys_if_small(superseding_df, superseding_df.count()),
                list(REQUEST_KEY),
                "left",
            )
            # Each key appears about once per run, so map-side aggregation would sort whole files for little gain.
            shuffled_df = joined_df.repartition(*HISTORY_KEY)
            self.write(
                collapse_writes(
                    shuffled_df, RECORD_ORDER, "accepted IS NULL OR attempt = accepted"
                ),
                days,
                plates,
            )


def _compute_records_per_file(terminal_df: DataFrame) -> int:
    """Return a row limit that yields evenly sized files. With skewed sizes, one task reads all the large files."""
    (record_count,) = terminal_df.agg(sum_or_zero(array_size("records"))).first()
    return max(
        record_count
        // (_FILES_PER_CORE * terminal_df.sparkSession.sparkContext.defaultParallelism),
        _LEAST_FILE_DAYS,
    )


def _get_superseding_attempts(records_df: DataFrame) -> DataFrame:
    """Return the ``accepted`` attempt for each request with records from multiple attempts. Such requests are rare."""
    attempts_df = records_df.groupBy(*REQUEST_KEY).agg(
        F.min("attempt").alias("accepted"), F.max("attempt").alias("highest")
    )
    return attempts_df.where("accepted < highest").drop("highest")
