"""Latest status per vehicle, computed from the stream of status changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, pmod
from pyspark.sql.types import BooleanType

from haulbook.functions.values import is_active_status
from haulbook.operators.ordered import last_per_key
from haulbook.operators.status import ENTRY_ORDER, get_valid_entries
from haulbook.schemas import INT, LOCAL_TIME, LONG, STRING, struct
from haulbook.sources.scratch import stored_briefly
from haulbook.streaming.batches import StreamJob

_CURRENT_STATUS_SCHEMA = struct(
    plate=STRING,
    seq=LONG,
    status_id=LONG,
    status=STRING,
    status_ts=LOCAL_TIME,
    reads_active=BooleanType(),
    entries=LONG,
)


class CurrentStatus(StreamJob):
    """Maintain the latest valid entry and the entry count per plate. A backdated entry never replaces a newer one.

    Entries are not redelivered and the state is one row per plate, so this is a plain streaming aggregation. The
    table is hash-partitioned by plate into ``parts`` partitions, and a batch rewrites only those that change.
    A job must be resumed with its original partition count.
    """

    output_mode = "update"

    def __init__(self, vehicle_status: DataFrame, folder: str, parts: int = 32):
        super().__init__(vehicle_status.sparkSession, folder)
        self.vehicle_status = vehicle_status
        self.parts = parts
        self.current = self.table(
            "current", struct(_CURRENT_STATUS_SCHEMA, part=INT), "part"
        )
        if self.current.reflects("parts") not in (0, parts):
            raise ValueError(
                f"{self.current.path} is divided into {self.current.reflects('parts')} parts"
            )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        entries_df = get_valid_entries(stream_df, self.vehicle_status)
        latest_df = last_per_key(
            entries_df, ["plate"], ENTRY_ORDER, count("*").alias("entries")
        )
        return latest_df.withColumns(
            {
                "reads_active": is_active_status(),
                "part": pmod(F.hash("plate"), self.parts),
            }
        )

    def apply(self, batch_df: DataFrame) -> None:
        # A plate's entry count only increases, so the row with the higher count is newer, even when a batch is replayed.
        with stored_briefly(batch_df, "statuses") as staged_df:
            existing_df = self.current.read(
                self.current.count_by_partition(staged_df)
            ).selectExpr("plate", "entries AS known")
            updates_df = (
                staged_df.join(existing_df, "plate", "left")
                .where("entries > zeroifnull(known)")
                .drop("known")
            )
            if changed_partitions := self.current.count_by_partition(updates_df):
                merged_df = last_per_key(
                    self.current.read(changed_partitions).unionByName(updates_df),
                    ["plate"],
                    ["entries"],
                )
                self.current.replace(
                    self.current.clustered(merged_df),
                    changed_partitions,
                    {"parts": self.parts},
                )

    def result(self) -> DataFrame:
        return self.current.read().drop("part")
