"""Table exports for external consumers: the provider and the auditors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lpad

from haulbook.operators.ordered import SLICE
from haulbook.operators.response_audit import find_malformed_records
from haulbook.operators.responses import classify_responses
from haulbook.operators.skew import repartition_small_input
from haulbook.operators.status import rank_status_log
from haulbook.rules import DEFAULT_RESPONSE_RULES, ResponseRules
from haulbook.schemas import DATE, INT, LOCAL_TIME, LONG, STRING, struct
from haulbook.sources.plain import PlainTable

_QUARANTINE_SCHEMA = struct(
    run_date=DATE,
    plate=STRING,
    attempt=INT,
    pos=INT,
    bad_field=STRING,
    list_length=INT,
    raw_element=STRING,
)
_STATUS_LOG_SCHEMA = struct(
    seq=LONG,
    line_no=LONG,
    plate=STRING,
    recency=LONG,
    status_ts=LOCAL_TIME,
    status=STRING,
    part=STRING,
)


def quarantine_records(
    responses_df: DataFrame, path: str, rules: ResponseRules = DEFAULT_RESPONSE_RULES
) -> DataFrame:
    """Write malformed records to the quarantine table and return the full table.

    Overwrites the partitions of all run dates in ``responses_df``.
    """
    table = PlainTable(
        responses_df.sparkSession, path, _QUARANTINE_SCHEMA, ["run_date"]
    )
    malformed_df = find_malformed_records(
        classify_responses(
            repartition_small_input(responses_df.where("http_status = 200")), rules
        ),
        rules,
    )
    table.replace(malformed_df, table.count_by_partition(responses_df))
    return table.read()


def export_status_log(status_df: DataFrame, path: str) -> DataFrame:
    """Write the `rank_status_log` output, globally sorted when read in file name order, and return the stored rows."""
    table = PlainTable(status_df.sparkSession, path, _STATUS_LOG_SCHEMA, ["part"])
    ranked_df = rank_status_log(status_df).withColumn("part", lpad(SLICE, 8, "0"))
    table.replace(ranked_df.sortWithinPartitions("part", "line_no"), table.partitions())
    return table.read().drop("part")
