"""Compaction of the history table, to reclaim storage left behind by repeated upserts."""

from __future__ import annotations

import logging
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    input_file_name,
    lit,
    regexp_extract,
    str_to_map,
    substring_index,
)

from haulbook.jobs.history import StoredHistory
from haulbook.operators.quality import compute_monthly_control_totals
from haulbook.schemas import MONTH_COLUMNS

_log = logging.getLogger(__name__)


def compact_history(history: StoredHistory) -> DataFrame:
    """Compact the history and return monthly control totals, with file counts before and after.

    ``rows_on_storage`` and the file counts include hidden files. ``rows_on_storage`` exceeds ``stored_rows`` until a
    retention job deletes the files superseded by earlier Spark applications; their paths are logged.
    """
    files_before = _count_files_by_month(
        history, [*history.files(), *history.hidden_files()]
    )
    for path in history.compact():
        _log.info("No longer used: %s", path)
    files = [*history.files(), *history.hidden_files()]
    return (
        compute_monthly_control_totals(history.read())
        .drop("first_day", "last_day", "data_files")
        .join(_count_rows_by_month(history, files), list(MONTH_COLUMNS))
        .withColumns(
            {
                "files_before": files_before,
                "files_after": _count_files_by_month(history, files),
            }
        )
    )


def _count_files_by_month(history: StoredHistory, files: list[str]) -> Column:
    """Return a column with the number of ``files`` in each row's month partition."""
    counts = Counter("-".join(history.partition_of(name)) for name in files)
    count_map = str_to_map(
        lit(",".join(f"{month}:{count}" for month, count in counts.items()))
    )
    return count_map[concat_ws("-", *MONTH_COLUMNS)].cast("long")


def _count_rows_by_month(history: StoredHistory, files: list[str]) -> DataFrame:
    paths = [f"{history.path}/{name}" for name in files]
    df = (
        history.spark.read.schema("plate string").parquet(*paths)
        if paths
        else history.read()
    )
    relative_path = substring_index(input_file_name(), "/", -3)
    month_cols = (
        regexp_extract(relative_path, rf"{name}=(\d+)", 1).cast("int").alias(name)
        for name in MONTH_COLUMNS
    )
    return (
        df.select(*month_cols)
        .groupBy(*MONTH_COLUMNS)
        .agg(F.count("*").alias("rows_on_storage"))
    )
