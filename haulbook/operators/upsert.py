"""Set-based upsert for the history table.

In a row-by-row upsert, a key's first row sets the insert-only columns and its last row sets the rest. Aggregating to
those two rows first gives the same table with a single join, and partial aggregation reduces even a key repeated a
million times to one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, count, expr, lag

from haulbook.functions.values import has_activity
from haulbook.schemas import HISTORY, HISTORY_KEY, INSERT_ONLY_COLUMNS, UPDATED_COLUMNS

INSERT_ONLY_STRUCT_SQL = f"struct({', '.join(INSERT_ONLY_COLUMNS)})"
UPDATED_STRUCT_SQL = f"struct({', '.join(UPDATED_COLUMNS)})"


def collapse_writes(
    batch: DataFrame, order: Sequence[str], condition: str = "true"
) -> DataFrame:
    """Reduce ``batch`` to one row per key, combining its first and last rows by ``order``.

    ``kept`` holds the first row's insert-only columns and ``updated`` holds the last row's updatable columns.
    ``first_at`` and ``last_at`` hold the ``order`` values of those two rows. Rows that fail the SQL ``condition``
    contribute only their key; a key with no passing rows gets nulls.
    """
    # Spark copies every struct in an aggregate for each row, so ordering and value columns share one flat struct.
    first_fields, last_fields = (
        ", ".join(dict.fromkeys((*order, *columns)))
        for columns in (INSERT_ONLY_COLUMNS, UPDATED_COLUMNS)
    )
    first_and_last = batch.groupBy(*HISTORY_KEY).agg(
        expr(f"min(if({condition}, struct({first_fields}), NULL)) AS first_row"),
        expr(f"max(if({condition}, struct({last_fields}), NULL)) AS last_row"),
    )
    return first_and_last.selectExpr(
        *HISTORY_KEY,
        f"{_project_struct_sql('first_row', INSERT_ONLY_COLUMNS)} AS kept",
        f"{_project_struct_sql('last_row', UPDATED_COLUMNS)} AS updated",
        f"{_project_struct_sql('first_row', order)} AS first_at",
        f"{_project_struct_sql('last_row', order)} AS last_at",
    )


def _project_struct_sql(column: str, fields: Sequence[str]) -> str:
    """Build SQL that selects ``fields`` from the struct ``column`` into a new struct, or null if ``column`` is null."""
    return f"if({column} IS NULL, NULL, struct({', '.join(f'{column}.{name} AS {name}' for name in fields)}))"


def join_with_stored(
    stored: DataFrame, writes: DataFrame, *extra_columns: str
) -> DataFrame:
    """Full outer join collapsed ``writes`` with the stored rows, packed as ``stored_kept`` and ``stored_updated``."""
    current = stored.selectExpr(
        *HISTORY_KEY,
        f"{INSERT_ONLY_STRUCT_SQL} AS stored_kept",
        f"{UPDATED_STRUCT_SQL} AS stored_updated",
        *extra_columns,
    )
    return current.join(writes, list(HISTORY_KEY), "full_outer")


def flatten(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Flatten the ``kept`` and ``updated`` structs into the history schema, passing ``extra_columns`` through."""
    return df.selectExpr(
        *HISTORY_KEY, "kept.*", "updated.*", *extra_columns
    ).selectExpr(*HISTORY.names, *extra_columns)


def upsert(stored: DataFrame, batch: DataFrame, order: Sequence[str]) -> DataFrame:
    """Upsert ``batch`` into ``stored`` as if applying it row by row in ``order``. No rows are deleted.

    Whole structs are coalesced rather than individual columns, so an incoming null overwrites a stored label.
    """
    joined = join_with_stored(stored, collapse_writes(batch, order))
    return flatten(
        joined.selectExpr(
            *HISTORY_KEY,
            "coalesce(stored_kept, kept) AS kept",
            "coalesce(updated, stored_updated) AS updated",
        )
    )


def build_change_feed(history: DataFrame, pending: DataFrame) -> DataFrame:
    """Classify each key written by each load as 'insert', 'update' (with the changed columns) or 'unchanged'.

    A key's prior state comes from the previous load that wrote it, falling back to the stored row, so all loads are
    compared in one pass without being applied.
    """
    loads = (
        pending.where(has_activity())
        .groupBy("load_date", *HISTORY_KEY)
        .agg(
            count("*").alias("writes"),
            expr(f"max_by({UPDATED_STRUCT_SQL}, write_seq) AS after"),
        )
    )
    stored = history.selectExpr(*HISTORY_KEY, f"{UPDATED_STRUCT_SQL} AS stored")
    before = coalesce(
        lag("after").over(Window.partitionBy(*HISTORY_KEY).orderBy("load_date")),
        "stored",
    )
    changed_columns_sql = ", ".join(
        f"if(before.{name} <=> after.{name}, NULL, '{name}')"
        for name in UPDATED_COLUMNS
    )
    return (
        loads.join(stored, list(HISTORY_KEY), "left")
        .withColumn("before", before)
        .selectExpr(
            "*",
            f"if(before IS NULL, NULL, concat_ws(',', {changed_columns_sql})) AS changed_columns",
        )
        .selectExpr(
            "load_date",
            *HISTORY_KEY,
            "writes",
            """CASE WHEN before IS NULL THEN 'insert' WHEN changed_columns = '' THEN 'unchanged'
                ELSE 'update' END AS change_type""",
            "changed_columns",
            "before.distance_km AS old_distance_km",
            "after.distance_km AS new_distance_km",
        )
    )
