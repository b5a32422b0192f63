"""Helpers for building small inputs and comparing results."""

import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date, datetime

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from haulbook.operators.skew import SKEWED_GROUP_ROWS
from haulbook.schemas import TABLE_SCHEMAS

NAN = float("nan")
INF = float("inf")
# Session config that forces small inputs to be split across tasks like large ones.
FORCE_SKEW_SPLIT_CONFIG = {
    SKEWED_GROUP_ROWS[0]: "1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def day(text):
    return date.fromisoformat(text)


def at(text):
    return datetime.fromisoformat(text)


def make_arrow_table(table_name, rows):
    """Build an input table in Arrow format from dicts or tuples in column order. Omitted columns are null."""
    schema = to_arrow_schema(TABLE_SCHEMAS[table_name])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(spark, table_name, rows):
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def write_tables(folder, **tables):
    """Write all input tables to `folder` as Parquet, skipping existing files. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        if not (path := folder / f"{name}.parquet").exists():
            pq.write_table(make_arrow_table(name, tables.get(name, [])), path)
    return str(folder)


def query_tables(folder, sql):
    """Run DuckDB SQL over a folder of input tables, and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            # Use a table instead of a view: Parquet statistics exclude NaN, and DuckDB would use them for pruning.
            connection.execute(
                f"CREATE TABLE {name} AS FROM read_parquet('{folder}/{name}.parquet')"
            )
        return connection.sql(sql).to_arrow_table()


@contextmanager
def computed_ahead(request, spark, folder):
    """Run the plans for the module's selected tests concurrently, and yield a function that returns a plan's result.

    Spark scheduling overhead dominates on small tables, so this makes the tests several times faster.
    """
    selected_tests = (
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    )
    plans = dict.fromkeys(
        item.callspec.params["plan"]
        for item in selected_tests
        if "plan" in item.callspec.params
    )
    with ThreadPoolExecutor(4) as pool:
        futures = {
            plan: pool.submit(lambda plan=plan: plan(spark, folder).toArrow())
            for plan in plans
        }
        yield lambda plan: futures[plan].result()
        pool.shutdown(cancel_futures=True)


def as_dicts(rows):
    rows = _collect_if_dataframe(rows)
    return rows.to_pylist() if isinstance(rows, pa.Table) else list(rows)


def values(rows, *columns):
    """Return the sorted values of the given columns as tuples, or as scalars for a single column."""
    sorted_rows = sorted(
        (tuple(row[column] for column in columns) for row in as_dicts(rows)),
        key=_sort_key,
    )
    return [row[0] for row in sorted_rows] if len(columns) == 1 else sorted_rows


def assert_same_rows(actual, expected, may_be_empty=False):
    """Assert that columns and rows match, ignoring row order. Floats are compared with a tolerance; NaN equals NaN.

    If both sides have a schema, column order and types must also match.
    """
    actual, expected = _collect_if_dataframe(actual), _collect_if_dataframe(expected)
    if isinstance(actual, pa.Table) and isinstance(expected, pa.Table):
        assert [(c.name, c.type) for c in actual.schema] == [
            (c.name, c.type) for c in expected.schema
        ]
    actual, expected = as_dicts(actual), as_dicts(expected)
    assert len(actual) == len(expected)
    if not expected:
        assert may_be_empty, "Two empty results prove nothing"
        return
    assert set(actual[0]) == set(expected[0])
    columns = sorted(
        expected[0],
        key=lambda column: any(isinstance(row[column], float) for row in expected),
    )
    for actual_row, expected_row in zip(
        values(actual, *columns, columns[0]), values(expected, *columns, columns[0])
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{dict(zip(columns, actual_row))} != {dict(zip(columns, expected_row))}"


def _collect_if_dataframe(rows):
    return rows.toArrow() if isinstance(rows, DataFrame) else rows


def _sort_key(row):
    return [
        (0, 0) if value is None else (2, 0) if value != value else (1, value)
        for value in row
    ]


def _values_match(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted
