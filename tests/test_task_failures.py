"""Tests that tasks failing mid-run (e.g. on executor loss) are retried without losing or duplicating rows."""

import os

import pytest
from pyspark import TaskContext
from haulbook.jobs.history import StoredHistory
from tests.crafted import make_fact
from tests.support import assert_same_rows, make_df, values

FACTS = [make_fact(f"P{n}", f"2024-0{1 + n % 2}-05") for n in range(40)]


@pytest.fixture
def deaths(tmp_path):
    """Yield a directory for task failure marker files and assert on teardown that at least one task failed."""
    marker_dir = tmp_path / "deaths"
    marker_dir.mkdir()
    yield marker_dir
    assert list(marker_dir.iterdir())


@pytest.fixture
def dying_facts(spark, deaths):
    """Return `FACTS` as a DataFrame whose tasks fail on their first attempt after emitting all rows."""

    def yield_then_fail_first_attempt(batches):
        yield from batches
        task_context = TaskContext.get()
        if task_context.attemptNumber() == 0:
            (deaths / str(task_context.taskAttemptId())).touch()
            raise RuntimeError("died for the test")

    df = make_df(spark, "telemetry_history", FACTS).repartition(2)
    return df.mapInArrow(yield_then_fail_first_attempt, df.schema)


def test_history_load_writes_rows_exactly_once_with_task_retries(
    spark, tmp_path, dying_facts
):
    history = StoredHistory(spark, f"{tmp_path}/history")
    history.load(dying_facts)
    assert_same_rows(history.read(), FACTS)
