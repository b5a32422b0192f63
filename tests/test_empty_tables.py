"""Tests that every plan handles empty input tables."""

import pytest

from haulbook.plans.catalog import get_all_plans
from tests.support import computed_ahead, write_tables

EMPTY_INPUT_ROW_COUNTS = {"registry_integrity_audit": 14, "run_counts": 1}


@pytest.fixture(scope="module")
def result_of(request, spark, tmp_path_factory):
    with computed_ahead(
        request, spark, write_tables(tmp_path_factory.mktemp("empty"))
    ) as get_result:
        yield get_result


@pytest.mark.parametrize("plan", get_all_plans().values(), ids=get_all_plans())
def test_plan_runs_on_empty_tables(result_of, plan):
    assert len(result_of(plan)) == EMPTY_INPUT_ROW_COUNTS.get(plan.__name__, 0)
