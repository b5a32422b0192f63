"""Tests that splitting skewed groups across tasks preserves results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, greatest, lead, lit, spark_partition_id

from haulbook.operators.ordered import SLICE, OrderedGroups
from haulbook.operators.skew import (
    BROADCAST_BYTES,
    deduplicate_within_groups,
    build_skew_predicate,
    join_skewed,
    exclude_existing_keys,
)
from haulbook.plans import (
    readings,
    readings_sql,
    status,
    status_sql,
    streams,
    streams_sql,
    usage,
    usage_sql,
)
from tests.support import (
    FORCE_SKEW_SPLIT_CONFIG,
    assert_same_rows,
    query_tables,
    values,
)

NO_BROADCAST_CONFIG = {
    BROADCAST_BYTES[0]: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def skewed(spark):
    """Return 3000 rows where a third have a null key and every other key has at most ten rows."""
    return spark.range(3000).selectExpr(
        "if(id % 3 = 0, NULL, id % 300) AS key", "id", "hash(id) % 50 AS value"
    )


def largest_task_share(df):
    partition_sizes = values(df.groupBy(spark_partition_id()).count(), "count")
    return max(partition_sizes) / sum(partition_sizes)


def test_skew_predicate_matches_only_oversized_groups(settings, skewed):
    assert build_skew_predicate(skewed, ["key"]) is None
    settings(FORCE_SKEW_SPLIT_CONFIG)
    assert values(
        skewed.where(build_skew_predicate(skewed, ["key"])).select("key").distinct(),
        "key",
    ) == [None]


def test_skewed_group_is_split_across_tasks(settings, skewed):
    settings(
        FORCE_SKEW_SPLIT_CONFIG
        | NO_BROADCAST_CONFIG
        | {"spark.sql.adaptive.enabled": "false"}
    )
    groups = OrderedGroups.of(skewed, ["key"], ["id"])
    assert groups.heavy.select(SLICE).distinct().count() >= 8
    filled_df = skewed.fillna(-1)
    for result_df in (
        groups.with_neighbours(before=("value", -1)).rows().where("before IS NOT NULL"),
        groups.with_rank("rank").rows().where("rank > 1"),
        deduplicate_within_groups(skewed, ["key"]),
        join_skewed(filled_df, filled_df.select("key").distinct(), ["key"]),
    ):
        assert largest_task_share(result_df) < 0.2


@pytest.mark.parametrize("rows", [3, 13, 3000])
def test_lag_and_lead_span_slices_of_any_size(settings, skewed, rows):
    settings(FORCE_SKEW_SPLIT_CONFIG)
    subset_df = skewed.where(f"id < {3 * rows}")
    offsets = {f"at_{offset + 3}": ("value", offset) for offset in (-3, -1, 2)}
    actual_df = (
        OrderedGroups.of(subset_df, ["key"], ["id"])
        .where("id % 4 > 0")
        .with_neighbours(**offsets)
        .rows()
    )
    window = Window.partitionBy("key").orderBy("id")
    expected_columns = {
        name: lead(*offset).over(window) for name, offset in offsets.items()
    }
    assert_same_rows(
        actual_df, subset_df.where("id % 4 > 0").withColumns(expected_columns)
    )


def test_tied_rows_share_rank_across_slices(settings, skewed):
    settings(FORCE_SKEW_SPLIT_CONFIG)
    tied_df = skewed.withColumn("value", greatest("value", lit(0)))
    groups = OrderedGroups.of(tied_df, ["key"], [desc("value"), "id"])
    assert groups.heavy.where("value = 0").select(SLICE).distinct().count() > 2
    rank = F.rank().over(Window.partitionBy("key").orderBy(desc("value"))).cast("long")
    assert_same_rows(
        groups.with_rank("rank", shared_by="value").rows(),
        tied_df.withColumn("rank", rank),
    )


def test_skewed_join_without_broadcast_matches_inner_join(spark, settings, skewed):
    settings(FORCE_SKEW_SPLIT_CONFIG | NO_BROADCAST_CONFIG)
    df = skewed.fillna(0)
    labels_df = spark.range(200).selectExpr("id AS key", "-id AS label")
    assert_same_rows(join_skewed(df, labels_df, ["key"]), df.join(labels_df, "key"))


@pytest.mark.parametrize("as_if", [{}, NO_BROADCAST_CONFIG], ids=["small", "large"])
def test_excludes_existing_keys_with_and_without_broadcast(spark, settings, as_if):
    settings(as_if)
    assert values(
        exclude_existing_keys(spark.range(5), spark.range(0, 100, 2), ["id"]), "id"
    ) == [1, 3]


SKEW_SPLIT_PLANS = {
    status.ordered_status_log: status_sql.ORDERED_STATUS_LOG,
    status.status_intervals: status_sql.STATUS_INTERVALS,
    status.monthly_time_in_status: status_sql.MONTHLY_TIME_IN_STATUS,
    status.status_transitions: status_sql.STATUS_TRANSITIONS,
    status.usage_between_workshop_visits: status_sql.USAGE_BETWEEN_WORKSHOP_VISITS,
    usage.fuel_efficiency_ranking: usage_sql.FUEL_EFFICIENCY_RANKING,
    readings.daily_rollup: readings_sql.DAILY_ROLLUP,
    streams.stream_trip_sessions: streams_sql.TRIP_SESSIONS,
}


@pytest.mark.parametrize("plan", SKEW_SPLIT_PLANS, ids=lambda plan: plan.__name__)
def test_plans_match_reference_sql_with_skew_splitting(spark, settings, crafted, plan):
    settings(FORCE_SKEW_SPLIT_CONFIG | NO_BROADCAST_CONFIG)
    assert_same_rows(
        plan(spark, crafted), query_tables(crafted, SKEW_SPLIT_PLANS[plan])
    )
