"""Forecast the daily number of vehicles in each status with a Markov chain."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, try_divide

from haulbook.operators.status import get_valid_entries, build_status_spans


def _daily_transition_probabilities(
    status_history: DataFrame, vehicle_status: DataFrame, as_of: date
) -> DataFrame:
    """Compute the daily transition probability (``chance``) from ``origin`` to ``status_id`` for each status pair.

    Every status has a self-transition row, which also holds its ``vehicles`` count on ``as_of``. Day counts come
    from span lengths, without exploding spans into days.
    """
    spans = build_status_spans(
        get_valid_entries(status_history, vehicle_status), None, as_of
    )
    observed_transitions = spans.selectExpr(
        "status_id AS origin",
        """stack(2, status_id, datediff(to_day, from_day), int(next_status_id IS NULL), next_status_id, 1, 0)
            AS (status_id, nights, vehicles)""",
    ).where("status_id IS NOT NULL")
    self_transitions = vehicle_status.selectExpr(
        "status_id AS origin", "status_id", "0 AS nights", "0 AS vehicles"
    )
    transition_counts = (
        observed_transitions.unionByName(self_transitions)
        .groupBy("origin", "status_id")
        .agg(F.sum("nights").alias("nights"), F.sum("vehicles").alias("vehicles"))
    )
    probability = try_divide(
        "nights", F.sum("nights").over(Window.partitionBy("origin"))
    )
    return transition_counts.withColumn("chance", coalesce(probability, lit(1.0)))


def project_status_mix(
    status_history: DataFrame, vehicle_status: DataFrame, as_of: date, days: int = 90
) -> DataFrame:
    """Return the expected vehicle count per status on ``as_of`` and each of the ``days`` after it.

    The log is aggregated to one row per pair of statuses in the lookup table. The resulting transition matrix is
    small, so it is collected into a single row and iterated there.
    """
    statuses = (
        _daily_transition_probabilities(status_history, vehicle_status, as_of)
        .groupBy("status_id")
        .agg(
            expr("double(sum(vehicles)) AS vehicles"),
            expr("collect_list(struct(origin, chance)) AS inflows"),
        )
    )
    chain = statuses.agg(
        expr("collect_list(struct(status_id, vehicles, inflows)) AS states")
    )
    inflow_sql = "aggregate(state.inflows, 0D, (total, flow) -> total + flow.chance * element_at(mixes, -1)[flow.origin])"
    distributions_sql = f"""aggregate(
        array_repeat(0, {days}),
        array(map_from_arrays(states.status_id, states.vehicles)),
        (mixes, day) -> array_append(mixes, map_from_arrays(states.status_id, transform(states, state -> {inflow_sql}))))"""
    return chain.selectExpr(
        f"posexplode({distributions_sql}) AS (days_ahead, mix)"
    ).selectExpr("days_ahead", "explode(mix) AS (status_id, expected_vehicles)")
