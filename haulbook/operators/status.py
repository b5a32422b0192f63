"""Point-in-time, daily and interval views of the status change log.

End-of-day queries first reduce the log to one entry per plate and day, bounding each plate's rows by the number of days.
Exact-time queries use `OrderedGroups`. In both cases, the work for a skewed plate is distributed across tasks.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    desc,
    greatest,
    isnull,
    last,
    lead,
    least,
    lit,
    upper,
    when,
)

from haulbook.functions.periods import (
    day_end,
    day_start,
    first_effective_day,
    seconds_between,
)
from haulbook.functions.values import (
    has_plate,
    is_driven_day,
    is_positive,
    is_active_status,
    sum_or_zero,
)
from haulbook.operators.ordered import (
    OrderedGroups,
    assign_range_slices,
    last_per_key,
    rank_over_slices,
)
from haulbook.operators.skew import join_lookup
from haulbook.rules import INACTIVE_LABEL, WORKSHOP_LABEL
from haulbook.sources.scratch import materialize

# seq breaks timestamp ties: the entry inserted later takes precedence.
ENTRY_ORDER = ("status_ts", "seq")
_SECONDS_PER_HOUR = 3600


def entry_order_desc() -> list[Column]:
    """Return descending sort expressions for `ENTRY_ORDER`."""
    return [desc(name) for name in ENTRY_ORDER]


def get_valid_entries(
    status_history: DataFrame, vehicle_status: DataFrame
) -> DataFrame:
    """Return the log entries that have a plate, a timestamp and a known status, with their ``status`` label."""
    complete_entries = status_history.where(has_plate()).where("status_ts IS NOT NULL")
    return join_lookup(complete_entries, vehicle_status, "status_id")


def filter_entries_until(entries: DataFrame, day: date) -> DataFrame:
    """Return the entries up to and including 23:59:59 on ``day``."""
    return entries.where(col("status_ts") <= day_end(day))


def get_status_as_of(entries: DataFrame, day: date) -> DataFrame:
    """Return the latest entry for each plate as of the end of ``day``."""
    return last_per_key(filter_entries_until(entries, day), ["plate"], ENTRY_ORDER)


def get_end_of_day_entries(
    entries: DataFrame, first_day: date | None = None
) -> DataFrame:
    """Return the entry in effect at the end of each day on which a plate has entries, with that day as ``from_day``.

    Entries before ``first_day`` are assigned to ``first_day``.
    """
    from_day = first_effective_day("status_ts")
    if first_day is not None:
        from_day = greatest(from_day, lit(first_day))
    return last_per_key(
        entries.withColumn("from_day", from_day), ["plate", "from_day"], ENTRY_ORDER
    )


def build_status_spans(
    entries: DataFrame, first_day: date | None, last_day: date
) -> DataFrame:
    """Extend `get_end_of_day_entries` with ``to_day`` and ``next_status_id``.

    ``to_day`` is the last day that ends with the entry in effect, capped at ``last_day``.
    """
    plate_window = Window.partitionBy("plate").orderBy("from_day")
    return get_end_of_day_entries(
        filter_entries_until(entries, last_day), first_day
    ).withColumns(
        {
            "to_day": coalesce(
                date_sub(lead("from_day").over(plate_window), 1), lit(last_day)
            ),
            "next_status_id": lead("status_id").over(plate_window),
        }
    )


def _group_status_changes(entries: DataFrame) -> OrderedGroups:
    """Return the entries that change a plate's status, with the timestamp and status of the next change."""
    return (
        OrderedGroups.of(entries, ["plate"], ENTRY_ORDER)
        .with_neighbours(next_entry_ts=("status_ts", 1))
        .where("next_entry_ts IS DISTINCT FROM status_ts")
        .with_neighbours(previous_status_id=("status_id", -1))
        .where("previous_status_id IS DISTINCT FROM status_id")
        .with_neighbours(valid_to=("status_ts", 1), next_status_id=("status_id", 1))
    )


def build_status_intervals(entries: DataFrame) -> DataFrame:
    """Return one row per continuous status interval, from ``valid_from`` up to ``valid_to`` (null if still open)."""
    intervals = (
        _group_status_changes(entries)
        .rows()
        .withColumnRenamed("status_ts", "valid_from")
    )
    return intervals.select(
        "plate",
        "valid_from",
        "valid_to",
        "status_id",
        "status",
        is_active_status().alias("reads_active"),
    )


def rank_status_log(entries: DataFrame) -> DataFrame:
    """Rank entries by plate and then newest first, both globally (``line_no``) and per plate (``recency``).

    The ``slice`` column is retained: slices follow the sort order, and each is contained in a single partition.
    """
    order = ["plate", *entry_order_desc()]
    sliced_entries = assign_range_slices(
        entries.select("seq", "plate", "status_ts", "status"), order
    )
    return rank_over_slices(sliced_entries, order, line_no=[], recency=["plate"])


def compute_monthly_time_in_status(entries: DataFrame, until: date) -> DataFrame:
    """Compute the hours each plate spent in each status per calendar month, up to the start of the day ``until``."""
    cutoff_ts = day_start(until)
    intervals = build_status_intervals(entries.where(col("status_ts") < cutoff_ts))
    monthly_intervals = intervals.withColumn(
        "valid_to", coalesce("valid_to", cutoff_ts)
    ).selectExpr(
        "*",
        """explode(sequence(
            trunc(date(valid_from), 'month'), date(valid_to - INTERVAL '0.000001' SECOND), INTERVAL 1 MONTH
        )) AS month_start""",
    )
    seconds = seconds_between(
        greatest("valid_from", day_start(col("month_start"))),
        least("valid_to", day_start(add_months("month_start", 1))),
    )
    monthly_totals = monthly_intervals.groupBy(
        "plate", "month_start", "status_id", "status"
    ).agg(
        (F.sum(seconds.cast("double")) / _SECONDS_PER_HOUR).alias("hours"),
        count("*").alias("spells"),
    )
    return monthly_totals.withColumn(
        "share",
        col("hours") / F.sum("hours").over(Window.partitionBy("plate", "month_start")),
    )


def summarise_status_transitions(entries: DataFrame) -> DataFrame:
    """Count transitions between each pair of statuses, with the mean and exact median hours in the prior status."""
    transition_keys = ["from_status_id", "to_status_id"]
    closed_intervals = (
        _group_status_changes(entries).rows().where("valid_to IS NOT NULL")
    )
    hours = (
        seconds_between(col("status_ts"), col("valid_to")).cast("double")
        / _SECONDS_PER_HOUR
    )
    durations = materialize(
        closed_intervals.select(
            "status_id", "next_status_id", "plate", "seq", hours
        ).toDF(*transition_keys, "plate", "seq", "hours"),
        "stays",
    )
    transition_stats = materialize(
        durations.groupBy(*transition_keys).agg(
            count("*").alias("transitions"),
            count_distinct("plate").alias("plates"),
            avg("hours").alias("mean_hours"),
        ),
        "moves",
    )
    # The most common transition makes up much of the log, so find medians by rank instead of aggregating in one task.
    ranked = (
        OrderedGroups.of(durations, transition_keys, ["hours", "seq"])
        .with_rank("position")
        .rows()
    )
    median_rows = join_lookup(ranked, transition_stats, transition_keys).where(
        "2 * position BETWEEN transitions AND transitions + 2"
    )
    share = col("transitions") / F.sum("transitions").over(
        Window.partitionBy("from_status_id")
    )
    return (
        median_rows.groupBy(*transition_stats.columns)
        .agg(avg("hours").alias("median_hours"))
        .select(
            *transition_keys,
            "transitions",
            "plates",
            share.alias("share"),
            "mean_hours",
            "median_hours",
        )
    )


def _join_as_of(
    days: DataFrame, changes: DataFrame, column: str, *keys: str
) -> DataFrame:
    """As-of join two tables with one row per key and ``record_date``, forward-filling ``column`` from ``changes``.

    Rows from both tables are returned; ``is_day`` marks those from ``days``. Using a union and a window takes one
    shuffle and avoids pairwise row matching.
    """
    combined = days.withColumn("is_day", lit(True)).unionByName(
        changes.withColumn("is_day", lit(False)), allowMissingColumns=True
    )
    fill_window = (
        Window.partitionBy(*keys)
        .orderBy("record_date", "is_day")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return combined.withColumn(column, last(column, ignorenulls=True).over(fill_window))


def find_driving_while_not_active(history: DataFrame, entries: DataFrame) -> DataFrame:
    """Return history rows with positive distance where the vehicle's end-of-day status is missing or not active."""
    driven_days = history.where(is_positive("distance_km")).select(
        "plate", "record_date", "distance_km"
    )
    changes = get_end_of_day_entries(entries).selectExpr(
        "plate", "from_day AS record_date", "struct(status, status_ts) AS entry"
    )
    finding = (
        when(isnull("status_ts"), "no_status")
        .when(~is_active_status(), "not_active")
        .when(upper("status").contains(INACTIVE_LABEL), "inactive_label")
    )
    return (
        _join_as_of(driven_days, changes, "entry", "plate")
        .where("is_day")
        .select("*", "entry.*")
        .select(
            "plate",
            "record_date",
            finding.alias("finding"),
            "distance_km",
            "status",
            "status_ts",
        )
        .where("finding IS NOT NULL")
    )


def compute_usage_between_workshop_visits(
    history: DataFrame, entries: DataFrame, label: str = WORKSHOP_LABEL
) -> DataFrame:
    """Aggregate driven days, distance and fuel from each workshop release date to the day before the next visit."""
    releases = (
        _group_status_changes(entries)
        .where(col("status") == label)
        .with_neighbours(next_visit_at=("status_ts", 1))
        .rows()
        .where("valid_to IS NOT NULL")
        .selectExpr("plate", "valid_to AS released_at", "next_visit_at")
    )
    # An interval that starts and ends on the same day has no days to count, so it gets its own partition key (`lane`).
    # That leaves at most one interval per day in the plate's main (null) partition, regardless of the number of visits.
    intervals = releases.selectExpr(
        "plate",
        "if(date(next_visit_at) = date(released_at), released_at, NULL) AS lane",
        "date(released_at) AS record_date",
        "struct(released_at, next_visit_at) AS stretch",
    )
    driven_days = history.where(is_driven_day()).select(
        "plate", "record_date", "distance_km", "fuel_total"
    )
    return (
        _join_as_of(driven_days, intervals, "stretch", "plate", "lane")
        .where(
            "stretch IS NOT NULL AND (is_day AND record_date >= date(stretch.next_visit_at)) IS NOT TRUE"
        )
        .groupBy("plate", "lane", "stretch.released_at", "stretch.next_visit_at")
        .agg(
            count_if("is_day").alias("driven_days"),
            sum_or_zero("distance_km").alias("distance_km"),
            sum_or_zero("fuel_total").alias("fuel_total"),
        )
        .drop("lane")
    )
