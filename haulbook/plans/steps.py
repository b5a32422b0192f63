"""The individual steps of the sync pipeline, in execution order.

Use these to find the step that dropped a vehicle or day missing from the history. Each step applies the same
function as the sync to its full input.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from haulbook.functions import payload
from haulbook.functions.periods import (
    formatted_date_columns,
    year_month_columns,
    window_bounds,
)
from haulbook.functions.values import has_activity, has_plate, is_active_status
from haulbook.jobs.history import StoredHistory
from haulbook.jobs.sync import RECORD_ORDER
from haulbook.operators import fleet, ordered, response_audit, responses, status
from haulbook.operators import upsert as merge
from haulbook.operators.skew import repartition_small_input
from haulbook.plans.defaults import AS_OF, RUN_DATE, SOURCE_TAG
from haulbook.plans.inputs import (
    read_fleet_outcomes,
    resolve_output_folder,
    read_status_entries,
    read_history,
    read_response_log,
    read_pending,
    create_replay_service,
    get_or_create_history,
)
from haulbook.rules import DEFAULT_RESPONSE_RULES
from haulbook.schemas import ATTEMPT_KEY, HISTORY, LOAD_ORDER, METRIC_COLUMNS
from haulbook.sources.scratch import materialize
from haulbook.sources.tables import read_registry, read_table


def month_to_date_window(spark: SparkSession, folder: str) -> DataFrame:
    """Return the month-to-date window bounds for each logged run."""
    return (
        read_response_log(spark, folder)
        .select("run_date")
        .distinct()
        .withColumns(window_bounds())
    )


def filter_nonblank_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return the registry rows with a non-blank plate."""
    return read_table(spark, folder, "vehicle").where(has_plate())


def join_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Join registry rows to the brand and model dimensions, dropping unmatched rows."""
    registry = read_registry(spark, folder)
    return fleet.with_brand_and_model(registry.vehicle, registry).select(
        "plate", "brand", "model"
    )


def join_snowflake(spark: SparkSession, folder: str) -> DataFrame:
    """Join registry rows to their vehicle group via body type, dropping unmatched rows."""
    registry = read_registry(spark, folder)
    return fleet.with_vehicle_group(registry.vehicle, registry).select(
        "plate", "body_type_id", "vehicle_group"
    )


def exclude_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Filter out trailers and registry rows with no vehicle group name."""
    return fleet.without_trailers(join_snowflake(spark, folder))


def filter_modality(spark: SparkSession, folder: str) -> DataFrame:
    """Return the plates of company-owned vehicles."""
    return fleet.get_own_fleet_plates(read_registry(spark, folder))


def project_rename(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deduplicated vehicles that pass all registry filters, using the history's column names."""
    return fleet.get_eligible_vehicles(read_registry(spark, folder))


def filter_cutoff(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Return the status log entries up to the cutoff."""
    return status.filter_entries_until(
        read_table(spark, folder, "status_history"), as_of
    )


def sort_history(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Return the valid status entries up to the cutoff, sorted by plate and then newest first."""
    return status.filter_entries_until(
        read_status_entries(spark, folder), as_of
    ).orderBy("plate", *status.entry_order_desc())


def latest_per_key(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Return the latest log row per plate as of the cutoff, even if it is invalid due to an unknown status."""
    return ordered.last_per_key(
        filter_cutoff(spark, folder, as_of), ["plate"], status.ENTRY_ORDER
    )


def status_as_of(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Return the latest valid status entry per plate as of the cutoff."""
    return status.get_status_as_of(read_status_entries(spark, folder), as_of)


def filter_status(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Return the plates whose status is classified as active as of the cutoff."""
    return status_as_of(spark, folder, as_of).where(is_active_status())


def join_by_plate(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Join eligible vehicles to their status, before the active status filter is applied."""
    return fleet.get_vehicles_with_status(read_registry(spark, folder), as_of)


def add_constants(
    spark: SparkSession, folder: str, as_of: date = AS_OF, source_tag: str = SOURCE_TAG
) -> DataFrame:
    """Return the constant columns added to each active vehicle's rows."""
    vehicles = fleet.active_fleet(read_registry(spark, folder), as_of)
    return vehicles.select(
        "plate", "fleet", "traction", lit(source_tag).alias("source")
    )


def rest_lookup(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the API response to the first request for each active vehicle."""
    requests = fleet.get_fleet_by_run(
        read_registry(spark, folder), [run_date]
    ).withColumn("attempt", lit(1))
    responses_df = create_replay_service(spark, folder, run_date).call(requests)
    return materialize(
        responses_df.select(*ATTEMPT_KEY, "http_status", "body"), "answers"
    )


def _select_from_responses(
    spark: SparkSession, folder: str, **values: str
) -> DataFrame:
    """Select SQL ``values`` from parsed HTTP 200 responses. Deduplicate last to avoid shuffling response bodies."""
    parsed_df = responses.parse_envelope(
        repartition_small_input(
            read_response_log(spark, folder).where("http_status = 200")
        )
    )
    projected_df = parsed_df.selectExpr(
        *ATTEMPT_KEY, *(f"{expr} AS {name}" for name, expr in values.items())
    )
    return responses.deduplicate_attempts(projected_df, *values)


def unwrap_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """Return the JSON shape of each HTTP 200 response and the length of its record list, if any."""
    length_expr = f"array_size({responses.record_list_sql('VARIANT')})"
    return _select_from_responses(spark, folder, shape="shape", list_length=length_expr)


def explode_records(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each record list into one row per element, with its position and JSON type."""
    json_types_expr = f"transform({responses.record_list_sql('VARIANT')}, item -> {payload.json_type(payload.json_text('item'))})"
    responses_df = _select_from_responses(spark, folder, kinds=json_types_expr)
    return responses_df.selectExpr(
        *ATTEMPT_KEY, "posexplode(kinds) AS (pos, json_type)"
    )


def _explode_objects(spark: SparkSession, folder: str, items: str) -> DataFrame:
    responses_df = _select_from_responses(spark, folder, items=items)
    exploded_df = responses_df.selectExpr(
        *ATTEMPT_KEY, "posexplode(items) AS (pos, item)"
    )
    return exploded_df.where("item IS NOT NULL").select(*ATTEMPT_KEY, "pos", "item.*")


def _explode_dated_objects(spark: SparkSession, folder: str) -> DataFrame:
    return _explode_objects(spark, folder, responses.record_values_sql()).where(
        "record_date IS NOT NULL"
    )


def first_truthy(spark: SparkSession, folder: str) -> DataFrame:
    """For each JSON object, return each field's first alias with a truthy value, or null if there is none."""
    selected_alias_exprs = {
        f"{field}_from": payload.first_truthy(
            field, {alias: f"'{alias}'" for alias in aliases}
        )
        for field, aliases in DEFAULT_RESPONSE_RULES.member_names
    }
    return _explode_objects(
        spark, folder, responses.transform_objects_sql(selected_alias_exprs)
    )


def drop_undated(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw date of each record, dropping records without one."""
    return _explode_dated_objects(spark, folder).selectExpr(
        *ATTEMPT_KEY, "pos", "record_date AS sent_date"
    )


def parse_record_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return each record's raw and parsed date. Malformed dates parse to null."""
    return drop_undated(spark, folder).selectExpr(
        "*", f"{payload.record_date('sent_date')} AS record_date"
    )


def date_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Count records per parsed date and add the year, month, and ISO and day/month/year date strings."""
    daily_counts = (
        parse_record_date(spark, folder)
        .groupBy("record_date")
        .agg(count("*").alias("records"))
    )
    return daily_counts.withColumns(
        year_month_columns("record_date") | formatted_date_columns("record_date")
    )


def coerce_metric(spark: SparkSession, folder: str) -> DataFrame:
    """Cast the metrics of dated records to numbers. Missing values become 0 and malformed values become null."""
    return _explode_dated_objects(spark, folder).select(
        *ATTEMPT_KEY, "pos", *METRIC_COLUMNS
    )


def normalize_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw distance and its value in kilometres."""
    distance_km_expr = payload.distance_in_km("distance_km", DEFAULT_RESPONSE_RULES)
    return coerce_metric(spark, folder).selectExpr(
        *ATTEMPT_KEY,
        "pos",
        "distance_km AS sent_distance",
        f"{distance_km_expr} AS distance_km",
    )


def resolve_attempts(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the final fetch outcome for each active vehicle, including vehicles with no requests."""
    return responses.summarise_outcomes(read_fleet_outcomes(spark, folder, [run_date]))


def lateral_enrich(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Explode each active vehicle's accepted records, keeping their position for ordering."""
    return responses.build_daily_facts(
        read_fleet_outcomes(spark, folder, [run_date]), SOURCE_TAG, "run_date"
    )


def union_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the accepted records of all logged runs. A day appears once for every run that reported it."""
    run_dates = responses.get_logged_run_dates(read_response_log(spark, folder))
    return responses.build_daily_facts(
        read_fleet_outcomes(spark, folder, run_dates), SOURCE_TAG, "run_date"
    )


def project_fact(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the batch a run submits: days with activity, projected to the history schema."""
    return (
        lateral_enrich(spark, folder, run_date)
        .where(has_activity())
        .select(*HISTORY.names)
    )


def run_counts(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Count a run's active vehicles and submitted rows without running the sync."""
    counts = response_audit.run_counts(
        read_fleet_outcomes(spark, folder, [run_date]), [run_date]
    )
    return counts.select("active_vehicles", "submitted_rows")


def filter_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pending rows with activity. Only these rows are saved."""
    return read_pending(spark, folder).where(has_activity())


def collapse_writes(spark: SparkSession, folder: str) -> DataFrame:
    """Collapse pending writes into one net change per plate and day."""
    return merge.flatten(
        merge.collapse_writes(filter_activity(spark, folder), LOAD_ORDER)
    )


def upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Return the history with the pending rows upserted, without writing to storage."""
    return merge.upsert(
        read_history(spark, folder), filter_activity(spark, folder), LOAD_ORDER
    )


def batched_sink(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the pending rows to a new history table and read it back."""
    history = StoredHistory(
        spark, f"{resolve_output_folder(spark, output)}/new_history"
    )
    history.save(read_pending(spark, folder))
    return history.read()


def restate_month(
    spark: SparkSession,
    folder: str,
    run_date: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Save a run's batch and return the rewritten rows. Only the affected month partitions are rewritten."""
    history = get_or_create_history(spark, folder, resolve_output_folder(spark, output))
    previous_version = history.commit.version
    history.save(
        materialize(lateral_enrich(spark, folder, run_date), "batch"), RECORD_ORDER
    )
    return history.read(since=previous_version)
