"""Reports on the API response log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haulbook.jobs.exports import quarantine_records
from haulbook.operators import request_audit, response_audit, responses
from haulbook.plans.defaults import SOURCE_TAG
from haulbook.plans.inputs import (
    read_classified_log,
    resolve_output_folder,
    read_history,
    read_response_log,
)


def validate_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each logged attempt as valid, empty or rejected, with the reason."""
    return responses.deduplicate_attempts(
        read_classified_log(spark, folder), "verdict", "detail"
    )


def normalize_records(spark: SparkSession, folder: str) -> DataFrame:
    """Extract daily records from valid responses, normalizing field names, types and units."""
    return responses.extract_normalized_records(read_classified_log(spark, folder))


def fetch_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the fetch outcome per run and plate, distinguishing failures from empty responses."""
    return responses.summarise_outcomes(
        responses.resolve_attempts(read_classified_log(spark, folder))
    )


def quarantine_bad_records(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Quarantine the records that failed response validation, with the invalid field, to report to the provider."""
    return quarantine_records(
        read_response_log(spark, folder),
        f"{resolve_output_folder(spark, output)}/quarantined_records",
    )


def recover_rejected_records(spark: SparkSession, folder: str) -> DataFrame:
    """Recover valid records for plates that failed only because of top-level arrays or some malformed records."""
    return response_audit.recover_valid_records(read_classified_log(spark, folder))


def payload_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile payload field names and types per run, to detect schema drift such as renamed fields."""
    return response_audit.profile_fields(read_response_log(spark, folder))


def restated_days(spark: SparkSession, folder: str) -> DataFrame:
    """Find daily records that arrived late, were corrected or were withdrawn between consecutive runs in a month."""
    return response_audit.find_restated_days(
        responses.resolve_attempts(read_classified_log(spark, folder))
    )


def stale_history_rows(
    spark: SparkSession, folder: str, source_tag: str = SOURCE_TAG
) -> DataFrame:
    """Find history rows that the service has since zeroed or dropped, which the upsert never deletes."""
    resolved_df = responses.resolve_attempts(read_classified_log(spark, folder))
    return response_audit.find_stale_rows(
        read_history(spark, folder), resolved_df, source_tag
    )


def retry_effectiveness(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the retry recovery rate per failure type, to decide which failures are worth retrying."""
    return request_audit.summarise_retry_outcomes(
        responses.resolve_attempts(read_classified_log(spark, folder))
    )
