"""Readers for the input tables, each stored as a ``NAME.parquet`` file or directory under a common folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from haulbook.schemas import REGISTRY_SCHEMAS, TABLE_SCHEMAS, require_columns

# Approximate input size limit per micro-batch when processing a backlog.
MAX_BATCH_BYTES = 256 * 2**30


@dataclass(frozen=True)
class Registry:
    """The eight vehicle reference tables, independent of their data source."""

    vehicle: DataFrame
    vehicle_modality: DataFrame
    vehicle_brand: DataFrame
    vehicle_model: DataFrame
    body_type: DataFrame
    vehicle_group: DataFrame
    vehicle_status: DataFrame
    status_history: DataFrame


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{input_dir}/{name}.parquet")


def read_validated_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Validate an input table's schema, then read it. Without validation, missing columns are read as null."""
    require_columns(
        spark.read.parquet(f"{input_dir}/{name}.parquet"), TABLE_SCHEMAS[name]
    )
    return read_table(spark, input_dir, name)


def read_registry(spark: SparkSession, input_dir: str) -> Registry:
    """Read the registry tables with their declared schemas."""
    return Registry(
        **{name: read_table(spark, input_dir, name) for name in REGISTRY_SCHEMAS}
    )


def read_table_stream(
    spark: SparkSession, input_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream, limiting each micro-batch by size or file count."""
    options = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": MAX_BATCH_BYTES}
    )
    # The file source requires a directory or glob. The braces make the path a glob that also matches a single file.
    return (
        spark.readStream.schema(TABLE_SCHEMAS[name])
        .options(**options)
        .parquet(f"{input_dir}/{{{name}}}.parquet")
    )
