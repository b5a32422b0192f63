"""Recommended SparkSession configuration. These settings affect performance only, not results."""

from __future__ import annotations

from pyspark.sql import SparkSession

SPARK_CONFIG = {
    # A sync generates more classes than the default codegen cache size of 100, and streams reuse them every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Let AQE coalesce the small partitions of cached DataFrames to avoid writing small files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


def session_builder() -> SparkSession.Builder:
    """Return a SparkSession builder with the recommended settings, which the caller can extend."""
    return SparkSession.builder.appName("haulbook").config(map=SPARK_CONFIG)
