"""Data sources and sinks: Parquet directories, databases and the telemetry service."""
