"""Haulbook syncs and reports on a fleet's daily vehicle telemetry history with Apache Spark."""

__version__ = "0.2.0"
