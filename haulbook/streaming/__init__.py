"""Structured Streaming jobs whose output is independent of arrival order and micro-batch boundaries."""
