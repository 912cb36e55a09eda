"""Structured Streaming jobs over the telemetry export."""
