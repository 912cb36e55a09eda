"""Readers, schema conformance and sinks for meter exports."""
