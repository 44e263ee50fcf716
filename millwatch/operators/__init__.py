"""Telemetry operators: DataFrame transformations that perform no I/O."""
