"""Batch jobs. Each takes a session and paths, and none overwrites or deletes pre-existing data."""
