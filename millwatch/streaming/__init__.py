"""Structured Streaming jobs that read from a landing directory or any other streaming source.

Each job returns its running query, can be stopped at any time and resumes from its checkpoint
without losing or duplicating rows. Readings are never dropped for having an old device timestamp.
A new checkpoint may append to an existing history, readings or quarantine table. Any other table
is owned by the checkpoint that first wrote to it.
"""
