"""Bind output tables to the checkpoint whose micro-batch IDs they record.

Batch IDs restart with each new checkpoint, so new batches could be mistaken for replays and
silently skipped. To prevent this, shared tables use a separate writer name per checkpoint, and
all other tables reject checkpoints that do not own them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from millwatch.sources.folders import Folder

_IDENTITY_FILE = "_checkpoint_identity"


def get_writer_name(spark: SparkSession, checkpoint: str, role: str) -> str:
    """Return a writer name for ``role`` that is unique to the checkpoint and stable across restarts."""
    return f"{role}-{Folder(spark, checkpoint).remember('identity', uuid.uuid4().hex)}"


def claim_table(spark: SparkSession, table_path: str, checkpoint: str) -> str:
    """Claim an empty table for the checkpoint, or verify its ownership, and return ``table_path``."""
    folder = Folder(spark, table_path)
    owner = get_writer_name(spark, checkpoint, "owner")
    has_data = any(not name.startswith("_") for name in folder.names())
    if (
        has_data
        and not folder.has(_IDENTITY_FILE)
        or folder.remember(_IDENTITY_FILE, owner) != owner
    ):
        raise ValueError(
            f"{table_path} was not written from {checkpoint}: use its own, or a new table"
        )
    return table_path
