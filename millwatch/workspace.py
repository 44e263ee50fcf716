"""Persist intermediate results to shared storage, so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from millwatch.sources.folders import Folder

_held_tables: ContextVar[ExitStack | None] = ContextVar("held_tables", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="millwatch-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared folder."""
    return (
        f"{get_shared_folder(spark).rstrip('/')}/millwatch-{purpose}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once as a reliable checkpoint, for reuse or to truncate its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def as_work_table(df: DataFrame) -> DataFrame:
    """Like `materialize`, but write Parquet, which allows pruning and gives accurate size stats.

    Use this in loops: a checkpoint inherits its plan's size estimate, which every join multiplies.
    """
    path = new_work_folder(df.sparkSession, "table")
    cleanup_stack = _held_tables.get()
    if cleanup_stack is None:
        df.write.parquet(path)
    else:
        parent, _, name = path.rpartition("/")
        cleanup_stack.enter_context(Folder(df.sparkSession, parent).holding(name, df))
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def freeing_work_tables() -> Iterator[None]:
    """On exit, delete the tables that `as_work_table` wrote inside the block on this thread.

    Operator results read those tables, so they must be written or consumed inside the block.
    """
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_held_tables.reset, _held_tables.set(cleanup_stack))
        yield
