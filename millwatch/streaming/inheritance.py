"""State and metadata inherited from a previous detector; see `millwatch.streaming.handover`."""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millwatch.sources.folders import Folder

SERVICE, PATTERNS = "service", "patterns"

_INHERITED = "inherited"
_NOTE = "_note.json"
_SUCCESSOR = "successor"


@dataclass(frozen=True)
class InheritedCheckpoint:
    """Progress metadata from the previous job. A checkpoint with no predecessor uses the defaults.

    Attributes:
        job: the job type allowed to resume from this checkpoint.
        last_seq: the seq of the last row included in the inherited state.
        last_rejected: the seq of the last quarantined row.
        feed_time: the latest arrival time among the processed rows.
        first_start: the time from which a clock-driven service catches up on missed sweeps.
        partitions: the number of state partitions, or None to use the session's setting.
    """

    job: str | None = None
    last_seq: int | None = None
    last_rejected: int | None = None
    feed_time: int | None = None
    first_start: int | None = None
    partitions: int | None = None

    def __post_init__(self) -> None:
        if self.partitions is not None and self.partitions < 1:
            raise ValueError("partitions must be at least 1")

    @classmethod
    def of(cls, spark: SparkSession, checkpoint: str) -> InheritedCheckpoint:
        """Load the checkpoint's inherited metadata, or the defaults if it has none."""
        folder = Folder(spark, f"{checkpoint}/{_INHERITED}")
        return (
            cls(**json.loads(folder.read_text(_NOTE))) if folder.has(_NOTE) else cls()
        )

    @classmethod
    def to_start(
        cls, spark: SparkSession, checkpoint: str, job_type: str
    ) -> InheritedCheckpoint:
        """Like `of`, but raise if the checkpoint is retired or was prepared for another job type."""
        check_not_retired(spark, checkpoint)
        inherited = cls.of(spark, checkpoint)
        if inherited.job not in (job_type, None):
            raise ValueError(f"{checkpoint} was prepared for the {inherited.job} job")
        return inherited

    def leave(self, state: DataFrame, predecessor: str, checkpoint: str) -> None:
        """Retire ``predecessor`` and write this metadata and ``state`` to an unused checkpoint.

        The state is published last with a single rename, so an interrupted call is safe to retry.
        """
        source_dir, target_dir = (
            Folder(state.sparkSession, path) for path in (predecessor, checkpoint)
        )
        if any(not name.startswith("_") for name in target_dir.names()):
            raise ValueError(
                f"{checkpoint} is in use: only a new checkpoint can inherit"
            )
        staging_name = f"_staged-{uuid.uuid4().hex}"
        state.write.parquet(target_dir / staging_name)
        target_dir.write_text(f"{staging_name}/{_NOTE}", json.dumps(asdict(self)))
        if source_dir.remember(_SUCCESSOR, target_dir.path) != target_dir.path:
            check_not_retired(state.sparkSession, predecessor)
        target_dir.rename(staging_name, _INHERITED)


def read_inherited_state(
    spark: SparkSession, checkpoint: str, schema: str
) -> DataFrame | None:
    """Read the checkpoint's inherited state with ``schema``, or return None if it has none."""
    folder = Folder(spark, checkpoint)
    if not folder.has(_INHERITED):
        return None
    return spark.read.schema(schema).parquet(folder / _INHERITED)


def check_not_retired(spark: SparkSession, path: str) -> None:
    """Raise if the state has been handed over, since running both jobs would duplicate every alert."""
    folder = Folder(spark, path)
    if folder.has(_SUCCESSOR):
        raise ValueError(
            f"{path} has been handed over to {folder.read_text(_SUCCESSOR)}"
        )


def filter_after_seq(df: DataFrame, seq: int | None) -> DataFrame:
    """Return rows after ``seq``, or all rows if it is None. Predicate pushdown skips earlier files."""
    return df if seq is None else df.filter(col("seq") > seq)
