"""Read a group's Arrow batches without retaining its repeated key columns."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

Key = tuple[pa.Scalar, ...]


def collect_numeric_columns(
    batches: Iterator[pa.RecordBatch], columns: Sequence[str]
) -> dict[str, np.ndarray]:
    """Collect numeric columns as NumPy arrays, copying so only one batch is in memory at a time."""
    chunks = [[batch[name].to_numpy().copy() for name in columns] for batch in batches]
    return dict(zip(columns, map(np.concatenate, zip(*chunks))))
