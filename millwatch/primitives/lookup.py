"""Range lookup in a small sorted table."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    from_json,
    get,
    lit,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, StructType


@dataclass(frozen=True)
class SortedLookup:
    """A table of range boundaries, embedded in the query plan for binary search.

    A range join would compare every row with all boundaries in its group. The table must have a
    fixed size bound, as the slices of `millwatch.primitives.slices` do.

    Attributes:
        by: the schema of the sort columns.
        records: the sorted rows in Spark's JSON representation, with the sort columns under ``at``.
    """

    by: StructType
    records: list[dict]

    @classmethod
    def of(cls, df: DataFrame, sort_columns: Sequence[str]) -> SortedLookup:
        """Build a lookup by collecting ``df`` to the driver, ordered by ``sort_columns``."""
        record = struct(
            struct(*sort_columns).alias("at"),
            *(c for c in df.columns if c not in sort_columns),
        )
        records_json = df.agg(to_json(sort_array(collect_list(record)))).first()[0]
        return cls(df.select(*sort_columns).schema, json.loads(records_json))

    def with_rank(
        self, df: DataFrame, output_col: str, search_key: Sequence[Column]
    ) -> DataFrame:
        """Add ``output_col`` with the number of records that sort at or before ``search_key``."""
        key_struct = struct(
            *(value.alias(column) for value, column in zip(search_key, self.by.names))
        )
        df = df.withColumns({"probe": key_struct, output_col: lit(0)})
        rank = col(output_col)
        # One projection per bit of the rank keeps the search inside generated code. Each projection
        # embeds only the pivot records that determine its bit.
        for bit in reversed(range(len(self.records).bit_length())):
            pivots = self._as_array(self.records[2**bit - 1 :: 2 ** (bit + 1)])
            is_at_or_after_pivot = get(pivots, rank) <= col("probe")
            df = df.withColumn(
                output_col, 2 * rank + when(is_at_or_after_pivot, 1).otherwise(0)
            )
        return df.drop("probe")

    def at_rank(self, rank: Column) -> Column:
        """Return the sort columns of the record at the 1-based ``rank``, or null for rank 0."""
        return get(self._as_array(self.records), rank - 1)

    def _as_array(self, records: list[dict]) -> Column:
        keys_json = json.dumps([record["at"] for record in records])
        return from_json(lit(keys_json), ArrayType(self.by))
