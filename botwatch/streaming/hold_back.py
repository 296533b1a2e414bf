"""Buffering of provisional results until stream time reaches their emit time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botwatch.operators.ordering import upsert_rows
from botwatch.storage.tables import SnapshotTable


class DelayedEmitBuffer:
    """Buffers the latest row per key and emits it once, when the clock reaches its `due_col` time.

    This is similar to append mode, which only emits when more input arrives. This buffer can also
    be read, so it can be flushed at the end of a bounded input. A null due time deletes the key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        due_col: str,
    ):
        self._table = SnapshotTable(spark, path, f"{schema}, released boolean")
        self._keys = keys
        self._due = due_col

    def advance(
        self, updates: DataFrame, current_time: int, batch_id: int
    ) -> DataFrame:
        """Upsert a batch's updates into the buffer and return the rows due at `current_time`."""
        merged = upsert_rows(self.held(before=batch_id), updates, self._keys).dropna(
            subset=self._due
        )
        self._table.replace(
            merged.withColumn("released", F.col(self._due) <= current_time), batch_id
        )
        return self._table.read().filter("released").drop("released")

    def held(self, before: int | None = None) -> DataFrame:
        """Return the buffered rows that are not yet due."""
        return self._table.read(before).filter(~F.col("released")).drop("released")
