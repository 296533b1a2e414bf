"""Processing-time utilities for jobs that must make progress while their source is idle."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from botwatch.storage.tables import SnapshotTable


def with_heartbeat(stream: DataFrame) -> DataFrame:
    """Add the batch timestamp as `now`, plus heartbeat rows so that every trigger runs a batch.

    Heartbeat rows are null except for `now`. A batch replayed after a crash keeps its timestamp, so
    the clock never runs ahead of the input. Archived input derives `now` from its own timestamps.
    """
    heartbeats = stream.sparkSession.readStream.format("rate-micro-batch")
    heartbeats = heartbeats.options(rowsPerBatch=1, numPartitions=1).load().select()
    combined = stream.unionByName(heartbeats, allowMissingColumns=True)
    return combined.withColumn("now", F.current_timestamp())


class BatchState:
    """Named integer values that a job persists between batches."""

    def __init__(self, spark: SparkSession, path: str, **initial: int):
        self._spark = spark
        self._initial = Row(**initial)
        self._table = SnapshotTable(
            spark, path, ", ".join(f"{name} bigint" for name in initial)
        )

    def before(self, batch_id: int) -> Row:
        """Return the last state saved before `batch_id`, or the initial values if there is none."""
        return self._table.read(before=batch_id).first() or self._initial

    def save(self, batch_id: int, **values: int) -> None:
        """Persist the state for the next batch."""
        columns = [
            F.lit(value).cast("long").alias(name) for name, value in values.items()
        ]
        self._table.replace(self._spark.range(0, 1, 1, 1).select(columns), batch_id)
