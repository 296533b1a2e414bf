"""Base classes, lifecycle management and Spark configuration for streaming jobs."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import KW_ONLY, dataclass
from datetime import UTC, datetime
from functools import cached_property
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from botwatch.rules import FLAG_TTL_SECONDS, TRIGGER_SECONDS
from botwatch.storage.flags import FLAG_BUCKETS, FlagTable
from botwatch.storage.folders import Folder, is_local, session_settings

# Batch ID for the final flush after the input has ended. Larger than any real batch ID.
FINAL_BATCH = 10**15

# Streaming defaults, applied unless already set in the session.
_DEFAULT_STREAM_CONF = {
    # Keep state on executor disks rather than on the heap, and upload only the changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Required for correct results, so these override the session config: a watermark takes effect in
# the next batch rather than the one after.
_REQUIRED_STREAM_CONF = {"spark.sql.streaming.statefulOperator.allowMultiple": "false"}

# For checkpoints on a mounted disk, where Hadoop already writes checksums and the default file
# manager spawns several processes for every rename.
_MOUNTED_DISK_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}

# Target row counts per read task and per state store partition for large batches.
_ROWS_PER_READ = 500_000
_ROWS_PER_PARTITION = 1_500_000
# Each state store partition buffers writes off-heap, so use smaller buffers when adding partitions.
_MANY_PARTITIONS_CONF = {
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "16"
}

_start_lock = threading.Lock()


@dataclass
class StreamJob(ABC):
    """Reads `stream`, writes tables under `output` and tracks progress under `checkpoint`.

    The two directories must be kept in sync because they share batch IDs.
    """

    stream: DataFrame
    _: KW_ONLY
    output: str
    checkpoint: str

    # Whether to derive the partition count from the total input size, for unbounded state.
    _partitions_follow_total: ClassVar[bool] = False

    @property
    def spark(self) -> SparkSession:
        """The Spark session that the job runs in."""
        return self.stream.sparkSession

    @abstractmethod
    def writers(self) -> dict[str, DataStreamWriter]:
        """Return the stream writers by query name, configured except for trigger and checkpoint."""

    def flush(self) -> None:
        """Write out any results buffered while waiting for more input. No-op by default."""

    @contextmanager
    def running(
        self,
        trigger_seconds: float | None = TRIGGER_SECONDS,
        settings: Mapping[str, str] | None = None,
        batch_rows: int = 0,
        total_rows: int = 0,
    ) -> Iterator[list[StreamingQuery]]:
        """Start or resume the job's queries, and stop them when the context exits.

        With `trigger_seconds=None`, the queries process all available input and then terminate.
        `batch_rows` is the size of the largest batch, if known, and is used to split large batches
        into more tasks. The state partition count is fixed on the job's first start, so a job may
        derive it from `total_rows`, the combined size of all batches.
        """
        if Folder(self.spark, self.checkpoint).find("finished"):
            raise RuntimeError(
                f"the job of {self.checkpoint} was finished and cannot be resumed"
            )
        if trigger_seconds is None:
            trigger = {"availableNow": True}
        else:
            trigger = {"processingTime": f"{trigger_seconds} seconds"}
        with ExitStack() as stack:
            # A file source plans each batch in the session that defined it, not in a cloned one.
            read_conf = _read_parallelism_conf(self.spark, batch_rows)
            stack.enter_context(session_settings(self.spark, read_conf))
            queries = []
            settings = {**self._default_settings(), **(settings or {})}
            state_rows = max(
                batch_rows, total_rows if self._partitions_follow_total else 0
            )
            with _temporary_default_conf(self.spark, settings, state_rows):
                for name, writer in self.writers().items():
                    location = f"{self.checkpoint}/{name}"
                    queries.append(
                        writer.trigger(**trigger).start(checkpointLocation=location)
                    )
                    stack.callback(queries[-1].stop)
            yield queries

    def run(self, trigger_seconds: float | None = TRIGGER_SECONDS) -> None:
        """Run until all queries terminate. If one fails, stop the others and raise its error."""
        with self.running(trigger_seconds) as queries:
            while queries:
                queries = [query for query in queries if not query.awaitTermination(1)]

    def finish(self) -> None:
        """Mark the stopped job as permanently finished and flush its buffered results."""
        Folder(self.spark, f"{self.checkpoint}/finished").make()
        self.flush()

    def _default_settings(self) -> dict[str, str]:
        settings = dict(_DEFAULT_STREAM_CONF)
        if is_local(self.spark):
            # Each partition opens and commits a state store, so 200 is too costly in local mode.
            cores = self.spark.sparkContext.defaultParallelism
            settings["spark.sql.shuffle.partitions"] = str(cores)
        if Folder(self.spark, self.checkpoint).scheme == "file":
            settings |= _MOUNTED_DISK_CONF
        return settings


def wall_clock() -> datetime:
    """Return the current UTC time, the default `clock` for jobs whose flags expire in real time."""
    return datetime.now(UTC)


@dataclass(kw_only=True)
class FlaggingJob(StreamJob):
    """Base class for jobs that write suspect IPs to the `flags` table.

    A flag means that the IP was suspect at the end of some batch. It expires according to `clock`
    and is never retracted. With `purge_expired`, every batch deletes expired flags.
    """

    ttl_seconds: int = FLAG_TTL_SECONDS
    purge_expired: bool = False
    flag_buckets: int = FLAG_BUCKETS
    clock: Callable[[], datetime] = wall_clock

    @cached_property
    def flags(self) -> FlagTable:
        """Table of flagged IPs."""
        return FlagTable(
            self.spark, f"{self.output}/flags", self.ttl_seconds, self.flag_buckets
        )

    def _flag(self, suspects: DataFrame, batch_id: int) -> None:
        self.flags.flag(suspects, self.clock(), batch_id, purge=self.purge_expired)


@contextmanager
def _temporary_default_conf(
    spark: SparkSession, settings: Mapping[str, str], state_rows: int
) -> Iterator[None]:
    """Temporarily apply defaults and required settings, which a query copies when it starts."""
    with (
        _start_lock,
        session_settings(
            spark, _filter_unset_conf(spark, settings) | _REQUIRED_STREAM_CONF
        ),
        session_settings(spark, _state_partition_conf(spark, state_rows)),
    ):
        yield


def _filter_unset_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    return {key: settings[key] for key in settings if spark.conf.get(key, None) is None}


def _read_parallelism_conf(spark: SparkSession, batch_rows: int) -> dict[str, str]:
    """Return config that raises read parallelism if each task would read too many rows."""
    key = "spark.sql.files.minPartitionNum"
    target_partitions = batch_rows // _ROWS_PER_READ
    current_partitions = int(
        spark.conf.get(key, None) or spark.sparkContext.defaultParallelism
    )
    return (
        {key: str(target_partitions)} if target_partitions > current_partitions else {}
    )


def _state_partition_conf(spark: SparkSession, state_rows: int) -> dict[str, str]:
    """Return config that adds shuffle partitions if each would hold state for too many rows."""
    key = "spark.sql.shuffle.partitions"
    target_partitions = state_rows // _ROWS_PER_PARTITION
    if target_partitions <= int(spark.conf.get(key)):
        return {}
    return {
        key: str(target_partitions),
        **_filter_unset_conf(spark, _MANY_PARTITIONS_CONF),
    }
