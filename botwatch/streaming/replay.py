"""Replay of archived tables through a streaming job, for backfills and tuning on real data.

The archive is partitioned into deliveries, which are moved one by one into the job's input
directory. The same job code runs as in production, including a stop and resume partway through.
"""

import sys
from collections.abc import Callable
from typing import Self, TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from botwatch.sources.logs import log_partition_column, read_log_folder
from botwatch.storage.folders import Folder, new_folder, session_settings
from botwatch.streaming.job import StreamJob

Job = TypeVar("Job", bound=StreamJob)

# A time-ordered archive would produce one large file per delivery, and so one task per batch.
# Split it into about this many files per core instead, subject to a minimum file size.
_FILES_PER_CORE = 6
_LEAST_ROWS_PER_FILE = 15_000

# Use concurrent file writers so that a task does not have to sort its rows by delivery first.
# Each open file buffers one row group in memory. Past this limit, the remaining rows are sorted.
_STAGING_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "32"}
_ROW_GROUP_BYTES = 4 << 20


class Feed:
    """Stages a table's rows for replay, unchanged, as Parquet files partitioned by `delivery`.

    `total_rows` is the overall row count, and `batch_rows` is that of the largest delivery.
    """

    def __init__(self, rows: DataFrame, delivery: Column):
        self._spark = rows.sparkSession
        self._schema = rows.schema
        self._scratch = Folder(self._spark, new_folder(self._spark, "feed")).claim(
            "files-"
        )
        self._staged = Folder(self._spark, f"{self._scratch.path}/staged")
        self._inbox = Folder(self._spark, f"{self._scratch.path}/inbox")
        staging_df = rows.withColumn("delivery", delivery)
        row_counts = (
            staging_df.groupBy("delivery").count().agg(F.sum("count"), F.max("count"))
        )
        self.total_rows, self.batch_rows = row_counts.fillna(0).first()
        self._stage(staging_df)
        self._inbox.make()
        partition_dirs = self._staged.find("delivery=*")
        self.deliveries = {
            int(name.removeprefix("delivery=")) for (name,) in partition_dirs
        }

    @classmethod
    def in_spans(cls, rows: DataFrame, timestamp_col: str, count: int) -> Self:
        """Create a feed of `count` deliveries that cover equal intervals of `timestamp_col`."""
        return cls(
            rows, make_time_bucketizer(rows, timestamp_col, count)(timestamp_col)
        )

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame over the delivered files."""
        reader = self._spark.readStream.schema(self._schema)
        return reader.parquet(self._inbox.path, recursiveFileLookup=True)

    def deliver(self, delivery_id: int) -> None:
        """Move all of a delivery's files to the input directory at once, so they form one batch."""
        if delivery_id in self.deliveries:
            self._staged.move(f"delivery={delivery_id}", self._inbox)

    def discard(self) -> None:
        """Delete this feed's temporary copy of the data."""
        self._scratch.remove()

    def _stage(self, rows: DataFrame) -> None:
        num_files = _FILES_PER_CORE * self._spark.sparkContext.defaultParallelism
        rows_per_file = max(self.total_rows // num_files, _LEAST_ROWS_PER_FILE)
        writer = rows.write.option("maxRecordsPerFile", rows_per_file)
        writer = writer.option("parquet.block.size", _ROW_GROUP_BYTES)
        with session_settings(self._spark, _STAGING_CONF):
            writer.partitionBy("delivery").parquet(self._staged.path)


class LogFeed(Feed):
    """Stages archived log lines (`file_name`, `line`) as their original text files."""

    def stream(self) -> DataFrame:
        return read_log_folder(self._spark, self._inbox.path, streaming=True)

    def _stage(self, rows: DataFrame) -> None:
        """Write one file per log, or several part files if a log is too large for one task."""
        logs = rows.hint("rebalance", "file_name")
        logs = logs.select("delivery", log_partition_column(F.col("file_name")), "line")
        logs.write.partitionBy("delivery", "log").text(self._staged.path)


def make_time_bucketizer(
    rows: DataFrame, timestamp_col: str, count: int
) -> Callable[[str], Column]:
    """Return a function mapping timestamps to `count` equal-width buckets of a column's range."""
    epoch_seconds = F.unix_seconds(timestamp_col)
    min_time, max_time = (
        rows.agg(F.min(epoch_seconds), F.max(epoch_seconds)).fillna(0).first()
    )
    bucket_width = (max_time - min_time) // count + 1

    def bucketize(col_name: str) -> Column:
        bucket = F.floor((F.unix_seconds(col_name) - min_time) / bucket_width)
        return F.greatest(F.least(bucket, F.lit(count - 1)), F.lit(0))

    return bucketize


def new_job_folders(spark: SparkSession, label: str) -> dict[str, str]:
    """Return new `output` and `checkpoint` paths for a single job run."""
    base_dir = new_folder(spark, label)
    return {"output": f"{base_dir}/output", "checkpoint": f"{base_dir}/checkpoint"}


def log_line(line: str) -> None:
    """Print to stderr. Used as `echo` in replayed jobs to keep stdout free for the result."""
    print(line, file=sys.stderr)


def replay(
    job: Job, *feeds: Feed, after: Callable[[int], None] = lambda delivery_id: None
) -> Job:
    """Run a job over all deliveries in order, restarting before the last one, then finish it.

    `after` is called with each delivery ID once the job has processed that delivery.
    """
    delivery_ids = sorted(set().union(*(feed.deliveries for feed in feeds)))
    # No-data batches only advance the watermark, so skip them while more deliveries are queued.
    skip_no_data_conf = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
    runs = [(delivery_ids[:-1], skip_no_data_conf)] if len(delivery_ids) > 1 else []
    runs.append((delivery_ids[-1:], {}))
    batch_rows = sum(feed.batch_rows for feed in feeds)
    total_rows = sum(feed.total_rows for feed in feeds)
    try:
        for run_delivery_ids, settings in runs:
            with job.running(0, settings, batch_rows, total_rows) as queries:
                for delivery_id in run_delivery_ids:
                    for feed in feeds:
                        feed.deliver(delivery_id)
                    # Wait twice: a file listing from before the delivery can end the first wait.
                    for query in 2 * queries:
                        query.processAllAvailable()
                    after(delivery_id)
        job.finish()
    finally:
        for feed in feeds:
            feed.discard()
    return job
