"""Bot detection jobs for typed requests, with different outputs and late-data handling."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from botwatch.functions.epoch import HOUR, period_start
from botwatch.functions.lines import format_suspect_line
from botwatch.operators.detection import (
    drop_missing_ip,
    suspect_sort_order,
    find_bots,
    drop_missing_event_time,
)
from botwatch.operators.lateness import drop_future_requests
from botwatch.operators.ordering import with_rank
from botwatch.operators.windows import distinct_window_metrics, window_metrics
from botwatch.rules import (
    EVENT_TIME_RULE,
    TOLERANCE_SECONDS,
    WATERMARK_SECONDS,
    Rule,
    Windows,
)
from botwatch.storage.folders import cached
from botwatch.storage.tables import SnapshotTable, UpsertTable
from botwatch.streaming.event_time import SuspectJob
from botwatch.streaming.job import StreamJob


@dataclass(kw_only=True)
class FinalVerdictJob(StreamJob):
    """Appends each suspect window to `verdicts` exactly once, when the watermark closes it.

    Closed windows are evicted from state, and late requests for them are dropped. Requests
    timestamped more than `tolerance_seconds` in the future are ignored.
    """

    rule: Rule = EVENT_TIME_RULE
    watermark_seconds: int = WATERMARK_SECONDS
    tolerance_seconds: int = TOLERANCE_SECONDS

    @cached_property
    def _closed(self) -> DataFrame:
        valid_requests = drop_future_requests(self.stream, self.tolerance_seconds)
        return find_bots(
            valid_requests,
            self.rule,
            watermark_seconds=self.watermark_seconds,
            tolerance_seconds=self.tolerance_seconds,
        )

    def verdicts(self) -> DataFrame:
        """Read the finalized suspect windows."""
        return self.spark.read.schema(self._closed.schema).parquet(
            f"{self.output}/verdicts"
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        writer = self._closed.writeStream.outputMode("append").format("parquet")
        return {"verdicts": writer.option("path", f"{self.output}/verdicts")}


@dataclass(kw_only=True)
class WindowUpdateJob(StreamJob):
    """Maintains `metrics` for every IP and window, upserting only the rows each batch changed."""

    windows: Windows = Windows()
    watermark_seconds: int = WATERMARK_SECONDS
    tolerance_seconds: int = TOLERANCE_SECONDS

    @cached_property
    def metrics(self) -> UpsertTable:
        """Table of current metrics; `versions` counts the batches that updated a row."""
        schema = "ip string, utime_start bigint, cnt bigint, uniq_cnt int, clicks bigint, views bigint"
        return UpsertTable(
            self.spark, f"{self.output}/metrics", schema, ["ip", "utime_start"]
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        valid_requests = drop_future_requests(self.stream, self.tolerance_seconds)
        updates = window_metrics(
            valid_requests,
            self.windows,
            watermark_seconds=self.watermark_seconds,
            tolerance_seconds=self.tolerance_seconds,
        )
        writer = updates.writeStream.outputMode("update")
        return {"metrics": writer.foreachBatch(self.metrics.upsert)}


@dataclass(kw_only=True)
class RankingJob(StreamJob):
    """Overwrites `ranking` with all suspect windows after each batch and prints the top rows.

    Late requests are always counted. Every batch scans the full state, so this suits monitoring a
    single incident from a console rather than a long-running job.
    """

    rule: Rule = EVENT_TIME_RULE
    shown: int = 20
    echo: Callable[[str], None] = print

    # In every batch, each task sorts its partition of all windows seen so far.
    _partitions_follow_total = True

    @cached_property
    def ranking(self) -> SnapshotTable:
        """Table of suspect windows, with `rank_no` ordered by most requests, then most recent."""
        schema = (
            "rank_no bigint, ip string, utime_start bigint, utime_end bigint, cnt bigint,"
            " uniq_cnt int, ratio double"
        )
        return SnapshotTable(self.spark, f"{self.output}/ranking", schema)

    def writers(self) -> dict[str, DataStreamWriter]:
        suspects = find_bots(self.stream, self.rule, watermark_seconds=None)
        return {
            "ranking": suspects.writeStream.outputMode("complete").foreachBatch(
                self._handle
            )
        }

    def _handle(self, suspects: DataFrame, batch_id: int) -> None:
        with cached(suspects.drop("window_start", "window_end")) as suspect_windows:
            self.ranking.replace(
                with_rank(suspect_windows, suspect_sort_order()), batch_id
            )
        for row in (
            self.ranking.read()
            .orderBy("rank_no")
            .select(format_suspect_line())
            .take(self.shown)
        ):
            self.echo(row.line)


@dataclass(kw_only=True)
class OffenderJob(StreamJob):
    """Keeps a permanent record of every IP that was suspect after any batch, including late data."""

    rule: Rule = EVENT_TIME_RULE

    # After a restart, each task loads its partition of all windows seen so far.
    _partitions_follow_total = True

    @cached_property
    def offenders(self) -> SnapshotTable:
        """Each IP's latest suspect window, peak request count and arrival hour of first detection."""
        schema = "ip string, utime_end bigint, peak_cnt bigint, first_hour bigint"
        return SnapshotTable(self.spark, f"{self.output}/offenders", schema)

    def writers(self) -> dict[str, DataStreamWriter]:
        last_arrival = {"last_arrival": (F.max, "arrived_at")}
        metrics = window_metrics(
            drop_missing_ip(self.stream), self.rule.windows, extremes=last_arrival
        )
        suspects = metrics.filter(self.rule.matches())
        return {
            "offenders": suspects.writeStream.outputMode("update").foreachBatch(
                self._handle
            )
        }

    def _handle(self, suspects: DataFrame, batch_id: int) -> None:
        updates = suspects.select(
            "ip", "utime_end", "cnt", period_start("last_arrival", HOUR)
        )
        merged = self.offenders.read().union(updates).groupBy("ip")
        merged = merged.agg(
            F.max("utime_end").alias("utime_end"),
            F.max("peak_cnt").alias("peak_cnt"),
            F.min("first_hour").alias("first_hour"),
        )
        self.offenders.replace(merged, batch_id)


class DeduplicatingSuspectJob(SuspectJob):
    """A `SuspectJob` that deduplicates retried requests, however far apart they arrive.

    Without a watermark, each window tracks its distinct requests. With one, deduplication state is
    kept per request, because a row sent to `quarantine` is in no window and must not be sent twice.
    """

    def _default_settings(self) -> dict[str, str]:
        """Disable state store row count tracking, which costs a lookup per write."""
        row_tracking_conf = {
            "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false"
        }
        return super()._default_settings() | row_tracking_conf

    def _requests(self) -> DataFrame:
        if self.watermark_seconds is None:
            return drop_missing_event_time(self.stream)
        return drop_missing_event_time(self.stream).dropDuplicates(
            ["ip", "unix_time", "type", "category_id"]
        )

    def _measured(self, requests: DataFrame, keys: Sequence[str]) -> DataFrame:
        if self.watermark_seconds is None:
            return distinct_window_metrics(requests, self.rule.windows, keys)
        return super()._measured(requests, keys)
