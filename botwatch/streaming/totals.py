"""Site-wide traffic totals per window, updated incrementally for monitoring."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from botwatch.functions.metrics import is_click, is_view
from botwatch.operators.ordering import upsert_rows
from botwatch.operators.windows import assign_windows, window_metrics
from botwatch.rules import EVENT_TIME_RULE, Rule
from botwatch.storage.folders import cached
from botwatch.storage.tables import SnapshotTable
from botwatch.streaming.job import StreamJob

_SUM_COLUMNS = ("request_cnt", "clicks", "views", "ips")


@dataclass(kw_only=True)
class WindowTotalsJob(StreamJob):
    """Maintains per-window counts of requests, clicks, views, active IPs and suspects in `totals`.

    Late requests are always counted. Each batch adds its requests, and any IPs new to a window, to
    the stored sums. An IP can stop being suspect, so suspects are counted from a separate table.
    """

    rule: Rule = EVENT_TIME_RULE

    # Windows are never evicted, so each state store partition grows with the total input.
    _partitions_follow_total = True

    @cached_property
    def totals(self) -> SnapshotTable:
        """Table with one row per window that contains at least one request."""
        schema = ", ".join(
            f"{name} bigint" for name in ("utime_start", *_SUM_COLUMNS, "suspects")
        )
        return SnapshotTable(self.spark, f"{self.output}/totals", schema)

    @cached_property
    def _suspects(self) -> SnapshotTable:
        schema = "ip string, utime_start bigint, suspect boolean"
        return SnapshotTable(self.spark, f"{self.output}/suspects", schema)

    def writers(self) -> dict[str, DataStreamWriter]:
        # Only one streaming aggregation is allowed, so requests bypass it and are summed per batch.
        requests = assign_windows(self.stream, self.rule.windows).select(
            "ip", "utime_start", "type", F.lit(True).alias("is_request")
        )
        updates = self._changed_clients().unionByName(
            requests, allowMissingColumns=True
        )
        return {
            "totals": updates.writeStream.outputMode("update").foreachBatch(
                self._handle
            )
        }

    def _changed_clients(self) -> DataFrame:
        """Return each updated IP and window's running `cnt`, and a verdict if `lasting_signs` holds."""
        is_suspect = F.when(self.rule.lasting_signs(), self.rule.matches()).alias(
            "suspect"
        )
        metrics = window_metrics(self.stream, self.rule.windows)
        return metrics.select("ip", "utime_start", "cnt", is_suspect)

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        # An IP is new to a window if its running request count equals its count in this batch.
        ip_metrics = batch_df.groupBy("ip", "utime_start").agg(
            F.count_if("is_request").alias("request_cnt"),
            F.count_if(is_click()).alias("clicks"),
            F.count_if(is_view()).alias("views"),
            (F.count_if("is_request") == F.sum("cnt")).cast("long").alias("ips"),
            F.max("suspect").alias("suspect"),
        )
        verdict = F.when(F.isnotnull("suspect"), F.struct("ip", "suspect")).alias(
            "verdict"
        )
        increments = ip_metrics.groupBy("utime_start", verdict)
        increments = increments.agg(*[F.sum(name).alias(name) for name in _SUM_COLUMNS])
        with cached(increments):
            verdicts = increments.dropna(subset="verdict").select(
                "utime_start", "verdict.*"
            )
            merged_verdicts = upsert_rows(
                self._suspects.read(), verdicts, ["ip", "utime_start"]
            )
            self._suspects.replace(merged_verdicts.filter("suspect"), batch_id)
            totals = (
                self.totals.read(before=batch_id)
                .unionByName(increments, allowMissingColumns=True)
                .unionByName(self._suspects.read(), allowMissingColumns=True)
                .groupBy("utime_start")
                .agg(
                    *[F.sum(name).alias(name) for name in _SUM_COLUMNS],
                    F.count_if("suspect").alias("suspects"),
                )
            )
            self.totals.replace(totals, batch_id)
