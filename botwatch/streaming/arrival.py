"""Bot detection on broker records by arrival time, which producers cannot spoof."""

from abc import abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from botwatch.functions.epoch import format_utc
from botwatch.functions.lines import COMPACT_SEPARATOR, format_suspect_line
from botwatch.operators.detection import (
    EVENT_SPAN_AGGREGATES,
    has_required_fields,
    with_arrival,
)
from botwatch.operators.ordering import top_per_group
from botwatch.operators.windows import window_metrics
from botwatch.rules import ARRIVAL_TIME_RULE, Rule
from botwatch.storage.folders import cached
from botwatch.storage.tables import AppendTable, UpsertTable
from botwatch.streaming.job import FlaggingJob
from botwatch.streaming.rejects import (
    is_reject,
    pack_rejects,
    get_quarantine_table,
    unpack_rejects,
)

_SUSPECT_COLUMNS = (
    "ip",
    "utime_end",
    "first_time",
    "last_time",
    "cnt",
    "uniq_cnt",
    "ratio",
)
_WINDOW_SCHEMA = (
    "whole_site boolean, ip string, utime_end bigint, first_time bigint, last_time bigint,"
    " cnt bigint, clicks bigint, views bigint, uniq_cnt int, ratio double"
)
_REPORT_SCHEMA = "batch_time bigint, batch_label string, request_cnt bigint, suspect_ips array<string>"


@dataclass(kw_only=True)
class _ArrivalJob(FlaggingJob):
    """Re-evaluates arrival-time windows of decoded records whenever a batch updates them.

    A broker only guarantees order within a partition, so windows never close: records are counted
    regardless of partition lag, and bots are flagged without waiting for later records. This needs
    state for every IP and window. Records missing a timestamp or category go to `quarantine`.
    """

    rule: Rule = ARRIVAL_TIME_RULE
    echo: Callable[[str], None] = print

    @cached_property
    def quarantine(self) -> AppendTable:
        """The table of invalid records."""
        return get_quarantine_table(self.stream, self.output)

    @cached_property
    def _windows(self) -> UpsertTable:
        keys = ["whole_site", "ip", "utime_end"]
        return UpsertTable(self.spark, f"{self.output}/windows", _WINDOW_SCHEMA, keys)

    def writers(self) -> dict[str, DataStreamWriter]:
        rows = pack_rejects(
            with_arrival(self.stream), has_required_fields(), self.quarantine, "arrival"
        )
        keys = ("whole_site", "ip", "rejected")
        windows = self.rule.windows
        metrics = window_metrics(
            self._counted(rows),
            windows,
            keys,
            "arrival",
            extremes=EVENT_SPAN_AGGREGATES,
        )
        relevant = metrics.filter(
            F.col("whole_site") | self.rule.lasting_signs() | is_reject()
        )
        return {
            "detection": relevant.writeStream.outputMode("update").foreachBatch(
                self._handle
            )
        }

    @abstractmethod
    def _counted(self, rows: DataFrame) -> DataFrame:
        """Return the rows to aggregate, with `whole_site` marking those for site-wide totals."""

    @abstractmethod
    def _report(self, updated_windows: DataFrame, batch_id: int) -> None:
        """Publish the windows updated by a batch."""

    def _handle(self, metrics: DataFrame, batch_id: int) -> None:
        with cached(metrics):
            self.quarantine.append(unpack_rejects(metrics, self.rule.windows), batch_id)
            updated_windows = self._windows.upsert(
                metrics.filter(~is_reject()), batch_id
            )
        self._report(updated_windows, batch_id)
        suspects = updated_windows.filter(self.rule.matches())
        self._flag(
            suspects.select("ip", F.col("last_time").alias("utime_end")), batch_id
        )

    def _standings(self, updated_windows: DataFrame) -> DataFrame:
        """Return suspects and site totals for the updated windows, including earlier batches."""
        min_window_end = updated_windows.agg(F.min("utime_end")).first()[0]
        recent = self._windows.read().filter(F.col("utime_end") >= min_window_end)
        relevant = recent.filter(F.col("whole_site") | self.rule.matches())
        return relevant.join(
            updated_windows.select("utime_end").distinct(), "utime_end", "semi"
        )


@dataclass(kw_only=True)
class ArrivalBotJob(_ArrivalJob):
    """Tracks suspects, writes them to `lines` and prints each window's top `shown` by volume."""

    shown: int = 10

    @cached_property
    def lines(self) -> AppendTable:
        """One text line per suspect window update, starting with the first and last event times."""
        return AppendTable(
            self.spark, f"{self.output}/lines", "line string", file_format="text"
        )

    def suspects(self) -> DataFrame:
        """Return the suspect windows based on all input processed so far."""
        return (
            self._windows.read().filter(self.rule.matches()).select(*_SUSPECT_COLUMNS)
        )

    def _counted(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("whole_site", F.lit(False))

    def _report(self, updated_windows: DataFrame, batch_id: int) -> None:
        line = format_suspect_line(
            COMPACT_SEPARATOR, start="first_time", end="last_time"
        )
        self.lines.append(
            updated_windows.filter(self.rule.matches()).select(line), batch_id
        )
        order = [F.desc("cnt"), F.asc("ip")]
        top_ips = top_per_group(
            self._standings(updated_windows), ["utime_end"], order, self.shown
        )
        for row in (
            top_ips.orderBy("utime_end", "rank_no").select(line).toLocalIterator()
        ):
            self.echo(row.line)


@dataclass(kw_only=True)
class ArrivalReportJob(_ArrivalJob):
    """Logs each window's request count and upserts it to a report with suspects by volume."""

    @cached_property
    def _rows(self) -> UpsertTable:
        return UpsertTable(
            self.spark, f"{self.output}/report", _REPORT_SCHEMA, ["batch_time"]
        )

    def report(self) -> DataFrame:
        """Return one row per window based on all input processed so far."""
        return self._rows.read().drop("versions")

    def _counted(self, rows: DataFrame) -> DataFrame:
        """Explode each valid request into a per-IP row and a site row with null IP and category."""
        scopes = F.when(is_reject(), F.lit([False])).otherwise(F.lit([False, True]))
        per_ip = {
            name: F.when(~F.col("whole_site"), F.col(name))
            for name in ("ip", "category_id")
        }
        return rows.withColumn("whole_site", F.explode(scopes)).withColumns(per_ip)

    def _report(self, updated_windows: DataFrame, batch_id: int) -> None:
        sort_key = F.when(F.col("ip").isNotNull(), F.struct(-F.col("cnt"), "ip"))
        windows = self._standings(updated_windows).groupBy(
            F.col("utime_end").alias("batch_time")
        )
        rows = windows.agg(
            F.max(F.when(F.col("whole_site"), F.col("cnt"))).alias("request_cnt"),
            F.sort_array(F.collect_list(sort_key))["ip"].alias("suspect_ips"),
        )
        labelled = rows.withColumn("batch_label", format_utc(F.col("batch_time")))
        upserted = self._rows.upsert(labelled, batch_id).orderBy("batch_time")
        for label, request_cnt in upserted.select(
            "batch_label", "request_cnt"
        ).toLocalIterator():
            self.echo(f"{label}: {request_cnt} requests")
