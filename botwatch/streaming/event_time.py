"""Event-time bot detection, from raw log lines or broker records to a flag table."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from botwatch.functions.lines import format_suspect_line
from botwatch.operators.detection import suspect_sort_order
from botwatch.operators.windows import is_within_clock_skew, window_metrics
from botwatch.rules import EVENT_TIME_RULE, TOLERANCE_SECONDS, WATERMARK_SECONDS, Rule
from botwatch.storage.folders import cached
from botwatch.storage.tables import AppendTable, UpsertTable
from botwatch.streaming.job import FlaggingJob, StreamJob
from botwatch.streaming.rejects import (
    is_reject,
    pack_rejects,
    get_quarantine_table,
    unpack_rejects,
)

_WINDOW_SCHEMA = (
    "ip string, utime_start bigint, utime_end bigint, cnt bigint, clicks bigint, views bigint,"
    " uniq_cnt int, ratio double"
)


@dataclass(kw_only=True)
class SuspectJob(StreamJob):
    """Incrementally maintains the suspect windows for a stream of requests.

    Each batch emits only updated windows. Those meeting the rule's two monotonic conditions are
    upserted regardless of ratio, so a detection can be retracted when later views invalidate it.

    Without `watermark_seconds`, late requests always count, but state is kept for every IP and
    window. With it, older windows are closed and evicted, and requests timestamped more than
    `tolerance_seconds` in the future go to `quarantine`, since their windows would stay open.
    """

    rule: Rule = EVENT_TIME_RULE
    watermark_seconds: int | None = None
    tolerance_seconds: int = TOLERANCE_SECONDS

    @cached_property
    def quarantine(self) -> AppendTable:
        """The table of records that failed to decode or are timestamped too far in the future."""
        return get_quarantine_table(self.stream, self.output)

    @cached_property
    def _candidates(self) -> UpsertTable:
        keys = ["ip", "utime_start", "utime_end"]
        return UpsertTable(self.spark, f"{self.output}/windows", _WINDOW_SCHEMA, keys)

    def suspects(self) -> DataFrame:
        """Return the suspect windows based on all input processed so far."""
        return self._candidates.read().filter(self.rule.matches()).drop("versions")

    def writers(self) -> dict[str, DataStreamWriter]:
        requests = self._requests()
        tolerance = self.tolerance_seconds
        is_valid = F.col("decoded") if "decoded" in requests.columns else F.lit(True)
        if self.watermark_seconds is not None:
            is_valid &= F.isnull("unix_time") | is_within_clock_skew(
                requests, "unix_time", tolerance
            )
        packed = pack_rejects(
            requests, is_valid, self.quarantine, "unix_time", tolerance
        )
        metrics = self._measured(packed, keys=("ip", "rejected"))
        relevant = metrics.filter(self.rule.lasting_signs() | is_reject())
        return {
            "detection": relevant.writeStream.outputMode("update").foreachBatch(
                self._handle
            )
        }

    def _requests(self) -> DataFrame:
        return self.stream

    def _measured(self, requests: DataFrame, keys: Sequence[str]) -> DataFrame:
        return window_metrics(
            requests,
            self.rule.windows,
            keys,
            watermark_seconds=self.watermark_seconds,
            tolerance_seconds=self.tolerance_seconds,
        )

    def _handle(self, metrics: DataFrame, batch_id: int) -> None:
        with cached(metrics):
            self.quarantine.append(unpack_rejects(metrics, self.rule.windows), batch_id)
            updated_windows = self._candidates.upsert(
                metrics.filter(~is_reject()), batch_id
            )
        self._act_on(updated_windows.filter(self.rule.matches()), batch_id)

    def _act_on(self, suspects: DataFrame, batch_id: int) -> None:
        """Hook for subclasses to process the suspect windows updated by a batch."""


@dataclass(kw_only=True)
class BotJob(SuspectJob, FlaggingJob):
    """Detects and flags bots in decoded log lines or broker records.

    In addition to `windows` and `quarantine`, the output directory contains `lines` (one line per
    suspect window update) and `flags`.
    """

    @cached_property
    def lines(self) -> AppendTable:
        """The table of emitted suspect lines."""
        return AppendTable(
            self.spark, f"{self.output}/lines", "line string", file_format="text"
        )

    def _act_on(self, suspects: DataFrame, batch_id: int) -> None:
        self.lines.append(suspects.select(format_suspect_line()), batch_id)
        self._flag(suspects, batch_id)


@dataclass(kw_only=True)
class LiveBotJob(BotJob):
    """A `BotJob` configured to run indefinitely on broker records.

    A watermark bounds the state and expired flags are purged. Each batch prints its top `shown`
    suspects by request count, followed by the number omitted.
    """

    watermark_seconds: int | None = WATERMARK_SECONDS
    purge_expired: bool = True
    shown: int = 20
    echo: Callable[[str], None] = print

    def _act_on(self, suspects: DataFrame, batch_id: int) -> None:
        super()._act_on(suspects, batch_id)
        for row in (
            suspects.orderBy(suspect_sort_order())
            .select(format_suspect_line())
            .take(self.shown)
        ):
            self.echo(row.line)
        if (omitted_count := suspects.count() - self.shown) > 0:
            self.echo(f"and {omitted_count} more in {self.output}/lines")
