"""Bot flagging driven by processing time, with a change feed for downstream consumers."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from botwatch.functions.epoch import MIN_CALENDAR_SECOND, MAX_CALENDAR_SECOND
from botwatch.operators.detection import (
    drop_missing_ip,
    find_bots_by_arrival,
    has_required_fields,
)
from botwatch.operators.flag_journal import build_flag_changelog
from botwatch.rules import ARRIVAL_TIME_RULE, FLAG_TTL_SECONDS, Rule
from botwatch.schemas import TABLE_SCHEMAS
from botwatch.storage.folders import cached, scratch_tables
from botwatch.storage.tables import AppendTable, SnapshotTable
from botwatch.streaming.clock import BatchState
from botwatch.streaming.job import FINAL_BATCH, StreamJob
from botwatch.streaming.rejects import get_quarantine_table


@dataclass(kw_only=True)
class FlagChangeFeedJob(StreamJob):
    """Flags bots as soon as their arrival-time window ends and appends flag changes to a feed.

    The stream contains decoded records and the batch timestamp `now` (see `with_heartbeat`), so
    windows are evaluated and flags expire even on an idle topic. State is limited to open windows
    and active flags, so the job can run indefinitely. Each batch must read all available records.
    A late record, read after one of its windows was evaluated, still counts toward later windows.
    It is also written to `quarantine`, along with records missing a timestamp or category.
    """

    rule: Rule = ARRIVAL_TIME_RULE
    ttl_seconds: int = FLAG_TTL_SECONDS

    @cached_property
    def changes(self) -> AppendTable:
        """The "created", "updated" and "expired" events, with each flag's value at that time."""
        schema = "ip string, change_time bigint, change string, last_time bigint"
        return AppendTable(self.spark, f"{self.output}/changes", schema)

    @cached_property
    def quarantine(self) -> AppendTable:
        """The table of invalid or late records."""
        return get_quarantine_table(self.stream, self.output)

    @cached_property
    def _open_requests(self) -> SnapshotTable:
        return SnapshotTable(
            self.spark, f"{self.checkpoint}/open-requests", TABLE_SCHEMAS["requests"]
        )

    @cached_property
    def _live_puts(self) -> SnapshotTable:
        return SnapshotTable(
            self.spark, f"{self.checkpoint}/live-puts", TABLE_SCHEMAS["flag_puts"]
        )

    @cached_property
    def _marks(self) -> BatchState:
        return BatchState(
            self.spark, f"{self.checkpoint}/marks", clock=MIN_CALENDAR_SECOND
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        return {"changes": self.stream.writeStream.foreachBatch(self._handle)}

    def flush(self) -> None:
        requests = self._open_requests.read(FINAL_BATCH)
        state = self._marks.before(FINAL_BATCH)
        self._advance(requests, state.clock, MAX_CALENDAR_SECOND, FINAL_BATCH)

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        since = self._marks.before(batch_id).clock
        with cached(batch):
            until = batch.agg(
                F.greatest(F.unix_seconds(F.max("now")), F.lit(since))
            ).first()[0]
            records = batch.dropna(subset="arrived_at")
            is_late = F.unix_seconds("arrived_at") < self._last_end(since)
            self.quarantine.append(
                records.filter(~has_required_fields() | is_late), batch_id
            )

            buffered = self._open_requests.read(before=batch_id)
            incoming = (
                drop_missing_ip(records)
                .filter(has_required_fields())
                .select(buffered.columns)
            )
            self._advance(buffered.union(incoming), since, until, batch_id)

    def _advance(
        self, requests: DataFrame, since: int, until: int, batch_id: int
    ) -> None:
        """Publish flag changes in the epoch-second interval (`since`, `until`] and save state."""
        suspects = find_bots_by_arrival(requests, self.rule)
        closed_windows = suspects.filter(F.col("utime_end").between(since + 1, until))
        puts = closed_windows.select(
            "ip", "last_time", F.timestamp_seconds("utime_end")
        )
        with scratch_tables(self.spark, "flag-changes") as materialize:
            journal = materialize(self._live_puts.read(before=batch_id).union(puts))
            changes = materialize(build_flag_changelog(journal, self.ttl_seconds))
            feed = changes.withColumns(
                {
                    "change_time": F.unix_seconds("changed_at"),
                    "last_time": F.col("utime_end"),
                }
            )
            self.changes.append(
                feed.filter(F.col("change_time").between(since + 1, until)), batch_id
            )

            is_active = (F.unix_seconds("expires_at") > until) & (
                F.col("change") != "expired"
            )
            active_puts = changes.filter(is_active).withColumnRenamed(
                "changed_at", "put_at"
            )
            self._live_puts.replace(active_puts, batch_id)

        next_window_end = self._last_end(until) + self.rule.windows.slide
        is_open = (
            F.unix_seconds("arrived_at") >= next_window_end - self.rule.windows.length
        )
        self._open_requests.replace(requests.filter(is_open), batch_id)
        self._marks.save(batch_id, clock=until)

    def _last_end(self, epoch_seconds: int) -> int:
        """Return the latest window end at or before `epoch_seconds`."""
        return (
            epoch_seconds
            - (epoch_seconds - self.rule.windows.length) % self.rule.windows.slide
        )
