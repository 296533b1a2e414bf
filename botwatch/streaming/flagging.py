"""Streaming jobs that populate the flag table from lines or puts and enforce flags on requests."""

from dataclasses import KW_ONLY, dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from botwatch.functions.epoch import MIN_CALENDAR_SECOND, MINUTE, period_start
from botwatch.functions.lines import extract_window_end, extract_ip
from botwatch.operators.expiry import entries_from_creation, with_live_entry
from botwatch.operators.flag_journal import max_timestamp
from botwatch.rules import FLAG_TTL_SECONDS
from botwatch.storage.flags import FLAG_BUCKETS, FlagTable
from botwatch.storage.folders import cached
from botwatch.storage.tables import AppendTable, SnapshotTable
from botwatch.streaming.clock import BatchState
from botwatch.streaming.job import FINAL_BATCH, StreamJob


@dataclass(kw_only=True)
class _PutJob(StreamJob):
    """Base class for jobs whose input carries the timestamp of each flag put."""

    ttl_seconds: int = FLAG_TTL_SECONDS
    flag_buckets: int = FLAG_BUCKETS

    @cached_property
    def flags(self) -> FlagTable:
        """Table of the latest flag entry for each IP."""
        return FlagTable(
            self.spark, f"{self.output}/flags", self.ttl_seconds, self.flag_buckets
        )


class SharedFlagStoreJob(_PutJob):
    """Keeps exactly the unexpired flags in `flags`, so consumers need no expiry filter.

    The stream contains puts (`ip`, `utime_end`, `put_at`) in time order and the current time `now`
    (see `with_heartbeat`). Every batch purges flags expired as of `now`, even if it has no puts.
    """

    def writers(self) -> dict[str, DataStreamWriter]:
        return {"flags": self.stream.writeStream.foreachBatch(self._handle)}

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            if not batch_df.isEmpty():
                puts = batch_df.dropna(subset=["ip", "utime_end", "put_at"])
                self.flags.replay(
                    puts, batch_id, purge_at=max_timestamp(batch_df, "now")
                )


class FlagSinkJob(_PutJob):
    """Writes a stream of suspect lines (`line`, `put_at`), ordered by `put_at`, to `flags`.

    Expiry times are derived from `put_at` and stored in the table, so neither the wall clock nor a
    restart affects them. Lines without a window end or an IP go to `quarantine`.
    """

    @cached_property
    def quarantine(self) -> AppendTable:
        """Table of rejected lines."""
        return AppendTable(self.spark, f"{self.output}/quarantine", self.stream.schema)

    def writers(self) -> dict[str, DataStreamWriter]:
        line = F.col("line")
        puts = self.stream.withColumns(
            {"ip": extract_ip(line), "utime_end": extract_window_end(line)}
        )
        return {"flags": puts.writeStream.foreachBatch(self._handle)}

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        is_valid = F.col("ip").isNotNull() & F.col("utime_end").isNotNull()
        with cached(batch_df):
            self.quarantine.append(batch_df.filter(~is_valid), batch_id)
            self.flags.replay(batch_df.filter(is_valid), batch_id)


@dataclass
class EnforcementJob(StreamJob):
    """Refuses requests in `stream` whose IP has an active flag in `puts` at arrival time.

    Each stream is in time order, but either may lag the other. A minute of requests is therefore
    evaluated only once both streams have passed it. Until then, its requests are buffered in the
    checkpoint directory, along with the flag entries that may still apply. Each refused request is
    written to `refused` once, and each minute gets one row in `minutes`.

    A batch without puts means that the put stream has caught up. That stream is then assumed to be
    complete up to `patience_seconds` before the last request of the previous batch, so evaluation
    does not stall on a site without bots.
    """

    puts: DataFrame
    _: KW_ONLY
    ttl_seconds: int = FLAG_TTL_SECONDS
    patience_seconds: int = MINUTE

    @cached_property
    def refused(self) -> AppendTable:
        """Table of refused requests."""
        return AppendTable(self.spark, f"{self.output}/refused", self.stream.schema)

    @cached_property
    def minutes(self) -> AppendTable:
        """Counts of passed requests, refused requests and distinct refused IPs by arrival minute."""
        schema = (
            "minute_start bigint, passed bigint, refused bigint, refused_ips bigint"
        )
        return AppendTable(self.spark, f"{self.output}/minutes", schema)

    @cached_property
    def _entries(self) -> SnapshotTable:
        schema = "ip string, created_at timestamp, expires_at timestamp"
        return SnapshotTable(self.spark, f"{self.checkpoint}/entries", schema)

    @cached_property
    def _waiting(self) -> AppendTable:
        schema = self.stream.withColumn("batch_id", F.lit(0).cast("long")).schema
        return AppendTable(self.spark, f"{self.checkpoint}/waiting", schema)

    @cached_property
    def _marks(self) -> BatchState:
        """Checkpointed high-water marks of both streams, evaluation horizon and resume position."""
        initial_times = dict.fromkeys(
            ("last_put", "last_arrival", "horizon"), MIN_CALENDAR_SECOND
        )
        return BatchState(
            self.spark,
            f"{self.checkpoint}/marks",
            **initial_times,
            waiting_from=0,
            batches=0,
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        combined = self.stream.unionByName(
            self.puts.select("ip", "put_at"), allowMissingColumns=True
        )
        return {"enforcement": combined.writeStream.foreachBatch(self._handle)}

    def flush(self) -> None:
        self._judge(self._unjudged(self._marks.before(FINAL_BATCH)), FINAL_BATCH)

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        state = self._marks.before(batch_id)
        is_put = F.col("put_at").isNotNull()
        with cached(batch_df):
            progress = self._clocks(batch_df, state)

            # Carry forward each entry that may still apply by replaying the put that created it.
            previous_entries = self._entries.read(before=batch_id)
            retained = previous_entries.filter(
                F.unix_seconds("expires_at") >= state.horizon
            )
            journal = (
                batch_df.filter(is_put)
                .select("ip", "put_at")
                .union(retained.drop("expires_at"))
            )
            self._entries.replace(
                entries_from_creation(journal, self.ttl_seconds), batch_id
            )

            new_requests = batch_df.filter(~is_put).drop("put_at")
            new_requests = new_requests.withColumn(
                "batch_id", F.lit(batch_id).cast("long")
            )
            requests = self._unjudged(state).union(new_requests)
            is_ready = F.unix_seconds("arrived_at") < progress["horizon"]
            self._judge(requests.filter(is_ready), batch_id)
            min_pending_batch = (
                requests.filter(~is_ready)
                .agg(F.min("batch_id"))
                .fillna(batch_id)
                .first()[0]
            )
            self._waiting.append(new_requests.filter(~is_ready), batch_id)
        self._marks.save(
            batch_id, **progress, waiting_from=min_pending_batch, batches=batch_id + 1
        )
        self._waiting.discard(before=state.waiting_from)

    def _unjudged(self, state: Row) -> DataFrame:
        buffered = self._waiting.read(range(state.waiting_from, state.batches))
        return buffered.filter(F.unix_seconds("arrived_at") >= state.horizon)

    def _clocks(self, batch_df: DataFrame, state: Row) -> dict[str, int]:
        """Return each stream's latest epoch second and the minute before which both are complete."""
        put_count, last_put, last_arrival = batch_df.agg(
            F.count("put_at"),
            F.greatest(F.unix_seconds(F.max("put_at")), F.lit(state.last_put)),
            F.greatest(F.unix_seconds(F.max("arrived_at")), F.lit(state.last_arrival)),
        ).first()
        complete_until = max(min(last_put, last_arrival), state.horizon)
        if not put_count:
            complete_until = max(
                complete_until, state.last_arrival - self.patience_seconds
            )
        horizon = complete_until - complete_until % MINUTE
        return {"last_put": last_put, "last_arrival": last_arrival, "horizon": horizon}

    def _judge(self, requests: DataFrame, batch_id: int) -> None:
        joined = with_live_entry(
            requests, self._entries.read(), "arrived_at", self.ttl_seconds
        )
        refused = self.refused.append(
            joined.filter(F.col("created_at").isNotNull()), batch_id
        )
        minute = period_start("arrived_at", MINUTE).alias("minute_start")
        refused_counts = refused.groupBy(minute).agg(
            F.count("*").alias("refused"), F.count_distinct("ip").alias("refused_ips")
        )
        totals = (
            requests.groupBy(minute)
            .count()
            .join(refused_counts, "minute_start", "left")
            .fillna(0)
        )
        passed_count = F.col("count") - F.col("refused")
        self.minutes.append(totals.withColumn("passed", passed_count), batch_id)
