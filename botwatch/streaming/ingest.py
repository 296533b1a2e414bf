"""Ingestion of raw feeds into typed request tables, with quarantine and audit tables."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from botwatch.functions.epoch import MAX_CALENDAR_SECOND, utc_date
from botwatch.schemas import REQUEST_SCHEMA
from botwatch.sources.decoding import strip_framing
from botwatch.sources.logs import decode_lines, log_name
from botwatch.sources.topics import decode_records
from botwatch.storage.folders import cached
from botwatch.storage.tables import AppendTable, SnapshotTable
from botwatch.streaming.job import StreamJob

_STATUSES = ("blank", "malformed", "bad_time", "loaded")

_PARTITION_KEY = ["topic", "partition_no"]
_OFFSET_KEY = [*_PARTITION_KEY, "offset_no"]
_RECORD_SCHEMA = (
    "topic string, partition_no int, offset_no bigint, arrived_at timestamp"
)


@dataclass
class LogIngestJob(StreamJob):
    """Loads lines from a monitored log directory into `requests`, partitioned by UTC event date.

    The checkpoint tracks processed files, so rerunning over the same files is idempotent.
    """

    @cached_property
    def requests(self) -> AppendTable:
        """Table of loaded requests."""
        schema = f"{REQUEST_SCHEMA}, event_date date"
        return AppendTable(
            self.spark, f"{self.output}/requests", schema, ["event_date"]
        )

    @cached_property
    def quarantine(self) -> AppendTable:
        """Table of lines that are `malformed` or lack an event time in the years 1970 to 9999."""
        schema = "file_name string, line string, reason string"
        return AppendTable(self.spark, f"{self.output}/quarantine", schema)

    @cached_property
    def ledger(self) -> AppendTable:
        """Audit table of each file's line count, counts by status and loaded event-time range."""
        metric_cols = ("line_count", *_STATUSES, "first_time", "last_time")
        schema = ", ".join(
            ["file_name string", *[f"{name} bigint" for name in metric_cols]]
        )
        return AppendTable(self.spark, f"{self.output}/ledger", schema)

    def writers(self) -> dict[str, DataStreamWriter]:
        has_valid_time = F.col("unix_time").between(0, MAX_CALENDAR_SECOND)
        status = (
            F.when(has_valid_time, "loaded")
            .when(F.col("decoded"), "bad_time")
            .when(strip_framing(F.col("line")) == "", "blank")
            .otherwise("malformed")
        )
        invalid_line = F.when(has_valid_time, None).otherwise(F.col("line"))
        lines = decode_lines(self.stream).withColumns(
            {"status": status, "line": invalid_line}
        )
        return {"ingest": lines.writeStream.foreachBatch(self._handle)}

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        status = F.col("status")
        file_name = log_name(F.col("path")).alias("file_name")
        event_time = F.when(status == "loaded", F.col("unix_time"))
        with cached(batch_df):
            loaded = batch_df.filter(status == "loaded")
            self.requests.append(
                loaded.withColumn("event_date", utc_date(event_time)), batch_id
            )

            rejected = batch_df.filter(status.isin("malformed", "bad_time")).withColumn(
                "reason", status
            )
            self.quarantine.append(
                rejected.select(file_name, "line", "reason"), batch_id
            )

            status_stats = batch_df.groupBy("path", status).agg(
                F.count("*").alias("lines"),
                F.min(event_time).alias("first_time"),
                F.max(event_time).alias("last_time"),
            )
            status_count_exprs = [
                F.sum(F.when(status == name, F.col("lines")).otherwise(0)).alias(name)
                for name in _STATUSES
            ]
            file_stats = status_stats.groupBy(file_name).agg(
                F.sum("lines").alias("line_count"),
                *status_count_exprs,
                F.min("first_time").alias("first_time"),
                F.max("last_time").alias("last_time"),
            )
            self.ledger.append(file_stats, batch_id)


@dataclass
class TopicIngestJob(StreamJob):
    """Archives deduplicated broker records in `requests`, partitioned by UTC arrival date.

    A record is identified by topic, partition and offset, and may be redelivered at any time. To
    avoid per-offset state, a ledger tracks the offset range that each batch stored. Deduplication
    reads only the batches whose ranges overlap the current one, usually none or the previous batch.
    """

    @cached_property
    def requests(self) -> AppendTable:
        """Table of decoded records whose payload is a JSON object."""
        schema = f"{_RECORD_SCHEMA}, {REQUEST_SCHEMA}, arrival_date date"
        return AppendTable(
            self.spark, f"{self.output}/requests", schema, ["arrival_date"]
        )

    @cached_property
    def quarantine(self) -> AppendTable:
        """Table of records that failed to decode, with their raw bytes."""
        return AppendTable(
            self.spark,
            f"{self.output}/quarantine",
            f"{_RECORD_SCHEMA}, msg_value binary",
        )

    @cached_property
    def _ledger(self) -> SnapshotTable:
        schema = (
            "topic string, partition_no int, loaded bigint, rejected bigint, redelivered bigint,"
            " first_offset bigint, last_offset bigint, batch_id bigint"
        )
        return SnapshotTable(self.spark, f"{self.output}/ledger", schema)

    def account(self) -> DataFrame:
        """Count loaded, rejected and redelivered records and missing offsets per partition."""
        totals = self._ledger.read().groupBy(_PARTITION_KEY)
        totals = totals.agg(
            *[
                F.sum(name).alias(name)
                for name in ("loaded", "rejected", "redelivered")
            ],
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
        )
        record_count = F.col("loaded") + F.col("rejected")
        missing_count = F.try_subtract("last_offset", "first_offset") - record_count + 1
        return totals.withColumn("missing_offsets", missing_count)

    def writers(self) -> dict[str, DataStreamWriter]:
        return {"ingest": self.stream.writeStream.foreachBatch(self._handle)}

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        ledger = self._ledger.read(before=batch_id)
        deduplicated = batch_df.groupBy(*_OFFSET_KEY, "arrived_at", "msg_value").count()
        existing = self._stored_nearby(batch_df, ledger).withColumn(
            "is_new", F.lit(False)
        )
        records = decode_records(
            deduplicated.join(existing, _OFFSET_KEY, "left").fillna({"is_new": True})
        )
        is_new = F.col("is_new")
        is_decoded = F.col("decoded")
        records = records.withColumns(
            {
                "msg_value": F.when(~is_decoded, F.col("msg_value")),
                "arrival_date": utc_date(F.unix_seconds("arrived_at")),
            }
        )
        with cached(records):
            self.requests.append(records.filter(is_new & is_decoded), batch_id)
            self.quarantine.append(records.filter(is_new & ~is_decoded), batch_id)
            partition_stats = records.groupBy(_PARTITION_KEY).agg(
                F.count_if(is_new & is_decoded),
                F.count_if(is_new & ~is_decoded),
                F.sum("count") - F.count_if(is_new),
                F.min(F.when(is_new, F.col("offset_no"))),
                F.max(F.when(is_new, F.col("offset_no"))),
                F.lit(batch_id),
            )
            self._ledger.replace(ledger.union(partition_stats), batch_id)

    def _stored_nearby(self, batch_df: DataFrame, ledger: DataFrame) -> DataFrame:
        """Return the offset keys stored by earlier batches whose offset ranges overlap this one."""
        offset_ranges = batch_df.groupBy(_PARTITION_KEY)
        offset_ranges = offset_ranges.agg(
            F.min("offset_no").alias("low"), F.max("offset_no").alias("high")
        )
        overlaps = (F.col("first_offset") <= F.col("high")) & (
            F.col("low") <= F.col("last_offset")
        )
        overlapping = (
            ledger.join(offset_ranges, _PARTITION_KEY)
            .filter(overlaps)
            .select("batch_id")
            .distinct()
        )
        batch_ids = [row.batch_id for row in overlapping.collect()]
        loaded, rejected = (
            table.read(batch_ids) for table in (self.requests, self.quarantine)
        )
        return loaded.select(_OFFSET_KEY).union(rejected.select(_OFFSET_KEY))
