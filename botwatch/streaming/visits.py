"""Sessionize each client's requests into visits and flag bot visits."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from botwatch.functions.epoch import elapsed_seconds, floor_div
from botwatch.functions.metrics import request_counts
from botwatch.operators.detection import drop_missing_ip, drop_missing_event_time
from botwatch.rules import EVENT_TIME_RULE, Rule
from botwatch.storage.folders import cached
from botwatch.storage.tables import UpsertTable
from botwatch.streaming.job import StreamJob

_COUNT_COLUMNS = ("cnt", "clicks", "views")
_ACTIVITY_SCHEMA = (
    "ip string, first_time bigint, last_time bigint, cnt bigint, uniq_cnt int, clicks bigint,"
    " views bigint"
)


@dataclass(kw_only=True)
class SessionizationJob(StreamJob):
    """Maintains a table of visits: sessions of an IP's requests less than `gap_seconds` apart.

    Late requests are never dropped and can merge visits. Event time is bucketed into slots of
    `gap_seconds`, so an IP's requests in one slot always belong to the same visit and can be
    pre-aggregated before the shuffle. A visit is flagged as a bot visit if it contains a window
    that matches the rule, so the window length must not exceed the gap.
    """

    rule: Rule = EVENT_TIME_RULE
    gap_seconds: int = 1800

    def __post_init__(self) -> None:
        if self.rule.windows.length > self.gap_seconds:
            raise ValueError("a window must not be longer than the gap between visits")

    @cached_property
    def _parts(self) -> UpsertTable:
        schema = f"{_ACTIVITY_SCHEMA}, is_slot boolean, number bigint, categories array<int>, batch bigint"
        keys = ["ip", "is_slot", "number"]
        return UpsertTable(self.spark, f"{self.checkpoint}/parts", schema, keys)

    @cached_property
    def _visits(self) -> UpsertTable:
        """Visits keyed by IP and first slot. Tombstones in later slots clear merged visits."""
        schema = f"{_ACTIVITY_SCHEMA}, bot_visit boolean, slot bigint"
        return UpsertTable(self.spark, f"{self.output}/visits", schema, ["ip", "slot"])

    def visits(self) -> DataFrame:
        """Return all visits so far, including those still open."""
        return self._visits.read().dropna(subset="cnt").drop("slot", "versions")

    def writers(self) -> dict[str, DataStreamWriter]:
        writer = self._changed_parts().writeStream.outputMode("update")
        return {"visits": writer.foreachBatch(self._handle)}

    def _changed_parts(self) -> DataFrame:
        """Aggregate slots and windows together, since the stream allows only one aggregation."""
        length = self.rule.windows.length
        slide = self.rule.windows.slide
        latest_window = floor_div("unix_time", slide)
        num_earlier = F.floor((length - 1 - F.pmod("unix_time", slide)) / slide)
        bucket_ids = F.array_prepend(
            F.sequence(latest_window - num_earlier, latest_window),
            floor_div("unix_time", self.gap_seconds),
        )
        requests = drop_missing_ip(drop_missing_event_time(self.stream))
        bucketed = requests.select("*", F.posexplode(bucket_ids).alias("at", "number"))
        parts = bucketed.groupBy(
            "ip", (F.col("at") == 0).alias("is_slot"), "number"
        ).agg(
            *request_counts(),
            F.collect_set("category_id").alias("categories"),
            F.min("unix_time").alias("first_time"),
            F.max("unix_time").alias("last_time"),
        )
        parts = parts.withColumn("uniq_cnt", F.size("categories"))
        return parts.filter(F.col("is_slot") | self.rule.lasting_signs())

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        changed_parts = batch_df.withColumn("batch", F.lit(batch_id).cast("long"))
        active_ips = self._parts.upsert(changed_parts, batch_id).select("ip")
        parts = self._parts.read().join(active_ips, "ip", "semi")
        parts = parts.withColumn("slot", floor_div("first_time", self.gap_seconds))

        ip_window = Window.partitionBy("ip").orderBy(
            "first_time", F.desc("is_slot"), "number"
        )
        previous_end = F.max("last_time").over(
            ip_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_visit = (
            elapsed_seconds(previous_end, F.col("first_time")) >= self.gap_seconds
        )
        parts = parts.withColumn("opened", F.when(is_new_visit, F.col("slot")))
        parts = parts.withColumn("visit", F.max("opened").over(ip_window))
        parts = parts.withColumn(
            "batch", F.max("batch").over(Window.partitionBy("ip", "visit"))
        )

        with cached(parts.filter(F.col("batch") == batch_id)) as affected:
            later_slots = affected.filter(
                F.col("is_slot") & (F.col("slot") != F.col("visit"))
            )
            tombstones = later_slots.select("ip", "slot")
            updates = self._summed(affected).unionByName(
                tombstones, allowMissingColumns=True
            )
            self._visits.upsert(updates, batch_id)

    def _summed(self, parts: DataFrame) -> DataFrame:
        exploded_categories = F.posexplode_outer(
            F.when(F.col("is_slot"), F.col("categories"))
        )
        is_first_slot_row = F.col("is_slot") & (F.zeroifnull("at") == 0)
        visits = parts.select(
            "*", exploded_categories.alias("at", "category_id")
        ).groupBy("ip", "visit")
        visits = visits.agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.max(~F.col("is_slot") & self.rule.matches()).alias("bot_visit"),
            F.count_distinct("category_id").cast("int").alias("uniq_cnt"),
            *[
                F.sum(F.when(is_first_slot_row, F.col(name))).alias(name)
                for name in _COUNT_COLUMNS
            ],
        )
        return visits.withColumnRenamed("visit", "slot")
