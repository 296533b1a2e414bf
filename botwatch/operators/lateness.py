"""Late-arriving requests: measure watermark drops and backfill detection results."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from botwatch.functions.epoch import MICROS_PER_SECOND, ceil_to, floor_to, period_start
from botwatch.operators.bursts import prefilter_bursts
from botwatch.operators.joins import prefilter_by_keys
from botwatch.operators.settings import cross_join_param_grid, fill_missing_combinations
from botwatch.operators.windows import (
    assign_windows,
    is_within_clock_skew,
    aggregate_metrics,
)
from botwatch.rules import (
    EVENT_TIME_RULE,
    TOLERANCE_SECONDS,
    TRIGGER_SECONDS,
    WATERMARK_SECONDS,
    Rule,
    Windows,
)
from botwatch.storage.folders import materialize
from botwatch.storage.tables import SnapshotTable

SUSPECT_TABLE_SCHEMA = "ip string, utime_start bigint, cnt bigint, clicks bigint, views bigint, uniq_cnt int"

_METRIC_COLUMNS = ("cnt", "clicks", "views", "uniq_cnt")


def drop_future_requests(
    requests: DataFrame, tolerance_seconds: int = TOLERANCE_SECONDS
) -> DataFrame:
    """Keep requests whose event time is at most `tolerance_seconds` after their arrival time."""
    return requests.filter(
        is_within_clock_skew(requests, "unix_time", tolerance_seconds)
    )


def count_watermark_drops(
    requests: DataFrame,
    delays: Sequence[int],
    windows: Windows = Windows(),
    batch_seconds: int = TRIGGER_SECONDS,
) -> DataFrame:
    """Count, per watermark delay, the requests a stream would drop from no, some or all windows.

    The log is aggregated in one pass to counts per micro-batch and newest window. The running
    maximum event time is then computed over one row per batch, regardless of batch size.
    """
    seconds_left = windows.length - F.pmod("unix_time", windows.slide)
    grouped = drop_future_requests(requests).groupBy(
        period_start("arrived_at", batch_seconds).alias("batch"),
        floor_to("unix_time", windows.slide).alias("newest_start"),
        F.ceil(seconds_left / windows.slide).alias("held_by"),
    )
    counts = grouped.agg(F.count("*").alias("cnt"), F.max("unix_time").alias("seen"))
    counts = materialize(counts, "lags")
    previous_batches = Window.orderBy("batch").rowsBetween(
        Window.unboundedPreceding, -1
    )
    progress = counts.groupBy("batch").agg(F.max("seen").alias("seen"))
    progress = progress.select(
        "batch", F.max("seen").over(previous_batches).alias("seen_before")
    )

    # Use decimals because differences between extreme event times can overflow 64 bits.
    watermark = F.col("seen_before").cast("decimal(20,0)") - F.col("delay_seconds")
    lateness = watermark - F.col("newest_start") - windows.length
    closed_indicators = [
        F.when((F.col("held_by") > index) & (lateness + offset >= 0), 1).otherwise(0)
        for index, offset in enumerate(range(0, windows.length, windows.slide))
    ]
    counts_by_delay = cross_join_param_grid(
        counts.join(progress, "batch"), delay_seconds=delays
    )
    num_closed = reduce(add, closed_indicators)
    num_windows = F.col("held_by")
    cnt = F.col("cnt")
    totals = counts_by_delay.groupBy("delay_seconds").agg(
        F.sum(F.when(num_closed == 0, cnt)).alias("lost_none"),
        F.sum(F.when((num_closed > 0) & (num_closed < num_windows), cnt)).alias(
            "lost_some"
        ),
        F.sum(F.when(num_closed == num_windows, cnt)).alias("lost_all"),
    )
    return fill_missing_combinations(totals, delay_seconds=delays)


def is_on_time(allowed_lateness: int = WATERMARK_SECONDS) -> Column:
    """Check whether a request arrived at most `allowed_lateness` seconds after its event time."""
    arrival = F.unix_seconds(
        F.timestamp_micros(ceil_to(F.unix_micros("arrived_at"), MICROS_PER_SECOND))
    )
    return F.col("unix_time") >= arrival - allowed_lateness


def backfill(
    table: SnapshotTable,
    requests: DataFrame,
    rule: Rule = EVENT_TIME_RULE,
    allowed_lateness: int = WATERMARK_SECONDS,
) -> DataFrame:
    """Merge late requests into a table of suspect windows computed from on-time requests.

    Only windows with a late request are re-evaluated. Returns the changed windows, with
    `correction` set to "added", "updated" or "withdrawn". The operation is idempotent.
    """
    changes = materialize(
        _compute_corrections(requests, rule, is_on_time(allowed_lateness)),
        "corrections",
    )
    metrics = [F.col(f"new_{name}").alias(name) for name in _METRIC_COLUMNS]
    upserts = changes.filter(rule.matches("new_")).select("ip", "utime_start", *metrics)
    existing = table.read()
    same_window = existing.ip.eqNullSafe(changes.ip) & (
        existing.utime_start == changes.utime_start
    )
    table.replace(existing.join(changes, same_window, "anti").unionByName(upserts))
    return changes


def _compute_corrections(requests: DataFrame, rule: Rule, on_time: Column) -> DataFrame:
    """Compare window metrics excluding (`old_...`) and including (`new_...`) late requests."""
    keys = ["ip", "utime_start"]
    candidates = assign_windows(
        prefilter_bursts(requests, rule), rule.windows
    ).withColumn("key", F.struct(keys))
    affected = prefilter_by_keys(candidates, candidates.filter(~on_time), "key")
    metrics = aggregate_metrics(
        affected, keys, subsets={"old_": on_time, "new_": F.lit(True)}
    )
    was_suspect = rule.matches("old_")
    is_suspect = rule.matches("new_")
    correction = (
        F.when(~was_suspect, "added")
        .when(~is_suspect, "withdrawn")
        .otherwise("updated")
    )
    changed = metrics.filter(
        (was_suspect | is_suspect) & (F.col("old_cnt") != F.col("new_cnt"))
    )
    return changed.withColumn("correction", correction)
