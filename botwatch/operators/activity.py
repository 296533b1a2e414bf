"""Descriptive summaries of client activity, without bot classification."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from botwatch.functions.bits import WORD_BITS, bit_mask, word_index
from botwatch.functions.epoch import MINUTE, elapsed_seconds
from botwatch.operators.detection import drop_missing_ip, drop_missing_event_time
from botwatch.operators.ordering import top_per_group
from botwatch.operators.windows import (
    assign_windows,
    pane_rollup_aggregates,
    aggregate_panes,
    window_end,
    with_end_and_ratio,
)
from botwatch.rules import EVENT_TIME_RULE, Windows


def minute_rollup(requests: DataFrame) -> DataFrame:
    """Aggregate counts and category sets per IP and minute, which is all that detection needs."""
    return aggregate_panes(requests, MINUTE)


def rollup_metrics(rollup: DataFrame, windows: Windows = Windows()) -> DataFrame:
    """Compute the same result as `window_metrics` from a minute rollup instead of the raw log."""
    if windows.length % MINUTE or windows.slide % MINUTE:
        raise ValueError(
            f"a minute rollup only yields windows of whole minutes, got {windows}"
        )
    per_minute = rollup.withColumnRenamed("utime_start", "minute")
    totals = (
        assign_windows(per_minute, windows, "minute")
        .groupBy("ip", "utime_start")
        .agg(*pane_rollup_aggregates())
    )
    return with_end_and_ratio(totals, windows)


def activity_lists(requests: DataFrame, windows: Windows = Windows()) -> DataFrame:
    """Collect sorted lists of request types and categories per IP and window, keeping duplicates.

    Row size grows with the window's request count, so detection never uses these lists. Each task
    shuffles one partial list per IP and window, and a hot IP is distributed across its windows.
    """
    by_window = assign_windows(requests, windows).groupBy("utime_start", "ip")
    lists = by_window.agg(
        F.count("*").alias("cnt"),
        F.sort_array(F.collect_list("type")).alias("types"),
        F.sort_array(F.collect_list("category_id")).alias("categories"),
    )
    return lists.select("ip", "utime_start", "cnt", "types", "categories")


def activity_spans(requests: DataFrame) -> DataFrame:
    """Return each IP's first and last event time and last request; latest arrival breaks ties."""
    by_ip = drop_missing_event_time(requests).groupBy("ip")
    spans = by_ip.agg(
        F.count("*").alias("cnt"),
        F.min("unix_time").alias("first_time"),
        F.max(F.struct("unix_time", "arrived_at", "category_id", "type")).alias("last"),
    )
    return spans.select(
        "ip",
        "cnt",
        "first_time",
        F.col("last.unix_time").alias("last_time"),
        F.col("last.type").alias("last_type"),
        F.col("last.category_id").alias("last_category_id"),
    )


def busiest_ips(
    requests: DataFrame, windows: Windows = Windows(), top_n: int = 10
) -> DataFrame:
    """Return the `top_n` IPs by request count in each arrival-time window, with the window total."""
    arrivals = requests.select("ip", F.unix_seconds("arrived_at").alias("arrival"))
    arrivals = assign_windows(arrivals, windows, "arrival")
    counts = arrivals.groupBy("utime_start", "ip").agg(F.count("*").alias("cnt"))
    totals = arrivals.groupBy("utime_start").agg(F.count("*").alias("window_requests"))
    order = [F.desc("cnt"), F.asc_nulls_first("ip")]
    top_ips = top_per_group(counts, ["utime_start"], order, top_n).join(
        totals, "utime_start"
    )
    batch_time = window_end(windows).alias("batch_time")
    return top_ips.select(batch_time, "rank_no", "ip", "cnt", "window_requests")


def cadence(
    requests: DataFrame, count_over: int = EVENT_TIME_RULE.count_over
) -> DataFrame:
    """Measure each high-volume IP's timing regularity by the mode and median of its request gaps."""
    by_gap = Window.partitionBy("ip").orderBy("gap")
    full_partition = by_gap.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    gaps = _gap_histogram(requests).withColumns(
        {
            "gaps": F.sum("times").over(full_partition),
            "up_to_here": F.sum("times").over(by_gap),
        }
    )
    at_or_above_median = 2 * F.col("up_to_here") >= F.col("gaps")
    summary = gaps.filter(F.col("gaps") >= count_over).groupBy("ip", "gaps")
    summary = summary.agg(
        F.min_by("gap", F.struct(-F.col("times"), "gap")).alias("usual_gap"),
        F.max("times").alias("usual_times"),
        F.min(F.when(at_or_above_median, F.col("gap"))).alias("median_gap"),
    )
    return summary.select(
        "ip",
        (F.col("gaps") + 1).alias("cnt"),
        "usual_gap",
        (F.col("usual_times") / F.col("gaps")).alias("usual_share"),
        "median_gap",
    )


def _gap_histogram(requests: DataFrame) -> DataFrame:
    """Count how many `times` each `gap`, in seconds, occurs between an IP's consecutive requests.

    Before the shuffle, an IP's requests are aggregated into one bitmap word per 64 seconds, with a
    bit set for each active second. This limits even the hottest IP to 1,350 rows per day.
    """
    event_time = F.col("unix_time")
    bitmaps = (
        drop_missing_event_time(drop_missing_ip(requests))
        .groupBy("ip", (word_index(event_time) * WORD_BITS).alias("start"))
        .agg(F.count("*").alias("cnt"), F.bit_or(bit_mask(event_time)).alias("bits"))
    )
    bit_string = F.btrim(F.bin("bits"), F.lit("0"))
    last_time = F.col("start") + (F.length(F.bin("bits")) - 1)
    first_time = last_time - (F.length(bit_string) - 1)
    prev_time = F.lag(last_time).over(Window.partitionBy("ip").orderBy("start"))
    bitmaps = bitmaps.select(
        "ip",
        "cnt",
        bit_string.alias("digits"),
        F.bit_count("bits").alias("active"),
        F.when(prev_time.isNotNull(), elapsed_seconds(prev_time, first_time)).alias(
            "pause"
        ),
    )

    # Each run of zeros between two set bits is a gap. The empty first and last split elements stand
    # for same-second requests and for the gap since the previous bitmap word, respectively.
    zero_runs = bitmaps.select(
        "*", F.posexplode(F.split("digits", "1")).alias("place", "zeros")
    )
    is_first = F.col("place") == 0
    is_last = F.col("place") == F.col("active")
    gap = (
        F.when(is_first, 0)
        .when(is_last, F.col("pause"))
        .otherwise(F.length("zeros") + 1)
    )
    occurrences = F.when(is_first, F.col("cnt") - F.col("active")).otherwise(1)
    gaps = zero_runs.groupBy("ip", gap.alias("gap")).agg(
        F.sum(occurrences).alias("times")
    )
    return gaps.filter(F.col("gap").isNotNull() & (F.col("times") > 0))
