"""Rule-based bot detection per client and time window."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botwatch.functions.epoch import epoch_to_timestamp
from botwatch.operators.bursts import find_high_rate_windows, prefilter_bursts
from botwatch.operators.windows import assign_windows, aggregate_metrics, window_metrics
from botwatch.rules import (
    ARRIVAL_TIME_RULE,
    EVENT_TIME_RULE,
    TOLERANCE_SECONDS,
    WATERMARK_SECONDS,
    Rule,
)

# Minimum and maximum event time of the requests in an arrival-time window.
EVENT_SPAN_AGGREGATES = {
    "first_time": (F.min, "unix_time"),
    "last_time": (F.max, "unix_time"),
}

_OCTET_PATTERN = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV4_PATTERN = rf"\A(?:{_OCTET_PATTERN}\.){{3}}{_OCTET_PATTERN}\z"


def suspect_windows(requests: DataFrame, rule: Rule = EVENT_TIME_RULE) -> DataFrame:
    """Return the `window_metrics` rows that meet all three conditions of the rule."""
    return find_high_rate_windows(requests, rule).filter(rule.matches())


def find_bots(
    requests: DataFrame,
    rule: Rule = EVENT_TIME_RULE,
    key: str = "ip",
    time: str = "unix_time",
    watermark_seconds: int | None = WATERMARK_SECONDS,
    tolerance_seconds: int = TOLERANCE_SECONDS,
) -> DataFrame:
    """Return one row per client and event-time window that matches the rule.

    `requests` is a batch or streaming DataFrame with `type`, `category_id`, a client `key` and a
    `time` in epoch seconds. A stream can be written in append mode (final results), update mode
    (results so far) or complete mode (all results, ignoring the watermark). Event times more than
    `tolerance_seconds` ahead do not advance the watermark, so one client's clock skew cannot cause
    other clients' requests to be dropped as late.
    """
    if requests.isStreaming:
        metrics = window_metrics(
            requests, rule.windows, [key], time, watermark_seconds, tolerance_seconds
        )
    else:
        metrics = find_high_rate_windows(requests, rule, key, time)
    return metrics.filter(rule.matches()).select(
        epoch_to_timestamp(F.col("utime_end")).alias("window_end"),
        epoch_to_timestamp(F.col("utime_start")).alias("window_start"),
        key,
        "uniq_cnt",
        "cnt",
        "ratio",
        "utime_end",
        "utime_start",
    )


def suspect_sort_order(key: str = "ip") -> list[Column]:
    """Return the sort order for suspect windows: highest count, then newest, then client key."""
    return [F.desc("cnt"), F.desc("utime_end"), F.asc_nulls_first(key)]


def drop_missing_ip(requests: DataFrame) -> DataFrame:
    """Drop rows with a null IP, which can be counted but not flagged or tracked."""
    return requests.filter(F.col("ip").isNotNull())


def drop_missing_event_time(requests: DataFrame) -> DataFrame:
    """Drop rows with a null event time, which cannot be assigned to an event-time window."""
    return requests.filter(F.col("unix_time").isNotNull())


def has_required_fields() -> Column:
    """Check that a request has the event time and category required for arrival-time detection."""
    return F.col("unix_time").isNotNull() & F.col("category_id").isNotNull()


def with_arrival(requests: DataFrame) -> DataFrame:
    """Add `arrival`, the value of `arrived_at` in epoch seconds."""
    return requests.withColumn("arrival", F.unix_seconds("arrived_at"))


def find_bots_by_arrival(
    requests: DataFrame,
    rule: Rule = ARRIVAL_TIME_RULE,
    watermark_seconds: int | None = None,
) -> DataFrame:
    """Find suspect windows by arrival time, which senders cannot spoof, in a batch or stream.

    Each window includes its event-time range as `first_time` and `last_time`. Streams have no
    watermark by default, because it would drop the records of a lagging partition.
    """
    arrivals = with_arrival(requests.filter(has_required_fields()))
    if requests.isStreaming:
        metrics = window_metrics(
            arrivals,
            rule.windows,
            ["ip"],
            "arrival",
            watermark_seconds,
            extremes=EVENT_SPAN_AGGREGATES,
        )
    else:
        metrics = find_high_rate_windows(
            arrivals, rule, time="arrival", extremes=EVENT_SPAN_AGGREGATES
        )
    return metrics.filter(rule.matches())


def find_bot_subnets(requests: DataFrame, rule: Rule = EVENT_TIME_RULE) -> DataFrame:
    """Apply the rule per IPv4 /24 subnet to detect bots that rotate IP addresses.

    `ips` is the number of distinct IPs and `top_ip_cnt` is the highest request count of any one IP.
    """
    keys = ["subnet", "utime_start"]
    subnet = F.concat(F.substring_index("ip", ".", 3), F.lit(".0/24")).alias("subnet")
    candidates = prefilter_bursts(requests.select("*", subnet), rule, key="subnet")
    ipv4_requests = assign_windows(
        candidates.filter(F.col("ip").rlike(_IPV4_PATTERN)), rule.windows
    )
    suspects = aggregate_metrics(ipv4_requests, keys).filter(rule.matches())
    subnet_stats = (
        ipv4_requests.groupBy("ip", "utime_start")
        .count()
        .groupBy(subnet, "utime_start")
        .agg(F.count("*").alias("ips"), F.max("count").alias("top_ip_cnt"))
    )
    return suspects.select(*keys, "cnt").join(subnet_stats, keys)
