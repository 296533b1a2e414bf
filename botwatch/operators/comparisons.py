"""Compare detection results per IP and window across detectors or feeds in one aggregation."""

from collections.abc import Mapping
from functools import reduce
from operator import add, or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botwatch.operators.bursts import prefilter_bursts
from botwatch.operators.detection import has_required_fields, drop_missing_event_time
from botwatch.operators.windows import assign_windows, aggregate_metrics
from botwatch.rules import ARRIVAL_TIME_RULE, EVENT_TIME_RULE, Rule


def compare_event_and_arrival_time(
    requests: DataFrame,
    event_rule: Rule = EVENT_TIME_RULE,
    arrival_rule: Rule = ARRIVAL_TIME_RULE,
) -> DataFrame:
    """Return the windows flagged by the event-time detector, the arrival-time detector or both."""
    if event_rule.windows != arrival_rule.windows:
        raise ValueError(
            "verdicts can be compared only between rules with the same windows"
        )
    by_arrival = F.col("by_arrival")
    time = F.when(by_arrival, F.unix_seconds("arrived_at")).otherwise(
        F.col("unix_time")
    )
    tagged_requests = (
        drop_missing_event_time(requests)
        .withColumn("by_arrival", F.explode(F.lit([False, True])))
        .filter(~by_arrival | has_required_fields())
        .withColumn("time", time)
    )
    prefilter_rule = min(event_rule, arrival_rule, key=lambda rule: rule.count_over)
    metrics = aggregate_metrics(
        assign_windows(
            prefilter_bursts(tagged_requests, prefilter_rule, time="time"),
            event_rule.windows,
            "time",
        ),
        ["ip", "utime_start"],
        subsets={"event_": ~by_arrival, "arrival_": by_arrival},
    )
    event_match = event_rule.matches("event_")
    arrival_match = arrival_rule.matches("arrival_")
    verdict = (
        F.when(~arrival_match, "event_only")
        .when(~event_match, "arrival_only")
        .otherwise("both")
    )
    return metrics.filter(event_match | arrival_match).select(
        "ip", "utime_start", verdict.alias("verdict"), "event_cnt", "arrival_cnt"
    )


def pool_feeds(
    feeds: Mapping[str, DataFrame], rule: Rule = EVENT_TIME_RULE
) -> DataFrame:
    """Find suspect windows in the union of several request feeds.

    The `feeds` column counts the contributing feeds, and `pooled_only` marks windows that no
    single feed would have flagged.
    """
    tagged_feeds = [
        requests.select(
            "ip", "unix_time", "type", "category_id", F.lit(index).alias("feed_no")
        )
        for index, requests in enumerate(feeds.values())
    ]
    feed_filters = {
        f"{name}_": F.col("feed_no") == index for index, name in enumerate(feeds)
    }
    metrics = aggregate_metrics(
        assign_windows(reduce(DataFrame.union, tagged_feeds), rule.windows),
        ["ip", "utime_start"],
        subsets={"": F.lit(True), **feed_filters},
    )
    feed_count = reduce(
        add, [(F.col(f"{prefix}cnt") > 0).cast("int") for prefix in feed_filters]
    )
    any_feed_matches = reduce(or_, [rule.matches(prefix) for prefix in feed_filters])
    return metrics.filter(rule.matches()).select(
        "ip",
        "utime_start",
        "cnt",
        feed_count.alias("feeds"),
        (~any_feed_matches).alias("pooled_only"),
    )
