"""Backtesting of many candidate rules, each with its own window configuration, on one log."""

from collections.abc import Sequence
from functools import reduce
from itertools import islice
from math import gcd

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from botwatch.operators.windows import (
    assign_windows,
    pane_rollup_aggregates,
    aggregate_panes,
)
from botwatch.rules import Rule, Windows

# The maximum number of window shapes (length and slide pairs) per scan, and the size of each
# client's time buckets as a multiple of the longest window in the scan.
_SHAPES_PER_SCAN = 64
_WINDOWS_PER_BUCKET = 6


def backtest(requests: DataFrame, rule_sets: DataFrame) -> DataFrame:
    """Count the windows and IPs that each row of `rule_sets` would flag.

    Rules with the same window length and slide share their metrics, and up to `_SHAPES_PER_SCAN`
    shapes share a scan of the log. A rule is `usable` only if its slide is between 1 and its window
    length.
    """
    shape_cols = ["window_sec", "slide_sec"]
    rules = rule_sets.withColumn(
        "usable", F.col("slide_sec").between(1, F.col("window_sec"))
    )
    shapes = rules.filter("usable").groupBy(shape_cols)
    shapes = shapes.agg(
        F.min("count_over").alias("least_count"),
        F.max("categories_over").alias("most_categories"),
    ).toLocalIterator()
    scans = [
        _measure_candidate_windows(requests, batch)
        for batch in iter(lambda: list(islice(shapes, _SHAPES_PER_SCAN)), [])
    ]
    metric_cols = ("suspect_windows", "suspect_ips", "peak_cnt")
    if not scans:
        null_metrics = [F.lit(None).cast("long").alias(name) for name in metric_cols]
        return rules.select("rule_id", "usable", *null_metrics)

    per_row_rule = Rule(
        F.col("count_over"), F.col("categories_over"), F.col("ratio_over")
    )
    suspects = (
        reduce(DataFrame.union, scans)
        .join(rules, shape_cols)
        .filter(per_row_rule.matches())
    )
    totals = suspects.groupBy("rule_id").agg(
        F.count("*").alias("suspect_windows"),
        F.count_distinct("ip").alias("suspect_ips"),
        F.max("cnt").alias("peak_cnt"),
    )
    counts = [
        F.when(F.col("usable"), F.zeroifnull(name)).alias(name)
        for name in metric_cols[:2]
    ]
    return rules.join(totals, "rule_id", "left").select(
        "rule_id", "usable", *counts, "peak_cnt"
    )


def _measure_candidate_windows(requests: DataFrame, shapes: Sequence[Row]) -> DataFrame:
    """Compute metrics for the windows of each shape that could exceed its count threshold.

    The log is aggregated once into panes common to all shapes. A pane is exploded into a shape's
    windows only if the request count within one window length on either side exceeds the shape's
    lowest count threshold. This filters out nearly all human traffic before the explode.
    """
    pane_seconds = gcd(
        *[n for shape in shapes for n in (shape.window_sec, shape.slide_sec)]
    )
    max_window_seconds = max(shape.window_sec for shape in shapes)
    bucket_seconds = max_window_seconds * _WINDOWS_PER_BUCKET
    category_limit = max(shape.most_categories for shape in shapes) + 1
    activity = aggregate_panes(requests, pane_seconds, category_limit, start="pane")
    activity = assign_windows(
        activity,
        Windows(bucket_seconds + max_window_seconds, bucket_seconds),
        "pane",
        "stretch",
    )
    activity = activity.withColumn("offset", F.col("pane") - F.col("stretch"))
    bucket_window = Window.partitionBy("ip", "stretch").orderBy("offset")

    def count_requests_up_to(seconds_ahead: int) -> Column:
        frame = bucket_window.rangeBetween(Window.unboundedPreceding, seconds_ahead)
        return F.coalesce(F.sum("cnt").over(frame), F.lit(0))

    def build_shape_struct(shape: Row) -> Column:
        nearby_count = count_requests_up_to(
            shape.window_sec - 1
        ) - count_requests_up_to(-shape.window_sec)
        return F.struct(
            F.lit(shape.window_sec).alias("window_sec"),
            F.lit(shape.slide_sec).alias("slide_sec"),
            (nearby_count > shape.least_count).alias("busy"),
        )

    candidates = activity.withColumn(
        "shapes", F.array([build_shape_struct(shape) for shape in shapes])
    )
    candidates = candidates.select("*", F.inline("shapes")).filter("busy")
    offsets_in_window = F.sequence(
        F.pmod("pane", "slide_sec"), F.col("window_sec") - 1, "slide_sec"
    )
    return (
        candidates.withColumn("age", F.explode(offsets_in_window))
        .withColumn("start", F.col("offset") - F.col("age"))
        .filter(F.col("start").between(0, bucket_seconds - 1))
        .groupBy("ip", "stretch", "window_sec", "slide_sec", "start")
        .agg(*pane_rollup_aggregates())
    )
