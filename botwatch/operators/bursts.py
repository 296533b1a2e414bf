"""A cheap count-based prefilter that removes most human traffic before detection.

Counting distinct categories is the expensive part of the rule, and it matters only in windows above
the request threshold. Time is divided into cells sized so that a window overlaps at most two. Any
window above the threshold must then overlap a burst (a cell with more than half the threshold) and
cannot extend beyond the cells adjacent to it. Other windows may be left incomplete, which only
lowers counts that are already within the threshold.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botwatch.functions.epoch import floor_to
from botwatch.functions.metrics import request_counts
from botwatch.operators.joins import prefilter_by_keys
from botwatch.operators.windows import (
    MinMaxAggregates,
    assign_windows,
    pane_rollup_aggregates,
    with_ratio,
)
from botwatch.rules import Rule, Windows


def prefilter_bursts(
    requests: DataFrame, rule: Rule, key: str = "ip", time: str = "unix_time"
) -> DataFrame:
    """Prefilter a table of requests, keeping all rows of every window matching `rule.rate_sign()`.

    The log is filtered at scan time with a bounded-size bitmap. The false positive rate grows with
    the number of bursts, but this does not affect detection results.
    """
    with_cells = _assign_cells(requests, rule.windows, key, time)
    return prefilter_by_keys(
        with_cells, _find_burst_cells(with_cells, rule, key, time), "cell"
    ).drop("cell")


def find_high_rate_windows(
    requests: DataFrame,
    rule: Rule,
    key: str = "ip",
    time: str = "unix_time",
    extremes: MinMaxAggregates | None = None,
) -> DataFrame:
    """Return the `window_metrics` rows that match `rule.rate_sign()`, for a batch DataFrame.

    Requests that pass the bitmap filter are shuffled once, as one row per client and pane. A semi
    join removes false positives, so only panes near a burst are exploded into windows and have
    their categories counted.
    """
    windows, extremes = rule.windows, extremes or {}
    with_cells = _assign_cells(requests, windows, key, time)
    burst_cells = _find_burst_cells(with_cells, rule, key, time)
    pane_keys = (
        [floor_to(time, windows.pane)] if windows.pane < _cell_seconds(windows) else []
    )
    panes = prefilter_by_keys(with_cells, burst_cells, "cell").groupBy(
        "cell", *pane_keys
    )
    panes = panes.agg(
        *request_counts(),
        *[agg_fn(column).alias(name) for name, (agg_fn, column) in extremes.items()],
        F.collect_set("category_id").alias("categories"),
        F.min(time).alias("time"),
    )
    burst_panes = panes.join(
        burst_cells.hint("shuffle_hash"), "cell", "semi"
    ).withColumn(key, F.col("cell.key"))
    metrics = assign_windows(burst_panes, windows, "time", end="utime_end")
    metrics = metrics.groupBy(key, "utime_start", "utime_end").agg(
        *pane_rollup_aggregates(),
        *[agg_fn(name).alias(name) for name, (agg_fn, _) in extremes.items()],
    )
    return with_ratio(metrics.filter(rule.rate_sign()))


def _cell_seconds(windows: Windows) -> int:
    return windows.slide if windows.length <= 2 * windows.slide else windows.length


def _cell_key(key: str, start: Column) -> Column:
    return F.struct(F.col(key).alias("key"), start.alias("start"))


def _assign_cells(
    requests: DataFrame, windows: Windows, key: str, time: str
) -> DataFrame:
    valid_requests = requests.filter(F.col(time).isNotNull())
    return valid_requests.withColumn(
        "cell", _cell_key(key, floor_to(time, _cell_seconds(windows)))
    )


def _find_burst_cells(
    requests: DataFrame, rule: Rule, key: str, time: str
) -> DataFrame:
    """Return the keys of each burst cell and its two adjacent cells."""
    cell_seconds = _cell_seconds(rule.windows)
    counts = requests.groupBy(key, floor_to(time, cell_seconds).alias("start")).count()
    cell_keys = [
        _cell_key(key, F.try_add("start", F.lit(offset)))
        for offset in (-cell_seconds, 0, cell_seconds)
    ]
    bursts = counts.filter(2 * F.col("count") > rule.count_over)
    return bursts.select(F.explode(F.array(cell_keys)).alias("cell"))
