"""Bot detection over a trailing window ending at each request, instead of fixed-grid windows."""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from botwatch.operators.bursts import prefilter_bursts
from botwatch.operators.detection import drop_missing_ip
from botwatch.operators.windows import assign_windows, aggregate_panes, window_metrics
from botwatch.rules import EVENT_TIME_RULE, Rule, Windows

# Each client's timeline is split into chunks of this many window lengths.
_WINDOWS_PER_CHUNK = 10


def find_bots_rolling(requests: DataFrame, rule: Rule = EVENT_TIME_RULE) -> DataFrame:
    """Count, per IP, the active seconds (`hits`) whose trailing window matches the rule.

    This detects bursts that span the boundaries of the rule's fixed-grid windows. `missed_by_grid`
    marks the IPs that only the trailing windows detect.
    """
    rolling_rule = replace(rule, windows=Windows(rule.windows.length, slide=1))
    candidates = prefilter_bursts(drop_missing_ip(requests), rolling_rule)
    hits = (
        _find_trailing_suspects(candidates, rule)
        .groupBy("ip")
        .agg(
            F.count("*").alias("hits"),
            F.min("second").alias("first_hit"),
            F.max("second").alias("last_hit"),
            F.max("cnt").alias("peak_cnt"),
        )
    )
    grid_suspects = window_metrics(candidates, rule.windows).filter(rule.matches())
    grid_ips = grid_suspects.select(
        "ip", F.lit(False).alias("missed_by_grid")
    ).distinct()
    return hits.join(grid_ips, "ip", "left").fillna({"missed_by_grid": True})


def _find_trailing_suspects(requests: DataFrame, rule: Rule) -> DataFrame:
    """Return each `ip` and active `second` whose trailing window is suspect, with its metrics.

    Requests are aggregated per second and split into overlapping chunks, so even for a hot IP the
    size of a window partition is bounded by the number of seconds in a chunk.
    """
    length = rule.windows.length
    step = length * _WINDOWS_PER_CHUNK
    panes = aggregate_panes(requests, 1, rule.categories_over + 1, start="second")
    chunks = assign_windows(
        panes, Windows(step + length - 1, step), "second", "stretch"
    )
    chunks = chunks.withColumn("offset", F.col("second") - F.col("stretch"))

    chunk_window = Window.partitionBy("ip", "stretch").orderBy("offset")
    running_frame = chunk_window.rangeBetween(Window.unboundedPreceding, 0)
    expired_frame = chunk_window.rangeBetween(Window.unboundedPreceding, -length)
    counts = {
        name: F.sum(name).over(running_frame)
        - F.coalesce(F.sum(name).over(expired_frame), F.lit(0))
        for name in ("cnt", "clicks", "views")
    }
    categories = F.collect_list("categories").over(
        chunk_window.rangeBetween(1 - length, 0)
    )
    return (
        chunks.withColumns({**counts, "categories": categories})
        .filter((F.col("offset") >= length - 1) & rule.rate_sign() & rule.ratio_sign())
        .withColumn("uniq_cnt", F.size(F.array_distinct(F.flatten("categories"))))
        .filter(rule.spread_sign())
    )
