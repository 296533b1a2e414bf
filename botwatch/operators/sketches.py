"""Approximate aggregations using mergeable sketches whose size does not grow with traffic."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botwatch.functions.epoch import DAY, HOUR, elapsed_seconds, floor_to, period_start
from botwatch.functions.metrics import request_counts
from botwatch.operators.bursts import prefilter_bursts
from botwatch.operators.detection import drop_missing_ip, drop_missing_event_time
from botwatch.operators.windows import assign_windows, window_metrics
from botwatch.rules import EVENT_TIME_RULE, Rule, Windows

# HyperLogLog sizes as powers of two: standard errors of 1.6% and 0.8%, less for small sets.
_CATEGORY_SKETCH_BITS = 12
_IP_SKETCH_BITS = 14

# Quantile sketches: rank errors of 1/20,000 and, with 99% confidence, about 1/2,800.
_METRIC_ACCURACY = 20_000
_LAG_SKETCH_SIZE = 8_192


def estimate_bots(requests: DataFrame, rule: Rule = EVENT_TIME_RULE) -> DataFrame:
    """Find suspect windows using exact counts and approximate distinct categories (`uniq_cnt`)."""
    sketch = F.hll_sketch_agg("category_id", _CATEGORY_SKETCH_BITS)
    windows = assign_windows(prefilter_bursts(requests, rule), rule.windows).groupBy(
        "ip", "utime_start"
    )
    metrics = windows.agg(
        *request_counts(), F.hll_sketch_estimate(sketch).alias("uniq_cnt")
    )
    return metrics.filter(rule.matches())


def hourly_ip_sketches(requests: DataFrame) -> DataFrame:
    """Return the request count and an HLL sketch of IPs (at most 16 KiB) per arrival hour."""
    # Hash first: the sketch would skip the empty string, which counts as a valid IP here.
    ip_hash = F.when(F.col("ip").isNotNull(), F.xxhash64("ip"))
    return requests.groupBy(_arrival_hour()).agg(
        F.count("*").alias("request_cnt"),
        F.hll_sketch_agg(ip_hash, _IP_SKETCH_BITS).alias("sketch"),
    )


def estimate_distinct_ips(hourly_sketches: DataFrame) -> DataFrame:
    """Estimate distinct IPs per hour, per day and overall by merging the hourly sketches."""
    totals = [
        F.zeroifnull(F.sum("request_cnt")).alias("request_cnt"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("ips_estimate"),
    ]

    def roll_up(grain: str, seconds: int) -> DataFrame:
        start = floor_to("hour_start", seconds).alias("period_start")
        return hourly_sketches.groupBy(F.lit(grain).alias("grain"), start).agg(*totals)

    overall = hourly_sketches.agg(*totals).select(F.lit("all"), F.lit(0), "*")
    return roll_up("hour", HOUR).union(roll_up("day", DAY)).union(overall)


def find_heavy_hitter_ips(requests: DataFrame, one_in: int = 1_000) -> DataFrame:
    """Find IPs that sent at least `1 / one_in` of an arrival hour's requests that have an IP.

    A frequent-items sketch with `10 * one_in` counters never underestimates, and overestimates by
    less than a third of the threshold. So no heavy hitter is missed and no low-volume IP is listed.
    """
    top_ips = F.expr(f"approx_top_k(ip, {2 * one_in}, {10 * one_in})")
    hourly = drop_missing_ip(requests).groupBy(_arrival_hour())
    hourly = hourly.agg(F.count("*").alias("hour_requests"), top_ips.alias("leaders"))
    ip_estimate = F.inline("leaders").alias("ip", "cnt_estimate")
    candidates = hourly.select("hour_start", ip_estimate, "hour_requests")
    return candidates.filter(F.col("cnt_estimate") * one_in >= F.col("hour_requests"))


def estimate_metric_quantiles(
    requests: DataFrame, per_milles: Sequence[int], windows: Windows = Windows()
) -> DataFrame:
    """Estimate quantiles of the three window metrics over all IPs, excluding non-finite ratios."""
    metrics = {
        "cnt": F.col("cnt"),
        "uniq_cnt": F.col("uniq_cnt"),
        "ratio": F.when(F.col("views") > 0, F.col("ratio")),
    }
    ranks = [per_mille / 1000 for per_mille in per_milles]
    summary = window_metrics(requests, windows).agg(
        *[
            F.percentile_approx(value.cast("double"), ranks, _METRIC_ACCURACY).alias(
                name
            )
            for name, value in metrics.items()
        ]
    )
    estimates = summary.unpivot([], list(metrics), "metric", "estimates")
    return _explode_quantiles(estimates, per_milles, "estimate")


def estimate_lag_quantiles(requests: DataFrame, per_milles: Sequence[int]) -> DataFrame:
    """Estimate quantiles of the lag from event time to arrival, in seconds, per arrival hour.

    Uses a KLL sketch, which stores 64-bit values losslessly, even under extreme clock skew.
    """
    lag = elapsed_seconds(F.col("unix_time"), F.unix_seconds("arrived_at"))
    sketch = F.kll_sketch_agg_bigint(lag, _LAG_SKETCH_SIZE)
    ranks = F.lit([per_mille / 1000 for per_mille in per_milles])
    quantiles = F.kll_sketch_get_quantile_bigint(sketch, ranks)
    hourly = drop_missing_event_time(requests).groupBy(_arrival_hour())
    hourly = hourly.agg(F.count("*").alias("request_cnt"), quantiles.alias("estimates"))
    return _explode_quantiles(hourly, per_milles, "lag_estimate")


def _arrival_hour() -> Column:
    return period_start("arrived_at", HOUR).alias("hour_start")


def _explode_quantiles(
    rows: DataFrame, per_milles: Sequence[int], output_col: str
) -> DataFrame:
    exploded = rows.select(
        "*", F.posexplode(F.lit(list(per_milles))).alias("place", "per_mille")
    )
    return exploded.withColumn(output_col, F.get("estimates", "place")).drop(
        "estimates", "place"
    )
