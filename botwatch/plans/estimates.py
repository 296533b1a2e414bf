"""Approximate metrics that trade a small, bounded error for fixed memory usage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botwatch.operators import membership, sketches
from botwatch.sources.tables import read_table
from botwatch.storage.folders import new_folder
from botwatch.storage.tables import publish


def approx_detect_bots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bots using an approximate distinct category count to keep memory per window fixed."""
    suspects = sketches.estimate_bots(read_table(spark, data_dir, "requests"))
    return suspects.select(
        "ip", "utime_start", "cnt", F.col("uniq_cnt").alias("uniq_estimate")
    )


def approx_distinct_ips(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write hourly IP sketches and use them to estimate hourly, daily and total distinct IPs."""
    hourly = sketches.hourly_ip_sketches(read_table(spark, data_dir, "requests"))
    return sketches.estimate_distinct_ips(
        publish(hourly, output or new_folder(spark, "ip-sketches"))
    )


def approx_heavy_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: IPs that send at least 0.1% of an hour's traffic."""
    return sketches.find_heavy_hitter_ips(read_table(spark, data_dir, "requests"))


def approx_metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate upper quantiles of the three window metrics for comparison with the thresholds."""
    return sketches.estimate_metric_quantiles(
        read_table(spark, data_dir, "requests"), (500, 900, 990, 999)
    )


def approx_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly arrival lag quantiles to monitor the feed and validate the watermark."""
    lags = sketches.estimate_lag_quantiles(
        read_table(spark, data_dir, "requests"), (500, 900, 950, 990)
    )
    return lags.select("hour_start", "per_mille", "request_cnt", "lag_estimate")


def approx_flag_membership(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a Bloom filter of all IPs ever flagged, reload it and check request IPs against it."""
    bloom_filter = membership.build_bloom_filter(
        read_table(spark, data_dir, "flag_puts")
    )
    stored_filter = publish(bloom_filter, output or new_folder(spark, "flag-filter"))
    by_ip = read_table(spark, data_dir, "requests").groupBy("ip")
    return membership.apply_bloom_filter(
        by_ip.agg(F.count("*").alias("request_cnt")), stored_filter
    )
