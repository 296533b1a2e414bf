"""Attribution of clicks to preceding views."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from botwatch.functions.epoch import floor_div
from botwatch.functions.metrics import is_click, is_view

# Time bucket size, as a multiple of the lookback window.
_LOOKBACKS_PER_BUCKET = 16


def attribute_clicks(requests: DataFrame, lookback_seconds: int = 120) -> DataFrame:
    """Return the attributed click count and mean view-to-click delay for each IP with clicks.

    A click is attributed to a view of the same category in the same second or less than
    `lookback_seconds` earlier. This as-of join is a running maximum within time buckets, with views
    near the end of a bucket replicated into the next. Requests are pre-aggregated per second, so
    buckets stay small.
    """
    bucket_seconds = lookback_seconds * _LOOKBACKS_PER_BUCKET
    event_time = F.col("unix_time")
    keys = ["ip", "category_id", "unix_time"]
    per_second = (
        requests.dropna(subset=keys).filter(is_click() | is_view()).groupBy(keys)
    )
    per_second = per_second.agg(
        F.count_if(is_click()).alias("cnt"), F.max(is_view()).alias("viewed")
    )

    bucket = floor_div(event_time, bucket_seconds)
    needs_replica = F.col("viewed") & (
        F.pmod(event_time, bucket_seconds) > bucket_seconds - lookback_seconds
    )
    bucketed = per_second.withColumn(
        "stretch", F.explode(F.sequence(bucket, bucket + needs_replica.cast("int")))
    )
    bucket_window = Window.partitionBy("ip", "category_id", "stretch").orderBy(
        event_time
    )
    with_delay = bucketed.withColumn(
        "wait",
        event_time - F.max(F.when(F.col("viewed"), event_time)).over(bucket_window),
    )

    attributed_count = F.when(F.col("wait") < lookback_seconds, F.col("cnt")).otherwise(
        0
    )
    clicks = with_delay.filter((F.col("stretch") == bucket) & (F.col("cnt") > 0))
    return clicks.groupBy("ip").agg(
        F.sum("cnt").alias("clicks"),
        F.sum(attributed_count).alias("backed_clicks"),
        (F.sum(F.col("cnt") - attributed_count) / F.sum("cnt")).alias("blind_share"),
        F.try_divide(
            F.sum(attributed_count * F.col("wait")), F.sum(attributed_count)
        ).alias("mean_wait"),
    )
