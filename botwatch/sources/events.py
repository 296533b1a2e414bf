"""Convert product analytics events to requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from botwatch.functions.epoch import timestamp_ntz_to_epoch
from botwatch.functions.json_objects import parse_json_object


def events_as_requests(events: DataFrame) -> DataFrame:
    """Map events to requests keyed by `user_id`, using `k` in the `props` JSON as the category."""
    is_ntz = isinstance(events.schema["ts"].dataType, TimestampNTZType)
    epoch_seconds = (
        timestamp_ntz_to_epoch(F.col("ts")) if is_ntz else F.unix_seconds("ts")
    )
    return events.select(
        "user_id",
        epoch_seconds.alias("unix_time"),
        F.col("event_type").alias("type"),
        parse_json_object(F.col("props"), "k int")["k"].alias("category_id"),
    )
