"""Read Kafka topics whose message values are log lines."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botwatch.sources.decoding import with_request_fields


def subscribe(
    spark: SparkSession,
    brokers: str,
    topics: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream records from a comma-separated list of topics. Requires Spark's Kafka connector.

    `options` are passed to the connector, e.g. `startingOffsets` or `kafka.security.protocol`.
    """
    options = {**(options or {}), **kafka_options(brokers, topics)}
    return to_topic_records(spark.readStream.format("kafka").options(**options).load())


def kafka_options(brokers: str, topics: str) -> dict[str, str]:
    """Build the Kafka connector options, deduplicating the topic list."""
    topic_names = sorted({name.strip() for name in topics.split(",")} - {""})
    if not topic_names:
        raise ValueError("name at least one topic")
    return {"kafka.bootstrap.servers": brokers, "subscribe": ",".join(topic_names)}


def to_topic_records(kafka_rows: DataFrame) -> DataFrame:
    """Map Kafka connector rows to the `topic_records` schema that all jobs expect."""
    return kafka_rows.select(
        "topic",
        F.col("partition").alias("partition_no"),
        F.col("offset").alias("offset_no"),
        F.col("timestamp").alias("arrived_at"),
        F.col("value").alias("msg_value"),
    )


def decode_records(records: DataFrame) -> DataFrame:
    """Add `decoded` and the request fields. Null values and invalid UTF-8 are not decoded."""
    text = F.col("msg_value").cast("string")
    text_records = records.withColumn("text", F.when(F.is_valid_utf8(text), text))
    return with_request_fields(text_records, F.col("text")).drop("text")
