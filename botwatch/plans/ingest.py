"""Decoding and ingestion of the raw feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botwatch.functions.epoch import epoch_to_calendar_timestamp
from botwatch.plans import sql_parts as sql
from botwatch.sources.logs import decode_lines
from botwatch.sources.tables import read_table
from botwatch.sources.topics import decode_records
from botwatch.streaming.ingest import LogIngestJob, TopicIngestJob
from botwatch.streaming.replay import Feed, LogFeed, new_job_folders, replay


def decode_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each log line into a typed request, marking lines that fail to decode."""
    return decode_lines(read_table(spark, data_dir, "log_lines")).drop(
        "landed_at", "line"
    )


DECODE_LOG_LINES_SQL = f"""
    SELECT file_name, line_no, decoded, ip, unix_time, type, category_id FROM {sql.LOG_REQUESTS}"""


def decode_topic_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each broker record into a typed request and add its event time as a timestamp."""
    requests = decode_records(read_table(spark, data_dir, "topic_records"))
    requests = requests.drop("arrived_at", "msg_value", "decoded")
    return requests.withColumn(
        "tstamp", epoch_to_calendar_timestamp(F.col("unix_time"))
    )


DECODE_TOPIC_VALUES_SQL = f"""
    SELECT topic, partition_no, offset_no, ip, unix_time, type, category_id,
           CASE WHEN unix_time BETWEEN -62135596800 AND 253402300799
                THEN make_timestamptz(unix_time * 1000000) END AS tstamp
    FROM {sql.TOPIC_REQUESTS}"""


def ingest_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load archived logs into a date-partitioned request table and return per-file audit counts."""
    feed = LogFeed(read_table(spark, data_dir, "log_lines"), delivery=F.lit(0))
    job = LogIngestJob(feed.stream(), **new_job_folders(spark, "log-ingest"))
    return replay(job, feed).ledger.read()


INGEST_LOG_FILES_SQL = f"""
    SELECT file_name, count(*) AS line_count,
           count(*) FILTER (text = '') AS blank,
           count(*) FILTER (text <> '' AND NOT decoded) AS malformed,
           count(*) FILTER (decoded AND good_time IS NULL) AS bad_time,
           count(good_time) AS loaded, min(good_time) AS first_time, max(good_time) AS last_time
    FROM (SELECT *, CASE WHEN unix_time BETWEEN 0 AND 253402300799 THEN unix_time END AS good_time
          FROM {sql.LOG_REQUESTS})
    GROUP BY file_name"""


def ingest_topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive deduplicated broker records and report redeliveries, rejects and missing offsets."""
    feed = Feed.in_spans(read_table(spark, data_dir, "topic_records"), "arrived_at", 2)
    job = TopicIngestJob(feed.stream(), **new_job_folders(spark, "topic-ingest"))
    return replay(job, feed).account()


INGEST_TOPIC_RECORDS_SQL = f"""
    SELECT topic, partition_no,
           count(DISTINCT offset_no) FILTER (decoded) AS loaded,
           count(DISTINCT offset_no) FILTER (NOT decoded) AS rejected,
           count(*) - count(DISTINCT offset_no) AS redelivered,
           min(offset_no) AS first_offset, max(offset_no) AS last_offset,
           max(offset_no) - min(offset_no) + 1 - count(DISTINCT offset_no) AS missing_offsets
    FROM {sql.TOPIC_REQUESTS} GROUP BY topic, partition_no"""
