"""The production jobs, from raw feed to flag table, replayed over archived feeds."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botwatch.functions.epoch import HOUR, period_start
from botwatch.plans import sql_parts as sql
from botwatch.rules import TRIGGER_SECONDS
from botwatch.sources.logs import decode_lines
from botwatch.sources.tables import read_table
from botwatch.sources.topics import decode_records
from botwatch.storage.flags import FLAG_SCHEMA
from botwatch.storage.folders import new_folder
from botwatch.storage.tables import AppendTable
from botwatch.streaming.arrival import ArrivalBotJob, ArrivalReportJob
from botwatch.streaming.change_feed import FlagChangeFeedJob
from botwatch.streaming.event_time import BotJob, LiveBotJob
from botwatch.streaming.flagging import FlagSinkJob, SharedFlagStoreJob
from botwatch.streaming.job import wall_clock
from botwatch.streaming.replay import Feed, LogFeed, new_job_folders, log_line, replay

_SUSPECT_COLUMNS = ("ip", "utime_start", "utime_end", "cnt", "uniq_cnt", "ratio")


def file_stream_bot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay archived logs through a file stream source, flag bots and return the suspects."""
    feed = LogFeed.in_spans(read_table(spark, data_dir, "log_lines"), "landed_at", 2)
    job = BotJob(decode_lines(feed.stream()), **new_job_folders(spark, "file-bots"))
    return replay(job, feed).suspects().select(*_SUSPECT_COLUMNS)


FILE_SUSPECTS_SQL = (
    f"SELECT {', '.join(_SUSPECT_COLUMNS)} FROM {sql.suspects(sql.LOG_REQUESTS)}"
)


def topic_stream_bot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay archived broker records, flag bots by event time and return the suspects."""
    feed = _topic_feed(spark, data_dir)
    job = BotJob(decode_records(feed.stream()), **new_job_folders(spark, "topic-bots"))
    return replay(job, feed).suspects().select(*_SUSPECT_COLUMNS)


TOPIC_SUSPECTS_SQL = (
    f"SELECT {', '.join(_SUSPECT_COLUMNS)} FROM {sql.suspects(sql.TOPIC_REQUESTS)}"
)


def arrival_window_bot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay archived broker records, flag bots by arrival time and return the suspects."""
    feed = _topic_feed(spark, data_dir)
    folders = new_job_folders(spark, "arrival-bots")
    job = ArrivalBotJob(decode_records(feed.stream()), echo=log_line, **folders)
    return replay(job, feed).suspects().withColumnRenamed("utime_end", "batch_time")


_ARRIVAL_METRICS_SQL = f"""(
    WITH complete AS (
        FROM {sql.TOPIC_REQUESTS} WHERE unix_time IS NOT NULL AND category_id IS NOT NULL)
    SELECT ip, utime_start + 120 AS batch_time, min(unix_time) AS first_time,
           max(unix_time) AS last_time, {sql.METRIC_AGGREGATES}
    FROM {sql.windowed("complete", sql.ARRIVAL_TIME)} GROUP BY ip, utime_start)"""

ARRIVAL_SUSPECTS_SQL = f"""
    SELECT ip, batch_time, first_time, last_time, cnt, uniq_cnt, ratio
    FROM {_ARRIVAL_METRICS_SQL} WHERE {sql.IS_ARRIVAL_SUSPECT}"""


def arrival_batch_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay archived broker records and report each arrival window's volume and suspects."""
    feed = _topic_feed(spark, data_dir)
    folders = new_job_folders(spark, "arrival-report")
    job = ArrivalReportJob(decode_records(feed.stream()), echo=log_line, **folders)
    return replay(job, feed).report()


ARRIVAL_REPORT_SQL = f"""
    SELECT batch_time,
           strftime(make_timestamp(batch_time * 1000000), '%Y-%m-%d %H:%M:%S.%g') AS batch_label,
           sum(cnt)::BIGINT AS request_cnt,
           coalesce(list(ip ORDER BY cnt DESC, ip)
                        FILTER (ip IS NOT NULL AND {sql.IS_ARRIVAL_SUSPECT}), []) AS suspect_ips
    FROM {_ARRIVAL_METRICS_SQL} GROUP BY batch_time"""


def flag_change_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag bots as arrival windows close and return the flag create, update and expiry events."""
    feed = _topic_feed(spark, data_dir)
    records = decode_records(feed.stream()).withColumn("now", F.col("arrived_at"))
    job = FlagChangeFeedJob(records, **new_job_folders(spark, "flag-changes"))
    return replay(job, feed).changes.read()


FLAG_CHANGES_SQL = f"""
    WITH verdicts AS MATERIALIZED (
        SELECT ip, last_time AS utime_end, to_timestamp(batch_time) AS put_at
        FROM {_ARRIVAL_METRICS_SQL} WHERE ip IS NOT NULL AND {sql.IS_ARRIVAL_SUSPECT}),
    flags AS MATERIALIZED (FROM {sql.entries("verdicts")})
    SELECT ip, epoch(put_at)::BIGINT AS change_time,
           if(put_at = created_at, 'created', 'updated') AS change, v.utime_end AS last_time
    FROM verdicts v JOIN flags f USING (ip)
    WHERE created_at <= put_at AND put_at < expires_at AND NOT EXISTS (
        FROM verdicts e WHERE e.ip = v.ip AND e.utime_end >= v.utime_end
                          AND f.created_at <= e.put_at AND e.put_at < v.put_at)
    UNION ALL SELECT ip, epoch(expires_at)::BIGINT, 'expired', utime_end FROM flags"""


def live_flagging_job(
    spark: SparkSession, data_dir: str, triggers: int = 3
) -> DataFrame:
    """Simulate a few triggers of the live job and return its flags with their expiry status.

    The simulated clock starts at the current time and advances one trigger interval after each
    replayed batch to avoid waiting. `python -m botwatch live` runs the same job in real time.
    """
    now = wall_clock()
    feed = Feed.in_spans(
        read_table(spark, data_dir, "topic_records"), "arrived_at", triggers
    )
    folders = new_job_folders(spark, "live-bots")
    job = LiveBotJob(
        decode_records(feed.stream()), clock=lambda: now, echo=log_line, **folders
    )
    snapshots = AppendTable(spark, new_folder(spark, "listings"), FLAG_SCHEMA)

    def snapshot_and_advance_clock(batch_id: int) -> None:
        nonlocal now
        snapshots.append(job.flags.read(), batch_id)
        now += timedelta(seconds=TRIGGER_SECONDS)

    active_flags = replay(job, feed, after=snapshot_and_advance_clock).flags.read()
    flags = snapshots.read().withColumn("lapsed", F.lit(True))
    flags = flags.union(active_flags.withColumn("lapsed", F.lit(False)))
    return flags.groupBy("ip", "created_at", "expires_at").agg(
        F.max("utime_end").alias("utime_end"), F.min("lapsed").alias("lapsed")
    )


def flag_sink_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay archived suspect lines into the flag table and return each IP's latest entry."""
    feed = Feed.in_spans(read_table(spark, data_dir, "sink_lines"), "put_at", 3)
    job = FlagSinkJob(feed.stream(), **new_job_folders(spark, "flag-sink"))
    return replay(job, feed).flags.read()


FLAG_SINK_SQL = f"""
    WITH fields AS (
        SELECT put_at, trim(split_part(line, ',', 2), ' ') AS value,
               trim(split_part(line, ',', 3), ' ') AS ip
        FROM sink_lines),
    accepted AS (
        SELECT ip, put_at, try_cast(value AS BIGINT) AS utime_end FROM fields
        WHERE ip <> '' AND regexp_full_match(value, '[+-]?[0-9]+') AND utime_end IS NOT NULL)
    SELECT ip, arg_max(utime_end, created_at) AS utime_end, max(created_at) AS created_at,
           max(expires_at) AS expires_at, count(*) AS entries
    FROM {sql.entries("accepted")} GROUP BY ip"""


def shared_flag_store_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the active flag store in hourly batches and return an external reader's snapshots."""
    hour_end = period_start("put_at", HOUR) + HOUR
    feed = Feed(read_table(spark, data_dir, "flag_puts"), hour_end)
    puts = feed.stream().withColumn("now", F.timestamp_seconds(hour_end))
    job = SharedFlagStoreJob(puts, **new_job_folders(spark, "flag-store"))
    snapshots = AppendTable(
        spark, new_folder(spark, "listings"), f"as_of bigint, {FLAG_SCHEMA}"
    )

    def snapshot_store(as_of: int) -> None:
        stored_flags = spark.read.parquet(job.flags.path)
        snapshots.append(
            stored_flags.withColumn("as_of", F.lit(as_of).cast("long")), as_of
        )

    replay(job, feed, after=snapshot_store)
    return snapshots.read().drop("entries")


SHARED_FLAG_STORE_SQL = f"""
    WITH clocks AS (
        SELECT DISTINCT {sql.floor_to("floor(epoch(put_at))::BIGINT", 3600)} + 3600 AS as_of
        FROM flag_puts)
    SELECT as_of, ip, max(p.utime_end) AS utime_end, created_at, expires_at
    FROM clocks JOIN {sql.entries()} ON epoch(created_at) < as_of AND as_of < epoch(expires_at)
    JOIN flag_puts p USING (ip)
    WHERE created_at <= put_at AND epoch(put_at) < as_of GROUP BY ALL"""


def _topic_feed(spark: SparkSession, data_dir: str) -> Feed:
    return Feed.in_spans(read_table(spark, data_dir, "topic_records"), "arrived_at", 2)
