"""Streaming jobs on typed requests, replayed over the request archive in order of arrival."""

from pyspark.sql import DataFrame, SparkSession

from botwatch.functions.epoch import HOUR, period_start
from botwatch.plans import sql_parts as sql
from botwatch.sources.tables import read_table
from botwatch.streaming import verdicts
from botwatch.streaming.alerts import EarlyAlertJob
from botwatch.streaming.flagging import EnforcementJob
from botwatch.streaming.replay import (
    Feed,
    make_time_bucketizer,
    new_job_folders,
    log_line,
    replay,
)
from botwatch.streaming.totals import WindowTotalsJob
from botwatch.streaming.visits import SessionizationJob

# Number of micro-batches to replay for jobs whose result is independent of batch boundaries.
_NUM_DELIVERIES = 3
# Approximate rows per merge task for the window metrics table, which grows with the archive.
_WINDOWS_PER_TASK = 500_000


def stream_restart_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every IP that was suspect after any hourly micro-batch, in a run with a restart."""
    feed = _hourly_feed(spark, data_dir)
    job = verdicts.OffenderJob(feed.stream(), **new_job_folders(spark, "offenders"))
    return replay(job, feed).offenders.read()


_DELIVERED_SQL = (
    f"(SELECT *, {sql.floor_to(sql.ARRIVAL_TIME, 3600)} AS delivery FROM requests)"
)

OFFENDERS_SQL = f"""
    WITH copies AS (FROM {sql.windowed(_DELIVERED_SQL)}),
    judgements AS (
        SELECT ip, utime_start, judged, {sql.METRIC_AGGREGATES}
        FROM (SELECT DISTINCT ip, utime_start, delivery AS judged FROM copies)
        JOIN copies USING (ip, utime_start)
        WHERE delivery <= judged GROUP BY ip, utime_start, judged)
    SELECT ip, max(utime_start) + 120 AS utime_end, max(cnt) AS peak_cnt, min(judged) AS first_hour
    FROM judgements WHERE {sql.IS_SUSPECT} GROUP BY ip"""


def stream_final_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the suspect windows finalized by a 300-second watermark over hourly micro-batches."""
    feed = _hourly_feed(spark, data_dir)
    job = verdicts.FinalVerdictJob(
        feed.stream(), **new_job_folders(spark, "final-verdicts")
    )
    return replay(job, feed).verdicts().select("ip", "utime_end", "cnt", "uniq_cnt")


_WITHIN_WATERMARK_SQL = f"""
    plausible AS (FROM {_DELIVERED_SQL} WHERE unix_time <= epoch(arrived_at) + 300),
    watermarks AS (
        SELECT delivery, max(max(unix_time)) OVER (
            ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 300 AS watermark
        FROM plausible GROUP BY delivery),
    in_time AS (
        SELECT ip, utime_start, count(DISTINCT delivery) AS versions, {sql.METRIC_AGGREGATES}
        FROM {sql.windowed("plausible")} JOIN watermarks USING (delivery)
        WHERE watermark IS NULL OR utime_start + 120 > watermark GROUP BY ip, utime_start)"""

FINAL_VERDICTS_SQL = f"""
    WITH {_WITHIN_WATERMARK_SQL}
    SELECT ip, utime_start + 120 AS utime_end, cnt, uniq_cnt FROM in_time
    WHERE {sql.IS_SUSPECT} AND utime_end <= (SELECT max(unix_time) - 300 FROM plausible)"""


def stream_window_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all window metrics after hourly micro-batches with a 300-second watermark."""
    feed = _hourly_feed(spark, data_dir)
    job = verdicts.WindowUpdateJob(
        feed.stream(), **new_job_folders(spark, "window-updates")
    )
    return replay(job, feed).metrics.read(task_rows=_WINDOWS_PER_TASK)


WINDOW_UPDATES_SQL = f"""
    WITH {_WITHIN_WATERMARK_SQL}
    SELECT ip, utime_start, cnt, uniq_cnt, clicks, views, versions FROM in_time"""


def stream_early_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minute each window first became suspect and whether its final verdict agrees."""
    feed = Feed.in_spans(
        read_table(spark, data_dir, "requests"), "arrived_at", _NUM_DELIVERIES
    )
    job = EarlyAlertJob(feed.stream(), **new_job_folders(spark, "alerts"))
    return replay(job, feed).in_hindsight()


EARLY_ALERTS_SQL = f"""
    WITH copies AS (
        SELECT *, {sql.floor_to(sql.ARRIVAL_TIME, 60)} + 60 AS counts_from FROM {sql.windowed()}),
    judgements AS (
        SELECT j.ip, j.utime_start, judged, {sql.METRIC_AGGREGATES}
        FROM (SELECT DISTINCT ip, utime_start, counts_from AS judged FROM copies) j
        JOIN copies c ON j.ip IS NOT DISTINCT FROM c.ip AND j.utime_start = c.utime_start
        WHERE counts_from <= judged GROUP BY j.ip, j.utime_start, judged)
    SELECT ip, utime_start, min(judged) FILTER ({sql.IS_SUSPECT}) AS alert_time,
           min(cnt) FILTER ({sql.IS_SUSPECT}) AS alert_cnt, max(cnt) AS final_cnt,
           arg_max({sql.IS_SUSPECT}, judged) AS upheld
    FROM judgements GROUP BY ip, utime_start HAVING alert_time IS NOT NULL"""


def stream_window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count site-wide requests, clicks, views, active IPs and suspects per window."""
    feed = Feed.in_spans(
        read_table(spark, data_dir, "requests"), "arrived_at", _NUM_DELIVERIES
    )
    job = WindowTotalsJob(feed.stream(), **new_job_folders(spark, "totals"))
    return replay(job, feed).totals.read()


WINDOW_TOTALS_SQL = f"""
    SELECT utime_start, sum(cnt)::BIGINT AS request_cnt, sum(clicks)::BIGINT AS clicks,
           sum(views)::BIGINT AS views, count(*) AS ips,
           count(*) FILTER ({sql.IS_SUSPECT}) AS suspects
    FROM {sql.metrics()} GROUP BY utime_start"""


def stream_deduplicated_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the suspect windows after deduplicating redelivered requests."""
    feed = Feed.in_spans(
        read_table(spark, data_dir, "requests"), "arrived_at", _NUM_DELIVERIES
    )
    job = verdicts.DeduplicatingSuspectJob(
        feed.stream(), **new_job_folders(spark, "deduplicated")
    )
    return (
        replay(job, feed)
        .suspects()
        .select("ip", "utime_start", "cnt", "uniq_cnt", "ratio")
    )


DEDUPLICATED_SUSPECTS_SQL = f"""
    WITH once AS (SELECT DISTINCT ip, unix_time, type, category_id FROM requests)
    SELECT ip, utime_start, cnt, uniq_cnt, ratio FROM {sql.suspects("once")}"""


def stream_suspect_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final complete-mode ranking of suspect windows by descending request count."""
    feed = Feed.in_spans(read_table(spark, data_dir, "requests"), "arrived_at", 2)
    job = verdicts.RankingJob(
        feed.stream(), echo=log_line, **new_job_folders(spark, "ranking")
    )
    return replay(job, feed).ranking.read()


SUSPECT_RANKING_SQL = f"""
    SELECT row_number() OVER (ORDER BY cnt DESC, utime_end DESC, ip NULLS FIRST) AS rank_no,
           ip, utime_start, utime_end, cnt, uniq_cnt, ratio
    FROM {sql.suspects()}"""


def stream_flag_enforcement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count allowed requests and requests blocked by an IP flag, per minute."""
    requests = read_table(spark, data_dir, "requests")
    bucketize = make_time_bucketizer(requests, "arrived_at", _NUM_DELIVERIES)
    request_feed = Feed(requests, bucketize("arrived_at"))
    put_feed = Feed(read_table(spark, data_dir, "flag_puts"), bucketize("put_at"))
    job = EnforcementJob(
        request_feed.stream(),
        put_feed.stream(),
        **new_job_folders(spark, "enforcement"),
    )
    return replay(job, put_feed, request_feed).minutes.read()


ENFORCEMENT_SQL = f"""
    SELECT {sql.floor_to(sql.ARRIVAL_TIME, 60)} AS minute_start, count(*) - count(e.ip) AS passed,
           count(e.ip) AS refused, count(DISTINCT e.ip) AS refused_ips
    FROM requests r LEFT JOIN {sql.entries()} e
        ON r.ip = e.ip AND created_at <= arrived_at AND arrived_at < expires_at
    GROUP BY ALL"""


def stream_visit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize requests by IP with a 30-minute inactivity gap and mark bot sessions."""
    feed = Feed.in_spans(
        read_table(spark, data_dir, "requests"), "arrived_at", _NUM_DELIVERIES
    )
    return replay(
        SessionizationJob(feed.stream(), **new_job_folders(spark, "visits")), feed
    ).visits()


VISITS_SQL = f"""
    WITH paused AS (
        SELECT *,
               unix_time::HUGEINT - lag(unix_time) OVER (PARTITION BY ip ORDER BY unix_time) AS gap
        FROM {sql.REQUESTS_WITH_IP_AND_TIME}),
    numbered AS MATERIALIZED (
        SELECT *, count(*) FILTER (gap >= 1800) OVER (PARTITION BY ip ORDER BY unix_time) AS visit
        FROM paused),
    verdicts AS (
        SELECT ip, visit, bool_or({sql.IS_SUSPECT}) AS bot_visit
        FROM {sql.metrics("numbered", key="ip, visit")} GROUP BY ip, visit)
    SELECT * EXCLUDE (visit, ratio)
    FROM (SELECT ip, visit, min(unix_time) AS first_time, max(unix_time) AS last_time,
                 {sql.METRIC_AGGREGATES}
          FROM numbered GROUP BY ip, visit)
    JOIN verdicts USING (ip, visit)"""


def _hourly_feed(spark: SparkSession, data_dir: str) -> Feed:
    return Feed(
        read_table(spark, data_dir, "requests"), period_start("arrived_at", HOUR)
    )
