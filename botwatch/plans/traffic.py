"""Bot impact reports and exports of bot-filtered traffic."""

from pyspark.sql import DataFrame, SparkSession

from botwatch.operators import attribution, lateness, timeliness, traffic
from botwatch.operators.detection import suspect_windows
from botwatch.plans import sql_parts as sql
from botwatch.sources.tables import read_table
from botwatch.storage.folders import new_folder
from botwatch.storage.tables import SnapshotTable


def clean_traffic_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write clean traffic for analytics and bot requests for auditing; return the clean traffic."""
    requests = read_table(spark, data_dir, "requests")
    return traffic.split_traffic(requests, output or new_folder(spark, "traffic"))


CLEAN_TRAFFIC_SQL = f"""
    SELECT ip, unix_time, type, category_id, arrived_at
    FROM {sql.MARKED_REQUESTS} WHERE NOT is_bot"""


def late_backfill_corrections(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store verdicts for on-time requests, backfill late requests and return the corrections."""
    requests = read_table(spark, data_dir, "requests")
    table = SnapshotTable(
        spark, output or new_folder(spark, "suspects"), lateness.SUSPECT_TABLE_SCHEMA
    )
    table.replace(suspect_windows(requests.filter(lateness.is_on_time())))
    changes = lateness.backfill(table, requests)
    return changes.select("ip", "utime_start", "correction", "old_cnt", "new_cnt")


LATE_CORRECTIONS_SQL = f"""
    WITH punctual AS (FROM requests WHERE epoch(arrived_at) - unix_time <= 300),
    readings AS (
        SELECT ip, utime_start, cnt AS old_n, 0 AS new_n, {sql.IS_SUSPECT} AS was, false AS is_now
        FROM {sql.metrics("punctual")}
        UNION ALL
        SELECT ip, utime_start, 0, cnt, false, {sql.IS_SUSPECT} FROM {sql.metrics()})
    SELECT ip, utime_start,
           CASE WHEN bool_or(is_now) AND NOT bool_or(was) THEN 'added'
                WHEN bool_or(was) AND NOT bool_or(is_now) THEN 'withdrawn'
                WHEN bool_or(was) AND max(old_n) <> max(new_n) THEN 'updated' END AS correction,
           max(old_n) AS old_cnt, max(new_n) AS new_cnt
    FROM readings GROUP BY ip, utime_start HAVING correction IS NOT NULL"""


def bot_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each IP's suspect windows into episodes so that each attack is reported once."""
    return traffic.merge_attack_episodes(read_table(spark, data_dir, "requests"))


BOT_EPISODES_SQL = f"""
    WITH breaks AS (
        SELECT *, utime_start > lag(utime_end) OVER (PARTITION BY ip ORDER BY utime_start) AS apart
        FROM {sql.suspects()}),
    episodes AS (
        SELECT ip, min(utime_start) AS utime_start, max(utime_end) AS utime_end,
               count(*) AS suspect_windows, max(cnt) AS peak_cnt
        FROM (SELECT *, count(*) FILTER (apart)
                            OVER (PARTITION BY ip ORDER BY utime_start) AS episode
              FROM breaks)
        GROUP BY ip, episode)
    SELECT e.*, count(*) AS request_cnt
    FROM episodes e JOIN requests r
        ON e.ip IS NOT DISTINCT FROM r.ip AND utime_start <= unix_time AND unix_time < utime_end
    GROUP BY ALL"""


def offender_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize when and how often each flagged IP was suspect, and its top target categories."""
    return traffic.profile_offenders(read_table(spark, data_dir, "requests"))


OFFENDER_PROFILES_SQL = f"""
    WITH marked AS MATERIALIZED (FROM {sql.MARKED_REQUESTS} WHERE unix_time IS NOT NULL),
    offences AS (
        SELECT ip, count(*) AS suspect_windows, min(utime_start) AS first_start,
               max(utime_end) AS last_end
        FROM {sql.suspects()} GROUP BY ip),
    totals AS (
        SELECT ip, count(*) AS request_cnt, count(*) FILTER (is_bot) AS bot_requests
        FROM marked GROUP BY ip),
    targets AS (
        SELECT ip, list(category_id ORDER BY hits DESC, category_id)[1:5] AS top_categories
        FROM (SELECT ip, category_id, count(*) AS hits FROM marked
              WHERE is_bot AND category_id IS NOT NULL GROUP BY ALL)
        GROUP BY ip)
    SELECT * FROM offences JOIN totals USING (ip) JOIN targets USING (ip)"""


def category_bot_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's bot clicks, bot views and click-to-view ratio excluding bots."""
    return traffic.compute_category_impact(read_table(spark, data_dir, "requests"))


CATEGORY_BOT_IMPACT_SQL = f"""
    SELECT category_id, {sql.CLICKS} AS clicks, {sql.VIEWS} AS views,
           count(*) FILTER (is_bot AND lower(type) = 'click') AS bot_clicks,
           count(*) FILTER (is_bot AND lower(type) = 'view') AS bot_views,
           count(DISTINCT ip) FILTER (is_bot) AS bot_ips,
           (clicks - bot_clicks) / nullif(views - bot_views, 0) AS clean_ratio
    FROM {sql.MARKED_REQUESTS} WHERE unix_time IS NOT NULL GROUP BY category_id"""


def hourly_bot_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of bot traffic and the number of new bot IPs per hour."""
    return traffic.compute_hourly_bot_share(read_table(spark, data_dir, "requests"))


HOURLY_BOT_SHARE_SQL = f"""
    SELECT {sql.floor_to("unix_time", 3600)} AS hour_start, count(*) AS request_cnt,
           count(*) FILTER (is_bot) AS bot_requests, bot_requests / request_cnt AS bot_share,
           count(DISTINCT ip) AS ips, count(DISTINCT ip) FILTER (is_bot) AS bot_ips,
           count(DISTINCT ip) FILTER (unix_time = debut) AS new_bot_ips
    FROM (SELECT *, min(unix_time) FILTER (is_bot) OVER (PARTITION BY ip) AS debut
          FROM {sql.MARKED_REQUESTS} WHERE unix_time IS NOT NULL)
    GROUP BY hour_start"""


def detection_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each attack's elapsed time and request counts before a streaming job would flag it."""
    return timeliness.compute_detection_delays(read_table(spark, data_dir, "requests"))


DETECTION_DELAY_SQL = f"""
    WITH copies AS (
        SELECT *, {sql.floor_to(sql.ARRIVAL_TIME, 60)} + 60 AS counts_from
        FROM {sql.windowed()} SEMI JOIN {sql.suspects()} USING (ip, utime_start)),
    judgements AS (
        SELECT ip, utime_start AS start, judged, {sql.METRIC_AGGREGATES}
        FROM (SELECT DISTINCT ip, utime_start, counts_from AS judged FROM copies)
        JOIN copies USING (ip, utime_start)
        WHERE counts_from <= judged GROUP BY ip, utime_start, judged),
    attacks AS (
        SELECT ip, utime_start, utime_end, min(judged) AS flag_time
        FROM ({BOT_EPISODES_SQL}) JOIN judgements USING (ip)
        WHERE {sql.IS_SUSPECT} AND start BETWEEN utime_start AND utime_end - 1 GROUP BY ALL)
    SELECT ip, utime_start, utime_end, count(*) AS request_cnt, min(unix_time) AS first_time,
           flag_time, flag_time - first_time AS delay_seconds,
           count(*) FILTER (unix_time < flag_time) AS made_before,
           count(*) FILTER (epoch(arrived_at) < flag_time) AS arrived_before
    FROM attacks JOIN requests USING (ip) WHERE unix_time BETWEEN utime_start AND utime_end - 1
    GROUP BY ip, utime_start, utime_end, flag_time"""


def click_view_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each IP's share of clicks on categories it had not viewed in the prior two minutes."""
    return attribution.attribute_clicks(read_table(spark, data_dir, "requests"))


CLICK_ATTRIBUTION_SQL = f"""
    WITH typed AS (FROM {sql.REQUESTS_WITH_IP_AND_TIME} WHERE category_id IS NOT NULL),
    waits AS (
        SELECT c.ip, c.unix_time::HUGEINT - v.unix_time AS wait
        FROM (FROM typed WHERE lower(type) = 'click') c
        ASOF LEFT JOIN (FROM typed WHERE lower(type) = 'view') v
            ON c.ip = v.ip AND c.category_id = v.category_id AND c.unix_time >= v.unix_time)
    SELECT ip, count(*) AS clicks, count(*) FILTER (wait < 120) AS backed_clicks,
           (clicks - backed_clicks) / clicks AS blind_share,
           avg(wait) FILTER (wait < 120) AS mean_wait
    FROM waits GROUP BY ip"""
