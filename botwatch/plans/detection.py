"""Batch bot detection over stored requests."""

from pyspark.sql import DataFrame, SparkSession

from botwatch.functions.epoch import DAY
from botwatch.functions.lines import SPACED_SEPARATOR, format_suspect_line
from botwatch.operators import comparisons, detection, rolling
from botwatch.operators.ordering import with_rank
from botwatch.operators.windows import window_metrics
from botwatch.plans import sql_parts as sql
from botwatch.rules import EVENT_TIME_RULE, Rule, Windows
from botwatch.sources.events import events_as_requests
from botwatch.sources.logs import decode_lines
from botwatch.sources.tables import read_table
from botwatch.sources.topics import decode_records
from botwatch.storage.folders import materialize, new_folder
from botwatch.storage.tables import publish


def detect_bots(
    spark: SparkSession, data_dir: str, rule: Rule = EVENT_TIME_RULE
) -> DataFrame:
    """Find IPs and two-minute windows with many requests, many categories and few views."""
    return detection.find_bots(read_table(spark, data_dir, "requests"), rule)


DETECT_BOTS_SQL = f"""
    SELECT to_timestamp(utime_end) AS window_end, to_timestamp(utime_start) AS window_start,
           ip, uniq_cnt, cnt, ratio, utime_end, utime_start
    FROM {sql.suspects()}"""


def detect_bots_by_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bots in stored requests by arrival time, including each suspect's event-time range."""
    suspects = detection.find_bots_by_arrival(read_table(spark, data_dir, "requests"))
    return suspects.select(
        "ip", "utime_end", "first_time", "last_time", "cnt", "uniq_cnt", "ratio"
    )


DETECT_BOTS_BY_ARRIVAL_SQL = f"""
    WITH complete AS (FROM requests WHERE unix_time IS NOT NULL AND category_id IS NOT NULL)
    SELECT ip, utime_start + 120 AS utime_end, first_time, last_time, cnt, uniq_cnt, ratio
    FROM (SELECT ip, utime_start, min(unix_time) AS first_time, max(unix_time) AS last_time,
                 {sql.METRIC_AGGREGATES}
          FROM {sql.windowed("complete", sql.ARRIVAL_TIME)} GROUP BY ip, utime_start)
    WHERE {sql.IS_ARRIVAL_SUSPECT}"""


def ip_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return request count, category count and click-to-view ratio for every IP and window."""
    metrics = window_metrics(read_table(spark, data_dir, "requests"))
    return metrics.select(
        "ip", "utime_start", "utime_end", "cnt", "clicks", "views", "uniq_cnt", "ratio"
    )


IP_WINDOW_METRICS_SQL = f"SELECT * FROM {sql.metrics()}"


def ranked_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all suspect windows by request count, then window end, both descending."""
    suspects = detection.suspect_windows(read_table(spark, data_dir, "requests"))
    return with_rank(
        suspects.select("ip", "utime_end", "cnt"), detection.suspect_sort_order()
    )


RANKED_SUSPECTS_SQL = f"""
    SELECT row_number() OVER (ORDER BY cnt DESC, utime_end DESC, ip NULLS FIRST) AS rank_no,
           ip, utime_end, cnt
    FROM {sql.suspects()}"""


def export_suspect_lines(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    separator: str = SPACED_SEPARATOR,
) -> DataFrame:
    """Export the suspect windows as delimited text files and return the formatted lines."""
    suspects = detection.suspect_windows(read_table(spark, data_dir, "requests"))
    lines = materialize(
        suspects.select("ip", "utime_start", format_suspect_line(separator)), "lines"
    )
    publish(
        lines.select("line"),
        output or new_folder(spark, "suspect-lines"),
        file_format="text",
    )
    return lines


EXPORT_SUSPECT_LINES_SQL = f"""
    SELECT ip, utime_start,
           concat_ws(', ', utime_start, utime_end, coalesce(ip, 'null'), cnt, uniq_cnt,
               CASE WHEN views > 0
                    THEN printf('%d.%06d', millionths // 1000000, millionths % 1000000)
                    WHEN clicks > 0 THEN 'Infinity' ELSE 'NaN' END) AS line
    FROM (SELECT *, (2000000 * clicks + views) // nullif(2 * views, 0) AS millionths
          FROM {sql.suspects()})"""


def detect_bots_on_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bots in product events, keyed by user, with two-day windows and lower thresholds."""
    rule = Rule(
        count_over=5, categories_over=3, ratio_over=1.5, windows=Windows(2 * DAY, DAY)
    )
    requests = events_as_requests(read_table(spark, data_dir, "events"))
    suspects = detection.find_bots(requests, rule, key="user_id")
    return suspects.select(
        "user_id", "utime_start", "utime_end", "cnt", "uniq_cnt", "ratio"
    )


DETECT_BOTS_ON_EVENTS_SQL = f"""
    WITH visits AS (
        SELECT user_id, floor(epoch(ts))::BIGINT AS unix_time, event_type AS type,
               {sql.json_integer("try_cast(props AS JSON)", "k", "INT")} AS category_id
        FROM events)
    SELECT user_id, utime_start, utime_end, cnt, uniq_cnt, ratio
    FROM {sql.metrics("visits", key="user_id", slide=DAY)}
    WHERE cnt > 5 AND uniq_cnt > 3 AND (views = 0 OR clicks > 1.5 * views)"""


def subnet_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IPv4 /24 subnets whose combined traffic matches the rule, even if no single IP does."""
    return detection.find_bot_subnets(read_table(spark, data_dir, "requests"))


SUBNET_SUSPECTS_SQL = f"""
    WITH networks AS (
        SELECT *, array_to_string(parts[1:3], '.') || '.0/24' AS subnet
        FROM (SELECT *, string_split(ip, '.') AS parts FROM requests)
        WHERE len(parts) = 4 AND list_has_all(range(256)::VARCHAR[], parts))
    SELECT subnet, utime_start, cnt, count(*) AS ips, max(ip_cnt) AS top_ip_cnt
    FROM {sql.metrics("networks", key="subnet")}
    JOIN (SELECT subnet, utime_start, ip, count(*) AS ip_cnt
          FROM {sql.windowed("networks")} GROUP BY ALL) USING (subnet, utime_start)
    WHERE {sql.IS_SUSPECT} GROUP BY ALL"""


def rolling_window_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bots using a rolling two-minute window ending at each request."""
    return rolling.find_bots_rolling(read_table(spark, data_dir, "requests"))


ROLLING_WINDOW_SUSPECTS_SQL = f"""
    WITH looking_back AS (
        SELECT ip, t, {sql.METRIC_AGGREGATES}
        FROM (SELECT DISTINCT ip, unix_time AS t FROM {sql.REQUESTS_WITH_IP_AND_TIME}) JOIN requests USING (ip)
        WHERE unix_time BETWEEN t - 119 AND t GROUP BY ip, t)
    SELECT ip, count(*) AS hits, min(t) AS first_hit, max(t) AS last_hit, max(cnt) AS peak_cnt,
           ip NOT IN (SELECT ip FROM {sql.suspects(sql.REQUESTS_WITH_IP_AND_TIME)}) AS missed_by_grid
    FROM looking_back WHERE {sql.IS_SUSPECT} GROUP BY ip"""


def event_vs_arrival_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the results of the event-time and arrival-time detectors."""
    return comparisons.compare_event_and_arrival_time(
        read_table(spark, data_dir, "requests")
    )


EVENT_VS_ARRIVAL_VERDICTS_SQL = f"""
    WITH complete AS (FROM requests WHERE unix_time IS NOT NULL AND category_id IS NOT NULL),
    readings AS (
        SELECT ip, utime_start, cnt AS event_cnt, 0 AS arrival_cnt,
               {sql.IS_SUSPECT} AS by_event, false AS by_arrival
        FROM {sql.metrics()}
        UNION ALL
        SELECT ip, utime_start, 0, cnt, false, {sql.IS_ARRIVAL_SUSPECT}
        FROM {sql.metrics("complete", sql.ARRIVAL_TIME)})
    SELECT ip, utime_start,
           CASE WHEN bool_or(by_event) AND bool_or(by_arrival) THEN 'both'
                WHEN bool_or(by_event) THEN 'event_only' ELSE 'arrival_only' END AS verdict,
           max(event_cnt) AS event_cnt, max(arrival_cnt) AS arrival_cnt
    FROM readings GROUP BY ip, utime_start HAVING bool_or(by_event OR by_arrival)"""


def all_feeds_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the table, log file and broker feeds to detect bots that split traffic across them."""
    return comparisons.pool_feeds(
        {
            "table": read_table(spark, data_dir, "requests"),
            "files": decode_lines(read_table(spark, data_dir, "log_lines")),
            "broker": decode_records(read_table(spark, data_dir, "topic_records")),
        }
    )


ALL_FEEDS_SUSPECTS_SQL = f"""
    WITH pool AS MATERIALIZED (
        SELECT 1 AS feed, ip, unix_time, type, category_id FROM requests
        UNION ALL SELECT 2, ip, unix_time, type, category_id FROM {sql.LOG_REQUESTS}
        UNION ALL SELECT 3, ip, unix_time, type, category_id FROM {sql.TOPIC_REQUESTS}),
    alone AS (
        SELECT ip, utime_start, count(*)::INT AS feeds, bool_or({sql.IS_SUSPECT}) AS flagged
        FROM {sql.metrics("pool", key="feed, ip")} GROUP BY ALL)
    SELECT s.ip, s.utime_start, cnt, feeds, NOT flagged AS pooled_only
    FROM {sql.suspects("pool")} s
    JOIN alone a ON s.ip IS NOT DISTINCT FROM a.ip AND s.utime_start = a.utime_start"""
