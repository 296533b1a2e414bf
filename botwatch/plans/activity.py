"""Client activity plans: rollups, activity lists and request timing."""

from pyspark.sql import DataFrame, SparkSession

from botwatch.functions.metrics import register_sql_functions
from botwatch.operators import activity
from botwatch.plans import sql_parts as sql
from botwatch.rules import Rule, Windows
from botwatch.sources.tables import read_table
from botwatch.storage.folders import new_folder
from botwatch.storage.tables import publish

# Slow bots evade the two-minute threshold, so match half that rate sustained over ten minutes.
SLOW_BOT_RULE = Rule(count_over=149, windows=Windows(600, 300))


def ip_minute_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store each ip's activity per minute, from which any window of whole minutes can be judged."""
    rollup = activity.minute_rollup(read_table(spark, data_dir, "requests"))
    return publish(rollup, output or new_folder(spark, "minute-rollup"))


IP_MINUTE_ROLLUP_SQL = f"""
    SELECT ip, {sql.floor_to("unix_time", 60)} AS utime_start, count(*) AS cnt,
           {sql.CLICKS} AS clicks, {sql.VIEWS} AS views,
           list_sort(list_distinct(list(category_id))) AS categories
    FROM requests WHERE unix_time IS NOT NULL GROUP BY ALL"""


def slow_bots_from_rollup(
    spark: SparkSession, data_dir: str, rule: Rule = SLOW_BOT_RULE
) -> DataFrame:
    """Detect slow bots in ten-minute windows using the stored minute rollup, not the raw log."""
    metrics = activity.rollup_metrics(ip_minute_rollup(spark, data_dir), rule.windows)
    suspects = metrics.filter(rule.matches())
    return suspects.select("ip", "utime_start", "utime_end", "cnt", "uniq_cnt", "ratio")


SLOW_BOTS_FROM_ROLLUP_SQL = f"""
    SELECT ip, utime_start, utime_end, cnt, uniq_cnt, ratio
    FROM {sql.metrics(slide=300)} WHERE {sql.IS_SUSPECT} AND cnt > 149"""


def window_activity_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the request types and categories per IP and window as supporting evidence."""
    return activity.activity_lists(read_table(spark, data_dir, "requests"))


WINDOW_ACTIVITY_LISTS_SQL = f"""
    SELECT ip, utime_start, count(*) AS cnt,
           list_sort(coalesce(list(type) FILTER (type IS NOT NULL), [])) AS types,
           list_sort(coalesce(list(category_id) FILTER (category_id IS NOT NULL), [])) AS categories
    FROM {sql.windowed()} GROUP BY ip, utime_start"""


def sql_list_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each visit's click-to-view ratio with the `list_ratio` SQL function."""
    register_sql_functions(spark)
    visits = read_table(spark, data_dir, "activity_lists")
    return visits.selectExpr("list_id", "list_ratio(types, 'click', 'view') AS ratio")


LIST_RATIO_SQL = """
    SELECT list_id,
           CASE WHEN types IS NULL THEN -1.0::DOUBLE WHEN views > 0 THEN clicks / views
                WHEN clicks > 0 THEN 'Infinity'::DOUBLE ELSE 'NaN'::DOUBLE END AS ratio
    FROM (SELECT *, len([t FOR t IN types IF lower(t) = 'click']) AS clicks,
                    len([t FOR t IN types IF lower(t) = 'view']) AS views
          FROM activity_lists)"""


def sql_list_unique_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each visit's distinct categories with the `list_unique_count` SQL function."""
    register_sql_functions(spark)
    visits = read_table(spark, data_dir, "activity_lists")
    return visits.selectExpr("list_id", "list_unique_count(categories) AS uniq_cnt")


LIST_UNIQUE_COUNT_SQL = """
    SELECT list_id, coalesce(list_unique(categories) + has_null::INT, 0)::INT AS uniq_cnt
    FROM (SELECT *, list_count(categories) < len(categories) AS has_null FROM activity_lists)"""


def ip_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each IP's first and last event times and its latest request."""
    return activity.activity_spans(read_table(spark, data_dir, "requests"))


IP_ACTIVITY_SPAN_SQL = """
    SELECT ip, count(*) OVER (PARTITION BY ip) AS cnt,
           min(unix_time) OVER (PARTITION BY ip) AS first_time,
           unix_time AS last_time, type AS last_type, category_id AS last_category_id
    FROM requests WHERE unix_time IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY ip ORDER BY
        unix_time DESC, arrived_at DESC, category_id DESC NULLS LAST, type DESC NULLS LAST)"""


def top_ips_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each arrival window's top ten IPs and total request count, for console display."""
    return activity.busiest_ips(read_table(spark, data_dir, "requests"))


TOP_IPS_PER_WINDOW_SQL = f"""
    SELECT utime_end AS batch_time, (row_number() OVER busiest_first)::INT AS rank_no,
           ip, cnt, sum(cnt) OVER (PARTITION BY utime_end)::BIGINT AS window_requests
    FROM {sql.metrics(time=sql.ARRIVAL_TIME)}
    WINDOW busiest_first AS (PARTITION BY utime_end ORDER BY cnt DESC, ip NULLS FIRST)
    QUALIFY rank_no <= 10"""


def request_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how regular each high-volume IP's request intervals are, to detect scheduled bots."""
    return activity.cadence(read_table(spark, data_dir, "requests"))


REQUEST_CADENCE_SQL = f"""
    WITH gaps AS (
        SELECT ip, unix_time - lag(unix_time) OVER (PARTITION BY ip ORDER BY unix_time) AS gap
        FROM {sql.REQUESTS_WITH_IP_AND_TIME} QUALIFY gap IS NOT NULL)
    SELECT ip, count(*) + 1 AS cnt, first(gap ORDER BY times DESC, gap) AS usual_gap,
           max(times) / count(*) AS usual_share,
           list_sort(list(gap))[(count(*) + 1) // 2] AS median_gap
    FROM (SELECT *, count(*) OVER (PARTITION BY ip, gap) AS times FROM gaps)
    GROUP BY ip HAVING cnt > 59"""
