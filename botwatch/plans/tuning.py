"""Tuning of the detector's thresholds, windows and watermark."""

from pyspark.sql import DataFrame, SparkSession

from botwatch.operators import lateness, tuning
from botwatch.operators.backtest import backtest
from botwatch.plans import sql_parts as sql
from botwatch.sources.tables import read_table

# Watermark delays to sweep, in seconds, and candidate thresholds for the grid search.
WATERMARK_DELAYS = [0, 60, 300, 900, 3600]
COUNT_CHOICES = [9, 19, 29, 44, 59, 89]
CATEGORY_CHOICES = [5, 10, 15, 20]
RATIO_CHOICES = [1.0, 1.5, 2.0, 2.5, 4.0]


def rule_set_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the windows and IPs that each rule set (thresholds, window and slide) would flag."""
    requests, rule_sets = (
        read_table(spark, data_dir, name) for name in ("requests", "rule_sets")
    )
    return backtest(requests, rule_sets)


RULE_SET_BACKTEST_SQL = f"""
    WITH rules AS (SELECT *, slide_sec BETWEEN 1 AND window_sec AS usable FROM rule_sets),
    copies AS (
        SELECT rule_id, ip, type, category_id,
               unnest(range({sql.floor_to("unix_time", "slide_sec")},
                            unix_time - window_sec, -slide_sec)) AS utime_start
        FROM requests JOIN (FROM rules WHERE usable) ON unix_time IS NOT NULL),
    totals AS (
        SELECT rule_id, count(*) AS windows, count(DISTINCT ip) AS ips, max(cnt) AS peak_cnt
        FROM (SELECT rule_id, ip, {sql.METRIC_AGGREGATES} FROM copies GROUP BY rule_id, ip, utime_start)
        JOIN rules USING (rule_id)
        WHERE cnt > count_over AND uniq_cnt > categories_over AND (views = 0 OR ratio > ratio_over)
        GROUP BY rule_id)
    SELECT rule_id, usable, CASE WHEN usable THEN coalesce(windows, 0) END AS suspect_windows,
           CASE WHEN usable THEN coalesce(ips, 0) END AS suspect_ips, peak_cnt
    FROM rules LEFT JOIN totals USING (rule_id)"""


def rule_sign_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each combination of the three signals to show which one drives detection."""
    return tuning.compute_signal_overlap(read_table(spark, data_dir, "requests"))


_SIGNALS_SQL = f"""(
    SELECT *, cnt > 59 AS rate_sign, uniq_cnt > 15 AS spread_sign,
           views = 0 OR clicks > 2.5 * views AS ratio_sign
    FROM {sql.metrics()})"""

RULE_SIGN_OVERLAP_SQL = f"""
    SELECT rate_sign, spread_sign, ratio_sign, count(cnt) AS ip_windows, count(DISTINCT ip) AS ips,
           coalesce(sum(cnt), 0)::BIGINT AS request_cnt
    FROM (SELECT n & 1 > 0 AS rate_sign, n & 2 > 0 AS spread_sign, n & 4 > 0 AS ratio_sign
          FROM range(8) combinations(n))
    LEFT JOIN {_SIGNALS_SQL} USING (rate_sign, spread_sign, ratio_sign) GROUP BY ALL"""


def near_miss_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return IPs that trigger two of three signals but are never flagged, suggesting evasion."""
    return tuning.find_near_misses(read_table(spark, data_dir, "requests"))


NEAR_MISS_IPS_SQL = f"""
    SELECT ip, count(*) FILTER (NOT rate_sign) AS lacking_rate,
           count(*) FILTER (NOT spread_sign) AS lacking_spread,
           count(*) FILTER (NOT ratio_sign) AS lacking_ratio,
           max(cnt) AS peak_cnt, max(utime_end) AS utime_end
    FROM {_SIGNALS_SQL} ANTI JOIN {sql.suspects()} USING (ip)
    WHERE ip IS NOT NULL AND rate_sign::INT + spread_sign::INT + ratio_sign::INT = 2 GROUP BY ip"""


def rule_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default rule's confusion matrix, precision and recall against manual labels."""
    requests, labels = (
        read_table(spark, data_dir, name) for name in ("requests", "ip_labels")
    )
    return tuning.evaluate_accuracy(requests, labels)


RULE_ACCURACY_SQL = f"""
    SELECT count(*) FILTER (flagged AND is_bot) AS true_pos,
           count(*) FILTER (flagged AND NOT is_bot) AS false_pos,
           count(*) FILTER (NOT flagged AND is_bot) AS false_neg,
           count(*) FILTER (NOT flagged AND NOT is_bot) AS true_neg,
           true_pos / nullif(true_pos + false_pos, 0) AS precision_score,
           true_pos / nullif(true_pos + false_neg, 0) AS recall_score
    FROM (SELECT is_bot, ip IN (SELECT ip FROM {sql.suspects(sql.REQUESTS_WITH_IP_AND_TIME)}) AS flagged
          FROM ip_labels)"""


def threshold_grid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute F1 for every threshold combination to assess sensitivity around the optimum."""
    requests, labels = (
        read_table(spark, data_dir, name) for name in ("requests", "ip_labels")
    )
    return tuning.score_thresholds(
        requests, labels, COUNT_CHOICES, CATEGORY_CHOICES, RATIO_CHOICES
    )


THRESHOLD_GRID_SCORES_SQL = f"""
    WITH settings AS (
        SELECT *, unnest({RATIO_CHOICES})::DOUBLE AS ratio_over
        FROM (SELECT *, unnest({CATEGORY_CHOICES}) AS categories_over
              FROM (SELECT unnest({COUNT_CHOICES}) AS count_over))),
    flagged AS (
        SELECT DISTINCT settings.*, ip FROM settings JOIN {sql.metrics()}
        ON cnt > count_over AND uniq_cnt > categories_over AND (views = 0 OR ratio > ratio_over)),
    decided AS (FROM ip_labels WHERE is_bot IS NOT NULL)
    SELECT count_over, categories_over, ratio_over,
           2 * count(*) FILTER (is_bot AND NOT holdout) / greatest(1, count(*) FILTER (NOT holdout)
               + (SELECT count(*) FROM decided WHERE is_bot AND NOT holdout)) AS train_f1,
           2 * count(*) FILTER (is_bot AND holdout) / greatest(1, count(*) FILTER (holdout)
               + (SELECT count(*) FROM decided WHERE is_bot AND holdout)) AS holdout_f1
    FROM settings LEFT JOIN (FROM flagged JOIN decided USING (ip))
        USING (count_over, categories_over, ratio_over)
    GROUP BY count_over, categories_over, ratio_over"""


def learn_rule_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the thresholds with the best training F1, along with their F1 on held-out IPs."""
    return tuning.select_best_thresholds(threshold_grid_scores(spark, data_dir))


BEST_THRESHOLDS_SQL = f"""{THRESHOLD_GRID_SCORES_SQL}
    ORDER BY train_f1 DESC, count_over DESC, categories_over DESC, ratio_over DESC LIMIT 1"""


def watermark_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests a stream would drop from one or both windows at each watermark delay."""
    drops = lateness.count_watermark_drops(
        read_table(spark, data_dir, "requests"), WATERMARK_DELAYS
    )
    return drops.withColumnsRenamed({"lost_some": "lost_one", "lost_all": "lost_both"})


WATERMARK_DELAY_SWEEP_SQL = f"""
    WITH plausible AS (
        SELECT unix_time, {sql.floor_to("unix_time", 60)} AS minute,
               {sql.floor_to(sql.ARRIVAL_TIME, 60)} AS batch
        FROM requests WHERE unix_time <= epoch(arrived_at) + 300),
    progress AS (
        SELECT batch, max(max(unix_time)) OVER (
            ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
        FROM plausible GROUP BY batch),
    losses AS (
        SELECT delay_seconds, coalesce((minute + 60 <= seen - delay_seconds)::INT
                                       + (minute + 120 <= seen - delay_seconds)::INT, 0) AS lost
        FROM (SELECT *, unnest({WATERMARK_DELAYS}) AS delay_seconds
              FROM plausible JOIN progress USING (batch)))
    SELECT delay_seconds, count(*) FILTER (lost = 0) AS lost_none,
           count(*) FILTER (lost = 1) AS lost_one, count(*) FILTER (lost = 2) AS lost_both
    FROM (SELECT unnest({WATERMARK_DELAYS}) AS delay_seconds) LEFT JOIN losses USING (delay_seconds)
    GROUP BY delay_seconds"""
