"""Botnet graph analysis and machine learning plans that complement rule-based detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botwatch.models import anomalies, classifier, clusters, paths, suspicion
from botwatch.operators import botnets
from botwatch.plans import sql_parts as sql
from botwatch.sources.tables import read_table
from botwatch.storage.folders import new_folder
from botwatch.storage.tables import publish


def similar_bot_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair flagged IPs that may share an operator, by Jaccard similarity of their categories."""
    return botnets.find_similar_bots(read_table(spark, data_dir, "requests"))


SIMILAR_BOT_PAIRS_SQL = f"""
    WITH targets AS MATERIALIZED (
        SELECT *, count(*) OVER (PARTITION BY ip) AS size
        FROM (SELECT DISTINCT ip, category_id FROM {sql.REQUESTS_WITH_IP_AND_TIME}
              WHERE category_id IS NOT NULL AND ip IN (SELECT ip FROM {sql.suspects()})))
    SELECT a.ip AS ip_a, b.ip AS ip_b, count(*) AS shared,
           shared / (a.size + b.size - shared) AS jaccard
    FROM targets a JOIN targets b ON a.category_id = b.category_id AND a.ip < b.ip
    GROUP BY a.ip, b.ip, a.size, b.size HAVING jaccard >= 0.5"""


def bot_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group similar flagged IPs into connected components so a botnet can be handled as a unit."""
    return botnets.find_bot_rings(read_table(spark, data_dir, "requests"))


BOT_RINGS_SQL = f"""
    WITH RECURSIVE pairs AS MATERIALIZED ({SIMILAR_BOT_PAIRS_SQL}),
    links AS (SELECT ip_a, ip_b FROM pairs UNION ALL SELECT ip_b, ip_a FROM pairs),
    reach AS (
        SELECT DISTINCT ip, ip AS member FROM {sql.suspects(sql.REQUESTS_WITH_IP_AND_TIME)}
        UNION
        SELECT ip, ip_b FROM reach JOIN links ON member = ip_a)
    SELECT ip, min(member) AS ring_ip, count(*) AS ring_size FROM reach GROUP BY ip"""


def suspicion_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate scores from labelled bots through shared categories to find related slow bots."""
    known_bots = read_table(spark, data_dir, "ip_labels").filter(
        F.col("is_bot") & ~F.col("holdout")
    )
    return suspicion.propagate_suspicion(
        read_table(spark, data_dir, "requests"), known_bots
    )


_PROPAGATION_STEP_SQL = """
    scores_{after} AS MATERIALIZED (
        SELECT ip, known_bot, (known_bot::INT + avg(category_score)) / 2 AS score
        FROM links JOIN (
            SELECT category_id, avg(score) AS category_score
            FROM links JOIN scores_{before} USING (ip) GROUP BY category_id) USING (category_id)
        GROUP BY ip, known_bot)"""

SUSPICION_SPREAD_SQL = f"""
    WITH links AS MATERIALIZED (
        SELECT DISTINCT ip, category_id,
               ip IN (SELECT ip FROM ip_labels WHERE is_bot AND NOT holdout) AS known_bot
        FROM requests WHERE ip IS NOT NULL AND category_id IS NOT NULL),
    scores_0 AS (SELECT DISTINCT ip, known_bot::DOUBLE AS score FROM links),
    {",".join(_PROPAGATION_STEP_SQL.format(before=step, after=step + 1) for step in range(10))}
    SELECT * FROM scores_10"""


def bot_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a classifier on the labelled IPs' behaviour and predict each IP's bot probability."""
    requests, labels = (
        read_table(spark, data_dir, name) for name in ("requests", "ip_labels")
    )
    return classifier.classify(
        requests, labels, output or new_folder(spark, "classifier")
    )


def behaviour_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign IPs to eight clusters by volume, category count and click share; write their means."""
    clustered = clusters.cluster_ips(read_table(spark, data_dir, "requests"))
    publish(
        clusters.describe_clusters(clustered), output or new_folder(spark, "clusters")
    )
    return clustered.select("ip", "request_cnt", "uniq_cnt", "clicks", "cluster_no")


def category_path_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit category transition probabilities and score each IP by mean negative log-likelihood."""
    requests = read_table(spark, data_dir, "requests")
    return paths.score_paths(requests, output or new_folder(spark, "moves"))


CATEGORY_PATH_SCORES_SQL = f"""
    WITH visits AS (FROM {sql.REQUESTS_WITH_IP_AND_TIME} WHERE category_id IS NOT NULL),
    steps AS (
        SELECT ip, category_id AS b, lag(category_id) OVER (
            PARTITION BY ip ORDER BY unix_time, arrived_at, category_id) AS a
        FROM visits QUALIFY a IS NOT NULL)
    SELECT ip, count(*) AS moves, avg(-ln(probability)) AS surprise
    FROM (SELECT ip, (count(*) OVER (PARTITION BY a, b) + 1) / (count(*) OVER (PARTITION BY a)
                         + (SELECT count(DISTINCT category_id) FROM visits)) AS probability
          FROM steps)
    GROUP BY ip"""


def window_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all IP windows by anomaly score to find unknown bot types."""
    return anomalies.score_windows(read_table(spark, data_dir, "requests"))
