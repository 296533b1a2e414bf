"""Label propagation from known bots to other IPs through shared categories."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botwatch.storage.folders import materialize, scratch_tables


def propagate_suspicion(
    requests: DataFrame, known_bots: DataFrame, iterations: int = 10
) -> DataFrame:
    """Score every IP from 0 to 1 by its proximity to `known_bots` in the IP-category graph.

    An IP's prior is 1 if it is a known bot and 0 otherwise. Each iteration sets a category's score
    to the mean score of its IPs, then an IP's score to half its prior plus half the mean score of
    its categories. Scores are materialized between steps so Spark can use their size to choose the
    join strategy.
    """
    category_score = F.avg("score").alias("category_score")
    ip_score = ((F.col("prior") + F.avg("category_score")) / 2).alias("score")
    priors = known_bots.select("ip", F.lit(1.0).alias("prior")).distinct()
    edges = requests.select("ip", "category_id").dropna().distinct()
    with scratch_tables(requests.sparkSession, "suspicion") as checkpoint:
        edges = checkpoint(edges.join(priors, "ip", "left").fillna({"prior": 0.0}))
        scores = edges.select("ip", "prior", F.col("prior").alias("score")).distinct()
        for _ in range(iterations):
            scored_edges = edges.drop("prior").join(checkpoint(scores), "ip")
            categories = checkpoint(
                scored_edges.groupBy("category_id").agg(category_score)
            )
            scores = (
                edges.join(categories, "category_id")
                .groupBy("ip", "prior")
                .agg(ip_score)
            )
        known_bot = (F.col("prior") == 1).alias("known_bot")
        return materialize(scores.select("ip", known_bot, "score"), "scores")
