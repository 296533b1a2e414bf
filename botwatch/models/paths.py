"""A Markov model of visitor transitions between categories."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botwatch.operators.joins import salted_join
from botwatch.operators.ordering import count_neighbours
from botwatch.storage.folders import bounded_tasks, materialize
from botwatch.storage.tables import publish


def score_paths(requests: DataFrame, model_path: str) -> DataFrame:
    """Count transitions, write the counts to `model_path`, and return each IP's mean `surprise`.

    A transition from a to b has probability (n(a, b) + 1) / (n(a) + K), where n counts transitions
    across all IPs and K is the number of categories. `surprise` is the surprisal, or negative log
    probability. Humans follow the site's links and score low, while a bot that iterates over a list
    of targets scores high.
    """
    visits = requests.dropna(subset=["ip", "unix_time", "category_id"])
    with bounded_tasks(requests.sparkSession, requests.count()):
        return materialize(_score_transitions(visits, model_path), "path-scores")


def _score_transitions(visits: DataFrame, model_path: str) -> DataFrame:
    order = ["unix_time", "arrived_at", "category_id"]
    transitions = count_neighbours(
        visits.select("ip", *order), "ip", order, "category_id"
    )
    model = publish(
        transitions.groupBy("before", "after").agg(F.sum("times").alias("moves")),
        model_path,
    )

    num_categories = visits.select("category_id").distinct().count()
    outgoing_counts = model.groupBy("before").agg(F.sum("moves").alias("departures"))
    surprisal = F.log(
        (F.col("departures") + num_categories) / (F.col("moves") + 1)
    ).alias("surprise")
    transition_key = F.struct("before", "after").alias("move")
    surprisals = salted_join(
        model, outgoing_counts, "before", "departures", by=["after"]
    )
    surprisals = surprisals.select(transition_key, "moves", surprisal)
    scored = salted_join(
        transitions.select("ip", transition_key, "times"),
        surprisals,
        "move",
        "moves",
        by=["ip"],
    )
    return scored.groupBy("ip").agg(
        F.sum("times").alias("moves"),
        (F.sum(F.col("times") * F.col("surprise")) / F.sum("times")).alias("surprise"),
    )
