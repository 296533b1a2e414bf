"""Detection of coordinated bots by the similarity of their target categories."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botwatch.operators.detection import (
    drop_missing_ip,
    suspect_windows,
    drop_missing_event_time,
)
from botwatch.operators.joins import salted_join
from botwatch.operators.similarity import (
    build_frequency_ordered_sets,
    find_similar_groups,
    find_similar_pairs,
)
from botwatch.rules import EVENT_TIME_RULE, Rule
from botwatch.storage.folders import materialize


def find_similar_bots(requests: DataFrame, rule: Rule = EVENT_TIME_RULE) -> DataFrame:
    """Return all pairs of suspect IPs whose categories have a Jaccard similarity of 0.5 or more."""
    return find_similar_pairs(
        _get_target_categories(requests, rule)
    ).withColumnsRenamed({"a": "ip_a", "b": "ip_b"})


def find_bot_rings(requests: DataFrame, rule: Rule = EVENT_TIME_RULE) -> DataFrame:
    """Assign each suspect IP to a ring: its connected component of `find_similar_bots` pairs."""
    members = materialize(
        find_similar_groups(_get_target_categories(requests, rule)), "ring-members"
    )
    rings = members.groupBy("component").agg(
        F.min("id").alias("ring_ip"), F.count("*").alias("ring_size")
    )
    joined = salted_join(members, rings, "component", "ring_size", by=["id"])
    return joined.select(F.col("id").alias("ip"), "ring_ip", "ring_size")


def _get_target_categories(requests: DataFrame, rule: Rule) -> DataFrame:
    valid_requests = drop_missing_event_time(drop_missing_ip(requests))
    bots = materialize(
        suspect_windows(valid_requests, rule).select("ip").distinct(), "bots"
    )
    # Spark pushes the semi join below `distinct` if `bots` is small enough to broadcast. Otherwise
    # deduplication runs first, so a hot IP reaches the join with only one row per category.
    visits = (
        valid_requests.select("ip", "category_id").distinct().join(bots, "ip", "semi")
    )
    return build_frequency_ordered_sets(visits.toDF("id", "item"))
