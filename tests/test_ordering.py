import random
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from botwatch.operators.ordering import count_neighbours, with_rank
from tests.support import make_df, collect_sorted


@pytest.fixture(autouse=True)
def many_tasks(spark):
    """Disable AQE partition coalescing so that small shuffles still span multiple partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("size", [0, 3, 1_000])
def test_ranks_are_consecutive_across_partitions(spark, size):
    values = random.Random(7).sample(range(10_000), size)
    ranked_df = with_rank(make_df(spark, zip(values), "value int"), [F.desc("value")])
    assert collect_sorted(ranked_df) == list(enumerate(sorted(values, reverse=True), 1))


def test_consecutive_rows_per_key_are_paired_across_partitions(spark):
    choice = random.Random(8).choice
    events = [
        (choice("aaaaaabc"), choice(range(50)), choice(range(4))) for _ in range(1_000)
    ]
    events += 500 * [("a", 25, 2)] + [("alone", 0, 0)]
    expected = Counter(
        (before[0], before[2], after[2])
        for before, after in pairwise(sorted(events))
        if before[0] == after[0]
    )

    events_df = make_df(spark, events, "ip string, time int, page int")
    pairs_df = count_neighbours(events_df, "ip", ["time", "page"], "page")
    totals_df = pairs_df.groupBy("ip", "before", "after").sum("times")
    assert {row[:3]: row[3] for row in collect_sorted(totals_df)} == expected
