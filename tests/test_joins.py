"""Test joins and running totals on skewed keys."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from botwatch.operators.joins import salted_join, prefilter_by_keys
from botwatch.operators.ordering import with_running_total
from botwatch.storage.folders import session_settings
from tests.support import make_df, collect_sorted


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame with half its rows on one key; disable AQE and auto-broadcast to expose the skew."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, settings):
        key = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") > 9, F.col("id") % 500)
        yield spark.range(8_000).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_balances_partitions(skewed, how):
    counts_df = skewed.filter("key < 490").groupBy("key").count()
    joined_df = salted_join(skewed, counts_df, "key", "count", by=["id"], how=how)
    assert collect_sorted(joined_df) == collect_sorted(
        skewed.join(counts_df, "key", how)
    )
    assert (
        max(Counter(collect_sorted(joined_df.select(F.spark_partition_id()))).values())
        < 2_500
    )


def test_running_totals_accumulate_across_range_partitions(skewed):
    totals, expected = Counter(), []
    for row_id, key in collect_sorted(skewed):
        totals[key] += row_id
        expected.append((row_id, key, totals[key]))
    assert (
        collect_sorted(with_running_total(skewed, "total", "id", ["id"], per=["key"]))
        == expected
    )


def test_prefilter_keeps_matching_keys_including_null(spark, skewed):
    keys_df = make_df(spark, [(11,), (None,)], "key long")
    assert collect_sorted(prefilter_by_keys(skewed, keys_df, "key")) == collect_sorted(
        skewed.filter("key = 11 OR key IS NULL")
    )
