"""Tests for the physical plan properties that scalability depends on."""

import io
import re
from contextlib import redirect_stdout

import pytest

from botwatch import find_bots
from botwatch.models import paths
from botwatch.operators.flag_journal import summarize_blocked_traffic
from botwatch.operators.ordering import count_neighbours
from botwatch.operators.traffic import mark_bot_requests
from botwatch.plans import activity, detection, estimates, ingest, tuning
from botwatch.schemas import TABLE_SCHEMAS
from botwatch.sources.tables import read_table
from tests.support import T0, at, make_burst, make_df, collect_sorted, make_request

LAZY_PLANS = [
    detection.detect_bots,
    detection.detect_bots_by_arrival,
    detection.ip_window_metrics,
    detection.subnet_suspects,
    detection.rolling_window_suspects,
    detection.event_vs_arrival_verdicts,
    detection.all_feeds_suspects,
    activity.window_activity_lists,
    activity.ip_activity_span,
    activity.top_ips_per_window,
    activity.request_cadence,
    tuning.near_miss_ips,
    estimates.approx_detect_bots,
    estimates.approx_heavy_ips,
]
ROW_WISE_PLANS = [
    ingest.decode_log_lines,
    ingest.decode_topic_values,
    activity.sql_list_ratio,
    activity.sql_list_unique_count,
]

# Make Spark plan a few kilobytes of test data as it would plan gigabytes on a cluster.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
}


@pytest.fixture
def flooded_log(spark):
    """Yield a log skewed towards one IP and minute, with automatic broadcast joins disabled."""
    for key, value in LARGE_DATA_CONF.items():
        spark.conf.set(key, value)
    human_requests = [make_request(f"person {i}", T0) for i in range(40)]
    yield make_df(spark, make_burst("flood", T0, 40_000) + human_requests).repartition(
        4
    )
    for key in LARGE_DATA_CONF:
        spark.conf.unset(key)


def get_query_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


@pytest.mark.parametrize("plan", LAZY_PLANS)
def test_partial_aggregation_runs_in_jvm_before_shuffle(spark, sample_dir, plan):
    query_plan = get_query_plan(plan(spark, sample_dir))
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", query_plan)
    scan_stages = [
        stage for stage in query_plan.split("Exchange ") if "FileScan" in stage
    ]
    assert scan_stages
    assert all("partial_" in stage.partition("FileScan")[0] for stage in scan_stages)


@pytest.mark.parametrize("plan", ROW_WISE_PLANS)
def test_row_wise_plans_avoid_python_udfs_and_shuffles(spark, sample_dir, plan):
    assert not re.search("Python|Exchange", get_query_plan(plan(spark, sample_dir)))


def test_detection_uses_column_pruning_and_predicate_pushdown(spark, sample_dir):
    query_plan = get_query_plan(
        detection.detect_bots(spark, sample_dir).filter("ip = 'wanted'")
    )
    assert re.findall(r"ReadSchema: struct<(.*)>", query_plan) == [
        "ip:string,unix_time:bigint,type:string,category_id:int",
        *2 * ["ip:string,unix_time:bigint"],
    ]
    assert "EqualTo(ip,wanted)" in query_plan


def test_panes_are_shuffled_once_and_joined_to_bursts_without_reshuffle(
    spark, sample_dir
):
    suspects_df = find_bots(read_table(spark, sample_dir, "requests"))
    plan_above_scan = get_query_plan(suspects_df).partition("FileScan")[0]
    assert (
        plan_above_scan.partition("ShuffledHashJoin")[2].count(
            "Exchange hashpartitioning"
        )
        == 1
    )
    suspects_df.collect()
    assert (
        get_query_plan(suspects_df)
        .partition("\n+- == Initial Plan")[0]
        .count("FileScan")
        == 2
    )


def test_top_ips_uses_partial_window_group_limit(spark, sample_dir):
    query_plan = get_query_plan(activity.top_ips_per_window(spark, sample_dir))
    assert re.search("WindowGroupLimit.*Partial", query_plan)


def test_mark_bot_requests_uses_skew_join(flooded_log):
    counts_df = mark_bot_requests(flooded_log).groupBy("is_bot").count()
    assert dict(counts_df.collect()) == {True: 40_000, False: 40}
    assert "skew=true" in get_query_plan(counts_df)


def test_summarize_blocked_traffic_uses_skew_join(spark, flooded_log):
    puts_df = make_df(spark, [("flood", 0, at(T0 + 30))], TABLE_SCHEMAS["flag_puts"])
    blocked_df = summarize_blocked_traffic(puts_df, flooded_log)
    assert blocked_df.collect() == [("flood", 40_000, 20_000, 20_000, 0)]
    assert "skew=true" in get_query_plan(blocked_df)


def test_score_paths_scales_shuffle_partitions_with_log_size(
    spark, tmp_path, monkeypatch
):
    conf_key = "spark.sql.shuffle.partitions"
    partition_counts = []

    def spy_count_neighbours(*args):
        partition_counts.append(int(spark.conf.get(conf_key)))
        return count_neighbours(*args)

    monkeypatch.setattr(paths, "count_neighbours", spy_count_neighbours)
    requests_df = make_df(
        spark, [make_request("walker", T0 + step, category=1) for step in range(3)]
    )
    null_ip_df = spark.range(5_000_000).toDF("unix_time")
    log_df = requests_df.unionByName(null_ip_df, allowMissingColumns=True)
    original_partitions = spark.conf.get(conf_key)
    assert collect_sorted(paths.score_paths(log_df, str(tmp_path / "moves"))) == [
        ("walker", 2, 0.0)
    ]
    assert (partition_counts, spark.conf.get(conf_key)) == ([20], original_partitions)
