"""Check that replaying larger deliveries increases task count rather than task size."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from botwatch.storage.tables import UpsertTable
from botwatch.streaming import verdicts
from botwatch.streaming.flagging import EnforcementJob
from botwatch.streaming.replay import Feed, replay
from botwatch.streaming.totals import WindowTotalsJob
from tests.support import T0, at, make_burst, make_df, collect_sorted


@pytest.fixture
def feed(spark, monkeypatch):
    """Return a feed of one 60-request delivery, with thresholds set so it counts as large."""
    monkeypatch.setattr("botwatch.streaming.replay._FILES_PER_CORE", 60)
    monkeypatch.setattr("botwatch.streaming.replay._LEAST_ROWS_PER_FILE", 2)
    monkeypatch.setattr("botwatch.streaming.job._ROWS_PER_READ", 2)
    monkeypatch.setattr("botwatch.streaming.job._ROWS_PER_PARTITION", 6)
    return Feed(make_df(spark, make_burst("bot", T0)).coalesce(1), F.lit(0))


def test_enforcement_splits_large_delivery_into_small_tasks(spark, feed, folders):
    rows_per_partition = Counter()

    class SpyEnforcementJob(EnforcementJob):
        def _handle(self, batch_df, batch_id):
            rows_per_partition.update(
                collect_sorted(
                    batch_df.filter("put_at IS NULL").select(F.spark_partition_id())
                )
            )
            super()._handle(batch_df, batch_id)

    puts_feed = Feed(
        make_df(spark, [("bot", at(T0 + 20))], "ip string, put_at timestamp"), F.lit(0)
    )
    job = replay(
        SpyEnforcementJob(feed.stream(), puts_feed.stream(), **folders), puts_feed, feed
    )
    assert collect_sorted(job.minutes.read()) == [(T0, 20, 40, 1)]
    assert max(rows_per_partition.values()) <= 4


def get_state_partition_count(job, query_name):
    metadata_df = job.spark.read.format("state-metadata").load(
        f"{job.checkpoint}/{query_name}"
    )
    return metadata_df.first().numPartitions


def test_offender_job_keeps_scaled_partition_count_after_restart(spark, feed, folders):
    requests_df = make_df(
        spark, [*make_burst("bot", T0), *make_burst("bot", T0, 5, arrival=T0 + 100)]
    )
    feed = Feed(requests_df, (F.unix_seconds("arrived_at") >= T0 + 100).cast("int"))
    job = replay(verdicts.OffenderJob(feed.stream(), **folders), feed)
    assert collect_sorted(job.offenders.read(), "ip", "peak_cnt") == [("bot", 65)]
    assert get_state_partition_count(job, "offenders") == 10


def test_ranking_job_scales_partitions_without_changing_session_conf(
    spark, feed, folders
):
    job = replay(verdicts.RankingJob(feed.stream(), **folders), feed)
    assert collect_sorted(job.ranking.read(), "rank_no", "utime_start") == [
        (1, T0),
        (2, T0 - 60),
    ]
    assert get_state_partition_count(job, "ranking") == 10
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_totals_job_scales_partitions(feed, folders):
    job = replay(WindowTotalsJob(feed.stream(), **folders), feed)
    assert collect_sorted(job.totals.read()) == [
        (T0 - 60, 60, 45, 15, 1, 1),
        (T0, 60, 45, 15, 1, 1),
    ]
    assert get_state_partition_count(job, "totals") == 10


def test_window_update_job_scales_partitions(feed, folders):
    job = replay(verdicts.WindowUpdateJob(feed.stream(), **folders), feed)
    assert collect_sorted(job.metrics.read(), "utime_start", "cnt") == [
        (T0 - 60, 60),
        (T0, 60),
    ]
    assert get_state_partition_count(job, "metrics") == 10


def test_upsert_merge_partitions_scale_with_table_size(spark, tmp_path):
    num_keys = 4 * spark.sparkContext.defaultParallelism
    table = UpsertTable(spark, str(tmp_path), "id bigint, value int", ["id"])
    for batch_id in range(2):
        table.upsert(
            spark.range(num_keys).withColumn("value", F.lit(batch_id)), batch_id
        )
    merged_df = table.read(task_rows=4)
    assert collect_sorted(merged_df) == [(key, 1, 2) for key in range(num_keys)]
    assert merged_df.rdd.getNumPartitions() == num_keys // 2


@pytest.fixture
def long_feed(spark, monkeypatch):
    """Return a feed of three 20-request deliveries that count as large only in total."""
    monkeypatch.setattr("botwatch.streaming.job._ROWS_PER_PARTITION", 6)
    return Feed(make_df(spark, make_burst("bot", T0)), F.col("unix_time") % 3)


def test_offender_job_scales_state_partitions_with_total_feed_size(long_feed, folders):
    job = replay(verdicts.OffenderJob(long_feed.stream(), **folders), long_feed)
    assert collect_sorted(job.offenders.read(), "ip", "peak_cnt") == [("bot", 60)]
    assert (long_feed.batch_rows, get_state_partition_count(job, "offenders")) == (
        20,
        10,
    )


def test_ranking_job_scales_state_partitions_with_total_feed_size(long_feed, folders):
    job = replay(verdicts.RankingJob(long_feed.stream(), **folders), long_feed)
    assert collect_sorted(job.ranking.read(), "rank_no", "utime_start") == [
        (1, T0),
        (2, T0 - 60),
    ]
    assert get_state_partition_count(job, "ranking") == 10


def test_totals_job_scales_state_partitions_with_total_feed_size(long_feed, folders):
    job = replay(WindowTotalsJob(long_feed.stream(), **folders), long_feed)
    assert collect_sorted(job.totals.read()) == [
        (T0 - 60, 60, 45, 15, 1, 1),
        (T0, 60, 45, 15, 1, 1),
    ]
    assert get_state_partition_count(job, "totals") == 10
