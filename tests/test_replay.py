"""Tests for partitioning an archive into deliveries for stream replay."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from botwatch.streaming import replay
from tests.support import collect_sorted


@pytest.fixture
def staged(spark, tmp_path, monkeypatch):
    """Return a function that stages a feed and reads it back with the `delivery` column."""
    monkeypatch.setattr(replay, "new_folder", lambda *_: str(tmp_path))

    def stage_feed(archive_df, delivery_col):
        replay.Feed(archive_df, delivery_col)
        return spark.read.parquet(str(next(tmp_path.glob("*/staged"))))

    return stage_feed


def test_staging_writes_without_buffering_entire_partition(spark, tmp_path, staged):
    @F.arrow_udf("string")
    def has_write_started(ids: pa.Array) -> pa.Array:
        """Report whether output files exist, padded to limit read-ahead via the socket buffer."""
        return pa.repeat(str(any(tmp_path.rglob("*.parquet"))).ljust(100), len(ids))

    write_started = has_write_started("id").cast("boolean")
    archive_df = spark.range(0, 600_000, 1, 1).withColumn("begun", write_started)
    assert collect_sorted(
        staged(archive_df, F.col("id") % 3).agg(F.count("*"), F.max("begun"))
    ) == [(600_000, True)]


def test_staging_preserves_rows_when_deliveries_exceed_open_file_limit(spark, staged):
    assert collect_sorted(staged(spark.range(0, 200, 1, 1), F.col("id") % 40)) == [
        (row_id, row_id % 40) for row_id in range(200)
    ]
