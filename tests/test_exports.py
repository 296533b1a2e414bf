"""Test the output of the batch plans and that reruns overwrite it."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from botwatch.functions.lines import COMPACT_SEPARATOR
from botwatch.operators import lateness
from botwatch.operators.detection import suspect_windows
from botwatch.plans import activity, detection, flags, traffic
from botwatch.sources.tables import read_table
from botwatch.storage.tables import SnapshotTable, publish
from tests import odd_tables
from tests.support import T0, at, collect_sorted


@pytest.fixture
def output(tmp_path):
    return tmp_path / "table"


@pytest.mark.parametrize(
    "plan", [activity.ip_minute_rollup, flags.flag_journal_compaction]
)
def test_rerun_overwrites_output(spark, odd_dir, output, plan):
    first_run_rows = collect_sorted(plan(spark, odd_dir, str(output)))
    assert collect_sorted(plan(spark, odd_dir, str(output))) == first_run_rows
    assert collect_sorted(spark.read.parquet(str(output))) == first_run_rows


def test_publish_preserves_existing_data_on_failure_or_wrong_path(spark, output):
    publish(spark.range(3), str(output))
    with pytest.raises(Exception, match="lost executor"):
        publish(
            spark.range(8).filter("id < 7 OR raise_error('lost executor')"), str(output)
        )
    with pytest.raises(FileExistsError, match="not a published table"):
        publish(spark.range(1), str(output.parent))
    assert sorted(pq.read_table(output)["id"].to_pylist()) == [0, 1, 2]


def test_clean_and_bot_partitions_contain_each_request_once_after_rerun(
    spark, odd_dir, output
):
    for _ in range(2):
        traffic.clean_traffic_export(spark, odd_dir, str(output))
    clean_rows = collect_sorted(spark.read.parquet(f"{output}/traffic=clean"))
    bot_rows = collect_sorted(spark.read.parquet(f"{output}/traffic=bot"))
    assert clean_rows and bot_rows
    assert Counter(clean_rows + bot_rows) == Counter(
        (*request, request.arrived_at.date()) for request in odd_tables.requests()
    )


def test_suspect_lines_are_written_once_as_plain_text(spark, odd_dir, output):
    for _ in range(2):
        lines_df = detection.export_suspect_lines(
            spark, odd_dir, str(output), COMPACT_SEPARATOR
        )
    written_lines = [
        line for part in output.rglob("*.txt") for line in part.read_text().splitlines()
    ]
    assert sorted(written_lines) == [
        line for (line,) in collect_sorted(lines_df, "line")
    ]
    assert f"{T0},{T0 + 120},null,60,20,3.000000" in written_lines


def test_late_data_backfill_matches_full_recompute(spark, odd_dir, tmp_path):
    requests_df = read_table(spark, odd_dir, "requests")
    corrections_df = traffic.late_backfill_corrections(spark, odd_dir, str(tmp_path))
    assert set(collect_sorted(corrections_df, "correction")) == {
        ("added",),
        ("updated",),
        ("withdrawn",),
    }

    table = SnapshotTable(spark, str(tmp_path), lateness.SUSPECT_TABLE_SCHEMA)
    expected = collect_sorted(suspect_windows(requests_df), *table.schema.names)
    assert collect_sorted(table.read()) == expected
    lateness.backfill(table, requests_df)
    assert collect_sorted(table.read()) == expected


def test_purge_uses_as_of_timestamp(spark, odd_dir):
    remaining_df = flags.flag_store_purge(spark, odd_dir, as_of=at(T0 + 179.75))
    assert collect_sorted(remaining_df, "ip", "seconds_left") == [("never seen", 0.25)]
