"""Test that raw feeds are ingested exactly once, with no data loss or duplicates."""

from datetime import date
from pathlib import Path

from botwatch.schemas import TABLE_SCHEMAS
from botwatch.sources.logs import read_log_folder
from botwatch.streaming.ingest import LogIngestJob, TopicIngestJob
from tests.support import (
    T0,
    ParquetStreamSource,
    make_topic_records,
    at,
    run_available_input,
    simulate_crash_before_commit,
    collect_sorted,
    make_request,
)

REQUESTS_AROUND_MIDNIGHT = [make_request("a", T0 - 1), make_request("b", T0)]


def list_date_partitions(job_dirs):
    return sorted(
        {path.name for path in Path(job_dirs["output"]).glob("requests/*/*_date=*")}
    )


def test_log_ingest_processes_each_line_exactly_once(spark, tmp_path, folders):
    (tmp_path / "logs").mkdir()
    # The last two lines are synthetic and intentionally invalid.
    lines = [
        "[",
        *(request.as_json() for request in REQUESTS_AROUND_MIDNIGHT),
        "{cut",
        '{"unix_time": -1}',
    ]
    (tmp_path / "logs" / "web.json").write_text("\n".join(lines))
    job = LogIngestJob(
        read_log_folder(spark, str(tmp_path / "logs"), streaming=True), **folders
    )
    run_available_input(job)
    simulate_crash_before_commit(folders)
    run_available_input(job)
    run_available_input(job)

    assert collect_sorted(job.ledger.read()) == [
        ("web.json", 5, 1, 1, 1, 2, T0 - 1, T0)
    ]
    assert collect_sorted(job.requests.read(), "ip", "event_date") == [
        ("a", date(2025, 10, 25)),
        ("b", date(2025, 10, 26)),
    ]
    assert list_date_partitions(folders) == [
        "event_date=2025-10-25",
        "event_date=2025-10-26",
    ]
    assert collect_sorted(job.quarantine.read()) == [
        ("web.json", '{"unix_time": -1}', "bad_time"),
        ("web.json", "{cut", "malformed"),
    ]


def test_topic_ingest_deduplicates_redelivered_records_across_batches(
    spark, tmp_path, folders
):
    broker = ParquetStreamSource(
        spark, tmp_path / "broker", TABLE_SCHEMAS["topic_records"]
    )
    initial_records = [
        *make_topic_records(REQUESTS_AROUND_MIDNIGHT, first_offset=10),
        ("hits", 0, 13, at(T0), None),
    ]
    same_payload_records = make_topic_records(
        REQUESTS_AROUND_MIDNIGHT[1:], first_offset=15
    )
    for batch in (
        initial_records + initial_records[:1],
        same_payload_records,
        initial_records[1:],
    ):
        broker.put(batch)
        run_available_input(TopicIngestJob(broker.stream, **folders))
    simulate_crash_before_commit(folders)
    job = run_available_input(TopicIngestJob(broker.stream, **folders))

    assert collect_sorted(job.account()) == [("hits", 0, 3, 1, 3, 10, 15, 2)]
    assert collect_sorted(job.requests.read(), "offset_no", "ip") == [
        (10, "a"),
        (11, "b"),
        (15, "b"),
    ]
    assert list_date_partitions(folders) == [
        "arrival_date=2025-10-25",
        "arrival_date=2025-10-26",
    ]
    assert collect_sorted(job.quarantine.read()) == initial_records[2:]
