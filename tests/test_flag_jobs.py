"""Test the jobs that populate the flag table from suspect lines and enforce flags on requests."""

import pyarrow.parquet as pq
import pytest

from botwatch.schemas import TABLE_SCHEMAS
from botwatch.streaming.flagging import EnforcementJob, FlagSinkJob, SharedFlagStoreJob
from tests.support import (
    T0,
    ParquetStreamSource,
    at,
    run_available_input,
    simulate_crash_before_commit,
    collect_sorted,
    make_request,
)


@pytest.fixture
def requests(spark, tmp_path):
    return ParquetStreamSource(spark, tmp_path / "requests")


@pytest.fixture
def puts(spark, tmp_path):
    return ParquetStreamSource(spark, tmp_path / "puts", TABLE_SCHEMAS["flag_puts"])


def test_expiry_times_persist_across_restart_and_batch_replay(spark, tmp_path, folders):
    source = ParquetStreamSource(
        spark, tmp_path / "lines", "put_at timestamp, line string"
    )
    source.put(
        [
            (at(T0), "0, 500, a, 60, 16, NaN"),
            (at(T0), "0,500,b"),
            (at(T0), "start,end,ip"),
        ]
    )
    run_available_input(FlagSinkJob(source.stream, **folders))
    source.put([(at(T0 + 89), "0,400,a"), (at(T0 + 90), "0,400,b")])
    run_available_input(FlagSinkJob(source.stream, **folders))
    simulate_crash_before_commit(folders)
    job = run_available_input(FlagSinkJob(source.stream, **folders))

    assert collect_sorted(job.flags.read()) == [
        ("a", 500, at(T0), at(T0 + 90), 1),
        ("b", 400, at(T0 + 90), at(T0 + 180), 2),
    ]
    assert collect_sorted(job.quarantine.read()) == [(at(T0), "start,end,ip")]


def test_enforcement_buffers_requests_while_put_stream_lags(requests, puts, folders):
    def run_job():
        return run_available_input(
            EnforcementJob(requests.stream, puts.stream, **folders)
        )

    requests.put([make_request("bot", T0 + second) for second in (29, 30, 30, 70)])
    requests.put([make_request(None, T0 + 30)])
    assert collect_sorted(run_job().minutes.read()) == []

    puts.put([("bot", 0, at(T0 + 30)), ("bot", 0, at(T0 + 65))])
    assert collect_sorted(run_job().minutes.read()) == [(T0, 2, 2, 1)]

    simulate_crash_before_commit(folders)
    requests.put([make_request("bot", T0 + 119), make_request("bot", T0 + 120)])
    job = run_job()
    job.finish()
    assert collect_sorted(job.minutes.read()) == [
        (T0, 2, 2, 1),
        (T0 + 60, 0, 2, 1),
        (T0 + 120, 1, 0, 0),
    ]
    assert collect_sorted(job.refused.read()) == [
        make_request("bot", T0 + second) for second in (30, 30, 70, 119)
    ]


def test_enforcement_progresses_while_put_stream_is_idle(requests, puts, folders):
    job = EnforcementJob(requests.stream, puts.stream, **folders)
    for batch in range(4):
        requests.put(
            [
                make_request("person", T0 + 120 * batch),
                make_request("person", T0 + 120 * batch + 60),
            ]
        )
        run_available_input(job)
    assert collect_sorted(job.minutes.read()) == [
        (T0 + 60 * minute, 1, 0, 0) for minute in range(4)
    ]
    job.finish()
    assert collect_sorted(job.minutes.read()) == [
        (T0 + 60 * minute, 1, 0, 0) for minute in range(8)
    ]


def test_external_reader_sees_exactly_the_active_flags(spark, tmp_path, folders):
    source = ParquetStreamSource(
        spark, tmp_path / "puts", f"{TABLE_SCHEMAS['flag_puts']}, now timestamp"
    )

    def run_and_read_flags(offset_seconds, *puts):
        source.put(
            [(*put, at(T0 + offset_seconds)) for put in [*puts, (None, None, None)]]
        )
        store = pq.read_table(
            run_available_input(SharedFlagStoreJob(source.stream, **folders)).flags.path
        )
        return sorted(zip(store["ip"].to_pylist(), store["utime_end"].to_pylist()))

    assert run_and_read_flags(30, ("a", 5, at(T0)), ("b", 5, at(T0 + 20))) == [
        ("a", 5),
        ("b", 5),
    ]
    simulate_crash_before_commit(folders)
    assert run_and_read_flags(90, ("a", 9, at(T0 + 80)), ("b", 7, at(T0 + 80))) == [
        ("b", 7)
    ]
    assert run_and_read_flags(110) == []
