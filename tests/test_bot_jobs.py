"""The jobs that lead from a raw feed to the flag table."""

from datetime import timedelta

import pytest

from botwatch.plans.jobs import live_flagging_job
from botwatch.schemas import TABLE_SCHEMAS
from botwatch.sources.logs import decode_lines, read_log_folder
from botwatch.sources.topics import decode_records
from botwatch.streaming.arrival import ArrivalBotJob, ArrivalReportJob
from botwatch.streaming.change_feed import FlagChangeFeedJob
from botwatch.streaming.clock import with_heartbeat
from botwatch.streaming.event_time import BotJob, LiveBotJob, SuspectJob
from tests.support import (
    T0,
    ParquetStreamSource,
    make_topic_records,
    at,
    make_burst,
    run_available_input,
    simulate_crash_before_commit,
    collect_sorted,
    make_request,
)


@pytest.fixture
def broker(spark, tmp_path):
    return ParquetStreamSource(
        spark, tmp_path / "broker", TABLE_SCHEMAS["topic_records"]
    )


def read_quarantine(spark, folders, column):
    return collect_sorted(spark.read.parquet(f"{folders['output']}/quarantine"), column)


def test_the_file_job_counts_each_file_once_across_restarts_and_crashes(
    spark, tmp_path, folders
):
    logs = tmp_path / "logs"
    logs.mkdir()

    def land(name, requests):
        (logs / name).write_text(
            "[" + ",\n".join(row.as_json() for row in requests) + "]"
        )

    def run():
        lines = read_log_folder(spark, str(logs), streaming=True)
        return run_available_input(BotJob(decode_lines(lines), **folders))

    requests = make_burst("bot", T0) + make_burst(None, T0)
    land("first.json", requests[::2])
    # Deliberately broken, made up for the test.
    (logs / "cut.json").write_text('{"ip": "a line cut off for the test')
    assert collect_sorted(run().suspects()) == []

    land("second.json", requests[1::2])
    [flag] = collect_sorted(
        run().flags.read(), "ip", "utime_end", "created_at", "expires_at"
    )
    assert flag[:2] == ("bot", T0 + 120)
    assert flag[3] - flag[2] == timedelta(seconds=90)

    simulate_crash_before_commit(folders)
    land("late views.json", make_burst("bot", T0 + 60, 30, types=["view"]))
    job = run()
    assert collect_sorted(job.suspects(), "ip", "utime_start", "cnt") == [
        (None, T0 - 60, 60),
        (None, T0, 60),
        ("bot", T0 - 60, 60),
    ]
    assert collect_sorted(job.flags.read().drop("entries")) == [flag]
    assert collect_sorted(job.lines.read()) == [
        (f"{start}, {start + 120}, {ip}, 60, 20, 3.000000",)
        for start in (T0 - 60, T0)
        for ip in ("bot", "null")
    ]
    assert read_quarantine(spark, folders, "line") == [
        ('{"ip": "a line cut off for the test',)
    ]


def test_a_fast_clock_in_a_log_does_not_close_the_windows_of_others(
    spark, tmp_path, folders
):
    logs = tmp_path / "logs"
    logs.mkdir()
    lines = read_log_folder(spark, str(logs), streaming=True)
    job = SuspectJob(decode_lines(lines), watermark_seconds=300, **folders)
    for requests in (
        [make_request("fast", 100 * T0, arrival=T0)],
        make_burst("bot", 1_200),
    ):
        (logs / f"{requests[0].ip}.json").write_text(
            "\n".join(row.as_json() for row in requests)
        )
        run_available_input(job)
    assert collect_sorted(job.suspects(), "ip", "utime_start") == [
        ("bot", 1_140),
        ("bot", 1_200),
    ]
    assert read_quarantine(spark, folders, "line") == [
        (make_request("fast", 100 * T0, arrival=T0).as_json(),)
    ]


def test_one_reading_of_the_source_feeds_detection_and_quarantine(broker, folders):
    job = LiveBotJob(decode_records(broker.stream), **folders)
    for time in (T0 + 10_000, T0):
        # Broken records, made up for the test. The later ones are behind the watermark.
        broker.put(
            [
                *make_topic_records([make_request("person", time)]),
                *[("hits", 1, 0, at(T0), b"broken")] * 2,
            ]
        )
        with job.running(None) as (query,):
            query.awaitTermination()
            assert sum(progress.numInputRows for progress in query.recentProgress) == 3
    assert collect_sorted(job.quarantine.read(), "msg_value") == [(b"broken",)] * 4


def test_the_live_job_prints_suspects_and_lets_flags_lapse(broker, folders):
    printed, now = [], at(T0 + 60)
    records = decode_records(broker.stream)
    job = LiveBotJob(records, clock=lambda: now, echo=printed.append, **folders)
    broker.put(
        make_topic_records(
            [
                *make_burst("first", T0),
                make_request("fast clock", T0 + 10**6, arrival=T0),
            ]
        )
    )
    run_available_input(job)
    assert printed == [
        f"{T0 - age}, {T0 - age + 120}, first, 60, 20, 3.000000" for age in (0, 60)
    ]
    assert collect_sorted(job.flags.live(now + timedelta(seconds=89)), "ip") == [
        ("first",)
    ]

    now += timedelta(seconds=90)
    assert collect_sorted(job.flags.live(now)) == collect_sorted(job.flags.live()) == []

    broker.put(
        make_topic_records(
            make_burst("second", T0 + 60)
            + make_burst("too late", T0 - 900, arrival=T0 + 60)
        )
    )
    assert collect_sorted(run_available_input(job).flags.read(), "ip") == [("second",)]


def test_the_rehearsal_shows_the_first_triggers_flags_lapse(spark, sample_dir):
    states = sorted(
        set(
            collect_sorted(live_flagging_job(spark, sample_dir), "created_at", "lapsed")
        )
    )
    assert [lapsed for _, lapsed in states] == [True, False, False]


def test_the_arrival_job_needs_no_later_record_to_flag_a_bot(spark, broker, folders):
    printed = []

    def run():
        records = decode_records(broker.stream)
        return run_available_input(
            ArrivalBotJob(records, shown=1, echo=printed.append, **folders)
        )

    busy = make_burst("busy", 5_000, 80, arrival=T0)
    slow = make_burst("slow", 0, 59, arrival=T0)
    broker.put(
        [
            *make_topic_records(busy + slow[:50]),
            ("hits", 1, 0, at(T0), b'{"ip": "no time"}'),
        ]
    )
    assert collect_sorted(run().suspects(), "ip", "utime_end") == [
        ("busy", T0 + 60),
        ("busy", T0 + 120),
    ]

    broker.put(make_topic_records(slow[50:]))
    job = run()
    assert job.suspects().count() == job.lines.read().count() == 4
    assert printed == 4 * ["5000,5059,busy,80,20,3.000000"]
    assert collect_sorted(job.flags.read(), "ip", "utime_end") == [
        ("busy", 5_059),
        ("slow", 58),
    ]
    assert read_quarantine(spark, folders, "msg_value") == [(b'{"ip": "no time"}',)]


SPLIT_BOT_REQUESTS = make_burst("split", T0)
WEB_REQUESTS = [*SPLIT_BOT_REQUESTS[::2], make_request("person", T0 + 3_600)]
APP_REQUESTS = [*SPLIT_BOT_REQUESTS[1::2], *make_burst("app", T0, 64)]


@pytest.mark.parametrize(
    "batches",
    [
        [WEB_REQUESTS + APP_REQUESTS],
        [WEB_REQUESTS, APP_REQUESTS],
        [WEB_REQUESTS + APP_REQUESTS[:20], APP_REQUESTS[20:]],
    ],
    ids=["one batch", "one topic per batch", "a lagging partition"],
)
def test_arrival_results_do_not_depend_on_batching(broker, tmp_path, batches):
    def run(job):
        places = {
            name: str(tmp_path / job.__name__ / name)
            for name in ("output", "checkpoint")
        }
        return run_available_input(job(decode_records(broker.stream), **places))

    for batch in batches:
        broker.put(make_topic_records(batch))
        bots = run(ArrivalBotJob)
        report = run(ArrivalReportJob)
    assert collect_sorted(bots.suspects(), "ip", "cnt") == 2 * [("app", 64)] + 2 * [
        ("split", 60)
    ]
    assert collect_sorted(report.report(), "request_cnt", "suspect_ips") == (
        2 * [(1, [])] + 2 * [(124, ["app", "split"])]
    )


def test_the_clock_alone_creates_and_expires_flags_across_restarts(
    spark, tmp_path, folders
):
    inbox = ParquetStreamSource(
        spark, tmp_path / "in", f"{TABLE_SCHEMAS['topic_records']}, now timestamp"
    )

    def run(second, requests=()):
        inbox.put(
            [
                (*record, at(T0 + second))
                for record in [*make_topic_records(requests), [None] * 5]
            ]
        )
        return run_available_input(
            FlagChangeFeedJob(decode_records(inbox.stream), **folders)
        )

    changes = [
        ("bot", T0 + 60, "created", T0 + 59),
        ("bot", T0 + 120, "updated", T0 + 500),
        ("bot", T0 + 150, "expired", T0 + 500),
    ]
    assert collect_sorted(run(59, make_burst("bot", T0)).changes.read()) == []
    assert collect_sorted(run(60).changes.read()) == changes[:1]
    simulate_crash_before_commit(folders)
    job = run(149, [make_request("bot", T0 + 500, "click", arrival=T0 + 30)])
    assert collect_sorted(job.changes.read()) == changes[:2]
    assert collect_sorted(job.quarantine.read(), "arrived_at") == [(at(T0 + 30),)]
    assert collect_sorted(run(150).changes.read()) == changes


def test_a_heartbeat_brings_the_present_to_a_quiet_topic(broker, folders):
    broker.put(make_topic_records(make_burst("bot", T0)))
    job = run_available_input(
        FlagChangeFeedJob(with_heartbeat(decode_records(broker.stream)), **folders)
    )
    assert collect_sorted(job.changes.read(), "change") == [("created",), ("expired",)]


def test_a_repeated_batch_changes_neither_report_nor_flags(broker, folders):
    printed = []
    job = ArrivalReportJob(
        decode_records(broker.stream), echo=printed.append, **folders
    )
    bots = (
        make_burst("b", T0)
        + make_burst("a", T0)
        + make_burst("c", T0, 64)
        + make_burst(None, T0)
    )
    broker.put(make_topic_records(bots))
    run_available_input(job)
    report = collect_sorted(job.report())
    flags = collect_sorted(job.flags.read())
    assert report == [
        (T0 + 60, "2025-10-26 00:01:00.000", 244, ["c", "a", "b"]),
        (T0 + 120, "2025-10-26 00:02:00.000", 244, ["c", "a", "b"]),
    ]
    assert printed == [f"{label}: 244 requests" for _, label, *_ in report]
    assert [flag[:2] for flag in flags] == [(ip, T0 + 59) for ip in "abc"]

    simulate_crash_before_commit(folders)
    run_available_input(job)
    assert (collect_sorted(job.report()), collect_sorted(job.flags.read())) == (
        report,
        flags,
    )
