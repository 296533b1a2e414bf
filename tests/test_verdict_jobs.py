"""Tests for streaming detection on typed requests: late data, duplicates, restarts and state."""

import re

import pytest

from botwatch import find_bots, window_metrics
from botwatch.storage.folders import session_settings
from botwatch.streaming import verdicts
from botwatch.streaming.alerts import EarlyAlertJob
from botwatch.streaming.totals import WindowTotalsJob
from botwatch.streaming.visits import SessionizationJob
from tests.support import (
    T0,
    ParquetStreamSource,
    at,
    make_burst,
    run_available_input,
    simulate_crash_before_commit,
    collect_sorted,
    make_request,
)


@pytest.fixture
def inbox(spark, tmp_path):
    return ParquetStreamSource(spark, tmp_path / "requests")


def read_state_windows(spark, folders, query_name):
    state_df = spark.read.format("statestore").load(
        f"{folders['checkpoint']}/{query_name}"
    )
    return collect_sorted(state_df, "key.ip", "key.utime_start")


def run_stream_batches(source, stream_df, mode, *batches):
    """Process the batches in order and return the memory sink table of all emitted rows."""
    query = (
        stream_df.writeStream.format("memory").queryName(mode).outputMode(mode).start()
    )
    try:
        for batch in batches:
            source.put(batch)
            # Wait twice: the first call can return on a directory listing that predates the write.
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        query.stop()
    return stream_df.sparkSession.table(mode)


@pytest.mark.parametrize(
    ("mode", "first_count", "newest_start"),
    [("complete", 3, T0 + 4_020), ("update", 2, T0 + 4_020), ("append", 2, T0 + 2_040)],
)
def test_output_mode_controls_handling_of_late_data_and_open_windows(
    spark, inbox, mode, first_count, newest_start
):
    metrics_df = window_metrics(inbox.stream, watermark_seconds=300)
    offsets = ([0, 1, 2_040], [4_020], [2])
    batches = [
        [make_request("a", T0 + offset) for offset in batch] for batch in offsets
    ]
    counts = dict(
        collect_sorted(
            run_stream_batches(inbox, metrics_df, mode, *batches), "utime_start", "cnt"
        )
    )
    assert counts[T0 - 60] == counts[T0] == first_count
    assert max(counts) == newest_start


@pytest.mark.parametrize(
    "dropped", [[], ["arrived_at"]], ids=["by arrival", "by batch time"]
)
def test_millisecond_timestamps_are_evaluated_without_dropping_later_bots(
    inbox, dropped
):
    batches = (
        make_burst("wild", 1_000 * T0, arrival=T0),
        [make_request("person", T0)],
        make_burst("bot", T0),
    )
    suspects_df = run_stream_batches(
        inbox, find_bots(inbox.stream.drop(*dropped)), "update", *batches
    )
    assert collect_sorted(suspects_df, "ip") == [
        ("bot",),
        ("bot",),
        ("wild",),
        ("wild",),
    ]


@pytest.mark.parametrize("delay", [10, 90])
@pytest.mark.parametrize(("early_by", "closed"), [(1, []), (0, [(T0 + 60,)])])
def test_window_closes_when_watermark_reaches_window_end(
    inbox, delay, early_by, closed
):
    batch = [*make_burst("bot", T0), make_request("person", T0 + 60 + delay - early_by)]
    suspects_df = run_stream_batches(
        inbox, find_bots(inbox.stream, watermark_seconds=delay), "append", batch
    )
    assert collect_sorted(suspects_df, "utime_end") == closed


@pytest.mark.parametrize("job", [EarlyAlertJob, verdicts.DeduplicatingSuspectJob])
def test_stateful_jobs_avoid_python_udfs(inbox, folders, capsys, job):
    inbox.put([make_request("person", T0)])
    with job(inbox.stream, **folders).running(None) as (query,):
        query.awaitTermination()
        query.explain()
    plan = capsys.readouterr().out
    assert "StateStoreSave" in plan and not re.search("Python|InPandas|InArrow", plan)


def test_late_request_merges_sessions_and_late_views_clear_verdict(inbox, folders):
    def run_job():
        return collect_sorted(
            run_available_input(SessionizationJob(inbox.stream, **folders)).visits()
        )

    inbox.put([*make_burst("a", T0), make_request("a", T0 + 1_859, category=99)])
    inbox.put([make_request("b", -(2**63), arrival=0)])
    unchanged_session = ("b", -(2**63), -(2**63), 1, 1, 0, 1, False)
    assert run_job() == [
        ("a", T0, T0 + 59, 60, 20, 45, 15, True),
        ("a", T0 + 1_859, T0 + 1_859, 1, 1, 0, 1, False),
        unchanged_session,
    ]
    simulate_crash_before_commit(folders)
    inbox.put(
        [
            make_request("a", T0 - 1_799),
            *[make_request("a", T0)] * 3,
            make_request("a", T0 + 60, category=None),
        ]
    )
    assert run_job() == [
        ("a", T0 - 1_799, T0 + 1_859, 66, 21, 45, 21, False),
        unchanged_session,
    ]


def test_final_verdict_is_written_once_and_window_state_is_evicted(
    spark, inbox, folders
):
    def run_job():
        job = run_available_input(verdicts.FinalVerdictJob(inbox.stream, **folders))
        return collect_sorted(job.verdicts(), "ip", "utime_end", "cnt")

    inbox.put([*make_burst("bot", T0), make_request("person", T0 + 360)])
    assert run_job() == [("bot", T0 + 60, 60)]

    simulate_crash_before_commit(folders)
    inbox.put(
        [
            make_request("bot", T0, "click", arrival=T0 + 400),
            make_request("person", T0 + 420),
        ]
    )
    assert run_job() == [("bot", T0 + 60, 60), ("bot", T0 + 120, 61)]
    assert {ip for ip, _ in read_state_windows(spark, folders, "verdicts")} == {
        "person"
    }


def test_only_changed_open_windows_are_upserted(spark, inbox, folders):
    job = verdicts.WindowUpdateJob(inbox.stream, **folders)
    conflicting_conf = {
        "spark.sql.streaming.statefulOperator.allowMultiple": "true",
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    }
    with session_settings(spark, conflicting_conf):
        inbox.put([make_request("a", T0), make_request("b", T0 + 360)])
        run_available_input(job)
        inbox.put([make_request("a", T0, "click", 2, arrival=T0 + 400)])
        run_available_input(job)
    simulate_crash_before_commit(folders)
    run_available_input(job)

    metrics = collect_sorted(
        job.metrics.read(), "ip", "utime_start", "cnt", "uniq_cnt", "versions"
    )
    assert metrics == [
        ("a", T0 - 60, 1, 1, 1),
        ("a", T0, 2, 2, 2),
        ("b", T0 + 300, 1, 1, 1),
        ("b", T0 + 360, 1, 1, 1),
    ]
    assert read_state_windows(spark, folders, "metrics") == [
        row[:2] for row in metrics[1:]
    ]


def test_offender_is_retained_when_later_views_clear_verdict(inbox, folders):
    inbox.put(make_burst("cleared", T0) + make_burst("persistent", T0))
    run_available_input(verdicts.OffenderJob(inbox.stream, **folders))

    simulate_crash_before_commit(folders)
    late_arrival = T0 + 3_600
    views = make_burst("cleared", T0, types=["view"], arrival=late_arrival)
    inbox.put(views + make_burst("persistent", T0 + 60, arrival=late_arrival))
    job = run_available_input(verdicts.OffenderJob(inbox.stream, **folders))
    assert collect_sorted(job.offenders.read()) == [
        ("cleared", T0 + 120, 60, T0),
        ("persistent", T0 + 180, 120, T0),
    ]


def test_ranking_drops_suspect_when_later_views_clear_verdict(inbox, folders):
    output_lines = []
    job = verdicts.RankingJob(
        inbox.stream, shown=1, echo=output_lines.append, **folders
    )
    inbox.put(make_burst("cleared", T0, 80) + make_burst("bot", T0))
    run_available_input(job)
    inbox.put(make_burst("cleared", T0, types=["view"]))
    run_available_input(job)
    assert collect_sorted(job.ranking.read(), "rank_no", "ip", "utime_start") == [
        (1, "bot", T0),
        (2, "bot", T0 - 60),
    ]
    assert [line.split(", ")[2] for line in output_lines] == ["cleared", "bot"]


def test_deduplicates_requests_redelivered_after_restart(inbox, folders):
    requests = make_burst(
        None, T0, categories=[None, *range(20)], types=["click", None]
    )
    inbox.put(3 * requests[:40])
    job = run_available_input(verdicts.DeduplicatingSuspectJob(inbox.stream, **folders))
    assert collect_sorted(job.suspects()) == []

    inbox.put(request._replace(arrived_at=at(T0 + 10**6)) for request in requests)
    job = run_available_input(verdicts.DeduplicatingSuspectJob(inbox.stream, **folders))
    assert collect_sorted(job.suspects(), "ip", "cnt") == 2 * [(None, 60)]

    fresh_folders = {name: f"{path}-2" for name, path in folders.items()}
    single_run_job = run_available_input(
        verdicts.DeduplicatingSuspectJob(inbox.stream, **fresh_folders)
    )
    assert collect_sorted(single_run_job.suspects()) == collect_sorted(job.suspects())


def test_deduplicates_without_per_request_state(spark, inbox, folders):
    requests = [
        make_request("a", T0 + offset, event_type, category)
        for offset in (0, 59, 60)
        for event_type in ("click", "Click", "CLICK", "view", " view", None)
        for category in (None, -(2**31), -1, 2**31 - 1, *range(13))
    ]
    for batch in (requests[::2], 2 * requests):
        inbox.put(batch)
        job = run_available_input(
            verdicts.DeduplicatingSuspectJob(inbox.stream, **folders)
        )
    assert collect_sorted(
        job.suspects(), "utime_start", "cnt", "clicks", "views", "uniq_cnt"
    ) == [
        (T0 - 60, 204, 102, 34, 16),
        (T0, 306, 153, 51, 16),
        (T0 + 60, 102, 51, 17, 16),
    ]
    metadata_df = spark.read.format("state-metadata").load(
        f"{folders['checkpoint']}/detection"
    )
    assert collect_sorted(metadata_df, "operatorName") == [("stateStoreSave",)]
    assert len(read_state_windows(spark, folders, "detection")) == 3


def test_totals_are_current_after_each_batch(inbox, folders):
    def run_job():
        return collect_sorted(
            run_available_input(WindowTotalsJob(inbox.stream, **folders)).totals.read()
        )

    inbox.put(
        [
            *make_burst("bot", T0),
            make_request(None, T0),
            make_request("untimed", None, arrival=T0),
        ]
    )
    assert run_job() == [(T0 - 60, 61, 45, 16, 2, 1), (T0, 61, 45, 16, 2, 1)]

    simulate_crash_before_commit(folders)
    inbox.put(make_burst("bot", T0 + 60, 10, types=["view"], arrival=T0 + 10**5))
    assert run_job() == [
        (T0 - 60, 61, 45, 16, 2, 1),
        (T0, 71, 45, 26, 2, 0),
        (T0 + 60, 10, 0, 10, 1, 0),
    ]


def test_alert_is_emitted_at_end_of_minute_regardless_of_batching(inbox, folders):
    def run_job():
        return run_available_input(EarlyAlertJob(inbox.stream, **folders))

    def make_views(ip, arrival):
        return make_burst(ip, T0, 30, types=["view"], seconds=10, arrival=arrival)

    inbox.put(
        make_burst("cleared in time", T0, seconds=30)
        + make_burst("cleared late", T0, seconds=30)
    )
    assert collect_sorted(run_job().alerts.read()) == []

    last_click = make_request("cleared late", T0 + 59, "click")
    inbox.put(
        [
            *make_views("cleared in time", T0 + 40),
            last_click,
            *make_views("cleared late", T0 + 60),
        ]
    )
    run_job()
    simulate_crash_before_commit(folders)
    assert collect_sorted(run_job().in_hindsight()) == [
        ("cleared late", start, T0 + 60, 61, 91, False) for start in (T0 - 60, T0)
    ]

    single_run_job = EarlyAlertJob(
        inbox.stream, **{name: f"{path}-2" for name, path in folders.items()}
    )
    assert collect_sorted(
        run_available_input(single_run_job).in_hindsight()
    ) == collect_sorted(run_job().in_hindsight())


def test_alerts_update_each_window_once_per_batch(inbox, folders):
    inbox.put(make_burst("bot", T0))
    with EarlyAlertJob(inbox.stream, **folders).running(trigger_seconds=None) as (
        query,
    ):
        query.awaitTermination()
        assert [
            progress.stateOperators[0].numRowsUpdated
            for progress in query.recentProgress
        ] == [2]
