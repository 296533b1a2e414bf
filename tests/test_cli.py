import pytest

from botwatch import ARRIVAL_TIME_RULE, EVENT_TIME_RULE, Windows
from botwatch.cli import main
from botwatch.schemas import TABLE_SCHEMAS
from botwatch.sources import topics
from botwatch.streaming.job import StreamJob
from tests.support import T0, ParquetStreamSource, make_burst, collect_sorted


@pytest.fixture
def places(folders):
    return ["--output", folders["output"], "--checkpoint", folders["checkpoint"]]


@pytest.fixture
def prepare(spark, tmp_path, monkeypatch, places):
    """Stub Kafka with a file source and return a helper that captures a topic command's job and trigger."""
    broker = ParquetStreamSource(
        spark, tmp_path / "broker", TABLE_SCHEMAS["topic_records"]
    )
    run_calls = []

    def fake_subscribe(session, *subscription):
        assert subscription == (
            "broker:9092",
            "web,app",
            {"startingOffsets": "earliest"},
        )
        return broker.stream

    def run_command(command, *options):
        source_args = [
            "broker:9092",
            "web,app",
            "--kafka-option",
            "startingOffsets",
            "earliest",
        ]
        main([command, *source_args, *places, *options])
        return run_calls.pop()

    monkeypatch.setattr(topics, "subscribe", fake_subscribe)
    monkeypatch.setattr(
        StreamJob, "run", lambda job, trigger: run_calls.append((job, trigger))
    )
    return run_command


def test_files_command_flags_bot_from_log_directory(
    spark, tmp_path, folders, places, capsys
):
    (tmp_path / "logs").mkdir()
    lines = [request.as_json() for request in make_burst("192.0.2.1", T0, 20)]
    (tmp_path / "logs" / "web.json").write_text("\n".join(lines))
    options = [
        "--once",
        "--count-over",
        "19",
        "--window-seconds",
        "60",
        "--ttl-seconds",
        "3600",
    ]
    main(["files", str(tmp_path / "logs"), *places, *options])

    main(["flags", f"{folders['output']}/flags"])
    assert capsys.readouterr().out == f"192.0.2.1, {T0 + 60}\n"
    main(["flags", f"{folders['output']}/flags", "--at", "2000-01-01"])
    assert capsys.readouterr().out == ""


@pytest.mark.parametrize("command", ["sink", "store"])
def test_sink_and_store_commands_flag_ip_from_suspect_lines(
    spark, tmp_path, folders, places, capsys, command
):
    (tmp_path / "lines").mkdir()
    (tmp_path / "lines" / "part.txt").write_text(
        "0, 120, 192.0.2.1, 60, 16, Infinity\n"
    )
    main([command, str(tmp_path / "lines"), *places, "--once", "--ttl-seconds", "3600"])
    main(["flags", f"{folders['output']}/flags"])
    assert capsys.readouterr().out == "192.0.2.1, 120\n"


@pytest.mark.parametrize(
    ("command", "rule"),
    [
        *[
            (name, EVENT_TIME_RULE)
            for name in ("topics", "live", "ranking", "verdicts", "visits")
        ],
        *[
            (name, EVENT_TIME_RULE)
            for name in ("offenders", "deduplicated", "alerts", "totals")
        ],
        *[
            (name, ARRIVAL_TIME_RULE)
            for name in ("arrival", "arrival-report", "changes")
        ],
        *[(name, None) for name in ("metrics", "ingest-topics")],
    ],
)
def test_topic_commands_use_default_rule_and_one_minute_trigger(prepare, command, rule):
    job, trigger = prepare(command)
    assert (getattr(job, "rule", None), trigger) == (rule, 60)
    assert job.writers()


def test_cli_options_are_passed_to_job(prepare):
    options = [
        "--slide-seconds",
        "30",
        "--watermark-seconds",
        "10",
        "--trigger-seconds",
        "5",
    ]
    job, trigger = prepare("metrics", *options)
    assert (job.windows, job.watermark_seconds, trigger) == (Windows(120, 30), 10, 5)


def test_finished_job_cannot_be_resumed(prepare):
    job, trigger = prepare("arrival", "--finish", "--purge-expired")
    assert job.purge_expired and trigger is None
    with pytest.raises(RuntimeError, match="finished"), job.running():
        pass


def test_plan_command_runs_plan_by_name(spark, odd_dir, tmp_path):
    main(["plan", "sql_list_unique_count", odd_dir, "--save", str(tmp_path / "result")])
    result_df = spark.read.parquet(str(tmp_path / "result"))
    assert collect_sorted(result_df) == list(enumerate([0, 0, 1, 2, 2, 20_000]))


@pytest.mark.parametrize(
    ("command", "text"),
    [([], "arrival-report"), (["plan"], "detect_bots"), (["live"], "--ttl-seconds")],
)
def test_help_does_not_require_spark_session(command, text, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([*command, "--help"])
    assert text in capsys.readouterr().out
