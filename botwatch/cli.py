"""Command-line interface: run a streaming job, list active flags, or run a plan on stored tables."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields, replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botwatch.functions.lines import extract_window_end, extract_ip
from botwatch.operators.flag_journal import format_flag_line
from botwatch.plans.catalog import PLANS
from botwatch.rules import TRIGGER_SECONDS, Windows
from botwatch.sources import logs, topics
from botwatch.storage.flags import FlagTable
from botwatch.streaming import (
    alerts,
    arrival,
    event_time,
    flagging,
    ingest,
    totals,
    verdicts,
)
from botwatch.streaming.change_feed import FlagChangeFeedJob
from botwatch.streaming.clock import with_heartbeat
from botwatch.streaming.job import StreamJob
from botwatch.streaming.visits import SessionizationJob


@dataclass(frozen=True)
class _JobCommand:
    """A streaming job with its input transformation and source type (folder or Kafka topics)."""

    job: type[StreamJob]
    prepare: Callable[[DataFrame], DataFrame] = topics.decode_records
    watches_folder: bool = False

    @property
    def defaults(self) -> dict:
        """The job's settings with their default values."""
        return {field.name: field.default for field in fields(self.job)}


def _passthrough(stream: DataFrame) -> DataFrame:
    return stream


def _with_put_timestamp(lines: DataFrame) -> DataFrame:
    return lines.select("line", F.current_timestamp().alias("put_at"))


def _decode_records_with_heartbeat(records: DataFrame) -> DataFrame:
    return with_heartbeat(topics.decode_records(records))


def _prepare_puts_with_heartbeat(lines: DataFrame) -> DataFrame:
    line = F.col("line")
    puts_df = lines.select(
        extract_ip(line).alias("ip"), extract_window_end(line).alias("utime_end")
    )
    return with_heartbeat(puts_df).withColumn("put_at", F.col("now"))


_COMMANDS = {
    "files": _JobCommand(event_time.BotJob, logs.decode_lines, watches_folder=True),
    "topics": _JobCommand(event_time.BotJob),
    "live": _JobCommand(event_time.LiveBotJob),
    "arrival": _JobCommand(arrival.ArrivalBotJob),
    "arrival-report": _JobCommand(arrival.ArrivalReportJob),
    "changes": _JobCommand(FlagChangeFeedJob, _decode_records_with_heartbeat),
    "visits": _JobCommand(SessionizationJob),
    "ranking": _JobCommand(verdicts.RankingJob),
    "verdicts": _JobCommand(verdicts.FinalVerdictJob),
    "metrics": _JobCommand(verdicts.WindowUpdateJob),
    "offenders": _JobCommand(verdicts.OffenderJob),
    "deduplicated": _JobCommand(verdicts.DeduplicatingSuspectJob),
    "alerts": _JobCommand(alerts.EarlyAlertJob),
    "totals": _JobCommand(totals.WindowTotalsJob),
    "sink": _JobCommand(flagging.FlagSinkJob, _with_put_timestamp, watches_folder=True),
    "store": _JobCommand(
        flagging.SharedFlagStoreJob, _prepare_puts_with_heartbeat, watches_folder=True
    ),
    "ingest-files": _JobCommand(ingest.LogIngestJob, _passthrough, watches_folder=True),
    "ingest-topics": _JobCommand(ingest.TopicIngestJob, _passthrough),
}

# Job settings exposed as CLI options for the jobs that define them.
_THRESHOLD_OPTIONS = {
    "count_over": (int, "requests in a window to exceed"),
    "categories_over": (int, "distinct categories in a window to exceed"),
    "ratio_over": (float, "clicks per view to exceed"),
}
_NUMERIC_OPTIONS = {
    "watermark_seconds": "how late a request may be and still count",
    "tolerance_seconds": "how far ahead a sender's clock may run under a watermark",
    "gap_seconds": "the pause that ends a visit",
    "ttl_seconds": "how long a flag lives after its creation",
    "flag_buckets": "files of the flag table; must not change on a restart",
    "shown": "how many suspects to print",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the command in the active or a new Spark session."""
    args = _build_parser().parse_args(argv)
    args.run(SparkSession.builder.getOrCreate(), args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "botwatch", description="Find bots in request logs."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in _COMMANDS.items():
        job_parser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(command.job),
            description=inspect.getdoc(command.job),
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        _add_stream_options(job_parser, command.watches_folder)
        _add_job_options(job_parser, command.defaults)
        job_parser.set_defaults(run=_run_job)

    flags_parser = subparsers.add_parser(
        "flags", help=_get_docstring_summary(_list_flagged_ips)
    )
    flags_parser.add_argument("table", help="the folder `flags` under a job's output")
    flags_parser.add_argument(
        "--at", type=_parse_timestamp, help="ISO time, UTC unless stated; default: now"
    )
    flags_parser.set_defaults(run=_list_flagged_ips)

    plan_parser = subparsers.add_parser(
        "plan",
        help=_get_docstring_summary(_run_plan),
        epilog="\n".join(
            f"{name}\n    {_get_docstring_summary(function)}"
            for name, function in PLANS.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    plan_parser.add_argument(
        "name", choices=PLANS, metavar="name", help="one of the plans below"
    )
    plan_parser.add_argument("data_dir", help="folder of the Parquet tables")
    plan_parser.add_argument(
        "--save", help="new folder to write the whole result to, as Parquet"
    )
    plan_parser.set_defaults(run=_run_plan)
    return parser


def _add_stream_options(parser: argparse.ArgumentParser, watches_folder: bool) -> None:
    if watches_folder:
        parser.add_argument("folder", help="folder to watch for new files")
        parser.add_argument("--max-files", type=int, help="most files in one batch")
    else:
        parser.add_argument(
            "brokers", help="Kafka brokers, such as host1:9092,host2:9092"
        )
        parser.add_argument("topics", help="comma-separated topics")
        parser.add_argument(
            "--kafka-option",
            nargs=2,
            action="append",
            default=[],
            metavar=("NAME", "VALUE"),
            help="an option of Spark's Kafka source, such as: startingOffsets earliest",
        )
    parser.add_argument("--output", required=True, help="folder of the job's tables")
    parser.add_argument(
        "--checkpoint", required=True, help="folder of the job's progress"
    )
    parser.add_argument(
        "--trigger-seconds",
        type=float,
        default=TRIGGER_SECONDS,
        help="time between batches",
    )
    parser.add_argument(
        "--once", action="store_true", help="stop after the input that is there"
    )
    parser.add_argument(
        "--finish",
        action="store_true",
        help="like --once, then write what waits for later input; the job cannot be resumed",
    )


def _add_job_options(parser: argparse.ArgumentParser, defaults: dict) -> None:
    def add_option(
        name: str, value_type: type, default: object, help_text: str
    ) -> None:
        flag = "--" + name.replace("_", "-")
        parser.add_argument(flag, type=value_type, default=default, help=help_text)

    rule = defaults.get("rule")
    if rule:
        for name, (value_type, help_text) in _THRESHOLD_OPTIONS.items():
            add_option(name, value_type, getattr(rule, name), help_text)
    if windows := rule.windows if rule else defaults.get("windows"):
        add_option("window_seconds", int, windows.length, "length of a window")
        add_option(
            "slide_seconds", int, windows.slide, "distance between window starts"
        )
    for name, help_text in _NUMERIC_OPTIONS.items():
        if name in defaults:
            add_option(name, int, defaults[name], help_text)
    if "purge_expired" in defaults:
        parser.add_argument(
            "--purge-expired",
            action=argparse.BooleanOptionalAction,
            default=defaults["purge_expired"],
            help="delete expired flags in every batch",
        )


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    command = _COMMANDS[args.command]
    if command.watches_folder:
        stream = logs.read_log_folder(
            spark, args.folder, streaming=True, max_files=args.max_files
        )
    else:
        stream = topics.subscribe(
            spark, args.brokers, args.topics, dict(args.kafka_option)
        )
    job = command.job(
        command.prepare(stream), **_build_job_settings(command.defaults, vars(args))
    )
    job.run(None if args.once or args.finish else args.trigger_seconds)
    if args.finish:
        job.finish()


def _build_job_settings(defaults: dict, cli_args: dict) -> dict:
    settings = {name: cli_args[name] for name in defaults if name in cli_args}
    if "window_seconds" not in cli_args:
        return settings
    windows = Windows(cli_args["window_seconds"], cli_args["slide_seconds"])
    if "rule" not in defaults:
        return {**settings, "windows": windows}
    thresholds = {name: cli_args[name] for name in _THRESHOLD_OPTIONS}
    return {
        **settings,
        "rule": replace(defaults["rule"], windows=windows, **thresholds),
    }


def _list_flagged_ips(spark: SparkSession, args: argparse.Namespace) -> None:
    """Prints each ip that is flagged, with the end of its suspect window."""
    active_flags_df = FlagTable(spark, args.table).live(args.at)
    for row in active_flags_df.select(format_flag_line()).toLocalIterator():
        print(row.line)


def _run_plan(spark: SparkSession, args: argparse.Namespace) -> None:
    """Runs a report or a replay on stored tables, and shows or saves its result."""
    result_df = PLANS[args.name](spark, args.data_dir)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=False)


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _get_docstring_summary(obj: object) -> str:
    return inspect.getdoc(obj).partition("\n")[0]
