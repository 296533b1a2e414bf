"""Helpers for building small test inputs and collecting results."""

import json
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from botwatch.schemas import TABLE_SCHEMAS

# 2025-10-26 00:00:00 UTC, one hour before daylight saving time ends in Europe.
T0 = 1_761_436_800

REQUESTS_TABLE_SCHEMA = TABLE_SCHEMAS["requests"]


class Request(NamedTuple):
    ip: str | None
    unix_time: int | None
    type: str | None
    category_id: int | None
    arrived_at: datetime

    def as_json(self) -> str:
        return json.dumps(dict(zip(self._fields[:4], self)))


def at(seconds: float) -> datetime:
    """Convert epoch seconds to a UTC datetime."""
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(seconds=seconds)


def make_request(
    ip, event_time, event_type="view", category=1, arrival=None
) -> Request:
    """Build a request. `arrival` defaults to the event time."""
    return Request(
        ip,
        event_time,
        event_type,
        category,
        at(event_time if arrival is None else arrival),
    )


def make_burst(
    ip: str | None,
    start: int,
    count: int = 60,
    categories: Sequence[int | None] = range(1, 21),
    types: Sequence[str | None] = ("click", "click", "click", "view"),
    seconds: int = 60,
    arrival: float | None = None,
) -> list[Request]:
    """Build evenly spaced requests that cycle through `categories` and `types`.

    The defaults are just enough to trigger bot detection.
    """
    first_arrival = start if arrival is None else arrival
    requests = []
    for i in range(count):
        offset = i * seconds // count
        event_type = types[i % len(types)]
        category = categories[i % len(categories)]
        requests.append(
            make_request(
                ip, start + offset, event_type, category, first_arrival + offset
            )
        )
    return requests


def make_topic_records(
    requests: Iterable[Request], first_offset: int = 0
) -> list[tuple]:
    """Convert requests to `topic_records` rows."""
    return [
        ("hits", 0, offset, request.arrived_at, request.as_json().encode())
        for offset, request in enumerate(requests, first_offset)
    ]


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = REQUESTS_TABLE_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in DataFrame order, with timezone-aware timestamps."""
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first."""
    return sort_nulls_first(collect_rows(df, *columns))


def sort_nulls_first(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the tables in `data_dir` registered as views."""
    connection = duckdb.connect(config={"threads": 4})
    connection.sql("SET TimeZone = 'UTC'")
    for name in (*TABLE_SCHEMAS, "events"):
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


class ParquetStreamSource:
    """A streaming file source backed by a directory. Each `put` writes one Parquet file."""

    def __init__(
        self, spark: SparkSession, folder: Path, schema: str = REQUESTS_TABLE_SCHEMA
    ):
        folder.mkdir()
        self._folder = folder
        self._schema = schema
        self._files = 0
        self.stream = spark.readStream.schema(schema).parquet(str(folder))

    def put(self, rows: Iterable[tuple]) -> None:
        self._files += 1
        pq.write_table(
            make_arrow_table(rows, self._schema),
            self._folder / f"{self._files}.parquet",
        )


def run_available_input(job):
    """Start a job from its checkpoint, process all available input, and stop it."""
    job.run(trigger_seconds=None)
    return job


def simulate_crash_before_commit(folders: dict[str, str]) -> None:
    """Simulate a crash between a micro-batch's writes and its commit.

    Deletes each query's latest commit log entry, so the batch is replayed on restart.
    """
    commit_dirs = list(Path(folders["checkpoint"]).glob("*/commits"))
    assert commit_dirs
    for commit_dir in commit_dirs:
        last_batch_id = max(
            int(entry.name) for entry in commit_dir.iterdir() if entry.name.isdigit()
        )
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commit_dir / name).unlink(missing_ok=True)
