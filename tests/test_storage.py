from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from botwatch.storage import tables
from botwatch.storage.flags import FlagTable
from botwatch.storage.folders import (
    Folder,
    materialize,
    scratch_tables,
    get_checkpoint_dir,
)
from botwatch.storage.tables import AppendTable, SnapshotTable, UpsertTable
from tests.support import T0, at, make_df, collect_sorted

IP_WINDOW_SCHEMA = "ip string, utime_end bigint"


@pytest.fixture
def pairs(spark):
    return lambda *rows: make_df(spark, rows, IP_WINDOW_SCHEMA)


@pytest.fixture
def flags(spark, tmp_path):
    table = FlagTable(spark, str(tmp_path))
    seed_rows = [("a", 10, at(T0)), (" a", 30, at(T0 - 500)), ("b", 50, at(T0 - 90))]
    table.load(make_df(spark, seed_rows, f"{IP_WINDOW_SCHEMA}, created_at timestamp"))
    return table


def test_snapshot_replace_is_idempotent_per_batch(spark, tmp_path, pairs):
    table = SnapshotTable(spark, str(tmp_path), IP_WINDOW_SCHEMA)
    assert collect_sorted(table.read()) == []
    table.replace(pairs(("a", 1)), batch_id=0)
    table.replace(pairs(("b", 2)), batch_id=1)
    table.replace(pairs(("c", 3)), batch_id=1)
    assert collect_sorted(table.read()) == [("b", 2)]
    assert collect_sorted(table.read(before=1)) == [("a", 1)]
    with pytest.raises(ValueError, match="ahead of the checkpoint"):
        table.replace(pairs(("d", 4)), batch_id=0)


def test_cleanup_deletes_only_snapshots_from_current_run(spark, tmp_path, pairs):
    SnapshotTable(spark, str(tmp_path), IP_WINDOW_SCHEMA).replace(
        pairs(("earlier run", 0))
    )
    table = SnapshotTable(spark, str(tmp_path), IP_WINDOW_SCHEMA)
    for version in range(1, 5):
        table.replace(pairs(("this run", version)))
    assert collect_sorted(table.read()) == [("this run", 4)]
    assert collect_sorted(spark.read.parquet(str(tmp_path)), "ip", "utime_end") == [
        ("this run", 4)
    ]
    assert collect_sorted(table.read(before=2)) == [("earlier run", 0)]


def test_append_is_idempotent_per_batch(spark, tmp_path, pairs):
    table = AppendTable(spark, str(tmp_path), IP_WINDOW_SCHEMA)
    table.append(pairs(("a", 1)), 0)
    table.append(pairs(("a", 1), ("b", 2)), 1)
    assert collect_sorted(table.append(pairs(("c", 3)), 1)) == [("a", 1), ("b", 2)]
    assert collect_sorted(table.read()) == [("a", 1), ("a", 1), ("b", 2)]


def test_upsert_keeps_latest_record_per_key(spark, tmp_path, pairs):
    table = UpsertTable(spark, str(tmp_path), IP_WINDOW_SCHEMA, ["ip"])
    table.upsert(pairs(("a", 5), (None, 5), ("b", 5)), 9)
    table.upsert(pairs(("a", 1), (None, None)), 10)
    assert collect_sorted(table.read()) == [(None, None, 2), ("a", 1, 2), ("b", 5, 1)]


def test_commit_compaction_preserves_rows(spark, tmp_path, pairs, monkeypatch):
    monkeypatch.setattr(tables, "FOLD_COMMITS", 3)
    append_table = AppendTable(
        spark, str(tmp_path / "appended"), IP_WINDOW_SCHEMA, partition_by=["ip"]
    )
    upsert_table = UpsertTable(
        spark, str(tmp_path / "upserted"), IP_WINDOW_SCHEMA, ["ip"]
    )
    batches = [("ab"[batch_id % 2], batch_id) for batch_id in range(11)]
    for ip, batch_id in batches:
        append_table.append(pairs((ip, batch_id)), batch_id)
        upsert_table.upsert(pairs((ip, batch_id)), batch_id)
    assert collect_sorted(append_table.read()) == sorted(batches)
    assert collect_sorted(upsert_table.read()) == [("a", 10, 6), ("b", 9, 5)]
    commit_names = {commit.name for commit in tmp_path.glob("*/commit=*")}
    assert commit_names == {"commit=8_0", "commit=9_9", "commit=10_10"}


def test_flag_upsert_rewrites_one_bucket_without_exposing_duplicates(
    spark, tmp_path, pairs
):
    def read_data_files():
        return {(path.name, path.read_bytes()) for path in tmp_path.glob("*.parquet")}

    FlagTable(spark, str(tmp_path)).flag(
        pairs(*[(str(ip), 1) for ip in range(200)]), at(T0), 0
    )
    original_files = read_data_files()
    reopened_table = FlagTable(spark, str(tmp_path))
    for batch_id in (1, 2, 3):
        reopened_table.flag(pairs(("7", batch_id), ("8", 1)), at(T0 + 1), batch_id)
    assert len(original_files) == 17 and len(read_data_files() - original_files) == 1
    assert sorted(pq.read_table(tmp_path)["utime_end"].to_pylist()) == [1] * 199 + [3]
    assert (
        len(list(tmp_path.glob("_earlier/*"))) == 1
        and len(list(tmp_path.glob("_batch*"))) == 2
    )
    with pytest.raises(ValueError, match="4 buckets"):
        FlagTable(spark, str(tmp_path), buckets=4).purge(at(T0))


def test_interrupted_file_swap_completes_on_restart(spark, flags, pairs, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(Folder, "move_file_over")
        flags.flag(pairs(("c", 1)), at(T0), batch_id=0, purge=True)
    reopened_table = FlagTable(spark, flags.path)
    reopened_table.flag(pairs(("c", 2)), at(T0), batch_id=0, purge=True)
    assert collect_sorted(reopened_table.read(), "ip", "utime_end") == [
        ("a", 10),
        ("c", 1),
    ]


def test_scratch_tables_are_deleted_on_context_exit(spark, pairs):
    with scratch_tables(spark, "test") as write_scratch:
        file_path = Path(
            write_scratch(pairs(("a", 1))).inputFiles()[0].removeprefix("file:")
        )
        assert file_path.exists()
    assert not file_path.exists()


def test_reflagging_renews_ttl_only_for_expired_flags(flags, pairs):
    flags.flag(pairs(("a", 20), ("a", 15), ("b", 40), (None, 1)), at(T0 + 30))
    assert collect_sorted(
        flags.live(at(T0 + 30)), "ip", "utime_end", "expires_at", "entries"
    ) == [
        ("a", 20, at(T0 + 90), 1),
        ("b", 50, at(T0 + 120), 2),
    ]


def test_merge_deduplicates_trimmed_keys_and_is_idempotent(flags, pairs):
    suspects_df = pairs(("a ", 20), ("b", 60), ("c", 5))
    assert collect_sorted(flags.merge(suspects_df, at(T0))) == [
        ("a", 30, 30, "kept"),
        ("b", 50, 60, "updated"),
        ("c", None, 5, "inserted"),
    ]
    merged_rows = collect_sorted(flags.read())
    assert {
        row[-1] for row in collect_sorted(flags.merge(suspects_df, at(T0 + 1_000)))
    } == {"kept"}
    assert collect_sorted(flags.read()) == merged_rows


def test_failed_write_leaves_table_unchanged(spark, flags, pairs):
    original_rows = collect_sorted(flags.read())
    failing_col = F.when(F.col("id") < 7, F.col("id")).otherwise(
        F.raise_error("lost executor")
    )
    failing_df = spark.range(8).select(
        F.lit("c").alias("ip"), failing_col.alias("utime_end")
    )
    for write in (flags.flag, flags.merge):
        with pytest.raises(Exception, match="lost executor"):
            write(failing_df, at(T0))
        assert collect_sorted(flags.read()) == original_rows

    flags.flag(pairs(("c", 1)), at(T0))
    assert len(collect_sorted(flags.read())) == len(original_rows) + 1


def test_purge_deletes_expired_flags_and_is_idempotent(flags):
    for _ in range(2):
        flags.purge(at(T0))
        assert collect_sorted(flags.read(), "ip") == [("a",)]


def test_materialize_writes_to_checkpoint_dir(spark, pairs):
    materialized_df = materialize(pairs(("a", 1)), "pairs")
    checkpoint_dir = Path(get_checkpoint_dir(spark).removeprefix("file:"))
    assert collect_sorted(materialized_df) == [("a", 1)]
    assert Path(materialized_df.inputFiles()[0].removeprefix("file:")).is_relative_to(
        checkpoint_dir
    )


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:/scratch/"}
    )
    assert get_checkpoint_dir(configured_session) == "hdfs:/scratch"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_flag_upsert_supports_non_local_file_system(spark, tmp_path):
    mount_key = "fs.viewfs.mounttable.flag-tests.link./tables"
    spark._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    table = FlagTable(spark, "viewfs://flag-tests/tables/flags", buckets=1)
    for batch_id, puts in enumerate([[("a", 1), ("b", 1)], [("a", 2)]]):
        table.flag(
            make_df(spark, puts, "ip string, utime_end bigint"), at(T0), batch_id
        )
    assert collect_sorted(spark.read.parquet(table.path), "ip", "utime_end") == [
        ("a", 2),
        ("b", 1),
    ]
