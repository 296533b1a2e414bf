"""Plain Parquet tables with safe overwrite, append and upsert operations.

Every write is staged in a hidden directory and renamed into place once complete. Readers never see
a partial write, a failed write leaves the table unchanged, and replaying a streaming batch is
idempotent because its ID is already committed. Each table supports one writer at a time, which
only deletes files it wrote itself.
"""

import uuid
from collections.abc import Collection, Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from botwatch.operators.ordering import latest_per_key
from botwatch.storage.folders import Folder, OwnFolder

# Number of commits of similar age to compact into one.
FOLD_COMMITS = 64

_PUBLISHED = "_PUBLISHED"


class _BatchCommit(NamedTuple):
    """The inclusive range of batch IDs stored in one commit directory."""

    last: int
    first: int

    @property
    def name(self) -> str:
        return f"commit={self.last}_{self.first}"


class _CommitStore:
    """A directory of numbered commits that share a schema."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._declared = schema
        self._partition_by = list(partition_by)
        self._format = file_format
        self._written: dict[_BatchCommit, OwnFolder] = {}

    @cached_property
    def schema(self) -> StructType:
        """The table schema. Extra columns are dropped on write."""
        declared = self._declared
        return StructType.fromDDL(declared) if isinstance(declared, str) else declared

    @staticmethod
    def _commits(folder: Folder) -> list[_BatchCommit]:
        """List commits newest first, skipping any left behind by an interrupted compaction."""
        names = (name.removeprefix("commit=") for (name,) in folder.find("commit=*"))
        all_commits = (_BatchCommit(*map(int, name.split("_"))) for name in names)
        commits = []
        for commit in sorted(
            all_commits, key=lambda commit: (-commit.last, commit.first)
        ):
            if not commits or commit.last < commits[-1].first:
                commits.append(commit)
        return commits

    def _stage(self, rows: DataFrame) -> OwnFolder:
        staged = self._folder.claim("_staged-")
        writer = rows.select(self.schema.names).write.partitionBy(self._partition_by)
        writer.save(staged.path, self._format)
        return staged

    def _reveal(self, staged: OwnFolder, commit: _BatchCommit) -> None:
        staged.move_to(self._folder.child(commit.name).path)
        self._written[commit] = staged

    def _read(
        self, commits: Sequence[_BatchCommit], folder: Folder | None = None
    ) -> DataFrame:
        schema = StructType(list(self.schema)).add("commit", "string")
        base = folder or self._folder
        if not commits:
            return empty_dataframe(self._spark, schema)
        reader = self._spark.read.schema(schema).option("basePath", base.path)
        paths = [f"{base.path}/{commit.name}" for commit in commits]
        return reader.load(paths, self._format).select(schema.names)


class SnapshotTable(_CommitStore):
    """A table overwritten in full. Previous snapshots move to the hidden `_older` directory."""

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current snapshot, or the latest one preceding the batch ID `before`."""
        for folder in (self._folder, self._folder.child("_older")):
            for commit in self._commits(folder):
                if before is None or commit.last < before:
                    return self._read([commit], folder).drop("commit")
        return empty_dataframe(self._spark, self.schema)

    def replace(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Overwrite the table with `rows`, unless this batch has already been applied.

        The rows may be derived from `read()`.
        """
        current = self._commits(self._folder)
        archive = self._folder.child("_older")
        latest_id = max(
            (commit.last for commit in current or self._commits(archive)), default=-1
        )
        commit_id = latest_id + 1 if batch_id is None else batch_id
        if is_batch_applied(self._folder, latest_id, commit_id):
            _compute(rows)
            return
        staged = self._stage(rows)
        archive.make()
        for commit in current:
            if commit in self._written:
                self._written[commit].move_to(archive.child(commit.name).path)
            else:
                self._folder.move(commit.name, archive)
        self._reveal(staged, _BatchCommit(commit_id, commit_id))
        for commit in sorted(self._written)[:-2]:
            self._written.pop(commit).remove()


class _LogStructuredTable(_CommitStore):
    """A table that adds one commit per batch and compacts older commits."""

    def _add_batch(self, rows: DataFrame, batch_id: int) -> DataFrame:
        commit = _BatchCommit(batch_id, batch_id)
        if self._folder.find(commit.name):
            _compute(rows)
        else:
            self._reveal(self._stage(rows), commit)
            self._fold(before=commit)
        return self._read([commit]).drop("commit")

    def _fold(self, before: _BatchCommit) -> None:
        """Compact commits to keep their count logarithmic in the number of batches."""
        while True:
            inputs = [commit for commit in sorted(self._written) if commit < before][
                -FOLD_COMMITS:
            ]
            batch_counts = [commit.last - commit.first + 1 for commit in inputs]
            if len(inputs) < FOLD_COMMITS or batch_counts[0] > 2 * batch_counts[-1]:
                return
            merged = _BatchCommit(inputs[-1].last, inputs[0].first)
            existing = self._commits(self._folder)
            in_range = [
                commit
                for commit in existing
                if merged.first <= commit.last <= merged.last
            ]
            self._reveal(
                self._stage(self._combined(in_range).hint("rebalance")), merged
            )
            for commit in inputs:
                self._written.pop(commit).remove()

    def _combined(self, commits: Sequence[_BatchCommit]) -> DataFrame:
        return self._read(commits).drop("commit")


class AppendTable(_LogStructuredTable):
    """A table that appends each streaming batch exactly once."""

    def append(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch unless it is already committed, and return its stored rows.

        Downstream steps can use the result to avoid recomputing the batch.
        """
        return self._add_batch(rows, batch_id)

    def read(self, batch_ids: Collection[int] | None = None) -> DataFrame:
        """Read all batches, or only `batch_ids` and any batches compacted with them."""
        commits = self._commits(self._folder)
        if batch_ids is not None:
            commits = [
                c for c in commits if any(c.first <= id_ <= c.last for id_ in batch_ids)
            ]
        return self._combined(commits)

    def discard(self, before: int) -> None:
        """Delete commits that precede the batch ID `before`, but only those written by this run."""
        for commit in [commit for commit in self._written if commit.last < before]:
            self._written.pop(commit).remove()


class UpsertTable(_LogStructuredTable):
    """A keyed, merge-on-read table where each batch writes only its changed rows."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        super().__init__(spark, path, f"{schema}, versions bigint")
        self._keys = keys

    def upsert(self, changes: DataFrame, batch_id: int) -> DataFrame:
        """Upsert a batch (one row per key) unless already committed, and return its stored rows."""
        versioned = changes.withColumn("versions", F.lit(1).cast("long"))
        return self._add_batch(versioned, batch_id).drop("versions")

    def read(self, task_rows: int | None = None) -> DataFrame:
        """Return the latest row per key, with the number of batches that wrote it in `versions`.

        Setting `task_rows` triggers a count so that each task merges at most about that many rows.
        """
        return self._combined(self._commits(self._folder), task_rows)

    def _combined(
        self, commits: Sequence[_BatchCommit], task_rows: int | None = None
    ) -> DataFrame:
        commit_id = F.substring_index("commit", "_", 1).cast("long")
        df = self._read(commits).withColumn("commit", commit_id)
        if task_rows:
            min_partitions = self._spark.sparkContext.defaultParallelism
            df = df.repartition(
                max(df.count() // task_rows, min_partitions), *self._keys
            )
        return latest_per_key(df, self._keys, "commit", summed=["versions"])


def publish(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
) -> DataFrame:
    """Overwrite the plain table at `path` with `rows` and read it back.

    Data is staged in a sibling directory and renamed into place. The previous table is archived as
    `_<name>-replaced-<random>` under the same parent. Raises `FileExistsError` if `path` contains
    files that are not a published table.
    """
    spark = rows.sparkSession
    target = Folder(spark, path)
    if target.find("*") and not target.find(_PUBLISHED):
        raise FileExistsError(f"{path} holds files that are not a published table")
    parent_path, _, name = target.uri.rpartition("/")
    parent = Folder(spark, parent_path)

    staged = parent.claim(f"_{name}-staged-")
    rows.write.partitionBy(*partition_by).save(staged.path, file_format)
    Folder(spark, f"{staged.path}/{_PUBLISHED}").make()
    if target.exists():
        parent.move(name, parent, f"_{name}-replaced-{uuid.uuid4().hex}")
    staged.move_to(target.path)
    return spark.read.load(target.path, file_format, rows.schema).select(rows.columns)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(null_columns).filter(F.lit(False))


def is_batch_applied(table: Folder, latest_id: int, batch_id: int) -> bool:
    """Return whether the batch is already applied. Only the latest batch may be replayed."""
    if batch_id < latest_id:
        raise ValueError(
            f"{table.path} is at batch {latest_id}, ahead of the checkpoint at {batch_id}"
        )
    return batch_id == latest_id


def _compute(rows: DataFrame) -> None:
    """Force full evaluation of a batch, which a stateful stream requires to commit its state."""
    rows.write.format("noop").mode("append").save()
