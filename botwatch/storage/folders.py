"""Shared checkpoint directory management and file system utilities for table storage."""

import copy
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_WRITE_CONF = {
    # Shuffle files are not needed once the table is written, so clean them up without waiting for
    # garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Arrow batches use off-heap memory, with one copy in the JVM and one in Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "6m",
}

_ROWS_PER_TASK = 250_000
# Approximate size of _ROWS_PER_TASK narrow rows in a Parquet file or a shuffle partition.
_SMALL_PARTITION_CONF = {
    "spark.sql.files.maxPartitionBytes": "4m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m",
}


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="botwatch-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/botwatch/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to the checkpoint directory and read it back.

    This truncates the lineage in a way that tolerates executor loss. It also gives the optimizer
    accurate size statistics for choosing between a broadcast join and a shuffle join.
    """
    return write_table(rows, new_folder(rows.sparkSession, label))


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as Parquet and read it back. The path must not already exist."""
    spark = rows.sparkSession
    with session_settings(spark, _WRITE_CONF):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


Materializer = Callable[[DataFrame], DataFrame]


@contextmanager
def scratch_tables(spark: SparkSession, label: str) -> Iterator[Materializer]:
    """Yield a function that materializes DataFrames as temporary tables, deleted on exit."""
    scratch_dir = Folder(spark, f"{get_checkpoint_dir(spark)}/botwatch").claim(
        f"{label}-"
    )
    try:
        yield lambda rows: write_table(rows, f"{scratch_dir.path}/{uuid.uuid4().hex}")
    finally:
        scratch_dir.remove()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override the session configuration, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def bounded_tasks(spark: SparkSession, rows: int) -> Iterator[None]:
    """Temporarily tune partitioning to limit task size for the given number of narrow rows.

    Spark sizes tasks by compressed bytes, but these rows are many times larger in a sort or
    hash map.
    """
    key = "spark.sql.shuffle.partitions"
    num_partitions = max(int(spark.conf.get(key)), rows // _ROWS_PER_TASK)
    with session_settings(spark, _SMALL_PARTITION_CONF | {key: str(num_partitions)}):
        yield


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame and unpersist it on exit. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


class Folder:
    """A directory on any Hadoop-compatible file system accessible to Spark."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._context = spark.sparkContext
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def scheme(self) -> str:
        """The file system's URI scheme, such as `hdfs`, `s3a` or `file`."""
        return self._files.getUri().getScheme()

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves consistently on every node."""
        return self._files.makeQualified(self._hadoop_path(self.path)).toString()

    def child(self, name: str) -> "Folder":
        """Return a `Folder` for a child path, whether or not it exists."""
        child = copy.copy(self)
        child.path = f"{self.path}/{name}"
        return child

    def exists(self) -> bool:
        """Return whether the directory exists."""
        return self._files.exists(self._hadoop_path(self.path))

    def make(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._files.mkdirs(self._hadoop_path(self.path))

    def find(self, pattern: str) -> list[list[str]]:
        """Return the sorted relative paths matching a glob, each as a list of segments."""
        depth = pattern.count("/") + 1
        statuses = (
            self._files.globStatus(self._hadoop_path(f"{self.path}/{pattern}")) or []
        )
        return sorted(
            status.getPath().toString().split("/")[-depth:] for status in statuses
        )

    def move(self, child: str, target: "Folder", name: str | None = None) -> None:
        """Move a child into a directory on the same file system, optionally renaming it."""
        source = f"{self.path}/{child}"
        destination = f"{target.path}/{name or child}"
        _rename(self._files, self._hadoop_path, source, destination)

    def move_file_over(self, child: str, target: str) -> "OwnFolder":
        """Rename a file written by this run to `target`, overwriting any existing file."""
        source = f"{self.path}/{child}"
        if self.scheme == "file":
            # The raw file system skips the checksum file, which cannot be replaced atomically
            # together with the data file.
            _rename(self._files.getRawFileSystem(), self._hadoop_path, source, target)
        else:
            hadoop_fs = self._context._jvm.org.apache.hadoop.fs
            options = self._context._gateway.new_array(hadoop_fs.Options.Rename, 1)
            options[0] = hadoop_fs.Options.Rename.OVERWRITE
            fc = hadoop_fs.FileContext.getFileContext(
                self._files.getUri(), self._files.getConf()
            )
            fc.rename(self._hadoop_path(source), self._hadoop_path(target), options)
        return OwnFolder(target, self._files, self._hadoop_path)

    def claim(self, prefix: str) -> "OwnFolder":
        """Return a new child path with a random suffix that this run may write to and delete."""
        return OwnFolder(
            f"{self.path}/{prefix}{uuid.uuid4().hex}", self._files, self._hadoop_path
        )


class OwnFolder:
    """A directory or file created by this run. The library deletes only these paths."""

    def __init__(self, path: str, files, hadoop_path):
        self.path = path
        self._files = files
        self._hadoop_path = hadoop_path

    def move_to(self, path: str) -> None:
        """Rename the directory to `path`, which must not already exist."""
        if self._files.exists(self._hadoop_path(path)):
            raise FileExistsError(path)
        _rename(self._files, self._hadoop_path, self.path, path)
        self.path = path

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._files.delete(self._hadoop_path(self.path), True)


def _rename(files, hadoop_path, source: str, target: str) -> None:
    if not files.rename(hadoop_path(source), hadoop_path(target)):
        raise OSError(f"could not rename {source} to {target}")
