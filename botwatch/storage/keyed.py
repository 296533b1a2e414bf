"""A keyed table stored as one Parquet file per hash bucket, readable by any Parquet reader."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from botwatch.operators.ordering import latest_per_key
from botwatch.storage.folders import Folder, OwnFolder, cached
from botwatch.storage.tables import is_batch_applied, empty_dataframe


class KeyedTable:
    """A table with one row per key. An update rewrites only the buckets with changed keys.

    New files are written to a hidden staging directory, marked as ready, then renamed over the
    existing files. An update that fails before the ready marker has no effect; one that fails after
    it is completed by the next update. Files from previous runs are archived in `_earlier` instead
    of being overwritten. The number of `buckets` must stay the same for the life of the table.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: str, buckets: int
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = StructType.fromDDL(schema)
        self._key = key
        self._buckets = buckets
        self._own_files: dict[str, OwnFolder] = {}
        self._own_update: OwnFolder | None = None

    def read(self) -> DataFrame:
        """Return all rows. The DataFrame is only valid until the next update."""
        if not self._folder.exists():
            return empty_dataframe(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(self._folder.path)

    def update(
        self, get_changes: Callable[[DataFrame], DataFrame], batch_id: int | None = None
    ) -> None:
        """Apply upserts and deletes to the table, unless this batch has already been applied.

        `get_changes` takes the current table and returns one row per changed key, with `deleted`
        set to true for keys to delete.
        """
        self._swap_in()
        versions = [
            int(name.split("-")[1]) for name, _ in self._folder.find("_batch-*/done")
        ]
        latest_id = max(versions, default=0) - 1
        if batch_id is not None and is_batch_applied(self._folder, latest_id, batch_id):
            return
        self._create()
        staged = self._folder.claim(
            f"_batch-{(latest_id if batch_id is None else batch_id) + 1}-"
        )
        self._stage(get_changes(self.read()), Folder(self._spark, staged.path))
        self._swap_in()
        if self._own_update:
            self._own_update.remove()
        self._own_update = staged

    def _create(self) -> None:
        """Validate the bucket count, or create an empty file so a new table exposes its schema."""
        name = f"of-{self._buckets}-buckets.parquet"
        schema_files = self._folder.find("of-*-buckets.parquet")
        if schema_files and schema_files != [[name]]:
            raise ValueError(
                f"{self._folder.path} was not made with {self._buckets} buckets"
            )
        if not schema_files:
            staged = self._folder.claim("_staged-")
            empty_dataframe(self._spark, self._schema).write.parquet(staged.path)
            temp_dir = Folder(self._spark, staged.path)
            temp_dir.move_file_over(
                temp_dir.find("part-*")[0][0], self._folder.child(name).path
            )
            staged.remove()

    def _stage(self, changes: DataFrame, staged: Folder) -> None:
        bucket = F.pmod(F.xxhash64(self._key), F.lit(self._buckets))
        file_name = F.format_string("bucket-%05d.parquet", bucket)
        columns = [*self._schema.names, file_name.alias("file")]
        with cached(
            changes.select(*columns, "deleted", F.lit(True).alias("is_new"))
        ) as updates:
            affected_files = {
                name for (name,) in updates.select("file").distinct().collect()
            }
            if affected_files:
                existing = self.read().filter(
                    F.col("_metadata.file_name").isin(affected_files)
                )
                combined = updates.union(
                    existing.select(*columns, F.lit(False), F.lit(False))
                )
                by_file = combined.repartition(len(affected_files), "file")
                merged = latest_per_key(by_file, ["file", self._key], "is_new").filter(
                    "NOT deleted"
                )
                writer = merged.select(*self._schema.names, "file").write
                writer.partitionBy("file").parquet(staged.path)
        written_files = {
            name.removeprefix("file=") for (name,) in staged.find("file=*")
        }
        for name in affected_files - written_files:
            staged.child(f"emptied={name}").make()
        staged.child("ready").make()

    def _swap_in(self) -> None:
        for batch_dir, _ in self._folder.find("_batch-*/ready"):
            staged = self._folder.child(batch_dir)
            for (marker,) in staged.find("emptied=*"):
                if owned_file := self._vacate(marker.removeprefix("emptied=")):
                    owned_file.remove()
            for partition, part_file in staged.find("file=*/part-*"):
                name = partition.removeprefix("file=")
                self._vacate(name)
                target = self._folder.child(name).path
                self._own_files[name] = staged.move_file_over(
                    f"{partition}/{part_file}", target
                )
            staged.move("ready", staged, "done")

    def _vacate(self, name: str) -> OwnFolder | None:
        """Untrack and return a bucket file written by this run, or archive a previous run's."""
        if name not in self._own_files and self._folder.find(name):
            archive = self._folder.child("_earlier")
            archive.make()
            self._folder.move(name, archive, f"{uuid.uuid4().hex}-{name}")
        return self._own_files.pop(name, None)
