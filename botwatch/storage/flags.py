"""The flag table: one row per detected bot IP, used by frontend servers for enforcement."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from botwatch.functions.epoch import add_seconds
from botwatch.operators.expiry import is_live
from botwatch.operators.flag_journal import build_entry_history
from botwatch.operators.ordering import upsert_rows
from botwatch.rules import FLAG_TTL_SECONDS
from botwatch.storage.folders import materialize
from botwatch.storage.keyed import KeyedTable

Instant = datetime | Column

FLAG_SCHEMA = "ip string, utime_end bigint, created_at timestamp, expires_at timestamp, entries bigint"
FLAG_BUCKETS = 16


class FlagTable:
    """The latest entry per IP, stored as plain Parquet files that other programs can read directly.

    `utime_end` is the flag's value, the end of the latest suspect window. An entry expires
    `ttl_seconds` after creation. A put before expiry may increase the value but never extends the
    TTL; a put after expiry creates a new entry. `entries` counts the IP's entries since it was
    last purged. A write touches only the hash buckets of the IPs that it changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        ttl_seconds: int = FLAG_TTL_SECONDS,
        buckets: int = FLAG_BUCKETS,
    ):
        self.path = path
        self._table = KeyedTable(spark, path, FLAG_SCHEMA, "ip", buckets)
        self._ttl = ttl_seconds

    def read(self) -> DataFrame:
        """Return all stored entries."""
        return self._table.read()

    def live(self, at: Instant | None = None) -> DataFrame:
        """Return the entries active at the given time, which defaults to query execution time."""
        return self.read().filter(
            is_live(F.current_timestamp() if at is None else F.lit(at))
        )

    def load(self, flags: DataFrame) -> None:
        """Overwrite the table with external flags (`ip`, `utime_end`, `created_at`)."""
        changes = self._as_changes(flags.withColumn("entries", F.lit(1).cast("long")))
        self._table.update(
            lambda stored: upsert_rows(_mark_deleted(stored), changes, ["ip"])
        )

    def flag(
        self,
        suspects: DataFrame,
        at: Instant,
        batch_id: int | None = None,
        purge: bool = False,
    ) -> None:
        """Upsert each suspect `ip` with its maximum `utime_end`, using `at` as the put time.

        A flag's value never decreases. With `purge`, entries expired by `at` are deleted first.
        """

        def build_changes(stored: DataFrame) -> DataFrame:
            should_purge = _is_expired(at if purge else None)
            upserts = self._merged(stored.filter(~should_purge), suspects, at).filter(
                "changed"
            )
            changes = self._as_changes(upserts)
            return (
                upsert_rows(_mark_deleted(stored.filter(should_purge)), changes, ["ip"])
                if purge
                else changes
            )

        self._table.update(build_changes, batch_id)

    def merge(self, suspects: DataFrame, at: Instant) -> DataFrame:
        """Upsert like `flag`, but merge on trimmed keys and return each IP's outcome."""
        stored, suspects = (
            df.withColumn("ip", F.trim("ip")) for df in (self.read(), suspects)
        )
        merged = materialize(
            self._merged(stored, suspects, at, only_news=True), "merged-flags"
        )
        self._table.update(
            lambda df: upsert_rows(_mark_deleted(df), self._as_changes(merged), ["ip"])
        )
        old_end = F.col("old_utime_end")
        outcome = (
            F.when(old_end.isNull(), "inserted")
            .when(F.col("utime_end") > old_end, "updated")
            .otherwise("kept")
        )
        return merged.select("ip", old_end, "utime_end", outcome.alias("outcome"))

    def replay(
        self,
        puts: DataFrame,
        batch_id: int | None = None,
        purge_at: Instant | None = None,
    ) -> None:
        """Apply puts at their `put_at` timestamps, which must not precede any already applied.

        A stored entry is replayed as the put that created it, preserving its expiry time. Each
        entry takes the maximum value put during its TTL. Entries expired by `purge_at` are deleted.
        """

        def build_changes(stored: DataFrame) -> DataFrame:
            matched = stored.join(puts.select("ip").distinct(), "ip", "semi")
            journal = puts.select("ip", "utime_end", "put_at").union(
                matched.select("ip", "utime_end", "created_at")
            )
            history = build_entry_history(journal, self._ttl).withColumn(
                "entries", F.lit(1)
            )
            prior_counts = matched.select("ip", (F.col("entries") - 1).alias("entries"))
            expired = stored.filter(_is_expired(purge_at)).select(
                "ip", "utime_end", "created_at"
            )
            for df in (prior_counts, expired):
                history = history.unionByName(df, allowMissingColumns=True)
            latest = history.groupBy("ip").agg(
                F.max(F.struct("created_at", "utime_end")).alias("last"),
                F.sum("entries").alias("entries"),
            )
            changes = self._as_changes(latest.select("ip", "last.*", "entries"))
            return changes.withColumn("deleted", _is_expired(purge_at))

        self._table.update(build_changes, batch_id)

    def purge(self, at: Instant) -> None:
        """Delete the entries that have expired by the given time."""
        self._table.update(lambda stored: _mark_deleted(stored.filter(_is_expired(at))))

    def _as_changes(self, flags: DataFrame) -> DataFrame:
        expires_at = add_seconds("created_at", self._ttl)
        return flags.withColumns({"expires_at": expires_at, "deleted": F.lit(False)})

    @staticmethod
    def _merged(
        stored: DataFrame, suspects: DataFrame, at: Instant, only_news: bool = False
    ) -> DataFrame:
        """Merge suspects into `stored`. With `only_news`, skip values no newer than stored ones."""
        puts = suspects.select("ip", F.col("utime_end").alias("put")).dropna()
        combined = stored.unionByName(puts, allowMissingColumns=True)
        combined = combined.groupBy("ip").agg(
            *[F.max(name).alias(name) for name in combined.columns[1:]]
        )
        old_end = F.col("utime_end")
        new_end = F.col("put")
        should_put = old_end.isNull() | (
            new_end > old_end if only_news else new_end.isNotNull()
        )
        is_new_entry = should_put & (
            old_end.isNull() | (F.col("expires_at") <= F.lit(at))
        )
        return combined.select(
            "ip",
            old_end.alias("old_utime_end"),
            F.greatest(old_end, new_end).alias("utime_end"),
            F.when(is_new_entry, F.lit(at))
            .otherwise(F.col("created_at"))
            .alias("created_at"),
            (F.zeroifnull("entries") + F.when(is_new_entry, 1).otherwise(0)).alias(
                "entries"
            ),
            (is_new_entry | (new_end > old_end)).alias("changed"),
        )


def _is_expired(at: Instant | None) -> Column:
    return F.lit(False) if at is None else F.col("expires_at") <= F.lit(at)


def _mark_deleted(flags: DataFrame) -> DataFrame:
    return flags.withColumn("deleted", F.lit(True))
