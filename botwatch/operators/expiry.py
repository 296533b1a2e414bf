"""Build flag entries with a time to live (TTL) from a journal of puts.

With expiry from creation, a put creates an entry unless one is already live, and later puts do not
extend it. The creating puts form a sequential chain: each is the first put at or after the previous
entry's expiry. To parallelise this, each key's puts are split into time blocks. An entry carried
into a block expires within the block's first TTL, so each block is summarised as transitions from
its possible first creation times to its final expiry. These are then applied in order per key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from botwatch.functions.bits import bit_mask
from botwatch.functions.epoch import MICROS_PER_SECOND, floor_to
from botwatch.rules import FLAG_TTL_SECONDS

_LIFETIMES_PER_BLOCK = 16


def entries_from_creation(
    puts: DataFrame,
    ttl_seconds: int | Column = FLAG_TTL_SECONDS,
    keys: Sequence[str] = ("ip",),
) -> DataFrame:
    """Return one row per entry with `keys`, `created_at` and `expires_at` (creation plus TTL).

    `ttl_seconds` may be one of the key columns, to replay several TTLs at once. Puts with a null
    key are ignored.
    """
    keys = list(keys)
    ttl = _ttl_micros(ttl_seconds)
    put_micros = F.unix_micros("put_at")
    blocks = puts.dropna(subset=[*keys, "put_at"])
    blocks = blocks.groupBy(
        *keys, floor_to(put_micros, ttl * _LIFETIMES_PER_BLOCK).alias("block")
    )
    blocks = blocks.agg(F.sort_array(F.collect_set(put_micros)).alias("instants"))

    resolved = blocks.join(
        _resolve_block_starts(_block_transitions(blocks, keys, ttl), keys),
        [*keys, "block"],
    )
    creation_times = _entry_creation_times(
        F.col("instants")[_count_before(F.col("free_from"))], ttl
    )
    creations = resolved.select(*keys, F.explode(creation_times).alias("at"))
    return _select_entries(creations, keys, F.col("at"), F.col("at") + ttl)


def entries_from_last_put(
    puts: DataFrame,
    ttl_seconds: int | Column = FLAG_TTL_SECONDS,
    keys: Sequence[str] = ("ip",),
) -> DataFrame:
    """Build entries like `entries_from_creation`, but reset the TTL on every put.

    Puts in the same TTL-sized time bucket always share an entry, so only the first and last of each
    bucket are kept. This limits even a hot key to one row per bucket.
    """
    keys, ttl = list(keys), _ttl_micros(ttl_seconds)
    put_micros = F.unix_micros("put_at")
    buckets = puts.groupBy(*keys, floor_to(put_micros, ttl))
    buckets = buckets.agg(
        F.min(put_micros).alias("first"), F.max(put_micros).alias("last")
    )
    key_window = Window.partitionBy(keys).orderBy("first")
    buckets = buckets.withColumn(
        "lapsed", F.col("first") >= F.lag("last").over(key_window) + ttl
    )
    sessions = buckets.withColumn("run", F.count_if("lapsed").over(key_window)).groupBy(
        *keys, "run"
    )
    sessions = sessions.agg(F.min("first").alias("first"), F.max("last").alias("last"))
    return _select_entries(sessions, keys, F.col("first"), F.col("last") + ttl)


def with_live_entry(
    rows: DataFrame,
    entries: DataFrame,
    timestamp_col: str,
    bucket_seconds: int = FLAG_TTL_SECONDS,
) -> DataFrame:
    """Add `created_at` and `expires_at` of the live entry for each row's IP at `timestamp_col`.

    Both are null if no entry is live. The range join runs as an equi-join on IP and time bucket, so
    each row is compared with at most two entries lasting `bucket_seconds`, and a hot IP is
    distributed across its buckets.
    """
    bucket_micros = bucket_seconds * MICROS_PER_SECOND
    buckets = F.sequence(
        floor_to(F.unix_micros("created_at"), bucket_micros),
        F.unix_micros("expires_at") - 1,
        F.lit(bucket_micros),
    )
    bucketed_entries = entries.select(
        F.col("ip").alias("entry_ip"),
        "created_at",
        "expires_at",
        F.explode(buckets).alias("slot"),
    )
    join_conditions = [
        F.col("ip") == F.col("entry_ip"),
        floor_to(F.unix_micros(timestamp_col), bucket_micros) == F.col("slot"),
        is_live(F.col(timestamp_col)),
    ]
    return rows.join(bucketed_entries, join_conditions, "left").drop("entry_ip", "slot")


def is_live(timestamp: Column) -> Column:
    """Check whether `timestamp` is in the entry's interval [`created_at`, `expires_at`)."""
    return (F.col("created_at") <= timestamp) & (timestamp < F.col("expires_at"))


def _ttl_micros(ttl_seconds: int | Column) -> Column:
    if isinstance(ttl_seconds, int) and ttl_seconds < 1:
        raise ValueError(f"a flag must live for at least a second, got {ttl_seconds}")
    return F.lit(ttl_seconds).cast("long") * MICROS_PER_SECOND


def _select_entries(
    rows: DataFrame, keys: list[str], created: Column, expires: Column
) -> DataFrame:
    return rows.select(
        *keys,
        F.timestamp_micros(created).alias("created_at"),
        F.timestamp_micros(expires).alias("expires_at"),
    )


def _count_before(time: Column) -> Column:
    """Count a block's sorted `instants` that are earlier than `time`, using binary search."""

    def search_step(count: Column, exponent: Column) -> Column:
        candidate = (count + bit_mask(exponent)).cast("int")
        return F.when(F.get("instants", candidate - 1) < time, candidate).otherwise(
            count
        )

    exponents = F.sequence(F.log2(F.size("instants") + 1).cast("int"), F.lit(0))
    return F.aggregate(exponents, F.lit(0), search_step)


def _entry_creation_times(start: Column, ttl: Column) -> Column:
    """Return a block's entry creation times, given that its first entry is created at `start`."""

    def append_next_creation(acc: Column, _: Column) -> Column:
        expiry = F.element_at(acc, -1) + ttl
        appended = F.array_append(acc, F.col("instants")[_count_before(expiry)])
        return F.when(F.element_at("instants", -1) >= expiry, appended).otherwise(acc)

    steps = F.slice("instants", 2, _LIFETIMES_PER_BLOCK - 1)
    return F.aggregate(steps, F.array(start).cast("array<long>"), append_next_creation)


def _block_transitions(blocks: DataFrame, keys: list[str], ttl: Column) -> DataFrame:
    """List each block's possible final expiries (`deadline`), with the `latest` start for each."""

    def build_transition(start: Column) -> Column:
        expiry = F.element_at(_entry_creation_times(start, ttl), -1) + ttl
        return F.struct(start.alias("latest"), expiry.alias("deadline"), "block")

    def is_last_for_expiry(transition: Column, index: Column) -> Column:
        return ~F.get("crossings", index + 1)["deadline"].eqNullSafe(
            transition["deadline"]
        )

    starts = F.slice("instants", 1, _count_before(F.col("block") + ttl) + 1)
    transitions = blocks.select(
        *keys, F.transform(starts, build_transition).alias("crossings")
    )
    return transitions.withColumn(
        "crossings", F.filter("crossings", is_last_for_expiry)
    )


def _resolve_block_starts(transitions: DataFrame, keys: list[str]) -> DataFrame:
    """Return each `block` where a key gets an entry, with the previous expiry as `free_from`."""

    def build_state(block: Column, free_from: Column, expiry: Column) -> Column:
        return F.struct(
            block.alias("block"), free_from.alias("free_from"), expiry.alias("until")
        )

    def apply_transition(acc: Column, transition: Column) -> Column:
        free_from = F.element_at(acc, -1)["until"]
        appended = F.array_append(
            acc, build_state(transition["block"], free_from, transition["deadline"])
        )
        return F.when(transition["latest"] >= free_from, appended).otherwise(acc)

    initial = F.array(build_state(F.lit(None), F.lit(None), F.lit(-(2**63))))
    initial = initial.cast("array<struct<block long, free_from long, until long>>")
    sorted_transitions = F.sort_array(F.flatten(F.collect_list("crossings"))).alias(
        "crossings"
    )
    per_key = transitions.groupBy(keys).agg(sorted_transitions)
    return per_key.select(
        *keys, F.inline(F.aggregate("crossings", initial, apply_transition))
    )
