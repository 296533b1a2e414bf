"""Reports on the journal of flag writes (puts), with columns `ip`, `utime_end` and `put_at`."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from botwatch.functions.epoch import (
    DAY,
    MICROS_PER_SECOND,
    MINUTE,
    ceil_to,
    seconds_between,
)
from botwatch.operators.expiry import (
    entries_from_creation,
    entries_from_last_put,
    is_live,
    with_live_entry,
)
from botwatch.operators.joins import prefilter_by_keys
from botwatch.operators.settings import cross_join_param_grid, fill_missing_combinations
from botwatch.rules import FLAG_TTL_SECONDS
from botwatch.storage.folders import materialize

_EXPIRY_POLICIES = {"created": entries_from_creation, "modified": entries_from_last_put}


def max_timestamp(rows: DataFrame, timestamp_col: str) -> Column:
    """Return a timestamp column's maximum as a literal, used as "now" for historical data."""
    micros = rows.agg(F.unix_micros(F.max(timestamp_col))).first()[0]
    return F.timestamp_micros(F.lit(micros).cast("long"))


def format_flag_line() -> Column:
    """Format a flag for display as its IP and the end of its suspect window."""
    return F.concat_ws(", ", "ip", "utime_end").alias("line")


def compact_journal(puts: DataFrame) -> DataFrame:
    """Return one row per IP with its maximum `utime_end`; `stale` if the last write was lower."""
    last_written = F.col("last.utime_end")
    totals = puts.groupBy("ip").agg(
        F.max("utime_end").alias("utime_end"),
        F.count("*").alias("puts"),
        F.max(F.struct("put_at", "utime_end")).alias("last"),
    )
    return totals.select(
        "ip",
        "utime_end",
        "puts",
        F.col("last.put_at").alias("last_put_at"),
        last_written.alias("last_written"),
        (last_written < F.col("utime_end")).alias("stale"),
    )


def build_entry_history(
    puts: DataFrame, ttl_seconds: int = FLAG_TTL_SECONDS
) -> DataFrame:
    """Return every entry with its number of `puts` and their maximum `utime_end`."""
    return _aggregate_puts_per_entry(
        entries_from_creation(puts, ttl_seconds), puts, ttl_seconds
    )


def with_lapse_seconds(entries: DataFrame, keys: Sequence[str] = ("ip",)) -> DataFrame:
    """Add `lapse_seconds`, the gap since the previous entry expired; null for a key's first entry.

    Entries do not overlap, so even a hot key has at most one per TTL.
    """
    previous_expiry = F.lag("expires_at").over(
        Window.partitionBy(*keys).orderBy("created_at")
    )
    return entries.withColumn(
        "lapse_seconds", seconds_between(previous_expiry, "created_at")
    )


def get_active_flags(
    puts: DataFrame,
    as_of: datetime | Column | None = None,
    ttl_seconds: int = FLAG_TTL_SECONDS,
) -> DataFrame:
    """Return the entries that are live at `as_of`, which defaults to the time of the last put."""
    now = max_timestamp(puts, "put_at") if as_of is None else F.lit(as_of)
    past_puts = puts.filter(F.col("put_at") <= now)
    recent_puts = past_puts.filter(seconds_between("put_at", now) < ttl_seconds)
    candidate_puts = prefilter_by_keys(past_puts, recent_puts, "ip")
    live_entries = entries_from_creation(candidate_puts, ttl_seconds).filter(
        is_live(now)
    )
    return _aggregate_puts_per_entry(live_entries, recent_puts, ttl_seconds)


def build_flag_changelog(
    puts: DataFrame, ttl_seconds: int = FLAG_TTL_SECONDS
) -> DataFrame:
    """Return one row per entry `change`: "created", "updated" (to a greater value) or "expired".

    `utime_end` is the entry's value as of `changed_at`, and `expires_at` is its expiry time.
    """
    deduplicated_puts = puts.groupBy("ip", "put_at").agg(
        F.max("utime_end").alias("utime_end")
    )
    entries = entries_from_creation(puts, ttl_seconds)
    joined = with_live_entry(deduplicated_puts, entries, "put_at", ttl_seconds)
    entry_window = Window.partitionBy("ip", "created_at").orderBy("put_at")
    previous_max = F.max("utime_end").over(
        entry_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    joined = joined.withColumns(
        {"before": previous_max, "next_put": F.lead("put_at").over(entry_window)}
    )

    def build_change(change_type: Column, timestamp_col: str) -> Column:
        value = F.greatest("utime_end", "before").alias("utime_end")
        return F.struct(
            F.col(timestamp_col).alias("changed_at"), change_type.alias("change"), value
        )

    increased = F.col("utime_end") > F.col("before")
    upsert = build_change(
        F.when(F.isnull("before"), "created").when(increased, "updated"), "put_at"
    )
    expiry = build_change(F.when(F.isnull("next_put"), "expired"), "expires_at")
    return joined.select("ip", F.inline(F.array(upsert, expiry)), "expires_at").dropna(
        subset="change"
    )


def build_count_timeline(
    puts: DataFrame, ttl_seconds: int = FLAG_TTL_SECONDS
) -> DataFrame:
    """Count the live, newly created and newly expired entries at each minute boundary `as_of`."""

    def ceil_to_minute(timestamp_col: str) -> Column:
        micros = ceil_to(F.unix_micros(timestamp_col), MINUTE * MICROS_PER_SECOND)
        return F.unix_seconds(F.timestamp_micros(micros))

    def explode_range(step: int, first: Column, last: Column) -> Column:
        return F.explode(F.sequence(first, last, F.lit(step)))

    start, end, as_of, entry_count = (
        F.col(name) for name in ("born", "gone", "as_of", "count")
    )
    entries = entries_from_creation(puts, ttl_seconds)
    cohorts = entries.groupBy(
        ceil_to_minute("created_at").alias("born"),
        ceil_to_minute("expires_at").alias("gone"),
    ).count()
    minute_counts = cohorts.withColumn(
        "as_of", explode_range(MINUTE, start, end)
    ).groupBy(as_of)
    minute_counts = minute_counts.agg(
        F.sum(F.when(as_of < end, entry_count)).alias("live_flags"),
        F.sum(F.when(as_of == start, entry_count)).alias("created"),
        F.sum(F.when(as_of == end, entry_count)).alias("expired"),
    )
    time_spine = (
        cohorts.agg(F.min(start).alias("born"), F.max(end).alias("gone"))
        .withColumn("day", explode_range(DAY, start, end))
        .select(
            explode_range(
                MINUTE, F.col("day"), F.least(F.col("day") + DAY - 1, end)
            ).alias("as_of")
        )
    )
    return time_spine.join(minute_counts, "as_of", "left").fillna(0)


def compare_expiry_policies(
    puts: DataFrame, ttls: Sequence[int], short_lapse_seconds: int = 60
) -> DataFrame:
    """Replay the journal for each TTL, comparing expiry from creation and from the last put.

    `short_lapses` counts the gaps of up to `short_lapse_seconds` between an IP's flag expiring and
    the IP being flagged again.
    """
    keys = ["ip", "ttl_seconds"]
    puts_by_ttl = cross_join_param_grid(puts, ttl_seconds=ttls)

    def replay_policy(policy: str) -> DataFrame:
        entries = _EXPIRY_POLICIES[policy](puts_by_ttl, F.col("ttl_seconds"), keys)
        return with_lapse_seconds(entries, keys).withColumn("policy", F.lit(policy))

    duration = (F.unix_micros("expires_at") - F.unix_micros("created_at")).cast(
        "decimal(20,0)"
    )
    lapse = F.col("lapse_seconds")
    all_entries = replay_policy("created").union(replay_policy("modified"))
    totals = all_entries.groupBy("policy", "ttl_seconds").agg(
        F.count("*").alias("entries"),
        (F.sum(duration) / MICROS_PER_SECOND).cast("double").alias("flagged_seconds"),
        F.count_if((lapse > 0) & (lapse <= short_lapse_seconds)).alias("short_lapses"),
    )
    return fill_missing_combinations(
        totals, policy=list(_EXPIRY_POLICIES), ttl_seconds=ttls
    )


def summarize_blocked_traffic(
    puts: DataFrame, requests: DataFrame, ttl_seconds: int = FLAG_TTL_SECONDS
) -> DataFrame:
    """Count each flagged IP's requests while blocked, before its first flag and after an expiry."""
    entries = materialize(entries_from_creation(puts, ttl_seconds), "entries")
    first_flags = entries.groupBy("ip").agg(F.min("created_at").alias("debut"))
    is_blocked = F.col("created_at").isNotNull()
    # An entry lasts as long as a time bucket, so no bucket has unblocked requests on both sides of
    # one. A single timestamp represents them all, so the join on IP sees only one row per bucket.
    buckets = with_live_entry(
        requests.select("ip", "arrived_at"), entries, "arrived_at", ttl_seconds
    )
    bucket = F.floor(F.unix_seconds("arrived_at") / ttl_seconds)
    buckets = buckets.groupBy("ip", bucket).agg(
        F.count_if(is_blocked).alias("blocked"),
        F.count_if(~is_blocked).alias("free"),
        F.min(F.when(~is_blocked, F.col("arrived_at"))).alias("free_at"),
    )
    before_first_flag = F.col("free_at") < F.col("debut")
    by_ip = first_flags.join(buckets, "ip", "left").groupBy("ip")
    return by_ip.agg(
        F.sum(F.col("blocked") + F.col("free")).alias("request_cnt"),
        F.sum("blocked").alias("blocked"),
        F.sum(F.when(before_first_flag, F.col("free"))).alias("before_flag"),
        F.sum(F.when(~before_first_flag, F.col("free"))).alias("after_lapse"),
    ).fillna(0)


def _aggregate_puts_per_entry(
    entries: DataFrame, puts: DataFrame, ttl_seconds: int
) -> DataFrame:
    put_values = puts.select("ip", "utime_end", "put_at")
    return (
        with_live_entry(put_values, entries, "put_at", ttl_seconds)
        .filter(F.col("created_at").isNotNull())
        .groupBy("ip", "created_at", "expires_at")
        .agg(F.count("*").alias("puts"), F.max("utime_end").alias("utime_end"))
    )
