"""Flag store maintenance and flag journal reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botwatch.functions.epoch import seconds_between
from botwatch.operators import flag_journal
from botwatch.operators.detection import drop_missing_ip, suspect_windows
from botwatch.plans import sql_parts as sql
from botwatch.sources.tables import read_table
from botwatch.storage.flags import FlagTable
from botwatch.storage.folders import new_folder
from botwatch.storage.tables import publish

# Flag TTLs to compare, in seconds.
TTL_CHOICES = (60, 90, 180, 600)


def list_active_flags(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the flags active at `as_of`, which defaults to the journal's latest write time."""
    flags = flag_journal.get_active_flags(
        read_table(spark, data_dir, "flag_puts"), as_of
    )
    return flags.select(
        "ip", "utime_end", "expires_at", flag_journal.format_flag_line()
    )


ACTIVE_FLAGS_SQL = f"""
    SELECT ip, utime_end, expires_at, ip || ', ' || utime_end AS line
    FROM {sql.entries()} WHERE expires_at > (SELECT max(put_at) FROM flag_puts)"""


def flag_store_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert detected suspects into a copy of the flag store and return the outcome per IP."""
    suspects = suspect_windows(drop_missing_ip(read_table(spark, data_dir, "requests")))
    return _copy_flag_store(spark, data_dir, output).merge(
        suspects, F.current_timestamp()
    )


FLAG_STORE_MERGE_SQL = f"""
    WITH kept AS (SELECT trim(ip, ' ') AS ip, max(utime_end) AS old_end FROM flag_store GROUP BY 1),
    found AS (
        SELECT trim(ip, ' ') AS ip, max(utime_end) AS new_end
        FROM {sql.suspects(sql.REQUESTS_WITH_IP_AND_TIME)} GROUP BY 1)
    SELECT ip, old_end AS old_utime_end, greatest(old_end, new_end) AS utime_end,
           CASE WHEN old_end IS NULL THEN 'inserted'
                WHEN new_end > old_end THEN 'updated' ELSE 'kept' END AS outcome
    FROM kept FULL JOIN found USING (ip)"""


def flag_store_purge(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Purge expired entries from a copy of the flag store, by default as of its latest entry."""
    table = _copy_flag_store(spark, data_dir, output)
    now = (
        flag_journal.max_timestamp(table.read(), "created_at")
        if as_of is None
        else F.lit(as_of)
    )
    table.purge(now)
    seconds_left = seconds_between(now, "expires_at").alias("seconds_left")
    return table.read().select("ip", "utime_end", "expires_at", seconds_left)


FLAG_STORE_PURGE_SQL = """
    SELECT ip, utime_end, created_at + INTERVAL 90 SECOND AS expires_at,
           (epoch_us(expires_at) - epoch_us(max(created_at) OVER ())) / 1e6 AS seconds_left
    FROM flag_store QUALIFY seconds_left > 0"""


def flag_journal_compaction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one current value per IP, marking where last-write-wins would give a stale value."""
    compacted = flag_journal.compact_journal(read_table(spark, data_dir, "flag_puts"))
    return publish(compacted, output or new_folder(spark, "compacted-flags"))


FLAG_JOURNAL_COMPACTION_SQL = """
    SELECT *, last_written < utime_end AS stale
    FROM (SELECT ip, max(utime_end) AS utime_end, count(*) AS puts, max(put_at) AS last_put_at,
                 last(utime_end ORDER BY put_at, utime_end) AS last_written
          FROM flag_puts GROUP BY ip)"""


def flag_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every flag entry from the journal, with the gap since the IP's previous expiry."""
    history = flag_journal.build_entry_history(read_table(spark, data_dir, "flag_puts"))
    return flag_journal.with_lapse_seconds(history)


_LAPSE_SQL = """
    (epoch_us(created_at) - epoch_us(lag(expires_at) OVER (PARTITION BY ip ORDER BY created_at)))
    / 1e6"""

FLAG_LIFETIMES_SQL = f"SELECT *, {_LAPSE_SQL} AS lapse_seconds FROM {sql.entries()}"


def flag_count_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, created and expired flags per minute, for store sizing and monitoring."""
    return flag_journal.build_count_timeline(read_table(spark, data_dir, "flag_puts"))


FLAG_COUNT_TIMELINE_SQL = f"""
    WITH spans AS MATERIALIZED (
        SELECT epoch(created_at) AS born, epoch(expires_at) AS gone FROM {sql.entries()}),
    ticks AS (
        SELECT 60 * unnest(range(ceil(min(born) / 60)::BIGINT, ceil(max(gone) / 60)::BIGINT + 1))
               AS as_of
        FROM spans)
    SELECT as_of,
           (SELECT count(*) FROM spans WHERE born <= as_of AND as_of < gone) AS live_flags,
           (SELECT count(*) FROM spans WHERE born <= as_of AND as_of - 60 < born) AS created,
           (SELECT count(*) FROM spans WHERE gone <= as_of AND as_of - 60 < gone) AS expired
    FROM ticks"""


def flag_expiry_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare total flagged time and the number of short coverage gaps by TTL and expiry policy."""
    return flag_journal.compare_expiry_policies(
        read_table(spark, data_dir, "flag_puts"), TTL_CHOICES
    )


_EXTENDED_ENTRIES_SQL = """(
    SELECT ip, min(put_at) AS created_at, max(put_at) + INTERVAL {ttl} SECOND AS expires_at
    FROM (SELECT *, count(*) FILTER (epoch_us(put_at) - epoch_us(previous) >= {ttl} * 1000000)
                        OVER (PARTITION BY ip ORDER BY put_at) AS run
          FROM (SELECT *, lag(put_at) OVER (PARTITION BY ip ORDER BY put_at) AS previous
                FROM flag_puts))
    GROUP BY ip, run)"""

FLAG_EXPIRY_COMPARISON_SQL = " UNION ALL ".join(
    f"""
    SELECT '{policy}' AS policy, {ttl} AS ttl_seconds, count(*) AS entries,
           coalesce(sum(epoch_us(expires_at) - epoch_us(created_at)), 0) / 1e6 AS flagged_seconds,
           count(*) FILTER (lapse > 0 AND lapse <= 60) AS short_lapses
    FROM (SELECT *, {_LAPSE_SQL} AS lapse FROM {entries})"""
    for ttl in TTL_CHOICES
    for policy, entries in (
        ("created", sql.entries(ttl=ttl)),
        ("modified", _EXTENDED_ENTRIES_SQL.format(ttl=ttl)),
    )
)


def requests_blocked_by_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each flagged IP's requests blocked by an active flag and those allowed through."""
    puts, requests = (
        read_table(spark, data_dir, name) for name in ("flag_puts", "requests")
    )
    return flag_journal.summarize_blocked_traffic(puts, requests)


BLOCKED_REQUESTS_SQL = f"""
    WITH matched AS (
        SELECT r.ip, arrived_at, e.ip IS NOT NULL AS met_flag
        FROM requests r LEFT JOIN {sql.entries()} e
            ON r.ip = e.ip AND created_at <= arrived_at AND arrived_at < expires_at)
    SELECT ip, count(arrived_at) AS request_cnt, count(*) FILTER (met_flag) AS blocked,
           count(*) FILTER (arrived_at < debut) AS before_flag,
           count(*) FILTER (arrived_at >= debut AND NOT met_flag) AS after_lapse
    FROM (SELECT ip, min(put_at) AS debut FROM flag_puts GROUP BY ip) LEFT JOIN matched USING (ip)
    GROUP BY ip"""


def _copy_flag_store(
    spark: SparkSession, data_dir: str, output: str | None
) -> FlagTable:
    table = FlagTable(spark, output or new_folder(spark, "flags"))
    table.load(read_table(spark, data_dir, "flag_store"))
    return table
