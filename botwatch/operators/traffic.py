"""Classify requests as bot or clean traffic, and report on both.

A bot request is one that falls in a suspect window of its own IP. Suspect windows overlap, so they
are first split into disjoint panes. Matching a request is then an equi-join on IP and pane that has
at most one match and distributes a hot IP across its panes. Reports pre-aggregate requests before
that join. The export needs every row, so it relies on adaptive execution to split skewed panes.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from botwatch.functions.epoch import HOUR, floor_to, utc_date
from botwatch.functions.metrics import request_counts
from botwatch.operators.detection import (
    drop_missing_ip,
    suspect_windows,
    drop_missing_event_time,
)
from botwatch.operators.joins import prefilter_by_keys
from botwatch.operators.ordering import top_per_group
from botwatch.rules import EVENT_TIME_RULE, Rule
from botwatch.storage.folders import materialize
from botwatch.storage.tables import publish


def find_bot_panes(requests: DataFrame, rule: Rule = EVENT_TIME_RULE) -> DataFrame:
    """Return each `ip` and `pane` covered by a suspect window.

    `opened` counts the suspect windows that start at the pane, and `peak_cnt` is the maximum
    request count among those that cover it.
    """
    pane_seconds = rule.windows.pane
    offset = F.explode(
        F.sequence(F.lit(0), F.lit(rule.windows.length - 1), F.lit(pane_seconds))
    )
    bot_panes = (
        suspect_windows(requests, rule)
        .withColumn("offset", offset)
        .groupBy("ip", F.try_add("utime_start", "offset").alias("pane"))
        .agg(
            F.count_if(F.col("offset") == 0).alias("opened"),
            F.max("cnt").alias("peak_cnt"),
        )
    )
    return materialize(bot_panes, "bot-panes")


def mark_bot_requests(requests: DataFrame, rule: Rule = EVENT_TIME_RULE) -> DataFrame:
    """Add an `is_bot` column. Rows without an event time are in no window, so they are clean."""
    return _with_is_bot(
        _with_pane(requests, rule), find_bot_panes(requests, rule)
    ).drop("pane")


def split_traffic(
    requests: DataFrame, path: str, rule: Rule = EVENT_TIME_RULE
) -> DataFrame:
    """Write clean and bot traffic as two tables partitioned by arrival date; return the clean one.

    The tables are the `traffic=clean` and `traffic=bot` partitions of one snapshot, so a single
    pass over the log writes both and a new run replaces both atomically.
    """
    labelled = mark_bot_requests(requests, rule).select(
        *requests.columns,
        F.when(F.col("is_bot"), "bot").otherwise("clean").alias("traffic"),
        utc_date(F.unix_seconds("arrived_at")).alias("arrival_date"),
    )
    published = publish(labelled, path, partition_by=["traffic", "arrival_date"])
    return published.filter(F.col("traffic") == "clean").select(requests.columns)


def merge_attack_episodes(
    requests: DataFrame, rule: Rule = EVENT_TIME_RULE
) -> DataFrame:
    """Merge each IP's overlapping or adjacent suspect windows into attacks."""
    pane_seconds = rule.windows.pane
    bot_panes = find_bot_panes(requests, rule)
    counts = _with_pane(requests, rule).groupBy("ip", "pane").count()
    same_pane = bot_panes.ip.eqNullSafe(counts.ip) & (bot_panes.pane == counts.pane)
    joined = bot_panes.join(counts, same_pane, "left").select(bot_panes["*"], "count")

    # Gaps and islands: `pane - row_num * pane_seconds` is constant within a run of adjacent panes.
    row_num = F.row_number().over(Window.partitionBy("ip").orderBy("pane")).cast("long")
    runs = joined.withColumn(
        "run", F.try_subtract("pane", row_num * pane_seconds)
    ).groupBy("ip", "run")
    return runs.agg(
        F.min("pane").alias("utime_start"),
        F.try_add(F.max("pane"), F.lit(pane_seconds)).alias("utime_end"),
        F.sum("opened").alias("suspect_windows"),
        F.max("peak_cnt").alias("peak_cnt"),
        F.sum("count").alias("request_cnt"),
    ).drop("run")


def profile_offenders(
    requests: DataFrame, rule: Rule = EVENT_TIME_RULE, top_n: int = 5
) -> DataFrame:
    """Return the suspect time range, request counts and top categories of each flagged IP."""
    valid_requests = drop_missing_ip(drop_missing_event_time(requests))
    bot_panes = find_bot_panes(valid_requests, rule)
    offenders = bot_panes.groupBy("ip").agg(
        F.sum("opened").alias("suspect_windows"),
        F.min("pane").alias("first_start"),
        F.try_add(F.max("pane"), F.lit(rule.windows.pane)).alias("last_end"),
    )
    activity = materialize(
        _aggregate_offender_activity(valid_requests, bot_panes, rule),
        "offender-activity",
    )
    totals = activity.groupBy("ip").agg(F.sum("cnt").alias("request_cnt"))

    bot_activity = _aggregate_bot_activity(activity, bot_panes)
    bot_totals = bot_activity.groupBy("ip").agg(F.sum("cnt").alias("bot_requests"))
    order = [F.isnull("category_id"), F.desc("cnt"), F.asc("category_id")]
    ranked = F.sort_array(F.collect_list(F.struct("rank_no", "category_id")))
    categories = top_per_group(bot_activity, ["ip"], order, top_n).groupBy("ip")
    categories = categories.agg(
        F.array_compact(ranked["category_id"]).alias("top_categories")
    )
    return offenders.join(totals, "ip").join(bot_totals, "ip").join(categories, "ip")


def compute_category_impact(
    requests: DataFrame, rule: Rule = EVENT_TIME_RULE
) -> DataFrame:
    """Compute total and bot clicks and views per category, and the ratio excluding bot traffic."""
    all_traffic = (
        drop_missing_event_time(requests).groupBy("category_id").agg(*request_counts())
    )
    bot_panes = find_bot_panes(requests, rule)
    bot_traffic = _aggregate_bot_activity(
        _aggregate_offender_activity(requests, bot_panes, rule), bot_panes
    )
    bot_traffic = bot_traffic.withColumnsRenamed(
        {"clicks": "bot_clicks", "views": "bot_views"}
    )
    sum_cols = ("clicks", "views", "bot_clicks", "bot_views")
    totals = (
        all_traffic.unionByName(bot_traffic, allowMissingColumns=True)
        .groupBy("category_id")
        .agg(
            *[F.zeroifnull(F.sum(name)).alias(name) for name in sum_cols],
            F.count("ip").alias("bot_ips"),
        )
    )
    clean_clicks = F.col("clicks") - F.col("bot_clicks")
    clean_views = F.col("views") - F.col("bot_views")
    return totals.withColumn("clean_ratio", F.try_divide(clean_clicks, clean_views))


def compute_hourly_bot_share(
    requests: DataFrame, rule: Rule = EVENT_TIME_RULE
) -> DataFrame:
    """Compute the bot share of requests and the number of new bot IPs per event-time hour."""
    hour = floor_to("unix_time", HOUR).alias("hour_start")
    counts = (
        _with_pane(drop_missing_event_time(requests), rule)
        .groupBy("ip", "pane", hour)
        .count()
    )
    ip_hours = _with_is_bot(counts, find_bot_panes(requests, rule)).groupBy(
        "ip", "hour_start"
    )
    ip_hours = ip_hours.agg(
        F.sum("count").alias("cnt"),
        F.sum(F.col("count") * F.col("is_bot").cast("int")).alias("bot_cnt"),
    )
    bot_hour = F.when(F.col("bot_cnt") > 0, F.col("hour_start"))
    ip_hours = ip_hours.withColumn(
        "debut", F.min(bot_hour).over(Window.partitionBy("ip"))
    )
    return ip_hours.groupBy("hour_start").agg(
        F.sum("cnt").alias("request_cnt"),
        F.sum("bot_cnt").alias("bot_requests"),
        (F.sum("bot_cnt") / F.sum("cnt")).alias("bot_share"),
        F.count("ip").alias("ips"),
        F.count(F.when(F.col("bot_cnt") > 0, F.col("ip"))).alias("bot_ips"),
        F.count(F.when(F.col("debut") == F.col("hour_start"), F.col("ip"))).alias(
            "new_bot_ips"
        ),
    )


def _with_pane(requests: DataFrame, rule: Rule) -> DataFrame:
    return requests.withColumn("pane", floor_to("unix_time", rule.windows.pane))


def _aggregate_offender_activity(
    requests: DataFrame, bot_panes: DataFrame, rule: Rule
) -> DataFrame:
    """Aggregate `cnt`, `clicks` and `views` per IP, pane and category for bot IPs.

    The prefilter is approximate, so a few other IPs may be included.
    """
    candidates = _with_pane(prefilter_by_keys(requests, bot_panes, "ip"), rule)
    return candidates.groupBy("ip", "pane", "category_id").agg(*request_counts())


def _aggregate_bot_activity(activity: DataFrame, bot_panes: DataFrame) -> DataFrame:
    """Sum `cnt`, `clicks` and `views` per IP and category, for bot requests only."""
    bot_activity = _join_panes(activity, bot_panes, "semi")
    sums = [F.sum(name).alias(name) for name in ("cnt", "clicks", "views")]
    return bot_activity.groupBy("ip", "category_id").agg(*sums)


def _with_is_bot(rows: DataFrame, bot_panes: DataFrame) -> DataFrame:
    is_bot = F.col("bot_pane").isNotNull().alias("is_bot")
    return _join_panes(rows, bot_panes, "left").select(*rows.columns, is_bot)


def _join_panes(rows: DataFrame, bot_panes: DataFrame, how: str) -> DataFrame:
    join_keys = bot_panes.select(
        F.col("ip").alias("bot_ip"), F.col("pane").alias("bot_pane")
    )
    same_pane = F.col("ip").eqNullSafe(F.col("bot_ip")) & (
        F.col("pane") == F.col("bot_pane")
    )
    return rows.join(join_keys, same_pane, how)
