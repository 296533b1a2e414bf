"""Detection latency of a detector that evaluates the rule every minute."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from botwatch.functions.epoch import MINUTE, floor_div, period_start
from botwatch.functions.metrics import request_counts
from botwatch.operators.detection import drop_missing_ip, drop_missing_event_time
from botwatch.operators.joins import prefilter_by_keys
from botwatch.operators.traffic import find_bot_panes
from botwatch.operators.windows import assign_windows
from botwatch.rules import EVENT_TIME_RULE, Rule, Windows
from botwatch.storage.folders import materialize

_WINDOW_KEY = ["ip", "utime_start"]
_METRIC_COLUMNS = ("cnt", "clicks", "views", "uniq_cnt")


def first_evaluation_time() -> Column:
    """Return the first minute boundary after a request's arrival, when it is first counted."""
    return period_start("arrived_at", MINUTE) + MINUTE


def evaluate_every_minute(increments: DataFrame, rule: Rule) -> DataFrame:
    """Re-evaluate the rule for each IP's window at every minute in which it receives new data.

    Each input row adds `cnt`, `clicks` and `views` to a window at its `minute` and may have a
    `category_id`. The result has the first minute at which the window was suspect (`alert_time`,
    null if never), its count at that time (`alert_cnt`), its `final_cnt`, and whether it was
    suspect at the last evaluation (`upheld`).
    """
    first_seen = increments.dropna(subset="category_id").groupBy(
        *_WINDOW_KEY, "category_id"
    )
    first_seen = first_seen.agg(
        F.min("minute").alias("minute"), F.lit(1).alias("uniq_cnt")
    )
    running_window = Window.partitionBy(_WINDOW_KEY).orderBy("minute")
    metrics = increments.unionByName(first_seen, allowMissingColumns=True).fillna(
        0, _METRIC_COLUMNS
    )
    metrics = metrics.groupBy(*_WINDOW_KEY, "minute").agg(
        *[
            F.sum(F.sum(name)).over(running_window).alias(f"all_{name}")
            for name in _METRIC_COLUMNS
        ]
    )
    is_suspect = rule.matches("all_")
    return metrics.groupBy(_WINDOW_KEY).agg(
        F.min(F.when(is_suspect, F.col("minute"))).alias("alert_time"),
        F.min(F.when(is_suspect, F.col("all_cnt"))).alias("alert_cnt"),
        F.max("all_cnt").alias("final_cnt"),
        F.max_by(is_suspect, "minute").alias("upheld"),
    )


def compute_detection_delays(
    requests: DataFrame, rule: Rule = EVENT_TIME_RULE
) -> DataFrame:
    """Compute when each attack (a contiguous run of an IP's suspect windows) would be flagged.

    `delay_seconds` is the time from the attack's first event to its `flag_time`. `made_before` and
    `arrived_before` count its requests before `flag_time`, by event time and by arrival time.
    """
    # Measure time in panes so that extreme timestamps cannot overflow the window bounds.
    pane_seconds = rule.windows.pane
    windows = Windows(
        rule.windows.length // pane_seconds, rule.windows.slide // pane_seconds
    )
    events = drop_missing_ip(drop_missing_event_time(requests)).withColumn(
        "pane", floor_div("unix_time", pane_seconds)
    )
    rescaled = events.withColumn("unix_time", F.col("pane"))
    bot_panes = find_bot_panes(rescaled, replace(rule, windows=windows))
    row_num = F.row_number().over(Window.partitionBy("ip").orderBy("pane"))
    bot_panes = bot_panes.withColumn("attack", F.col("pane") - row_num)

    keys = [
        "ip",
        "pane",
        "category_id",
        floor_div("unix_time", MINUTE).alias("made_in"),
    ]
    increments = prefilter_by_keys(events, bot_panes, "ip").groupBy(
        *keys, first_evaluation_time().alias("minute")
    )
    increments = increments.agg(
        *request_counts(), F.min("unix_time").alias("first_time")
    )
    increments = materialize(
        increments.join(bot_panes, ["ip", "pane"]), "attack-tallies"
    )

    alerts = evaluate_every_minute(assign_windows(increments, windows, "pane"), rule)
    attacks = bot_panes.join(
        alerts.withColumnRenamed("utime_start", "pane"), ["ip", "pane"], "left"
    )
    attacks = attacks.groupBy("ip", "attack").agg(
        F.try_multiply(F.min("pane"), F.lit(pane_seconds)).alias("utime_start"),
        F.try_multiply(F.max("pane") + 1, F.lit(pane_seconds)).alias("utime_end"),
        F.min(F.when(F.col("opened") > 0, F.col("alert_time"))).alias("flag_time"),
    )

    def count_requests_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("cnt")).otherwise(0))

    per_minute = increments.groupBy("ip", "attack", "made_in", "minute").agg(
        F.sum("cnt").alias("cnt"), F.min("first_time").alias("first_made")
    )
    timelines = per_minute.join(attacks, ["ip", "attack"]).groupBy(
        "ip", "utime_start", "utime_end"
    )
    return timelines.agg(
        F.sum("cnt").alias("request_cnt"),
        F.min("first_made").alias("first_time"),
        F.min("flag_time").alias("flag_time"),
        F.try_subtract(F.min("flag_time"), F.min("first_made")).alias("delay_seconds"),
        count_requests_if(F.col("first_made") < F.col("flag_time")).alias(
            "made_before"
        ),
        count_requests_if(F.col("minute") <= F.col("flag_time")).alias(
            "arrived_before"
        ),
    )
