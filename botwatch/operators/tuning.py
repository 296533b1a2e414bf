"""Rule evaluation and tuning: per-signal analysis, accuracy metrics and threshold grid search."""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botwatch.operators.bursts import prefilter_bursts
from botwatch.operators.detection import drop_missing_ip, suspect_windows
from botwatch.operators.settings import cross_join_param_grid, fill_missing_combinations
from botwatch.operators.windows import window_metrics
from botwatch.rules import EVENT_TIME_RULE, Rule, Windows

_SIGNAL_COLUMNS = ("rate_sign", "spread_sign", "ratio_sign")


def compute_window_signals(
    requests: DataFrame, rule: Rule = EVENT_TIME_RULE
) -> DataFrame:
    """Return `window_metrics` with a boolean column for each of the three signals."""
    signals = (rule.rate_sign(), rule.spread_sign(), rule.ratio_sign())
    return window_metrics(requests, rule.windows).withColumns(
        dict(zip(_SIGNAL_COLUMNS, signals))
    )


def compute_signal_overlap(
    requests: DataFrame, rule: Rule = EVENT_TIME_RULE
) -> DataFrame:
    """Count windows, IPs and requests for each of the eight signal combinations."""
    per_ip = compute_window_signals(requests, rule).groupBy(*_SIGNAL_COLUMNS, "ip")
    per_ip = per_ip.agg(F.count("*").alias("windows"), F.sum("cnt").alias("cnt"))
    totals = per_ip.groupBy(*_SIGNAL_COLUMNS).agg(
        F.sum("windows").alias("ip_windows"),
        F.count("ip").alias("ips"),
        F.sum("cnt").alias("request_cnt"),
    )
    return fill_missing_combinations(
        totals, **dict.fromkeys(_SIGNAL_COLUMNS, (False, True))
    )


def find_near_misses(requests: DataFrame, rule: Rule = EVENT_TIME_RULE) -> DataFrame:
    """Find IPs that trigger two signals in a window but never three, and which one is missing."""
    rate, spread, ratio = (F.col(signal) for signal in _SIGNAL_COLUMNS)
    signal_count = rate.cast("int") + spread.cast("int") + ratio.cast("int")
    # Any two signals include rate or spread, and N distinct categories need at least N requests.
    relaxed_rule = replace(rule, count_over=min(rule.count_over, rule.categories_over))
    candidates = prefilter_bursts(drop_missing_ip(requests), relaxed_rule)
    per_ip = (
        compute_window_signals(candidates, rule).filter(signal_count >= 2).groupBy("ip")
    )
    summary = per_ip.agg(
        F.count_if(~rate).alias("lacking_rate"),
        F.count_if(~spread).alias("lacking_spread"),
        F.count_if(~ratio).alias("lacking_ratio"),
        F.max("cnt").alias("peak_cnt"),
        F.max("utime_end").alias("utime_end"),
        F.max(signal_count).alias("most_signs"),
    )
    return summary.filter(F.col("most_signs") == 2).drop("most_signs")


def evaluate_accuracy(
    requests: DataFrame, labels: DataFrame, rule: Rule = EVENT_TIME_RULE
) -> DataFrame:
    """Compute the rule's confusion matrix, precision and recall over IPs with a known `is_bot`."""
    suspects = suspect_windows(drop_missing_ip(requests), rule).select(
        "ip", F.lit(True).alias("flagged")
    )
    predictions = _drop_null_labels(labels).join(suspects.distinct(), "ip", "left")
    is_bot = F.col("is_bot")
    is_flagged = F.col("flagged").isNotNull()
    true_positives = F.count_if(is_flagged & is_bot)
    return predictions.agg(
        true_positives.alias("true_pos"),
        F.count_if(is_flagged & ~is_bot).alias("false_pos"),
        F.count_if(~is_flagged & is_bot).alias("false_neg"),
        F.count_if(~is_flagged & ~is_bot).alias("true_neg"),
        F.try_divide(true_positives, F.count_if(is_flagged)).alias("precision_score"),
        F.try_divide(true_positives, F.count_if(is_bot)).alias("recall_score"),
    )


def score_thresholds(
    requests: DataFrame,
    labels: DataFrame,
    count_over: Sequence[int],
    categories_over: Sequence[int],
    ratio_over: Sequence[float],
    windows: Windows = Windows(),
) -> DataFrame:
    """Compute F1 on training and holdout IPs for every combination of the three thresholds.

    Only the highest threshold a window exceeds in each list matters, so each IP reduces to a set of
    such triples no larger than the grid, and IPs with identical sets are scored together.
    """
    grid = {
        "count_over": count_over,
        "categories_over": categories_over,
        "ratio_over": [float(ratio) for ratio in ratio_over],
    }
    signals = (Rule.rate_sign, Rule.spread_sign, Rule.ratio_sign)
    highest_exceeded = [
        F.array_max(
            F.array([F.when(signal(Rule(**{name: v})), v) for v in values])
        ).alias(name)
        for (name, values), signal in zip(grid.items(), signals)
    ]
    candidates = prefilter_bursts(
        drop_missing_ip(requests), Rule(count_over=min(count_over), windows=windows)
    )
    exceeded = (
        window_metrics(candidates, windows)
        .select("ip", *highest_exceeded)
        .dropna()
        .groupBy("ip")
        .agg(F.sort_array(F.collect_set(F.struct(*grid))).alias("reached"))
    )
    ip_groups = (
        _drop_null_labels(labels)
        .join(exceeded, "ip", "left")
        .groupBy("is_bot", "holdout", "reached")
    )

    def meets_thresholds(level: Column) -> Column:
        return reduce(and_, [level[name] >= F.col(name) for name in grid])

    def f1(in_split: Column) -> Column:
        is_flagged = F.col("flagged")
        is_bot = F.col("is_bot")

        def count_ips(condition: Column) -> Column:
            return F.sum(F.when(in_split & condition, F.col("count")).otherwise(0))

        return F.try_divide(
            2 * count_ips(is_flagged & is_bot),
            count_ips(is_flagged) + count_ips(is_bot),
        )

    trials = cross_join_param_grid(ip_groups.count(), **grid).withColumn(
        "flagged", F.exists("reached", meets_thresholds)
    )
    scores = trials.groupBy(*grid).agg(
        f1(~F.col("holdout")).alias("train_f1"),
        f1(F.col("holdout")).alias("holdout_f1"),
    )
    return fill_missing_combinations(scores, **grid)


def select_best_thresholds(scores: DataFrame) -> DataFrame:
    """Return the `score_thresholds` row with the best training F1; stricter thresholds win ties."""
    order = ["train_f1", "count_over", "categories_over", "ratio_over"]
    return scores.orderBy(order, ascending=False).limit(1)


def _drop_null_labels(labels: DataFrame) -> DataFrame:
    return labels.filter(F.col("is_bot").isNotNull())
