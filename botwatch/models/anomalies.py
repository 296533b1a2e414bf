"""Unsupervised, threshold-free anomaly scoring of each IP's windows against all windows.

Each window is binned into a coarse grid over four features, and the model is the histogram of
windows per cell. It is built with one aggregation and has at most 63 * 5 * 5 * 5 rows.
"""

from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from botwatch.operators.windows import window_metrics
from botwatch.rules import EVENT_TIME_RULE, Rule
from botwatch.storage.folders import materialize

TRAITS = ("volume", "variety", "clicking", "odd_types")


def score_windows(requests: DataFrame, rule: Rule = EVENT_TIME_RULE) -> DataFrame:
    """Return the `anomaly_score`, rank and most anomalous feature for each IP and window.

    The score is the negative log of the estimated frequency of such a window. Rank 1 is the most
    anomalous, and equal scores share a rank. `rule_flags` marks windows the rule already detects,
    so the rows of interest are the top-ranked ones where it is false.
    """
    metrics = window_metrics(requests, rule.windows).withColumn(
        "rule_flags", rule.matches()
    )
    windows = materialize(metrics.drop("utime_end", "ratio"), "windows").withColumns(
        _trait_columns()
    )
    model = _score_cells(windows.groupBy(*TRAITS).count())
    return windows.join(F.broadcast(model), list(TRAITS)).drop(*TRAITS)


def _trait_columns() -> dict[str, Column]:
    """Bin the request count by powers of two, and three ratios into five bins each.

    The ratios use additive smoothing with two pseudo-requests, so a visitor whose only request is
    a click does not look like one who never views.
    """
    cnt = F.col("cnt")
    clicks = F.col("clicks")
    views = F.col("views")
    ratios = (
        (F.col("uniq_cnt") + 1) / (cnt + 2),
        (clicks + 1) / (clicks + views + 2),
        (cnt - clicks - views) / (cnt + 2),
    )
    return dict(
        zip(TRAITS, [F.floor(F.log2(cnt)), *[F.floor(5 * ratio) for ratio in ratios]])
    )


def _score_cells(cells: DataFrame) -> DataFrame:
    """Score each cell by the geometric mean of its joint frequency and its product of marginals.

    The joint frequency detects rare combinations of common feature values. The marginals prevent a
    large botnet, which fills its own cell, from being scored as normal.
    """
    total = F.sum("count").over(Window.partitionBy())
    marginals = {
        name: F.sum("count").over(Window.partitionBy(name)) / total for name in TRAITS
    }
    rarest = F.least(
        *[
            F.struct(marginals[name].alias("share"), F.lit(name).alias("trait"))
            for name in TRAITS
        ]
    )
    score = -F.log(reduce(mul, marginals.values(), F.col("count") / total)) / 2
    scored = cells.withColumns(
        {"anomaly_score": score, "oddest_trait": rarest["trait"]}
    )

    tied_count = F.sum("count").over(Window.partitionBy("anomaly_score"))
    cumulative_count = F.sum("count").over(Window.orderBy(F.desc("anomaly_score")))
    return scored.withColumn("rank_no", cumulative_count - tied_count + 1).drop("count")
