"""Logistic regression that classifies IPs as bots or humans using only behavioural features."""

import logging

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from botwatch.functions.epoch import MINUTE, floor_to
from botwatch.operators.detection import drop_missing_ip
from botwatch.operators.windows import aggregate_metrics
from botwatch.storage.folders import Folder, materialize
from botwatch.storage.tables import publish

_log = logging.getLogger(__name__)

# Number of score bins used to compute ROC AUC.
_SCORE_LEVELS = 100_000


def build_ip_profiles(requests: DataFrame) -> DataFrame:
    """Compute each IP's `request_cnt` and `features`: volume, peak rates and request type mix."""
    with_minute = drop_missing_ip(requests).withColumn(
        "minute", floor_to("unix_time", MINUTE)
    )
    per_ip = aggregate_metrics(with_minute, ["ip", "minute"]).groupBy("ip")
    return per_ip.agg(
        F.sum("cnt").alias("request_cnt"),
        F.array(_feature_aggregates()).alias("features"),
    )


def train(profiles: DataFrame, labels: DataFrame) -> LogisticRegressionModel:
    """Fit a model on the non-null labels outside the holdout set.

    One low-weight example per class is added as a prior, so the fit is defined even when there are
    no labels or they all belong to one class.
    """
    train_labels = labels.filter(~F.col("holdout") & F.col("is_bot").isNotNull())
    examples = profiles.join(train_labels, "ip").select(
        "features", "is_bot", F.lit(1.0).alias("weight")
    )
    prior = profiles.sparkSession.range(0, 2, 1, 1).select(
        F.array_repeat(F.lit(0.0), len(_feature_aggregates())),
        F.col("id") == 1,
        F.lit(0.01),
    )
    examples = examples.union(prior).withColumn("label", F.col("is_bot").cast("double"))
    regression = LogisticRegression(
        regParam=0.001, maxIter=30, tol=1e-4, weightCol="weight"
    )
    return regression.fit(_vectorize_features(examples))


def score(model: LogisticRegressionModel, profiles: DataFrame) -> DataFrame:
    """Predict each IP's `bot_score`, the probability that it is a bot."""
    bot_score = vector_to_array(F.col("probability"))[1].alias("bot_score")
    return model.transform(_vectorize_features(profiles)).select(
        "ip", "request_cnt", bot_score
    )


def evaluate_holdout(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row with the holdout set's IP count, ROC AUC and mean squared error."""
    is_bot = F.col("is_bot")
    holdout = scores.join(labels.filter(F.col("holdout") & is_bot.isNotNull()), "ip")
    score_bins = holdout.groupBy(
        F.floor(F.col("bot_score") * _SCORE_LEVELS).alias("level")
    ).agg(
        F.count_if(is_bot).cast("double").alias("bots"),
        F.count_if(~is_bot).cast("double").alias("people"),
        F.sum(F.pow(F.col("bot_score") - is_bot.cast("double"), 2)).alias(
            "squared_error"
        ),
    )
    negatives_below = (
        F.sum("people").over(Window.orderBy("level")) - F.col("people") / 2
    )
    ip_count = F.sum("bots") + F.sum("people")
    return score_bins.withColumn("wins", F.col("bots") * negatives_below).agg(
        F.zeroifnull(ip_count).cast("long").alias("ips"),
        F.try_divide(F.sum("wins"), F.sum("bots") * F.sum("people")).alias("roc_area"),
        F.try_divide(F.sum("squared_error"), ip_count).alias("mean_squared_error"),
    )


def classify(requests: DataFrame, labels: DataFrame, output: str) -> DataFrame:
    """Train a model, save it under `output`, and score every IP with the reloaded model.

    Holdout metrics and the model path are logged and written to `<output>/quality`.
    """
    profiles = materialize(build_ip_profiles(requests), "behaviour")
    model_path = Folder(requests.sparkSession, output).claim("model-").path
    train(profiles, labels).save(model_path)
    scores = score(LogisticRegressionModel.load(model_path), profiles)
    metrics = evaluate_holdout(scores, labels).withColumn(
        "model_path", F.lit(model_path)
    )
    _log.info(
        "held-out quality: %s", publish(metrics, f"{output}/quality").first().asDict()
    )
    return scores


def _feature_aggregates() -> list[Column]:
    """Return the feature expressions that aggregate an IP's per-minute metrics.

    Requests with a null event time count towards totals but not peaks.
    """
    cnt, views = F.col("cnt"), F.col("views")

    def log_peak(value: Column) -> Column:
        return F.log1p(F.max(F.when(F.col("minute").isNotNull(), value).otherwise(0)))

    volume = [F.log(F.sum(cnt)), F.log(F.count("*"))]
    peaks = [log_peak(value) for value in (cnt, F.col("uniq_cnt"), views, cnt - views)]
    ratios = [F.sum(name) / F.sum(cnt) for name in ("clicks", "views", "uniq_cnt")]
    return volume + peaks + ratios


def _vectorize_features(rows: DataFrame) -> DataFrame:
    return rows.withColumn("features", array_to_vector(F.col("features")))
