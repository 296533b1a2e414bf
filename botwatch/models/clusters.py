"""Unsupervised client segmentation with k-means."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botwatch.operators.detection import drop_missing_ip
from botwatch.operators.windows import aggregate_metrics
from botwatch.storage.folders import cached, materialize

_FEATURE_COLUMNS = ("volume", "spread", "click_share")

# K-means can converge to a poor local optimum, so keep the best of several runs.
_SEEDS = (1, 2, 3)


def cluster_ips(requests: DataFrame, num_clusters: int = 8) -> DataFrame:
    """Return each IP's counts, three standardised features and `cluster_no`.

    The features are the log request count, the log distinct category count and the click share.
    """
    counts = aggregate_metrics(drop_missing_ip(requests), ["ip"]).withColumnRenamed(
        "cnt", "request_cnt"
    )
    features = (
        F.log("request_cnt"),
        F.log1p("uniq_cnt"),
        F.col("clicks") / F.col("request_cnt"),
    )
    points = materialize(
        counts.withColumns(dict(zip(_FEATURE_COLUMNS, features))), "points"
    )

    stat_exprs = [
        F.struct(F.avg(c), F.stddev_pop(c), F.min(c) < F.max(c))
        for c in _FEATURE_COLUMNS
    ]
    feature_stats = dict(zip(_FEATURE_COLUMNS, points.agg(*stat_exprs).first()))
    scaled = {
        feature: (F.col(feature) - mean) / stddev if has_variance else F.lit(0.0)
        for feature, (mean, stddev, has_variance) in feature_stats.items()
    }
    points = points.withColumns(scaled)
    if not any(has_variance for _, _, has_variance in feature_stats.values()):
        return points.withColumn("cluster_no", F.lit(0))

    distinct_points = materialize(
        points.groupBy(*_FEATURE_COLUMNS).count(), "distinct-points"
    )
    with cached(_with_feature_vector(distinct_points)) as weighted_points:
        model = _fit_best_model(
            weighted_points, min(num_clusters, weighted_points.count())
        )
    return model.transform(_with_feature_vector(points)).drop("features")


def describe_clusters(clustered: DataFrame) -> DataFrame:
    """Return each cluster's size and feature means."""
    means = [F.avg(feature).alias(f"mean_{feature}") for feature in _FEATURE_COLUMNS]
    return clustered.groupBy("cluster_no").agg(F.count("*").alias("ips"), *means)


def _fit_best_model(weighted_points: DataFrame, num_clusters: int) -> KMeansModel:
    """Fit one model per seed and return the one with the lowest training cost.

    Training uses weighted distinct points because, with small counts, most IPs have the same
    features as other IPs.
    """

    @inheritable_thread_target(weighted_points.sparkSession)
    def fit(seed: int) -> KMeansModel:
        kmeans = KMeans(k=num_clusters, seed=seed, tol=0.01, weightCol="count")
        return kmeans.setPredictionCol("cluster_no").fit(weighted_points)

    with ThreadPoolExecutor(len(_SEEDS)) as pool:
        return min(pool.map(fit, _SEEDS), key=lambda model: model.summary.trainingCost)


def _with_feature_vector(points: DataFrame) -> DataFrame:
    return points.withColumn("features", array_to_vector(F.array(*_FEATURE_COLUMNS)))
