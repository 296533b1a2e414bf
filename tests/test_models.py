"""Test the ML models using holdout metrics and NumPy reference implementations."""

import random

import numpy as np
import pytest

from botwatch.models.anomalies import score_windows
from botwatch.models.classifier import classify
from botwatch.models.clusters import cluster_ips
from botwatch.plans import learning
from botwatch.plans import sql_parts as sql
from botwatch.schemas import TABLE_SCHEMAS
from tests import odd_tables
from tests.support import (
    T0,
    make_burst,
    connect_duckdb,
    make_df,
    collect_sorted,
    make_request,
)


def compute_roc_auc(scores, is_bot):
    differences = scores[is_bot, None] - scores[None, ~is_bot]
    return (np.sign(differences).mean() + 1) / 2


def compute_squared_distances(points, labels):
    """Return each point's squared distance to its assigned centroid and to all centroids."""
    cluster_ids, assignments = np.unique(labels, return_inverse=True)
    centroids = np.array(
        [points[labels == cluster_id].mean(axis=0) for cluster_id in cluster_ids]
    )
    distances = ((points[:, None] - centroids[None]) ** 2).sum(axis=2)
    return distances[np.arange(len(points)), assignments], distances


def compute_reference_kmeans_cost(points, seed):
    rng = np.random.default_rng(seed)
    distances = ((points - rng.choice(points)) ** 2).sum(axis=1, keepdims=True)
    while distances.shape[1] < 8:
        min_distances = distances.min(axis=1)
        centroid = rng.choice(points, p=min_distances / min_distances.sum())
        distances = np.column_stack([distances, ((points - centroid) ** 2).sum(axis=1)])
    for _ in range(50):
        assigned_distances, distances = compute_squared_distances(
            points, distances.argmin(axis=1)
        )
    return assigned_distances.sum()


def test_classifier_generalizes_to_holdout_ips(spark, sample_dir, tmp_path):
    scores_df = learning.bot_classifier(spark, sample_dir, str(tmp_path))
    scores = dict(collect_sorted(scores_df, "ip", "bot_score"))
    labelled = connect_duckdb(sample_dir).sql(f"""
        SELECT ip, is_bot, holdout, max(timed) AS peak
        FROM (SELECT ip, count(unix_time) AS timed FROM requests
              GROUP BY ip, {sql.floor_to("unix_time", 60)})
        JOIN ip_labels USING (ip) WHERE is_bot IS NOT NULL GROUP BY ALL""")
    ips, is_bot, is_held_out, peaks = map(np.array, zip(*labelled.fetchall()))
    y_score = np.array([scores[ip] for ip in ips[is_held_out]])
    y_true = is_bot[is_held_out]

    auc = compute_roc_auc(y_score, y_true)
    brier_score = ((y_score - y_true) ** 2).mean()
    assert all(0 <= score <= 1 for score in scores.values())
    assert auc >= compute_roc_auc(peaks[is_held_out], y_true) - 0.03
    assert brier_score < ((is_bot[~is_held_out].mean() - y_true) ** 2).mean()

    reported_metrics = spark.read.parquet(str(tmp_path / "quality")).first()
    assert reported_metrics[:3] == pytest.approx(
        (len(y_true), auc, brier_score), abs=1e-3
    )


def test_holdout_labels_do_not_leak_into_scores(spark, tmp_path):
    requests_df = make_df(spark, odd_tables.requests())
    labels = odd_tables.ip_labels()
    flipped_labels = [
        (ip, not is_bot if holdout else is_bot, holdout)
        for ip, is_bot, holdout in labels
    ]
    original_scores, flipped_scores = (
        collect_sorted(
            classify(
                requests_df,
                make_df(spark, label_rows, TABLE_SCHEMAS["ip_labels"]),
                str(tmp_path),
            )
        )
        for label_rows in (labels, flipped_labels)
    )
    assert [row[0] for row in original_scores] == sorted(
        {row.ip for row in odd_tables.requests()} - {None}
    )
    assert [row[2] for row in original_scores] == pytest.approx(
        [row[2] for row in flipped_scores], abs=1e-6
    )


def test_classifier_returns_neutral_scores_without_labels(spark, tmp_path):
    requests_df = make_df(
        spark, [*make_burst("bot", T0), make_request("untimed", None, None, None, T0)]
    )
    scores_df = classify(
        requests_df, make_df(spark, [], TABLE_SCHEMAS["ip_labels"]), str(tmp_path)
    )
    assert collect_sorted(scores_df) == [("bot", 60, 0.5), ("untimed", 1, 0.5)]


def test_clustering_cost_is_close_to_best_reference_kmeans(spark, data_dir, tmp_path):
    actual = collect_sorted(learning.behaviour_clusters(spark, data_dir, str(tmp_path)))
    counts = connect_duckdb(data_dir).sql(f"""
        SELECT ip, count(*), count(DISTINCT category_id), {sql.CLICKS}
        FROM requests WHERE ip IS NOT NULL GROUP BY ip""")
    assert [row[:-1] for row in actual] == sorted(counts.fetchall())

    requests, categories, clicks, labels = np.array([row[1:] for row in actual]).T
    points = np.column_stack(
        [np.log(requests), np.log1p(categories), clicks / requests]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assigned_distances, distances = compute_squared_distances(points, labels)
    assert set(labels) <= set(range(8))
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.95
    assert assigned_distances.sum() <= 1.5 * min(
        compute_reference_kmeans_cost(points, seed) for seed in range(10)
    )

    cluster_sizes = collect_sorted(
        spark.read.parquet(str(tmp_path)), "cluster_no", "ips"
    )
    assert cluster_sizes == list(zip(*np.unique(labels, return_counts=True)))


@pytest.mark.parametrize("kinds", [1, 2])
def test_cluster_count_is_limited_by_distinct_feature_vectors(spark, kinds):
    requests = [
        row for host in range(6) for row in make_burst(str(host), T0, 1 + host % kinds)
    ]
    assert (
        len(set(collect_sorted(cluster_ips(make_df(spark, requests)), "cluster_no")))
        == kinds
    )


def test_bots_missed_by_rule_rank_as_top_anomalies(spark):
    rng = random.Random(10)
    requests = make_burst("scraper", T0, 200, types=["view"]) + make_burst(
        "pinger", T0, 40, [1], ["ping"]
    )
    for person in range(400):
        types = rng.choices(["view", "view", "click"], k=6)
        count = rng.randint(1, 6)
        requests += make_burst(f"person {person}", T0 + 60 * person, count, types=types)

    scores_df = score_windows(
        make_df(spark, [*requests, make_request(None, T0, "view", None)])
    )
    ranking = collect_sorted(scores_df, "rank_no", "ip", "rule_flags")
    assert len(ranking) == 2 * 403
    assert {row[1:] for row in ranking[:4]} == {("pinger", False), ("scraper", False)}


def test_labelled_bots_have_higher_anomaly_scores_than_humans(spark, sample_dir):
    scores_df = learning.window_anomaly_scores(spark, sample_dir)
    max_scores = dict(collect_sorted(scores_df.groupBy("ip").max("anomaly_score")))
    labels = connect_duckdb(sample_dir).sql(
        "SELECT ip, is_bot FROM ip_labels WHERE is_bot IS NOT NULL"
    )
    labelled_scores = [
        (max_scores[ip], is_bot) for ip, is_bot in labels.fetchall() if ip in max_scores
    ]
    assert compute_roc_auc(*map(np.array, zip(*labelled_scores))) > 0.85


def test_category_transition_counts_are_persisted(spark, odd_dir, tmp_path):
    scores_df = learning.category_path_scores(spark, odd_dir, str(tmp_path))
    transitions_df = spark.read.parquet(str(tmp_path))
    assert collect_sorted(transitions_df.groupBy().sum("moves")) == collect_sorted(
        scores_df.groupBy().sum("moves")
    )
