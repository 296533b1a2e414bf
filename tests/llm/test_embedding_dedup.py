import math

import numpy as np
import pytest

from botwatch.llm import embedding_dedup, vamana
from botwatch.llm.embedding_dedup import GraphSettings, dedup_embeddings
from botwatch.llm.plans import near_duplicate_embeddings
from tests.llm.corpus import reference_component_ids, table
from tests.support import collect_sorted

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_clustered_vectors(seed: int) -> np.ndarray:
    """Generate singletons, pairs around cosine 0.9, and a dense cluster of a third of all rows."""
    rng = np.random.default_rng(seed)
    base = rng.normal(size=(900, 48))
    perturbed = base[:400] + 0.45 * rng.normal(size=(400, 48))
    dense_cluster = base[899] + 0.1 * rng.normal(size=(650, 48))
    return rng.permutation(
        np.vstack([base, perturbed, dense_cluster, base[:20], dense_cluster[:20]])
    )


def brute_force_adjacency(vectors: np.ndarray) -> np.ndarray:
    return (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )


def test_robust_pruning_keeps_one_neighbour_per_direction():
    angles = np.radians([0, 10, 11, 12, -30, -31])
    points = np.column_stack([np.cos(angles), np.sin(angles)])
    neighbours = vamana.robust_prune(
        points, np.array([0]), np.array([[5, 4, 3, 2, 1, -1]]), degree=3
    )
    assert neighbours.tolist() == [[1, 4, -1]]


def test_range_search_from_medoid_finds_more_matches_than_beam_width():
    points, queries = np.split(
        l2_normalize(make_clustered_vectors(1)).astype(np.float32), [1500]
    )
    graph = vamana.build(points, degree=16, beam=24)
    blocks = vamana.range_search(
        points, graph, queries, np.full(len(queries), -1), 0.1, beam=24
    )
    actual = np.vstack([mask for _, mask in blocks])
    expected = queries @ points.T >= 0.9
    has_match = expected.any(axis=1)
    assert (
        (actual & expected).sum(axis=1)[has_match] / expected.sum(axis=1)[has_match]
    ).mean() > 0.95


def test_sharded_search_has_high_recall_and_no_false_positives(spark, many_tasks):
    vectors = make_clustered_vectors(2)
    settings = GraphSettings(cluster_rows=200, shard_rows=400)
    result = dedup_embeddings(
        table(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA), 0.9, settings
    )
    ids, n_links, components, is_kept = map(
        np.array, zip(*collect_sorted(result.vectors))
    )

    adjacency = brute_force_adjacency(vectors)
    degrees = adjacency.sum(axis=1)
    expected = np.array(
        list(
            reference_component_ids(ids, zip(*np.nonzero(np.triu(adjacency)))).values()
        )
    )
    assert (n_links <= degrees).all() and (expected[components] == expected).all()
    recall = (n_links[degrees > 0] / degrees[degrees > 0]).mean()
    assert recall > 0.97 and result.recall == pytest.approx(recall, abs=0.01)
    assert n_links.sum() % 2 == 0
    assert ((n_links == 0) == (np.bincount(components)[components] == 1)).all()
    assert (components == expected).mean() > 0.99 and (
        is_kept == (ids == components)
    ).all()


def test_audit_rejects_low_recall_index_and_retry_recovers(spark):
    rng = np.random.default_rng(3)
    vectors = np.tile(rng.normal(size=(300, 48)), (2, 1)) + 0.25 * rng.normal(
        size=(600, 48)
    )
    input_df = table(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    with pytest.raises(RuntimeError, match="recall"):
        dedup_embeddings(
            input_df, 0.9, GraphSettings(cluster_rows=30, overlap=1, attempts=1)
        )
    assert (
        dedup_embeddings(
            input_df, 0.9, GraphSettings(cluster_rows=30, overlap=1)
        ).recall
        >= 0.95
    )


def test_audit_keeps_sampling_until_it_finds_rare_duplicate_pair(spark, monkeypatch):
    vectors = np.random.default_rng(4).normal(size=(40, 48))
    vectors[39] = vectors[38] + 0.01
    input_df = table(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    empty_df = spark.createDataFrame([], "id long, links long, linked_to long")
    monkeypatch.setattr(embedding_dedup, "_search", lambda *_: empty_df)
    with pytest.raises(RuntimeError, match="recall of only 0.000"):
        dedup_embeddings(input_df, 0.9, GraphSettings(audit_sample=8, attempts=1))


def test_recall_is_null_without_duplicate_pairs(spark, tmp_path):
    input_df = table(spark, enumerate(np.eye(3).tolist()), VECTORS_SCHEMA)
    input_df.write.parquet(str(tmp_path / "embeddings.parquet"))
    result = near_duplicate_embeddings(spark, str(tmp_path)).select("audited_recall")
    assert (
        result.dtypes == [("audited_recall", "double")]
        and collect_sorted(result) == [(None,)] * 3
    )


def test_single_precision_vectors_are_compared_in_double_precision(spark):
    pair = np.array([[1, 0], [0.9, math.sqrt(0.19)]], np.float32)
    cosine = l2_normalize(pair.astype(float))[1, 0].item()
    input_df = table(
        spark, enumerate(pair.tolist()), "vec_id long, embedding array<float>"
    )
    for threshold, n_links in ((cosine - 1e-12, 1), (cosine + 1e-12, 0)):
        assert (
            collect_sorted(dedup_embeddings(input_df, threshold).vectors, "n_links")
            == [(n_links,)] * 2
        )


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    valid_vectors = [
        [1.0, 1.0],
        [1.0, 1.0],
        [1e200, 1e200],
        [1.0, 1.0, 0.0],
        [-1.0, -1.0],
    ]
    rows = list(enumerate(valid_vectors + invalid_vectors + invalid_vectors))
    result = dedup_embeddings(
        table(spark, [*rows, rows[0], (None, [1.0, 1.0])], VECTORS_SCHEMA)
    )
    assert collect_sorted(result.vectors) == [
        (0, 2, 0, True),
        (1, 2, 0, False),
        (2, 2, 0, False),
        *[(vec_id, 0, vec_id, True) for vec_id in range(3, 17)],
    ]


@pytest.mark.parametrize("given", [[], [(7, [1.0])]])
def test_handles_empty_or_single_vector_input(spark, given):
    result = dedup_embeddings(table(spark, given, VECTORS_SCHEMA))
    assert collect_sorted(result.vectors) == [
        (vec_id, 0, vec_id, True) for vec_id, _ in given
    ]
