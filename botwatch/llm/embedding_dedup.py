"""Near-duplicate embedding detection using a RobustPrune graph over overlapping cluster shards.

1. Deduplicate identical vectors, using the smallest id as the representative.
2. Assign each vector to its nearest clusters, and split oversized clusters into several shards.
3. Build a graph per shard, then merge each vector's neighbour lists across its shards.
4. Search the shards of each vector's clusters, and verify every match in double precision.
5. Audit recall by comparing blocks of vectors with all others until enough have links or no blocks
   remain. If recall is too low, rebuild and search again with more overlap and a wider beam.

Links are counted in the task that finds them, which emits only enough to preserve connectivity.
"""

import logging
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botwatch.llm.batches import to_list_array
from botwatch.llm.forest import find_components
from botwatch.llm.shard_search import (
    SEARCH_RESULT_SCHEMA,
    Shard,
    vector_dimensions,
    find_links_between_shards,
    build_neighbour_lists,
    normalize_vectors,
)
from botwatch.llm.vector_clusters import Clusters, drop_near_duplicates
from botwatch.operators.joins import salted_join
from botwatch.storage.folders import Materializer, materialize, scratch_tables

_BLOCK_SIZE = 1024

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class GraphSettings:
    """Graph index settings. Only samples are ever collected to the driver.

    They have about `fit_sample` or `audit_sample` rows. The recall audit keeps drawing samples
    until `audit_linked` of the sampled vectors have links.
    """

    cluster_rows: int = 1000
    shard_rows: int = 2000
    overlap: int = 3
    degree: int = 16
    beam: int = 24
    fit_sample: int = 20_000
    audit_sample: int = 2_000
    min_recall: float = 0.95
    attempts: int = 3
    audit_linked: int = 100


class EmbeddingDuplicates(NamedTuple):
    """Deduplication result. `vectors` has columns `vec_id`, `n_links`, `component_id` and `kept`.

    `recall` is the audited recall, or None if there are no links between distinct vectors.
    """

    vectors: DataFrame
    recall: float | None


def dedup_embeddings(
    embeddings: DataFrame,
    min_cosine: float = 0.9,
    settings: GraphSettings = GraphSettings(),
) -> EmbeddingDuplicates:
    """Link rows (`vec_id`, `embedding`) whose cosine similarity is at least `min_cosine`.

    `n_links` is the number of other vectors a vector was found to link with. `component_id` is the
    smallest id in its connected component, and the vector with that id is marked `kept`. Vectors
    that are null, empty or zero, or contain a null or non-finite element, never link, and neither
    do vectors of different dimensions. Rows with a null id are dropped; for duplicate ids, the
    greatest vector is used. Raises RuntimeError if the recall audit fails on every attempt.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("min_cosine must be above 0 and at most 1")
    with scratch_tables(embeddings.sparkSession, "embeddings") as checkpoint:
        cleaned = checkpoint(_clean_embeddings(embeddings))
        points = cleaned.filter(F.col("vector").isNotNull()).groupBy("digest")
        points = points.agg(
            F.min("vec_id").alias("id"),
            F.count("*").alias("copies"),
            F.first("vector").alias("vector"),
        )
        points = checkpoint(points)
        matches, recall = _search_with_recall_audit(
            points.drop("digest"), min_cosine, settings, checkpoint
        )

        components = find_components(matches.select("id", "linked_to").toDF("a", "b"))
        labels = points.drop("vector").join(
            components.toDF("id", "component"), "id", "left"
        )
        labels = checkpoint(labels.join(_count_links(matches), "id", "left"))
        labelled = salted_join(
            cleaned.drop("vector"), labels, "digest", "copies", ["vec_id"], "left"
        )
        labelled = labelled.fillna({"links": 0, "copies": 1})
        component_id = F.coalesce("component", "id", "vec_id")
        result = labelled.select(
            "vec_id",
            (F.col("links") + F.col("copies") - 1).alias("n_links"),
            component_id.alias("component_id"),
            (F.col("vec_id") == component_id).alias("kept"),
        )
        return EmbeddingDuplicates(materialize(result, "embedding-duplicates"), recall)


def _clean_embeddings(embeddings: DataFrame) -> DataFrame:
    """Return one row per id. Invalid vectors become null and get a unique `digest`.

    Single-precision vectors are stored and shuffled as floats. Tasks upcast them losslessly.
    """
    is_float32 = embeddings.select("embedding").dtypes[0][1] == "array<float>"
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    valid_vector = F.when(is_finite & F.exists(vector, lambda x: x != 0), vector)
    rows = embeddings.dropna(subset="vec_id").groupBy(
        F.col("vec_id").cast("long").alias("vec_id")
    )
    rows = rows.agg(F.max(valid_vector).alias("vector"))
    invalid_vector_id = F.when(F.col("vector").isNull(), F.col("vec_id")).alias("own")
    hashes = (F.xxhash64(F.lit(salt), "vector").alias(salt) for salt in "ab")
    return rows.withColumn("digest", F.struct(*hashes, invalid_vector_id))


def _search_with_recall_audit(
    points: DataFrame,
    min_cosine: float,
    settings: GraphSettings,
    checkpoint: Materializer,
) -> tuple[DataFrame, float | None]:
    count, width = points.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not count:
        return (
            points.sparkSession.createDataFrame(SEARCH_RESULT_SCHEMA.empty_table()),
            None,
        )
    fit_vectors = normalize_vectors(
        _sample_points(points, settings.fit_sample, count, seed=0)["vector"], width
    )
    fit_vectors = drop_near_duplicates(fit_vectors, min_cosine)
    ground_truth = _sample_ground_truth(points, count, width, min_cosine, settings)

    for _ in range(settings.attempts):
        clusters = Clusters.fit(
            fit_vectors, math.ceil(count * settings.overlap / settings.cluster_rows)
        )
        members = checkpoint(
            points.join(_assign_shards(points, clusters, settings, checkpoint), "id")
        )
        graph = checkpoint(_build_merged_graph(members, width, settings))
        matches = checkpoint(
            _search(members.join(graph, "id"), width, min_cosine, settings.beam)
        )
        recall = _compute_recall(ground_truth, _count_links(matches))
        if recall is None:
            return matches, None
        log.info(
            "recall %.4f with overlap %d, beam %d",
            recall,
            settings.overlap,
            settings.beam,
        )
        if recall >= settings.min_recall:
            return matches, recall
        settings = replace(
            settings, overlap=2 * settings.overlap, beam=2 * settings.beam
        )
    raise RuntimeError(f"the graph search reached a recall of only {recall:.3f}")


def _sample_points(points: DataFrame, size: int, count: int, seed: int) -> pa.Table:
    sample_key = F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(count))
    return (
        points.filter(sample_key < 2 * size)
        .orderBy(sample_key, "id")
        .limit(size)
        .toArrow()
    )


def _assign_shards(
    points: DataFrame,
    clusters: Clusters,
    settings: GraphSettings,
    checkpoint: Materializer,
) -> DataFrame:
    """Return each `id` with its `places`: structs of `cluster`, `shard` index, `shards` count."""

    def assign_clusters(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches):
            unit_vectors = normalize_vectors(block["vector"], clusters.coarse.shape[1])
            closest = clusters.closest(unit_vectors, settings.overlap)
            ids = np.repeat(block["id"].to_numpy(), closest.shape[1])
            yield pa.record_batch({"id": ids, "cluster": closest.ravel()})

    members = checkpoint(
        points.select("id", "vector").mapInArrow(
            assign_clusters, "id long, cluster long"
        )
    )
    with_sizes = salted_join(
        members, members.groupBy("cluster").count(), "cluster", "count", by=["id"]
    )
    n_shards = F.ceil(F.col("count") / settings.shard_rows)
    shard = F.pmod(F.xxhash64("id", "cluster"), n_shards)
    assignment = F.struct("cluster", shard.alias("shard"), n_shards.alias("shards"))
    return with_sizes.groupBy("id").agg(
        F.sort_array(F.collect_list(assignment)).alias("places")
    )


def _build_merged_graph(
    members: DataFrame, width: int, settings: GraphSettings
) -> DataFrame:
    def build_shard_graph(shard: pa.Table) -> pa.Table:
        return build_neighbour_lists(
            shard.sort_by("draw"), width, settings.degree, settings.beam
        )

    shard_rows = members.select(
        F.inline("places"), "id", "vector", F.xxhash64("id").alias("draw")
    )
    adjacency = shard_rows.groupBy("cluster", "shard").applyInArrow(
        build_shard_graph, "id long, neighbours array<long>"
    )
    merged_neighbours = F.sort_array(
        F.array_distinct(F.flatten(F.collect_list("neighbours")))
    )
    return adjacency.groupBy("id").agg(merged_neighbours.alias("neighbours"))


def _search(members: DataFrame, width: int, min_cosine: float, beam: int) -> DataFrame:
    """Search every pair of shards within a cluster, so a task holds at most two shards."""

    def search_shard_pair(key: tuple, rows: pa.Table) -> pa.Table:
        cluster, *shard_ids = (scalar.as_py() for scalar in key)
        tables = [
            rows.filter(pc.field("shard") == shard_id)
            for shard_id in sorted(set(shard_ids))
        ]
        if not all(map(len, tables)):
            return SEARCH_RESULT_SCHEMA.empty_table()
        shards = [Shard(table, width) for table in tables]
        return find_links_between_shards(
            shards[0], shards[-1], cluster, min_cosine, beam
        )

    clusters = F.col("places.cluster").alias("clusters")
    shard_rows = members.select(
        "id", "copies", "vector", "neighbours", clusters, F.inline("places")
    )
    replicated = shard_rows.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
    )
    shard_pairs = replicated.groupBy(
        "cluster", F.least("shard", "partner"), F.greatest("shard", "partner")
    )
    return shard_pairs.applyInArrow(
        search_shard_pair, "id long, links long, linked_to long"
    )


def _count_links(matches: DataFrame) -> DataFrame:
    return matches.groupBy("id").agg(F.sum("links").alias("links"))


def _sample_ground_truth(
    points: DataFrame,
    count: int,
    width: int,
    min_cosine: float,
    settings: GraphSettings,
) -> DataFrame:
    """Return exact `links` counts for at least `audit_linked` linked points, or all if fewer."""
    n_blocks = math.ceil(count / settings.audit_sample)
    block_key = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(n_blocks))
    link_counts, n_linked = [], 0
    for block in range(n_blocks):
        sample = points.filter(block_key == block).toArrow()
        if len(sample):
            link_counts.append(
                _count_links_brute_force(points, sample, width, min_cosine)
            )
            n_linked += len(link_counts[-1])
            if n_linked >= settings.audit_linked:
                break
    return points.sparkSession.createDataFrame(
        pa.concat_tables(link_counts).combine_chunks()
    )


def _count_links_brute_force(
    points: DataFrame, sample: pa.Table, width: int, min_cosine: float
) -> pa.Table:
    """Count each sampled point's links by brute force, excluding its own exact duplicates."""
    vectors = sample["vector"]
    queries = (
        sample["id"].to_numpy(),
        normalize_vectors(vectors, width),
        vector_dimensions(vectors),
    )
    broadcast_queries = points.sparkSession.sparkContext.broadcast(queries)

    def count_matches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, unit_vectors, dimensions = broadcast_queries.value
        for block in _iter_blocks(batches):
            is_match = (
                unit_vectors @ normalize_vectors(block["vector"], width).T >= min_cosine
            )
            is_match &= ids[:, None] != block["id"].to_numpy()
            is_match &= dimensions[:, None] == vector_dimensions(block["vector"])
            rows, columns = np.nonzero(is_match)
            links = np.bincount(rows, block["copies"].to_numpy()[columns], len(ids))
            yield pa.record_batch(
                {"id": ids[links > 0], "links": links[links > 0].astype(int)}
            )

    try:
        return _count_links(
            points.mapInArrow(count_matches, "id long, links long")
        ).toArrow()
    finally:
        broadcast_queries.unpersist()


def _compute_recall(ground_truth: DataFrame, found_counts: DataFrame) -> float | None:
    """Return the lower of micro- and macro-averaged link recall over the audited points."""
    joined = (
        ground_truth.toDF("id", "true_links").join(found_counts, "id", "left").fillna(0)
    )
    micro_recall = F.try_divide(F.sum("links"), F.sum("true_links"))
    macro_recall = F.avg(F.col("links") / F.col("true_links"))
    return joined.agg(
        F.when(F.count("*") > 0, F.least(micro_recall, macro_recall, F.lit(1.0)))
    ).first()[0]


def _iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, _BLOCK_SIZE)
        for batch in batches
        for start in range(0, len(batch), _BLOCK_SIZE)
    )
