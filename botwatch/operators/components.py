"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botwatch.operators.joins import salted_join
from botwatch.storage.folders import materialize, scratch_tables

_STEPS_PER_RESEED = 3


def connected_components(
    edges: DataFrame, thin: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Label each `node` of the undirected edges (`a`, `b`) with the minimum of its `component`.

    Each step merges every node into its lowest-ranked neighbour, itself included. Most steps rank
    nodes by value, which contracts a star centred on its smallest node in one step. Every third
    step ranks them by a reseeded hash, which removes a constant fraction of the nodes in any graph,
    so a long chain converges in a logarithmic number of steps. No step collects a whole component
    or adjacency list in one task. Nodes with only a self-loop are omitted.

    `thin` optionally sparsifies the edges left after each step. It must preserve connectivity.
    """
    with scratch_tables(edges.sparkSession, "components") as checkpoint:
        merges = []
        remaining_edges = checkpoint(
            edges.select("a", "b").filter(F.col("a") != F.col("b"))
        )
        while True:
            merges.append(
                checkpoint(_find_min_neighbours(remaining_edges, step=len(merges) + 1))
            )
            remaining_edges = checkpoint(_contract_edges(remaining_edges, merges[-1]))
            if remaining_edges.isEmpty():
                break
            if thin:
                remaining_edges = checkpoint(thin(remaining_edges))

        labels = merges[-1].drop("degree")
        for merge in reversed(merges[:-1]):
            labels = relabel(merge.drop("degree"), "component", labels)
        if len(merges) >= _STEPS_PER_RESEED:
            labels = _relabel_by_min_node(checkpoint(labels))
        return materialize(labels, "components")


def relabel(rows: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in `column` with their component labels; unlabelled nodes are unchanged.

    If `labels` has a `degree` column, a salted join mitigates skew from high-degree nodes.
    """
    lookup = labels.withColumnRenamed("component", "new_label").withColumnRenamed(
        "node", column
    )
    if "degree" in labels.columns:
        joined = salted_join(
            rows, lookup, column, "degree", by=rows.columns, how="left"
        )
    else:
        joined = rows.join(lookup, column, "left")
    return joined.withColumn(column, F.coalesce("new_label", column)).select(
        rows.columns
    )


def _find_min_neighbours(edges: DataFrame, step: int) -> DataFrame:
    def ranked_node(endpoint: str) -> Column:
        rank = (
            F.lit(0) if step % _STEPS_PER_RESEED else F.xxhash64(F.lit(step), endpoint)
        )
        return F.struct(rank.alias("rank"), F.col(endpoint).alias("node"))

    min_node = F.least(ranked_node("a"), ranked_node("b"))
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_node.alias("offer")
    )
    return candidates.groupBy("node").agg(
        F.min("offer")["node"].alias("component"), F.count("*").alias("degree")
    )


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Relabel edge endpoints by component, then drop self-loops and duplicate edges."""
    contracted = relabel(relabel(edges, "a", labels), "b", labels).filter(
        F.col("a") != F.col("b")
    )
    return contracted.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _relabel_by_min_node(labels: DataFrame) -> DataFrame:
    min_nodes = labels.groupBy("component").agg(
        F.min("node").alias("smallest"), F.count("*").alias("nodes")
    )
    joined = salted_join(labels, min_nodes, "component", "nodes", by=["node"])
    return joined.select("node", F.col("smallest").alias("component"))
