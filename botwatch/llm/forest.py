"""Sparsify the edges within a task to a spanning forest, preserving connectivity."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botwatch.operators.components import connected_components

_LINKS_PER_TASK = 1 << 20


def find_components(links: DataFrame) -> DataFrame:
    """Run `connected_components` on ids, sparsifying each iteration's edges to converge sooner."""
    return connected_components(links, thin=_sparsify_edges)


def spanning_edges(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given edges (a, b), return an edge from each non-root node to its component's minimum."""
    nodes, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = endpoints[: len(a)], endpoints[len(a) :]
    roots = np.arange(len(nodes))
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        roots_differ = roots[a] != roots[b]
        a = roots[a[roots_differ]]
        b = roots[b[roots_differ]]
    is_non_root = roots != np.arange(len(nodes))
    return nodes[is_non_root], nodes[roots[is_non_root]]


def _sparsify_edges(links: DataFrame) -> DataFrame:
    def sparsify_bucket(edges: pa.Table) -> pa.Table:
        return pa.table(
            spanning_edges(edges["a"].to_numpy(), edges["b"].to_numpy()), ["a", "b"]
        )

    bucket = F.pmod(
        F.xxhash64("a", "b"), F.lit(math.ceil(links.count() / _LINKS_PER_TASK))
    )
    return links.groupBy(bucket).applyInArrow(sparsify_bucket, "a long, b long")
