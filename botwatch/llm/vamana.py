"""Vamana proximity graph over the unit vectors of one shard (Subramanya et al., NeurIPS 2019).

A graph is a matrix with one row of neighbour indices per node, padded with -1. Every step is
vectorized over a block of nodes or queries. Distances are cosine distances (1 - cosine similarity).
"""

from collections.abc import Iterator

import numpy as np

from botwatch.llm.batches import lengths_to_offsets, offsets_to_parent_indices

# Robust pruning drops a candidate if it is this many times closer to a selected neighbour than to
# the node itself.
_ALPHA = 1.2
_BLOCK_SIZE = 256


def medoid(points: np.ndarray) -> int:
    """Return the index of the point closest to the mean, used as the search entry point."""
    return int((points @ points.sum(axis=0)).argmax())


def build(points: np.ndarray, degree: int, beam: int) -> np.ndarray:
    """Build the graph by inserting the medoid, then the other points in input order.

    Batches double in size up to `_BLOCK_SIZE`. A new point's neighbours are selected by pruning its
    greedy search results. Reverse edges are then added, and nodes that exceed `degree` are pruned
    again.
    """
    entry_point = medoid(points)
    graph = np.full((len(points), degree), -1)
    pending = np.delete(np.arange(len(points)), entry_point)
    while len(pending):
        batch, pending = np.split(
            pending, [min(len(points) - len(pending), _BLOCK_SIZE)]
        )
        nearest, _ = _greedy_search(points, graph, entry_point, points[batch], beam)
        graph[batch] = robust_prune(points, batch, nearest, degree)

        rows, slots = np.nonzero(graph[batch] >= 0)
        targets, target_indices = np.unique(
            graph[batch[rows], slots], return_inverse=True
        )
        merged = np.hstack(
            [
                graph[targets],
                edges_to_graph(target_indices, batch[rows], len(targets), degree),
            ]
        )
        merged = -np.sort(-merged, axis=1)
        over_degree = merged[:, degree] >= 0
        merged[over_degree, :degree] = robust_prune(
            points, targets[over_degree], merged[over_degree], degree
        )
        graph[targets] = merged[:, :degree]
    return graph


def robust_prune(
    points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, degree: int
) -> np.ndarray:
    """Select up to `degree` neighbours per node using RobustPrune.

    Each iteration selects the closest candidate and drops those it makes redundant (see `_ALPHA`).
    """
    candidates = candidates[:, : max((candidates >= 0).sum(axis=1).max(initial=0), 1)]
    vectors = points[candidates]
    distances = np.where(
        candidates >= 0, 1 - (vectors @ points[nodes, :, None])[..., 0], np.inf
    )
    pairwise_distances = 1 - vectors @ vectors.transpose(0, 2, 1)
    selected = np.full((len(nodes), degree), -1)
    rows = np.arange(len(nodes))
    for slot in range(degree):
        best = distances.argmin(axis=1)
        selected[:, slot] = np.where(
            np.isfinite(distances[rows, best]), candidates[rows, best], -1
        )
        distances[_ALPHA * pairwise_distances[rows, best] <= distances] = np.inf
        distances[rows, best] = np.inf
    return selected


def edges_to_graph(
    sources: np.ndarray, targets: np.ndarray, num_nodes: int, width: int
) -> np.ndarray:
    """Convert an edge list to a padded neighbour matrix with at most `width` edges per node."""
    order = np.argsort(sources, kind="stable")
    sources, targets = sources[order], targets[order]
    slots = np.arange(len(sources)) - np.searchsorted(sources, sources)
    graph = np.full((num_nodes, width), -1)
    graph[sources[slots < width], slots[slots < width]] = targets[slots < width]
    return graph


def range_search(
    points: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    query_nodes: np.ndarray,
    radius: float,
    beam: int,
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each query block's slice and a boolean mask of the nodes found within `radius`.

    The seeds are the results of a greedy search from the medoid, plus the query's own node if it
    has one. A breadth-first search then follows edges in both directions until it finds no new
    nodes within the radius, so the beam width does not limit the number of results.
    """
    sources, slots = np.nonzero(graph >= 0)
    endpoints = (sources, graph[sources, slots])
    edges = np.unique(
        np.concatenate(endpoints) * len(points) + np.concatenate(endpoints[::-1])
    )
    edge_offsets = np.searchsorted(edges, np.arange(len(points) + 1) * len(points))
    neighbours = edges % len(points)
    entry_point = medoid(points)

    for block in (
        slice(i, i + _BLOCK_SIZE) for i in range(0, len(queries), _BLOCK_SIZE)
    ):
        nearest, distances = _greedy_search(
            points, graph, entry_point, queries[block], beam
        )
        seeds = np.column_stack(
            [np.where(distances <= radius, nearest, -1), query_nodes[block]]
        )
        found, seen, queued = np.zeros((3, len(seeds), len(points)), bool)
        queued[np.nonzero(seeds >= 0)[0], seeds[seeds >= 0]] = True
        while (frontier := queued & ~seen).any():
            seen |= frontier
            for rows, nodes in _iter_chunks(*np.nonzero(frontier)):
                in_range = (
                    _cosine_distances(queries[block][rows], points[nodes]) <= radius
                )
                rows, nodes = rows[in_range], nodes[in_range]
                found[rows, nodes] = True
                offsets = lengths_to_offsets(
                    edge_offsets[nodes + 1] - edge_offsets[nodes]
                )
                parents = offsets_to_parent_indices(offsets)
                edge_indices = (
                    np.arange(len(parents))
                    + (edge_offsets[nodes] - offsets[:-1])[parents]
                )
                queued[rows[parents], neighbours[edge_indices]] = True
        yield block, found


def _greedy_search(
    points: np.ndarray,
    graph: np.ndarray,
    entry_point: int,
    queries: np.ndarray,
    beam: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `beam` closest nodes found for each query and their distances, closest first."""
    nodes = np.full((len(queries), beam), -1)
    distances = np.full(nodes.shape, np.inf, np.float32)
    unvisited = np.zeros(nodes.shape, bool)
    nodes[:, 0], distances[:, 0], unvisited[:, 0] = (
        entry_point,
        1 - queries @ points[entry_point],
        True,
    )
    # The padding value -1 indexes the extra last column, so padding always counts as seen.
    seen = np.zeros((len(queries), len(points) + 1), bool)
    seen[:, [entry_point, -1]] = True

    while len(active := np.flatnonzero(unvisited.any(axis=1))):
        closest = unvisited[active].argmax(axis=1)
        unvisited[active, closest] = False
        neighbours = graph[nodes[active, closest]]
        is_new = ~seen[active[:, None], neighbours]
        query_indices = active[np.nonzero(is_new)[0]]
        targets = neighbours[is_new]
        seen[query_indices, targets] = True
        new_distances = np.full(neighbours.shape, np.inf, np.float32)
        new_distances[is_new] = _cosine_distances(
            queries[query_indices], points[targets]
        )

        best = np.argsort(np.hstack([distances[active], new_distances]), axis=1)[
            :, :beam
        ]
        updates = (
            (nodes, np.where(is_new, neighbours, -1)),
            (distances, new_distances),
            (unvisited, is_new),
        )
        for state, new_values in updates:
            state[active] = np.take_along_axis(
                np.hstack([state[active], new_values]), best, axis=1
            )
    return nodes, distances


def _cosine_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return 1 - np.einsum("ij,ij->i", a, b)


def _iter_chunks(
    *arrays: np.ndarray, size: int = 1 << 14
) -> Iterator[list[np.ndarray]]:
    return (
        [array[i : i + size] for array in arrays]
        for i in range(0, len(arrays[0]), size)
    )
