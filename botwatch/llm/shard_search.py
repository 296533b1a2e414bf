"""Per-task operations on vector shards: graph construction and pairwise similarity search."""

import numpy as np
import pyarrow as pa

from botwatch.llm import vamana
from botwatch.llm.batches import to_list_array, list_offsets, offsets_to_parent_indices
from botwatch.llm.forest import spanning_edges

SEARCH_RESULT_SCHEMA = pa.schema(
    {"id": pa.int64(), "links": pa.int64(), "linked_to": pa.int64()}
)

# Graph search runs in float32, so it uses a slightly wider radius than verification does.
_TOLERANCE = 0.001
_BLOCK_SIZE = 256

Vectors = pa.Array | pa.ChunkedArray


def vector_dimensions(vectors: Vectors) -> np.ndarray:
    """Return the dimension of each vector."""
    return np.diff(list_offsets(vectors))


def normalize_vectors(vectors: Vectors, width: int) -> np.ndarray:
    """Return a float64 matrix of L2-normalized vectors, zero-padded to `width` columns."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < vector_dimensions(vectors)[:, None]] = (
        vectors.flatten().to_numpy()
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def build_neighbour_lists(
    rows: pa.Table, width: int, max_degree: int, beam_width: int
) -> pa.Table:
    """Build a Vamana graph by inserting rows in order; return each `id` and its `neighbours`."""
    graph = vamana.build(
        normalize_vectors(rows["vector"], width).astype(np.float32),
        max_degree,
        beam_width,
    )
    ids = rows["id"].to_numpy()
    offsets = np.searchsorted(np.nonzero(graph >= 0)[0], np.arange(len(ids) + 1))
    return pa.table(
        {"id": ids, "neighbours": to_list_array(offsets, ids[graph[graph >= 0]])}
    )


class Shard:
    """A subset of one cluster's points and their induced subgraph of the merged neighbour graph."""

    def __init__(self, rows: pa.Table, width: int):
        rows = rows.sort_by("id")
        self.ids = rows["id"].to_numpy()
        self.copies = rows["copies"].to_numpy()
        self.clusters = np.array(rows["clusters"].to_pylist())
        self.lengths = vector_dimensions(rows["vector"])
        self.points = normalize_vectors(rows["vector"], width)

        neighbours = rows["neighbours"].combine_chunks()
        targets = self._nodes(neighbours.flatten().to_numpy())
        sources = offsets_to_parent_indices(list_offsets(neighbours))[targets >= 0]
        max_degree = np.bincount(sources, minlength=1).max()
        self._graph = vamana.edges_to_graph(
            sources, targets[targets >= 0], len(self.ids), max_degree
        )

    def search(
        self, query_shard: "Shard", min_cosine: float, beam_width: int
    ) -> np.ndarray:
        """Range-search this shard and return a mask of candidate matches for each query point."""
        points = self.points.astype(np.float32)
        queries = query_shard.points.astype(np.float32)
        query_nodes = self._nodes(query_shard.ids)
        radius = 1 - min_cosine + _TOLERANCE
        blocks = vamana.range_search(
            points, self._graph, queries, query_nodes, radius, beam_width
        )
        return np.vstack([candidates for _, candidates in blocks])

    def _nodes(self, ids: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self.ids, ids) % len(self.ids)
        return np.where(self.ids[indices] == ids, indices, -1)


def find_links_between_shards(
    a: Shard, b: Shard, cluster: int, min_cosine: float, beam_width: int
) -> pa.Table:
    """Return per-point counts of verified `links`, plus rows for a spanning forest of those links.

    `a` and `b` may be the same shard. A link counts for both endpoints if either search finds it.
    Points that share several clusters are linked only in the lowest-numbered one.
    """
    candidates = b.search(a, min_cosine, beam_width)
    candidates = (
        np.triu(candidates | candidates.T, 1)
        if a is b
        else candidates | a.search(b, min_cosine, beam_width).T
    )
    earlier_clusters = np.where(a.clusters < cluster, a.clusters, -1)

    link_counts_a = 0 * a.ids
    link_counts_b = 0 * b.ids
    edges = []
    for start in range(0, len(candidates), _BLOCK_SIZE):
        rows, columns = np.nonzero(candidates[start : start + _BLOCK_SIZE])
        unique_columns, inverse = np.unique(columns, return_inverse=True)
        cosines = (a.points[start : start + _BLOCK_SIZE] @ b.points[unique_columns].T)[
            rows, inverse
        ]
        rows += start
        is_linked = (cosines >= min_cosine) & (a.lengths[rows] == b.lengths[columns])
        is_linked &= ~(
            earlier_clusters[rows, :, None] == b.clusters[columns, None, :]
        ).any(axis=(1, 2))
        rows = rows[is_linked]
        columns = columns[is_linked]
        np.add.at(link_counts_a, rows, b.copies[columns])
        np.add.at(link_counts_b, columns, a.copies[rows])
        edges.append(spanning_edges(a.ids[rows], b.ids[columns]))

    nodes, roots = spanning_edges(*map(np.concatenate, zip(*edges)))
    ids = np.concatenate([a.ids, b.ids])
    link_counts = np.concatenate([link_counts_a, link_counts_b])
    parts = [
        ids[link_counts > 0],
        link_counts[link_counts > 0],
        ids[link_counts > 0],
    ], [nodes, 0 * nodes, roots]
    return pa.concat_tables(
        pa.table(part, schema=SEARCH_RESULT_SCHEMA) for part in parts
    )
