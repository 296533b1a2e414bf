"""Task-local step of a metric-space self-join on sets, using the Jaccard distance.

Pivots partition a region into Voronoi cells (ClusterJoin; Das Sarma, He and Chaudhuri, VLDB 2014).
By the triangle inequality, a set can have a match in another cell only if that cell's pivot is at
most two radii further away than its home pivot. Such a set is replicated to that cell. Replicas go
only to lower-numbered cells and are never paired with each other, so every matching pair is
compared exactly once.

Each set is a row of a pandas DataFrame with these columns:

- `id` and `shingles`.
- `guest`: a bitmask in which bit d is set if the row entered its cell at depth d as a replica.
- `label`: an ID in the same connected component. Rows with equal labels need no comparison.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd

from botwatch.llm.forest import spanning_edges
from botwatch.llm.shingles import intersection_and_union_sizes

Links = tuple[np.ndarray, np.ndarray]

NUM_PIVOTS = 16
MAX_DEPTH = 62
# A cell holding more than this fraction of its region's sets is not split again.
SHRINK_FACTOR = 0.8
_LEAF_SIZE = 32


@dataclass(frozen=True)
class JaccardSpace:
    """Similarity join that links sets with a Jaccard similarity of at least `percent` percent.

    With `spanning`, an edge is skipped if other edges already connect its endpoints.
    """

    percent: int
    spanning: bool

    @property
    def radius(self) -> float:
        """The maximum Jaccard distance of a match, plus a floating-point tolerance."""
        return 1 - self.percent / 100 + 1e-9

    def join(self, sets: pd.DataFrame, depth: int) -> Iterator[Links]:
        """Yield the edges within a region, partitioning recursively while cells keep shrinking."""
        if len(sets) <= _LEAF_SIZE or depth >= MAX_DEPTH:
            yield self.compare(sets)
            return
        hashes = pd.util.hash_array(sets["id"].to_numpy() ^ depth)
        cells = self.split(sets, sets.iloc[np.argsort(hashes)[:NUM_PIVOTS]], depth)
        yield spanning_edges(cells["old_label"].to_numpy(), cells["label"].to_numpy())
        for _, cell in cells.groupby("cell"):
            if cell["label"].nunique() == 1:
                continue
            if len(cell) > SHRINK_FACTOR * len(sets):
                yield self.compare(cell)
            else:
                yield from self.join(cell, depth + 1)

    def split(
        self, sets: pd.DataFrame, sample: pd.DataFrame, depth: int
    ) -> pd.DataFrame:
        """Assign each set to its home `cell` and replicate it to cells whose margin it falls in.

        Pivots are sampled sets that are far apart, since close pivots would just share all their
        sets. Cell 0 holds the sets that are not near any pivot. It acts as a pivot at a fixed
        distance from every set, so its margin is only one radius wide.

        In a spanning join, a set that matches a sampled set inherits its label. The edge from
        `old_label` to `label` is then part of the result.
        """
        min_separation = 2 * self.radius
        sample_intersection, sample_union = intersection_and_union_sizes(
            sample["shingles"], sample["shingles"]
        )
        pivots = []
        for index, distances in enumerate(1 - sample_intersection / sample_union):
            if (distances[pivots] > min_separation).all():
                pivots.append(index)

        intersection, union = intersection_and_union_sizes(
            sets["shingles"], sample["shingles"]
        )
        distances = np.column_stack(
            [np.full(len(sets), min_separation), (1 - intersection / union)[:, pivots]]
        )
        home_cells = distances.argmin(axis=1)
        margins = np.array([self.radius] + [2 * self.radius] * len(pivots))
        in_margin = distances - distances.min(axis=1, keepdims=True) <= margins
        rows, cells = np.nonzero(
            in_margin & (np.arange(len(margins)) <= home_cells[:, None])
        )

        labels = old_labels = sets["label"].to_numpy()
        if self.spanning:
            is_match = self._linked(intersection, union)
            sample_labels = _merged(
                sample["label"].to_numpy(),
                self._linked(sample_intersection, sample_union),
            )
            labels = np.where(
                is_match.any(axis=1), sample_labels[is_match.argmax(axis=1)], labels
            )
        replica_bits = (
            sets["guest"].to_numpy()[rows]
            | (cells != home_cells[rows]).astype(np.int64) << depth
        )
        assigned = sets.iloc[rows].assign(cell=cells, guest=replica_bits)
        return assigned.assign(label=labels[rows], old_label=old_labels[rows])

    def compare(self, left: pd.DataFrame, right: pd.DataFrame | None = None) -> Links:
        """Find edges by exact pairwise comparison within one bounded group, or between two."""
        other = left if right is None else right
        a = left["label"].to_numpy()
        b = other["label"].to_numpy()
        shared_replica_bits = (
            left["guest"].to_numpy()[:, None] & other["guest"].to_numpy()
        )
        is_candidate = (shared_replica_bits == 0) & (
            a[:, None] < b if right is None else a[:, None] != b
        )
        is_match = self._linked(
            *intersection_and_union_sizes(left["shingles"], other["shingles"])
        )
        rows, columns = np.nonzero(is_candidate & is_match)
        return (
            spanning_edges(a[rows], b[columns])
            if self.spanning
            else (a[rows], b[columns])
        )

    def _linked(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        return 100 * intersection >= self.percent * union


def _merged(labels: np.ndarray, adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest label in each set's connected component."""
    rows, columns = np.nonzero(adjacency)
    roots = dict(zip(*spanning_edges(labels[rows], labels[columns])))
    return np.array([roots.get(label, label) for label in labels])
