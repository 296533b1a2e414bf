"""Sets of word shingles as sorted arrays of 64-bit hashes, and exact overlaps between them."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from botwatch.llm.batches import split_words

ShingleSets = Sequence[np.ndarray]

# The multiplier of the SplitMix64 finaliser.
_HASH_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_COLUMNS_PER_BLOCK = 4096


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the hashes of each text's distinct `width`-word shingles, after ASCII lowercasing.

    Words are split on ASCII whitespace. A text with fewer than `width` words yields one shingle,
    and a null or blank text yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    word_bytes = words.distinct.cast(pa.large_binary()).to_pylist()
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)[
        words.codes
    ]

    lengths = np.diff(words.offsets)
    padded = np.insert(word_hashes, np.repeat(words.offsets[1:], width - 1), 0)
    shingles = np.zeros(max(len(padded) - width + 1, 0), np.uint64)
    for offset in range(width):
        shingles += padded[offset : offset + len(shingles)]
        shingles *= _HASH_MULTIPLIER
        shingles ^= shingles >> np.uint64(29)
    starts = words.offsets[:-1] + (width - 1) * np.arange(len(texts))
    counts = np.where(lengths > 0, np.maximum(lengths - width + 1, 1), 0)
    return [
        distinct(shingles[start : start + count].view(np.int64))
        for start, count in zip(starts, counts)
    ]


def intersection_and_union_sizes(
    left: ShingleSets, right: ShingleSets
) -> tuple[np.ndarray, np.ndarray]:
    """Return the intersection and union sizes for every pair of left and right sets."""
    left_values, left_rows = _postings(left)
    right_values, right_rows = _postings(right)
    common = np.intersect1d(
        distinct(left_values), distinct(right_values), assume_unique=True
    )

    def build_indicator_matrix(
        values: np.ndarray, rows: np.ndarray, n_rows: int, columns: np.ndarray
    ):
        span = slice(
            values.searchsorted(columns[0]), values.searchsorted(columns[-1], "right")
        )
        column_indices = np.searchsorted(columns, values[span])
        present = columns[column_indices] == values[span]
        matrix = np.zeros((n_rows, len(columns)), np.float32)
        matrix[rows[span][present], column_indices[present]] = 1
        return matrix

    intersections = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(common), _COLUMNS_PER_BLOCK):
        columns = common[start : start + _COLUMNS_PER_BLOCK]
        left_matrix = build_indicator_matrix(left_values, left_rows, len(left), columns)
        right_matrix = build_indicator_matrix(
            right_values, right_rows, len(right), columns
        )
        intersections += (left_matrix @ right_matrix.T).astype(np.int64)
    return (
        intersections,
        np.add.outer(shingle_set_sizes(left), shingle_set_sizes(right)) - intersections,
    )


def shingle_set_sizes(sets: ShingleSets) -> np.ndarray:
    """Return the number of shingles in each set."""
    return np.fromiter(map(len, sets), np.int64, len(sets))


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted unique values."""
    values = np.sort(values)
    return np.delete(values, np.flatnonzero(values[1:] == values[:-1]))


def _postings(sets: ShingleSets) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingles in sorted order, along with the index of the set each came from."""
    values = np.concatenate([np.zeros(0, np.int64), *sets])
    order = np.argsort(values)
    return (
        values[order],
        np.repeat(np.arange(len(sets)), shingle_set_sizes(sets))[order],
    )
