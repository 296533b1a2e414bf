"""Helpers for tasks that process Arrow batches of texts."""

from collections.abc import Callable, Iterable, Iterator
from typing import Generic, NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

T = TypeVar("T")

_SLICE_BYTES = 6 << 20
_CACHE_BYTES = 64 << 20
_WORDS_PER_CALL = 20_000


class WorkerSingleton(Generic[T]):
    """An object that each Python worker builds once from broadcast data and reuses across tasks."""

    def __init__(self, spark: SparkSession, build: Callable[..., T], *data):
        self._build = build
        self._shared = spark.sparkContext.broadcast({"data": data})

    def get(self) -> T:
        """Return this worker's instance, building it on first use."""
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(*cache["data"])
        return cache["built"]


def map_texts(
    text: Column | str, function: Callable[[pa.Array], np.ndarray], kind: str
) -> Column:
    """Map each text to a value of type `kind` in an Arrow UDF, a few megabytes at a time."""

    @F.arrow_udf(kind)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in _iter_and_release_memory(batches):
            yield pa.array(
                np.concatenate(
                    [
                        function(texts[row_slice])
                        for row_slice in iter_text_slices(texts)
                    ]
                )
            )

    return apply(text)


def iter_text_slices(texts: pa.Array, split_factor: int = 1) -> Iterator[slice]:
    """Return slices of whole texts, a few megabytes each, to bound a task's temporary arrays."""
    byte_lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    slice_ids = lengths_to_offsets(byte_lengths)[:-1] * split_factor // _SLICE_BYTES
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def split_batches(
    batches: Iterable[pa.RecordBatch], split_factor: int = 1
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about `_SLICE_BYTES / split_factor` bytes of `text`."""
    for batch in _iter_and_release_memory(batches):
        yield from (
            batch[row_slice]
            for row_slice in iter_text_slices(batch["text"], split_factor)
        )


def _iter_and_release_memory(batches: Iterable[T]) -> Iterator[T]:
    """Yield all batches, then release unused Arrow memory.

    Workers are reused across tasks, and the memory pool would otherwise retain its peak allocation.
    """
    yield from batches
    pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def to_list_array(
    offsets: np.ndarray, values: np.ndarray, nulls: np.ndarray | None = None
) -> pa.Array:
    """Build an Arrow list array from offsets and values, with `nulls` as an optional null mask."""
    mask = None if nulls is None else pa.array(nulls)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values, mask=mask)


def as_bytes(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Split `values` at `starts` and return each segment's raw bytes in an Arrow binary array."""
    offsets = (np.append(starts, len(values)) * values.itemsize).astype(np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).cast(
        pa.binary()
    )


def list_offsets(lists: pa.Array) -> np.ndarray:
    """Return each list's offset in `lists.flatten()`, then the total length. Nulls count as empty."""
    return lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: text i has `distinct[codes[offsets[i]:offsets[i + 1]]]`."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace. A null text has no words."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = list_offsets(tokens)
    empty_indices = np.flatnonzero(codes == pc.index(encoded.dictionary, "").as_py())
    offsets -= np.searchsorted(empty_indices, offsets)
    return TokenizedTexts(encoded.dictionary, np.delete(codes, empty_indices), offsets)


class WordCache:
    """A cache for an expensive per-word function, cleared when it exceeds its size limit."""

    def __init__(self, compute: Callable[[pa.Array], pa.Array]):
        self._compute = compute
        self._words = pa.array([], pa.string())
        self._values = compute(self._words)

    def __call__(self, distinct_words: pa.Array) -> pa.Array:
        """Return the value for each distinct word, computing it on a cache miss."""
        distinct_words = distinct_words.cast(pa.string())
        if self._words.nbytes + self._values.nbytes > _CACHE_BYTES:
            self._words, self._values = self._words[:0], self._values[:0]
        input_indices = (
            pc.index_in(self._words, value_set=distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )

        miss_indices = np.flatnonzero(cache_indices < 0)
        cache_indices[miss_indices] = len(self._words) + np.arange(len(miss_indices))
        new_words = distinct_words.take(miss_indices)
        chunks = [
            new_words[i : i + _WORDS_PER_CALL]
            for i in range(0, len(new_words), _WORDS_PER_CALL)
        ]
        self._values = pa.concat_arrays([self._values, *map(self._compute, chunks)])
        self._words = pa.concat_arrays([self._words, new_words])
        return self._values.take(cache_indices)
