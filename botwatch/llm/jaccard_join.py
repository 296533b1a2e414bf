"""Exact Jaccard similarity join of documents on their word shingles.

Two documents link when the intersection of their shingle sets is at least `percent` percent of the
union. All links between distinct sets come from the pivot join in `metric_join`. However, unrelated
texts are at distance 1 from each other and from every pivot, so pivots cannot partition them. Three
lossless steps therefore compute the join's initial regions:

1. Prune documents with too many unique shingles to reach the threshold.
2. Deduplicate identical sets, using the smallest id as the representative.
3. Apply prefix filtering: linked sets share one of their rarest shingles, so the components
   connected through those shingles contain all links.

A text that is null or has no words has an empty set and never links. Rows with a null id are
dropped. Rows with the same id are treated as one document, with the links of all their texts.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from botwatch.llm.batches import (
    as_bytes,
    to_list_array,
    split_batches,
    lengths_to_offsets,
)
from botwatch.llm.forest import find_components
from botwatch.llm.metric_join import metric_join
from botwatch.llm.shingles import ShingleSets, distinct, shingle_sets, shingle_set_sizes
from botwatch.llm.voronoi import JaccardSpace
from botwatch.operators.joins import salted_join
from botwatch.storage.folders import Materializer, materialize, scratch_tables

_TEXT_BYTES_PER_BUCKET = 4 << 20
# Shingling uses about 20x the memory of its input text.
_SLICE_DIVISOR = 3
_BLOCK_SHINGLES = 1 << 20
_BLOCK_ROWS = 1 << 16
_SETS_PER_WAVE = 1 << 16
_MAX_WAVES = 8
_PACKED_DTYPES = {
    "once": np.uint32,
    "owners": np.uint16,
    "again": np.uint32,
    "roster": np.int64,
}


class JaccardPairs(NamedTuple):
    """All links, without enumerating the pairs among exact duplicates.

    `members` has each `doc_id` with its `n_shingles` and `class_id`, the smallest id with an
    identical set. `pairs` has each pair of linked classes as `a` and `b`, with `a < b`.
    """

    members: DataFrame
    pairs: DataFrame


def find_jaccard_pairs(
    docs: DataFrame, width: int = 5, percent: int = 75, **limits
) -> JaccardPairs:
    """Find all pairs that meet the Jaccard threshold. `limits` are passed to `metric_join`."""
    with scratch_tables(docs.sparkSession, "jaccard") as checkpoint:
        members, links = _run_similarity_join(
            docs, width, JaccardSpace(percent, spanning=False), checkpoint, limits
        )
        pairs = links.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )
        pairs = pairs.filter(F.col("a") < F.col("b")).distinct()
        return JaccardPairs(
            materialize(members.distinct(), "members"), materialize(pairs, "pairs")
        )


def jaccard_components(
    docs: DataFrame, width: int = 5, percent: int = 75, **limits
) -> DataFrame:
    """Return each `doc_id` with `n_shingles` and `component_id`, its component's smallest id.

    Sets that are already connected are not compared, so the cost for a group of near-duplicates
    is proportional to its size rather than to its number of links.
    """
    with scratch_tables(docs.sparkSession, "jaccard") as checkpoint:
        members, links = _run_similarity_join(
            docs, width, JaccardSpace(percent, spanning=True), checkpoint, limits
        )
        components = find_components(links.union(members.select("doc_id", "class_id")))
        sizes = members.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"))
        labelled = sizes.join(
            components.toDF("doc_id", "component_id"), "doc_id", "left"
        )
        result = labelled.withColumn(
            "component_id", F.coalesce("component_id", "doc_id")
        )
        return materialize(result, "jaccard-components")


def _run_similarity_join(
    docs: DataFrame,
    width: int,
    space: JaccardSpace,
    checkpoint: Materializer,
    limits: dict,
) -> tuple[DataFrame, DataFrame]:
    if not 0 < space.percent <= 100:
        raise ValueError("percent must be above 0 and at most 100")
    texts = docs.select(F.col("doc_id").cast("long"), "text").filter(
        F.col("doc_id").isNotNull()
    )
    with scratch_tables(docs.sparkSession, "sets") as checkpoint_sets:
        shared_counts = checkpoint_sets(_count_shared_shingles(texts, width))
        texts_with_counts = texts.join(
            shared_counts.hint("shuffle_hash"), "doc_id", "left"
        ).fillna(0, ["common"])
        with scratch_tables(docs.sparkSession, "shingled") as checkpoint_shingled:
            shingled = checkpoint_shingled(
                _shingle_documents(texts_with_counts, width, space.percent)
            )
            sets = checkpoint_sets(_deduplicate_sets(shingled))
            members = checkpoint(_assign_equivalence_classes(shingled, sets))
        regions = _assign_initial_regions(sets, space.percent, checkpoint_sets).toDF(
            "id", "region"
        )
        sets_with_regions = checkpoint(
            sets.select("id", "shingles").join(regions, "id")
        )
    return members, metric_join(sets_with_regions, space, **limits)


def _deduplicate_sets(shingled: DataFrame) -> DataFrame:
    candidates = shingled.filter(F.col("digest").isNotNull())
    return candidates.groupBy("digest").agg(
        F.min("doc_id").alias("id"),
        F.count("*").alias("copies"),
        F.first("shingles", ignorenulls=True).alias("shingles"),
    )


def _assign_equivalence_classes(shingled: DataFrame, sets: DataFrame) -> DataFrame:
    candidates = shingled.filter(F.col("digest").isNotNull())
    classes = sets.select("digest", "copies", F.col("id").alias("class_id"))
    members = salted_join(
        candidates.drop("shingles"), classes, "digest", "copies", by=["doc_id"]
    )
    singletons = shingled.filter(F.col("digest").isNull()).withColumn(
        "class_id", F.col("doc_id")
    )
    columns = ["doc_id", "n_shingles", "class_id"]
    return members.select(columns).union(singletons.select(columns))


def _count_shared_shingles(texts: DataFrame, width: int) -> DataFrame:
    """Return `common`, an upper bound on the shingles a document shares with other rows, if any.

    Each block of texts shuffles its shingles to hash buckets, which report duplicates back to the
    block. A shingle is encoded as a 32-bit hash (collisions only raise the bound) plus a 16-bit row
    index within the block, so it takes six bytes however many buckets a document is spread over.
    """
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(math.ceil(text_bytes / _TEXT_BYTES_PER_BUCKET), n_partitions)
    iter_blocks = partial(
        _iter_shingle_blocks, width=width, rows=_BLOCK_ROWS, shingles=_BLOCK_SHINGLES
    )

    def bucket_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_block_id = TaskContext.get().partitionId() << 32
        for block, (ids, sets) in enumerate(iter_blocks(batches), first_block_id):
            yield _pack_by_bucket(block, ids, sets, buckets)

    def find_shared_shingles(bucket: pa.Table) -> pa.Table:
        unique, row_indices, repeated = (
            _unpack_column(bucket, name) for name in ("once", "owners", "again")
        )
        shared_indices = np.flatnonzero(
            _is_duplicated(np.concatenate([unique, repeated]))[: len(unique)]
        )
        starts = (
            lengths_to_offsets(pc.binary_length(bucket["once"]).to_numpy())[:-1]
            // unique.itemsize
        )
        packed_rows = as_bytes(
            row_indices[shared_indices], np.searchsorted(shared_indices, starts)
        )
        return bucket.select(["block", "roster"]).append_column("owners", packed_rows)

    def count_per_document(block: pa.Table) -> pa.Table:
        ids, in_block_counts = _unpack_column(block, "roster").reshape(2, -1)
        counts = in_block_counts + np.bincount(
            _unpack_column(block, "owners"), minlength=len(ids)
        )
        return pa.table({"doc_id": ids[counts > 0], "common": counts[counts > 0]})

    packed_schema = ", ".join(f"{name} binary" for name in _PACKED_DTYPES)
    # Sort so that a task retried after executor loss produces the same blocks.
    sorted_texts = texts.sortWithinPartitions("doc_id", "text")
    bucketed = sorted_texts.mapInArrow(
        bucket_shingles, f"bucket int, block long, {packed_schema}"
    )
    bucketed = bucketed.repartitionById(n_partitions, "bucket").groupBy("bucket")
    shared = bucketed.applyInArrow(
        find_shared_shingles, "block long, roster binary, owners binary"
    )
    partial_counts = shared.groupBy("block").applyInArrow(
        count_per_document, "doc_id long, common long"
    )
    return partial_counts.groupBy("doc_id").agg(F.sum("common").alias("common"))


def _iter_shingle_blocks(
    batches: Iterable[pa.RecordBatch], width: int, rows: int, shingles: int
) -> Iterator[tuple[list[int], ShingleSets]]:
    """Yield blocks of ids and non-empty sets, flushing at the `rows` or `shingles` threshold."""
    ids, sets, n_shingles = [], [], 0
    for batch in split_batches(batches, _SLICE_DIVISOR):
        for doc_id, doc_shingles in zip(
            batch["doc_id"].to_pylist(), shingle_sets(batch["text"], width)
        ):
            if len(doc_shingles):
                ids.append(doc_id)
                sets.append(doc_shingles)
                n_shingles += len(doc_shingles)
            if n_shingles >= shingles or len(ids) == rows:
                yield ids, sets
                ids, sets, n_shingles = [], [], 0
    if ids:
        yield ids, sets


def _is_duplicated(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that occur more than once."""
    order = np.argsort(values)
    is_duplicate = np.zeros(len(values), bool)
    is_duplicate[order[_has_adjacent_duplicate(values[order])]] = True
    return is_duplicate


def _has_adjacent_duplicate(values: np.ndarray) -> np.ndarray:
    equals_next = values[1:] == values[:-1]
    return np.append(equals_next, False) | np.append(False, equals_next)


def _pack_by_bucket(
    block: int, ids: list[int], sets: ShingleSets, buckets: int
) -> pa.RecordBatch:
    """Pack a block's shingles into one row per non-empty bucket.

    `once` holds the shingles unique within the block, and `owners` their row indices. `again` holds
    the repeated ones, deduplicated so that a passage in every document does not create a hot key.
    One row carries the block's `roster`: its ids, then each one's count of repeated shingles. A
    large corpus has more buckets than a block has shingles, so this avoids any per-bucket work.
    """

    def get_bucket_ids(values: np.ndarray) -> np.ndarray:
        """Range-partition the hashes, so that sorted shingles are also sorted by bucket."""
        return ((values >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(
            np.int32
        )

    shingles = np.concatenate(sets).view(np.uint64)
    row_indices = np.repeat(
        np.arange(len(sets), dtype=np.uint16), shingle_set_sizes(sets)
    )[np.argsort(shingles)]
    shingles.sort()
    is_duplicate = _has_adjacent_duplicate(shingles)
    unique = shingles[~is_duplicate]
    repeated = distinct(shingles[is_duplicate])
    metadata = np.concatenate(
        [ids, np.bincount(row_indices[is_duplicate], minlength=len(ids))]
    )

    bucket_ids = distinct(get_bucket_ids(shingles))
    unique_starts = np.searchsorted(get_bucket_ids(unique), bucket_ids)
    metadata_row = xxhash.xxh3_64_intdigest(metadata.tobytes()) % len(bucket_ids)
    columns = {
        "once": (unique, unique_starts),
        "owners": (row_indices[~is_duplicate], unique_starts),
        "again": (repeated, np.searchsorted(get_bucket_ids(repeated), bucket_ids)),
        "roster": (
            metadata,
            (np.arange(len(bucket_ids)) > metadata_row) * len(metadata),
        ),
    }
    packed = {
        name: as_bytes(values.astype(_PACKED_DTYPES[name]), starts)
        for name, (values, starts) in columns.items()
    }
    return pa.record_batch(
        {"bucket": bucket_ids, "block": np.full(len(bucket_ids), block), **packed}
    )


def _unpack_column(rows: pa.Table, name: str) -> np.ndarray:
    return np.frombuffer(b"".join(rows[name].to_pylist()), _PACKED_DTYPES[name])


def _shingle_documents(
    texts_with_counts: DataFrame, width: int, percent: int
) -> DataFrame:
    """Return each row's `n_shingles`, plus a `digest` of the set for rows that could link.

    `shingles` is populated only for the first row with each digest in a batch slice.
    """

    def shingle_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _SLICE_DIVISOR):
            sets = shingle_sets(batch["text"], width)
            sizes = shingle_set_sizes(sets)
            is_candidate = (100 * batch["common"].to_numpy() >= percent * sizes) & (
                sizes > 0
            )
            digests = [None] * len(sets)
            first_row_by_digest = {}
            for index in np.flatnonzero(is_candidate):
                digests[index] = xxhash.xxh3_128_digest(sets[index].tobytes())
                first_row_by_digest.setdefault(digests[index], index)
            is_first = np.isin(np.arange(len(sets)), list(first_row_by_digest.values()))
            values = np.concatenate(sets)[np.repeat(is_first, sizes)]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": sizes,
                    "digest": pa.array(digests, pa.binary()),
                    "shingles": to_list_array(
                        lengths_to_offsets(sizes * is_first), values, nulls=~is_first
                    ),
                }
            )

    schema = "doc_id long, n_shingles long, digest binary, shingles array<long>"
    return texts_with_counts.mapInArrow(shingle_batches, schema)


def _assign_initial_regions(
    sets: DataFrame, percent: int, checkpoint: Materializer
) -> DataFrame:
    """Group sets into connected components by prefix filtering on their rarest shingles.

    At most `100 - percent` percent of a set's shingles are missing from a matching set. The rarest
    shingle they share is therefore preceded by no more than that fraction in either set, and both
    get an edge to the smallest id that contains it.
    """
    postings = sets.select(
        "id",
        F.xxhash64("digest").alias("set"),
        F.size("shingles").cast("long").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    # Exploded shingles are several times the text size, so split large inputs into waves by hash.
    n_waves = min(sets.count() // _SETS_PER_WAVE + 1, _MAX_WAVES)
    wave_dfs = (
        postings.filter(F.pmod("shingle", F.lit(n_waves)) == wave)
        for wave in range(n_waves)
    )
    shared_counts = reduce(
        DataFrame.union, (_aggregate_shared_shingles(df, checkpoint) for df in wave_dfs)
    )

    by_frequency_desc = Window.partitionBy("id", "set").orderBy(
        F.desc("holders"), F.desc("first")
    )
    cumulative_count = F.sum("count").over(by_frequency_desc)
    prefixes = shared_counts.withColumn(
        "rare", 100 * cumulative_count >= percent * F.col("size")
    ).filter("rare")
    return find_components(
        prefixes.select(F.col("id").alias("a"), F.col("first").alias("b"))
    )


def _aggregate_shared_shingles(
    postings: DataFrame, checkpoint: Materializer
) -> DataFrame:
    """Count each set's shared shingles by frequency (`holders`) and smallest set id (`first`)."""
    frequencies = postings.groupBy("shingle").agg(
        F.count("*").alias("holders"), F.min("id").alias("first")
    )
    with scratch_tables(postings.sparkSession, "holders") as checkpoint_frequencies:
        frequencies = checkpoint_frequencies(frequencies.filter(F.col("holders") > 1))
        shared_postings = salted_join(
            postings, frequencies, "shingle", "holders", by=["set"]
        )
        return checkpoint(
            shared_postings.groupBy("id", "set", "size", "holders", "first").count()
        )
