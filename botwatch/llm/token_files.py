"""Compact binary storage for token ids, written and read on the executors.

A token folder has the following layout (all numbers are little-endian):

- `ranks.bin`: token ids as uint32, by descending frequency. Shards store each token's rank in this
  list, so the 256 most frequent tokens take one byte regardless of their ids.
- `<start>-<random>.tok`: shards, whose file names sort in document order. A shard is a sequence of
  frames. Each frame contains a header (see `_HEADER_FORMAT`), document ids as int64, their token
  counts as uint32, then the `varbyte` control bytes and data bytes.
- `manifest/`: a Parquet table of the shards, written last. Each task attempt uses unique file
  names, and only files from the attempt that Spark commits are listed, so no file is ever renamed
  or overwritten.
"""

import struct
import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from pathlib import Path
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botwatch.llm import varbyte
from botwatch.llm.batches import (
    WorkerSingleton,
    to_list_array,
    split_batches,
    lengths_to_offsets,
)
from botwatch.llm.encoding import Encoder
from botwatch.storage.folders import Folder, scratch_tables

# Frame header: magic, global token offset, document count, token count, data size in bytes.
_HEADER_FORMAT = "<4sQIQQ"
_MAGIC = b"TOK1"

_FRAMES_SCHEMA = "range_no int, offset long, n_tokens long, doc_ids binary, lengths binary, ids binary"
_MANIFEST_SCHEMA = "file string, start long, n_docs long, n_tokens long, n_bytes long"
_DOCUMENTS_SCHEMA = "doc_id long, start long, ids array<int>"


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    by_word: bool = False,
    shard_tokens: int = 1 << 28,
) -> DataFrame:
    """Encode all texts, append `end_id` to each and write them to a new folder in `doc_id` order.

    Returns the manifest. Null text is treated as empty, and rows with a null id are dropped. Rows
    are not deduplicated; those with the same id are ordered by text hash. Each shard is written by
    a single task and exceeds `shard_tokens` by at most one frame. See `Encoder` for the `by_word`
    optimization.
    """
    spark = docs.sparkSession
    target = Folder(spark, folder)
    if target.find("*"):
        raise FileExistsError(f"{folder} is not empty")
    encoder_args = (Path(tokenizer_file).read_text(encoding="utf-8"), end_id, by_word)
    id_type = Encoder(*encoder_args).id_type

    with scratch_tables(spark, "tokens") as materialize:
        frames = materialize(
            _encode_frames(docs, WorkerSingleton(spark, Encoder, *encoder_args))
        )
        rank_to_id = _rank_ids_by_frequency(frames, id_type)
        target.make()
        with _open_file(target.uri, "ranks.bin", write=True) as file:
            file.write(rank_to_id.tobytes())
        manifest = _write_shards(
            _with_global_offsets(frames), target.uri, rank_to_id, id_type, shard_tokens
        )
        manifest.write.parquet(f"{target.path}/manifest")
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{target.path}/manifest")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read each stored document's `doc_id`, token `ids` and global token offset `start`."""
    return map_tokens(spark, folder, lambda batch: batch, _DOCUMENTS_SCHEMA)


def map_tokens(
    spark: SparkSession,
    folder: str,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply `func` to Arrow batches of `read_tokens` rows within the tasks that decode them."""
    uri = Folder(spark, folder).uri

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (name for batch in batches for name in batch["file"].to_pylist()):
            with _open_file(uri, "ranks.bin") as ranks_file, _open_file(
                uri, name
            ) as shard:
                yield from map(
                    func, read_shard(shard, np.frombuffer(ranks_file.read(), "<u4"))
                )

    shards = (
        spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest").select("file")
    )
    return shards.repartition(max(shards.count(), 1)).mapInArrow(read_partition, schema)


def read_shard(shard: BinaryIO, rank_to_id: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Yield one batch of documents per frame of an open shard. Does not require Spark."""

    def read_array(count: int, dtype: str) -> np.ndarray:
        return np.frombuffer(shard.read(count * np.dtype(dtype).itemsize), dtype, count)

    while header := shard.read(struct.calcsize(_HEADER_FORMAT)):
        magic, start, n_docs, n_tokens, n_data_bytes = struct.unpack(
            _HEADER_FORMAT, header
        )
        if magic != _MAGIC:
            raise ValueError("not a token shard")
        doc_ids = read_array(n_docs, "<i8")
        offsets = lengths_to_offsets(read_array(n_docs, "<u4"))
        control = read_array(varbyte.control_size(n_tokens), "u1")
        data = read_array(n_data_bytes, "u1")
        ids = rank_to_id.take(varbyte.decode(control, data, n_tokens)).view("<i4")
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "start": start + offsets[:-1],
                "ids": to_list_array(offsets, ids),
            }
        )


def _encode_frames(docs: DataFrame, encoder: WorkerSingleton[Encoder]) -> DataFrame:
    """Encode documents into frames, each with its token offset within its range partition."""

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for batch in split_batches(batches):
            ids, lengths = encoder.get()(batch["text"])
            yield pa.record_batch(
                {
                    "range_no": pa.array([TaskContext.get().partitionId()], pa.int32()),
                    "offset": [offset],
                    "n_tokens": [len(ids)],
                    "doc_ids": [batch["doc_id"].to_numpy().astype("<i8").tobytes()],
                    "lengths": [lengths.astype("<u4").tobytes()],
                    "ids": [ids.tobytes()],
                }
            )
            offset += len(ids)

    texts = docs.select(F.col("doc_id").cast("long"), "text").filter(
        F.col("doc_id").isNotNull()
    )
    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", F.xxhash64("text")
    )
    return sorted_texts.mapInArrow(encode_partition, _FRAMES_SCHEMA)


def _rank_ids_by_frequency(frames: DataFrame, id_type: np.dtype) -> np.ndarray:
    """Collect observed token ids, most frequent first. The result is bounded by vocabulary size."""

    def count_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in _iter_rows(batches):
            counts = np.bincount(np.frombuffer(frame["ids"], id_type))
            yield pa.record_batch(
                {"id": np.flatnonzero(counts), "n": counts[counts > 0]}
            )

    counts = frames.select("ids").mapInArrow(count_ids, "id long, n long")
    totals = counts.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    return (
        totals.sort_by([("n", "descending"), ("id", "ascending")])["id"]
        .to_numpy()
        .astype("<u4")
    )


def _with_global_offsets(frames: DataFrame) -> DataFrame:
    """Add each frame's global token offset as `start`, collecting only one total per partition."""
    totals = dict(frames.groupBy("range_no").sum("n_tokens").collect())
    partition_offsets = lengths_to_offsets(
        [totals.get(i, 0) for i in range(max(totals, default=0))]
    )
    return frames.withColumn(
        "start", F.col("offset") + F.lit(partition_offsets)[F.col("range_no")]
    )


def _write_shards(
    frames: DataFrame,
    uri: str,
    rank_to_id: np.ndarray,
    id_type: np.dtype,
    shard_tokens: int,
) -> DataFrame:
    id_to_rank = np.zeros(rank_to_id.max(initial=0) + 1, "<u4")
    id_to_rank[rank_to_id] = np.arange(len(rank_to_id))

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keyed_frames = _with_shard_starts(_iter_rows(batches), shard_tokens)
        for start, shard_frames in groupby(keyed_frames, key=lambda pair: pair[0]):
            name = f"{start:016d}-{uuid.uuid4().hex[:12]}.tok"
            n_docs = 0
            n_tokens = 0
            with _open_file(uri, name, write=True) as shard:
                for _, frame in shard_frames:
                    ranks = id_to_rank.take(np.frombuffer(frame["ids"], id_type))
                    n_docs += _write_frame(shard, frame, ranks)
                    n_tokens += len(ranks)
                stats = {
                    "n_docs": [n_docs],
                    "n_tokens": [n_tokens],
                    "n_bytes": [shard.tell()],
                }
            yield pa.record_batch({"file": [name], "start": [start], **stats})

    return frames.mapInArrow(write_partition, _MANIFEST_SCHEMA)


def _with_shard_starts(
    frames: Iterable[dict], shard_tokens: int
) -> Iterator[tuple[int, dict]]:
    """Yield (shard start, frame) pairs, starting a new shard when one fills or at an offset gap."""
    start = end = None
    for frame in frames:
        if frame["start"] != end or end - start >= shard_tokens:
            start = frame["start"]
        end = frame["start"] + frame["n_tokens"]
        yield start, frame


def _write_frame(shard: BinaryIO, frame: dict, ranks: np.ndarray) -> int:
    control, data = varbyte.encode(ranks)
    n_docs = len(frame["lengths"]) // 4
    header = struct.pack(
        _HEADER_FORMAT, _MAGIC, frame["start"], n_docs, len(ranks), len(data)
    )
    for part in (header, frame["doc_ids"], frame["lengths"], control, data):
        shard.write(part)
    return n_docs


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(len(batch)):
            yield batch.slice(i, 1).to_pylist()[0]


def _open_file(folder_uri: str, name: str, write: bool = False) -> pa.NativeFile:
    """Open a file under a Hadoop folder URI using the corresponding Arrow filesystem."""
    scheme, _, path = f"{folder_uri}/{name}".partition(":")
    if scheme == "file":
        fs = LocalFileSystem()
    else:
        fs, path = FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{path}")
    return fs.open_output_stream(path) if write else fs.open_input_stream(path)
