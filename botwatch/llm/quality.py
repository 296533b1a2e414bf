"""Compression-based text quality classifier using two Zstandard dictionaries.

One dictionary is trained on good text and the other on bad text. A text's margin is the number of
bytes saved by the good dictionary relative to the bad one, per byte of input.
"""

import re
from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botwatch.llm.batches import WorkerSingleton, map_texts
from botwatch.llm.supervision import (
    Calibration,
    TextClassifier,
    collect_sample_metrics,
    labelled_sample,
)
from botwatch.storage.folders import scratch_tables

# Compress in short blocks, since a longer input would start to act as its own dictionary.
_BLOCK_SIZE = 2048
_COMPRESSION_LEVEL = 3
_NUM_FOLDS = 3
_SENTENCE_PATTERN = re.compile(r"([^.\n]+)([.\s]*)")

# Smooth each margin with a prior worth this many bytes of typical text. Compressed sizes are whole
# bytes, so the raw margin of a very short text is mostly rounding noise.
_PRIOR_BYTES = 100


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_docs: int = 12_000,
    max_blocks: int = 4_000,
    dictionary_bytes: int = 110_000,
) -> TextClassifier:
    """Fit a classifier on documents marked good (1) or bad (0) in `labels` (`doc_id`, `label`).

    Samples up to `max_docs` labelled documents and collects up to `max_blocks` blocks per class,
    from any position in them, to train the dictionaries. The sample is split into three folds. Each
    fold is held out of one dictionary pair and used to calibrate it; margins are averaged over the
    pairs. A class with no text gets no dictionary. With no labels, all scores are 0.5.
    """
    spark = docs.sparkSession
    with scratch_tables(spark, "quality") as materialize:
        fold = F.pmod(F.xxhash64("text"), F.lit(_NUM_FOLDS))
        sample = materialize(
            labelled_sample(docs, labels, max_docs).withColumn("fold", fold)
        )
        class_blocks = [_sample_blocks(sample, label, max_blocks) for label in (0, 1)]
        dict_pairs = [
            _train_class_dictionaries(class_blocks, held_out_fold, dictionary_bytes)
            for held_out_fold in range(_NUM_FOLDS)
        ]
        out_of_fold = pa.concat_tables(
            _measure_compression(
                sample.filter(F.col("fold") == held_out_fold), dict_pair
            )
            for held_out_fold, dict_pair in enumerate(dict_pairs)
        )
    saved_bytes, size, label = (
        out_of_fold[name].to_numpy() for name in ("saved", "size", "label")
    )
    prior_margin = (
        float(np.median(saved_bytes / np.maximum(size, 1))) if len(out_of_fold) else 0.0
    )
    calibration = Calibration.fit(
        _compute_margins(saved_bytes, size, prior_margin), label
    )
    return TextClassifier(
        WorkerSingleton(spark, CompressionScorer, dict_pairs, prior_margin), calibration
    )


class CompressionScorer:
    """Computes text margins from (bad, good) pairs of compression dictionaries."""

    def __init__(
        self, dict_pairs: Sequence[Sequence[bytes]], prior_margin: float = 0.0
    ):
        self._pairs = [
            [_build_compressor(dictionary) for dictionary in pair]
            for pair in dict_pairs
        ]
        self._typical = prior_margin

    def __call__(self, texts: pa.Array) -> np.ndarray:
        sizes = np.array([len(text) for text in _to_bytes(texts)])
        return _compute_margins(self.saved_bytes(texts), sizes, self._typical)

    def saved_bytes(self, texts: pa.Array) -> np.ndarray:
        """Return the mean bytes saved per text by the good dictionaries over the bad ones."""
        return np.array([self._saved(text) for text in _to_bytes(texts)]) / len(
            self._pairs
        )

    def _saved(self, text: bytes) -> int:
        blocks = [
            text[start : start + _BLOCK_SIZE]
            for start in range(0, len(text), _BLOCK_SIZE)
        ]
        return sum(
            len(bad_compressor.compress(block)) - len(good_compressor.compress(block))
            for bad_compressor, good_compressor in self._pairs
            for block in blocks
        )


def _compute_margins(
    saved_bytes: np.ndarray, sizes: np.ndarray, prior_margin: float
) -> np.ndarray:
    return np.where(
        sizes > 0,
        (saved_bytes + _PRIOR_BYTES * prior_margin) / (sizes + _PRIOR_BYTES),
        0.0,
    )


def _to_bytes(texts: pa.Array) -> list[bytes]:
    return texts.fill_null("").cast(pa.large_binary()).to_pylist()


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    dict_data = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(_COMPRESSION_LEVEL, dict_data, write_dict_id=False)


def _sample_blocks(
    sample: DataFrame, label: int, max_blocks: int
) -> list[tuple[int, str]]:
    block_array = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{_BLOCK_SIZE}}}"), 0)
    blocks = sample.filter(F.col("label") == label).select(
        "fold", F.explode(block_array).alias("block")
    )
    return (
        blocks.distinct()
        .orderBy(F.xxhash64("block"), "fold")
        .limit(max_blocks)
        .collect()
    )


def _train_class_dictionaries(
    class_blocks: Sequence[Sequence[tuple[int, str]]],
    held_out_fold: int,
    dictionary_bytes: int,
) -> list[bytes]:
    """Train the bad and good dictionaries on all folds except `held_out_fold`.

    A repeated sentence would bias every text containing it toward whichever dictionary included it.
    Such sentences are excluded from training, and the most common shared boilerplate is appended to
    both. Both are capped at the size the smaller class can fill, to avoid bias toward the larger.
    """
    bad_counts, good_counts = map(_count_sentences, class_blocks)
    total_counts = bad_counts + good_counts

    def drop_repeated_sentences(block: str) -> bytes:
        parts = _SENTENCE_PATTERN.findall(block)
        return "".join(
            sentence + end for sentence, end in parts if total_counts[sentence] == 1
        ).encode()

    samples = [
        [
            drop_repeated_sentences(text)
            for fold, text in blocks
            if fold != held_out_fold
        ]
        for blocks in class_blocks
    ]
    size = min(
        dictionary_bytes,
        *(sum(map(len, blocks)) or dictionary_bytes for blocks in samples),
    )
    common = [
        sentence
        for sentence, count in (bad_counts & good_counts).most_common()
        if count > 1
    ]
    boilerplate = ". ".join(common).encode()[: size // 16]
    return [_train_dictionary(blocks, size) + boilerplate for blocks in samples]


def _count_sentences(blocks: Sequence[tuple[int, str]]) -> Counter:
    """Count the blocks that contain each sentence."""
    return Counter(
        sentence
        for _, text in blocks
        for sentence in dict(_SENTENCE_PATTERN.findall(text))
    )


def _train_dictionary(blocks: list[bytes], size: int) -> bytes:
    """Train a dictionary, falling back to the raw text if there is too little training data."""
    try:
        return zstandard.train_dictionary(
            size, blocks, k=200, d=6, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(blocks)[:size]


def _measure_compression(sample: DataFrame, dict_pair: Sequence[bytes]) -> pa.Table:
    scorer = WorkerSingleton(sample.sparkSession, CompressionScorer, [dict_pair])
    saved_bytes = map_texts(
        "text", lambda texts: scorer.get().saved_bytes(texts), "double"
    )
    size = F.coalesce(F.octet_length("text"), F.lit(0))
    return collect_sample_metrics(sample, saved=saved_bytes, size=size)
