"""Toxicity classifier that compares toxic and non-toxic Kneser-Ney language models.

A text's margin is its log-likelihood ratio per word. The models use byte-level n-grams, so they
also detect out-of-vocabulary words with a toxic stem, in any script.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botwatch.llm import kneser_ney
from botwatch.llm.batches import (
    WorkerSingleton,
    WordCache,
    map_texts,
    offsets_to_parent_indices,
    split_words,
)
from botwatch.llm.supervision import (
    Calibration,
    TextClassifier,
    collect_sample_metrics,
    labelled_sample,
)
from botwatch.storage.folders import scratch_tables

_CLASSES = ("ordinary", "toxic")


def fit_toxicity_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_docs: int = 1_000_000,
    calibration_docs: int = 20_000,
) -> TextClassifier:
    """Fit a classifier on documents marked toxic (1) or not (0) in `labels` (`doc_id`, `label`).

    Trains on up to `max_docs` labelled documents and calibrates on `calibration_docs` of them. Rare
    n-grams are not pruned at any order, so model size grows with the training vocabulary. The model
    is estimated once and then broadcast. With no labels, all scores are 0.5.
    """
    model = kneser_ney.to_log_ratio_levels(
        _fit_ngram_model(labelled_sample(docs, labels, max_docs))
    )
    scorer = WorkerSingleton(docs.sparkSession, LikelihoodScorer, model)

    margin = map_texts("text", lambda texts: scorer.get()(texts), "double")
    examples = collect_sample_metrics(
        labelled_sample(docs, labels, calibration_docs), margin=margin
    )
    calibration = Calibration.fit(
        examples["margin"].to_numpy(), examples["label"].to_numpy()
    )
    return TextClassifier(scorer, calibration)


class LikelihoodScorer:
    """Computes each text's per-word log-likelihood ratio of the toxic to the non-toxic model."""

    def __init__(self, log_ratio_levels: list[kneser_ney.NgramLevel]):
        self._levels = log_ratio_levels
        self._cache = WordCache(self._log_ratios)

    def __call__(self, texts: pa.Array) -> np.ndarray:
        words = split_words(texts)
        log_ratios = self._cache(words.distinct).to_numpy()[words.codes]
        sums = np.bincount(
            offsets_to_parent_indices(words.offsets), log_ratios, len(texts)
        )
        return sums / np.maximum(np.diff(words.offsets), 1)

    def _log_ratios(self, words: pa.Array) -> pa.Array:
        ngrams, word_indices = kneser_ney.extract_ngrams(pc.utf8_lower(words))
        log_ratios = kneser_ney.log_ratios(self._levels, ngrams)
        return pa.array(np.bincount(word_indices, log_ratios, len(words)), pa.float64())


def _fit_ngram_model(sample: DataFrame) -> list[kneser_ney.NgramLevel]:
    with scratch_tables(sample.sparkSession, "toxicity") as materialize:
        ngrams, counts = _collect_ngram_counts(
            materialize(_count_ngrams(_count_word_contexts(sample)))
        )
    return kneser_ney.estimate(
        np.full(len(ngrams), kneser_ney.ORDER, np.int8), ngrams, counts
    )


def _collect_ngram_counts(ngram_counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Collect n-grams and counts one partition at a time to avoid a second copy on the driver."""

    def serialize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by("gram")
            counts = np.column_stack([batch[name].to_numpy() for name in _CLASSES])
            arrays = {"grams": batch["gram"].to_numpy(), "counts": counts}
            yield pa.record_batch(
                {name: [values.tobytes()] for name, values in arrays.items()}
            )

    n_rows, offset = ngram_counts.count(), 0
    ngrams = np.empty(n_rows, np.int64)
    counts = np.empty((n_rows, 2))
    for row in ngram_counts.mapInArrow(
        serialize_batches, "grams binary, counts binary"
    ).toLocalIterator():
        batch_ngrams = np.frombuffer(row["grams"], np.int64)
        ngrams[offset : offset + len(batch_ngrams)] = batch_ngrams
        counts[offset : offset + len(batch_ngrams)] = np.frombuffer(
            row["counts"]
        ).reshape(-1, 2)
        offset += len(batch_ngrams)
    return ngrams, counts


def _count_word_contexts(sample: DataFrame) -> DataFrame:
    """Approximate the number of distinct preceding words for each word and class.

    Like Kneser-Ney continuation counts, this ignores repetition. Otherwise, a heavily duplicated
    document or line would make all of its words look typical of its class.
    """
    words = F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+"), 0)
    tokenized = sample.select("label", words.alias("word"))
    tokenized = tokenized.withColumn("before", F.array_prepend("word", ""))
    bigrams = tokenized.select("label", F.inline_outer(F.arrays_zip("before", "word")))
    n_contexts = F.approx_count_distinct("before", rsd=0.1)
    return (
        bigrams.filter("word IS NOT NULL")
        .groupBy("word", "label")
        .agg(n_contexts.alias("count"))
    )


def _count_ngrams(word_counts: DataFrame) -> DataFrame:
    def count_batch_ngrams(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ngrams, word_indices = kneser_ney.extract_ngrams(
                pc.utf8_lower(batch["word"])
            )
            counts = (
                np.eye(2)[batch["label"].to_numpy()]
                * batch["count"].to_numpy()[:, None]
            )
            ngrams, sums = kneser_ney.sum_by_key(ngrams, counts[word_indices])
            yield pa.record_batch({"gram": ngrams, **dict(zip(_CLASSES, sums.T))})

    partial_counts = word_counts.mapInArrow(
        count_batch_ngrams, "gram long, ordinary double, toxic double"
    )
    return partial_counts.groupBy("gram").agg(
        *(F.sum(name).alias(name) for name in _CLASSES)
    )
