"""Shared utilities for text classifiers: bounded sampling of labelled rows and calibration."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botwatch.llm.batches import WorkerSingleton, map_texts
from botwatch.storage.folders import materialize

# Maps each text to an uncalibrated score; higher means label 1 is more likely.
MarginFunction = Callable[[pa.Array], np.ndarray]

# Weight of the margin term that breaks ties between texts on the same calibration step.
_TIE_BREAK = 0.001


def labelled_sample(docs: DataFrame, labels: DataFrame, max_docs: int) -> DataFrame:
    """Sample up to `max_docs` documents by id hash, returning `doc_id`, `text` and `label`.

    Labels other than 0 and 1 are ignored, and conflicting labels resolve to 1. The sampled ids are
    broadcast to avoid shuffling the text.
    """
    valid_labels = labels.select("doc_id", F.col("label").cast("int")).filter(
        F.col("label").isin(0, 1)
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    valid_labels = materialize(
        valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi"), "labels"
    )
    sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 52)) / (1 << 52)
    candidates = valid_labels.filter(sample_key * valid_labels.count() < 2 * max_docs)
    sampled_labels = candidates.orderBy(sample_key, "doc_id").limit(max_docs)
    return docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")


def collect_sample_metrics(sample: DataFrame, **metrics: Column) -> pa.Table:
    """Collect `label` and the given metrics for a sample, deduplicated by `doc_id`."""
    grouped = sample.withColumns(metrics).groupBy("doc_id")
    deduplicated = grouped.agg(F.max(F.struct("label", *metrics)).alias("figures"))
    return deduplicated.select("figures.*").toArrow()


@dataclass(frozen=True)
class Calibration:
    """A monotonically increasing, piecewise linear map from margins to P(label = 1)."""

    margins: np.ndarray
    probabilities: np.ndarray

    @classmethod
    def fit(cls, margins: np.ndarray, labels: np.ndarray) -> "Calibration":
        """Fit an isotonic regression (pool adjacent violators), defaulting to 0.5 with no data."""
        values, inverse = np.unique(margins, return_inverse=True)
        steps = []
        for value, positives, count in zip(
            values, np.bincount(inverse, labels), np.bincount(inverse)
        ):
            lower_bound = value
            while steps and steps[-1][2] * count >= positives * steps[-1][3]:
                lower_bound, _, prev_positives, prev_count = steps.pop()
                positives = positives + prev_positives
                count = count + prev_count
            steps.append((lower_bound, value, positives, count))
        steps = np.array(steps or [(0.0, 0.0, 0, 0)])
        smoothed = np.maximum.accumulate((steps[:, 2] + 0.5) / (steps[:, 3] + 1))
        return cls(steps[:, :2].ravel(), np.repeat(smoothed, 2))

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        calibrated = np.interp(margins, self.margins, self.probabilities)
        return (1 - _TIE_BREAK) * calibrated + _TIE_BREAK * (
            0.5 + np.arctan(margins) / np.pi
        )


@dataclass(frozen=True)
class TextClassifier:
    """A fitted classifier whose score depends only on the input text."""

    margins: WorkerSingleton[MarginFunction]
    calibration: Calibration

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1. Null text is treated as empty, with margin 0."""
        return map_texts(
            text, lambda texts: self.calibration(self.margins.get()(texts)), "double"
        )
