"""Detect file licences by TF-IDF cosine similarity to templates, or inherit them by directory."""

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botwatch.llm.batches import WorkerSingleton, split_batches
from botwatch.llm.licence_texts import TEMPLATES
from botwatch.operators.joins import salted_join
from botwatch.storage.folders import materialize

_LICENCE_FILE_PATTERN = (
    r"(?i)^((un)?licen[cs]e|copying)([-_][a-z0-9.-]+|\.(txt|md|rst|lesser|lib))?$"
)
_TERM_PATTERN = re.compile(r"\w+(?:\.\d+)?")
_COMMENT_PATTERN = re.compile(r"\s*(#|//|/\*|\*|--|;|%|<!--)")
_MIN_COVERAGE = 0.7
_MATCH_TYPE = pa.struct(
    {"licence": pa.string(), "cosine": pa.float64(), "line_no": pa.int32()}
)


def scan_licences(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_cosine: float = 0.8,
) -> DataFrame:
    """Detect the licence of each file (`doc_id`, `path`, `text`) using (licence, text) templates.

    A file's own header or notice takes precedence (`origin` is "own"). Otherwise, it inherits the
    licence of the nearest ancestor directory with a recognised licence file ("inherited"), with
    ties broken by highest cosine and then by path. `cosine`, `found_in` and `line_no` describe the
    match.

    These three, `origin` and `licence` are null if no licence is found. A file with null text can
    only inherit a licence, and one with a null path can neither inherit nor propagate one.
    Duplicate input rows are preserved.
    """
    parts = F.filter(F.split("path", "/"), lambda part: ~part.isin("", "."))
    matched = _match_templates(files, templates, min_cosine).withColumn("parts", parts)
    matched = matched.withColumn(
        "directory", _path_prefix(F.col("parts"), F.size("parts") - 1)
    )
    matched = materialize(matched, "licence-matches")

    inherited = materialize(_aggregate_by_directory(matched), "directory-licences")
    joined = salted_join(
        matched, inherited, "directory", "files", ["doc_id", "path"], how="left"
    )
    has_match = F.col("match").isNotNull()
    origin = F.when(has_match, "own").when(F.col("inherited").isNotNull(), "inherited")
    evidence = F.when(has_match, _evidence_struct()).otherwise(F.col("inherited"))
    resolved = joined.withColumn("evidence", evidence)
    return resolved.select("doc_id", "path", origin.alias("origin"), "evidence.*")


class TemplateMatcher:
    """Matches templates against lines, comment blocks, paragraph spans and the whole text.

    IDF weights are computed over the licences, so the result for a text does not depend on the
    corpus. Out-of-vocabulary terms get the minimum weight, the same as terms in every licence, so
    that names and years do not prevent a match. A single rare word, such as the German "mit",
    could dominate the score for a short template, so most of a template's terms must be present.
    """

    def __init__(self, templates: Sequence[tuple[str, str]], min_cosine: float):
        self._licences = [licence for licence, _ in templates]
        self._min_cosine = min_cosine
        counts = [Counter(_TERM_PATTERN.findall(text.lower())) for _, text in templates]
        postings = {
            (term, name)
            for name, terms in zip(self._licences, counts)
            for term in terms
        }
        doc_freq = Counter(term for term, _ in sorted(postings))
        self._row_of = {term: row for row, term in enumerate(doc_freq)}
        self._idf = 1 + np.log(
            len(set(self._licences)) / np.array(list(doc_freq.values()))
        )

        vectors = np.zeros((len(doc_freq), len(templates)))
        for column, terms in enumerate(counts):
            rows, weights, _ = self._vector(terms)
            vectors[rows, column] = weights
        self._norms = np.linalg.norm(vectors, axis=0)
        self._vectors = vectors / self._norms
        self._least_terms = _MIN_COVERAGE * np.count_nonzero(vectors, axis=0)
        self._longest = max(terms.total() for terms in counts)

        # Prefix filter: a template's lowest-weight terms cannot reach `min_cosine` on their own,
        # so a match must contain at least one of its other terms.
        weight_order = np.argsort(self._vectors, axis=0)
        sq_norms = np.cumsum(
            np.take_along_axis(self._vectors, weight_order, 0) ** 2, axis=0
        )
        self._telling = set(
            np.array(list(doc_freq))[weight_order[sq_norms >= min_cosine**2 - 1e-9]]
        )

    def __call__(self, text: str | None) -> dict | None:
        """Return the best match, or None if nothing matches.

        Scores are scaled by template norm so that a full licence outranks a line within it.
        """
        best, best_score = None, 0.0
        for line_no, terms in self._passages(text or ""):
            rows, weights, norm = self._vector(Counter(terms))
            template_weights = self._vectors[rows]
            has_coverage = (
                np.count_nonzero(template_weights, axis=0) >= self._least_terms
            )
            cosines = has_coverage * (weights @ template_weights) / norm
            closest = cosines.argmax()
            cosine = min(cosines[closest], 1.0)
            if (
                cosine >= self._min_cosine
                and cosine * self._norms[closest] > best_score
            ):
                best_score = cosine * self._norms[closest]
                best = {
                    "licence": self._licences[closest],
                    "cosine": cosine,
                    "line_no": line_no,
                }
        return best

    def _passages(self, text: str) -> Iterator[tuple[int, list[str]]]:
        """Yield the start line number and terms of each passage that passes the prefix filter."""
        lines = text.lower().split("\n")
        terms = [_TERM_PATTERN.findall(line) for line in lines]
        has_prefix_term = [not self._telling.isdisjoint(line) for line in terms]
        if not any(has_prefix_term):
            return
        spans = {(0, len(lines))} | {(i, i + 1) for i in range(len(lines))}
        kinds = [
            (bool(line.strip()), bool(_COMMENT_PATTERN.match(line))) for line in lines
        ]
        for _, block in groupby(range(len(lines)), kinds.__getitem__):
            line_numbers = list(block)
            spans.add((line_numbers[0], line_numbers[-1] + 1))
        spans.update(self._runs(terms, kinds))
        for start, end in sorted(spans):
            if any(has_prefix_term[start:end]):
                yield start, [term for line in terms[start:end] for term in line]

    def _runs(
        self, terms: list[list[str]], kinds: list[tuple]
    ) -> Iterator[tuple[int, int]]:
        """Yield spans of consecutive paragraphs, up to the length of the longest template.

        Any line without terms, such as a docstring's closing quotes, ends a paragraph. A span's
        first and last paragraphs do not count towards its length, as they may include other text.
        """
        paragraphs = []
        for _, block in groupby(
            range(len(terms)), lambda i: (bool(terms[i]), kinds[i])
        ):
            line_numbers = list(block)
            if size := sum(len(terms[i]) for i in line_numbers):
                paragraphs.append((line_numbers[0], line_numbers[-1] + 1, size))
        for first, (start, end, _) in enumerate(paragraphs):
            yield start, end
            inner_size = 0
            for last in range(first + 1, len(paragraphs)):
                _, end, size = paragraphs[last]
                yield start, end
                inner_size += size
                if inner_size > self._longest:
                    break

    def _vector(self, counts: Counter) -> tuple[list[int], np.ndarray, float]:
        """Return the rows and TF-IDF weights of in-vocabulary terms, and the norm of all terms."""
        known_terms = sorted(self._row_of.keys() & counts.keys())
        rows = [self._row_of[term] for term in known_terms]
        known_tf = 1 + np.log([counts[term] for term in known_terms])
        weights = known_tf * self._idf[rows]
        all_tf = 1 + np.log(np.fromiter(counts.values(), float))
        return (
            rows,
            weights,
            np.sqrt(all_tf @ all_tf - known_tf @ known_tf + weights @ weights),
        )


def _match_templates(
    files: DataFrame, templates: Sequence[tuple[str, str]], min_cosine: float
) -> DataFrame:
    matcher = WorkerSingleton(
        files.sparkSession, TemplateMatcher, list(templates), min_cosine
    )

    def match_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            matches = pa.array(
                map(matcher.get(), batch["text"].to_pylist()), _MATCH_TYPE
            )
            yield batch.drop_columns("text").append_column("match", matches)

    schema = "doc_id long, path string, match struct<licence string, cosine double, line_no int>"
    return files.select(F.col("doc_id").cast("long"), "path", "text").mapInArrow(
        match_batches, schema
    )


def _aggregate_by_directory(matched: DataFrame) -> DataFrame:
    """Return each directory's file count (`files`) and `inherited` licence evidence."""
    is_licence_file = F.try_element_at("parts", F.lit(-1)).rlike(_LICENCE_FILE_PATTERN)
    best_match = F.min_by(
        _evidence_struct(), F.struct(-F.col("match.cosine"), "path", "match")
    )
    licences = matched.filter(is_licence_file & F.col("match").isNotNull())
    licences = licences.groupBy(F.col("directory").alias("ancestor")).agg(
        best_match.alias("grant")
    )

    parts = F.split("directory", "/")
    prefixes = F.transform(
        F.sequence(F.lit(0), F.size(parts)), lambda depth: _path_prefix(parts, depth)
    )
    directories = matched.groupBy("directory").agg(F.count("*").alias("files"))
    ancestors = directories.select(
        "*", F.posexplode(prefixes).alias("depth", "ancestor")
    )
    descendant_counts = ancestors.groupBy("ancestor").agg(F.count("*").alias("heirs"))
    descendant_counts = materialize(
        descendant_counts.join(licences, "ancestor", "left"), "ancestors"
    )
    joined = salted_join(
        ancestors, descendant_counts, "ancestor", "heirs", by=["directory"]
    )
    nearest = F.max_by("grant", F.when(F.col("grant").isNotNull(), F.col("depth")))
    return joined.groupBy("directory", "files").agg(nearest.alias("inherited"))


def _path_prefix(parts: Column, depth: Column) -> Column:
    return F.array_join(F.slice(parts, 1, F.greatest(depth, F.lit(0))), "/")


def _evidence_struct() -> Column:
    found_in = F.col("path").alias("found_in")
    return F.struct("match.licence", "match.cosine", found_in, "match.line_no")
