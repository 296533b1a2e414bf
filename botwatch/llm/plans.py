"""Corpus processing plans with production settings, run on a directory of Parquet tables.

Each plan is a function of `(spark, data_dir)`. The `*_SQL` constant following a plan is a DuckDB
reference query that the tests compare it against. The reference queries are not meant to scale.
"""

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from botwatch.llm.batches import list_offsets
from botwatch.llm.decontamination import find_contamination
from botwatch.llm.embedding_dedup import dedup_embeddings
from botwatch.llm.jaccard_join import jaccard_components
from botwatch.llm.line_dedup import dedup_lines
from botwatch.llm.mixing import (
    MixResult,
    assign_cyclic_weights,
    document_sizes,
    mix_sources,
)
from botwatch.llm.quality import fit_quality_classifier
from botwatch.llm.supervision import TextClassifier
from botwatch.llm.token_counts import UnigramVocabulary, count_tokens
from botwatch.llm.token_files import map_tokens, write_tokens
from botwatch.llm.toxicity import fit_toxicity_classifier
from botwatch.sources.tables import read_table
from botwatch.storage.folders import new_folder

MIN_QUALITY = 0.7
MIN_TOXICITY = 0.3
SOURCE_WEIGHTS = (5, 2, 1)
END_ID = 1


def tokenizer_path(filename: str) -> str:
    """Return the path of a vocabulary file in the directory set by the TOKENIZER_DIR variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with near-duplicates of earlier lines removed.

    The edit distance threshold is 5% of the line length, clamped to between 2 and 10 edits, which
    covers a changed word.
    """
    return dedup_lines(
        read_table(spark, data_dir, "documents"), max_edits=10, percent=5
    )


def held_out() -> Column:
    """Return whether a document is in the 25% holdout set, which no classifier is trained on."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def training_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Return `doc_id` and `label_col` (as `label`), excluding held-out documents."""
    labels = read_table(spark, data_dir, "labels").filter(~held_out())
    return labels.select("doc_id", F.col(label_col).alias("label"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being high quality; `predicted` is 1 at 0.7 or above."""
    docs = read_table(spark, data_dir, "documents")
    classifier = fit_quality_classifier(
        docs, training_labels(spark, data_dir, "quality")
    )
    return _predict(docs, classifier, MIN_QUALITY)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being toxic; `predicted` is 1 at 0.3 or above."""
    docs = read_table(spark, data_dir, "documents")
    classifier = fit_toxicity_classifier(
        docs, training_labels(spark, data_dir, "toxic")
    )
    return _predict(docs, classifier, MIN_TOXICITY)


def _predict(
    docs: DataFrame, classifier: TextClassifier, threshold: float
) -> DataFrame:
    score = classifier.score("text").alias("score")
    scored = docs.select("doc_id", held_out().alias("held_out"), score)
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components by 5-word shingle Jaccard similarity >= 0.75."""
    return jaccard_components(
        read_table(spark, data_dir, "documents"), width=5, percent=75
    )


NEAR_DUPLICATE_DOCUMENTS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(w[i:i + 4], ' ') FOR i IN range(1, greatest(len(w) - 3, 2))]) AS s
    FROM words WHERE len(w) > 0),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
    FROM shingles x JOIN shingles y USING (s) GROUP BY ALL),
links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared.n >= 75 * (x.n + y.n - shared.n)),
reach AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, b FROM reach JOIN links ON a = other)
SELECT doc_id, coalesce(n, 0) AS n_shingles, min(other) AS component_id
FROM reach LEFT JOIN sizes USING (doc_id) GROUP BY ALL
"""


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links (cosine >= 0.9) and component, with the search recall."""
    result = dedup_embeddings(read_table(spark, data_dir, "embeddings"), min_cosine=0.9)
    return result.vectors.withColumn(
        "audited_recall", F.lit(result.recall).cast("double")
    )


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document, treating the 32k SentencePiece vocabulary as a unigram model."""
    vocabulary = UnigramVocabulary.from_sentencepiece(
        tokenizer_path("piece_bpe_32k.model")
    )
    return count_tokens(read_table(spark, data_dir, "documents"), vocabulary)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 13-gram overlap with the benchmark and the items it matches.

    `n_near_items` counts additional items that match when words may be offset by one position.
    """
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids = F.sort_array(F.col("items").cast("array<string>"))
    return find_contamination(docs, benchmark, slop=1).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
        F.size("near_items").cast("long").alias("n_near_items"),
    )


BENCHMARK_OVERLAP_SQL = r"""
WITH words AS (
    SELECT is_item, id, coalesce(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'), []) AS w
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)),
windows AS (
    SELECT id AS item_id, least(len(w), 13) AS n,
        unnest([array_to_string(w[i:i + 12], ' ')
                FOR i IN range(1, greatest(len(w) - 11, 2))]) AS run
    FROM words WHERE is_item AND len(w) > 0),
runs AS (
    SELECT id, n, unnest(range(1, len(w) - n + 2)) AS start,
        unnest([array_to_string(w[i:i + n - 1], ' ') FOR i IN range(1, len(w) - n + 2)]) AS run
    FROM words, (SELECT DISTINCT n FROM windows) WHERE NOT is_item),
hits AS (
    SELECT id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (SELECT id, item_id::VARCHAR AS item, unnest(range(start, start + n)) AS place
          FROM runs JOIN windows USING (n, run))
    GROUP BY id)
SELECT id AS doc_id, len(w) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    coalesce(20 * n_hit >= len(w), false) AS contaminated
FROM words LEFT JOIN hits USING (id) WHERE NOT is_item
"""


def standard_mix(docs: DataFrame) -> MixResult:
    """Mix sources to the corpus's word count, cycling weights 5, 2, 1 in source name order."""
    sizes = document_sizes(docs)
    return mix_sources(
        sizes, assign_cyclic_weights(sizes, SOURCE_WEIGHTS), max_epochs=3
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count in the standard mix, along with its source's target."""
    return standard_mix(read_table(spark, data_dir, "documents")).documents


def export_tokens(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Write token files, by default to a new shared folder, and summarize their contents.

    Reads each document back and returns its `start`, `n_tokens`, `ids_crc32` (the checksum of its
    token ids as little-endian 32-bit integers) and the output `folder`.
    """

    def summarize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        offsets = list_offsets(batch["ids"])
        ids = batch["ids"].flatten().to_numpy().astype("<i4", copy=False)
        checksums = [
            zlib.crc32(ids[start:end]) for start, end in zip(offsets, offsets[1:])
        ]
        columns = {name: batch[name] for name in ("doc_id", "start")}
        return pa.record_batch(
            {**columns, "n_tokens": np.diff(offsets), "ids_crc32": checksums}
        )

    spark = docs.sparkSession
    folder = folder or new_folder(spark, "token-files")
    write_tokens(
        docs, folder, tokenizer_path("word_bpe_49k.json"), END_ID, by_word=True
    )
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return map_tokens(spark, folder, summarize_batch, schema).withColumn(
        "folder", F.lit(folder)
    )


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all documents to token files and return each one's offset, length and checksum."""
    return export_tokens(read_table(spark, data_dir, "documents"))
