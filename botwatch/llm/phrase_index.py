"""A positional inverted index over documents, with phrase and proximity search in plain SQL."""

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from botwatch.operators.joins import broadcast_if_small, prefilter_by_keys
from botwatch.storage.folders import (
    Materializer,
    materialize,
    scratch_tables,
    session_settings,
    write_table,
)

# A word is a sequence of ASCII letters, digits and non-ASCII characters. Separators are listed
# individually because the regex engine uses a lookup table for those but tests ranges one by one.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD_PATTERN = f"[^{_SEPARATORS}]+"

# Delta-encode the sorted postings, which avoids a dictionary lookup per value.
_DELTA_ENCODING_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.writer.version": "v2",
    "parquet.compression.codec.zstd.level": "1",
}


def extract_words(text: Column) -> Column:
    """Tokenize text into an ordered array of words."""
    return F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)


def term_of(word: Column) -> Column:
    """Hash a word to its 64-bit index key, lowercasing only ASCII letters."""
    is_ascii = F.octet_length(word) == F.length(word)
    ascii_lowered = F.translate(word, string.ascii_uppercase, string.ascii_lowercase)
    return F.xxhash64(F.when(is_ascii, F.lower(word)).otherwise(ascii_lowered))


def build_postings(docs: DataFrame) -> DataFrame:
    """Build one posting (`term`, `doc_id`, zero-based `position`) per word, ready to be written.

    Each task indexes its own documents into a segment sorted by term. This avoids a shuffle and
    keeps a frequent term's posting list spread across all segments. A document without words gets
    one posting with a null term. Rows with a null id are dropped.
    """
    words = F.posexplode_outer(extract_words(F.col("text"))).alias("position", "word")
    tokens = docs.filter(F.col("doc_id").isNotNull()).select("doc_id", words)
    term = F.when(F.col("word").isNotNull(), term_of(F.col("word")))
    return tokens.select(term.alias("term"), "doc_id", "position").sortWithinPartitions(
        "term"
    )


class PhraseIndex:
    """A persisted inverted index that supports repeated searches without the source text."""

    def __init__(self, postings: DataFrame):
        self._postings = postings

    @classmethod
    def build(cls, docs: DataFrame, path: str) -> "PhraseIndex":
        """Build an index in a new directory. Postings of rows with the same id are combined."""
        return cls.stashed(docs, lambda postings: write_table(postings, path))

    @classmethod
    def stashed(cls, docs: DataFrame, materializer: Materializer) -> "PhraseIndex":
        """Build an index, writing its postings with `materializer`."""
        with session_settings(docs.sparkSession, _DELTA_ENCODING_OPTIONS):
            return cls(materializer(build_postings(docs)))

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "PhraseIndex":
        """Load an existing index from `path`."""
        return cls(spark.read.parquet(path))

    def lengths(self) -> DataFrame:
        """Return each document's `doc_id` and word count (`n_words`)."""
        n_words = F.coalesce(F.max("position") + 1, F.lit(0)).cast("long")
        return self._postings.groupBy("doc_id").agg(n_words.alias("n_words"))

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all matches of the phrases, each given as a unique `phrase_id` and its `terms`.

        A phrase matches at `start` if every term i occurs at position `start + i` or up to `slop`
        later, and at least one is at its exact position. Returns `phrase_id`, `doc_id`, `start`,
        the phrase `length` and the `slop` required, which is 0 for an exact match. Repeated terms
        may match the same word, but never in an exact match.
        """
        with scratch_tables(phrases.sparkSession, "phrases") as materializer:
            terms = broadcast_if_small(
                materializer(self._by_rarity(phrases, materializer))
            )
            candidates = materializer(self._starts_of_rarest_two(terms, slop))
            return materialize(
                self._complete(candidates, terms, slop), "phrase-matches"
            )

    def _lists(self, terms: DataFrame) -> DataFrame:
        return self._postings.join(terms.select("term"), "term", "left_semi")

    def _by_rarity(self, phrases: DataFrame, materializer: Materializer) -> DataFrame:
        """Return each phrase term with its `offset` and frequency rank (`rarity`, 1 is rarest)."""
        terms = phrases.select(
            "phrase_id",
            F.size("terms").alias("length"),
            F.posexplode("terms").alias("offset", "term"),
        )
        vocabulary = broadcast_if_small(materializer(terms.select("term").distinct()))
        counts = broadcast_if_small(
            materializer(self._lists(vocabulary).groupBy("term").count())
        )
        window = Window.partitionBy("phrase_id").orderBy(
            F.asc_nulls_first("count"), "offset"
        )
        terms_with_counts = terms.join(counts, "term", "left")
        return terms_with_counts.withColumn("rarity", F.row_number().over(window)).drop(
            "count"
        )

    def _starts_of_rarest_two(self, terms: DataFrame, slop: int) -> DataFrame:
        """Find candidate starts by intersecting the two shortest posting lists, offset-aligned."""

        def get_starts(rank: Column) -> DataFrame:
            max_start = F.col("position") - F.col("offset")
            postings = self._postings.join(
                terms.filter(F.col("rarity") == rank), "term"
            )
            start = F.explode(F.array(*(max_start - lag for lag in range(slop + 1))))
            return postings.select("phrase_id", "doc_id", start.alias("start"))

        second_starts = get_starts(F.least("length", F.lit(2)))
        return (
            get_starts(F.lit(1))
            .join(second_starts, second_starts.columns, "left_semi")
            .distinct()
        )

    def _complete(
        self, candidates: DataFrame, terms: DataFrame, slop: int
    ) -> DataFrame:
        """Keep candidates where all terms match, prefiltering posting lists to their documents."""
        expected = candidates.join(terms, "phrase_id")
        expected = expected.withColumn("lag", F.explode(F.lit(list(range(slop + 1)))))
        expected = expected.withColumn(
            "position", F.col("start") + F.col("offset") + F.col("lag")
        )
        postings = prefilter_by_keys(self._lists(terms), candidates, "doc_id")
        hits = expected.join(postings, ["doc_id", "position", "term"], "left_semi")

        match_keys = ["phrase_id", "doc_id", "start", "length"]
        lags = hits.groupBy(*match_keys, "offset").agg(F.min("lag").alias("lag"))
        is_complete = (F.count("*") == F.col("length")) & (F.min("lag") == 0)
        matches = lags.groupBy(*match_keys).agg(
            F.max("lag").alias("slop"), is_complete.alias("complete")
        )
        return matches.filter("complete").drop("complete")
