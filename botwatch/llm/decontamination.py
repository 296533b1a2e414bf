"""Detect benchmark contamination in training documents using a positional index."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from botwatch.llm.phrase_index import PhraseIndex, term_of, extract_words
from botwatch.operators.joins import salted_join
from botwatch.storage.folders import materialize, scratch_tables


def find_contamination(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Run `query_contamination` against a temporary index of `docs`, removed afterwards."""
    with scratch_tables(docs.sparkSession, "postings") as write_scratch_table:
        index = PhraseIndex.stashed(docs, write_scratch_table)
        return materialize(
            query_contamination(index, benchmark, **options), "contamination"
        )


def query_contamination(
    index: PhraseIndex,
    benchmark: DataFrame,
    window_words: int = 13,
    min_percent: int = 5,
    slop: int = 0,
) -> DataFrame:
    """Return one row per indexed document with its overlap with the benchmark (`item_id`, `text`).

    Each item is split into n-grams of `window_words` words. A shorter item is a single n-gram, and
    a null or wordless one has none. A document word is a hit if an exact n-gram match covers it.

    - `n_words`, `n_hit`: the document's word count and hit count. A null text has no words.
    - `spans`: the hits as disjoint ranges, from `start` (inclusive) to `end` (exclusive).
    - `items`: the items with an exact match. An item with a null id produces hits but is not listed.
    - `near_items`: other items with an n-gram that matches within `slop` words.
    - `contaminated`: there is at least one hit, and at least `min_percent` percent of words are hits.

    Rows with a null `doc_id` are dropped. Duplicate documents and duplicate items count once.
    """
    ngrams_df = materialize(_windows(benchmark, window_words), "windows")
    matches_df = index.search(ngrams_df.select("phrase_id", "terms").distinct(), slop)
    overlap_df = _collect_matched_items(matches_df, ngrams_df).join(
        _merge_match_spans(matches_df), "doc_id", "left"
    )
    report_df = index.lengths().join(overlap_df, "doc_id", "left").fillna(0, ["n_hit"])
    meets_threshold = 100 * F.col("n_hit") >= min_percent * F.col("n_words")
    return report_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        *(
            F.coalesce(name, F.array()).alias(name)
            for name in ("spans", "items", "near_items")
        ),
        ((F.col("n_hit") > 0) & meets_threshold).alias("contaminated"),
    )


def _windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    terms = F.transform(extract_words(F.col("text")), lambda word: term_of(word))
    items_df = benchmark.select("item_id", terms.alias("terms")).filter(
        F.size("terms") > 0
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("terms") - window_words + 1, F.lit(1))
    )
    ngrams = F.transform(starts, lambda start: F.slice("terms", start, window_words))
    ngrams_df = items_df.select(
        "item_id", F.explode(F.array_distinct(ngrams)).alias("terms")
    )
    return ngrams_df.withColumn("phrase_id", F.xxhash64("terms"))


def _collect_matched_items(matches_df: DataFrame, ngrams_df: DataFrame) -> DataFrame:
    best_matches_df = matches_df.groupBy("doc_id", "phrase_id").agg(
        F.min("slop").alias("slop")
    )
    phrase_items_df = ngrams_df.drop("terms").join(
        matches_df.groupBy("phrase_id").count(), "phrase_id"
    )
    phrase_items_df = phrase_items_df.groupBy("phrase_id", "count").agg(
        F.collect_set("item_id").alias("item_ids")
    )
    doc_items_df = salted_join(
        best_matches_df, phrase_items_df, "phrase_id", "count", by=["doc_id"]
    )
    doc_items_df = doc_items_df.select(
        "doc_id", "slop", F.explode_outer("item_ids").alias("item_id")
    )
    exact_item_ids = F.collect_set(F.when(F.col("slop") == 0, F.col("item_id")))
    return doc_items_df.groupBy("doc_id").agg(
        F.sort_array(exact_item_ids).alias("items"),
        F.sort_array(F.array_except(F.collect_set("item_id"), exact_item_ids)).alias(
            "near_items"
        ),
    )


def _merge_match_spans(matches_df: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent exact matches into disjoint spans."""
    exact_df = matches_df.filter(F.col("slop") == 0).groupBy("doc_id", "start")
    exact_df = exact_df.agg(F.max(F.col("start") + F.col("length")).alias("end"))
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    boundaries_df = exact_df.withColumn("opens", F.col("start") > prev_max_end)
    numbered_df = boundaries_df.withColumn(
        "span_no", F.count_if("opens").over(doc_window)
    )
    spans_df = numbered_df.groupBy("doc_id", "span_no").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return spans_df.groupBy("doc_id").agg(
        F.sum(F.col("end") - F.col("start")).alias("n_hit"),
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
    )
