import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from botwatch.llm.decontamination import find_contamination
from botwatch.llm.phrase_index import PhraseIndex, term_of, extract_words
from tests.llm.corpus import EDGE_CASE_TEXTS, random_words, table, split_words
from tests.support import make_df, collect_sorted

ITEMS_SCHEMA = "item_id long, text string"
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def brute_force_contamination(text: str | None, items: list[tuple]) -> tuple:
    doc_words = split_words(text, WORD_PATTERN)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = split_words(item_text, WORD_PATTERN)
        width = min(len(item_words), 13)
        ngrams = {
            tuple(item_words[pos : pos + width])
            for pos in range(len(item_words) - width + 1)
        }
        for pos in range(len(doc_words) if item_words else 0):
            if tuple(doc_words[pos : pos + width]) in ngrams:
                hit_positions.update(range(pos, pos + width))
                matched_ids.add(item_id)
    return (
        len(doc_words),
        len(hit_positions),
        sorted(matched_ids - {None}),
        bool(hit_positions) and 20 * len(hit_positions) >= len(doc_words),
    )


def test_contamination_matches_brute_force_scan(spark, no_python, many_tasks):
    rng = random.Random(1)
    passages = [random_words(rng, count) for count in (12, 13, 14, 40)]
    items = [(item_id, " ".join(passage)) for item_id, passage in enumerate(passages)]
    items += [
        items[3],
        (10, items[3][1].upper()),
        (11, "la " * 20),
        (12, "École"),
        (13, "x"),
    ]
    items += [(14, None), (15, "?!"), (None, "no id")]

    def make_text_with_excerpt(passage: list[str]) -> str:
        excerpt = passage[rng.randint(0, 2) : rng.randint(12, 45)]
        return (
            rng.choice([" ", ", ", "_"])
            .join(random_words(rng, rng.randint(0, 400)) + excerpt)
            .title()
        )

    texts = [
        make_text_with_excerpt(rng.choice(passages))
        + "\n"
        + make_text_with_excerpt(passages[3])
        for _ in range(40)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "la " * 12,
        "la " * 3000,
        "École",
        "école",
        "No ID",
        "y " * 19 + "x",
    ]
    texts += ["y " * 20 + "x", "y " * 60_000 + items[1][1]]
    docs = list(enumerate(texts))
    input_df = table(spark, [*docs, docs[0], (None, "x")])
    report = find_contamination(input_df, table(spark, items, ITEMS_SCHEMA))
    assert collect_sorted(
        report, "doc_id", "n_words", "n_hit", "items", "contaminated"
    ) == [(doc_id, *brute_force_contamination(text, items)) for doc_id, text in docs]


def test_merges_spans_and_reports_matches_within_slop_as_near_items(spark):
    docs = [(1, "z a b c d z a b c"), (2, "a b um c"), (3, "a b um er c")]
    items = make_df(spark, [(7, "a b c d")], ITEMS_SCHEMA)
    report = find_contamination(table(spark, docs), items, window_words=3, slop=1)
    assert collect_sorted(report, "doc_id", "spans", "items", "near_items") == [
        (1, [{"start": 1, "end": 5}, {"start": 6, "end": 9}], [7], []),
        (2, [], [], [7]),
        (3, [], [], []),
    ]


def test_persisted_index_supports_proximity_search(spark, tmp_path):
    rng = random.Random(2)
    texts = [rng.choices("abcdefgh", k=60) for _ in range(20)]
    queries = [rng.choices("abcdefgh", k=count) for count in (1, 2, 3, 3, 4, 5)]
    expected = []
    for phrase_id, phrase in enumerate(queries):
        for doc_id, text in enumerate(texts):
            word_by_pos = dict(enumerate(text))
            for start in range(-2, len(text)):
                offsets = [
                    next(
                        (
                            offset
                            for offset in range(3)
                            if word_by_pos.get(start + pos + offset) == word
                        ),
                        None,
                    )
                    for pos, word in enumerate(phrase)
                ]
                if None not in offsets and 0 in offsets:
                    expected.append(
                        (phrase_id, doc_id, start, len(phrase), max(offsets))
                    )

    path = str(tmp_path / "index")
    PhraseIndex.build(table(spark, enumerate(map(" ".join, texts))), path)
    phrases = make_df(
        spark, enumerate(map(" ".join, queries)), "phrase_id long, text string"
    )
    phrases = phrases.withColumn(
        "terms", F.transform(extract_words(F.col("text")), term_of)
    )
    assert (
        collect_sorted(PhraseIndex.open(spark, path).search(phrases, slop=2))
        == expected
    )


def test_handles_empty_tables(spark):
    rows, empty_rows = [(1, "a b")], []
    assert (
        collect_sorted(
            find_contamination(
                table(spark, empty_rows), make_df(spark, rows, ITEMS_SCHEMA)
            )
        )
        == []
    )
    report = find_contamination(
        table(spark, rows), make_df(spark, empty_rows, ITEMS_SCHEMA)
    )
    assert collect_sorted(report) == [(1, 2, 0, [], [], [], False)]


def test_splits_words_only_on_non_alphanumeric_ascii(spark):
    characters = [*map(chr, range(300)), "\u2003", "\U0001f600"]
    texts = table(spark, [(ord(char), f"a{char}b") for char in characters])
    assert collect_sorted(texts.select("doc_id", extract_words(F.col("text")))) == [
        (
            ord(char),
            ["a", "b"] if char.isascii() and not char.isalnum() else [f"a{char}b"],
        )
        for char in characters
    ]


def test_postings_are_sorted_by_term_and_delta_encoded(spark, tmp_path):
    docs = table(spark, [(doc_id, "to be or not to be") for doc_id in range(50)])
    PhraseIndex.build(docs.coalesce(1), str(tmp_path / "index"))
    segment = pq.ParquetFile(next((tmp_path / "index").glob("*.parquet")))
    terms = segment.read()["term"].to_pylist()
    assert len(terms) == 300 and terms == sorted(terms)
    columns = map(segment.metadata.row_group(0).column, range(3))
    assert all("DELTA_BINARY_PACKED" in column.encodings for column in columns)
    assert spark.conf.get("parquet.writer.version", None) is None
