import random
import re
import string

import pytest
from pyspark.sql import functions as F

from botwatch.llm import edit_distance, line_dedup
from botwatch.llm.edit_distance import (
    banded_distance,
    bigram_parity,
    character_histogram,
    passes_affix_filter,
    is_within_distance,
    passes_segment_filter,
    passes_bigram_filter,
    passes_histogram_filter,
    passes_word_filter,
)
from botwatch.llm.line_dedup import dedup_lines, repeated_lines
from botwatch.llm.plans import deduplicated_lines
from tests.llm.corpus import table
from tests.support import make_df, collect_sorted

ALPHABET = "ab é\U0001f600"


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    for _ in range(num_edits):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos] + rng.choice(["", *ALPHABET]) + text[pos + rng.randint(0, 1) :]
        )
    return text


def random_line(rng: random.Random, length: int) -> str:
    return "".join(rng.choices(ALPHABET, k=length))


@pytest.mark.parametrize("max_edits", [0, 1, 2, 5, 30])
def test_banded_distance_matches_levenshtein_up_to_threshold(spark, max_edits):
    rng = random.Random(max_edits)
    bases = [random_line(rng, rng.choice([0, 1, 3, 10, 70, 200])) for _ in range(600)]
    pairs = [
        (base, apply_random_edits(rng, base, rng.randint(0, 2 * max_edits + 2)))
        for base in bases
    ]
    a, b = F.col("a"), F.col("b")
    result_df = make_df(spark, pairs, "a string, b string").select(
        F.levenshtein(a, b),
        banded_distance(a, b, max_edits).alias("banded"),
        passes_bigram_filter(bigram_parity(a), bigram_parity(b), max_edits).alias(
            "allowed"
        ),
    )
    for exact, banded, allowed in collect_sorted(result_df):
        assert banded == min(exact, max_edits + 1)
        assert allowed or exact > max_edits


@pytest.mark.parametrize("max_edits", [1, 2, 3])
def test_similarity_join_matches_brute_force(spark, max_edits, no_python):
    rng = random.Random(max_edits)
    bases = [
        random_line(rng, length)
        for length in (1, 4, 31, 32, 47, 48, 64, 71, 72, 96, 300)
    ]
    lines = [
        apply_random_edits(rng, rng.choice(bases), rng.randint(0, 5))
        for _ in range(500)
    ]
    docs = [
        (doc_id, "\n".join(lines[5 * doc_id : 5 * doc_id + 5])) for doc_id in range(100)
    ]

    lines_df = make_df(spark, enumerate(lines), "old_no long, old string").filter(
        "old != ''"
    )
    join_condition = (F.col("old_no") < F.col("no")) & (
        F.levenshtein("old", "new") <= max_edits
    )
    grouped_matches = lines_df.join(lines_df.toDF("no", "new"), join_condition).groupBy(
        "no"
    )
    expected = collect_sorted(grouped_matches.agg(F.max(F.col("old") == F.col("new"))))

    actual = collect_sorted(repeated_lines(table(spark, docs), max_edits, tile_lines=4))
    assert actual == [(i // 5, i % 5, is_exact) for i, is_exact in expected]
    assert {is_exact for *_, is_exact in actual} == {False, True}


def test_length_scaled_threshold_matches_brute_force(spark, no_python):
    rng = random.Random(7)
    bases = [
        random_line(rng, length)
        for length in (2, 57, 60, 79, 100, 139, 178, 192, 200, 264)
    ]
    lines = [
        apply_random_edits(rng, rng.choice(bases), rng.randint(0, 12))
        for _ in range(250)
    ]
    lines = [
        *bases,
        *lines,
        *(base + "x" * suffix_len for base in bases for suffix_len in (10, 3)),
    ]

    lines_df = make_df(spark, enumerate(lines), "old_no long, old string").filter(
        "old != ''"
    )
    threshold = F.greatest(F.floor(F.length("new") / 20), F.lit(2))
    distance = F.levenshtein("old", "new", 10)
    join_condition = (F.col("old_no") < F.col("no")) & distance.between(0, threshold)
    pairs_df = lines_df.join(lines_df.toDF("no", "new"), join_condition)
    expected = collect_sorted(
        pairs_df.groupBy("no").agg(F.min(passes_word_filter("old", "new", distance)))
    )

    duplicates_df = repeated_lines(
        table(spark, enumerate(lines)), 10, tile_lines=4, percent=5
    )
    assert [
        (doc_id, True) for (doc_id,) in collect_sorted(duplicates_df, "doc_id")
    ] == expected


def test_one_word_change_is_near_duplicate_only_for_long_lines(spark, tmp_path):
    long_line = " ".join(f"word{i}" for i in range(30))
    texts = [
        long_line,
        long_line.replace("word17", "another"),
        "the first story",
        "the last story",
    ]
    table(spark, enumerate(texts)).write.parquet(str(tmp_path / "documents.parquet"))
    actual = collect_sorted(
        deduplicated_lines(spark, str(tmp_path)), "doc_id", "n_near"
    )
    assert actual == [(0, 0), (1, 1), (2, 0), (3, 0)]


def test_dedup_keeps_first_occurrence_and_handles_edge_cases(
    spark, no_python, many_tasks
):
    long_line = "".join(f"{i} " for i in range(40_000))
    docs = [
        (1, "Subscribe to our newsletter\n\nthe first story\nthe first story"),
        (2, "Subscribe to our newsleter!\n\nanother tale\n"),
        (3, None),
        (4, ""),
        (5, "only here"),
        (5, "only here"),
        (None, "another tale"),
        (6, long_line),
        (7, f"!{long_line}?"),
        *[(doc_id, "the first story") for doc_id in range(100, 700)],
    ]
    assert collect_sorted(dedup_lines(table(spark, docs))) == [
        (None, "another tale", 1, 0, 0),
        (1, "Subscribe to our newsletter\n\nthe first story", 4, 1, 0),
        (2, "\nanother tale\n", 4, 0, 1),
        (3, None, 0, 0, 0),
        (4, "", 1, 0, 0),
        (5, "only here", 1, 0, 0),
        (5, "only here", 1, 0, 0),
        (6, long_line, 1, 0, 0),
        (7, "", 1, 0, 1),
        *[(doc_id, "", 1, 1, 0) for doc_id in range(100, 700)],
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted(dedup_lines(table(spark, []))) == []


def test_thirty_join_keys_match_single_unchanged_segment_at_any_shift(spark):
    base = "".join(random.Random(1).choices(string.ascii_lowercase, k=375))
    midpoints = [15, 45, 77, 109, 143, 177, 232, 265, 298, 329, 360]
    lines = [base]
    for unchanged_idx in range(len(midpoints)):
        for num_inserts in range(len(midpoints)):
            chars = list(base)
            for i, pos in enumerate(
                midpoints[:unchanged_idx] + midpoints[unchanged_idx + 1 :]
            ):
                chars[pos] = (
                    "##" if i < num_inserts else "#" if i == num_inserts else ""
                )
            lines.append("".join(chars))
    rows = [(i, i, 0, line, len(line)) for i, line in enumerate(lines)]
    lines_df = make_df(
        spark, rows, "id long, doc_id long, line_no int, line string, length int"
    )
    keys = [set() for _ in lines]
    for entry in line_dedup._entries(
        lines_df, line_dedup._EditThreshold(10, 5)
    ).collect():
        keys[entry[0]].add(entry.key)
    assert all(line_keys & keys[0] for line_keys in keys)
    assert max(map(len, keys)) == 30


def test_prefilters_reject_only_pairs_above_threshold(spark):
    rng = random.Random(2)
    letters = string.ascii_lowercase + ALPHABET
    bases = [
        "".join(rng.choices(letters, k=length))
        for length in [1, 9, 70, 600] * 40 + [2500]
    ]
    pairs = [
        (base, apply_random_edits(rng, base, rng.randint(0, 25))) for base in bases
    ]
    pairs.append((bases[-1], f"!{bases[-1]}?"))
    a, b = F.col("a"), F.col("b")
    exact = F.levenshtein(a, b)
    length_diff = F.abs(F.length(a) - F.length(b))
    result_df = make_df(spark, pairs, "a string, b string").select(
        exact,
        is_within_distance(a, b, F.lit(7), 10).alias("within"),
        passes_histogram_filter(
            character_histogram(a), character_histogram(b), length_diff, exact
        ).alias("at_distance"),
        passes_histogram_filter(
            character_histogram(a), character_histogram(b), length_diff, 7
        ).alias("at_seven"),
    )
    rows = collect_sorted(result_df)
    assert all(
        within == (distance <= 7) and allowed for distance, within, allowed, _ in rows
    )
    assert not all(at_seven for *_, at_seven in rows)


@pytest.mark.parametrize("letters", ["ab", string.ascii_lowercase + ALPHABET])
def test_affix_filter_prunes_pairs_without_false_negatives(spark, letters):
    rng = random.Random(3)
    pairs = []
    for _ in range(600):
        prefix, suffix = ("".join(rng.choices(letters, k=20)) for _ in range(2))
        middle = rng.choice([prefix, "ab", "abc" * 5]) * rng.randint(0, 6)
        edited_affixes = [
            apply_random_edits(rng, affix, rng.randint(0, 12))
            for affix in (prefix, suffix)
        ]
        pairs.append(
            (prefix + middle + suffix, middle.join(edited_affixes), rng.randint(0, 10))
        )
    a, b, edits = map(F.col, ("a", "b", "edits"))
    result_df = make_df(spark, pairs, "a string, b string, edits int").select(
        (F.levenshtein(a, b) <= edits).alias("close"),
        is_within_distance(a, b, edits, 10).alias("within"),
        passes_affix_filter(
            F.array(a, b), F.array(F.reverse(a), F.reverse(b)), edits
        ).alias("allowed"),
        (F.abs(F.length(a) - F.length(b)) <= edits).alias("as_long"),
    )
    rows = collect_sorted(result_df)
    assert all(
        expected == within and allowed >= expected
        for expected, within, allowed, _ in rows
    )
    assert any(similar_length and not allowed for *_, allowed, similar_length in rows)


def test_each_key_is_computed_and_shuffled_once(spark, many_tasks, capsys):
    rows = [(1, 64), (2, 64), (3, 64), (4, 128), (5, 8), (6, 8)]
    entries_df = make_df(spark, rows, "id long, key long")
    hot_keys_df = make_df(spark, [(1, 64, 3)], "id long, key long, slices long")
    key_groups_df = line_dedup._sharers(
        line_dedup._salt_hot_keys(entries_df, hot_keys_df)
    )
    groups = dict(key_groups_df.collect())
    assert groups == {
        **dict.fromkeys([1, 2, 3], groups[1]),
        **dict.fromkeys([5, 6], groups[5]),
    }
    key_groups_df.explain()
    assert re.search(
        "ReusedExchange.*Exchange hashpartitioning", capsys.readouterr().out
    )


def test_salting_hot_lines_and_keys_preserves_results(spark, many_tasks, monkeypatch):
    monkeypatch.setattr(line_dedup, "_SAMPLE", 2)
    docs = [
        (doc_id, f"the same footer everywhere\nyou are visitor number {doc_id:02}")
        for doc_id in range(40)
    ]
    assert collect_sorted(repeated_lines(table(spark, [docs[0], *docs]))) == [
        (doc_id, line_no, line_no == 0) for doc_id in range(1, 40) for line_no in (0, 1)
    ]


@pytest.mark.parametrize(
    "letters", ["ab", "éè\U0001f600\U0001f601", string.ascii_lowercase]
)
def test_segment_filter_has_no_false_negatives(spark, letters):
    rng = random.Random(4)
    bases = ["".join(rng.choices(letters, k=rng.randint(0, 330))) for _ in range(600)]
    pairs = [
        (base, apply_random_edits(rng, base, rng.choice([2, 3, 8, 14, 25])))
        for base in bases
    ]
    pairs += [(b + letters[0], a + letters[1]) for a, b in pairs]
    a, b = F.col("a"), F.col("b")
    result_df = make_df(spark, pairs, "a string, b string").withColumn(
        "exact", F.levenshtein(a, b)
    )
    result_df = result_df.select(
        "exact",
        is_within_distance(a, b, F.lit(10), 10).alias("within"),
        passes_segment_filter(a, b, F.col("exact")).alias("allowed"),
    )
    assert all(
        within == (exact <= 10) and allowed
        for exact, within, allowed in collect_sorted(result_df)
    )


def test_long_lines_with_localized_edits_skip_full_distance_computation(
    spark, monkeypatch
):
    original_swept = edit_distance._swept

    def fail_on_long_input(pair, max_edits):
        length_guard = F.when(
            F.length(pair[0]) > 20, F.raise_error("a long stretch was swept")
        )
        return length_guard.otherwise(original_swept(pair, max_edits))

    monkeypatch.setattr(edit_distance, "_swept", fail_on_long_input)
    base = "".join(random.Random(5).choices(string.ascii_lowercase, k=400))
    pairs = [(base, f"!{base}?"), (base, f"!{base[:200]}{'#' * 12}{base[212:]}?")]
    within = is_within_distance(F.col("a"), F.col("b"), F.lit(10), 10).alias("within")
    result_df = make_df(spark, pairs, "a string, b string").select(
        F.levenshtein("a", "b"), within
    )
    assert collect_sorted(result_df) == [(2, True), (14, False)]


def test_ascii_lines_match_near_duplicates_with_multibyte_characters(spark):
    ascii_line = "the cafe on the corner serves creme and little else"
    texts = [
        ascii_line,
        ascii_line.replace("cafe", "café").replace("creme", "crème"),
        f"\U0001f600{ascii_line}.",
    ]
    assert collect_sorted(repeated_lines(table(spark, enumerate(texts)))) == [
        (1, 0, False),
        (2, 0, False),
    ]


def test_unique_keys_are_filtered_before_join(spark, monkeypatch):
    original_sharers = line_dedup._sharers
    join_input_counts = []

    def sharers_spy(entries_df):
        join_input_counts.append(entries_df.count())
        return original_sharers(entries_df)

    monkeypatch.setattr(line_dedup, "_sharers", sharers_spy)
    rng = random.Random(6)
    texts = ["".join(rng.choices(string.ascii_lowercase, k=400)) for _ in range(200)]
    docs_df = table(spark, enumerate([*texts, f"{texts[0][:-1]}!"]))
    assert collect_sorted(repeated_lines(docs_df, 10, percent=5)) == [(200, 0, False)]
    assert sum(join_input_counts) == 2 * 29


def test_key_packing_preserves_duplicates_and_distributes_hot_keys(spark):
    duplicate_keys = {2**63 - 1: [0, 15], -(2**63): [1, 2, 3], -32: [4, 5], 0: [6, 7]}
    hot_ids = [8, 9, 10, 11]
    # The two unique keys differ only in the bits that packing overwrites with the ID.
    ids_by_key = {**duplicate_keys, 640: hot_ids, 320: [12], 321: [13]}
    rows = [(line_id, key) for key, ids in ids_by_key.items() for line_id in ids]
    hot_keys_df = make_df(spark, [(640, 2)], "key long, slices long")
    packed_df = line_dedup._pack_by_bucket(
        make_df(spark, rows, "id long, key long"), hot_keys_df, 15, 4
    )
    assert collect_sorted(packed_df, "bucket") == [
        (-4,),
        (-3,),
        (-2,),
        (-1,),
        (0,),
        (1,),
        (3,),
    ]
    duplicates_df = (
        line_dedup._filter_repeated_keys(packed_df, 15)
        .groupBy("key")
        .agg(F.collect_list("id").alias("ids"))
    )
    assert sorted(sorted(row.ids) for row in duplicates_df.collect()) == [
        *duplicate_keys.values(),
        hot_ids,
    ]


def test_arrays_overlap_finds_common_element_at_any_position(spark):
    arrays = [[], [1], [2, 9], [3, 4, 5, 6, 7, 8, 9]]
    pairs_df = make_df(
        spark, [(a, b) for a in arrays for b in arrays], "a array<int>, b array<int>"
    )
    rows = pairs_df.withColumn(
        "met", line_dedup._arrays_overlap(F.col("a"), F.col("b"))
    ).collect()
    assert all(overlaps is bool({*a} & {*b}) for a, b, overlaps in rows)
