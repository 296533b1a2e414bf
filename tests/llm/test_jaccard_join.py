import random
from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from botwatch.llm import forest, jaccard_join, metric_join
from botwatch.llm.jaccard_join import jaccard_components, find_jaccard_pairs
from botwatch.llm.shingles import shingle_sets
from botwatch.llm.voronoi import JaccardSpace
from botwatch.storage.folders import scratch_tables
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    random_words,
    reference_component_ids,
    table,
    split_words,
)
from tests.support import make_df, collect_sorted


def shingles(text: str | None) -> frozenset:
    words = split_words(text)
    return frozenset(
        tuple(words[pos : pos + 5]) for pos in range(max(len(words) - 4, bool(words)))
    )


def brute_force_pairs(
    texts: list[str | None], percent: int = 75
) -> set[tuple[int, int]]:
    sets = [
        (doc_id, shingle_set)
        for doc_id, text in enumerate(texts)
        if (shingle_set := shingles(text))
    ]
    pairs = combinations(sets, 2)
    return {
        (i, j) for (i, a), (j, b) in pairs if 100 * len(a & b) >= percent * len(a | b)
    }


def make_near_duplicate_texts(seed: int) -> list[str]:
    """Generate texts with varying degrees of overlap.

    The result has a long chain of sliding windows, a tight and a loose near-duplicate cluster, and
    otherwise unrelated texts that share a prefix.
    """
    rng = random.Random(seed)
    source_words = random_words(rng, 900)
    shared_prefix = random_words(rng, 55)
    texts = [source_words[start : start + 60] for start in rng.sample(range(840), 130)]
    for max_edits in (1, 4):
        base = random_words(rng, 90)
        for _ in range(45):
            texts.append(list(base))
            for pos in rng.sample(range(90), rng.randint(0, max_edits)):
                texts[-1][pos] = random_words(rng, 1)[0]
    texts += [shared_prefix + random_words(rng, rng.randint(0, 40)) for _ in range(30)]
    rng.shuffle(texts)
    return [" ".join(text) for text in texts]


@pytest.mark.parametrize("percent", [30, 50, 75, 90])
@pytest.mark.parametrize("seed", range(4))
def test_local_join_emits_each_similar_pair_exactly_once(seed, percent):
    texts = make_near_duplicate_texts(seed)
    ids = np.arange(len(texts))
    sets = pd.DataFrame({"id": ids, "label": ids, "guest": 0})
    sets["shingles"] = shingle_sets(pa.array(texts), 5)
    expected = brute_force_pairs(texts, percent)

    def find_pairs(spanning):
        return [
            pair
            for a, b in JaccardSpace(percent, spanning).join(sets, 0)
            for pair in zip(a, b)
        ]

    assert sorted(find_pairs(spanning=False)) == sorted(expected)
    assert reference_component_ids(
        ids, find_pairs(spanning=True)
    ) == reference_component_ids(ids, expected)


@pytest.mark.parametrize("task_weight", [50_000, 1 << 20])
def test_components_match_brute_force(spark, task_weight, many_tasks):
    long_text = " ".join(map(str, range(30_000)))
    boundary_texts = ["a b c d e f g", "A B C D E F G h", "a b c d e f g h i j"]
    texts = [
        *make_near_duplicate_texts(9),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        "X",
        long_text,
        long_text + " z",
    ]
    docs = list(enumerate(texts))
    component_ids = reference_component_ids(range(len(texts)), brute_force_pairs(texts))
    input_df = table(spark, [*docs, docs[0], (None, texts[0])])
    assert collect_sorted(jaccard_components(input_df, task_weight=task_weight)) == [
        (doc_id, len(shingles(text)), component_ids[doc_id]) for doc_id, text in docs
    ]


@pytest.mark.parametrize("bucket_bytes", [40, 4 << 20])
def test_shared_shingle_counts_are_independent_of_bucket_size(
    spark, monkeypatch, bucket_bytes
):
    monkeypatch.setattr(jaccard_join, "_TEXT_BYTES_PER_BUCKET", bucket_bytes)
    texts = [*make_near_duplicate_texts(3)[:40], *EDGE_CASE_TEXTS]
    doc_freq = Counter(shingle for text in texts for shingle in shingles(text))
    shared_counts = [
        sum(doc_freq[shingle] > 1 for shingle in shingles(text)) for text in texts
    ]
    result = jaccard_join._count_shared_shingles(
        table(spark, enumerate(texts)), width=5
    )
    assert collect_sorted(result) == [
        (doc_id, count) for doc_id, count in enumerate(shared_counts) if count
    ]


def test_pairs_between_equivalence_classes_cover_all_similar_pairs(spark):
    texts = make_near_duplicate_texts(5)
    result = find_jaccard_pairs(table(spark, enumerate(texts)), task_weight=80_000)
    min_id_by_shingles = {
        shingles(text): doc_id for doc_id, text in reversed(list(enumerate(texts)))
    }
    class_ids = {
        doc_id: min_id_by_shingles[shingles(text)] for doc_id, text in enumerate(texts)
    }
    assert dict(collect_sorted(result.members, "doc_id", "class_id")) == class_ids
    class_pairs = {
        (a, b)
        for a, b in brute_force_pairs(texts)
        if class_ids[a] == a and class_ids[b] == b
    }
    assert collect_sorted(result.pairs) == sorted(class_pairs)


def test_duplicate_id_is_matched_on_all_of_its_texts(spark):
    first, second = (" ".join(random_words(random.Random(seed), 50)) for seed in (1, 2))
    docs = [
        (1, f"{first} x"),
        (2, f"{second} y"),
        (3, first),
        (3, second),
        (3, "something else"),
    ]
    assert collect_sorted(jaccard_components(table(spark, docs))) == [
        (1, 47, 1),
        (2, 47, 1),
        (3, 46, 1),
    ]


@pytest.mark.parametrize("docs", [[], [(1, None), (2, "")]])
def test_handles_corpora_without_words(spark, docs):
    assert collect_sorted(jaccard_components(table(spark, docs))) == [
        (doc_id, 0, doc_id) for doc_id, _ in docs
    ]


def test_chain_spanning_many_tasks_forms_one_component(spark, monkeypatch):
    monkeypatch.setattr(forest, "_LINKS_PER_TASK", 30)
    nodes = random.Random(3).sample(range(300), 300)
    edges = list(zip(nodes, nodes[2:]))
    components = forest.find_components(make_df(spark, edges, "a long, b long"))
    assert dict(collect_sorted(components)) == reference_component_ids(nodes, edges)


@pytest.mark.parametrize("buckets", [1, 5000])
def test_packs_six_bytes_per_shingle_regardless_of_id_and_bucket_count(buckets):
    rng = random.Random(buckets)
    sets = shingle_sets(
        pa.array([" ".join(random_words(rng, 400)) for _ in range(50)]), 5
    )
    ids = [rng.getrandbits(63) for _ in sets]
    packed = jaccard_join._pack_by_bucket(0, ids, sets, buckets)
    shuffle_bytes = sum(
        len(payload)
        for name in jaccard_join._PACKED_DTYPES
        for payload in packed[name].to_pylist()
    )
    assert shuffle_bytes <= 6 * sum(map(len, sets)) + 16 * len(ids)


@pytest.mark.parametrize("limit", [("_BLOCK_ROWS", 3), ("_BLOCK_SHINGLES", 100)])
def test_shared_shingles_are_counted_across_blocks(spark, monkeypatch, limit):
    monkeypatch.setattr(jaccard_join, *limit)
    docs = [
        ((i - 9) << 58, text)
        for i, text in enumerate([*make_near_duplicate_texts(4)[:20], None, "x", "X"])
    ]
    doc_freq = Counter(shingle for _, text in docs for shingle in shingles(text))
    shared_counts = [
        (doc_id, sum(doc_freq[shingle] > 1 for shingle in shingles(text)))
        for doc_id, text in docs
    ]
    result = jaccard_join._count_shared_shingles(
        table(spark, docs).repartition(2), width=5
    )
    assert collect_sorted(result) == [
        (doc_id, count) for doc_id, count in shared_counts if count
    ]


def test_processing_sets_in_batches_preserves_components(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_SETS_PER_WAVE", 5)
    bases = [random_words(random.Random(seed), 45) for seed in range(4)]
    texts = [
        " ".join(base[start : start + 39]) for base in bases for start in (0, 5, 6)
    ]
    expected = reference_component_ids(range(len(texts)), brute_force_pairs(texts))
    result = jaccard_components(table(spark, enumerate(texts)))
    assert dict(collect_sorted(result, "doc_id", "component_id")) == expected


def test_tiled_join_runs_in_batches_and_emits_each_pair_once(spark, monkeypatch):
    monkeypatch.setattr(metric_join, "_TILES_PER_WAVE", 20, raising=False)
    source_words = random_words(random.Random(1), 100)
    texts = [" ".join(source_words[start : start + 60]) for start in range(30)]
    sets = shingle_sets(pa.array(texts), 5)
    members = [
        (0, doc_id, shingle_set.tolist(), doc_id, 0)
        for doc_id, shingle_set in enumerate(sets)
    ]
    schema = "region long, id long, shingles array<long>, label long, guest long"
    with scratch_tables(spark, "tiles") as write_scratch:
        written_columns = []

        def write_scratch_spy(df):
            written_columns.append(df.columns)
            return write_scratch(df)

        metric_space = JaccardSpace(75, spanning=False)
        pairs = metric_join._join_in_tiles(
            make_df(spark, members, schema), metric_space, 20_000, write_scratch_spy
        )
        assert collect_sorted(pairs) == sorted(brute_force_pairs(texts))
    assert written_columns.count(["a", "b"]) == 3
