import random
from collections import Counter
from itertools import accumulate, cycle

import pytest

from botwatch.llm.mixing import assign_cyclic_weights, document_sizes, mix_sources
from tests.llm.corpus import table, split_words
from tests.support import make_df, collect_sorted

SOURCED_DOCS_SCHEMA = "doc_id long, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def reference_targets(sizes: dict, weights: dict) -> dict:
    targets, budget, weights = {}, sum(sizes.values()), dict(weights)
    while weights:
        shares = {
            source: budget * w / sum(weights.values()) for source, w in weights.items()
        }
        capped_sources = [
            source for source in shares if shares[source] > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            budget -= targets[source]
            del weights[source]
    return targets


def test_mix_meets_capped_targets_and_interleaves_proportionally(
    spark, no_python, many_tasks
):
    rng = random.Random(1)
    doc_counts = {
        "": 3,
        "Z": 700,
        "a": 150,
        "b": 60,
        "￿": 0,
        "\U0001f600": 40,
        None: 120,
    }
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    docs = [
        (doc_id, "w w\t" * rng.randint(1, 20), source)
        for doc_id, source in enumerate(sources)
    ]
    docs += [(-1, None, "￿"), (-2, " ", "a")]
    word_counts = dict.fromkeys(doc_counts, 0)
    for _, text, source in docs:
        word_counts[source] += len(split_words(text))
    targets = reference_targets(word_counts, dict(zip(doc_counts, cycle((5, 2, 1)))))
    budget = sum(word_counts.values())

    sizes_df = document_sizes(
        table(spark, [*docs, docs[0], (None, "no id", "c")], SOURCED_DOCS_SCHEMA)
    )
    mix = mix_sources(sizes_df, assign_cyclic_weights(sizes_df, (5, 2, 1)))

    report = collect_sorted(mix.documents)
    sampled_words = Counter()
    assert [row[:2] for row in report] == sorted(
        (doc_id, len(split_words(text))) for doc_id, text, _ in docs
    )
    for _, size, source_size, target, sampled_size, copies, source in report:
        assert (source_size, target) == (
            word_counts[source],
            pytest.approx(targets[source]),
        )
        assert sampled_size == copies * size and copies <= 3
        sampled_words[source] += sampled_size
    assert all(
        abs(sampled_words[source] - targets[source]) <= 40 for source in doc_counts
    )
    assert budget - 20 < sampled_words.total() <= budget

    starts, lengths, finishes, sequence_sources = zip(
        *collect_sorted(mix.sequence, "start", "size", "finish", "source")
    )
    assert list(starts) == [0, *accumulate(lengths[:-1])]
    assert list(finishes) == sorted(finishes)
    emitted_words = Counter()
    for start, length, source in zip(starts, lengths, sequence_sources):
        assert abs(emitted_words[source] - targets[source] * start / budget) <= 40
        emitted_words[source] += length


def test_mix_depends_on_seed_not_partitioning(spark):
    docs = [(doc_id, "one two", "abc"[doc_id % 3]) for doc_id in range(90)]
    weights_df = make_df(spark, [("a", 1.0), ("b", 1.0), ("c", 0.0)], WEIGHTS_SCHEMA)
    sizes_df = document_sizes(table(spark, docs, SOURCED_DOCS_SCHEMA))

    def get_doc_order(df, seed):
        mix = mix_sources(df, weights_df, budget_share=0.5, seed=seed)
        return [doc_id for _, doc_id in collect_sorted(mix.sequence, "start", "doc_id")]

    baseline = get_doc_order(sizes_df, 0)
    assert len(baseline) == 45 and all(doc_id % 3 != 2 for doc_id in baseline)
    assert (
        baseline
        == get_doc_order(sizes_df.repartition(5), 0)
        != get_doc_order(sizes_df, 1)
    )


@pytest.mark.parametrize(
    ("docs", "expected"),
    [
        ([], []),
        ([(1, None, None)], [(1, 0, 0, 0.0, 0, 0, None)]),
        (
            [(1, "w " * 200_000, "a")],
            [(1, 200_000, 200_000, 200_000.0, 200_000, 1, "a")],
        ),
    ],
    ids=["no rows", "no words", "one long text"],
)
def test_degenerate_corpora(spark, docs, expected):
    sizes_df = document_sizes(table(spark, docs, SOURCED_DOCS_SCHEMA))
    assert (
        collect_sorted(
            mix_sources(sizes_df, assign_cyclic_weights(sizes_df, (5, 2, 1))).documents
        )
        == expected
    )
