import random
from collections import defaultdict
from itertools import combinations

import pytest

from botwatch.models.suspicion import propagate_suspicion
from botwatch.operators import similarity
from botwatch.operators.components import connected_components
from tests.support import T0, make_df, collect_sorted, make_request


def make_similar_sets(count=25):
    """Generate variants of random base sets over a small universe, many near the Jaccard threshold."""
    rng = random.Random(9)
    sets = []
    for _ in range(count):
        base = rng.sample(range(150), rng.randint(1, 40))
        for _ in range(4):
            subset = rng.sample(base, len(base) - rng.randint(0, len(base) // 3))
            sets.append(
                {*subset, *rng.sample(range(150), rng.randint(0, len(base) // 3 + 1))}
            )
    return dict(enumerate(sets))


def make_sets_df(spark, sets):
    members = [(set_id, item) for set_id, items in sets.items() for item in items]
    return similarity.build_frequency_ordered_sets(
        make_df(spark, members, "id int, item int")
    )


def brute_force_pairs(sets):
    return [
        (a, b, len(set_a & set_b), len(set_a & set_b) / len(set_a | set_b))
        for (a, set_a), (b, set_b) in combinations(sorted(sets.items()), 2)
        if 2 * len(set_a & set_b) >= len(set_a | set_b)
    ]


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b, *_ in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return set(components.values())


def collect_components(labels_df):
    components = defaultdict(set)
    for node, label in collect_sorted(labels_df):
        components[label].add(node)
    return set(map(frozenset, components.values()))


def test_similar_pairs_match_brute_force(spark):
    sets = make_similar_sets()
    sets |= {1_000 + i: sets[i % 2] for i in range(7)}
    assert collect_sorted(
        similarity.find_similar_pairs(make_sets_df(spark, sets))
    ) == brute_force_pairs(sets)


@pytest.mark.parametrize("length", [1, 2, 3])
def test_every_similar_pair_shares_a_signature(spark, length):
    sets = make_similar_sets(count=100)
    signatures_by_id = defaultdict(set)
    signatures_df = similarity.compute_signatures(make_sets_df(spark, sets), length)
    for set_id, signature in collect_sorted(signatures_df, "id", "signature"):
        signatures_by_id[set_id].add(signature)
    assert [
        (a, b)
        for a, b, *_ in brute_force_pairs(sets)
        if not signatures_by_id[a] & signatures_by_id[b]
    ] == []


def test_similar_groups_are_exact_with_skewed_group_sizes(spark):
    sets = make_similar_sets(count=10)
    sets |= {1_000 + i: {*range(200, 220), 300 + i} for i in range(400)}
    sets |= {2_000 + i: set(range(200, 220)) for i in range(100)}
    sets |= {2_500 + i: {*range(200, 212), *range(800, 808)} for i in range(300)}
    sets |= {3_000: {*range(200, 211), 699}, 3_001: {*range(200, 206), 900, 901}}
    actual = collect_components(
        similarity.find_similar_groups(make_sets_df(spark, sets))
    )
    assert actual == reference_components(sets, brute_force_pairs(sets))


def test_connected_components_of_long_chain_and_star(spark):
    edges = [(node, node + 1) for node in range(200)] + [
        (1_000, leaf) for leaf in range(500, 800)
    ]
    labels_df = connected_components(make_df(spark, edges + edges[:5], "a int, b int"))
    assert collect_components(labels_df) == {
        frozenset(range(201)),
        frozenset([1_000, *range(500, 800)]),
    }
    assert set(collect_sorted(labels_df, "component")) == {(0,), (500,)}


def test_suspicion_propagates_one_category_hop_per_iteration(spark):
    edges = [
        ("bot", 1),
        ("bot", 1),
        ("near", 1),
        ("near", 2),
        ("far", 2),
        ("apart", 3),
        (None, 1),
    ]
    requests_df = make_df(
        spark, [make_request(ip, T0, category=category) for ip, category in edges]
    )
    known_bots_df = make_df(spark, [("bot",)], "ip string")
    scores_df = propagate_suspicion(requests_df, known_bots_df, iterations=2)
    assert collect_sorted(scores_df) == [
        ("apart", False, 0),
        ("bot", True, 23 / 32),
        ("far", False, 1 / 32),
        ("near", False, 4 / 32),
    ]
