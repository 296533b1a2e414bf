import random
from collections import defaultdict
from datetime import timedelta

import pytest

from botwatch.operators.expiry import entries_from_creation, entries_from_last_put
from botwatch.operators.flag_journal import get_active_flags
from botwatch.schemas import TABLE_SCHEMAS
from tests.support import T0, at, make_df, collect_sorted

FLAG_PUTS_TABLE = TABLE_SCHEMAS["flag_puts"]


def generate_random_puts():
    choice = random.Random(6).choice
    hot_key_puts = [
        ("hot", 0, at(choice(range(-4_000, 4_000)) / 8)) for _ in range(600)
    ]
    return hot_key_puts + [
        (choice("abcdef"), 0, at(30 * choice(range(60)))) for _ in range(120)
    ]


def compute_reference_entries(puts, extend):
    ttl = timedelta(seconds=90)
    entries_by_ip = defaultdict(list)
    for ip, _, put_at in sorted(puts):
        entries = entries_by_ip[ip]
        if not entries or put_at >= entries[-1][1]:
            entries.append([put_at, put_at + ttl])
        elif extend:
            entries[-1][1] = put_at + ttl
    return [(ip, *entry) for ip, entries in entries_by_ip.items() for entry in entries]


def test_expiry_from_creation_matches_sequential_replay(spark):
    puts = generate_random_puts()
    entries_df = entries_from_creation(make_df(spark, puts, FLAG_PUTS_TABLE))
    assert collect_sorted(entries_df) == compute_reference_entries(puts, extend=False)


def test_expiry_from_creation_handles_dense_and_sparse_puts_across_blocks(spark):
    rng = random.Random(7)
    puts = [("flood", 0, at(i * 0.07)) for i in range(300_000)]
    for count in (30, 300, 1_000, 3_000):
        puts += [
            (f"only {count}", 0, at(rng.randrange(-50_000, 50_000)))
            for _ in range(count)
        ]
    entries_df = entries_from_creation(make_df(spark, puts, FLAG_PUTS_TABLE))
    assert collect_sorted(entries_df) == compute_reference_entries(puts, extend=False)


def test_expiry_from_last_put_matches_sequential_replay(spark):
    puts = generate_random_puts()
    assert collect_sorted(
        entries_from_last_put(make_df(spark, puts, FLAG_PUTS_TABLE))
    ) == compute_reference_entries(puts, extend=True)


@pytest.mark.parametrize(
    ("second", "expected"),
    [(-1, None), (0, (5, 90)), (89.999, (7, 90)), (90, None), (120, (6, 210))],
)
def test_put_increases_value_without_extending_ttl(spark, second, expected):
    puts_df = make_df(
        spark,
        [("a", 5, at(T0)), ("a", 7, at(T0 + 60)), ("a", 6, at(T0 + 120))],
        FLAG_PUTS_TABLE,
    )
    active_flags = collect_sorted(
        get_active_flags(puts_df, as_of=at(T0 + second)), "utime_end", "expires_at"
    )
    assert active_flags == ([(expected[0], at(T0 + expected[1]))] if expected else [])


def test_rejects_zero_ttl(spark):
    with pytest.raises(ValueError, match="at least a second"):
        entries_from_creation(make_df(spark, [], FLAG_PUTS_TABLE), ttl_seconds=0)
