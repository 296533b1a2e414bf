"""Tests for plans on small inputs with hand-computed expected results."""

import pyarrow.parquet as pq
import pytest

from botwatch.plans import activity, detection, flags, traffic, tuning
from botwatch.schemas import TABLE_SCHEMAS
from tests.support import (
    T0,
    make_arrow_table,
    at,
    make_burst,
    collect_sorted,
    make_request,
)

# Two attacks: bursts at minutes 0 and 3, whose windows are adjacent, and a burst at minute 20.
TWO_ATTACK_REQUESTS = [
    *make_burst("bot", T0),
    make_request("bot", T0 + 100, "click", 7),
    *make_burst("bot", T0 + 180, 80),
    *make_burst("bot", T0 + 1_200),
    make_request("bot", T0 + 3_600),
    make_request("person", T0, "click", 1),
]
NEAR_MISS_REQUESTS = [
    *make_burst("bot", T0),
    *make_burst("slow", T0, 59),
    *make_burst("narrow", T0, categories=range(15)),
    *make_burst("reader", T0, types=("click", "view")),
    make_request("person", T0),
]
JOURNAL_ROWS = [
    ("a", value, at(T0 + offset)) for value, offset in ((5, 0), (7, 60), (6, 120))
]


@pytest.fixture
def run(spark, tmp_path):
    def run_plan(plan, *columns, **tables):
        for name, rows in tables.items():
            pq.write_table(
                make_arrow_table(rows, TABLE_SCHEMAS[name]),
                tmp_path / f"{name}.parquet",
            )
        return collect_sorted(plan(spark, str(tmp_path)), *columns)

    return run_plan


def test_adjacent_windows_merge_into_one_episode(run):
    assert run(traffic.bot_episodes, requests=TWO_ATTACK_REQUESTS) == [
        ("bot", T0 - 60, T0 + 300, 4, 80, 141),
        ("bot", T0 + 1_140, T0 + 1_320, 2, 60, 60),
    ]


def test_offender_profile_aggregates_both_attacks(run):
    assert run(traffic.offender_profiles, requests=TWO_ATTACK_REQUESTS) == [
        ("bot", 6, T0 - 60, T0 + 1_320, 202, 201, [7, 1, 2, 3, 4])
    ]


def test_computes_hourly_bot_share(run):
    assert run(traffic.hourly_bot_share, requests=TWO_ATTACK_REQUESTS) == [
        (T0, 202, 201, 201 / 202, 2, 1, 1),
        (T0 + 3_600, 1, 0, 0.0, 1, 0, 0),
    ]


def test_category_impact_separates_bot_clicks(run):
    assert run(traffic.category_bot_impact, requests=TWO_ATTACK_REQUESTS)[0] == (
        1,
        11,
        1,
        10,
        0,
        1,
        1.0,
    )


def test_attack_is_detected_once_enough_requests_arrive(run):
    max_long = 2**63 - 1
    requests = [
        *make_burst("steady", T0, 120, seconds=240),
        *make_burst("late", T0, arrival=T0 + 600),
        *make_burst("wild", max_long - 7, seconds=8, arrival=T0),
        *make_burst(None, T0),
    ]
    assert run(traffic.detection_delay, requests=requests) == [
        ("late", T0 - 60, T0 + 120, 60, T0, T0 + 660, 660, 60, 60),
        ("steady", T0, T0 + 240, 120, T0, T0 + 120, 120, 60, 60),
        (
            "wild",
            max_long - 67,
            None,
            60,
            max_long - 7,
            T0 + 60,
            T0 + 67 - max_long,
            0,
            60,
        ),
    ]


def test_clicks_are_attributed_to_view_within_119_seconds(run):
    # The view falls just before a time bucket boundary (a multiple of 1,920 seconds).
    requests = [make_request("a", -1, "VIEW")] * 2 + [
        make_request("a", 0, "click", 2),
        make_request("b", 0, "click"),
    ]
    requests += [
        make_request("a", event_time, "click") for event_time in (-2, -1, 118, 118, 119)
    ]
    assert run(traffic.click_view_attribution, requests=requests) == [
        ("a", 6, 3, 0.5, 238 / 3),
        ("b", 1, 0, 1.0, None),
    ]


def test_subnet_detection_aggregates_ips_in_same_subnet(run):
    requests = (
        make_burst("10.0.0.1", T0, 40)
        + make_burst("10.0.0.2", T0, 20)
        + make_burst("10.0.1.1", T0, 40)
    )
    assert run(
        detection.subnet_suspects, requests=[*requests, make_request("10.0.0.300", T0)]
    ) == [("10.0.0.0/24", start, 60, 2, 40) for start in (T0 - 60, T0)]


def test_backtest_uses_window_settings_of_each_rule_set(run):
    rule_sets = [
        (1, "standard", 59, 15, 2.5, 120, 60),
        (2, "ten minutes", 100, 15, 2.5, 600, 600),
        (3, "too strict", 59, 20, 2.5, 120, 60),
        (4, "with gaps", 59, 15, 2.5, 60, 120),
    ]
    assert run(
        tuning.rule_set_backtest, requests=TWO_ATTACK_REQUESTS, rule_sets=rule_sets
    ) == [
        (1, True, 6, 1, 80),
        (2, True, 1, 1, 141),
        (3, True, 0, 0, None),
        (4, False, None, None, None),
    ]


def test_request_cadence_reports_most_common_interval(run):
    requests = [
        *make_burst("bot", T0, seconds=120),
        make_request("bot", T0 + 500),
        *make_burst("few", T0, 59),
    ]
    assert run(activity.request_cadence, requests=requests) == [
        ("bot", 61, 2, 59 / 60, 2)
    ]


def test_flag_expires_between_journal_entries(run):
    assert run(flags.flag_lifetimes, flag_puts=JOURNAL_ROWS) == [
        ("a", at(T0), at(T0 + 90), 2, 7, None),
        ("a", at(T0 + 120), at(T0 + 210), 1, 6, 30.0),
    ]
    assert run(flags.flag_count_timeline) == [
        (T0, 1, 1, 0),
        (T0 + 60, 1, 0, 0),
        (T0 + 120, 1, 1, 1),
        (T0 + 180, 1, 0, 0),
        (T0 + 240, 0, 0, 1),
    ]
    assert run(flags.flag_journal_compaction) == [("a", 7, 3, at(T0 + 120), 6, True)]


def test_counts_requests_before_during_and_between_flags(run):
    requests = [make_request("a", T0 + offset) for offset in (-1, 0, 89, 90, 120)]
    actual = run(
        flags.requests_blocked_by_flags, flag_puts=JOURNAL_ROWS, requests=requests
    )
    assert actual == [("a", 5, 3, 1, 1)]


def test_each_unmet_rule_condition_is_counted_separately(run):
    assert run(tuning.rule_sign_overlap, requests=NEAR_MISS_REQUESTS) == [
        (False, False, False, 2, 1, 2),
        (False, False, True, 0, 0, 0),
        (False, True, False, 0, 0, 0),
        (False, True, True, 2, 1, 118),
        (True, False, False, 0, 0, 0),
        (True, False, True, 2, 1, 120),
        (True, True, False, 2, 1, 120),
        (True, True, True, 2, 1, 120),
    ]
    assert run(tuning.near_miss_ips) == [
        ("narrow", 0, 2, 0, 60, T0 + 120),
        ("reader", 0, 0, 2, 60, T0 + 120),
        ("slow", 2, 0, 0, 59, T0 + 120),
    ]


def test_accuracy_includes_inactive_bots_and_excludes_null_labels(run):
    is_bot_by_ip = dict(
        bot=True, slow=True, silent=True, gateway=False, person=False, reader=None
    )
    labels = [(ip, is_bot, ip == "slow") for ip, is_bot in is_bot_by_ip.items()]
    requests = NEAR_MISS_REQUESTS + make_burst("gateway", T0)
    actual = run(tuning.rule_accuracy, requests=requests, ip_labels=labels)
    assert actual == [(1, 1, 2, 1, 1 / 2, 1 / 3)]


def test_longer_watermark_delay_retains_late_requests_in_more_windows(run):
    requests = [
        make_request("fast clock", T0 + 9_000, arrival=T0),
        make_request("a", T0 + 400),
    ]
    requests += [
        make_request("a", event_time, arrival=T0 + 420) for event_time in (T0, T0 + 300)
    ]
    assert run(tuning.watermark_delay_sweep, requests=requests) == [
        (0, 1, 1, 1),
        (60, 2, 0, 1),
        (300, 2, 1, 0),
        (900, 3, 0, 0),
        (3_600, 3, 0, 0),
    ]


def test_latest_request_tie_is_broken_by_arrival_time(run):
    requests = [
        make_request("a", T0),
        make_request("a", T0 + 5, "view", 9),
        make_request(None, T0),
    ]
    requests += [
        make_request("a", T0 + 5, "Click", 2, T0 + 6),
        make_request("a", None, arrival=T0 + 9),
    ]
    assert run(activity.ip_activity_span, requests=requests) == [
        (None, 1, T0, T0, "view", 1),
        ("a", 3, T0, T0 + 5, "Click", 2),
    ]


def test_top_ten_ips_include_window_total_across_all_ips(run):
    requests = [make_request(ip, T0) for ip in [*"abcdefghijkk", None]]
    assert run(activity.top_ips_per_window, requests=requests) == [
        (end, rank_no, ip, 2 if ip == "k" else 1, 13)
        for end in (T0 + 60, T0 + 120)
        for rank_no, ip in enumerate(["k", None, *"abcdefgh"], 1)
    ]


def test_suspects_are_ranked_by_request_count_then_recency(run):
    windows = [(300, 80), (240, 80), (120, 61), (1_320, 60), (1_260, 60), (60, 60)]
    assert run(detection.ranked_suspects, requests=TWO_ATTACK_REQUESTS) == [
        (rank_no, "bot", T0 + end, cnt) for rank_no, (end, cnt) in enumerate(windows, 1)
    ]


def test_rolling_window_detects_burst_missed_by_minute_aligned_windows(run):
    requests = make_burst("aligned", T0) + make_burst("astride", T0 + 30, seconds=120)
    assert run(detection.rolling_window_suspects, requests=requests) == [
        ("aligned", 1, T0 + 59, T0 + 59, 60, False),
        ("astride", 1, T0 + 148, T0 + 148, 60, True),
    ]


def test_late_burst_is_detected_in_different_event_and_arrival_windows(run):
    requests = (
        make_burst("bot", T0)
        + make_burst("late", T0, arrival=T0 + 600)
        + make_burst("slow", T0, 59)
    )
    assert run(detection.event_vs_arrival_verdicts, requests=requests) == [
        *[("bot", start, "both", 60, 60) for start in (T0 - 60, T0)],
        *[("late", start, "event_only", 60, 0) for start in (T0 - 60, T0)],
        *[("late", start, "arrival_only", 0, 60) for start in (T0 + 540, T0 + 600)],
        *[("slow", start, "arrival_only", 59, 59) for start in (T0 - 60, T0)],
    ]


def test_ttl_from_last_put_closes_coverage_gap(run):
    assert run(flags.flag_expiry_comparison, flag_puts=JOURNAL_ROWS) == [
        ("created", 60, 3, 180.0, 0),
        ("created", 90, 2, 180.0, 1),
        ("created", 180, 1, 180.0, 0),
        ("created", 600, 1, 600.0, 0),
        ("modified", 60, 3, 180.0, 0),
        ("modified", 90, 1, 210.0, 0),
        ("modified", 180, 1, 300.0, 0),
        ("modified", 600, 1, 720.0, 0),
    ]


def test_purge_deletes_entry_at_exact_expiry_time(run):
    store_rows = [("a", 1, at(T0)), (" a", 2, at(T0 + 0.5)), ("b", 3, at(T0 + 90))]
    assert run(flags.flag_store_purge, flag_store=store_rows) == [
        (" a", 2, at(T0 + 90.5), 0.5),
        ("b", 3, at(T0 + 180), 90.0),
    ]


def test_merge_deduplicates_trimmed_keys_and_keeps_latest_window_end(run):
    window_end_by_ip = {" old": 5, "old": 7, "ahead": T0 + 999, "idle": 3}
    store_rows = [
        (ip, window_end, at(T0)) for ip, window_end in window_end_by_ip.items()
    ]
    requests = make_burst("new", T0) + make_burst("old ", T0) + make_burst("ahead", T0)
    assert run(flags.flag_store_merge, requests=requests, flag_store=store_rows) == [
        ("ahead", T0 + 999, T0 + 999, "kept"),
        ("idle", 3, 3, "kept"),
        ("new", None, T0 + 120, "inserted"),
        ("old", 7, T0 + 120, "updated"),
    ]
