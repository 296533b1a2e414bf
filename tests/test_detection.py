import math
import random
from collections import Counter, defaultdict

import pytest

from botwatch import Rule, Windows, find_bots, find_bots_by_arrival, window_metrics
from botwatch.operators import bursts, joins
from botwatch.operators.activity import minute_rollup, rollup_metrics
from botwatch.operators.detection import suspect_sort_order
from botwatch.operators.rolling import find_bots_rolling
from tests.support import (
    T0,
    ParquetStreamSource,
    make_burst,
    make_df,
    collect_rows,
    sort_nulls_first,
    collect_sorted,
    make_request,
)

METRIC_COLUMNS = ("ip", "utime_start", "cnt", "clicks", "views", "uniq_cnt")
WINDOW_SPECS = [
    Windows(120, 60),
    Windows(60, 60),
    Windows(100, 70),
    Windows(120, 50),
    Windows(30, 1),
]

# Per-minute (clicks, categories) for two bots that send a request every two seconds for four minutes.
START_TIME = 1_543_579_920
STEADY_BOT_COUNTS = {
    "172.20.0.0": [(23, 20), (24, 19), (23, 19), (25, 19)],
    "172.20.0.1": [(23, 19), (22, 19), (19, 19), (25, 19)],
}
EXPECTED_STEADY_SUSPECTS = [
    ("172.20.0.0", 19, 60, 48 / 12, START_TIME + 240, START_TIME + 120),
    ("172.20.0.1", 19, 60, 44 / 16, START_TIME + 240, START_TIME + 120),
    ("172.20.0.0", 19, 60, 47 / 13, START_TIME + 180, START_TIME + 60),
    ("172.20.0.1", 19, 60, 41 / 19, START_TIME + 180, START_TIME + 60),
    ("172.20.0.0", 20, 60, 47 / 13, START_TIME + 120, START_TIME),
    ("172.20.0.1", 19, 60, 45 / 15, START_TIME + 120, START_TIME),
]


def generate_steady_traffic():
    requests = []
    for ip, minute_counts in STEADY_BOT_COUNTS.items():
        for minute, (clicks, categories) in enumerate(minute_counts):
            types = clicks * ["click"] + (30 - clicks) * ["view"]
            requests += make_burst(
                ip, START_TIME + 60 * minute, 30, range(categories), types
            )
    for host in range(20):
        requests += make_burst(
            f"172.10.0.{host}",
            START_TIME + host,
            8,
            types=["click", "view"],
            seconds=240,
        )
    return requests


def generate_random_traffic(seed=0):
    choice = random.Random(seed).choice
    categories = [None, *range(-200, 200, 9)]
    return [
        make_request(
            choice([None, "", "a", "a", "a", "b", "b", "c"]),
            choice([None, *range(-700, 700)]),
            choice(["click", "CLICK", "Click", "view", "view ", None]),
            choice(categories),
            arrival=0,
        )
        for _ in range(1_500)
    ]


def compute_request_metrics(requests):
    type_counts = Counter((request.type or "").lower() for request in requests)
    categories = {request.category_id for request in requests} - {None}
    return len(requests), type_counts["click"], type_counts["view"], len(categories)


def compute_reference_metrics(requests, windows):
    groups = defaultdict(list)
    for request in requests:
        if request.unix_time is not None:
            for start in range(
                request.unix_time - windows.length + 1, request.unix_time + 1
            ):
                if start % windows.slide == 0:
                    groups[request.ip, start].append(request)
    return sort_nulls_first(
        (*key, *compute_request_metrics(group)) for key, group in groups.items()
    )


def is_suspect(rule, cnt, clicks, views, uniq_cnt):
    passes_ratio_check = views == 0 or clicks / views > rule.ratio_over
    return (
        cnt > rule.count_over and uniq_cnt > rule.categories_over and passes_ratio_check
    )


@pytest.mark.parametrize("ratio_over", [2, 2.5])
def test_detects_steady_bots_in_mixed_traffic(spark, ratio_over):
    suspects_df = find_bots(
        make_df(spark, generate_steady_traffic()), Rule(ratio_over=ratio_over)
    )
    actual = collect_rows(suspects_df.orderBy(suspect_sort_order()))
    assert [row[2:] for row in actual] == [
        row for row in EXPECTED_STEADY_SUSPECTS if row[3] > ratio_over
    ]
    assert all((row[0].timestamp(), row[1].timestamp()) == row[6:] for row in actual)


def test_streaming_ranking_matches_batch(spark, tmp_path):
    source = ParquetStreamSource(spark, tmp_path / "in")
    source.put(generate_steady_traffic())
    ranked_df = find_bots(source.stream, Rule(ratio_over=2)).orderBy(
        suspect_sort_order()
    )
    writer = (
        ranked_df.writeStream.format("memory")
        .queryName("ranked")
        .outputMode("complete")
    )
    writer.trigger(availableNow=True).start().awaitTermination()
    assert [
        row[2:] for row in collect_rows(spark.table("ranked"))
    ] == EXPECTED_STEADY_SUSPECTS


def test_thresholds_are_exclusive(spark):
    requests = [
        *make_burst("over", T0, 60, range(16), 43 * ["click"] + 17 * ["view"]),
        *make_burst("59 requests", T0, 59),
        *make_burst("15 categories", T0, categories=[None, *range(15)]),
        *make_burst("ratio 2.5", T0, 70, types=5 * ["click"] + 2 * ["view"]),
    ]
    assert collect_sorted(find_bots(make_df(spark, requests)), "ip") == [
        ("over",),
        ("over",),
    ]


def test_event_and_arrival_time_rules_differ_on_count_threshold_and_nan_ratio(spark):
    requests = make_burst("clicks", T0, types=["click"]) + make_burst(
        "neither", T0, types=["ping", None]
    )
    requests = make_df(spark, requests + make_burst("59 requests", T0, 59))

    event_time_ratios = dict(collect_sorted(find_bots(requests), "ip", "ratio"))
    assert event_time_ratios == pytest.approx(
        {"clicks": math.inf, "neither": math.nan}, nan_ok=True
    )
    assert set(collect_sorted(find_bots_by_arrival(requests), "ip")) == {
        ("clicks",),
        ("59 requests",),
    }


def test_extreme_event_times_do_not_overflow(spark):
    requests = make_burst("microseconds", T0 * 10**6, arrival=T0)
    requests += [
        make_request("edge", time, arrival=T0) for time in (2**63 - 1, -(2**63))
    ]
    assert collect_sorted(
        find_bots(make_df(spark, requests)), "window_end", "utime_start"
    ) == [
        (None, T0 * 10**6 - 60),
        (None, T0 * 10**6),
    ]


def test_windows_at_long_limits_keep_rows_and_null_only_overflowing_bound(spark):
    min_long, max_long = -(2**63), 2**63 - 1
    metrics_df = window_metrics(
        make_df(
            spark,
            [make_request("a", time, arrival=T0) for time in (min_long, max_long)],
        )
    )
    assert collect_sorted(metrics_df, "utime_start", "utime_end", "cnt") == [
        (None, min_long + 8, 1),
        (None, min_long + 68, 1),
        (max_long - 67, None, 1),
        (max_long - 7, None, 1),
    ]


@pytest.mark.parametrize("windows", WINDOW_SPECS, ids=str)
def test_metrics_match_brute_force(spark, windows):
    requests = generate_random_traffic()
    metrics_df = window_metrics(make_df(spark, requests), windows)
    assert collect_sorted(metrics_df, *METRIC_COLUMNS) == compute_reference_metrics(
        requests, windows
    )


@pytest.mark.parametrize("windows", WINDOW_SPECS, ids=str)
def test_suspects_match_brute_force(spark, windows):
    requests = generate_random_traffic(seed=1)
    rule = Rule(windows.length // 3, 5, 2.5, windows=windows)
    expected = [
        (ip, start, counts[0], counts[3])
        for ip, start, *counts in compute_reference_metrics(requests, windows)
        if is_suspect(rule, *counts)
    ]
    suspects_df = find_bots(make_df(spark, requests), rule)
    assert expected
    assert (
        collect_sorted(suspects_df, "ip", "utime_start", "cnt", "uniq_cnt") == expected
    )


def test_prefilter_keeps_only_bursts_and_adjacent_requests(spark):
    boundary_requests = [
        make_request("bot", T0 + offset) for offset in (-61, -60, 119, 120)
    ]
    requests_df = make_df(
        spark,
        make_burst("bot", T0, 30) + make_burst("person", T0, 29) + boundary_requests,
    )
    actual = collect_sorted(bursts.prefilter_bursts(requests_df, Rule()))
    assert actual == sorted(make_burst("bot", T0, 30) + boundary_requests[1:3])


def test_bitmap_collisions_do_not_affect_detection(spark, monkeypatch):
    requests_df = make_df(spark, generate_random_traffic())
    rule = Rule(40, 5)
    expected = collect_sorted(find_bots(requests_df, rule))
    monkeypatch.setattr(joins, "BITMAP_WORDS", 1)
    assert expected
    assert collect_sorted(find_bots(requests_df, rule)) == expected


def test_rolling_windows_match_brute_force(spark):
    rule = Rule(8, 5, 2.0, windows=Windows(20, 10))
    requests = generate_random_traffic()
    requests_by_ip = defaultdict(list)
    for request in requests:
        if request.ip is not None and request.unix_time is not None:
            requests_by_ip[request.ip].append(request)

    expected = []
    for ip, ip_requests in sorted(requests_by_ip.items()):
        hits = [
            end
            for end in {request.unix_time for request in ip_requests}
            if is_suspect(
                rule,
                *compute_request_metrics(
                    [r for r in ip_requests if end - 20 < r.unix_time <= end]
                ),
            )
        ]
        if hits:
            expected.append((ip, len(hits), min(hits), max(hits)))

    suspects_df = find_bots_rolling(make_df(spark, requests), rule)
    assert expected
    assert (
        collect_sorted(suspects_df, "ip", "hits", "first_hit", "last_hit") == expected
    )


def test_minute_rollup_metrics_match_raw_log_metrics(spark):
    requests = generate_random_traffic()
    windows = Windows(300, 120)
    rollup_df = minute_rollup(make_df(spark, requests))
    assert collect_sorted(
        rollup_metrics(rollup_df, windows), *METRIC_COLUMNS
    ) == compute_reference_metrics(requests, windows)
    with pytest.raises(ValueError, match="whole minutes"):
        rollup_metrics(rollup_df, Windows(90, 30))


@pytest.mark.parametrize("slide", [0, -60, 121])
def test_windows_reject_out_of_range_slide(slide):
    with pytest.raises(ValueError, match="slide"):
        Windows(120, slide)
