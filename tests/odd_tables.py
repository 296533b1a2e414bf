"""Small synthetic test tables that consist mostly of edge cases."""

import random
from pathlib import Path

import pyarrow.parquet as pq

from botwatch.schemas import TABLE_SCHEMAS
from tests.support import T0, Request, make_arrow_table, at, make_burst, make_request

HOT_IP = "203.0.113.7"

# Synthetic log lines that are intentionally malformed or unusual.
EDGE_CASE_LINES = [
    "",
    " \t[],",
    "{}",
    "42,",
    "null",
    "not json",
    '{"ip": "10.0.0.1", "unix_time": 17614',
    '{"ip": "10.0.0.1"} trailing',
    '{"ip": "10.0.0.1"}, {"ip": "10.0.0.2"}',
    '{"ip":"a","unix_time":1},{"ip":"b"}] junk',
    '{"ip":"a","unix_time":1},{"ip":"b"}][{"ip":"c"}',
    '{"ip":"a","unix_time":1},{"seal":"forged"}] junk',
    "{'ip': '10.0.0.1'}",
    '{"ip": "10.0.0.1", "unix_time": 1.5, "type": "view", "category_id": 3}',
    '{"ip": "10.0.0.1", "unix_time": "17", "type": "view", "category_id": "garden"}',
    '{"ip": "10.0.0.1", "unix_time": 9223372036854775808, "type": "view", "category_id": 3}',
    '{"ip": "10.0.0.1", "unix_time": 5, "type": "view", "category_id": 2147483648}',
    '{"ip": "10.0.0.1", "unix_time": 253402300800, "type": "view", "category_id": -1}',
    '{"ip": "10.0.0.1", "unix_time": -1, "type": null, "category_id": 0}\r',
    '{"unix_time": {"sec": 5}, "ip": "2001:db8::1", "category_id": [1, 2], "type": "click"}',
    '{"via": {"ip": "192.0.2.9"}, "IP": "upper", "unix_time": 0, "category_id": true}',
    '  {"category_id":7,"type":"tap:\\"ad\\", \\u00e9 表示","unix_time":9,"ip":"a, b"} \t,',
]


def requests() -> list[Request]:
    rows = (
        _bot_requests()
        + _near_miss_requests()
        + _clock_skew_requests()
        + _botnet_requests()
        + _human_requests()
    )
    rows += make_burst(
        HOT_IP, T0 + 3_400, len(rows) // 2, range(-70, 700, 7), seconds=600
    )
    random.Random(1).shuffle(rows)
    return rows


def _bot_requests() -> list[Request]:
    return [
        *make_burst("10.0.0.1", T0, 150, seconds=300),
        *make_burst("10.0.0.1", T0 + 7_300),
        *make_burst(" 10.0.0.1", T0 + 600),
        *make_burst(None, T0 + 60),
        *make_burst("", T0 + 120, types=["CLICK"]),
        *make_burst("2001:db8::1", T0 + 120, types=["ping", None, " click"]),
        *make_burst("10.0.0.2", T0, 64, [None, -(2**31), 2**31 - 1, *range(-7, 7)]),
    ]


def _near_miss_requests() -> list[Request]:
    redelivered = make_burst("10.0.1.5", T0 + 900, 40)
    return [
        *make_burst("10.0.1.1", T0, 59),
        *make_burst("10.0.1.2", T0, categories=[None, *range(15)]),
        *make_burst("10.0.1.3", T0, 70, types=5 * ["click"] + 2 * ["View"]),
        *make_burst("10.0.1.4", T0 + 1_170, seconds=120),
        *redelivered,
        *[request._replace(arrived_at=at(T0 + 9_000)) for request in redelivered],
        *[
            request
            for host in range(6)
            for request in make_burst(f"10.0.2.{host}", T0, 20)
        ],
        *[
            make_request(ip, T0)
            for ip in ("10.0.2.256", "10.0.2.01", "10.0.2.1\n", "10.0.2.1:80")
        ],
    ]


def _clock_skew_requests() -> list[Request]:
    return [
        *make_burst("10.0.3.1", -30, arrival=T0),
        *make_burst("10.0.3.2", 1_000 * T0, arrival=T0 + 5),
        *make_burst("10.0.3.3", T0 + 300, arrival=T0 + 7_500),
        *make_burst("10.0.3.4", T0 + 3_000),
        *make_burst("10.0.3.4", T0 + 3_000, 30, types=["view"], arrival=T0 + 7_700),
        *make_burst("10.0.3.5", T0 + 3_480),
        make_request("10.0.3.5", T0 + 3_480, "click", arrival=T0 + 3_780),
        make_request("10.0.3.5", T0 + 3_480, "click", arrival=T0 + 3_780.001),
        *[
            make_request(HOT_IP, event_time, arrival=T0)
            for event_time in (None, 0, 2**60, -(2**60))
        ],
    ]


def _botnet_requests() -> list[Request]:
    """Return requests for a chain of bots in which only adjacent bots target similar categories."""
    return [
        request
        for host in range(5)
        for request in make_burst(
            f"10.0.4.{host}", T0 + 5_000, 60, range(6 * host, 6 * host + 18)
        )
    ]


def _human_requests() -> list[Request]:
    choose = random.Random(2).choice
    rows = []
    for _ in range(500):
        event_time = choose(range(T0, T0 + 10_000))
        ip = choose([None, *(f"10.1.0.{host}" for host in range(40))])
        event_type = choose(["view", "view", "click", "Click", "", None])
        arrival = event_time + choose([0, 0.25, 2, 2, 400])
        category = choose([None, *range(12)])
        rows.append(
            make_request(
                ip, choose(9 * [event_time] + [None]), event_type, category, arrival
            )
        )
    return rows


def log_lines() -> list[tuple]:
    json_lines = [request.as_json() for request in requests()]
    array_lines = [
        f"[{json_lines[0]},",
        *(f"{line}," for line in json_lines[2::2]),
        "{}]",
    ]
    files = {
        "web 1+ü%20.json": array_lines,
        "_web/2=x.json": json_lines[1::2] + EDGE_CASE_LINES,
        "empty": [""],
    }
    return [
        (name, line_no, at(T0 + 4_000 * file_idx), line)
        for file_idx, (name, lines) in enumerate(files.items())
        for line_no, line in enumerate(lines, 1)
    ]


def topic_records() -> list[tuple]:
    messages = [
        (request.arrived_at, request.as_json().encode()) for request in requests()
    ]
    messages += [
        (at(T0), value)
        for value in (None, b"\xc3(\xff", *map(str.encode, EDGE_CASE_LINES))
    ]
    records = [
        ("hits" if i % 3 else "Hits", i % 2, 7 * i - 50, arrived_at, value)
        for i, (arrived_at, value) in enumerate(messages)
    ]
    return records + records[::40] + records[-3:]


def flag_puts() -> list[tuple]:
    offsets_by_ip = {
        "10.0.0.1": [30, 30, 60, 119.999, 120, 120, 270, 330.5, 7_310],
        " 10.0.0.1": [600],
        "never seen": [-500, 10_900, 10_980, 11_000],
        "10.1.0.3": [10_905, 10_990],
        HOT_IP: [3_450 + 1.5 * step for step in range(300)],
    }
    choose = random.Random(3).choice
    return [
        (ip, T0 + 60 * choose(range(100)), at(T0 + offset_seconds))
        for ip, offsets in offsets_by_ip.items()
        for offset_seconds in offsets
    ]


def sink_lines() -> list[tuple]:
    lines = [
        (put_at, f"0, {window_end}, {ip}, 60, 16, NaN")
        for ip, window_end, put_at in flag_puts()
    ]
    edge_cases = [
        "",
        "start,end,ip",
        "1,2",
        "1,2, ",
        "1,2.0,a",
        "1,9223372036854775808,a",
        "x,-5,null",
    ]
    lines += [(at(T0), line) for line in edge_cases]
    return [(line_id, *line) for line_id, line in enumerate(lines)]


def flag_store() -> list[tuple]:
    return [
        ("10.0.0.1", T0, at(T0)),
        (" 10.0.0.1", T0 + 60, at(T0 + 0.5)),
        ("10.0.0.2 ", T0 + 120, at(T0 - 100_000)),
        ("never seen", -1, at(T0 + 90)),
    ]


def ip_labels() -> list[tuple]:
    bot_ips = ["10.0.0.1", "", "10.0.1.1", "10.0.1.2", "10.0.4.0", "never seen"]
    human_ips = [HOT_IP, "10.0.1.3", *(f"10.1.0.{host}" for host in range(9))]
    labeled_rows = [
        (ip, ip in bot_ips, i % 3 == 0) for i, ip in enumerate(bot_ips + human_ips)
    ]
    return [*labeled_rows, ("10.0.0.2", None, False)]


def rule_sets() -> list[tuple]:
    settings = [
        (59, 15, 2.5, 120, 60),
        (59, 15, 2.5, 120, 60),
        (20, 3, 0.0, 45, 7),
        (-1, -1, -1.0, 60, 60),
        (2**31 - 1, 2**31 - 1, 2.5, 120, 60),
        (100, 15, 2.0, 900, 250),
        (59, 15, 2.5, 60, 120),
        (59, 15, 2.5, 60, 0),
    ]
    return [(rule_id, None, *setting) for rule_id, setting in enumerate(settings)]


def activity_lists() -> list[tuple]:
    list_pairs = [
        (None, None),
        ([], []),
        ([None], [None]),
        (["click", "CLICK"], [1, None, None]),
        (["View", " click", "ｃｌｉｃｋ"], [0, -1, 0]),
        (5_000 * ["click", "click", "view", None], list(range(20_000))),
    ]
    return [(list_id, None, *pair) for list_id, pair in enumerate(list_pairs)]


def events() -> list[tuple]:
    props = [
        None,
        "",
        "[1]",
        '{"k": "1"}',
        '{"k": 1.5}',
        '{"k": 2147483648}',
        '{"k": 9} x',
    ]
    props += [f'{{"k": {category}}}' for category in range(8)]
    choose = random.Random(4).choice
    timestamps = [
        at(start + 3_599.9 * hour) for start in (-86_400, T0) for hour in range(50)
    ]
    timestamps = [None, *(ts.replace(tzinfo=None) for ts in timestamps)]
    event_types = ["click", "Click", "view", "error", None]
    return [
        (
            i // 2,
            choose(timestamps),
            choose([None, 1, 2, 3]),
            choose(event_types),
            choose(props),
        )
        for i in range(300)
    ]


def write_all_tables(output_dir: Path) -> None:
    schemas = TABLE_SCHEMAS | {
        "events": "event_id long, ts timestamp_ntz, user_id long, event_type string, props string"
    }
    builders = (requests, log_lines, topic_records, flag_puts, sink_lines, flag_store)
    for build in (*builders, ip_labels, rule_sets, activity_lists, events):
        name = build.__name__
        pq.write_table(
            make_arrow_table(build(), schemas[name]), output_dir / f"{name}.parquet"
        )
