import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from botwatch.functions import epoch
from botwatch.functions.lines import (
    COMPACT_SEPARATOR,
    SPACED_SEPARATOR,
    extract_window_end,
    extract_ip,
    format_suspect_line,
)
from botwatch.functions.metrics import (
    list_ratio,
    list_unique_count,
    register_sql_functions,
)
from tests.support import T0, at, make_df, collect_rows

LISTS_SCHEMA = "types array<string>, categories array<int>"
SUSPECT_SCHEMA = (
    "utime_start long, utime_end long, ip string, cnt long, uniq_cnt int, ratio double"
)

request_types = st.sampled_from(["click", "CLICK", "view", "View", " view", None])
type_lists = st.none() | st.lists(request_types)
category_lists = st.none() | st.lists(st.none() | st.integers(-3, 3))


def compute_reference_ratio(types):
    if types is None:
        return -1.0
    lowercase_types = [request_type.lower() for request_type in types if request_type]
    clicks = lowercase_types.count("click")
    views = lowercase_types.count("view")
    if views:
        return clicks / views
    return math.inf if clicks else math.nan


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(st.tuples(type_lists, category_lists), min_size=20, max_size=40))
def test_list_functions_match_python_reference_in_column_api_and_sql(spark, visits):
    register_sql_functions(spark)
    result_df = make_df(spark, visits, LISTS_SCHEMA).select(
        list_ratio(F.col("types")).alias("ratio"),
        list_unique_count(F.col("categories")).alias("unique"),
        F.expr("list_ratio(types)"),
        F.expr("list_unique_count(categories)"),
    )
    for (types, categories), actual in zip(
        visits, collect_rows(result_df), strict=True
    ):
        expected = 2 * (compute_reference_ratio(types), len(set(categories or [])))
        assert actual == pytest.approx(expected, nan_ok=True)


def test_list_ratio_accepts_custom_non_empty_values(spark):
    register_sql_functions(spark)
    visits_df = make_df(
        spark, [(["buy", "Buy", "buy", "cart", "CART", "click"], [])], LISTS_SCHEMA
    )
    ratios_df = visits_df.select(
        list_ratio(F.col("types"), "BUY", "cart"),
        F.expr("list_ratio(types, 'BUY', 'cart')"),
    )
    assert collect_rows(ratios_df) == [(1.5, 1.5)]

    with pytest.raises(ValueError, match="empty"):
        list_ratio(F.col("types"), "", "view")
    with pytest.raises(PySparkException, match="empty"):
        visits_df.selectExpr("list_ratio(types, 'click', '')").collect()


def test_suspect_line_formats_ratio_as_six_decimals_infinity_or_nan(spark):
    ratios = [3.0, 321 / 128, math.inf, math.nan]
    suspects_df = make_df(
        spark, [(-60, 60, None, 1_000, 16, ratio) for ratio in ratios], SUSPECT_SCHEMA
    )
    assert collect_rows(suspects_df.select(format_suspect_line())) == [
        (f"-60, 60, null, 1000, 16, {text}",)
        for text in ("3.000000", "2.507813", "Infinity", "NaN")
    ]


@pytest.mark.parametrize("separator", [SPACED_SEPARATOR, COMPACT_SEPARATOR])
def test_suspect_line_round_trips_ip_and_window_end(spark, separator):
    suspects_df = make_df(
        spark, [(T0, T0 + 120, "2001:db8::1", 60, 16, 3.0)], SUSPECT_SCHEMA
    )
    lines_df = suspects_df.select(format_suspect_line(separator))
    puts_df = lines_df.select(
        extract_ip(F.col("line")), extract_window_end(F.col("line"))
    )
    assert collect_rows(puts_df) == [("2001:db8::1", T0 + 120)]


def test_rejects_unsupported_separator():
    with pytest.raises(ValueError, match="separator"):
        format_suspect_line(";")


def test_epoch_functions_ignore_session_time_zone_and_dst(spark):
    times = [-1, T0 - 1, T0 + 1_800, T0 + 3_570, T0 + 5_400]
    seconds = F.col("seconds")
    result_df = make_df(spark, [(time,) for time in times], "seconds long").select(
        epoch.add_seconds(epoch.epoch_to_timestamp(seconds), 90),
        epoch.utc_date(seconds),
        epoch.format_utc(seconds),
        epoch.floor_to(seconds, epoch.HOUR),
    )
    assert collect_rows(result_df) == [
        (
            at(time + 90),
            at(time).date(),
            f"{at(time):%Y-%m-%d %H:%M:%S}.000",
            time - time % 3_600,
        )
        for time in times
    ]
