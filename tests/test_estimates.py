"""Test that approximate results stay within their stated error bounds."""

from bisect import bisect_left, bisect_right

from botwatch.operators.membership import build_bloom_filter, apply_bloom_filter
from botwatch.operators.sketches import find_heavy_hitter_ips
from botwatch.plans import estimates
from botwatch.plans import sql_parts as sql
from tests.support import T0, connect_duckdb, make_df, collect_sorted, make_request

ARRIVAL_HOUR = sql.floor_to(sql.ARRIVAL_TIME, 3_600)


def query_exact_values(data_dir, query):
    """Run a DuckDB query and return its last column, keyed by the preceding columns."""
    return {row[:-1]: row[-1] for row in connect_duckdb(data_dir).sql(query).fetchall()}


def assert_is_quantile(estimate, sorted_values, per_mille, error):
    lower_rank = bisect_left(sorted_values, estimate)
    upper_rank = bisect_right(sorted_values, estimate)
    assert lower_rank < upper_rank
    assert lower_rank <= (per_mille / 1000 + error) * len(sorted_values) + 1
    assert upper_rank >= (per_mille / 1000 - error) * len(sorted_values) - 1


def test_approx_category_counts_detect_bots_well_above_threshold(spark, data_dir):
    exact_counts = query_exact_values(
        data_dir,
        f"""SELECT ip, utime_start, cnt, uniq_cnt FROM {sql.metrics()}
            WHERE cnt > 59 AND (views = 0 OR ratio > 2.5)""",
    )
    approx_counts = {
        row[:-1]: row[-1]
        for row in collect_sorted(estimates.approx_detect_bots(spark, data_dir))
    }
    assert {
        window for window, count in exact_counts.items() if count >= 18
    } <= approx_counts.keys()
    for window, estimate in approx_counts.items():
        assert abs(estimate - exact_counts[window]) <= max(
            2, 0.1 * exact_counts[window]
        )


def test_distinct_ips_are_estimated_from_one_stored_sketch_per_hour(
    spark, data_dir, tmp_path
):
    period_starts = {
        "hour": ARRIVAL_HOUR,
        "day": sql.floor_to(sql.ARRIVAL_TIME, 86_400),
        "all": "0",
    }
    exact_counts = query_exact_values(
        data_dir,
        " UNION ALL ".join(
            f"SELECT '{grain}', {start}, count(*), count(DISTINCT ip) FROM requests GROUP BY ALL"
            for grain, start in period_starts.items()
        ),
    )
    actual = collect_sorted(
        estimates.approx_distinct_ips(spark, data_dir, str(tmp_path))
    )
    assert [row[:-1] for row in actual] == sorted(exact_counts)
    for row in actual:
        assert abs(row[-1] - exact_counts[row[:-1]]) <= max(
            2, 0.05 * exact_counts[row[:-1]]
        )
    assert spark.read.parquet(str(tmp_path)).count() == sum(
        row[0] == "hour" for row in actual
    )


def test_heavy_hitters_include_frequent_ips_and_exclude_rare_ips(spark, data_dir):
    query_suffix = "FROM requests WHERE ip IS NOT NULL GROUP BY ALL"
    counts = query_exact_values(
        data_dir, f"SELECT {ARRIVAL_HOUR}, ip, count(*) {query_suffix}"
    )
    totals = query_exact_values(
        data_dir, f"SELECT {ARRIVAL_HOUR}, count(*) {query_suffix}"
    )
    actual = collect_sorted(estimates.approx_heavy_ips(spark, data_dir))
    heavy_hitters = {
        key for key, count in counts.items() if 1_000 * count >= totals[key[:1]]
    }
    assert heavy_hitters <= {row[:2] for row in actual}
    for hour, ip, estimate, total in actual:
        assert total == totals[hour,]
        assert abs(estimate - counts[hour, ip]) <= 0.0005 * total <= counts[hour, ip]


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    ips = ["heavy" if i % 10 == 0 else f"light {i}" for i in range(20_000)]
    heavy_hitters_df = find_heavy_hitter_ips(
        make_df(spark, [make_request(ip, T0) for ip in ips]), one_in=10
    )
    [(ip, estimate)] = collect_sorted(heavy_hitters_df, "ip", "cnt_estimate")
    assert ip == "heavy"
    assert 2_000 <= estimate < 3_000


def test_metric_quantiles_are_within_rank_error_bound(spark, data_dir):
    values = query_exact_values(
        data_dir,
        f"""SELECT metric, list(value ORDER BY value)
            FROM (SELECT cnt, uniq_cnt, if(views > 0, ratio, NULL) AS ratio FROM {sql.metrics()})
            UNPIVOT (value FOR metric IN (cnt, uniq_cnt, ratio)) GROUP BY metric""",
    )
    quantiles = collect_sorted(estimates.approx_metric_quantiles(spark, data_dir))
    assert len(quantiles) == 12
    for metric, per_mille, estimate in quantiles:
        assert_is_quantile(estimate, values[metric,], per_mille, error=0.0005)


def test_lag_quantiles_are_within_rank_error_bound(spark, data_dir):
    lags = query_exact_values(
        data_dir,
        f"""SELECT {ARRIVAL_HOUR}, count(*), list_sort(list({sql.ARRIVAL_TIME} - unix_time))
            FROM requests WHERE unix_time IS NOT NULL GROUP BY ALL""",
    )
    quantiles = collect_sorted(estimates.approx_arrival_lag(spark, data_dir))
    assert len(quantiles) == 4 * len(lags)
    for hour, per_mille, count, estimate in quantiles:
        assert_is_quantile(estimate, lags[hour, count], per_mille, error=0.001)


def test_stored_bloom_filter_is_compact_and_has_no_false_negatives(
    spark, data_dir, tmp_path
):
    flagged = query_exact_values(
        data_dir, "SELECT ip, count(*) FROM flag_puts GROUP BY ip"
    ).keys()
    counts = query_exact_values(
        data_dir, "SELECT ip, count(*) FROM requests WHERE ip IS NOT NULL GROUP BY ip"
    )
    result_df = estimates.approx_flag_membership(spark, data_dir, str(tmp_path))
    match_counts = {row[:1]: row[1] for row in collect_sorted(result_df)}
    assert match_counts.items() <= counts.items()
    assert counts.keys() & flagged <= match_counts.keys()
    assert len(match_counts.keys() - flagged) <= 0.01 * len(counts.keys() - flagged) + 3
    stored_bytes = sum(part.stat().st_size for part in tmp_path.rglob("part-*"))
    assert 0 < stored_bytes <= 3 * len(flagged) + 1_024


def test_sharded_bloom_filter_maintains_false_positive_rate(spark):
    ips_df = spark.range(120_000).selectExpr(
        "string(id) AS ip", "id % 2 = 0 AS flagged"
    )
    bloom_df = build_bloom_filter(ips_df.filter("flagged"))
    match_counts = dict(
        collect_sorted(apply_bloom_filter(ips_df, bloom_df).groupBy("flagged").count())
    )
    assert bloom_df.count() > 1
    assert match_counts[True] == 60_000
    assert match_counts[False] < 300
