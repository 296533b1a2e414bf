"""Check that each plan with a reference SQL query matches it on sample and edge-case tables."""

import pytest

from botwatch.plans import (
    activity,
    detection,
    flags,
    ingest,
    jobs,
    learning,
    streams,
    traffic,
    tuning,
)
from tests.support import connect_duckdb

SQL_BY_FUNCTION = {
    detection.detect_bots: detection.DETECT_BOTS_SQL,
    detection.detect_bots_by_arrival: detection.DETECT_BOTS_BY_ARRIVAL_SQL,
    detection.detect_bots_on_events: detection.DETECT_BOTS_ON_EVENTS_SQL,
    detection.ip_window_metrics: detection.IP_WINDOW_METRICS_SQL,
    detection.ranked_suspects: detection.RANKED_SUSPECTS_SQL,
    detection.export_suspect_lines: detection.EXPORT_SUSPECT_LINES_SQL,
    detection.subnet_suspects: detection.SUBNET_SUSPECTS_SQL,
    detection.rolling_window_suspects: detection.ROLLING_WINDOW_SUSPECTS_SQL,
    detection.event_vs_arrival_verdicts: detection.EVENT_VS_ARRIVAL_VERDICTS_SQL,
    detection.all_feeds_suspects: detection.ALL_FEEDS_SUSPECTS_SQL,
    ingest.decode_log_lines: ingest.DECODE_LOG_LINES_SQL,
    ingest.decode_topic_values: ingest.DECODE_TOPIC_VALUES_SQL,
    activity.ip_minute_rollup: activity.IP_MINUTE_ROLLUP_SQL,
    activity.slow_bots_from_rollup: activity.SLOW_BOTS_FROM_ROLLUP_SQL,
    activity.window_activity_lists: activity.WINDOW_ACTIVITY_LISTS_SQL,
    activity.sql_list_ratio: activity.LIST_RATIO_SQL,
    activity.sql_list_unique_count: activity.LIST_UNIQUE_COUNT_SQL,
    activity.ip_activity_span: activity.IP_ACTIVITY_SPAN_SQL,
    activity.top_ips_per_window: activity.TOP_IPS_PER_WINDOW_SQL,
    activity.request_cadence: activity.REQUEST_CADENCE_SQL,
    flags.list_active_flags: flags.ACTIVE_FLAGS_SQL,
    flags.flag_store_merge: flags.FLAG_STORE_MERGE_SQL,
    flags.flag_store_purge: flags.FLAG_STORE_PURGE_SQL,
    flags.flag_journal_compaction: flags.FLAG_JOURNAL_COMPACTION_SQL,
    flags.flag_lifetimes: flags.FLAG_LIFETIMES_SQL,
    flags.flag_count_timeline: flags.FLAG_COUNT_TIMELINE_SQL,
    flags.flag_expiry_comparison: flags.FLAG_EXPIRY_COMPARISON_SQL,
    flags.requests_blocked_by_flags: flags.BLOCKED_REQUESTS_SQL,
    tuning.rule_set_backtest: tuning.RULE_SET_BACKTEST_SQL,
    tuning.rule_sign_overlap: tuning.RULE_SIGN_OVERLAP_SQL,
    tuning.near_miss_ips: tuning.NEAR_MISS_IPS_SQL,
    tuning.rule_accuracy: tuning.RULE_ACCURACY_SQL,
    tuning.threshold_grid_scores: tuning.THRESHOLD_GRID_SCORES_SQL,
    tuning.learn_rule_thresholds: tuning.BEST_THRESHOLDS_SQL,
    tuning.watermark_delay_sweep: tuning.WATERMARK_DELAY_SWEEP_SQL,
    traffic.clean_traffic_export: traffic.CLEAN_TRAFFIC_SQL,
    traffic.late_backfill_corrections: traffic.LATE_CORRECTIONS_SQL,
    traffic.bot_episodes: traffic.BOT_EPISODES_SQL,
    traffic.offender_profiles: traffic.OFFENDER_PROFILES_SQL,
    traffic.category_bot_impact: traffic.CATEGORY_BOT_IMPACT_SQL,
    traffic.hourly_bot_share: traffic.HOURLY_BOT_SHARE_SQL,
    traffic.detection_delay: traffic.DETECTION_DELAY_SQL,
    traffic.click_view_attribution: traffic.CLICK_ATTRIBUTION_SQL,
    learning.similar_bot_pairs: learning.SIMILAR_BOT_PAIRS_SQL,
    learning.bot_rings: learning.BOT_RINGS_SQL,
    learning.suspicion_spread: learning.SUSPICION_SPREAD_SQL,
    learning.category_path_scores: learning.CATEGORY_PATH_SCORES_SQL,
    jobs.file_stream_bot_job: jobs.FILE_SUSPECTS_SQL,
    jobs.topic_stream_bot_job: jobs.TOPIC_SUSPECTS_SQL,
    jobs.arrival_window_bot_job: jobs.ARRIVAL_SUSPECTS_SQL,
    jobs.arrival_batch_report_job: jobs.ARRIVAL_REPORT_SQL,
    jobs.flag_sink_job: jobs.FLAG_SINK_SQL,
    jobs.flag_change_feed_job: jobs.FLAG_CHANGES_SQL,
    jobs.shared_flag_store_job: jobs.SHARED_FLAG_STORE_SQL,
    ingest.ingest_log_files: ingest.INGEST_LOG_FILES_SQL,
    ingest.ingest_topic_records: ingest.INGEST_TOPIC_RECORDS_SQL,
    streams.stream_restart_flags: streams.OFFENDERS_SQL,
    streams.stream_final_verdicts: streams.FINAL_VERDICTS_SQL,
    streams.stream_window_updates: streams.WINDOW_UPDATES_SQL,
    streams.stream_early_alerts: streams.EARLY_ALERTS_SQL,
    streams.stream_window_totals: streams.WINDOW_TOTALS_SQL,
    streams.stream_deduplicated_suspects: streams.DEDUPLICATED_SUSPECTS_SQL,
    streams.stream_suspect_ranking: streams.SUSPECT_RANKING_SQL,
    streams.stream_flag_enforcement: streams.ENFORCEMENT_SQL,
    streams.stream_visit_sessions: streams.VISITS_SQL,
}


@pytest.mark.parametrize("plan", SQL_BY_FUNCTION, ids=lambda plan: plan.__name__)
def test_plan_matches_reference_sql(spark, data_dir, plan):
    connection = connect_duckdb(data_dir)
    actual = connection.from_arrow(plan(spark, data_dir).toArrow())
    connection.sql(SQL_BY_FUNCTION[plan]).to_table("expected")
    expected = connection.table("expected")

    schema = dict(zip(expected.columns, map(str, expected.types)))
    assert dict(zip(actual.columns, map(str, actual.types))) == schema
    assert len(expected) > 0

    # Round doubles because summation order affects the last digits of a floating-point sum.
    columns = ", ".join(
        f'round("{name}", 9)' if dtype == "DOUBLE" else f'"{name}"'
        for name, dtype in schema.items()
    )
    actual.create_view("actual")
    for left, right in (("actual", "expected"), ("expected", "actual")):
        diff_sql = (
            f"SELECT {columns} FROM {left} EXCEPT ALL SELECT {columns} FROM {right}"
        )
        mismatches = connection.sql(
            f"SELECT surplus::VARCHAR FROM ({diff_sql}) surplus LIMIT 5"
        )
        assert mismatches.fetchall() == [], f"rows that are only in {left}"
