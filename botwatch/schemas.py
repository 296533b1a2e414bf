"""Explicit input schemas. Schemas are not inferred, so dirty data cannot change a column type."""

REQUEST_SCHEMA = "ip string, unix_time bigint, type string, category_id int"

TABLE_SCHEMAS = {
    "requests": f"{REQUEST_SCHEMA}, arrived_at timestamp",
    "log_lines": "file_name string, line_no bigint, landed_at timestamp, line string",
    "topic_records": (
        "topic string, partition_no int, offset_no bigint, arrived_at timestamp, msg_value binary"
    ),
    "activity_lists": "list_id bigint, ip string, types array<string>, categories array<int>",
    "sink_lines": "line_id bigint, put_at timestamp, line string",
    "flag_puts": "ip string, utime_end bigint, put_at timestamp",
    "flag_store": "ip string, utime_end bigint, created_at timestamp",
    "ip_labels": "ip string, is_bot boolean, holdout boolean",
    "rule_sets": (
        "rule_id bigint, rule_name string, count_over int, categories_over int,"
        " ratio_over double, window_sec int, slide_sec int"
    ),
}
