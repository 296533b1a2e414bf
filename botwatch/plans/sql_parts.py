"""Shared fragments for the plans' `*_SQL` statements. Each relation is a parenthesised subquery."""

CLICKS = "count(*) FILTER (lower(type) = 'click')"
VIEWS = "count(*) FILTER (lower(type) = 'view')"

METRIC_AGGREGATES = f"""
    count(*) AS cnt, {CLICKS} AS clicks, {VIEWS} AS views,
    count(DISTINCT category_id)::INT AS uniq_cnt,
    CASE WHEN {VIEWS} > 0 THEN {CLICKS} / {VIEWS}
         WHEN {CLICKS} > 0 THEN 'Infinity'::DOUBLE ELSE 'NaN'::DOUBLE END AS ratio"""

IS_SUSPECT = "(cnt > 59 AND uniq_cnt > 15 AND (views = 0 OR clicks > 2.5 * views))"
IS_ARRIVAL_SUSPECT = "(cnt > 58 AND uniq_cnt > 15 AND clicks > 2.5 * views)"

ARRIVAL_TIME = "floor(epoch(arrived_at))::BIGINT"
REQUESTS_WITH_IP_AND_TIME = (
    "(FROM requests WHERE ip IS NOT NULL AND unix_time IS NOT NULL)"
)


def floor_to(time: str, step: int | str) -> str:
    """Return SQL that rounds `time` down to a multiple of `step`."""
    return f"({time} - ({time} % {step} + {step}) % {step})"


def windowed(source: str = "requests", time: str = "unix_time", slide: int = 60) -> str:
    """Return SQL that explodes each row into its two sliding windows, adding `utime_start`.

    Windows are `2 * slide` seconds long. Rows with a null `time` are dropped.
    """
    return f"""(
        SELECT *, {floor_to(time, slide)} - unnest([0, {slide}]) AS utime_start
        FROM {source} WHERE {time} IS NOT NULL)"""


def metrics(
    source: str = "requests", time: str = "unix_time", key: str = "ip", slide: int = 60
) -> str:
    """Return SQL that aggregates metrics per key and window."""
    return f"""(
        SELECT {key}, utime_start, utime_start + {2 * slide} AS utime_end, {METRIC_AGGREGATES}
        FROM {windowed(source, time, slide)} GROUP BY {key}, utime_start)"""


def suspects(source: str = "requests") -> str:
    """Return SQL that selects the metrics of suspect windows."""
    return f"(FROM {metrics(source)} WHERE {IS_SUSPECT})"


def json_integer(document: str, field: str, sql_type: str) -> str:
    """Return SQL that extracts a top-level field if it is a JSON integer that fits `sql_type`."""
    return f"""CASE WHEN json_type({document}, '$.{field}') IN ('BIGINT', 'UBIGINT')
                    THEN try_cast(json_extract_string({document}, '$.{field}') AS {sql_type}) END"""


def decoded(source: str, line: str) -> str:
    """Return SQL that adds `text` (framing stripped), a `decoded` flag and the request fields."""
    return f"""(
        SELECT *, body IS NOT NULL AS decoded,
               json_extract_string(body, '$.ip') AS ip,
               {json_integer("body", "unix_time", "BIGINT")} AS unix_time,
               json_extract_string(body, '$.type') AS type,
               {json_integer("body", "category_id", "INT")} AS category_id
        FROM (SELECT *, CASE WHEN text LIKE '{{%' AND json_valid(text) THEN text END AS body
              FROM (SELECT *, trim({line}, e' \\t\\n\\r\\f[],' || chr(11)) AS text
                    FROM {source})))"""


LOG_REQUESTS = decoded("log_lines", "line")
TOPIC_REQUESTS = decoded("topic_records", "try(decode(msg_value))")

MARKED_REQUESTS = f"""(
    SELECT *, EXISTS (
        FROM {suspects()} s
        WHERE s.ip IS NOT DISTINCT FROM r.ip AND unix_time BETWEEN utime_start AND utime_end - 1
    ) AS is_bot
    FROM requests r)"""


def entries(puts: str = "flag_puts", ttl: int = 90) -> str:
    """Return SQL that rebuilds each flag entry with its put count and maximum `utime_end`.

    Entries expire `ttl` seconds after creation.
    """
    return f"""(
        WITH RECURSIVE journal AS MATERIALIZED (FROM {puts}),
        chain AS (
            SELECT ip, min(put_at) AS created_at FROM journal GROUP BY ip
            UNION ALL
            SELECT ip, min(put_at) FROM chain JOIN journal USING (ip)
            WHERE epoch_us(put_at) - epoch_us(created_at) >= {ttl} * 1000000 GROUP BY ip)
        SELECT ip, created_at, created_at + INTERVAL {ttl} SECOND AS expires_at,
               count(*) AS puts, max(utime_end) AS utime_end
        FROM chain JOIN journal USING (ip)
        WHERE epoch_us(put_at) - epoch_us(created_at) BETWEEN 0 AND {ttl} * 1000000 - 1
        GROUP BY ip, created_at)"""
