import json
import random

import pytest
from pyspark.sql import functions as F

from botwatch.schemas import TABLE_SCHEMAS
from botwatch.sources import topics
from botwatch.sources.logs import decode_lines, log_name, read_log_folder
from tests.odd_tables import EDGE_CASE_LINES
from tests.support import T0, at, make_df, collect_rows, collect_sorted

DECODED_COLUMNS = ("decoded", "ip", "unix_time", "type", "category_id")
UNDECODED_ROW = (False, None, None, None, None)

VALID_LINE = '{"ip": "192.0.2.138", "unix_time": 1761436862, "type": "click", "category_id": 1006}'
DECODED_ROW = (True, "192.0.2.138", 1_761_436_862, "click", 1006)


def reference_decode(line):
    try:
        fields = json.loads(line.strip(" \t\n\r\f\v[],"))
    except ValueError:
        return UNDECODED_ROW
    if not isinstance(fields, dict):
        return UNDECODED_ROW

    def get_int_field(name, bits):
        value, limit = fields.get(name), 2 ** (bits - 1)
        return value if type(value) is int and -limit <= value < limit else None

    unix_time = get_int_field("unix_time", 64)
    category_id = get_int_field("category_id", 32)
    return True, fields.get("ip"), unix_time, fields.get("type"), category_id


def generate_corrupted_lines(count):
    """Yield synthetic variants of a valid line with one character replaced, added or removed."""
    choose = random.Random(5).choice
    for _ in range(count):
        index = choose(range(len(VALID_LINE)))
        yield VALID_LINE[:index] + choose(["", *'"\\{}[],: \t09-.eé']) + VALID_LINE[
            index + choose([0, 1]) :
        ]


def test_decodes_every_element_of_json_array_file(spark):
    lines_df = make_df(
        spark,
        [(f"[{VALID_LINE},",), (f"{VALID_LINE},",), (f"{VALID_LINE}]",), (VALID_LINE,)],
        "line string",
    )
    assert collect_rows(decode_lines(lines_df), *DECODED_COLUMNS) == 4 * [DECODED_ROW]


def test_decoding_matches_json_parser_on_edge_case_and_corrupted_lines(spark):
    lines = [*EDGE_CASE_LINES, *generate_corrupted_lines(4_000)]
    decoded_df = decode_lines(
        make_df(spark, [(line,) for line in lines], "line string")
    )
    results = collect_rows(decoded_df, "line", *DECODED_COLUMNS)
    assert len(results) == len(lines)
    assert [row for row in results if row[1:] != reference_decode(row[0])] == []


def test_undecodable_records_are_marked_and_retained(spark):
    # The last two values are synthetic and deliberately invalid UTF-8.
    values = [VALID_LINE.encode(), None, b"\xc3(\xff", b'{"ip": "\xff"}']
    records = [
        ("hits", 0, offset, at(T0), value) for offset, value in enumerate(values)
    ]
    decoded_df = topics.decode_records(
        make_df(spark, records, TABLE_SCHEMAS["topic_records"])
    )
    assert collect_rows(decoded_df, *DECODED_COLUMNS) == [
        DECODED_ROW,
        *3 * [UNDECODED_ROW],
    ]


def test_read_log_folder_includes_source_file_names(spark, tmp_path):
    (tmp_path / "day").mkdir()
    (tmp_path / "web 1+2%.json").write_text(f"[{VALID_LINE},\r\n{VALID_LINE}]\r\n")
    (tmp_path / "day" / "app.json").write_text("broken")
    lines_df = decode_lines(read_log_folder(spark, str(tmp_path)))
    assert collect_sorted(lines_df.select(log_name(F.col("path")), "decoded")) == [
        ("app.json", False),
        ("web 1+2%.json", True),
        ("web 1+2%.json", True),
    ]


def test_kafka_options_parses_comma_separated_topics():
    assert topics.kafka_options("broker:9092", "web, app,web,") == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "app,web",
    }
    with pytest.raises(ValueError, match="topic"):
        topics.kafka_options("broker:9092", " , ")


def test_converts_kafka_rows_to_topic_records_schema(spark):
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    records_df = topics.to_topic_records(
        make_df(spark, [(None, b"{}", "hits", 3, 17, at(T0))], schema)
    )
    assert (
        records_df.schema == make_df(spark, [], TABLE_SCHEMAS["topic_records"]).schema
    )
    assert collect_rows(records_df) == [("hits", 3, 17, at(T0), b"{}")]
