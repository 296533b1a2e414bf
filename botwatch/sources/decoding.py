"""Decode log lines into typed requests, for both batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botwatch.functions.json_objects import parse_json_object
from botwatch.schemas import REQUEST_SCHEMA

# Most logs are a JSON array with one element per line, so these characters surround each object.
_FRAMING_CHARS = " \t\n\r\f\v[],"

# The format web servers write: four fields in order, no escapes, and numbers too short to
# overflow. Splitting these lines on quotes is several times faster than parsing them as JSON.
_FAST_PATH_PATTERN = (
    r'\A\{"ip": "[ !#-\[\]-~]*+", "unix_time": [1-9][0-9]{0,17}+, '
    r'"type": "[ !#-\[\]-~]*+", "category_id": [1-9][0-9]{0,8}+\},?\z'
)


def strip_framing(line: Column) -> Column:
    """Strip leading and trailing whitespace, square brackets and commas."""
    return F.btrim(line, F.lit(_FRAMING_CHARS))


def with_request_fields(rows: DataFrame, line: Column) -> DataFrame:
    """Add `decoded` and the four request fields parsed from each line.

    `decoded` indicates whether the line contains a JSON object. Malformed lines are kept with
    null fields and never fail the job.
    """
    request = F.when(line.rlike(_FAST_PATH_PATTERN), _parse_fast_path(line)).otherwise(
        parse_json_object(strip_framing(line), REQUEST_SCHEMA)
    )
    # The generator blocks predicate pushdown, which would parse the line again for each filter.
    parsed = rows.select("*", F.explode(F.array(request)).alias("request"))
    is_decoded = F.col("request").isNotNull().alias("decoded")
    return parsed.select(*rows.columns, is_decoded, "request.*")


def drop_request_fields(rows: DataFrame) -> DataFrame:
    """Drop the columns added by `with_request_fields`, restoring the raw input for quarantine."""
    return rows.drop("decoded", "ip", "unix_time", "type", "category_id")


def _parse_fast_path(line: Column) -> Column:
    def extract_before_quote(occurrence: int) -> Column:
        return F.substring_index(F.substring_index(line, '"', occurrence), '"', -1)

    def extract_digits(segment: Column, delimiter: str) -> Column:
        return F.substring_index(F.substring_index(segment, delimiter, 1), " ", -1)

    return F.struct(
        extract_before_quote(4).alias("ip"),
        extract_digits(extract_before_quote(7), ",")
        .try_cast("long")
        .alias("unix_time"),
        extract_before_quote(10).alias("type"),
        extract_digits(F.substring_index(line, '"', -1), "}")
        .try_cast("int")
        .alias("category_id"),
    )
