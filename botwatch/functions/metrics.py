"""Client behaviour metrics, computed from request rows or collected lists."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# The two request types whose counts are compared.
CLICK = "click"
VIEW = "view"

# Sentinel returned by `list_ratio` for a null list.
NULL_LIST_RATIO = -1.0

_EMPTY_VALUE_ERROR = "the values to compare must not be empty"


def is_click(kind: Column | str = "type") -> Column:
    """Check whether the request type is a click, ignoring case. Whitespace is not trimmed."""
    return F.lower(kind) == CLICK


def is_view(kind: Column | str = "type") -> Column:
    """Check whether the request type is a view, ignoring case. Whitespace is not trimmed."""
    return F.lower(kind) == VIEW


def request_counts() -> list[Column]:
    """Return the aggregates `cnt`, `clicks` and `views`. Only `cnt` counts other and null types."""
    return [
        F.count("*").alias("cnt"),
        F.count_if(is_click()).alias("clicks"),
        F.count_if(is_view()).alias("views"),
    ]


def count_ratio(dividend: Column, divisor: Column) -> Column:
    """Divide two counts with IEEE 754 semantics: x/0 is Infinity and 0/0 is NaN, never an error."""
    return (
        F.when(divisor > 0, dividend / divisor)
        .when(dividend > 0, float("inf"))
        .otherwise(float("nan"))
    )


def list_ratio(items: Column, dividend: str = CLICK, divisor: str = VIEW) -> Column:
    """Return the ratio of `dividend` to `divisor` occurrences in a list, ignoring case."""
    if not dividend or not divisor:
        raise ValueError(_EMPTY_VALUE_ERROR)

    def count_occurrences(value: str) -> Column:
        return F.size(
            F.filter(items, lambda item: F.lower(item) == F.lower(F.lit(value)))
        )

    ratio = count_ratio(count_occurrences(dividend), count_occurrences(divisor))
    return F.when(items.isNull(), NULL_LIST_RATIO).otherwise(ratio)


def list_unique_count(items: Column) -> Column:
    """Count the distinct elements of a list, including null. Return 0 for a null list."""
    return F.coalesce(F.array_size(F.array_distinct(items)), F.lit(0))


def register_sql_functions(spark: SparkSession) -> None:
    """Register `list_ratio(items[, dividend, divisor])` and `list_unique_count(items)` in SQL.

    They are SQL functions, which the optimizer inlines, so they run entirely in the JVM.
    """
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION list_occurrences(items ARRAY<STRING>, wanted STRING)
        RETURNS INT
        RETURN CASE
            WHEN coalesce(wanted, '') = '' THEN raise_error('{_EMPTY_VALUE_ERROR}')
            ELSE array_size(filter(items, item -> lower(item) = lower(wanted)))
        END
    """)
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION list_ratio(
            items ARRAY<STRING>, dividend STRING DEFAULT '{CLICK}', divisor STRING DEFAULT '{VIEW}')
        RETURNS DOUBLE
        RETURN coalesce(
            try_divide(list_occurrences(items, dividend), list_occurrences(items, divisor)),
            CASE
                WHEN list_occurrences(items, dividend) > 0 THEN double('Infinity')
                WHEN items IS NULL THEN {NULL_LIST_RATIO}D
                ELSE double('NaN')
            END)
    """)
    spark.sql("""
        CREATE OR REPLACE TEMPORARY FUNCTION list_unique_count(items ARRAY<BIGINT>)
        RETURNS INT
        RETURN coalesce(array_size(array_distinct(items)), 0)
    """)
