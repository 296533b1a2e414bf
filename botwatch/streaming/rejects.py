"""Helpers for quarantining rejected rows without reading the stream twice.

A streaming query has a single sink, which receives only grouped rows after an aggregation. Rejected
rows therefore pass through the window aggregation as separate groups and are extracted downstream.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botwatch.rules import Windows
from botwatch.sources.decoding import drop_request_fields
from botwatch.storage.tables import AppendTable


def get_quarantine_table(stream: DataFrame, output_path: str) -> AppendTable:
    """Return the table for rejected rows, holding raw input if available or else typed requests."""
    source_df = drop_request_fields(stream) if "decoded" in stream.columns else stream
    return AppendTable(
        stream.sparkSession, f"{output_path}/quarantine", source_df.schema
    )


def pack_rejects(
    stream: DataFrame,
    is_valid: Column,
    quarantine: AppendTable,
    time_col: str,
    lead_seconds: int = 0,
) -> DataFrame:
    """Add the grouping key `rejected`: null for valid rows, otherwise a struct containing the row.

    Rejected rows have `time_col` set `lead_seconds` ahead of the batch, so the watermark cannot
    drop them as late. Their `arrived_at` is set to null, so they cannot advance the watermark.
    """
    batch_time = F.current_timestamp()
    placed_at = F.unix_seconds(F.greatest(batch_time, "arrived_at")) + lead_seconds
    row = F.struct(*quarantine.schema.names).alias("row")
    reject_struct = F.struct(
        row, batch_time.alias("batch_time"), placed_at.alias("placed_at")
    )
    return stream.withColumns(
        {
            "rejected": F.when(is_valid, None).otherwise(reject_struct),
            time_col: F.when(is_valid, F.col(time_col)).otherwise(placed_at),
            "arrived_at": F.when(is_valid, F.col("arrived_at")),
        }
    )


def is_reject() -> Column:
    """Return a predicate matching rows or groups that represent rejected input."""
    return F.col("rejected").isNotNull()


def unpack_rejects(aggregated: DataFrame, windows: Windows) -> DataFrame:
    """Extract the rejected rows from an aggregated batch, preserving duplicates in the input."""
    in_last_window = F.col("utime_start") + windows.slide > F.col("rejected.placed_at")
    repeated_rows = F.array_repeat("rejected.row", F.col("cnt").cast("int"))
    return aggregated.filter(in_last_window).select(F.inline(repeated_rows))
