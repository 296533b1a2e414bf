"""Order-dependent operations that avoid sorting a whole table or a hot key in a single task."""

from collections.abc import Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from botwatch.storage.folders import materialize

# Adjacent rows are paired within chunks of 2**16 consecutive rows.
_CHUNK_BITS = 16


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], version_col: str, summed: Sequence[str] = ()
) -> DataFrame:
    """Return each key's latest row by `version_col`, with the `summed` columns totalled per key.

    Each combination of key and version must be unique.
    """
    value_cols = [name for name in rows.columns if name not in (*keys, version_col)]
    aggs = {
        name: F.sum(name) if name in summed else F.max_by(name, version_col)
        for name in value_cols
    }
    return rows.groupBy(*keys).agg(*[agg.alias(name) for name, agg in aggs.items()])


def upsert_rows(rows: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert `changes` into `rows`, matching on `keys` with null-safe equality."""
    tagged_changes = changes.select(*rows.columns, F.lit(True))
    combined = rows.withColumn("newer", F.lit(False)).union(tagged_changes)
    return latest_per_key(combined, keys, "newer")


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column], limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered in `rank_no`.

    Spark applies the limit in each task before the shuffle, so a large group stays distributed.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("rank_no", rank).filter(F.col("rank_no") <= limit)


def with_rank(rows: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Add `rank_no`, a global row number starting at 1.

    Each range partition is numbered independently, then offset by the sizes of the preceding
    partitions. Only one summary row per partition is collected to the driver.
    """
    partitioned = _with_sort_position(rows, order).withColumn(
        "range_no", F.spark_partition_id()
    )
    partitioned = materialize(partitioned, "ranks")
    partition_stats = (
        partitioned.groupBy("range_no").agg(F.min("position"), F.count("*")).collect()
    )
    partition_stats.sort()
    offsets = np.zeros(
        partition_stats[-1].range_no + 1 if partition_stats else 1, dtype=np.int64
    )
    first_ranks = accumulate((size for _, _, size in partition_stats), initial=1)
    for (range_no, first_position, _), first_rank in zip(partition_stats, first_ranks):
        offsets[range_no] = first_rank - first_position
    rank = F.col("position") + F.lit(offsets)[F.col("range_no")]
    return partitioned.select(rank.alias("rank_no"), *rows.columns)


def with_running_total(
    rows: DataFrame,
    output_col: str,
    value_col: str,
    order: Sequence[Column | str],
    per: Sequence[str] = (),
) -> DataFrame:
    """Add `output_col`, the cumulative sum of `value_col` within each `per` group.

    Rows are range-partitioned, so a hot group is distributed across tasks. Only a partition's first
    group can start in an earlier partition, so at most one subtotal per partition is carried over.
    """
    partitioned = rows.repartitionByRange(*per, *order).withColumn(
        "range_no", F.spark_partition_id()
    )
    partitioned = materialize(partitioned, "totals").withColumn(
        "group", F.struct(F.lit(0), *per)
    )
    previous_partitions = Window.partitionBy("group").orderBy("range_no")
    previous_partitions = previous_partitions.rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        partitioned.groupBy("group", "range_no")
        .agg(F.sum(F.sum(value_col)).over(previous_partitions).alias("carried"))
        .filter(F.col("carried").isNotNull())
    )
    partition_window = Window.partitionBy("group", "range_no").orderBy(*order)
    partition_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total = F.sum(value_col).over(partition_window) + F.coalesce("carried", F.lit(0))
    joined = partitioned.join(F.broadcast(offsets), ["group", "range_no"], "left")
    return joined.select(*rows.columns, total.alias(output_col))


def count_neighbours(
    rows: DataFrame, key: str, order: Sequence[str], value_col: str
) -> DataFrame:
    """Count consecutive (`before`, `after`) pairs of `value_col` per key, as `times`.

    A pair's count may be split across several result rows. Sorted rows are split into fixed-size
    chunks regardless of key, so hot keys and duplicate rows are distributed across tasks. Pairs are
    counted within chunks, then pairs spanning chunk boundaries come from one row per key and chunk.
    """
    tagged = rows.withColumn("input_no", F.spark_partition_id())
    chunk = F.shiftright("position", _CHUNK_BITS)
    chunked = _with_sort_position(tagged, [key, *order, "input_no"]).select(
        key, "position", chunk.alias("chunk"), F.col(value_col).alias("after")
    )
    chunk_window = Window.partitionBy("chunk", key).orderBy("position")
    pairs = chunked.select(
        key,
        "chunk",
        F.lag("after").over(chunk_window).alias("before"),
        "after",
        F.lag("position").over(chunk_window).isNull().alias("opens"),
        F.lead("position").over(chunk_window).isNull().alias("closes"),
    )
    pairs = materialize(
        pairs.groupBy(pairs.columns).agg(F.count("*").alias("times")), "steps"
    )

    boundaries = pairs.filter(F.col("opens") | F.col("closes")).groupBy(key, "chunk")
    boundaries = boundaries.agg(
        F.max(F.when(F.col("opens"), F.col("after"))).alias("after"),
        F.max(F.when(F.col("closes"), F.col("after"))).alias("last"),
    )
    key_window = Window.partitionBy(key).orderBy("chunk")
    boundary_pairs = boundaries.select(
        key,
        F.lag("last").over(key_window).alias("before"),
        "after",
        F.lit(1).alias("times"),
        F.lag("chunk").over(key_window).isNull().alias("opens"),
    )
    return (
        pairs.select(boundary_pairs.columns)
        .union(boundary_pairs)
        .filter(~F.col("opens"))
        .drop("opens")
    )


def _with_sort_position(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add a `position` that increases with the sort order and is consecutive within a partition."""
    partitioned = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return partitioned.withColumn("position", F.monotonically_increasing_id())
