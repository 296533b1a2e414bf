"""Skew-resistant joins and size-bounded broadcasts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botwatch.functions.bits import bit_mask, word_index

_MAX_HOT_KEYS = 1024
_ROWS_PER_SALT = 256
_MAX_BROADCAST_CELLS = 2_000_000
BITMAP_WORDS = 1 << 20


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    count_col: str,
    by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join `rows` to a table with one row per key, salting hot keys to mitigate skew.

    The table's `count_col` holds the approximate row count per key. The 1,024 most frequent keys
    are salted with a hash of the `by` columns, so any unsalted key has under 0.1% of the rows.
    Only the hot keys are broadcast. `how` must be an inner join or any type of left join.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_keys = (
        table.filter(F.col(count_col) > _ROWS_PER_SALT)
        .orderBy(F.desc(count_col), key)
        .limit(_MAX_HOT_KEYS)
    )
    num_salts = F.least(
        F.ceil(F.col(count_col) / _ROWS_PER_SALT), F.lit(num_partitions)
    )
    salt_counts = F.broadcast(hot_keys.select(key, num_salts.alias("_slices")))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(salt_counts, key, "left").withColumn("_salt", salt).drop("_slices")
        )

    num_salts = F.coalesce("_slices", F.lit(1))
    left = add_salt(rows, F.pmod(F.xxhash64(*by), num_salts))
    right = add_salt(table, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return left.join(right, [key, "_salt"], how).drop("_salt")


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Count a materialized numeric table and add a broadcast hint if it fits the cell limit."""
    is_small = table.count() * len(table.columns) <= _MAX_BROADCAST_CELLS
    return F.broadcast(table) if is_small else table


def prefilter_by_keys(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Filter `rows` to the keys in `wanted`, allowing false positives, without shuffling `rows`.

    The keys are hashed into a bitmap of 2**26 bits. The false positive rate grows with the number
    of keys, so an exact join must follow.
    """
    key_hash = F.xxhash64(key)
    word_no = F.pmod(word_index(key_hash), BITMAP_WORDS)
    mask = bit_mask(key_hash)
    bitmap = wanted.groupBy(word_no.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    in_bitmap = (word_no == F.col("_word")) & (mask.bitwiseAND(F.col("_bits")) != 0)
    return rows.join(F.broadcast(bitmap), in_bitmap, "left_semi")
