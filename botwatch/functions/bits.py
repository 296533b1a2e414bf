"""Integer bitsets stored as 64-bit words, which Spark aggregates in fixed-size buffers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_BITS = 64


def word_index(value: Column) -> Column:
    """Return the index of the word containing the value's bit: floor(value / 64)."""
    return F.shiftright(value, 6)


def bit_mask(value: Column) -> Column:
    """Return a mask with only the value's bit set. Combine masks with `bit_or`."""
    bit_index = value.bitwiseAND(WORD_BITS - 1).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
