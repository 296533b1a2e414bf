"""A blocked Bloom filter of IP addresses that is built, stored and probed as a table.

The filter is a sequence of 64-bit words, stored in rows of `shard` and `words`. An IP maps to word
`xxhash64(ip) mod <number of words>` and sets the seven bits indexed by the lowest seven 6-bit
groups of `xxhash64(ip, 1)`. All its bits are in one word, so a probe is one array access on a
frontend server, and one equi-join in Spark regardless of filter size.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botwatch.functions.bits import WORD_BITS, bit_mask

# 2.5 bytes per address, for about 0.2% false positives.
_BITS_PER_IP = 20
_BITS_SET_PER_IP = 7
_WORDS_PER_SHARD = 8_192


def build_bloom_filter(addresses: DataFrame) -> DataFrame:
    """Build a Bloom filter of the distinct `ip` values, sized to their count."""
    ips = addresses.select("ip").dropna().distinct()
    word_count = ips.count() * _BITS_PER_IP // WORD_BITS + 1
    ip_masks = ips.select(
        _word_index(word_count).alias("word_no"), _bit_mask().alias("bits")
    )
    zero_words = addresses.sparkSession.range(word_count).select("id", F.lit(0))
    words = (
        ip_masks.union(zero_words)
        .groupBy("word_no")
        .agg(F.bit_or("bits").alias("bits"))
    )
    sorted_words = F.sort_array(F.collect_list(F.struct("word_no", "bits")))
    shard = F.floor(F.col("word_no") / _WORDS_PER_SHARD).alias("shard")
    return words.groupBy(shard).agg(sorted_words["bits"].alias("words"))


def apply_bloom_filter(rows: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Return the rows whose `ip` matches the Bloom filter, possibly including false positives."""
    word_count = bloom_filter.agg(F.sum(F.size("words"))).first()[0]
    words = bloom_filter.select("shard", F.posexplode("words").alias("place", "bits"))
    word_no = F.col("shard") * _WORDS_PER_SHARD + F.col("place")
    all_bits_set = F.col("bits").bitwiseAND(_bit_mask()) == _bit_mask()
    same_word = _word_index(word_count) == word_no
    return rows.dropna(subset="ip").join(words, same_word & all_bits_set, "semi")


def _word_index(word_count: int) -> Column:
    return F.pmod(F.xxhash64("ip"), word_count)


def _bit_mask() -> Column:
    ip_hash = F.xxhash64("ip", F.lit(1))
    bits = [
        bit_mask(F.shiftright(ip_hash, 6 * group)) for group in range(_BITS_SET_PER_IP)
    ]
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
