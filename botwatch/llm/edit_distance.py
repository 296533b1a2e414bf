"""Edit distance up to a small threshold, as SQL expressions. Edits count Unicode characters."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# The band has 2 * max_edits + 1 diagonals, and the sum of two such bit vectors must fit a bigint.
MAX_EDITS = 30
# Spark's built-in `levenshtein` is compiled, but its running time is quadratic in the length.
_SHORT_STRING_LENGTH = 256
# `passes_affix_filter` compares this many characters at each end, plus two per allowed edit.
_AFFIX_LENGTH = 10
# `passes_segment_filter` compares this many characters at a time. It scans from the start of the
# string to reach each segment, so beyond `_MAX_SEGMENTS` the banded Myers algorithm is faster.
_SEGMENT_LENGTH = 32
_MAX_SEGMENTS = 64
HISTOGRAM_WORDS = 4


def banded_distance(a: Column, b: Column, max_edits: int) -> Column:
    """Return the Levenshtein distance between two strings, capped at `max_edits + 1`."""
    trimmed_pair = _let(_strip_common_prefix(a, b), _strip_common_suffix)
    distance = _swept(trimmed_pair, max_edits)
    return F.when(
        F.abs(F.length(a) - F.length(b)) > max_edits, max_edits + 1
    ).otherwise(distance)


def is_within_distance(a: Column, b: Column, edits: Column, max_edits: int) -> Column:
    """Check whether `banded_distance` is at most `edits`, which may vary by row up to `max_edits`.

    Pairs rejected by the affix filter, the segment filter or a direct comparison of short trimmed
    strings skip the banded Myers algorithm. So does a common middle between two small differences.
    """

    def passes_prefilters(suffixes: Column, both: Column) -> Column:
        length = F.length(both[0])
        within_threshold = F.call_function("levenshtein", both[0], both[1], edits) >= 0
        return (
            F.when(length <= _SEGMENT_LENGTH, within_threshold)
            .when(~passes_affix_filter(suffixes, both, edits), False)
            .when(length <= 2 * _SEGMENT_LENGTH, within_threshold)
            .when(length > _MAX_SEGMENTS * _SEGMENT_LENGTH, True)
            .when(~passes_segment_filter(both[0], both[1], edits), False)
            .otherwise((length > _SHORT_STRING_LENGTH) | within_threshold)
        )

    def get_pairs_to_verify(suffixes: Column, both: Column) -> Column:
        unsplit_pair = F.when(passes_prefilters(suffixes, both), F.array(both))
        return F.coalesce(_trim_common_middle(both[0], both[1], edits), unsplit_pair)

    def trim_and_filter(suffixes: Column) -> Column:
        return _let(
            _strip_common_suffix(suffixes),
            lambda both: get_pairs_to_verify(suffixes, both),
        )

    pairs = _let(_strip_common_prefix(a, b), trim_and_filter)
    distance = F.aggregate(
        pairs, F.lit(0), lambda acc, pair: acc + _swept(pair, max_edits)
    )
    return F.coalesce(distance <= edits, F.lit(False))


def passes_segment_filter(a: Column, b: Column, max_edits: Column) -> Column:
    """Prefilter on the sum of edits across the segments of `a`, with no false negatives.

    Each segment is compared with the whole range of `b` it could align with, at no cost for the
    extra characters. An insertion then costs zero and a deletion two, which adds `len(a) - len(b)`
    to the distance. A segment that occurs unchanged in its range needs no comparison.
    """
    segment_length = F.lit(_SEGMENT_LENGTH)

    def compute_segment_cost(both: Column) -> Column:
        segment, search_range = both[0], both[1]
        extra_length = F.length(search_range) - F.length(segment)
        return F.when(F.contains(search_range, segment), 0).otherwise(
            F.levenshtein(segment, search_range) - extra_length
        )

    def is_within_bound(length_diff: Column) -> Column:
        max_shift = F.shiftright(max_edits - length_diff, 1)
        max_cost = max_edits + length_diff

        def add_segment_cost(acc: Column, start: Column) -> Column:
            range_start = F.greatest(start - max_shift - length_diff, F.lit(0))
            search_range = F.substr(
                b, range_start + 1, start + segment_length + max_shift - range_start
            )
            cost = _let(
                F.array(F.substr(a, start + 1, segment_length), search_range),
                compute_segment_cost,
            )
            return F.when(acc > max_cost, acc).otherwise(acc + cost)

        total_cost = F.aggregate(
            F.sequence(F.lit(0), F.length(a), segment_length),
            F.lit(0),
            add_segment_cost,
        )
        return (F.abs(length_diff) <= max_edits) & (total_cost <= max_cost)

    return _let(F.length(a) - F.length(b), is_within_bound)


def passes_affix_filter(
    forward_pair: Column, reversed_pair: Column, max_edits: Column
) -> Column:
    """Prefilter on the sum of prefix and suffix edits, with no false negatives.

    `reversed_pair` holds both strings reversed, and `forward_pair` any two strings with the same
    prefixes as the originals. At each end, the first string is shortened by the maximum alignment
    shift. That inflates the two distances by at most the number of diagonals an alignment can drift.
    """
    affix_length = _AFFIX_LENGTH + 2 * max_edits

    def is_within_bound(lengths: Column) -> Column:
        length_diff = lengths[0] - lengths[1]
        max_shift = F.shiftright(max_edits - length_diff, 1)
        prefix_distance, suffix_distance = (
            F.levenshtein(
                F.left(both[0], affix_length - max_shift), F.left(both[1], affix_length)
            )
            for both in (forward_pair, reversed_pair)
        )
        within_threshold = (
            prefix_distance + suffix_distance - (length_diff + 2 * max_shift)
            <= max_edits
        )
        return (F.abs(length_diff) <= max_edits) & (
            (lengths[1] < 2 * affix_length) | within_threshold
        )

    return _let(
        F.transform(reversed_pair, lambda text: F.length(text)), is_within_bound
    )


def character_histogram(text: Column) -> Column:
    """Count the characters in each of 32 buckets, modulo 16, using one byte per bucket.

    The bytes use a Johnson code, in which each increment flips one bit.
    """

    def to_bucket_char(code_point: Column) -> Column:
        """Map a code point to its bucket's character, which is never a regex metacharacter."""
        return F.char(code_point % (8 * HISTOGRAM_WORDS) + 1)

    def pack_counts(bucket_chars: Column) -> Column:
        def append_count(word: Column, bucket: Column) -> Column:
            count = F.size(F.split(bucket_chars, to_bucket_char(bucket))) - 1
            johnson_code = F.call_function(
                "shiftright", _long_literal(0xFF00), count % 16
            ).bitwiseAND(0xFF)
            return F.shiftleft(word, 8).bitwiseOR(johnson_code)

        word_starts = F.lit(list(range(0, 8 * HISTOGRAM_WORDS, 8)))
        return F.transform(
            word_starts,
            lambda start: F.aggregate(
                F.sequence(start, start + 7), _long_literal(0), append_count
            ),
        )

    bucket_chars = F.transform(
        F.split(text, ""), lambda character: to_bucket_char(F.ascii(character))
    )
    bucket_chars = F.left(F.array_join(bucket_chars, ""), F.length(text))
    ascii_chars = "".join(map(chr, range(128)))
    ascii_buckets = "".join(
        chr(code_point % (8 * HISTOGRAM_WORDS) + 1) for code_point in range(128)
    )
    ascii_fast_path = F.when(
        F.length(text) == F.octet_length(text),
        F.translate(text, ascii_chars, ascii_buckets),
    )
    return _let(ascii_fast_path.otherwise(bucket_chars), pack_counts)


def passes_histogram_filter(
    a: Column, b: Column, length_diff: Column, max_edits: Column | int
) -> Column:
    """Prefilter on character histograms, with no false negatives.

    An edit removes at most one character and adds at most one. `length_diff` is the absolute
    difference between the string lengths.
    """
    hamming_distance = sum(
        F.bit_count(a[word].bitwiseXOR(b[word])) for word in range(HISTOGRAM_WORDS)
    )
    return hamming_distance + length_diff <= 2 * max_edits


def bigram_parity(text: Column) -> Column:
    """Compute a 64-bit sketch in which each character bigram flips one bit."""

    def hash_bigram(first: Column, second: Column) -> Column:
        return _bit_mask(F.pmod(F.hash(first, second), F.lit(64)))

    def build_bigram_masks(characters: Column) -> Column:
        return F.zip_with(
            characters, F.slice(characters, 2, F.size(characters)), hash_bigram
        )

    return F.aggregate(
        _let(F.split(text, ""), build_bigram_masks),
        _long_literal(0),
        lambda a, b: a.bitwiseXOR(b),
    )


def passes_bigram_filter(a: Column, b: Column, max_edits: Column | int) -> Column:
    """Prefilter on bigram parity sketches, with no false negatives.

    An edit removes at most two bigrams and adds at most two.
    """
    return F.bit_count(a.bitwiseXOR(b)) <= 4 * max_edits


def passes_word_filter(a: Column, b: Column, max_edits: Column | int) -> Column:
    """Prefilter on word sets, with no false negatives: an edit changes at most two words."""
    return F.size(F.array_except(F.split(a, " "), F.split(b, " "))) <= 2 * max_edits


def _swept(both: Column, max_edits: int) -> Column:
    """Apply `_banded_myers_distance` to an array of two strings.

    Their lengths must differ by at most `max_edits`.
    """
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(f"max_edits must be between 0 and {MAX_EDITS}")
    char_arrays = F.transform(both, lambda text: F.array_remove(F.split(text, ""), ""))
    return _let(
        char_arrays, lambda pair: _banded_myers_distance(pair[0], pair[1], max_edits)
    )


def _banded_myers_distance(a: Column, b: Column, max_edits: int) -> Column:
    """Run Hyyrö's diagonal-band form of Myers's bit-vector algorithm (Nordic J. Computing, 2003).

    Each step processes one column of the band. Bit k represents the row `max_edits - k` above the
    main diagonal; the `rises` and `falls` fields hold the positive and negative vertical deltas.
    The score follows the diagonal that ends in the last cell, along which it never decreases.

    Characters are compared only on the diagonals from which that cell is still reachable. If the
    distance decreases up to one diagonal and increases beyond it, a match on that diagonal leaves
    the state unchanged.
    """
    band_mask = (1 << 2 * max_edits + 1) - 1
    upper_mask = (1 << max_edits) - 1
    length_diff = F.size(a) - F.size(b)
    max_shift = F.shiftright(max_edits - length_diff, 1)

    def update_state(state: Column, diagonal_zero: Column) -> Column:
        vertical_pos = state["rises"]
        vertical_neg = state["falls"]
        horizontal_pos = vertical_neg.bitwiseOR(
            F.bitwise_not(diagonal_zero.bitwiseOR(vertical_pos))
        )
        shifted_zero = F.shiftright(diagonal_zero, 1)
        next_vertical_pos = diagonal_zero.bitwiseAND(vertical_pos).bitwiseOR(
            F.bitwise_not(shifted_zero.bitwiseOR(horizontal_pos))
        )
        return F.struct(
            next_vertical_pos.bitwiseAND(band_mask).alias("rises"),
            shifted_zero.bitwiseAND(horizontal_pos).alias("falls"),
            (
                state["score"] + 1 - F.getbit(diagonal_zero, length_diff + max_edits)
            ).alias("score"),
        )

    def build_match_mask(column: Column) -> Column:
        def compare(first_row: Column, character: Column) -> Column:
            bits = (
                F.when(
                    F.get(a, first_row + k) == character, _long_literal(1 << k)
                ).otherwise(0)
                for k in range(max_edits + 1)
            )
            return reduce(lambda x, y: x.bitwiseOR(y), bits)

        match_bits = F.zip_with(
            F.array(column - max_shift), F.array(b[column]), compare
        )[0]
        return F.call_function("shiftleft", match_bits, max_edits - max_shift)

    def is_steady_state(state: Column, column: Column) -> Column:
        vertical_neg = state["falls"]
        has_single_minimum = (state["rises"].bitwiseXOR(vertical_neg) == band_mask) & (
            vertical_neg.bitwiseAND(vertical_neg + 1) == 0
        )
        return has_single_minimum & (
            F.get(a, column + F.bit_count(vertical_neg) - max_edits) == b[column]
        )

    def process_column(state: Column, column: Column) -> Column:
        def compute_diagonal_zero(match_mask: Column) -> Column:
            carry_bits = (
                match_mask.bitwiseAND(state["rises"]) + state["rises"]
            ).bitwiseXOR(state["rises"])
            return (
                carry_bits.bitwiseOR(match_mask)
                .bitwiseOR(state["falls"])
                .bitwiseAND(band_mask)
            )

        diagonal_zero = _let(build_match_mask(column), compute_diagonal_zero)
        can_skip = (
            (state["score"] > max_edits)
            | (column == F.size(b))
            | is_steady_state(state, column)
        )
        return F.when(can_skip, state).otherwise(
            _let(diagonal_zero, lambda bits: update_state(state, bits))
        )

    initial_state = F.struct(
        _long_literal(band_mask & ~upper_mask).alias("rises"),
        _long_literal(upper_mask).alias("falls"),
        F.abs(length_diff).alias("score"),
    )
    return F.aggregate(F.sequence(F.lit(0), F.size(b)), initial_state, process_column)[
        "score"
    ]


def _trim_common_middle(a: Column, b: Column, edits: Column) -> Column:
    """Return the differing substring pairs before and after a common middle.

    Return null if there is no common middle or their combined distance exceeds `edits`.
    """

    def split_around_middle(match_position: Column) -> Column:
        prefixes = F.array(
            F.reverse(F.left(a, edits)), F.reverse(F.left(b, match_position - 1))
        )
        suffixes = F.array(
            F.right(a, edits), F.substr(b, match_position + middle_length)
        )
        affixes = F.when(
            (match_position > 0) & (F.length(b) <= middle_length + 3 * edits),
            F.array(prefixes, suffixes),
        )
        return F.transform(affixes, lambda both: _strip_common_prefix(both[0], both[1]))

    def keep_if_within_threshold(affixes: Column) -> Column:
        prefix_distance, suffix_distance = (
            F.levenshtein(affixes[i][0], affixes[i][1]) for i in (0, 1)
        )
        return F.when(prefix_distance + suffix_distance <= edits, affixes)

    middle_length = F.length(a) - 2 * edits
    affixes = _let(
        F.position(F.substr(a, edits + 1, middle_length), b), split_around_middle
    )
    return F.when(middle_length > 0, _let(affixes, keep_if_within_threshold))


def _strip_common_prefix(a: Column, b: Column) -> Column:
    """Strip the common prefix of two strings, found by binary search over their UTF-8 bytes."""

    def strip_prefix(utf8: Column) -> Column:
        min_length = F.least(F.octet_length(utf8[0]), F.octet_length(utf8[1]))
        exponents = F.sequence(F.log2(min_length + 1).cast("int"), F.lit(0))

        def extend_prefix(position: Column, exponent: Column) -> Column:
            step = F.call_function("shiftleft", F.lit(1), exponent)
            is_match = F.substr(utf8[0], position, step) == F.substr(
                utf8[1], position, step
            )
            return F.when(is_match, position + step).otherwise(position)

        def rewind_continuation_byte(position: Column, _: Column) -> Column:
            byte = F.substr(utf8[0], position, F.lit(1))
            is_continuation = (
                (byte >= F.lit(b"\x80")) & (byte < F.lit(b"\xc0")) & (position > 1)
            )
            return F.when(is_continuation, position - 1).otherwise(position)

        def extract_suffixes(position: Column) -> Column:
            return F.transform(
                utf8, lambda text: F.substr(text, position).cast("string")
            )

        return F.aggregate(
            F.lit([1, 2, 3]),
            F.aggregate(exponents, F.lit(1), extend_prefix),
            rewind_continuation_byte,
            extract_suffixes,
        )

    return _let(F.array(a.cast("binary"), b.cast("binary")), strip_prefix)


def _strip_common_suffix(both: Column) -> Column:
    """Strip the common suffix and return both strings reversed, which preserves their distance."""
    reversed_pair = F.transform(both, lambda text: F.reverse(text))
    return _let(reversed_pair, lambda pair: _strip_common_prefix(pair[0], pair[1]))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once however often `body` references it."""
    return F.transform(F.array(value), body)[0]


def _bit_mask(position: Column) -> Column:
    return F.call_function("shiftleft", _long_literal(1), position)


def _long_literal(value: int) -> Column:
    return F.lit(value).cast("long")
