"""Line deduplication with a partition-based edit distance join (Pass-Join; Li et al., VLDB 2011).

Each line is split into k + 1 segments, so any line within k edits contains one of them unchanged
at a nearby position. Each segment is indexed by a few of its substrings, chosen so that two such
lines share a key regardless of the segment's shift. Uses only built-in Spark functions.
"""

import math
import operator
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from botwatch.llm.edit_distance import (
    HISTOGRAM_WORDS,
    bigram_parity,
    character_histogram,
    is_within_distance,
    passes_bigram_filter,
    passes_histogram_filter,
    passes_word_filter,
)
from botwatch.operators.joins import salted_join, prefilter_by_keys
from botwatch.storage.folders import (
    Materializer,
    materialize,
    scratch_tables,
    session_settings,
)

_POSITION_COLUMNS = ["doc_id", "line_no"]
_FINGERPRINT_COLUMNS = ["id", "check"]
_HISTOGRAM_COLUMNS = [f"tally{word}" for word in range(HISTOGRAM_WORDS)]
_SHORT_LINE_EDITS = 2
# Target number of keys buffered per task. Buckets are hash-partitioned, so use several per task.
_KEYS_PER_TASK = 1_000_000
_BUCKETS_PER_TASK = 4
# Sample one in this many lines or documents to detect hot keys. This only affects partitioning.
_SAMPLE = 256
_MAX_HOT_KEYS = 1024
# The lines table is read only a few times, so stronger compression is not worth the cost.
_FAST_COMPRESSION_OPTIONS = {
    "parquet.compression.codec.zstd.level": "-1",
    "parquet.enable.dictionary": "false",
}
# A task reads whole row groups and holds the keys of all their lines in memory.
_SMALL_ROW_GROUP_OPTIONS = {"parquet.block.row.count.limit": "10000"}
# Computing a line's sketches costs more than comparing it with this many other lines.
_LARGE_GROUP_SIZE = 16
# At or above this edit threshold, even unrelated lines often pass the bigram filter.
_BIGRAM_EDITS = 8
# Above this line length, tokenizing costs more than comparing the lines directly.
_FEW_WORDS_LENGTH = 80
# Near-duplicates share most of their groups, so this many probes usually find an overlap.
_OVERLAP_PROBES = 4


class _EditThreshold(NamedTuple):
    """Maximum edit distance at which a line counts as a duplicate of an earlier one."""

    max_edits: int
    percent: int | None

    def at(self, length: Column) -> Column:
        if self.percent is None:
            return F.lit(self.max_edits)
        scaled_edits = F.floor(length.cast("long") * self.percent / 100)
        edits = F.greatest(scaled_edits, F.lit(_SHORT_LINE_EDITS))
        return F.least(edits, F.lit(self.max_edits)).cast("int")


def dedup_lines(
    docs: DataFrame,
    max_edits: int = 2,
    tile_lines: int = 256,
    percent: int | None = None,
) -> DataFrame:
    """Return each row's `doc_id` and `text`, removing the duplicates found by `repeated_lines`.

    `n_lines` is the original line count; `n_exact` and `n_near` count the removed lines. Null text
    stays null and has zero lines. Rows with a null id are returned unchanged. Rows with the same
    id are treated as one document, so the same line numbers are removed from each.
    """
    duplicates = repeated_lines(docs, max_edits, tile_lines, percent)
    dropped = duplicates.groupBy("doc_id").agg(
        F.collect_set("line_no").alias("dropped"),
        F.size(F.collect_set(F.when(F.col("exact"), F.col("line_no")))).alias(
            "n_exact"
        ),
    )
    doc_lines = docs.select("doc_id", "text").join(
        dropped.hint("shuffle_hash"), "doc_id", "left"
    )
    doc_lines = doc_lines.select(
        "doc_id",
        F.split("text", "\n").alias("lines"),
        F.coalesce("dropped", F.array()).alias("dropped"),
        F.coalesce("n_exact", F.lit(0)).cast("long").alias("n_exact"),
    )
    keep_indices = F.array_except(
        F.sequence(F.lit(0), F.array_size("lines") - 1), "dropped"
    )
    return doc_lines.select(
        "doc_id",
        F.array_join(
            F.transform(keep_indices, lambda i: F.col("lines")[i]), "\n"
        ).alias("text"),
        F.coalesce(F.array_size("lines"), F.lit(0)).cast("long").alias("n_lines"),
        "n_exact",
        (F.size("dropped") - F.col("n_exact")).alias("n_near"),
    )


def repeated_lines(
    docs: DataFrame,
    max_edits: int = 2,
    tile_lines: int = 256,
    percent: int | None = None,
) -> DataFrame:
    """Find lines (`doc_id`, zero-based `line_no`) within `max_edits` edits of an earlier line.

    Lines are split on line feeds and ordered by document, then line number. `exact` flags exact
    duplicates of an earlier line. Empty lines and rows with a null id are ignored. If `percent` is
    set, a line's threshold is that percentage of its length, rounded down, raised to at least two
    edits and capped at `max_edits`.

    Exact duplicates are first reduced to their earliest occurrence using a 128-bit fingerprint.
    An index entry shared by more than `tile_lines` distinct lines is split across several tasks.
    """
    threshold = _EditThreshold(max_edits, percent)
    with scratch_tables(docs.sparkSession, "lines") as materializer:
        lines = _rank_duplicate_lines(docs, materializer)
        exact = lines.filter("later").select(
            *_POSITION_COLUMNS, F.lit(True).alias("exact")
        )
        distinct_lines = lines.filter(~F.col("later") & F.isnotnull("length"))
        entries = _build_candidate_entries(
            distinct_lines, threshold, tile_lines, materializer
        )
        near = _semi_join_earlier_matches(entries, threshold).withColumn(
            "exact", F.lit(False)
        )
        return materialize(exact.union(near).distinct(), "repeated-lines")


def _explode_lines(docs: DataFrame) -> DataFrame:
    lines = docs.select(
        "doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    lines = lines.filter(F.col("doc_id").isNotNull() & (F.col("line") != ""))
    return lines.withColumns(
        {name: F.xxhash64(F.lit(name), "line") for name in _FINGERPRINT_COLUMNS}
    )


def _find_hot_keys(key_counts: DataFrame, key: str) -> DataFrame:
    """Return the sampled keys with the highest `count` and their salt bucket counts (`slices`)."""
    num_partitions = int(
        key_counts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    hot_keys = (
        key_counts.filter(F.col("count") > 1)
        .orderBy(F.desc("count"), key)
        .limit(_MAX_HOT_KEYS)
    )
    return hot_keys.withColumn("slices", F.least("count", F.lit(num_partitions))).drop(
        "count"
    )


def _rank_duplicate_lines(docs: DataFrame, materializer: Materializer) -> DataFrame:
    """Return each line's position and whether it is a `later` exact duplicate.

    One occurrence retains `line` and `length`. Frequent lines are ranked in two stages: within
    each salt bucket, then across the first rows of those buckets. Rows that retain their text are
    numbered by `row` within each partition (`part`), in fingerprint order.
    """
    sample = _explode_lines(docs.filter(F.pmod(F.xxhash64("doc_id"), _SAMPLE) == 0))
    hot_keys = _find_hot_keys(sample.groupBy("id").count(), "id")
    lines = _explode_lines(docs).join(F.broadcast(hot_keys), "id", "left")
    lines = lines.withColumn(
        "slice", F.pmod(F.xxhash64(*_POSITION_COLUMNS), "slices")
    ).drop("slices")
    window = Window.partitionBy(*_FINGERPRINT_COLUMNS, "slice").orderBy(
        *_POSITION_COLUMNS
    )
    line_if_first = F.when(F.row_number().over(window) == 1, F.col("line"))
    lines = lines.withColumns(
        {"later": F.rank().over(window) > 1, "line": line_if_first}
    )
    row_index = F.when(F.isnotnull("line"), F.monotonically_increasing_id() % 2**33)
    lines = lines.withColumns({"part": F.spark_partition_id(), "row": row_index})
    with session_settings(
        docs.sparkSession, _FAST_COMPRESSION_OPTIONS | _SMALL_ROW_GROUP_OPTIONS
    ):
        lines = materializer(lines.withColumn("length", F.length("line")))

    position = F.struct(*_POSITION_COLUMNS)
    salted_firsts = lines.filter(F.isnotnull("slice") & ~F.col("later"))
    earliest = materializer(
        salted_firsts.groupBy(*_FINGERPRINT_COLUMNS).agg(F.min(position).alias("first"))
    )
    is_later = F.when(F.isnull("first"), F.col("later")).otherwise(
        position > F.col("first")
    )
    lines = lines.join(F.broadcast(earliest), _FINGERPRINT_COLUMNS, "left")
    return lines.select(
        "part", "row", *_POSITION_COLUMNS, "line", "length", is_later.alias("later")
    )


def _segment_layout(length: Column, threshold: _EditThreshold) -> Column:
    """Return the segment layout shared by a line of this length and its longer candidates.

    `edits` is the highest threshold among them. The `width` of long keys is quantized so that a
    line can be matched with most candidates using its own layout.
    """
    edits = threshold.at(length + threshold.at(length + threshold.max_edits))
    usable_length = F.greatest(length - F.shiftright(edits * edits, 2), F.lit(0))
    max_width = F.floor(usable_length / (edits + 1)).cast("int")
    step = F.when(max_width < 15, 1).when(max_width < 30, 5).otherwise(15)
    return F.struct(edits.alias("edits"), (max_width - max_width % step).alias("width"))


def _marks(max_shift: int) -> list[int]:
    """Return a sparse ruler: offsets whose differences cover every distance up to `max_shift`."""
    step = max(math.ceil(math.sqrt(max_shift)), 1)
    return sorted({*range(step), *range(max_shift, 0, -step)})


def _build_segment_layouts(lines: DataFrame, threshold: _EditThreshold) -> DataFrame:
    """Return the layouts needed for each line `length` and the number of `keys` each produces."""
    length = F.col("length")
    match_lengths = F.sequence(
        F.greatest(length - threshold.at(length), F.lit(1)), length
    )
    layout_array = F.array_distinct(
        F.transform(match_lengths, lambda n: _segment_layout(n, threshold))
    )
    keys_per_line = [
        sum(
            len(_marks(min(segment_no, edits - segment_no)))
            for segment_no in range(edits + 1)
        )
        for edits in range(threshold.max_edits + 1)
    ]
    layouts = lines.groupBy(length).count().select("*", F.inline(layout_array))
    num_keys = F.col("count") * F.lit(keys_per_line)[F.col("edits")]
    return layouts.select(length, "edits", "width", num_keys.alias("keys"))


def _entries(
    lines: DataFrame, threshold: _EditThreshold, layouts: DataFrame | None = None
) -> DataFrame:
    """Generate the blocking keys (`key`) of each line (`id`). Near-duplicates share at least one.

    Some unchanged segment i has at most i edits before it and `edits - i` after it. Leading
    segments are therefore aligned to the start of the line and the rest to its end, and a
    segment's maximum shift is its index from that end. Each segment is that much wider than a key,
    and a key starts at each sparse ruler mark, so any shift aligns one mark with another.
    """
    length, edits, width, segment_no = map(
        F.col, ("length", "edits", "width", "number")
    )
    layouts = _build_segment_layouts(lines, threshold) if layouts is None else layouts
    # Safe to broadcast: there are at most sqrt(2 * total characters) distinct lengths.
    segments = lines.join(F.broadcast(layouts), "length")
    # UTF-32 is fixed-width, so a character offset can be located without scanning the string.
    segments = segments.withColumn("wide", _evaluate_once(F.encode("line", "UTF-32")))
    segments = segments.withColumn("number", F.explode(F.sequence(F.lit(0), edits)))

    max_shift = F.least(segment_no, edits - segment_no)
    margin = max_shift * width + F.shiftright(max_shift * (max_shift - 1), 1)
    start = F.when(2 * segment_no <= edits, margin).otherwise(
        length - margin - width - max_shift
    )
    segments = segments.withColumns(
        {"start": start, "slot": F.xxhash64(edits, width, segment_no)}
    )
    rulers = F.lit([_marks(shift) for shift in range(threshold.max_edits // 2 + 1)])
    exploded = segments.withColumn("mark", F.explode(rulers[max_shift]))
    offset = 4 * (F.col("start") + F.col("mark"))
    key = F.xxhash64("slot", F.substr("wide", offset + 1, 4 * width))
    return exploded.select("id", _evaluate_once(key).alias("key"))


def _evaluate_once(value: Column) -> Column:
    """Wrap an expression so that the optimizer does not re-evaluate it at each use."""
    return F.explode(F.array(value))


def _salt_hot_keys(entries: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Salt each hot `key`, replicating its lowest-id line to every salt bucket."""
    salted = entries.join(F.broadcast(hot_keys.select("key", "slices")), "key", "left")
    salted = salted.select(
        "id", "key", F.zeroifnull(F.pmod("id", "slices")).alias("slice")
    )
    replicas = hot_keys.select(
        "id", "key", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    )
    salted_key = F.col("key").bitwiseXOR(F.col("slice"))
    return salted.union(replicas).select("id", _evaluate_once(salted_key).alias("key"))


def _sharers(entries: DataFrame) -> DataFrame:
    """Return the `id` and `group` of each entry that shares its key with another line.

    Both sides of the self-join reuse one shuffle, so each key is computed and shuffled only once.
    """
    left = entries.alias("own")
    right = entries.alias("other").hint("shuffle_hash")
    condition = (F.col("own.key") == F.col("other.key")) & (
        F.col("own.id") != F.col("other.id")
    )
    min_id = F.min("id").over(Window.partitionBy("key"))
    return left.join(right, condition, "left_semi").select(
        "id", F.hash(min_id).alias("group")
    )


def _pack_by_bucket(
    entries: DataFrame, hot_keys: DataFrame, id_mask: int, buckets: int
) -> DataFrame:
    """Collect a sorted `codes` array per key `bucket`. A code is a key with an id in its low bits.

    Each task shuffles one row per bucket instead of one per key. Hot keys are distributed across
    negative bucket numbers.
    """
    joined = entries.join(F.broadcast(hot_keys.select("key", "slices")), "key", "left")
    key_bucket = F.pmod("key", buckets)
    line_bucket = -1 - F.pmod("id", buckets)
    bucket = F.when(F.isnull("slices"), key_bucket).otherwise(line_bucket)
    code = F.col("key").bitwiseAND(~id_mask).bitwiseOR(F.col("id"))
    encoded = joined.select(bucket.alias("bucket"), code.alias("code"))
    return encoded.groupBy("bucket").agg(
        F.sort_array(F.collect_list("code")).alias("codes")
    )


def _filter_repeated_keys(packed: DataFrame, id_mask: int) -> DataFrame:
    """Keep entries whose key is hot or occurs more than once. A hot `key` has its low bits cleared.

    Keys that differ only in those bits may collide, causing false positives but no false negatives.
    """
    codes = packed.select("*", F.posexplode_outer("codes").alias("at", "code"))
    key = F.col("code").bitwiseAND(~id_mask)
    is_hot = F.col("bucket") < 0
    prev_key, next_key = (
        F.get("codes", F.col("at") + step).bitwiseAND(~id_mask) for step in (-1, 1)
    )
    return codes.filter(is_hot | (key == prev_key) | (key == next_key)).select(
        F.col("code").bitwiseAND(id_mask).alias("id"),
        F.when(is_hot, key).otherwise(F.xxhash64("bucket", key)).alias("key"),
    )


def _assign_candidate_groups(
    lines: DataFrame,
    sample: DataFrame,
    id_mask: int,
    threshold: _EditThreshold,
    materializer: Materializer,
) -> DataFrame:
    """Assign all lines (`id`) that share a key to the same candidate `group`.

    A group is identified by its lowest line id, so the many keys shared by near-duplicates collapse
    into few groups. `sample` contains the lowest ids, so it includes each hot key's lowest-id line.
    """
    spark = lines.sparkSession
    layouts = materializer(_build_segment_layouts(lines, threshold))
    min_id = F.min("id").alias("id")
    grouped = _entries(sample, threshold, layouts).groupBy("key")
    hot_keys = materializer(
        _find_hot_keys(grouped.agg(min_id, F.count("*").alias("count")), "key")
    )

    num_keys = layouts.agg(F.sum("keys")).first()[0] or 0
    num_tasks = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), num_keys // _KEYS_PER_TASK
    )
    buckets = _BUCKETS_PER_TASK * num_tasks
    settings = {
        "spark.sql.shuffle.partitions": str(num_tasks),
        "spark.sql.files.minPartitionNum": str(num_tasks),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(8 * _KEYS_PER_TASK),
        # Above this many groups, a task would fall back to sort-based aggregation.
        "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": str(
            2 * buckets + 1
        ),
        # Whole-stage codegen is required to read adjacent codes without copying the entire array.
        "spark.sql.codegen.wholeStage": "true",
    }
    with session_settings(spark, settings):
        packed = _pack_by_bucket(
            _entries(lines, threshold, layouts), hot_keys, id_mask, buckets
        )
        repeated = materializer(_filter_repeated_keys(packed, id_mask))
    hot_keys = hot_keys.coalesce(1).groupBy(
        F.col("key").bitwiseAND(~id_mask).alias("key")
    )
    return _sharers(
        _salt_hot_keys(repeated, hot_keys.agg(min_id, F.max("slices").alias("slices")))
    ).distinct()


def _build_candidate_entries(
    lines: DataFrame,
    threshold: _EditThreshold,
    tile_lines: int,
    materializer: Materializer,
) -> DataFrame:
    """Return one row per distinct line and candidate `group` it shares with another line.

    Text is joined in only for these lines.
    """
    max_rows, num_partitions = (
        (last or 0) + 1 for last in lines.agg(F.max("row"), F.max("part")).first()
    )
    lines = lines.withColumn("id", F.col("row") * num_partitions + F.col("part"))
    sample = lines.filter(F.col("row") <= max_rows // _SAMPLE)
    id_mask = 2 ** (max_rows * num_partitions).bit_length() - 1
    members = materializer(
        _assign_candidate_groups(lines, sample, id_mask, threshold, materializer)
    )
    groups = materializer(members.groupBy("group").count().filter(F.col("count") > 1))
    num_tiles = F.ceil(F.col("count") / tile_lines).alias("tiles")
    candidates = salted_join(members, groups, "group", "count", by=["id"])
    candidates = candidates.groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("group", num_tiles))).alias("entries"),
        (F.max("count") > _LARGE_GROUP_SIZE).alias("crowded"),
    )
    candidates = materializer(candidates)

    texts = prefilter_by_keys(lines, candidates, "id").join(
        candidates.hint("shuffle_hash"), "id"
    )
    line = F.col("line")
    in_large_group = F.col("crowded")
    use_bigrams = threshold.at(F.col("length")) < _BIGRAM_EDITS
    histogram = F.when(in_large_group, character_histogram(line)).alias("tally")
    sketch = F.when(in_large_group & use_bigrams, bigram_parity(line)).alias("sketch")
    texts = materializer(
        texts.select(*_POSITION_COLUMNS, "line", "length", "entries", histogram, sketch)
    )
    # Flatten the histogram into scalar columns, since they are read for every pair.
    histogram_cols = {
        name: F.col("tally")[i] for i, name in enumerate(_HISTOGRAM_COLUMNS)
    }
    edits = threshold.at(F.col("length"))
    entries = texts.withColumns(
        {**histogram_cols, "edits": edits, "groups": F.col("entries.group")}
    )
    entries = entries.select("*", F.inline("entries"))
    lower_groups = F.slice(
        "groups", 1, F.array_position("groups", F.col("group")).cast("int") - 1
    )
    return entries.withColumn("smaller", lower_groups).drop(
        "entries", "tally", "groups"
    )


def _arrays_overlap(a: Column, b: Column) -> Column:
    """Check whether two arrays overlap. Probing a few values first usually avoids a hash set."""
    probes = [F.array_contains(a, F.get(b, i)) for i in range(_OVERLAP_PROBES)]
    return (reduce(operator.or_, probes) | F.arrays_overlap(a, b)).eqNullSafe(True)


def _semi_join_earlier_matches(
    entries: DataFrame, threshold: _EditThreshold
) -> DataFrame:
    """Return the positions of lines that are near-duplicates of an earlier line.

    The semi-join stops each probe at its first match and never materializes pairs. Lines that
    share several groups are compared only in the one with the lowest group id.
    """
    num_partitions = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def partition_by_tile(tile: Column) -> DataFrame:
        return entries.withColumn("tile", tile).repartition(
            num_partitions, "group", "tile"
        )

    index = partition_by_tile(
        F.pmod(F.xxhash64(*_POSITION_COLUMNS), F.col("tiles"))
    ).alias("old")
    probes = partition_by_tile(
        F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    ).alias("new")

    def col_pair(name: str) -> tuple[Column, Column]:
        return F.col(f"old.{name}"), F.col(f"new.{name}")

    edits = F.col("new.edits")
    length_diff = F.abs(F.col("old.length") - F.col("new.length"))
    passes_histogram = passes_histogram_filter(
        *zip(*map(col_pair, _HISTOGRAM_COLUMNS)), length_diff, edits
    )
    is_candidate = (
        (length_diff <= edits)
        & (F.col("old.doc_id") <= F.col("new.doc_id"))
        & F.coalesce(passes_histogram, F.lit(True))
        & F.coalesce(passes_bigram_filter(*col_pair("sketch"), edits), F.lit(True))
        & (operator.lt(*col_pair("doc_id")) | operator.lt(*col_pair("line_no")))
        & ~_arrays_overlap(*col_pair("smaller"))
    )
    skip_word_filter = F.isnotnull("new.tally0") | (
        F.col("new.length") > _FEW_WORDS_LENGTH
    )
    passes_filters = is_candidate & (
        skip_word_filter | passes_word_filter(*col_pair("line"), edits)
    )
    is_match = F.when(
        passes_filters,
        is_within_distance(*col_pair("line"), edits, threshold.max_edits),
    )
    same_tile = [
        F.col(f"old.{name}") == F.col(f"new.{name}") for name in ("group", "tile")
    ]
    return probes.join(index, [*same_tile, is_match], "left_semi").select(
        *_POSITION_COLUMNS
    )
