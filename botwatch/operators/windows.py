"""Sliding window assignment and per-window metrics, shared by all detectors."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botwatch.functions.bits import bit_mask, word_index
from botwatch.functions.epoch import (
    MAX_CALENDAR_SECOND,
    epoch_to_calendar_timestamp,
    floor_to,
)
from botwatch.functions.metrics import (
    CLICK,
    VIEW,
    count_ratio,
    is_click,
    is_view,
    request_counts,
)
from botwatch.rules import TOLERANCE_SECONDS, Windows

# Output name -> (`F.min` or `F.max`, input column).
MinMaxAggregates = Mapping[str, tuple[Callable[[str], Column], str]]


def assign_windows(
    rows: DataFrame,
    windows: Windows,
    time_col: str = "unix_time",
    start: str = "utime_start",
    end: str | None = None,
) -> DataFrame:
    """Explode each row into one per window containing its `time_col`, adding the window `start`.

    Rows with a null time are dropped. Unlike `pyspark.sql.functions.window` this works on epoch
    seconds, so a sender that reports microseconds cannot overflow a timestamp. A bound that
    overflows 64 bits is null; the `end` column, if requested, then distinguishes the windows.
    """
    offsets = F.sequence(F.lit(0), F.lit(windows.length - 1), F.lit(windows.slide))
    rows = rows.filter(F.col(time_col).isNotNull()).withColumn(
        "window_age", F.explode(offsets)
    )
    if windows.length % windows.slide:
        rows = rows.filter(
            F.col("window_age") + F.pmod(time_col, windows.slide) < windows.length
        )
    since_start = F.pmod(time_col, windows.slide) + F.col("window_age")
    bounds = {start: F.try_subtract(time_col, since_start)}
    if end:
        bounds[end] = F.try_add(time_col, windows.length - since_start)
    return rows.withColumns(bounds).drop("window_age")


def window_end(windows: Windows) -> Column:
    """Return the exclusive end, in epoch seconds, of the window that starts at `utime_start`."""
    return F.try_add("utime_start", F.lit(windows.length))


def aggregate_metrics(
    requests: DataFrame,
    keys: Sequence[str],
    subsets: Mapping[str, Column] | None = None,
    extremes: MinMaxAggregates | None = None,
) -> DataFrame:
    """Aggregate `cnt`, `clicks`, `views` and `uniq_cnt` (distinct non-null categories) per group.

    `subsets` maps column prefixes to filter conditions. The four metrics are computed once per
    entry, over the matching requests, and named with its prefix.

    In batch mode, categories are counted with a bitmap of 64-bit words grouped by word index. Both
    stages use fixed-size buffers and partially aggregate before the shuffle, and the words of a hot
    key go to different tasks. A stream may aggregate only once, so each group's state holds its
    counts and its set of categories, which does not grow with duplicates.
    """
    subsets = subsets or {"": F.lit(True)}
    extremes = extremes or {}
    count_conditions = {"cnt": F.lit(True), "clicks": is_click(), "views": is_view()}
    counts = {
        prefix + name: F.count_if(in_subset & condition)
        for prefix, in_subset in subsets.items()
        for name, condition in count_conditions.items()
    }
    base_aggs = [count.alias(name) for name, count in counts.items()]
    base_aggs += [
        agg_fn(column).alias(name) for name, (agg_fn, column) in extremes.items()
    ]

    category = F.col("category_id")
    if requests.isStreaming:
        distinct_counts = [
            F.size(F.collect_set(F.when(in_subset, category))).alias(
                f"{prefix}uniq_cnt"
            )
            for prefix, in_subset in subsets.items()
        ]
        return requests.groupBy(*keys).agg(*base_aggs, *distinct_counts)

    bitmap_aggs = [
        F.bit_or(F.when(in_subset, bit_mask(category))).alias(f"{prefix}bits")
        for prefix, in_subset in subsets.items()
    ]
    bitmap_words = requests.groupBy(*keys, word_index(category)).agg(
        *base_aggs, *bitmap_aggs
    )
    distinct_counts = [
        F.zeroifnull(F.sum(F.bit_count(f"{prefix}bits")))
        .cast("int")
        .alias(f"{prefix}uniq_cnt")
        for prefix in subsets
    ]
    return bitmap_words.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in counts],
        *[agg_fn(name).alias(name) for name, (agg_fn, _) in extremes.items()],
        *distinct_counts,
    )


def window_metrics(
    requests: DataFrame,
    windows: Windows = Windows(),
    keys: Sequence[str] = ("ip",),
    time_col: str = "unix_time",
    watermark_seconds: int | None = None,
    tolerance_seconds: int = TOLERANCE_SECONDS,
    extremes: MinMaxAggregates | None = None,
) -> DataFrame:
    """Compute metrics for each client in every window that contains one of its requests.

    The result has the `keys`, `utime_start`, `utime_end`, the `aggregate_metrics` columns and
    `ratio`.

    `watermark_seconds` applies to streams only: a window is closed, and its state evicted, once
    the stream has seen an event time that far past its end. Without it, late requests always count.
    An event more than `tolerance_seconds` ahead of its arrival counts in its own windows but does
    not advance the watermark.
    """
    rows = assign_windows(requests, windows, time_col, end="utime_end")
    group_keys = [*keys, "utime_start", "utime_end"]
    if requests.isStreaming and watermark_seconds is not None:
        rows = _with_window_end_watermark(
            rows, time_col, watermark_seconds, tolerance_seconds
        )
        group_keys.append("closes_at")
    return with_ratio(
        aggregate_metrics(rows, group_keys, extremes=extremes).drop("closes_at")
    )


def distinct_window_metrics(
    requests: DataFrame, windows: Windows = Windows(), keys: Sequence[str] = ("ip",)
) -> DataFrame:
    """Compute `window_metrics`, deduplicating each client's requests by time, type and category.

    Each window collects its requests into a set, so a stream does one state lookup per updated
    window instead of one per request. A standard click or view is packed into a single long, with
    at most two per second and category in a window. Any other request is stored as a struct.
    """
    event_type = F.col("type")
    category = F.col("category_id")
    second = F.pmod("unix_time", windows.length)
    type_bit = F.when(event_type == CLICK, 1).when(event_type == VIEW, 0)
    high, low = (part.try_cast("int").cast("long") for part in (category, second))
    packed = F.shiftleft(high, 32) + 2 * low + type_bit
    fallback = F.when(
        packed.isNull(), F.struct(second.alias("second"), event_type, category)
    )

    # Sets are collected by sort-based aggregation; a leading hash avoids comparing full keys.
    group_keys = [*keys, "utime_start", "utime_end"]
    grouped = assign_windows(requests, windows, end="utime_end").groupBy(
        F.xxhash64(*group_keys), *group_keys
    )
    sets = grouped.agg(
        F.collect_set(packed).alias("codes"), F.collect_set(fallback).alias("others")
    )

    def count_by_type(bit: int, matches_type: Callable[[Column], Column]) -> Column:
        packed_matches = F.filter("codes", lambda code: code.bitwiseAND(1) == bit)
        fallback_matches = F.filter(
            "others.type", lambda raw_type: matches_type(raw_type)
        )
        return F.size(packed_matches).cast("long") + F.size(fallback_matches)

    decoded_ids = F.transform("codes", lambda code: F.shiftright(code, 32))
    metrics = sets.select(
        *group_keys,
        (F.size("codes").cast("long") + F.size("others")).alias("cnt"),
        count_by_type(1, is_click).alias("clicks"),
        count_by_type(0, is_view).alias("views"),
        F.size(F.array_union(decoded_ids, F.array_compact("others.category_id"))).alias(
            "uniq_cnt"
        ),
    )
    return with_ratio(metrics)


def with_ratio(metrics: DataFrame) -> DataFrame:
    """Add the click-to-view `ratio` to window metrics."""
    return metrics.withColumn("ratio", count_ratio(F.col("clicks"), F.col("views")))


def with_end_and_ratio(metrics: DataFrame, windows: Windows) -> DataFrame:
    """Add `utime_end` and the click-to-view `ratio` to window metrics."""
    return with_ratio(metrics.withColumn("utime_end", window_end(windows)))


def is_within_clock_skew(
    rows: DataFrame, time_col: str, tolerance_seconds: int
) -> Column:
    """Check that `time_col` is at most `tolerance_seconds` ahead of `arrived_at`.

    Falls back to the current time if there is no `arrived_at` column.
    """
    arrival = (
        F.col("arrived_at") if "arrived_at" in rows.columns else F.current_timestamp()
    )
    return F.col(time_col) <= F.unix_seconds(arrival) + tolerance_seconds


def aggregate_panes(
    requests: DataFrame,
    pane_seconds: int,
    max_categories: int | None = None,
    start: str = "utime_start",
) -> DataFrame:
    """Aggregate activity per IP into tumbling panes that can be rolled up into aligned windows.

    `categories` is the sorted set of a pane's categories, truncated to `max_categories` if given.
    The truncated sets still determine exactly whether several panes together have at least that
    many categories, so callers that only need this threshold check can safely set the limit.
    """
    categories = F.sort_array(F.collect_set("category_id"))
    if max_categories is not None:
        categories = F.slice(categories, 1, min(max(max_categories, 0), 2**31 - 1))
    return (
        requests.filter(F.col("unix_time").isNotNull())
        .groupBy("ip", floor_to("unix_time", pane_seconds).alias(start))
        .agg(*request_counts(), categories.alias("categories"))
    )


def pane_rollup_aggregates() -> list[Column]:
    """Return aggregates that roll up a window's panes into the `aggregate_metrics` columns."""
    return [
        *[F.sum(name).alias(name) for name in ("cnt", "clicks", "views")],
        F.size(F.array_distinct(F.flatten(F.collect_list("categories")))).alias(
            "uniq_cnt"
        ),
    ]


def _with_window_end_watermark(
    rows: DataFrame, time_col: str, delay: int, tolerance: int
) -> DataFrame:
    """Derive the watermark from event times within the skew tolerance and apply it to window ends.

    As in `pyspark.sql.functions.window`, the end inherits the watermark through the time column's
    metadata. Ends outside the range a watermark supports, such as those before 1970, are clamped
    to that range; the window's actual bounds are unchanged.
    """
    valid_time = F.when(
        is_within_clock_skew(rows, time_col, tolerance),
        epoch_to_calendar_timestamp(F.col(time_col)),
    )
    watermarked = rows.withColumn(
        "seen_at", F.coalesce(valid_time, F.timestamp_seconds(F.lit(0)))
    )
    watermarked = watermarked.withWatermark("seen_at", f"{delay} seconds")
    clamped_end = F.greatest(F.least("utime_end", F.lit(MAX_CALENDAR_SECOND)), F.lit(1))
    watermark_metadata = watermarked.schema["seen_at"].metadata
    closes_at = F.timestamp_seconds(clamped_end).alias(
        "closes_at", metadata=watermark_metadata
    )
    return watermarked.select(*rows.columns, closes_at)
