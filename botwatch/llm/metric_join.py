"""Exact Jaccard self-join that partitions regions by pivots until each fits in one task."""

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botwatch.llm.voronoi import (
    MAX_DEPTH,
    NUM_PIVOTS,
    SHRINK_FACTOR,
    JaccardSpace,
    Links,
)
from botwatch.operators.joins import salted_join
from botwatch.operators.ordering import top_per_group, with_running_total
from botwatch.storage.folders import Materializer, materialize, scratch_tables

_SET_COLUMNS = ["id", "shingles", "label", "guest"]
_CELLS_SCHEMA = "region long, id long, shingles array<long>, label long, guest long, cell long, old_label long"
_LINKS_SCHEMA = "a long, b long"

# Fixed weight added to each set's shingle count, which also bounds the number of sets per task.
_BASE_SET_WEIGHT = 4096
_TILES_PER_WAVE = 1024


def metric_join(
    sets: DataFrame, space: JaccardSpace, task_weight: int = 1 << 20
) -> DataFrame:
    """Return links (`a`, `b`) among non-empty sets (`id`, `shingles`) in each initial `region`.

    A region whose weight (roughly its shingle count) is at most `task_weight` goes to a single
    task, which continues partitioning it locally. Larger regions are split across tasks. If pivots
    fail to shrink a large region, its sets are compared tile by tile, so no link is missed.
    """
    with scratch_tables(sets.sparkSession, "regions") as materializer:
        members = sets.withColumns(
            {
                "label": F.col("id"),
                "guest": F.lit(0).cast("long"),
                "before": F.lit(2**62),
            }
        )
        local_regions = []
        unsplittable_regions = []
        links = []
        for depth in range(MAX_DEPTH + 1):
            members = _filter_active_regions(members, materializer)
            oversized = members.where(F.col("weight") > task_weight)
            within_limit = members.where(F.col("weight") <= task_weight)
            local_regions.append(within_limit.withColumn("depth", F.lit(depth)))

            can_split = (F.col("sets") <= SHRINK_FACTOR * F.col("before")) & F.lit(
                depth < MAX_DEPTH
            )
            split_flags = {
                row[0] for row in oversized.select(can_split).distinct().collect()
            }
            if False in split_flags:
                unsplittable_regions.append(oversized.where(~can_split))
            if True not in split_flags:
                break
            members = materializer(
                _split(oversized.where(can_split), space, depth, task_weight)
            )
            relabelled = members.where(F.col("old_label") != F.col("label"))
            links.append(relabelled.select("old_label", "label"))
        links.append(_join_in_tasks(reduce(DataFrame.union, local_regions), space))
        if unsplittable_regions:
            unsplittable = reduce(DataFrame.union, unsplittable_regions)
            links.append(_join_in_tiles(unsplittable, space, task_weight, materializer))
        return materialize(reduce(DataFrame.union, links).toDF("a", "b"), "links")


def _set_weight() -> Column:
    return F.size("shingles") + _BASE_SET_WEIGHT


def _filter_active_regions(members: DataFrame, materializer: Materializer) -> DataFrame:
    """Drop regions with no pairs to compare, and add each region's `weight` and count of `sets`."""
    is_active = (F.min("label") != F.max("label")) & (F.bit_and("guest") == 0)
    regions = members.groupBy("region").agg(
        F.count("*").alias("sets"),
        F.sum(_set_weight()).alias("weight"),
        is_active.alias("open"),
    )
    regions = materializer(regions.where("open").drop("open"))
    members = members.select("region", "before", *_SET_COLUMNS)
    return materializer(salted_join(members, regions, "region", "sets", by=["id"]))


def _join_in_tasks(members: DataFrame, space: JaccardSpace) -> DataFrame:
    def join_region(region: pd.DataFrame) -> pd.DataFrame:
        link_batches = space.join(region, int(region["depth"].iloc[0]))
        return _links_to_pandas(tuple(map(np.concatenate, zip(*link_batches))))

    return (
        members.select("region", "depth", *_SET_COLUMNS)
        .groupBy("region")
        .applyInPandas(join_region, _LINKS_SCHEMA)
    )


def _split(
    members: DataFrame, space: JaccardSpace, depth: int, task_weight: int
) -> DataFrame:
    """Partition each region into Voronoi cells, which become the new regions.

    Every slice of a region is cogrouped with the same pivot sample.
    """

    def assign_cells(sets: pd.DataFrame, sample: pd.DataFrame) -> pd.DataFrame:
        if sets.empty:
            return pd.DataFrame()
        cells = space.split(
            sets[["region", *_SET_COLUMNS]], sample.sort_values("id"), depth
        )
        return cells.assign(before=sets["sets"].iloc[0])

    num_slices = F.ceil(F.col("weight") / task_weight)
    id_hash = F.xxhash64("id", F.lit(depth))
    sample = top_per_group(members, ["region"], [id_hash, F.col("id")], NUM_PIVOTS)
    sample = sample.withColumn("slice", F.explode(F.sequence(F.lit(0), num_slices - 1)))
    sliced = members.withColumn("slice", F.pmod(id_hash, num_slices))
    sliced, sample = (
        _realias_columns(side).groupBy("region", "slice") for side in (sliced, sample)
    )
    cells = sliced.cogroup(sample).applyInPandas(
        assign_cells, f"{_CELLS_SCHEMA}, before long"
    )
    return cells.withColumn("region", F.xxhash64("region", "cell"))


def _join_in_tiles(
    members: DataFrame,
    space: JaccardSpace,
    task_weight: int,
    materializer: Materializer,
) -> DataFrame:
    """Compare all tile pairs in a region, skipping pairs whose sets are all known to be connected.

    A tile is replicated once per pair. Pairs run in batches, and each batch's replicas are released
    before the next starts, so disk usage scales with the number of sets rather than pairs.
    """

    def compare_tiles(sets: pd.DataFrame) -> pd.DataFrame:
        return _links_to_pandas(
            space.compare(*(tile for _, tile in sets.groupby("tile")))
        )

    weighted = members.select("region", *_SET_COLUMNS, _set_weight().alias("own"))
    cumulative = with_running_total(
        weighted, "end", "own", ["label", "id"], per=["region"]
    )
    tiled = materializer(
        cumulative.select(
            "region", *_SET_COLUMNS, F.floor(F.col("end") / task_weight).alias("tile")
        )
    )

    common_label = F.when(F.min("label") == F.max("label"), F.min("label"))
    tiles = tiled.groupBy("region", "tile").agg(common_label.alias("only"))
    tile_pairs = tiles.join(tiles.toDF("region", "partner", "its_only"), "region")
    tile_pairs = tile_pairs.where(
        F.coalesce(F.col("only") != F.col("its_only"), F.lit(True))
    )
    tile_pairs = materializer(tile_pairs.select("region", "tile", "partner"))

    pair_key = ["region", F.least("tile", "partner"), F.greatest("tile", "partner")]
    num_batches = tile_pairs.count() // max(tiles.count(), _TILES_PER_WAVE) + 1
    links = []
    for batch_id in range(num_batches):
        batch_pairs = tile_pairs.where(
            F.pmod(F.xxhash64(*pair_key), F.lit(num_batches)) == batch_id
        )
        joined = tiled.join(batch_pairs, ["region", "tile"])
        links.append(
            materializer(
                joined.groupBy(*pair_key).applyInPandas(compare_tiles, _LINKS_SCHEMA)
            )
        )
    return reduce(DataFrame.union, links)


def _realias_columns(rows: DataFrame) -> DataFrame:
    """Re-alias every column, since the two sides of a cogroup must not share column references."""
    return rows.select(*(F.col(name).alias(name) for name in rows.columns))


def _links_to_pandas(links: Links) -> pd.DataFrame:
    return pd.DataFrame({"a": links[0], "b": links[1]})
