"""Exact set-similarity join (Jaccard >= 0.5) and connected components of the similar pairs.

Sets are rows of `id` and `items`. Each set gets signatures such that two similar sets are
guaranteed to share one, and only sets with a common signature are compared.

Signatures rely on prefix filtering and the pigeonhole principle (Bayardo, Ma and Srikant, WWW 2007;
Wang et al., SIGMOD 2016). With items sorted by ascending frequency, two sets that share `o` items
have their first `l` shared items within the first `size - o + l` of each. If items are hashed into
`m` classes, then among `(k - 1) * m + 1` shared items at least `k` fall in the same class. A
signature is `k` prefix items from one class. With `k = 1` there are few signatures, but collisions
increase as the number of sets grows over a fixed universe of items. Longer signatures produce more
rows but are far less likely to collide by chance.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botwatch.functions.bits import bit_mask
from botwatch.operators.components import connected_components, relabel
from botwatch.operators.joins import salted_join
from botwatch.storage.folders import materialize

SIGNATURE_ITEMS = 3

# Sets that share a signature are compared in square tiles with about this many sets per side.
_TILE_SIZE = 256


def build_frequency_ordered_sets(members: DataFrame) -> DataFrame:
    """Collect rows of `id` and `item` into sets, with items in ascending global frequency order."""
    members = materialize(
        members.select("id", "item").dropna().distinct(), "set-members"
    )
    frequencies = members.groupBy("item").count()
    sorted_items = F.sort_array(F.collect_list(F.struct("count", "item")))["item"]
    with_frequency = salted_join(members, frequencies, "item", "count", by=["id"])
    return materialize(
        with_frequency.groupBy("id").agg(sorted_items.alias("items")), "sets"
    )


def find_similar_pairs(
    sets: DataFrame, signature_length: int = SIGNATURE_ITEMS
) -> DataFrame:
    """Return all similar pairs as `a`, `b`, `shared` and `jaccard`, with `a` < `b`.

    Expects the output of `build_frequency_ordered_sets`. Identical sets are deduplicated before
    comparison, and the resulting pairs are then expanded to the duplicates.
    """
    unique_sets, id_mapping = _deduplicate_sets(sets)
    buckets = _buckets(unique_sets, signature_length)
    candidates = (
        _candidates(buckets, buckets).filter(F.col("a") < F.col("b")).select("a", "b")
    )
    pairs = _verify_candidates(
        candidates.union(unique_sets.select("id", "id")), unique_sets
    )
    for side in ("a", "b"):
        pairs = pairs.join(id_mapping.toDF(f"copy_{side}", side), side)
    pairs = pairs.filter(
        (F.col("a") != F.col("b")) | (F.col("copy_a") < F.col("copy_b"))
    )
    a = F.least("copy_a", "copy_b").alias("a")
    b = F.greatest("copy_a", "copy_b").alias("b")
    return pairs.select(a, b, "shared", "jaccard")


def find_similar_groups(
    sets: DataFrame, signature_length: int = SIGNATURE_ITEMS
) -> DataFrame:
    """Return each set's `id` and its connected `component` in the similarity graph.

    To avoid all-pairs comparison in large groups, identical sets are deduplicated and each set is
    first compared only with its buckets' leaders. Sets that remain outside a leader's component are
    then compared with the rest of that bucket, so the result is exact.
    """
    unique_sets, id_mapping = _deduplicate_sets(sets)
    buckets = _buckets(unique_sets, signature_length)
    leader_pairs = buckets.select("leader", "id").toDF("a", "b")
    labels = connected_components(_verify_candidates(leader_pairs, unique_sets))

    labelled = relabel(
        buckets.withColumn("component", F.col("id")), "component", labels
    )
    labelled = materialize(relabel(labelled, "leader", labels), "placed")
    unmatched = labelled.filter(F.col("component") != F.col("leader"))
    cross_component = F.col("left.component") != F.col("right.component")
    edges = _verify_candidates(
        _candidates(unmatched, labelled).filter(cross_component), unique_sets
    )
    merged_labels = connected_components(
        relabel(relabel(edges, "a", labels), "b", labels)
    )
    groups = relabel(id_mapping.toDF("id", "component"), "component", labels)
    return relabel(groups, "component", merged_labels)


def _deduplicate_sets(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct sets keyed by their minimum id, and an `id` to `original` id mapping."""
    distinct = sets.groupBy("items").agg(
        F.min("id").alias("original"), F.count("*").alias("copies")
    )
    distinct = materialize(distinct, "distinct-sets")
    mapping = salted_join(sets, distinct, "items", "copies", by=["id"]).select(
        "id", "original"
    )
    return distinct.select(F.col("original").alias("id"), "items"), materialize(
        mapping, "copies"
    )


def compute_signatures(sets: DataFrame, signature_length: int) -> DataFrame:
    """Return `id`, `size` and `signature` rows such that every similar pair shares a signature."""
    sets = sets.withColumn("size", F.size("items"))
    if signature_length == 1:
        prefix = _set_prefix(shared=F.ceil(F.col("size") / 2), wanted=F.lit(1))
        items = sets.select("id", "size", F.explode(prefix).alias("item"))
        return items.select("id", "size", F.xxhash64("item").alias("signature"))

    rows = _prefixes_by_class(sets, signature_length).withColumnRenamed(
        "scale", "signature"
    )
    for item_index in range(signature_length):
        needs_item = F.col("length") > item_index
        next_item = F.posexplode_outer(F.when(needs_item, F.col("items"))).alias(
            "place", "item"
        )
        rows = rows.select("*", next_item).filter(
            ~needs_item | F.col("item").isNotNull()
        )
        rows = rows.select(
            "id",
            "size",
            "length",
            F.xxhash64("signature", "item").alias("signature"),
            F.slice("items", F.col("place") + 2, F.array_size("items")).alias("items"),
        )
    return rows.select("id", "size", "signature")


def _set_prefix(shared: Column, wanted: Column) -> Column:
    """Return the prefix of a set that must contain the first `wanted` of any `shared` items."""
    return F.slice("items", 1, (F.col("size") - shared + wanted).cast("int"))


def _prefixes_by_class(sets: DataFrame, signature_length: int) -> DataFrame:
    """Group each set's prefix `items` by hash class, with the signature `length` its size allows.

    Both sets of a pair must use the same classes, so they are matched at the larger set's `scale`:
    its size rounded down to a power of two. For the smaller set that is its own scale or the next.
    """
    size, scale = F.col("size"), F.col("scale")
    base_scale = bit_mask(F.length(F.bin(size)) - 1)
    min_overlap = F.ceil(scale / 2)
    length = F.least(F.lit(signature_length), min_overlap)
    num_classes = F.greatest(
        F.floor((min_overlap - 1) / (signature_length - 1)), F.lit(1)
    )
    overlap = F.when(scale > size, F.ceil((size + scale) / 3)).otherwise(
        F.ceil(size / 2)
    )
    return (
        sets.withColumn("scale", F.explode(F.array(base_scale, 2 * base_scale)))
        .withColumn(
            "item",
            F.explode(_set_prefix(overlap, wanted=(length - 1) * num_classes + 1)),
        )
        .groupBy("id", size, scale, F.pmod(F.xxhash64("item"), num_classes))
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
        .select("id", size, scale, length.alias("length"), "items")
    )


def _buckets(sets: DataFrame, signature_length: int) -> DataFrame:
    """Return signatures shared by multiple sets, with the bucket's `members` count and `leader`.

    The leader is chosen by hash, so it most likely belongs to the bucket's largest cluster.
    """
    signatures = materialize(compute_signatures(sets, signature_length), "signatures")
    leader = F.min_by("id", F.xxhash64("id")).alias("leader")
    buckets = signatures.groupBy("signature").agg(F.count("*").alias("members"), leader)
    shared = buckets.filter(F.col("members") > 1)
    return materialize(
        salted_join(signatures, shared, "signature", "members", by=["id"]), "buckets"
    )


def _candidates(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join on signature and tile to get candidate pairs `a`, `b` that pass the size filter."""
    num_tiles = F.ceil(F.col("members") / _TILE_SIZE)

    def assign_tiles(
        rows: DataFrame, hashed_col: str, replicated_col: str
    ) -> DataFrame:
        hashed = rows.withColumn(hashed_col, F.pmod(F.xxhash64("id"), num_tiles))
        return hashed.withColumn(
            replicated_col, F.explode(F.sequence(F.lit(0), num_tiles - 1))
        )

    a_tiles = (
        assign_tiles(left, "tile_row", "tile_column")
        .withColumnRenamed("id", "a")
        .alias("left")
    )
    b_tiles = (
        assign_tiles(right, "tile_column", "tile_row")
        .withColumnRenamed("id", "b")
        .alias("right")
    )
    sizes = F.col("left.size"), F.col("right.size")
    pairs = a_tiles.join(
        b_tiles.hint("shuffle_hash"), ["signature", "tile_row", "tile_column"]
    )
    return pairs.filter(2 * F.least(*sizes) >= F.greatest(*sizes))


def _verify_candidates(candidates: DataFrame, sets: DataFrame) -> DataFrame:
    pairs = candidates.select("a", "b").distinct()
    for side in ("a", "b"):
        pairs = pairs.join(sets.toDF(side, f"items_{side}"), side)
    pair_sizes = pairs.select(
        "a",
        "b",
        F.size(F.array_intersect("items_a", "items_b")).cast("long").alias("shared"),
        (F.size("items_a") + F.size("items_b")).alias("together"),
    )
    overlap = F.col("shared")
    union_size = F.col("together") - overlap
    jaccard = (overlap / union_size).alias("jaccard")
    return pair_sizes.filter(2 * overlap >= union_size).select(
        "a", "b", overlap, jaccard
    )
