"""Mixing sources to target weights by weighted fair queueing (Demers et al., SIGCOMM 1989).

Each source is a queue of its shuffled documents. A document finishes at the virtual time at which
its source, served at the rate of its target, would have sent it. In the order of those times every
stretch of the mix holds the sources in their target proportions. Only built-in functions run, and
the number of sources is as unbounded as that of documents.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botwatch.operators.joins import salted_join
from botwatch.operators.ordering import with_rank, with_running_total
from botwatch.storage.folders import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


class MixResult(NamedTuple):
    """The outcome of mixing.

    `sequence` has a row for each time a document is taken: `doc_id`, `source`, `size`, `epoch` from
    0, the virtual `finish` time and `start`, the number of words before it in the mix. `documents`
    has a row for each document: `doc_id`, `size`, its source's `source_size` and `target`, the
    words `taken` from it, its number of `copies` and its `source`.
    """

    sequence: DataFrame
    documents: DataFrame


def document_sizes(docs: DataFrame) -> DataFrame:
    """Each document's `doc_id`, `source` and `size` in words between ASCII white space.

    A null text has size 0. Rows without an id are left out, and of rows that share an id the
    largest counts.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(_WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    sized = docs.filter(F.col("doc_id").isNotNull()).select(
        "doc_id", size.alias("size"), "source"
    )
    largest = sized.groupBy("doc_id").agg(
        F.max(F.struct("size", "source")).alias("largest")
    )
    return materialize(largest.select("doc_id", "largest.*"), "sizes")


def assign_cyclic_weights(sizes: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Deal the weights of a cycle to the sources in code point order, with the null source last."""
    ranked = with_rank(sizes.select("source").distinct(), [F.asc_nulls_last("source")])
    turn = ((F.col("rank_no") - 1) % len(cycle)).cast("int")
    return ranked.select(
        "source", F.lit([float(w) for w in cycle])[turn].alias("weight")
    )


def mix_sources(
    sizes: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> MixResult:
    """Mix the documents of `document_sizes` by a table with each `source` and its `weight`.

    The sources share a budget of `budget_share` times all words. None is read more than
    `max_epochs` times; what it cannot supply is shared among the others by weight. The mix ends
    with the last document that fits the budget. Null is a source like any other. A source without
    a positive weight and a document without words are never taken. Ties are broken by hash and
    then by id, so the same seed always gives the same mix.
    """
    budget = budget_share * (sizes.agg(F.sum("size")).first()[0] or 0)
    # Structs are equal even where their field is null, which lets the null source join.
    sizes, weights = (
        table.withColumn("queue", F.struct("source")) for table in (sizes, weights)
    )
    targets = materialize(
        _allocate_source_targets(sizes, weights, budget, max_epochs), "targets"
    )
    docs = salted_join(sizes, targets, "queue", "n_docs", by=["doc_id"])
    docs = materialize(docs.drop("queue", "n_docs"), "targeted")

    queued = _with_finish_times(docs, max_epochs, seed)
    served = with_running_total(
        queued, "end", "size", ["finish", "draw", "doc_id", "epoch"]
    )
    start = (F.col("end") - F.col("size")).alias("start")
    sequence = served.filter(F.col("end") <= budget)
    sequence = sequence.select("doc_id", "source", "size", "epoch", "finish", start)

    counts = sequence.groupBy("doc_id").agg(F.count("*").alias("copies"))
    counted = docs.join(counts, "doc_id", "left").fillna(0, ["copies"])
    taken = (F.col("copies") * F.col("size")).alias("taken")
    documents = counted.select(
        "doc_id", "size", "source_size", "target", taken, "copies", "source"
    )
    return MixResult(sequence, documents)


def _allocate_source_targets(
    sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Water-filling: each source gets a common level times its weight, or all it can supply.

    Sources run dry in the order of supply per weight. Assuming that just the first few are dry
    gives a lower bound on the level, and the right assumption gives the greatest of those bounds.
    """
    sources = sizes.groupBy("queue").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n_docs")
    )
    weights = weights.filter(F.col("weight") > 0).groupBy("queue")
    weights = weights.agg(F.max("weight").cast("double").alias("weight"))
    sources = sources.join(weights, "queue", "left").fillna(0.0, ["weight"])
    sources = sources.withColumn("supply", max_epochs * F.col("source_size"))
    sources = materialize(sources, "sources")

    active = sources.filter(F.col("weight") > 0)
    order = ["reach", "queue"]
    ordered = active.withColumn("reach", F.col("supply") / F.col("weight"))
    ordered = with_running_total(ordered, "supplied", "supply", order)
    ordered = with_running_total(
        ordered, "weight_left", "weight", [F.desc(key) for key in order]
    )
    budget_left = budget - (F.col("supplied") - F.col("supply"))
    level = ordered.agg(F.max(budget_left / F.col("weight_left"))).first()[0] or 0.0

    target = F.least(F.col("supply").cast("double"), level * F.col("weight"))
    return sources.select("queue", "n_docs", "source_size", target.alias("target"))


def _with_finish_times(docs: DataFrame, max_epochs: int, seed: int) -> DataFrame:
    """Queue each source for as many epochs as its target reaches into, each shuffled anew."""
    last_epoch = F.least(
        F.floor(F.col("target") / F.col("source_size")), F.lit(max_epochs - 1)
    )
    copies = docs.filter((F.col("size") > 0) & (F.col("target") > 0))
    copies = copies.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), last_epoch.cast("int")))
    )
    copies = copies.withColumn("draw", F.xxhash64(F.lit(seed), "epoch", "doc_id"))
    queued = with_running_total(
        copies, "sent", "size", ["epoch", "draw", "doc_id"], per=["source"]
    )
    finish = (F.col("sent") / F.col("target")).alias("finish")
    return queued.select("doc_id", "source", "size", "epoch", "draw", finish)
