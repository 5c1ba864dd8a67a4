"""Mix a corpus's sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order.  A document's
virtual finish time is the number of words its source has sent once the
document is through, divided by the source's target.  Serving all queues in
order of finish time until the word budget is spent gives each source its
share; a source whose target exceeds its size goes through its queue again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shoplane.llm.storage import saved

WORD = r"[^\x20\x09-\x0D]+"
# Finish times are summed in slots of this width before the exact cut.
SLOTS = 8192


def word_count(text: Column) -> Column:
    """Words of a text, where only the six ASCII blanks separate words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """Words wanted of each source: ``source, source_size, target``.

    Sources in code-point order (null last) take the weights in turn.  No
    target exceeds ``max_repeats`` times the source's size; what that leaves
    over is shared among the others by weight.  All targets therefore follow
    one level, ``target = min(cap, level * weight)``.  Going through the
    sources by cap per weight, the level found by capping all earlier ones
    rises up to the right one and falls after it.
    """
    in_order = W.orderBy(F.col("source").asc_nulls_last())
    by_room = W.orderBy("room", F.col("source").asc_nulls_last())
    turn = (F.row_number().over(in_order) - 1) % len(weights) + 1
    capped = F.coalesce(F.sum("cap").over(by_room.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_room.rowsBetween(0, W.unboundedFollowing))
    return (
        sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int")))
        .withColumn("cap", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("room", F.col("cap") / F.col("weight"))
        .withColumn("level", (F.sum("source_size").over(W.partitionBy()) - capped) / open_weight)
        .withColumn("target", F.least("cap", F.max("level").over(W.partitionBy()) * F.col("weight")))
        .select("source", "source_size", "target")
    )


def _finish_times(sized: DataFrame, targets: DataFrame, max_repeats: int) -> DataFrame:
    """Each document with the finish times of its first, second, ... copy.

    A source's running word count comes from two levels, blocks of the
    shuffled order and rows of a block, so no source is sorted in one task.
    """
    stretch = W.partitionBy("source").orderBy("block").rowsBetween(W.unboundedPreceding, -1)
    blocks = (
        sized.groupBy("source", "block")
        .agg(F.sum("size").alias("words"))
        .select(
            F.col("source").alias("of_source"),
            F.col("block").alias("of_block"),
            F.coalesce(F.sum("words").over(stretch), F.lit(0)).alias("before"),
        )
        .join(targets, F.col("of_source").eqNullSafe(F.col("source")))
        .drop("source")
    )
    in_block = W.partitionBy("source", "block").orderBy("place", "doc_id").rowsBetween(W.unboundedPreceding, 0)
    sent = F.col("before") + F.col("through")
    copies = [
        F.try_divide((sent + F.lit(n) * F.col("source_size")).cast("double"), F.col("target"))
        for n in range(max_repeats)
    ]
    return (
        sized.withColumn("through", F.sum("size").over(in_block))
        .join(blocks, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("block") == F.col("of_block")))
        .select("doc_id", "size", "source_size", "target", F.array(*copies).alias("finish"))
    )


def _last_finish(timed: DataFrame, budget: int) -> float:
    """The latest finish time at which the copies served so far fit the budget."""
    copies = timed.where("size > 0").select("size", F.explode("finish").alias("finish")).where("finish IS NOT NULL")
    slot = F.least(F.floor(F.col("finish") * SLOTS), F.lit(4 * SLOTS))
    copies = copies.withColumn("slot", slot)
    served = W.orderBy("slot").rowsBetween(W.unboundedPreceding, 0)
    over = (
        copies.groupBy("slot")
        .agg(F.sum("size").alias("words"), F.max("finish").alias("latest"))
        .select(
            "slot",
            (F.sum("words").over(served) - F.col("words")).alias("before"),
            F.sum("words").over(served).alias("served"),
            F.lag("latest").over(W.orderBy("slot")).alias("previous"),
        )
        .where(F.col("served") > budget)
        .orderBy("slot")
        .first()
    )
    if over is None:
        return float("inf")
    within = (
        copies.where(F.col("slot") == over["slot"])
        .groupBy("finish")
        .agg(F.sum("size").alias("words"))
        .select("finish", F.sum("words").over(W.orderBy("finish")).alias("served"))
        .where(F.col("served") + over["before"] <= budget)
        .agg(F.max("finish"))
        .first()[0]
    )
    return next((t for t in (within, over["previous"]) if t is not None), -1.0)


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3) -> DataFrame:
    """Words that the mix takes of every document.

    Returns ``doc_id, size, source_size, target, taken``: the document's
    words, its source's words, the words wanted of that source, and the words
    taken of the document, repeats counted (0: left out).  The mix is as long
    as the corpus.  Null and blank texts have size 0 and nothing to take; an
    empty table gives no rows; a null source is a source of its own.  The
    order is a hash of ``doc_id``, so reruns agree.
    """
    place = F.xxhash64(F.col("doc_id"))
    sized = saved(
        docs.select(
            F.col("doc_id"),
            F.col("source"),
            word_count(F.col("text")).alias("size"),
            place.alias("place"),
            F.shiftright(place, 52).alias("block"),
        ),
        "mix-sizes",
    )
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    timed = saved(_finish_times(sized, source_targets(sizes, weights, max_repeats), max_repeats), "mix-times")
    budget = sized.agg(F.sum("size")).first()[0] or 0
    last = _last_finish(timed, budget)
    taken = F.size(F.filter("finish", lambda t: t <= F.lit(last))) * F.col("size")
    return timed.select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"))


def take_mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3) -> DataFrame:
    """The documents of the mix: those left out are gone, those taken twice stand there twice.

    Rows that share a ``doc_id`` are documents of their own: each stands there as
    often as the mix takes one of them with its number of words.  Rows without a
    ``doc_id`` are left out.
    """
    copies = F.when(F.col("size") > 0, F.col("taken") / F.nullif("size", F.lit(0))).otherwise(0).cast("int")
    mix = mix_sources(docs, weights, max_repeats).select("doc_id", "size", copies.alias("copies"))
    due = mix.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("size", "copies"))).alias("due"))
    due = saved(due.select(F.col("doc_id").alias("due_id"), F.col("due.copies").alias("copies")), "mix")
    # Numbering sorts the documents as the join needs them, so they are shuffled and sorted once.
    nth = F.row_number().over(W.partitionBy("id").orderBy("size"))
    numbered = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("id"), word_count(F.col("text")).alias("size"))
    joined = numbered.withColumn("nth", nth).join(due.hint("merge"), F.col("id") == F.col("due_id"))
    return joined.select(F.inline(F.array_repeat("doc", F.get("copies", F.col("nth") - 1))))
