"""Render logged conversations for training, without the snapshots they outgrew.

A chat service logs a conversation again after every few turns, so short
snapshots are prefixes of longer ones.  Rolling hashes of the turns identify
every prefix; an anti-join keeps the conversations that no longer one starts with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shoplane.llm.storage import saved


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """Turns with their position ``n`` and the hashes ``a, b`` of all turns up to there.

    Exact repeats of a turn's row count once.  Turns are ordered by ``turn``
    (null first), then role and text.  Each turn is hashed with its position
    and the hashes are combined by exclusive or, so a prefix's hash rolls on.
    """
    order = W.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = order.rowsBetween(W.unboundedPreceding, 0)
    turn = F.struct("n", "role", F.coalesce("text", F.lit("")).alias("text"))
    return (
        turns.select("conv_id", "turn", "role", "text")
        .distinct()
        .withColumn("n", F.row_number().over(order))
        .withColumn("a", F.bit_xor(F.xxhash64(turn)).over(so_far))
        .withColumn("b", F.bit_xor(F.xxhash64(F.lit("second"), turn)).over(so_far))
    )


def format_chats(turns: DataFrame, start: str = "<|im_start|>", end: str = "<|im_end|>") -> DataFrame:
    """One training text per maximal conversation.

    Returns ``conv_id, n_turns, n_logged, text``.  A conversation equal to the
    beginning of a longer one is left out; of equal conversations the smallest
    ``conv_id`` stays, and ``n_logged`` counts them.  A turn is rendered as
    start mark, role, newline, text, end mark, newline; a null role becomes
    ``unknown`` and a null text an empty one.  Rows without a ``conv_id`` belong
    to no conversation and are ignored; an empty table gives no rows.
    """
    prefixes = saved(turn_prefixes(turns.where("conv_id IS NOT NULL")), "chat-prefixes")
    whole = (
        prefixes.groupBy("conv_id")
        .agg(F.max(F.struct("n", "a", "b")).alias("last"))
        .groupBy("last")
        .agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_logged"))
        .select("conv_id", "n_logged", "last.*")
    )
    last = prefixes.groupBy("conv_id").agg(F.max("n").alias("last_n"))
    outgrown = prefixes.join(last, "conv_id").where("n < last_n").select("n", "a", "b").distinct()
    kept = whole.join(outgrown, ["n", "a", "b"], "left_anti").select("conv_id", "n_logged")
    said = F.concat(
        F.lit(start), F.coalesce("role", F.lit("unknown")), F.lit("\n"), F.coalesce("text", F.lit("")), F.lit(f"{end}\n")
    )
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("n", said.alias("said")))), lambda t: t["said"])
    return (
        prefixes.join(kept, "conv_id")
        .groupBy("conv_id", "n_logged")
        .agg(F.count(F.lit(1)).alias("n_turns"), F.array_join(in_order, "").alias("text"))
        .select("conv_id", "n_turns", "n_logged", "text")
    )
