"""Find benchmark items that leaked into a corpus, by spaced-seed hashing.

A seed hashes the words that a fixed mask selects and ignores the others, so
a substituted word breaks only the seeds that select it.  Document seeds are
joined with benchmark seeds; every hit proposes one alignment of an item with
the document, and the item has leaked if enough of its words match there.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplane.llm.storage import saved

# Word positions that each mask compares.  In every text of 13 words or more of
# which a fifth are substituted, at least one mask still fits somewhere; items
# for which that is not sure get masks of their own.
MASKS = ((0, 2, 3, 4, 5), (0, 1, 3, 4, 5), (0, 1, 2, 3, 5))
# Benchmark seeds up to this number are broadcast (about 40 bytes each).
BROADCAST_SEEDS = 2_000_000
# Document words that are seeded together.
PIECE = 512


def breaking_changes(masks: Sequence[Sequence[int]], longest: int) -> np.ndarray:
    """The fewest substitutions after which no mask fits, for texts of 0 to ``longest`` words."""
    span = max(m[-1] for m in masks) + 1
    # The last words of a text as bits, the newest lowest; 1 is a substituted word or none.
    ends = np.arange(1 << span)
    fits = np.any([ends & sum(1 << (m[-1] - p) for p in m) == 0 for m in masks], axis=0)
    changes = np.where(ends == ends[-1], 0.0, np.inf)
    fewest = [0.0]
    for _ in range(longest):
        changes = np.minimum(changes[ends >> 1], changes[ends >> 1 | 1 << (span - 1)]) + (ends & 1)
        changes[fits] = np.inf
        fewest.append(changes.min())
    return np.array(fewest)


def own_masks(length: int, changes: int) -> list[tuple[int, tuple[int, ...]]]:
    """Masks for items of ``length`` words, each with the word it begins at.

    One of them fits whichever ``changes`` words are substituted: the item is
    cut into more parts than that, and any parts that can stay whole together
    have a mask.  Two parts make a mask more selective where few are needed.
    """
    parts = min(length, changes + (2 if changes < 2 else 1))
    ends = [length * i // parts for i in range(parts + 1)]
    found = []
    for whole in combinations(range(parts), parts - changes):
        words = [w for i in whole for w in range(ends[i], ends[i + 1])]
        found.append((words[0], tuple(w - words[0] for w in words)))
    return found


def word_hashes(text: Column) -> Column:
    """Hashes of a text's words: runs of letters and digits in lower case."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.transform(F.coalesce(words, F.array().cast("array<string>")), lambda w: F.xxhash64(w))


def _pieces(docs: DataFrame, reach: int) -> DataFrame:
    """Documents cut into pieces of ``PIECE`` words, each with ``reach`` words around it.

    ``at`` runs over the piece's own words, counted from ``offset`` in the
    document.  A row stays small however long its document is.
    """
    starts = F.when(F.size("words") > 0, F.sequence(F.lit(0), F.size("words") - 1, F.lit(PIECE)))
    pieces = (
        docs.select("doc_id", "words", F.size("words").alias("length"), F.explode(starts).alias("start"))
        .withColumn("offset", F.greatest(F.col("start") - reach, F.lit(0)))
        .withColumn("first", F.col("start") - F.col("offset"))
        .withColumn("own", F.least(F.lit(PIECE), F.col("length") - F.col("start")))
        .withColumn("words", F.slice("words", F.col("offset") + 1, F.lit(PIECE + 2 * reach)))
    )
    at = F.explode(F.sequence(F.col("first"), F.col("first") + F.col("own") - 1))
    return pieces.select("doc_id", "offset", "words", at.alias("at"))


def _seeds(places: DataFrame, masks: Sequence[Sequence[int]], used: Sequence[Column] | None = None) -> DataFrame:
    """``places`` (words and a position ``at``) with the ``seed`` of every mask that fits and is ``used`` there."""
    hashes = [
        F.when(
            (F.col("at") + m[-1] < F.size("words")) & (used[n] if used else F.lit(True)),
            F.xxhash64(F.lit(n), *[F.get("words", F.col("at") + p) for p in m]),
        )
        for n, m in enumerate(masks)
    ]
    return places.withColumn("seed", F.explode(F.array(*hashes))).where("seed IS NOT NULL")


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    min_share: float = 0.8,
    masks: Sequence[Sequence[int]] = MASKS,
) -> DataFrame:
    """Benchmark items found in documents, one row per document and item.

    Returns ``doc_id, item_id, doc_word, matched_words, item_words, share``
    for the best alignment: where the item starts in the document (in words),
    and how many of its words match there, at least ``min_share`` of them.
    Documents without a leak have no row.  Case and punctuation are ignored.
    Null and empty texts leak nothing.  Items of any length are found; one of
    a few words leaks wherever these stand, however common they are.  Repeated
    items each get their row.  The corpus is scanned once and its texts are not shuffled.
    """
    items = saved(
        benchmark.select("item_id", word_hashes(F.col("text")).alias("words")).distinct(), "benchmark-words"
    )
    places = items.where(F.size("words") > 0).withColumn("at", F.explode(F.sequence(F.lit(0), F.size("words") - 1)))
    lengths = [r[0] for r in items.select(F.size("words")).distinct().collect()]
    reach = max(lengths, default=0)
    fewest = breaking_changes(masks, reach)
    short, own = [], {}
    for length in filter(None, lengths):
        changes = length - next((m for m in range(1, length) if m >= min_share * length), length)
        if changes >= fewest[length]:
            short.append(length)
            for at, mask in own_masks(length, changes):
                own.setdefault(mask, []).append(length << 32 | at)
    place = F.shiftleft(F.size("words").cast("long"), 32) + F.col("at")
    used = [~F.size("words").isin(short)] * len(masks) + [place.isin(places_of) for places_of in own.values()]
    masks = [*masks, *own]
    seeds = _seeds(places, masks, used).select(
        "seed", "item_id", F.col("at").alias("item_at"), F.size("words").alias("item_words")
    )
    seeds = saved(seeds, "benchmark-seeds")
    if seeds.count() <= BROADCAST_SEEDS:
        seeds = F.broadcast(seeds)
    hashed = docs.select("doc_id", word_hashes(F.col("text")).alias("words"))
    # An item may start before its document does: ``missing`` words of it.
    start = F.col("at") - F.col("item_at")
    missing = F.greatest(-start, F.lit(0))
    there = F.slice("words", start + missing + 1, F.col("item_words") - missing)
    alignments = (
        _seeds(_pieces(hashed, reach), masks)
        .join(seeds, "seed")
        .select("doc_id", "item_id", (F.col("offset") + start).alias("doc_word"), missing.alias("missing"), there.alias("there"))
        .groupBy("doc_id", "item_id", "doc_word")
        .agg(F.min(F.struct("missing", "there")).alias("found"))
    )
    matched = F.aggregate(
        F.sequence(F.lit(0), F.size("words") - 1),
        F.lit(0),
        lambda n, i: n + F.when(F.get("words", i) == F.get("found.there", i - F.col("found.missing")), 1).otherwise(0),
    )
    found = (
        alignments.join(items, "item_id")
        .select("doc_id", "item_id", "doc_word", matched.alias("matched_words"), F.size("words").alias("item_words"))
        .where(F.col("matched_words") >= min_share * F.col("item_words"))
    )
    best = F.max_by(F.struct("doc_word", "matched_words", "item_words"), F.struct("matched_words", -F.col("doc_word")))
    return (
        found.groupBy("doc_id", "item_id")
        .agg(best.alias("best"))
        .select("doc_id", "item_id", "best.*", (F.col("best.matched_words") / F.col("best.item_words")).alias("share"))
    )


def drop_leaks(docs: DataFrame, benchmark: DataFrame, min_share: float = 0.8) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    leaks = saved(find_leaks(docs, benchmark, min_share).select("doc_id").distinct(), "leaks")
    return docs.join(leaks, "doc_id", "left_anti")
