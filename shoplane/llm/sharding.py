"""Split a corpus into shards of near-equal bytes without parting equal texts.

Equal texts form atomic groups, ordered by the digest of their text.  The
smallest capacity at which the ordered groups fit the shards is found by
binary search, each try filling the shards greedily from the left, and the
order is cut there.
"""

from __future__ import annotations

from bisect import bisect_right

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shoplane.llm.storage import saved


def text_digest(text: Column) -> Column:
    """128 bits of the text's SHA-256 in hex; null counts as the empty text."""
    return F.substring(F.sha2(F.coalesce(text, F.lit("")), 256), 1, 32)


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of the text, plus one for its separator."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


class _GroupEnds:
    """Where the ordered groups end, in bytes from the start of the corpus.

    The driver holds cells, each the groups that share a digest prefix, with
    the first and last end in the cell.  Only a cell that a cut may fall into
    is split further, so a few thousand cells stand for any number of groups.
    """

    START, STEP = 3, 2  # hex digits of the first cells, and of each split

    def __init__(self, groups: DataFrame):
        self.groups = groups
        self.cells = self._read(F.lit(True), self.START)
        self.total = self.cells[-1][1] if self.cells else 0

    def _read(self, which: Column, depth: int) -> list[tuple[int, int, int, str]]:
        rows = (
            self.groups.where(which)
            .groupBy(F.substring("digest", 1, depth).alias("prefix"))
            .agg(F.min("end").alias("first"), F.max("end").alias("last"), F.count(F.lit(1)).alias("n"))
            .collect()
        )
        return sorted((r["first"], r["last"], r["n"], r["prefix"]) for r in rows)

    def _split(self, prefixes: set[str]) -> None:
        kept = [c for c in self.cells if c[3] not in prefixes]
        for depth in {len(p) for p in prefixes}:
            own = [p for p in prefixes if len(p) == depth]
            kept += self._read(F.substring("digest", 1, depth).isin(own), depth + self.STEP)
        self.cells = sorted(kept)

    def _before(self, at: int) -> tuple[int, int, str | None]:
        """The last end up to ``at`` lies between the first two values; the cell to split if they differ."""
        i = bisect_right(self.cells, at, key=lambda c: c[0]) - 1
        if i < 0:
            return 0, 0, None
        first, last, n, prefix = self.cells[i]
        if last <= at:
            return last, last, None
        return (first, first, None) if n <= 2 else (first, at, prefix)

    def last_end(self, at: int) -> int:
        while True:
            low, _, cell = self._before(at)
            if cell is None:
                return low
            self._split({cell})

    def fits(self, start: int, shards: int, capacity: int) -> bool:
        """Whether the groups after ``start`` fill at most ``shards`` shards."""
        while True:
            unsure: set[str] = set()
            reached = []
            for bound in (0, 1):
                at = start
                for _ in range(shards):
                    found = self._before(at + capacity)
                    unsure |= {found[2]} - {None}
                    at = found[bound]
                reached.append(at)
            if reached[0] >= self.total:
                return True
            if reached[1] < self.total:
                return False
            self._split(unsure)


def shard_cuts(groups: DataFrame, shards: int) -> list[int]:
    """Ends of all shards but the last, none larger than the smallest feasible capacity.

    ``groups`` has ``digest``, ``bytes`` and ``end``, the running total in
    digest order.  Within the capacity each cut goes as near as it can to an
    even share of what is left, so one huge group leaves no shard needlessly empty.
    """
    ends = _GroupEnds(groups)
    largest = groups.agg(F.max("bytes")).first()[0] or 0
    even = -(-ends.total // shards)
    low, high = max(largest, even), max(largest, even) + largest
    while low < high:
        middle = (low + high) // 2
        if ends.fits(0, shards, middle):
            high = middle
        else:
            low = middle + 1
    cuts, at = [], 0
    for left in range(shards, 1, -1):
        cut = ends.last_end(at - (at - ends.total) // left)
        if cut == at or not ends.fits(cut, left - 1, low):
            cut = ends.last_end(at + low)
        cuts.append(cut)
        at = cut
    return cuts


def text_groups(rows: DataFrame) -> DataFrame:
    """Groups of equal digest with their bytes and the running total in digest order."""
    groups = rows.groupBy("digest").agg(F.sum("size").alias("bytes"))
    groups = groups.withColumn("block", F.substring("digest", 1, _GroupEnds.START))
    before = W.orderBy("block").rowsBetween(W.unboundedPreceding, -1)
    blocks = (
        groups.groupBy("block")
        .agg(F.sum("bytes").alias("total"))
        .select("block", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before"))
    )
    running = F.sum("bytes").over(W.partitionBy("block").orderBy("digest"))
    return groups.withColumn("running", running).join(blocks, "block").select(
        "digest", "bytes", (F.col("before") + F.col("running")).alias("end")
    )


def shard_of(digest: Column, rows: DataFrame, shards: int) -> Column:
    """The shard of a document as an expression of its digest.

    ``rows`` holds ``digest`` and ``size`` of every document.  Cuts are digests, so
    documents need no join to find their shard.
    """
    groups = saved(text_groups(rows), "shard-groups")
    cuts = shard_cuts(groups, shards)
    last = {r["end"]: r["digest"] for r in groups.where(F.col("end").isin(cuts)).select("end", "digest").collect()}
    passed = [F.when(digest > F.lit(last.get(cut, "")), 1).otherwise(0) for cut in cuts]
    return sum(passed, F.lit(0)).cast("int")


def add_shard(docs: DataFrame, shards: int = 8) -> DataFrame:
    """``docs`` with a column ``shard`` (replaced if there is one); texts are not shuffled."""
    digest = text_digest(F.col("text"))
    rows = saved(docs.select(digest.alias("digest"), text_bytes(F.col("text")).alias("size")), "shard-sizes")
    return docs.withColumn("shard", shard_of(digest, rows, shards))


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Every document's shard and its place there.

    Returns ``doc_id, size, text_crc32, law, shard, slot, grown_shard``.
    Shards are 0 to ``shards - 1`` with near-equal bytes; equal texts share a
    shard, and null counts as the empty text (size 1).  Slots run from 0
    without gaps, in a hashed order.  ``grown_shard`` is null: under the law
    ``bytes`` a further shard moves the cuts.  An empty table gives no rows.
    """
    place = F.xxhash64(F.col("doc_id"))
    rows = saved(
        docs.select(
            "doc_id",
            text_bytes(F.col("text")).alias("size"),
            F.crc32(F.coalesce(F.col("text"), F.lit(""))).alias("text_crc32"),
            text_digest(F.col("text")).alias("digest"),
            place.alias("place"),
            F.shiftright(place, 52).alias("block"),
        ),
        "shard-rows",
    )
    placed = rows.withColumn("shard", shard_of(F.col("digest"), rows, shards))
    before = W.partitionBy("shard").orderBy("block").rowsBetween(W.unboundedPreceding, -1)
    blocks = (
        placed.groupBy("shard", "block")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("shard", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    )
    rank = F.row_number().over(W.partitionBy("shard", "block").orderBy("place", "doc_id")) - 1
    return (
        placed.withColumn("rank", rank)
        .join(blocks, ["shard", "block"])
        .select(
            "doc_id",
            "size",
            "text_crc32",
            F.lit("bytes").alias("law"),
            "shard",
            (F.col("before") + F.col("rank")).cast("long").alias("slot"),
            F.lit(None).cast("int").alias("grown_shard"),
        )
    )
