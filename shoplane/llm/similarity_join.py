"""Join documents that share most of their shingles, by PartEnum signatures.

Two similar sets differ in few shingles.  The domain of all shingles is cut into
partitions, so that at least one partition holds very few differences, and each
of those into cells.  Enumerating the subsets of cells that leave one cell out
gives one that holds no difference at all: there both sets have the same
signature.  How many differences there may be depends on the sizes, so sets are
signed by size band.  Documents with a signature in common are compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shoplane.llm.components import connected_components
from shoplane.llm.near_duplicates import shingle_sets
from shoplane.llm.similar_sets import similar_links
from shoplane.llm.slices import int_lists, list_values
from shoplane.llm.storage import saved
from shoplane.llm.words import mix, text_blocks, text_bytes

# Cells of a partition; signatures leave one of them out, so a partition may hold one difference.
CELLS = 3
# Shingles that one task looks up, about.
GROUP_SHINGLES = 2_000_000
# Bytes of text that a worker cuts into shingles before it hands them on.
PIECE_BYTES = 8 << 20
# The same where they are signed: a set has several times as many signatures as shingles.
SIGNED_BYTES = 2 << 20
LONGEST = 1 << 40


def size_bands(percent: int) -> np.ndarray:
    """The least size of every band; a set's partners are in its own band or the next to it."""
    least = [1]
    while least[-1] < LONGEST:
        least.append(max(least[-1], least[-1] * 10_000 // percent**2) + 1)
    return np.array(least)


def signatures(shingles: np.ndarray, percent: int, bands: np.ndarray) -> np.ndarray:
    """Signatures of a set; any set at least so similar, but not equal, has one of them too.

    A set is signed for its own band, and for the next one if that has possible
    partners.  Empty cells have no signature.  If so many are empty that a partner might
    be missed, the domain is cut anew; the partner is in that case too, or has
    all the signatures that are needed.
    """
    own = int(np.searchsorted(bands, len(shingles), "right"))
    found = [np.zeros(0, np.uint64)]
    for band in (own, own + 1):
        differences = 2 * (bands[band] - 1) * (100 - percent) // (100 + percent)
        if differences == 0 or (band > own and 100 * len(shingles) < percent * bands[own]):
            continue
        spoilt = int(differences) // 2
        parts = spoilt + 2 + spoilt // 6
        for cut in range(64):
            drawn = mix(shingles + np.uint64((cut * 64 + band) * 2 + 1))
            cell = (drawn % np.uint64(parts * CELLS)).astype(np.int64)
            held = np.bincount(cell, minlength=parts * CELLS).reshape(parts, CELLS)
            order = np.argsort(cell, kind="stable")
            sums = np.zeros(parts * CELLS, np.uint64)
            used = np.flatnonzero(held.ravel())
            sums[used] = np.add.reduceat(mix(drawn[order]), (np.cumsum(held.ravel()) - held.ravel())[used])
            sums = sums.reshape(parts, CELLS)
            left = mix(sums.sum(axis=1, dtype=np.uint64)[:, None] - sums + np.arange(parts * CELLS, dtype=np.uint64).reshape(parts, CELLS))
            found.append(mix(left[held.sum(axis=1)[:, None] > held] + np.uint64(cut * 64 + band)))
            if ((held > 0).sum(axis=1) > 1).sum() > spoilt:
                break
    return np.unique(np.concatenate(found))


def _mark(shingles: np.ndarray) -> tuple[int, int]:
    """128 bits that name a set."""
    return np.bitwise_xor.reduce(mix(shingles)), np.sum(mix(shingles + np.uint64(1)), dtype=np.uint64)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(len(s), *_mark(s)) for s in shingle_sets(batch["text"])]
        sizes, a, b = np.array(rows, np.uint64).reshape(-1, 3).T.copy().view(np.int64)
        yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, (sizes, a, b))], ["doc_id", "n_shingles", "mark_a", "mark_b"])


def _in_pieces(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The same rows with about ``size`` bytes of text at a time, to bound a worker's memory."""
    for batch in batches:
        for first, last in text_blocks(text_bytes(batch["text"])[1], size):
            yield batch.slice(first, last - first)


def _deal_half(groups: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Half of the shingles' domain, dealt into groups, each shingle with the mark of its set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _in_pieces(batches, PIECE_BYTES):
            sets = {_mark(s)[0]: s for s in shingle_sets(batch["text"]) if len(s)}
            if not sets:
                continue
            marks = np.fromiter(sets, np.uint64, len(sets))
            shingles = np.concatenate(list(sets.values()))
            owner = np.repeat(np.arange(len(sets), dtype=np.int32), [len(s) for s in sets.values()])
            half = shingles >> np.uint64(63) == 0
            shingles, owner = shingles[half], owner[half]
            value = ((shingles >> np.uint64(32)) % np.uint64(groups) << np.uint64(32)) + shingles.astype(np.uint32)
            order = np.argsort(value, kind="stable")
            value, owner = value[order], owner[order]
            # Two sets are enough to show that a shingle is shared, however many have it.
            new = np.append(True, value[1:] != value[:-1])
            ends = new | np.append(new[1:], True)
            value, owner = value[ends], owner[ends]
            used, begins = np.unique(value >> np.uint64(32), return_index=True)
            homes, values, holders = used.astype(np.int64), np.split(value.astype(np.uint32), begins[1:]), np.split(marks[owner], begins[1:])
            columns = [pa.array(homes), *(pa.array([v.tobytes() for v in part], pa.binary()) for part in (values, holders))]
            yield pa.RecordBatch.from_arrays(columns, ["home", "shingles", "marks"])

    return run


def _count_own(groups: int) -> Callable[[pa.Table], pa.Table]:
    """For every set of a group, how many of the shingles no other set has; lists of sets, dealt anew by mark."""

    def run(rows: pa.Table) -> pa.Table:
        shingles, marks = (np.frombuffer(b"".join(rows[c].to_pylist()), kind) for c, kind in (("shingles", np.uint32), ("marks", np.uint64)))
        order = np.argsort(shingles, kind="stable")
        shingles, marks = shingles[order], marks[order]
        begins = np.flatnonzero(np.append(True, shingles[1:] != shingles[:-1]))
        own = np.minimum.reduceat(marks, begins) == np.maximum.reduceat(marks, begins)
        mark, n = np.unique(marks[begins[own]], return_counts=True)
        home = (mark % np.uint64(groups)).astype(np.int64)
        order = np.argsort(home, kind="stable")
        used, begins = np.unique(home[order], return_index=True)
        lists = (int_lists(np.split(values[order], begins[1:]) if len(used) else []) for values in (mark, n))
        return pa.table([pa.array(used), *lists], ["home", "marks", "counts"])

    return run


def _add_up(rows: pa.Table) -> pa.Table:
    mark, place = np.unique(list_values(rows["marks"]), return_inverse=True)
    n = np.bincount(place, list_values(rows["counts"], np.int64), len(mark)).astype(np.int64)
    return pa.table({"mark_a": pa.array(mark.view(np.int64)), "n_own": pa.array(n)})


def _sign(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows ``signature, a, b``: documents of a batch that share one are linked to the first of them."""
    bands = size_bands(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _in_pieces(batches, SIGNED_BYTES):
            ids = batch["doc_id"].to_numpy()
            signed = [signatures(s, percent, bands) for s in shingle_sets(batch["text"])]
            a, signature = np.repeat(ids, [len(s) for s in signed]), np.concatenate(signed)
            if not len(a):
                continue
            order = np.lexsort((a, signature))
            a, signature = a[order], signature[order]
            new = np.append(True, signature[1:] != signature[:-1])
            b = a[new][np.cumsum(new) - 1]
            near = np.unique(np.stack([a[~new], b[~new]]), axis=1)
            # Links inside the batch need no partner, so each has a signature of its own.
            alone = mix(mix(near[0].view(np.uint64)) + near[1].view(np.uint64))
            columns = [np.concatenate(c) for c in ((signature[new], alone), (a[new], near[0]), (b[new], near[1]))]
            yield pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in columns], ["signature", "a", "b"])

    return run


def join_similar(docs: DataFrame, percent: int = 80) -> DataFrame:
    """The class of every document when similar documents are linked.

    Two documents are linked if the five-word shingles they share are at least
    ``percent`` per cent of those that either has; a class is what chains of links
    join.  Returns ``doc_id, n_shingles, component_id``: the size of the document's
    set and the least ``doc_id`` of its class.  A to Z count as lower case; a text
    with fewer words than a shingle has them all as its one shingle.  Null texts
    and texts without a word have none and are alone.  Equal sets are compared once.
    An empty table gives no rows.

    A document that alone has too many of its shingles can have no partner.  Those are
    left out first, judged by one half of all shingles, which can only spare some.
    Tables with a row for each document are joined by merging: compressed they can look
    small enough to be broadcast, and would then be held by the driver.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    marks = ["n_shingles", "mark_a", "mark_b"]
    measured = saved(texts.mapInArrow(_measure, "doc_id long, n_shingles long, mark_a long, mark_b long"), "measured-sets")
    groups = (measured.agg(F.sum("n_shingles")).first()[0] or 0) // (2 * GROUP_SHINGLES) + 1
    own = (
        texts.mapInArrow(_deal_half(groups), "home long, shingles binary, marks binary")
        .groupBy("home")
        .applyInArrow(_count_own(groups), "home long, marks array<long>, counts array<long>")
        .groupBy("home")
        .applyInArrow(_add_up, "mark_a long, n_own long")
    )
    firsts = saved(measured.where("n_shingles > 0").groupBy(*marks).agg(F.min("doc_id").alias("first")), "different-sets")
    sociable = saved(
        firsts.join(own.hint("merge"), "mark_a", "left")
        .where(F.coalesce("n_own", F.lit(0)) * 100 <= F.col("n_shingles") * (100 - percent))
        .select(F.col("first").alias("doc_id"), "n_shingles"),
        "sociable-sets",
    )
    candidates = saved(texts.join(sociable.select("doc_id").hint("merge"), "doc_id"), "sociable-texts")
    signed = candidates.mapInArrow(_sign(percent), "signature long, a long, b long")
    edges = signed.select("a", F.min("b").over(W.partitionBy("signature")).alias("b")).where("a != b")
    grouped = connected_components(edges)
    grouped = grouped.union(grouped.select("component", "component").distinct()).toDF("doc_id", "candidate")
    grouped = saved(grouped.join(sociable.hint("merge"), "doc_id"), "signature-groups")
    classes = connected_components(similar_links(candidates, grouped, percent))
    named = firsts.join(classes.hint("merge"), F.col("first") == F.col("node"), "left").select(*marks, F.coalesce("component", "first").alias("component_id"))
    return measured.join(named.hint("merge"), marks, "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
