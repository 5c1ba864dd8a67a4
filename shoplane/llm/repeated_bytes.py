"""Remove byte strings that an earlier document has, by suffix arrays of shards.

A window is a fixed number of bytes.  The least hash of the short grams inside
it is its key, so equal windows have equal keys, and neighbouring windows
mostly share one.  Texts whose keys occur in one document only are settled.
The others are cut into the stretches that have one key; shards gather the
distinct stretches by key, and the suffix array of a shard, sorted as far as a
window reaches, brings equal windows together and tells the first document of each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shoplane.llm.slices import contains, int_lists, list_values, sliced
from shoplane.llm.suffix_array import shared_beginnings
from shoplane.llm.words import BASE, _INVERSE, mix, powers, text_blocks, text_bytes

# Bytes of the grams whose least hash is a window's key.
GRAM = 16
# Text bytes whose keys one shard gets, and suffix arrays that it builds one after another.
SHARD_BYTES = 32 << 20
PARTS = 16


@dataclass
class Stretches:
    """Runs of windows with one key: the text, first byte, end, key and a hash of the bytes."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    key: np.ndarray
    mark: np.ndarray


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - (width - span)], values[width - span :]) if width > span else values


def _running_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums from which the hash of any run of bytes follows, and the factors that move it to the start."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(data)), out=sums[1:])
    return sums, powers(_INVERSE, len(data))


def _marks(sums: np.ndarray, back: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of runs of bytes that depend on nothing else."""
    return mix((sums[end] - sums[start]) * back[start]) + (end - start).astype(np.uint64)


def find_stretches(data: np.ndarray, offsets: np.ndarray, window: int) -> Stretches:
    """The stretches of all texts; none crosses from one text to the next."""
    gram = min(GRAM, window)
    found = []
    for first, last in text_blocks(offsets):
        base, part = offsets[first], data[offsets[first] : offsets[last]]
        if len(part) < window:
            continue
        sums, back = _running_sums(part)
        keys = _least(mix((sums[gram:] - sums[:-gram]) * back[: len(part) - gram + 1]), window - gram + 1)
        own = offsets[first : last + 1] - base
        new = np.ones(len(keys), bool)
        new[1:] = keys[1:] != keys[:-1]
        new[own[own < len(keys)]] = True
        # Windows that would cross the end of their text make stretches that are dropped.
        crossing = np.maximum(own[1:] - window + 1, own[:-1])
        new[crossing[crossing < len(keys)]] = True
        start = np.flatnonzero(new)
        text = np.searchsorted(own, start, "right") - 1
        end = np.append(start[1:], len(keys)) + window - 1
        inside = end <= own[text + 1]
        start, end, text = start[inside], end[inside], text[inside]
        found.append((text + first, start + base, end + base, keys[start], _marks(sums, back, start, end)))
    columns = zip(*found) if found else [np.zeros(0, np.int64)] * 3 + [np.zeros(0, np.uint64)] * 2
    return Stretches(*(np.concatenate(c) if found else c for c in columns))


def _half(keys: np.ndarray) -> np.ndarray:
    """The upper half of the keys: with the shard, enough to tell nearly all apart before texts are compared."""
    return (keys >> np.uint64(32)).astype(np.uint32)


def _deal_keys(window: int, shards: int) -> Callable[[pa.Table], pa.Table]:
    """Upper halves of the distinct keys of a slice, by shard."""

    def run(rows: pa.Table) -> pa.Table:
        data, offsets = text_bytes(rows["text"].combine_chunks())
        keys = np.unique(find_stretches(data, offsets, window).key)
        home = keys % np.uint64(shards)
        order = np.argsort(home, kind="stable")
        used, begins = np.unique(home[order], return_index=True)
        lists = int_lists(np.split(_half(keys[order]), begins[1:]) if len(used) else [], np.int32)
        own = pa.array(np.full(len(used), rows["slice"][0].as_py(), np.int32))
        return pa.table({"slice": own, "shard": pa.array(used.astype(np.int32)), "keys": lists})

    return run


def _shared_keys(rows: pa.Table) -> pa.Table:
    """For each slice the keys of its shard that another slice has too."""
    keys, slices = np.unique(list_values(rows["keys"], np.uint32), return_counts=True)
    shared = keys[slices > 1]
    own = [np.asarray(k.values.to_numpy(zero_copy_only=False)).view(np.uint32) for k in rows["keys"]]
    return pa.table({"slice": rows["slice"], "shared": int_lists([k[contains(shared, k)] for k in own], np.int32)})


def _deal_stretches(window: int, shards: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The distinct stretches of a slice whose keys two documents have, with their first document."""

    def run(rows: pa.Table, replies: pa.Table) -> pa.Table:
        data, offsets = text_bytes(rows["text"].combine_chunks())
        found = find_stretches(data, offsets, window)
        doc = rows["doc_id"].to_numpy()[found.text]
        by = np.lexsort((doc, found.key))
        twice = (found.key[by][1:] == found.key[by][:-1]) & (doc[by][1:] != doc[by][:-1])
        shared = np.union1d(_half(found.key[by][1:][twice]), list_values(replies["shared"], np.uint32))
        asked = np.flatnonzero(contains(shared, _half(found.key)))
        asked = asked[np.lexsort((doc[asked], found.mark[asked]))]
        asked = asked[np.unique(found.mark[asked], return_index=True)[1]]
        part = (found.key // np.uint64(shards) % np.uint64(PARTS)).astype(np.int32)
        asked = asked[np.lexsort((part[asked], found.key[asked] % np.uint64(shards)))]
        used, begins = np.unique(found.key[asked] % np.uint64(shards), return_index=True)
        parts = np.split(asked, begins[1:]) if len(used) else []
        return pa.table(
            {
                "slice": pa.array(np.full(len(used), rows["slice"][0].as_py(), np.int32)),
                "shard": pa.array(used.astype(np.int32)),
                "parts": int_lists([part[p] for p in parts], np.int32),
                "docs": int_lists([doc[p] for p in parts]),
                "sizes": int_lists([(found.end[p] - found.start[p]).astype(np.int32) for p in parts], np.int32),
                "bytes": pa.array([data[_ranges(found.start[p], found.end[p] - found.start[p])].tobytes() for p in parts], pa.binary()),
            }
        )

    return run


def _ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All integers of the ranges ``start`` to ``start + size`` in a row."""
    return np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())


def earliest_documents(text: np.ndarray, size: np.ndarray, doc: np.ndarray, window: int) -> np.ndarray:
    """For every window of the stretches in ``text`` the least document of a stretch that has it."""
    windows = size - window + 1
    order, heads = shared_beginnings(text, _ranges(np.cumsum(size) - size, windows), window)
    earliest = np.repeat(doc, windows)
    if len(order):
        least = np.minimum.reduceat(earliest[order], heads)
        earliest[order] = np.repeat(least, np.diff(np.append(heads, len(order))))
    return earliest


def _first_documents(window: int) -> Callable[[pa.Table], pa.Table]:
    """For each slice its stretches cut where the first document of their windows changes."""

    def run(rows: pa.Table) -> pa.Table:
        part, doc = list_values(rows["parts"], np.int32), list_values(rows["docs"], np.int64)
        size = list_values(rows["sizes"], np.int32).astype(np.int64)
        data = np.frombuffer(b"".join(rows["bytes"].to_pylist()), np.uint8)
        start = np.cumsum(size) - size
        mark = np.zeros(len(size), np.uint64)
        for i in range(0, len(size), 1 << 16):
            own, base = slice(i, i + (1 << 16)), start[i]
            ends = start[own] + size[own] - base
            mark[own] = _marks(*_running_sums(data[base : base + ends[-1]]), start[own] - base, ends)
        by = np.lexsort((doc, mark))
        marks, at = np.unique(mark[by], return_index=True)
        one = by[at]
        lists: list[list[np.ndarray]] = [[], [], []]
        for k in range(PARTS):
            own = np.flatnonzero(part[one] == k)
            if not len(own):
                continue
            sizes = size[one[own]]
            text = data[_ranges(start[one[own]], sizes)]
            earliest = earliest_documents(text, sizes, doc[one[own]], window)
            windows = sizes - window + 1
            stretch = np.repeat(own, windows)
            new = np.ones(len(stretch), bool)
            new[1:] = (stretch[1:] != stretch[:-1]) | (earliest[1:] != earliest[:-1])
            runs = np.flatnonzero(new)
            for column, values in zip(lists, (stretch[runs], (_ranges(np.zeros_like(windows), windows))[runs], earliest[runs])):
                column.append(values)
        stretch, offset, first = (np.concatenate(c) for c in lists)
        order = np.argsort(stretch, kind="stable")
        bounds = np.searchsorted(stretch[order], np.arange(len(one) + 1))
        replies: list[list[np.ndarray]] = [[], [], []]
        lengths = [len(p) for p in rows["parts"]]
        for asked in np.split(np.searchsorted(marks, mark), np.cumsum(lengths)[:-1]):
            r = order[_ranges(bounds[asked], bounds[asked + 1] - bounds[asked])]
            for column, values in zip(replies, (marks[stretch[r]], offset[r].astype(np.int32), first[r])):
                column.append(values)
        return pa.table(
            {
                "slice": rows["slice"],
                "marks": int_lists(replies[0]),
                "offsets": int_lists(replies[1], np.int32),
                "firsts": int_lists(replies[2]),
            }
        )

    return run


def _removed(found: Stretches, doc: np.ndarray, total: int, replies: tuple[np.ndarray, ...], window: int) -> np.ndarray:
    """Whether each of ``total`` bytes goes, by the (mark, offset, first document) replies in order."""
    mark, offset, first = replies
    low, high = np.searchsorted(mark, found.mark), np.searchsorted(mark, found.mark, "right")
    n = high - low
    run_at = _ranges(low, n)
    of = np.repeat(np.arange(len(n)), n)
    start = found.start[of] + offset[run_at]
    last = np.append(start[1:], 0)
    closing = np.append(of[1:] != of[:-1], True)[: len(of)]
    end = np.where(closing, found.end[of], last[: len(of)] + window - 1)
    gone = first[run_at] < doc[found.text[of]]
    change = np.zeros(total + 1, np.int32)
    np.add.at(change, start[gone], 1)
    np.add.at(change, end[gone], -1)
    return np.cumsum(change[:-1]) > 0


def _remove(window: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The texts of a slice without their repeated bytes, worked out a few texts at a time to save memory."""

    def run(rows: pa.Table, replies: pa.Table) -> pa.Table:
        data, offsets = text_bytes(rows["text"].combine_chunks())
        doc = rows["doc_id"].to_numpy()
        mark, first = list_values(replies["marks"]), list_values(replies["firsts"], np.int64)
        offset = list_values(replies["offsets"], np.int32)
        by = np.lexsort((offset, mark))
        ordered = mark[by], offset[by], first[by]
        sizes, spans, kept = [], [], []
        for low, high in text_blocks(offsets):
            part, ends = data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]
            removed = _removed(find_stretches(part, ends, window), doc[low:high], len(part), ordered, window)
            for i, j in zip(ends[:-1], ends[1:]):
                own = removed[i:j]
                sizes.append(int(own.sum()))
                spans.append(int(np.count_nonzero(own[1:] & ~own[:-1]) + own[:1].sum()))
                kept.append(part[i:j][~own].tobytes())
        return pa.table(
            {
                "doc_id": rows["doc_id"],
                "n_bytes": pa.array(np.diff(offsets)),
                "n_removed": pa.array(sizes, pa.int64()),
                "n_spans": pa.array(spans, pa.int64()),
                "kept": pa.array(kept, pa.binary()),
            }
        )

    return run


def remove_repeated_bytes(docs: DataFrame, window: int = 50) -> DataFrame:
    """Every document without the bytes that an earlier document has in a row.

    A byte of the UTF-8 text goes if some ``window`` bytes around it also start in
    a document with a smaller ``doc_id``, judged on the input; the first copy stays.
    Returns ``doc_id, n_bytes, n_removed, n_spans, kept``: removed bytes, the
    spans they form, and the bytes that stay, which may cut through a character.
    Null counts as the empty text; an empty table gives no rows.
    """
    texts, total = sliced(docs)
    shards = total // SHARD_BYTES + 1
    by_slice = texts.groupBy("slice")
    keys = by_slice.applyInArrow(_deal_keys(window, shards), "slice int, shard int, keys array<int>")
    shared = keys.groupBy("shard").applyInArrow(_shared_keys, "slice int, shared array<int>")
    stretches = by_slice.cogroup(shared.groupBy("slice")).applyInArrow(
        _deal_stretches(window, shards),
        "slice int, shard int, parts array<int>, docs array<long>, sizes array<int>, bytes binary",
    )
    firsts = stretches.groupBy("shard").applyInArrow(
        _first_documents(window), "slice int, marks array<long>, offsets array<int>, firsts array<long>"
    )
    return by_slice.cogroup(firsts.groupBy("slice")).applyInArrow(
        _remove(window), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
