"""Remove passages that occur more than once, by counting hashed windows of words.

Every run of as many words as a window is hashed.  Windows are dealt into
groups by their first words: one word, or more where those are frequent, so
that no group outgrows a task.  Windows that repeat each other share a prefix
and meet in one group, where equal hashes are counted.  Every longer repeat is
a run of repeated windows, so windows of one length are enough to find it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplane.llm.slices import contains, covered, int_lists, list_values, sliced
from shoplane.llm.words import find_words, hash_runs, hash_words, mix, text_blocks, text_bytes

# Words are counted in bins of their hash to tell the frequent ones.
BINS = 1 << 14
# Suffixes of a group, about, and words of a prefix, at most.
GROUP_SUFFIXES = 2_000_000
LONGEST_PREFIX = 8


def _blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Hashed words of some texts at a time: the first text, the words, and where each text begins."""
    data, offsets = text_bytes(texts)
    for first, last in text_blocks(offsets):
        part = data[offsets[first] : offsets[last]]
        starts, ends, begins = find_words(part, offsets[first : last + 1] - offsets[first])
        yield first, hash_words(part, starts, ends), begins


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(BINS, np.int64)
    for batch in batches:
        for _, words, _ in _blocks(batch["text"]):
            counts += np.bincount(words >> np.uint64(50), minlength=BINS)
    bins = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(bins), pa.array(counts[bins])], ["bin", "n"])


def prefix_keys(words: np.ndarray, frequent: np.ndarray, longest: int) -> np.ndarray:
    """A hash of the shortest prefix of every suffix that ends in a word that is not frequent."""
    keys, often = words.copy(), frequent[words >> np.uint64(50)]
    at = np.flatnonzero(often)
    for length in range(1, longest):
        at = at[at + length < len(words)]
        keys[at] = mix(keys[at] + words[at + length])
        at = at[often[at + length]]
    return keys


def _windows(texts: pa.Array, window: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """As ``_blocks``, with the windows' paths and the word where each begins; no window crosses texts."""
    for first, words, begins in _blocks(texts):
        starts = np.arange(max(0, len(words) - window + 1))
        ends = np.repeat(begins[1:], np.diff(begins))[: len(starts)]
        inside = starts + window <= ends
        yield first, words, begins, hash_runs(words, window)[inside], starts[inside]


def _deal(window: int, frequent: np.ndarray, groups: int) -> Callable[[pa.Table], pa.Table]:
    """Distinct paths of a slice by group, sorted."""

    def run(rows: pa.Table) -> pa.Table:
        paths, homes = [], []
        for _, words, _, found, starts in _windows(rows["text"].combine_chunks(), window):
            paths.append(found)
            homes.append((prefix_keys(words, frequent, min(window, LONGEST_PREFIX))[starts] % np.uint64(groups)).astype(np.int32))
        path, first = np.unique(np.concatenate(paths or [np.zeros(0, np.uint64)]), return_index=True)
        home = np.concatenate(homes or [np.zeros(0, np.int32)])[first]
        order = np.argsort(home, kind="stable")
        used, begins = np.unique(home[order], return_index=True)
        lists = int_lists(np.split(path[order], begins[1:]) if len(used) else [])
        own = pa.array(np.full(len(used), rows["slice"][0].as_py(), np.int32))
        return pa.table({"slice": own, "home": pa.array(used.astype(np.int32)), "paths": lists})

    return run


def _repeated(rows: pa.Table) -> pa.Table:
    """For each slice the paths of its group that another slice has too."""
    paths = list_values(rows["paths"])
    nodes, leaves = np.unique(paths, return_counts=True)
    shared = nodes[leaves > 1]
    own = [np.asarray(p.values.to_numpy(zero_copy_only=False)).view(np.uint64) for p in rows["paths"]]
    return pa.table({"slice": rows["slice"], "shared": int_lists([p[contains(shared, p)] for p in own])})


def _remove(window: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(rows: pa.Table, replies: pa.Table) -> pa.Table:
        texts = rows["text"].combine_chunks()
        data, offsets = text_bytes(texts)
        blocks = list(_windows(texts, window))
        nodes, leaves = np.unique(np.concatenate([b[3] for b in blocks] or [np.zeros(0, np.uint64)]), return_counts=True)
        shared = np.union1d(nodes[leaves > 1], list_values(replies["shared"]))
        n_words, n_removed, kept = [], [], []
        for first, words, begins, paths, starts in blocks:
            gone = covered(starts[contains(shared, paths)], window, len(words))
            for i, (j, k) in enumerate(zip(begins[:-1], begins[1:]), first):
                text = data[offsets[i] : offsets[i + 1]].tobytes().split()
                n_words.append(k - j)
                n_removed.append(int(gone[j:k].sum()))
                kept.append(b" ".join(compress(text, ~gone[j:k])).decode())
        return pa.table(
            {
                "doc_id": rows["doc_id"],
                "n_words": pa.array(n_words, pa.int64()),
                "n_removed": pa.array(n_removed, pa.int64()),
                "text": pa.array(kept, pa.string()),
            }
        )

    return run


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Every document without the passages that also stand elsewhere.

    A word goes if a run of ``window`` words around it also starts at another
    place, in the same document or another; all copies go, judged on the input.
    Words are separated by space and the characters 9 to 13 only, and compared
    as they are.  Returns ``doc_id, n_words, n_removed, text``, the text being
    the words that stay, joined by single spaces.  A null text has no words; an
    empty table gives no rows.
    """
    texts, _ = sliced(docs)
    counts = texts.select("text").mapInArrow(_count_words, "bin long, n long")
    counts = {r["bin"]: r["n"] for r in counts.groupBy("bin").agg(F.sum("n").alias("n")).collect()}
    groups = sum(counts.values()) // GROUP_SUFFIXES + 1
    frequent = np.zeros(BINS, bool)
    frequent[[b for b, n in counts.items() if n * 20 > GROUP_SUFFIXES]] = True
    by_slice = texts.groupBy("slice")
    paths = by_slice.applyInArrow(_deal(window, frequent, groups), "slice int, home int, paths array<long>")
    replies = paths.groupBy("home").applyInArrow(_repeated, "slice int, shared array<long>")
    return by_slice.cogroup(replies.groupBy("slice")).applyInArrow(
        _remove(window), "doc_id long, n_words long, n_removed long, text string"
    )
