"""Repeat removal and near-duplicates against brute force on whole texts."""

from __future__ import annotations

import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shoplane.llm import near_duplicates, repeated_bytes, slices
from shoplane.llm.components import connected_components
from shoplane.llm.repeated_bytes import remove_repeated_bytes
from shoplane.llm.repeated_passages import remove_repeated_passages
from shoplane.llm.suffix_array import common_prefixes, shared_beginnings, suffix_array
from tests.llm.corpus import SCHEMA, documents


@pytest.fixture(params=[1500, 1 << 24])
def slice_bytes(request, monkeypatch):
    """Many slices and shards, or one."""
    monkeypatch.setattr(slices, "SLICE_BYTES", request.param)
    monkeypatch.setattr(repeated_bytes, "SHARD_BYTES", request.param)


def test_repeated_passages(spark, slice_bytes):
    rows = documents()
    words = {r[0]: (r[1] or "").encode().split() for r in rows}
    seen = Counter(tuple(w[k : k + 35]) for w in words.values() for k in range(len(w) - 34))
    found = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    for row in found:
        own = words[row["doc_id"]]
        gone = set()
        for k in range(len(own) - 34):
            if seen[tuple(own[k : k + 35])] > 1:
                gone |= set(range(k, k + 35))
        assert (row["n_words"], row["n_removed"]) == (len(own), len(gone))
        assert row["text"].encode() == b" ".join(w for k, w in enumerate(own) if k not in gone)


def test_repeated_bytes(spark, slice_bytes):
    rows = documents()
    found = {r["doc_id"]: r for r in remove_repeated_bytes(spark.createDataFrame(rows, SCHEMA)).collect()}
    earlier: set[bytes] = set()
    for doc_id, text, *_ in rows:
        data = (text or "").encode()
        own = [data[k : k + 50] for k in range(len(data) - 49)]
        gone = {q for k, w in enumerate(own) if w in earlier for q in range(k, k + 50)}
        earlier |= set(own)
        row = found.pop(doc_id)
        assert bytes(row["kept"]) == bytes(b for k, b in enumerate(data) if k not in gone)
        assert (row["n_bytes"], row["n_removed"]) == (len(data), len(gone))
        assert row["n_spans"] == sum(q - 1 not in gone for q in gone)
    assert not found


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert remove_repeated_bytes(empty).count() == 0
    assert remove_repeated_passages(empty).count() == 0
    assert near_duplicates.group_near_duplicates(empty).count() == 0


def test_suffix_array_and_common_prefixes():
    draw = np.random.default_rng(1)
    for size in (1, 2, 9, 60, 200):
        for symbols in (1, 2, 4, 200):
            text = np.tile(draw.integers(0, symbols, size // 2 + 1), 3)[:size].astype(np.uint8)
            data = text.tobytes()
            order = suffix_array(text)
            assert order.tolist() == sorted(range(size), key=lambda i: data[i:])
            for shared, a, b in zip(common_prefixes(text, order)[1:], order, order[1:]):
                longest = max(k for k in range(size - max(a, b) + 1) if data[a : a + k] == data[b : b + k])
                assert shared == longest


def test_shared_beginnings():
    draw = np.random.default_rng(2)
    for size, length, symbols in ((60, 3, 2), (400, 8, 2), (3000, 12, 2), (3000, 50, 1), (5000, 50, 256)):
        text = np.tile(draw.integers(0, symbols, size // 3 + 1), 3)[:size].astype(np.uint8)
        data, starts = text.tobytes(), np.arange(0, size - length + 1, 2)
        order, heads = shared_beginnings(text, starts, length)
        found = [[data[k : k + length] for k in starts[run]] for run in np.split(order, heads[1:])]
        counts = Counter(data[k : k + length] for k in starts)
        assert [(run[0], len(run)) for run in found if run] == sorted((w, n) for w, n in counts.items() if n > 1)
        assert all(len(set(run)) <= 1 for run in found)


def test_connected_components(spark):
    edges = [(1, 2), (3, 2), (9, 3), (9, 9), (20, 21), (21, 20)] + [(k, k + 1) for k in range(100, 110)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert {n: found.get(n, n) for n in (1, 2, 3, 9, 20, 21, 100, 110)} == {1: 1, 2: 1, 3: 1, 9: 1, 20: 20, 21: 20, 100: 100, 110: 100}


@pytest.mark.parametrize("piece", [1000, 500_000])
def test_near_duplicates(spark, monkeypatch, piece):
    monkeypatch.setattr(near_duplicates, "PIECE", piece)
    rows = documents(40)
    base = [f"w{k}" for k in range(120)]
    for k in range(12):  # each copy has one more word replaced than the last
        rows.append((100 + k, " ".join(["changed"] * k + base[k:]).upper(), None, None, "old"))
    sets = {}
    for doc_id, text, *_ in rows:
        words = (text or "").lower().encode().split()
        runs = [tuple(words[k : k + 5]) for k in range(len(words) - 4)] or ([tuple(words)] if words else [])
        sets[doc_id] = frozenset(runs)
    group = {i: i for i in sets}
    for _ in sets:
        for a, s in sets.items():
            for b, t in sets.items():
                if s and 100 * len(s & t) >= 85 * len(s | t):
                    group[a] = group[b] = min(group[a], group[b])
    found = near_duplicates.group_near_duplicates(spark.createDataFrame(rows, SCHEMA), percent=85).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == group
    assert all(r["n_shingles"] == len(sets[r["doc_id"]]) and r["kept"] == (group[r["doc_id"]] == r["doc_id"]) for r in found)
    kept = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, SCHEMA), percent=85)
    assert {r["doc_id"] for r in kept.collect()} == set(group.values())


def test_repeated_bytes_leave_a_slice_in_little_memory():
    draw = np.random.default_rng(3)
    texts = [draw.integers(97, 123, 20_000, np.uint8).tobytes().decode() for _ in range(400)]
    rows = pa.table({"doc_id": pa.array(range(400), pa.int64()), "text": texts})
    replies = pa.table({"marks": [[0]], "offsets": pa.array([[0]], pa.list_(pa.int32())), "firsts": [[0]]})
    tracemalloc.start()
    found = repeated_bytes._remove(50)(rows, replies)
    _, most = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert found["n_removed"].to_pylist() == [0] * 400
    assert most < 15 * sum(map(len, texts))
