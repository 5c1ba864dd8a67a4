"""The similarity join against all pairs compared in plain Python."""

from __future__ import annotations

import random

import numpy as np
import pytest

from shoplane.llm import similar_sets, similarity_join
from shoplane.llm.similar_sets import linked_rows
from shoplane.llm.similarity_join import join_similar, signatures, size_bands
from tests.llm.corpus import SCHEMA, documents


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def plain_classes(sets: dict[int, set], percent: int) -> dict[int, int]:
    found = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for i in sets:
            for j in sets:
                if found[j] < found[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]) > 0:
                    found[i], changed = found[j], True
    return found


def near_copies() -> list[tuple]:
    """Chains of documents, each a little different from the one before, in all sizes."""
    draw = random.Random(3)
    rows = documents()
    for size in (3, 5, 8, 9, 12, 16, 25, 40, 90, 400):
        words = [f"w{draw.randint(0, 10**6)}" for _ in range(size)]
        for _ in range(6):
            rows.append((len(rows) + 100, " ".join(words), "en", None, "old"))
            words = list(words)
            for _ in range(draw.choice((1, 1, 1 + size // 60))):
                words[draw.choice((0, -1, draw.randrange(size)))] = f"x{draw.randint(0, 10**6)}"
            words += ["more"] * draw.randint(0, 1)
    return rows


@pytest.mark.parametrize("piece", [300, 2_000_000])
def test_classes_are_the_plain_ones(spark, monkeypatch, piece):
    monkeypatch.setattr(similar_sets, "PIECE", piece)
    monkeypatch.setattr(similarity_join, "GROUP_SHINGLES", 1_000)
    rows = near_copies()
    sets = {r[0]: shingles(r[1]) for r in rows}
    expected = plain_classes(sets, 80)
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in join_similar(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {i: (len(sets[i]), expected[i]) for i in sets}
    assert len(set(expected.values())) < len(rows) - 20


def test_similar_sets_share_a_signature():
    draw = np.random.default_rng(6)
    bands = size_bands(80)
    for size in [*range(4, 60), 200, 900]:
        for _ in range(20):
            both = draw.integers(0, 1 << 63, size).astype(np.uint64)
            a = both[: size - draw.integers(0, size // 9 + 1)]
            b = both[draw.integers(0, size // 9 + 1) :]
            common, either = len(np.intersect1d(a, b)), len(np.union1d(a, b))
            if 100 * common >= 80 * either and common < either:
                assert len(np.intersect1d(signatures(a, 80, bands), signatures(b, 80, bands)))


def test_chains_of_sets():
    sets = [np.arange(k, k + 100) for k in (0, 300, 5, 10, 15, 20, 25, 305, 600)]
    assert linked_rows(sets, 80).tolist() == [0, 1, 0, 0, 0, 0, 0, 1, 8]


def test_rows_without_shingles(spark):
    assert join_similar(spark.createDataFrame([], SCHEMA)).count() == 0
    blank = spark.createDataFrame([(1, None, None, None, ""), (2, " ", None, None, ""), (3, "", None, None, "")], SCHEMA)
    assert {tuple(r) for r in join_similar(blank).collect()} == {(1, 0, 1), (2, 0, 2), (3, 0, 3)}


def test_tables_of_documents_are_not_broadcast(spark):
    plan = join_similar(spark.createDataFrame(documents(), SCHEMA))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
