"""Aligned tokens against a byte-by-byte comparison in plain Python."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplane.llm.token_alignment import PAIR, align_tokens, byte_tokenizer, piece_tokenizer, rate_links

SCHEMA = "doc_id long, text string, links string, n long, row long"
FOLDER = os.environ["TOKENIZER_DIR"]
A, B = (os.path.join(FOLDER, name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"))
TEXTS = [
    "Where tokens end together, a group ends.",
    "naïve café  — 東京 🙂 \n\ttabs",
    "",
    None,
    " ",
    "<|endoftext|> and <s> are plain text",
    "a▁b",
    "long words " * 9_000,
    "Where tokens end together, a group ends.",
    "é and é",
]


def plain(text: str | None) -> tuple:
    """Ends of both sides' tokens, compared one by one."""
    sides = []
    for make, path in ((byte_tokenizer, A), (piece_tokenizer, B)):
        with open(path, "rb") as file:
            encode, table = make(file.read())
        ids = encode([text or ""])[0]
        if not text or b"".join(table[i] for i in ids) != f" {text}".encode():
            return 0, 0, 0, "", []
        spans, at = [], 0
        for i in ids:
            spans.append((i, at, at + len(table[i])))
            at += len(table[i])
        sides.append(spans)
    a, b = sides
    together = sorted({end for *_, end in a} & {end for *_, end in b})
    groups, links = [], []
    for start, end in zip([0, *together], together):
        own = [[i for i, s, e in side if start <= s and e <= end] for side in sides]
        groups.append("|".join(",".join(map(str, ids)) for ids in own))
        links.append(own[0][-1] * PAIR + own[1][-1])
    overlaps = sum(min(x[2], y[2]) > max(x[1], y[1]) for x in a for y in b) if len(a) < 1000 else None
    return len(a), len(b), overlaps, ";".join(groups), links


def test_groups_links_and_ratings(spark):
    rows = [(i % 9, text, "clash", 0, 0) for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = align_tokens(docs, A, B)
    expected = [plain(t) for t in TEXTS]
    assert any(e[0] for e in expected) and not expected[2][0]
    for (doc_id, *_), want, row in zip(rows, expected, found.collect(), strict=True):
        n_a, n_b, overlaps, groups, links = want
        assert (row["doc_id"], row["n_a"], row["n_b"], row["groups"], row["links"]) == (doc_id, n_a, n_b, groups, links)
        assert overlaps is None or row["n_overlaps"] == overlaps
    counts = Counter(link for *_, links in expected for link in links)
    best: dict = {}
    for link, n in counts.items():
        best[link % PAIR] = max(n, best.get(link % PAIR, 0))
    rated = Counter((r["doc_id"], r["n_best"], r["count_sum"]) for r in rate_links(found).collect())
    assert rated == Counter(
        (row[0], sum(counts[k] == best[k % PAIR] for k in links), sum(counts[k] for k in links))
        for row, (*_, links) in zip(rows, expected)
    )


def test_ranks_give_the_tokens_of_the_full_vocabulary(spark):
    with open(A, "rb") as file:
        encode, _ = byte_tokenizer(file.read())
    full = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    full.encode_special_tokens = True
    for text in filter(None, TEXTS):
        assert encode([text])[0] == full.encode(f" {text}", add_special_tokens=False).ids


def test_no_documents(spark):
    nothing = align_tokens(spark.createDataFrame([], SCHEMA), A, B)
    assert nothing.count() == 0 and rate_links(nothing.withColumn("more", F.lit(1))).count() == 0
