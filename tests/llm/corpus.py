"""Small made-up documents with the oddities that real corpora have."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, shard string"


def documents(n: int = 60) -> list[tuple]:
    """Documents that share passages and copies, with null, empty, blank and repetitive texts among them.

    The column ``shard`` only clashes with names that the jobs use themselves.
    """
    draw = random.Random(4)
    words = [f"{a}{b}" for a in ("ba", "Do", "ki", "lü", "mé", "nu") for b in ("ra", "sto", "via", "x", ",")]
    passage = [draw.choice(words) for _ in range(50)]
    rows = []
    for i in range(n):
        own = [draw.choice(words) for _ in range(draw.randint(1, 90))]
        if i % 3 == 0:
            own[len(own) // 2 : len(own) // 2] = passage[draw.randint(0, 8) :]
        rows.append((i, draw.choice((" ", "\n", "  ")).join(own), "en", f"s{i % 4}", "old"))
    rows[7] = (7, rows[6][1], "en", "s1", "old")
    rows[8] = (8, rows[6][1], "en", None, "old")
    odd = [None, "", " \t\n", "na " * 300, "*" * 400, "*" * 400, "one two"]
    return rows + [(n + k, text, None, None, "old") for k, text in enumerate(odd)]
