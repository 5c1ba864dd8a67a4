"""Item sets and rules against brute-force enumeration on hand-built baskets."""

from __future__ import annotations

import itertools

import pytest

from shoplane.operators import rules

BASKETS = [
    ["a", "b", "c"], ["a", "b"], ["a", "c"], ["b", "c"], ["a", "b", "c", "d"], ["d"], ["a", "d"], ["a", "b", "c"],
]


def _brute(baskets, min_support):
    n = len(baskets)
    sets = {}
    items = sorted({i for b in baskets for i in b})
    for k in range(1, len(items) + 1):
        for combo in itertools.combinations(items, k):
            c = sum(1 for b in baskets if set(combo) <= set(b))
            if c / n >= min_support:
                sets[combo] = c / n
    return sets


@pytest.fixture()
def baskets(spark):
    return spark.createDataFrame([(str(i), b) for i, b in enumerate(BASKETS)], "id string, items array<string>")


def test_frequent_itemsets_match_enumeration(spark, baskets):
    got = {tuple(r["items"]): r["support"] for r in rules.frequent_itemsets(baskets, 0.25).collect()}
    assert got == pytest.approx(_brute(BASKETS, 0.25))


def test_rules_include_multi_item_consequents(spark, baskets):
    sets = _brute(BASKETS, 0.25)
    want = {}
    for s, sup in sets.items():
        if len(s) < 2:
            continue
        for k in range(1, len(s)):
            for a in itertools.combinations(s, k):
                c = tuple(x for x in s if x not in a)
                conf = sup / sets[a]
                want[(a, c)] = (sup, conf, conf / sets[c])
    got = {(tuple(r["antecedents"]), tuple(r["consequents"])): (r["support"], r["confidence"], r["lift"])
           for r in rules.association_rules(rules.frequent_itemsets(baskets, 0.25)).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k])
    assert any(len(c) > 1 for _, c in got)


def test_targeted_rules_order_and_text(spark, baskets):
    out = rules.targeted_rules(baskets, 0.25, 0.0, 0.0, ["c"], max_rules=3).collect()
    lifts = [r["lift"] for r in out]
    assert lifts == sorted(lifts, reverse=True) and len(out) == 3
    assert all("c" in r["consequents"].split(", ") for r in out)
