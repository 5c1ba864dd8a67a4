"""Mixing, sharding, decontamination, chats, languages, vectors and pages on small made-up rows."""

from __future__ import annotations

import math
import random
from itertools import combinations

from pyspark.sql import functions as F

from shoplane.llm.chat import format_chats
from shoplane.llm.decontaminate import drop_leaks, find_leaks
from shoplane.llm.html_text import render_html
from shoplane.llm.language import identify_languages, keep_identified
from shoplane.llm.mixing import mix_sources, take_mix
from shoplane.llm.neighbours import nearest_neighbours
from shoplane.llm.sharding import add_shard, shard_documents
from tests.llm.corpus import SCHEMA, documents


def test_mix_follows_the_weights(spark):
    docs = spark.createDataFrame([(i, "w " * (1 + i % 7), "en", f"s{i % 3}", "") for i in range(900)], SCHEMA)
    rows = mix_sources(docs).collect()
    total = sum(r["size"] for r in rows)
    targets = {r["target"] for r in rows}
    assert math.isclose(sum(targets), total) and len(targets) == 3
    for target in targets:
        own = [r for r in rows if r["target"] == target]
        assert abs(sum(r["taken"] for r in own) - target) <= 14
        assert all(r["taken"] % r["size"] == 0 and r["taken"] <= 3 * r["size"] for r in own)
    taken = take_mix(docs)
    assert taken.columns == docs.columns and taken.count() == sum(r["taken"] // r["size"] for r in rows)


def test_mix_and_shards_of_odd_rows(spark):
    docs = spark.createDataFrame(documents(), SCHEMA)
    mixed = {r["doc_id"]: r for r in mix_sources(docs).collect()}
    assert len(mixed) == docs.count() and all(mixed[k]["taken"] == mixed[k]["size"] == 0 for k in (60, 61, 62))
    shards = shard_documents(docs, 8).collect()
    by_text: dict = {}
    texts = {r[0]: r[1] or "" for r in documents()}
    for row in shards:
        by_text.setdefault(texts[row["doc_id"]], set()).add(row["shard"])
    assert all(len(s) == 1 for s in by_text.values())
    for k in range(8):
        slots = sorted(r["slot"] for r in shards if r["shard"] == k)
        assert slots == list(range(len(slots)))
    assert {(r["doc_id"], r["shard"]) for r in add_shard(docs).collect()} == {(r["doc_id"], r["shard"]) for r in shards}
    empty = spark.createDataFrame([], SCHEMA)
    assert mix_sources(empty).count() == shard_documents(empty).count() == 0


def test_shards_hold_the_least_capacity(spark):
    draw = random.Random(2)
    docs = spark.createDataFrame([(i, str(i) + "x" * draw.randint(0, 300), None, None, "") for i in range(200)], SCHEMA)
    sizes: dict = {}
    for row in shard_documents(docs, 5).collect():
        sizes[row["shard"]] = sizes.get(row["shard"], 0) + row["size"]
    assert len(sizes) == 5 and max(sizes.values()) - min(sizes.values()) <= 2 * 304


def test_leaks_survive_substitutions(spark):
    items = [(1, "the quick brown fox jumps over the lazy dog and runs far away home"), (2, "too short"), (3, None)]
    changed = items[0][1].replace("brown", "red").replace("away", "off").upper()
    texts = [f"some words first. {items[0][1]}!", f"{'pad ' * 900}{changed} end", items[0][1][:40], None, ""]
    docs = spark.createDataFrame([(i, t, None, None, "") for i, t in enumerate(texts)], SCHEMA)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r["doc_id"], r["item_id"], r["doc_word"], r["matched_words"]) for r in find_leaks(docs, benchmark).collect()}
    assert found == {(0, 1, 3, 14), (1, 1, 900, 12)}
    assert {r["doc_id"] for r in drop_leaks(docs, benchmark).collect()} == {2, 3, 4}
    assert drop_leaks(docs, benchmark.limit(0)).count() == 5


def test_short_items_leak_with_any_fifth_substituted(spark):
    items = [(n, " ".join(f"w{n}x{i}" for i in range(n))) for n in range(1, 15)]
    texts = []
    for n, item in items:
        for changed in combinations(range(n), n // 5):
            texts.append((n, " ".join("other" if i in changed else w for i, w in enumerate(item.split()))))
    docs = spark.createDataFrame([(i, f"before {t} after", None, None, "") for i, (_, t) in enumerate(texts)], SCHEMA)
    found = find_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"], r["doc_word"], r["matched_words"]) for r in found} == {
        (i, n, 1, n - n // 5) for i, (n, _) in enumerate(texts)
    }


def test_outgrown_chats_are_left_out(spark):
    # Made-up turns; conversation 2 continues 1, and 3 repeats 2.
    turns = [(1, 0, "user", "hi"), (1, 1, "assistant", "hello"), (4, 0, None, None), (None, 0, "user", "lost")]
    turns += [(c, t, r, x) for c in (2, 3) for t, r, x in ((0, "user", "hi"), (1, "assistant", "hello"), (2, "user", "bye"))]
    turns.append(turns[-1])
    chats = format_chats(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), "<", ">").collect()
    assert {(r["conv_id"], r["n_turns"], r["n_logged"], r["text"]) for r in chats} == {
        (2, 3, 2, "<user\nhi>\n<assistant\nhello>\n<user\nbye>\n"),
        (4, 1, 1, "<unknown\n>\n"),
    }


def test_languages_of_held_out_documents(spark):
    draw = random.Random(1)
    syllables = {"en": "the ing tion and", "de": "sch ein und keit", "fr": "eau que les oir", "es": "ción los ado que"}
    rows = [
        (i, " ".join("".join(draw.choices(syllables[lang].split(), k=2)) for _ in range(60)), lang, "s", "")
        for i, lang in enumerate(draw.choices(list(syllables), k=240))
    ]
    docs = spark.createDataFrame([*rows, (900, None, "en", "s", ""), (901, "12 !?", None, "s", "")], SCHEMA)
    found = {r["doc_id"]: r for r in identify_languages(docs).collect()}
    held = [r for r in rows if found[r[0]]["held_out"]]
    assert len(held) > 20 and all(found[r[0]]["lang_pred"] == r[2] for r in held)
    assert all(found[k]["lang_pred"] == "und" and found[k]["score"] == 0 for k in (900, 901))
    assert keep_identified(docs).count() == 240


def test_unlabelled_documents_are_kept(spark):
    texts = ["plain words", "Ünï", "длинный текст", "12 !?", "", None]
    docs = spark.createDataFrame([(i, t, None, "s", "") for i, t in enumerate(texts)], SCHEMA)
    assert {r["doc_id"] for r in keep_identified(docs).collect()} == {0, 1, 2}


def test_neighbours_of_all_candidates(spark):
    draw = random.Random(3)
    vectors = [(i, [draw.gauss(i % 5, 1) for _ in range(6)]) for i in range(300)]
    vectors += [(300, vectors[0][1]), (301, vectors[0][1]), (400, None), (500, [0.0] * 6), (600, [math.nan] * 6), (601, [None] * 6)]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, F.col("vec_id") % 100 == 0, k=4, candidates=1000).collect()
    assert {r["query_id"] for r in found} == {0, 100, 200, 300}
    for query in (0, 100, 200, 300):
        own = dict(vectors)[query]
        best = sorted((math.dist(own, v), i) for i, v in vectors[:302] if i != query)[:4]
        got = sorted((r["rank"], r["vec_id"]) for r in found if r["query_id"] == query)
        assert got == [(k + 1, i) for k, (_, i) in enumerate(best)]


def test_neighbours_beyond_the_first_candidates(spark):
    draw = random.Random(4)
    vectors = [(i, [draw.gauss(9 * (i % 3 == 0), 1) for _ in range(8)]) for i in range(1500)]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, F.col("vec_id") % 50 == 0, k=5, candidates=10).collect()
    got = {(r["query_id"], r["rank"]): r["vec_id"] for r in found}
    assert len(found) == len(got) == 150
    for query in range(0, 1500, 50):
        best = sorted((math.dist(vectors[query][1], v), i) for i, v in vectors if i != query)[:5]
        assert [got[query, k + 1] for k in range(5)] == [i for _, i in best]


def test_pages_are_laid_out():
    page = """<title>no</title><style>p{}</style><p>One <b>bold<p>two  words<br>next<div style="display:none">hid</div>
    <ul><li>a<li>b<ol><li>c</ol></ul><table><tr><td>x<td>yy<tr><td>long<td>z</table><pre> k
  m</pre><script>var t="</p>"</script>&copy; end"""
    assert render_html(page) == (
        "One bold\n\ntwo words\nnext\n\n- a\n- b\n\n  1. c\n\nx     yy\nlong  z\n\n k\n  m\n\n© end"
    )
    assert render_html(None) is None and render_html("") == ""
    assert render_html("<div>" * 5000 + "deep") == "deep"


def test_hidden_text_stays_hidden_at_any_depth():
    inside = "<script>var leak</script><p hidden>leak <b>leak</b></p><div style='display:none'><div>leak</div>leak</div>shown"
    assert "leak" not in render_html("<div>" * 250 + inside + "</div>" * 250 + "after")
    deep = render_html("<div hidden>" + "<div>" * 300 + "leak" + "</div>" * 300 + "leak</div>after")
    assert deep == "after"
    assert render_html("<div>" * 5000 + "first<div>second</div>").split() == ["first", "second"]


def test_wide_and_spanning_cells_stay_in_line():
    words = " ".join(["word"] * 20)
    lines = render_html(f"<table><tr><td>{words}<td>x<tr><td>short<td>y</table>").splitlines()
    at = {line.rstrip()[-1]: len(line.rstrip()) for line in lines if line.rstrip()[-1] in "xy"}
    assert at["x"] == at["y"] and " ".join(lines).count("word") == 20
    table = "<table><tr><td rowspan=2>both<td>a<td>b<tr><td>c<td>d<tr><td colspan=2>wide cell here<td>e</table>"
    first, second, third = render_html(table).splitlines()
    assert first.index("a") == second.index("c") and first.rindex("b") == second.index("d")
    assert third.startswith("wide cell here  e")
