"""The stages of the corpus pipeline on small made-up rows, some of them repeated."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from shoplane.llm.mixing import mix_sources, take_mix
from tests.llm.corpus import SCHEMA, documents


def test_mix_takes_repeated_rows_as_often_as_due(spark):
    rows = [(i, "w " * (1 + i % 7), "en", f"s{i % 3}", "") for i in range(60)]
    rows += rows[:9] + [(i, "other words of this id " * 2, "en", "s0", "") for i in range(5)] + [(99, None, None, None, "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    due: Counter = Counter()
    for row in mix_sources(docs).where("taken > 0").collect():
        due[row["doc_id"], row["size"]] += row["taken"] // row["size"]
    taken = take_mix(docs)
    # The documents and what is due of them are each shuffled once.
    assert taken._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
    assert taken.columns == docs.columns
    assert Counter((r["doc_id"], len(r["text"].split())) for r in taken.collect()) == due


def test_pipeline_of_repeated_rows(spark, tmp_path):
    rows = documents()
    benchmark = [(1, " ".join(rows[1][1].split()[:20]))]
    docs = spark.createDataFrame(rows + rows[:20], SCHEMA).drop("shard")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    texts = {r[0]: r[1] for r in rows}
    kept = Counter(r["doc_id"] for r in out)
    assert kept and max(kept.values()) <= 3
    assert all(r["text"] == texts[r["doc_id"]] for r in out)
    # 7 and 8 copy 6; 60 to 62 hold no letter; 64 and 65 are stars.
    assert not {7, 8, 60, 61, 62, 64, 65} & set(kept)
    assert {r["shard"] for r in out} <= set(range(8))
