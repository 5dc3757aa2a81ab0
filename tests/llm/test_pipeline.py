"""The corpus pipeline end to end on a small folder of tables."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.conftest import prose


def test_pipeline_keeps_clean_documents_once(spark, make, scratch):
    texts = {i: prose(i, 150) for i in range(60)}
    rows = [(i, f"s{i % 3}", t) for i, t in texts.items()]
    item = prose(999, 40)
    rows += [(100, "s0", texts[5]), (101, "s1", item), (102, "s2", None)]
    make(rows).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    spark.createDataFrame([(i, 1) for i in texts], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == make([]).columns or set(docs.columns) == set(make([]).columns)
    kept = {r["doc_id"] for r in docs.collect()}
    assert kept == {*texts, 102}
    mixed = corpus_pipeline.run(spark, scratch).collect()
    assert {r["doc_id"] for r in mixed} <= set(texts) and all(r["taken"] > 0 for r in mixed)


def test_mix_keeps_documents_without_id(spark, make, scratch):
    rows = [(None, "a", prose(1, 40)), (None, "a", prose(2, 50)), (3, "a", prose(3, 60))]
    got = corpus_pipeline.mix(spark, make(rows), scratch).collect()
    assert sorted((r["text"], r["size"], r["taken"]) for r in got) == sorted((t, n, n) for (*_, t), n in zip(rows, (40, 50, 60)))


def test_stages_bear_any_further_columns(spark, make, scratch):
    # Named like the columns that stages add for themselves.
    extra = ["text_hash", "of", "slot", "key", "row", "keys", "line", "parts", "gone", "keeper", "n", "component_id",
             "share", "run", "source_no", "begin", "node", "doc", "contaminated", "words"]
    docs = make([(i, "a", prose(i, 60)) for i in range(5)]).withColumns({c: F.lit("x") for c in extra})
    spark.createDataFrame([(1, prose(9, 40))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[1:]:
        docs = stage(spark, docs, scratch)
        assert docs.count() == 5 and set(extra) < set(docs.columns)
