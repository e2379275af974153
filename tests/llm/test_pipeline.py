"""The pipeline's stages: what they keep, and how a later run goes on."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pulsekit.llm import near_duplicates
from pulsekit.sources.storage import WORK_DIR


def test_texts_that_share_an_id_keep_all_their_links(spark):
    draw = random.Random(2)
    one, two = ([f"w{draw.randint(0, 5000)}" for _ in range(200)] for _ in range(2))
    near = [" ".join(x) for x in (one, [*one[:-1], "changed"], two, [*two[:-1], "changed"])]
    rows = spark.createDataFrame([(5, near[0]), (7, near[1]), (5, near[2]), (9, near[3]), (5, "short")], "doc_id long, text string")
    got = sorted((r.doc_id, r.class_id, r.n_links) for r in near_duplicates.join_documents(rows).collect())
    assert got == [(5, 5, 0), (5, 5, 1), (5, 5, 1), (7, 5, 1), (9, 5, 1)]


def test_stages_keep_columns_that_operators_also_use(spark, scratch):
    # Made-up documents: good ones are sentences, bad ones are runs of symbols.
    draw = random.Random(1)
    texts = [" ".join(draw.choice(["the", "river", "runs", "past", "a", "mill"]) for _ in range(80)) if i % 2 else "#$ |" * 80 for i in range(200)]
    docs = spark.createDataFrame([(i, t, 7.5, ["mine"], -1) for i, t in enumerate(texts)], "doc_id long, text string, score double, items array<string>, n_words int")
    docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality")).write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, " ".join(f"b{i}" for i in range(20)))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    taken = docs.union(spark.createDataFrame([(999, "see " + " ".join(f"B{i}" for i in range(20)), 7.5, ["mine"], -1)], docs.schema))
    good = corpus_pipeline.keep_good(spark, docs, scratch)
    assert {r.doc_id % 2 for r in good.collect()} == {1} and good.count() == 100
    clean = corpus_pipeline.drop_benchmark_text(spark, taken, scratch)
    assert clean.count() == 200 and clean.where("doc_id = 999").isEmpty()
    for kept in (good, clean):
        assert kept.columns == docs.columns
        assert kept.where("score <> 7.5 or items[0] <> 'mine' or n_words <> -1").isEmpty()


def test_a_stopped_run_goes_on_after_its_last_stage(spark, scratch, monkeypatch):
    calls, stop = [], [True]

    def stage(name):
        def run(spark, docs, tables_dir):
            calls.append(name)
            if name == "third" and stop[0]:
                raise RuntimeError("stopped")
            return docs.withColumn(name, F.lit(len(calls)))

        return name, run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage(name) for name in ("first", "second", "third")])
    spark.range(3).withColumnRenamed("id", "doc_id").write.parquet(f"{scratch}/documents.parquet")
    spark.conf.set(WORK_DIR, f"{scratch}/work")
    try:
        with pytest.raises(RuntimeError):
            corpus_pipeline.run(spark, scratch)
        stop[0] = False
        for _ in range(2):
            assert {tuple(r)[1:] for r in corpus_pipeline.run(spark, scratch).collect()} == {(1, 2, 4)}
    finally:
        spark.conf.unset(WORK_DIR)
    assert calls == ["first", "second", "third", "third"]
