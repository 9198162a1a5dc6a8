"""Each stage over the small documents keeps what it should and passes its columns on."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_in_turn(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    docs = given = spark.read.parquet(f"{folder}/documents.parquet")
    counts = []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(str(tmp_path / str(number)))
        docs = spark.read.parquet(str(tmp_path / str(number)))
        counts.append(docs.count())
        if number < 4:
            assert docs.columns == given.columns
        if number == 2:
            assert docs.count() == docs.select("doc_id").distinct().count()
    assert given.count() > counts[0] >= counts[1] > counts[2] > 0 and counts[3] == counts[4]
    assert docs.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 2


def test_null_and_repeated_ids_neither_lose_nor_multiply_documents(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    given = spark.read.parquet(f"{folder}/documents.parquet")
    # Every document also comes twice without an id, and every tenth under the id of another.
    unnamed = given.withColumn("doc_id", F.lit(None).cast("long"))
    docs = given.withColumn("doc_id", F.when(F.col("doc_id") % 10 == 1, F.col("doc_id") - 1).otherwise(F.col("doc_id")))
    docs = docs.unionByName(unnamed).unionByName(unnamed)
    kept = []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        if number == 3:  # One source without ids, each text twice: the mix begins every row once or twice.
            docs = docs.unionByName(docs).withColumn("doc_id", F.lit(None).cast("long")).withColumn("source", F.lit("one"))
        before = docs
        stage(spark, docs, folder).write.parquet(str(tmp_path / str(number)))
        docs = spark.read.parquet(str(tmp_path / str(number)))
        kept.append(docs.count())
        if number == 2:
            texts = {r.text for r in before.select("text").collect()}
            left = [r.text for r in docs.select("text").collect()]
            assert len(left) == len(set(left)) and set(left) <= texts
            assert docs.filter("doc_id IS NULL").count() == 0
            alone = corpus_pipeline.keep_one_of_similar(spark, before.filter("doc_id IS NULL"), folder)
            assert alone.count() == len(left)
        if number == 3:
            had, got = (Counter(r.text for r in df.select("text").collect()) for df in (before, docs))
            assert all(had[text] <= got[text] <= 2 * had[text] for text in had)
    assert kept[3] == kept[4] > 0
