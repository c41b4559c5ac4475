"""Stages of the corpus pipeline on a stored table and on odd rows."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from epiframe.llm.common import stored
from epiframe.llm.simhash import one_per_group


def test_every_stage_takes_effect_and_keeps_most(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    docs = docs.unionByName(docs.limit(1).withColumn("text", F.lit("1234 5678")).withColumn("doc_id", F.lit(-1).cast("long")))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf001)
        assert kept.schema == docs.schema
        assert 0.7 * docs.count() < kept.count() < docs.count(), name
        assert kept.exceptAll(docs).isEmpty()


def test_the_whole_pipeline(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    mixed = corpus_pipeline.run(spark, sf001)
    assert mixed.columns == docs.columns
    assert mixed.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 3
    assert mixed.select("doc_id").distinct().join(docs, "doc_id", "left_anti").isEmpty()


def test_one_row_stays_of_repeated_rows(spark):
    rows = [(3, "a b c d e"), (3, "a b c d e"), (5, "A b c d e"), (7, "f g h i j k"), (None, "f g h i j k"), (None, None)]
    left = one_per_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id or 0, r.text or "") for r in left.collect()) == [
        (0, ""), (3, "a b c d e"), (7, "f g h i j k")]


def test_texts_in_several_known_languages_stay(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    longest = docs.where("lang is not null").groupBy("lang").agg(F.max_by("text", F.length("text")).alias("text")).orderBy("lang")
    # A made-up text that switches between all languages, with as many words of each.
    mixed = " ".join(" ".join(r.text.split()[:40]) for r in longest.collect())
    made = docs.limit(1).withColumn("doc_id", F.lit(-1).cast("long")).withColumn("text", F.lit(mixed))
    kept = corpus_pipeline.keep_known_languages(spark, docs.unionByName(made), sf001)
    assert kept.where("doc_id = -1").count() == 1


def test_stages_on_odd_and_missing_rows(spark, tmp_path):
    # Made-up insults teach the first stage; the other rows are odd.
    rows = [(i, "you gnarfl" if i % 4 == 0 else f"you friend number{i} are welcome here", "en", f"s{i % 2}", 9, "x") for i in range(60)]
    rows += [(70, None, None, None, None, "x"), (71, "", "en", "s0", 0, None), (None, "you friend again", "en", None, 3, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, `meta.lang` string")
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(60)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, "nothing of this kind")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    mixed = corpus_pipeline.run(spark, str(tmp_path))
    assert mixed.columns == docs.columns and not {r.doc_id for r in mixed.collect()} & set(range(0, 60, 4))
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, stored(docs.limit(0), "no_documents"), str(tmp_path)).count() == 0, name
