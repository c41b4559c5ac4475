"""Language and toxicity on small made-up rows, with held-out accuracy on a stored table."""

from __future__ import annotations

from itertools import product

import numpy as np
from pyspark.sql import functions as F

from epiframe.llm.common import stored
from epiframe.llm.language import document_languages, forward_backward, labelled_languages
from epiframe.llm.toxicity import Lexicon, density, document_toxicity, fold_text, scored_documents


def test_forward_backward_equals_enumeration():
    rng = np.random.default_rng(0)
    for lengths in ([5, 3, 1], [1], [2, 2], [4, 1, 1]):
        score, move = rng.normal(size=(max(lengths), len(lengths), 3)), rng.normal(size=(3, 3))
        both, moves = forward_backward(score, np.array(lengths), move)
        expected = np.zeros((3, 3))
        for j, n in enumerate(lengths):
            paths = list(product(range(3), repeat=n))
            weight = np.array([np.exp(sum(score[t, j, p[t]] for t in range(n)) + sum(
                move[a, b] for a, b in zip(p, p[1:], strict=False))) for p in paths])
            weight /= weight.sum()
            for t in range(n):
                assert np.allclose(both[t, j], [weight[[p[t] == k for p in paths]].sum() for k in range(3)])
            for p, w in zip(paths, weight, strict=True):
                for a, b in zip(p, p[1:], strict=False):
                    expected[a, b] += w
            assert not both[n:, j].any()
        assert np.allclose(moves, expected)


def test_languages_of_held_out_documents(spark, sf001):
    found = document_languages(spark, sf001).join(
        spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id")
    right, low, high = found.where("held_out").select(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.min("score"), F.max("score")).first()
    assert right > 0.97 and 0 <= low <= high <= 1


def test_languages_of_odd_rows(spark):
    rows = [(i, f"{w} {w}ing the {w}", "en", 0) for i, w in enumerate(["walk", "talk", "sing", "run"] * 20)]
    rows += [(100 + i, f"{w} ¡el {w}ción! la {w}", "es", 1) for i, w in enumerate(["na", "cora", "emo", "ac"] * 20)]
    odd = [(200, None, "en", 0), (201, "", None, 0), (202, "12 - 7!", "es", 0), (203, "the " * 30000, None, 0),
           (None, "la nación", None, 0), (None, None, None, None)]
    df = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, score int")
    got = {r.doc_id: r for r in labelled_languages(df).where("doc_id >= 200").collect()}
    assert [(got[i].lang_pred, got[i].score == 0) for i in range(200, 204)] == [("und", True)] * 3 + [("en", False)]
    assert labelled_languages(df).count() == len(rows + odd)
    assert {r.lang_pred for r in labelled_languages(df.withColumn("lang", F.lit(None).cast("string"))).collect()} == {"und"}
    assert labelled_languages(df.limit(0)).count() == 0


def test_folding_finds_disguised_words_but_not_exceptions():
    found = Lexicon({" trash ": 4.0, " idio": 5.0}, ("trash can",)).automaton()
    assert fold_text("TR4SH, \tоk") == " trash ok "  # with a Cyrillic o
    assert density("what TR4SH!", found) == density("what trash", found) > 0
    assert density("1di​ots ｉdiotic", found) > density("idiots only here", found)
    assert density("a trash can", found) == density("mytrash trashy", found) == density(None, found) == 0
    assert density("a trash can of trash", found) > 0
    assert density("trash " + "word " * 10, found) > density("trash " + "word " * 1000, found)


def test_toxicity_of_held_out_documents(spark, sf001):
    rows = document_toxicity(spark, sf001).join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id")
    clean, toxic = (rows.where(f"held_out and toxic = {v}").agg(F.avg("score")).first()[0] for v in (0, 1))
    assert toxic > clean + 0.3


def test_toxicity_of_odd_rows(spark):
    # Made-up insults, so that the lexicon has something to learn.
    rows = [(i, f"some words number{i} " + ("you gnarfl" if i % 4 == 0 else "you friend"), "x") for i in range(400)]
    rows += [(500, None, "x"), (501, "", "x"), (502, "GNАRFL", "x"), (None, "gnarfl", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(400)] + [(500, 1, 0), (None, 1, 1), (7, 0, None)],
                                   "doc_id long, quality int, toxic int")
    got = scored_documents(docs, labels).collect()
    assert len(got) == len(rows)
    assert all(r.predicted == int(r.doc_id is None or r.doc_id == 502 or (r.doc_id < 400 and r.doc_id % 4 == 0)) for r in got)
    assert {r.score for r in scored_documents(docs, labels.limit(0)).collect()} == {0.0}
    assert scored_documents(docs.limit(0), labels).count() == 0


def test_toxicity_means_the_same_in_a_smaller_sample(spark):
    # Made-up insults: every tenth text is toxic, and half of those show it.
    docs = spark.createDataFrame([(i, "you gnarfl" if i % 20 == 0 else "you friend") for i in range(4000)], "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 10 == 0).cast("int").alias("toxic"))
    for rows in (200, 5000):
        unseen = scored_documents(docs, labels, rows).where("doc_id = 1").first().score
        assert abs(unseen - 1 / 19) < 0.02


def test_texts_without_letters_have_no_language(spark):
    rows = [(i, f"{w} and {w}ing", "en") for i, w in enumerate(["walk", "talk", "sing", "run"] * 20)] + [(200, "½ ² ①", "en"), (201, "Ⅷ ½ walk", "en")]
    got = labelled_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string")).where("doc_id >= 200").collect()
    assert [(r.lang_pred, r.score > 0) for r in sorted(got)] == [("und", False), ("en", True)]


def test_toxicity_with_one_class_or_nothing_in_a_file(spark):
    # Made-up insults; each class stands in files of its own.
    docs = spark.createDataFrame([(i, "you gnarfl" if i < 40 else "you friend") for i in range(400)], "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") < 40).cast("int").alias("toxic"))
    got = scored_documents(stored(docs.repartitionByRange(9, "doc_id"), "by_class"), labels).collect()
    assert all(r.predicted == int(r.doc_id < 40) for r in got) and len(got) == 400
    empty = stored(docs.limit(0), "no_documents")
    assert scored_documents(empty, labels).count() == labelled_languages(empty.withColumn("lang", F.lit("en"))).count() == 0
