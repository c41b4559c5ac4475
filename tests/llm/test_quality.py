"""The byte network against plain sums and measured slopes, and its accuracy on held-out documents."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from epiframe.llm.common import stored
from epiframe.llm.quality import CHUNK, STEP, WIDTH, Network, chunks, document_quality, scored_documents


def test_chunks_cover_whole_texts():
    texts = ["", None, "ab", "é" * 300, "x" * CHUNK, "y" * (CHUNK + 1), "z" * 5000]
    rows, places, count = chunks(texts)
    first = np.cumsum(count) - count
    for text, a, n in zip(texts, first, count, strict=True):
        coded = (text or "").encode()
        for k in range(n):
            piece = coded[k * STEP:k * STEP + CHUNK]
            assert rows[a + k].tobytes() == piece.ljust(CHUNK, b"\0") and places[a + k] == max(1, len(piece) - WIDTH + 1)
        assert (n - 1) * STEP + CHUNK >= len(coded) and (n == 1 or (n - 2) * STEP + CHUNK < len(coded))


def test_scores_and_slopes_equal_plain_computation():
    rng = np.random.default_rng(8)
    net = Network.fresh(rng)
    for name in vars(net):
        setattr(net, name, getattr(net, name).astype(np.float64))
    texts = ["".join(chr(97 + c) for c in rng.integers(0, 20, n)) for n in (3, 40, 700, 1500)]
    good, weight = np.array([1, 0, 1, 0]), np.array([1.0, 2.0, 1.0, 0.5])

    def plain(text: str) -> float:
        coded, hidden = text.encode(), []
        for a in range(0, max(1, len(coded) - CHUNK + STEP), STEP):
            piece = coded[a:a + CHUNK]
            n = max(1, len(piece) - WIDTH + 1)
            piece = piece.ljust(WIDTH, b"\0")
            strongest = np.max([sum(net.filters[j, piece[i + j]] for j in range(WIDTH)) for i in range(n)], axis=0)
            seen = [*np.maximum(strongest + net.start, 0), np.log(n) / np.log(CHUNK - WIDTH + 1)]
            hidden.append(np.maximum(seen @ net.hidden + net.hidden_start, 0))
        return 1 / (1 + np.exp(-(np.mean(hidden, axis=0) @ net.out + net.out_start[0])))

    assert np.allclose(net.scores(texts), [plain(t) for t in texts], atol=1e-5)

    def loss() -> float:
        p = net.scores(texts)
        return -(weight * np.where(good, np.log(p), np.log(1 - p))).sum() / weight.sum()

    for name, slope in zip(vars(net), net.slopes(texts, good, weight), strict=True):
        array = getattr(net, name)
        steepest = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        before = array[steepest]
        array[steepest] = before + 1e-3
        up = loss()
        array[steepest] = before - 1e-3
        assert np.isclose((up - loss()) / 2e-3, slope[steepest], rtol=0.05, atol=1e-4), name
        array[steepest] = before


def test_quality_of_held_out_documents(spark, sf001):
    rows = document_quality(spark, sf001).join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").where("held_out")
    good, bad = (rows.where(F.col("quality") == v).agg(F.avg("score"), F.avg("predicted")).first() for v in (1, 0))
    assert good[0] > bad[0] + 0.5 and good[1] > 0.9


def test_quality_of_odd_rows(spark):
    # Made-up junk: every fourth text shouts.
    rows = [(i, "WOW!!! BUY!!! NOW!!! " * 9 if i % 4 == 0 else f"some quiet words about number {i}, " * 5, "x") for i in range(300)]
    rows += [(500, None, "x"), (501, "", "x"), (503, "WOW!!! BUY!!! NOW!!! " * 20_000, "x"), (7, rows[7][1], "x"), (None, "quiet words " * 9, "x")]
    docs = stored(spark.createDataFrame(rows, "doc_id long, text string, score string"), "texts")
    labels = spark.createDataFrame([(i, int(i % 4 != 0), 0) for i in range(300)] + [(None, 1, 1), (7, None, 0)], "doc_id long, quality int, toxic int")
    got = scored_documents(docs, labels).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    assert all(r.predicted == int(r.doc_id % 4 != 0) for r in got if r.doc_id is not None and r.doc_id < 300)
    empty = {r.score for r in got if r.doc_id in (500, 501)}
    assert len(empty) == 1 and next(r for r in got if r.doc_id == 503).predicted == 0
    assert {r.score for r in scored_documents(docs, labels.limit(0)).collect()} == {0.5}
    assert scored_documents(stored(docs.limit(0), "no_texts"), labels).count() == 0
