"""The attention model against a plain computation, and word scores against plain counts."""

from __future__ import annotations

import math
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np

from epiframe.llm import lm_scores
from epiframe.llm.attention import (BEFORE, BY_PIECE, COMMON, FRESH, PARTS, Attention, Learner, Scratch, _exp, _row_sums,
                                    _sorted_sums, train, windows)
from epiframe.llm.common import stored


def test_windows_score_every_place_once():
    length = np.array([1, FRESH, 100, 3 * FRESH + 1])
    place, owner = windows(length)
    fresh = place[:, BEFORE:]
    assert np.sort(fresh[fresh >= 0]).tolist() == list(range(length.sum()))
    first = np.cumsum(length) - length
    for row, o in zip(place, owner, strict=True):
        real = row[row >= 0]
        assert (real >= first[o]).all() and (real < first[o] + length[o]).all()


def test_scores_equal_attention_written_out():
    rng = np.random.default_rng(1)
    usual = rng.dirichlet(np.ones(12))
    model = Attention.start(usual, rng)
    model.near = rng.normal(size=model.near.shape).astype(np.float32)
    length = np.array([3, 70])
    pieces, after = rng.integers(0, 12, (2, length.sum()))
    got = model.log10(pieces, after, length, rows=2)
    for k, start in enumerate([0, 3]):
        total = 0.0
        for t in range(length[k]):
            context = range(max(0, t // FRESH * FRESH - BEFORE), t + 1)
            q = model.query[pieces[start + t]]
            w = np.array([math.exp(q @ model.key[pieces[start + s]] + model.near[t - s])
                          for s in context])
            seen = model.own[pieces[start + t]] + w @ model.value[pieces[start:][context]] / w.sum()
            part = np.exp(seen @ model.out + model.bias)
            total += math.log10(part / part.sum() @ model.mixture[after[start + t]])
        assert math.isclose(got[k], total, rel_tol=1e-4)
    assert np.allclose(model.mixture.sum(axis=0), 1, atol=1e-4)


def test_training_learns_a_pattern_that_needs_context():
    rng = np.random.default_rng(2)
    rows = [np.tile(rng.permutation(6)[:3], 20) for _ in range(300)]
    pieces, after = np.concatenate([r[:-1] for r in rows]), np.concatenate([r[1:] for r in rows])
    length = np.array([len(r) - 1 for r in rows])
    model = train(pieces, after, length, np.full(6, 1 / 6), passes=30)
    score = model.log10(pieces, after, length).sum() / len(pieces)
    assert score > -0.35  # an even guess among the two other letters or more costs 0.5 and up
    assert np.allclose(model.mixture.sum(axis=0), 1, atol=1e-3)


def test_rows_are_added_up_by_piece():
    rng = np.random.default_rng(5)
    for n in (3, 16, 500):
        rows, values = rng.zipf(1.3, n) % 40, rng.normal(size=(n, 5)).astype(np.float32)
        expected = np.zeros((40, 5))
        np.add.at(expected, rows, values)
        at, sums = _row_sums(rows, values, Scratch())
        assert at.tolist() == sorted(set(rows.tolist()))
        assert np.allclose(sums, expected[at], atol=1e-4)


def test_sums_by_piece_take_a_factor_for_each_row():
    rng = np.random.default_rng(7)
    for n in (3, 16, 500):
        rows, values, factor = np.sort(rng.zipf(1.3, n) % 40), rng.normal(size=(n, 5)).astype(np.float32), rng.random(n).astype(np.float32)
        expected = np.zeros((40, 5))
        np.add.at(expected, rows, values * factor[:, None])
        at, sums = _sorted_sums(rows, values, Scratch(), factor)
        assert at.tolist() == np.unique(rows).tolist()
        assert np.allclose(sums, expected[at], atol=1e-4)


def test_weights_are_capped_only_above_sixty():
    assert np.allclose(_exp(np.array([0, 60, 61, 1000], np.float32)), np.exp([0, 60, 60, 60]), rtol=1e-5)


def test_training_steps_follow_the_slope_of_the_score():
    rng = np.random.default_rng(8)
    model = Attention.start(rng.dirichlet(np.ones(12)), rng)
    model.near, model.bias = (rng.normal(size=x.shape).astype(np.float32) for x in (model.near, model.bias))
    length = np.array([3, 70])
    pieces, after = rng.integers(0, 12, (2, length.sum()))
    loss = lambda: -model.log10(pieces, after, length).sum() * math.log(10) / len(after)
    expected = {}
    for name in BY_PIECE + COMMON:
        weights = getattr(model, name).reshape(-1)
        for i in range(min(12, len(weights))):
            kept, sides = weights[i], []
            for step in (0.02, -0.02):
                weights[i] = kept + step
                sides.append(loss())
            weights[i] = kept
            expected[name, i] = (sides[0] - sides[1]) / 0.04
    place, _ = windows(length)
    fresh = place[:, BEFORE:]
    learner = Learner(model, 0.003)
    learner.step(np.append(pieces, 12)[place], fresh >= 0, after[fresh[fresh >= 0]])
    for (name, i), slope in expected.items():
        # After one step the spread is a hundredth of the squared slope.
        assert math.isclose(math.sqrt(100 * learner.spread[name].reshape(-1)[i]), abs(slope), rel_tol=0.02, abs_tol=2e-4), (name, i)


def test_training_steps_use_their_memory_again():
    rng = np.random.default_rng(6)
    learner = Learner(Attention.start(np.full(50, 0.02), rng), 0.003)
    window = rng.integers(0, 50, (256, BEFORE + FRESH))
    real = np.ones((256, FRESH), bool)
    step = lambda: learner.step(window, real, rng.integers(0, 50, real.size))
    step()
    tracemalloc.start()
    step()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < real.size * PARTS * 4  # one table with the weight of each distribution at every place


def test_word_scores_equal_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(lm_scores, "HEAD", 20)
    rng = np.random.default_rng(3)
    vocabulary = [f"w{i}É" for i in range(300)]
    texts = [" ".join(vocabulary[int(i)] for i in rng.zipf(1.3, 50) % 300) for _ in range(200)]
    texts += [None, "", " \x0b", "W1É w1É w1é new", "long " * 40000]
    rows = [(i, t, 0.0) for i, t in enumerate(texts)] + [(3, texts[3], 1.0), (None, "w1É", 1.0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, score double")
    got = sorted(lm_scores.scored_documents(df).collect(), key=lambda r: (r.doc_id is None, r.doc_id))
    words = lambda t: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None]
    held = lambda i: i is not None and zlib.crc32(str(i).encode()) % 5 == 1
    count = Counter(w for i, t, _ in rows if not held(i) for w in words(t))
    total = sum(count.values())
    for r, (i, t, _) in zip(got, sorted(rows, key=lambda r: (r[0] is None, r[0])), strict=True):
        tokens = words(t)
        base = sum(math.log10((count[w] + 0.5) / (total + 0.5 * (len(count) + 1))) for w in tokens)
        assert (r.doc_id, r.held_out, r.n_tokens, r.train_tokens) == (i, held(i), len(tokens), total)
        assert r.n_known == sum(count[w] > 0 for w in tokens)
        assert math.isclose(r.base_score, base, rel_tol=1e-9)
        assert -math.inf < r.score < 0
    assert lm_scores.scored_documents(stored(df.limit(0), "no_documents")).count() == 0


def test_a_file_without_rows_does_no_harm(spark):
    docs = stored(spark.createDataFrame([(0, "one two"), (2, "two")], "doc_id long, text string").repartition(5), "few_rows")
    assert [r.n_known for r in sorted(lm_scores.scored_documents(docs).collect())] == [3, 2]


def test_context_is_learned_from_all_documents(spark):
    rng = np.random.default_rng(4)
    # Each text repeats three of its own words, so context tells what follows.
    colours = ["red", "blue", "green", "black", "white", "brown"]
    texts = [" ".join(list(rng.permutation(colours)[:3]) * 20) for _ in range(4000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    with open(lm_scores.default_vocabulary(), "rb") as f:
        ranks = f.read()
    known = lm_scores.Words(ranks)
    read = lambda some: lm_scores._sequences([known.numbers(t.encode().split()) for t in some], known, 50256)
    pieces, after, length = read(texts)
    usual = np.bincount(after, minlength=50257) + 0.5
    start = train(*read(texts[:20]), usual / usual.sum())
    model = lm_scores.learn_all(docs, start, usual / usual.sum(), ranks)
    before, now = (m.log10(pieces, after, length).sum() / len(after) for m in (start, model))
    assert now > before + 0.02
