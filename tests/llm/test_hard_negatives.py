"""Hard negatives against scores of all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from epiframe.llm import hard_negatives as mining
from epiframe.llm.common import stored


def plain(rows: list[tuple]) -> list[tuple]:
    ok = [(i, [math.floor(256 * x) for x in v], label) for i, v, label, *_ in rows
          if i is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for n, (anchor, a, label) in enumerate(ok):
        if anchor % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, v, strict=True)), i, other == label)
                        for m, (i, v, other) in enumerate(ok) if m != n and len(v) == len(a))
        for p, positive, _ in [s for s in scored if s[2]][:5]:
            window = [(s, i) for s, i, same in scored if not same and 80 * -p <= 100 * -s <= 100 * -p]
            out += [(anchor, positive, k + 1, i, -p, -s) for k, (s, i) in enumerate(window[:5])]
    return sorted(out)


@pytest.mark.parametrize("spread", [0.0, 0.1, 1.0])
def test_negatives_equal_all_pairs(spark, monkeypatch, spread):
    monkeypatch.setattr(mining, "TILE", 400)
    monkeypatch.setattr(mining, "PART", 30)
    rng = np.random.default_rng(6)
    middle = rng.normal(size=(6, 5))
    rows = [(int(i), [float(x) for x in middle[rng.integers(6)] + spread * rng.normal(size=5)], int(rng.integers(3)), "x") for i in range(400)]
    rows += [(410, None, 1, "x"), (420, [float("nan")] * 5, 1, "x"), (430, [1.0, None, 0.0, 0.0, 0.0], 1, "x"), (440, [1.0] * 5, None, "x"),
             (450, [0.0] * 5, 1, "x"), (460, [3.0, 4.0], 1, "x"), (461, [3.0, 4.0], 1, "x"), (463, [3.0, 3.5], 2, "x"), (470, [1e12] * 5, 0, "x"),
             (None, [1.0] * 5, 1, "x"), (480, [], 1, "x"), *rows[:15]]
    vectors = stored(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, norm string").repartition(3), "vectors")
    found = mining.hard_negatives(vectors, F.col("vec_id") % 10 == 0)
    expected = [r for r in plain(rows)]
    assert sorted(map(tuple, found.collect())) == expected and len(expected) > 100


def test_bounds_hold_for_every_pair():
    rng = np.random.default_rng(7)
    a, b = np.floor(256 * rng.normal(size=(40, 6))), np.floor(256 * rng.normal(size=(60, 6)))
    axes = np.linalg.qr(rng.normal(size=(6, 6)))[0][:, :3]
    known = [(np.linalg.norm(x, axis=1), np.arccos(x @ axes / np.linalg.norm(x, axis=1)[:, None])) for x in (a, b)]
    low, high = mining.bounds(*known[0], *known[1])
    score = mining.scores(a, b)
    assert (low <= score).all() and (score <= high).all() and (high - low < 2 * np.outer(known[0][0], known[1][0])).any()


def test_no_vectors_no_negatives(spark):
    empty = stored(spark.createDataFrame([], "vec_id long, embedding array<float>, label int"), "no_vectors")
    assert mining.hard_negatives(empty, F.col("vec_id") % 10 == 0).count() == 0
