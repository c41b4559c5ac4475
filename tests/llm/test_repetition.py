"""Periodic runs against a search that tries every stretch."""

from __future__ import annotations

import numpy as np

from epiframe.llm.common import stored
from epiframe.llm.repetition import repeated_words, search


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Extend every (start, period) as far as it goes; keep maximal runs without a smaller period."""
    found = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(6, 4 * q) and not any(
                    all(words[k] == words[k + p] for k in range(i, j + q - p)) for p in range(1, q)):
                found.append((i, j + q - i, q))
            i = max(j, i + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up_texts(rng: np.random.Generator, n: int):
    for _ in range(n):
        words = [str(w) for w in rng.integers(0, rng.choice([2, 3, 5, 50]), rng.integers(0, 120))]
        for _ in range(rng.integers(0, 4)):
            unit = [str(w) for w in rng.integers(0, rng.choice([1, 2, 4]), rng.integers(1, 12))]
            at, size = rng.integers(0, len(words) + 1), rng.integers(1, 7 * len(unit))
            words[at:at] = (unit * 8)[:size]
        yield " ".join(words)


def test_runs_equal_exhaustive_search():
    texts = list(made_up_texts(np.random.default_rng(5), 600))
    some = 0
    for text, (runs, collapsed) in zip(texts, search(texts), strict=True):
        words = text.split()
        assert runs == plain_runs(words), text
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert collapsed == " ".join(w for k, w in enumerate(words) if k not in gone)
        some += len(runs)
    assert some > 300


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " \x0b\n"), (4, "a " * 50_000), (5, "É b\tc " * 5), (5, "a b"), (None, "x x x x x x"),
            (7, "A a " * 3 + "A"), (8, "once " + "the same words again " * 20_000 + "end")]
    docs = stored(spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, runs string"), "odd_texts")
    got = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in repeated_words(docs).collect()]
    expected = [(1, [], ""), (2, [], ""), (3, [], ""), (4, [(0, 50_000, 1)], "a"), (5, [(0, 10, 2)], "É b c"), (5, [], "a b"),
                (None, [(0, 6, 1)], "x"), (7, [], "A a A a A a A"), (8, [(1, 80_000, 4)], "once the same words again end")]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert repeated_words(stored(docs.limit(0), "no_texts")).count() == 0
