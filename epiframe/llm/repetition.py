"""Find stretches in which a text repeats the same few words over and over.

A run with period q is a stretch whose words equal those q places further on.
Only runs of at least four periods and six words count, so every word of a run
occurs at least four times in any segment around it.  Words that are rarer
split their segment, and the parts are counted again until nothing splits.
What survives is compared with itself at every possible lag.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A run lasts for so many periods and words at least.
PERIODS, WORDS = 4, 6
# Characters searched together, which bounds memory.
CHUNK = 2_000_000


def segments(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs can lie: first place and length of segments whose every word is frequent in them.

    ``words`` are numbers from 0 up and ``text`` rises from one text to the next.
    """
    starts, lengths = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    at, segment = np.arange(len(words)), text
    kinds = int(words.max(initial=0)) + 1
    while len(at):
        first = np.flatnonzero(np.concatenate([[True], (segment[1:] != segment[:-1]) | (at[1:] != at[:-1] + 1)]))
        size = np.diff(first, append=len(at))
        number = np.repeat(np.arange(len(first)), size)
        key = number * kinds + words[at]
        order = np.argsort(key, kind="stable")
        key = key[order]
        same = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        frequent = np.empty(len(at), bool)
        frequent[order] = np.repeat(np.diff(same, append=len(at)) >= PERIODS, np.diff(same, append=len(at)))
        whole = np.logical_and.reduceat(frequent, first)
        done = whole & (size >= WORDS)
        starts.append(at[first[done]])
        lengths.append(size[done])
        again = frequent & np.repeat(~whole, size)
        at, segment = at[again], number[again]
    return np.concatenate(starts), np.concatenate(lengths)


def _stretches(same: np.ndarray, least: int) -> Iterator[tuple[int, int]]:
    """First and last place of every unbroken stretch of at least ``least`` true places."""
    edge = np.flatnonzero(np.diff(np.concatenate([[0], same.view(np.int8), [0]])))
    for a, b in zip(edge[::2], edge[1::2], strict=True):
        if b - a >= least:
            yield int(a), int(b)


def lag_scan(words: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """All runs inside the given segments, as rows of (start, length, period).

    A run of period q agrees with itself at lag q on three whole periods or
    more, so it shows at three successive multiples of q: testing only those
    costs n / q comparisons for each lag instead of n.
    """
    order = np.argsort(-length, kind="stable")
    start, length = start[order], length[order]
    # The longest segments come first, each followed by a number that occurs once.
    end = np.cumsum(length + 1)
    begin = end - length - 1
    row = np.full(int(end[-1]) if len(end) else 0, -1, np.int64)
    inside = np.repeat(start - begin, length) + (np.arange(length.sum()) + np.repeat(np.arange(len(length)), length))
    row[np.arange(length.sum()) + np.repeat(np.arange(len(length)), length)] = words[inside]
    row[end - 1] = -1 - np.arange(len(end))

    found = np.zeros((0, 3), np.int64)
    long = found
    for q in range(1, int(length.max(initial=0)) // PERIODS + 1):
        least = max(WORDS, PERIODS * q)
        upto = int(end[np.searchsorted(-length, -least, side="right") - 1])
        same = row[:upto - q:q] == row[q:upto:q]
        three = same[:-2] & same[1:-1] & same[2:]
        if not three.any():
            continue
        # Inside a run whose period divides q everything repeats after q words as well.
        long = long[long[:, 1] > q]
        known = long[q % long[:, 2] == 0]
        if len(known):
            change = np.zeros(len(three) + 1, np.int64)
            np.add.at(change, np.minimum(-(-known[:, 0] // q), len(three)), 1)
            np.add.at(change, np.minimum((known[:, 0] + known[:, 1] - 1 - q) // q + 1, len(three)), -1)
            three &= np.cumsum(change[:-1]) <= 0
        new = []
        for a, b in _stretches(three, 1):
            low, high = max(0, (a - 1) * q + 1), min(upto - q, (b + 2) * q)
            new += [(low + x, y - x + q, q) for x, y in _stretches(row[low:high] == row[low + q:high + q], least - q)]
        if new:
            found, long = (np.concatenate([runs, np.array(new, np.int64)]) for runs in (found, long))
    if len(found):
        at = np.searchsorted(begin, found[:, 0], side="right") - 1
        found[:, 0] += start[at] - begin[at]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def search(texts: list[str | None]) -> Iterator[tuple[list[tuple[int, int, int]], str]]:
    """For every text its runs, and its words without the repetitions."""
    known: dict[bytes, int] = {}
    split = [(t or "").encode().split() for t in texts]
    size = np.array([len(s) for s in split])
    words = np.fromiter((known.setdefault(w, len(known)) for s in split for w in s), np.int64, size.sum())
    runs = lag_scan(words, *segments(words, np.repeat(np.arange(len(split)), size)))
    first = np.cumsum(size) - size
    cut = np.searchsorted(runs[:, 0], [*first, len(words)])
    for i, own in enumerate(split):
        mine = runs[cut[i]:cut[i + 1]] - [first[i], 0, 0]
        if not len(mine):
            yield [], b" ".join(own).decode()
            continue
        keep = np.ones(len(own), bool)
        for start, length, period in mine:
            keep[start + period:start + length] = False
        yield [tuple(r) for r in mine.tolist()], b" ".join([own[k] for k in np.flatnonzero(keep)]).decode()


def repetitions(text: Column) -> Column:
    """A struct of ``runs``, an array of (start, length, period) in words, and ``collapsed``.

    Words are runs of anything but ASCII white space, compared exactly and
    numbered from 0.  ``runs`` holds every run that no neighbouring word
    extends, under its smallest period, by start and period.  ``collapsed``
    keeps of each run only the first period, and puts one blank between words.
    A null, empty or blank text has no runs and an empty ``collapsed``.
    """
    @F.pandas_udf("runs array<struct<start:long,length:long,period:long>>, collapsed string")
    def find(texts: pd.Series) -> pd.DataFrame:
        chunk = np.cumsum([len(t or "") for t in texts]) // CHUNK
        rows = [r for part in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(chunk)) + 1) if len(part)
                for r in search([texts.iloc[i] for i in part])]
        return pd.DataFrame(rows, columns=["runs", "collapsed"], dtype=object)
    return find(text)


def repeated_words(docs: DataFrame) -> DataFrame:
    """Every document's periodic runs: doc_id, runs and collapsed, see ``repetitions``.

    One row per input row, repeated and null ids included; other columns are
    ignored, and an empty table gives an empty result.
    """
    return docs.select("doc_id", repetitions(F.col("text")).alias("found")).select("doc_id", "found.*")
