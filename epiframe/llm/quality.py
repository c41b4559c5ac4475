"""Score the quality of documents with a small convolutional network over their bytes.

A text is cut into overlapping chunks that cover all of it.  Learned filters
respond to every few bytes in a row, and each keeps its strongest response in a
chunk.  Which responses occur, and which are missing, tells good prose from
junk such as shouting, tables, stray signs or one word over and over.  A hidden
layer judges every chunk; the mean over chunks gives the text's probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.llm.common import fold, read_table
from epiframe.llm.toxicity import labelled_sample

# Bytes that a filter sees, and the bytes of a chunk, of which the last ones are also the next chunk's first.
WIDTH, CHUNK, STEP = 6, 512, 448
FILTERS, HIDDEN = 24, 16
PLACES = CHUNK - WIDTH + 1
# Chunks passed through the filters together: small enough for the processor's cache.
TOGETHER = 32


def chunks(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All chunks as rows of bytes, the places of each where a filter can stand, and the number of chunks per text.

    A last chunk ends in zero bytes.  Every text has a chunk, even an empty one.
    """
    coded = [(t or "").encode() for t in texts]
    size = np.array([len(c) for c in coded])
    count = np.maximum(1, -(-(size - CHUNK + STEP) // STEP))
    at = (np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)) * STEP
    flat = np.frombuffer(b"".join([*coded, bytes(CHUNK)]), np.uint8)
    rows = np.lib.stride_tricks.sliding_window_view(flat, CHUNK)[at + np.repeat(np.cumsum(size) - size, count)]
    own = np.minimum(CHUNK, np.repeat(size, count) - at)
    rows[np.arange(CHUNK) >= own[:, None]] = 0
    return rows, np.maximum(1, own - WIDTH + 1), count


@dataclass
class Network:
    """``filters`` holds each filter's weight for each byte at each of WIDTH places."""

    filters: np.ndarray
    start: np.ndarray
    hidden: np.ndarray
    hidden_start: np.ndarray
    out: np.ndarray
    out_start: np.ndarray

    @classmethod
    def fresh(cls, rng: np.random.Generator) -> Network:
        draw = lambda size, *shape: rng.normal(0, size, shape).astype(np.float32)
        zeros = lambda n: np.zeros(n, np.float32)
        return cls(draw(0.3, WIDTH, 256, FILTERS), zeros(FILTERS), draw(0.3, FILTERS + 1, HIDDEN), zeros(HIDDEN), draw(0.3, HIDDEN), zeros(1))

    def responses(self, rows: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Every filter's response at every place of every chunk."""
        total = self.filters[0].take(rows[:, :PLACES], 0)
        for j in range(1, WIDTH):
            total += self.filters[j].take(rows[:, j:j + PLACES], 0)
        for i in np.flatnonzero(places < PLACES):
            total[i, places[i]:] = -1e9
        return total

    def judge(self, strongest: np.ndarray, places: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, ...]:
        """Inputs and values of the hidden layer for every chunk, their mean per text, and the text's log-odds."""
        # A short chunk has fewer chances of a strong response, so its size counts as well.
        seen = np.column_stack([np.maximum(strongest + self.start, 0), np.log(places) / np.log(PLACES)]).astype(np.float32)
        hidden = np.maximum(seen @ self.hidden + self.hidden_start, 0)
        mean = np.add.reduceat(hidden, np.cumsum(count) - count, axis=0) / count[:, None]
        return seen, hidden, mean, mean @ self.out + self.out_start

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Every text's probability of being good."""
        rows, places, count = chunks(texts)
        strongest = np.concatenate([self.responses(rows[i:i + TOGETHER], places[i:i + TOGETHER]).max(axis=1)
                                    for i in range(0, len(rows), TOGETHER)])
        return 1 / (1 + np.exp(-self.judge(strongest, places, count)[-1].astype(float)))

    def slopes(self, texts: list[str], good: np.ndarray, weight: np.ndarray) -> list[np.ndarray]:
        """Slope of the weighted log-loss for each of the network's arrays."""
        rows, places, count = chunks(texts)
        best, strongest = [], []
        for i in range(0, len(rows), TOGETHER):
            response = self.responses(rows[i:i + TOGETHER], places[i:i + TOGETHER])
            best.append(response.argmax(axis=1))
            strongest.append(np.take_along_axis(response, best[-1][:, None], 1)[:, 0])
        best = np.concatenate(best)
        seen, hidden, mean, odds = self.judge(np.concatenate(strongest), places, count)
        off = (weight * (1 / (1 + np.exp(-odds)) - good) / weight.sum()).astype(np.float32)
        at_hidden = np.repeat(off / count, count)[:, None] * self.out * (hidden > 0)
        at_seen = (at_hidden @ self.hidden.T * (seen > 0))[:, :-1]
        filters = np.zeros_like(self.filters)
        for j in range(WIDTH):
            np.add.at(filters[j], (np.take_along_axis(rows, best + j, 1), np.arange(FILTERS)), at_seen)
        return [filters, at_seen.sum(axis=0), seen.T @ at_hidden, at_hidden.sum(axis=0), off @ mean, off.sum(keepdims=True)]


def train(sample: pd.DataFrame, passes: int = 10, batch: int = 32, rate: float = 0.01, seed: int = 17) -> Network:
    """Fit a network to ``sample(text, quality, weight)`` by adaptive gradient steps."""
    rng = np.random.default_rng(seed)
    network = Network.fresh(rng)
    names = [f.name for f in fields(network)]
    means, squares = ([np.zeros_like(getattr(network, n)) for n in names] for _ in range(2))
    texts, good, weight = (sample[c].to_numpy() for c in ("text", "quality", "weight"))
    step, last = 0, passes * -(-len(texts) // batch)
    for _ in range(passes):
        for at in np.array_split(rng.permutation(len(texts)), -(-len(texts) // batch)):
            step += 1
            for name, slope, mean, square in zip(names, network.slopes(list(texts[at]), good[at], weight[at]), means, squares, strict=True):
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope ** 2 - square)
                change = mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
                getattr(network, name)[...] -= rate * (1 - step / (last + 1)) * change
    return network


def learn_quality(docs: DataFrame, labels: DataFrame, rows: int = 1500) -> Network | None:
    """Learn from the whole texts of at most ``rows`` labelled documents of either class.

    Each class counts as much as all of its labels do.  Without both classes there is nothing to learn.
    """
    sample = labelled_sample(docs, labels, rows, "quality").toPandas().sort_values(["doc_id", "text", "quality"], ignore_index=True)
    return train(sample) if sample["quality"].nunique() == 2 else None


def quality(network: Network | None):
    """A column function from text to the probability that its quality is good; 0.5 without a network."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            part = np.cumsum([len(t or "") for t in texts]) // 1_000_000
            found = [network.scores([texts.iloc[i] for i in at]) if network else np.full(len(at), 0.5)
                     for at in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(part)) + 1) if len(at)]
            yield pd.Series(np.concatenate([np.zeros(0), *found]))
    return score


def scored_documents(docs: DataFrame, labels: DataFrame, rows: int = 1500, least: float = 0.3) -> DataFrame:
    """Score every document: doc_id, held_out, score and predicted (1 from ``least`` up).

    Learns from at most ``rows`` labelled documents of either class, none of
    the held-out fold.  A null text counts as empty and gets the score of an
    empty text.  Other columns are ignored; repeated rows are all scored, and an
    empty table gives an empty result.
    """
    held_out = fold(F.col("doc_id"), 5) == 0
    network = learn_quality(docs, labels.where(~held_out), rows)
    return docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), quality(network)("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= least).cast("int"))


def document_quality(spark: SparkSession, location: str) -> DataFrame:
    """Quality scores over the whole ``documents`` table."""
    return scored_documents(read_table(spark, location, "documents"), read_table(spark, location, "labels"))
