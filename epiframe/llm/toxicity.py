"""Score documents for toxicity with a weighted lexicon.

The lexicon holds words and word beginnings that labelled toxic documents use
far more than others, weighted by how much more.  Texts are folded first, so
look-alike letters and digits written for letters don't hide a word.  One
Aho-Corasick automaton finds all entries in a pass over the text; an entry
inside an exception phrase doesn't count.  The weight found per length is
turned into a probability by a logistic curve fitted on the same sample.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.llm.common import fold, read_table, stored

# Letters of other scripts that look like Latin ones, and digits and signs written for letters.
LOOKALIKES = str.maketrans("аеорсухіјѕԁһӏԛԝαοριυν" "013457@$", "aeopcyxijsdhlqwaopiuv" "oieastas")
# Phrases in which a lexicon entry is harmless.
EXCEPTIONS = ("trash can", "trash cans", "trash bag", "trash bags", "clown fish", "clown car", "pond scum")
PREFIXES = (4, 5, 6)


def fold_text(text: str | None) -> str:
    """Lower-case words with look-alikes folded, a blank before, between and after them."""
    return " " + " ".join((text or "").lower().translate(_FOLD).split()) + " "


def _fold_table() -> dict[int, str]:
    table = {c: " " for c in (*range(33), *map(ord, "!\"#%&'()*+,-./:;<=>?[\\]^_`{|}~«»“”„‘’…¿¡–—"))}
    table |= {0xFF41 + i: chr(97 + i) for i in range(26)}  # full-width letters
    table |= {c: "" for c in (0xAD, 0x200B, 0x200C, 0x200D, 0x2060, 0xFEFF)}  # invisible characters
    return table | {c: chr(to) for c, to in LOOKALIKES.items()}


_FOLD = _fold_table()


@dataclass(frozen=True)
class Lexicon:
    """Entries with weights, exception phrases, and the curve from found weight to probability."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    offset: float = 0.0
    slope: float = 0.0

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            found.add_word(entry, (len(entry), weight))
        for phrase in self.exceptions:
            found.add_word(f" {phrase} ", (len(phrase) + 2, 0.0))
        if len(found):
            found.make_automaton()
        return found


def density(text: str | None, found: ahocorasick.Automaton) -> float:
    """Log of the lexicon weight per thousand words, by the heaviest entry at each place."""
    if not len(found):
        return 0.0
    folded, best, harmless = fold_text(text), {}, []
    for end, (length, weight) in found.iter(folded):
        start = end - length + 1
        if weight:
            best[start] = max(weight, best.get(start, 0.0))
        else:
            harmless.append((start, end))
    total = sum(w for at, w in best.items() if not any(a <= at < b for a, b in harmless))
    return math.log1p(1000 * total / max(1, folded.count(" ") - 1)) if total else 0.0


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int, label: str = "toxic") -> DataFrame:
    """Up to ``rows`` documents of either class of the column ``label``, chosen by hash of the id.

    Returns (doc_id, text, label, weight); ``weight`` is the number of labels that a row stands for.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", label).distinct()
    size = {r[label]: r["count"] for r in known.groupBy(label).count().collect()}
    chosen = [known.where(F.col(label) == v).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows).withColumn(
        "weight", F.lit(max(1.0, size.get(v, 0) / rows))) for v in (0, 1)]
    # At most 2 * rows ids go to the texts, so that no text is moved.
    return stored(docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id"), "labelled")


def learn_lexicon(sample: DataFrame, exceptions: tuple[str, ...] = EXCEPTIONS) -> Lexicon:
    """Learn entries and the curve from ``sample(text, toxic, weight)``.

    An entry must be over-used in toxic texts beyond what chance would give
    any one of all the candidates.  The curve counts each row by its weight, so
    a probability means the same however many rows were left out.  Without both classes nothing is learned
    and every score is 0.
    """
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = (Counter(), Counter())
        for frame in frames:
            for text, toxic in zip(frame["text"], frame["toxic"], strict=True):
                words = set(fold_text(text).split())
                seen[toxic].update({f" {w} " for w in words} | {f" {w[:n]}" for w in words for n in PREFIXES if len(w) >= n})
        for toxic, counter in enumerate(seen):
            if counter:  # a frame without rows would have no types
                yield pd.DataFrame({"entry": list(counter), "toxic": toxic, "n": list(counter.values())})

    size = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if not (size.get(0) and size.get(1)):
        return Lexicon({}, exceptions)
    counts = stored(sample.select("text", "toxic").mapInPandas(count, "entry string, toxic int, n long").groupBy(
        "entry").agg(*[F.sum(F.when(F.col("toxic") == v, F.col("n")).otherwise(0)).alias(c)
                       for v, c in ((1, "t"), (0, "c"))]), "entries")
    share = size[1] / (size[0] + size[1])
    weight = F.log((F.col("t") + 0.5) / (size[1] + 1)) - F.log((F.col("c") + 0.5) / (size[0] + 1))
    # Twice the log-likelihood ratio against an even use in both classes.
    surprise = 2 * (F.col("t") * F.log(F.col("t") / (F.col("t") + F.col("c")) / share) + F.when(
        F.col("c") > 0, F.col("c") * F.log(F.col("c") / (F.col("t") + F.col("c")) / (1 - share))).otherwise(0))
    kept = counts.where("t > 0").withColumn("weight", weight).where(
        (F.col("weight") >= 3) & (surprise >= 2 * math.log(counts.count() + 1)))
    lexicon = Lexicon({r["entry"]: r["weight"] for r in kept.select("entry", "weight").collect()}, exceptions)

    rows = sample.select("toxic", "weight", _scorer(lexicon, density)("text").alias("x")).toPandas()
    offset, slope = _logistic(*(rows[c].to_numpy() for c in ("x", "toxic", "weight")))
    return Lexicon(lexicon.weights, exceptions, offset, slope)


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Offset and slope of a lightly damped, weighted logistic fit, by Newton's method."""
    features, beta = np.column_stack([np.ones(len(x)), x]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-features @ beta))
        gradient = features.T @ (weight * (y - p)) - 0.01 * beta
        step = np.linalg.solve((features * (weight * p * (1 - p))[:, None]).T @ features + 0.01 * np.eye(2), gradient)
        beta += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0]), float(beta[1])


def _scorer(lexicon: Lexicon, score):
    @F.pandas_udf("double")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        found = lexicon.automaton()
        for texts in batches:
            yield pd.Series([score(t, found) for t in texts], dtype="float64")
    return run


def toxicity(lexicon: Lexicon):
    """A column function from text to the probability that it is toxic."""
    def score(text: str | None, found: ahocorasick.Automaton) -> float:
        if not lexicon.weights:
            return 0.0
        return 1 / (1 + math.exp(-lexicon.offset - lexicon.slope * density(text, found)))
    return _scorer(lexicon, score)


def scored_documents(docs: DataFrame, labels: DataFrame, rows: int = 5000) -> DataFrame:
    """Score every document: doc_id, held_out, score and predicted (1 from 0.5 up).

    Learns from at most ``rows`` labelled documents of either class, none of
    the held-out fold.  Null and empty texts get the score of a text without
    findings.
    """
    held_out = fold(F.col("doc_id"), 5) == 0
    lexicon = learn_lexicon(labelled_sample(docs, labels.where(~held_out), rows))
    return docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                       toxicity(lexicon)("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, location: str) -> DataFrame:
    """Toxicity scores over the whole ``documents`` table."""
    return scored_documents(read_table(spark, location, "documents"), read_table(spark, location, "labels"))
