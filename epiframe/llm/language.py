"""Language of every document by a linear-chain conditional random field.

The field labels each word of a text, so that texts which switch language are
judged by all their parts.  A word's evidence comes from its character n-grams,
those at its ends being its affixes, and from the word itself where training
gave it a weight of its own.  Transitions between languages are learned from
spans of different documents set one after another.  Forward-backward gives
each word's probabilities; a document's language has the largest share.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.llm.common import fold, read_table

# A word may hold number signs such as ½, but a text of nothing else has no word.
WORD = re.compile(r"[^\W\d_]+")
BITS, LENGTHS = 18, (1, 2, 3, 4)
BASE = np.uint64(0x9E3779B97F4A7C15)
# Characters scored together, which bounds memory.
CHUNK = 2_000_000


def _powers(x: np.uint64, n: int) -> np.ndarray:
    return np.concatenate([[np.uint64(1)], np.cumprod(np.full(n, x), dtype=np.uint64)])


def word_features(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashed features of every word, one kind at a time: arrays of (feature, word) pairs."""
    text = "".join(f"<{w}>" for w in words)
    code = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
    length = np.array([len(w) + 2 for w in words])
    word = np.repeat(np.arange(len(words), dtype=np.int32), length)

    def slot(hashed: np.ndarray) -> np.ndarray:
        hashed ^= hashed >> np.uint64(29)
        hashed *= BASE
        hashed >>= np.uint64(64 - BITS)
        return hashed.astype(np.int32)

    for n in LENGTHS:
        rolled = np.full(max(0, len(code) - n + 1), n, np.uint64)
        for k in range(n):
            rolled *= BASE
            rolled += code[k:len(code) - n + 1 + k]
        inside = word[:len(rolled)] == word[n - 1:]
        yield slot(rolled[inside]), word[:len(rolled)][inside]
    # A hash of the whole word: its part of the running sum, moved to exponent 0.
    inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
    end = np.cumsum(length)
    run = np.concatenate([[np.uint64(0)], np.cumsum(code * _powers(BASE, len(code))[:-1], dtype=np.uint64)])
    whole = run[end] - run[end - length]
    yield slot(whole * _powers(inverse, len(code))[end - length]), np.arange(len(words), dtype=np.int32)


def forward_backward(score: np.ndarray, length: np.ndarray, transition: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word label probabilities, and expected transitions summed over all sequences.

    ``score`` is (time, sequence, label); sequences are sorted longest first.
    """
    step = np.exp(transition)
    here = np.exp(score - score.max(axis=2, keepdims=True))
    active = np.searchsorted(-length, -np.arange(len(score)), side="left")
    forward = np.empty_like(here)
    forward[0] = here[0] / here[0].sum(axis=1, keepdims=True)
    for t in range(1, len(here)):
        n = active[t]
        now = (forward[t - 1, :n] @ step) * here[t, :n]
        forward[t, :n] = now / now.sum(axis=1, keepdims=True)
    back = np.ones_like(here[0])
    moves = np.zeros_like(step)
    both = np.zeros_like(here)
    for t in range(len(here) - 1, -1, -1):
        n = active[t]
        now = forward[t, :n] * back[:n]
        both[t, :n] = now / now.sum(axis=1, keepdims=True)
        if t:
            ahead = here[t, :n] * back[:n]
            back[:n] = ahead @ step.T
            total = (forward[t - 1, :n] * back[:n]).sum(axis=1, keepdims=True)
            moves += (forward[t - 1, :n] / total).T @ ahead * step
            back[:n] /= back[:n].max(axis=1, keepdims=True)
    return both, moves


@dataclass(frozen=True)
class Field:
    """Weights per hashed feature and label, transition weights, and the labels."""

    weight: np.ndarray
    transition: np.ndarray
    labels: list[str]

    def word_scores(self, words: list[str]) -> np.ndarray:
        total, count = np.zeros((len(words), len(self.labels))), np.zeros(len(words))
        for feature, owner in word_features(words):
            count += np.bincount(owner, minlength=len(words))
            for k in range(len(self.labels)):
                total[:, k] += np.bincount(owner, self.weight[feature, k], len(words))
        return total / count[:, None]

    def shares(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """For every text, each label's share of its words, and how sure the words' labels are.

        The second is the mean of each word's highest probability.  A text without letters has zeros.
        """
        known: dict[str, int] = {}
        ids = [np.fromiter((known.setdefault(w, len(known)) for w in WORD.findall((t or "").lower())), np.int32)
               for t in texts]
        lettered = np.fromiter((any(map(str.isalpha, w)) for w in known), bool)
        if not lettered.all():
            ids = [i[lettered[i]] for i in ids]
        out, sure = np.zeros((len(texts), len(self.labels))), np.zeros(len(texts))
        length = np.array([len(i) for i in ids])
        if not length.any():
            return out, sure
        scores = self.word_scores(list(known))
        order = np.argsort(-length, kind="stable")
        order = order[:np.count_nonzero(length)]
        while len(order):
            # Sequences of like length run side by side.
            n = int(max(1, min(len(order), CHUNK // 16 // length[order[0]])))
            now, order = order[:n], order[n:]
            grid = np.zeros((length[now[0]], n), np.int32)
            for j, i in enumerate(now):
                grid[:length[i], j] = ids[i]
            both, _ = forward_backward(scores[grid], length[now], self.transition)
            out[now] = both.sum(axis=0) / length[now][:, None]
            sure[now] = both.max(axis=2).sum(axis=0) / length[now]
        return out, sure


def train_field(spans: pd.DataFrame, labels: list[str], width: int = 64, passes: int = 6, seed: int = 7) -> Field:
    """Fit a field by adaptive gradient steps on ``spans(words, lang)``, joined in random order."""
    rng = np.random.default_rng(seed)
    k = len(labels)
    known: dict[str, int] = {}
    coded = [np.array([known.setdefault(w, len(known)) for w in span]) for span in spans["words"]]
    target = [np.full(len(c), labels.index(lang)) for c, lang in zip(coded, spans["lang"], strict=True)]
    feature, owner = (np.concatenate(x) for x in zip(*word_features(list(known)), strict=True))
    order = np.argsort(owner, kind="stable")
    feature, count = feature[order], np.bincount(owner)
    start = np.concatenate([[0], np.cumsum(count)])
    weight, move = np.zeros((1 << BITS, k)), np.zeros((k, k))
    weight_sum, move_sum = np.full((1 << BITS, k), 1e-6), np.full((k, k), 1e-6)
    for _ in range(passes):
        mix = rng.permutation(len(coded))
        words, truth = np.concatenate([coded[i] for i in mix]), np.concatenate([target[i] for i in mix])
        rows = max(1, len(words) // width)
        wide = min(width, len(words))
        words, truth = (x[:rows * wide].reshape(rows, wide) for x in (words, truth))
        for at in range(0, rows, 32):
            ids, gold = words[at:at + 32].T, truth[at:at + 32].T
            own, place = np.unique(ids, return_inverse=True)
            size = count[own]
            word = np.repeat(np.arange(len(own)), size)
            grams = feature[np.arange(size.sum()) + np.repeat(start[own] - np.cumsum(size) + size, size)]
            score = np.stack([np.bincount(word, weight[grams, j]) / size for j in range(k)], axis=1)
            both, moves = forward_backward(score[place.reshape(ids.shape)], np.full(ids.shape[1], len(ids)), move)
            off = (np.eye(k)[gold] - both).reshape(-1, k)
            np.add.at(moves, (gold[:-1], gold[1:]), -1)
            used, where = np.unique(grams, return_inverse=True)
            by_word = np.stack([np.bincount(place.ravel(), off[:, j]) for j in range(k)], axis=1) / size[:, None]
            slope = np.stack([np.bincount(where, by_word[word, j]) for j in range(k)], axis=1) - 1e-4 * weight[used]
            weight_sum[used] += slope ** 2
            weight[used] += 0.5 * slope / np.sqrt(weight_sum[used])
            slope = -moves - 1e-2 * move
            move_sum += slope ** 2
            move += 0.2 * slope / np.sqrt(move_sum)
    return Field(weight.astype(np.float32), move, labels)


def learn_field(docs: DataFrame, rows: int = 100, span: int = 60) -> Field:
    """Train on the whole texts of about ``rows`` documents per language.

    ``docs`` holds (doc_id, text, lang).  Documents are chosen by a hash of
    their id, so the sample is bounded whatever the number of documents.  Each
    text is cut into spans of at most ``span`` words, which training sets one
    after another in random order.
    """
    named = docs.where("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in named.groupBy("lang").count().collect()}
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    share = F.element_at(F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, rows / n)]), F.col("lang")) \
        if sizes else F.lit(0.0)

    @F.pandas_udf("array<array<string>>")
    def cut(texts: pd.Series) -> pd.Series:
        def spans(text: str) -> list[list[str]]:
            words = [w for w in WORD.findall(text.lower()) if any(map(str.isalpha, w))]
            rng = np.random.default_rng(len(text))
            ends = np.cumsum(rng.integers(span // 4, span + 1, 4 * len(words) // span + 1))
            return [words[a:b] for a, b in zip([0, *ends], ends, strict=False) if a < len(words)]
        return texts.map(spans)

    # An ordered limit lets every task finish; a plain one would leave Python workers behind.
    found = named.where(draw < share).select(cut("text").alias("spans"), "lang", draw.alias("draw")).orderBy(
        "draw").limit(2 * rows * max(1, len(sizes))).toPandas()
    spans = pd.DataFrame([(list(s), lang) for each, lang in zip(found["spans"], found["lang"], strict=True) for s in each],
                         columns=["words", "lang"])
    labels = sorted(spans["lang"].unique())
    spans = spans.assign(key=spans["words"].map(" ".join)).sort_values(["lang", "key"])
    return train_field(spans, labels) if labels else Field(np.zeros((1, 0)), np.zeros((0, 0)), [])


def languages(field: Field):
    """A column function from text to a struct of ``lang``, ``score`` (its share) and ``sure`` (see ``Field.shares``)."""
    @F.pandas_udf("lang string, score double, sure double")
    def label(texts: pd.Series) -> pd.DataFrame:
        lang, score, sure = np.full(len(texts), "und", object), np.zeros(len(texts)), np.zeros(len(texts))
        chars = np.cumsum([len(t or "") for t in texts]) // CHUNK
        for part in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(chars)) + 1) if field.labels else []:
            share, sure[part] = field.shares([texts.iloc[i] for i in part])
            found = share.any(axis=1)
            lang[part[found]] = np.array(field.labels, object)[share[found].argmax(axis=1)]
            score[part] = np.minimum(share.max(axis=1), 1.0)
        return pd.DataFrame({"lang": lang, "score": score, "sure": sure})
    return label


def labelled_languages(docs: DataFrame) -> DataFrame:
    """Predict every document's language: doc_id, held_out, lang_pred, score.

    Learns only from text and lang of documents outside the held-out fold.
    ``score`` is the language's share of the text's words.  A text that is null
    or has no letter gets ``und`` and score 0, as does every text if no
    language was there to learn.  Other columns are ignored, and an empty table
    gives an empty result.
    """
    held_out = F.coalesce(fold(F.col("doc_id"), 4) == 2, F.lit(False))
    field = learn_field(docs.where(~held_out).select("doc_id", "text", "lang"))
    found = docs.select("doc_id", held_out.alias("held_out"), languages(field)("text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """Languages over the whole ``documents`` table."""
    return labelled_languages(read_table(spark, location, "documents"))
