"""Log-probability of every document under a language model trained on the corpus.

Word and subword counts come from all training documents, and so does what the
attention model knows of context: it starts from a fit to a small sample, then
every task goes on training on all of its documents, and the results are
joined.  Beside its score, each document gets the plain word-frequency score
that a useful model should beat.
"""

from __future__ import annotations

import base64
import math
import os
from array import array
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.llm.attention import Attention, joined, study, train
from epiframe.llm.common import byte_words, fold, read_table, stored

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Words whose counts every task holds; rarer words are looked up by a join.
HEAD = 1 << 17
# Characters read or bytes of pieces scored together, and distinct words remembered by a task: both bound memory.
CHUNK, REMEMBERED = 2_000_000, 400_000
# Tasks that add up what others have learned; each holds its share of the model's tables.
ADDERS = 16


@lru_cache(maxsize=1)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    lines = map(bytes.split, ranks.splitlines())
    return tiktoken.Encoding("corpus", pat_str=SPLIT, special_tokens={},
                             mergeable_ranks={base64.b64decode(a): int(b) for a, b in lines})


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


class Words(dict):
    """Numbers words as they appear, with the subword pieces of each."""

    def __init__(self, ranks: bytes):
        super().__init__()
        self.encode = _encoding(ranks).encode_ordinary
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.pool, self.size = array("i"), array("i")

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        pieces = self.encode(" " + word.decode())
        self.pool.extend(pieces)
        self.size.append(len(pieces))
        return number

    def numbers(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int32, len(words))

    def pieces(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The pieces of the numbered words in order, and how many each word has."""
        pool, size = np.array(self.pool, np.int32), np.array(self.size, np.int32)
        start, size = (np.cumsum(size, dtype=np.int32) - size)[numbers], size[numbers]
        shift = start - np.cumsum(size, dtype=np.int32) + size
        return pool[np.arange(size.sum(), dtype=np.int32) + np.repeat(shift, size)], size


def _chunks(texts: pd.Series, known: Words) -> Iterator[list[str | None]]:
    """The texts in order, about CHUNK characters at a time; between chunks too many known words are forgotten."""
    parts = np.cumsum([len(t or "") for t in texts]) // CHUNK
    for part in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(parts)) + 1):
        if len(part):
            yield [texts.iloc[i] for i in part]
        if len(known) > REMEMBERED:
            known.forget()


def _sequences(numbers: list[np.ndarray], known: Words, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pieces, the piece after each, and each text's length; ``end`` stands before and after every text."""
    pieces, size = known.pieces(np.concatenate(numbers))
    return _between_ends(pieces, _lengths(numbers, size), end)


def _lengths(numbers: list[np.ndarray], size: np.ndarray) -> np.ndarray:
    """How many pieces each text has, from the ``size`` of its words."""
    owner = np.repeat(np.arange(len(numbers)), [len(x) for x in numbers])
    return np.bincount(owner, size, len(numbers)).astype(np.int64)


def _between_ends(pieces: np.ndarray, length: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    stop = np.cumsum(length)
    return np.insert(pieces, stop - length, end), np.insert(pieces, stop, end), length + 1


def _stored_sequences(texts: pd.Series, end: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The sequences of texts whose pieces were read before, about CHUNK bytes at a time."""
    kind = np.min_scalar_type(end)
    size = texts.map(len).to_numpy(np.int64)
    parts = np.cumsum(size) // CHUNK
    for part in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(parts)) + 1):
        if len(part):
            yield _between_ends(np.frombuffer(b"".join(texts.iloc[part]), kind), size[part] // kind.itemsize, end)


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n) over all of ``docs``; tasks add up their own words before the shuffle."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[bytes] = Counter()

        def out() -> pd.DataFrame:
            frame = pd.DataFrame({"word": [w.decode() for w in seen], "n": list(seen.values())})
            seen.clear()
            return frame

        for batch in batches:
            for text in batch["text"]:
                seen.update(byte_words(text))
                if len(seen) > REMEMBERED:
                    yield out()
        if seen:  # a frame without rows would have no types
            yield out()

    return docs.select("text").mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent(words: DataFrame, most: int) -> int:
    """The lowest count that at most ``most`` words reach, to within an eighth of a power of two."""
    step = F.floor(F.log2("n") * 8).alias("step")
    held, lowest = 0, 1 << 62
    for r in sorted(words.groupBy(step).agg(F.count("*").alias("words"), F.min("n").alias("n")).collect(), reverse=True):
        held += r["words"]
        if held > most:
            break
        lowest = r["n"]
    return lowest


def piece_counts(words: DataFrame, ranks: bytes) -> dict[int, int]:
    """Occurrences of each subword piece, from ``words(word, n)``; as many rows as the vocabulary at most."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, total = _encoding(ranks).encode_ordinary, np.zeros(0, np.int64)
        for batch in batches:
            found = [encode(" " + w) for w in batch["word"]]
            pieces = np.fromiter((p for x in found for p in x), np.int64)
            size = np.fromiter(map(len, found), np.int64, len(found))
            more = np.bincount(pieces, np.repeat(batch["n"].to_numpy(), size)).astype(np.int64)
            total, more = (total, more) if len(total) > len(more) else (more, total)
            total[:len(more)] += more
        at = np.flatnonzero(total)
        yield pd.DataFrame({"piece": at, "n": total[at]})

    counted = words.mapInPandas(count, "piece long, n long").groupBy("piece").agg(F.sum("n").alias("n"))
    return {r["piece"]: r["n"] for r in counted.collect()}


def learn_attention(docs: DataFrame, n_docs: int, words: DataFrame, ranks: bytes, rows: int = 4000, span: int = 256) -> Attention:
    """Train on the whole text of every document, whose pieces ``read_texts`` has found.

    The start is a fit to spans of at most ``span`` pieces from about ``rows``
    documents, chosen by a hash of their id.
    """
    end = len(_encoding(ranks)._mergeable_ranks)
    usual = np.full(end + 1, 0.5)
    for piece, n in piece_counts(words, ranks).items():
        usual[piece] += n
    usual[end] += n_docs

    @F.pandas_udf("array<int>")
    def cut(texts: pd.Series) -> pd.Series:
        def one(text: bytes) -> np.ndarray:
            pieces = np.concatenate([[end], np.frombuffer(text, np.min_scalar_type(end)), [end]])
            at = int(np.random.default_rng(len(pieces)).integers(max(1, len(pieces) - span)))
            return pieces[at:at + span + 1].astype(np.int32)
        return texts.map(one)

    draw = F.pmod(F.xxhash64("doc_id", F.lit("span")), F.lit(1 << 30)) / float(1 << 30)
    spans = docs.where(draw < rows / max(1, n_docs)).select(cut("pieces").alias("s"), draw.alias("draw")).orderBy("draw").limit(2 * rows).toPandas()["s"]
    spans = sorted((np.asarray(s, np.int64) for s in spans), key=lambda s: s.tobytes()) or [np.array([end, end])]
    usual /= usual.sum()
    return learn_all(docs, train(np.concatenate([s[:-1] for s in spans]), np.concatenate([s[1:] for s in spans]),
                                 np.array([len(s) - 1 for s in spans]), usual), usual, ranks)


def learn_all(docs: DataFrame, model: Attention, usual: np.ndarray, ranks: bytes) -> Attention:
    """Train ``model`` further on all of ``docs``: each task on its own documents, then their results are joined.

    Texts are read first unless ``docs`` have their pieces already.
    """
    end = len(usual) - 1
    if "pieces" not in docs.columns:
        docs = read_texts(docs, ranks, {})

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        met, by_piece, common = study(model, (part for batch in batches for part in _stored_sequences(batch["pieces"], end)))
        if common[0]:
            yield pd.DataFrame({"piece": [-1], "sums": [common.tobytes()]})
            for i in range(0, len(met), 1024):
                yield pd.DataFrame({"piece": met[i:i + 1024], "sums": [x.tobytes() for x in by_piece[i:i + 1024]]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for piece, sums in zip(batch["piece"], batch["sums"], strict=True):
                sums = np.frombuffer(sums, np.float32)
                if piece in total:
                    total[piece] += sums
                else:
                    total[piece] = sums.astype(float)
        if total:
            yield pd.DataFrame({"piece": list(total), "sums": [s.astype(np.float32).tobytes() for s in total.values()]})

    form = "piece int, sums binary"
    sums = {r["piece"]: np.frombuffer(r["sums"], np.float32) for r in stored(docs.select("pieces").mapInPandas(
        learn, form).repartition(ADDERS, "piece").mapInPandas(add, form), "learned").toLocalIterator()}
    if not sums:
        return model
    common = sums.pop(-1)
    by_piece = np.zeros((len(model.own), len(next(iter(sums.values())))), np.float32)
    for piece, x in sums.items():
        by_piece[piece] = x
    return joined(model, by_piece, common, usual)


def read_texts(docs: DataFrame, ranks: bytes, head: dict[bytes, int]) -> DataFrame:
    """Replace each text by its subword pieces and by what its words say.

    That is their number, how many are in ``head`` and what those add to the
    word-frequency score, and the hashes of the others.
    """
    kind = np.min_scalar_type(len(_encoding(ranks)._mergeable_ranks))

    def read(texts: list[str | None], known: Words) -> pd.DataFrame:
        numbers = [known.numbers(byte_words(t)) for t in texts]
        count = np.array([len(x) for x in numbers])
        flat = np.concatenate(numbers)
        owner = np.repeat(np.arange(len(texts)), count)
        pieces, size = known.pieces(flat)
        pieces, stop = pieces.astype(kind), np.cumsum(_lengths(numbers, size))

        words = np.array(list(known), object)
        used = np.flatnonzero(np.bincount(flat, minlength=len(words)))
        often = np.zeros(len(words))
        often[used] = [head.get(w, 0) for w in words[used]]
        rare = used[often[used] == 0]
        hashes = np.zeros(len(words), np.int64)
        hashes[rare] = np.array([xxhash.xxh64_intdigest(w, 42) for w in words[rare]], np.uint64).view(np.int64)
        often = often[flat]
        rare = flat[often == 0]
        return pd.DataFrame({
            "pieces": [pieces[a:b].tobytes() for a, b in zip([0, *stop[:-1]], stop, strict=True)], "n_words": count,
            "n_head": np.bincount(owner[often > 0], minlength=len(texts)),
            "head": np.bincount(owner, np.where(often > 0, np.log10(often + 0.5), math.log10(0.5)), len(texts)),
            "rare": np.split(hashes[rare], np.cumsum(np.bincount(owner[often == 0], minlength=len(texts)))[:-1])})

    @F.pandas_udf("pieces binary, n_words long, n_head long, head double, rare array<long>")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = Words(ranks)
        for texts in batches:
            out = [read(part, known) for part in _chunks(texts, known)]
            yield pd.concat(out, ignore_index=True) if out else pd.DataFrame(
                columns=["pieces", "n_words", "n_head", "head", "rare"])

    others = [c for c in docs.columns if c != "text"]
    return docs.select(*others, run("text").alias("_read")).select(*others, "_read.*")


def _scorer(model: Attention):
    """Score texts by their pieces."""
    end = len(model.mixture) - 1

    @F.pandas_udf("double")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.concatenate([np.zeros(0), *[model.log10(*part) for part in _stored_sequences(texts, end)]]))
    return run


def scored_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Score every whole text; a null text counts as empty and consists of its end alone.

    Returns doc_id, held_out, n_tokens (words and one end), n_known (tokens
    seen in training), train_tokens, base_score (log10 probability by smoothed
    token frequency) and score (the attention model's).  Documents of the
    held-out fold are scored but not learned from.  ``vocabulary`` is the path
    of a byte-level rank file, read by the driver alone.  Other columns are
    ignored, and an empty table gives an empty result.  Tasks train side by
    side and their results are averaged, so ``score`` depends slightly on how
    the table is split into files.
    """
    with open(vocabulary or default_vocabulary(), "rb") as f:
        ranks = f.read()
    docs = docs.select("doc_id", "text", F.coalesce(fold(F.col("doc_id"), 5) == 1, F.lit(False)).alias("held_out"))
    learned = docs.where("not held_out")
    words = stored(word_counts(learned), "words")
    n_docs = learned.count()
    total, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    tokens, smooth = total + n_docs, 0.5 * (kinds + (n_docs > 0) + 1)
    often = F.col("n") >= frequent(words, HEAD)
    head = {r["word"].encode(): r["n"] for r in words.where(often).collect()}
    # Reading words and pieces costs about as much as scoring them, so it is done once for both passes over the texts.
    read = stored(read_texts(docs, ranks, head).withColumn("row", F.monotonically_increasing_id()), "read")
    model = learn_attention(read.where("not held_out"), n_docs, words, ranks)
    scored = stored(read.select("row", "doc_id", "held_out", "n_words", "n_head", "head", _scorer(model)("pieces").alias("score")), "scored")
    # A rare word was counted as unseen; add what its own count makes up.
    rare = words.where(~often).select(F.xxhash64("word").alias("word"), "n")
    made_up = read.select("row", F.explode("rare").alias("word")).join(rare, "word").groupBy("row").agg(
        F.count("*").alias("n_rare"), F.sum(F.log10((F.col("n") + 0.5) / 0.5)).alias("more"))
    one_more = F.lit(int(n_docs > 0))
    return scored.join(made_up, "row", "left").select(
        "doc_id", "held_out", (F.col("n_words") + 1).alias("n_tokens"),
        (F.col("n_head") + F.coalesce("n_rare", F.lit(0)) + one_more).cast("long").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("head") + F.coalesce("more", F.lit(0.0)) + math.log10(n_docs + 0.5)
         - (F.col("n_words") + 1) * math.log10(tokens + smooth)).alias("base_score"), "score")


def document_scores(spark: SparkSession, location: str) -> DataFrame:
    """Scores over the whole ``documents`` table."""
    return scored_documents(read_table(spark, location, "documents"))
