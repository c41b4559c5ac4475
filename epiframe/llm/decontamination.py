"""Find benchmark passages in training documents by spaced-seed hashing.

A mask such as ``11101`` picks words at fixed distances and ignores the rest.
Hashes of the picked words are joined between benchmark and documents, so a
passage with substituted words still meets at a place where the mask steps
over them.  Each meeting fixes an alignment, which is then compared word by
word.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.llm.common import broadcast_if_small, read_table, stored

WINDOW, AGREE = 12, 0.8
# Words of items that every task may hold.
MOST_WORDS = 2_000_000


def masks_for(sizes: set[int]) -> tuple[str, ...]:
    """Masks that find items of the given numbers of words, whatever substitutions are allowed.

    In 11 or more aligned words with at most 2 substitutions ``11101`` fits
    somewhere; shorter items need more masks, and those of fewer than 5 words
    must agree wholly.
    """
    masks = {"1" * n for n in sizes if n < 5}
    if any(4 < n < 11 for n in sizes):
        masks |= {"10111", "11011", "1111"}
    return tuple(sorted(masks - {""} | {"11101"}))


def word_hashes(text: Column) -> Column:
    """64-bit hashes of the text's words: runs of letters and digits, lower-cased."""
    return F.transform(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: F.xxhash64(w))


def seeds(hashes: Column, masks: tuple[str, ...]) -> Column:
    """One hash per mask and start position, as an array of (seed, at) structs."""
    def one(i: int, mask: str) -> Column:
        picked = [k for k, bit in enumerate(mask) if bit == "1"]
        starts = F.size(hashes) - len(mask)
        return F.when(starts >= 0, F.transform(
            F.sequence(F.lit(0), F.greatest(starts, F.lit(0))), lambda at: F.struct(
                F.xxhash64(F.lit(i), *[F.get(hashes, at + k) for k in picked]).alias("seed"), at.alias("at")))
        ).otherwise(F.array().cast("array<struct<seed:bigint,at:int>>"))

    return F.concat(*[one(i, m) for i, m in enumerate(masks)])


def best_overlap(words: Column, item: Column, shift: Column, window: int) -> Column:
    """Most words that agree in any ``window`` words of the item, laid over the text at ``shift``."""
    same = F.transform(item, lambda w, i: F.coalesce(
        (F.when(i + shift >= 0, F.get(words, i + shift)) == w).cast("int"), F.lit(0)))
    last = F.greatest(F.size(item) - window, F.lit(0))
    return F.array_max(F.transform(F.sequence(F.lit(0), last), lambda i: F.aggregate(
        F.slice(same, i + 1, F.lit(window)), F.lit(0), lambda a, b: a + b)))


def contaminated_texts(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, agree: float = AGREE) -> DataFrame:
    """Texts that hold a benchmark passage: (text_key, item_id, matched).

    A passage is found where, of ``window`` successive words of an item (all of
    a shorter item), at least the share ``agree`` stands in the text at the same
    distances.  ``matched`` is the largest such number.  ``text_key`` is
    ``xxhash64(text)``.  Null and blank texts and items never match, and other
    columns are ignored.
    """
    items = stored(benchmark.where("text is not null").select("item_id", F.filter(
        F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), lambda w: w != "").alias("w")).select(
        "item_id", F.transform("w", lambda w: F.xxhash64(w)).alias("item")), "items")
    size = F.size("item")
    masks = masks_for({r[0] for r in items.select(F.least(size, F.lit(window))).distinct().collect()})
    few = (items.agg(F.sum(size)).first()[0] or 0) <= MOST_WORDS
    wanted = stored(items.select("item_id", F.explode(seeds(F.col("item"), masks)).alias("s")).select(
        F.col("s.seed").alias("seed"), "item_id", F.col("s.at").alias("item_at")), "seeds")
    keyed = docs.where("text is not null").select("text", F.xxhash64("text").alias("text_key"))
    found = keyed.select("text_key", word_hashes(F.col("text")).alias("w")).select(
        "text_key", F.explode(seeds(F.col("w"), masks)).alias("s")).select(
        "text_key", F.col("s.seed").alias("seed"), F.col("s.at").alias("at"))
    hits = stored(found.join(broadcast_if_small(wanted), "seed").select(
        "text_key", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).distinct(), "hits")
    suspects = broadcast_if_small(stored(hits.select("text_key").distinct(), "suspects"))
    texts = keyed.join(suspects, "text_key", "left_semi").select("text_key", word_hashes(F.col("text")).alias("w"))
    share = F.ceil(F.least(F.lit(window), F.size("item")) * agree - 1e-9)
    # Small hits go to the texts, so texts stay where they were read.
    return (texts.join(broadcast_if_small(hits), "text_key").join(F.broadcast(items) if few else items, "item_id")
            .withColumn("matched", best_overlap(F.col("w"), F.col("item"), F.col("shift"), window))
            .where(F.col("matched") >= share)
            .groupBy("text_key", "item_id").agg(F.max("matched").alias("matched")))


def contaminated_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item found in it: doc_id, item_id, matched words.

    Repeated documents each get their rows.  An empty table on either side gives an empty result.
    """
    found = broadcast_if_small(stored(contaminated_texts(docs, benchmark), "contaminated"))
    return docs.where("text is not null").select("doc_id", F.xxhash64("text").alias("text_key")).join(
        found, "text_key").select("doc_id", "item_id", "matched")


def without_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark passage is found, with all their columns."""
    found = stored(contaminated_texts(docs, benchmark).select("text_key").distinct(), "contaminated")
    bad = broadcast_if_small(found.withColumnRenamed("text_key", "_text_key"))
    return docs.join(bad, F.xxhash64(docs["text"]) == bad["_text_key"], "left_anti")


def benchmark_leaks(spark: SparkSession, location: str) -> DataFrame:
    """Benchmark passages in the whole ``documents`` table."""
    return contaminated_documents(read_table(spark, location, "documents"),
                                  read_table(spark, location, "benchmark"))
