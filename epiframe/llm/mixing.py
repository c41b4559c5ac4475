"""Mix sources to target sizes by entropy balancing.

Each source gets the document rates closest to one, in relative entropy, that
bring its words to the target.  Such rates are an exponential tilt: a document
of s words has rate exp(m * s), at most the allowed number of copies, where m
is the source's multiplier in the dual problem.  The dual falls apart by
source, so Newton's iterations run for all sources at once, each over that
source's counts of documents by size.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epiframe.llm.common import read_table, stored

WORD = r"[^\x20\x09-\x0D]+"
# Steps in which the last copies of a source are dealt out.
BINS = 1 << 16


def word_count(text: Column) -> Column:
    """Number of words, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(totals: DataFrame, weights: tuple = (5, 2, 1), most: int = 3) -> DataFrame:
    """Share all words among sources: (source, source_size) plus ``target``.

    Sources in code-point order, null last, take the weights in turn.  No
    target exceeds ``most`` times its source's size; what is cut off goes to
    the other sources by weight.  The frame has one row per source.
    """
    place = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = totals.withColumn("weight", F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]),
        ((F.row_number().over(place) - 1) % len(weights) + 1).cast("int"))).withColumn(
        "cap", F.col("source_size").cast("double") * most)
    # In order of cap per weight, capped sources come first; the level peaks at the first other.
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(0, Window.unboundedFollowing)
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / F.sum("weight").over(after))
    filled = weighed.withColumn("level", level).withColumn("level", F.max("level").over(everything))
    return filled.select("source", "source_size", F.least(
        "cap", F.col("level") * F.col("weight")).alias("target"))


def tilt(size: np.ndarray, count: np.ndarray, target: float, most: int) -> float:
    """The multiplier m for which sum(count * size * min(most, exp(m * size))) is ``target``."""
    count, size = count[size > 0], size[size > 0].astype(float)
    total = float(count @ size)
    if not total or target <= 0:
        return -math.inf
    high = math.log(most) / size.min()
    low = min(0.0, math.log(target / total) / size.min())
    m = 0.0
    for _ in range(200):
        rate = np.exp(np.minimum(m * size, math.log(most)))
        off = float(count @ (size * rate)) - target
        if abs(off) <= 1e-9 * target or high - low <= 1e-15 * max(abs(high), abs(low)):
            break
        low, high = (m, high) if off < 0 else (low, m)
        slope = float(count @ (size * size * rate * (rate < most)))
        step = m - off / slope if slope else math.nan
        m = step if low < step < high else (low + high) / 2
    return float(f"{m:.12g}")  # sums differ in their last digits between runs; rates must not


def _rate(most: int) -> Column:
    return F.when(F.col("size") > 0, F.least(F.exp(F.col("tilt") * F.col("size")), F.lit(float(most)))
                  ).otherwise(0.0)


def _place(most: int) -> Column:
    """Where a document stands in line for one more copy, from 0 (first) to 1.

    An even draw, fixed by id and size, less the fraction left over after whole copies.
    """
    draw = F.pmod(F.xxhash64("doc_id", "size", F.lit("draw")), F.lit(1 << 52)) / float(1 << 52)
    return (draw - (_rate(most) - F.floor(_rate(most))) + 1) / 2


def mixing_rates(docs: DataFrame, weights: tuple = (5, 2, 1), most: int = 3) -> DataFrame:
    """What each source needs for ``copies``: one row per source.

    ``docs`` holds (doc_id, source, size).  Beside size and target, a row has
    the source's tilt and the place in line up to which documents get one more
    copy, so that the words taken meet the target to within a few documents.
    """
    sizes = stored(docs.groupBy("source", "size").agg(F.count("*").alias("count")), "sizes")
    targets = source_targets(sizes.groupBy("source").agg(
        F.sum(F.col("size") * F.col("count")).alias("source_size")), weights, most)

    def solve(rows: pd.DataFrame) -> pd.DataFrame:
        first = rows.iloc[:1]
        m = tilt(rows["size"].to_numpy(), rows["count"].to_numpy(), float(first["target"].iloc[0]), most)
        return first[["source", "source_size", "target"]].assign(tilt=m)

    rates = stored(with_source(sizes, targets).groupBy("source").applyInPandas(
        solve, "source string, source_size long, target double, tilt double"), "tilts")

    # Whole copies fall short of the target; documents get one more in the order of their draws.
    whole = with_source(docs, rates)
    short = whole.groupBy("source").agg(
        (F.first("target") - F.sum(F.floor(_rate(most)) * F.col("size"))).alias("short"))
    line = whole.where(_rate(most) < most).groupBy(
        "source", F.floor(_place(most) * BINS).alias("bin")).agg(F.sum("size").alias("words"))
    upto = F.sum("words").over(Window.partitionBy("source").orderBy("bin"))
    cuts = with_source(line.withColumn("upto", upto), short).where(
        F.col("upto") - F.col("words") / 2 <= F.col("short")).groupBy("source").agg(
        ((F.max("bin") + 1) / BINS).alias("upto"))
    return stored(with_source(rates, cuts, "left"), "rates")


def with_source(rows: DataFrame, by_source: DataFrame, how: str = "inner") -> DataFrame:
    """Join on source, null included."""
    other = by_source.withColumnRenamed("source", "_source")
    return rows.join(other, F.col("source").eqNullSafe(F.col("_source")), how).drop("_source")


def copies(most: int = 3) -> Column:
    """Copies of a document whose row holds doc_id, size and its source's rates."""
    more = F.coalesce(_place(most) < F.col("upto"), F.lit(False))
    return F.when(F.col("size") > 0, F.least(
        F.floor(_rate(most)) + more.cast("long"), F.lit(most))).otherwise(0).cast("long")


def mixture(docs: DataFrame, weights: tuple = (5, 2, 1), most: int = 3) -> DataFrame:
    """How many words of each document the mix takes.

    Takes (doc_id, source, text); returns doc_id, size in words, source_size,
    target (its source's) and taken = copies * size, one row per input row.
    A null source is a source of its own; null and blank texts have size 0 and
    are not taken.  Draws depend on doc_id and size alone, so reruns agree.
    """
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sized")
    return with_source(sized, mixing_rates(sized, weights, most)).select(
        "doc_id", "size", "source_size", "target", (copies(most) * F.col("size")).alias("taken"))


def mixed_documents(docs: DataFrame, weights: tuple = (5, 2, 1), most: int = 3) -> DataFrame:
    """The mix itself: each document repeated as often as it is taken, in its own columns."""
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sized")
    rates = mixing_rates(sized, weights, most).select("source", "tilt", "upto")
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    taken = with_source(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), row), rates)
    return taken.where(copies(most) > 0).withColumn(
        "copy", F.explode(F.sequence(F.lit(1).cast("long"), copies(most)))).select("row.*")


def source_mixture(spark: SparkSession, location: str) -> DataFrame:
    """The mix over the whole ``documents`` table."""
    return mixture(read_table(spark, location, "documents"))
