"""Mine hard negatives: vectors of another label that score almost like a true match.

Every vector keeps its length and its angles to a few reference directions.
Two angles to the same direction bound the angle between two vectors, and the
lengths turn that into bounds of their score.  Tiles of vectors meet parts of
the anchors only where these bounds allow a result, and inside a meeting only
vectors whose bounds overlap an anchor's window are scored.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiframe.llm.common import stored
from epiframe.llm.vectors import principal_axes

REFERENCES = 8
# Numbers held by a tile of vectors and by a part of the anchors, which bounds a task's memory.
TILE, PART = 1 << 20, 1 << 17
# Rounding of angles, as a share of a score's largest possible value.
SLACK = 1e-6


def _placed(vectors: DataFrame, scale: int) -> DataFrame:
    """Whole-numbered vectors with length, angles to the reference directions, and the nearest of these."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = stored(vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite).select(
        F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long").alias("vec_id"), "label",
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("v"),
        F.size("embedding").alias("dim")), "whole_numbers")
    axes = principal_axes(rows.where(F.exists("v", lambda x: x != 0)).select("dim", F.col("v").alias("embedding")))

    @F.pandas_udf("norm double, angle array<double>, near int")
    def place(v: pd.Series) -> pd.DataFrame:
        out = []
        for x in v:
            norm = float(np.linalg.norm(x))
            angle = np.full(REFERENCES, math.pi / 2)
            if norm:
                cosine = x @ axes[len(x)][:, :REFERENCES] / norm
                angle[:len(cosine)] = np.arccos(np.clip(cosine, -1, 1))
            off = np.abs(angle - math.pi / 2).argmax()
            out.append((norm, angle, 2 * int(off) + int(angle[off] > math.pi / 2)))
        return pd.DataFrame(out, columns=["norm", "angle", "near"])

    return stored(rows.withColumn("place", place("v")).select("*", "place.*").drop("place"), "placed")


def _dealt(rows: DataFrame, keys: list[str], most: int, name: str) -> DataFrame:
    """Deal rows with equal ``keys`` into parts of about ``most`` numbers; column ``name`` tells the part."""
    parts = stored(rows.groupBy("dim", *keys).agg(F.ceil(F.count("*") * F.greatest("dim", F.lit(1)) / most).alias("parts")), "parts")
    return rows.join(parts, ["dim", *keys]).withColumn(
        name, F.xxhash64("dim", *keys, F.pmod(F.xxhash64("row"), F.col("parts")))).drop("parts")


def _extent(rows: DataFrame, name: str, *more: Column) -> DataFrame:
    """Each part's range of lengths and angles."""
    angles = [f(F.get("angle", F.lit(i))).alias(f"{name}_{n}{i}") for i in range(REFERENCES) for n, f in (("lo", F.min), ("hi", F.max))]
    return rows.groupBy("dim", name).agg(F.min("norm").alias(f"{name}_short"), F.max("norm").alias(f"{name}_long"), *angles, *more)


def _reachable(lowest: str, highest: str) -> Column:
    """Whether some vector of ``tile`` may score between ``lowest`` and ``highest`` with some anchor of ``part``."""
    apart = F.greatest(F.lit(0.0), *[F.greatest(F.col(f"tile_lo{i}") - F.col(f"part_hi{i}"), F.col(f"part_lo{i}") - F.col(f"tile_hi{i}"))
                                     for i in range(REFERENCES)])
    around = F.least(F.lit(math.pi), *[F.least(F.col(f"tile_hi{i}") + F.col(f"part_hi{i}"),
                                               2 * math.pi - F.col(f"tile_lo{i}") - F.col(f"part_lo{i}")) for i in range(REFERENCES)])
    short, long = F.col("tile_short") * F.col("part_short"), F.col("tile_long") * F.col("part_long")
    most, least = F.cos(apart), F.cos(around)
    slack = SLACK * long
    return (F.when(most > 0, most * long).otherwise(most * short) + slack >= F.col(lowest)) & (
        F.when(least > 0, least * short).otherwise(least * long) - slack <= F.col(highest))


def bounds(a_norm: np.ndarray, a_angle: np.ndarray, b_norm: np.ndarray, b_angle: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest score that each a can have with each b, safe against rounding."""
    high, low = np.ones((len(a_norm), len(b_norm))), -np.ones((len(a_norm), len(b_norm)))
    for a, b in zip(a_angle.T, b_angle.T, strict=True):
        both, across = np.outer(np.cos(a), np.cos(b)), np.outer(np.sin(a), np.sin(b))
        np.minimum(high, both + across, out=high)
        np.maximum(low, both - across, out=low)
    size = np.outer(a_norm, b_norm)
    return (low - SLACK) * size, (high + SLACK) * size


def scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-numbered rows, cut to the range of a long."""
    size = np.linalg.norm(a, axis=1).max(initial=0) * np.linalg.norm(b, axis=1).max(initial=0)
    if size < 1 << 52:  # every partial sum is a whole number that a double holds
        return (a @ b.T).astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    return np.clip(whole(a) @ whole(b).T, 1 - (1 << 63), (1 << 63) - 1).astype(np.int64)


def _matrix(table: pa.Table, name: str) -> np.ndarray:
    flat = table[name].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(table.num_rows, -1)


def _meetings(rows: DataFrame, anchors: DataFrame, jobs: DataFrame, pick: Callable, schema: str) -> DataFrame:
    """Let ``pick`` see every tile with every part of the anchors that ``jobs`` (tile, part) names."""
    sides = [side.join(jobs.select("tile", "part"), on).withColumn("job", F.xxhash64("tile", "part")).groupBy("job")
             for side, on in ((rows, "tile"), (anchors, "part"))]
    return sides[0].cogroup(sides[1]).applyInArrow(pick, schema)


def _best(found: DataFrame, keys: list[str], most: int) -> DataFrame:
    """The ``most`` best rows for equal ``keys``: highest score, then smallest vec_id."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id", "row")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def _positives(most: int):
    """For every anchor the tile's best vectors of its label."""
    def pick(tile: pa.Table, part: pa.Table) -> pa.Table:
        tile = tile.sort_by([("vec_id", "ascending"), ("row", "ascending")])
        row, ids, v, norm, angle = tile["row"].to_numpy(), tile["vec_id"].to_numpy(), _matrix(tile, "v"), tile["norm"].to_numpy(), _matrix(tile, "angle")
        own, a, a_norm, a_angle = part["row"].to_numpy(), _matrix(part, "v"), part["norm"].to_numpy(), _matrix(part, "angle")
        out = []
        for i in range(len(own)):
            low, high = (x[0] for x in bounds(a_norm[i:i + 1], a_angle[i:i + 1], norm, angle))
            low[row == own[i]] = high[row == own[i]] = -np.inf
            # Where ``most`` vectors surely score higher, a vector cannot be among the best.
            at = np.flatnonzero((high > -np.inf) & (high >= (np.partition(low, -most)[-most] if len(low) > most else -np.inf)))
            score = scores(a[i:i + 1], v[at])[0]
            best = np.argsort(-score, kind="stable")[:most]
            out.append((np.full(len(best), own[i]), row[at[best]], ids[at[best]], score[best]))
        return pa.table(dict(zip(["anchor", "row", "vec_id", "score"], map(np.concatenate, zip(*out, strict=True)), strict=True)))
    return pick


def _negatives(most: int, percent: int):
    """For every anchor and positive the tile's best vectors of other labels inside the window."""
    def pick(tile: pa.Table, part: pa.Table) -> pa.Table:
        tile = tile.sort_by([("vec_id", "ascending"), ("row", "ascending")])
        row, ids, v, norm, angle = tile["row"].to_numpy(), tile["vec_id"].to_numpy(), _matrix(tile, "v"), tile["norm"].to_numpy(), _matrix(tile, "angle")
        label = tile["label"].combine_chunks().dictionary_encode()
        code = {x: i for i, x in enumerate(label.dictionary.to_pylist())}
        label = label.indices.to_numpy()
        own, a, a_norm, a_angle = part["row"].to_numpy(), _matrix(part, "v"), part["norm"].to_numpy(), _matrix(part, "angle")
        lowest, highest = part["lowest"].to_numpy(), part["highest"].to_numpy()
        positives = part["positives"].to_pylist()
        out = [[np.zeros(0, np.int64)] * 5]
        for i, own_label in enumerate(part["label"].to_pylist()):
            low, high = (x[0] for x in bounds(a_norm[i:i + 1], a_angle[i:i + 1], norm, angle))
            at = np.flatnonzero((label != code.get(own_label, -1)) & (high >= lowest[i]) & (low <= highest[i]))
            score = scores(a[i:i + 1], v[at])[0]
            order = np.argsort(-score, kind="stable")
            at, score = at[order], score[order]
            for positive in positives[i]:
                limit = positive["score"]
                first = np.searchsorted(-score, -limit)
                last = np.searchsorted(-score, -(-(-percent * limit // 100)), side="right")
                best = slice(first, max(first, min(last, first + most)))
                n = len(at[best])
                out.append([np.full(n, own[i]), np.full(n, positive["rank"]), row[at[best]], ids[at[best]], score[best]])
        return pa.table(dict(zip(["anchor", "place", "row", "vec_id", "score"], map(np.concatenate, zip(*out, strict=True)), strict=True)))
    return pick


def hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80, scale: int = 256) -> DataFrame:
    """The hardest negatives for each anchor and each of its positives.

    Takes (vec_id, embedding, label); ``anchor`` chooses the rows to search
    for.  A score is the inner product of two vectors whose parts became
    ``floor(scale * x)``.  An anchor's positives are its ``positives`` best other
    rows of the same label.  For each, the ``negatives`` best rows of other labels
    count that score at most as high as the positive and at least ``percent``
    percent of it.  Higher scores come first, then smaller vec_ids.

    Returns anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score.  Rows with a null vec_id or label, or a vector that is null
    or has null or non-finite parts, take no part; vectors of different lengths
    never meet.  Rows with equal vec_id count one by one.  Other columns are
    ignored, and an empty table gives an empty result.
    """
    rows = _placed(vectors, scale)
    chosen = stored(rows.where(F.col("dim") > 0).withColumn("chosen", anchor).where("chosen").drop("chosen"), "anchors")

    tiles, parts = (stored(_dealt(x, ["label"], most, name), name) for x, most, name in ((rows, TILE, "tile"), (chosen, PART, "part")))
    jobs = stored(tiles.select("dim", "label", "tile").distinct().join(parts.select("dim", "label", "part").distinct(), ["dim", "label"]), "jobs")
    found = _meetings(tiles, parts, jobs, _positives(positives), "anchor long, row long, vec_id long, score long")
    best = stored(_best(found, ["anchor"], positives).select("anchor", F.struct("rank", "vec_id", "score").alias("positive")), "positives")

    # Each anchor's window reaches from the lowest positive's share to the highest positive.
    wanted = chosen.join(best.groupBy(F.col("anchor").alias("row")).agg(
        F.sort_array(F.collect_list("positive")).alias("positives"), F.min(F.col("positive.score").cast("double") * percent / 100).alias("lowest"),
        F.max(F.col("positive.score").cast("double")).alias("highest")), "row")
    tiles, parts = (stored(_dealt(x, ["near"], most, name), name) for x, most, name in ((rows, TILE, "tile"), (wanted, PART, "part")))
    jobs = stored(_extent(tiles, "tile").join(_extent(parts, "part", F.min("lowest").alias("lowest"), F.max("highest").alias("highest")), "dim")
                  .where(_reachable("lowest", "highest")), "jobs")
    found = _meetings(tiles, parts, jobs, _negatives(negatives, percent), "anchor long, place long, row long, vec_id long, score long")
    hard = _best(found, ["anchor", "place"], negatives)
    named = best.select("anchor", F.col("positive.rank").alias("place"), F.col("positive.vec_id").alias("positive_id"),
                        F.col("positive.score").alias("positive_score")).join(chosen.select(F.col("row").alias("anchor"), F.col("vec_id").alias("anchor_id")), "anchor")
    return hard.join(named, ["anchor", "place"]).select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"),
                                                        "positive_score", F.col("score").alias("negative_score"))
