"""Near-duplicate embeddings by PCA-ordered, tiled comparison.

Vectors are scaled to length one and turned so that the directions with most
energy come first.  Within a label they are cut into tiles by their leading
coordinates, crowded places by more of them.  Boxes that lie too far apart hold
no link, and nothing within them ever meets.  For tiles that meet, products are
summed over the leading dimensions first; the rest of a product is at most the
product of both suffix norms, so a vector leaves the comparison once its cosine
cannot reach the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.llm.common import read_table, stored
from epiframe.llm.components import component_ids, flatten

TILE = 1024
# How many leading coordinates place a vector in a box, then in smaller ones, and the side of a box.
CUTS, BOX = (3, 6, 9), 0.2
# A box of more tiles than this is cut: smaller boxes prune more, but each has more neighbours.
CROWD = 8
# Visitors of a tile that one group of rows holds, in tiles.
VISITS = 32
# What a row does in its group: it belongs to the tile and is compared within it, or is only held, or visits.
OWN, HELD, VISITOR = 0, 1, 2
# Dimensions after which the bound is tested.
STEPS = (8, 16, 32)
SLACK = 1e-9


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, no null or non-finite part, not all zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~bad & F.exists(vector, lambda x: x != 0)


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, in double precision, safe for very large and small parts."""
    v = vectors.astype(np.float64)
    v /= np.abs(v).max(axis=1, keepdims=True)
    return v / np.linalg.norm(v, axis=1, keepdims=True)


def principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """For each vector length, the axes of the second moment of all unit vectors, strongest first.

    Tasks send one sum per matrix entry, which the cluster adds up, so the
    driver gets d * d numbers for each length d.
    """
    def moments(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[int, np.ndarray] = {}
        for frame in frames:
            for dim, part in frame.groupby("dim")["embedding"]:
                u = unit_rows(np.stack(part.to_list()))
                total[dim] = total.get(dim, 0) + u.T @ u
        for dim, m in total.items():
            yield pd.DataFrame({"dim": dim, "at": np.arange(m.size), "x": m.ravel()})

    sums = (vectors.select("dim", "embedding").mapInPandas(moments, "dim int, at int, x double")
            .groupBy("dim", "at").agg(F.sum("x").alias("x")).toPandas())
    axes = {}
    for dim, part in sums.sort_values("at").groupby("dim"):
        m = part["x"].to_numpy().reshape(dim, dim)
        axes[int(dim)] = np.linalg.eigh((m + m.T) / 2)[1][:, ::-1].copy()
    return axes


def _absorb(parent: np.ndarray, near: np.ndarray) -> np.ndarray:
    """Join the tile's rows that share a near column; returns each column's set."""
    far = len(parent)
    while True:
        low = np.where(near, parent[:, None], far).min(axis=0)
        up = np.minimum(np.where(near, low[None, :], far).min(axis=1), parent)
        if np.array_equal(up, parent):
            return low
        np.minimum.at(parent, parent.copy(), up)
        flatten(parent)


class _Tile:
    """One tile's vectors, against which others stream by."""

    def __init__(self, node: np.ndarray, copies: np.ndarray, turned: np.ndarray, threshold: float):
        self.node, self.copies, self.turned, self.threshold = node, copies, turned, threshold
        self.links = np.zeros(len(node), np.int64)
        self.parent = np.arange(len(node))

    def near(self, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which rows of ``other`` may be near, and for those the matrix of who is."""
        alive, done = np.arange(len(other)), 0
        total = np.zeros((len(self.node), len(other)))
        for upto in [s for s in STEPS if s < other.shape[1]] + [other.shape[1]]:
            total += self.turned[:, done:upto] @ other[alive, done:upto].T
            rest = np.outer(np.linalg.norm(self.turned[:, upto:], axis=1),
                            np.linalg.norm(other[alive, upto:], axis=1))
            slack = SLACK if upto < other.shape[1] else 0
            reach = total + rest >= self.threshold - slack
            keep = reach.any(axis=0)
            alive, total, reach, done = alive[keep], total[:, keep], reach[:, keep], upto
            if not len(alive):
                break
        return alive, reach

    def meet(self, node: np.ndarray, copies: np.ndarray, turned: np.ndarray, own: bool) -> tuple:
        """Compare with a batch; returns (node, links, other) rows for the batch's vectors."""
        alive, near = self.near(turned)
        if own:
            near &= self.node[:, None] != node[alive][None, :]
        self.links += near @ copies[alive]
        some = near.any(axis=0)
        alive, near = alive[some], near[:, some]
        if not len(alive):
            return node[:0], copies[:0], node[:0]
        root = _absorb(self.parent, near)
        found = np.zeros(len(alive), np.int64) if own else self.copies @ near
        return node[alive], found, self.node[root]


def _comparer(axes: dict[int, np.ndarray], threshold: float):
    """Stream rows sorted by (target, role): first a tile's own vectors, then those it meets."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, tile, held, within = None, None, [], True

        def out(node, links, other) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(node), pa.array(links), pa.array(other)],
                                              ["node", "links", "other"])

        def close() -> Iterator[pa.RecordBatch]:
            nonlocal tile
            if tile is None and held:
                yield from open_tile()
            if tile is not None:
                yield out(tile.node, tile.links, tile.node[tile.parent])
            tile = None

        def open_tile() -> Iterator[pa.RecordBatch]:
            nonlocal tile
            node, copies, turned = (np.concatenate(x) for x in zip(*held, strict=True))
            held.clear()
            tile = _Tile(node, copies, turned, threshold)
            for i in range(0, len(node) if within else 0, TILE):
                part = slice(i, i + TILE)
                yield out(*tile.meet(node[part], copies[part], turned[part], True))

        for batch in batches:
            if not batch.num_rows:
                continue
            to, role, node, copies = (batch.column(i).to_numpy(zero_copy_only=False)
                                         for i in range(4))
            cuts = np.flatnonzero((to[1:] != to[:-1]) | (role[1:] != role[:-1])) + 1
            for a, b in zip([0, *cuts], [*cuts, len(to)], strict=True):
                if to[a] != target:
                    yield from close()
                    target = to[a]
                flat = batch.column(4).slice(a, b - a)
                raw = flat.flatten().to_numpy(zero_copy_only=False).reshape(b - a, -1)
                turned = unit_rows(raw) @ axes[raw.shape[1]]
                if role[a] != VISITOR:
                    within = role[a] == OWN
                    held.append((node[a:b], copies[a:b], turned))
                    continue
                if tile is None:
                    yield from open_tile()
                for i in range(a, b, TILE):
                    j = min(i + TILE, b)
                    yield out(*tile.meet(node[i:j], copies[i:j], turned[i - a:j - a], False))
        yield from close()
    return compare


def near_vectors(distinct: DataFrame, threshold: float, tile: int = TILE) -> DataFrame:
    """Compare ``distinct(node, label, embedding, copies)`` within each label.

    Returns rows (node, links, other): partial counts of linked vectors,
    copies counted, and one vector of the same component.  A tile holds about
    ``tile`` vectors.
    """
    vectors = distinct.withColumn("dim", F.size("embedding"))
    axes = principal_axes(vectors)

    @F.pandas_udf("array<double>")
    def lead(embedding: pd.Series) -> pd.Series:
        out = np.empty(len(embedding), object)
        size = embedding.map(len).to_numpy()
        for dim in np.unique(size):
            at = np.flatnonzero(size == dim)
            turned = unit_rows(np.stack(embedding.iloc[at].to_list())) @ axes[int(dim)][:, :CUTS[-1]]
            for i, row in zip(at, turned, strict=True):
                out[i] = row
        return pd.Series(out)

    # A crowded box is cut along the next coordinates, and at last into parts of equal spread.
    boxes = [F.xxhash64("label", "dim", F.transform(F.slice("lead", 1, n), lambda x: F.floor(x / BOX))).alias(f"box{n}")
             for n in CUTS]
    placed = stored(vectors.withColumn("lead", lead("embedding")).select("*", *boxes), "placed")
    names = [f"box{n}" for n in CUTS]
    cells = placed.groupBy(*names).agg(F.count("*").alias("held"))
    for name in names:
        cells = stored(cells, "cells")
        cells = cells.join(cells.groupBy(name).agg(F.sum("held").alias(f"in_{name}")), name)
    levels, held = [F.col(names[0])], F.col(f"in_{names[0]}")
    for name in names[1:]:
        fits = held <= CROWD * tile
        levels.append(F.when(fits, levels[-1]).otherwise(F.col(name)))
        held = F.when(fits, held).otherwise(F.col(f"in_{name}"))
    levels.append(F.xxhash64(levels[-1], F.pmod(F.xxhash64("node", F.lit("part")), F.ceil(held / tile))))
    tree = [f"level{i}" for i in range(len(levels))]
    tiled = stored(placed.join(stored(cells, "cells"), names).select(
        "label", "dim", "node", "copies", "embedding", "lead", *[x.alias(n) for x, n in zip(levels, tree, strict=True)]), "tiled")

    meet = stored(meeting_tiles(tiled, tree, threshold), "meet")
    size = tiled.groupBy(F.col(tree[-1]).alias("tile")).agg(F.count("*").alias("size"))
    # Each share of a tile's visitors meets a copy of the tile; the first share also compares the tile with itself.
    shares = stored(meet.join(size, "tile").groupBy(F.col("target").alias("tile")).agg(
        F.ceil(F.sum("size") / (VISITS * tile)).cast("int").alias("shares")), "shares")
    own = tiled.withColumnRenamed(tree[-1], "tile")
    share = F.pmod(F.hash("tile"), F.col("shares"))
    meet = meet.join(shares.withColumnRenamed("tile", "target"), "target").select("target", "tile", share.alias("share"))
    row = ["target", "share", "role", "node", "copies", "embedding"]
    rows = own.join(shares, "tile", "left").withColumn(
        "share", F.explode(F.sequence(F.lit(0), F.coalesce("shares", F.lit(1)) - 1))).select(
        F.col("tile").alias("target"), "share", F.when(F.col("share") == 0, OWN).otherwise(HELD).alias("role"), *row[3:]).unionByName(
        own.join(meet, "tile").select("target", "share", F.lit(VISITOR).alias("role"), *row[3:]))
    return (rows.select(F.xxhash64("target", "share").alias("target"), *row[2:])
            .repartition("target").sortWithinPartitions("target", "role")
            .mapInArrow(_comparer(axes, threshold), "node long, links long, other long"))


def meeting_tiles(tiled: DataFrame, tree: list[str], threshold: float) -> DataFrame:
    """Pairs (target, tile) of different tiles that may hold a link.

    ``tree`` names the columns with each vector's box, from coarse to fine, the
    last being its tile.  Only the parts of boxes that meet are looked at further.
    """
    places = range(CUTS[-1])
    edge = [f(F.coalesce(F.get("lead", F.lit(i)), F.lit(0.0))).alias(f"{n}{i}")
            for i in places for n, f in (("lo", F.min), ("hi", F.max))]
    gap = sum(F.pow(F.greatest(F.col(f"b_lo{i}") - F.col(f"hi{i}"), F.col(f"lo{i}") - F.col(f"b_hi{i}"),
                               F.lit(0.0)), 2) for i in places)
    # Unit vectors with cosine c lie sqrt(2 - 2c) apart.
    near = gap <= 2 - 2 * threshold + SLACK

    def other(side: DataFrame) -> DataFrame:
        return side.select(*[F.col(c).alias(f"b_{c}") for c in side.columns])

    top = stored(tiled.groupBy("label", "dim", tree[0]).agg(*edge), "boxes")
    a, b = F.col(tree[0]), F.col(f"b_{tree[0]}")
    pairs = top.join(other(top), (F.col("label") == F.col("b_label")) & (F.col("dim") == F.col("b_dim"))).where(
        (a <= b) & near).select(a.alias("up"), b.alias("b_up"))
    for level, name in zip(tree, tree[1:], strict=False):
        boxes = stored(tiled.groupBy(F.col(level).alias("up"), F.col(name).alias("box")).agg(*edge), "boxes")
        pairs = stored(pairs, "pairs").join(boxes, "up").join(other(boxes), "b_up").where(
            ((F.col("up") != F.col("b_up")) | (F.col("box") <= F.col("b_box"))) & near).select(
            F.col("box").alias("up"), F.col("b_box").alias("b_up"))
    return pairs.where("up <> b_up").select(F.col("up").alias("target"), F.col("b_up").alias("tile"))


def vector_groups(vectors: DataFrame, threshold: float = 0.93, tile: int = TILE) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``threshold``.

    Takes (vec_id, embedding, label) and returns, for every row, vec_id,
    ``n_links`` (other vectors linked directly), ``component_id`` (smallest
    vec_id reachable) and ``kept`` (whether the row is that one).  Rows with a
    null label, or a vector that is null, zero or has null or non-finite
    parts, link with nothing and keep their own id.  Vectors of different
    lengths never link.  Equal vectors are compared once and counted in full.
    Other columns are ignored, and an empty table gives an empty result.
    ``tile`` is about how many vectors are held at once; it changes no result.
    """
    ok = usable(F.col("embedding")) & F.col("label").isNotNull()
    keyed = vectors.select("vec_id", "embedding", "label", F.coalesce(ok, F.lit(False)).alias("ok")).withColumn(
        "node", F.when(F.col("ok"), F.xxhash64("label", "embedding")))
    distinct = stored(keyed.where("ok").groupBy("node").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("label").alias("label"),
        F.first("embedding").alias("embedding")), "distinct")
    near = stored(near_vectors(distinct, threshold, tile), "near")
    edges = near.where("node <> other").select(F.col("node").alias("a"), F.col("other").alias("b"))
    links = near.groupBy("node").agg(F.sum("links").alias("links"))
    groups = stored(component_ids(distinct.select("node", "id"), edges).join(links, "node").join(
        distinct.select("node", "copies"), "node"), "groups")
    return keyed.select("vec_id", "node").join(groups, "node", "left").select(
        "vec_id", F.coalesce(F.col("links") + F.col("copies") - 1, F.lit(0)).alias("n_links"),
        F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"),
        F.coalesce(F.col("node").isNull() | (F.col("vec_id") == F.col("component_id")),
                   F.lit(False)).alias("kept"))


def near_duplicate_vectors(spark: SparkSession, location: str) -> DataFrame:
    """Near-duplicate groups over the whole ``embeddings`` table."""
    return vector_groups(read_table(spark, location, "embeddings"))
