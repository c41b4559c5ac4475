"""Near-duplicate documents by SimHash fingerprints and a Gray-order index.

Two fingerprints that differ in at most k of 64 bits agree wholly on at least
two of k + 2 blocks of bits.  Every fingerprint is therefore filed once under
each pair of blocks, and only fingerprints filed together are compared.  That
shared pattern is the top node of an index; below it, fingerprints are sorted
by Gray rank, so neighbours differ in few bits, and cut into leaves and groups
of leaves.  Each node keeps the bits its members share, and a pair of nodes
whose shared bits already differ in more than k places is skipped whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.llm.common import broadcast_if_small, byte_words, read_table, stored
from epiframe.llm.components import component_ids, join_sets

# Fingerprints compared by one task at a time; larger sets are dealt out in parts.
PART = 4096
LEAF = 64
GROUP = 16
SHORT = 24


def fingerprint(text: str | None, width: int = 4) -> int:
    """64-bit SimHash over the text's word shingles, as a signed integer.

    A bit is 1 if more than half of the shingles' XXH64 hashes (seed 42) have
    it, repeats counted.  A text of fewer than ``width`` words is one shingle;
    one without words, or null, has fingerprint 0.
    """
    words = byte_words(text)
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - width + 1)
    cuts = zip(starts[:n].tolist(), ends[min(width, len(words)) - 1:].tolist(), strict=True)
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in cuts), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, 1 << 16):
        bits = np.unpackbits(hashes[i:i + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8),
                             axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(text: Column, width: int = 4) -> Column:
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, width) for t in texts], dtype="int64")
    return simhash(text)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Each code's place in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _nodes(codes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For runs of ``size`` codes: the common pattern and the mask of bits it covers."""
    at = np.arange(0, len(codes), size)
    every, some = np.bitwise_and.reduceat(codes, at), np.bitwise_or.reduceat(codes, at)
    return every, ~(every ^ some)


def _reach(a: tuple, b: tuple, most: int) -> np.ndarray:
    """Which nodes of ``b`` may hold a code within ``most`` bits of one under node ``a``."""
    return np.bitwise_count((a[0] ^ b[0]) & a[1] & b[1]) <= most


def link_large(codes: np.ndarray, side: np.ndarray, crossed: bool, most: int,
               parent: np.ndarray, base: int) -> None:
    """Join all codes within ``most`` bits of each other, descending the Gray-order index.

    ``crossed``: the codes are two parts of a larger set, told apart by
    ``side``, and pairs within a part are compared elsewhere.
    """
    order = np.argsort(gray_rank(codes), kind="stable")
    codes, side = codes[order], side[order]
    leaves, groups = _nodes(codes, LEAF), _nodes(codes, LEAF * GROUP)
    for g in range(len(groups[0])):
        near = np.flatnonzero(_reach((groups[0][g], groups[1][g]), groups, most))
        near = near[near >= g]
        under = (near[:, None] * GROUP + np.arange(GROUP)).ravel()
        under = under[under < len(leaves[0])]
        for leaf in range(g * GROUP, min((g + 1) * GROUP, len(leaves[0]))):
            at = under[under >= leaf]
            at = at[_reach((leaves[0][leaf], leaves[1][leaf]), (leaves[0][at], leaves[1][at]), most)]
            other = (at[:, None] * LEAF + np.arange(LEAF)).ravel()
            other = other[other < len(codes)]
            own = np.arange(leaf * LEAF, min((leaf + 1) * LEAF, len(codes)))
            close = np.bitwise_count(codes[own][:, None] ^ codes[other][None, :]) <= most
            if crossed:
                close &= side[own][:, None] != side[other][None, :]
            i, j = np.nonzero(close)
            join_sets(parent, base + order[own[i]], base + order[other[j]])


def link_cells(cell: np.ndarray, code: np.ndarray, side: np.ndarray, crossed: np.ndarray,
               most: int) -> np.ndarray:
    """For rows sorted by cell: each row's set, as the position of its first member."""
    parent = np.arange(len(cell))
    starts = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1]]))
    sizes = np.diff(np.concatenate([starts, [len(cell)]]))
    small = np.repeat(sizes <= SHORT, sizes)
    for step in range(1, SHORT):
        i = np.flatnonzero(small[step:] & (cell[step:] == cell[:-step]))
        if not len(i):
            break
        close = np.bitwise_count(code[i] ^ code[i + step]) <= most
        close &= ~crossed[i] | (side[i] != side[i + step])
        join_sets(parent, i[close], i[close] + step)
    for s, n in zip(starts[sizes > SHORT], sizes[sizes > SHORT], strict=True):
        link_large(code[s:s + n], side[s:s + n], bool(crossed[s]), most, parent, s)
    return parent


def _linker(most: int):
    """Stream rows sorted by cell; whole cells are linked, an unfinished one waits."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def edges(rows: list[np.ndarray]) -> pa.RecordBatch:
            parent = link_cells(*rows, most)
            moved = np.flatnonzero(parent != np.arange(len(parent)))
            code = rows[1].view(np.int64)
            return pa.RecordBatch.from_arrays(
                [pa.array(code[moved]), pa.array(code[parent[moved]])], ["a", "b"])

        held: list[np.ndarray] | None = None
        for batch in batches:
            new = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            new[1] = new[1].view(np.uint64)
            held = new if held is None else [np.concatenate(x) for x in zip(held, new, strict=True)]
            if not len(held[0]):
                continue
            last = np.flatnonzero(held[0] != held[0][-1])
            cut = last[-1] + 1 if len(last) else 0
            if cut:
                yield edges([x[:cut] for x in held])
                held = [x[cut:] for x in held]
        if held is not None and len(held[0]):
            yield edges(held)
    return link


def near_fingerprints(codes: DataFrame, max_distance: int = 4) -> DataFrame:
    """Links between the distinct fingerprints of ``codes(node)``: edges (a, b).

    The edges connect exactly the fingerprints that are joined by steps of at
    most ``max_distance`` bits; not every such step has its own edge.
    """
    blocks = np.array_split(np.arange(64), max_distance + 2)
    masks = [sum(1 << int(b) for k in pair for b in blocks[k])
             for pair in combinations(range(len(blocks)), 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    filed = codes.select("node", F.explode(F.array(*[
        F.xxhash64(F.lit(i), F.col("node").bitwiseAND(F.lit(m).cast("long")))
        for i, m in enumerate(signed)])).alias("cell"))
    crowded = stored(filed.groupBy("cell").count().where(F.col("count") > PART)
                     .select("cell", F.ceil(F.col("count") / PART).cast("int").alias("parts")),
                     "crowded")
    # A crowded cell is dealt out in parts, and every two parts meet in a cell of their own.
    part = F.pmod(F.xxhash64("node", F.lit("part")), F.col("parts")).cast("int")
    dealt = filed.join(crowded, "cell", "left").withColumn("part", F.coalesce(part, F.lit(0)))
    met = dealt.withColumn("other", F.explode(F.sequence(
        F.lit(0), F.coalesce(F.col("parts"), F.lit(1)) - 1)))
    rows = met.select(
        F.when(F.col("parts").isNull(), F.col("cell")).otherwise(
            F.xxhash64("cell", F.least("part", "other"), F.greatest("part", "other"))).alias("cell"),
        F.col("node").alias("code"), F.col("part").alias("side"),
        (F.col("part") != F.col("other")).alias("crossed"))
    return (rows.repartition("cell").sortWithinPartitions("cell")
            .mapInArrow(_linker(max_distance), "a long, b long").distinct())


def simhash_groups(docs: DataFrame, width: int = 4, max_distance: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns (doc_id, fingerprint, component_id), one row per input row:
    ``fingerprint`` as 16 hexadecimal digits and ``component_id`` the smallest
    doc_id of the group.  Null and blank texts share fingerprint 0 and are
    linked like any other; rows with a null doc_id get their group's id too.
    Other columns are ignored, and an empty table gives an empty result.
    """
    coded = stored(docs.select("doc_id", fingerprints(F.col("text"), width).alias("node")), "codes")
    members = stored(coded.groupBy("node").agg(F.min("doc_id").alias("id")), "members")
    groups = component_ids(members, near_fingerprints(members.select("node"), max_distance))
    return coded.join(groups, "node").select(
        "doc_id", F.lpad(F.lower(F.hex("node")), 16, "0").alias("fingerprint"), "component_id")


def near_duplicate_documents(spark: SparkSession, location: str) -> DataFrame:
    """Near-duplicate groups over the whole ``documents`` table."""
    return simhash_groups(read_table(spark, location, "documents"))


def one_per_group(docs: DataFrame, width: int = 4, max_distance: int = 4) -> DataFrame:
    """One document of each near-duplicate group, in its own columns.

    It is the one with the smallest doc_id, or any if none has a doc_id.  Rows
    are told apart by themselves, so different texts under one doc_id all count.
    """
    rows = stored(docs.select(F.struct("*").alias("doc"), fingerprints(F.col("text"), width).alias("node"),
                              F.monotonically_increasing_id().alias("row")), "rows")
    first = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), F.col("doc.doc_id").alias("doc_id"), "row")
    nodes = stored(rows.groupBy("node").agg(F.min(first).alias("first")), "nodes")
    # Groups go by their smallest fingerprint, since one doc_id may stand in several.
    groups = component_ids(nodes.select("node", F.col("node").alias("id")), near_fingerprints(nodes.select("node"), max_distance))
    kept = nodes.join(groups, "node").groupBy("component_id").agg(F.min("first").alias("first")).select("first.row")
    gone = stored(rows.select("row").join(kept, "row", "left_anti"), "gone")
    return rows.join(broadcast_if_small(gone), "row", "left_anti").select("doc.*")
