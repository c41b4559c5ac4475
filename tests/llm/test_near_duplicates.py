"""SimHash groups, vector groups and components against brute force."""

from __future__ import annotations

import numpy as np
import pytest
import xxhash

from epiframe.llm.components import connected_components
from epiframe.llm.simhash import LEAF, fingerprint, link_cells, one_per_group, simhash_groups
from epiframe.llm.vectors import vector_groups


def lowest(n, linked):
    """Smallest reachable index for each of n items, by repeated passes."""
    root = list(range(n))
    changed = True
    while changed:
        changed = False
        for i, j in linked:
            m = min(root[i], root[j])
            if root[i] != m or root[j] != m:
                root[i] = root[j] = m
                changed = True
    return root


def slow_fingerprint(text, width=4):
    import re
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c
                                                      for c in text or ""))
    shingles = ([" ".join(words[i:i + width]) for i in range(len(words) - width + 1)]
                or ([" ".join(words)] if words else []))
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_components_of_a_long_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(100, 140)]
    star = [(7, i) for i in range(8, 60)] + [(3, 59), (59, 3), (5, 5)]
    got = {r.node: r.root for r in connected_components(
        spark.createDataFrame(path + star, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(100, 141)}, 3: 3, 7: 3, **{i: 3 for i in range(8, 60)}}


def test_fingerprints_match_a_plain_count_of_bits():
    rng = np.random.default_rng(1)
    texts = [None, "", " \t\n", "One", "one two three", "ÀB ÀB a b c X\x0bY\x0cz"]
    texts += [" ".join(rng.choice(["Tar", "ba", "çu", "DO", "e"], n)) for n in (4, 5, 9, 700)]
    for t in texts:
        assert fingerprint(t) & (1 << 64) - 1 == slow_fingerprint(t)


def test_crowded_cells_link_like_all_pairs():
    rng = np.random.default_rng(2)
    base = rng.integers(0, 1 << 63, 12, dtype=np.uint64)
    codes = np.concatenate([base[rng.integers(0, 12, 900)], rng.integers(0, 1 << 63, 300, dtype=np.uint64)])
    for _ in range(5):
        flip = rng.random(len(codes)) < 0.6
        codes[flip] ^= np.uint64(1) << rng.integers(0, 64, flip.sum(), dtype=np.uint64)
    side = rng.integers(0, 2, len(codes))
    assert len(codes) > LEAF
    for crossed in (False, True):
        linked = [(i, j) for i in range(len(codes)) for j in np.flatnonzero(
            (np.bitwise_count(codes ^ codes[i]) <= 4) & (~np.bool_(crossed) | (side != side[i]))).tolist()]
        got = link_cells(np.zeros(len(codes), np.int64), codes, side, np.full(len(codes), crossed), 4)
        assert got.tolist() == lowest(len(codes), linked)


def test_document_groups(spark):
    rng = np.random.default_rng(3)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [None, "", "  ", "alone", "Alone"]
    for _ in range(25):
        text = list(rng.choice(vocabulary, 300))
        texts += [" ".join(text), " ".join(text)]
        text[rng.integers(300)] = "changed"
        texts.append(" ".join(text))
    rows = [(i, t, "x", "clash") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, node string, component_id string")
    got = {r.doc_id: r for r in simhash_groups(df).collect()}
    codes = [slow_fingerprint(t) for t in texts]
    linked = [(i, j) for i in range(len(codes)) for j in range(i) if (codes[i] ^ codes[j]).bit_count() <= 4]
    assert [got[i].component_id for i in range(len(texts))] == lowest(len(texts), linked)
    assert [got[i].fingerprint for i in range(len(texts))] == [f"{c:016x}" for c in codes]
    assert simhash_groups(df.limit(0)).count() == 0


@pytest.mark.parametrize("tile", [1024, 3, 1])
def test_vector_groups(spark, tile):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(8, 24))
    rows = []
    for i in range(500):
        v = centres[rng.integers(8)] + rng.normal(size=24) * rng.choice([0.05, 0.3, 0.4])
        rows.append((i, [float(np.float32(x)) for x in v], int(rng.integers(3)) if i % 50 else None))
    rows += [(600 + i, rows[1][1], rows[1][2]) for i in range(5)]
    rows += [(700, None, 1), (701, [0.0] * 24, 1), (702, [float("nan")] * 24, 1), (703, [None] * 24, 1),
             (704, [1.0, 2.0], 1), (705, [2.0, 4.0], 1), (706, [], 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: r for r in vector_groups(df, tile=tile).collect()}

    def cos(a, b):
        if not a or not b or len(a) != len(b) or None in a or None in b:
            return -1
        a, b = np.array(a), np.array(b)
        n = np.linalg.norm(a) * np.linalg.norm(b)
        return a @ b / n if n > 0 else -1

    linked = [(i, j) for i in range(len(rows)) for j in range(i)
              if rows[i][2] is not None and rows[i][2] == rows[j][2] and cos(rows[i][1], rows[j][1]) >= 0.93]
    count = np.bincount(np.array(linked).ravel(), minlength=len(rows))
    root = lowest(len(rows), linked)
    assert len(linked) > 1000
    for k, r in enumerate(rows):
        assert (got[r[0]].n_links, got[r[0]].component_id) == (count[k], rows[root[k]][0])
        assert got[r[0]].kept == (root[k] == k)
    assert vector_groups(df.limit(0)).count() == 0


def test_different_texts_under_one_id_stay(spark):
    rows = [(1, "a b c d e"), (2, "a b c d e"), (2, "p q r s t u"), (4, "f g h i j k"), (4, "v w x y z"),
            (None, "l m n o"), (None, "l m n o")]
    left = one_per_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id or 0, r.text) for r in left.collect()) == [
        (0, "l m n o"), (1, "a b c d e"), (2, "p q r s t u"), (4, "f g h i j k"), (4, "v w x y z")]
