"""Decontamination, URL verdicts and mixing against brute force on small made-up rows."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from epiframe.llm.decontamination import contaminated_documents, without_contamination
from epiframe.llm.mixing import mixed_documents, mixture
from epiframe.llm.urls import judged_urls

SYLLABLES = ["ba", "ko", "ri", "tu", "se", "na", "lo", "mi", "de", "fa"]


def sentence(rng, n):
    return [rng.choice(SYLLABLES) + rng.choice(SYLLABLES) + rng.choice(SYLLABLES) for _ in range(n)]


def python_in(df) -> bool:
    return bool(re.search("Python|Arrow|Pandas", df._jdf.queryExecution().executedPlan().toString()))


def test_passages_with_substitutions_are_found(spark):
    rng = np.random.default_rng(5)
    items = [sentence(rng, n) for n in (12, 30, 60, 6, 3)]
    bench = [(i, " ".join(w)) for i, w in enumerate(items)] + [(90, None), (91, ""), (92, "one")]
    docs, expected = [(0, None), (1, ""), (2, "one")], {(2, 92)}
    for d in range(3, 60):
        text = sentence(rng, 80)
        if d % 3 == 0:
            i = d % 4
            part = list(items[i])
            for k in range(5, len(part), 6):  # two in twelve
                part[k] = "swapped"
            text[20:20] = part
            expected.add((d, i))
        docs.append((d, ", ".join(text).upper()))
    docs.append(docs[6])
    a = spark.createDataFrame([(*r, "clash") for r in docs], "doc_id long, text string, text_key string")
    b = spark.createDataFrame(bench, "item_id long, text string")
    found = contaminated_documents(a, b)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected
    assert not python_in(found)
    left = without_contamination(a, b)
    assert left.columns == a.columns
    assert {r.doc_id for r in left.collect()} == {d[0] for d in docs} - {d for d, _ in expected}
    assert contaminated_documents(a.limit(0), b).count() == contaminated_documents(a, b.limit(0)).count() == 0


def test_url_rules_and_parts(spark):
    cases = {
        None: ("", "", None), "": ("", "", None), "mailto:x": ("", "", None),
        "http://WWW.Example.com/en/A?b=/c": ("www.example.com", "/en/A", "www.example.com/en/"),
        "https://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/"),
        "http://example.com/de#/en/": ("example.com", "/de", "com/"),
        "http://example.com?q=/en/": ("example.com", "", None),
        "http://net/es/1": ("net", "/es/1", "net/es/"), "http://a.net/ES/1": ("a.net", "/ES/1", None),
        "http://subnet/es/1": ("subnet", "/es/1", None), "x://y://z/": ("y:", "//z/", None),
    }
    df = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(cases)], "page_id long, url string, host string")
    judged = judged_urls(df)
    got = {r.page_id: r for r in judged.collect()}
    for i, want in enumerate(cases.values()):
        assert (got[i].host, got[i].path, got[i].rule) == want
    assert not python_in(judged)
    assert judged_urls(df.limit(0)).count() == 0
    assert {r.verdict for r in judged_urls(df.where("url like 'x:%'")).collect()} == {"allow"}


def test_urls_without_a_rule_follow_what_they_resemble(spark):
    rng = np.random.default_rng(6)
    rows = []
    for i in range(600):
        good = i % 2 == 0
        word = "".join(rng.choice(SYLLABLES[:5] if good else SYLLABLES[5:], 5))
        top = "org" if i % 3 == 0 else ("com" if good else "net")
        rows.append((i, f"http://{word}.{top}/{'es' if not good else 'a'}/{word}"))
    got = judged_urls(spark.createDataFrame(rows, "page_id long, url string")).where("rule is null").collect()
    assert len(got) == 200
    assert np.mean([(r.verdict == "allow") == (r.page_id % 2 == 0) for r in got]) > 0.95


def slow_targets(sizes, weights=(5, 2, 1), most=3):
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    capped, target = set(), {}
    while True:
        rest = sum(sizes.values()) - sum(most * sizes[s] for s in capped)
        free = [s for s in order if s not in capped]
        target = {s: most * sizes[s] for s in capped} | {
            s: rest * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s for s in free if target[s] > most * sizes[s] * (1 + 1e-12)}
        if not over:
            return target
        capped |= over


@pytest.mark.parametrize("seed", [0, 1])
def test_mixture_meets_its_targets(spark, seed):
    rng = np.random.default_rng(seed)
    rows = [(0, None, "b"), (1, " ", "b"), (2, "x", None), (3, "x y", "empty words"), (4, None, "nothing")]
    for i in range(5, 3000):
        source = "big" if i % 3 == 0 else rng.choice(["a", "b", "É", "z", "m"])
        rows.append((i, "w " * int(rng.integers(1, 200)), str(source)))
    df = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, size int")
    got = {r.doc_id: r for r in mixture(df).collect()}
    size = {i: len((t or "").split()) for i, t, _ in rows}
    total, taken = Counter(), Counter()
    for i, _, s in rows:
        total[s] += size[i]
        taken[s] += got[i].taken
        assert got[i].taken in {k * size[i] for k in range(4)}
    target = slow_targets(total)
    for i, _, s in rows:
        assert (got[i].size, got[i].source_size) == (size[i], total[s])
        assert math.isclose(got[i].target, target[s], rel_tol=1e-9, abs_tol=1e-6)
    for s, t in target.items():
        assert abs(taken[s] - t) <= max(200, 0.01 * t), (s, taken[s], t)
    assert {r.doc_id: r.taken for r in mixture(df.repartition(7)).collect()} == {i: r.taken for i, r in got.items()}
    mixed = mixed_documents(df)
    assert mixed.columns == df.columns
    counts = Counter(r.doc_id for r in mixed.collect())
    assert counts == Counter({i: r.taken // r.size for i, r in got.items() if r.taken})
    assert mixture(df.limit(0)).count() == 0


def test_short_items_are_found_whatever_is_substituted(spark):
    from itertools import combinations

    from epiframe.llm.decontamination import contaminated_documents
    # Item n has n made-up words; each text holds one item with as many words replaced as are allowed.
    items = [(n, " ".join(f"item{n}word{k}" for k in range(n))) for n in range(1, 13)]
    texts = []
    for n, text in items:
        allowed = n - -(-8 * n // 10)
        for gone in combinations(range(n), allowed):
            texts.append((n, " ".join(["before", *["other" if k in gone else w for k, w in enumerate(text.split())], "after"])))
        if n > 1:
            texts.append((-n, " ".join("other" if k <= allowed else w for k, w in enumerate(text.split()))))
    docs = spark.createDataFrame([(i, t, n) for i, (n, t) in enumerate(texts)], "doc_id long, text string, item_id int")
    found = contaminated_documents(docs, spark.createDataFrame(items, "item_id int, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, n) for i, (n, _) in enumerate(texts) if n > 0]
