"""Joins of documents, vectors and benchmark windows against brute force."""

import re

import numpy as np

from invented import lowered, prose
from propensia.llm.decontamination import find_benchmark_passages
from propensia.llm.near_duplicates import near_duplicate_groups, registers
from propensia.llm.near_vectors import near_vector_groups


def components(n, linked):
    root = list(range(n))
    for i in range(n):
        for j in range(i):
            if linked(i, j):
                a, b = sorted((root[i], root[j]))
                root = [a if r == b else r for r in root]
    return root


def shingles(text):
    words = re.findall("[^\x20\x09-\x0D]+", lowered(text or ""))
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_brute_force(docs_of, odd_texts):
    base = prose(9, 120).split()
    chain = [" ".join(base[i * 6:] + prose(50 + i, i * 6).split()) for i in range(8)]    # near neighbours only
    texts = odd_texts + chain + [prose(i, 40) for i in range(20, 30)]
    sets = [shingles(t) for t in texts]
    want = components(len(texts), lambda i, j: bool(sets[i]) and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]))
    got = {r["doc_id"]: r for r in near_duplicate_groups(docs_of(texts)).collect()}
    assert [got[i]["component_id"] for i in range(len(texts))] == want
    assert [got[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]
    assert near_duplicate_groups(docs_of([])).count() == 0


def test_sketches_of_parts_merge():
    rng = np.random.default_rng(1)
    a, b = (rng.integers(0, 2 ** 63, n).astype(np.uint64) for n in (300, 40))
    whole, first, second = registers([np.unique(np.concatenate([a, b])), a, b])
    assert (whole == np.maximum(first, second)).all()


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    rows = [list(map(float, rng.normal(size=8))) for _ in range(40)]
    rows += [[x + 0.05 for x in rows[0]], rows[1], [2 * x for x in rows[1]], [0.0] * 8, None, [], [float("nan")] * 8,
             [None] + [1.0] * 7, [1.0, 2.0], [2.0, 4.0], [1e300] * 8, [float("inf")] + [1.0] * 7]
    usable = [bool(v) and all(x is not None and np.isfinite(x) for x in v) and any(v) for v in rows]

    def linked(i, j):
        if not (usable[i] and usable[j] and len(rows[i]) == len(rows[j])):
            return False
        a, b = (np.array(v) / np.abs(v).max() for v in (rows[i], rows[j]))
        return a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= 0.9

    table = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    got = {r["vec_id"]: r for r in near_vector_groups(table).collect()}
    assert [got[i]["component_id"] for i in range(len(rows))] == components(len(rows), linked)
    assert [got[i]["n_links"] for i in range(len(rows))] == [sum(linked(i, j) for j in range(len(rows)) if j != i) for i in range(len(rows))]


def test_benchmark_passages_equal_brute_force(docs_of, odd_texts, spark):
    item = prose(70, 25)
    items = [(1, item), (2, "Tiny Item"), (3, None), (4, "..."), (5, item), (6, odd_texts[6])]
    texts = odd_texts + [f"before {item} after", " ".join(item.split()[3:12]), " ".join(item.split()[3:13]).upper(), "a tiny, ITEM here"]
    tokens = lambda t: re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(t or ""))
    windows = {}
    for i, t in items:
        w = tokens(t)
        for k in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[k:k + 10]), set()).add(i)
    got = {r["doc_id"]: r for r in find_benchmark_passages(
        docs_of(texts), spark.createDataFrame(items, "item_id long, text string")).collect()}
    for i, text in enumerate(texts):
        w, hit, found = tokens(text), set(), set()
        for size in {len(x) for x in windows}:
            for k in range(len(w) - size + 1):
                if own := windows.get(tuple(w[k:k + size])):
                    hit.update(range(k, k + size))
                    found |= own
        assert (got[i]["n_words"], got[i]["n_hit"], sorted(got[i]["items"])) == (len(w), len(hit), sorted(found)), i
