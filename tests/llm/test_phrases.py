"""Phrase counts, scores and ranks equal plain ones."""

import random
import re
from collections import Counter

import pytest

from invented import lowered
from propensia.llm.phrases import PhraseTrie, _runs, count_phrases, mine_phrases


def plain_counts(rows):
    """Per language the occurrences of all phrases of up to five words."""
    f = {}
    for text, lang in rows:
        own = f.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered(text or "")):
            words = re.findall("[^ \t]+", piece)
            own.update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    return f


def plain_phrases(rows, least, best):
    out = []
    for lang, f in plain_counts(rows).items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inner = {p for p, a in found.items() for q, b in found.items() if len(q) > len(p) and b >= a
                 and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))}
        scored = []
        for p, a in found.items():
            if p not in inner:
                score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, n, -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:best], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Sentences of few words, made up for the test, and odd texts."""
    rng = random.Random(4)
    names = ["The", "the", "of", "New York", "new york city", "é", "\x00", "a", "b\tc", "", "\U00010000", "at once", "in so far as"]
    texts = ["".join(rng.choice(names) + rng.choice([" ", " ", " ", "  ", ". ", "\n"]) for _ in range(rng.choice([1, 5, 60]))) for _ in range(300)]
    texts += [None, "", " ,.\n", "a " * 3000, "x" * 50_000, "a,b", "b"]
    return [(t, rng.choice(["en", "en", "fr", None])) for t in texts]


def test_phrases_equal_plain_ones(spark, rows):
    docs = spark.createDataFrame([(t, lang, 1, "n") for t, lang in rows], "text string, lang string, f int, phrase string").repartition(4)
    got = sorted(tuple(r) for r in mine_phrases(docs, least=8, best=60).collect())
    assert got == plain_phrases(rows, 8, 60)
    assert mine_phrases(docs.limit(0)).count() == 0


def test_full_tries_are_written_in_runs(spark, rows):
    docs = spark.createDataFrame(rows, "text string, lang string").coalesce(1)
    got = {(r["lang"], tuple(r["phrase"].split(" "))): r["f"] for r in count_phrases(docs, most_held=50).collect()}
    want = {(lang, p): n for lang, f in plain_counts(rows).items() for p, n in f.items() if len(p) > 1}
    assert got == want


def test_rows_of_a_phrase_do_not_grow_with_the_parts_of_the_table(spark):
    cores = spark.sparkContext.defaultParallelism
    docs = spark.createDataFrame([("a b c.", "en")] * 40 * cores, "text string, lang string").repartition(10 * cores)
    runs = _runs(docs, 5, None, 1000).collect()
    assert len(runs) <= 3 * cores
    assert sum(r["f"] for r in runs) == 3 * 40 * cores


def test_trie_bursts_and_gives_back_whole_subtrees():
    rng = random.Random(1)
    phrases = [tuple(rng.randrange(6) for _ in range(rng.randint(1, 5))) for _ in range(3000)]
    trie = PhraseTrie(burst=10)
    for p in phrases:
        trie.add(p, 2)
    want = {p: 2 * n for p, n in Counter(phrases).items()}
    assert trie.size == len(want)
    part = dict(trie.take_largest(len(want) // 2))
    rest = dict(trie.take_largest(0))
    assert trie.size == 0 and not {p[0] for p in part} & {p[0] for p in rest} and part | rest == want
