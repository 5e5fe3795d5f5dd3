"""The trie of conversations equals a plain one of nested prefixes."""

import hashlib
import random
from collections import defaultdict

import pytest

from propensia.llm import conversation_trie as trie


def plain_trie(conversations):
    """Nodes by brute force out of ``{id: [(role, text)]}``."""
    members = defaultdict(set)
    for i, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].add(i)
    rows = []
    for node, ids in members.items():
        below = [m for m in members if m[:len(node)] == node]
        children = [m for m in below if len(m) == len(node) + 1]
        leaves = [m for m in below if not any(len(o) == len(m) + 1 and o[:len(m)] == m for o in below)]
        saved = sum((len(members[m]) - 1) * len(m[-1][1]) for m in below if m)
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(node))
        rows.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children), len(leaves), saved,
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def rows_of(turns, ids=None, **limits):
    return sorted((tuple(r) for r in trie.conversation_trie(turns, ids, **limits).collect()), key=str)


def invented_chats(n, seed):
    """Short chats, made up for the test, that often begin alike."""
    rng = random.Random(seed)
    words = ["hi", "", "yes", "no", "ça va", "x" * 300]
    return {i * 7: [(rng.choice(["user", "bot"]), rng.choice(words)) for _ in range(rng.choice([0, 1, 2, 3, 4, 30]))] for i in range(n)}


@pytest.mark.parametrize("bytes_of_run,ids_of_block,last_rows", [(8 << 20, 8192, 20_000), (400, 3, 40)])
def test_equals_brute_force(spark, monkeypatch, bytes_of_run, ids_of_block, last_rows):
    """Also when runs are so short that most nodes lie on their edges, and copies come in several blocks."""
    monkeypatch.setattr(trie, "IDS_OF_BLOCK", ids_of_block)
    chats = invented_chats(150, 3)
    turns = spark.createDataFrame([(i, k, r, t, "extra") for i, c in chats.items() for k, (r, t) in enumerate(c)],
                                  "conv_id long, turn int, role string, text string, path string")
    ids = spark.createDataFrame([(i,) for i in chats], "conv_id long")
    assert rows_of(turns.repartition(5), ids, run_bytes=bytes_of_run, last_rows=last_rows) == plain_trie(chats)


def test_odd_rows(spark):
    """Null turns come first, nulls are empty, and repeated rows are turns of their own."""
    rows = [(1, 2, "user", "b"), (1, None, None, None), (1, 2, "user", "b"), (2, None, "", ""), (2, 5, "user", "b"), (3, 0, "user", "x" * 200_000)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    want = {1: [("", ""), ("user", "b"), ("user", "b")], 2: [("", ""), ("user", "b")], 3: [("user", "x" * 200_000)]}
    assert rows_of(turns) == plain_trie(want)
    assert rows_of(turns.limit(0)) == []
