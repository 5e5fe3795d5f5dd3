"""Phrases that say more than their parts: collocations of two to five words, by language.

Occurrences are counted in tries with burstable containers: below each first word lies a plain hash
table from the rest of a phrase to its count, which is dealt out by the next word once it grows
too large.  A task whose trie is full writes its largest subtrees as sorted runs, and Spark sums
the runs of all tasks.  No phrase is more frequent than the pairs and triples of neighbouring words in it.
So these are counted first, by their hashes alone, which can only make them look more frequent, and
phrases with a part that is rare even so never enter a trie.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from propensia.llm.key_filter import KeyFilter
from propensia.llm.words import STEP, mix, slices
from propensia.session import Scratch

LONGEST = 5                 # words of a phrase
LEAST = 100                 # occurrences of a phrase
BEST = 2000                 # phrases reported for each language
BURST = 2048                # phrases in a container of the trie
MOST_HELD = 400_000         # phrases in a task's trie, some 100 MB
UNKNOWN = "und"
COUNTED = pa.schema([("lang", pa.string()), ("size", pa.int32()), ("phrase", pa.string()), ("f", pa.int64())])

# What each byte of a text counts as: A-Z are lower-cased, white space parts words, and marks part pieces.
# Both stand for bytes that UTF-8 never uses.
_SPACE, _MARK = 0xFE, 0xFF
_BYTES = bytes(_MARK if b in b".,;:!?\n\x0b\x0c\r" else _SPACE if b in b" \t" else b + 32 if 65 <= b <= 90 else b for b in range(256))


class _Node(dict):
    """A burst container: by the next word's id what lies below it, and by ``()`` the count of the phrase ending here."""


class PhraseTrie:
    """Counts of phrases, which are tuples of ids; all phrases with the same first id form a subtree."""

    def __init__(self, burst: int = BURST):
        self.burst, self.size, self.root = burst, 0, _Node()

    def add(self, phrase: tuple, n: int) -> None:
        node, at = self.root, 1
        child = node.get(phrase[0])
        while isinstance(child, _Node) and at < len(phrase):
            node, child, at = child, child.get(phrase[at]), at + 1
        if child is None:
            child = node[phrase[at - 1]] = {}
        rest = phrase[at:]
        if rest in child:
            child[rest] += n
            return
        child[rest] = n
        self.size += 1
        if len(child) > self.burst and not isinstance(child, _Node):
            node[phrase[at - 1]] = self._dealt_out(child)

    @staticmethod
    def _dealt_out(container: dict) -> _Node:
        node = _Node()
        for rest, n in container.items():
            if rest:
                node.setdefault(rest[0], {})[rest[1:]] = n
            else:
                node[()] = n
        return node

    def _below(self, child: dict, begun: tuple) -> Iterator[tuple[tuple, int]]:
        for key, value in child.items():
            if isinstance(value, dict):
                yield from self._below(value, (*begun, key))
            else:
                yield begun + key, value

    def take_largest(self, left: int) -> Iterator[tuple[tuple, int]]:
        """Remove whole subtrees, the largest first, until at most ``left`` phrases stay; returns theirs."""
        subtrees = {first: list(self._below(child, (first,))) for first, child in self.root.items()}
        for first in sorted(subtrees, key=lambda f: -len(subtrees[f])):
            if self.size <= left:
                return
            del self.root[first]
            self.size -= len(subtrees[first])
            yield from subtrees[first]


class _Pieces:
    """The words of a batch: ``codes`` into ``vocabulary``, ``row`` of each, and whether the next one follows in the same piece."""

    def __init__(self, texts: pa.Array):
        texts = pc.fill_null(texts, "")
        offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
        data = memoryview(texts.buffers()[2] or b"")[offsets[0]:offsets[-1]]
        offsets -= offsets[0]
        marks = np.frombuffer(bytes(data).translate(_BYTES), np.uint8)
        inside = marks < _SPACE
        new = np.concatenate([[True], ~inside[:-1]])[:len(marks)]
        new[offsets[:-1][offsets[:-1] < len(marks)]] = True
        starts = np.flatnonzero(inside & new)
        place = np.append(np.cumsum(inside, dtype=np.int32)[starts] - 1, inside.sum()).astype(np.int32)
        words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(place), pa.py_buffer(marks[inside])).dictionary_encode()
        self.codes, self.vocabulary = words.indices.to_numpy().astype(np.int64), words.dictionary
        self.row = np.searchsorted(offsets[1:], starts, "right")
        piece = np.cumsum(marks == _MARK, dtype=np.int32)[starts]
        self.followed = np.append((piece[1:] == piece[:-1]) & (self.row[1:] == self.row[:-1]), False)[:len(starts)]


def _hashes(strings: pa.Array) -> np.ndarray:
    return pd.util.hash_array(np.asarray(strings.to_numpy(zero_copy_only=False), object), categorize=False) if len(strings) else np.zeros(0, np.uint64)


def _parts(pieces: _Pieces, lang: np.ndarray, lang_hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Where two words follow each other in a piece, and a hash of their language and both of them; then the same for three."""
    at = np.flatnonzero(pieces.followed)
    words = _hashes(pieces.vocabulary)[pieces.codes] if len(at) else np.zeros(0, np.uint64)
    keys = lang_hashes[lang[at]] * STEP + words[at] if len(at) else words
    for size in (2, 3):
        keys = keys * STEP + words[at + size - 1]
        yield at, mix(keys)
        more = pieces.followed[at + 1]
        at, keys = at[more], keys[more]


def _languages(batch: pa.RecordBatch, pieces: _Pieces) -> tuple[np.ndarray, pa.Array]:
    """The language of each word, as a place in the languages of the batch."""
    names = batch.column("lang").dictionary_encode()
    return names.indices.to_numpy(zero_copy_only=False).astype(np.int64)[pieces.row], names.dictionary


def frequent_parts(docs: DataFrame, size: int, least: int) -> KeyFilter:
    """All pairs (``size`` 2) or triples (3) of words with at least ``least`` occurrences, by their hashes."""
    def counted(batches):
        for batch in slices(batches):
            pieces = _Pieces(batch.column("text"))
            lang, names = _languages(batch, pieces)
            keys = list(_parts(pieces, lang, _hashes(names)))[size - 2][1]
            keys, n = np.unique(keys, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n.astype(np.int32))], names=["key", "n"])

    counts = docs.mapInArrow(counted, "key long, n int").groupBy("key").agg(F.sum("n").alias("n"))
    return KeyFilter(counts.where(F.col("n") >= least), "key")


def _phrases_of(pieces: _Pieces, lang: np.ndarray, parts: Sequence[np.ndarray], sizes: Sequence[int]):
    """For each size the first place of each distinct phrase and its count.

    ``parts`` tells of each word whether the pair, and whether the triple, that it begins may be in a phrase.
    """
    ids = lang * len(pieces.vocabulary) + pieces.codes
    at = np.arange(len(ids))
    for size in range(1, max(sizes) + 1):
        if size > 1:
            part = min(size, 3)
            at = at[at + size < len(ids) + 1]
            at = at[parts[part - 2][at + size - part]]
            ids[at] = ids[at] * len(pieces.vocabulary) + pieces.codes[at + size - 1]
        _, first, inverse, counts = np.unique(ids[at], return_index=True, return_inverse=True, return_counts=True)
        ids[at] = inverse
        if size in sizes:
            yield size, at[first], counts


def _run(items, langs: list[str], words: list[str]) -> pa.RecordBatch:
    """Phrases with their counts as a run sorted by language and phrase; the first id holds the language too."""
    rows = sorted((langs[p[0] >> 40], " ".join([words[p[0] & (1 << 40) - 1], *(words[i] for i in p[1:])]), len(p), n) for p, n in items)
    lang, phrase, size, n = zip(*rows) if rows else ((),) * 4
    return pa.RecordBatch.from_arrays([pa.array(lang, pa.string()), pa.array(size, pa.int32()), pa.array(phrase, pa.string()), pa.array(n, pa.int64())],
                                      schema=COUNTED)


def _words(batches):
    """``lang, phrase, f`` of the single words of each batch."""
    for batch in slices(batches):
        pieces = _Pieces(batch.column("text"))
        lang, names = _languages(batch, pieces)
        for _, first, counts in _phrases_of(pieces, lang, (), (1,)):
            yield pa.RecordBatch.from_arrays([names.take(pa.array(lang[first])), pieces.vocabulary.take(pa.array(pieces.codes[first])),
                                              pa.array(counts)], names=["lang", "phrase", "f"])


def _counting(longest: int, frequent, most_held: int):
    def run(batches):
        trie, words, langs = PhraseTrie(), {}, {}
        for batch in slices(batches):
            pieces = _Pieces(batch.column("text"))
            lang, names = _languages(batch, pieces)
            parts = [np.zeros(len(lang), bool) for _ in range(2)]
            for i, (at, keys) in enumerate(_parts(pieces, lang, _hashes(names))):
                parts[i][at] = frequent is None or frequent.value[i].holds(keys)
            lang_ids = np.array([langs.setdefault(x, len(langs)) for x in names.to_pylist()], np.int64)
            ids = np.full(len(pieces.vocabulary), -1)
            for size, first, counts in _phrases_of(pieces, lang, parts, range(2, longest + 1)):
                columns = [pieces.codes[first + i] for i in range(size)]
                used = np.unique(np.concatenate(columns))
                used = used[ids[used] < 0]
                ids[used] = [words.setdefault(w, len(words)) for w in pieces.vocabulary.take(pa.array(used)).to_pylist()]
                columns = [ids[c] for c in columns]
                columns[0] = columns[0] | lang_ids[lang[first]] << 40
                for phrase, n in zip(zip(*(c.tolist() for c in columns)), counts.tolist()):
                    trie.add(phrase, n)
                if trie.size > most_held:
                    yield _run(trie.take_largest(most_held // 2), list(langs), list(words))
            if len(words) > most_held:
                yield _run(trie.take_largest(0), list(langs), list(words))
                words = {}
        yield _run(trie.take_largest(0), list(langs), list(words))
    return run


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select("text", F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"))


def count_words(docs: DataFrame) -> DataFrame:
    """``lang, phrase, f``: how often each word occurs."""
    return _texts(docs).mapInArrow(_words, "lang string, phrase string, f long").groupBy("lang", "phrase").agg(F.sum("f").alias("f"))


def _runs(texts: DataFrame, longest: int, frequent, most_held: int) -> DataFrame:
    """The runs that tasks write: ``lang, size, phrase, f``, one row for each phrase that a task meets.

    Almost every task meets every frequent phrase.  So there are only as many tasks as run at once,
    however long the texts; otherwise the rows would grow with tasks times phrases.
    """
    few = texts.coalesce(texts.sparkSession.sparkContext.defaultParallelism)
    return few.mapInArrow(_counting(longest, frequent, most_held), "lang string, size int, phrase string, f long")


def count_phrases(docs: DataFrame, longest: int = LONGEST, least: int = 1, most_held: int = MOST_HELD) -> DataFrame:
    """``lang, size, phrase, f``: how often each phrase of two words or more occurs, if at least ``least`` times."""
    texts = _texts(docs)
    frequent = None
    if least > 1:       # two filters of fixed size; counted one by one, the hashes of a task fit in its memory
        frequent = docs.sparkSession.sparkContext.broadcast([frequent_parts(texts, size, least) for size in (2, 3)])
    return (_runs(texts, longest, frequent, most_held)
            .groupBy("lang", "size", "phrase").agg(F.sum("f").alias("f")).where(F.col("f") >= least))


def _joined(words: Column, start, length) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def mine_phrases(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, best: int = BEST) -> DataFrame:
    """The best phrases of each language in ``text, lang``: ``lang, rank, phrase, a, l, r, n, score``.

    A-Z are lower-cased; words lie between spaces and tabs, and phrases don't reach across ``.,;:!?``
    or line ends.  ``a`` is how often the phrase occurs, ``l`` and ``r`` its two parts at
    the cut that joins them least, ``n`` the words of the language, and ``score`` is
    1000 a n / (l r), rounded down: how much more often the parts meet than by chance.  Phrases
    that only occur inside one longer phrase are left out.  A null text is empty, a null lang is
    ``und``.  All occurrences count; only those of phrases rarer than ``least`` aren't reported.
    """
    scratch = Scratch(docs.sparkSession, "phrases")
    words = scratch.keep(count_words(docs))
    totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
    phrases = scratch.keep(count_phrases(docs, longest, least))

    own = F.split("phrase", " ")
    every = words.where(F.col("f") >= least).unionByName(phrases.drop("size"))
    # What is as frequent as a phrase one word longer never occurs without it.
    inner = (phrases.where("size > 2").withColumn("phrase", F.explode(F.array(
        _joined(own, 1, F.size(own) - 1), _joined(own, 2, F.size(own) - 1)))).select("lang", "phrase", "f").distinct())
    cuts = (phrases.join(inner, ["lang", "phrase", "f"], "left_anti")
            .select("lang", "phrase", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
            .withColumns({"left": _joined(own, 1, F.col("k")), "right": _joined(own, F.col("k") + 1, F.size(own))}))
    for side in ("left", "right"):
        cuts = cuts.join(every.select("lang", F.col("phrase").alias(side), F.col("f").alias(side[0])), ["lang", side])
    # Exact: 38 digits hold these products for up to 10^17 words.
    score = F.expr("cast(1000 * a as decimal(19)) * cast(n as decimal(19)) div (cast(l as decimal(19)) * cast(r as decimal(19)))")
    scored = (cuts.join(totals, "lang").withColumn("score", score)
              .groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "l", "r", "a", "n")).alias("cut"))
              .select("lang", "phrase", "cut.*"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # A large language is ranked in parts first, so that no task gets all of its phrases.
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    leading = scored.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= best)
    ranked = leading.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= best).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The leading phrases of each language over all documents."""
    return mine_phrases(spark.read.parquet(f"{base_dir}/documents.parquet"))
