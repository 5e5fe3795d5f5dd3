"""Words, shingles and character n-grams of whole Arrow batches of texts.

Everything here works on flat arrays over a batch, so that the cost per text
is a few array operations, and each distinct word of a batch is hashed once.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# Base of the polynomial hashes of shingles and n-grams; odd, so that no bits are lost.
STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def release_memory() -> None:
    """Return freed memory to the system.

    A Python worker lives on after its task, beside those of later tasks, and
    would otherwise keep about 150 MB that it no longer uses.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)      # only some systems have it
    if trim:
        trim(0)


def slices(batches, column: str = "text", most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows of about ``most_bytes`` of text; a longer text stands alone.

    This bounds the memory of the flat arrays whatever the number of rows in a batch.
    """
    release_memory()
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // most_bytes
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)
    release_memory()


class Words:
    """The words of a batch: ``codes`` into ``vocabulary``; row i holds codes[offsets[i]:offsets[i + 1]]."""

    def __init__(self, lists: pa.Array):
        flat = lists.flatten().dictionary_encode()
        codes = flat.indices.to_numpy(zero_copy_only=False)
        self.vocabulary = flat.dictionary
        offsets = lists.offsets.to_numpy().astype(np.int64)
        offsets = offsets - offsets[0]
        empty = pc.index(self.vocabulary, "").as_py()
        if empty >= 0:
            full = codes != empty
            codes = codes[full]
            offsets = np.concatenate([[0], np.cumsum(full)])[offsets]
        self.codes, self.offsets = codes, offsets

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, equal in every task."""
        if not len(self.codes):
            return np.zeros(0, np.uint64)
        words = self.vocabulary.to_numpy(zero_copy_only=False)
        return pd.util.hash_array(words, categorize=False)[self.codes]


def plain_words(texts: pa.Array) -> Words:
    """Words between ASCII white space, with A-Z lower-cased and all else as it is; null is empty."""
    return Words(pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, ""))))


def shingle_sets(texts: pa.Array, size: int = 5) -> list[np.ndarray]:
    """Each text's sorted distinct shingle hashes.

    A shingle is ``size`` consecutive words; a text of fewer words is one
    shingle, and a text without words has none.
    """
    words = plain_words(texts)
    hashes, offsets, counts = words.hashes(), words.offsets, words.counts

    def joined(starts: np.ndarray, length: int) -> np.ndarray:
        out = np.full(len(starts), length, np.uint64)
        for i in range(length):
            out = out * STEP + hashes[starts + i]
        return mix(out)

    full = np.full(max(0, len(hashes) - size + 1), size, np.uint64)
    for i in range(size):
        full *= STEP
        full += hashes[i:i + len(full)]
    full = mix(full)
    sets = [np.zeros(0, np.uint64)] * len(counts)
    for length in range(1, size):
        rows = np.flatnonzero(counts == length)
        for row, value in zip(rows, joined(offsets[rows], length)):
            sets[row] = np.array([value])
    for row in np.flatnonzero(counts >= size):
        own = np.sort(full[offsets[row]:offsets[row + 1] - size + 1])
        sets[row] = own[np.concatenate([[True], own[1:] != own[:-1]])]
    return sets


def folded_words(texts: pa.Array) -> Words:
    """Words between ASCII white space, with all letters lower-cased; null is empty."""
    return Words(pc.ascii_split_whitespace(pc.utf8_lower(pc.fill_null(texts, ""))))


@lru_cache(maxsize=2)
def _letter_table(with_digits: bool) -> np.ndarray:
    """For each code point, itself if it is a letter (or digit), else a space."""
    test = str.isalnum if with_digits else str.isalpha
    return np.array([i if test(chr(i)) else 32 for i in range(0x110000)], np.uint32)


def letters(vocabulary: pa.Array, with_digits: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words in a row, each word followed by a space, and the word of each.

    All that isn't a letter (or digit) becomes a space, which ends a part of the word.
    """
    words = vocabulary.to_numpy(zero_copy_only=False)
    points = np.frombuffer("".join(f"{w} " for w in words).encode("utf-32-le"), np.uint32)
    length = pc.utf8_length(vocabulary).to_numpy(zero_copy_only=False).astype(np.int64) + 1
    return _letter_table(with_digits)[points], np.repeat(np.arange(len(words)), length)


def windows_of(points: np.ndarray, order: int) -> np.ndarray:
    """The ``order`` code points up to and including each place, one row per place.

    What stands before the start of a part is spaces, so no row reaches into another part.
    """
    columns = [points]
    for back in range(1, order):
        before = np.concatenate([np.full(min(back, len(points)), 32, np.uint32), points[:-back]])[:len(points)]
        columns.append(before if back == 1 else np.where(columns[-1] == 32, np.uint32(32), before))
    return np.stack(columns[::-1], axis=1)


def gram_keys(grams: np.ndarray) -> np.ndarray:
    """64-bit hashes of rows of code points."""
    out = np.full(len(grams), grams.shape[1], np.uint64)
    for i in range(grams.shape[1]):
        out = out * STEP + grams[:, i]
    return mix(out)
