"""Training sequences without padding or foreign context, by power-of-two decomposition.

A document's tokens are cut into pieces whose lengths are powers of two: as many of
the longest length as fit, then one for each binary digit of the rest.  Each piece is
a sequence of its own, so no sequence crosses documents and none is padded.  Batches
are drawn from one length at a time; ``write_buckets`` stores them so.
"""

from __future__ import annotations

import base64
import os
import zlib
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensia.llm.words import slices

LONGEST = 1024
END_ID = 0
UNITS_KEPT = 1 << 18    # encoded units that a Python worker remembers, some 50 MB
VOCABULARY = "byte_bpe_50k.tiktoken"
# How byte-level BPE parts a text before merging.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# White space next to white space is one unit for the pattern; such texts are encoded whole.
_RUNS = r"[\s\pZ\x0b\x1c-\x1f\x{85}]{2}|\x00"


class Encoder:
    """Byte-level BPE of Arrow batches, encoding each distinct unit of a batch once.

    The pattern always parts a text before a single space and around a single
    line end, so the units between these can be encoded apart.
    """

    def __init__(self, ranks: bytes):
        merges = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        bpe = tiktoken.Encoding("byte-bpe", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={})
        self.unit = lru_cache(maxsize=UNITS_KEPT)(bpe.encode_ordinary)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and the offsets of the texts in it; null is empty."""
        texts = pc.fill_null(texts, "")
        marked = pc.replace_substring(pc.replace_substring(texts, " ", "\x00 "), "\n", "\x00\n\x00")
        whole = pc.match_substring_regex(texts, _RUNS)
        units = pc.split_pattern(pc.if_else(whole, "", marked), "\x00")
        if pc.any(whole).as_py():
            own = pa.array([[t] for t in texts.to_pylist()], pa.list_(pa.string()))
            units = pa.concat_arrays([units, own]).take(
                pa.array(np.arange(len(texts)) + len(texts) * whole.to_numpy(zero_copy_only=False)))
        flat = units.flatten().dictionary_encode()
        known = [self.unit(x) for x in flat.dictionary.to_numpy(zero_copy_only=False)]
        codes = flat.indices.to_numpy(zero_copy_only=False)
        sizes = np.array([len(x) for x in known], np.int64)
        ids = np.fromiter(chain.from_iterable(known), np.int32, sizes.sum())
        first = (np.cumsum(sizes) - sizes)[codes]
        long = sizes[codes]
        ends = np.cumsum(long)
        offsets = np.append(0, ends)[units.offsets.to_numpy() - units.offsets[0].as_py()]
        return ids[np.arange(long.sum()) + np.repeat(first - (ends - long), long)], offsets


def piece_lengths(n: int, longest: int = LONGEST) -> list[int]:
    """Powers of two that add up to ``n``, in falling order; ``longest`` is a power of two."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def _packed(ranks, longest: int, with_ids: bool):
    def run(batches):
        encoder = Encoder(ranks.value)      # goes with the task, and what it remembers too
        for batch in slices(batches, most_bytes=8 << 20):
            ids, offsets = encoder.encode(batch.column("text"))
            ids = np.insert(ids, offsets[1:], END_ID)
            offsets = offsets + np.arange(len(offsets))
            row, start, length, crc = [], [], [], []
            for i, (a, b) in enumerate(zip(offsets, offsets[1:])):
                for size in piece_lengths(int(b - a), longest):
                    row.append(i)
                    start.append(a)
                    length.append(size)
                    crc.append(zlib.crc32(ids[a:a + size].astype("<u4").tobytes()))
                    a += size
            row, start = np.array(row), np.array(start)
            columns = [batch.column("doc_id").take(pa.array(row)), pa.array(start - offsets[row]), pa.array(length, pa.int64()),
                       pa.array(crc, pa.int64()), pa.array(np.diff(offsets)[row])]
            if with_ids:
                columns.append(pa.ListArray.from_arrays(pa.array(np.append(start, len(ids)).astype(np.int32)), pa.array(ids)))
            yield pa.RecordBatch.from_arrays(columns, names=PIECE[:len(columns)])
    return run


PIECE = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"]


def pack_documents(docs: DataFrame, vocabulary: str, longest: int = LONGEST, with_ids: bool = True) -> DataFrame:
    """One row per sequence: ``doc_id, start, length, ids_crc32, doc_tokens, ids, sequence_id``.

    ``vocabulary`` is a rank file of a byte-level BPE, read where this function is
    called.  A document's tokens end with id 0, so a null or empty text is one
    token long.  ``start`` counts from the document's first token; the checksum is over the ids
    as little-endian 32-bit integers.  Other columns are ignored; an empty table gives no rows.
    """
    with open(vocabulary, "rb") as file:    # about 1 MB, whatever the data
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long" + ", ids array<int>" * with_ids
    pieces = docs.select("doc_id", "text").mapInArrow(_packed(ranks, longest, with_ids), schema)
    return pieces.withColumn("sequence_id", F.monotonically_increasing_id())


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Store sequences in one folder per length, to draw batches of equal length from."""
    sequences.write.partitionBy("length").parquet(path)


def packed_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document goes; every sequence holds one piece, from its start."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return (pack_documents(docs, os.path.join(folder, VOCABULARY), with_ids=False)
            .withColumn("offset", F.lit(0).cast("long")))
