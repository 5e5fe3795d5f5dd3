"""Removal of passages that repeat across a corpus, by content-defined chunks of lines.

A text is cut into lines: at line ends, after sentence ends, and in long sentences before
words that their content chooses.  The same passage therefore gets the same lines wherever
it stands.  A rolling hash runs over every two neighbouring lines, from the start of each
text; of every two hashes in a row the smaller one starts a chunk.  Text put in before a
passage can't shift its chunks, and any three whole lines hold one.

Chunks are counted over the whole corpus.  Of a chunk that occurs more than once the first occurrence
stays.  The others go if they are equal to it byte for byte, together with the line before and the line
after where these are equal too.  Since no two lines in a row are without a chunk, this reaches
the ends of a passage.

A document's chunks are sifted before they are joined to their first occurrences: with all the lines that
they could take along, they must have enough words for a passage.  The texts of documents without such chunks
are never shuffled.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensia.llm.key_filter import KeyFilter, with_known_keys, without_known_keys
from propensia.llm.words import STEP, mix, slices
from propensia.session import Scratch

WORDS_A_LINE = 12       # of so many words in a row one starts a line, so any 50 shared words hold three whole lines
LEAST_LINES = 2         # a removed passage has at least so many lines
LEAST_WORDS = 20        # and at least so many words

REPEATS = "_repeated_chunks_of_lines"    # a column beside those of the documents

OTHER, SPACE, STOP, FULL_STOP, IDEOGRAPH = range(5)
# Marks that end a sentence without white space after them.
_FULL_STOPS = "\u3002\uff01\uff1f\uff0e\uff61\u0964\u0965\u06d4\u061f\u0589\u1362\u1367\u104b\u17d4"
# Kana and ideographs: scripts without spaces, of which each character counts as a word.
_IDEOGRAPHS = [(0x3041, 0x30FF), (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF)]


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """What each code point means for words and lines."""
    kinds = np.full(0x110000, OTHER, np.uint8)
    kinds[[i for i in range(0x3001) if chr(i).isspace()]] = SPACE
    kinds[[ord(c) for c in ".!?"]] = STOP
    kinds[[ord(c) for c in _FULL_STOPS]] = FULL_STOP
    for first, last in _IDEOGRAPHS:
        kinds[first:last + 1] = IDEOGRAPH
    return kinds


class Lines:
    """The lines of some texts, as flat arrays with one value per line.

    ``row`` is the text, ``start`` and ``end`` are characters in it, ``bare`` is the end without
    white space, ``words`` the number of words, ``rolling`` a hash of the line and the next, and
    ``chunk`` whether a chunk starts here.  Line i of text r is at ``first[r] + i``.
    """

    def __init__(self, texts: list[str]):
        points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        length = np.array([len(t) for t in texts], np.int64)
        offset = np.cumsum(length) - length
        if not len(points):
            self.row = self.start = self.end = self.bare = self.words = np.zeros(0, np.int64)
            self.rolling, self.chunk, self.first = np.zeros(0, np.uint64), np.zeros(0, bool), np.zeros(len(texts), np.int64)
            return
        kind = _kinds()[points]
        space = kind == SPACE
        before = np.append(np.uint8(SPACE), kind[:-1])
        begins = ~space & ((before == SPACE) | (kind == IDEOGRAPH) | ((before == FULL_STOP) & (kind != FULL_STOP)))
        begins[offset[length > 0]] = True
        # Words reach up to the next one, white space included.
        start = np.flatnonzero(begins)
        end = np.append(start[1:], len(points))
        bare = end - np.add.reduceat(space, start, dtype=np.int64)
        place = (np.arange(len(points)) - np.repeat(start, end - start)).astype(np.uint64)
        total = np.append(np.uint64(0), np.cumsum(mix(points + place * STEP)))
        whole, own = total[end] - total[start], total[bare] - total[start]
        row = np.searchsorted(offset, start, side="right") - 1

        last = kind[np.maximum(bare - 1, 0)]
        ended = ((bare == start) | (last == FULL_STOP) | ((last == STOP) & (end > bare))
                 | (np.add.reduceat(points == 10, start, dtype=np.int64) > 0))
        opens = np.append(True, ended[:-1] | (row[1:] != row[:-1]))
        if len(start) >= WORDS_A_LINE:
            line = np.cumsum(opens)
            full = np.flatnonzero(line[:len(line) - WORDS_A_LINE + 1] == line[WORDS_A_LINE - 1:])
            opens[full + np.lib.stride_tricks.sliding_window_view(own, WORDS_A_LINE)[full].argmin(axis=1)] = True

        at = np.flatnonzero(opens)
        final = np.append(at[1:], len(start)) - 1
        turn = (np.arange(len(start)) - np.repeat(at, final - at + 1)).astype(np.uint64) * STEP
        terms = mix(whole + turn)
        value = np.add.reduceat(terms, at)
        # White space that ends a chunk depends on what follows it, so it doesn't count.
        stripped = value - terms[final] + mix(own[final] + turn[final])
        self.row = row[at]
        self.start, self.end, self.bare = (x - offset[self.row] for x in (start[at], end[final], bare[final]))
        self.words = np.add.reduceat(bare > start, at, dtype=np.int64)
        self.rolling = mix(value * STEP + np.append(stripped[1:], np.uint64(0)))
        self.chunk = _chunk_starts(self.rolling, self.row)
        self.first = np.searchsorted(self.row, np.arange(len(texts)))


def _chunk_starts(rolling: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Where chunks start: at the smaller of every two rolling hashes in a row, and at the first and last of each text."""
    hashed = np.append(row[1:] == row[:-1], False)      # the last line of a text has no next one
    follows = np.append(hashed[1:], False)
    starts = hashed & (np.append(True, ~hashed[:-1]) | ~follows)
    both = (hashed & follows)[:-1]
    left = rolling[:-1] <= rolling[1:]
    starts[:-1] |= both & left
    starts[1:] |= both & ~left
    return starts


def lines_of(text: str) -> list[str]:
    """Lines, sentences and parts of long ones, each with the white space that follows it; joined they are the text."""
    lines = Lines([text])
    return [text[start:end] for start, end in zip(lines.start, lines.end)]


def _neighbours(chunk: np.ndarray, at: np.ndarray) -> list[pa.Array]:
    """Whether chunks start at the line before and at the line after."""
    return [pa.array(np.append(False, chunk[:-1])[at]), pa.array(np.append(chunk[1:], False)[at])]


def _chunked(batches):
    """The chunks of each document as lists: the first line, the hash, and the words before and up to the end of all it can take along."""
    for batch in slices(batches):
        lines = Lines([t or "" for t in batch.column("text").to_pylist()])
        some = np.flatnonzero(lines.chunk)
        row = lines.row[some]
        first, end = lines.first[row], np.append(lines.first[1:], len(lines.row))[row]
        words = np.append(0, np.cumsum(lines.words))
        offsets = pa.array(np.searchsorted(row, np.arange(len(batch) + 1)).astype(np.int32))
        columns = (some - first, words[np.maximum(some - 1, first)] - words[first], words[np.minimum(some + 3, end)] - words[first])
        line, opens, closes = (pa.ListArray.from_arrays(offsets, pa.array(c.astype(np.int32))) for c in columns)
        chunk = pa.ListArray.from_arrays(offsets, pa.array(lines.rolling[some].view(np.int64)))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), line, chunk, opens, closes],
                                         names=["doc_id", "line", "chunk", "opens", "closes"])


def _candidates(repeated, least_words: int):
    """The chunks that may repeat, without those that can't be part of a passage of enough words.

    A chunk that a document holds often comes with all its places, so its text is sent there once.
    """
    def run(batches):
        for batch in batches:
            row = np.repeat(np.arange(len(batch)), batch.column("chunk").value_lengths().to_numpy())
            line, chunk, opens, closes = (batch.column(c).flatten().to_numpy() for c in ("line", "chunk", "opens", "closes"))
            near = (row[1:] == row[:-1]) & (line[1:] == line[:-1] + 1)
            before, after = np.append(False, near)[:len(line)], np.append(near, False)[:len(line)]
            at = np.flatnonzero(repeated.value.holds(chunk))
            # A chunk takes along one line on each side, so chunks up to four lines apart can make one passage.
            begins = np.flatnonzero(np.append(True, (row[at][1:] != row[at][:-1]) | (line[at][1:] > line[at][:-1] + 4))[:len(at)])
            ends = np.append(begins[1:], len(at))[:len(begins)]
            at = at[np.repeat(closes[at[ends - 1]] - opens[at[begins]] >= least_words, ends - begins)]
            sides = before * 2 + after
            at = at[np.lexsort((line[at], sides[at], chunk[at], row[at]))]
            new = np.append(True, np.any([c[at][1:] != c[at][:-1] for c in (row, chunk, sides)], axis=0))[:len(at)]
            one = at[new]
            lines = pa.ListArray.from_arrays(pa.array(np.append(np.flatnonzero(new), len(at)).astype(np.int32)), pa.array(line[at]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(row[one])), lines, *(pa.array(c[one]) for c in (chunk, before, after))],
                                             names=["doc_id", "lines", "chunk", "before", "after"])
    return run


def _cut_out(batches):
    """Write out each wanted chunk where the document first holds it, with the line before and the line after."""
    for part in slices(batches):
        texts = part.column("text").to_pylist()
        lines = Lines(texts)
        last = np.append(lines.first[1:], len(lines.row)) - 1
        found, models, places = [[], [], [], [], []], [], [np.zeros(0, np.int64)]
        for doc_id, text, first, end, wanted in zip(part.column("doc_id").to_pylist(), texts, lines.first, last,
                                                    part.column("wanted").to_pylist()):
            chunks = first + np.flatnonzero(lines.chunk[first:end])
            hashes = lines.rolling[chunks].view(np.int64)
            order = np.argsort(hashes, kind="stable")
            at = chunks[order[np.searchsorted(hashes, wanted, sorter=order)]]
            places.append(at)
            opening = lines.start[np.maximum(at - 1, first)]
            columns = (wanted, [doc_id] * len(wanted), (at - first).tolist(), (lines.start[at] - opening).tolist(),
                       (lines.bare[at + 1] - lines.start[at]).tolist())
            for out, values in zip(found, columns):
                out += values
            models += [text[a:b] for a, b in zip(opening, lines.bare[np.minimum(at + 2, end)])]
        yield pa.RecordBatch.from_arrays(
            [*(pa.array(x, t) for x, t in zip(found, (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32()))),
             *_neighbours(lines.chunk, np.concatenate(places)), pa.array(models, pa.string())],
            names=["chunk", "first_doc", "first_line", "lead", "size", "first_before", "first_after", "model"])


def without_passages(texts: list[str], repeats: list[list[tuple]], least_lines: int,
                     least_words: int) -> list[tuple[str, int, int]]:
    """Each text without its repeated passages, their number and their characters.

    ``repeats`` holds for each text the first lines of each candidate chunk, and of the chunk's first
    occurrence the characters of the line before it, its own, and the text of both and the line after.
    Touching and overlapping chunks make one passage.
    """
    lines = Lines(texts)
    gone = np.zeros(len(lines.row), bool)
    for text, first, end, own in zip(texts, lines.first, np.append(lines.first[1:], len(gone)), repeats):
        for line, lead, size, model in ((line, *rest) for places, *rest in own for line in places):
            k = first + line
            start, stop = lines.start[k], lines.bare[k + 1]
            if text[start:stop] != model[lead:lead + size]:
                continue
            gone[k:k + 2] = True
            if line and lead and text[lines.start[k - 1]:start] == model[:lead]:
                gone[k - 1] = True
            if k + 2 < end and len(model) > lead + size and text[stop:lines.bare[k + 2]] == model[lead + size:]:
                gone[k + 2] = True
    joined = np.append(False, gone[:-1] & (lines.row[1:] == lines.row[:-1])) if len(gone) else gone
    starts = np.flatnonzero(gone & ~joined)
    ends = np.flatnonzero(gone & ~np.append(joined[1:] & gone[1:], False))
    words = np.append(0, np.cumsum(lines.words))
    enough = (ends - starts + 1 >= least_lines) & (words[ends + 1] - words[starts] >= least_words)
    passages: list[list[tuple]] = [[] for _ in texts]
    for start, end in zip(starts[enough], ends[enough]):
        passages[lines.row[start]].append((lines.start[start], lines.end[end]))
    out = []
    for text, own in zip(texts, passages):
        places = [0, *(x for passage in own for x in passage), len(text)]
        out.append(("".join(text[a:b] for a, b in zip(places[::2], places[1::2])), len(own), sum(int(b - a) for a, b in own)))
    return out


def _cleaned(least_lines: int, least_words: int):
    def run(batches):
        for batch in slices(batches):
            repeats = batch.column(REPEATS)
            changed = repeats.is_valid().to_numpy(zero_copy_only=False)
            some = np.flatnonzero(changed)
            own = repeats.take(pa.array(some))
            fields = own.flatten()
            candidates = list(zip(*(fields.field(c).to_pylist() for c in ("lines", "lead", "size", "model"))))
            ends = np.cumsum(own.value_lengths().to_numpy())
            texts, passages, removed = [], np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            found = without_passages(batch.column("text").take(pa.array(some)).to_pylist(),
                                     [candidates[a:b] for a, b in zip([0, *ends[:-1]], ends)], least_lines, least_words)
            for row, (text, passages[row], removed[row]) in zip(some, found):
                texts.append(text)
            text = pc.replace_with_mask(batch.column("text"), pa.array(changed), pa.array(texts, pa.string()))
            names = [n for n in batch.schema.names if n not in ("text", REPEATS)]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), text, pa.array(passages), pa.array(removed)],
                                             names=[*names, "text", "removed_passages", "removed_chars"])
    return run


def remove_repeated_passages(docs: DataFrame, least_lines: int = LEAST_LINES,
                             least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``.

    Adds ``removed_passages`` and ``removed_chars``.  The first occurrence by
    (doc_id, position) stays.  Null texts stay null, empty ones empty; other columns pass
    unchanged, except that columns of the two added names are replaced.
    doc_id must be unique; an empty table gives no rows.
    """
    spark = docs.sparkSession
    scratch, every = Scratch(spark, "line-chunks"), Scratch(spark, "line-chunks")
    docs = docs.drop("removed_passages", "removed_chars")
    texts = docs.select("doc_id", "text")
    chunks = every.keep(texts.mapInArrow(
        _chunked, "doc_id long, line array<int>, chunk array<long>, opens array<int>, closes array<int>"))
    repeated = scratch.keep(chunks.select("doc_id", F.explode("chunk").alias("chunk")).groupBy("chunk")
                            .agg(F.count("*").alias("n"), F.min("doc_id").alias("first")).where("n > 1").drop("n"))
    known = spark.sparkContext.broadcast(KeyFilter(repeated, "chunk"))      # of fixed size
    candidates = scratch.keep(chunks.mapInArrow(
        _candidates(known, least_words), "doc_id long, lines array<int>, chunk long, before boolean, after boolean"))
    every.clear()
    wanted = scratch.keep(with_known_keys(repeated, "chunk", KeyFilter(candidates, "chunk"))
                          .groupBy(F.col("first").alias("doc_id")).agg(F.collect_list("chunk").alias("wanted")))
    # Few documents hold a first occurrence, so the texts of the others aren't shuffled.
    holders = with_known_keys(texts, "doc_id", KeyFilter(wanted, "doc_id"))
    models = scratch.keep(holders.join(wanted, "doc_id").mapInArrow(
        _cut_out, "chunk long, first_doc long, first_line int, lead int, size int, first_before boolean, first_after boolean, model string"))
    # A single join, so that Spark can split the rows of a very common chunk.  A chunk that shares a line with its first occurrence is no repeat.
    again = (candidates.join(models, "chunk")
             .withColumn("lines", F.expr("if(doc_id <> first_doc, lines, filter(lines, line -> line > first_line + 1))")).where("size(lines) > 0"))
    # Where both texts start a chunk at the next line too, that chunk covers the line if it is equal, so its text needn't be sent twice.
    again = again.selectExpr(
        "doc_id", "lines", "if(before and first_before, 0, lead) as lead", "size",
        """substring(model, if(before and first_before, lead, 0) + 1,
                     if(before and first_before, 0, lead) + size + if(after and first_after, 0, length(model))) as model""")
    repeats = again.groupBy("doc_id").agg(F.collect_list(F.struct("lines", "lead", "size", "model")).alias(REPEATS))
    rest = [f for f in docs.schema.fields if f.name != "text"]
    touched = KeyFilter(candidates, "doc_id")
    joined = with_known_keys(docs, "doc_id", touched).join(repeats, "doc_id", "left")
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rest),
                        "text string, removed_passages long, removed_chars long"])
    cleaned = joined.select(*[f.name for f in rest], "text", REPEATS).mapInArrow(
        _cleaned(least_lines, least_words), schema)
    whole = without_known_keys(docs, "doc_id", touched).withColumns(
        {"removed_passages": F.lit(0).cast("long"), "removed_chars": F.lit(0).cast("long")})
    return cleaned.select(*whole.columns).union(whole)


def documents_without_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents with the passages that other documents hold first cut out."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return remove_repeated_passages(docs).select("doc_id", "text", "removed_passages", "removed_chars")
