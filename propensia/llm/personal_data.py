"""Personal data and the terms that give it away.

Patterns find e-mail addresses, IP addresses, card and phone numbers.  Removing
these isn't enough if the words around them point at the same person.  Over the whole
corpus it is counted how often a term stands near an entity and how often at
all.  From this follows how much of the information that the entity carries the term
discloses: 1 if it only ever stands near that entity, 0 if it is independent of it.
Terms above a threshold are generalised (numbers to their shape) or removed, wherever
they stand: they point at the person in other places and documents too.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from propensia.llm.words import Words, folded_words, slices
from propensia.session import Scratch

KINDS = ["email", "ip", "card", "phone"]
TERM = "term"
NEAR = 5                # words on either side of an entity that may give it away
LEAST_TOGETHER = 3      # fewer joint occurrences are no evidence
DISCLOSURE = 0.95       # share of an entity's information from which a term is changed

_AT = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
MARKS = ".,;:!?()\"%&#$*"
_WORD = re.compile(r"[^\s.,;:!?()\"%&#$*]+(?:[.,;:!?()\"%&#$*]+[^\s.,;:!?()\"%&#$*]+)*")   # a word without the marks around it


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[0::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def _emails(text: str):
    """Matches from the left; looking for the @ first keeps long words cheap."""
    last = 0
    for domain in _AT.finditer(text):
        start = domain.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < domain.start():
            yield start, domain.end()
            last = domain.end()


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of all pattern matches, by kind and then start; kinds may overlap."""
    out = [("email", start, end) for start, end in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            out.append(("ip", m.start(), m.end()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            out.append(("card", m.start(), m.end()))
    for m in _PHONE.finditer(text):
        if 9 <= sum("0" <= c <= "9" for c in m[0]) <= 15:
            out.append(("phone", m.start(), m.end()))
    return out


def terms_near(text: str, spans: list[tuple[str, int, int]], near: int = NEAR):
    """``(entity, term, start, end)`` of up to ``near`` words on either side of each span in its line."""
    for _, start, end in spans:
        entity = " ".join(text[start:end].lower().split())
        low, high = text.rfind("\n", 0, start) + 1, text.find("\n", end)
        high = len(text) if high < 0 else high
        before = list(_WORD.finditer(text, max(low, start - 40 * near), start))[-near:]
        after = list(_WORD.finditer(text, end, min(high, end + 40 * near)))[:near]
        for word in before + after:
            if not any(word.start() < e and word.end() > s for _, s, e in spans):
                yield entity, word[0].lower(), word.start(), word.end()


def _key(value: str) -> int:
    return int.from_bytes(hashlib.blake2b(value.encode(), digest_size=8).digest(), "little", signed=True)


SPANS = "array<struct<kind:string,start:long,end:long>>"
NEARBY = "array<struct<entity:long,term:string,start:long,end:long>>"


def _found(batches):
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    nearby = pa.list_(pa.struct([("entity", pa.int64()), ("term", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    for batch in slices(batches):
        spans, near = [], []
        for text in batch.column("text").to_pylist():
            own = base_spans(text or "")
            spans.append([{"kind": k, "start": s, "end": e} for k, s, e in own])
            near.append([{"entity": _key(x), "term": t, "start": s, "end": e} for x, t, s, e in terms_near(text, own)] if own else [])
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, span), pa.array(near, nearby)],
                                         names=["doc_id", "spans", "near"])


def _word_counts(batches):
    """How often each word stands in each batch, without the marks around it."""
    for batch in slices(batches, most_bytes=16 << 20):
        words = folded_words(batch.column("text"))
        n = np.bincount(words.codes, minlength=len(words.vocabulary))
        bare = pc.utf8_trim(words.vocabulary, characters=MARKS)
        yield pa.RecordBatch.from_arrays([bare, pa.array(n)], names=["term", "n"])


def _hashed(batches):
    for batch in batches:
        terms = batch.column("term").to_numpy(zero_copy_only=False)
        yield pa.RecordBatch.from_arrays([pa.array(pd.util.hash_array(terms, categorize=False).view(np.int64))], names=["hash"])


def _occurrences(hashes):
    """Every place of the terms with these hashes, outside pattern matches; ``hashes`` is a sorted broadcast array."""
    def run(batches):
        for batch in slices(batches):
            words = Words(pc.utf8_split_whitespace(pc.utf8_lower(pc.fill_null(batch.column("text"), ""))))
            if not len(words.codes):
                continue
            bare = pc.utf8_trim(words.vocabulary, characters=MARKS).to_numpy(zero_copy_only=False)
            wanted = np.isin(pd.util.hash_array(bare, categorize=False).view(np.int64), hashes.value)
            terms, out = set(bare[wanted]), [[], [], [], []]
            rows = np.unique(words.rows[wanted[words.codes]])
            chosen = batch.take(pa.array(rows))
            for doc_id, text in zip(chosen.column("doc_id").to_pylist(), chosen.column("text").to_pylist()):
                spans = base_spans(text)
                for word in _WORD.finditer(text):
                    term = word[0].lower()
                    if term in terms and not any(word.start() < e and word.end() > s for _, s, e in spans):
                        for column, value in zip(out, (doc_id, term, word.start(), word.end())):
                            column.append(value)
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(out, (pa.int64(), pa.string(), pa.int64(), pa.int64()))],
                                             names=["doc_id", "term", "start", "end"])
    return run


def disclosure(together: Column, entity: Column, term: Column, total: Column) -> Column:
    """Pointwise mutual information of term and entity, as a share of the entity's information."""
    return F.log(together * total / (entity * term)) / F.log(total / entity)


def find_personal_data(docs: DataFrame, threshold: float = DISCLOSURE) -> DataFrame:
    """One row per document: ``doc_id`` and ``spans``, an array of (kind, start, end) in code points.

    Pattern matches come by kind, then start; all occurrences of terms that
    disclose an entity anywhere follow as kind ``term``.  Null and empty texts have no spans.
    doc_id must be unique; other columns are ignored; an empty table gives no rows.
    """
    scratch = Scratch(docs.sparkSession, "personal-data")
    texts = docs.select("doc_id", "text")
    found = scratch.keep(texts.mapInArrow(_found, f"doc_id long, spans {SPANS}, near {NEARBY}"))
    near = found.select("doc_id", F.explode("near").alias("x")).select("doc_id", "x.*")
    pairs = scratch.keep(near.groupBy("entity", "term").agg(F.count("*").alias("together")))
    entities = pairs.groupBy("entity").agg((F.sum("together") / (2 * NEAR)).alias("entity_n"))
    frequent = scratch.keep(pairs.where(F.col("together") >= LEAST_TOGETHER))
    terms = scratch.keep(frequent.select("term").distinct())
    counts = scratch.keep(texts.mapInArrow(_word_counts, "term string, n long").join(terms, "term")
                          .groupBy("term").agg(F.sum("n").alias("term_n")))
    total = found.select(F.explode("spans")).count() + (counts.agg(F.sum("term_n")).first()[0] or 0) + 2
    share = disclosure(F.col("together"), F.greatest("entity_n", F.lit(1.0)), F.greatest("term_n", "together"), F.lit(float(total)))
    telling = scratch.keep(frequent.join(entities, "entity").join(counts, "term")
                           .where(share >= threshold).select("term").distinct())
    # Hashes leave out most words before the join; they take 8 bytes a telling term.
    hashes = np.sort(telling.mapInArrow(_hashed, "hash long").toArrow()["hash"].to_numpy())
    places = texts.mapInArrow(_occurrences(docs.sparkSession.sparkContext.broadcast(hashes)), "doc_id long, term string, start long, end long")
    added = (places.unionByName(near.drop("entity")).join(telling, "term").groupBy("doc_id")
             .agg(F.array_sort(F.collect_set(F.struct(F.lit(TERM).alias("kind"), "start", "end"))).alias("more")))
    return found.select("doc_id", "spans").join(added, "doc_id", "left").select(
        "doc_id", F.concat("spans", F.coalesce("more", F.array().cast(SPANS))).alias("spans"))


def sanitised(text: str, spans: list) -> str:
    """The text with each entity replaced by its kind, numbers near one by their shape, and other telling terms removed."""
    out, at = [], 0
    for x in sorted(spans, key=lambda x: (x["start"], -x["end"])):
        if x["end"] <= at:
            continue
        part = text[x["start"]:x["end"]]
        if x["kind"] != TERM:
            new = f"[{x['kind']}]"
        else:
            new = re.sub(r"\d", "0", part) if re.search(r"\d", part) else "[...]"
        out += [text[at:max(at, x["start"])], new]
        at = x["end"]
    return "".join([*out, text[at:]])


def sanitise(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``docs`` with the spans of :func:`find_personal_data` replaced in ``text``; null stays null."""
    @F.udf("string", useArrow=True)
    def changed(text, found):
        return sanitised(text, found) if text and found else text

    return (docs.join(spans.select("doc_id", F.col("spans").alias("_spans")), "doc_id", "left")
            .withColumn("text", changed("text", "_spans")).select(*docs.columns))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numbers and places of personal data in every document."""
    found = find_personal_data(spark.read.parquet(f"{base_dir}/documents.parquet"))

    def of(kind: str) -> Column:
        return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda x: x["kind"] != TERM)
    return found.select("doc_id", *[of(k) for k in KINDS], F.sha2(_listed(base), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))
