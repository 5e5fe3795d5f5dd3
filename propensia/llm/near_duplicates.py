"""Near-duplicate documents by SetSketch registers, banding and exact verification.

A document is the set of its distinct word shingles.  Its sketch holds, for
each of m registers, the smallest of the exponentially distributed values that
its shingles draw there, kept as an integer on an exponential scale (base b).
Sketches of parts merge by taking the smaller values, and two registers agree
about as often as the sets' Jaccard similarity.

1. Documents with equal sets form one class; only its smallest id goes on.
2. Runs of registers (bands) are bucket keys.  With 64 bands of 8, a pair at similarity
   0.75 shares no bucket in one case of 900, at 0.8 in one of 100,000.
3. In a bucket, members are compared with a few hubs instead of with each
   other.  Hubs leave the bucket; it is finished when its remaining members lie in one
   component, since no further link could change the result.  A group of g
   near copies so costs about g comparisons, and none is skipped by a limit.
4. Pairs whose sizes or whose registers' lowest bits differ too much are dropped within the
   join, then those that the registers' joint likelihood puts well below the
   threshold.  The rest are compared on their full shingle sets.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from propensia.llm.components import connected
from propensia.llm.words import STEP, mix, shingle_sets, slices
from propensia.session import Scratch

REGISTERS = 512
BAND = 8                # registers in a bucket key
BASE = 1.001            # ratio of neighbouring register levels
SHIFT = 8192            # level of the value 1, so that sparse sets keep levels above 0
MARGIN = 3.5            # standard errors that an estimate may lie below the threshold
SPREAD = 512            # growth of the number of hubs for each bucket and pass


def minima(sets: list[np.ndarray], m: int, spare: float = 3.0) -> np.ndarray:
    """For each set and register, the smallest value that an element draws there.

    Every element emits a random stream of points at growing values, each in a
    random register.  Streams are followed up to a value by which all
    registers of most sets are filled, so a large set costs little more than a
    point per element; sets with a register left are run again up to a larger value.
    """
    low = np.full((len(sets), m), np.inf)
    sizes = np.array([len(s) for s in sets], np.int64)
    until = (np.log(m) + spare) / np.maximum(sizes, 1)
    state = np.concatenate(sets) if len(sets) else np.zeros(0, np.uint64)
    row, value = np.repeat(np.arange(len(sets)), sizes), np.zeros(len(state))
    while len(state):
        value = value - np.log(((state >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0 ** -53) / m
        inside = value < until[row]
        state, value, row = state[inside], value[inside], row[inside]
        np.minimum.at(low.reshape(-1), row * m + (state % np.uint64(m)).astype(np.int64), value)
        state = mix(state + STEP)
    again = np.flatnonzero((sizes > 0) & np.isinf(low).any(axis=1))
    if len(again):
        low[again] = minima([sets[i] for i in again], m, spare + 5)
    return low


def registers(sets: list[np.ndarray], m: int = REGISTERS) -> np.ndarray:
    """Sketches of hashed sets, one row of ``m`` unsigned 16-bit levels each; all 0 for an empty set."""
    low = minima(sets, m)
    with np.errstate(divide="ignore"):
        level = np.floor(SHIFT - np.log(low) / np.log(BASE))
    return np.clip(level, 0, 65535).astype(np.uint16)


def estimated_similarity(a: np.ndarray, b: np.ndarray, na: np.ndarray, nb: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of pairs of sketches with known set sizes.

    The numbers of registers where the first, the second or neither is larger
    are multinomial with probabilities given by the similarity and the sizes.
    """
    above, below = (a > b).sum(axis=1), (a < b).sum(axis=1)
    same = a.shape[1] - above - below
    u = na / (na + nb)
    v = 1 - u
    best, found = np.full(len(u), -np.inf), np.zeros(len(u))

    def tail(x):
        return -np.log1p(-x * (BASE - 1) / BASE) / np.log(BASE)

    for share in np.linspace(0, 1, 101):
        j = share * np.minimum(u / v, v / u)
        p, q = tail(np.maximum(u - v * j, 1e-9)), tail(np.maximum(v - u * j, 1e-9))
        likely = above * np.log(p) + below * np.log(q) + same * np.log(np.maximum(1 - p - q, 1e-9))
        found = np.where(likely > best, j, found)
        best = np.maximum(likely, best)
    return found


def _sketched(batches):
    for batch in slices(batches):
        sets = shingle_sets(batch.column("text"))
        levels = registers(sets)
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"),
            pa.array([len(s) for s in sets], pa.int64()),
            pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
            pa.array([r.tobytes() for r in levels], pa.binary()),
            pa.array(list(np.packbits(np.hstack([levels & 1, levels >> 1 & 1]).astype(bool), axis=1).view(np.int64)),
                     pa.list_(pa.int64())),
        ], names=["doc_id", "n_shingles", "set_key", "levels", "bits"])


def _likely(percent: int):
    def run(batches):
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, REGISTERS)
                    for c in ("levels_a", "levels_b"))
            na, nb = (batch.column(c).to_numpy() for c in ("n_a", "n_b"))
            common = np.ceil(percent * (na + nb) / (100 + percent))
            least = common / (na + nb - common)     # of the similarities that sets of these sizes can have
            keep = estimated_similarity(a, b, na, nb) >= least - MARGIN * np.sqrt(least * (1 - least) / REGISTERS)
            yield batch.select(["a", "b"]).filter(pa.array(keep))
    return run


def _verified(percent: int):
    def run(batches):
        for batch in batches:
            for part in slices([batch], "text_a", 1 << 20):
                keep = []
                for x, y in zip(shingle_sets(part.column("text_a")), shingle_sets(part.column("text_b"))):
                    common = len(np.intersect1d(x, y, assume_unique=True))
                    keep.append(100 * common >= percent * (len(x) + len(y) - common))
                yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def near_duplicate_groups(docs: DataFrame, percent: int = 75) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Documents are linked when their shingle sets' Jaccard similarity is at
    least ``percent`` / 100; a component is what links reach, named by its
    smallest id, and that document is the one kept.  Null, empty and blank texts have no
    shingles and link with nothing.  Rows that repeat a doc_id with equal text
    fall into one class.  Other columns are ignored; an empty table gives no rows.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    texts = docs.select("doc_id", "text")
    sketches = scratch.keep(texts.mapInArrow(
        _sketched, "doc_id long, n_shingles long, set_key binary, levels binary, bits array<long>"))
    full = sketches.where("n_shingles > 0")
    first = F.min(F.struct(F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"), "levels", "bits"))
    whole = scratch.keep(full.groupBy("set_key").agg(first.alias("first")).select("set_key", "first.*"))
    classes = whole.select("set_key", "id")
    firsts = scratch.keep(whole.drop("set_key").dropDuplicates(["id"]))

    width = 2 * BAND
    keys = F.array(*[F.xxhash64(F.lit(i), F.substring("levels", width * i + 1, width))
                     for i in range(REGISTERS // BAND)])
    placed = firsts.select("id", F.explode(keys).alias("bucket"))
    shared = placed.groupBy("bucket").agg(F.min("id").alias("low"), F.max("id").alias("high"))
    members = scratch.keep(placed.join(shared.where("low < high").select("bucket"), "bucket")
                           .join(firsts.select("id", "n", "bits"), "id").withColumn("component", F.col("id")))

    links = _links(texts, firsts, members, percent, scratch)
    joined = sketches.join(classes, "set_key", "left")
    if links is not None:
        joined = joined.join(links, "id", "left")
    else:
        joined = joined.withColumn("component", F.lit(None).cast("long"))
    own = F.when(F.col("n_shingles") > 0, F.coalesce("component", "id")).otherwise(F.col("doc_id"))
    return joined.select("doc_id", "n_shingles", own.alias("component_id"),
                         (F.col("doc_id") == own).alias("kept"))


def _links(texts: DataFrame, firsts: DataFrame, members: DataFrame, percent: int,
           scratch: Scratch) -> DataFrame | None:
    """``(id, component)`` of every linked class; None without any link."""
    found = tested = groups = None
    hubs_each = 1
    while not members.isEmpty():
        slot = F.pmod(F.xxhash64("id"), F.lit(hubs_each))
        if hubs_each == 1:
            hubs = scratch.keep(members.groupBy("bucket").agg(F.min(F.struct("id", "component", "n", "bits")).alias("hub")))
            once = F.lit(True)
        else:
            chosen = members.groupBy("bucket", slot.alias("slot")).agg(F.min("id").alias("id"))
            members, hubs, once = _meeting_once(members, chosen.select("bucket", "id"), scratch)
        pairs = (members.join(hubs.withColumnRenamed("bucket", "at"), (F.col("bucket") == F.col("at")) & _may_link(percent) & once)
                 .select(F.least("id", "hub.id").alias("a"), F.greatest("id", "hub.id").alias("b")).distinct())
        if tested is not None:
            pairs = pairs.join(tested, ["a", "b"], "left_anti")
        pairs = scratch.keep(pairs)
        tested = pairs if tested is None else tested.unionByName(pairs)
        new = _similar(pairs, texts, firsts, percent, scratch)
        found = new if found is None else found.unionByName(new)
        if not new.isEmpty():
            groups = connected(found, scratch)
        members = (members.select("bucket", "id", "n", "bits", "component")
                   .join(hubs.select("bucket", F.col("hub.id").alias("id")), ["bucket", "id"], "left_anti"))
        if groups is not None:
            members = (members.drop("component").join(groups, "id", "left")
                       .withColumn("component", F.coalesce("component", "id")))
        open_buckets = (members.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y"))
                        .where("x < y").select("bucket"))
        members = scratch.keep(members.join(open_buckets, "bucket"))
        hubs_each *= SPREAD
    return groups


def _meeting_once(members: DataFrame, chosen: DataFrame, scratch: Scratch) -> tuple[DataFrame, DataFrame, Column]:
    """Members, their hubs, and the condition by which a pair meets in one of its buckets only.

    That is the first bucket that both are in and of which one is a hub.  An id is in one
    bucket for each band at most, which bounds its lists.
    """
    marked = members.join(chosen.withColumn("is_hub", F.lit(True)), ["bucket", "id"], "left")
    lists = marked.groupBy("id").agg(F.collect_set("bucket").alias("inside"),
                                     F.collect_set(F.when(F.col("is_hub"), F.col("bucket"))).alias("leads"))
    members = scratch.keep(marked.join(lists, "id"))
    hubs = members.where("is_hub").select(
        "bucket", F.struct("id", "component", "n", "bits", "inside", "leads").alias("hub"))
    common = F.array_union(F.array_intersect("inside", "hub.leads"), F.array_intersect("leads", "hub.inside"))
    one_way = F.col("is_hub").isNull() | (F.col("id") < F.col("hub.id"))
    return members, hubs, one_way & (F.col("bucket") == F.array_min(common))


def _may_link(percent: int) -> Column:
    """Whether a member and a hub of different components can be similar enough.

    Of two sets of similarity s, the two lowest bits of a register differ with probability 3 (1 - s) / 4.
    """
    total = F.col("n") + F.col("hub.n")
    common = F.ceil(percent * total / (100 + percent))
    unequal = 0.75 * (1 - common / (total - common))
    most = REGISTERS * unequal + MARGIN * F.sqrt(REGISTERS * unequal * (1 - unequal))
    words = REGISTERS // 64

    def differs(i: int) -> Column:
        return F.col("bits")[i].bitwiseXOR(F.col("hub.bits")[i])

    differing = sum((F.bit_count(differs(i).bitwiseOR(differs(i + words))) for i in range(words)), F.lit(0))
    return ((F.col("component") != F.col("hub.component"))
            & (100 * F.least("n", "hub.n") >= percent * F.greatest("n", "hub.n")) & (differing <= most))


def _similar(pairs: DataFrame, texts: DataFrame, firsts: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """The pairs that reach the threshold: first by sketches, then by full sets."""
    a = firsts.select(F.col("id").alias("a"), F.col("n").alias("n_a"), F.col("levels").alias("levels_a"))
    b = firsts.select(F.col("id").alias("b"), F.col("n").alias("n_b"), F.col("levels").alias("levels_b"))
    likely = scratch.keep(pairs.join(a, "a").join(b, "b").mapInArrow(_likely(percent), "a long, b long"))
    with_a = likely.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
    with_b = with_a.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    return scratch.keep(with_b.mapInArrow(_verified(percent), "a long, b long").distinct())


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents at a similarity of 0.75 on five-word shingles."""
    return near_duplicate_groups(spark.read.parquet(f"{base_dir}/documents.parquet"))
