"""Near-duplicate vectors by an epsilon grid order join.

Unit vectors with a cosine of at least c are at most sqrt(2 - 2c) apart.  They are
rotated to their principal axes and sorted by the cells of a grid of that width on
the leading ones, so near vectors come near each other.  The order is cut into blocks.
Blocks whose bounds are further apart than that distance can't hold a link
and are skipped; the others are joined by halving both intervals, skipping distant halves
again, down to small tiles that are compared by a matrix product.  The result is exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensia.llm.components import connected
from propensia.session import Scratch

AXES = 3                # principal axes in the sort order
BLOCK = 4096            # vectors in a block, at most
TILE = 1024             # vectors on a side of a tile
AXES_SAMPLE = 5_000     # vectors that the axes are fitted on; they don't change the result


def _units(batch, sizes: np.ndarray, size: int) -> np.ndarray:
    """The unit vectors of the rows that have ``size`` components."""
    own = batch.column("embedding").filter(pa.array(sizes == size))
    rows = own.flatten().to_numpy(zero_copy_only=False).reshape(-1, size).astype(np.float64)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _rotated(axes: dict[int, np.ndarray], width: float):
    def run(batches):
        for batch in batches:
            sizes = batch.column("embedding").value_lengths().to_numpy(zero_copy_only=False)
            for size in np.unique(sizes):
                units = _units(batch, sizes, size)
                units = units @ axes[size] if size in axes else units
                ids = batch.column("id").filter(pa.array(sizes == size))
                cells = np.floor(units[:, :AXES] / width).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [ids, batch.column("n").filter(pa.array(sizes == size)), pa.array(np.full(len(ids), size, np.int32)),
                     pa.array(list(cells), pa.list_(pa.int32())), pa.array([u.tobytes() for u in units], pa.binary())],
                    names=["id", "n", "size", "cell", "unit"])
    return run


def _blocked(width: float):
    """Pack consecutive sorted rows into blocks, with the cells that each spans on the first axis."""
    def block(ids, n, size, units):
        first = np.frombuffer(units, np.float64).reshape(-1, size)[:, 0]
        return pa.RecordBatch.from_pylist([{
            "block": int(ids[0]), "size": size, "low": int(np.floor(first.min() / width)),
            "high": int(np.floor(first.max() / width)), "ids": np.array(ids, np.int64).tobytes(),
            "n": np.array(n, np.int64).tobytes(), "units": units}], schema=BLOCK_SCHEMA)

    def run(batches):
        ids, n, units, size = [], [], [], None
        for batch in batches:
            for i, k, own, unit in zip(*(batch.column(c).to_pylist() for c in ("id", "n", "size", "unit"))):
                if ids and (own != size or len(ids) == BLOCK):
                    yield block(ids, n, size, b"".join(units))
                    ids, n, units = [], [], []
                size = own
                ids.append(i)
                n.append(k)
                units.append(unit)
        if ids:
            yield block(ids, n, size, b"".join(units))
    return run


BLOCK_SCHEMA = pa.schema([("block", pa.int64()), ("size", pa.int32()), ("low", pa.int32()), ("high", pa.int32()),
                          ("ids", pa.binary()), ("n", pa.binary()), ("units", pa.binary())])


def near_tiles(a: np.ndarray, b: np.ndarray, width: float, at=(0, 0)):
    """Starts and ends of the tiles of two sorted intervals that may hold pairs at most ``width`` apart."""
    gap = np.maximum(0, np.maximum(a.min(axis=0) - b.max(axis=0), b.min(axis=0) - a.max(axis=0)))
    if (gap ** 2).sum() > width ** 2 * (1 + 1e-9):
        return
    if max(len(a), len(b)) <= TILE:
        yield at[0], at[0] + len(a), at[1], at[1] + len(b)
    elif len(a) >= len(b):
        half = len(a) // 2
        yield from near_tiles(a[:half], b, width, at)
        yield from near_tiles(a[half:], b, width, (at[0] + half, at[1]))
    else:
        half = len(b) // 2
        yield from near_tiles(a, b[:half], width, at)
        yield from near_tiles(a, b[half:], width, (at[0], at[1] + half))


def spanning(x: np.ndarray, y: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` nodes the smallest node that the links x-y connect it with."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[x], root[y])
        new = root.copy()
        np.minimum.at(new, root[x], low)
        np.minimum.at(new, root[y], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _compared(cosine: float, width: float):
    """For each linked vector of a pair of blocks: the number of vectors it links with, and one to stand for them."""
    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                a, b = (np.frombuffer(row[k], np.float64).reshape(-1, row["size"]) for k in ("units_a", "units_b"))
                ids = np.concatenate([np.frombuffer(row[k], np.int64) for k in ("ids_a", "ids_b")])
                na, nb = (np.frombuffer(row[k], np.int64) for k in ("n_a", "n_b"))
                same = row["a"] == row["b"]
                links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
                for s, e, t, u in near_tiles(a, b, width):
                    if same and t < s:
                        continue
                    near = a[s:e] @ b[t:u].T >= cosine
                    if same and s == t:
                        np.fill_diagonal(near, False)
                    x, y = np.nonzero(near)
                    if len(x):
                        links[s:e] += near @ nb[t:u]
                        if not (same and s == t):
                            links[len(a) + t:len(a) + u] += na[s:e] @ near
                        both = spanning(root[s + x], root[len(a) + t + y], len(ids))
                        root = both[root]
                seen = np.flatnonzero((links > 0) | (root != np.arange(len(ids))))
                yield pa.RecordBatch.from_arrays([pa.array(ids[seen]), pa.array(links[seen]), pa.array(ids[root[seen]])],
                                                 names=["id", "links", "root"])
    return run


def near_vector_groups(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """One row per vector: ``vec_id, n_links, component_id, kept``.

    Vectors link at a cosine of at least ``cosine``.  A component is what links
    reach, named by its smallest id, whose vector is the one kept.  Vectors that
    are null, empty, zero or hold null or non-finite components link with nothing,
    and vectors of different lengths never link.  Equal vectors are compared once.
    Other columns are ignored; an empty table gives no rows.
    """
    scratch = Scratch(vectors.sparkSession, "near-vectors")
    width = float(np.sqrt(2 - 2 * cosine))
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = rows.withColumn("usable", usable)
    classes = scratch.keep(rows.where("usable").groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("n")))

    sample = classes.orderBy(F.xxhash64("id")).limit(AXES_SAMPLE).select("embedding").toPandas()["embedding"]
    axes = {}
    for size in {len(x) for x in sample}:
        own = np.stack([x for x in sample if len(x) == size])
        own = own / np.linalg.norm(own, axis=1, keepdims=True)
        axes[size] = np.linalg.eigh(np.cov(own.T).reshape(size, size))[1][:, ::-1] if len(own) > 1 else np.eye(size)

    sorted_rows = (classes.mapInArrow(_rotated(axes, width), "id long, n long, size int, cell array<int>, unit binary")
                   .repartitionByRange("size", "cell", "id").sortWithinPartitions("size", "cell", "id"))
    blocks = scratch.keep(sorted_rows.mapInArrow(
        _blocked(width), "block long, size int, low int, high int, ids binary, n binary, units binary"))

    spans = blocks.select("block", "size", "low", "high")
    left = spans.select(F.col("block").alias("a"), "size", F.explode(F.sequence("low", "high")).alias("cell"))
    right = spans.select(F.col("block").alias("b"), "size", F.explode(F.sequence(F.col("low") - 1, F.col("high") + 1)).alias("cell"))
    pairs = scratch.keep(left.join(right, ["size", "cell"])
                         .select("size", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())

    def side(name: str) -> DataFrame:
        return blocks.select(F.col("block").alias(name), *[F.col(c).alias(f"{c}_{name}") for c in ("ids", "n", "units")])

    found = scratch.keep(pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(
        _compared(cosine, width), "id long, links long, root long"))
    groups = connected(found.select(F.col("id").alias("a"), F.col("root").alias("b")), scratch)
    numbers = found.groupBy("id").agg(F.sum("links").alias("links"))
    known = classes.join(numbers, "id", "left").join(groups, "id", "left").select(
        "embedding", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    alone = rows.where("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return (rows.where("usable").join(known, "embedding").select("vec_id", "n_links", "component_id").unionByName(alone)
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def embedding_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near-equal embeddings at a cosine of 0.9, over all rows."""
    return near_vector_groups(spark.read.parquet(f"{base_dir}/embeddings.parquet"))
