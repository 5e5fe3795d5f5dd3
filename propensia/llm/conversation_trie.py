"""Which conversations begin alike: the trie of their turns, built by truncation peeling.

A node is a sequence of turns with which at least one conversation begins.  Each task holds a run of
conversations in the order of their turns and peels it from the greatest depth up: nodes that
survive from below are merged with the conversations that end at this depth, then the last turn is
stripped and what is left is regrouped.  Counts are summed on the way, so nodes are found and
aggregated in the same pass.  Nodes on the edge of a run may go on in the next one.  They
are passed on unfinished, and a few further rounds merge them over ever fewer runs.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensia.session import Scratch

TURN_BYTES = 20             # of a turn in a path: 16 of its hash and 4 of its text's length
IDS_OF_BLOCK = 8192         # conversation ids that are joined before equal conversations meet
MOST_BYTES = 8 << 20        # of paths that a task peels at once
LAST_ROWS = 20_000          # unfinished nodes that one task merges

_SUMS = ["n_convs", "n_children", "n_leaves", "saved"]
_ITEM = "path binary, conv_id long, n_convs long, n_children long, n_leaves long, saved long, ends_sha256 string"
_NODE = _ITEM + ", depth long, parent_conv_id long, parent binary, open boolean"
NO_ENDS = hashlib.sha256(b"").hexdigest()


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id, path``: the hashes and text lengths of a conversation's turns in a row.

    Paths sort in the order of a walk through the trie, and a node's path begins all paths below it.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    item = F.concat(F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text)),
                    F.lpad(F.hex(F.length(text)), 8, "0"))
    rows = turns.select("conv_id", F.struct("turn", item.alias("item")).alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(None).cast(rows.schema["t"].dataType).alias("t")))
    ordered = F.sort_array(F.collect_list("t"))     # leaves out nulls; null turns come first
    return rows.groupBy("conv_id").agg(F.unhex(F.array_join(F.transform(ordered, lambda t: t["item"]), "")).alias("path"))


def _merged_copies(batches):
    """One row per distinct conversation out of its blocks of ids, which follow each other."""
    path, first, n, digest = None, 0, 0, None

    def row():
        return {"path": path, "conv_id": first, "n_convs": n, "n_children": 0, "n_leaves": 0, "saved": 0,
                "ends_sha256": digest.hexdigest()}

    schema = pa.schema([("path", pa.binary()), ("conv_id", pa.int64()), *((c, pa.int64()) for c in _SUMS), ("ends_sha256", pa.string())])
    for batch in batches:
        rows = []
        for own, ids, count, least in zip(*(batch.column(c).to_pylist() for c in ("path", "ids", "n", "first"))):
            if own == path:
                digest.update(b",")
            else:
                if path is not None:
                    rows.append(row())
                path, first, n, digest = own, least, 0, hashlib.sha256()
            digest.update(ids.encode())
            n += count
        yield pa.RecordBatch.from_pylist(rows, schema)
    if path is not None:
        yield pa.RecordBatch.from_pylist([row()], schema)


def _runs(batches, most_bytes: float):
    """Tables of whole batches with about ``most_bytes`` of paths."""
    held, size = [], 0
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            size += batch.column("path").nbytes
        if size >= most_bytes:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _peel(table: pa.Table, again: bool, last: bool) -> pa.RecordBatch:
    """All nodes of a run of items in the order of their paths.

    Items are distinct conversations or, when peeling ``again``, nodes left open before.  Unless this
    is the ``last`` run, the nodes on the paths of its first and last item stay open.
    """
    paths = table["path"].to_pylist()
    depth = np.array([len(p) // TURN_BYTES for p in paths])
    # One place for each item and depth, from the root down; equal turns have equal codes.
    turns = np.frombuffer(b"".join(paths), f"V{TURN_BYTES}")
    start = np.cumsum(depth + 1) - (depth + 1)
    item = np.repeat(np.arange(len(paths)), depth + 1)
    at = np.arange(len(item)) - start[item]
    code = np.zeros(len(item), np.int64)
    code[at > 0] = np.unique(turns, return_inverse=True)[1] + 1
    before = np.maximum(item - 1, 0)
    same = (item > 0) & (at <= depth[before])
    same[same] = code[same] == code[start[before[same]] + at[same]]
    shared = np.minimum.reduceat(np.where(same, len(item), at), start)      # depth of the first difference
    # Items in order: a depth has a new node wherever the path differs from the item before.
    order = np.lexsort((item, at))
    node = np.empty(len(item), np.int64)
    node[order] = np.cumsum((at >= shared[item])[order]) - 1
    size = int(node.max()) + 1
    first_place = np.full(size, len(item))
    np.minimum.at(first_place, node, np.arange(len(item)))
    level, owner = at[first_place], item[first_place]
    parent = np.where(level > 0, node[np.maximum(first_place - 1, 0)], -1)
    chars = np.zeros(len(item), np.int64)
    chars[at > 0] = turns.view(np.uint8).reshape(-1, TURN_BYTES)[:, 16:].copy().view(">u4").ravel()
    chars = chars[first_place]
    open_ = np.zeros(size, bool)
    if not last:
        open_[node[(item == 0) | (item == len(paths) - 1)]] = True

    ends = node[start + depth]
    total = {c: np.zeros(size, np.int64) for c in _SUMS}
    least = np.full(size, np.iinfo(np.int64).max)
    own = {c: table[c].to_numpy() for c in (*_SUMS, "conv_id")}
    by_depth = np.argsort(depth)
    ends_of = np.searchsorted(depth[by_depth], np.arange(level.max() + 2))
    nodes_of = np.searchsorted(level, np.arange(level.max() + 2))           # nodes are numbered by depth
    for d in range(int(level.max()), -1, -1):
        ended = by_depth[ends_of[d]:ends_of[d + 1]]
        for c in _SUMS:
            np.add.at(total[c], ends[ended], own[c][ended])
        np.minimum.at(least, ends[ended], own["conv_id"][ended])
        ripe = np.arange(nodes_of[d], nodes_of[d + 1])
        ripe = ripe[~open_[ripe]]
        total["n_leaves"][ripe] += total["n_children"][ripe] == 0
        total["saved"][ripe] += (total["n_convs"][ripe] - 1) * chars[ripe]
        if d:
            up = parent[ripe]
            np.add.at(total["n_children"], up, 1)
            for c in ("n_convs", "n_leaves", "saved"):
                np.add.at(total[c], up, total[c][ripe])
            np.minimum.at(least, up, least[ripe])

    digest = np.full(size, -1)
    with_ends = pc.is_valid(table["ends_sha256"]).to_numpy()
    digest[ends[with_ends]] = np.flatnonzero(with_ends)
    has_parent = (parent >= 0) & ~open_
    known = has_parent & ~open_[parent]
    # Nodes that are or were open keep their paths, and others that of an open parent, to find its id later.
    edge = open_ | again
    path_of = {i: paths[owner[i]][:level[i] * TURN_BYTES] for i in np.flatnonzero(edge)}
    places = {i: k for k, i in enumerate(path_of)}
    stored = pa.array(path_of.values(), pa.binary())

    def path_at(which, nodes):
        return stored.take(pa.array([places[i] if ok else None for ok, i in zip(which.tolist(), nodes.tolist())], pa.int64()))

    columns = [path_at(edge, np.arange(size)), pa.array(least), *(pa.array(total[c]) for c in _SUMS),
               table["ends_sha256"].combine_chunks().take(pa.array(digest, mask=digest < 0)),
               pa.array(level.astype(np.int64)), pa.array(least[parent], mask=~known), path_at(has_parent & ~known, parent), pa.array(open_)]
    return pa.RecordBatch.from_arrays(columns, names=[f.split()[0] for f in _NODE.split(", ")])


def _peeled(run_bytes: float, again: bool, last: bool = False):
    def run(batches):
        for table in _runs(batches if again else _merged_copies(batches), run_bytes):
            yield _peel(table, again, last)
    return run


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, run_bytes: int = MOST_BYTES,
                      last_rows: int = LAST_ROWS) -> DataFrame:
    """One row per node of the trie of ``conv_id, turn, role, text``.

    A turn equals another if role and text do; nulls count as empty.  Turns are ordered by
    ``turn``, null first, and ties by their content.  ``conversations`` may name more ids, of conversations without
    turns.  Returns ``conv_id`` (the smallest that begins so; its first ``depth`` turns are the
    node), ``depth`` (0 at the root), ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` of
    the subtree, ``saved_chars`` (characters of turns in the subtree that are stored once instead of
    once for each conversation) and ``ends_sha256`` of the sorted, comma-joined ids of conversations that
    end there.  Without conversations there are no nodes.

    One conversation's turns, 20 bytes each, are held by one task at a time.  ``run_bytes`` of such turns are
    peeled at once, and one task merges at most ``last_rows`` nodes that are still open.
    """
    spark = turns.sparkSession
    scratch = Scratch(spark, "conversations")
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    blocks = (conversation_paths(turns, conversations).groupBy("path", F.floor(F.col("conv_id") / IDS_OF_BLOCK).alias("block"))
              .agg(ids.alias("ids"), F.count("*").alias("n"), F.min("conv_id").alias("first")))
    nodes = scratch.keep(blocks.repartitionByRange("path").sortWithinPartitions("path", "block")
                         .select("path", "ids", "n", "first").mapInArrow(_peeled(run_bytes, again=False), _NODE))
    finished, most = [nodes.where("not open")], last_rows
    while True:
        left = nodes.where("open").select(*[f.split()[0] for f in _ITEM.split(", ")])
        n = left.count()
        last = n <= most
        runs = left.repartition(1) if last else left.repartitionByRange(n // most + 1, "path")
        nodes = scratch.keep(runs.sortWithinPartitions("path").mapInArrow(
            _peeled(float("inf") if last else run_bytes, again=True, last=last), _NODE))
        finished.append(nodes.where("not open"))
        if last:
            break
        most *= 2       # ends even if conversations are deeper than runs are long
    every = finished[0]
    for part in finished[1:]:
        every = every.unionByName(part)
    edges = every.where("path is not null").select(F.col("path").alias("parent"), F.col("conv_id").alias("_id"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_chars"),
               F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256")]
    return (every.where("parent is null").select(*columns)
            .unionByName(every.where("parent is not null").join(edges, "parent").withColumn("parent_conv_id", F.col("_id")).select(*columns)))
