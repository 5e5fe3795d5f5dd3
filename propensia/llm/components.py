"""Connected components of a graph of links, as joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensia.session import Scratch


def connected(links: DataFrame, scratch: Scratch) -> DataFrame:
    """``(id, component)`` for every id in ``links (a, b)``; component is its smallest reachable id.

    Each pass hooks every node to the neighbour (or itself) that comes first
    in a hashed order and keeps only the links between different hooks.  The
    hashed order makes the nodes shrink by a constant factor on average, long
    chains included.  A node with very many links only ever contributes to
    grouped minima and joins, so no task gathers its neighbours.
    Self-links are allowed; an empty table gives an empty result.
    """
    def rank(name: str):
        return F.struct(F.xxhash64(name).alias("rank"), F.col(name).alias("node"))

    hooks = []
    links = links.select("a", "b")
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = both.groupBy(F.col("a").alias("id")).agg(F.min(rank("b")).alias("near"))
        hook = scratch.keep(first.select("id", F.least("near", rank("id"))["node"].alias("hook")))
        hooks.append(hook)
        left = hook.select(F.col("id").alias("a"), F.col("hook").alias("ha"))
        right = hook.select(F.col("id").alias("b"), F.col("hook").alias("hb"))
        links = scratch.keep(links.join(left, "a").join(right, "b").where("ha <> hb")
                             .select(F.col("ha").alias("a"), F.col("hb").alias("b")).distinct())
        if links.isEmpty():
            break
    roots = hooks.pop()
    while hooks:
        later = roots.select(F.col("id").alias("hook"), F.col("hook").alias("root"))
        roots = hooks.pop().join(later, "hook", "left").select(
            "id", F.coalesce("root", "hook").alias("hook"))
    roots = scratch.keep(roots)
    least = roots.groupBy("hook").agg(F.min("id").alias("component"))
    return scratch.keep(roots.join(least, "hook").select("id", "component"))
