"""Comparing distributions exactly and distributed: running totals, cumulative gaps and ranks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from propensia.session import Scratch


def with_totals_below(counts: DataFrame, group: str, value: str, columns: Sequence[str]) -> DataFrame:
    """Add ``<column>_below`` for each column: its total over the group's rows with a smaller value.

    ``counts`` has one row per group and value.  It is sorted over all tasks; each part adds up its own
    rows, on top of the totals of the parts before it, so no group is held by one task.
    """
    scratch = Scratch(counts.sparkSession, "totals")
    parted = scratch.keep(counts.orderBy(group, value).withColumn("_part", F.spark_partition_id()))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (parted.groupBy(group, "_part").agg(*[F.sum(c).alias(c) for c in columns])      # a row for each part and group
               .select(group, "_part", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_{c}") for c in columns]))
    within = Window.partitionBy(group, "_part").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    return (parted.join(offsets, [group, "_part"])
            .withColumns({f"{c}_below": F.col(f"_{c}") + F.coalesce(F.sum(c).over(within), F.lit(0)) for c in columns})
            .drop("_part", *[f"_{c}" for c in columns]))


def cumulative_gaps(first: DataFrame, second: DataFrame, columns: Sequence[str]) -> DataFrame:
    """How far each column's values differ between two tables: ``feature, first_null_share, second_null_share, ks``.

    ``ks`` is the greatest difference, over all values, between the shares of known values up to it; null
    if a table has none.  Null shares are null for an empty table.
    """
    def long(df: DataFrame, name: str) -> DataFrame:
        pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in columns]))
        return df.select(pairs.alias("p")).select("p.*", F.lit(name).alias("side"))

    sides = ("first", "second")
    counts = (long(first, "first").unionByName(long(second, "second")).groupBy("feature", "value")
              .agg(*[F.count_if(F.col("side") == s).alias(s) for s in sides]))
    ranked = with_totals_below(counts, "feature", "value", sides)       # nulls come first
    totals = ranked.groupBy("feature").agg(
        *[F.sum(s).alias(f"{s}_rows") for s in sides],
        *[F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col(s))), F.lit(0)).alias(f"{s}_nulls") for s in sides])
    share = {s: F.try_divide(F.col(f"{s}_below") + F.col(s) - F.col(f"{s}_nulls"), F.col(f"{s}_rows") - F.col(f"{s}_nulls")) for s in sides}
    gap = F.max(F.when(F.col("value").isNotNull(), F.abs(share["first"] - share["second"])))
    return (ranked.join(totals, "feature").groupBy("feature")
            .agg(*[F.first(F.try_divide(f"{s}_nulls", f"{s}_rows")).alias(f"{s}_null_share") for s in sides], gap.alias("ks")))


def areas_under_curve(scored: DataFrame, group: str, score: str = "p_buy", label: str = "label") -> DataFrame:
    """``group, auc``: the chance that a row with label 1 scores above one with label 0, ties counting half.

    Null where only one label occurs.
    """
    counts = scored.groupBy(group, score).agg(F.count_if(F.col(label) == 1).alias("ones"), F.count_if(F.col(label) == 0).alias("zeros"))
    won = F.col("ones").cast("double") * (F.col("zeros_below") + F.col("zeros") / 2)
    pairs = F.sum("ones").cast("double") * F.sum("zeros")
    return (with_totals_below(counts, group, score, ["zeros"]).groupBy(group)
            .agg(F.try_divide(F.sum(won), pairs).alias("auc")))
