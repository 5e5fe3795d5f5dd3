"""Exploratory and audit aggregates over the product logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensia.functions.scalars import round_half_even, two_way_segment


def count_distribution(df: DataFrame, key: str = "cust_no", name: str = "approvals") -> DataFrame:
    """Rows per key, then the number of keys having each count."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias(name))
    return per_key.groupBy(name).agg(F.count(F.lit(1)).alias("customers"))


def segment_mean_count(df: DataFrame, key: str = "cust_no", code: str = "cust_risk_code",
                       amount: str = "wm_txn_amt", at: int = 3) -> DataFrame:
    """Mean known-amount trades per customer in two code segments (at most ``at``, above)."""
    per_key = df.groupBy(key).agg(round_half_even(F.avg(code)).alias("_code"),
                                  F.count(amount).alias("_n"))
    return (per_key.groupBy(two_way_segment("_code", at).alias("segment"))
            .agg(F.count(F.lit(1)).alias("customers"), F.avg("_n").alias("mean_trades")))


def repeated_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Each distinct row seen twice or more, with its number of copies; nulls match."""
    cols = list(columns or df.columns)
    return (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def approx_distinct_per_group(df: DataFrame, group: str, key: str, rsd: float = 0.01,
                              exact_below: int = 1000) -> DataFrame:
    """Approximate distinct keys per group, exact for small groups.

    A HyperLogLog sketch per group estimates the count; groups whose
    estimate is under ``exact_below`` are recounted exactly from their
    (group, key) pairs, so small counts are never off.  The list of small
    groups is bounded by the number of groups, checked before it is
    broadcast.
    """
    est = (df.where(F.col(group).isNotNull()).groupBy(group)
           .agg(F.approx_count_distinct(key, rsd).alias("_approx")))
    small = est.where(F.col("_approx") < exact_below).select(group)
    exact = (df.join(F.broadcast(small), group, "left_semi")
             .groupBy(group).agg(F.countDistinct(key).alias("_exact")))
    return (est.join(exact, group, "left")
            .select(group, F.coalesce("_exact", "_approx").cast("long").alias("customers_approx")))
