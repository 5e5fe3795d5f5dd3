"""Point-in-time trade-window features and forward labels.

A snapshot describes each customer as of a cutoff day ``T``: activity in the
lookback ``T-89..T`` (counts, first and last day, mean codes, three trailing
30-day buckets) and whether the customer trades in the label window
``T+1..T+30``.  Many cutoffs are computed in one pass over the log.  The rows
are first summed up by customer and day, which collapses a customer holding a
large share of them.  These short day rows are dealt out by customer, and only
then copied to the cutoffs whose windows hold their day and summed again, so
however many cutoffs there are, no copies are shuffled.  They are dealt to so
many tasks that the copies of each fit in its memory.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propensia.functions.scalars import round_half_even

LOOKBACK_DAYS = 90
BUCKET_DAYS = 30
N_BUCKETS = 3
HORIZON_DAYS = 30
# Defaults for customers without a trade in the lookback.
MISSING_DAYS = 99
CUTOFF = "cutoff"
COPIES_OF_TASK = 4_000_000      # rows of one task after the copying to cutoffs, at most


@dataclass(frozen=True)
class TradeLog:
    """A transaction log and the roles of its columns.

    ``amount`` is the column whose non-null values the buckets count (None:
    every row counts); ``risk`` and ``invest`` are the code columns averaged
    over the lookback (None: not computed).
    """

    df: DataFrame
    key: str = "cust_no"
    day: str = "txn_dt"
    amount: str | None = "wm_txn_amt"
    risk: str | None = "cust_risk_code"
    invest: str | None = "invest_type_code"

    def with_df(self, df: DataFrame) -> "TradeLog":
        return replace(self, df=df)

    def columns(self) -> list[str]:
        return [c for c in (self.key, self.day, self.amount, self.risk, self.invest) if c]


@dataclass(frozen=True)
class Windows:
    """Window geometry relative to a cutoff, all bounds inclusive."""

    lookback: int = LOOKBACK_DAYS
    bucket: int = BUCKET_DAYS
    n_buckets: int = N_BUCKETS
    horizon: int = HORIZON_DAYS

    def lookback_start(self, t: Column) -> Column:
        return t - F.lit(self.lookback - 1)

    def bucket_bounds(self, t: Column, i: int) -> tuple[Column, Column]:
        return t - F.lit((i + 1) * self.bucket - 1), t - F.lit(i * self.bucket)


def tag_cutoffs(df: DataFrame, day: str, cutoffs: Sequence[int], windows: Windows = Windows(),
                every_cutoff: bool = False) -> DataFrame:
    """Add a ``cutoff`` column, one row per cutoff the row contributes to.

    With ``every_cutoff`` every row (null days included) is repeated for all
    cutoffs, so each key reaches every cutoff; otherwise a row goes only to
    the cutoffs whose lookback or label window holds its day.
    """
    arr = F.array(*[F.lit(int(t)) for t in sorted(set(cutoffs))])
    if not every_cutoff:
        d = F.col(day)
        arr = F.filter(arr, lambda t: d.between(windows.lookback_start(t), t + windows.horizon))
    return df.withColumn(CUTOFF, F.explode(arr))


def window_aggregates(log: TradeLog, t: Column, windows: Windows = Windows(),
                      with_label: bool = True) -> list[Column]:
    """Aggregate expressions for one group of rows tagged with cutoff ``t``."""
    d = F.col(log.day)
    in_lb = d.between(windows.lookback_start(t), t)
    aggs = [
        F.count_if(in_lb).alias("_n"),
        F.min(F.when(in_lb, d)).alias("_first"),
        F.max(F.when(in_lb, d)).alias("_last"),
    ]
    if log.risk:
        aggs.append(F.avg(F.when(in_lb, F.col(log.risk))).alias("_risk"))
    if log.invest:
        aggs.append(F.avg(F.when(in_lb, F.col(log.invest))).alias("_invest"))
    for i in range(windows.n_buckets):
        lo, hi = windows.bucket_bounds(t, i)
        in_b = d.between(lo, hi)
        if log.amount:
            aggs.append(F.count(F.when(in_b, F.col(log.amount))).alias(f"bucket_{i}"))
        else:
            aggs.append(F.count_if(in_b).alias(f"bucket_{i}"))
    if with_label:
        in_h = d.between(t + 1, t + windows.horizon)
        aggs.append(F.max(F.when(in_h, F.lit(1))).alias("_label"))
    return aggs


def finish_features(df: DataFrame, log: TradeLog, t: Column, windows: Windows = Windows(),
                    label_until: int | None = None, with_label: bool = True,
                    keep: Sequence[str] = ()) -> DataFrame:
    """Turn the raw aggregates into feature columns with their defaults.

    ``label_until`` is the last cutoff whose label window lies inside the log;
    later cutoffs get a null label rather than a false 0.
    """
    n = F.col("_n")
    cols = [F.col(c) for c in keep]
    if log.risk:
        cols.append(round_half_even("_risk").cast("int").alias("risk_code"))
    if log.invest:
        cols.append(round_half_even("_invest").cast("int").alias("invest_code"))
    cols += [
        n.alias("txn_count"),
        F.when(n > 0, F.lit(1)).otherwise(F.lit(0)).alias("active"),
        F.coalesce(t - F.col("_last"), F.lit(MISSING_DAYS)).alias("days_since_last"),
        F.coalesce(F.try_divide((F.col("_last") - F.col("_first")).cast("double"), n.cast("double")),
                   F.lit(float(MISSING_DAYS))).alias("avg_interval"),
    ]
    cols += [F.col(f"bucket_{i}") for i in range(windows.n_buckets)]
    if with_label:
        label = F.coalesce(F.col("_label"), F.lit(0))
        if label_until is not None:
            label = F.when(t <= F.lit(label_until), label)
        cols.append(label.cast("int").alias("label"))
    return df.select(*cols)


def window_days(log: TradeLog, cutoffs: Sequence[int], windows: Windows = Windows(), with_label: bool = True) -> TradeLog:
    """The log without days outside all windows; the bounds are literals, so the scan applies them."""
    last = max(cutoffs) + (windows.horizon if with_label else 0)
    return log.with_df(log.df.where(F.col(log.day).between(min(cutoffs) - windows.lookback + 1, last)))


def daily_activity(log: TradeLog) -> DataFrame:
    """One row per key and day, null days included: ``_rows``, ``_amounts`` and the sum and number of each known code."""
    aggs = [F.count(F.lit(1)).alias("_rows"), F.count(log.amount or F.lit(1)).alias("_amounts")]
    for name, code in (("risk", log.risk), ("invest", log.invest)):
        if code:
            aggs += [F.sum(code).alias(f"_{name}_sum"), F.count(code).alias(f"_{name}_n")]
    return log.df.groupBy(log.key, log.day).agg(*aggs)


def deal_by_key(df: DataFrame, key: str, rows: int, cutoffs: Sequence[int]) -> DataFrame:
    """``df``, of at most ``rows`` rows, with each key's rows in one task, for copying to the cutoffs."""
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(least, -(-rows * len(set(cutoffs)) // COPIES_OF_TASK)), key)


def summed_windows(log: TradeLog, t: Column, windows: Windows, with_label: bool) -> list[Column]:
    """What :func:`window_aggregates` gives, from the rows of :func:`daily_activity`."""
    d = F.col(log.day)
    in_lb = d.between(windows.lookback_start(t), t)

    def total(condition, column):
        return F.coalesce(F.sum(F.when(condition, F.col(column))), F.lit(0))

    aggs = [total(in_lb, "_rows").alias("_n"), F.min(F.when(in_lb, d)).alias("_first"), F.max(F.when(in_lb, d)).alias("_last")]
    for name, code in (("risk", log.risk), ("invest", log.invest)):
        if code:
            aggs.append(F.try_divide(total(in_lb, f"_{name}_sum").cast("double"), total(in_lb, f"_{name}_n").cast("double")).alias(f"_{name}"))
    aggs += [total(d.between(*windows.bucket_bounds(t, i)), "_amounts").alias(f"bucket_{i}") for i in range(windows.n_buckets)]
    if with_label:
        aggs.append(F.max(F.when(d.between(t + 1, t + windows.horizon), F.lit(1))).alias("_label"))
    return aggs


def snapshot_features(log: TradeLog, cutoffs: Sequence[int], windows: Windows = Windows(),
                      population: str = "log", label_until: int | None = None,
                      with_label: bool = True) -> DataFrame:
    """Trade-window features per ``(key, cutoff)``.

    ``population="log"``: every key of the log at every cutoff, defaults
    filled where the lookback is empty.  ``population="active"``: only keys
    with at least one lookback row at that cutoff.
    """
    every = population == "log"
    if population not in ("log", "active"):
        raise ValueError("population is 'log' or 'active'")
    held = log if every else window_days(log, cutoffs, windows, with_label)
    days = deal_by_key(daily_activity(held), log.key, held.df.count(), cutoffs)
    tagged = tag_cutoffs(days, log.day, cutoffs, windows, every_cutoff=every)
    t = F.col(CUTOFF)
    agg = tagged.groupBy(log.key, CUTOFF).agg(*summed_windows(log, t, windows, with_label))
    if not every:
        agg = agg.where(F.col("_n") > 0)
    return finish_features(agg, log, t, windows, label_until, with_label, keep=(log.key, CUTOFF))


def lookback_rows(log: TradeLog, cutoff: int, windows: Windows = Windows()) -> DataFrame:
    """The log's rows in the lookback before ``cutoff``, unchanged; null days dropped.

    The bounds are literals, so the filter is pushed into the Parquet scan.
    """
    return log.df.where(F.col(log.day).between(cutoff - windows.lookback + 1, cutoff))


def distinct_keys(log: TradeLog) -> DataFrame:
    """Every key with at least one row, any day, and its row count."""
    return log.df.groupBy(log.key).agg(F.count(F.lit(1)).alias("rows"))


def window_activity(log: TradeLog, cutoff: int, windows: Windows = Windows()) -> DataFrame:
    """First day, last day and row count in the lookback, per active key."""
    return (lookback_rows(log, cutoff, windows).groupBy(log.key)
            .agg(F.min(log.day).alias("first_day"), F.max(log.day).alias("last_day"),
                 F.count(F.lit(1)).alias("txn_count"))
            .withColumn("active", F.lit(1)))


def rounded_mean_codes(log: TradeLog, cutoff: int, windows: Windows = Windows()) -> DataFrame:
    """Mean of each code over the lookback, ignoring nulls, rounded half to even."""
    return (lookback_rows(log, cutoff, windows).groupBy(log.key)
            .agg(round_half_even(F.avg(log.risk)).cast("int").alias("risk_code"),
                 round_half_even(F.avg(log.invest)).cast("int").alias("invest_code")))


def days_since_last(log: TradeLog, cutoffs: Sequence[int], windows: Windows = Windows()) -> DataFrame:
    """Cutoff minus the last lookback day, per active key and cutoff."""
    return (snapshot_features(log, cutoffs, windows, population="active", with_label=False)
            .select(log.key, CUTOFF, "days_since_last"))


def avg_interval(log: TradeLog, cutoff: int, windows: Windows = Windows()) -> DataFrame:
    """(last - first lookback day) / row count, per active key."""
    return (window_activity(log, cutoff, windows)
            .select(log.key, ((F.col("last_day") - F.col("first_day")).cast("double")
                              / F.col("txn_count").cast("double")).alias("avg_interval")))


def bucket_counts(log: TradeLog, cutoff: int, windows: Windows = Windows()) -> DataFrame:
    """Rows with a known amount in each trailing bucket, per active key."""
    t = F.lit(cutoff)
    aggs = []
    for i in range(windows.n_buckets):
        lo, hi = windows.bucket_bounds(t, i)
        in_b = F.col(log.day).between(lo, hi)
        aggs.append((F.count(F.when(in_b, F.col(log.amount))) if log.amount
                     else F.count_if(in_b)).alias(f"bucket_{i}"))
    return lookback_rows(log, cutoff, windows).groupBy(log.key).agg(*aggs)


def forward_label(log: TradeLog, cutoff: int, windows: Windows = Windows()) -> DataFrame:
    """1 if the key has a row in ``cutoff+1..cutoff+horizon``, else 0, for every key."""
    d = F.col(log.day)
    return (log.df.groupBy(log.key)
            .agg(F.coalesce(F.max(F.when(d.between(cutoff + 1, cutoff + windows.horizon),
                                         F.lit(1))), F.lit(0)).alias("label")))


def non_null_counts(log: TradeLog, column: str, name: str) -> DataFrame:
    """Non-null values of ``column`` per key, over the whole log."""
    return log.df.groupBy(log.key).agg(F.count(column).alias(name))
