"""Trade-log jobs: lookback slices, per-customer activity and snapshots.

Each job reads ``wm_txn`` (or another product log) from ``base_dir`` and
returns a DataFrame.  The ``*_SQL`` constants state the same results in
plain SQL over tables named as the extracts, for testing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensia.operators import snapshots as snap
from propensia.plans.common import (DAILY_FIRST, DAILY_LAST, MONTHLY_CUTOFFS, SCORE_CUTOFF,
                                    TRAIN_CUTOFF, label_until, product_log, wm_log)
from propensia.sources.extracts import read_extract

SNAPSHOT_COLUMNS = ["cust_no", "cutoff", "risk_code", "invest_code", "txn_count", "active",
                    "days_since_last", "avg_interval", "bucket_0", "bucket_1", "bucket_2", "label"]


def lookback_trades(spark: SparkSession, base_dir: str) -> DataFrame:
    """wm_txn rows in the 90 days up to the training cutoff, unchanged."""
    return snap.lookback_rows(wm_log(spark, base_dir), TRAIN_CUTOFF)


LOOKBACK_TRADES_SQL = """
SELECT cust_no, txn_dt, cust_risk_code, invest_type_code, wm_txn_amt
FROM wm_txn WHERE txn_dt BETWEEN 9448 AND 9537
"""


def distinct_traders(spark: SparkSession, base_dir: str) -> DataFrame:
    """The population spine: each customer with a trade row and its row count."""
    return snap.distinct_keys(wm_log(spark, base_dir))


DISTINCT_TRADERS_SQL = """
SELECT cust_no, count(*) AS rows FROM wm_txn GROUP BY cust_no
"""


def customer_trade_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trades with a known amount per customer over the whole log."""
    return snap.non_null_counts(wm_log(spark, base_dir), "wm_txn_amt", "trades")


CUSTOMER_TRADE_COUNTS_SQL = """
SELECT cust_no, count(wm_txn_amt) AS trades FROM wm_txn GROUP BY cust_no
"""


def window_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last lookback day and lookback row count per active customer."""
    return snap.window_activity(wm_log(spark, base_dir), TRAIN_CUTOFF)


WINDOW_ACTIVITY_SQL = """
SELECT cust_no, min(txn_dt) AS first_day, max(txn_dt) AS last_day,
       count(*) AS txn_count, 1 AS active
FROM wm_txn WHERE txn_dt BETWEEN 9448 AND 9537 GROUP BY cust_no
"""


def days_since_last(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days from the last lookback trade to each cutoff, per active customer."""
    return snap.days_since_last(wm_log(spark, base_dir), [TRAIN_CUTOFF, SCORE_CUTOFF])


DAYS_SINCE_LAST_SQL = """
SELECT w.cust_no, c.cutoff, c.cutoff - max(w.txn_dt) AS days_since_last
FROM wm_txn w JOIN (VALUES (9537), (9568)) c(cutoff)
  ON w.txn_dt BETWEEN c.cutoff - 89 AND c.cutoff
GROUP BY w.cust_no, c.cutoff
"""


def avg_trade_interval(spark: SparkSession, base_dir: str) -> DataFrame:
    """(last - first lookback day) / lookback rows, per active customer."""
    return snap.avg_interval(wm_log(spark, base_dir), TRAIN_CUTOFF)


AVG_TRADE_INTERVAL_SQL = """
SELECT cust_no, CAST(max(txn_dt) - min(txn_dt) AS DOUBLE) / count(*) AS avg_interval
FROM wm_txn WHERE txn_dt BETWEEN 9448 AND 9537 GROUP BY cust_no
"""


def bucket_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Known-amount trades in the three trailing 30-day buckets, per active customer."""
    return snap.bucket_counts(wm_log(spark, base_dir), TRAIN_CUTOFF)


BUCKET_COUNTS_SQL = """
SELECT cust_no,
       count(wm_txn_amt) FILTER (WHERE txn_dt BETWEEN 9508 AND 9537) AS bucket_0,
       count(wm_txn_amt) FILTER (WHERE txn_dt BETWEEN 9478 AND 9507) AS bucket_1,
       count(wm_txn_amt) FILTER (WHERE txn_dt BETWEEN 9448 AND 9477) AS bucket_2
FROM wm_txn WHERE txn_dt BETWEEN 9448 AND 9537 GROUP BY cust_no
"""


def forward_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """1 if a customer of the log trades in the 30 days after the training cutoff."""
    return snap.forward_label(wm_log(spark, base_dir), TRAIN_CUTOFF)


FORWARD_LABEL_SQL = """
SELECT cust_no, CASE WHEN count(*) FILTER (WHERE txn_dt BETWEEN 9538 AND 9567) > 0
                     THEN 1 ELSE 0 END AS label
FROM wm_txn GROUP BY cust_no
"""


def rounded_mean_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rounded mean risk code and product type over the lookback, per active customer."""
    return snap.rounded_mean_codes(wm_log(spark, base_dir), TRAIN_CUTOFF)


ROUNDED_MEAN_CODES_SQL = """
SELECT cust_no, CAST(round_even(avg(cust_risk_code), 0) AS INTEGER) AS risk_code,
       CAST(round_even(avg(invest_type_code), 0) AS INTEGER) AS invest_code
FROM wm_txn WHERE txn_dt BETWEEN 9448 AND 9537 GROUP BY cust_no
"""


def _snapshot_sql(cutoffs: str, label_until_day: int, spine: str = "every") -> str:
    """SQL stating the trade-window snapshots at the listed cutoffs."""
    lb = "t.txn_dt BETWEEN c.cutoff - 89 AND c.cutoff"
    base = f"""
SELECT k.cust_no, c.cutoff,
  CAST(round_even(avg(t.cust_risk_code) FILTER (WHERE {lb}), 0) AS INTEGER) AS risk_code,
  CAST(round_even(avg(t.invest_type_code) FILTER (WHERE {lb}), 0) AS INTEGER) AS invest_code,
  count(*) FILTER (WHERE {lb}) AS txn_count,
  CASE WHEN count(*) FILTER (WHERE {lb}) > 0 THEN 1 ELSE 0 END AS active,
  COALESCE(c.cutoff - max(t.txn_dt) FILTER (WHERE {lb}), 99) AS days_since_last,
  COALESCE(CAST(max(t.txn_dt) FILTER (WHERE {lb}) - min(t.txn_dt) FILTER (WHERE {lb}) AS DOUBLE)
           / count(*) FILTER (WHERE {lb}), 99.0) AS avg_interval,
  count(t.wm_txn_amt) FILTER (WHERE t.txn_dt BETWEEN c.cutoff - 29 AND c.cutoff) AS bucket_0,
  count(t.wm_txn_amt) FILTER (WHERE t.txn_dt BETWEEN c.cutoff - 59 AND c.cutoff - 30) AS bucket_1,
  count(t.wm_txn_amt) FILTER (WHERE t.txn_dt BETWEEN c.cutoff - 89 AND c.cutoff - 60) AS bucket_2,
  CASE WHEN c.cutoff <= {label_until_day} THEN
    CASE WHEN count(*) FILTER (WHERE t.txn_dt BETWEEN c.cutoff + 1 AND c.cutoff + 30) > 0
         THEN 1 ELSE 0 END END AS label
FROM (SELECT DISTINCT cust_no FROM wm_txn) k
CROSS JOIN (VALUES {cutoffs}) c(cutoff)
JOIN wm_txn t ON t.cust_no = k.cust_no
GROUP BY k.cust_no, c.cutoff"""
    if spine == "active":
        base += "\nHAVING count(*) FILTER (WHERE " + lb + ") > 0"
    return base


def wm_snapshot_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trade features of every log customer at both cutoffs; label at the training cutoff."""
    return snap.snapshot_features(wm_log(spark, base_dir), [TRAIN_CUTOFF, SCORE_CUTOFF],
                                  label_until=TRAIN_CUTOFF).select(*SNAPSHOT_COLUMNS)


WM_SNAPSHOT_FEATURES_SQL = _snapshot_sql("(9537), (9568)", 9537)


def multi_cutoff_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Snapshots of every log customer at five cutoffs 30 days apart, one pass."""
    return snap.snapshot_features(wm_log(spark, base_dir), MONTHLY_CUTOFFS,
                                  label_until=label_until()).select(*SNAPSHOT_COLUMNS)


MULTI_CUTOFF_SNAPSHOTS_SQL = _snapshot_sql("(9447), (9477), (9507), (9537), (9567)", 9540)

DAILY_COLUMNS = [c for c in SNAPSHOT_COLUMNS if c != "active"]


def daily_cutoff_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Snapshots at every day of the rescoring range, for customers active at that day."""
    cutoffs = range(DAILY_FIRST, DAILY_LAST + 1)
    return snap.snapshot_features(wm_log(spark, base_dir), cutoffs, population="active",
                                  label_until=label_until()).select(*DAILY_COLUMNS)


DAILY_CUTOFF_SNAPSHOTS_SQL = (
    "SELECT " + ", ".join(DAILY_COLUMNS) + " FROM ("
    + _snapshot_sql("(" + "), (".join(str(d) for d in range(DAILY_FIRST, DAILY_LAST + 1)) + ")",
                    9540, spine="active") + ")")

SCORING_SNAPSHOT_COLUMNS = ["cust_no", "risk_code", "invest_code", "txn_count", "active",
                            "days_since_last", "avg_interval", "bucket_0", "bucket_1", "bucket_2"]


def scoring_snapshot_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trade features of the target customers at the scoring cutoff, defaults filled.

    Targets with no trade rows are stacked in as key-only rows, so they get
    the defaults from the same aggregate instead of a separate join.
    """
    log = wm_log(spark, base_dir)
    targets = read_extract(spark, base_dir, "target_cust").select(
        "cust_no", F.lit(1).alias("_is_target"))
    trades = snap.window_days(log, [SCORE_CUTOFF], with_label=False).df.select(*log.columns())
    trades = trades.join(targets.select("cust_no").distinct(), "cust_no", "left_semi")
    stacked = trades.unionByName(targets, allowMissingColumns=True)
    t = F.lit(SCORE_CUTOFF)
    agg = (stacked.groupBy("cust_no")
           .agg(*snap.window_aggregates(log, t, with_label=False),
                F.max("_is_target").alias("_is_target"))
           .where(F.col("_is_target") == 1))
    return snap.finish_features(agg, log, t, with_label=False, keep=["cust_no"]) \
        .select(*SCORING_SNAPSHOT_COLUMNS)


SCORING_SNAPSHOT_FEATURES_SQL = """
SELECT cust_no, risk_code, invest_code, COALESCE(txn_count, 0) AS txn_count,
       COALESCE(active, 0) AS active, COALESCE(days_since_last, 99) AS days_since_last,
       COALESCE(avg_interval, 99.0) AS avg_interval, COALESCE(bucket_0, 0) AS bucket_0,
       COALESCE(bucket_1, 0) AS bucket_1, COALESCE(bucket_2, 0) AS bucket_2
FROM target_cust LEFT JOIN (""" + _snapshot_sql("(9568)", 0) + """) s USING (cust_no)
"""

PRODUCT_COLUMNS = ["product", "cust_no", "txn_count", "days_since_last", "avg_interval",
                   "bucket_0", "bucket_1", "bucket_2", "label"]


def product_snapshot_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same window features and label for each product log at the training cutoff.

    The four logs are stacked into one frame tagged by product, so a single
    aggregate on ``(product, key)`` covers them all.
    """
    parts = []
    for product in ("cc", "fx", "ln", "wm"):
        log = product_log(spark, base_dir, product)
        amount = F.col(log.amount) if log.amount else F.lit(1.0)
        parts.append(log.df.select(F.lit(product).alias("product"), "cust_no", "txn_dt",
                                   amount.cast("double").alias("amount")))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    log = snap.TradeLog(stacked, amount="amount", risk=None, invest=None)
    t = F.lit(TRAIN_CUTOFF)
    agg = stacked.groupBy("product", "cust_no").agg(*snap.window_aggregates(log, t))
    return snap.finish_features(agg, log, t, keep=["product", "cust_no"]).select(*PRODUCT_COLUMNS)


def _product_sql(product: str, table: str, amount: str) -> str:
    lb = "txn_dt BETWEEN 9448 AND 9537"
    return f"""
SELECT '{product}' AS product, cust_no, count(*) FILTER (WHERE {lb}) AS txn_count,
  COALESCE(9537 - max(txn_dt) FILTER (WHERE {lb}), 99) AS days_since_last,
  COALESCE(CAST(max(txn_dt) FILTER (WHERE {lb}) - min(txn_dt) FILTER (WHERE {lb}) AS DOUBLE)
           / count(*) FILTER (WHERE {lb}), 99.0) AS avg_interval,
  count({amount}) FILTER (WHERE txn_dt BETWEEN 9508 AND 9537) AS bucket_0,
  count({amount}) FILTER (WHERE txn_dt BETWEEN 9478 AND 9507) AS bucket_1,
  count({amount}) FILTER (WHERE txn_dt BETWEEN 9448 AND 9477) AS bucket_2,
  CASE WHEN count(*) FILTER (WHERE txn_dt BETWEEN 9538 AND 9567) > 0 THEN 1 ELSE 0 END AS label
FROM {table} GROUP BY cust_no"""


PRODUCT_SNAPSHOT_FEATURES_SQL = "\nUNION ALL\n".join([
    _product_sql("cc", "cc_apply", "1"), _product_sql("fx", "fx_txn", "fx_txn_amt"),
    _product_sql("ln", "ln_apply", "ln_amt"), _product_sql("wm", "wm_txn", "wm_txn_amt")])
