"""Shared constants and loaders for the wealth-management propensity jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from propensia.operators.snapshots import TradeLog
from propensia.sources.extracts import PRODUCT_LOGS, read_extract

# Day numbers used by the bank's extracts.
TRAIN_CUTOFF = 9537     # training cutoff and tenure anchor
SCORE_CUTOFF = 9568     # scoring cutoff
RECENCY_ANCHOR = 9448   # observation start, anchor of the recency features
LOG_END = 9570          # last day of the logs; a label window must end by it
# Cutoffs 30 days apart for backfills, rolling training rows and daily rescoring.
MONTHLY_CUTOFFS = (9447, 9477, 9507, 9537, 9567)
ROLLING_CUTOFFS = (9477, 9507, 9537)
DAILY_FIRST, DAILY_LAST = 9508, 9568
HORIZON = 30


def label_until(horizon: int = HORIZON, log_end: int = LOG_END) -> int:
    """The last cutoff whose label window ends inside the log."""
    return log_end - horizon


def wm_log(spark: SparkSession, base_dir: str) -> TradeLog:
    return TradeLog(read_extract(spark, base_dir, "wm_txn"))


def product_log(spark: SparkSession, base_dir: str, product: str) -> TradeLog:
    """A product log in the trade-log shape; only wm carries risk and product codes."""
    if product == "wm":
        return wm_log(spark, base_dir)
    table, amount = PRODUCT_LOGS[product]
    return TradeLog(read_extract(spark, base_dir, table), amount=amount, risk=None, invest=None)


def inputs(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return {name: read_extract(spark, base_dir, name)
            for name in ("cust_profile", "recent_dates", "target_cust")}
