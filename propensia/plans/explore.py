"""Exploration and audits of the trade logs: distributions, segments, duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from propensia.operators import explore as X
from propensia.sources.extracts import read_extract


def cc_approval_count_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many customers had one, two, three or more card approvals."""
    return X.count_distribution(read_extract(spark, base_dir, "cc_apply"), name="approvals")


CC_APPROVAL_COUNT_DISTRIBUTION_SQL = """
SELECT approvals, count(*) AS customers
FROM (SELECT cust_no, count(*) AS approvals FROM cc_apply GROUP BY cust_no) GROUP BY approvals
"""


def risk_segment_mean_trades(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean trades per customer for risk codes 1 to 3 against higher codes."""
    return X.segment_mean_count(read_extract(spark, base_dir, "wm_txn"))


RISK_SEGMENT_MEAN_TRADES_SQL = """
SELECT CASE WHEN code <= 3 THEN 1 ELSE 2 END AS segment, count(*) AS customers,
       avg(n) AS mean_trades
FROM (SELECT cust_no, round_even(avg(cust_risk_code), 0) AS code, count(wm_txn_amt) AS n
      FROM wm_txn GROUP BY cust_no)
GROUP BY 1
"""


def duplicate_trade_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """wm_txn rows that occur more than once, with their number of copies."""
    return X.repeated_rows(read_extract(spark, base_dir, "wm_txn"))


DUPLICATE_TRADE_AUDIT_SQL = """
SELECT cust_no, txn_dt, cust_risk_code, invest_type_code, wm_txn_amt, count(*) AS copies
FROM wm_txn GROUP BY ALL HAVING count(*) > 1
"""


def approx_distinct_traders_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct trading customers per day, exact on quiet days."""
    return X.approx_distinct_per_group(read_extract(spark, base_dir, "wm_txn"), "txn_dt", "cust_no")
