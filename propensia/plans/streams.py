"""Streaming jobs over the extracts: each streams a log file and returns the final table.

State and output live in a folder under the storage root keyed by the input
folder, so calling a job again resumes from its checkpoint.  A log that is a folder
of files grows by new files, which the next call adds.  A log that is a single
file can only be replaced; the job then starts anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from propensia.plans.common import SCORE_CUTOFF, TRAIN_CUTOFF
from propensia.plans.storage import LOG_TABLES
from propensia.session import inputs_state, is_folder, job_folder
from propensia.sources.extracts import read_extract, table_path
from propensia.sources.tables import folder_key
from propensia.streaming import jobs as J

FORMAT_VERSION = "2"


def _source(spark: SparkSession, base_dir: str, table: str) -> str:
    """The log's own folder, or the extracts folder with a pattern picking the log's single file."""
    path = table_path(base_dir, table)
    return path if is_folder(spark, path) else f"{base_dir.rstrip('/')}::{table}.parquet"


def _folder(spark: SparkSession, job: str, base_dir: str, *tables: str) -> str:
    paths = [table_path(base_dir, t) for t in tables or ("wm_txn",)]
    single = [p for p in paths if not is_folder(spark, p)]
    return job_folder(spark, "streams", job, folder_key(base_dir, FORMAT_VERSION, inputs_state(spark, *single)))


def streaming_wm_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scoring-cutoff trade features per customer, kept current from the trade stream."""
    return J.stream_snapshot(spark, _source(spark, base_dir, "wm_txn"),
                             _folder(spark, "wm_snapshot", base_dir), SCORE_CUTOFF)


def streaming_forward_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers labelled by a trade within 30 days after the training cutoff, from the stream."""
    return J.stream_forward_labels(spark, _source(spark, base_dir, "wm_txn"),
                                   _folder(spark, "forward_labels", base_dir), TRAIN_CUTOFF)


def streaming_ingest_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streamed trades split into clean and quarantined rows; rows and customers per reason."""
    return J.stream_quarantine(spark, _source(spark, base_dir, "wm_txn"),
                               _folder(spark, "quarantine", base_dir))


def streaming_daily_trade_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily trades, customers and amount per product type from the trade stream."""
    return J.stream_daily_counts(spark, _source(spark, base_dir, "wm_txn"),
                                 _folder(spark, "daily_counts", base_dir))


def streaming_recent_dates_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The last-activity table raised from the four streamed product logs as of the cutoff."""
    sources = {p: _source(spark, base_dir, t) for p, t in LOG_TABLES.items()}
    return J.stream_recent_dates(spark, read_extract(spark, base_dir, "recent_dates"), sources,
                                 _folder(spark, "recent_dates", base_dir, *LOG_TABLES.values()), TRAIN_CUTOFF)




def _snapshot_at_scoring_cutoff_sql() -> str:
    from propensia.plans.trades import _snapshot_sql
    cols = ["cust_no", "risk_code", "invest_code", "txn_count", "active", "days_since_last",
            "avg_interval", "bucket_0", "bucket_1", "bucket_2"]
    return f"SELECT {', '.join(cols)} FROM ({_snapshot_sql('(9568)', 0)})"


STREAMING_WM_SNAPSHOT_SQL = _snapshot_at_scoring_cutoff_sql()

STREAMING_FORWARD_LABELS_SQL = """
SELECT cust_no, CASE WHEN min(txn_dt) FILTER (WHERE txn_dt BETWEEN 9538 AND 9567) IS NULL
                     THEN 0 ELSE 1 END AS label,
       min(txn_dt) FILTER (WHERE txn_dt BETWEEN 9538 AND 9567) AS first_label_day
FROM wm_txn GROUP BY cust_no
"""

STREAMING_INGEST_QUARANTINE_SQL = """
SELECT reason, count(*) AS rows, count(DISTINCT cust_no) AS customers
FROM (SELECT cust_no, CASE WHEN txn_dt IS NULL THEN 'null_day'
                           WHEN cust_risk_code IS NOT NULL AND cust_risk_code NOT BETWEEN 1 AND 4
                             THEN 'bad_risk'
                           WHEN wm_txn_amt < 0 THEN 'negative_amount' ELSE 'ok' END AS reason
      FROM wm_txn)
GROUP BY reason
"""

STREAMING_DAILY_TRADE_COUNTS_SQL = """
SELECT txn_dt, invest_type_code, count(*) AS trades, count(DISTINCT cust_no) AS customers,
       sum(wm_txn_amt) AS amount
FROM wm_txn WHERE txn_dt IS NOT NULL GROUP BY txn_dt, invest_type_code
"""


def _recent_sql() -> str:
    from propensia.plans.storage import RECENT_DATES_REFRESH_SQL
    return RECENT_DATES_REFRESH_SQL


STREAMING_RECENT_DATES_UPSERT_SQL = _recent_sql()
