"""Jobs that write to storage: ingest with quarantine, last-activity refresh, backfill.

Each job writes under a folder it is given (or, for the named queries, a
stable folder under the session's storage root derived from the input
folder), so a rerun finds and reuses its own committed work.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensia.operators.snapshots import snapshot_features
from propensia.plans.common import MONTHLY_CUTOFFS, TRAIN_CUTOFF, label_until, wm_log
from propensia.plans.trades import SNAPSHOT_COLUMNS
from propensia.session import (Scratch, inputs_state, job_folder, storage_root, write_text)
from propensia.sources.extracts import DAY_COLUMNS, SCHEMAS, read_extract, table_path
from propensia.sources.tables import (VersionedTable, as_json_row, committed_parts, folder_key,
                                      move_into_place)

FORMAT_VERSION = "2"
INGEST_TABLES = ["cust_profile", "recent_dates", "wm_txn", "cc_apply", "fx_txn", "ln_apply",
                 "web_visits", "target_cust"]


def rejection_reason(name: str) -> F.Column:
    """The first rule a row of extract ``name`` breaks, or null when it passes."""
    key = F.col("cust_no")
    reason = F.when(key.isNull() | (F.trim(key) == ""), F.lit("blank_key"))
    if name in DAY_COLUMNS:
        reason = reason.when(F.col(DAY_COLUMNS[name]).isNull(), F.lit("null_day"))
    if name == "wm_txn":
        risk = F.col("cust_risk_code")
        reason = (reason.when(risk.isNotNull() & ~risk.between(1, 4), F.lit("bad_risk"))
                  .when(F.col("wm_txn_amt") < 0, F.lit("negative_amount")))
    return reason


def ingest(spark: SparkSession, base_dir: str, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Read each extract with its schema, write accepted rows and quarantine the rest.

    Accepted rows go to ``out_dir/clean/<table>`` unchanged; rejected rows go
    to ``out_dir/quarantine`` (partitioned by table) with the reason and the
    row as JSON.  Returns read, accepted and quarantined counts per table,
    computed from what was written.
    """
    counts = []
    for name in INGEST_TABLES:
        raw = read_extract(spark, base_dir, name, fmt)
        tagged = raw.withColumn("_reason", rejection_reason(name))      # scanned twice: cheaper than keeping it
        tagged.where(F.col("_reason").isNull()).drop("_reason") \
            .write.mode("overwrite").parquet(f"{out_dir}/clean/{name}")
        (tagged.where(F.col("_reason").isNotNull())
         .select(F.col("_reason").alias("reason"), as_json_row(raw).alias("row"))
         .write.mode("overwrite").parquet(f"{out_dir}/quarantine/table_name={name}"))
        counts.append(spark.read.schema(SCHEMAS[name]).parquet(f"{out_dir}/clean/{name}")
                      .select(F.lit(name).alias("table_name"), F.lit(1).alias("a"),
                              F.lit(0).alias("q")))
        counts.append(spark.read.parquet(f"{out_dir}/quarantine/table_name={name}")
                      .select(F.lit(name).alias("table_name"), F.lit(0).alias("a"),
                              F.lit(1).alias("q")))
    names = spark.createDataFrame([(n, 0, 0) for n in INGEST_TABLES], "table_name string, a int, q int")
    stacked = names
    for c in counts:
        stacked = stacked.unionByName(c)
    return (stacked.groupBy("table_name")
            .agg(F.sum("a").cast("long").alias("rows_accepted"),
                 F.sum("q").cast("long").alias("rows_quarantined"))
            .select("table_name", (F.col("rows_accepted") + F.col("rows_quarantined"))
                    .alias("rows_read"), "rows_accepted", "rows_quarantined"))


def raw_extract_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate the eight extracts into clean and quarantine tables; counts per table."""
    out_dir = job_folder(spark, "ingest", uuid.uuid4().hex)
    return ingest(spark, base_dir, out_dir)


RAW_EXTRACT_INGEST_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE ok) AS rows_accepted, "
    f"count(*) FILTER (WHERE NOT ok) AS rows_quarantined FROM (SELECT "
    + ("cust_no IS NOT NULL AND trim(cust_no) <> ''"
       + (f" AND {DAY_COLUMNS[t]} IS NOT NULL" if t in DAY_COLUMNS else "")
       + (" AND (cust_risk_code IS NULL OR cust_risk_code BETWEEN 1 AND 4)"
          " AND (wm_txn_amt IS NULL OR wm_txn_amt >= 0)" if t == "wm_txn" else ""))
    + f" AS ok FROM {t})" for t in INGEST_TABLES)

RECENT_COLUMNS = ["cust_no", "cc_recent_dt", "fx_recent_dt", "ln_recent_dt", "wm_recent_dt"]
LOG_TABLES = {"cc": "cc_apply", "fx": "fx_txn", "ln": "ln_apply", "wm": "wm_txn"}


def latest_days(spark: SparkSession, base_dir: str, as_of: int) -> DataFrame:
    """All four product logs stacked as (cust_no, <p>_recent_dt) rows on or before ``as_of``."""
    parts = []
    for p, table in LOG_TABLES.items():
        log = read_extract(spark, base_dir, table).select("cust_no", "txn_dt") \
            .where(F.col("txn_dt") <= as_of)
        parts.append(log.select("cust_no", *[(F.col("txn_dt") if q == p else F.lit(None).cast("int"))
                                             .alias(f"{q}_recent_dt") for q in LOG_TABLES]))
    out = parts[0]
    for x in parts[1:]:
        out = out.unionByName(x)
    return out


def merge_latest(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Per customer and product, the greatest of the stored day and the update days."""
    both = stored.select(*RECENT_COLUMNS).unionByName(updates.select(*RECENT_COLUMNS))
    return both.groupBy("cust_no").agg(*[F.max(c).alias(c) for c in RECENT_COLUMNS[1:]])


def refresh_recent_dates(spark: SparkSession, base_dir: str, table_dir: str,
                         as_of: int = TRAIN_CUTOFF) -> DataFrame:
    """Upsert the stored last-activity table from the extract and the logs as of a day; idempotent.

    The stored table starts as the extract.  Later runs merge the extract again, so
    customers and days that it has gained since are taken over.  Only changed or new
    keys are written back, as an upsert by key.
    """
    storage_root(spark)
    table = VersionedTable(spark, table_dir)
    extract = read_extract(spark, base_dir, "recent_dates").select(*RECENT_COLUMNS)
    if not table.exists():
        table.commit(extract)
    stored = table.read()
    merged = merge_latest(stored, latest_days(spark, base_dir, as_of).unionByName(extract))
    changed = Scratch(spark, "refresh").keep(merged.subtract(stored))    # compares nulls as values
    if not changed.isEmpty():
        table.merge(changed, ["cust_no"])
    return table.read()


def recent_dates_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """The last-activity table brought up to the training cutoff from the four logs."""
    table_dir = job_folder(spark, "recent_dates", folder_key(base_dir, FORMAT_VERSION))
    return refresh_recent_dates(spark, base_dir, table_dir)


RECENT_DATES_REFRESH_SQL = """
SELECT cust_no, max(cc) AS cc_recent_dt, max(fx) AS fx_recent_dt, max(ln) AS ln_recent_dt,
       max(wm) AS wm_recent_dt
FROM (SELECT cust_no, cc_recent_dt AS cc, fx_recent_dt AS fx, ln_recent_dt AS ln,
             wm_recent_dt AS wm FROM recent_dates
      UNION ALL SELECT cust_no, txn_dt, NULL, NULL, NULL FROM cc_apply WHERE txn_dt <= 9537
      UNION ALL SELECT cust_no, NULL, txn_dt, NULL, NULL FROM fx_txn WHERE txn_dt <= 9537
      UNION ALL SELECT cust_no, NULL, NULL, txn_dt, NULL FROM ln_apply WHERE txn_dt <= 9537
      UNION ALL SELECT cust_no, NULL, NULL, NULL, txn_dt FROM wm_txn WHERE txn_dt <= 9537)
GROUP BY cust_no
"""


def backfill_snapshots(spark: SparkSession, base_dir: str, out_dir: str,
                       cutoffs=MONTHLY_CUTOFFS) -> DataFrame:
    """Write one partition per cutoff, each committed atomically; resume where stopped.

    Missing cutoffs are computed together in one pass into a staging folder,
    then each partition is renamed into place (the commit) and recorded in
    a progress file.  Committed cutoffs are skipped on a rerun, so the table
    ends with each cutoff written exactly once.
    """
    progress_file = f"{out_dir}/_progress.json"
    done = set(committed_parts(spark, out_dir, "cutoff"))
    todo = [c for c in cutoffs if str(c) not in done]
    if todo:
        staging = f"{out_dir}/_staging/{uuid.uuid4().hex}"
        snaps = snapshot_features(wm_log(spark, base_dir), todo, label_until=label_until())
        snaps.select(*SNAPSHOT_COLUMNS).write.partitionBy("cutoff").parquet(staging)
        for c in todo:
            move_into_place(spark, f"{staging}/cutoff={c}", f"{out_dir}/cutoff={c}")
            done.add(str(c))
            write_text(spark, progress_file, json.dumps(sorted(done)))
    paths = [f"{out_dir}/cutoff={c}" for c in cutoffs]
    return (spark.read.option("basePath", out_dir).parquet(*paths).select(*SNAPSHOT_COLUMNS))


def snapshot_backfill_restart(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five-cutoff snapshot table, backfilled into storage with restart safety."""
    out_dir = job_folder(spark, "snapshot_backfill", folder_key(
        base_dir, FORMAT_VERSION, inputs_state(spark, table_path(base_dir, "wm_txn"))))
    return backfill_snapshots(spark, base_dir, out_dir)
