"""Structured Streaming jobs over the product logs.

Each job reads a log as a file stream with its declared schema, keeps its
running state in Spark's state store (checkpointed under a folder of the
job), and writes every micro-batch through ``foreachBatch`` into a stored
table.  Writes are tagged with the batch id, so a batch replayed after a
restart is recognised and not applied twice.  No watermark drops late
rows: the states are per customer or per day and product type, so they
grow with the number of keys, not with the number of rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensia.operators.snapshots import TradeLog, finish_features, window_aggregates
from propensia.plans.storage import RECENT_COLUMNS
from propensia.session import storage_root
from propensia.sources.extracts import SCHEMAS
from propensia.sources.tables import VersionedTable


FILES_PER_BATCH = 1000      # each batch rewrites the stored table, so few large batches are best


def log_stream(spark: SparkSession, source: str, name: str) -> DataFrame:
    """A file stream of extract ``name``.

    ``source`` is a folder, optionally followed by ``::`` and a file-name
    pattern (``base::wm_txn.parquet``) when the folder holds other files.
    New files arriving in the folder are picked up as later micro-batches.
    """
    folder, _, pattern = source.partition("::")
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", FILES_PER_BATCH)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.parquet(folder)


def run_to_end(stream: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None],
               mode: str = "update") -> None:
    """Process everything available, batch by batch, then stop."""
    q = (stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
         .foreachBatch(handler).trigger(availableNow=True).start())
    q.awaitTermination()


def _snapshot_feature_columns(with_label: bool) -> list[str]:
    cols = ["cust_no", "risk_code", "invest_code", "txn_count", "active", "days_since_last",
            "avg_interval", "bucket_0", "bucket_1", "bucket_2"]
    return cols + (["label"] if with_label else [])


def stream_snapshot(spark: SparkSession, source: str, out_dir: str, cutoff: int) -> DataFrame:
    """Trade features per customer at ``cutoff``, maintained as trades stream in.

    The running aggregate holds each customer's window counts, first and
    last lookback day and code sums; every batch upserts the customers it
    changed into the keyed table at ``out_dir/table``.
    """
    log = TradeLog(log_stream(spark, source, "wm_txn"))
    t = F.lit(cutoff)
    agg = log.df.groupBy("cust_no").agg(*window_aggregates(log, t, with_label=False))
    table = VersionedTable(spark, f"{out_dir}/table")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = finish_features(batch, log, t, with_label=False, keep=["cust_no"])
        table.merge(rows.select(*_snapshot_feature_columns(False)), ["cust_no"], tag=batch_id)

    run_to_end(agg, f"{out_dir}/checkpoint", handle)
    return table.read().select(*_snapshot_feature_columns(False))


def stream_forward_labels(spark: SparkSession, source: str, out_dir: str, cutoff: int,
                          horizon: int = 30) -> DataFrame:
    """Per customer: 1 and the first day if it trades in ``cutoff+1..cutoff+horizon``."""
    trades = log_stream(spark, source, "wm_txn")
    d = F.col("txn_dt")
    agg = trades.groupBy("cust_no").agg(
        F.min(F.when(d.between(cutoff + 1, cutoff + horizon), d)).alias("first_label_day"))
    table = VersionedTable(spark, f"{out_dir}/table")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("cust_no", F.when(F.col("first_label_day").isNotNull(), 1)
                            .otherwise(0).alias("label"), "first_label_day")
        table.merge(rows, ["cust_no"], tag=batch_id)

    run_to_end(agg, f"{out_dir}/checkpoint", handle)
    return table.read().select("cust_no", "label", "first_label_day")


def stream_quarantine(spark: SparkSession, source: str, out_dir: str) -> DataFrame:
    """Route streamed trades to a clean table or a quarantine table with a reason.

    Each batch is written under its own batch folder with overwrite, so a
    replayed batch replaces its earlier attempt: output is exactly once.
    Returns rows and distinct customers per reason over both tables.
    """
    trades = log_stream(spark, source, "wm_txn")
    reason = (F.when(F.col("txn_dt").isNull(), F.lit("null_day"))
              .when(F.col("cust_risk_code").isNotNull() & ~F.col("cust_risk_code").between(1, 4),
                    F.lit("bad_risk"))
              .when(F.col("wm_txn_amt") < 0, F.lit("negative_amount")))
    tagged = trades.withColumn("reason", reason)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        batch.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite") \
            .parquet(f"{out_dir}/clean/batch={batch_id}")
        batch.where(F.col("reason").isNotNull()).write.mode("overwrite") \
            .parquet(f"{out_dir}/quarantine/batch={batch_id}")
        batch.unpersist()

    run_to_end(tagged, f"{out_dir}/checkpoint", handle, mode="append")
    clean = spark.read.schema(SCHEMAS["wm_txn"]).parquet(f"{out_dir}/clean") \
        .select("cust_no", F.lit("ok").alias("reason"))
    bad = spark.read.parquet(f"{out_dir}/quarantine").select("cust_no", "reason")
    return (clean.unionByName(bad).groupBy("reason")
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("cust_no").alias("customers")))


def stream_daily_counts(spark: SparkSession, source: str, out_dir: str) -> DataFrame:
    """Trades, distinct customers and amount per (day, product type), as trades stream in.

    The stream keeps one aggregate per (day, type, customer); each batch
    upserts those into a detail table, then recomputes and upserts only the
    (day, type) rows it touched, so late rows correct their day.
    """
    trades = log_stream(spark, source, "wm_txn").where(F.col("txn_dt").isNotNull())
    grain = ["txn_dt", "invest_type_code", "cust_no"]
    agg = trades.groupBy(*grain).agg(F.count(F.lit(1)).alias("trades"),
                                     F.sum("wm_txn_amt").alias("amount"))
    detail = VersionedTable(spark, f"{out_dir}/detail")
    daily = VersionedTable(spark, f"{out_dir}/daily")
    day_key = ["txn_dt", "invest_type_code"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        if not daily.applied(batch_id):
            detail.merge(batch, grain, tag=batch_id)
            touched = batch.select(*day_key).distinct()
            stored = detail.read()
            cond = [stored[k].eqNullSafe(touched[k]) for k in day_key]
            rows = (stored.join(F.broadcast(touched), cond, "left_semi").groupBy(*day_key)
                    .agg(F.sum("trades").alias("trades"), F.count(F.lit(1)).alias("customers"),
                         F.sum("amount").alias("amount")))
            daily.merge(rows, day_key, tag=batch_id)
        batch.unpersist()

    run_to_end(agg, f"{out_dir}/checkpoint", handle)
    return daily.read().select(*day_key, F.col("trades").cast("long"),
                               F.col("customers").cast("long"), "amount")


def stream_recent_dates(spark: SparkSession, start: DataFrame, sources: dict[str, str],
                        out_dir: str, as_of: int) -> DataFrame:
    """Keep the last-activity table current while the four product logs stream in.

    ``sources`` maps product (cc, fx, ln, wm) to its log location.  The four
    streams are projected to one shape and unioned; the running state is the
    latest day per customer and product, and each batch raises the stored
    days of the customers it touched.
    """
    products = ["cc", "fx", "ln", "wm"]
    tables = {"cc": "cc_apply", "fx": "fx_txn", "ln": "ln_apply", "wm": "wm_txn"}
    parts = []
    for p in products:
        s = log_stream(spark, sources[p], tables[p]).where(F.col("txn_dt") <= as_of)
        parts.append(s.select("cust_no", *[(F.col("txn_dt") if q == p else
                                            F.lit(None).cast("int")).alias(f"{q}_recent_dt")
                                           for q in products]))
    stream = parts[0]
    for x in parts[1:]:
        stream = stream.unionByName(x)
    agg = stream.groupBy("cust_no").agg(*[F.max(c).alias(c) for c in RECENT_COLUMNS[1:]])
    storage_root(spark)
    table = VersionedTable(spark, f"{out_dir}/table")
    if not table.exists():
        table.commit(start.select(*RECENT_COLUMNS))

    def handle(batch: DataFrame, batch_id: int) -> None:
        if table.applied(batch_id):
            return
        stored = table.read()
        touched = stored.join(batch.select("cust_no"), "cust_no", "left_semi")
        both = touched.unionByName(batch.select(*RECENT_COLUMNS))
        rows = both.groupBy("cust_no").agg(*[F.max(c).alias(c) for c in RECENT_COLUMNS[1:]])
        table.merge(rows.checkpoint(), ["cust_no"], tag=batch_id)

    run_to_end(agg, f"{out_dir}/checkpoint", handle)
    return table.read().select(*RECENT_COLUMNS)


