"""Streaming jobs over several micro-batches equal the batch results, across a restart."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from oracle import rows_of
from propensia.operators.snapshots import TradeLog, snapshot_features
from propensia.sources.extracts import SCHEMAS
from propensia.plans import streams
from propensia.streaming import jobs as J

BATCHES = [
    [("a", 9500, 1, 1, 10.0), ("a", 9560, 3, 2, None), ("b", 9540, 2, None, 5.0),
     ("a", 9500, 1, 1, 10.0)],
    [("b", 9550, 4, 3, -1.0), ("c", None, 1, 1, 1.0), ("c", 9545, 9, 1, 2.0)],
    # late rows: days far behind the ones already seen
    [("a", 9390, 2, 2, 3.0), ("b", 9481, 1, None, 7.0), ("d", 9490, None, None, None)],
]
EXTRA = [("a", 9566, 2, 1, 4.0), ("e", 9479, 1, 1, 1.0)]


@pytest.fixture(autouse=True)
def one_file_per_batch(monkeypatch):
    monkeypatch.setattr(J, "FILES_PER_BATCH", 1)


def _write(spark, folder, i, rows):
    spark.createDataFrame(rows, SCHEMAS["wm_txn"]).coalesce(1).write.mode("overwrite") \
        .parquet(f"{folder}/part{i}")


def _collect(df, cols):
    return rows_of(df.toPandas(), cols)


def _setup(spark, tmp_path):
    src = str(tmp_path / "src")
    for i, rows in enumerate(BATCHES):
        _write(spark, src, i, rows)
    return src


def _all_rows(spark, src):
    return spark.read.schema(SCHEMAS["wm_txn"]).parquet(f"{src}/part*")


def test_snapshot_stream_restart(spark, tmp_path):
    src = _setup(spark, tmp_path)
    out = str(tmp_path / "out")
    cols = ["cust_no", "txn_count", "days_since_last", "avg_interval", "risk_code",
            "invest_code", "bucket_0", "bucket_1", "bucket_2"]
    got = J.stream_snapshot(spark, src + "/part*", out, 9568)
    want = snapshot_features(TradeLog(_all_rows(spark, src)), [9568], with_label=False)
    assert _collect(got, cols) == _collect(want, cols)
    _write(spark, src, 3, EXTRA)
    got = J.stream_snapshot(spark, src + "/part*", out, 9568)
    want = snapshot_features(TradeLog(_all_rows(spark, src)), [9568], with_label=False)
    assert _collect(got, cols) == _collect(want, cols)


def test_daily_counts_stream(spark, tmp_path):
    src = _setup(spark, tmp_path)
    got = J.stream_daily_counts(spark, src + "/part*", str(tmp_path / "out"))
    rows = _all_rows(spark, src).where(F.col("txn_dt").isNotNull())
    want = rows.groupBy("txn_dt", "invest_type_code").agg(
        F.count(F.lit(1)).alias("trades"), F.countDistinct("cust_no").alias("customers"),
        F.sum("wm_txn_amt").alias("amount"))
    cols = ["txn_dt", "invest_type_code", "trades", "customers", "amount"]
    assert _collect(got, cols) == _collect(want, cols)


def test_quarantine_stream(spark, tmp_path):
    src = _setup(spark, tmp_path)
    got = {r["reason"]: (r["rows"], r["customers"]) for r in
           J.stream_quarantine(spark, src + "/part*", str(tmp_path / "out")).collect()}
    assert got == {"ok": (7, 3), "null_day": (1, 1), "bad_risk": (1, 1),
                   "negative_amount": (1, 1)}


def test_forward_label_stream(spark, tmp_path):
    src = _setup(spark, tmp_path)
    got = {r[0]: (r[1], r[2]) for r in
           J.stream_forward_labels(spark, src + "/part*", str(tmp_path / "out"), 9537).collect()}
    assert got == {"a": (1, 9560), "b": (1, 9540), "c": (1, 9545), "d": (0, None)}


def test_named_stream_goes_on_when_a_file_is_added(spark, tmp_path):
    base = tmp_path / "extracts"

    def add(rows):
        spark.createDataFrame(rows, SCHEMAS["wm_txn"]).coalesce(1).write.mode("append").parquet(str(base / "wm_txn.parquet"))

    def run():
        return {r[0]: (r[1], r[2]) for r in streams.streaming_forward_labels(spark, str(base)).collect()}

    def batches():
        commits = Path(streams._folder(spark, "forward_labels", str(base))) / "checkpoint/commits"
        return sorted(int(p.name) for p in commits.iterdir() if p.name.isdigit())

    for rows in BATCHES:
        add(rows)
    assert run() == {"a": (1, 9560), "b": (1, 9540), "c": (1, 9545), "d": (0, None)}
    first = batches()
    (base / "unrelated.txt").write_text("made up for the test")
    add([("d", 9539, 1, 1, 1.0)])
    assert run() == {"a": (1, 9560), "b": (1, 9540), "c": (1, 9545), "d": (1, 9539)}
    assert batches() == [*first, first[-1] + 1]
