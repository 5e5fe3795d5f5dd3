"""Hand-worked cases for window bounds, rounding, nulls, ties and metrics."""

import math

from pyspark.sql import functions as F

from propensia.functions import scalars as S
from propensia.operators import matching as Mt
from propensia.operators.snapshots import TradeLog, snapshot_features

TXN = "cust_no string, txn_dt int, cust_risk_code int, invest_type_code int, wm_txn_amt double"


def _log(spark, rows):
    return TradeLog(spark.createDataFrame(rows, TXN))


def test_snapshot_edges(spark):
    rows = [("a", 9447, 1, 1, 10.0), ("a", 9448, 2, 1, 10.0), ("a", 9477, 3, 1, 10.0),
            ("a", 9478, 2, 1, None), ("a", 9537, 3, 1, 10.0), ("a", 9538, 1, 1, 10.0),
            ("b", 9507, 3, 1, 10.0), ("b", 9508, 4, 1, 10.0), ("b", 9568, 4, 1, 10.0),
            ("c", 9567, 1, 1, 10.0), ("d", 9500, None, 1, 10.0), ("e", None, 1, 1, 5.0)]
    out = {r["cust_no"]: r for r in snapshot_features(_log(spark, rows), [9537],
                                                       label_until=9540).collect()}
    a, b, c, d, e = (out[k] for k in "abcde")
    assert (a.txn_count, a.days_since_last, a.avg_interval) == (4, 0, 22.25)
    assert (a.bucket_0, a.bucket_1, a.bucket_2, a.risk_code, a.label) == (1, 0, 2, 2, 1)
    assert (b.txn_count, b.days_since_last, b.avg_interval) == (2, 29, 0.5)
    assert (b.bucket_0, b.bucket_1, b.bucket_2, b.risk_code, b.label) == (1, 1, 0, 4, 0)
    assert (c.txn_count, c.days_since_last, c.avg_interval, c.risk_code, c.label) == \
        (0, 99, 99.0, None, 1)
    assert (d.txn_count, d.days_since_last, d.avg_interval, d.risk_code, d.label) == \
        (1, 37, 0.0, None, 0)
    assert (e.txn_count, e.active, e.label) == (0, 0, 0)


def test_unlabelled_cutoff_is_null(spark):
    rows = [("a", 9570, 1, 1, 1.0)]
    out = snapshot_features(_log(spark, rows), [9537, 9568], label_until=9540).collect()
    labels = {r["cutoff"]: r["label"] for r in out}
    assert labels == {9537: 0, 9568: None}


def test_later_rows_never_change_features(spark):
    rows = [("a", 9500, 1, 1, 1.0), ("a", 9530, 3, 2, None)]
    more = rows + [("a", 9545, 4, 4, 9.0), ("b", 9600, 1, 1, 1.0)]
    cols = ["txn_count", "days_since_last", "avg_interval", "risk_code", "bucket_0"]
    one = snapshot_features(_log(spark, rows), [9537], with_label=False).where("cust_no = 'a'")
    two = snapshot_features(_log(spark, more), [9537], with_label=False).where("cust_no = 'a'")
    assert one.select(cols).collect() == two.select(cols).collect()


def test_scalars(spark):
    df = spark.createDataFrame([(0, 9172, "F", 9083), (3, 9171, "M", 9348), (4, 7712, "X", 9500),
                                (9, 2237, None, 0), (None, 2236, "f", -5),
                                (None, None, " M", None)],
                               "kids int, start int, g string, d int")
    out = df.select(S.cap_count("kids").alias("k"),
                    S.tenure_level(S.tenure_years("start", 9537)).alias("lvl"),
                    S.gender_code("g").alias("g"), S.ever_flag("d").alias("e"),
                    S.recency_years("d", 9448).alias("y"),
                    S.two_way_segment(F.col("kids")).alias("seg")).collect()
    assert [r.k for r in out] == [0, 3, 4, 4, None, None]
    assert [r.lvl for r in out] == [1, 2, 2, 5, 6, 1]
    assert [r.g for r in out] == [0, 1, None, None, None, None]
    assert [r.e for r in out] == [1, 1, 1, 0, 0, 0]
    assert [r.y for r in out] == [1.0, 0.27, -0.14, 0.0, -5.0, None]
    assert [r.seg for r in out] == [1, 1, 2, 2, 2, 2]


def test_round_half_even(spark):
    df = spark.createDataFrame([(2.5,), (3.5,), (-0.5,)], "x double")
    assert [r[0] for r in df.select(S.round_half_even("x")).collect()] == [2.0, 4.0, -0.0]


def _match(spark, scaled):
    # Two targets, five controls; the third column is constant among targets.
    table = spark.createDataFrame(
        [("t1", 0.0, 0.0, 5.0), ("t2", 2.0, 200.0, 5.0), ("c1", 0.0, 60.0, 5.0),
         ("c2", 1.0, 0.0, 5.0), ("c3", 0.0, 60.0, 5.0), ("c4", 2.0, 200.0, 7.0),
         ("c5", 2.0, 190.0, 5.0)], "cust_no string, a double, b double, c double")
    targets = spark.createDataFrame([("t1",), ("t2",)], "cust_no string")
    pairs, _ = Mt.matched_pairs(table, targets, ["a", "b", "c"], scaled=scaled)
    return {r[0]: (r[1], round(r[2], 9)) for r in pairs.collect()}


def test_matching_scaled(spark):
    assert _match(spark, True) == {"t1": ("c1", 0.36), "t2": ("c5", 0.01)}


def test_matching_unscaled(spark):
    assert _match(spark, False) == {"t1": ("c2", 1.0), "t2": ("c4", 4.0)}


def _scores(spark):
    return spark.createDataFrame([(1, 0.9), (1, 0.6), (1, 0.5), (1, 0.1), (0, 0.7), (0, 0.4),
                                  (0, 0.2)], "label int, p double")
