"""Rows copied to many cutoffs are dealt to more tasks, so that none holds too many."""

import pytest

from propensia.operators import snapshots as snap
from propensia.operators.cohorts import feature_table

CUTOFFS = list(range(9500, 9530))


@pytest.fixture
def log(spark, monkeypatch):
    monkeypatch.setattr(snap, "COPIES_OF_TASK", 100)
    rows = [(f"c{i:02d}", 9490 + i % 9, 1, 2, 5.0) for i in range(60)]
    return snap.TradeLog(spark.createDataFrame(rows, "cust_no string, txn_dt int, cust_risk_code int, invest_type_code int, wm_txn_amt double"))


def test_snapshots_at_many_cutoffs(log):
    out = snap.snapshot_features(log, CUTOFFS, population="active")
    assert out.count() == 60 * len(CUTOFFS)
    assert out.rdd.getNumPartitions() == 60 * len(CUTOFFS) // 100


def test_feature_table_at_many_cutoffs(spark, log):
    profile = spark.createDataFrame([("c00", 40, 1, 9000, 3, "F", 2)], "cust_no string, age int, children_cnt int, cust_start_dt int, "
                                                                     "edu_code int, gender_code string, income_range_code int")
    recent = spark.createDataFrame([("c01", 9000, None, None, 0)], "cust_no string, cc_recent_dt int, fx_recent_dt int, ln_recent_dt int, wm_recent_dt int")
    targets = spark.createDataFrame([("new",)], "cust_no string")
    out = feature_table(profile, recent, log, targets, CUTOFFS)
    assert out.count() == 61 * len(CUTOFFS)
    assert out.rdd.getNumPartitions() == -(-63 * len(CUTOFFS) // 100)
