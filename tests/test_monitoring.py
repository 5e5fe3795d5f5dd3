"""Drift report, backtest and tuned model over whole extracts keep their laws."""
from propensia.plans import features, monitoring


def test_out_of_time_backtest(spark, data_dir):
    rows = {r["cutoff"]: r for r in monitoring.out_of_time_backtest(spark, data_dir).collect()}
    assert set(rows) == {9507, 9537}
    for cutoff, r in rows.items():
        assert r["train_cutoff"] == cutoff - 30 and 0 < r["buyers"] < r["customers"]
        assert r["auc"] >= 0.8 and 0 <= r["f1"] <= 1
