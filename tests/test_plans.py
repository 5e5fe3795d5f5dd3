"""Physical-plan checks: pushdown, pruning, one shuffle, no Python in the hot path."""

import pytest

from propensia.plans import baseline, features, matching, trades


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookback_filter_reaches_scan(spark, data_dir):
    plan = _plan(trades.window_activity(spark, data_dir))
    assert "PushedFilters: [IsNotNull(txn_dt), GreaterThanOrEqual(txn_dt,9448), " \
           "LessThanOrEqual(txn_dt,9537)]" in plan
    assert "ReadSchema: struct<cust_no:string,txn_dt:int>" in plan


def test_training_table_is_one_shuffle_without_python(spark, data_dir):
    df = features.wm_training_table(spark, data_dir)
    plan = _plan(df)
    assert plan.count("Exchange hashpartitioning") == 1
    assert "work_mths" not in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert python_node not in plan


def test_matching_has_no_row_by_row_python_or_cartesian_product(spark, data_dir):
    plan = _plan(matching.matched_controls(spark, data_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                 "BroadcastNestedLoopJoin"):
        assert node not in plan


@pytest.mark.parametrize("job", [features.wm_scoring_table, features.holdout_cohort, trades.scoring_snapshot_features,
                                 baseline.baseline_confusion_matrix, baseline.activity_rule_scores])
def test_target_jobs_read_only_their_days_and_drop_others_first(spark, data_dir, job):
    plan = _plan(job(spark, data_dir))
    scans = [line for line in plan.splitlines() if "FileScan" in line and "wm_txn" in line]
    assert scans and all("GreaterThanOrEqual(txn_dt," in line and "LessThanOrEqual(txn_dt," in line for line in scans)
    above_log = plan[:plan.index("wm_txn.parquet")]
    assert above_log.rfind("LeftSemi") > above_log.rfind("Exchange hashpartitioning(cust_no")


@pytest.mark.parametrize("job", [trades.daily_cutoff_snapshots, trades.days_since_last])
def test_snapshots_shuffle_day_rows_only(spark, data_dir, job):
    plan = _plan(job(spark, data_dir))
    assert "GreaterThanOrEqual(txn_dt," in plan and "hashpartitioning(cust_no#" in plan
    assert not any("cutoff" in line for line in plan.splitlines() if "Exchange" in line)
