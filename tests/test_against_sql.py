"""Each query equals the SQL statement of its result, run by DuckDB over the same extracts."""

import pytest

from oracle import assert_same
from propensia.plans import baseline, behaviour, explore, features, matching, trades

CASES = [
    (trades, "lookback_trades"), (trades, "distinct_traders"), (trades, "customer_trade_counts"),
    (trades, "window_activity"), (trades, "days_since_last"), (trades, "avg_trade_interval"),
    (trades, "bucket_counts"), (trades, "forward_label"), (trades, "rounded_mean_codes"),
    (trades, "wm_snapshot_features"), (trades, "multi_cutoff_snapshots"),
    (trades, "daily_cutoff_snapshots"), (trades, "scoring_snapshot_features"),
    (trades, "product_snapshot_features"),
    (features, "profile_features"), (features, "recency_features"),
    (features, "tenure_level_counts"), (features, "unmapped_gender_codes"),
    (features, "ever_active_flag"), (features, "wm_training_table"),
    (features, "wm_scoring_table"), (features, "rolling_training_examples"),
    (features, "control_pool"), (features, "holdout_cohort"),
    (features, "label_rate_by_tenure_level"), (features, "target_coverage_audit"),
    (explore, "cc_approval_count_distribution"), (explore, "risk_segment_mean_trades"),
    (explore, "duplicate_trade_audit"),
    (baseline, "baseline_confusion_matrix"), (baseline, "baseline_classification_report"),
    (baseline, "baseline_precision_recall"), (baseline, "predicted_buyer_count"),
    (baseline, "submission_file"), (behaviour, "page_buyer_lift"), (behaviour, "cross_sell_matrix"),
    (matching, "target_standardization_stats"), (matching, "standardized_match_features"),
    (matching, "matched_controls"), (matching, "nearest_controls_unscaled"),
    (matching, "matched_pair_balance"), (matching, "training_cohort"),
]


@pytest.mark.parametrize("module,name", CASES, ids=[c[1] for c in CASES])
def test_matches_sql(spark, data_dir, module, name):
    df = getattr(module, name)(spark, data_dir)
    assert assert_same(df, data_dir, getattr(module, name.upper() + "_SQL")) >= 0


@pytest.mark.parametrize("name", ["wm_training_table", "multi_cutoff_snapshots",
                                  "target_coverage_audit", "duplicate_trade_audit"])
def test_odd_tables(spark, name):
    """The copy with nulls, repeated rows and repeated keys gives the same answers."""
    import os
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    module = features if hasattr(features, name) else (trades if hasattr(trades, name) else explore)
    assert_same(getattr(module, name)(spark, odd), odd, getattr(module, name.upper() + "_SQL"))
