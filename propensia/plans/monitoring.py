"""Jobs that watch the model: drift of its features before scoring, and its quality on later months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensia.operators import matching as Mt
from propensia.operators import model as Md
from propensia.operators.cohorts import MATCH_FEATURES, MODEL_FEATURES, split_by_targets, training_cohort
from propensia.operators.distributions import areas_under_curve, cumulative_gaps
from propensia.operators.metrics import confusion_counts, with_rates
from propensia.plans.common import HORIZON, TRAIN_CUTOFF
from propensia.plans.features import rolling_training_examples, wm_scoring_table
from propensia.plans.model import cohorts, fit_saved
from propensia.session import Scratch
from propensia.sources.extracts import read_extract

BACKTEST_CUTOFFS = (TRAIN_CUTOFF - HORIZON, TRAIN_CUTOFF)


def feature_drift_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each model feature of the customers to score differs from the rows the model was trained on."""
    scoring = wm_scoring_table(spark, base_dir)
    names = [c for c in scoring.columns if c != "cust_no"]
    return (cumulative_gaps(cohorts(spark, base_dir).train, scoring, names)
            .select("feature", F.col("first_null_share").alias("train_null_share"),
                    F.col("second_null_share").alias("score_null_share"), "ks"))


def out_of_time_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of the model at past cutoffs, each time trained a month earlier, as it will be used.

    At each cutoff the look-alikes of the targets are chosen and the model is fitted on the rows 30 days
    before, whose labels end at the cutoff; then the targets are judged by what they did next.
    """
    rows = Scratch(spark, "backtest").keep(rolling_training_examples(spark, base_dir))
    targets = read_extract(spark, base_dir, "target_cust")
    scored = None
    for cutoff in BACKTEST_CUTOFFS:
        past = rows.where(F.col("cutoff") == cutoff - HORIZON)
        pairs = Mt.matched_pairs(past, targets, MATCH_FEATURES, scaled=True)[0]
        model, _ = fit_saved(spark, training_cohort(past, pairs))
        judged = split_by_targets(rows.where(F.col("cutoff") == cutoff), targets)[0]
        part = Md.score(model, judged, MODEL_FEATURES, keep=["cutoff", "label"])
        scored = part if scored is None else scored.unionByName(part)
    scored = Scratch(spark, "backtest").keep(scored)
    counts = with_rates(confusion_counts(scored, by=["cutoff"]))
    buyers = F.col("tp") + F.col("fn")
    return (counts.join(areas_under_curve(scored, "cutoff"), "cutoff")
            .select("cutoff", (F.col("cutoff") - HORIZON).alias("train_cutoff"), (buyers + F.col("fp") + F.col("tn")).alias("customers"),
                    buyers.alias("buyers"), "auc", "precision", "recall", "f1"))
