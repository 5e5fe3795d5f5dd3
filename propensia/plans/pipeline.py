"""The whole propensity job: from raw extracts to a scored upload file.

Stages, each written to storage and skipped when already complete, so a
stopped run resumes from the last finished stage:

1. training feature table at the training cutoff (persisted: matching and
   fitting both read it),
2. scoring feature table of the targets at the scoring cutoff,
3. look-alike pairs: each target's nearest control,
4. the boosted-tree model, fitted once on the matched controls and saved,
5. scores of the targets,
6. the upload file: the target template with ``wm_ind`` filled, as CSV.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensia.operators import matching as Mt
from propensia.operators import model as Md
from propensia.operators.cohorts import MATCH_FEATURES, MODEL_FEATURES, attach_predictions, \
    feature_table, training_cohort
from propensia.operators.snapshots import TradeLog
from propensia.plans.common import SCORE_CUTOFF, TRAIN_CUTOFF
from propensia.session import inputs_state, job_folder, path_exists, write_text
from propensia.sources.extracts import check_unique_key, read_extract, table_path, write_csv
from propensia.sources.tables import folder_key

FORMAT_VERSION = "1"
INPUTS = ("cust_profile", "recent_dates", "wm_txn", "target_cust")


def _stage(spark: SparkSession, path: str, build) -> DataFrame:
    """Read a finished stage, or build and write it first (``_SUCCESS`` marks completion)."""
    if not path_exists(spark, f"{path}/_SUCCESS"):
        build().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def run_propensity_job(spark: SparkSession, input_dir: str, output_dir: str,
                       train_cutoff: int = TRAIN_CUTOFF, score_cutoff: int = SCORE_CUTOFF,
                       fmt: str = "parquet", threshold: float = 0.5,
                       params: Md.BoostParams = Md.BoostParams()) -> DataFrame:
    """Run or resume the job; returns (cust_no, p_buy, wm_ind) per target customer.

    Stages lie in a folder of their own under ``output_dir`` for each state of the
    inputs and each set of parameters, so only a run of the same job is resumed.
    """
    output_dir = "/".join([output_dir, folder_key(
        input_dir, inputs_state(spark, *(table_path(input_dir, name, fmt) for name in INPUTS)), fmt,
        str((train_cutoff, score_cutoff, threshold, params)))])
    profile = read_extract(spark, input_dir, "cust_profile", fmt)
    recent = read_extract(spark, input_dir, "recent_dates", fmt)
    log = TradeLog(read_extract(spark, input_dir, "wm_txn", fmt))
    targets = read_extract(spark, input_dir, "target_cust", fmt)
    check_unique_key(targets, "cust_no", "target_cust")

    train_table = _stage(spark, f"{output_dir}/training_table", lambda: feature_table(
        profile, recent, log, targets, [train_cutoff], population="all",
        tenure_anchor=TRAIN_CUTOFF))
    score_table = _stage(spark, f"{output_dir}/scoring_table", lambda: feature_table(
        profile, recent, log, targets, [score_cutoff], population="targets",
        with_label=False, tenure_anchor=TRAIN_CUTOFF))
    pairs = _stage(spark, f"{output_dir}/pairs", lambda: Mt.matched_pairs(
        train_table, targets, MATCH_FEATURES, scaled=True)[0])
    model_path = f"{output_dir}/model"
    # Saving writes the trees last, so completion has a marker of its own.
    if not path_exists(spark, f"{model_path}/_COMPLETE"):
        Md.save(Md.fit(training_cohort(train_table, pairs), MODEL_FEATURES, params), model_path)
        write_text(spark, f"{model_path}/_COMPLETE", "")
    model = Md.load(model_path)
    scores = _stage(spark, f"{output_dir}/scores", lambda: Md.score(
        model, score_table, MODEL_FEATURES, threshold=threshold)
        .select("cust_no", "p_buy", F.col("prediction").alias("wm_ind")))
    submission = f"{output_dir}/submission"
    if not path_exists(spark, f"{submission}/_SUCCESS"):
        write_csv(attach_predictions(targets, scores, "wm_ind"), submission)
    return scores


def wm_propensity_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """0/1 prediction and probability of a WM trade per target, from the whole job."""
    out = job_folder(spark, "wm_propensity", folder_key(base_dir, FORMAT_VERSION))
    return run_propensity_job(spark, base_dir, out)
