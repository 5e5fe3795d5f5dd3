"""The activity rule: a model-free stand-in prediction for checking metric code.

The rule predicts a trade for any customer who traded in the lookback.  It
is scored against the forward label on the target customers, and its
scoring-cutoff form fills the upload template.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensia.operators import metrics as M
from propensia.operators.cohorts import attach_predictions
from propensia.plans.common import HORIZON, SCORE_CUTOFF, TRAIN_CUTOFF
from propensia.session import run_folder
from propensia.sources.extracts import SCHEMAS, check_unique_key, read_extract, read_csv, \
    write_csv


def _target_flags(spark: SparkSession, base_dir: str, flags: dict[str, tuple[int, int]]) -> DataFrame:
    """Per target customer, 1/0 flags for a wm_txn row in each named day range.

    Targets and trades are stacked and reduced by one aggregate on the key.
    Days outside all ranges aren't read, and trades of others leave before the shuffle.
    """
    targets = read_extract(spark, base_dir, "target_cust").select(
        "cust_no", F.lit(1).alias("_t"))
    d = F.col("txn_dt")
    first, last = min(lo for lo, _ in flags.values()), max(hi for _, hi in flags.values())
    log = read_extract(spark, base_dir, "wm_txn").where(d.between(first, last))
    trades = log.join(targets.select("cust_no").distinct(), "cust_no", "left_semi").select(
        "cust_no", *[F.when(d.between(lo, hi), 1).alias(name) for name, (lo, hi) in flags.items()])
    stacked = targets.unionByName(trades, allowMissingColumns=True)
    return (stacked.groupBy("cust_no")
            .agg(F.max("_t").alias("_t"),
                 *[F.coalesce(F.max(n), F.lit(0)).alias(n) for n in flags])
            .where(F.col("_t") == 1).drop("_t"))


def activity_rule_holdout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Targets at the training cutoff: forward label and the activity-rule prediction."""
    return _target_flags(spark, base_dir, {
        "label": (TRAIN_CUTOFF + 1, TRAIN_CUTOFF + HORIZON),
        "prediction": (TRAIN_CUTOFF - 89, TRAIN_CUTOFF)})


def activity_rule_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Targets at the scoring cutoff with the activity-rule prediction as wm_ind."""
    return _target_flags(spark, base_dir, {"wm_ind": (SCORE_CUTOFF - 89, SCORE_CUTOFF)})


_HOLDOUT_SQL = """
SELECT t.cust_no,
  CASE WHEN EXISTS (SELECT 1 FROM wm_txn w WHERE w.cust_no = t.cust_no
                    AND w.txn_dt BETWEEN 9538 AND 9567) THEN 1 ELSE 0 END AS label,
  CASE WHEN EXISTS (SELECT 1 FROM wm_txn w WHERE w.cust_no = t.cust_no
                    AND w.txn_dt BETWEEN 9448 AND 9537) THEN 1 ELSE 0 END AS prediction
FROM target_cust t"""


def baseline_confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four confusion cells of the activity rule on the holdout targets."""
    return M.confusion_matrix(activity_rule_holdout(spark, base_dir))


BASELINE_CONFUSION_MATRIX_SQL = f"""
SELECT c.label, c.prediction, count(h.cust_no) AS n
FROM (VALUES (1, 1), (0, 1), (1, 0), (0, 0)) c(label, prediction)
LEFT JOIN ({_HOLDOUT_SQL}) h ON h.label = c.label AND h.prediction = c.prediction
GROUP BY c.label, c.prediction
"""


def baseline_classification_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-class and averaged precision, recall, F1 and support of the activity rule."""
    return M.classification_report(activity_rule_holdout(spark, base_dir))


BASELINE_CLASSIFICATION_REPORT_SQL = f"""
WITH h AS ({_HOLDOUT_SQL}),
c AS (SELECT count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
             count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
             count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
             count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn FROM h),
k AS (
  SELECT '1' AS class, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS p,
         CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS r, tp + fn AS support FROM c
  UNION ALL
  SELECT '0', CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END,
         CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END, tn + fp FROM c),
kf AS (SELECT *, CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0 END AS f FROM k),
tot AS (SELECT tp + fp + fn + tn AS n, CASE WHEN tp + fp + fn + tn > 0
        THEN (tp + tn) / (tp + fp + fn + tn) ELSE 0 END AS acc FROM c)
SELECT class, p AS precision, r AS recall, f AS f1, CAST(support AS BIGINT) AS support FROM kf
UNION ALL SELECT 'micro avg', acc, acc, acc, n FROM tot
UNION ALL SELECT 'macro avg', avg(p), avg(r), avg(f), (SELECT n FROM tot) FROM kf
UNION ALL SELECT 'weighted avg',
  CASE WHEN sum(support) > 0 THEN sum(p * support) / sum(support) ELSE 0 END,
  CASE WHEN sum(support) > 0 THEN sum(r * support) / sum(support) ELSE 0 END,
  CASE WHEN sum(support) > 0 THEN sum(f * support) / sum(support) ELSE 0 END,
  (SELECT n FROM tot) FROM kf
"""


def baseline_precision_recall(spark: SparkSession, base_dir: str) -> DataFrame:
    """Positive-class precision and recall of the activity rule; null on zero denominators."""
    return M.precision_recall(activity_rule_holdout(spark, base_dir))


BASELINE_PRECISION_RECALL_SQL = f"""
SELECT CAST(count(*) FILTER (WHERE label = 1 AND prediction = 1) AS DOUBLE)
         / NULLIF(count(*) FILTER (WHERE prediction = 1), 0) AS precision,
       CAST(count(*) FILTER (WHERE label = 1 AND prediction = 1) AS DOUBLE)
         / NULLIF(count(*) FILTER (WHERE label = 1), 0) AS recall
FROM ({_HOLDOUT_SQL})
"""


def predicted_buyer_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Targets predicted to buy by the activity rule at the scoring cutoff, and all targets."""
    scores = activity_rule_scores(spark, base_dir)
    return scores.agg(F.sum("wm_ind").cast("long").alias("buyers"),
                      F.count(F.lit(1)).alias("targets"))


PREDICTED_BUYER_COUNT_SQL = """
SELECT CAST(count(*) FILTER (WHERE EXISTS (SELECT 1 FROM wm_txn w WHERE w.cust_no = t.cust_no
             AND w.txn_dt BETWEEN 9479 AND 9568)) AS BIGINT) AS buyers,
       count(*) AS targets
FROM target_cust t
"""


def write_submission(template: DataFrame, scores: DataFrame, path: str) -> None:
    """Fill the template's wm_ind by key and write it as CSV with a header.

    Fails if a template key is null or repeated.
    """
    check_unique_key(template, "cust_no", "target_cust")
    write_csv(attach_predictions(template, scores, "wm_ind"), path)


def submission_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upload file from the activity rule, written as CSV and read back."""
    template = read_extract(spark, base_dir, "target_cust")
    path = run_folder(spark, "submission")
    write_submission(template, activity_rule_scores(spark, base_dir), path)
    return read_csv(spark, path, SCHEMAS["target_cust"])


SUBMISSION_FILE_SQL = """
SELECT cust_no, cc_ind, fx_ind, ln_ind,
  CASE WHEN EXISTS (SELECT 1 FROM wm_txn w WHERE w.cust_no = t.cust_no
                    AND w.txn_dt BETWEEN 9479 AND 9568) THEN 1 ELSE 0 END AS wm_ind
FROM target_cust t
"""
