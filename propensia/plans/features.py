"""Customer feature tables, their audits and the cohorts drawn from them.

Jobs take ``base_dir`` holding the extracts and return DataFrames; the
``*_SQL`` constants state the results in plain SQL for testing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensia.functions.scalars import any_flag, gender_code, tenure_level, tenure_years
from propensia.operators import cohorts as C
from propensia.operators.profile import profile_features as _profile_features
from propensia.operators.profile import recency_features as _recency_features
from propensia.plans.common import (RECENCY_ANCHOR, ROLLING_CUTOFFS, SCORE_CUTOFF, TRAIN_CUTOFF,
                                    wm_log)
from propensia.sources.extracts import read_extract


def profile_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Capped children, tenure years and level, numeric gender, per distinct customer."""
    return _profile_features(read_extract(spark, base_dir, "cust_profile"), TRAIN_CUTOFF)


def _profile_sql_columns() -> str:
    return """gender_code, children_cnt, cust_start_dt, age, edu_code, income_range_code,
  CASE gender_code WHEN 'F' THEN 0 WHEN 'M' THEN 1 END AS gender,
  CASE WHEN children_cnt > 3 THEN 4 ELSE children_cnt END AS children_level,
  (9537 - cust_start_dt) / 365.0 AS tenure_years,
  CASE WHEN (9537 - cust_start_dt) / 365.0 > 20 THEN 6 WHEN (9537 - cust_start_dt) / 365.0 > 15 THEN 5
       WHEN (9537 - cust_start_dt) / 365.0 > 10 THEN 4 WHEN (9537 - cust_start_dt) / 365.0 > 5 THEN 3
       WHEN (9537 - cust_start_dt) / 365.0 > 1 THEN 2 ELSE 1 END AS tenure_level"""


PROFILE_FEATURES_SQL = f"""
SELECT cust_no, gender, children_level, tenure_years, tenure_level, age, edu_code,
       income_range_code
FROM (SELECT DISTINCT cust_no, {_profile_sql_columns()} FROM cust_profile)
"""


def recency_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ever-flags and years before the observation start for four products."""
    return _recency_features(read_extract(spark, base_dir, "recent_dates"), RECENCY_ANCHOR)


def _recency_sql(p: str, fill: bool) -> str:
    d = f"{p}_recent_dt"
    years = (f"CASE WHEN {d} > 0 THEN round_even((9448 - {d}) / 365.0, 2) "
             f"ELSE CAST({d} AS DOUBLE) END")
    if fill:
        years = f"COALESCE({years}, 99.0)"
    return f"CASE WHEN {d} > 0 THEN 1 ELSE 0 END AS {p}_ever", f"{years} AS {p}_years"


RECENCY_FEATURES_SQL = (
    "SELECT cust_no, "
    + ", ".join(_recency_sql(p, False)[0] for p in ("cc", "fx", "ln", "wm")) + ", "
    + ", ".join(_recency_sql(p, False)[1] for p in ("cc", "fx", "ln", "wm"))
    + " FROM recent_dates")


def tenure_level_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct customers per account-tenure level."""
    profile = read_extract(spark, base_dir, "cust_profile")
    levels = profile.select("cust_no", tenure_level(tenure_years("cust_start_dt", TRAIN_CUTOFF))
                            .cast("int").alias("tenure_level"))
    return levels.groupBy("tenure_level").agg(F.countDistinct("cust_no").alias("customers"))


TENURE_LEVEL_COUNTS_SQL = f"""
SELECT tenure_level, count(DISTINCT cust_no) AS customers
FROM (SELECT cust_no, {_profile_sql_columns()} FROM cust_profile) GROUP BY tenure_level
"""


def unmapped_gender_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each raw gender value as stored, its customers and the code it maps to."""
    profile = read_extract(spark, base_dir, "cust_profile")
    return (profile.groupBy("gender_code").agg(F.countDistinct("cust_no").alias("customers"))
            .withColumn("mapped", gender_code("gender_code")))


UNMAPPED_GENDER_CODES_SQL = """
SELECT gender_code, count(DISTINCT cust_no) AS customers,
       CASE gender_code WHEN 'F' THEN 0 WHEN 'M' THEN 1 END AS mapped
FROM cust_profile GROUP BY gender_code
"""


def ever_active_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    """1 if a customer has a positive last WM day or a WM trade in the lookback.

    Both inputs are stacked and reduced by one aggregate on the key.
    """
    recent = read_extract(spark, base_dir, "recent_dates").select(
        "cust_no", F.when(F.col("wm_recent_dt") > 0, 1).alias("_flag"))
    log = wm_log(spark, base_dir)
    lo = TRAIN_CUTOFF - 89
    trades = log.df.select("cust_no", F.when(F.col("txn_dt").between(lo, TRAIN_CUTOFF), 1)
                           .alias("_flag"))
    return (recent.unionByName(trades).groupBy("cust_no")
            .agg(any_flag(F.max("_flag")).alias("ever_active")))


EVER_ACTIVE_FLAG_SQL = """
SELECT cust_no, max(f) AS ever_active FROM (
  SELECT cust_no, CASE WHEN wm_recent_dt > 0 THEN 1 ELSE 0 END AS f FROM recent_dates
  UNION ALL
  SELECT cust_no, CASE WHEN txn_dt BETWEEN 9448 AND 9537 THEN 1 ELSE 0 END FROM wm_txn)
GROUP BY cust_no
"""


def _tables(spark: SparkSession, base_dir: str):
    return (read_extract(spark, base_dir, "cust_profile"),
            read_extract(spark, base_dir, "recent_dates"),
            wm_log(spark, base_dir),
            read_extract(spark, base_dir, "target_cust"))


def wm_training_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training features at the training cutoff with the 30-day forward label.

    Everyone in any of the four inputs gets a row.
    """
    profile, recent, log, targets = _tables(spark, base_dir)
    return C.feature_table(profile, recent, log, targets, [TRAIN_CUTOFF], population="all")


def wm_scoring_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scoring features of the target customers at the scoring cutoff, no label.

    Tenure and recency keep their fixed anchors.
    """
    profile, recent, log, targets = _tables(spark, base_dir)
    return C.feature_table(profile, recent, log, targets, [SCORE_CUTOFF], population="targets",
                           with_label=False)


def rolling_training_examples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled training rows stacked at three monthly cutoffs, in one aggregate."""
    profile, recent, log, targets = _tables(spark, base_dir)
    return C.feature_table(profile, recent, log, targets, ROLLING_CUTOFFS, population="all",
                           keep_cutoff=True)


def _feature_table_sql(cutoffs: str, population: str, with_label: bool) -> str:
    lb = "t.txn_dt BETWEEN c.cutoff - 89 AND c.cutoff"
    spine = ("SELECT cust_no FROM target_cust" if population == "targets" else
             "SELECT cust_no FROM target_cust UNION SELECT cust_no FROM cust_profile "
             "UNION SELECT cust_no FROM recent_dates UNION SELECT cust_no FROM wm_txn")
    rec = [_recency_sql(p, True) for p in ("cc", "fx", "ln", "wm")]
    label = (""",
  CASE WHEN count(t.cust_no) FILTER (WHERE t.txn_dt BETWEEN c.cutoff + 1 AND c.cutoff + 30) > 0
       THEN 1 ELSE 0 END AS label""" if with_label else "")
    return f"""
WITH spine AS ({spine}),
prof AS (SELECT DISTINCT cust_no, {_profile_sql_columns()} FROM cust_profile),
rec AS (SELECT cust_no, {", ".join(r[0] for r in rec)}, {", ".join(r[1] for r in rec)}
        FROM recent_dates),
trade AS (
  SELECT s.cust_no, c.cutoff,
    CAST(round_even(avg(t.cust_risk_code) FILTER (WHERE {lb}), 0) AS INTEGER) AS risk_code,
    CAST(round_even(avg(t.invest_type_code) FILTER (WHERE {lb}), 0) AS INTEGER) AS invest_code,
    count(t.cust_no) FILTER (WHERE {lb}) AS txn_count,
    CASE WHEN count(t.cust_no) FILTER (WHERE {lb}) > 0 THEN 1 ELSE 0 END AS active,
    COALESCE(c.cutoff - max(t.txn_dt) FILTER (WHERE {lb}), 99) AS days_since_last,
    COALESCE(CAST(max(t.txn_dt) FILTER (WHERE {lb}) - min(t.txn_dt) FILTER (WHERE {lb}) AS DOUBLE)
             / count(t.cust_no) FILTER (WHERE {lb}), 99.0) AS avg_interval,
    count(t.wm_txn_amt) FILTER (WHERE t.txn_dt BETWEEN c.cutoff - 29 AND c.cutoff) AS bucket_0,
    count(t.wm_txn_amt) FILTER (WHERE t.txn_dt BETWEEN c.cutoff - 59 AND c.cutoff - 30) AS bucket_1,
    count(t.wm_txn_amt) FILTER (WHERE t.txn_dt BETWEEN c.cutoff - 89 AND c.cutoff - 60) AS bucket_2
    {label}
  FROM spine s CROSS JOIN (VALUES {cutoffs}) c(cutoff)
  LEFT JOIN wm_txn t ON t.cust_no = s.cust_no
  GROUP BY s.cust_no, c.cutoff)
SELECT s.cust_no, s.cutoff, p.gender, p.children_level, p.tenure_years, p.tenure_level, p.age,
  p.edu_code, p.income_range_code,
  COALESCE(r.cc_ever, 0) AS cc_ever, COALESCE(r.fx_ever, 0) AS fx_ever,
  COALESCE(r.ln_ever, 0) AS ln_ever, COALESCE(r.wm_ever, 0) AS wm_ever,
  COALESCE(r.cc_years, 99.0) AS cc_years, COALESCE(r.fx_years, 99.0) AS fx_years,
  COALESCE(r.ln_years, 99.0) AS ln_years, COALESCE(r.wm_years, 99.0) AS wm_years,
  s.risk_code, s.invest_code, s.txn_count, s.active, s.days_since_last, s.avg_interval,
  s.bucket_0, s.bucket_1, s.bucket_2,
  CASE WHEN r.wm_ever = 1 OR s.active = 1 THEN 1 ELSE 0 END AS ever_active
  {", s.label" if with_label else ""}
FROM trade s LEFT JOIN prof p ON p.cust_no = s.cust_no LEFT JOIN rec r ON r.cust_no = s.cust_no
"""


def _drop_cutoff(sql: str, with_label: bool) -> str:
    cols = ["cust_no"] + C.FEATURES + (["label"] if with_label else [])
    return f"SELECT {', '.join(cols)} FROM ({sql})"


WM_TRAINING_TABLE_SQL = _drop_cutoff(_feature_table_sql("(9537)", "all", True), True)
WM_SCORING_TABLE_SQL = _drop_cutoff(_feature_table_sql("(9568)", "targets", False), False)
ROLLING_TRAINING_EXAMPLES_SQL = (
    f"SELECT cust_no, cutoff, {', '.join(C.FEATURES)}, label FROM ("
    + _feature_table_sql("(9477), (9507), (9537)", "all", True) + ")")


def control_pool(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training-table customers who are not targets, with their label."""
    targets = read_extract(spark, base_dir, "target_cust")
    return C.control_pool(wm_training_table(spark, base_dir), targets)


CONTROL_POOL_SQL = f"""
SELECT cust_no, label FROM ({WM_TRAINING_TABLE_SQL}) w
WHERE NOT EXISTS (SELECT 1 FROM target_cust t WHERE t.cust_no = w.cust_no)
"""

HOLDOUT_COLUMNS = ["cust_no", "txn_count", "active", "days_since_last", "avg_interval",
                   "risk_code", "tenure_level", "wm_ever", "ever_active", "label"]


def holdout_cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    """Target customers at the training cutoff, with their features and known label."""
    profile, recent, log, targets = _tables(spark, base_dir)
    table = C.feature_table(profile, recent, log, targets, [TRAIN_CUTOFF], population="targets")
    return table.select(*HOLDOUT_COLUMNS, *[c for c in table.columns if c not in HOLDOUT_COLUMNS])


HOLDOUT_COHORT_SQL = f"""
SELECT {", ".join(HOLDOUT_COLUMNS)}, {", ".join(c for c in C.FEATURES if c not in HOLDOUT_COLUMNS)}
FROM ({WM_TRAINING_TABLE_SQL}) w WHERE cust_no IN (SELECT cust_no FROM target_cust)
"""


def label_rate_by_tenure_level(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of training-table customers who trade after the cutoff, per tenure level."""
    table = wm_training_table(spark, base_dir)
    return (table.groupBy("tenure_level")
            .agg(F.count(F.lit(1)).alias("customers"), F.sum("label").cast("long").alias("buyers"))
            .withColumn("rate", F.col("buyers") / F.col("customers")))


LABEL_RATE_BY_TENURE_LEVEL_SQL = f"""
SELECT tenure_level, count(*) AS customers, CAST(sum(label) AS BIGINT) AS buyers,
       sum(label) / count(*) AS rate
FROM ({WM_TRAINING_TABLE_SQL}) GROUP BY tenure_level
"""


def target_coverage_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Targets counted by whether they have a profile, a recency row and any trade.

    The four key sets are stacked and reduced per key in one aggregate, then
    counted per flag combination.
    """
    targets = read_extract(spark, base_dir, "target_cust").select(
        "cust_no", F.lit(1).alias("_t"))
    profile = read_extract(spark, base_dir, "cust_profile").select(
        "cust_no", F.lit(1).alias("_p"))
    recent = read_extract(spark, base_dir, "recent_dates").select(
        "cust_no", F.lit(1).alias("_r"))
    trades = wm_log(spark, base_dir).df.select("cust_no", F.lit(1).alias("_w"))
    stacked = (targets.unionByName(profile, allowMissingColumns=True)
               .unionByName(recent, allowMissingColumns=True)
               .unionByName(trades, allowMissingColumns=True))
    per_key = (stacked.groupBy("cust_no")
               .agg(F.max("_t").alias("_t"), F.count("_p").alias("_p"),
                    F.max("_r").alias("_r"), F.max("_w").alias("_w"))
               .where(F.col("_t") == 1))
    flags = per_key.select(
        F.when(F.col("_p") > 0, 1).otherwise(0).alias("has_profile"),
        F.coalesce(F.col("_r"), F.lit(0)).alias("has_recent"),
        F.coalesce(F.col("_w"), F.lit(0)).alias("has_trades"),
        (F.col("_p") > 1).alias("_rep"))
    return (flags.groupBy("has_profile", "has_recent", "has_trades")
            .agg(F.count(F.lit(1)).alias("targets"), F.count_if("_rep").alias("repeated_profile")))


TARGET_COVERAGE_AUDIT_SQL = """
SELECT has_profile, has_recent, has_trades, count(*) AS targets,
       count(*) FILTER (WHERE np > 1) AS repeated_profile
FROM (SELECT t.cust_no,
        CASE WHEN (SELECT count(*) FROM cust_profile p WHERE p.cust_no = t.cust_no) > 0 THEN 1 ELSE 0 END AS has_profile,
        (SELECT count(*) FROM cust_profile p WHERE p.cust_no = t.cust_no) AS np,
        CASE WHEN EXISTS (SELECT 1 FROM recent_dates r WHERE r.cust_no = t.cust_no) THEN 1 ELSE 0 END AS has_recent,
        CASE WHEN EXISTS (SELECT 1 FROM wm_txn w WHERE w.cust_no = t.cust_no) THEN 1 ELSE 0 END AS has_trades
      FROM target_cust t)
GROUP BY has_profile, has_recent, has_trades
"""
