"""Look-alike cohort jobs: scaling statistics, neighbour pairs and their balance.

The training table at the training cutoff is zero-filled and split into
targets and controls; each target is paired with its nearest control.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensia.operators import matching as Mt
from propensia.operators.cohorts import MATCH_FEATURES, split_by_targets, training_cohort as \
    _training_cohort
from propensia.plans.features import WM_TRAINING_TABLE_SQL, wm_training_table
from propensia.sources.extracts import read_extract
from propensia.session import Scratch

TRAINING_COHORT_COLUMNS = ["cust_no", "matches", "txn_count", "active", "days_since_last",
                           "avg_interval", "risk_code", "tenure_level", "wm_ever", "ever_active",
                           "label"]


def _inputs(spark: SparkSession, base_dir: str):
    return wm_training_table(spark, base_dir), read_extract(spark, base_dir, "target_cust")


def target_standardization_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and population deviation (1 when 0) of each matching feature over the targets."""
    table, targets = _inputs(spark, base_dir)
    filled = Mt.zero_fill(table, MATCH_FEATURES)
    return Mt.scaling_stats(split_by_targets(filled, targets)[0], MATCH_FEATURES)


_FILLED_SQL = ("SELECT cust_no, "
               + ", ".join(f"COALESCE({f}, 0) AS {f}" for f in MATCH_FEATURES)
               + f" FROM ({WM_TRAINING_TABLE_SQL})")
_STATS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f}' AS feature, avg({f}) AS mean, "
    f"CASE WHEN stddev_pop({f}) = 0 OR stddev_pop({f}) IS NULL THEN 1.0 ELSE stddev_pop({f}) END "
    f"AS scale FROM filled WHERE cust_no IN (SELECT cust_no FROM target_cust)"
    for f in MATCH_FEATURES)
TARGET_STANDARDIZATION_STATS_SQL = f"WITH filled AS ({_FILLED_SQL})\n{_STATS_SQL}"


def standardized_match_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zero-filled, target-standardised matching vectors of all customers, with their role."""
    table, targets = _inputs(spark, base_dir)
    filled = Mt.zero_fill(table, MATCH_FEATURES)
    scaling = Mt.fit_scaling(split_by_targets(filled, targets)[0], MATCH_FEATURES)
    ids = targets.select("cust_no", F.lit(1).alias("_t"))
    z = Mt.standardize(filled.join(ids, "cust_no", "left"), scaling, keep=["cust_no", "_t"])
    return z.select("cust_no",
                    F.when(F.col("_t") == 1, "target").otherwise("control").alias("role"),
                    F.array(*[f"z{i}" for i in range(len(MATCH_FEATURES))]).alias("features"))


def _scaled_sql(scaled: bool) -> str:
    """Zero-filled vectors (standardised by target statistics when ``scaled``) with roles."""
    if scaled:
        stats = ", ".join(
            f"(SELECT mean FROM stats WHERE feature = '{f}') AS m_{f}, "
            f"(SELECT scale FROM stats WHERE feature = '{f}') AS s_{f}" for f in MATCH_FEATURES)
        zs = ", ".join(f"(f.{x} - p.m_{x}) / p.s_{x} AS {x}" for x in MATCH_FEATURES)
        src = f"filled f CROSS JOIN (SELECT {stats}) p"
    else:
        zs = ", ".join(f"CAST(f.{x} AS DOUBLE) AS {x}" for x in MATCH_FEATURES)
        src = "filled f"
    return f"""filled AS ({_FILLED_SQL}),
stats AS ({_STATS_SQL}),
z AS (SELECT f.cust_no,
        CASE WHEN f.cust_no IN (SELECT cust_no FROM target_cust) THEN 'target'
             ELSE 'control' END AS role, {zs}
      FROM {src})"""


STANDARDIZED_MATCH_FEATURES_SQL = (
    f"WITH {_scaled_sql(True)}\nSELECT cust_no, role, [" + ", ".join(MATCH_FEATURES)
    + "] AS features FROM z")


def _pairs_sql(scaled: bool) -> str:
    dist = " + ".join(f"(t.{f} - c.{f}) * (t.{f} - c.{f})" for f in MATCH_FEATURES)
    return f"""WITH {_scaled_sql(scaled)},
d AS (SELECT t.cust_no AS target_cust_no, c.cust_no AS control_cust_no, {dist} AS sq_distance
      FROM z t JOIN z c ON t.role = 'target' AND c.role = 'control')
SELECT target_cust_no, control_cust_no, sq_distance FROM (
  SELECT *, row_number() OVER (PARTITION BY target_cust_no
                               ORDER BY round_even(sq_distance, 9), control_cust_no) AS rn FROM d)
WHERE rn = 1"""


def matched_controls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each target's nearest control in the target-standardised feature space (exact)."""
    table, targets = _inputs(spark, base_dir)
    return Mt.matched_pairs(table, targets, MATCH_FEATURES, scaled=True)[0]


MATCHED_CONTROLS_SQL = _pairs_sql(True)


def nearest_controls_unscaled(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each target's nearest control by plain Euclidean distance on zero-filled features."""
    table, targets = _inputs(spark, base_dir)
    return Mt.matched_pairs(table, targets, MATCH_FEATURES, scaled=False)[0]


NEAREST_CONTROLS_UNSCALED_SQL = _pairs_sql(False)


def approx_nearest_controls(spark: SparkSession, base_dir: str) -> DataFrame:
    """A near control per target, at most 0.5 above the least squared distance and mostly the nearest.

    Parts of the control pool that could lower the distance by less than that are left out, which
    trims the search on large pools.
    """
    table, targets = _inputs(spark, base_dir)
    return Mt.matched_pairs(table, targets, MATCH_FEATURES, scaled=True, slack=0.5)[0]


def matched_pair_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feature: mean over matched targets, mean over their controls, standardised gap."""
    table, targets = _inputs(spark, base_dir)
    table = Scratch(spark, "matching").keep(table)
    pairs, scaling = Mt.matched_pairs(table, targets, MATCH_FEATURES, scaled=True)
    filled = Mt.zero_fill(table, MATCH_FEATURES).select("cust_no", *MATCH_FEATURES)
    t = filled.select(F.col("cust_no").alias("target_cust_no"),
                      *[F.col(f).alias(f"t_{f}") for f in MATCH_FEATURES])
    c = filled.select(F.col("cust_no").alias("control_cust_no"),
                      *[F.col(f).alias(f"c_{f}") for f in MATCH_FEATURES])
    joined = pairs.join(t, "target_cust_no").join(c, "control_cust_no")
    rows = [F.struct(F.lit(f).alias("feature"), F.avg(f"t_{f}").cast("double").alias("target_mean"),
                     F.avg(f"c_{f}").cast("double").alias("control_mean"))
            for f in MATCH_FEATURES]
    out = joined.agg(F.array(*rows).alias("r")).select(F.explode("r").alias("r")).select("r.*")
    scale = F.create_map(*[x for f, s in zip(scaling.features, scaling.scale)
                           for x in (F.lit(f), F.lit(s))])
    return out.withColumn("std_diff", (F.col("target_mean") - F.col("control_mean"))
                          / scale[F.col("feature")])


MATCHED_PAIR_BALANCE_SQL = (
    MATCHED_CONTROLS_SQL.replace("\nSELECT target_cust_no, control_cust_no, sq_distance FROM (",
                                 ",\npairs AS (SELECT target_cust_no, control_cust_no FROM (", 1)
    + "),\n" + ",\n".join(
        f"b_{f} AS (SELECT '{f}' AS feature, avg(t.{f}) AS target_mean, avg(c.{f}) AS control_mean "
        f"FROM pairs p JOIN filled t ON t.cust_no = p.target_cust_no "
        f"JOIN filled c ON c.cust_no = p.control_cust_no)" for f in MATCH_FEATURES)
    + "\n" + "\nUNION ALL\n".join(
        f"SELECT b.feature, b.target_mean, b.control_mean, "
        f"(b.target_mean - b.control_mean) / s.scale AS std_diff "
        f"FROM b_{f} b JOIN stats s ON s.feature = b.feature" for f in MATCH_FEATURES))


def training_cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    """The distinct matched controls with their unfilled features, label and match count."""
    table, targets = _inputs(spark, base_dir)
    table = Scratch(spark, "matching").keep(table)
    pairs = Mt.matched_pairs(table, targets, MATCH_FEATURES, scaled=True)[0]
    out = _training_cohort(table, pairs)
    return out.select(*TRAINING_COHORT_COLUMNS,
                      *[c for c in out.columns if c not in TRAINING_COHORT_COLUMNS])


TRAINING_COHORT_SQL = (
    MATCHED_CONTROLS_SQL.replace("\nSELECT target_cust_no, control_cust_no, sq_distance FROM (",
                                 ",\npairs AS (SELECT target_cust_no, control_cust_no FROM (", 1)
    + "),\nm AS (SELECT control_cust_no AS cust_no, count(*) AS matches FROM pairs GROUP BY 1)\n"
    + f"SELECT {', '.join(TRAINING_COHORT_COLUMNS)}, "
    + ", ".join(c for c in ["gender", "children_level", "tenure_years", "age", "edu_code",
                            "income_range_code", "cc_ever", "fx_ever", "ln_ever", "cc_years",
                            "fx_years", "ln_years", "wm_years", "invest_code", "bucket_0",
                            "bucket_1", "bucket_2"])
    + f" FROM ({WM_TRAINING_TABLE_SQL}) w JOIN m USING (cust_no)")
