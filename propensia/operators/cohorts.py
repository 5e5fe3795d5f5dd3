"""Customer feature tables and the cohorts drawn from them.

A feature table joins four inputs that all carry the customer key: the
profile, the last-activity dates, a trade log and the target list.  Instead
of a chain of outer joins (one shuffle each) the inputs are projected to one
wide schema, stacked, and reduced by a single grouped aggregate on
``(key, cutoff)``.  Profile and recency columns have at most one distinct
value per key, so ``max`` recovers them; trade rows feed the window
aggregates.  At one cutoff the table therefore costs one shuffle, with map-side
partial aggregation absorbing customers that hold many rows.  For several
cutoffs trades are first summed by customer and day, and all rows are dealt
out by customer before they are copied to the cutoffs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensia.functions.scalars import any_flag
from propensia.operators.profile import (PRODUCTS, PROFILE_FEATURES, RECENCY_ANCHOR,
                                         TENURE_ANCHOR, profile_feature_columns,
                                         recency_feature_columns)
from propensia.operators.snapshots import (CUTOFF, MISSING_DAYS, TradeLog, Windows,
                                           daily_activity, deal_by_key, finish_features, summed_windows,
                                           window_aggregates, window_days)

RECENCY_FEATURES = [f"{p}_ever" for p in PRODUCTS] + [f"{p}_years" for p in PRODUCTS]
TRADE_FEATURES = ["risk_code", "invest_code", "txn_count", "active", "days_since_last",
                  "avg_interval", "bucket_0", "bucket_1", "bucket_2"]
FEATURES = PROFILE_FEATURES + RECENCY_FEATURES + TRADE_FEATURES + ["ever_active"]
# Features used to find look-alikes: all but tenure in years.
MATCH_FEATURES = [c for c in FEATURES if c != "tenure_years"]
# Features the model reads.
MODEL_FEATURES = list(FEATURES)


def feature_table(profile: DataFrame, recent: DataFrame, log: TradeLog, targets: DataFrame,
                  cutoffs: Sequence[int], population: str = "all",
                  tenure_anchor: int = TENURE_ANCHOR, recency_anchor: int = RECENCY_ANCHOR,
                  windows: Windows = Windows(), with_label: bool = True,
                  label_until: int | None = None, keep_cutoff: bool | None = None) -> DataFrame:
    """One row per customer and cutoff with profile, recency and trade features.

    ``population="all"``: every customer in any of the four inputs (trade
    rows on any day, null days included).  ``population="targets"``: only
    customers in ``targets``.  Profile columns stay null without a profile
    row; ever-flags default to 0 and years to 99 without a recency row;
    trade counts default to 0 and day gaps to 99 without lookback trades.
    """
    key = log.key
    cut = sorted(set(int(c) for c in cutoffs))
    if keep_cutoff is None:
        keep_cutoff = len(cut) > 1
    prof = profile.select(F.col(key), *profile_feature_columns(tenure_anchor))
    rec = recent.select(F.col(key), *recency_feature_columns(recency_anchor))
    rec = rec.withColumn("_has_recent", F.lit(1))
    tgt = targets.select(F.col(key), F.lit(1).alias("_is_target"))
    trades = log.with_df(log.df.select(*log.columns()))
    if population == "targets":
        # Others leave before anything is shuffled, and days that no window holds aren't read.
        ids = targets.select(key).distinct()
        trades = log.with_df(window_days(trades, cut, windows, with_label).df.join(ids, key, "left_semi"))
        prof, rec = (df.join(ids, key, "left_semi") for df in (prof, rec))
    several = len(cut) > 1
    stacked = ((daily_activity(trades) if several else trades.df).unionByName(prof, allowMissingColumns=True)
               .unionByName(rec, allowMissingColumns=True)
               .unionByName(tgt, allowMissingColumns=True))
    if several:
        stacked = deal_by_key(stacked, key, sum(df.count() for df in (log.df, profile, recent, targets)), cut)
    stacked = stacked.withColumn(CUTOFF, F.explode(F.array(*[F.lit(c) for c in cut])))
    t = F.col(CUTOFF)
    aggs = (summed_windows if several else window_aggregates)(log, t, windows, with_label)
    aggs += [F.max(c).alias(c) for c in PROFILE_FEATURES + RECENCY_FEATURES]
    aggs += [F.max("_has_recent").alias("_has_recent"), F.max("_is_target").alias("_is_target")]
    grouped = stacked.groupBy(key, CUTOFF).agg(*aggs)
    if population == "targets":
        grouped = grouped.where(F.col("_is_target") == 1)
    elif population != "all":
        raise ValueError("population is 'all' or 'targets'")
    keep = [key, CUTOFF, *PROFILE_FEATURES, *RECENCY_FEATURES]
    out = finish_features(grouped, log, t, windows, label_until, with_label, keep=keep)
    fills = {f"{p}_ever": 0 for p in PRODUCTS}
    fills.update({f"{p}_years": float(MISSING_DAYS) for p in PRODUCTS})
    out = out.fillna(fills)
    out = out.withColumn("ever_active", any_flag("wm_ever", "active"))
    cols = ([key] + ([CUTOFF] if keep_cutoff else []) + FEATURES
            + (["label"] if with_label else []))
    return out.select(*cols)


def split_by_targets(table: DataFrame, targets: DataFrame, key: str = "cust_no"):
    """(targets, controls): rows whose key is, or is not, in the target list.

    Written as semi and anti joins, which keep every row when the list holds
    a null, unlike ``NOT IN``.
    """
    ids = targets.select(key).where(F.col(key).isNotNull()).distinct()
    return (table.join(ids, key, "left_semi"), table.join(ids, key, "left_anti"))


def control_pool(table: DataFrame, targets: DataFrame, key: str = "cust_no") -> DataFrame:
    """Everyone in the training table who is not a target, with the label."""
    return split_by_targets(table, targets, key)[1].select(key, "label")


def holdout_cohort(table: DataFrame, targets: DataFrame, key: str = "cust_no") -> DataFrame:
    """The target customers at the training cutoff, features and label."""
    return split_by_targets(table, targets, key)[0]


def training_cohort(table: DataFrame, pairs: DataFrame, key: str = "cust_no") -> DataFrame:
    """Distinct matched controls with their unfilled features and label.

    ``matches`` counts the targets that chose the control.
    """
    chosen = (pairs.groupBy(F.col("control_cust_no").alias(key))
              .agg(F.count(F.lit(1)).alias("matches")))
    return table.join(chosen, key, "inner").select(key, "matches", *[c for c in table.columns
                                                                      if c != key])


def attach_predictions(template: DataFrame, scores: DataFrame, column: str = "wm_ind",
                       key: str = "cust_no") -> DataFrame:
    """Replace a template column by predictions joined on the key.

    Rows without a prediction get 0; other template columns keep their
    values and their order.
    """
    scored = scores.select(key, F.col(column).cast("int").alias("_pred"))
    joined = template.join(scored, key, "left")
    return joined.select(*[F.coalesce(F.col("_pred"), F.lit(0)).cast("int").alias(c)
                           if c == column else F.col(c) for c in template.columns])
