"""Row-level customer features from the profile and last-activity tables.

Both are map-only projections: no shuffle unless a caller asks for
de-duplication of repeated profile rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensia.functions import scalars as S

TENURE_ANCHOR = 9537
RECENCY_ANCHOR = 9448
PRODUCTS = ("cc", "fx", "ln", "wm")
PROFILE_FEATURES = ["gender", "children_level", "tenure_years", "tenure_level", "age",
                    "edu_code", "income_range_code"]
# Raw profile columns that are carried unchanged as features.
PASS_THROUGH = ["age", "edu_code", "income_range_code"]


def profile_feature_columns(tenure_anchor: int = TENURE_ANCHOR):
    """Expressions deriving the profile features from one raw profile row."""
    years = S.tenure_years("cust_start_dt", tenure_anchor)
    return [
        S.gender_code("gender_code").alias("gender"),
        S.cap_count("children_cnt").cast("int").alias("children_level"),
        years.alias("tenure_years"),
        S.tenure_level(years).cast("int").alias("tenure_level"),
        *[F.col(c) for c in PASS_THROUGH],
    ]


def profile_features(profile: DataFrame, tenure_anchor: int = TENURE_ANCHOR,
                     key: str = "cust_no", distinct: bool = True) -> DataFrame:
    """Capped children, tenure in years and levels, numeric gender.

    Raw children count, opening day and months worked are dropped.  With
    ``distinct`` repeated profile rows of a customer (exact copies) count once.
    """
    out = profile.select(F.col(key), *profile_feature_columns(tenure_anchor))
    return out.dropDuplicates([key]) if distinct else out


def recency_day_columns(products: Sequence[str] = PRODUCTS) -> list[str]:
    return [f"{p}_recent_dt" for p in products]


def recency_feature_columns(anchor: int = RECENCY_ANCHOR, products: Sequence[str] = PRODUCTS):
    """Ever-flags then years-before-anchor, one of each per product."""
    return ([S.ever_flag(f"{p}_recent_dt").alias(f"{p}_ever") for p in products]
            + [S.recency_years(f"{p}_recent_dt", anchor).alias(f"{p}_years") for p in products])


def recency_features(recent: DataFrame, anchor: int = RECENCY_ANCHOR, key: str = "cust_no",
                     products: Sequence[str] = PRODUCTS) -> DataFrame:
    """Per product: 1 if the last day is positive, and years before the anchor."""
    return recent.select(F.col(key), *recency_feature_columns(anchor, products))
