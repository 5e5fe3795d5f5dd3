"""Look-alike matching: standardisation and exact nearest-neighbour search.

Each target customer is paired with the control (non-target) customer at
the least Euclidean distance in a standardised feature space, with
replacement.  Ties in the squared distance rounded to 9 places go to the
lowest control key.

The search itself is :mod:`propensia.operators.neighbours`.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensia.operators.neighbours import nearest_neighbours
from propensia.session import Scratch


@dataclass(frozen=True)
class Scaling:
    """Per-feature centre and scale: z = (x - mean) / scale."""

    features: tuple[str, ...]
    mean: tuple[float, ...]
    scale: tuple[float, ...]

    @staticmethod
    def identity(features: Sequence[str]) -> "Scaling":
        n = len(features)
        return Scaling(tuple(features), (0.0,) * n, (1.0,) * n)

    def as_frame(self, spark) -> DataFrame:
        return spark.createDataFrame(list(zip(self.features, self.mean, self.scale)),
                                     "feature string, mean double, scale double")


def zero_fill(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Every null feature set to 0, as used for matching only."""
    return df.fillna(0, subset=list(features)).fillna(0.0, subset=list(features))


def fit_scaling(fit_on: DataFrame, features: Sequence[str]) -> Scaling:
    """Mean and population deviation of each feature; a zero deviation gives 1.

    One aggregate; only the fixed-size statistics reach the driver.
    """
    aggs = []
    for i, f in enumerate(features):
        x = F.col(f).cast("double")
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
    row = fit_on.agg(*aggs).first()
    means, scales = [], []
    for i in range(len(features)):
        m, s = row[f"m{i}"], row[f"s{i}"]
        means.append(float(m) if m is not None else 0.0)
        scales.append(float(s) if s not in (None, 0.0) and not math.isnan(s) else 1.0)
    return Scaling(tuple(features), tuple(means), tuple(scales))


def scaling_stats(fit_on: DataFrame, features: Sequence[str]) -> DataFrame:
    """The fitted statistics as a table (feature, mean, scale), computed distributed."""
    aggs = []
    for i, f in enumerate(features):
        x = F.col(f).cast("double")
        sd = F.stddev_pop(x)
        aggs.append(F.struct(F.lit(f).alias("feature"), F.avg(x).alias("mean"),
                             F.when((sd.isNull()) | (sd == 0), F.lit(1.0)).otherwise(sd)
                             .alias("scale")))
    return fit_on.agg(F.array(*aggs).alias("s")).select(F.explode("s").alias("s")).select("s.*")


def standardize(df: DataFrame, scaling: Scaling, keep: Sequence[str] = (),
                prefix: str = "z") -> DataFrame:
    """Columns ``z0..zN`` holding (x - mean) / scale, plus ``keep``."""
    cols = [F.col(c) for c in keep]
    for i, (f, m, s) in enumerate(zip(scaling.features, scaling.mean, scaling.scale)):
        cols.append(((F.col(f).cast("double") - F.lit(m)) / F.lit(s)).alias(f"{prefix}{i}"))
    return df.select(*cols)


def matched_pairs(table: DataFrame, targets: DataFrame, features: Sequence[str],
                  scaled: bool | Scaling = True, key: str = "cust_no", slack: float = 0.0):
    """Each target's nearest control: (target_cust_no, control_cust_no, sq_distance).

    ``scaled`` is True (fit on the targets), False (raw features) or a
    fitted :class:`Scaling`.  Returns the pairs and the scaling used.
    """
    # Read by the scaling fit and both sides of the search, which thus find their rows without another join.
    ids = targets.select(key).where(F.col(key).isNotNull()).distinct().withColumn("_is_target", F.lit(True))
    rows = zero_fill(table.select(key, *features), features).join(ids, key, "left")
    filled = Scratch(table.sparkSession, "matching").keep(rows)
    t_rows, c_rows = filled.where("_is_target"), filled.where("_is_target IS NULL")
    if scaled is True:
        scaling = fit_scaling(t_rows, features)
    elif scaled is False:
        scaling = Scaling.identity(features)
    else:
        scaling = scaled
    tz = standardize(t_rows, scaling, keep=[key]).withColumnRenamed(key, "target_cust_no")
    cz = standardize(c_rows, scaling, keep=[key], prefix="c").withColumnRenamed(key, "control_cust_no")
    return nearest_neighbours(tz, cz, len(features), slack=slack), scaling
