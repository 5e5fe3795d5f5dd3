"""Cumulative gaps and areas under the curve on hand-worked values and against plain counting."""

import random

import pytest
from pyspark.sql import functions as F

from propensia.operators.distributions import areas_under_curve, cumulative_gaps, with_totals_below


def test_totals_below_run_over_all_parts(spark):
    rng = random.Random(3)
    rows = [(g, float(v), rng.randint(0, 9)) for g in "ab" for v in range(500)]
    df = spark.createDataFrame(rows, "g string, v double, n int").repartition(7)
    for g, v, n, below in with_totals_below(df, "g", "v", ["n"]).select("g", "v", "n", "n_below").collect():
        assert below == sum(m for h, w, m in rows if h == g and w < v)


def test_gaps_by_hand(spark):
    first = spark.createDataFrame([(1.0, 0, None), (2.0, 1, None), (2.0, 1, None), (None, 1, None)], "a double, b int, c int")
    second = spark.createDataFrame([(2.0, 0, 1), (3.0, 1, 2)], "a double, b int, c int")
    got = {r["feature"]: (r["first_null_share"], r["second_null_share"], r["ks"]) for r in cumulative_gaps(first, second, ["a", "b", "c"]).collect()}
    # Up to 1: 1/3 against 0; up to 2: 1 against 1/2.
    assert got == {"a": (0.25, 0.0, 0.5), "b": (0.0, 0.0, 0.25), "c": (1.0, 0.0, None)}
    same = cumulative_gaps(first, first, ["a", "b"]).agg(F.max("ks")).first()[0]
    assert same == 0.0


def test_area_counts_ties_half(spark):
    rows = [("x", 0.9, 1), ("x", 0.5, 1), ("x", 0.5, 0), ("x", 0.1, 0), ("y", 0.5, 1), ("y", 0.5, 0), ("z", 0.3, 1)]
    got = dict(map(tuple, areas_under_curve(spark.createDataFrame(rows, "g string, p_buy double, label int"), "g").collect()))
    # Of the four pairs of x three are won and one is a tie.
    assert got == {"x": pytest.approx(3.5 / 4), "y": 0.5, "z": None}
