"""Approximate queries stay within their stated error against exact answers."""

from oracle import duckdb_frame
from propensia.plans import explore, matching


def test_approx_distinct_traders_daily(spark, data_dir):
    got = {r.txn_dt: r.customers_approx
           for r in explore.approx_distinct_traders_daily(spark, data_dir).collect()}
    want = duckdb_frame(data_dir, "SELECT txn_dt, count(DISTINCT cust_no) AS n FROM wm_txn "
                                  "WHERE txn_dt IS NOT NULL GROUP BY txn_dt")
    exact = dict(zip(want.txn_dt.tolist(), want.n.tolist()))
    assert set(got) == set(exact)
    for day, n in exact.items():
        if n <= 100:
            assert got[day] == n
        else:
            assert abs(got[day] - n) <= 0.05 * n


def test_approx_nearest_controls(spark, data_dir):
    """Every target has a control, nine in ten the nearest, and none is much farther than that."""
    got = {r[0]: r[2] for r in matching.approx_nearest_controls(spark, data_dir).collect()}
    exact = {r[0]: r[2] for r in matching.matched_controls(spark, data_dir).collect()}
    assert set(got) == set(exact)
    assert sum(got[k] <= exact[k] + 1e-6 for k in exact) >= 0.9 * len(exact)
    assert all(exact[k] - 1e-6 <= got[k] <= exact[k] + 0.5 + 1e-6 for k in exact)
