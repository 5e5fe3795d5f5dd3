"""Stored outputs: restartable backfill, idempotent refresh, ingest counts, upsert merge."""

import os

from oracle import assert_same
from propensia.plans import storage, trades
from propensia.sources.extracts import SCHEMAS
from propensia.sources.tables import VersionedTable


def test_backfill_resumes_after_a_stop(spark, data_dir, tmp_path):
    out = str(tmp_path / "backfill")
    # A run that stopped after committing two cutoffs.
    storage.backfill_snapshots(spark, data_dir, out, cutoffs=(9447, 9477))
    assert sorted(n for n in os.listdir(out) if n.startswith("cutoff=")) == \
        ["cutoff=9447", "cutoff=9477"]
    full = storage.backfill_snapshots(spark, data_dir, out)
    assert_same(full, data_dir, trades.MULTI_CUTOFF_SNAPSHOTS_SQL)
    again = storage.backfill_snapshots(spark, data_dir, out)
    assert again.count() == full.count()


def test_refresh_is_idempotent(spark, data_dir, tmp_path):
    path = str(tmp_path / "recent")
    first = storage.refresh_recent_dates(spark, data_dir, path)
    assert_same(first, data_dir, storage.RECENT_DATES_REFRESH_SQL)
    v = VersionedTable(spark, path).version()
    second = storage.refresh_recent_dates(spark, data_dir, path)
    assert VersionedTable(spark, path).version() == v
    assert_same(second, data_dir, storage.RECENT_DATES_REFRESH_SQL)


def test_ingest_counts(spark, data_dir, tmp_path):
    out = storage.ingest(spark, data_dir, str(tmp_path / "ingest"))
    assert_same(out, data_dir, storage.RAW_EXTRACT_INGEST_SQL)


def test_merge_with_null_keys(spark, tmp_path):
    t = VersionedTable(spark, str(tmp_path / "t"))
    t.commit(spark.createDataFrame([(1, None, 5), (1, 2, 6)], "a int, b int, v int"))
    t.merge(spark.createDataFrame([(1, None, 7), (3, 3, 1)], "a int, b int, v int"), ["a", "b"],
            tag=0)
    t.merge(spark.createDataFrame([(1, None, 99)], "a int, b int, v int"), ["a", "b"], tag=0)
    assert sorted(t.read().collect(), key=str) == sorted(
        [(1, None, 7), (1, 2, 6), (3, 3, 1)], key=str)


def test_later_refresh_adds_days_and_repeats_change_nothing(spark, data_dir, tmp_path):
    path = str(tmp_path / "recent")
    early = storage.refresh_recent_dates(spark, data_dir, path, as_of=9480)
    late = storage.refresh_recent_dates(spark, data_dir, path, as_of=9537)
    assert early.where("wm_recent_dt > 9480").count() < late.where("wm_recent_dt > 9480").count()
    assert_same(late, data_dir, storage.RECENT_DATES_REFRESH_SQL)
    version = VersionedTable(spark, path).version()
    storage.refresh_recent_dates(spark, data_dir, path, as_of=9537)
    assert VersionedTable(spark, path).version() == version


def test_refresh_takes_over_a_changed_extract(spark, tmp_path):
    base, path = str(tmp_path / "extracts"), str(tmp_path / "recent")

    def extract(name, rows):
        spark.createDataFrame(rows, SCHEMAS[name]).write.mode("overwrite").parquet(f"{base}/{name}.parquet")

    for name in storage.LOG_TABLES.values():
        extract(name, [])
    extract("recent_dates", [("a", 9400, None, 0, None)])
    storage.refresh_recent_dates(spark, base, path)
    extract("recent_dates", [("a", 9300, 9410, 0, None), ("b", None, None, None, -1)])
    got = storage.refresh_recent_dates(spark, base, path)
    assert sorted(map(tuple, got.collect())) == [("a", 9400, 9410, 0, None), ("b", None, None, None, -1)]


def test_an_old_write_is_recognised_after_many_others(spark, tmp_path):
    t = VersionedTable(spark, str(tmp_path / "t"))
    for tag in (0, 1, 5000):
        t.merge(spark.createDataFrame([(1, tag)], "k int, v int"), ["k"], tag=tag)
    t.merge(spark.createDataFrame([(1, -1)], "k int, v int"), ["k"], tag=1)
    assert [tuple(r) for r in t.read().collect()] == [(1, 5000)]
