"""Stored tables with atomic commits on any Hadoop-compatible filesystem.

A keyed table is kept as numbered Parquet versions under one folder plus a
small pointer file naming the current version.  A writer produces a
complete new version, then replaces the pointer; readers only follow the
pointer, so they never see a half-written table.  A version may carry a tag, a
number that rises from write to write (such as a stream's batch id), so a replayed
write is recognised and skipped, however old it is.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensia.session import list_names, read_text, write_text

POINTER = "_current.json"


def folder_key(*parts: str) -> str:
    """A short stable name for a folder derived from its inputs."""
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _pointer(self) -> dict | None:
        text = read_text(self.spark, f"{self.path}/{POINTER}")
        return json.loads(text) if text else None

    def exists(self) -> bool:
        return self._pointer() is not None

    def version(self) -> int:
        p = self._pointer()
        return p["version"] if p else -1

    def applied(self, tag: int) -> bool:
        """Whether the write with this tag, or a later one, is in the table."""
        p = self._pointer()
        return p is not None and tag <= p["tag"]

    def read(self) -> DataFrame:
        p = self._pointer()
        if p is None:
            raise FileNotFoundError(self.path)
        return self.spark.read.parquet(f"{self.path}/v{p['version']:06d}")

    def commit(self, df: DataFrame, tag: int | None = None) -> int:
        """Write ``df`` as the next version and point readers at it."""
        p = self._pointer() or {"version": -1, "tag": -1}
        v = p["version"] + 1
        df.write.mode("overwrite").parquet(f"{self.path}/v{v:06d}")
        write_text(self.spark, f"{self.path}/{POINTER}", json.dumps(
            {"version": v, "tag": p["tag"] if tag is None else tag}))
        return v

    def merge(self, changes: DataFrame, key: list[str], tag: int | None = None) -> int:
        """Upsert by key: changed rows replace stored ones, new keys are added.

        Keys compare null-safely, so a null key value is a key like any other.

        A tag already committed is skipped, so replaying a batch is harmless.
        """
        if tag is not None and self.applied(tag):
            return self.version()
        if not self.exists():
            return self.commit(changes, tag)
        current = self.read()
        keys = changes.select(*[F.col(k).alias(f"_k_{k}") for k in key])
        cond = [current[k].eqNullSafe(keys[f"_k_{k}"]) for k in key]
        kept = current.join(keys, cond, "left_anti")
        merged = kept.unionByName(changes.select(*current.columns))
        return self.commit(merged, tag)


def committed_parts(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of a partition column whose folders have been moved into place."""
    prefix = f"{column}="
    return [n[len(prefix):] for n in list_names(spark, path) if n.startswith(prefix)]


def move_into_place(spark: SparkSession, src: str, dst: str) -> None:
    """Rename a finished folder to its final name; the rename is the commit."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    s, d = jvm.org.apache.hadoop.fs.Path(src), jvm.org.apache.hadoop.fs.Path(dst)
    fs = s.getFileSystem(conf)
    if not fs.rename(s, d):
        raise IOError(f"could not move {src} to {dst}")


def as_json_row(df: DataFrame) -> F.Column:
    return F.to_json(F.struct(*[F.col(c) for c in df.columns]))
