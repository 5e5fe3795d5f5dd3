"""Session construction and shared storage locations."""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", app: str = "propensia",
                  shuffle_partitions: int = 8, **extra: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    Adaptive execution stays on so shuffles are coalesced and skewed joins
    split at run time; the UI stays off.
    """
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in extra.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def storage_root(spark: SparkSession) -> str:
    """Shared folder for tables, models and stream checkpoints.

    Taken from ``spark.checkpoint.dir``, so every call and every session with
    the same setting finds the same folder.  A session on one machine without
    the setting gets a folder of its own, which is then the session's setting;
    a cluster session without it is an error, because a machine-local folder
    would not survive a lost executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        root = tempfile.mkdtemp(prefix="propensia-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str, *parts: str) -> str:
    """A folder for one job under the storage root; stable for equal parts."""
    return "/".join([storage_root(spark), "propensia", job, *parts])


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for a single run of a job."""
    return job_folder(spark, job, uuid.uuid4().hex)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through Hadoop so any shared filesystem works."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file atomically: write a sibling, then rename it over the old one.

    The rename replaces the target in one step, so a stop at any point leaves
    either the old text or the new one, never none.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    target = jvm.org.apache.hadoop.fs.Path(path)
    tmp = jvm.org.apache.hadoop.fs.Path(path + ".tmp-" + uuid.uuid4().hex)
    out = target.getFileSystem(conf).create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), conf)
    overwrite = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    overwrite[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    context.rename(tmp, target, overwrite)


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small file written by :func:`write_text`; None if absent."""
    if not path_exists(spark, path):
        return None
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    stream = p.getFileSystem(conf).open(p)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under a folder; empty if absent."""
    if not path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return sorted(s.getPath().getName() for s in p.getFileSystem(conf).listStatus(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def inputs_state(spark: SparkSession, *paths: str) -> str:
    """Names, sizes and times of the given files and of all files under the given folders, hashed.

    Name only the tables that a job reads, so that other tables don't make it start anew.
    """
    found = []
    for path in paths:
        p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        files = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(p, True)
        while files.hasNext():
            f = files.next()
            found.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(found)).encode()).hexdigest()


class Scratch:
    """Intermediate tables of one run, written to a fresh folder under the storage root.

    A written table cuts the lineage: executors lost later cost a reread, not
    a recomputation.
    """

    opened: ClassVar[list[Scratch]] = []        # of this process, and not cleared yet

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = run_folder(spark, job)
        self._count = 0
        self.opened.append(self)

    def keep(self, df: DataFrame) -> DataFrame:
        """Write a table and return a read of it."""
        self._count += 1
        path = f"{self.folder}/{self._count:04d}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def clear(self) -> None:
        """Remove the tables of this run; nothing may read them any more."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.folder)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        self.opened.remove(self)
