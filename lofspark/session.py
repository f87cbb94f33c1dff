"""Session-level helpers: scratch locations, sized broadcasts and recommended settings."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings a cohort-scale run wants. Adaptive execution coalesces small
# shuffles and splits skewed join partitions at run time; ANSI mode makes
# malformed integers fail loudly instead of silently becoming null.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.enableVectorizedReader": "true",
}

# Upper bound on rows a broadcast side may have. Shard lists, field lists and
# gene lists stay far below it; anything larger takes a shuffle join instead.
DEFAULT_BROADCAST_ROWS = 2_000_000


def apply_recommended_conf(spark: SparkSession) -> None:
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints.

    On a cluster this must be set (``spark.checkpoint.dir`` or
    ``SparkContext.setCheckpointDir``). Only a local-mode session without one
    gets a fresh private folder, as in tests.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    conf_dir = sc.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lofspark-ckpt-"))
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one job's outputs."""
    return f"{checkpoint_root(spark)}/lofspark-runs/{name}-{uuid.uuid4().hex[:12]}"


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it has at most ``max_rows`` rows.

    The check runs a bounded count (``limit(max_rows + 1)``), so it stops early
    on a large side, which then joins by shuffle.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


@contextmanager
def unsorted_partitions(spark: SparkSession, open_files: int = 32) -> Iterator[None]:
    """Partitioned writes keep up to ``open_files`` files open per task instead of sorting its rows by partition first.

    For tables with few partitions and many rows to a task. A task that meets more
    partitions sorts the rest. The session's own setting is restored afterwards.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, open_files)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def hadoop_fs(spark: SparkSession, path: str):
    """Hadoop FileSystem and Path objects for ``path`` (local or shared storage)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create (or replace) one small text file, such as a success marker."""
    fs, jpath = hadoop_fs(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    fs, jpath = hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(jpath)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
