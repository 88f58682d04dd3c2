"""Spark session settings and the shared folder for stored tables.

Every stored table, checkpoint and streaming progress folder lives under the
folder that the cluster names in ``spark.checkpoint.dir``.  That folder is
shared storage on a cluster, so a job that loses executors can still read what
an earlier stage wrote there.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Session settings the library relies on: UTC everywhere, adaptive execution
# for runtime re-planning (partition coalescing, skew splitting, broadcast
# conversion by measured size) and Arrow for the pandas hand-off.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None, app_name: str = "tidemark",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings.

    Master and partition count are those of the cluster or of ``spark-submit`` unless given here.
    """
    builder = SparkSession.builder.appName(app_name)
    own = {"spark.master": master, "spark.sql.shuffle.partitions": shuffle_partitions}
    own = {key: str(value) for key, value in own.items() if value is not None}
    for key, value in {**DEFAULT_CONF, **own, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    for key, value in DEFAULT_CONF.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, setting a fresh local one only when none is configured.

    A cluster names its shared folder in ``spark.checkpoint.dir``; that setting
    always wins.  Only a local session without the setting (as in tests) gets a
    new temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-ckpt-"))
    return sc.getCheckpointDir()


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder for one run's tables."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/tidemark/{name}-{uuid.uuid4().hex[:12]}"


def stage_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage as ``checkpoint()`` does, so a lost executor re-reads
    the files instead of recomputing the plan, but the plan runs once: a
    reliable RDD checkpoint runs its job a second time to write its files
    unless the data are cached first.  The staged table also gets column
    pruning and filter pushdown when it is read.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    for staged in _TEMPORARY[-1:]:
        staged.append(path)
    df.write.parquet(path)
    return spark.read.parquet(path)


def spread_rows(df: DataFrame, rows: int, per_task: int, *keys: str) -> DataFrame:
    """Deal ``df`` by its keys to so many tasks that each gets about ``per_task`` of the ``rows`` that it stands for.

    Adaptive execution merges small partitions by their compressed bytes, which says little where a row grows into many
    or where rows compress well.  It leaves a given number of partitions alone.
    """
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // per_task)), *keys)


@contextmanager
def read_in_parts(spark: SparkSession, rows: int, per_task: int) -> Iterator[None]:
    """Within the block, tables of so many ``rows`` are read by tasks of about ``per_task`` rows.

    A task otherwise gets as many bytes of files as Spark allows.  Well compressed, these hold many millions of rows, all
    of which an aggregate that sorts keeps in memory.  Only jobs that run within the block are affected.
    """
    setting = "spark.sql.files.minPartitionNum"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, str(max(spark.sparkContext.defaultParallelism, int(before or 1), -(-rows // per_task))))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)


_TEMPORARY: list[list[str]] = []  # the folders that each open block of temporary_tables has staged


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Remove all tables staged within the block at its end.

    Whatever is read from them later must have been written by then, with ``keep_table`` for instance.  Only folders
    that ``stage_table`` made within the block go.
    """
    _TEMPORARY.append([])
    try:
        yield
    finally:
        for path in _TEMPORARY.pop():
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def keep_table(df: DataFrame, name: str) -> DataFrame:
    """Like ``stage_table``, but the table outlives the block of ``temporary_tables`` that it is made in."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per application.

    Grouped pandas steps run inside executors; on a cluster their Python
    processes do not see the driver's source tree, so the package is zipped
    and added with ``addPyFile``, which Spark distributes to every executor.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    import os
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="tidemark-code-"), "tidemark.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(target)
    _SHIPPED.add(app)
