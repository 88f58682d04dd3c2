"""Stored Parquet tables: creation, overwrite, keyed appends and the current-values upsert.

Parquet has no transactions or keys, so each write here is shaped to be safe
to retry: overwrites replace whole tables or whole partitions, keyed appends
check keys before writing, and the current-values upsert only appends, is
idempotent and does not depend on the order in which batches arrive.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.observations import current_from_vintages, vintages
from tidemark.schemas import BUSINESS_CYCLES, CORE_PANELS, PANEL_LONG, wide_schema
from tidemark.session import stage_table


ROWS_PER_FILE = 1_000_000  # of vintages, at most about so many


class KeyViolation(ValueError):
    """A batch has NULL or repeated keys, or keys that already exist in the target."""


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


# Stored tables and their schemas: the long daily panel, the three wide core
# panels, and the business cycles.
def stored_schemas() -> dict[str, T.StructType]:
    tables = {name: wide_schema(name) for name in CORE_PANELS}
    tables["business_cycles"] = BUSINESS_CYCLES
    tables["daily_panels"] = PANEL_LONG
    return tables


def create_tables(spark: SparkSession, warehouse: str) -> dict[str, str]:
    """Create every stored table that is absent, as an empty typed Parquet table; keep existing rows.

    Returns table name -> path.
    """
    paths = {}
    for name, schema in stored_schemas().items():
        path = f"{warehouse.rstrip('/')}/{name}"
        if not path_exists(spark, path):
            empty = spark.createDataFrame([], schema)
            write_table(empty, path, "overwrite", ["panel"] if name == "daily_panels" else None)
        paths[name] = path
    return paths


def read_stored(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """Read a stored table with its schema, so that one without rows can be read too."""
    return spark.read.schema(stored_schemas()[name]).parquet(f"{warehouse.rstrip('/')}/{name}")


def overwrite_cycles(cycles: DataFrame, path: str) -> DataFrame:
    """Replace the stored cycles table (never append); returns the stored rows."""
    spark = cycles.sparkSession
    cycles.select(*BUSINESS_CYCLES.names).write.mode("overwrite").parquet(path)
    return spark.read.schema(BUSINESS_CYCLES).parquet(path)


def append_keyed(batch: DataFrame, path: str, key: list[str] | str, on_conflict: str = "error") -> int:
    """Append ``batch`` to the table at ``path`` under a primary key; return the rows appended.

    A batch with a NULL or repeated key is rejected whole.  ``error`` writes
    nothing if any key already exists; ``skip`` appends only new keys.  The
    rows to append are staged and counted before the write, because the
    anti join evaluated after the append would be empty.  A single writer is
    assumed.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if on_conflict not in ("error", "skip"):
        raise ValueError("on_conflict must be 'error' or 'skip'")
    spark = batch.sparkSession
    checks = batch.agg(
        F.count_if(reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])).alias("null_keys"),
        (F.count(F.lit(1)) - F.count_distinct(*keys)).alias("repeats")).first()
    if checks["null_keys"] or checks["repeats"]:
        raise KeyViolation(f"batch rejected: {checks['null_keys']} NULL keys, {checks['repeats']} repeated keys")
    if not path_exists(spark, path):
        rows = stage_table(batch, "keyed-batch")
        n = rows.count()
        rows.write.mode("append").parquet(path)
        return n
    target = spark.read.parquet(path)
    if on_conflict == "error":
        clash = batch.join(target.select(*keys), keys, "left_semi").limit(1).count()
        if clash:
            raise KeyViolation("batch rejected: keys already exist in the target")
        new_rows = batch
    else:
        new_rows = batch.join(target.select(*keys), keys, "left_anti")
    new_rows = stage_table(new_rows.select(*target.columns), "keyed-new-rows")
    n = new_rows.count()
    if n:
        new_rows.write.mode("append").parquet(path)
    return n


class CurrentStore:
    """Current value per (series_id, obs_date), kept up to date by appends alone.

    Two tables live under ``path``, both partitioned by the year of the date:
    ``vintages`` holds what each batch delivered for a key, and ``current``
    gets a new row for every key that an upsert touches.  No stored file is
    rewritten or removed, so a stop at any moment loses nothing.  A key's
    vintages only grow in number and its winner only moves up, so its greatest
    row is its latest.  Applying a batch twice, or batches in any order, gives
    the same values; an upsert that stopped half-way is mended by repeating it.
    """

    VINTAGES = ("series_id string, obs_date date, batch_id long, requested_at timestamp, loaded_at timestamp, "
                "value double")
    CURRENT = ("series_id string, obs_date date, n_vintages long, requested_at timestamp, batch_id long, "
               "loaded_at timestamp, value double")
    KEY = ["series_id", "obs_date"]

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _read(self, table: str, schema: str) -> DataFrame:
        path = f"{self.path}/{table}"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], f"{schema}, year int")
        return self.spark.read.schema(f"{schema}, year int").parquet(path)

    def vintage_rows(self) -> DataFrame:
        """What each upsert found to be the best row of a (series_id, obs_date, batch_id), as it was stored."""
        return self._read("vintages", self.VINTAGES).drop("year")

    def vintages(self) -> DataFrame:
        """The best row of every (series_id, obs_date, batch_id) seen so far."""
        return vintages(self.vintage_rows())

    def current(self) -> DataFrame:
        state = F.struct("n_vintages", "requested_at", "batch_id", "loaded_at", "value")
        return self._read("current", self.CURRENT).groupBy(*self.KEY).agg(F.max(state).alias("w")).select(*self.KEY, "w.*")

    def upsert(self, clean: DataFrame) -> None:
        """Apply clean observation rows (batch_id, series_id, obs_date, value, loaded_at, requested_at).

        Only stored vintages of the years that the rows fall in are read.
        """
        # Dealt by ranges of dates once, the rows need no further shuffle for vintages, winners and files by year.
        incoming = vintages(clean.repartitionByRange("obs_date", "series_id")).persist()
        try:
            sizes = {r["year"]: r["count"] for r in incoming.groupBy(F.year("obs_date").alias("year")).count().collect()}
            if not sizes:
                return
            files = -(-sum(sizes.values()) // ROWS_PER_FILE)
            stored = self._read("vintages", self.VINTAGES).where(F.col("year").isin(list(sizes)))
            first = stored.isEmpty()
            self._append(incoming.coalesce(files), "vintages")  # first, so that any later upsert of these keys counts them
            if first:
                self._append(current_from_vintages(incoming).coalesce(files), "current")
                return
            known = stored.join(incoming.select(*self.KEY), self.KEY, "left_semi").select(*incoming.columns)
            # Dealt like the rows of the join, the incoming ones meet them without another shuffle.
            winners = current_from_vintages(vintages(known.unionByName(incoming.repartition(*self.KEY))))
            self._append(winners.withColumn("year", F.year("obs_date")).hint("rebalance", "year"), "current")
        finally:
            incoming.unpersist()

    def _append(self, rows: DataFrame, table: str) -> None:
        rows.withColumn("year", F.year("obs_date")).write.mode("append").partitionBy("year").parquet(f"{self.path}/{table}")


class dynamic_overwrite:
    """Overwrite only the partitions present in the written data."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def __enter__(self):
        self.before = self.spark.conf.get("spark.sql.sources.partitionOverwriteMode")
        self.spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")

    def __exit__(self, *exc):
        self.spark.conf.set("spark.sql.sources.partitionOverwriteMode", self.before)
        return False
