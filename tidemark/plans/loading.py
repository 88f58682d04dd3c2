"""Jobs that write stored tables: ingest, current values, cycles, staging files and panel refresh."""

from __future__ import annotations

import hashlib
import json
import logging
import time
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators import cycles as cy
from tidemark.operators import observations as ob
from tidemark.operators import timeseries as ts
from tidemark.plans.panels import aligned_panels, core_wide, panel_vintages
from tidemark.schemas import CORE_PANELS, DEFAULT_AS_OF, wide_schema
from tidemark.session import read_in_parts, stage_table, work_path
from tidemark.sources import csv as csvio
from tidemark.sources.panelstore import PanelStore
from tidemark.sources.stores import (CurrentStore, create_tables, dynamic_overwrite, overwrite_cycles, path_exists,
                                     read_stored, write_table)
from tidemark.sources.tables import read_table, table_path
from tidemark.streaming import observations as obs_stream

log = logging.getLogger(__name__)


# ---- observations ---------------------------------------------------------------------------

def ingest_observations_to(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write the cleaned observation table and the quarantine (with reasons); replaces an earlier run."""
    good, bad = ob.split_observations(read_table(spark, root, "observations"), read_table(spark, root, "fetch_batches"))
    write_table(bad, f"{out}/quarantine")
    write_table(good.dropDuplicates(ob.CLEAN_COLUMNS), f"{out}/observations")
    return spark.read.parquet(f"{out}/observations")


def ingest_observations(spark: SparkSession, root: str) -> DataFrame:
    return ingest_observations_to(spark, root, work_path(spark, "ingest"))


def consolidate_into(spark: SparkSession, clean: DataFrame, store_path: str) -> DataFrame:
    """Upsert clean rows into the current-observations store at ``store_path``; return the stored table."""
    store = CurrentStore(spark, store_path)
    store.upsert(clean)
    return store.current().select(*ob.CURRENT_COLUMNS)


def consolidate_observations(spark: SparkSession, root: str) -> DataFrame:
    """Ingest every landed row and upsert it into a new current-observations store."""
    clean = ingest_observations(spark, root)
    return consolidate_into(spark, clean, work_path(spark, "current"))


def keep_current(spark: SparkSession, landing: str, batches: DataFrame, out: str, glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> CurrentStore:
    """Consume the observation files in ``landing`` as a stream into the store under ``out``.

    Runs until every available file is processed; progress in
    ``out/_progress`` lets a later call resume without reapplying rows.
    """
    store = CurrentStore(spark, f"{out}/store")
    stream = obs_stream.observation_stream(spark, landing, glob, max_files_per_trigger)
    obs_stream.start_current_upkeep(stream, batches, store, f"{out}/quarantine", f"{out}/_progress").awaitTermination()
    return store


def stream_observations_to(spark: SparkSession, root: str, out: str, max_files_per_trigger: int | None = None) -> DataFrame:
    store = keep_current(spark, root, read_table(spark, root, "fetch_batches"), out, "observations*.parquet",
                         max_files_per_trigger)
    return store.current().select(*ob.CURRENT_COLUMNS)


def stream_observations(spark: SparkSession, root: str) -> DataFrame:
    return stream_observations_to(spark, root, work_path(spark, "stream-observations"))


# ---- cycles and staging files ---------------------------------------------------------------

def load_cycles_to(spark: SparkSession, root: str, path: str) -> DataFrame:
    return overwrite_cycles(cy.load_cycles(read_table(spark, root, "business_cycles")), path)


def load_cycles(spark: SparkSession, root: str) -> DataFrame:
    return load_cycles_to(spark, root, work_path(spark, "business_cycles"))


def create_tables_to(spark: SparkSession, root: str, warehouse: str) -> DataFrame:
    """Create the stored tables that are absent, load the business cycles, and describe what is stored by column."""
    load_cycles_to(spark, root, create_tables(spark, warehouse)["business_cycles"])
    create_tables(spark, warehouse)  # keeps the rows just stored
    described = []
    for name in [*CORE_PANELS, "business_cycles"]:
        stored = read_stored(spark, warehouse, name)
        columns = F.array(*(F.struct(F.lit(i).alias("position"), F.lit(c.name).alias("column_name"),
                                     F.lit(c.dataType.simpleString().upper()).alias("column_type"))
                            for i, c in enumerate(stored.schema, 1)))
        described.append(stored.agg(F.count("*").alias("rows")).select(F.inline(columns), "rows").select(
            F.lit(name).alias("table_name"), "position", "column_name", "column_type", "rows"))
    return reduce(DataFrame.unionAll, described)


def create_stored_tables(spark: SparkSession, root: str) -> DataFrame:
    return create_tables_to(spark, root, work_path(spark, "warehouse"))


def write_csv_to(spark: SparkSession, root: str, out: str, panel: str = "yield_curve_prices",
                 as_of: str = DEFAULT_AS_OF) -> DataFrame:
    csvio.write_csv(core_wide(spark, root, panel, as_of), out)
    return csvio.written_lines(spark, out)


def write_csv(spark: SparkSession, root: str) -> DataFrame:
    return write_csv_to(spark, root, work_path(spark, "staging-csv"))


def load_csv(spark: SparkSession, root: str, panel: str = "yield_curve_prices", as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Stage the panel as CSV, then bulk-load it back into a typed table bound by name."""
    folder = work_path(spark, "staging-csv")
    csvio.write_csv(core_wide(spark, root, panel, as_of), folder)
    file_columns = ["date"] + [t.lower() for t in CORE_PANELS[panel]]
    loaded = csvio.load_csv(spark, folder, file_columns, wide_schema(panel))
    target = work_path(spark, panel)
    loaded.write.mode("errorifexists").parquet(target)
    return spark.read.schema(wide_schema(panel)).parquet(target)


# ---- panel refresh --------------------------------------------------------------------------

NO_ROWS = "no current observations in range"
STATUS_SCHEMA = T.StructType([
    T.StructField("panel", T.StringType()), T.StructField("rows", T.LongType()),
    T.StructField("error", T.StringType()), T.StructField("as_of", T.StringType()),
    T.StructField("inputs", T.StringType()), T.StructField("written_at", T.DoubleType()),
])


def input_fingerprint(spark: SparkSession, root: str, names=("observations", "fetch_batches", "series_catalog",
                                                               "business_cycles")) -> str:
    """A digest of the input files' paths, sizes and modification times (file metadata only)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for name in names:
        p = jvm.org.apache.hadoop.fs.Path(table_path(root, name))
        fs = p.getFileSystem(conf)
        for st in fs.listStatus(p):
            parts.append((str(st.getPath()), st.getLen(), st.getModificationTime()))
    return hashlib.sha256(json.dumps(sorted(parts)).encode()).hexdigest()[:16]


def refresh_panels_to(spark: SparkSession, root: str, warehouse: str, as_of: str = DEFAULT_AS_OF,
                      panels: Iterable[str] | None = None) -> DataFrame:
    """Rebuild panels' daily tables from current observations and report one status row per panel.

    All pending panels are prepared in one job and written to the long daily
    table partitioned by panel, replacing only those panels' partitions.  If
    that job fails, panels are retried one at a time so a failing panel stops
    no other.  Core panels are also written in wide form.  A status ledger
    records (panel, as_of, input digest); a rerun skips panels already
    written for the same as_of and inputs.
    """
    paths = create_tables(spark, warehouse)
    load_cycles_to(spark, root, paths["business_cycles"])
    catalog = read_table(spark, root, "series_catalog")
    if panels is None:
        panels = [r[0] for r in catalog.where(F.col("panel").isNotNull()).select("panel").distinct()
                  .orderBy("panel").collect()]
    panels = list(dict.fromkeys(panels))
    inputs = input_fingerprint(spark, root)
    ledger_path = f"{warehouse.rstrip('/')}/refresh_status"
    done: dict[str, tuple] = {}
    if path_exists(spark, ledger_path):
        # Only a panel's latest entry tells what its table holds now.
        latest = spark.read.schema(STATUS_SCHEMA).parquet(ledger_path).groupBy("panel").agg(
            F.max_by(F.struct("rows", "error", "as_of", "inputs"), STATUS_SCHEMA.names[-1]).alias("last")).select("panel", "last.*")
        for r in latest.where((F.col("as_of") == as_of) & (F.col("inputs") == inputs) & F.col("error").isNull()).collect():
            done[r["panel"]] = (r["rows"], None)
    pending = [p for p in panels if p not in done]
    results: dict[str, tuple] = dict(done)

    def record(written: dict[str, tuple]) -> None:
        """Enter panels in the ledger as soon as they are written, so that a rerun after a stop skips them."""
        results.update(written)
        # A panel without rows in range leaves its table alone, and so its last entry too.
        rows = [(p, int(n), error, as_of, inputs, time.time()) for p, (n, error) in written.items() if error is None]
        if rows:
            spark.createDataFrame(rows, STATUS_SCHEMA).write.mode("append").parquet(ledger_path)

    if pending:
        try:
            _write_panels(spark, root, paths, pending, as_of, record)
        except Exception:
            for p in [p for p in pending if p not in results]:
                try:
                    _write_panels(spark, root, paths, [p], as_of, record)
                except Exception as exc:
                    results[p] = (0, f"{type(exc).__name__}: {exc}")
    status = [(p, int(results[p][0]), results[p][1]) for p in panels]
    return spark.createDataFrame(status, "panel string, rows bigint, error string")


def _write_panels(spark: SparkSession, root: str, paths: dict, panels: list[str], as_of: str,
                  record: Callable[[dict], None]) -> None:
    """Write the panels' tables; ``record`` gets each panel as soon as all of its tables are written."""
    daily = stage_table(ts.prepare_panel(aligned_panels(spark, root, as_of, panels)), "daily-panels")
    with dynamic_overwrite(spark):
        daily.write.mode("overwrite").partitionBy("panel").parquet(paths["daily_panels"])
    # The stored table may hold partitions of earlier runs, so the rows of this run are counted.
    counts = {r["panel"]: r["n"] for r in daily.groupBy("panel").agg(F.count(F.lit(1)).alias("n")).collect()}
    record({p: (int(counts.get(p, 0)), None if p in counts else NO_ROWS) for p in panels
            if p not in CORE_PANELS or p not in counts})
    for p in [p for p in panels if p in CORE_PANELS and p in counts]:
        ts.wide_panel(daily.where(F.col("panel") == p), p).write.mode("overwrite").parquet(paths[p])
        record({p: (int(counts[p]), None)})


def refresh_panels(spark: SparkSession, root: str) -> DataFrame:
    return refresh_panels_to(spark, root, work_path(spark, "warehouse"))


def refresh_changed_panels(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, cutoff: str = "2026-06-01",
                           path: str | None = None) -> DataFrame:
    """Store the daily panels of all rows loaded before ``cutoff``, then bring them up to date with those loaded since.

    Returns the stored days; ``changed`` tells whether the later rows changed anything in the panel.
    """
    store = PanelStore(spark, path or work_path(spark, "panels"))
    landed = panel_vintages(spark, root, as_of)
    with read_in_parts(spark, read_table(spark, root, "observations").count(), ts.ROWS_PER_TASK):
        store.refresh(landed.where(F.col("loaded_at") < F.lit(cutoff).cast("timestamp")))
        changed, errors = store.refresh(landed.where(F.col("loaded_at") >= F.lit(cutoff).cast("timestamp")))
    for panel, error in errors.items():
        log.warning("%s keeps its old days: %s", panel, error)
    return store.daily().withColumn("changed", F.col("panel").isin(changed))
