"""Daily panels that are kept up to date by what new observations change.

The store only appends.  Each refresh writes a new version of the days it recomputed and enters it last, panel by panel;
what an interrupted refresh left behind is never read.
"""

from __future__ import annotations

import logging
import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.spline import fill_edges, fill_interior
from tidemark.operators.timeseries import align_series, dated_values
from tidemark.session import ship_package, stage_table
from tidemark.sources.stores import path_exists

log = logging.getLogger(__name__)

CELL = ["panel", "series_id", "obs_date"]
VINTAGE = ["requested_at", "batch_id", "loaded_at", "value"]  # the greatest of a cell is its current value

#: A changed observation moves the spline by less than a third with each further observation, so by less than 1e-19 of
#: itself beyond this many.  Stored days farther away stay as they are.
REACH = 40


def affected_years(x: np.ndarray, y: np.ndarray, revised: np.ndarray, new: np.ndarray) -> np.ndarray:
    """Years with days that change when the values at ``revised`` did and the grid dates at ``new`` came in.

    ``x`` are all grid dates of a series as day numbers, ``y`` its values, NaN where missing.
    """
    observed, last = x[~np.isnan(y)], len(x) - 1
    at = np.searchsorted(observed, x[revised])
    # Near its ends a series also changes what fills the days before its first and after its last observation.
    padded = np.concatenate((np.full(REACH, x[0]), observed, np.full(REACH + 1, x[-1])))
    spans = [(padded[at], padded[np.minimum(at + 2 * REACH, len(padded) - 1)])]
    at = np.flatnonzero(new)
    spans.append((x[np.maximum(at - 1, 0)], x[np.minimum(at + 1, last)]))
    first, final = (_year(np.concatenate(side)) for side in zip(*spans))
    return np.unique(np.concatenate([np.arange(a, b + 1) for a, b in set(zip(first.tolist(), final.tolist()))] or [first]))


def _year(days: np.ndarray) -> np.ndarray:
    return days.astype("datetime64[D]").astype("datetime64[Y]").astype(int) + 1970


def _january(years: np.ndarray) -> np.ndarray:
    return (years - 1970).astype("datetime64[Y]").astype("datetime64[D]").astype(int)


YEAR = "panel string, series_id string, year int, first date, values array<double>"


def _changed_years(series: pa.Table) -> pa.Table:
    """All years of one series that its marked rows affect, prepared like a whole panel; a row for each year."""
    order, x, y = dated_values(series)
    revised, known, held = (series[c].fill_null(False).to_numpy().astype(bool)[order] for c in ("revised", "known", "any_known"))
    if not known.any():
        revised[:] = True  # a new series
    years = affected_years(x, y, revised, ~held) if revised.any() or not held.all() else np.array([], int)
    first, end = np.maximum(_january(years), x[0]), np.minimum(_january(years + 1), x[-1] + 1)
    days = np.concatenate([np.arange(a, b) for a, b in zip(first, end)] or [years])
    filled = fill_edges(fill_interior(x.astype(float), y)) if len(days) else y
    values = pa.array(filled[np.searchsorted(x, days, side="right") - 1], from_pandas=True)
    offsets = np.concatenate(([0], np.cumsum(end - first))).astype(np.int32)
    names = {c: pa.array([series[c][0].as_py()] * len(years), pa.string()) for c in ("panel", "series_id")}
    return pa.table({**names, "year": pa.array(years.astype(np.int32)), "first": pa.array(first.astype(np.int32)).cast(pa.date32()),
                     "values": pa.ListArray.from_arrays(offsets, values)})


class PanelStore:
    """Daily panels under ``path``, with the observations they were made from.

    ``inputs`` holds the current vintage of each cell, ``daily`` the days, a row for each series and year, ``spans`` which
    years of which series a version has, and ``versions`` the finished versions of each panel.
    """

    TABLES = {
        "inputs": "series_id string, obs_date date, requested_at timestamp, batch_id long, loaded_at timestamp, "
                  "value double, panel string, version string",
        "daily": f"{YEAR}, version string",
        "spans": "panel string, series_id string, year int, version string",
        "versions": "panel string, number long, version string",
    }

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _read(self, table: str) -> DataFrame:
        path = f"{self.path}/{table}"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], self.TABLES[table])
        return self.spark.read.schema(self.TABLES[table]).parquet(path)

    def _finished(self, table: str) -> DataFrame:
        return self._read(table).join(self._read("versions"), ["panel", "version"])

    def inputs(self) -> DataFrame:
        """The current vintage of every cell that the stored days are made from."""
        return self._finished("inputs").groupBy(*CELL).agg(F.max(F.struct(*VINTAGE)).alias("held"))

    def daily(self) -> DataFrame:
        """The stored panels: panel, series_id, date, value."""
        newest = self._finished("spans").groupBy("panel", "series_id", "year").agg(F.max_by("version", "number").alias("version"))
        years = self._read("daily").join(newest, ["panel", "series_id", "year", "version"])
        return years.select("panel", "series_id", "first", F.posexplode("values").alias("day", "value")).select(
            "panel", "series_id", F.date_add("first", F.col("day")).alias("date"), "value")

    def refresh(self, rows: DataFrame) -> tuple[list[str], dict[str, str]]:
        """Take in clean observation rows with their panel; return the changed panels, and the errors of failed ones.

        Rows may come in any order and more than once.  Only panels with new or revised values are computed, and of
        those only series and years that can change.  A failed panel keeps its old days and stops no other; landing
        its rows again repeats its refresh.
        """
        ship_package(self.spark)
        newer = rows.groupBy(*CELL).agg(F.max(F.struct(*VINTAGE)).alias("new")).withColumn("revised", F.lit(True))
        if path_exists(self.spark, f"{self.path}/versions"):
            landed = stage_table(newer.drop("revised"), "landed-vintages")
            held = self.inputs().join(landed.select("panel").distinct(), "panel", "left_semi")
            newer = landed.join(held, CELL, "left").where(F.col("held").isNull() | (F.col("new") > F.col("held"))).select(
                *CELL, "new", (~F.col("new.value").eqNullSafe(F.col("held.value"))).alias("revised"))
        newer = stage_table(newer, "newer-vintages")
        panels = [r[0] for r in newer.select("panel").distinct().orderBy("panel").collect()]
        try:
            return self._apply(newer, panels) if panels else [], {}
        except Exception as exc:
            log.warning("panels are refreshed one by one, as they failed together: %s", exc)
        changed, errors = [], {}
        for panel in panels:
            try:
                changed += self._apply(newer, [panel])
            except Exception as exc:
                errors[panel] = f"{type(exc).__name__}: {exc}"
        return changed, errors

    def _apply(self, newer: DataFrame, panels: list[str]) -> list[str]:
        version = uuid.uuid4().hex
        newer = newer.where(F.col("panel").isin(panels))
        newer.select(*CELL, "new.*").write.parquet(f"{self.path}/inputs/version={version}")

        cells = newer.select(*CELL, F.col("new").alias("held"), "revised", F.lit(False).alias("known"))
        if path_exists(self.spark, f"{self.path}/versions"):
            stored = self._finished("inputs").where(F.col("panel").isin(panels)).select(
                *CELL, F.struct(*VINTAGE).alias("held"), F.lit(False).alias("revised"), F.lit(True).alias("known"))
            cells = stage_table(cells.unionByName(stored).groupBy(*CELL).agg(
                *(F.max(c).alias(c) for c in ("held", "revised", "known"))).select(*CELL, "held.value", "revised", "known"), "cells")
            panels_hit = [r[0] for r in cells.where("revised OR NOT known").select("panel").distinct().collect()]
            cells = cells.where(F.col("panel").isin(panels_hit))
        else:
            cells, panels_hit = cells.select(*CELL, "held.value", "revised", "known"), panels

        changed = []
        if panels_hit:
            frame = align_series(cells, marks=["revised", "known"])
            frame.groupBy("panel", "series_id").applyInArrow(_changed_years, YEAR).write.parquet(f"{self.path}/daily/version={version}")
            spans = self._read("daily").where(F.col("version") == version).select("panel", "series_id", "year", "version")
            spans.write.mode("append").parquet(f"{self.path}/spans")
            changed = [r[0] for r in spans.select("panel").distinct().collect()]

        number = self._read("versions").agg(F.coalesce(F.max("number"), F.lit(0)) + 1).first()[0]
        finished = self.spark.createDataFrame([(panel, number, version) for panel in panels], self.TABLES["versions"])
        finished.coalesce(1).write.mode("append").parquet(f"{self.path}/versions")  # one file, so all panels or none
        return changed
