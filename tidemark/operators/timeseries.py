"""Preparation of daily panels from current observations.

The chain is align -> spline fill -> backward fill -> forward fill -> daily
resample, and every step after alignment works per (panel, series_id).  The
data are hash-partitioned on that pair once, during alignment; the spline
groups and all later windows reuse that partitioning, so the chain adds sorts
inside partitions but no further shuffles.

A series' group is bounded by the number of calendar days in the requested
range (about ten thousand since 2000), not by the volume of fetched data,
so one group always fits in a task's memory.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.spline import fill_edges, fill_interior
from tidemark.schemas import CORE_PANELS, PANEL_LONG
from tidemark.session import ship_package, spread_rows

KEYS = ["panel", "series_id"]
ROWS_PER_TASK = 500_000  # of an aligned frame


def _slots(df: DataFrame, spread: int | None) -> int:
    if spread:
        return spread
    configured = df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    return int(configured) if configured and configured.isdigit() else 200


def align_series(rows: DataFrame, time: str = "obs_date", spread: int | None = None, marks: Iterable[str] = ()) -> DataFrame:
    """Align each panel's series on the union of their dates, leaving gaps NULL.

    ``rows`` has (panel, series_id, <time>, value), one row per
    (series_id, time); a repeated key fails the job.  The grid of a panel is
    every date any of its series has a row for, NULL values included.

    Every series of a panel needs every grid date of that panel.  Joined on
    the panel alone, one task would build a whole panel's frame, however many
    series it has.  Instead each series is hashed to a slot of its panel and
    each grid is copied to every slot.  A panel has no more slots than series,
    and at most ``spread`` (the shuffle partition count by default).

    A grid travels as one array, and becomes a row for each date only where
    its series is put together.  The number of these tasks follows the size of
    the frame, which is counted first; ``rows`` should be stored.

    ``marks`` are boolean columns of ``rows`` to keep beside the values, NULL
    where a series has no row.  For each, ``any_<mark>`` tells whether it holds
    for any series of the panel on that date.
    """
    marks = list(marks)
    shared = [f"any_{m}" for m in marks]
    unset = lambda names: [F.lit(None).cast("boolean").alias(c) for c in names]
    obs = rows.select("panel", "series_id", F.col(time).alias("date"), F.col("value").cast("double"), *marks)
    panels = obs.groupBy("panel").agg((F.approx_count_distinct("series_id") * F.approx_count_distinct("date")).alias("n"))
    frame_rows = panels.agg(F.sum("n")).first()[0] or 0
    members = obs.select("panel", "series_id").distinct()
    slots = members.groupBy("panel").agg(F.least(F.count("*"), F.lit(_slots(rows, spread))).alias("_slots"))
    dates = obs.groupBy("panel", "date").agg(F.count("*"), *(F.max(m).alias(f"any_{m}") for m in marks))
    grid = dates.groupBy("panel", *shared).agg(F.collect_list("date").alias("dates")).join(slots, "panel").select(
        "panel", "dates", *shared, F.explode(F.sequence(F.lit(0).cast("long"), F.col("_slots") - 1)).alias("_slot"))
    members = members.join(slots, "panel").select(
        "panel", "series_id", F.pmod(F.xxhash64("series_id"), "_slots").alias("_slot"))
    frame = grid.join(members, ["panel", "_slot"]).select(
        "panel", "series_id", "dates", F.lit(None).cast("double").alias("value"), F.lit(0).alias("_obs"), *unset(marks), *shared)
    tagged = obs.select("panel", "series_id", F.array("date").alias("dates"), "value", F.lit(1).alias("_obs"), *marks,
                        *unset(shared)).unionByName(frame)
    aligned = (spread_rows(tagged, frame_rows, ROWS_PER_TASK, *KEYS)
               .select("panel", "series_id", F.explode("dates").alias("date"), "value", "_obs", *marks, *shared)
               .groupBy("panel", "series_id", "date")
               .agg(F.sum("_obs").alias("_n"), F.max("value").alias("value"), *(F.max(c).alias(c) for c in marks + shared)))
    return aligned.select(
        "panel", "series_id", "date",
        F.when(F.col("_n") > 1, F.raise_error(F.lit("repeated (series_id, date) in aligned input")))
        .otherwise(F.col("value")).cast("double").alias("value"), *marks, *shared)


def dated_values(series: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order of a series' rows by date, their dates as day numbers and their values, NaN where missing."""
    x = series["date"].cast(pa.int32()).to_numpy().astype(np.int64)
    order = np.argsort(x, kind="stable")
    return order, x[order], series["value"].to_numpy().astype(float)[order]


def _spline_group(series: pa.Table) -> pa.Table:
    order, x, y = dated_values(series)
    return series.take(order).set_column(3, "value", pa.array(fill_interior(x.astype(float), y), from_pandas=True))


def interpolate_quadratic(aligned: DataFrame) -> DataFrame:
    """Fill interior gaps of every (panel, series_id) from its quadratic spline.

    One call per series on its Arrow columns; the tridiagonal solve is
    linear in the series length.  Series with fewer than three observed
    points are returned unchanged.
    """
    ship_package(aligned.sparkSession)
    return (aligned.select("panel", "series_id", "date", "value")
            .groupBy(*KEYS).applyInArrow(_spline_group, PANEL_LONG))


def _fill(df: DataFrame, backward: bool, keys=KEYS, time: str = "date", cols=("value",)) -> DataFrame:
    order = F.col(time).desc() if backward else F.col(time).asc()
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = df
    for c in cols:
        out = out.withColumn(c, F.last(F.col(c), ignorenulls=True).over(w))
    return out


def fill_backward(df: DataFrame, keys=KEYS, time: str = "date", cols=("value",)) -> DataFrame:
    """NULLs take the next non-NULL value of the same series; trailing NULLs stay."""
    return _fill(df, True, keys, time, cols)


def fill_forward(df: DataFrame, keys=KEYS, time: str = "date", cols=("value",)) -> DataFrame:
    """NULLs take the previous non-NULL value of the same series; leading NULLs stay."""
    return _fill(df, False, keys, time, cols)


def resample_daily(df: DataFrame, keys=KEYS, time: str = "date") -> DataFrame:
    """Every calendar day from a series' first to last grid date copies the latest grid row at or before it.

    This is a backward as-of join to a calendar, done without a calendar
    table: each grid row expands to the days up to the next grid date.
    """
    w = Window.partitionBy(*keys).orderBy(time)
    nxt = F.lead(time).over(w)
    days = F.sequence(F.col(time), F.coalesce(F.date_sub(nxt, 1), F.col(time)))
    cols = [c for c in df.columns if c not in (*keys, time)]
    return (df.select(*keys, time, *cols, days.alias("_days"))
            .select(*keys, F.explode("_days").alias(time), *cols))


PREPARED_GRID = "panel string, series_id string, date date, value double, next_date date"


def _prepare_group(series: pa.Table) -> pa.Table:
    order, x, y = dated_values(series)
    series = series.take(order)
    filled = pa.array(fill_edges(fill_interior(x.astype(float), y)), from_pandas=True)
    following = pa.chunked_array([*series["date"].slice(1).chunks, pa.nulls(1, pa.date32())])
    return series.set_column(3, "value", filled).append_column("next_date", following)


def prepare_panel(aligned: DataFrame) -> DataFrame:
    """Aligned series to a dense daily panel: spline, backward fill, forward fill, resample.

    Equal to ``resample_daily(fill_forward(fill_backward(interpolate_quadratic(aligned))))``,
    but the spline, both edge fills and the next grid date are computed in the
    one pass that each series makes through Python, so the chain needs no further
    shuffle or sort; the daily expansion is a native explode.
    """
    ship_package(aligned.sparkSession)
    grid = (aligned.select("panel", "series_id", "date", "value")
            .groupBy(*KEYS).applyInArrow(_prepare_group, PREPARED_GRID))
    days = F.sequence(F.col("date"), F.coalesce(F.date_sub(F.col("next_date"), 1), F.col("date")))
    return grid.select("panel", "series_id", F.explode(days).alias("date"), "value")


def wide_panel(daily: DataFrame, panel: str) -> DataFrame:
    """Pivot one core panel's daily rows into its stored wide form, bound by name.

    Columns are ``date`` and the panel's tickers lower-cased in stored-table
    order; a ticker without rows is an all-NULL column.  Giving the pivot its
    value list avoids an extra job to discover the columns.
    """
    tickers = CORE_PANELS[panel]
    pivoted = (daily.where(F.col("panel") == F.lit(panel))
               .groupBy("date").pivot("series_id", tickers).agg(F.max("value")))
    return pivoted.select("date", *[F.col(t).cast("double").alias(t.lower()) for t in tickers])


FILL_REPORT = "panel string, series_id string, days long, observed long, spline long, edge long, step long"


def _count_kinds(series: pa.Table) -> pa.Table:
    _, x, y = dated_values(series)
    days, observed, filled = x[-1] - x[0] + 1, (~np.isnan(y)).sum(), (~np.isnan(fill_interior(x.astype(float), y))).sum()
    counts = {"days": days, "observed": observed, "spline": filled - observed, "edge": len(x) - filled, "step": days - len(x)}
    return pa.table({"panel": series["panel"].slice(0, 1), "series_id": series["series_id"].slice(0, 1),
                     **{kind: pa.array([int(n)]) for kind, n in counts.items()}})


def fill_report(aligned: DataFrame) -> DataFrame:
    """Per series, how many prepared days are observed, spline-filled, edge-filled or stepped.

    Grid dates are classified by the spline step; every other day from a series' first to its last is a step.  Each
    series is counted where it is filled.
    """
    ship_package(aligned.sparkSession)
    return aligned.select("panel", "series_id", "date", "value").groupBy(*KEYS).applyInArrow(_count_kinds, FILL_REPORT)
