"""Jobs over the observation tables and the daily panels built from them.

Every job takes a session and the folder that holds the landed tables, and
returns a DataFrame; those that align panels first store the merged rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import cleaning, dates
from tidemark.operators import observations as ob
from tidemark.operators import timeseries as ts
from tidemark.schemas import CORE_TICKERS, DEFAULT_AS_OF, HISTORY_START
from tidemark.session import read_in_parts, stage_table
from tidemark.sources.tables import read_table


def current_observations(spark: SparkSession, root: str) -> DataFrame:
    """Current value of every (series_id, obs_date), merged from all landed vintages."""
    good, _ = ob.split_observations(read_table(spark, root, "observations"), read_table(spark, root, "fetch_batches"))
    return ob.consolidate(good)


def current_values(spark: SparkSession, root: str) -> DataFrame:
    """The same values without their fetch and the number of vintages, which takes one shuffle less."""
    good, _ = ob.split_observations(read_table(spark, root, "observations"), read_table(spark, root, "fetch_batches"))
    return ob.current_values(good)


def series_rows(spark: SparkSession, root: str, series: Iterable[str] | None = None, start: str = HISTORY_START,
                end: str = DEFAULT_AS_OF) -> DataFrame:
    """Current rows of chosen series in an inclusive date range, tagged with their panel."""
    return ob.read_series(current_observations(spark, root), read_table(spark, root, "series_catalog"),
                          series, start, end)


def panel_vintages(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                   panels: Iterable[str] | None = None) -> DataFrame:
    """Clean rows of every series assigned to a panel, over the full history up to ``as_of``.

    The date bounds reach the Parquet scan, and the join with the (small) catalog drops other series before any shuffle.
    """
    catalog = read_table(spark, root, "series_catalog").where(F.col("panel").isNotNull())
    if panels is not None:
        catalog = catalog.where(F.col("panel").isin(list(panels)))
    members = catalog.select(cleaning.normalize_ticker("series_id").alias("series_id"), "panel")
    good, _ = ob.split_observations(read_table(spark, root, "observations"), read_table(spark, root, "fetch_batches"))
    good = good.where(F.col("obs_date").between(F.lit(HISTORY_START).cast("date"), F.lit(as_of).cast("date")))
    return good.join(members, "series_id")


def panel_rows(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
               panels: Iterable[str] | None = None) -> DataFrame:
    """Input of alignment: full-history current rows of every series assigned to a panel.

    Consolidation is per (series_id, obs_date), so the date range and the
    panel membership are applied to the clean rows before it: the date bounds
    reach the Parquet scan, and the semi join against the (small) catalog
    drops other series before the shuffle.
    """
    catalog = read_table(spark, root, "series_catalog").where(F.col("panel").isNotNull())
    if panels is not None:
        catalog = catalog.where(F.col("panel").isin(list(panels)))
    members = catalog.select(cleaning.normalize_ticker("series_id").alias("series_id"), "panel")
    good, _ = ob.split_observations(read_table(spark, root, "observations"), read_table(spark, root, "fetch_batches"))
    good = good.where(F.col("obs_date").between(F.lit(HISTORY_START).cast("date"), F.lit(as_of).cast("date")))
    current = ob.current_values(good.join(members.select("series_id"), "series_id", "left_semi"))
    return current.join(members, "series_id").select("panel", "series_id", "obs_date", "value")


def aligned_panels(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                   panels: Iterable[str] | None = None) -> DataFrame:
    """Aligned panels from the landed tables.

    Alignment reads its input several times (sizes, rows, grid dates, member series),
    so the consolidated input is staged once under the shared checkpoint
    folder; the raw observations are scanned and merged a single time, and a
    lost executor re-reads the staged files instead of recomputing the merge.
    The merge sorts what each task reads, so a task's rows are bounded too.
    """
    with read_in_parts(spark, read_table(spark, root, "observations").count(), ts.ROWS_PER_TASK):
        rows = stage_table(panel_rows(spark, root, as_of, panels), "panel-rows")
    return ts.align_series(rows)


def daily_panels(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                 panels: Iterable[str] | None = None, series: Iterable[str] | None = None) -> DataFrame:
    """The dense daily long panel (panel, series_id, date, value).

    Given ``series``, only these are filled and expanded; their grid still has the dates of their whole panels.
    """
    if series is None:
        return ts.prepare_panel(aligned_panels(spark, root, as_of, panels))
    tickers = [s.strip().upper() for s in series]
    if panels is None:
        members = read_table(spark, root, "series_catalog").where(cleaning.normalize_ticker("series_id").isin(tickers))
        panels = [r[0] for r in members.where("panel IS NOT NULL").select("panel").distinct().collect()]
    return ts.prepare_panel(aligned_panels(spark, root, as_of, panels).where(F.col("series_id").isin(tickers)))


def core_wide(spark: SparkSession, root: str, panel: str, as_of: str = DEFAULT_AS_OF,
              columns: Iterable[str] | None = None) -> DataFrame:
    """A core panel's stored wide table: one row per day, one column per ticker.

    Given ``columns``, the others stay NULL and cost nothing; days exist only if one of ``columns`` has rows.
    """
    return ts.wide_panel(daily_panels(spark, root, as_of, [panel], columns), panel)


# ---- registered jobs: (spark, root) -> DataFrame ---------------------------------------------

def strip_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Every landed row with its value text stripped of leading and trailing quotes."""
    obs = read_table(spark, root, "observations")
    return obs.select("batch_id", "series_id", "obs_date", "value", cleaning.strip_quotes("value").alias("stripped"))


def coerce_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw value text with the number the ingest makes of it."""
    values = read_table(spark, root, "observations").select("value").distinct()
    return values.select("value", cleaning.clean_value("value").alias("number"))


def format_date(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct observation date with its staging timestamp text."""
    d = read_table(spark, root, "observations").select("obs_date").where(F.col("obs_date").isNotNull()).distinct()
    return d.select("obs_date", cleaning.format_date("obs_date").alias("date_text"))


def month_start(spark: SparkSession, root: str) -> DataFrame:
    d = read_table(spark, root, "observations").select("obs_date").where(F.col("obs_date").isNotNull()).distinct()
    return d.select("obs_date", dates.month_start("obs_date").alias("this_month"),
                    dates.month_start("obs_date", -1).alias("prev_month"))


def months_ago(spark: SparkSession, root: str) -> DataFrame:
    d = read_table(spark, root, "observations").select("obs_date").where(F.col("obs_date").isNotNull()).distinct()
    return d.select("obs_date", dates.months_ago("obs_date", 6).alias("six_months_ago"))


def clean_observations(spark: SparkSession, root: str) -> DataFrame:
    """The typed, cleaned observation rows (lazy form of the ingest job)."""
    return ob.clean_observations(read_table(spark, root, "observations"), read_table(spark, root, "fetch_batches"))


def read_series(spark: SparkSession, root: str) -> DataFrame:
    """The core tickers from the full-history start to the default as-of date."""
    return series_rows(spark, root, CORE_TICKERS, HISTORY_START, DEFAULT_AS_OF)


def align_series(spark: SparkSession, root: str) -> DataFrame:
    return aligned_panels(spark, root)


def interpolate_quadratic(spark: SparkSession, root: str) -> DataFrame:
    return ts.interpolate_quadratic(aligned_panels(spark, root))


def fill_backward(spark: SparkSession, root: str) -> DataFrame:
    return ts.fill_backward(aligned_panels(spark, root))


def fill_forward(spark: SparkSession, root: str) -> DataFrame:
    return ts.fill_forward(aligned_panels(spark, root))


def resample_daily(spark: SparkSession, root: str) -> DataFrame:
    return ts.resample_daily(aligned_panels(spark, root))


def prepare_panel(spark: SparkSession, root: str) -> DataFrame:
    return daily_panels(spark, root)


def wide_panel(spark: SparkSession, root: str) -> DataFrame:
    return core_wide(spark, root, "yield_curve_prices")


def panel_fill_report(spark: SparkSession, root: str) -> DataFrame:
    return ts.fill_report(aligned_panels(spark, root))


def observation_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return ob.quality_report(read_table(spark, root, "observations"), read_table(spark, root, "fetch_batches"))


def observation_revisions(spark: SparkSession, root: str) -> DataFrame:
    return ob.revisions(clean_observations(spark, root))


def fetch_failures(spark: SparkSession, root: str) -> DataFrame:
    return ob.fetch_failures(read_table(spark, root, "fetch_batches"), read_table(spark, root, "observations"))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return ob.late_arrivals(read_table(spark, root, "observations"), read_table(spark, root, "fetch_batches"))


def catalog_mismatches(spark: SparkSession, root: str) -> DataFrame:
    return ob.catalog_mismatches(current_observations(spark, root), read_table(spark, root, "series_catalog"))


def latest_value_per_series(spark: SparkSession, root: str) -> DataFrame:
    return ob.latest_value_per_series(current_observations(spark, root), DEFAULT_AS_OF)


def real_time_panel(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each month's latest value of every series as it was known when the month began."""
    good, _ = ob.split_observations(read_table(spark, root, "observations"), read_table(spark, root, "fetch_batches"))
    return ob.real_time_panel(good, as_of)


def leading_indicators(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Which series move ahead of each core series, and by how many months."""
    return ob.leading_indicators(current_values(spark, root), CORE_TICKERS, as_of)
