"""Per-series reports over the daily long panel and the business cycles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import analytics as an
from tidemark.operators import cycles as cy
from tidemark.plans.panels import core_wide, daily_panels, panel_rows
from tidemark.plans.questions import cycles
from tidemark.schemas import DEFAULT_AS_OF

PERIOD = ("2025-01-01", "2025-12-31")


def _period_rows(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, start: str = PERIOD[0],
                 end: str = PERIOD[1]) -> DataFrame:
    return an.filter_period(daily_panels(spark, root, as_of), start, end)


def series_max(spark: SparkSession, root: str) -> DataFrame:
    return an.series_max(_period_rows(spark, root))


def series_avg(spark: SparkSession, root: str) -> DataFrame:
    return an.series_avg(_period_rows(spark, root))


def series_median(spark: SparkSession, root: str) -> DataFrame:
    return an.series_median(_period_rows(spark, root))


def series_median_approx(spark: SparkSession, root: str) -> DataFrame:
    return an.series_median_approx(_period_rows(spark, root))


def series_change(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, months: int = 6) -> DataFrame:
    return an.trailing_change(daily_panels(spark, root, as_of), as_of, months)


def sort_by_date(spark: SparkSession, root: str, series: str = "DGS10", as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return an.sort_by_date(daily_panels(spark, root, as_of, series=[series]), series)


def top_k(spark: SparkSession, root: str, k: int = 5, descending: bool = False, start: str = "2026-01-01",
          as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return an.top_k(an.filter_period(daily_panels(spark, root, as_of), start), k, descending)


def series_stats_by_year(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return an.series_stats_by_year(daily_panels(spark, root, as_of))


def join_cycles(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return cy.join_cycles(daily_panels(spark, root, as_of), cycles(spark, root))


def series_avg_by_cycle(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    tagged = cy.join_cycles(daily_panels(spark, root, as_of), cycles(spark, root))
    return (tagged.groupBy("panel", "series_id", "cycle_id", "phase")
            .agg(F.count(F.lit(1)).alias("days"), F.avg("value").alias("avg_value")))


def select_series(spark: SparkSession, root: str, columns=("dgs2", "dgs10"), as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return an.select_series(core_wide(spark, root, "yield_curve_prices", as_of), list(columns))


def filter_period(spark: SparkSession, root: str, start: str = "2025-01-01", end: str | None = "2025-03-31",
                  closed: str = "both", as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return an.filter_period(daily_panels(spark, root, as_of), start, end, closed)


def latest_rows(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The daily panels' rows at each panel's last date, without preparing the days before it."""
    return an.latest_rows(panel_rows(spark, root, as_of))


def rows_at_phase_bounds(spark: SparkSession, root: str, phase: str = "Contraction",
                         panel: str = "economic_indicators", as_of: str = DEFAULT_AS_OF) -> DataFrame:
    daily = daily_panels(spark, root, as_of, [panel])
    return cy.rows_at_phase_bounds(daily, cycles(spark, root), phase).select("series_id", "date", "value")


def filter_phase(spark: SparkSession, root: str, phase: str = "Expansion", since: str = "2000-01-01") -> DataFrame:
    return cy.filter_phase(cycles(spark, root), phase, since)


def duration_days(spark: SparkSession, root: str) -> DataFrame:
    return cy.with_duration(cycles(spark, root))


def phase_durations(spark: SparkSession, root: str) -> DataFrame:
    return cy.phase_durations(cycles(spark, root))


def monthly_summary(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every daily series downsampled to calendar months (last value, mean, days)."""
    return an.monthly_summary(daily_panels(spark, root, as_of))


def year_over_year_change(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every daily panel row with its value a year earlier and the change and percent change since."""
    return an.year_over_year(daily_panels(spark, root, as_of)).select(
        "panel", "series_id", "date", "value", "prior_value", "change", "pct_change")
