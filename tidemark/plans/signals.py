"""Reports on single series and on the yield curve: turning points, levels known at the time, and curve factors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.cleaning import normalize_ticker, trim_space
from tidemark.operators import cycles as cy
from tidemark.operators import signals
from tidemark.plans.panels import aligned_panels, current_values, daily_panels
from tidemark.schemas import CORE_PANELS, DEFAULT_AS_OF
from tidemark.session import stage_table
from tidemark.sources.tables import read_table


def known_at(spark: SparkSession, root: str, as_of: str) -> DataFrame:
    return current_values(spark, root).where(F.col("obs_date") <= F.lit(as_of).cast("date"))


def date_turning_points(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Peaks and troughs of every monthly or more frequent series, beside the business cycles."""
    members = read_table(spark, root, "series_catalog").where(~F.lower(trim_space("frequency")).isin("quarterly", "annual")).select(
        normalize_ticker("series_id").alias("series_id"))
    current = known_at(spark, root, as_of).join(members, "series_id", "left_semi")
    return signals.turning_points(current, cy.load_cycles(read_table(spark, root, "business_cycles")))


def fill_from_past(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, fit_until: str = "2020-12-31") -> DataFrame:
    """Every panel after ``fit_until``, its gaps filled from earlier observations only."""
    return signals.fill_from_past(aligned_panels(spark, root, as_of), fit_until)


def yield_curve_factors(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Level, slope and curvature of the yield curve on every day with at least five tenors."""
    tenors = CORE_PANELS["yield_curve_prices"]
    yields = known_at(spark, root, as_of).where(F.col("series_id").isin(tenors))
    number = F.regexp_extract("series_id", r"\d+", 0).cast("int")
    months = F.when(F.col("series_id").endswith("MO"), number).otherwise(12 * number)
    return signals.yield_curve_factors(yields.select("obs_date", months.alias("months"), "value"))


def rolling_statistics(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One-, five- and ten-year statistics of every daily series up to each month, from stored monthly summaries."""
    return signals.rolling_statistics(stage_table(signals.monthly_counts(daily_panels(spark, root, as_of)), "monthly-counts"))


def seasonal_adjustment(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Trend, season and adjusted values of every monthly or quarterly series that is not seasonally adjusted yet."""
    per_year = F.when(F.lower(trim_space("frequency")) == "monthly", 12).when(F.lower(trim_space("frequency")) == "quarterly", 4)
    members = read_table(spark, root, "series_catalog").where(F.upper(trim_space("seasonal_adjustment")) == "NSA").select(
        normalize_ticker("series_id").alias("series_id"), per_year.alias("per_year")).where("per_year IS NOT NULL")
    return signals.seasonal_adjustment(known_at(spark, root, as_of).join(members, "series_id"))


def series_breaks(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The dates at which the level or trend of each series breaks, over its whole history."""
    return signals.series_breaks(known_at(spark, root, as_of))
