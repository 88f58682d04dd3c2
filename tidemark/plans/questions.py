"""The named analytical questions over the stored wide panels and business cycles.

Each takes an explicit ``as_of`` date instead of reading the clock, so
"last year" and "this month" are reproducible.  Period bounds are literals,
which the optimizer folds and applies as early as the panel preparation
allows (after the fills, since filtering earlier would change filled values).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import dates
from tidemark.operators import analytics as an
from tidemark.operators import cycles as cy
from tidemark.plans.panels import core_wide
from tidemark.schemas import CORE_PANELS, DEFAULT_AS_OF
from tidemark.sources.tables import read_table

SHORT_TENORS = ["dgs1mo", "dgs3mo", "dgs6mo", "dgs1"]


def _as_of(as_of: str) -> F.Column:
    return F.lit(as_of).cast("date")


def _previous_year(wide: DataFrame, as_of: str) -> DataFrame:
    return wide.where(F.col("date").between(dates.year_start(_as_of(as_of), 1), dates.year_end(_as_of(as_of), 1)))


def cycles(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned, renumbered business-cycle intervals."""
    return cy.load_cycles(read_table(spark, root, "business_cycles"))


def max_unemployment_last_year(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    wide = core_wide(spark, root, "economic_indicators", as_of, ["unrate"])
    return _previous_year(wide, as_of).agg(F.max("unrate").alias("max_unrate"))


def avg_production_prev_month(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    wide = core_wide(spark, root, "production_data", as_of, ["ipn213111s"])
    start, end = dates.month_start(_as_of(as_of), -1), dates.month_start(_as_of(as_of))
    return (wide.where((F.col("date") >= start) & (F.col("date") < end))
            .agg(F.avg("ipn213111s").alias("avg_ipn213111s")))


def lowest_10y_yields(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, k: int = 5) -> DataFrame:
    wide = core_wide(spark, root, "yield_curve_prices", as_of)
    rows = wide.where(F.col("date") >= dates.year_start(_as_of(as_of)))
    order = [F.col("dgs10").asc_nulls_last(), F.col("date").asc()]
    top = rows.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "dgs10")


def indicators_for_quarter(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    wide = core_wide(spark, root, "economic_indicators", as_of)
    start = dates.year_start(_as_of(as_of))
    end = F.make_date(F.year(_as_of(as_of)), F.lit(3), F.lit(31))
    return wide.where(F.col("date").between(start, end))


def latest_saudi_production(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    wide = core_wide(spark, root, "production_data", as_of)
    return wide.orderBy(F.col("date").desc()).limit(1).select("date", "saungdpmombd")


def unemployment_at_recession_bounds(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    wide = core_wide(spark, root, "economic_indicators", as_of)
    return cy.rows_at_phase_bounds(wide, cycles(spark, root), "Contraction").select("date", "unrate")


def avg_participation_last_year(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    wide = core_wide(spark, root, "economic_indicators", as_of, ["civpart"])
    return _previous_year(wide, as_of).agg(F.avg("civpart").alias("avg_civpart"))


def two_year_yield_trailing(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, months: int = 6) -> DataFrame:
    wide = core_wide(spark, root, "yield_curve_prices", as_of)
    rows = wide.where(F.col("date") >= dates.months_ago(_as_of(as_of), months)).select("date", "dgs2")
    # At most one row per day of the trailing period, so one ordered window is small.
    return rows.select(F.row_number().over(Window.orderBy("date")).cast("bigint").alias("pos"), "date", "dgs2")


def max_qatar_production_last_year(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    wide = core_wide(spark, root, "production_data", as_of, ["qatngdpmombd"])
    return _previous_year(wide, as_of).agg(F.max("qatngdpmombd").alias("max_qatngdpmombd"))


def longest_expansions(spark: SparkSession, root: str) -> DataFrame:
    return cy.longest(cycles(spark, root), "Expansion", "2000-01-01", 3)


def _per_tenor(agg_rows: DataFrame, tenors: list[str], name: str) -> DataFrame:
    """Turn one aggregate row with a column per tenor into one row per tenor."""
    pairs = F.array(*[F.struct(F.lit(t).alias("tenor"), F.col(t).cast("double").alias(name)) for t in tenors])
    return agg_rows.select(F.inline(pairs))


def median_short_rates(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    wide = core_wide(spark, root, "yield_curve_prices", as_of, SHORT_TENORS)
    rows = wide.where((F.col("date") > dates.months_ago(_as_of(as_of), 12)) & (F.col("date") <= _as_of(as_of)))
    medians = rows.agg(*[F.median(t).alias(t) for t in SHORT_TENORS])
    return _per_tenor(medians, SHORT_TENORS, "median_value")


def last_cycle_period(cyc: DataFrame) -> DataFrame:
    """One row (start, end) of the latest contraction plus the expansion that follows it.

    ``end`` is NULL when the expansion is still running or absent.  No
    contraction gives no row.
    """
    contraction = (cy.filter_phase(cyc, "Contraction").orderBy(F.col("start_date").desc()).limit(1)
                   .select(F.col("start_date").alias("s"), F.col("end_date").alias("c_end")))
    expansion = cy.filter_phase(cyc, "Expansion").select(F.col("start_date").alias("c_end"),
                                                         F.col("end_date").alias("e_end"))
    joined = contraction.join(expansion, "c_end", "left")
    return (joined.groupBy("s").agg(F.max(F.struct(F.col("e_end").isNull(), "e_end")).alias("e"))
            .select(F.col("s").alias("start"), F.col("e.e_end").alias("end")))


def yield_curve_over_cycle(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    wide = core_wide(spark, root, "yield_curve_prices", as_of)
    period = F.broadcast(last_cycle_period(cycles(spark, root)))
    inside = (F.col("date") >= F.col("start")) & (F.col("end").isNull() | (F.col("date") < F.col("end")))
    rows = wide.join(period, inside, "left_semi")
    tenors = [t.lower() for t in CORE_PANELS["yield_curve_prices"]]
    means = rows.agg(*[F.avg(t).alias(t) for t in tenors])
    return _per_tenor(means, tenors, "avg_value")


def yield_curve_inversions(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every run of days with the 10-year yield below the 2-year, and the contraction that followed it."""
    wide = core_wide(spark, root, "yield_curve_prices", as_of)
    starts = cy.filter_phase(cycles(spark, root), "Contraction").where(F.col("start_date").isNotNull())
    return an.inversion_runs(wide, starts.select("start_date"))
