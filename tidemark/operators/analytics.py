"""Period filters, per-series aggregates, windows and rankings over daily panels.

All aggregates group by (panel, series_id[, ...]) and run as partial plus
final aggregates, so each series is reduced map-side before the shuffle.
Window steps are partitioned by series, whose size is bounded by the number
of days in the period.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.dates import months_ago

KEYS = ["panel", "series_id"]


def _date(d) -> F.Column:
    return F.lit(d).cast("date") if isinstance(d, str) else d


def filter_period(df: DataFrame, start, end=None, closed: str = "both", time: str = "date") -> DataFrame:
    """Rows with ``start <= time <= end`` (closed='both'), ``start <= time < end`` (closed='left'),
    or ``time >= start`` when ``end`` is None."""
    cond = F.col(time) >= _date(start)
    if end is not None:
        if closed == "both":
            cond = cond & (F.col(time) <= _date(end))
        elif closed == "left":
            cond = cond & (F.col(time) < _date(end))
        else:
            raise ValueError(f"closed must be 'both' or 'left', not {closed!r}")
    return df.where(cond)


def select_series(wide: DataFrame, columns: Iterable[str] | None = None, time: str = "date") -> DataFrame:
    """Project the date and the chosen series columns of a wide panel, matching names without case."""
    if not columns:
        return wide
    by_lower = {c.lower(): c for c in wide.columns}
    chosen = []
    for c in columns:
        if c.lower() not in by_lower:
            raise ValueError(f"no column {c!r} in panel")
        chosen.append(by_lower[c.lower()])
    return wide.select(time, *[c for c in chosen if c != time])


def series_max(daily: DataFrame, by=KEYS) -> DataFrame:
    return daily.groupBy(*by).agg(F.max("value").alias("max_value"), F.max("date").alias("last_date"))


def series_avg(daily: DataFrame, by=KEYS) -> DataFrame:
    """Day-weighted mean: every daily row counts, so carried values weigh by their days."""
    return daily.groupBy(*by).agg(F.avg("value").alias("avg_value"), F.count("value").alias("days"))


def series_median(daily: DataFrame, by=KEYS) -> DataFrame:
    """Exact median (mean of the two middle values for an even count)."""
    return daily.groupBy(*by).agg(F.median("value").alias("median_value"))


def series_median_approx(daily: DataFrame, by=KEYS, accuracy: int = 10000) -> DataFrame:
    """Approximate median from a mergeable quantile sketch; rank error at most n / accuracy."""
    return daily.groupBy(*by).agg(F.percentile_approx("value", 0.5, accuracy).alias("approx_median"))


def series_change(daily: DataFrame, since, keys=KEYS, time: str = "date") -> DataFrame:
    """Change from the previous row and from the first row on or after ``since``."""
    rows = daily.where(F.col(time) >= _date(since))
    w = Window.partitionBy(*keys).orderBy(time)
    first = F.first("value").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return rows.select(*keys, time, "value",
                       (F.col("value") - F.lag("value").over(w)).alias("change"),
                       (F.col("value") - first).alias("change_from_start"))


def trailing_change(daily: DataFrame, as_of: str, months: int = 6) -> DataFrame:
    return series_change(daily, months_ago(F.lit(as_of).cast("date"), months))


def sort_by_date(daily: DataFrame, series: str, keys=KEYS, time: str = "date") -> DataFrame:
    """One series' rows in date order with their 1-based position."""
    rows = daily.where(F.col("series_id") == F.lit(series.strip().upper()))
    w = Window.partitionBy(*keys).orderBy(time)
    return rows.select(F.row_number().over(w).cast("bigint").alias("pos"), time, "value").orderBy("pos")


def top_k(daily: DataFrame, k: int = 5, descending: bool = False, keys=KEYS, time: str = "date") -> DataFrame:
    """The k lowest (or highest) values per series, NULLs last, ties to the earlier date.

    ``row_number() <= k`` over a series window is planned with a group limit
    before the shuffle, so each task ships at most k rows per series.
    """
    order = F.col("value").desc_nulls_last() if descending else F.col("value").asc_nulls_last()
    w = Window.partitionBy(*keys).orderBy(order, F.col(time).asc())
    return (daily.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select(*keys, F.col("rank").cast("int").alias("rank"), time, "value"))


def series_stats_by_year(daily: DataFrame) -> DataFrame:
    return (daily.withColumn("year", F.year("date"))
            .groupBy("panel", "series_id", "year")
            .agg(F.count(F.lit(1)).alias("days"), F.min("value").alias("min_value"),
                 F.max("value").alias("max_value"), F.avg("value").alias("avg_value"),
                 F.median("value").alias("median_value")))


def latest_rows(rows: DataFrame) -> DataFrame:
    """Every series' daily value at its panel's last date, from the panel's observations (panel, series_id, obs_date, value).

    No later value exists to interpolate towards, so a series stands there at its last observed value.
    """
    series = rows.groupBy("panel", "series_id").agg(
        F.max("obs_date").alias("last"), F.max_by("value", F.when(F.col("value").isNotNull(), F.col("obs_date"))).alias("value"))
    dates = series.groupBy("panel").agg(F.max("last").alias("date"))
    return series.join(dates, "panel").select("panel", "series_id", "date", "value")


def inversion_runs(wide: DataFrame, contraction_starts: DataFrame, long: str = "dgs10", short: str = "dgs2",
                   time: str = "date") -> DataFrame:
    """Runs of consecutive days on which the ``long`` yield is below the ``short`` one.

    Each run gives its first and last day, its length, the deepest and mean
    spread (long minus short), and the first contraction starting on or after
    the run's first day, with the lead in days.  A day where either yield is
    NULL ends a run.  ``wide`` is a daily panel, one row per calendar day, so
    the two date-ordered windows below span at most one row per day of
    history (and one per contraction), however much data fed the panel.
    """
    spread = (F.col(long) - F.col(short)).alias("spread")
    inverted = wide.where(F.col(long) < F.col(short)).select(time, spread)
    # On consecutive days the date minus the day's rank among inverted days is constant.
    island = F.date_sub(F.col(time), F.row_number().over(Window.orderBy(time)))
    runs = (inverted.withColumn("_island", island).groupBy("_island")
            .agg(F.min(time).alias("start_date"), F.max(time).alias("end_date"),
                 F.count(F.lit(1)).cast("int").alias("days"), F.min("spread").alias("min_spread"),
                 F.avg("spread").alias("avg_spread")))
    # Runs and contraction starts in one date order; a contraction on a run's
    # first day sorts after the run, so the forward frame includes it.
    events = (runs.select("start_date", "end_date", "days", "min_spread", "avg_spread",
                          F.col("start_date").alias("_at"), F.lit(0).alias("_kind"),
                          F.lit(None).cast("date").alias("_contraction"))
              .unionByName(contraction_starts.select(
                  F.lit(None).cast("date").alias("start_date"), F.lit(None).cast("date").alias("end_date"),
                  F.lit(None).cast("int").alias("days"), F.lit(None).cast("double").alias("min_spread"),
                  F.lit(None).cast("double").alias("avg_spread"), F.col("start_date").alias("_at"),
                  F.lit(1).alias("_kind"), F.col("start_date").alias("_contraction"))))
    ahead = Window.orderBy("_at", "_kind").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    nxt = F.first("_contraction", ignorenulls=True).over(ahead)
    return (events.withColumn("next_contraction", nxt).where(F.col("_kind") == 0)
            .select("start_date", "end_date", "days", "min_spread", "avg_spread", "next_contraction",
                    F.datediff("next_contraction", "start_date").alias("lead_days")))


def year_over_year(daily: DataFrame, keys=KEYS, time: str = "date") -> DataFrame:
    """Each day's value beside the same series' value twelve calendar months earlier.

    Adds ``prior_value`` (NULL before the series' first year), ``change`` and
    ``pct_change`` (NULL when the prior value is NULL or zero).  The date a
    year earlier is 365 or 366 days back, so two range frames of one day each
    hold it; no self-join is needed, and both share one sort by series.
    """
    series = Window.partitionBy(*keys).orderBy(F.unix_date(time))
    back = F.date_diff(time, months_ago(F.col(time), 12))
    prior = F.when(back == 365, F.first("value").over(series.rangeBetween(-365, -365))).when(
        back == 366, F.first("value").over(series.rangeBetween(-366, -366)))
    return (daily.withColumn("prior_value", prior)
            .withColumn("change", F.col("value") - F.col("prior_value"))
            .withColumn("pct_change", F.when(F.col("prior_value") != 0,
                                             (F.col("value") / F.col("prior_value") - 1) * 100)))


def monthly_summary(daily: DataFrame, keys=KEYS, time: str = "date") -> DataFrame:
    """Each series downsampled to months: the month's last daily value, its mean and its day count.

    One aggregate per (series, month); it combines map-side, and a group holds
    at most 31 days.
    """
    return (daily.groupBy(*keys, F.trunc(time, "month").alias("month"))
            .agg(F.max_by("value", time).alias("last_value"), F.avg("value").alias("avg_value"),
                 F.count(F.lit(1)).cast("int").alias("days")))
