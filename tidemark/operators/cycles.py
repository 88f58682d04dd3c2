"""Business-cycle intervals: cleaning, selection and tagging of dated rows.

The interval table is hand-kept reference data of a few dozen rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.dates import duration_days

PHASES = ("Expansion", "Contraction")
CYCLE_COLUMNS = ["id", "peak_month", "trough_month", "start_date", "end_date", "phase"]

# The last year that a date can have; open-ended intervals run up to it.
LAST_YEAR = 9999


def normalize_phase(c) -> F.Column:
    """'Expansion' or 'Contraction' after trimming and ignoring case; anything else is NULL."""
    key = F.lower(F.trim(c))
    return F.when(key == "expansion", F.lit("Expansion")).when(key == "contraction", F.lit("Contraction"))


def load_cycles(raw: DataFrame) -> DataFrame:
    """Clean phases, merge repeated intervals, and renumber from 1 by start then end date.

    A repeated (start_date, end_date, phase) keeps the peak and trough of its
    lowest original id.  The table is small reference data, so the final
    numbering is one global window.
    """
    cleaned = raw.withColumn("phase", normalize_phase("phase")).where(F.col("phase").isNotNull())
    merged = (cleaned.groupBy("start_date", "end_date", "phase")
              .agg(F.min(F.struct("id", "peak_month", "trough_month")).alias("k"))
              .select(F.col("k.peak_month").alias("peak_month"), F.col("k.trough_month").alias("trough_month"),
                      "start_date", "end_date", "phase"))
    w = Window.orderBy(F.col("start_date").asc_nulls_last(), F.col("end_date").asc_nulls_last())
    return merged.select(F.row_number().over(w).cast("int").alias("id"), "peak_month", "trough_month",
                         "start_date", "end_date", "phase")


def filter_phase(cycles: DataFrame, phase: str, since: str | None = None) -> DataFrame:
    cond = F.lower(F.trim("phase")) == F.lit(phase.strip().lower())
    if since is not None:
        cond = cond & (F.col("start_date") >= F.lit(since).cast("date"))
    return cycles.where(cond)


def with_duration(cycles: DataFrame) -> DataFrame:
    return cycles.select("id", "phase", "start_date", "end_date",
                         duration_days("start_date", "end_date").cast("int").alias("days"))


def phase_durations(cycles: DataFrame) -> DataFrame:
    d = with_duration(cycles).where(F.col("days").isNotNull())
    return d.groupBy("phase").agg(F.count(F.lit(1)).alias("intervals"), F.min("days").alias("min_days"),
                                  F.max("days").alias("max_days"), F.avg("days").alias("mean_days"))


def longest(cycles: DataFrame, phase: str = "Expansion", since: str = "2000-01-01", k: int = 3) -> DataFrame:
    """The k longest intervals of a phase starting on or after ``since``; running ones sort last."""
    rows = filter_phase(cycles, phase, since).withColumn("days", duration_days("start_date", "end_date"))
    top = rows.orderBy(F.col("days").desc_nulls_last(), F.col("start_date").asc()).limit(k)
    w = Window.orderBy(F.col("days").desc_nulls_last(), F.col("start_date").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "start_date", "end_date")


def phase_bounds(cycles: DataFrame, phase: str) -> DataFrame:
    """Distinct dates: the latest start and the latest end of a phase, found independently."""
    b = filter_phase(cycles, phase).agg(F.max("start_date").alias("s"), F.max("end_date").alias("e"))
    return (b.select(F.explode(F.array("s", "e")).alias("date")).where(F.col("date").isNotNull()).distinct())


def rows_at_phase_bounds(df: DataFrame, cycles: DataFrame, phase: str, time: str = "date") -> DataFrame:
    """Rows dated at the phase's latest start or latest end (a semi join to at most two dates)."""
    bounds = phase_bounds(cycles, phase).withColumnRenamed("date", time)
    return df.join(F.broadcast(bounds), time, "left_semi")


def join_cycles(df: DataFrame, cycles: DataFrame, time: str = "date", how: str = "inner") -> DataFrame:
    """Tag each row with every interval [start_date, end_date) containing its date.

    A NULL end date is open-ended.  Intervals are expanded into the years they
    cover and joined on the year, so adaptive execution can broadcast them or
    shuffle and split a crowded year, by the sizes it measures.
    """
    iv = cycles.select(F.col("id").alias("cycle_id"), F.col("start_date").alias("_start"),
                       F.col("end_date").alias("_end"), "phase")
    iv = iv.withColumn("_year", F.explode(F.sequence(F.year("_start"), F.coalesce(F.year("_end"), F.lit(LAST_YEAR)))))
    day = F.col(time)
    inside = (day >= F.col("_start")) & (F.col("_end").isNull() | (day < F.col("_end")))
    return df.join(iv, (F.year(day) == F.col("_year")) & inside, how).drop("_start", "_end", "_year")
