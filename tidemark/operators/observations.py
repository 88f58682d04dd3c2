"""Cleaning, quarantine and consolidation of landed observation rows.

Each fetch resends its whole requested range, so one (series, date) arrives in
many vintages.  The current value of a key is the one from the newest fetch,
ranked by the fetch's own ``requested_at`` (never by arrival time, because
rows can land days late).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.cleaning import clean_value, coerce_numeric, normalize_ticker, strip_quotes
from tidemark.schemas import HISTORY_START
from tidemark.session import spread_rows, stage_table

CLEAN_COLUMNS = ["batch_id", "series_id", "obs_date", "value", "loaded_at", "requested_at"]
CURRENT_COLUMNS = ["series_id", "obs_date", "value", "batch_id", "requested_at", "n_vintages"]
MONTHS_PER_TASK = 50_000  # of all series, before each meets every target at every lag


def _with_batch(obs: DataFrame, batches: DataFrame) -> DataFrame:
    """Attach each row's fetch time; ``requested_at`` is NULL exactly when the batch is unknown.

    ``fetch_batches`` has one row per fetch and never a NULL ``requested_at``.
    The join keeps the planner free to broadcast it when its measured size is
    small and to sort-merge otherwise.
    """
    fetch = batches.select("batch_id", "requested_at")
    return obs.join(fetch, "batch_id", "left")


def quarantine_reason() -> F.Column:
    return (F.when(F.col("obs_date").isNull(), F.lit("null obs_date"))
            .when(F.col("requested_at").isNull(), F.lit("unknown batch_id")))


def split_observations(obs: DataFrame, batches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return (clean rows, quarantined rows with a reason).

    Clean rows have the ticker trimmed and upper-cased, the value parsed by the
    numeral rule after quote stripping, and the batch's ``requested_at``.
    Repeated rows are kept here; consolidation is insensitive to them.
    """
    joined = _with_batch(obs, batches).withColumn("reason", quarantine_reason())
    good = (joined.where(F.col("reason").isNull())
            .select("batch_id", normalize_ticker("series_id").alias("series_id"), "obs_date",
                    clean_value("value").alias("value"), "loaded_at", "requested_at"))
    bad = joined.where(F.col("reason").isNotNull()).select(
        "batch_id", "series_id", "obs_date", "value", "loaded_at", "reason")
    return good, bad


def clean_observations(obs: DataFrame, batches: DataFrame) -> DataFrame:
    """The cleaned observation table: clean rows, each distinct row once."""
    good, _ = split_observations(obs, batches)
    return good.dropDuplicates(CLEAN_COLUMNS)


def vintages(clean: DataFrame, *by: str) -> DataFrame:
    """One row per (series_id, obs_date, batch_id): the batch's best row for that key.

    Columns ``by`` tell several tables apart that are put together in ``clean``.

    Within one batch the later ``loaded_at`` wins, then the greater value with
    NULL lowest.  The aggregate combines map-side, so exact copies and hot keys
    collapse before the shuffle.
    """
    return (clean.groupBy("series_id", "obs_date", "batch_id", *by)
            .agg(F.max(F.struct("requested_at", "loaded_at", "value")).alias("w"))
            .select(*by, "series_id", "obs_date", "batch_id", F.col("w.requested_at").alias("requested_at"),
                    F.col("w.loaded_at").alias("loaded_at"), F.col("w.value").alias("value")))


def current_from_vintages(vint: DataFrame) -> DataFrame:
    """Winner per (series_id, obs_date): greatest requested_at, then batch_id, loaded_at, value."""
    return (vint.groupBy("series_id", "obs_date")
            .agg(F.max(F.struct("requested_at", "batch_id", "loaded_at", "value")).alias("w"),
                 F.count(F.lit(1)).alias("n_vintages"))
            .select("series_id", "obs_date", F.col("w.value").alias("value"), F.col("w.batch_id").alias("batch_id"),
                    F.col("w.requested_at").alias("requested_at"), "n_vintages",
                    F.col("w.loaded_at").alias("loaded_at")))


def revision_log(vint: DataFrame, *by: str) -> DataFrame:
    """Every change of a key's value from one fetch to the next, with the time at which the next change replaced it.

    A key has at most one vintage per fetch, and the windows share one shuffle and sort.  Columns ``by`` are as in
    ``vintages``.
    """
    fetches = Window.partitionBy("series_id", "obs_date", *by).orderBy("requested_at", "batch_id")
    changes = vint.withColumn("before", F.lag(F.struct("value")).over(fetches)).where(
        F.col("before").isNull() | ~F.col("before.value").eqNullSafe(F.col("value")))
    return changes.select(*by, "series_id", "obs_date", F.row_number().over(fetches).cast("long").alias("revision"), "value",
                          "batch_id", "requested_at", F.lead("requested_at").over(fetches).alias("replaced_at"))


def consolidate(clean: DataFrame) -> DataFrame:
    """Merge all vintages of clean rows into one current value per (series_id, obs_date)."""
    return current_from_vintages(vintages(clean))


def current_values(clean: DataFrame) -> DataFrame:
    """The values of ``consolidate`` alone.

    Without the number of vintages one aggregate finds them, as a fetch's rows all have its request time.
    """
    return clean.groupBy("series_id", "obs_date").agg(
        F.max(F.struct("requested_at", "batch_id", "loaded_at", "value")).alias("w")).select("series_id", "obs_date", "w.value")


def read_series(current: DataFrame, catalog: DataFrame, series: Iterable[str] | None = None,
                start: str = HISTORY_START, end: str | None = None, require_panel: bool = False) -> DataFrame:
    """Current rows of the listed series with ``start <= obs_date <= end``, tagged with their catalog panel.

    ``series=None`` takes every catalog series.  With ``require_panel`` only
    series whose catalog panel is not NULL are kept (the input of alignment).
    The date bounds are plain literals on a grouping column, so the planner
    pushes them through the consolidation into the Parquet scan.
    """
    rows = current.where(F.col("obs_date") >= F.lit(start).cast("date"))
    if end is not None:
        rows = rows.where(F.col("obs_date") <= F.lit(end).cast("date"))
    members = catalog.select(normalize_ticker("series_id").alias("series_id"), "panel")
    if series is not None:
        tickers = sorted({t.strip().upper() for t in series})
        rows = rows.where(F.col("series_id").isin(tickers))
        members = members.where(F.col("series_id").isin(tickers))
    if require_panel:
        members = members.where(F.col("panel").isNotNull())
        rows = rows.join(members, "series_id", "inner")
    else:
        rows = rows.join(members, "series_id", "left")
    return rows.select("panel", "series_id", "obs_date", "value")


def quality_report(obs: DataFrame, batches: DataFrame) -> DataFrame:
    """Per normalised ticker: raw, repeated, NULL, '.'-marked, unparseable and quarantined row counts.

    Equal rows are put together once, with their number; all counts come from that.
    """
    copies = obs.groupBy("batch_id", "series_id", "obs_date", "value", "loaded_at").agg(F.count("*").alias("n"))
    rows = _with_batch(copies, batches).withColumn("series_id", normalize_ticker("series_id"))
    rows_where = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(0))
    return rows.groupBy("series_id").agg(
        F.sum("n").alias("raw_rows"),
        (F.sum("n") - F.count("*")).alias("repeated_rows"),
        rows_where(F.col("value").isNull()).alias("null_values"),
        rows_where(F.trim(strip_quotes("value")) == F.lit(".")).alias("missing_marker"),
        rows_where(F.col("value").isNotNull() & coerce_numeric(strip_quotes("value")).isNull()).alias("unparseable"),
        rows_where(F.col("obs_date").isNull() | F.col("requested_at").isNull()).alias("quarantined"),
        F.count_distinct("batch_id").alias("batches"))


def revisions(clean: DataFrame) -> DataFrame:
    """Keys whose delivered value changed between vintages, with first and latest values."""
    rows = clean.where(F.col("value").isNotNull())
    order = F.struct("requested_at", "batch_id", "loaded_at", "value")
    return (rows.groupBy("series_id", "obs_date")
            .agg(F.countDistinct("value").alias("distinct_values"),
                 F.min(order).alias("first"), F.max(order).alias("latest"))
            .where(F.col("distinct_values") >= 2)
            .select("series_id", "obs_date", "distinct_values",
                    F.col("first.value").alias("first_value"), F.col("latest.value").alias("latest_value"),
                    (F.col("latest.value") - F.col("first.value")).alias("revision"),
                    F.col("first.requested_at").alias("first_requested_at"),
                    F.col("latest.requested_at").alias("latest_requested_at")))


def fetch_failures(batches: DataFrame, obs: DataFrame) -> DataFrame:
    """Fetches whose status is not 'ok', with delivered row counts and requested series never delivered."""
    failed = batches.where(F.lower(F.trim("status")) != F.lit("ok"))
    delivered = obs.join(failed.select("batch_id"), "batch_id", "left_semi").groupBy(
        "batch_id", normalize_ticker("series_id").alias("sid")).agg(F.count("*").alias("n"))
    delivered_rows = delivered.groupBy("batch_id").agg(F.sum("n").alias("rows_delivered"))
    requested = (failed.select("batch_id", F.explode("series_ids").alias("sid"))
                 .select("batch_id", normalize_ticker("sid").alias("sid")).where(F.col("sid").isNotNull()).distinct())
    missing = (requested.join(delivered, ["batch_id", "sid"], "left_anti")
               .groupBy("batch_id").agg(F.count(F.lit(1)).alias("missing_series")))
    return (failed.join(delivered_rows, "batch_id", "left").join(missing, "batch_id", "left")
            .select("batch_id", "panel", "status", "error", "requested_at",
                    F.coalesce("rows_delivered", F.lit(0)).cast("bigint").alias("rows_delivered"),
                    F.coalesce("missing_series", F.lit(0)).cast("bigint").alias("missing_series")))


def late_arrivals(obs: DataFrame, batches: DataFrame, threshold_seconds: int = 86400) -> DataFrame:
    """Per fetch, rows that landed more than ``threshold_seconds`` after the fetch finished."""
    fetch = batches.where(F.col("finished_at").isNotNull()).select("batch_id", "finished_at")
    delay = F.unix_micros("loaded_at") - F.unix_micros("finished_at")
    return (obs.join(fetch, "batch_id", "inner")
            .where(delay > F.lit(threshold_seconds * 1_000_000))
            .groupBy("batch_id")
            .agg(F.count(F.lit(1)).alias("late_rows"), F.max(delay).alias("max_delay_us"))
            .select("batch_id", "late_rows", F.floor(F.col("max_delay_us") / 1_000_000).cast("bigint")
                    .alias("max_delay_seconds")))


def catalog_mismatches(current: DataFrame, catalog: DataFrame) -> DataFrame:
    """Series observed but absent from the catalog, and catalog series without current rows."""
    observed = current.select("series_id").distinct().withColumn("o", F.lit(True))
    listed = catalog.select(normalize_ticker("series_id").alias("series_id")).distinct().withColumn("c", F.lit(True))
    both = observed.join(listed, "series_id", "full_outer")
    return (both.where(F.col("o").isNull() | F.col("c").isNull())
            .select("series_id", F.when(F.col("c").isNull(), F.lit("not_in_catalog"))
                    .otherwise(F.lit("never_observed")).alias("kind")))


def latest_value_per_series(current: DataFrame, as_of: str) -> DataFrame:
    """The newest non-NULL current value of every series at or before ``as_of``."""
    rows = current.where(F.col("value").isNotNull() & (F.col("obs_date") <= F.lit(as_of).cast("date")))
    return (rows.groupBy("series_id")
            .agg(F.max(F.struct("obs_date", "value", "requested_at")).alias("w"))
            .select("series_id", F.col("w.obs_date").alias("obs_date"), F.col("w.value").alias("value"),
                    F.col("w.requested_at").alias("requested_at")))


def real_time_panel(clean: DataFrame, as_of: str) -> DataFrame:
    """For every month and series, the latest value known before the month began, beside its final value.

    A value of one date holds from the month after it was loaded until a newer
    fetch replaces it.  These spans are merged per series before they are laid
    out by month, so the months multiply a few spans and not the observations.
    """
    known_from = F.add_months(F.trunc("loaded_at", "month"), 1)
    events = clean.groupBy("series_id", "obs_date", known_from.alias("since")).agg(
        F.max(F.struct("requested_at", "batch_id", "loaded_at", "value")).alias("newest"))
    dated = Window.partitionBy("series_id", "obs_date").orderBy("since")
    spans = events.select(
        "series_id", "obs_date", "since", F.lead("since").over(dated).alias("until"),
        F.max("newest").over(dated)["value"].alias("known_value"),
        F.max("newest").over(Window.partitionBy("series_id", "obs_date"))["value"].alias("final_value"))
    latest = F.max(F.struct("obs_date", "known_value", "final_value")).alias("latest")
    last_month = F.trunc(F.lit(as_of).cast("date"), "month")
    merged = spans.where(F.col("known_value").isNotNull() & (F.col("since") <= last_month)).groupBy(
        "series_id", "since", "until").agg(latest)
    end = F.least(F.add_months("until", -1), last_month)  # NULL, for a value never replaced, is passed over
    months = merged.select("series_id", "latest", F.explode(F.sequence("since", end, F.expr("INTERVAL 1 MONTH")))
                           .alias("month"))
    return months.groupBy("month", "series_id").agg(F.max("latest").alias("w")).select(
        "month", "series_id", "w.obs_date", "w.known_value", F.date_diff("month", "w.obs_date").alias("age_days"),
        "w.final_value")


def leading_indicators(current: DataFrame, targets: Iterable[str], as_of: str, max_lag: int = 12,
                       min_months: int = 24) -> DataFrame:
    """For each target and other series, the lag in months at which their yearly changes correlate most.

    Only lags with ``min_months`` common months count; ties go to the smaller
    lag.  Months, not observations, are multiplied by the lags.  The targets'
    months are few and go to every task, and a series' months lie in one task,
    so that sums over pairs are never shuffled.
    """
    monthly = current.where(F.col("value").isNotNull() & (F.col("obs_date") <= F.lit(as_of).cast("date"))).groupBy(
        "series_id", (F.year("obs_date") * 12 + F.month("obs_date")).alias("month")).agg(F.max_by("value", "obs_date").alias("value"))
    year_earlier = Window.partitionBy("series_id").orderBy("month").rangeBetween(-12, -12)
    changes = stage_table(monthly.select("series_id", "month", (F.col("value") - F.first("value").over(year_earlier)).alias("x"))
                          .where("x IS NOT NULL"), "monthly-changes")
    led = changes.where(F.col("series_id").isin(list(targets))).select(
        F.col("series_id").alias("target"), F.col("month").alias("led_month"), F.col("x").alias("y"))
    lagged = spread_rows(changes, changes.count(), MONTHS_PER_TASK, "series_id").withColumn(
        "lag_months", F.explode(F.sequence(F.lit(0), F.lit(max_lag))))
    pairs = lagged.join(F.broadcast(led), F.col("month") + F.col("lag_months") == F.col("led_month")).where(
        "target != series_id").groupBy("target", "series_id", "lag_months").agg(
        F.count("*").alias("months"),
        F.try_divide(F.covar_pop("y", "x"), F.stddev_pop("y") * F.stddev_pop("x")).alias("correlation"),
        ((F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))).alias("vary"))
    best = F.max_by(F.struct("lag_months", "months", "correlation"), F.struct(F.abs("correlation"), -F.col("lag_months")))
    return pairs.where((F.col("months") >= min_months) & F.col("vary")).groupBy("target", "series_id").agg(
        best.alias("b")).select("target", "series_id", "b.*")
