"""What single series tell: their turning points, their level without later data, and the shape of the yield curve."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import ship_package

# ---- turning points -------------------------------------------------------------------------

EXTREME_WITHIN = 5  # months before and after that a turn is compared with, and between neighbouring turns at least
SAME_KIND_APART = 15
KINDS = ["peak", "trough"]


def best_turns(values: np.ndarray) -> list[tuple[int, str]]:
    """The alternating peaks and troughs of a monthly series with the greatest sum of moves; ties go to earlier turns.

    ``values`` are integers, so that equal sums are equal.  ``total[kind][i, j]`` is the best sum of a sequence that
    begins with a turn of that kind at i and the next turn at j.  It is found from the last j back.
    """
    n, none = len(values), np.iinfo(np.int64).min
    if n < 3 * EXTREME_WITHIN:
        return []
    around = np.lib.stride_tricks.sliding_window_view(values, 2 * EXTREME_WITHIN + 1)
    inside = slice(EXTREME_WITHIN, n - EXTREME_WITHIN)
    turn = np.zeros((2, n), bool)
    turn[0, inside], turn[1, inside] = values[inside] == around.max(axis=1), values[inside] == around.min(axis=1)
    total = np.full((2, n, n + SAME_KIND_APART), none)
    months = np.arange(n)
    for j in range(n - 1, EXTREME_WITHIN - 1, -1):
        for kind, sign in ((0, 1), (1, -1)):
            move = sign * (values[:j] - values[j])
            starts = np.flatnonzero(turn[kind, :j] & turn[1 - kind, j] & (move > 0) & (months[:j] <= j - EXTREME_WITHIN))
            if len(starts):
                later = np.maximum.accumulate(total[1 - kind, j, ::-1])[::-1]  # best sum with the turn after j here or later
                onward = later[np.maximum(j + EXTREME_WITHIN, starts + SAME_KIND_APART).clip(max=n)]
                total[kind, starts, j] = move[starts] + np.maximum(onward, 0)
    best = total.max()
    if best == none:
        return []
    i, j, kind = min((i, j, kind) for kind, i, j in np.argwhere(total == best).tolist())
    turns = [(i, KINDS[kind])]
    while True:
        turns.append((j, KINDS[1 - kind]))
        after = total[1 - kind, j, max(j + EXTREME_WITHIN, i + SAME_KIND_APART):]
        if not len(after) or after.max() == none:
            return turns
        i, j, kind = j, max(j + EXTREME_WITHIN, i + SAME_KIND_APART) + int(after.argmax()), 1 - kind


def _turns_of_series(pdf: pd.DataFrame) -> pd.DataFrame:
    monthly = pdf.set_index(pd.PeriodIndex(pdf["month"], freq="M"))["millionths"].sort_index()
    monthly = monthly.reindex(pd.period_range(monthly.index[0], monthly.index[-1], freq="M")).ffill().astype("int64")
    turns = best_turns(monthly.to_numpy())
    return pd.DataFrame({"series_id": pdf["series_id"].iloc[0], "month": pd.to_datetime([monthly.index[i].start_time for i, _ in turns]),
                         "kind": pd.Series([kind for _, kind in turns], dtype=object), "value": [monthly.iloc[i] / 1e6 for i, _ in turns]})


def turning_points(current: DataFrame, cycles: DataFrame) -> DataFrame:
    """Peaks and troughs of every series, each with the nearest start of a contraction or an expansion.

    A month without observations keeps the value before.  Values count to six places.  A series has at most one row for
    each month here, so it fits in one task.
    """
    ship_package(current.sparkSession)
    monthly = current.where("value IS NOT NULL").groupBy("series_id", F.trunc("obs_date", "month").alias("month")).agg(
        F.max_by("value", "obs_date").alias("value"))
    exact = monthly.select("series_id", "month", (F.round("value", 6).cast("decimal(24,6)") * 1_000_000).cast("long").alias("millionths"))
    turns = exact.groupBy("series_id").applyInPandas(_turns_of_series, "series_id string, month date, kind string, value double")
    kind = F.when(F.lower(F.trim("phase")) == "contraction", "peak").otherwise("trough")
    starts = cycles.groupBy(kind.alias("kind")).agg(F.collect_set("start_date").alias("starts"))
    nearest = F.array_min(F.transform("starts", lambda day: F.struct(F.abs(F.datediff("month", day)).alias("days"), day.alias("day"))))
    return turns.join(starts, "kind", "left").select("series_id", "month", "kind", "value", nearest["day"].alias("cycle_date"))


# ---- levels known at the time ---------------------------------------------------------------

NOISE_RATIOS = [0, 1, 4, 16, 64, 256]  # variance of an observation's noise over that of a day's move


def filter_levels(days: list[float], values: list[float], ratio: float) -> tuple[list[float], list[float], float, float]:
    """Kalman filter of a noisy random walk, known only from the first value on.

    Returns the level after each value, its variance in units of a day's variance q, and two sums over the surprises:
    of the logarithms of their variances, and of their squares over those.
    """
    level, spread = values[0], float(ratio)
    levels, spreads, logs, squares = [level], [spread], 0.0, 0.0
    for k in range(1, len(values)):
        ahead = spread + days[k] - days[k - 1]
        surprise, variance = values[k] - level, ahead + ratio
        level += ahead / variance * surprise
        spread = ahead * ratio / variance
        levels.append(level)
        spreads.append(spread)
        logs += math.log(variance)
        squares += surprise * surprise / variance
    return levels, spreads, logs, squares


def fit_ratio(days: list[float], values: list[float]) -> tuple[float, float]:
    """The likeliest noise ratio, the smaller of equals, and with it the likeliest variance of a day's move."""
    n, found = len(values) - 1, []
    for ratio in NOISE_RATIOS:
        _, _, logs, squares = filter_levels(days, values, ratio)
        found.append((n * math.log(squares / n) + logs, ratio, squares / n))
    return min(found)[1:]


def fill_from_past(aligned: DataFrame, fit_until: str, least: int = 10) -> DataFrame:
    """Grid dates after ``fit_until`` with the observed value, or else the level expected from the values so far.

    ``std`` is the standard deviation of that level and 0 for observed values.  The noise is fitted on the values up to
    ``fit_until`` alone, so no later observation changes an earlier row.  Series with fewer than ``least`` values until
    then, or with equal ones only, are left out.
    """
    ship_package(aligned.sparkSession)
    limit = np.datetime64(fit_until).astype("datetime64[D]").astype(int)

    def fill(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date")
        x = pd.to_datetime(pdf["date"]).to_numpy(dtype="datetime64[D]").astype(np.int64)
        y = pdf["value"].to_numpy(dtype=float, na_value=np.nan)
        seen = ~np.isnan(y)
        days, values = x[seen].astype(float), y[seen]
        known = int((days <= limit).sum())
        if known < least or (values[:known] == values[0]).all():
            return pdf.iloc[:0].assign(std=0.0)
        ratio, q = fit_ratio(days[:known].tolist(), values[:known].tolist())
        levels, spreads, *_ = filter_levels(days.tolist(), values.tolist(), ratio)
        later = x > limit
        x, y, last = x[later], y[later], (np.cumsum(seen) - 1)[later]
        std = np.sqrt(q * (np.array(spreads)[last] + x - days[last]))
        return pdf[later].assign(value=np.where(np.isnan(y), np.array(levels)[last], y), std=np.where(np.isnan(y), std, 0.0))

    return aligned.select("panel", "series_id", "date", "value").groupBy("panel", "series_id").applyInPandas(
        fill, "panel string, series_id string, date date, value double, std double")


# ---- yield curve ----------------------------------------------------------------------------

DECAY = 0.0609  # by month of maturity; the curvature's weight is greatest at about 30 months


def yield_curve_factors(yields: DataFrame, least: int = 5) -> DataFrame:
    """Level, slope and curvature of each day's curve by least squares over the tenors that it has.

    ``yields`` has (obs_date, months, value).  The variances and covariances of a day give the fit in closed form.
    """
    a = F.lit(DECAY) * F.col("months")
    points = yields.where("value IS NOT NULL").select("obs_date", F.col("value").alias("y"), ((1 - F.exp(-a)) / a).alias("f"),
                                                      F.exp(-a).alias("e")).withColumn("g", F.col("f") - F.col("e"))
    days = points.groupBy("obs_date").agg(
        F.count("*").cast("int").alias("tenors"), F.collect_list(F.struct("f", "g", "y")).alias("points"),
        *(F.avg(c).alias(c) for c in "fgy"), F.var_pop("f").alias("ff"), F.var_pop("g").alias("gg"),
        *(F.covar_pop(*pair).alias(pair) for pair in ("fg", "fy", "gy"))).where(F.col("tenors") >= least)
    fitted = days.select("*", F.expr("(fy * gg - gy * fg) / (ff * gg - fg * fg)").alias("slope"),
                         F.expr("(gy * ff - fy * fg) / (ff * gg - fg * fg)").alias("curvature")).withColumn(
        "level", F.expr("y - slope * f - curvature * g"))
    misses = F.expr("aggregate(points, 0D, (sum, p) -> sum + pow(p.y - level - slope * p.f - curvature * p.g, 2))")
    return fitted.select(F.col("obs_date").alias("date"), "tenors", "level", "slope", "curvature",
                         F.sqrt(misses / F.col("tenors")).alias("fit_error"))


# ---- rolling statistics ---------------------------------------------------------------------

def monthly_counts(daily: DataFrame) -> DataFrame:
    """One row for each series and month: its distinct values, ascending, with the number of days of each.

    Summaries of several months merge without loss, and a month has at most 31 values however many series there are.
    """
    values = daily.groupBy("panel", "series_id", F.trunc("date", "month").alias("month"), "value").agg(F.count("*").alias("days"))
    held = F.when(F.col("value").isNotNull(), F.struct("value", "days"))  # months without values keep their row
    return values.groupBy("panel", "series_id", "month").agg(F.array_sort(F.collect_list(held)).alias("held")).select(
        "panel", "series_id", "month", F.col("held.value").alias("values"), F.col("held.days").alias("days"))


ROLLING = ("panel string, series_id string, month date, window_months int, days long, min_value double, max_value double, "
           "avg_value double, p10 double, median_value double, p90 double")


def rolling_statistics(summaries: DataFrame, windows: tuple[int, ...] = (12, 60, 120)) -> DataFrame:
    """Statistics of every series over windows of whole months, from ``monthly_counts`` alone.

    A window needs its first month to be in the panel.  Quantiles are values of the window: the one at position q n of
    its n days in ascending order, rounded up.  A window without values has 0 days and no statistics.
    """
    ship_package(summaries.sparkSession)
    columns = [column.split()[0] for column in ROLLING.split(", ")]

    def roll(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf, rows = pdf.sort_values("month"), []
        values, days = pdf["values"].tolist(), pdf["days"].tolist()
        for months in windows:
            for end in range(months, len(pdf) + 1):
                value, count = (np.concatenate(part[end - months:end]) for part in (values, days))
                order = np.argsort(value, kind="stable")
                value, until = value[order].astype(float), np.cumsum(count[order])
                month, n = pdf["month"].iloc[end - 1], int(until[-1]) if len(until) else 0
                found = [None] * 6
                if n:
                    at = np.searchsorted(until, [math.ceil(n / 10), math.ceil(n / 2), math.ceil(n * 9 / 10)])
                    found = [value[0], value[-1], float(value @ count[order]) / n, *value[at]]
                rows.append((pdf["panel"].iloc[0], pdf["series_id"].iloc[0], month, months, n, *found))
        return pd.DataFrame(rows, columns=columns).astype({c: float for c in columns[5:]})

    return summaries.groupBy("panel", "series_id").applyInPandas(roll, ROLLING)


# ---- seasonal adjustment --------------------------------------------------------------------

SMOOTHNESS = {12: 129_600, 4: 1_600}  # weight of the trend's bends, by periods a year
SEASON_STAYS = 100  # weight of the season's change from one year to the next


def split_season(y: np.ndarray, p: int) -> tuple[np.ndarray, np.ndarray]:
    """Trend and season of a series with ``p`` periods a year, NaN where missing, by penalised least squares.

    The trend bends little, the season changes little from year to year, and any year of it adds up to about nothing.
    """
    n, one = len(y), np.eye(len(y))
    seen = ~np.isnan(y)
    bends = np.diff(one, 2, axis=0)
    changes = one[p:] - one[:-p]
    years = np.lib.stride_tricks.sliding_window_view(one, p, axis=0).sum(axis=2)
    data = np.diag(seen.astype(float))
    system = np.block([[data + SMOOTHNESS[p] * bends.T @ bends, data],
                       [data, data + SEASON_STAYS * changes.T @ changes + years.T @ years]])
    solved = np.linalg.solve(system, np.tile(np.where(seen, y, 0.0), 2))
    return solved[:n], solved[n:]


def seasonal_adjustment(observed: DataFrame) -> DataFrame:
    """Split every series into trend, season and rest; ``observed`` has (series_id, per_year, obs_date, value).

    A period's value is its latest one.  Series that lack two values for some month or quarter of the year are left out.
    A series has one row for each period, so it fits in one task.
    """
    ship_package(observed.sparkSession)
    period = F.when(F.col("per_year") == 12, F.trunc("obs_date", "month")).otherwise(F.trunc("obs_date", "quarter"))
    latest = observed.where("value IS NOT NULL").groupBy("series_id", "per_year", period.alias("period")).agg(
        F.max_by("value", "obs_date").alias("value"))

    def adjust(pdf: pd.DataFrame) -> pd.DataFrame:
        p = int(pdf["per_year"].iloc[0])
        y = pdf.set_index(pd.PeriodIndex(pdf["period"], freq="M" if p == 12 else "Q"))["value"].sort_index()
        y = y.reindex(pd.period_range(y.index[0], y.index[-1], freq=y.index.freq))
        part = y.index.month if p == 12 else y.index.quarter
        if np.bincount(part[y.notna()], minlength=p + 1)[1:].min() < 2:
            return pdf.iloc[:0][["series_id", "period", "value"]].assign(trend=0.0, season=0.0, adjusted=0.0)
        value = y.to_numpy(dtype=float)
        trend, season = split_season(value, p)
        return pd.DataFrame({"series_id": pdf["series_id"].iloc[0], "period": y.index.start_time, "value": value,
                             "trend": trend, "season": season, "adjusted": value - season})

    return latest.groupBy("series_id").applyInPandas(
        adjust, "series_id string, period date, value double, trend double, season double, adjusted double")


# ---- breaks ---------------------------------------------------------------------------------

SEGMENT_LEAST = 12
BREAK_COST = 50  # of each segment, times the logarithm of the length and the noise of a single value


def find_breaks(y: np.ndarray) -> list[int]:
    """Where the segments of the best cut into straight lines begin, and the end of the last.

    The best cut of every beginning is built from those of shorter ones.  A start that is already worse than a break
    here stays worse, and is dropped as soon as a segment from here on can be long enough.
    """
    n = len(y)
    noise = float(np.mean(np.diff(y, 2) ** 2)) / 6 if n > 2 else 0.0
    if n < 2 * SEGMENT_LEAST or noise == 0:
        return [0, n]
    x, y, cost = np.arange(n) - n / 2, y - y.mean(), BREAK_COST * math.log(n) * noise
    sums = np.array([np.concatenate(([0.0], np.cumsum(part))) for part in (x, y, x * x, x * y, y * y)])
    best, back = np.full(n + 1, np.inf), np.zeros(n + 1, int)
    best[0], starts, until = 0.0, np.array([0]), np.full(n + 1, n + 1)
    for end in range(SEGMENT_LEAST, n + 1):
        if end - SEGMENT_LEAST >= SEGMENT_LEAST:
            starts = np.append(starts, end - SEGMENT_LEAST)
        starts = starts[until[starts] > end]
        length = end - starts
        sx, sy, sxx, sxy, syy = sums[:, end, None] - sums[:, starts]
        across, up = sxx - sx * sx / length, sxy - sx * sy / length
        total = best[starts] + np.maximum(syy - sy * sy / length - up * up / across, 0.0)
        first = int(total.argmin())
        best[end], back[end] = total[first] + cost, starts[first]
        worse = starts[total > best[end]]
        until[worse] = np.minimum(until[worse], end + SEGMENT_LEAST)
    cuts = [n]
    while cuts[-1]:
        cuts.append(int(back[cuts[-1]]))
    return cuts[::-1]


def series_breaks(current: DataFrame) -> DataFrame:
    """The segments between the breaks of every series' level or trend, each with its line's first and last value."""
    ship_package(current.sparkSession)

    def cut(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("obs_date")
        y, dates, rows = pdf["value"].to_numpy(dtype=float), pdf["obs_date"].tolist(), []
        cuts = find_breaks(y)
        for number, (start, end) in enumerate(zip(cuts, cuts[1:]), 1):
            x, part = np.arange(end - start) - (end - start - 1) / 2, y[start:end]
            slope = x @ part / (x @ x) if end - start > 1 else 0.0
            rows.append((pdf["series_id"].iloc[0], number, dates[start], dates[end - 1], end - start,
                         part.mean() + slope * x[0], part.mean() + slope * x[-1]))
        return pd.DataFrame(rows, columns=["series_id", "segment", "start_date", "end_date", "observations", "start_level", "end_level"])

    return current.where("value IS NOT NULL").select("series_id", "obs_date", "value").groupBy("series_id").applyInPandas(
        cut, "series_id string, segment int, start_date date, end_date date, observations long, start_level double, end_level double")
