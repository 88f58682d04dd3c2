"""Turning points, levels from the past and yield curves against plain searches and dense solves; series are made up here."""

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest

from tidemark.operators.signals import (NOISE_RATIOS, best_turns, fill_from_past, find_breaks, fit_ratio, monthly_counts,
                                        rolling_statistics, series_breaks, seasonal_adjustment, split_season, turning_points,
                                        yield_curve_factors)


def plain_turns(values):
    """Search all sequences of turns, earlier ones first."""
    n, best = len(values), (0, [])
    around = {t: values[t - 5:t + 6] for t in range(5, n - 5)}
    kinds = {t: [k for k, f in (("peak", max), ("trough", min)) if values[t] == f(w)] for t, w in around.items()}

    def extend(turns, total):
        nonlocal best
        if len(turns) > 1 and (total > best[0] or total == best[0] and [t for t, _ in turns] < [t for t, _ in best[1]]):
            best = (total, turns)
        for t in range(turns[-1][0] + 5 if turns else 5, n - 5):
            for kind in kinds[t]:
                if turns:
                    before, last = turns[-1]
                    move = (values[t] - values[before]) * (1 if kind == "peak" else -1)
                    if kind == last or move <= 0 or len(turns) > 1 and t - turns[-2][0] < 15:
                        continue
                    extend(turns + [(t, kind)], total + move)
                else:
                    extend([(t, kind)], 0)

    extend([], 0)
    return best[1]


def test_turns_match_a_search_of_all_sequences():
    r, several = random.Random(1), 0
    for _ in range(150):
        steps = [r.choice([-1, 0, 1]) * r.choice([1, 1, 3]) for _ in range(r.randint(10, 75))]
        values = list(itertools.accumulate(steps))
        want = plain_turns(values)
        assert best_turns(np.array(values)) == want
        several += len(want) > 2
    assert several > 20


def test_turning_points_table(spark):
    wave = [(f"S{k}", dt.date(2000 + m // 12, m % 12 + 1, 3), k + math.sin(m / 6)) for k in (0, 1) for m in range(60) if m % 7]
    current = spark.createDataFrame(wave + [("S1", dt.date(2001, 1, 9), None), ("ONE", dt.date(2001, 1, 1), 1.0)],
                                    "series_id string, obs_date date, value double")
    cycles = spark.createDataFrame([("Contraction", dt.date(2000, 1, 1)), ("Expansion", dt.date(2001, 1, 1)),
                                    ("Contraction", dt.date(2004, 1, 1))], "phase string, start_date date")
    rows = turning_points(current, cycles).orderBy("series_id", "month").collect()
    assert {r["series_id"] for r in rows} == {"S0", "S1"} and len(rows) == 6
    assert [(r["kind"], r["month"].year, r["cycle_date"].year) for r in rows[:3]] == [
        ("peak", 2000, 2000), ("trough", 2002, 2001), ("peak", 2003, 2004)]
    assert turning_points(current.limit(0), cycles).count() == 0


def dense(days, values, at, ratio, q):
    """Mean and variance of the level at ``at`` given all values, from the joint normal distribution after the first."""
    x, y = np.array(days[1:]) - days[0], np.array(values[1:]) - values[0]
    noise = ratio * q
    cov = q * np.minimum.outer(x, x) + noise + noise * np.eye(len(x))
    cross = q * np.minimum(x, at - days[0]) + noise
    known = np.linalg.solve(cov, np.column_stack((y, cross)))
    _, logdet = np.linalg.slogdet(cov)
    return values[0] + cross @ known[:, 0], q * (at - days[0]) + noise - cross @ known[:, 1], -.5 * (logdet + y @ known[:, 0])


def test_levels_from_the_past(spark):
    r, level, rows = random.Random(3), 0.0, []
    for k in range(60):
        level += r.gauss(0, 1)
        rows.append(("p", "A", dt.date(2020, 10, 1) + dt.timedelta(2 * k), None if k % 5 == 4 else level + r.gauss(0, 3)))
        rows.append(("p", "FLAT", rows[-1][2], 1.0))
    schema = "panel string, series_id string, date date, value double"
    got = fill_from_past(spark.createDataFrame(rows, schema), "2020-12-31").orderBy("date").collect()
    assert {g["series_id"] for g in got} == {"A"} and min(g["date"] for g in got) > dt.date(2020, 12, 31)
    seen = [(row[2].toordinal(), row[3]) for row in rows if row[1] == "A" and row[3] is not None]
    days, values = zip(*[s for s in seen if s[0] <= dt.date(2020, 12, 31).toordinal()])
    ratio, q = fit_ratio(list(days), list(values))
    assert dense(days, values, days[-1], ratio, q)[2] >= max(dense(days, values, days[-1], other, q * scale)[2]
                                                            for other in NOISE_RATIOS for scale in (.5, .9, 1, 1.1, 2)) - 1e-9
    for g in got:
        at = g["date"].toordinal()
        past = [s for s in seen if s[0] <= at]
        if past[-1][0] == at:
            assert (g["value"], g["std"]) == (past[-1][1], 0)
        else:
            mean, variance, _ = dense(*zip(*past), at, ratio, q)
            assert (g["value"], g["std"]) == (pytest.approx(mean), pytest.approx(math.sqrt(variance)))
    short = fill_from_past(spark.createDataFrame([row for row in rows if row[2] < dt.date(2021, 1, 15)], schema), "2020-12-31")
    assert {tuple(x) for x in short.collect()} <= {tuple(x) for x in got}


def test_yield_curves_match_a_dense_solve(spark):
    r, months, rows = random.Random(4), [1, 3, 6, 12, 24, 36, 60, 84, 120, 240, 360], []
    for day in range(40):
        for m in r.sample(months, r.randint(4, 11)):
            rows.append((dt.date(2020, 1, 1) + dt.timedelta(day), m, r.choice([None] + [r.uniform(0, 6)] * 9)))
    got = {g["date"]: g for g in yield_curve_factors(spark.createDataFrame(rows, "obs_date date, months int, value double")).collect()}
    for day in {row[0] for row in rows}:
        held = [(m, y) for d, m, y in rows if d == day and y is not None]
        assert (day in got) == (len(held) >= 5)
        if day in got:
            a = 0.0609 * np.array([m for m, _ in held])
            f = (1 - np.exp(-a)) / a
            design, y = np.column_stack((np.ones(len(a)), f, f - np.exp(-a))), np.array([v for _, v in held])
            fit = np.linalg.lstsq(design, y, rcond=None)[0]
            want = [len(held), *fit, math.sqrt(np.mean((design @ fit - y) ** 2))]
            assert list(got[day][1:]) == pytest.approx(want, rel=1e-6, abs=1e-7)


def test_rolling_statistics_match_daily_rows(spark):
    r, first = random.Random(5), dt.date(2020, 1, 20)
    rows = [("p", series, first + dt.timedelta(k), value) for series, pick in [
        ("A", lambda k: r.choice([None, r.uniform(-5, 5), 1.0])), ("STEP", lambda k: float(k // 90)), ("NONE", lambda k: None)]
        for k in range(500) for value in [pick(k)]]
    daily = spark.createDataFrame(rows, "panel string, series_id string, date date, value double")
    got = {(g["series_id"], g["month"], g["window_months"]): g for g in rolling_statistics(monthly_counts(daily), (1, 12)).collect()}
    number = lambda day: 12 * day.year + day.month
    last = number(rows[499][2])
    assert len(got) == 3 * (last - number(first) + 1 + last - number(first) + 1 - 11)
    for (series, month, window), g in got.items():
        held = sorted(v for _, s, day, v in rows if s == series and 0 <= number(month) - number(day) < window and v is not None)
        assert g["days"] == len(held)
        if not held:
            assert list(g[5:]) == [None] * 6
            continue
        assert (g["min_value"], g["max_value"], g["avg_value"]) == (held[0], held[-1], pytest.approx(sum(held) / len(held)))
        assert [g["p10"], g["median_value"], g["p90"]] == [held[-(-len(held) * k // 10) - 1] for k in (1, 5, 9)]


@pytest.mark.parametrize("p, weight", [(12, 129_600), (4, 1_600)])
def test_seasons_match_stacked_least_squares(p, weight):
    r = np.random.default_rng(p)
    y = r.normal(size=5 * p + 3).cumsum() + np.resize(r.normal(size=p), 5 * p + 3)
    y[[3, p + 5]] = np.nan
    n, rows = len(y), []
    row = lambda trend, season, right: rows.append((np.bincount(list(trend), list(trend.values()), n) if trend else np.zeros(n),
                                                    np.bincount(list(season), list(season.values()), n) if season else np.zeros(n), right))
    for t in range(n):
        if not np.isnan(y[t]):
            row({t: 1}, {t: 1}, y[t])
        if t >= 2:
            row({t: weight ** .5, t - 1: -2 * weight ** .5, t - 2: weight ** .5}, {}, 0)
        if t >= p:
            row({}, {t: 10, t - p: -10}, 0)
        if t >= p - 1:
            row({}, {k: 1 for k in range(t - p + 1, t + 1)}, 0)
    want = np.linalg.lstsq(np.array([np.concatenate(x[:2]) for x in rows]), np.array([x[2] for x in rows]), rcond=None)[0]
    assert np.concatenate(split_season(y, p)) == pytest.approx(want, abs=1e-6)


def test_a_made_up_season_is_recovered(spark):
    wave = [3, -1, -2, 0]
    rows = [("Q", 4, dt.date(2010 + k // 4, 3 * (k % 4) + 2, 5), 0.5 * k + wave[k % 4]) for k in range(30) if k != 7]
    rows += [("SHORT", 12, dt.date(2010, m, 1), 1.0) for m in range(1, 13)] + [("Q", 4, dt.date(2010, 2, 1), 99.0)]
    got = seasonal_adjustment(spark.createDataFrame(rows, "series_id string, per_year int, obs_date date, value double")) \
        .orderBy("period").collect()
    assert len(got) == 30 and got[7]["value"] is None and got[7]["adjusted"] is None and got[0]["period"] == dt.date(2010, 1, 1)
    assert [g["season"] for g in got] == pytest.approx([wave[k % 4] for k in range(30)], abs=1e-6)
    assert [g["trend"] for g in got] == pytest.approx([0.5 * k for k in range(30)], abs=1e-6)


def test_breaks_match_an_unpruned_search(spark):
    r, several = np.random.default_rng(8), 0
    for _ in range(25):
        y = np.concatenate([r.normal(0, 5) + r.normal(0, .3) * np.arange(k) for k in r.integers(3, 45, 4)])
        y += r.normal(0, .3, len(y))
        n, noise = len(y), np.mean(np.diff(y, 2) ** 2) / 6
        miss = lambda i, j: np.sum((np.polyval(np.polyfit(np.arange(i, j), y[i:j], 1), np.arange(i, j)) - y[i:j]) ** 2)
        best = {0: (0.0, [0])}
        for end in range(12, n + 1):
            best[end] = min((best[i][0] + miss(i, end) + 50 * math.log(n) * noise, best[i][1] + [end])
                            for i in best if i <= end - 12)
        want = best[n][1] if n >= 24 else [0, n]
        assert find_breaks(y) == want == find_breaks(1000 - 7 * y)
        several += len(want) > 2
    assert several > 5
    rows = [("S", dt.date(2020, 1, 1) + dt.timedelta(k), float(k + 50 * (k >= 30) + k % 2)) for k in range(60)] + [("ONE", dt.date(2020, 1, 1), 4.0)]
    got = series_breaks(spark.createDataFrame(rows, "series_id string, obs_date date, value double")).orderBy("series_id", "segment").collect()
    assert [(g["series_id"], g["segment"], g["observations"]) for g in got] == [("ONE", 1, 1), ("S", 1, 30), ("S", 2, 30)]
    assert got[0]["start_level"] == got[0]["end_level"] == 4.0 and got[2]["start_level"] == pytest.approx(80.5, abs=.5)
