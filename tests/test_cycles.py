"""Business-cycle cleaning and the interval join, through both of its plans."""

import datetime as dt

from tidemark.operators import cycles as cy

CYC = "id int, peak_month date, trough_month date, start_date date, end_date date, phase string"


def _d(s):
    return dt.date.fromisoformat(s) if s else None


def _cycles(spark):
    rows = [(3, None, None, "2010-01-01", "2015-01-01", "Expansion "), (1, _d("2009-01-01"), None, "2008-01-01",
            "2010-01-01", "contraction"), (2, None, None, "2008-01-01", "2010-01-01", "CONTRACTION"),
            (4, None, None, "2015-01-01", None, "expansion"), (5, None, None, "2012-01-01", "2013-01-01", "boom")]
    return spark.createDataFrame([(i, p, t, _d(s), _d(e), ph) for i, p, t, s, e, ph in rows], CYC)


def test_load_cycles(spark):
    out = [tuple(r) for r in cy.load_cycles(_cycles(spark)).orderBy("id").collect()]
    assert [(r[0], r[3], r[5]) for r in out] == [(1, _d("2008-01-01"), "Contraction"),
                                                  (2, _d("2010-01-01"), "Expansion"), (3, _d("2015-01-01"), "Expansion")]
    assert out[0][1] == _d("2009-01-01") and out[2][4] is None


def test_join_cycles_at_shared_and_open_bounds(spark):
    cyc = cy.load_cycles(_cycles(spark))
    days = spark.createDataFrame([("p", "s", _d(x), 1.0) for x in
                                  ("2007-12-31", "2008-01-01", "2010-01-01", "2014-12-31", "2015-01-01", "2030-05-05")],
                                 "panel string, series_id string, date date, value double")
    tagged = sorted(tuple(r) for r in cy.join_cycles(days, cyc).collect())
    assert [(r[2].isoformat(), r[4]) for r in tagged] == [("2008-01-01", 1), ("2010-01-01", 2), ("2014-12-31", 2),
                                                          ("2015-01-01", 3), ("2030-05-05", 3)]


def _brute_inversions(days, starts):
    """Runs found by walking the days one by one; the next contraction by scanning all starts."""
    out, run = [], []
    for d, long, short in days + [(None, None, None)]:
        if d is not None and long is not None and short is not None and long < short and \
                (not run or (d - run[-1][0]).days == 1):
            run.append((d, long - short))
            continue
        if run:
            spreads = [s for _, s in run]
            nxt = min((s for s in starts if s >= run[0][0]), default=None)
            out.append((run[0][0], run[-1][0], len(run), round(min(spreads), 9),
                        round(sum(spreads) / len(spreads), 9), nxt, (nxt - run[0][0]).days if nxt else None))
            run = []
        if d is not None and long is not None and short is not None and long < short:
            run.append((d, long - short))
    return sorted(out)


def test_inversion_runs_match_brute_force(spark):
    from tidemark.operators.analytics import inversion_runs

    start = dt.date(2019, 12, 28)
    # Made-up yields: runs at the first day, across a NULL, touching the end, and of one day.
    pattern = [(1.0, 2.0), (1.5, 2.0), (2.5, 2.0), (1.0, 1.2), (None, 1.0), (0.9, 1.0), (2.0, 2.0), (3.0, 1.0),
               (1.9, 2.0), (2.0, 1.0), (1.0, 3.5), (0.5, 3.5), (1.0, None), (0.2, 0.3)]
    days = [(start + dt.timedelta(days=i), a, b) for i, (a, b) in enumerate(pattern)]
    starts = [dt.date(2019, 12, 28), dt.date(2020, 1, 2), dt.date(2020, 1, 8), dt.date(2020, 1, 8)]
    wide = spark.createDataFrame(days, "date date, dgs10 double, dgs2 double")
    got = sorted((r[0], r[1], r[2], round(r[3], 9), round(r[4], 9), r[5], r[6]) for r in
                 inversion_runs(wide, spark.createDataFrame([(s,) for s in starts], "start_date date")).collect())
    assert got == _brute_inversions(days, starts)
    assert len(got) == 6
