"""Year-over-year change against a dictionary lookup of the same series a year earlier."""

import datetime as dt

from tidemark.operators.analytics import year_over_year


def _year_earlier(d):
    try:
        return d.replace(year=d.year - 1)
    except ValueError:  # 29 February goes to 28 February
        return d.replace(year=d.year - 1, day=28)


def test_year_over_year_matches_lookup(spark):
    rows = []
    start = dt.date(2023, 2, 20)
    for i in range(480):
        d = start + dt.timedelta(days=i)
        rows.append(("p", "A", d, float(i % 37) - 5.0))
        # Series B has gaps, NULLs and zeros, so some year-earlier rows are absent, NULL or zero.
        if i % 3:
            rows.append(("p", "B", d, None if i % 11 == 0 else float(i % 4)))
    df = spark.createDataFrame(rows, "panel string, series_id string, date date, value double")
    got = {(r.series_id, r.date): (r.prior_value, r.change, r.pct_change) for r in year_over_year(df).collect()}
    lookup = {(s, d): v for _, s, d, v in rows}
    assert len(got) == len(rows)
    for _, s, d, v in rows:
        prior = lookup.get((s, _year_earlier(d)))
        change = None if v is None or prior is None else v - prior
        pct = None if v is None or not prior else (v / prior - 1) * 100
        g = got[(s, d)]
        assert g[0] == prior and g[1] == change, (s, d, g, prior)
        assert (g[2] is None and pct is None) or abs(g[2] - pct) < 1e-9, (s, d, g, pct)
    assert got[("A", dt.date(2024, 3, 1))][0] == lookup[("A", dt.date(2023, 3, 1))]
    assert got[("A", dt.date(2024, 2, 29))][0] == lookup[("A", dt.date(2023, 2, 28))]


def test_monthly_summary_takes_the_last_day_even_when_null(spark):
    from tidemark.operators.analytics import monthly_summary

    rows = [("p", "A", dt.date(2024, 1, 30), 1.0), ("p", "A", dt.date(2024, 1, 31), None),
            ("p", "A", dt.date(2024, 2, 1), 4.0), ("p", "A", dt.date(2024, 2, 29), 6.0),
            ("p", "B", dt.date(2024, 1, 31), 2.0)]
    df = spark.createDataFrame(rows, "panel string, series_id string, date date, value double")
    got = {(r.series_id, r.month): (r.last_value, r.avg_value, r.days) for r in monthly_summary(df).collect()}
    assert got == {("A", dt.date(2024, 1, 1)): (None, 1.0, 2), ("A", dt.date(2024, 2, 1)): (6.0, 5.0, 2),
                   ("B", dt.date(2024, 1, 1)): (2.0, 2.0, 1)}
