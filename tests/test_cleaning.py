"""Value text cleaning and calendar expressions."""

import datetime as dt


from tidemark.functions import cleaning, dates

# Raw value texts as a fetch may deliver them (made up for the test; the quotes are data).
GOOD = [("'1.5'", 1.5), ("''2''", 2.0), ("1e3", 1000.0), (" 4 ", 4.0), ("5.", 5.0), (".5", 0.5), ("-2.5E-1", -0.25),
        ("+7", 7.0)]
BAD = [".", "", "1,000", "1'2", "1d", "0x1p3", "NaN", "inf", "#N/A", "1e400", "--1", "1e", None]


def test_numeral_rule(spark):
    rows = [(t,) for t, _ in GOOD] + [(t,) for t in BAD]
    df = spark.createDataFrame(rows, "v string").select("v", cleaning.clean_value("v").alias("n"))
    got = {r["v"]: r["n"] for r in df.collect()}
    for text, number in GOOD:
        assert got[text] == number, text
    for text in BAD:
        assert got[text] is None, text


def test_strip_quotes_is_idempotent(spark):
    rows = [("''2''",), ("'''",), ("a'b",), (" 'x' ",), (None,), ("'4'\n",)]
    df = spark.createDataFrame(rows, "v string")
    once = df.select(cleaning.strip_quotes("v").alias("s"))
    twice = once.select(cleaning.strip_quotes("s").alias("s"))
    assert [r.s for r in once.collect()] == [r.s for r in twice.collect()] == ["2", "", "a'b", " 'x' ", None, "4'\n"]


def test_format_date_and_month_shifts(spark):
    df = spark.createDataFrame([(dt.date(2023, 8, 31),), (dt.date(2024, 8, 31),), (dt.date(2026, 1, 15),),
                                (dt.date(999, 3, 7),)], "d date")
    r = df.select(cleaning.format_date("d").alias("t"), dates.months_ago("d", 6).alias("m6"),
                  dates.month_start("d", -1).alias("pm")).collect()
    assert r[0].t == "2023-08-31 00:00:00" and r[3].t == "0999-03-07 00:00:00"
    assert r[0].m6 == dt.date(2023, 2, 28) and r[1].m6 == dt.date(2024, 2, 29)
    assert r[2].pm == dt.date(2025, 12, 1)


def test_tickers_lose_any_white_space(spark):
    df = spark.createDataFrame([("dgs10\t",), ("\nDGS10 ",)], "s string")
    assert {r[0] for r in df.select(cleaning.normalize_ticker("s")).collect()} == {"DGS10"}
