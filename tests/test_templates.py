"""Questions answered by the SQL of similar examples; vectors and wordings are made up here."""

import os

from pyspark.sql import functions as F

from tidemark.operators.retrieval import build_examples
from tidemark.operators.templates import adapt, slots
from tidemark.plans.sqljobs import match_reworded
from tidemark.sources.tables import read_table

PEAK = "SELECT MAX(dgs3mo) AS v FROM yield_curve_prices WHERE date BETWEEN DATE'2017-01-01' AND DATE'2017-12-31'"


def test_slots():
    assert slots("Top THREE 10-year and two - month rates since 2019, 1.5 or 1899?") == [
        ("number", "3"), ("tenor", "dgs10"), ("tenor", "dgs2mo"), ("year", "2019"), ("number", "1899")]
    assert slots("someone asked often about a tenfold rise in v2") == []


def test_adapted_sql():
    assert adapt(PEAK, "Peak 3-month rate in 2017?", "peak ten-year yield in 2020") == PEAK.replace("dgs3mo", "dgs10").replace("2017", "2020")
    assert adapt(PEAK, "Peak 3-month rate in 2017?", "peak in 2020 of the 10-year yield") is None
    shift = "SELECT a FROM t WHERE d > add_months(trunc(current_date(), 'MM'), -12) AND b = 12 AND e > DATE'2012-12-12' LIMIT 12"
    assert adapt(shift, "last twelve months", "last 6 months") == shift.replace("-12)", "-6)").replace("LIMIT 12", "LIMIT 6")
    swap = "SELECT dgs2 - dgs10 FROM t"
    assert adapt(swap, "2-year less 10-year", "10-year less 2-year") == "SELECT dgs10 - dgs2 FROM t"


def test_matches(spark):
    vector = lambda *start: [float(x) for x in start] + [0.0] * (32 - len(start))
    corpus = spark.createDataFrame([(1, "Peak 3-month rate in 2017?", PEAK, vector(1)), (2, "No SQL in 2017", None, vector(0, 1))],
                                   "example_id long, question string, sql_query string, embedding array<float>")
    asked = spark.createDataFrame([(1, "Highest 1-month rate in 2018", vector(.9)), (2, "Who are you?", vector(.9)),
                                   (3, "Highest 1-month rate in 2018", vector(0, 1)), (4, " ", vector(1)), (5, "No vector", None)],
                                  "query_id long, question string, embedding array<float>")
    got = {r["query_id"]: r for r in match_reworded(asked, corpus, 0.8).collect()}
    assert {k: (r["example_id"], r["sql_query"]) for k, r in got.items()} == {
        1: (1, PEAK.replace("3mo", "1mo").replace("2017", "2018")), 2: (1, None), 3: (1, None), 5: (None, None)}
    assert got[3]["distance"] == 2.0


def test_held_out_wordings(spark, data_dir):
    """Questions whose own wording is taken out of the examples get the same SQL from another one, or none."""
    root = os.path.join(data_dir, "sf0.1")
    corpus = build_examples(read_table(spark, root, "examples")).where("sql_query IS NOT NULL")
    known = corpus.select(F.col("example_id").alias("query_id"), "question", "embedding", F.col("sql_query").alias("right_sql"))
    half = F.col("example_id") % 2 == 0
    found = match_reworded(known.where(F.col("query_id") % 2 == 1), corpus.where(half), 0.8).join(known, "query_id")
    answered, right = found.agg(F.count("sql_query"), F.count_if(F.col("sql_query") == F.col("right_sql"))).first()
    print(f"answered {answered}, right {right} of {found.count()}")
    assert answered and right >= 0.5 * answered
