"""SQL over stored tables: answers to asked questions, and the check of example SQL."""

import json
import os
import shutil

import pytest
from pyspark.sql import functions as F

from tidemark.plans.sqljobs import answer_questions, run_query, validate_example_sql
from tidemark.schemas import TABLE_SCHEMAS
from tidemark.sqlrun import at_date

# Made-up examples: a later one replaces an earlier one with the same question; some can't be run.
EXAMPLES = [
    (1, "What is today?", "SELECT 'old'"),
    (2, " what  IS\ttoday? ", "SELECT 'current_date()' AS text, datediff(current_date(), DATE'2026-01-01') AS days;"),
    (3, "Cycles?", "SELECT id, phase FROM business_cycles WHERE id <= 3 ORDER BY id DESC"),
    (4, "No SQL?", None),
    (5, "Drop it?", "DROP VIEW business_cycles"),
    (6, "Late failure?", "SELECT 1 / (id - 6) AS x FROM business_cycles ORDER BY id"),
    (7, "Nothing?", "SELECT date, unrate FROM economic_indicators WHERE date < DATE'1900-01-01'"),
    (8, "Phase?", "SELECT phase FROM business_cycles WHERE id = 1"),
]
QUESTIONS = ["What is today?", "cycles?", "No SQL?", "Drop it?", "Late failure?", "Nothing?", "PHASE? ", "Unheard of?", " \t", None]


@pytest.fixture(scope="module")
def tables(spark, data_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    for name in ("observations", "fetch_batches", "series_catalog", "business_cycles"):
        shutil.copy(os.path.join(data_dir, "sf0.001", f"{name}.parquet"), root)
    for name, rows, columns in (("examples", EXAMPLES, ["example_id", "question", "sql_query"]),
                                ("questions", list(enumerate(QUESTIONS)), ["query_id", "question"])):
        schema = TABLE_SCHEMAS[name]
        given = spark.createDataFrame(rows, ", ".join(f"{c} {schema[c].dataType.simpleString()}" for c in columns))
        given.select(*((F.col(f.name) if f.name in columns else F.lit(None)).cast(f.dataType).alias(f.name)
                       for f in schema)).write.parquet(f"{root}/{name}.parquet")
    return root


def test_questions_are_answered_from_stored_tables(spark, tables, scratch):
    rows = {r.query_id: r for r in answer_questions(spark, tables, warehouse=scratch).collect()}
    assert {i: (r.example_id, r.status, r.result_rows, r.value) for i, r in rows.items()} == {
        0: (2, "answered", 1, 180.0), 1: (3, "answered", 3, None), 2: (4, "failed", None, None),
        3: (5, "failed", None, None), 4: (6, "failed", None, None), 5: (7, "answered", 0, None),
        6: (8, "answered", 1, None), 7: (None, "unmatched", None, None)}
    assert json.loads(rows[0].answer) == {"text": "current_date()", "days": 180}
    assert [json.loads(line)["id"] for line in rows[1].answer.splitlines()] == [3, 2, 1]
    assert rows[5].answer == "" and rows[2].answer is None
    # Stored tables give what freshly prepared ones give.
    sql = "SELECT * FROM economic_indicators ORDER BY date DESC"
    assert run_query(spark, tables, sql, warehouse=scratch).collect() == run_query(spark, tables, sql).collect()


def test_example_sql_is_checked_to_its_last_row(spark, tables, scratch):
    assert {r.example_id: r.ok for r in validate_example_sql(spark, tables, warehouse=scratch).collect()} == {
        1: True, 2: True, 3: True, 4: False, 5: False, 6: False, 7: True, 8: True}


def test_only_a_real_current_date_is_replaced():
    sql = "SELECT CURRENT_DATE, current_date ( ), 'it''s current_date', `current_date` -- current_date\n"
    assert at_date(sql, "2020-01-01") == \
        "SELECT DATE'2020-01-01', DATE'2020-01-01', 'it''s current_date', `current_date` -- current_date\n"
