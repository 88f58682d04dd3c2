"""Jobs that run SQL text over the stored panel and cycle tables."""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.cleaning import trim_space
from tidemark.operators.retrieval import build_examples, nearest_examples, strip_ws
from tidemark.operators.templates import adapt
from tidemark.plans.loading import NO_ROWS, refresh_panels_to
from tidemark.schemas import CORE_PANELS, DEFAULT_AS_OF
from tidemark.session import ship_package, stage_table, work_path
from tidemark.sources.stores import read_stored, stored_schemas
from tidemark.sources.tables import read_table
from tidemark.sqlrun import at_date, guarded, register_tables, run_query as run_sql

# A representative question over the registered tables: the ten lowest
# 10-year yields with their dates.
SAMPLE_QUERY = "SELECT date, dgs10 FROM yield_curve_prices ORDER BY dgs10 ASC NULLS LAST, date;"
log = logging.getLogger(__name__)

AT_ONCE = 8  # queries that run side by side


def register_panels(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, warehouse: str | None = None,
                    sql: str | None = None) -> None:
    """Register the stored wide panels and the cycles as temporary views.

    Tables in ``warehouse`` that hold the panels of ``as_of`` and of the
    present input files are read as they are; others are refreshed first.
    Without ``warehouse`` the tables are stored in a new folder.  Given
    ``sql``, only the panels that it names are needed.
    """
    warehouse = warehouse or work_path(spark, "warehouse")
    panels = [name for name in CORE_PANELS if sql is None or name in sql.lower()]
    status = {r["panel"]: r["error"] for r in refresh_panels_to(spark, root, warehouse, as_of, panels).collect()}
    tables = {"business_cycles": read_stored(spark, warehouse, "business_cycles")}
    for name, error in status.items():
        if error not in (None, NO_ROWS):
            raise RuntimeError(f"{name} could not be stored: {error}")
        tables[name] = read_stored(spark, warehouse, name) if error is None else \
            spark.createDataFrame([], stored_schemas()[name])
    register_tables(spark, tables)


def run_query(spark: SparkSession, root: str, sql: str = SAMPLE_QUERY, limit: int = 10,
              warehouse: str | None = None) -> DataFrame:
    register_panels(spark, root, warehouse=warehouse, sql=sql)
    return run_sql(spark, sql, limit=limit)


def validate_example_sql(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, execute: bool = True,
                         warehouse: str | None = None) -> DataFrame:
    """Parse, analyse and (optionally) run each distinct stored SQL text; one status row per example.

    Spark compiles SQL on the driver, so the distinct texts are streamed to it
    one partition at a time; the queries themselves run as Spark jobs over
    stored tables, several side by side.
    """
    register_panels(spark, root, as_of, warehouse)
    examples = read_table(spark, root, "examples")
    texts = examples.where(F.col("sql_query").isNotNull()).select("sql_query").distinct()

    def check(sql: str) -> tuple:
        try:
            df = spark.sql(guarded(sql))
            if execute:
                df.write.format("noop").mode("overwrite").save()  # to the end: a later row may fail
            return sql, True, None, None
        except Exception as exc:
            return sql, False, type(exc).__name__, str(exc).strip()

    with ThreadPoolExecutor(AT_ONCE) as pool:
        results = list(pool.map(check, (row["sql_query"] for row in texts.toLocalIterator())))
    status = spark.createDataFrame(results, "sql_query string, ok boolean, error_class string, error string")
    out = examples.select("example_id", "sql_query").join(status, "sql_query", "left")
    return out.select("example_id", "sql_query",
                      F.coalesce("ok", F.lit(False)).alias("ok"),
                      F.when(F.col("sql_query").isNull(), F.lit("NoSql")).otherwise(F.col("error_class")).alias("error_class"),
                      F.when(F.col("sql_query").isNull(), F.lit("example has no SQL")).otherwise(F.col("error")).alias("error"))


ANSWERS = "sql_query string, result_rows long, value double, answer string"


def store_answer(spark: SparkSession, folder: str, as_of: str, numbered: tuple[int, str]) -> None:
    """Run one SQL text to its end and store its whole result as one row; a text that fails leaves no row.

    The answer has a JSON object per result row, in the order of the result.
    """
    number, sql = numbered
    try:
        rows = spark.sql(guarded(at_date(sql, as_of)))
        names = [c if rows.columns.count(c) == 1 else f"{c}_{i}" for i, c in enumerate(rows.columns, 1)]
        last = F.col(f"`{names[-1]}`") if isinstance(rows.schema[-1].dataType, T.NumericType) else F.lit(None)
        lines = rows.toDF(*names).select(
            last.cast("double").alias("last"), F.monotonically_increasing_id().alias("position"),
            F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("line"))
        result = lines.agg(F.count("*").alias("result_rows"), F.max("last").alias("value"),
                           F.array_sort(F.collect_list(F.struct("position", "line"))).alias("lines"))
        result.select(F.lit(sql).alias("sql_query"), "result_rows",
                      F.when(F.col("result_rows") == 1, F.col("value")).alias("value"),
                      F.array_join("lines.line", "\n").alias("answer")).write.parquet(f"{folder}/text={number}")
    except Exception as exc:  # of this query alone; the others go on
        log.warning("no answer from %r: %s", sql, exc)


def stored_answers(spark: SparkSession, root: str, asked: DataFrame, as_of: str, warehouse: str | None) -> DataFrame:
    """Run each distinct ``sql_query`` of ``asked`` once over the stored tables; texts that fail have no row."""
    register_panels(spark, root, as_of, warehouse)
    folder = work_path(spark, "answers")
    spark.createDataFrame([], ANSWERS).write.parquet(f"{folder}/text=0")
    texts = asked.where(F.col("sql_query").isNotNull()).select("sql_query").distinct()
    with ThreadPoolExecutor(AT_ONCE) as pool:
        list(pool.map(partial(store_answer, spark, folder, as_of),
                      enumerate((row["sql_query"] for row in texts.toLocalIterator()), 1)))
    return spark.read.schema(ANSWERS).parquet(folder)


def answer_questions(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, warehouse: str | None = None) -> DataFrame:
    """Answer each question from the newest example that asks the same, whatever its case and spacing.

    Each SQL text needed runs once, over the stored tables, with ``as_of`` as
    the current date.  Results go from Spark to storage, never to the driver.
    """
    wording = F.lower(F.regexp_replace(trim_space("question"), r"\s+", " ")).alias("wording")
    examples = read_table(spark, root, "examples").groupBy(wording).agg(
        F.max_by(F.struct("example_id", "sql_query"), "example_id").alias("example"))
    asked = read_table(spark, root, "questions").select("query_id", wording).where("wording <> ''")
    matched = asked.join(examples, "wording", "left").select("query_id", "example.*")
    answers = stored_answers(spark, root, matched, as_of, warehouse)
    status = F.when(F.col("example_id").isNull(), "unmatched").when(F.col("result_rows").isNull(), "failed").otherwise("answered")
    return matched.join(answers, "sql_query", "left").select(
        "query_id", "example_id", status.alias("status"), "result_rows", "value", "answer")


def match_reworded(questions: DataFrame, corpus: DataFrame, max_distance: float) -> DataFrame:
    """Each asked question with its nearest example and that example's SQL, given the question's own slots.

    ``sql_query`` is NULL if the example is farther than ``max_distance`` or its question has other kinds of slots.
    """
    ship_package(corpus.sparkSession)

    @F.pandas_udf("string")
    def adapted(sql: pd.Series, example: pd.Series, asked: pd.Series) -> pd.Series:
        return pd.Series(list(map(adapt, sql, example, asked)), dtype=object)

    corpus = corpus.where(F.col("sql_query").isNotNull())
    nearest = stage_table(nearest_examples(questions, corpus, k=1).drop("rank"), "nearest")
    asked = questions.where(strip_ws("question") != "").select("query_id", F.col("question").alias("asked"))
    pairs = nearest.where(F.col("distance") <= max_distance).join(corpus.select("example_id", "question", "sql_query"), "example_id").join(asked, "query_id")
    wordings = pairs.select("sql_query", "question", "asked").distinct().withColumn(
        "own_sql", adapted("sql_query", "question", "asked"))
    near = pairs.join(wordings, ["sql_query", "question", "asked"]).select("query_id", F.col("own_sql").alias("sql_query"))
    return asked.select("query_id").join(nearest, "query_id", "left").join(near, "query_id", "left")


def answer_reworded_questions(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, max_distance: float = 0.8,
                              warehouse: str | None = None) -> DataFrame:
    """Answer questions that no example asks in the same words, by the nearest example's SQL with the asked slots.

    A question that is too far from all examples, or asks for other kinds of things, is left unmatched, not guessed.
    """
    matched = stage_table(match_reworded(read_table(spark, root, "questions"), build_examples(read_table(spark, root, "examples")),
                                         max_distance), "reworded")
    answers = stored_answers(spark, root, matched, as_of, warehouse)
    status = F.when(F.col("sql_query").isNull(), "unmatched").when(F.col("result_rows").isNull(), "failed").otherwise("answered")
    return matched.join(answers, "sql_query", "left").select(
        "query_id", "example_id", "distance", status.alias("status"), "sql_query", "result_rows", "value")
