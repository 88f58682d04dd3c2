"""Jobs that prepare question-answering context: corpus, vectors, neighbours and prompts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import prompts as fitting
from tidemark.operators import retrieval as rt
from tidemark.plans.history import live_history, render_history
from tidemark.plans.panels import core_wide
from tidemark.plans.questions import cycles
from tidemark.schemas import CORE_PANELS, DEFAULT_AS_OF
from tidemark.session import work_path
from tidemark.sources.stores import write_table
from tidemark.sources.tables import read_table


def build_examples(spark: SparkSession, root: str) -> DataFrame:
    return rt.build_examples(read_table(spark, root, "examples"))


def embed_text_hashed(spark: SparkSession, root: str) -> DataFrame:
    return rt.embed_hashed(build_examples(spark, root), read_table(spark, root, "questions"))


def embed_text(spark: SparkSession, root: str) -> DataFrame:
    """A vector of meaning for every example and question text, from the trained word vectors."""
    texts = build_examples(spark, root).select(F.lit("example").alias("source"), F.col("example_id").alias("id"), "question")
    asked = read_table(spark, root, "questions").select(F.lit("question"), "query_id", "question")
    return rt.embed_words(texts.unionAll(asked), read_table(spark, root, "word_vectors"), ["source", "id"])


def nearest_examples(spark: SparkSession, root: str, k: int = rt.DEFAULT_K) -> DataFrame:
    return rt.nearest_examples(read_table(spark, root, "questions"), build_examples(spark, root), k)


def nearest_examples_approx(spark: SparkSession, root: str, k: int = rt.DEFAULT_K) -> DataFrame:
    return rt.nearest_examples_approx(read_table(spark, root, "questions"), build_examples(spark, root), k)


def render_examples(spark: SparkSession, root: str) -> DataFrame:
    corpus = build_examples(spark, root)
    hits = rt.nearest_examples(read_table(spark, root, "questions"), corpus, 4)
    return rt.render_examples(hits, corpus)


def prompts(spark: SparkSession, root: str) -> DataFrame:
    """One model prompt per asked question: retrieved examples, live history and the question."""
    return rt.build_prompts(read_table(spark, root, "questions"), render_examples(spark, root),
                            render_history(spark, root))


def build_prompts(spark: SparkSession, root: str) -> DataFrame:
    """Entry job: write the prompts table and return it."""
    out = work_path(spark, "prompts")
    write_table(prompts(spark, root), out)
    return spark.read.parquet(out)


def fit_prompts(spark: SparkSession, root: str, limit: int = fitting.DEFAULT_LIMIT, k: int = rt.DEFAULT_K) -> DataFrame:
    """Entry job: write and return prompts of at most ``limit`` tokens, with varied examples and the newest history."""
    out = work_path(spark, "fitted-prompts")
    write_table(fitting.fit_prompts(read_table(spark, root, "questions"), build_examples(spark, root),
                                    live_history(spark, root), limit, k), out)
    return spark.read.parquet(out)


def context_tables(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> dict:
    tables = {name: (core_wide(spark, root, name, as_of), "date") for name in CORE_PANELS}
    tables["business_cycles"] = (cycles(spark, root), "id")
    return tables


def table_context(spark: SparkSession, root: str, n: int = 3, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return rt.table_context(context_tables(spark, root, as_of), n)
