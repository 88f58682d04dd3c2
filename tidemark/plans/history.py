"""Jobs over chat messages and asked questions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.cleaning import trim_space
from tidemark.operators import history as hi
from tidemark.session import stage_table, work_path
from tidemark.sources.stores import write_table
from tidemark.sources.tables import read_table


def messages(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned messages: copies once, roles normalised, unusable rows left out."""
    return hi.clean_messages(read_table(spark, root, "messages"))


def ingest_messages_to(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write the cleaned messages table and its quarantine under ``out``; return the cleaned table."""
    good, bad = hi.split_messages(read_table(spark, root, "messages"))
    write_table(bad, f"{out}/quarantine")
    write_table(good, f"{out}/messages")
    return spark.read.parquet(f"{out}/messages")


def ingest_messages(spark: SparkSession, root: str) -> DataFrame:
    return ingest_messages_to(spark, root, work_path(spark, "messages"))


def live_history(spark: SparkSession, root: str, ttl: int = hi.DEFAULT_TTL) -> DataFrame:
    return hi.live_history(messages(spark, root), read_table(spark, root, "questions"), ttl)


def render_history(spark: SparkSession, root: str, ttl: int = hi.DEFAULT_TTL) -> DataFrame:
    return hi.render_history(live_history(spark, root, ttl))


def session_activity(spark: SparkSession, root: str, ttl: int = hi.DEFAULT_TTL) -> DataFrame:
    return hi.session_activity(messages(spark, root), ttl)


def answered_exchanges(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Questions of a session with text, joined to their answers (query_id, answer)."""
    asked = questions.where(F.col("session_id").isNotNull() & F.col("question").isNotNull()
                            & (trim_space("question") != F.lit("")))
    return asked.join(answers, "query_id").select("query_id", "session_id", "asked_at", "question", "answer")


def append_history_to(spark: SparkSession, root: str, store: str, answers: DataFrame) -> DataFrame:
    """Append each answered exchange to the stored messages table at ``store``; return the appended rows.

    The stored table is only appended to, never rewritten.  The appended rows
    are computed and staged first, so the write and the returned rows come
    from the same evaluation.
    """
    current = spark.read.parquet(store) if _exists(spark, store) else messages(spark, root)
    exchanges = answered_exchanges(read_table(spark, root, "questions"), answers)
    appended = stage_table(hi.exchanges_to_messages(current, exchanges), "appended-messages")
    appended.withColumn("received_at", F.col("ts")).write.mode("append").parquet(store)
    return appended


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
