"""Prepare a corpus for training: filter, clean, deduplicate, decontaminate and pack all documents.

Each stage takes the documents that the one before it kept.  Every row counts as a document of its own, also if its id
is null or stands elsewhere too.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.contamination import find_contamination
from tidemark.llm.joins import broadcast_if_small
from tidemark.llm.lines import drop_common_lines
from tidemark.llm.neardup import near_duplicates
from tidemark.llm.packing import pack_documents
from tidemark.llm.queries import TOXIC_SCORE, held_out, read_table, tokenizer_path
from tidemark.llm.toxicity import keep_clean, train_toxicity
from tidemark.session import keep_table, stage_table, temporary_tables, work_path


def _keyed(docs: DataFrame) -> DataFrame:
    """Store the documents as text and key: all other columns and a row number, which makes each key unique."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    key = F.struct("doc_id", F.monotonically_increasing_id().alias("row_number"), *others)
    return stage_table(docs.select(key.alias("key"), "text"), "keyed-documents")


def _numbered(keyed: DataFrame) -> DataFrame:
    """The same with id and row number alone as key, which takes less memory; the order of keys is the same."""
    return keyed.select(F.struct("key.doc_id", "key.row_number").alias("key"), "text")


def _without(keyed: DataFrame, find: Callable[[DataFrame], DataFrame], columns: list[str]) -> DataFrame:
    """Documents whose key is not among those that ``find`` returns; the tables that it staged go."""
    with temporary_tables(keyed.sparkSession):
        rejected = keep_table(find(_numbered(keyed)).select(F.col("key.row_number").alias("rejected")), "rejected")
    kept = keyed.join(broadcast_if_small(rejected), F.col("key.row_number") == F.col("rejected"), "left_anti")
    return kept.select("key.*", "text").select(*columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that are not predicted to be toxic."""
    with temporary_tables(spark):
        model = train_toxicity(docs, read_table(spark, sf_dir, "labels").where(~held_out()))
    return keep_clean(docs, model, below=TOXIC_SCORE)


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that at least ten documents share."""
    numbered = _keyed(docs).select("key.row_number", F.col("key").alias("doc"), "text")
    kept = drop_common_lines(numbered, id_col="row_number", carry=("doc",)).select("doc.*", "text")
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, with the smallest id, of each group that shares 80 % of its shingles of five words."""
    return _without(_keyed(docs), lambda numbered: near_duplicates(numbered, id_col="key").where(
        F.col("key") != F.col("component_id")), docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that share no ten words in a row with a benchmark item."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return _without(_keyed(docs), lambda numbered: find_contamination(numbered, benchmark, id_col="key").where("n_hit > 0"),
                    docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_path())


STAGES = [("toxicity", drop_toxic), ("line dedup", drop_lines), ("near duplicates", drop_near_duplicates),
          ("decontamination", drop_contaminated), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared checkpoint folder and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
