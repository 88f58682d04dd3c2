"""The corpus jobs over a folder of input tables, each taking ``(spark, folder)``.

The operators return texts, spans and ids; these jobs turn them into short digests that are easy to store and compare.
Tokenizer files are read from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.bytebpe import decode_ids, encode_texts
from tidemark.llm.contamination import find_contamination
from tidemark.llm.lines import drop_common_lines
from tidemark.llm.merkle import verify_rows
from tidemark.llm.neardup import near_duplicates
from tidemark.llm.packing import pack_documents
from tidemark.llm.runs import collapse_runs
from tidemark.llm.sharding import assign_shards
from tidemark.llm.substrings import drop_repeated_spans
from tidemark.llm.tokens import count_tokens
from tidemark.llm.toxicity import score_toxicity, train_toxicity
from tidemark.llm.vectors import nearest_vectors
from tidemark.llm.warc import read_archives, write_archives
from tidemark.session import work_path

TOXIC_SCORE = 0.3
TOKEN_LIMIT = 1024


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of the documents, by the checksum of their id, is kept from training."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, with shards of at most 64 MB of text."""
    return assign_shards(read_table(spark, folder, "documents"))


def repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document loses because an earlier document has the same run of 50 words."""
    kept = drop_repeated_spans(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest of all vectors for every 20th vector."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_vectors(vectors.where(F.col("vec_id") % 20 == 0), vectors)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents share ten words in a row with a benchmark item, and how much of them."""
    found = find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from the labels of those that are not held out."""
    docs = read_table(spark, folder, "documents")
    model = train_toxicity(docs, read_table(spark, folder, "labels").where(~held_out()))
    return score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses because at least ten documents have them."""
    kept = drop_common_lines(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC and read back what each record holds."""
    archives = write_archives(read_table(spark, folder, "pages"), work_path(spark, "warc"))
    return read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of every document: 85 % of shingles of four words in common."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle_words=4, percent=85).select(
        "doc_id", "n_shingles", "component_id")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    pieces = pack_documents(read_table(spark, folder, "documents"), tokenizer_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The number of tokens of every document, and whether it exceeds a context of 1024."""
    counts = count_tokens(read_table(spark, folder, "documents"), tokenizer_path())
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def repetition_report(docs: DataFrame) -> DataFrame:
    """How many runs of repeated words each document has, which is the most repetitive, and what is left without repeats."""
    found = collapse_runs(docs).withColumn("most", F.array_min(F.transform("runs", lambda run: F.struct(
        (-run["length"] / run["period"]).alias("order"), run["start"], run["period"], run["length"]))))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))


def encoded_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document under the multilingual vocabulary, and the bytes that they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = encode_texts(read_table(spark, folder, "documents"), path)
    keyed = encoded.withColumn("doc", F.struct("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256")))
    return decode_ids(keyed, path, id_col="doc").select("doc.*", F.sha2("decoded", 256).alias("decoded_sha256"))


def manifest_report(docs: DataFrame, received: dict[str, str]) -> DataFrame:
    """Check every document, as received, against the manifest of the original table; ``received`` as in verify_rows."""
    checked = verify_rows(docs, ["doc_id", "source", "lang", "n_chars", "text"], received)
    siblings = F.array_join(F.transform("proof", lambda run: F.concat(run["before"], run["after"])), "")
    return checked.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root",
                          "verified")
