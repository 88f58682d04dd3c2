"""Extendible hashing: put documents into shards that fit a byte limit by splitting only the shards that are too large.

A document's place is the hash of its id.  The directory maps the leading bits of the hash to a shard.  All documents
start in one shard without bits; a shard over the limit splits on its next bit, the others stay as they are.  So a
document's shard depends on the sizes along its own prefix alone, and a growing corpus moves only the documents of the
shards that split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import stage_table

BITS_PER_ROUND = 12
HASH_BITS = 60


def _prefix(bits: int | Column, value: Column, of: int) -> Column:
    """The leading ``bits`` of a value of ``of`` bits."""
    return F.call_function("shiftrightunsigned", value, (F.lit(of) - bits).cast("int"))


def assign_shards(docs: DataFrame, shard_bytes: int = 64 << 20, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Return id, n_bytes (UTF-8), shard_id (the shard's hash prefix as bits) and shard_bytes for every row.

    Null and empty texts count 0 bytes.  Rows with equal ids, null included, share a hash and so a shard.  A shard
    exceeds the limit only if all its rows have one id, since no further bit can part them.  An empty table gives no
    rows.
    """
    rows = stage_table(docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
        F.shiftrightunsigned(F.xxhash64(F.col(id_col)), 64 - HASH_BITS).alias("hash"),
    ), "shard-rows")
    open_rows, settled, start = rows, [], 0
    while True:
        end = start + BITS_PER_ROUND
        placed = open_rows.withColumn("cell", _prefix(end, F.col("hash"), HASH_BITS))
        directory = stage_table(_directory(placed, start, end, shard_bytes), "shard-directory")
        placed = placed.join(directory, "cell")
        settled.append(placed.where("settled").select("id", "n_bytes", "shard_id", "shard_bytes"))
        if end == HASH_BITS or directory.where("not settled").isEmpty():
            break
        open_rows, start = placed.where("not settled").select("id", "n_bytes", "hash"), end
    result = settled[0]
    for part in settled[1:]:
        result = result.unionAll(part)
    return result.withColumnRenamed("id", id_col)


def _directory(placed: DataFrame, start: int, end: int, shard_bytes: int) -> DataFrame:
    """Map each used cell (``end`` leading bits) to the shallowest prefix that fits, or mark it as not settled yet.

    The cells number at most 2**BITS_PER_ROUND for each shard that the round before left open.
    """
    cells = placed.groupBy("cell").agg(F.sum("n_bytes").alias("bytes"), F.min("hash").alias("low"),
                                       F.max("hash").alias("high"))
    depths = cells.withColumn("depth", F.explode(F.sequence(F.lit(start), F.lit(end))))
    depths = depths.withColumn("prefix", _prefix(F.col("depth"), F.col("cell"), end))
    sizes = depths.groupBy("depth", "prefix").agg(F.sum("bytes").alias("shard_bytes"), F.min("low").alias("low"),
                                                  F.max("high").alias("high"))
    fits = sizes.where((F.col("shard_bytes") <= shard_bytes) | (F.col("low") == F.col("high")) |
                       (F.col("depth") == HASH_BITS)).select("depth", "prefix", "shard_bytes")
    best = depths.join(fits, ["depth", "prefix"]).groupBy("cell").agg(
        F.min(F.struct("depth", "prefix", "shard_bytes")).alias("shard"))
    bits = F.when(F.col("shard.depth") == 0, "").otherwise(
        F.lpad(F.bin("shard.prefix"), F.col("shard.depth"), "0"))
    return cells.select("cell").join(best, "cell", "left").select(
        "cell", F.col("shard").isNotNull().alias("settled"), bits.alias("shard_id"), "shard.shard_bytes")


def write_shards(docs: DataFrame, path: str, shard_bytes: int = 64 << 20, id_col: str = "doc_id",
                 text_col: str = "text") -> None:
    """Write every row of the documents to ``path`` once, as Parquet with one folder a shard (``shard=b<bits>``).

    Rows with equal ids, null included, are in one shard.
    """
    shards = assign_shards(docs, shard_bytes, id_col, text_col).select(
        F.col(id_col).alias("shard_of"), F.concat(F.lit("b"), "shard_id").alias("shard")).distinct()
    docs.join(shards, F.col(id_col).eqNullSafe(F.col("shard_of"))).drop("shard_of").repartition("shard") \
        .write.partitionBy("shard").parquet(path)
