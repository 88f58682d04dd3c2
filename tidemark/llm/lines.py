"""Line deduplication: remove lines that many documents share, such as menus, notices and licence headers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.joins import broadcast_if_small
from tidemark.session import stage_table

WHITE_SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _key(line: Column, min_chars: int) -> Column:
    """Hash of the line without outer white space and ASCII case; null for a line too short to count."""
    key = F.translate(F.btrim(line, F.lit(WHITE_SPACE)), UPPER, LOWER)
    return F.when(F.length(key) >= min_chars, F.xxhash64(key))


def drop_common_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1, id_col: str = "doc_id",
                      text_col: str = "text", carry: tuple[str, ...] = ()) -> DataFrame:
    """Drop every line whose key occurs in at least ``min_docs`` documents, in all documents that have it.

    Returns id, text (the other lines in order, joined by a line feed), n_lines (before), n_dropped and the columns of
    ``carry`` for each row.  A line's key is the line without white space at its ends and with A-Z in lower case; lines
    with keys of fewer than ``min_chars`` characters always stay.  A null or empty text is one empty line.  Rows with
    equal ids, null included, count as one document.  An empty table gives no rows.

    Only the hashes and positions of lines are shuffled by line.  Each document gets them back as one mark for each
    line, in order, so the work grows with its number of lines.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"),
                       F.struct(*carry).alias("carried") if carry else F.lit(None).alias("carried"))
    rows = rows.withColumn("version", F.xxhash64("text"))  # rows with equal ids may have different texts
    keys = F.transform(_lines(F.col("text")), lambda line: _key(line, min_chars))
    lines = stage_table(rows.select("id", "version", F.posexplode(keys).alias("position", "key")), "line-keys")
    common = stage_table(lines.where("key is not null").select("id", "key").distinct().groupBy("key").count()
                         .where(F.col("count") >= min_docs).select("key", F.lit(1).alias("drop")), "common-lines")

    mark = 2 * F.col("position").cast("long") + F.coalesce("drop", F.lit(0))  # odd for lines to drop
    marks = lines.join(broadcast_if_small(common), "key", "left").groupBy("id", "version").agg(
        F.max("drop").alias("drop"), F.sort_array(F.collect_set(mark)).alias("marks")).where("drop = 1")
    marks = marks.select(F.col("id").alias("marked_id"), F.col("version").alias("marked_version"), "marks")

    joined = rows.join(marks, F.col("id").eqNullSafe(F.col("marked_id")) & (F.col("version") == F.col("marked_version")), "left")
    n_lines = F.length("text") - F.length(F.translate("text", "\n", "")) + 1
    kept = F.filter(F.arrays_zip(_lines(F.col("text")).alias("line"), F.col("marks").alias("mark")), lambda x: x["mark"] % 2 == 0)
    return joined.select(
        F.col("id").alias(id_col),
        F.when(F.col("marks").isNull(), F.col("text")).otherwise(F.array_join(kept["line"], "\n")).alias(text_col),
        n_lines.cast("long").alias("n_lines"),
        F.coalesce(F.size(F.filter("marks", lambda m: m % 2 == 1)), F.lit(0)).cast("long").alias("n_dropped"),
        *(F.col("carried")[c].alias(c) for c in carry))
