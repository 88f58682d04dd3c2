"""Benchmark decontamination by winnowing: find the words of documents that also stand in test items.

Every window of ten words keeps the smallest hash of its four-word grams as its fingerprint.  Equal windows have equal
fingerprints, so a join on the few distinct fingerprints of each side finds every document that can share a window;
around the fingerprints that matched, whole windows are compared.  All of it runs as DataFrame expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.joins import broadcast_if_small
from tidemark.llm.lines import LOWER, UPPER
from tidemark.session import stage_table

NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # after lower-casing: ASCII other than digits and letters


def _hashed_words(text: Column) -> Column:
    words = F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), NOT_WORD), "")
    return F.transform(words, lambda word: F.xxhash64(word))


def _hash(a: Column, b: Column) -> Column:
    return F.xxhash64(a, b)


def _least(a: Column, b: Column) -> Column:
    return F.least(a, b)


def _merge(a: str, b: str, shift: int, merge) -> Column:
    """Merge each element of array ``a`` with the one ``shift`` places on in array ``b``."""
    length = F.greatest(F.size(b) - shift, F.lit(0))
    return F.zip_with(F.slice(a, 1, length), F.slice(b, shift + 1, length), merge)


def _with_runs(df: DataFrame, source: str, size: int, merge, name: str) -> DataFrame:
    """Add ``name``: ``merge`` over each run of ``size`` elements of ``source``, by doubling the runs' length."""
    done, steps = 1, [source]
    while done * 2 <= size:
        df = df.withColumn(f"{name}_{done * 2}", _merge(steps[-1], steps[-1], done, merge))
        steps.append(f"{name}_{done * 2}")
        done *= 2
    # Both runs of length ``done`` lie in the run of ``size``; they may overlap.
    last = _merge(steps[-1], steps[-1], size - done, merge) if size > done else F.col(steps[-1])
    return df.withColumn(name, last).drop(*steps[1:])


def _with_windows(df: DataFrame, sizes: list[int], gram: int) -> DataFrame:
    """Add for each size the hash (``window<n>``) and the fingerprint (``mark<n>``) of the window at each word."""
    for size in sizes:
        df = _with_runs(df, "words", size, _hash, f"window{size}")
        if size > gram:
            df = _with_runs(df, "words", gram, _hash, "gram")
            df = _with_runs(df, "gram", size - gram + 1, _least, f"mark{size}").drop("gram")
        else:
            df = df.withColumn(f"mark{size}", F.col(f"window{size}"))
    return df


def _marked_windows(near: DataFrame, size: int) -> DataFrame:
    """The windows of one size whose fingerprint is among the ``shared`` ones: id, size, start, window."""
    windows = F.transform(f"window{size}", lambda w, i: F.when(
        F.array_contains("shared", F.get(f"mark{size}", i)), F.struct(i.alias("start"), w.alias("window"))))
    return near.select("id", F.explode(F.filter(windows, lambda w: w.isNotNull())).alias("w")).select(
        "id", F.lit(size).alias("size"), "w.start", "w.window")


def find_contamination(docs: DataFrame, items: DataFrame, window: int = 10, gram: int = 4, id_col: str = "doc_id",
                       text_col: str = "text", item_id_col: str = "item_id",
                       item_text_col: str = "text") -> DataFrame:
    """Return id, n_words, n_hit (words inside a shared window) and items (sorted ids, as strings) for every row.

    A window is ``window`` consecutive words of an item; an item of fewer words is one window, one without words none.
    Words are runs of digits, ASCII letters in lower case and characters beyond ASCII.  Null texts have no words.  Items
    without an id mark words but are not listed.  Rows with equal ids, null included, get the hits of all of them.
    """
    items = items.select(F.col(item_id_col).cast("string").alias("item"),
                         _hashed_words(F.col(item_text_col)).alias("words")).where(F.size("words") > 0)
    items = stage_table(items.withColumn("size", F.least(F.size("words"), F.lit(window))), "item-words")
    sizes = sorted(r[0] for r in items.select("size").distinct().collect())  # at most ``window`` numbers
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    if not sizes:
        return rows.select(F.col("id").alias(id_col), F.size(_hashed_words(F.col("text"))).cast("long").alias("n_words"),
                           F.lit(0).cast("long").alias("n_hit"), F.array().cast("array<string>").alias("items"))

    def parts(df: DataFrame, *columns: str | Column) -> DataFrame:
        """One row for each window of an item, over all sizes."""
        return reduce(DataFrame.unionAll, (
            _with_windows(df.where(F.col("size") == n), [n], gram).select(
                *columns, F.lit(n).alias("size"),
                F.explode(F.arrays_zip(F.col(f"window{n}").alias("window"), F.col(f"mark{n}").alias("mark"))).alias("w"))
            for n in sizes)).select(*columns, "size", "w.window", "w.mark")

    wanted = stage_table(parts(items, "item"), "item-windows")
    marked = _with_windows(rows.withColumn("words", _hashed_words(F.col("text"))), sizes, gram)
    marks = F.array_distinct(F.concat(*[F.col(f"mark{n}") for n in sizes]))
    marked = stage_table(marked.select("id", F.size("words").cast("long").alias("n_words"), marks.alias("marks")),
                         "document-marks")
    shared = marked.select("id", F.explode("marks").alias("mark")).join(wanted.select("mark").distinct(), "mark")
    shared = stage_table(shared.groupBy("id").agg(F.collect_set("mark").alias("shared"))
                         .withColumnRenamed("id", "shared_id"), "shared-marks")

    near = rows.join(broadcast_if_small(shared, F.size("shared") * 8 + 32), F.col("id").eqNullSafe(F.col("shared_id")))
    near = _with_windows(near.withColumn("words", _hashed_words(F.col("text"))).drop("text", "shared_id"), sizes, gram)
    starts = reduce(DataFrame.unionAll, (_marked_windows(near, n) for n in sizes))
    listed = wanted.groupBy("size", "window").agg(F.collect_set("item").alias("items"))
    covered = F.sequence(F.col("start"), F.col("start") + F.col("size") - 1)
    hits = starts.join(listed, ["size", "window"]).groupBy("id").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list(covered)))).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    hits = hits.withColumnRenamed("id", "hit_id")
    return marked.join(hits, F.col("id").eqNullSafe(F.col("hit_id")), "left").select(
        F.col("id").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))
