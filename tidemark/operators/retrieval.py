"""Retrieval of example questions for prompts, over tables of questions at once.

The exact nearest-neighbour search compares blocks of questions with blocks of
examples and shuffles only the best of each.  The approximate one groups
examples around a bounded number of pivots and searches the nearest groups.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tidemark.session import ship_package, stage_table

DIM = 32
DEFAULT_K = 4
DEFAULT_PIVOTS = 64
BLOCK_ROWS = 2048

# Marker text of the prompt template used for question answering.
PROMPT_PREFIX = ("Have a conversation with a human, answering the following questions as best as you can. "
                 "You have access to the following tools:")
PROMPT_BEGIN = "Begin!"


def strip_ws(c) -> Column:
    """Remove surrounding white space (any Unicode space character)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def build_examples(examples: DataFrame) -> DataFrame:
    """One document per distinct trimmed question; the greatest example_id wins."""
    return (examples.withColumn("question", strip_ws("question"))
            .groupBy("question")
            .agg(F.max(F.struct("example_id", "sql_query", "embedding")).alias("w"),
                 F.count(F.lit(1)).alias("versions"))
            .select(F.col("w.example_id").alias("example_id"), "question", F.col("w.sql_query").alias("sql_query"),
                    F.col("w.embedding").alias("embedding"), "versions"))


# ---- offline hashed encoder -----------------------------------------------------------------

TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def hashed_embedding(text, dim: int = DIM) -> Column:
    """Normalised hashed bag of tokens, as native expressions.

    Tokens are maximal runs of Unicode letters and digits of the lower-cased
    text; a token's bucket is the first 8 hex digits of its MD5 read as an
    unsigned integer, modulo ``dim``.  No tokens (or NULL text) gives NULL.
    """
    col = F.col(text) if isinstance(text, str) else text
    tokens = F.regexp_extract_all(F.lower(col), F.lit(TOKEN_PATTERN), 0)
    # Arrays are handed to higher-order functions as arguments, never referenced
    # from inside a lambda: an outer expression used inside a lambda is
    # re-evaluated on every call of the lambda.
    buckets = F.transform(tokens, lambda t: F.pmod(F.conv(F.substring(F.md5(t), 1, 8), 16, 10).cast("bigint"),
                                                   F.lit(dim)).cast("int"))
    zeros = F.array_repeat(F.lit(0), dim)
    counts = F.aggregate(buckets, zeros,
                         lambda acc, b: F.transform(acc, lambda c, i: F.when(i == b, c + 1).otherwise(c)))
    return F.when(F.size(tokens) > 0, _normalise(counts, dim))


def _normalise(counts: Column, dim: int) -> Column:
    norm = F.sqrt(F.aggregate(counts, F.lit(0.0), lambda acc, x: acc + x * x))
    return F.zip_with(counts, F.array_repeat(norm, dim), lambda c, n: (c / n).cast("float"))


def embed_hashed(examples_corpus: DataFrame, questions: DataFrame) -> DataFrame:
    ex = examples_corpus.select(F.lit("example").alias("source"), F.col("example_id").alias("id"),
                                hashed_embedding("question").alias("embedding"))
    qs = questions.select(F.lit("question").alias("source"), F.col("query_id").alias("id"),
                          hashed_embedding("question").alias("embedding"))
    return ex.unionByName(qs)


def embed_words(texts: DataFrame, word_vectors: DataFrame, keys: list[str], text: str = "question",
                dim: int = DIM) -> DataFrame:
    """Unit vector of each text: the normalised sum of the trained vectors of its words.

    Words with little meaning have short vectors and so little weight; unknown
    words have none.  A text without a known word gets NULL.  Returns ``keys``
    and ``embedding``; rows with equal keys and texts count once.
    """
    rows = texts.select(*keys, F.col(text).alias("_text")).distinct()
    words = rows.select(*keys, "_text", F.explode_outer(F.regexp_extract_all(
        F.lower("_text"), F.lit(TOKEN_PATTERN), 0)).alias("word"))
    sums = words.join(word_vectors, "word", "left").groupBy(*keys, "_text").agg(
        F.array(*(F.sum(F.col("vector")[i].cast("double")) for i in range(dim))).alias("_sum"))
    norm = F.sqrt(F.aggregate("_sum", F.lit(0.0), lambda total, x: total + x * x))
    unit = F.zip_with("_sum", F.array_repeat(norm, dim), lambda x, n: F.try_divide(x, n).cast("float"))
    return sums.select(*keys, F.when(norm > 0, unit).alias("embedding"))


def embed_with(df: DataFrame, text: str, encoder, out: str = "embedding") -> DataFrame:
    """Add ``out`` from a caller's encoder: a function from a list of texts to a list of vectors.

    The encoder runs in an iterator pandas UDF, so a model is loaded once per
    task and fed Arrow batches.  ``encoder`` may also be a zero-argument
    factory returning such a function (for models that must load inside the
    worker).
    """
    ship_package(df.sparkSession)

    @pandas_udf("array<float>")
    def _encode(batches):
        fn = encoder() if getattr(encoder, "is_factory", False) else encoder
        for texts in batches:
            mask = texts.notna()
            vectors = [None] * len(texts)
            if mask.any():
                encoded = fn([str(t) for t in texts[mask]])
                for pos, vec in zip(texts.index[mask], encoded):
                    vectors[pos - texts.index[0]] = [float(x) for x in vec]
            yield pd.Series(vectors)

    return df.withColumn(out, _encode(F.col(text)))


# ---- nearest neighbours ---------------------------------------------------------------------

def usable(df: DataFrame, col: str = "embedding", dim: int = DIM) -> DataFrame:
    """Rows whose vector has exactly ``dim`` non-NULL elements."""
    e = F.col(col)
    return df.where(e.isNotNull() & (F.size(e) == dim) & ~F.exists(e, lambda x: x.isNull()))


def _matrix(vectors) -> np.ndarray:
    return np.stack([np.asarray(v, dtype=np.float64) for v in vectors]) if len(vectors) else np.zeros((0, DIM))


def _row_sq_dist(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distance per row, summing the dimensions in index order (as a sequential sum does)."""
    diff = a - b
    total = diff[:, 0] * diff[:, 0]
    for i in range(1, diff.shape[1]):
        total = total + diff[:, i] * diff[:, i]
    return total


def _sq_dist(a: Column, b: Column) -> Column:
    """Squared Euclidean distance of two float vectors, computed in double on Arrow batches."""

    @pandas_udf("double")
    def dist(x: pd.Series, y: pd.Series) -> pd.Series:
        return pd.Series(_row_sq_dist(_matrix(x), _matrix(y)))

    return dist(a, b)


def _pivot_dists(vec: Column, pivots: list[list[float]]) -> Column:
    """Euclidean distance from ``vec`` to each pivot; the pivots travel inside the function."""
    piv = np.asarray(pivots, dtype=np.float64)

    @pandas_udf("array<double>")
    def dists(x: pd.Series) -> pd.Series:
        m = _matrix(x)
        out = np.empty((len(m), len(piv)))
        for j in range(len(piv)):
            out[:, j] = np.sqrt(_row_sq_dist(m, np.broadcast_to(piv[j], m.shape)))
        return pd.Series(list(out))

    return dists(vec)


class PivotIndex:
    """Examples grouped by nearest pivot."""

    def __init__(self, candidates: DataFrame, n_pivots: int = DEFAULT_PIVOTS):
        ship_package(candidates.sparkSession)
        cand = usable(candidates).select("example_id", F.col("embedding").alias("vec"))
        # A deterministic, bounded choice of pivots: the examples with the smallest id hash.
        picked = cand.orderBy(F.xxhash64("example_id"), "example_id").limit(n_pivots).select("vec").collect()
        self.pivots = [list(r["vec"]) for r in picked]
        self.size = len(self.pivots)
        if not self.size:
            self.members = cand.select("example_id", "vec", F.lit(0).alias("grp"))
            return
        d = _pivot_dists(F.col("vec"), self.pivots)
        self.members = cand.select("example_id", "vec", d.alias("_d")).select(
            "example_id", "vec", (F.array_position("_d", F.array_min("_d")) - 1).cast("int").alias("grp"))

    def query_groups(self, queries: DataFrame, probe: int) -> DataFrame:
        """(query_id, vec, grp) for the ``probe`` groups whose pivot is nearest to each query."""
        q = usable(queries).select("query_id", F.col("embedding").alias("vec"))
        if not self.size:
            return q.limit(0).withColumn("grp", F.lit(0))
        info = F.arrays_zip(_pivot_dists(F.col("vec"), self.pivots).alias("d"),
                            F.sequence(F.lit(0), F.lit(self.size - 1)).alias("g"))
        nearest = F.transform(F.slice(F.array_sort(info), 1, probe), lambda x: x["g"])
        return q.select("query_id", "vec", F.explode(nearest).alias("grp"))


def _rank_hits(pairs: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("query_id").orderBy("distance", "example_id")
    return (pairs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("query_id", F.col("rank").cast("int").alias("rank"), "example_id", "distance"))


def _blocks(rows: DataFrame, id_col: str, block: int) -> tuple[DataFrame, int]:
    """Usable vectors dealt into blocks of about ``block`` rows by a hash of their id: (id, vector, number)."""
    held = stage_table(usable(rows).select(id_col, "embedding"), "vectors")
    n = max(1, math.ceil(held.count() / block))
    return held.withColumn("number", F.pmod(F.xxhash64(id_col), F.lit(n)).cast("int")), n


def nearest_examples(questions: DataFrame, corpus: DataFrame, k: int = DEFAULT_K, block: int = BLOCK_ROWS) -> DataFrame:
    """Exact k nearest corpus examples per question by squared Euclidean distance.

    Every block of questions meets every block of examples in one task, which
    passes on the k nearest of each question only.  Ties go to the lower
    example_id; fewer than k candidates give all of them.
    """
    ship_package(corpus.sparkSession)
    asked, n_asked = _blocks(questions, "query_id", block)
    held, n_held = _blocks(corpus, "example_id", block)

    def to_all(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    asked = asked.select("query_id", "embedding", F.col("number").alias("q"), to_all(n_held).alias("e"))
    held = held.select("example_id", "embedding", to_all(n_asked).alias("q"), F.col("number").alias("e"))

    def nearest(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "example_id": [], "distance": []})
        right = right.sort_values("example_id")
        queries, vectors = _matrix(left["embedding"]), _matrix(right["embedding"])
        distance = np.zeros((len(queries), len(vectors)))
        for i in range(queries.shape[1]):
            distance += (queries[:, i, None] - vectors[None, :, i]) ** 2
        kth = np.partition(distance, min(k, len(vectors)) - 1, axis=1)[:, min(k, len(vectors)) - 1]
        row, column = np.nonzero(distance <= kth[:, None])
        found = pd.DataFrame({"query_id": left["query_id"].to_numpy()[row],
                              "example_id": right["example_id"].to_numpy()[column], "distance": distance[row, column]})
        return found.sort_values("distance", kind="stable").groupby("query_id").head(k)

    best = asked.groupBy("q", "e").cogroup(held.groupBy("q", "e")).applyInPandas(
        nearest, "query_id long, example_id long, distance double")
    return _rank_hits(best, k)


def nearest_examples_approx(questions: DataFrame, corpus: DataFrame, k: int = DEFAULT_K,
                            n_pivots: int = DEFAULT_PIVOTS, probe: int | None = None) -> DataFrame:
    """Approximate k nearest examples: search only the ``probe`` groups with the nearest pivots.

    Distances are exact for the pairs returned.  The default probe is a
    half of the groups (at least 4).
    """
    index = PivotIndex(corpus, n_pivots)
    probe = probe or max(4, math.ceil(index.size / 2))
    qg = index.query_groups(questions, probe)
    members = index.members.withColumnRenamed("vec", "cvec")
    pairs = qg.join(members, "grp").select(
        "query_id", "example_id", _sq_dist(F.col("vec"), F.col("cvec")).alias("distance"))
    return _rank_hits(pairs, k)


def example_block() -> Column:
    """An example as it stands in a prompt: the question, and its SQL on the next lines."""
    return F.when(F.col("sql_query").isNull(), F.col("question")).otherwise(
        F.concat(F.col("question"), F.lit("\n"), F.col("sql_query")))


def render_examples(hits: DataFrame, corpus: DataFrame) -> DataFrame:
    """Each question's hits as one text in rank order: question, newline, SQL; blocks joined by a blank line."""
    docs = corpus.select("example_id", example_block().alias("block"))
    joined = hits.join(docs, "example_id")
    return (joined.groupBy("query_id")
            .agg(F.array_sort(F.collect_list(F.struct("rank", "block"))).alias("_b"))
            .select("query_id", F.array_join(F.transform("_b", lambda x: x["block"]), "\n\n").alias("examples_text")))


def build_prompts(questions: DataFrame, examples_text: DataFrame, history: DataFrame) -> DataFrame:
    """One prompt per asked question: template prefix, examples, 'Begin!', history, the question."""
    asked = questions.where(F.col("question").isNotNull() & (strip_ws("question") != F.lit("")))
    joined = (asked.select("query_id", strip_ws("question").alias("q"))
              .join(examples_text, "query_id", "left")
              .join(history.select("query_id", "chat_history"), "query_id", "left"))
    ex = F.when(F.col("examples_text").isNotNull(), F.concat(F.col("examples_text"), F.lit("\n\n"))).otherwise(F.lit(""))
    prompt = F.concat(F.lit(PROMPT_PREFIX + "\n\n"), ex, F.lit(PROMPT_BEGIN + "\n\n"),
                      F.coalesce(F.col("chat_history"), F.lit("")), F.lit("\nQuestion: "), F.col("q"))
    return joined.select("query_id", prompt.alias("prompt"))


def table_context(tables: dict[str, tuple[DataFrame, str]], n: int = 3) -> DataFrame:
    """Per table: 'name TYPE' schema text, and that text followed by the first n rows by key."""
    parts = []
    for name, (df, key) in tables.items():
        schema_text = ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in df.schema.fields)
        line = F.concat_ws(" | ", *[F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in df.columns])
        sample = (df.orderBy(F.col(key).asc_nulls_last()).limit(n)
                  .select(F.struct(F.col(key).alias("k"), line.alias("line")).alias("r"))
                  .agg(F.array_sort(F.collect_list("r")).alias("rows")))
        parts.append(sample.select(
            F.lit(name).alias("table_name"), F.lit(schema_text).alias("schema_text"),
            F.size("rows").cast("int").alias("sample_rows"),
            F.concat_ws("\n", F.lit(schema_text), F.array_join(F.transform("rows", lambda r: r["line"]), "\n"))
            .alias("table_info")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
