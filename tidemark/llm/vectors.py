"""Nearest neighbours by inner product: int8 tiles give bounds for every pair, floats decide among the survivors."""

from __future__ import annotations

from collections.abc import Iterator
from heapq import nsmallest

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.session import ship_package, stage_table

QUERY_BLOCK, ROW_BLOCK = 1024, 4096
TILES_PER_SLICE = 8
QUERIES_HELD = 1 << 15


def quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whole numbers from -127 to 127 for each row, the row's scale, and the length of what rounding took away."""
    scale = np.abs(vectors).max(axis=1) / 127
    codes = np.rint(vectors / scale[:, None])
    return codes.astype(np.int8), scale, np.linalg.norm(vectors - codes * scale[:, None], axis=1)


def tile_neighbours(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray,
                    k: int) -> Iterator[tuple[int, list[tuple[float, int]]]]:
    """The k best rows of one tile for each query: (query id, [(negated inner product in double precision, row id)]).

    For x = x' + dx and y = y' + dy, |xy - x'y'| <= |dx||y| + |x'||dy|.  A row survives if its upper bound reaches the
    k-th largest lower bound of the tile, so no row of the true k best is lost.
    """
    qc, qs, qe = quantise(queries)
    rc, rs, re = quantise(rows)
    # Products of int8 codes add up exactly in float32 below 2**24; longer vectors take float64.
    exact = np.float32 if queries.shape[1] * 127 * 127 < 1 << 24 else np.float64
    near = (qc.astype(exact) @ rc.astype(exact).T).astype(np.float64) * qs[:, None] * rs[None, :]
    q_norm = np.linalg.norm(queries, axis=1)
    slack = qe[:, None] * np.linalg.norm(rows, axis=1)[None, :] + (q_norm + qe)[:, None] * re[None, :]
    slack = slack * (1 + 1e-9) + 1e-12 * q_norm[:, None]
    own = query_ids[:, None] == row_ids[None, :]
    low = np.where(own, -np.inf, near - slack)
    floor = np.partition(low, len(row_ids) - k, axis=1)[:, len(row_ids) - k] if len(row_ids) > k \
        else np.full(len(query_ids), -np.inf)
    survives = (near + slack >= floor[:, None]) & ~own
    for i, query in enumerate(queries):
        found = np.flatnonzero(survives[i])
        scores = (rows[found] * query).sum(axis=1)
        yield int(query_ids[i]), nsmallest(k, zip((-scores).tolist(), row_ids[found].tolist(), strict=True))


def _usable(vector: Column) -> Column:
    """Not null or empty, all components finite numbers, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _blocks(vectors: DataFrame, size: int) -> DataFrame:
    """Rows of (block, dim, ids, data): up to ``size`` vectors of one length each, as arrays in binary form."""
    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list] = {}

        def made(dim: int) -> pa.RecordBatch:
            ids, data = zip(*waiting.pop(dim), strict=True)
            return pa.RecordBatch.from_arrays([
                pa.array([dim], pa.int32()), pa.array([np.array(ids, np.int64).tobytes()], pa.binary()),
                pa.array([np.array(data, np.float64).tobytes()], pa.binary())], ["dim", "ids", "data"])

        for batch in batches:
            for vec_id, vector in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                values = vector.values.to_numpy(zero_copy_only=False)
                waiting.setdefault(len(values), []).append((vec_id, values))
                if len(waiting[len(values)]) == size:
                    yield made(len(values))
        for dim in list(waiting):
            yield made(dim)

    return vectors.mapInArrow(block, "dim int, ids binary, data binary")


def nearest_vectors(queries: DataFrame, rows: DataFrame, k: int = 20, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """Return the k rows with the largest inner product for each query: query_id, rank (from 1), vec_id, score.

    All rows but the one with the query's own id are candidates; with fewer than k, all are returned.  Ties go to the
    smaller id.  Vectors that are null, empty, zero, or hold null or non-finite components take no part, nor do rows
    without an id; vectors of different lengths are not compared.  Repeated rows count once; rows with one id and
    different vectors count each.  Every block of queries meets every block of rows once, and a tile passes on k rows a query at most.
    """
    spark = rows.sparkSession
    ship_package(spark)

    def usable(df: DataFrame) -> DataFrame:
        vectors = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
        return vectors.where(F.col("id").isNotNull() & _usable(F.col("v"))).distinct()

    asked = stage_table(_blocks(usable(queries), QUERY_BLOCK).withColumn("block", F.monotonically_increasing_id()),
                        "query-blocks")
    held = stage_table(_blocks(usable(rows), ROW_BLOCK).withColumn("part", F.monotonically_increasing_id()),
                       "row-blocks")
    # Each block of rows goes to every block of queries of its length, through an equi-join on the block's number.
    # Slices keep one block of queries from meeting all rows in one task.
    slices = -(-held.count() // TILES_PER_SLICE)
    numbers = asked.groupBy("dim").agg(F.collect_list("block").alias("blocks"))
    sent = held.join(numbers, "dim").select(
        F.explode("blocks").alias("block"), F.pmod(F.xxhash64("part"), F.lit(max(1, slices))).alias("slice"),
        F.col("ids").alias("row_ids"), F.col("data").alias("row_data"))
    asked = asked.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(max(1, slices) - 1)).cast("array<long>")))
    tiles = sent.join(asked, ["block", "slice"]).select("dim", "ids", "data", "row_ids", "row_data")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, list[tuple[float, int]]] = {}

        def made() -> pa.RecordBatch:
            found = [(query, row, -score) for query, hits in best.items() for score, row in hits]
            best.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array([f[i] for f in found], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.float64()))],
                ["query_id", "vec_id", "score"])

        for batch in batches:
            for tile in range(batch.num_rows):
                dim, ids, data, row_ids, row_data = (batch.column(i)[tile].as_py() for i in range(5))
                for query, hits in tile_neighbours(
                        np.frombuffer(data).reshape(-1, dim), np.frombuffer(ids, np.int64),
                        np.frombuffer(row_data).reshape(-1, dim), np.frombuffer(row_ids, np.int64), k):
                    best[query] = nsmallest(k, [*best.get(query, ()), *hits])
                if len(best) > QUERIES_HELD:
                    yield made()
        yield made()

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = tiles.mapInArrow(search, T.StructType([
        T.StructField("query_id", T.LongType()), T.StructField("vec_id", T.LongType()),
        T.StructField("score", T.DoubleType())]))
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")
