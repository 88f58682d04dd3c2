"""Prompts within a token limit: varied examples first, then the newest chat history that still fits.

Examples are taken one at a time.  In each step, every block of questions meets every block of examples in one task,
which passes on one example a question; what a question has taken so far travels with it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators import retrieval as rt
from tidemark.operators.history import message_line, render
from tidemark.session import ship_package, stage_table

DEFAULT_LIMIT = 300
OVERLAP_WEIGHT = 0.25  # how much likeness to an example already taken counts against another one


def token_count(text: Column) -> Column:
    """Runs of letters and digits, and every other character that is not white space."""
    return F.regexp_count(text, F.lit(r"(?U)[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}\s]")).cast("long")


def _dots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Dot products of all rows, summed in the order of dimensions, so that equal vectors tie exactly."""
    total = np.zeros((len(left), len(right)))
    for i in range(right.shape[1]):
        total += left[:, i, None] * right[None, :, i]
    return total


def _best(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
    """The example of this block that each question should take next, if any fits."""
    if asked.empty or held.empty:
        return pd.DataFrame({"query_id": [], "score": [], "example_id": []})
    held = held.sort_values("example_id")
    ids, vectors = held["example_id"].to_numpy(), np.stack(held["vector"]).astype(float)
    score = _dots(np.stack(asked["vector"]).astype(float), vectors)
    n_taken = len(asked["taken"].iloc[0])
    if n_taken:
        overlap = [_dots(np.stack([t[i] for t in asked["taken_vectors"]]).astype(float), vectors) for i in range(n_taken)]
        score -= OVERLAP_WEIGHT * np.max(overlap, axis=0)
    open_to = held["tokens"].to_numpy()[None, :] <= asked["room"].to_numpy()[:, None]
    open_to &= ~np.stack([np.isin(ids, taken) for taken in asked["taken"]])
    score = np.where(open_to & np.isfinite(score), score, -np.inf)
    first = score.argmax(axis=1)
    found = pd.DataFrame({"query_id": asked["query_id"].to_numpy(), "score": score[np.arange(len(asked)), first],
                          "example_id": ids[first]})
    return found[found["score"] > -np.inf]


def choose_examples(asked: DataFrame, corpus: DataFrame, k: int = rt.DEFAULT_K, block: int = rt.BLOCK_ROWS) -> DataFrame:
    """Take up to ``k`` examples for each question (query_id, embedding, room): query_id, rank, example_id, tokens.

    Each is the one of greatest score among those that fit the room left: its likeness to the question less a quarter of
    its greatest likeness to one already taken.  Ties go to the lower example_id.  Questions and examples without a
    complete embedding take no part.
    """
    ship_package(corpus.sparkSession)
    held = stage_table(rt.usable(corpus).select("example_id", F.col("embedding").alias("vector"),
                                                token_count(rt.example_block()).alias("tokens")), "prompt-examples")
    state = stage_table(rt.usable(asked).select(
        "query_id", F.col("embedding").alias("vector"), "room", F.expr("cast(array() as array<bigint>)").alias("taken"),
        F.expr("cast(array() as array<array<float>>)").alias("taken_vectors")), "prompt-questions")
    n_held, n_asked = (max(1, -(-table.count() // block)) for table in (held, state))

    def number(column: str, n: int) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    examples = held.select("*", number("example_id", n_held).alias("e"), every(n_asked).alias("q"))
    chosen = []
    for rank in range(1, k + 1):
        questions = state.select("*", number("query_id", n_asked).alias("q"), every(n_held).alias("e"))
        best = questions.groupBy("q", "e").cogroup(examples.groupBy("q", "e")).applyInPandas(
            _best, "query_id long, score double, example_id long")
        best = best.groupBy("query_id").agg(F.max(F.struct("score", (-F.col("example_id")).alias("order"))).alias("b"))
        taken = best.select("query_id", (-F.col("b.order")).alias("example_id")).join(
            held.withColumnRenamed("vector", "example_vector"), "example_id")
        state = stage_table(state.join(taken, "query_id").select(
            "query_id", "vector", (F.col("room") - F.col("tokens")).alias("room"),
            F.array_append("taken", F.col("example_id")).alias("taken"),
            F.array_append("taken_vectors", F.col("example_vector")).alias("taken_vectors"), "example_id", "tokens"),
            "prompt-questions")
        chosen.append(state.select("query_id", F.lit(rank).alias("rank"), "example_id", "tokens"))
        state = state.drop("example_id", "tokens")
    hits = chosen[0]
    for more in chosen[1:]:
        hits = hits.unionAll(more)
    return hits


def newest_that_fit(held: DataFrame, room: DataFrame, limit: int) -> DataFrame:
    """The newest messages of each question's history, whole and without a gap, that fit its room (query_id, room)."""
    newest = Window.partitionBy("query_id").orderBy(F.desc("ts"), F.desc("seq"))
    # A message has at least two tokens, its role and a colon, so older ones than these can't fit.
    recent = held.withColumn("place", F.row_number().over(newest)).where(F.col("place") <= limit // 2)
    used = F.sum(token_count(message_line())).over(newest.rowsBetween(Window.unboundedPreceding, 0))
    return recent.withColumn("used", used).join(room, "query_id").where("used <= room").select(*held.columns)


def fit_prompts(questions: DataFrame, corpus: DataFrame, held: DataFrame, limit: int = DEFAULT_LIMIT,
                k: int = rt.DEFAULT_K) -> DataFrame:
    """One prompt per question with text: query_id, prompt, tokens, and the numbers of examples and messages in it.

    ``held`` is the history that each question sees.  No prompt exceeds ``limit`` tokens, unless its question alone does.
    """
    alone = rt.build_prompts(questions, questions.sparkSession.createDataFrame([], "query_id long, examples_text string"),
                             questions.sparkSession.createDataFrame([], "query_id long, chat_history string"))
    room = stage_table(alone.select("query_id", (F.lit(limit) - token_count(F.col("prompt"))).alias("room")), "prompt-room")
    hits = stage_table(choose_examples(questions.join(room, "query_id"), corpus, k), "prompt-hits")
    taken = hits.groupBy("query_id").agg(F.count("*").alias("examples"), F.sum("tokens").alias("taken"))
    left = room.join(taken, "query_id", "left").select(
        "query_id", (F.col("room") - F.coalesce("taken", F.lit(0))).alias("room"))
    history = stage_table(render(newest_that_fit(held, left, limit), ["query_id"]), "prompt-history")
    prompts = rt.build_prompts(questions, rt.render_examples(hits, corpus), history)
    return prompts.join(taken, "query_id", "left").join(history, "query_id", "left").select(
        "query_id", "prompt", token_count(F.col("prompt")).alias("tokens"),
        F.coalesce("examples", F.lit(0)).alias("examples"), F.coalesce("messages", F.lit(0)).alias("messages"))
