"""Prompts within a token limit against a plain greedy choice; questions, examples and chat turns are made up here."""

import datetime as dt
import re

import numpy as np
import pytest

from tidemark.operators import retrieval as rt
from tidemark.operators.prompts import fit_prompts

START = dt.datetime(2026, 1, 1)


def tokens(text: str) -> int:
    return len(re.findall(r"[^\W_]+|[^\w\s]|_", text))


def plain(question, vector, examples, messages, limit, k):
    """The prompt's parts, chosen one after the other."""
    used = tokens(rt.PROMPT_PREFIX + " " + rt.PROMPT_BEGIN + " Question: " + question)
    taken = []
    while vector and len(taken) < k:
        def score(e):
            overlap = max((np.dot(e[2], t[2]) for t in taken), default=0)
            return round(np.dot(vector, e[2]) - overlap / 4, 9), -e[0]
        fit = [e for e in examples if e[2] and e not in taken and used + tokens(e[1]) <= limit]
        if not fit:
            break
        taken.append(max(fit, key=score))
        used += tokens(taken[-1][1])
    kept = []
    for line in reversed(messages):
        if used + tokens(line) > limit:
            break
        kept.insert(0, line)
        used += tokens(line)
    blocks = "".join(e[1] + "\n\n" for e in taken)
    prompt = f"{rt.PROMPT_PREFIX}\n\n{blocks}{rt.PROMPT_BEGIN}\n\n" + "\n".join(kept) + f"\nQuestion: {question}"
    return prompt, used, len(taken), len(kept)


@pytest.mark.parametrize("limit", [20, 90, 400])
def test_prompts_hold_what_a_plain_choice_takes(spark, limit):
    rng = np.random.default_rng(limit)
    vectors = rng.normal(size=(60, 32)).astype(np.float32)
    vectors[30:45] = vectors[:15]  # repeated vectors tie, and overlap fully
    rows = [(i, f"example {i} " + "é-word " * int(rng.integers(0, 12)) + "end", None, vectors[i].tolist()) for i in range(60)]
    rows += [(90, "no vector", "SELECT 1", None), (91, "short vector", None, [1.0])]
    corpus = spark.createDataFrame(rows, "example_id long, question string, sql_query string, embedding array<float>")
    asked = [(q, "s", START, f"question {q}?", (vectors[q] + rng.normal(size=32) / 9).astype(np.float32).tolist())
             for q in range(12)]
    asked += [(20, None, START, "without a vector", None), (21, "s", START, " \n", None), (22, "s", START, None, None),
              (23, "s", START, "long " * 500 + "end", vectors[0].tolist())]
    questions = spark.createDataFrame(asked, "query_id long, session_id string, asked_at timestamp, question string, "
                                             "embedding array<float>")
    turns = [(q, "s", i, START + dt.timedelta(seconds=i // 2), "ai" if i % 2 else "human", "word " * (i * 7 % 11) + "x")
             for q in range(0, 12, 2) for i in range(20)]
    turns.append((20, "s", 1, START, "system", None))
    held = spark.createDataFrame(turns, "query_id long, session_id string, seq long, ts timestamp, role string, text string")
    names = {"ai": "AI: ", "human": "Human: ", "system": "System: "}
    want = {q: plain(text, vector, [(e[0], e[1], e[3] if e[3] and len(e[3]) == 32 else None) for e in rows],
                     [names[t[4]] + (t[5] or "") for t in turns if t[0] == q], limit, 3)
            for q, _, _, text, vector in asked if text and text.strip()}
    got = {r[0]: tuple(r)[1:] for r in fit_prompts(questions, corpus, held, limit, 3).collect()}
    assert got == want
    assert all(r[1] <= limit or r[2:] == (0, 0) for r in got.values())


def test_empty_tables_give_bare_prompts(spark):
    questions = spark.createDataFrame([(1, "q", None)], "query_id long, question string, embedding array<float>")
    corpus = spark.createDataFrame([], "example_id long, question string, sql_query string, embedding array<float>")
    held = spark.createDataFrame([], "query_id long, session_id string, seq long, ts timestamp, role string, text string")
    assert [tuple(r)[2:] for r in fit_prompts(questions, corpus, held).collect()] == [(tokens(
        rt.PROMPT_PREFIX + rt.PROMPT_BEGIN + " Question: q"), 0, 0)]
    assert fit_prompts(questions.limit(0), corpus, held).collect() == []
