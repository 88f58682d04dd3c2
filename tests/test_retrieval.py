"""Retrieval: exact neighbours against brute force, approximate recall, encoder laws, rendering, prompts."""

import os

import numpy as np

from tidemark.operators import retrieval as rt
from tidemark.sources.tables import read_table

QST = "query_id long, session_id string, asked_at timestamp, question string, embedding array<float>"
EXS = "example_id long, question string, sql_query string, embedding array<float>, created_at timestamp"


def _unit(rng, centre=None):
    v = rng.normal(size=32) + (centre if centre is not None else 0)
    return [float(x) for x in (v / np.linalg.norm(v)).astype(np.float32)]


def _brute(qs, ex, k):
    out = set()
    for qid, qv in qs:
        d = sorted((float(np.sum((np.array(qv, float) - np.array(ev, float)) ** 2)), eid) for eid, ev in ex)
        out |= {(qid, r + 1, eid) for r, (_, eid) in enumerate(d[:k])}
    return out


def test_exact_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(11)
    centres = [rng.normal(size=32) * 3 for _ in range(5)]
    ex = [(i, _unit(rng, centres[i % 5])) for i in range(1, 300)]
    ex.append((500, list(ex[0][1])))             # an exact tie with example 1
    qs = [(q, _unit(rng, centres[q % 5])) for q in range(1, 80)]
    qs.append((999, list(ex[0][1])))
    exdf = spark.createDataFrame([(i, f"q{i}", None, v, None) for i, v in ex]
                                 + [(900, "short", None, [0.5] * 16, None), (901, "nul", None, None, None)], EXS)
    qdf = spark.createDataFrame([(q, "s", None, "x", v) for q, v in qs] + [(1000, "s", None, "x", [1.0] * 16)], QST)
    corpus = rt.build_examples(exdf)
    got = {(r.query_id, r.rank, r.example_id) for r in rt.nearest_examples(qdf, corpus, 4, block=64).collect()}
    assert got == _brute(qs, ex, 4)
    top = {(r.rank, r.example_id) for r in rt.nearest_examples(qdf, corpus, 4).where("query_id = 999").collect()}
    assert (1, 1) in top and (2, 500) in top


def test_fewer_candidates_than_k(spark):
    rng = np.random.default_rng(2)
    exdf = spark.createDataFrame([(1, "a", "SELECT 1", _unit(rng), None), (2, "b", None, _unit(rng), None)], EXS)
    qdf = spark.createDataFrame([(7, "s", None, "x", _unit(rng))], QST)
    hits = rt.nearest_examples(qdf, rt.build_examples(exdf), 4).collect()
    assert sorted(r.rank for r in hits) == [1, 2]


def test_approximate_recall_on_landed_questions(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    qs, corpus = read_table(spark, root, "questions"), rt.build_examples(read_table(spark, root, "examples"))
    exact = {(r.query_id, r.example_id) for r in rt.nearest_examples(qs, corpus, 4).collect()}
    approx = {(r.query_id, r.example_id) for r in rt.nearest_examples_approx(qs, corpus, 4).collect()}
    assert len(exact & approx) >= 0.9 * len(exact)


def test_hashed_encoder_laws(spark):
    rows = [("Peak 10-year yield, 2022?",), ("2022 PEAK   10 year yield",), ("yield year 10 peak 2022",),
            ("?!",), (None,), ("Ünïcode wörds ünïcode",)]
    df = spark.createDataFrame(rows, "t string").select("t", rt.hashed_embedding("t").alias("e"))
    vecs = [r.e for r in df.collect()]
    assert vecs[0] == vecs[1] == vecs[2]
    assert vecs[3] is None and vecs[4] is None
    assert abs(sum(x * x for x in vecs[5]) - 1) < 1e-5 and len(vecs[5]) == 32


def test_render_and_prompt(spark):
    corpus = spark.createDataFrame([(1, "Q one", "SELECT 1", None, 1), (2, "Q two", None, None, 1)],
                                   "example_id long, question string, sql_query string, embedding array<float>, "
                                   "versions long")
    hits = spark.createDataFrame([(5, 2, 1, 0.2), (5, 1, 2, 0.1)], "query_id long, rank int, example_id long, "
                                                                   "distance double")
    text = rt.render_examples(hits, corpus).collect()[0].examples_text
    assert text == "Q two\n\nQ one\nSELECT 1"
    qs = spark.createDataFrame([(5, "s", None, "  What now?  ", None), (6, "s", None, "   ", None),
                                (7, None, None, "Plain?", None)], QST)
    history = spark.createDataFrame([(5, "Human: hi")], "query_id long, chat_history string")
    prompts = {r.query_id: r.prompt for r in
               rt.build_prompts(qs, rt.render_examples(hits, corpus), history).collect()}
    assert set(prompts) == {5, 7}
    assert prompts[5] == (rt.PROMPT_PREFIX + "\n\n" + text + "\n\nBegin!\n\nHuman: hi\nQuestion: What now?")
    assert prompts[7] == rt.PROMPT_PREFIX + "\n\nBegin!\n\n\nQuestion: Plain?"


def test_no_usable_example_gives_no_hits(spark):
    rows = spark.createDataFrame([(1, None)], "id long, embedding array<float>")
    asked = spark.createDataFrame([(1, [0.5] * 32)], "query_id long, embedding array<float>")
    assert rt.nearest_examples(asked, rows.withColumnRenamed("id", "example_id")).count() == 0


def test_word_vectors_are_summed_to_a_unit_vector(spark):
    words = spark.createDataFrame([("oil", [3.0, 0.0]), ("price", [0.0, 4.0])], "word string, vector array<float>")
    texts = spark.createDataFrame([(1, "Oil price?"), (2, "OIL oil unheard"), (3, "unheard"), (4, None), (4, None)],
                                  "id long, question string")
    got = {r.id: r.embedding for r in rt.embed_words(texts, words, ["id"], dim=2).collect()}
    assert got.keys() == {1, 2, 3, 4} and got[3] is None and got[4] is None and got[2] == [1.0, 0.0]
    assert np.allclose(got[1], [0.6, 0.8])
