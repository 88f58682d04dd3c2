"""Tokens, packing, vectors, archives and toxicity; all texts and labels are made up here."""

import math
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidemark.llm.packing import pack_documents
from tidemark.llm.tokens import Encoder, count_tokens
from tidemark.llm.toxicity import (SYMBOL, SYMBOLS, language_model, part_row, readings, restore, score_toxicity,
                                   split_words, train_toxicity, word_model)
from tidemark.llm.vectors import nearest_vectors
from tidemark.llm.warc import read_archives, write_archives

TEXTS = [None, "", " ", "  ", "a  b", " a", "a ", "a \n b", "x<|endoftext|>y <|endoftext|> <|endof", "it's 'll  don't",
         "\x1c a \x1c b", "日本語 テキスト", "a" * 500, "<|endoftext|>" * 30, " " * 300 + "x",
         "ab " * 200 + "\n" * 150 + "cd" * 99, "word other " * 500]


def test_ids_equal_the_tokenizers_for_any_chunk(tokenizer_file):
    library, own = Tokenizer.from_file(tokenizer_file), Encoder(open(tokenizer_file, encoding="utf-8").read())
    for text in TEXTS[1:]:
        want = library.encode(text, add_special_tokens=False).ids
        for chunk, overlap in ((1 << 16, 256), (100, 16), (37, 5)):
            assert np.frombuffer(b"".join(own.encode(text, chunk, overlap)), "<u4").tolist() == want


def test_white_space_of_any_length_is_encoded(tokenizer_file):
    library, own = Tokenizer.from_file(tokenizer_file), Encoder(open(tokenizer_file, encoding="utf-8").read())
    for space in (" " * 1_200_000, "\n" * 1_200_001, "\r\n \t" * 5000, "\u3000" * 20_000 + " "):
        for text in (space, f"a b{space}c d", f"{space}<|endoftext|>{space}.", f"x{space}é{space}"):
            want = library.encode(text, add_special_tokens=False).ids
            assert np.array_equal(np.frombuffer(b"".join(own.encode(text)), "<u4"), want)


def test_counts_and_packing_cover_every_token_once(make_docs, tokenizer_file):
    docs = make_docs(TEXTS)
    counts = {r["doc_id"]: r["n_tokens"] for r in count_tokens(docs, tokenizer_file).collect()}
    assert counts[0] == counts[1] == 0
    library = Tokenizer.from_file(tokenizer_file)
    pieces = pack_documents(docs, tokenizer_file, capacity=64).collect()
    for i, text in enumerate(TEXTS):
        own = sorted((r for r in pieces if r["doc_id"] == i), key=lambda r: r["start"])
        ids = np.frombuffer(b"".join(bytes(r["ids"]) for r in own), "<u4").tolist()
        assert ids == library.encode(text or "", add_special_tokens=False).ids + [1]
        assert own[0]["doc_tokens"] == len(ids) == counts[i] + 1
        assert [r["start"] for r in own] == [sum(x["length"] for x in own[:k]) for k in range(len(own))]
    for sequence in {r["sequence_id"] for r in pieces}:
        own = sorted((r for r in pieces if r["sequence_id"] == sequence), key=lambda r: r["offset"])
        assert [r["offset"] for r in own] == [sum(x["length"] for x in own[:k]) for k in range(len(own))]
        assert sum(r["length"] for r in own) <= 64
    assert pack_documents(docs.limit(0), tokenizer_file).count() == count_tokens(docs.limit(0), tokenizer_file).count() == 0


def test_nearest_vectors_equal_brute_force(spark):
    r = np.random.default_rng(1)
    rows = [(i, [float(x) for x in r.normal(size=8).round(1)]) for i in range(300)]
    rows += [(i + 300, rows[i][1]) for i in range(40)]  # ties
    odd = [(900, None), (901, []), (902, [0.0] * 8), (903, [float("nan")] * 8), (904, [None] * 8), (None, [1.0] * 8)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = nearest_vectors(table.where("vec_id % 20 = 0"), table, k=5).collect()
    ids, x = np.array([i for i, _ in rows]), np.array([v for _, v in rows], np.float32).astype(float)
    want = set()
    for i in ids[ids % 20 == 0]:
        scores = (x * x[i]).sum(axis=1)
        best = [j for j in np.lexsort((ids, -scores)) if j != i][:5]
        want |= {(int(i), n, int(j), float(scores[j])) for n, j in enumerate(best, 1)}
    assert {tuple(row) for row in got} == want
    assert nearest_vectors(table, table.limit(0)).count() == 0


def test_archives_read_back(spark, scratch):
    html = [None, "", "<p>é</p>", "<p>é</p>", "x" * 9000, "<p>é</p>"] + [f"<html>{'row ' * 50}{i}</html>" for i in range(300)]
    pages = spark.createDataFrame([(i, f"http://a.example/{i} b\r\n" if i else None, h) for i, h in enumerate(html)],
                                  "page_id long, url string, html string")
    got = {r["page_id"]: r for r in read_archives(write_archives(pages, f"file://{scratch}/new")).collect()}
    assert len(got) == len(html)
    assert [(i, got[i]["refers_to"]) for i in got if got[i]["record_type"] == "revisit"] and got[5]["refers_to"] is None
    assert got[2]["refers_to"] == got[3]["refers_to"] == 5 and got[0]["refers_to"] == 1
    assert all(got[i]["payload_bytes"] == len((h or "").encode()) for i, h in enumerate(html))
    assert got[0]["payload_digest"] == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"  # of nothing
    assert read_archives(write_archives(pages.limit(0), f"file://{scratch}/none")).count() == 0


def test_toxicity_restores_and_ranks(spark):
    r = random.Random(5)
    words, bad = [f"{a}{b}{c}" for a in "bdfg" for b in "aeiou" for c in ("ler", "ter", "mos")], ["villain", "rotten", "wretch"]
    rows = []
    for i in range(800):
        text = [r.choice(words) for _ in range(r.randint(5, 60))]
        toxic = i % 4 == 0
        for _ in range(3 * toxic):
            text.insert(r.randrange(len(text)), r.choice(bad))
        rows.append((i, " ".join(text), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = train_toxicity(table.drop("toxic"), table.where("doc_id % 3 > 0").drop("text"))
    assert restore("v1lla!n", model.language) == "villain"
    assert restore("r.o.t.t.e.n", model.language) == restore("rotttten", model.language) == "rotten"
    scores = score_toxicity(table, model).join(table, "doc_id").where("doc_id % 3 = 0").collect()
    right = sum((s["score"] >= 0.5) == bool(s["toxic"]) for s in scores)
    assert right >= 0.97 * len(scores)
    odd = spark.createDataFrame([(1, None), (None, ""), (2, "you v1lla!n w r e t c h rottten")], "doc_id long, text string")
    found = {row["doc_id"]: row["score"] for row in score_toxicity(odd, model).collect()}
    assert found[1] == found[None] < 0.5 < found[2]
    nothing = train_toxicity(odd.limit(0), table.limit(0))
    assert score_toxicity(odd, nothing).where("score between 0 and 1").count() == 3


def letters_of(text: str) -> np.ndarray:
    """A language model of one text, made up for the test."""
    s = [0, 0, *SYMBOL[list(text.encode())], 0]
    counts = np.zeros(SYMBOLS ** 3)
    np.add.at(counts, [(a * SYMBOLS + b) * SYMBOLS + c for a, b, c in zip(s, s[1:], s[2:])], 1)
    return language_model(counts)


def test_numerals_beyond_ascii_have_a_spelling():
    model = letters_of("the river is wide and the lake is small " * 20)
    for word in ("km²", "co₂", "5½in", "x٣", "ⅷth", "²a²"):
        assert set(restore(word, model)) <= set(word) | set("siltoze")
    assert restore("km²", model).startswith("km")


def test_words_begin_anywhere_in_a_row_of_single_letters():
    known = word_model([("you", 90), ("are", 80), ("a", 99), ("stupid", 5), ("idiot", 5), ("as", 40), ("is", 60)])
    assert split_words("you are a s t u p i d", known) == {"you", "are", "a", "stupid"}
    assert part_row("youidiot", known) == ["you", "idiot"]
    assert part_row("youare1d-i0ttt", known) == ["you", "are", "idiot"]
    assert part_row("wretch", known) == ["wretch"] and part_row("1234", known) == ["1234"]
    assert len(part_row("a-" * 5000, known)) > 100


def test_look_alikes_at_the_edges_may_be_letters():
    model = letters_of("the idiot has a glass and an ass in class, i pass the trash to an idiot " * 20)
    for word, spelt in (("idio+", "idiot"), ("!diot", "idiot"), ("a$$", "ass"), ("a$$!", "ass"), ("(lass", "class"), ("\"idio+,\"", "idiot")):
        assert spelt in readings(word, model)
    for word in ("idiot!!!", "(idiot)", "|idiot|", "idiot+", "$idiot!"):
        assert "idiot" in readings(word, model)


def test_every_label_is_learned_from(spark):
    rows = spark.range(45_000).selectExpr("id AS doc_id", "CASE WHEN id % 5000 = 7 THEN 'plain scoundrel' "
                                          "WHEN id % 9 = 0 THEN 'plain villain' ELSE 'plain text' END AS text",
                                          "CAST(id % 5000 = 7 OR id % 9 = 0 AS int) AS toxic")
    toxic = rows.where("toxic = 1").count()
    found = train_toxicity(rows.drop("toxic"), rows.drop("text")).lexicon
    said = rows.where("text LIKE '%scoundrel'").count()
    odds = math.log((said + .5) / (toxic + 1)) - math.log(.5 / (45_000 - toxic + 1))
    assert found["scoundrel"] == pytest.approx(odds - 1.64 * math.sqrt(1 / (said + .5) + 2))


def test_plain_words_are_read_as_they_are():
    model = letters_of("the river is wide " * 20)
    for word in ("river", "river,", "“river”"):
        assert readings(word, model) == {"river"}
