"""Byte-level BPE against tiktoken; the texts are made up here."""

import os
import random

import numpy as np
import pytest
import tiktoken

from tidemark.llm.bytebpe import PARTS, ByteBpe, decode_ids, encode_texts

ODD = [None, "", " ", "\n\n  \n", "it's  fine\t", "a" * 5000, " " * 9000 + "x", "日本語ภาษาไทย 👩‍👩‍👧 ½²", "\x1c.\x85a\xa0b",
       "<|endoftext|>", "same", "same", "-" * 77 + "=" * 300]


@pytest.fixture(scope="module")
def ranks_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def bpe(ranks_file):
    with open(ranks_file, "rb") as f:
        return ByteBpe(f.read())


@pytest.fixture(scope="module")
def plain(bpe):
    return tiktoken.Encoding("plain", pat_str=PARTS.pattern, special_tokens={},
                             mergeable_ranks={token: number for number, token in bpe.bytes_of.items()})


def ids(data) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()


def test_ids_offsets_and_bytes(ranks_file, plain, make_docs):
    rows = encode_texts(make_docs(ODD), ranks_file, offsets=True)
    for row in rows.collect():
        text = ODD[row["doc_id"]] or ""
        assert (ids(row["ids"]), row["n_tokens"]) == (plain.encode_ordinary(text), len(row["ids"]) // 4)
        before, starts = b"", []
        for token in map(plain.decode_single_token_bytes, ids(row["ids"])):
            starts.append(sum((byte & 0xC0) != 0x80 for byte in before + token[:1]) - 1)
            before += token
        assert ids(row["starts"]) == starts
    back = {r["doc_id"]: (bytes(r["decoded"]), r["text"]) for r in decode_ids(rows, ranks_file).collect()}
    assert back == {i: ((t or "").encode(), t or "") for i, t in enumerate(ODD)}


def test_random_texts_and_a_full_memory(bpe, plain, monkeypatch):
    monkeypatch.setattr(ByteBpe, "MOST_WORDS", 50)
    r = random.Random(5)
    bits = [" ", "  ", "\n", "-", "=", "ab", "the", "'s", "é", "的", "7", ".", "ก", " ", "\x1d"]
    for _ in range(3000):
        text = "".join(r.choice(bits) * r.choice([1, 1, 2, 5, 30]) for _ in range(r.randint(1, 12)))
        assert ids(bpe.encode(text)) == plain.encode_ordinary(text)


def test_split_characters(spark, ranks_file, bpe):
    whole = bpe.encode("a👩b")
    assert len(whole) // 4 > 3
    cut = spark.createDataFrame([(1, whole[:8]), (2, whole[8:]), (3, whole), (4, None)], "doc_id int, ids binary")
    got = {r["doc_id"]: r for r in decode_ids(cut, ranks_file).collect()}
    assert bytes(got[1]["decoded"]) + bytes(got[2]["decoded"]) == "a👩b".encode() == bytes(got[3]["decoded"])
    assert got[1]["text"].startswith("a�") and got[2]["text"].endswith("�b") and got[4]["text"] == ""


def test_empty_table(make_docs, ranks_file):
    assert decode_ids(encode_texts(make_docs([]), ranks_file), ranks_file).count() == 0
