"""The dataset manifest against a plain tree in Python; the texts are made up here."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tidemark.llm import merkle

SCHEMA = "doc_id long, source string, text string, text_now string, leaf int, size string"


def h(*parts) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values) -> str:
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(nodes: list[str]) -> tuple[str, list[str]]:
    """The root, and the siblings of each node up to it."""
    proofs, places = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i:i + 3] for i in range(0, len(nodes), 3)]
        for i, p in enumerate(places):
            proofs[i] += "".join(x for k, x in enumerate(runs[p // 3]) if k != p % 3)
        nodes, places = [h(*run) for run in runs], [p // 3 for p in places]
    return nodes[0], proofs


def expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for name in names:
        groups[name].sort(key=lambda r: r[0])
        trees[name] = plain_tree([leaf(*r[:3]) for r in groups[name]])
    root, ways = plain_tree([trees[name][0] for name in names])
    return {r[0]: (leaf(*r[:3]), trees[name][0], root, h(trees[name][1][i] + ways[k]), r[2] == r[3])
            for k, name in enumerate(names) for i, r in enumerate(groups[name])}


@pytest.mark.parametrize("height", [1, 2, 6])
def test_matches_a_plain_tree(spark, height):
    r = random.Random(height)
    rows = []
    for i in r.sample(range(1000), 150 if height > 1 else 60):
        text = r.choice([None, "", "é\n", "a\nb", "same", f"text {i}\n"])
        now = text if i % 2 or text is None else text.replace("\n", "")
        rows.append((i, r.choice(["hot"] * 6 + [None, "", "é", "z", "one", f"s{i}"]), text, now, 1, "x"))
    got = merkle.verify_rows(spark.createDataFrame(rows, SCHEMA).repartition(5), ["doc_id", "source", "text"],
                             {"text": "text_now"}, height=height).withColumn(
        "proof", F.sha2(F.concat_ws("", F.transform("proof", lambda s: F.concat(s["before"], s["after"]))), 256)).collect()
    want = expected(rows)
    assert {g["doc_id"]: (g["leaf"], g["subroot"], g["root"], g["proof"], g["verified"]) for g in got} == want
    assert len(got) == len(rows) and 0 < sum(not w[-1] for w in want.values()) < len(rows)
    assert all((g["folded_root"] == g["root"]) == g["verified"] for g in got)


def test_odd_rows(spark):
    rows = [(None, "a", None, None, 1, "x"), (1, "a", "t", "t", 1, "x"), (1, "a", "t", "t", 1, "x"), (1, "a", "u", "v", 1, "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = merkle.verify_rows(docs, ["doc_id", "text"], {"text": "text_now"}).collect()
    assert [g["verified"] for g in got].count(False) == 1 and len(got) == 4
    alone = merkle.verify_rows(docs.limit(1), ["doc_id", "text"]).first()
    assert alone["leaf"] == alone["subroot"] == alone["root"] == leaf(None, None) and alone["proof"] == []
    assert merkle.verify_rows(docs.where("false"), ["doc_id", "text"]).count() == 0
