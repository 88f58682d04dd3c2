"""What the corpus reports return, against plain Python over small tables; all texts and pages are made up here."""

import base64
import collections
import hashlib
import random

from tidemark.llm import queries

SPACE = " \t\n\v\f\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def write_texts(spark, folder) -> dict[int, str | None]:
    """Documents that share passages of more than 50 words and lines, with whole copies among them."""
    r = random.Random(5)
    word = lambda: r.choice(["é", "The", "x,y"] + [f"w{i}" for i in range(200)])
    passages = [" ".join(word() for _ in range(n)) for n in (49, 50, 75)]
    texts = [None, "", " \n\t", "one", "\n"]
    for i in range(50):
        lines = [" ".join(word() for _ in range(r.randint(0, 30))) for _ in range(r.randint(1, 6))]
        lines.insert(r.randint(0, len(lines)), r.choice(passages))
        lines += [["Read More ", "\tread more", "READ MORE"][i % 3]] * (i % 2)
        texts.append("\n".join(lines))
    docs = dict(enumerate(texts + texts[7:10]))
    spark.createDataFrame(list(docs.items()), "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    return docs


def test_reports_on_repeated_text(spark, tmp_path):
    docs = write_texts(spark, tmp_path)
    seen, spans = {}, {}
    for doc, text in docs.items():
        words = (text or "").encode().split()
        keep = [True] * len(words)
        for i in range(len(words) - 49):
            if seen.setdefault(tuple(words[i:i + 50]), doc) < doc:
                keep[i:i + 50] = [False] * 50
        kept = b" ".join(w for w, k in zip(words, keep, strict=True) if k)
        spans[doc] = (len(words), keep.count(False), hashlib.sha256(kept).hexdigest())
    assert {r[0]: tuple(r)[1:] for r in queries.repeated_spans(spark, str(tmp_path)).collect()} == spans
    assert sum(removed > 0 for _, removed, _ in spans.values()) > 20

    key = lambda line: line.strip(SPACE).translate(LOWER)
    having = collections.Counter(k for text in docs.values() for k in {key(line) for line in (text or "").split("\n")})
    lines = {}
    for doc, text in docs.items():
        all_lines = (text or "").split("\n")
        kept = [line for line in all_lines if not key(line) or having[key(line)] < 10]
        lines[doc] = (len(all_lines), len(all_lines) - len(kept), sha256("\n".join(kept)))
    assert {r[0]: tuple(r)[1:] for r in queries.common_lines(spark, str(tmp_path)).collect()} == lines
    assert having["read more"] >= 10


def test_report_on_archived_pages(spark, tmp_path):
    pages = {i: ["<p>same</p>", f"<p>é {i}</p>", None, "", "twice" * (i % 2)][i % 5] for i in range(1, 60)}
    spark.createDataFrame([(i, f"http://example.org/{i}", html, "x") for i, html in pages.items()],
                          "page_id long, url string, html string, digest string").write.parquet(f"{tmp_path}/pages.parquet")
    last = {(html or ""): i for i, html in pages.items()}
    want = {}
    for i, html in pages.items():
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        kept = last[html or ""]
        want[i] = (len(payload), digest, "response", None) if kept == i else (len(payload), digest, "revisit", kept)
    assert {r[0]: tuple(r)[1:] for r in queries.archived_pages(spark, str(tmp_path)).collect()} == want
