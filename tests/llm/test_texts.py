"""Operators on texts against plain Python versions; all texts are made up here."""

import collections
import hashlib
import random
import re
import resource
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidemark.llm.contamination import find_contamination
from tidemark.llm.lines import drop_common_lines
from tidemark.llm.neardup import PrefixIndex, near_duplicates
from tidemark.llm.sharding import assign_shards, write_shards
from tidemark.llm.substrings import SuffixAutomaton, drop_repeated_spans
from tidemark.llm.wordhash import blocks, parts, returns_memory

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
ODD = [None, "", " ", "\n\n", "one", "a b", "É é x", "same text twice here", "same text twice here"]


def corpus(seed: int = 1) -> list[str | None]:
    """Random words with shared passages, exact copies and copies with a few words changed."""
    r = random.Random(seed)
    words = [f"w{i}" for i in range(300)] + ["The", "é", "x,y"]
    some = lambda n: [r.choice(words) for _ in range(n)]
    passage, base, texts = some(30), some(120), []
    for i in range(60):
        text = some(r.randint(1, 80))
        if i % 4 == 0:
            text[len(text) // 2:len(text) // 2] = passage
        if i % 5 == 0:
            text = base.copy()
            for _ in range(r.randint(0, 4)):
                text[r.randrange(len(text))] = r.choice(words)
        texts.append(" ".join(text))
    return ODD + texts + texts[:3] + [" ".join(some(4000))]


@pytest.mark.parametrize(("size", "percent", "joined"), [(5, 80, 10), (4, 85, 9)])
def test_near_duplicates_are_the_components_of_all_links(make_docs, size, percent, joined):
    texts = corpus()
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"])
           for r in near_duplicates(make_docs(texts), size, percent).collect()}
    sets = []
    for text in texts:
        w = (text or "").translate(LOWER).encode().split()
        sets.append({tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if x == old else x for x in root]
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}
    assert len(set(root)) < len(root) - joined


@pytest.mark.parametrize("percent", [50, 80, 85, 100])
def test_prefixes_of_any_length_lose_no_partner(percent):
    r = np.random.default_rng(percent)
    bases = [r.choice(3000, n, replace=False) for n in (1, 7, 40, 300)]
    common = np.arange(5000, 5060)  # in every third set, so that short prefixes find many candidates
    sets = []
    for i in range(200):
        base = bases[i % 4]
        changed = np.where(r.random(len(base)) < r.choice([0, 0.02, 0.1, 0.3]), r.integers(0, 3000, len(base)), base)
        sets.append(np.unique(np.concatenate([changed, common]) if i % 3 == 0 else changed).astype(np.int64))
    index = PrefixIndex(np.concatenate(sets), np.array([len(s) for s in sets]), percent)
    for i, a in enumerate(sets):
        links = [j for j, b in enumerate(sets)
                 if 100 * len(np.intersect1d(a, b)) >= percent * len(np.union1d(a, b))]
        assert index.partners(i).tolist() == links
    assert index.matches.min() == 1
    assert percent == 100 or index.matches.max() > 1


def test_repeated_spans_go_from_later_documents(make_docs):
    texts, first, want = corpus(2), {}, {}
    for i, text in enumerate(texts):
        w = (text or "").encode().split()
        keep = [True] * len(w)
        for j in range(len(w) - 19):
            if first.setdefault(tuple(w[j:j + 20]), i) < i:
                keep[j:j + 20] = [False] * 20
        want[i] = (b" ".join(x for x, k in zip(w, keep) if k).decode(), len(w), len(w) - sum(keep))
    got = drop_repeated_spans(make_docs(texts), window=20).collect()
    assert {r["doc_id"]: (r["text"], r["n_words"], r["n_removed"]) for r in got} == want
    assert sum(n for _, _, n in want.values()) > 500


def test_automaton_finds_every_run():
    r = random.Random(3)
    known, asked = [r.randrange(3) for _ in range(60)], [r.randrange(3) for _ in range(200)]
    runs = {tuple(known[i:i + 5]) for i in range(56)}
    covered = {k for i in range(196) if tuple(asked[i:i + 5]) in runs for k in range(i, i + 5)}
    assert {k for a, n in SuffixAutomaton(known).long_runs(asked, 5) for k in range(a, a + n)} == covered


def test_contamination_marks_all_shared_windows(spark, make_docs):
    texts = corpus(4)
    items = [(0, " ".join(texts[10].split()[:14])), (1, "SAME text, twice"), (2, None), (3, ""), (None, texts[12]), (0, texts[11])]
    find = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    windows = collections.defaultdict(set)
    for item, text in items:
        w = find(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[i:i + 10])].add(item)
    want = {}
    for i, text in enumerate(texts):
        w, hit, found = find(text), set(), set()
        for window, owners in windows.items():
            for j in range(len(w) - len(window) + 1):
                if tuple(w[j:j + len(window)]) == window:
                    hit.update(range(j, j + len(window)))
                    found |= owners - {None}
        want[i] = (len(w), len(hit), sorted(map(str, found)))
    table = spark.createDataFrame(items, "item_id long, text string")
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in find_contamination(make_docs(texts), table).collect()}
    assert got == want
    assert find_contamination(make_docs(texts), table.limit(0)).where("n_hit = 0").count() == len(texts)


def test_common_lines_go_everywhere(make_docs):
    texts = [f" Menu\t\nown {i}\n\nmenu" for i in range(9)] + ["MENU\nlast", "own 1", None, ""]
    got = {r["doc_id"]: (r["text"], r["n_lines"], r["n_dropped"]) for r in drop_common_lines(make_docs(texts)).collect()}
    assert got[0] == ("own 0\n", 4, 2) and got[9] == ("last", 2, 1)
    assert got[10] == ("own 1", 1, 0) and got[11] == got[12] == ("", 1, 0)
    nine = drop_common_lines(make_docs(texts[:9])).agg(F.sum("n_dropped")).first()[0]
    assert nine == 0


def test_lines_match_a_plain_count(spark):
    r = random.Random(6)
    line = lambda: r.choice(["Menu", " menu ", "", "\x0b", "é", "É", "x\r", *(f"own {r.randrange(99)}" for _ in range(6))])
    rows = [(r.choice([None, *range(70)]), "\n".join(line() for _ in range(r.randint(1, 9)))) for _ in range(150)]
    rows += [(200, "\n".join(["menu"] * 150_000 + [f"l{i}" for i in range(150_000)]))] + rows[:5]
    key = lambda text: text.strip(" \t\n\v\f\r").translate(LOWER)
    owners = collections.defaultdict(set)
    for i, text in rows:
        for part in text.split("\n"):
            owners[key(part)].add(i)
    kept = lambda text: [part for part in text.split("\n") if not key(part) or len(owners[key(part)]) < 10]
    want = collections.Counter((i, "\n".join(kept(t)), t.count("\n") + 1, t.count("\n") + 1 - len(kept(t))) for i, t in rows)
    got = drop_common_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert collections.Counter(map(tuple, got)) == want


def test_shards_fit_and_split_only_where_needed(make_docs):
    texts = [None, ""] + ["x" * (i % 50) for i in range(400)] + ["y" * 3000]
    rows = assign_shards(make_docs(texts), shard_bytes=1000).collect()
    assert len(rows) == len(texts)
    size = collections.Counter()
    for r in rows:
        size[r["shard_id"]] += r["n_bytes"]
    assert all(size[r["shard_id"]] == r["shard_bytes"] for r in rows)
    assert [s for s in size.values() if s > 1000] == [3000]
    for shard in size:  # no shard is inside another, and each parent was too large
        assert not any(other != shard and other.startswith(shard) for other in size)
        assert sum(n for other, n in size.items() if other.startswith(shard[:-1])) > 1000


def test_every_row_is_written_to_a_shard_once(spark, scratch):
    rows = [(None, "a"), (None, "b"), (1, "c"), (1, "c"), (1, "d"), *((i, "x" * 50) for i in range(2, 40))]
    write_shards(spark.createDataFrame(rows, "doc_id long, text string"), f"{scratch}/shards", shard_bytes=500)
    written = spark.read.parquet(f"{scratch}/shards")
    assert collections.Counter((r["doc_id"], r["text"]) for r in written.collect()) == collections.Counter(rows)
    assert written.select("shard").distinct().count() > 1


@pytest.mark.parametrize("operator", [near_duplicates, drop_repeated_spans, drop_common_lines, assign_shards])
def test_empty_tables_and_rows_without_id(spark, make_docs, operator):
    assert operator(make_docs(["x"]).limit(0)).count() == 0
    odd = spark.createDataFrame([(None, "a b c"), (None, None), (1, "a b c"), (1, "a b c"), (1, "other")],
                                "doc_id long, text string")
    assert operator(odd).count() == 5


def test_digest_of_kept_text_is_stable(make_docs):
    text = drop_common_lines(make_docs(["é\nx"])).select(F.sha2("text", 256)).first()[0]
    assert text == hashlib.sha256("é\nx".encode()).hexdigest()


def test_batches_are_read_in_small_parts_without_copies():
    texts = pa.array([None if i % 7 == 0 else f"text {i}" for i in range(1001)])
    batch = pa.RecordBatch.from_arrays([texts], ["text"])
    found = list(parts([batch, batch.slice(0, 0)], 300))
    assert [p.num_rows for p in found] == [300, 300, 300, 101]
    assert {p.column(0).buffers()[2].address for p in found} == {texts.buffers()[2].address}
    read = [bytes(data[a:b]).decode() for p in found for _, _, data, ends in blocks(p.column(0)) for a, b in zip(ends, ends[1:])]
    assert read == [text or "" for text in texts.to_pylist()]


def test_memory_of_a_task_goes_back_to_the_system():
    resident = lambda: int(Path("/proc/self/statm").read_text().split()[1]) * resource.getpagesize() >> 20

    def task(batches):
        large, pins = [], []
        for i in range(60_000):  # what is kept between them stops the C library from giving the rest back by itself
            large.append(b"x" * (2_000 + i % 2))
            if i % 100 == 0:
                pins.append(b"x" * (2_000 + i % 2))
        kept.append(pins)
        yield from batches

    kept, batch = [], pa.record_batch({"text": ["a"]})
    assert list(task([batch])) == [batch]
    before = resident()
    assert list(returns_memory(task)([batch])) == [batch]
    assert resident() < before - 50
