"""Substring deduplication: remove long word sequences that already stand in an earlier document.

The reference is cut into shards: the passages that a document is the first to have and others repeat.  A suffix
automaton of a shard goes to every document that may repeat it.  Streaming the document's words through the automaton
gives, at each word, the length of the longest run that ends there and stands in the shard; long runs are removed.

Hashes tell which passages go where.  Every window of words has an anchor, the smallest hash among its grams of half its
length.  Equal windows have equal anchors, so only windows whose anchor occurs in several documents can repeat, and among
these few, equal hashes name the first document that has them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.joins import broadcast_if_small
from tidemark.llm.wordhash import blocks, gram_hashes, word_hashes
from tidemark.session import ship_package, stage_table


def _sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """Minimum of each run of ``size`` values, by doubling the runs' length."""
    done = 1
    while done * 2 <= size:
        values, done = np.minimum(values[:-done], values[done:]), done * 2
    return np.minimum(values[:len(values) - (size - done)], values[size - done:]) if size > done else values


def _windows(texts: pa.Array, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hash and anchor of the window at each word of each text."""
    for _, _, data, offsets in blocks(texts):
        words, first = word_hashes(data, offsets)
        if len(words) < size:
            yield from [(words[:0], words[:0])] * (len(offsets) - 1)
            continue
        hashes = gram_hashes(words, size)
        anchors = _sliding_min(gram_hashes(words, size // 2), size - size // 2 + 1)
        for start, end in zip(first[:-1], first[1:] - size + 1, strict=True):
            yield hashes[start:max(start, end)], anchors[start:max(start, end)]


def _lists(arrays: list[np.ndarray], kind: type = np.int64) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(arrays).view(kind)))


class SuffixAutomaton:
    """Recognises every run of the sequence it is built from."""

    def __init__(self, sequence: list[int]):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        last = 0
        for item in sequence:
            new = self._state({}, 0, self.length[last] + 1)
            while last >= 0 and item not in self.next[last]:
                self.next[last][item] = new
                last = self.link[last]
            if last >= 0:
                known = self.next[last][item]
                if self.length[known] > self.length[last] + 1:
                    copy = self._state(self.next[known].copy(), self.link[known], self.length[last] + 1)
                    while last >= 0 and self.next[last].get(item) == known:
                        self.next[last][item] = copy
                        last = self.link[last]
                    self.link[known] = known = copy
                self.link[new] = known
            last = new

    def _state(self, following: dict[int, int], link: int, length: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def long_runs(self, sequence: list[int], least: int) -> Iterator[tuple[int, int]]:
        """Start and length of the maximal stretches covered by known runs of at least ``least`` items."""
        state = matched = 0
        start = end = -1
        for at, item in enumerate(sequence, 1):
            while state and item not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if item in self.next[state]:
                state, matched = self.next[state][item], matched + 1
            if matched >= least:
                if at - least > end:
                    if start >= 0:
                        yield start, end - start
                    start = at - least
                end = at
        if start >= 0:
            yield start, end - start


def _passages(starts: np.ndarray, window: int) -> Iterator[tuple[int, int]]:
    """Start and end of the passages that consecutive windows cover."""
    starts = np.unique(starts)
    breaks = np.flatnonzero(np.diff(starts) > 1) + 1
    for run in np.split(starts, breaks):
        yield int(run[0]), int(run[-1]) + window


def _cut(text: str | None, runs: list[dict] | None, whole: bool) -> tuple[str, int, int]:
    """The text without the words of ``runs``, its number of words and how many were removed."""
    words = (text or "").encode().split()
    if whole:
        return "", len(words), len(words)
    if not runs:
        return b" ".join(words).decode(), len(words), 0
    keeps = np.ones(len(words), bool)
    for run in runs:
        keeps[run["start"]:run["start"] + run["length"]] = False
    kept = [words[i] for i in np.flatnonzero(keeps)]
    return b" ".join(kept).decode(), len(words), len(words) - len(kept)


def drop_repeated_spans(docs: DataFrame, window: int = 50, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """Return id, text (kept words, joined by one space), n_words and n_removed for every row.

    A word goes if it lies in a run of ``window`` words that also stands in a document with a smaller id, whatever that
    one keeps itself.  Words are runs of anything but ASCII white space.  Null texts have no words.  Rows without an id
    lose nothing and cause no removal; rows with equal ids do not affect each other.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    rows = rows.withColumn("key", F.xxhash64("text"))

    def read_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(anchors) for _, anchors in _windows(batch.column(2), window)]
            if found:
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), _lists(found)], ["id", "key", "anchors"])

    kind = rows.schema["id"].dataType.simpleString()
    read = stage_table(rows.where("id is not null").select("id", "key", "text")
                       .mapInArrow(read_anchors, f"id {kind}, key long, anchors array<long>").where("size(anchors) > 0"),
                       "span-anchors")

    # Whole copies lose everything to the first of them, which also stands for them against other documents.
    copies = stage_table(read.groupBy("key").agg(F.min("id").alias("first_id"), F.count("*").alias("n"))
                         .where("n > 1").select("key", "first_id"), "span-copies")
    firsts = read.join(broadcast_if_small(copies), "key", "left").where("first_id is null or first_id = id")
    anchors = firsts.select("id", "key", F.explode("anchors").alias("anchor"))
    # Stored before the join, as the first documents are below, so that Spark can split it at very common passages.
    repeated = stage_table(anchors.groupBy("anchor").agg(F.min("id").alias("a"), F.max("id").alias("b"))
                           .where("a < b").select("anchor"), "span-repeated")
    near = stage_table(anchors.join(repeated, "anchor").groupBy("id", "key").agg(F.collect_set("anchor").alias("anchors")),
                       "span-candidates")

    def read_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, starts = [], []
            for (window_hashes, own), shared in zip(_windows(batch.column(2), window), batch.column(3), strict=True):
                at = np.flatnonzero(np.isin(own.view(np.int64), shared.values.to_numpy()))
                hashes.append(window_hashes[at])
                starts.append(at.astype(np.int32))
            if hashes:
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), _lists(hashes),
                                                  _lists(starts, np.int32)], ["id", "key", "hashes", "starts"])

    texts = rows.join(near, ["id", "key"])
    windows = stage_table(texts.select("id", "key", "text", "anchors").mapInArrow(
        read_windows, f"id {kind}, key long, hashes array<long>, starts array<int>"), "span-windows")
    windows = windows.select("id", "key", F.explode(F.arrays_zip("hashes", "starts")).alias("w")).select(
        "id", "key", F.col("w.hashes").alias("hash"), F.col("w.starts").alias("start"))
    first = stage_table(windows.groupBy("hash").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
                        .where("first_id < last_id").select("hash", "first_id"), "span-first")
    found = stage_table(windows.join(first, "hash").groupBy("id", "key").agg(
        F.collect_list("first_id").alias("shards"), F.collect_list("start").alias("starts")), "span-shards")

    def read_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The words of each passage of a document, under the shard it belongs to or may repeat."""
        for batch in batches:
            texts, rows_made = batch.column(2), []
            words_of = (words[a:b] for _, _, data, offsets in blocks(texts) for words, first in
                        [word_hashes(data, offsets)] for a, b in zip(first[:-1], first[1:], strict=True))
            for row, words in enumerate(words_of):
                shards, starts = (np.array(batch.column(i)[row].as_py()) for i in (3, 4))
                own_id, key = batch.column(0)[row].as_py(), batch.column(1)[row].as_py()
                for shard in np.unique(shards).tolist():
                    passages = list(_passages(starts[shards == shard], window))
                    if shard != own_id:
                        rows_made += [(shard, own_id, key, a, words[a:b]) for a, b in passages]
                        continue
                    # Numbers that differ from each other keep runs from crossing from one passage to the next.
                    parts = [p for i, (a, b) in enumerate(passages) for p in (words[a:b], np.array([i], np.uint64))]
                    rows_made.append((shard, own_id, key, -1, np.concatenate(parts)))
            if rows_made:
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array([r[i] for r in rows_made], t) for i, t in
                       enumerate((batch.column(0).type, batch.column(0).type, pa.int64(), pa.int64()))),
                     _lists([r[4] for r in rows_made])], ["shard", "id", "key", "start", "words"])

    texts = rows.join(found, ["id", "key"])
    passages = stage_table(texts.select("id", "key", "text", "shards", "starts").mapInArrow(
        read_passages, f"shard {kind}, id {kind}, key long, start long, words array<long>"), "span-passages")
    reference = passages.where("start < 0").select("shard", F.col("words").alias("reference"))

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reference_of, automaton = None, None  # rows of a shard follow each other after the join
        for batch in batches:
            runs = []
            for row in range(batch.num_rows):
                own_id, key, start, words = (batch.column(i)[row].as_py() for i in range(4))
                reference = batch.column(4)[row].values
                if automaton is None or not reference.equals(reference_of):
                    reference_of, automaton = reference, SuffixAutomaton(reference.to_pylist())
                runs += [(own_id, key, start + at, n) for at, n in automaton.long_runs(words, window)]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in runs], t) for i, t in enumerate(
                (batch.column(0).type, pa.int64(), pa.int64(), pa.int64()))], ["id", "key", "start", "length"])

    removed = passages.where("start >= 0").join(reference, "shard").select(
        "id", "key", "start", "words", "reference").mapInArrow(
        match, f"id {kind}, key long, start long, length long").groupBy("id", "key").agg(
        F.collect_list(F.struct("start", "length")).alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [_cut(text.as_py(), runs.as_py(), copy) for text, runs, copy in
                       zip(batch.column(1), batch.column(2), batch.column(3).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(
                pa.array([r[i] for r in results], t) for i, t in enumerate((pa.string(), pa.int64(), pa.int64())))],
                ["id", "text", "n_words", "n_removed"])

    joined = rows.join(removed, ["id", "key"], "left").join(broadcast_if_small(copies), "key", "left")
    long_copy = F.coalesce(F.col("id") > F.col("first_id"), F.lit(False))
    return joined.select("id", "text", "runs", long_copy.alias("copy")).mapInArrow(
        cut, f"id {kind}, text string, n_words long, n_removed long").withColumnsRenamed({"id": id_col, "text": text_col})

