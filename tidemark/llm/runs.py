"""Periodic runs: stretches of text in which the same words repeat over and over, as loops of a crawler or a model do.

A run is found by its Lyndon roots.  Under each order of the words and under its reverse, Baier's grouping sorts all
suffixes by their longest Lyndon prefix; that is the first phase of his suffix sorter, and the only one needed here.  Equal
Lyndon words that stand side by side are copies of a root, and common extensions to both sides give the whole run.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.session import ship_package


def lyndon_groups(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The length of the longest Lyndon word that starts at each position, and a number for what it says.

    Groups of suffixes with equal Lyndon prefixes are taken from the greatest down.  The prefix of the nearest smaller
    suffix to the left of a member goes on with the group's prefix, once for each member in a row; suffixes that grow
    alike leave their group for a new one just above it.
    """
    n = len(words)
    order = np.argsort(words, kind="stable")
    starts = np.flatnonzero(np.diff(words[order], prepend=-1))
    members = [part.tolist() for part in np.split(order, starts[1:])]
    group = np.repeat(np.arange(len(starts)), np.diff(starts, append=n))[np.argsort(order)].tolist()
    length = [1] * len(members)
    below, above = list(range(-1, len(members) - 1)), list(range(1, len(members) + 1))
    left, right = list(range(-1, n)), list(range(1, n + 2))  # neighbours among the suffixes not taken yet
    now = len(members) - 1
    while now >= 0:
        grown: dict[int, int] = defaultdict(int)
        for i in members[now]:
            if group[i] == now:
                smaller = left[i]
                left[right[i]] = smaller
                right[smaller] = right[i]
                if smaller >= 0:
                    grown[smaller] += 1
        alike = defaultdict(list)
        for i, times in grown.items():
            alike[times, group[i]].append(i)
        for times, old in sorted(alike, reverse=True):
            new, upper = len(members), above[old]
            members.append(alike[times, old])
            length.append(length[old] + times * length[now])
            below.append(old)
            above.append(upper)
            above[old] = below[upper] = new
            for i in members[new]:
                group[i] = new
        now = below[now]
    group = np.array(group)
    return np.array(length)[group], group


def common_extension(a: np.ndarray, b: np.ndarray) -> int:
    """How many elements ``a`` and ``b`` share from their starts on."""
    done, step, n = 0, 64, min(len(a), len(b))
    a, b = a[:n], b[:n]
    while done < n:
        differ = np.flatnonzero(a[done:done + step] != b[done:done + step])
        if len(differ):
            return done + int(differ[0])
        done, step = done + step, step * 4
    return n


def _runs_within(words: np.ndarray, start: int, end: int) -> set[tuple[int, int, int]]:
    """(start, length, period) of all runs of three or more copies that begin in ``words[start:end]`` and end there."""
    found = set()
    part = np.unique(words[start:end], return_inverse=True)[1]
    for ordered in (part, part.max() - part):
        length, group = lyndon_groups(ordered)
        place = np.arange(len(part))
        after = place + length
        twice = np.flatnonzero((after < len(part)) & (group[np.minimum(after, len(part) - 1)] == group))
        before = twice - length[twice]
        first = twice[(before < 0) | (group[np.maximum(before, 0)] != group[twice])]
        for at, period in zip((first + start).tolist(), length[first].tolist()):
            behind = common_extension(words[:at][::-1], words[:at + period][::-1])
            ahead = common_extension(words[at:], words[at + period:])
            found.add((at - behind, behind + period + ahead, period))
    return found


def _repetitive(words: np.ndarray, min_words: int, copies: int) -> Iterator[tuple[int, int]]:
    """Stretches that hold all runs: elsewhere no row of consecutive short word sequences occurs again soon enough.

    In a run of period q, each sequence of ``size`` words occurs again q words later, but for those near the end.
    """
    n, repeated = len(words), min_words - min_words // copies
    size = max(1, repeated // 2)
    if n < min_words:
        return
    codes = words.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(1)
    gram = np.zeros(n - size + 1, np.uint64)
    for k in range(size):
        gram = gram * np.uint64(0x100000001B3) + (codes[k:k + len(gram)] >> np.uint64(7))
    order = np.argsort(gram, kind="stable")
    again = (np.diff(gram[order]) == 0) & (np.diff(order) <= n // copies)
    recurs = np.zeros(len(gram) + 2, np.int8)
    recurs[order[:-1][again] + 1] = 1
    edges = np.diff(recurs)
    end = -1
    for first, last in zip(np.flatnonzero(edges == 1).tolist(), (np.flatnonzero(edges == -1) - 1).tolist()):
        if last - first + 1 < repeated - size + 1:
            continue
        reach = min(n, last + size + (last - first + size) // (copies - 1) + 1)
        if first >= end:
            if end >= 0:
                yield start, end
            start = first
        end = max(end, reach)
    if end >= 0:
        yield start, end


def find_in_words(words: np.ndarray, min_words: int, copies: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of the runs among numbered words, by start and period."""
    return sorted({run for start, end in _repetitive(words, min_words, copies) for run in _runs_within(words, start, end)
                   if run[1] >= max(min_words, copies * run[2])})


def _collapsed(text: str, min_words: int, copies: int) -> tuple[int, list[dict], str]:
    words = text.encode().split()
    if len(words) < min_words:
        return len(words), [], b" ".join(words).decode()
    number = {word: i for i, word in enumerate(dict.fromkeys(words))}
    runs = find_in_words(np.fromiter(map(number.__getitem__, words), np.int64, len(words)), min_words, copies)
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period:start + length] = False
        words, n = [words[i] for i in np.flatnonzero(kept)], len(words)
    else:
        n = len(words)
    return n, [dict(zip(("start", "length", "period"), run)) for run in runs], b" ".join(words).decode()


def collapse_runs(docs: DataFrame, min_words: int = 24, copies: int = 3, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Find all periodic runs of words and keep only the first period of each.

    Returns id, text (the words kept, joined by one space), n_words (before) and runs for every row, in one pass without
    a shuffle.  A run is a stretch with a smallest period q, words q apart being equal, that is at least ``min_words``
    and ``copies`` periods long and can't be extended; its start counts words from 0.  Words are parted by ASCII white
    space.  A null or empty text has no words; repeated rows are each treated on their own.
    """
    if copies < 3 or min_words < 3:
        raise ValueError("runs need at least three copies and three words")
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    runs = "runs array<struct<start: long, length: long, period: long>>"
    schema = T.StructType([rows.schema["id"], *T._parse_datatype_string(f"text string, n_words long, {runs}")])
    run_type = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, found, texts = zip(*(_collapsed(text.as_py() or "", min_words, copies) for text in batch[1])) \
                if len(batch[1]) else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(texts, pa.string()), pa.array(counts, pa.int64()),
                                              pa.array(found, run_type)], schema.names)

    return rows.mapInArrow(collapse, schema).withColumnsRenamed({"id": id_col, "text": text_col})
