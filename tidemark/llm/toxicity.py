"""Toxicity scores for texts whose words may be disguised by look-alike characters, separators, spacing or repetition.

A disguised word is a noisy channel's output.  Its characters span a lattice of letters they may stand for; the Viterbi
path under a character language model of the corpus restores the word.  Where single characters stand in a row, a word
model decides where words begin.  Restored words are then scored by a lexicon and a logistic model learned from labelled
documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.joins import broadcast_if_small
from tidemark.llm.wordhash import blocks, parts, returns_memory
from tidemark.session import ship_package, stage_table

#: Letters that a character is often written for.
LOOK_ALIKES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g", "@": "a",
               "$": "s", "!": "il", "|": "il", "+": "t", "(": "c"}
REPLACED, DROPPED = -1.0, -3.0  # log-probabilities of the channel's errors
REPEATED = -6.0  # of a look-alike that stands at a word's edge and repeats the one before it
UNKNOWN_LETTER = -3.3  # of each letter of an unknown word, about one in 26

SYMBOLS = 64  # of the language model: a boundary, a to z, and the bytes of other letters folded into the rest
SYMBOL = np.array([ord(chr(b).lower()) - 96 if chr(b).isascii() and chr(b).isalpha() else 27 + b % 37 if b > 127 else 0
                   for b in range(256)], np.int32)
PREFIXES = (5, 6, 7)
MOST_WORDS = 250_000  # that a worker remembers
KNOWN_WORDS, LONGEST_WORD = 50_000, 40  # of the word model; a word's length counts the marks between its letters
SPACED = 3  # single characters in a row may be words written with spaces; the lexicon has no shorter words
MARKS = "".join(c for c in map(chr, range(33, 127)) if not c.isalnum()) + "¡¿«»“”„‘’…–—"
OUTER_MARKS = "".join(c for c in MARKS if c not in LOOK_ALIKES)
THRICE_OR_MORE = re.compile(r"(.)\1{2,}")
THRICE = re.compile(r"(.)\1\1")


def count_letters(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """How often each run of three symbols occurs in all texts; the sums are at most SYMBOLS**3 numbers."""
    @returns_memory
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SYMBOLS ** 3, np.int64)
        for batch in batches:
            for _, _, data, _ in blocks(batch.column(0)):
                s = np.concatenate([np.zeros(2, np.int32), SYMBOL[data], np.zeros(1, np.int32)])
                total += np.bincount((s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:], minlength=SYMBOLS ** 3)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["run", "n"])

    ship_package(docs.sparkSession)
    counts = docs.select(F.col(text_col).cast("string")).mapInArrow(count, "run long, n long").groupBy("run").agg(F.sum("n"))
    result = np.zeros(SYMBOLS ** 3)
    for run, n in counts.collect():
        result[run] = n
    return result


def language_model(counts: np.ndarray) -> np.ndarray:
    """Log-probability of each symbol after the two before it."""
    counts = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS) + 0.1
    return np.log(counts / counts.sum(axis=2, keepdims=True)).astype(np.float32)


def restore(word: str, model: np.ndarray) -> str:
    """The likeliest spelling behind a lower-case word; a word of letters, none of them thrice in a row, is as it is.

    Look-alikes at the word's edges are letters here; ``readings`` also takes them for punctuation.
    """
    if word.isalpha() and (len(word) - len(set(word)) < 2 or not THRICE.search(word)):
        return word
    if not any(map(str.isalpha, word)):
        return word
    first, last = len(word) - len(word.lstrip(MARKS)), len(word.rstrip(MARKS))
    paths = {(0, 0): (0.0, "")}
    before = ""
    for i, char in enumerate(word):
        choices = [(letter, REPLACED) for letter in LOOK_ALIKES.get(char, "")]
        if char.isalpha():
            choices.append((char, 0.0))
        if not first <= i < last and char in LOOK_ALIKES:
            choices += [("", REPEATED)] * (char == before)
        elif not char.isalnum() or char == before:
            choices.append(("", DROPPED))
        if not choices:  # digits of other scripts, superscripts and fractions
            choices = [(char, 0.0), ("", DROPPED)]
        reached: dict[tuple[int, int], tuple[float, str]] = {}
        for (a, b), (score, text) in paths.items():
            for letter, cost in choices:
                x, y, total = a, b, score + cost
                for byte in letter.encode():
                    z = int(SYMBOL[byte])
                    total += float(model[x, y, z])
                    x, y = y, z
                if (x, y) not in reached or total > reached[x, y][0]:
                    reached[x, y] = (total, text + letter)
        paths, before = reached, char
    return max((score + float(model[a, b, 0]), text) for (a, b), (score, text) in paths.items())[1]


def _parts_of_word(marks: str) -> set[str]:
    """What may belong to the word before ``marks``: nothing, the first mark with its repetitions, or all."""
    return {"", marks[:len(marks) - len(marks.lstrip(marks[:1]))], marks}


def readings(word: str, model: np.ndarray) -> set[str]:
    """Spellings of a word, with the look-alikes at its edges taken for punctuation and for letters."""
    word = word.strip(OUTER_MARKS)
    if word.isalpha():  # most words
        return {restore(word, model)}
    if not word.strip(MARKS):
        return {word}
    first, last = len(word) - len(word.lstrip(MARKS)), len(word.rstrip(MARKS))
    return {restore(before[::-1] + word[first:last] + after, model)
            for before in _parts_of_word(word[:first][::-1]) for after in _parts_of_word(word[last:])}


def word_model(counts: list[tuple[str, int]]) -> dict[str, float]:
    """Log-probability of each word; the beginnings of words are there too, those that are no words as impossible."""
    total = sum(n for _, n in counts) + 1
    model = {word[:n]: -math.inf for word, _ in counts for n in range(1, len(word))}
    return model | {word: math.log(n / total) for word, n in counts} | {"": -math.log(total)}


def part_row(row: str, words: dict[str, float]) -> list[str]:
    """The likeliest words behind characters that were written apart.

    Each place in the row may begin a word.  A word is a known one, whose letters may be disguised, or an unknown one,
    which is as written.  Of a character that is repeated more than twice, two are enough for any word.
    """
    if not any(map(str.isalpha, row)):
        return [row]
    row = THRICE_OR_MORE.sub(r"\1\1", row)
    best = [(0.0, 0, "")] + [(-math.inf, 0, "")] * len(row)
    for start in range(len(row)):
        begun = {"": best[start][0]}
        for end in range(start + 1, min(len(row), start + LONGEST_WORD) + 1):
            char = row[end - 1]
            choices = [(char, 0.0), *((letter, REPLACED) for letter in LOOK_ALIKES.get(char, ""))]
            if end - 1 > start and (not char.isalnum() or char == row[end - 2]):
                choices.append(("", DROPPED))
            longer: dict[str, float] = {}
            for text, score in begun.items():
                for letter, cost in choices:
                    if text + letter in words and score + cost > longer.get(text + letter, -math.inf):
                        longer[text + letter] = score + cost
            begun = longer
            found = [(score + words[text], start, text) for text, score in begun.items()]
            unknown = best[start][0] + words[""] + UNKNOWN_LETTER * (end - start)
            best[end] = max(best[end], *found, (unknown, start, row[start:end]))
    parts, end = [], len(row)
    while end:
        _, start, text = best[end]
        parts.append(text)
        end = start
    return parts[::-1]


def split_words(text: str | None, known: dict[str, float]) -> set[str]:
    """Distinct lower-case words of a text; characters that stand apart in a row are put together to words."""
    words = (text or "").lower().split()
    singles = [i for i, word in enumerate(words) if len(word) == 1]
    if any(b - a == SPACED - 1 for a, b in zip(singles, singles[SPACED - 1:])):
        joined, run = [], []
        for word in [*words, ""]:
            if len(word) == 1:
                run.append(word)
                continue
            joined += part_row("".join(run), known) if len(run) >= SPACED else run
            joined.append(word)
            run = []
        words = joined[:-1]
    return set(words)


def features_of(word: str) -> list[str]:
    """What the lexicon may hold of a word: itself and its beginnings, which stand for its inflections."""
    return [word, *(f"{word[:n]}*" for n in PREFIXES if len(word) > n)] if len(word) > 2 else []


class _Weights(dict):
    """The lexicon weight of each word as written, remembered once its spelling is restored."""

    def __init__(self, lexicon: dict[str, float], model: np.ndarray, known: dict[str, float]):
        super().__init__()
        self.lexicon, self.model, self.known = lexicon, model, known
        self.starts = {feature[:3] for feature in lexicon}

    def __missing__(self, word: str) -> float:
        if len(self) >= MOST_WORDS:
            self.clear()
        weight = 0.0
        for spelt in readings(word, self.model):
            if spelt[:3] in self.starts:
                for feature in features_of(spelt):
                    weight = max(weight, self.lexicon.get(feature, 0.0))
        if len(word) <= LONGEST_WORD:
            self[word] = weight
        return weight

    def describe(self, text: str | None) -> tuple[float, ...]:
        """Inputs of the logistic model: total weight, size, density and the heaviest word."""
        found = list(map(self.__getitem__, split_words(text, self.known)))
        total = sum(found)
        return (1.0, math.log1p(total), math.log1p(len(found)), math.log1p(100 * total / (len(found) + 10)),
                max(found, default=0.0))


@dataclass
class ToxicityModel:
    language: np.ndarray
    known: dict[str, float]
    lexicon: dict[str, float]
    weights: np.ndarray


def _fit(described: DataFrame, steps: int = 50) -> np.ndarray:
    """Logistic regression by Newton's method, with a weak pull towards zero, on rows of (toxic, inputs).

    Each step adds up the slope and the curvature over all rows; only these sums reach the Spark driver.
    """
    size = 5
    weights = np.zeros(size)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slope, curve = np.zeros(size), np.zeros((size, size))
        for batch in batches:
            inputs = batch.column(1).flatten().to_numpy().reshape(-1, size)
            p = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
            slope += inputs.T @ (p - batch.column(0).to_numpy())
            curve += (inputs * (p * (1 - p))[:, None]).T @ inputs
        yield pa.RecordBatch.from_arrays([pa.array(range(size + size * size)), pa.array([*slope, *curve.flat])], ["place", "part"])

    for _ in range(steps):
        sums = np.zeros(size + size * size)
        for place, total in described.select("toxic", "inputs").mapInArrow(add, "place long, part double").groupBy("place").agg(
                F.sum("part")).collect():
            sums[place] = total
        step = np.linalg.solve(sums[size:].reshape(size, size) + 0.01 * np.eye(size), sums[:size] + 0.01 * weights)
        weights = weights - step
        if np.abs(step).max() < 1e-9:
            break
    return weights


def _weight(toxic: Column, clean: Column, totals: dict[bool, int], least: float = 2.0, least_docs: int = 3) -> Column:
    """The log-odds of a feature to stand in a toxic document that it has at least with 95 % confidence, if high."""
    odds = F.log((toxic + .5) / (totals[True] + 1)) - F.log((clean + .5) / (totals[False] + 1))
    bound = odds - 1.64 * F.sqrt(1 / (toxic + .5) + 1 / (clean + .5))
    return F.when((toxic >= least_docs) & (bound > least), bound)


def train_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic") -> ToxicityModel:
    """Learn from all texts how letters follow each other, and from all labelled documents which words are toxic.

    The Spark driver gets the most frequent words, the features that are toxic with confidence, and sums.  The logistic
    model is fitted on documents that its lexicon has not seen: each half of them is described by the lexicon of the
    other.  Null labels and ids take no part.  Without a toxic and a clean document the model scores every text 0.5 at
    most.
    """
    language = language_model(count_letters(docs, text_col))
    labels = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")).dropna().dropDuplicates(["id"])
    labels = stage_table(labels.withColumn("half", F.pmod(F.xxhash64("id", F.lit(2)), F.lit(2)).cast("int")), "labels")
    texts = stage_table(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
                        .join(broadcast_if_small(labels), "id"), "labelled-texts")
    known = word_model([tuple(row) for row in texts.select(F.explode(F.array_distinct(F.split(
        F.lower("text"), r"[^\p{L}]+"))).alias("word")).where(F.length("word").between(1, LONGEST_WORD))
        .groupBy("word").count().orderBy(F.desc("count"), "word").limit(KNOWN_WORDS).collect()])

    @returns_memory
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[tuple[int, int], Counter] = {}
        spelling: dict[str, list[str]] = {}

        def counted() -> Iterator[pa.RecordBatch]:
            for (toxic, half), counts in seen.items():
                if counts:
                    yield pa.RecordBatch.from_arrays([
                        pa.array(list(counts), pa.string()), pa.array([toxic] * len(counts), pa.int32()),
                        pa.array([half] * len(counts), pa.int32()), pa.array(list(counts.values()), pa.int64())],
                        ["feature", "toxic", "half", "n"])
            seen.clear()

        for batch in parts(batches):
            for text, toxic, half in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                found = set()
                for word in split_words(text, known):
                    if word not in spelling:
                        spelling[word] = [f for spelt in readings(word, language) for f in features_of(spelt)]
                    found.update(spelling[word])
                seen.setdefault((toxic, half), Counter()).update(found)
                if len(spelling) > MOST_WORDS:
                    spelling.clear()
                if sum(map(len, seen.values())) > 4 * MOST_WORDS:
                    yield from counted()
        yield from counted()

    n = lambda toxic, half: F.sum(F.when((F.col("toxic") == toxic) & (F.col("half") == half), F.col("n")).otherwise(0))
    sizes = {(bool(r["toxic"]), r["half"]): r["count"] for r in texts.groupBy("toxic", "half").count().collect()}
    totals = lambda *halves: {t: sum(sizes.get((t, h), 0) for h in halves) for t in (True, False)}
    t0, c0, t1, c1 = map(F.col, ("t0", "c0", "t1", "c1"))
    weights = texts.select("text", "toxic", "half").mapInArrow(count, "feature string, toxic int, half int, n long") \
        .groupBy("feature").agg(n(1, 0).alias("t0"), n(0, 0).alias("c0"), n(1, 1).alias("t1"), n(0, 1).alias("c1")) \
        .select("feature", _weight(t0, c0, totals(0)).alias("first"), _weight(t1, c1, totals(1)).alias("second"),
                _weight(t0 + t1, c0 + c1, totals(0, 1)).alias("all")).where("coalesce(first, second, all) IS NOT NULL").collect()
    first, second, lexicon = ({r["feature"]: r[part] for r in weights if r[part] is not None} for part in ("first", "second", "all"))

    @returns_memory
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        others = [_Weights(second, language, known), _Weights(first, language, known)]
        for batch in parts(batches):
            rows = [others[half].describe(text) for text, half in
                    zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(rows, pa.list_(pa.float64()))], ["toxic", "inputs"])

    described = texts.select("text", "toxic", "half").mapInArrow(describe, "toxic int, inputs array<double>")
    return ToxicityModel(language, known, lexicon, _fit(stage_table(described, "described-texts")))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return id and score (0 to 1, higher for likelier toxic) for every row; null and empty texts have no words."""
    ship_package(docs.sparkSession)

    @returns_memory
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = _Weights(model.lexicon, model.language, model.known)
        fitted = model.weights
        for batch in batches:
            inputs = np.array([weights.describe(text.as_py()) for text in batch.column(1)]).reshape(-1, len(fitted))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-inputs @ fitted)), pa.float64())],
                                             ["id", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = T.StructType([rows.schema["id"], T.StructField("score", T.DoubleType())])
    return rows.mapInArrow(score, schema).withColumnRenamed("id", id_col)


def keep_clean(docs: DataFrame, model: ToxicityModel, below: float, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, that score less than ``below``; each text goes to Python once."""
    ship_package(docs.sparkSession)
    at = docs.columns.index(text_col)

    @returns_memory
    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = _Weights(model.lexicon, model.language, model.known)
        for batch in parts(batches):
            inputs = np.array([weights.describe(text.as_py()) for text in batch.column(at)]).reshape(-1, len(model.weights))
            yield batch.filter(pa.array(1 / (1 + np.exp(-inputs @ model.weights)) < below))

    return docs.mapInArrow(clean, docs.schema)
