"""Token ids and token counts of whole texts under a byte-level BPE tokenizer file."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.session import ship_package

#: How byte-level BPE parts a text before any merge; merges never cross these parts.
PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 1 << 8
LONG_SPACE = 1 << 14  # characters of white space in a row; tiktoken's pattern overflows its stack at about a million


class _Unsplittable(Exception):
    """The text has white space beside a space, so it can't be encoded space by space."""


def _byte_of_char() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others as characters from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Encoder(dict):
    """Encodes texts to little-endian 32-bit ids; as a dict, it remembers the ids of words it has met.

    A word here is what follows a single space up to the next one.  The tokenizer always parts a text before a space
    that stands between two other characters, so the ids of a text are those of its words, each with its space.
    """

    MOST_WORDS, LONGEST_WORD = 300_000, 40

    def __init__(self, tokenizer_json: str):
        super().__init__()
        spec = json.loads(tokenizer_json)
        pre = spec.get("pre_tokenizer") or {}
        if spec["model"]["type"] != "BPE" or pre.get("type") != "ByteLevel" or pre.get("add_prefix_space") \
                or spec.get("normalizer"):
            raise ValueError("only byte-level BPE tokenizers without a normalizer are supported")
        byte_of = _byte_of_char()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items()
                 if token not in self.special}
        self._bpe = tiktoken.Encoding("byte-bpe", pat_str=PARTS, mergeable_ranks=ranks, special_tokens=self.special)
        self._parts = regex.compile(PARTS)
        self._long_space = regex.compile(rf"\s{{{LONG_SPACE},}}+")
        self._specials = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")

    def _encode(self, text: str) -> bytes:
        ids = self._bpe.encode(text, allowed_special="all") if self._specials.search(text) \
            else self._bpe.encode_ordinary(text)
        return np.array(ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise _Unsplittable
        ids = self._encode(" " + word)
        if len(word) <= self.LONGEST_WORD:
            if len(self) >= self.MOST_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def _whole(self, text: str) -> bytes:
        first, *words = text.split(" ")
        if not words or first[-1:].isspace():
            return self._encode(text)
        try:
            return self._encode(first) + b"".join(map(self.__getitem__, words))
        except _Unsplittable:
            return self._encode(text)

    def _boundaries(self, text: str, start: int, end: int) -> set[int]:
        """Where parts begin when ``text[start:end]`` is parted on its own."""
        found, at = set(), start
        for special in [*self._specials.finditer(text, start, end), None]:
            stop = special.start() if special else end
            found.update(at + m.start() for m in self._parts.finditer(text[at:stop]))
            if special:
                found.add(stop)
                at = special.end()
        return found

    def encode(self, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> Iterator[bytes]:
        """Ids of the text, in pieces, the same as if it were encoded at once.

        Long white space is a part of its own and is merged without the pattern.  Its last character belongs to what
        follows, unless that is a special token or the end.
        """
        start = 0
        for space in self._long_space.finditer(text) if len(text) >= LONG_SPACE else ():
            end = space.end()
            if end < len(text) and not self._specials.match(text, end):
                end -= 1
            yield from self._chunks(text[start:space.start()], chunk, overlap)
            yield np.array(self._bpe._encode_single_piece(text[space.start():end]), "<u4").tobytes()
            start = end
        yield from self._chunks(text[start:], chunk, overlap)

    def _chunks(self, text: str, chunk: int, overlap: int) -> Iterator[bytes]:
        """Ids of a text without long white space, in pieces of about ``chunk`` characters.

        A chunk overlaps the next.  Both are parted on their own and spliced where both begin a part after a character
        other than white space.  The left chunk is right up to there: a part depends on the text before it only
        through where it begins, and only white space depends on the character after it.  So the right chunk is right
        from there on.  The overlap holds two special tokens, since each chunk may cut one.  If the chunks share no
        such place, the overlap is widened.
        """
        start, overlap = 0, max(overlap, 2 * max(map(len, self.special), default=0) + 2)
        while len(text) - start > chunk:
            end, width = start + chunk, overlap
            while end < len(text):
                left = self._boundaries(text, start, end)
                common = {b for b in left & self._boundaries(text, end - width, min(len(text), end + width))
                          if end - width < b < end and not text[b - 1].isspace()}
                if common:
                    break
                width *= 2
                if width >= end - start:
                    end, width = end + chunk, overlap
            if end >= len(text):
                break
            cut = max(common)
            yield self._whole(text[start:cut])
            start = cut
        yield self._whole(text[start:])


_ENCODERS: dict[str, Encoder] = {}


def encoder(tokenizer_json: str) -> Encoder:
    """The encoder of this Python worker; it lives on between tasks, with the words it remembers."""
    key = hashlib.sha256(tokenizer_json.encode()).hexdigest()
    if key not in _ENCODERS:
        _ENCODERS[key] = Encoder(tokenizer_json)
    return _ENCODERS[key]


def count_tokens(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return id, n_bytes (UTF-8) and n_tokens for every row, in one pass without a shuffle.

    No begin or end token is added; a special token's string inside a text counts as that token, as the tokenizer does
    by default.  A null or empty text has 0 bytes and 0 tokens.  Repeated rows are counted each on their own.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer = spark.sparkContext.broadcast(f.read())  # a vocabulary file of fixed size

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(tokenizer.value)
        for batch in batches:
            counts = [sum(len(ids) for ids in enc.encode(text.as_py() or "")) // 4 for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(counts, pa.int64())],
                                             ["id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long")
                       .alias("n_bytes"), F.col(text_col).alias("text"))
    schema = T.StructType([rows.schema["id"], T.StructField("n_bytes", T.LongType()),
                           T.StructField("n_tokens", T.LongType())])
    return rows.mapInArrow(count, schema).withColumnRenamed("id", id_col)
