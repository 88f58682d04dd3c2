"""Byte-level BPE: texts to token ids with offsets, and ids back to the exact bytes, from a file of ranks.

A byte-level vocabulary holds byte strings.  The ``tokenizers`` library works on characters, so every byte is written as
one printable character; decoding reads that table backwards.  A character of several bytes may be split between
tokens: its bytes come together again when the ids are decoded side by side.
"""

from __future__ import annotations

import base64
import hashlib
import re
from array import array
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import models

from tidemark.session import ship_package

#: How a text is parted before any merge; merges never cross these parts.
PARTS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Unicode white space.  A part holds white space at its start only, so each text may be cut before it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORDS = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")


def byte_characters() -> list[str]:
    """The character that stands for each byte: printable ones for themselves, the others from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class ByteBpe:
    """Encoder and decoder of one vocabulary; it remembers the ids of short words it met lately."""

    MOST_WORDS, LONGEST_WORD = 100_000, 40

    def __init__(self, ranks: bytes):
        """``ranks`` has a line for each token: its bytes in base64, a space and its rank, which is also its id."""
        rank = {base64.b64decode(token): int(number) for token, number in map(bytes.split, ranks.splitlines()) if token}
        self.bytes_of = dict(zip(rank.values(), rank))
        self.length = np.zeros(max(self.bytes_of, default=0) + 1, np.int64)
        self.length[list(self.bytes_of)] = [len(token) for token in self.bytes_of.values()]
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    @cached_property
    def model(self) -> models.BPE:
        """The merges, which only encoding needs."""
        rank = {token: number for number, token in self.bytes_of.items()}
        characters = byte_characters()
        name = {token: "".join(map(characters.__getitem__, token)) for token in rank}
        self.character = dict(enumerate(characters))
        self.number = {name[token]: number for token, number in rank.items()}
        # Any two tokens that make up a third may merge into it; the lowest rank goes first.
        merges = [(name[token[:i]], name[token[i:]]) for token in sorted(rank, key=rank.get)
                  for i in range(len(token) - 1, 0, -1) if token[:i] in rank and token[i:] in rank]
        return models.BPE(self.number, merges)

    def _met(self, word: str) -> bytes:
        """Ids of a word that is not among the recent ones."""
        found = self.older.get(word) or self._merged(word)
        if len(word) <= self.LONGEST_WORD:
            if len(self.recent) >= self.MOST_WORDS:  # words that are still in use come back from the older ones
                self.older, self.recent = self.recent, {}
            self.recent[word] = found
        return found

    def _merged(self, word: str) -> bytes:
        ids, model = array("I"), self.model
        for part in PARTS.findall(word):
            written = part.encode().decode("latin-1").translate(self.character)
            whole = self.number.get(written)
            if whole is None:
                ids.extend([token.id for token in model.tokenize(written)])
            else:
                ids.append(whole)
        return np.asarray(ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of the text as little-endian unsigned 32-bit integers."""
        return b"".join([self.recent.get(word) or self._met(word) for word in WORDS.findall(text)])

    def starts(self, decoded: bytes, ids: bytes) -> bytes:
        """The character of the text at which each token starts, or which it continues, in the form of the ids."""
        lengths = self.length[np.frombuffer(ids, "<u4")]
        character_of_byte = np.cumsum((np.frombuffer(decoded, np.uint8) & 0xC0) != 0x80) - 1
        return character_of_byte[np.cumsum(lengths) - lengths].astype("<u4").tobytes()

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist()))


_LOADED: dict[str, ByteBpe] = {}


def load(ranks: bytes) -> ByteBpe:
    """The vocabulary of this Python worker; it lives on between tasks, with the words it remembers."""
    key = hashlib.sha256(ranks).hexdigest()
    if key not in _LOADED:
        _LOADED[key] = ByteBpe(ranks)
    return _LOADED[key]


def _convert(rows: DataFrame, ranks_path: str, made: list[str], convert: Callable) -> DataFrame:
    """Replace the last column of ``rows`` by binary columns that ``convert`` makes of each of its values."""
    ship_package(rows.sparkSession)
    with open(ranks_path, "rb") as f:
        ranks = rows.sparkSession.sparkContext.broadcast(f.read())  # a vocabulary file of fixed size
    schema = T.StructType(rows.schema[:-1].fields + [T.StructField(c, T.BinaryType()) for c in made])

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(ranks.value)
        for batch in batches:
            *kept, source = batch.columns
            results = [convert(bpe, value.as_py()) for value in source]
            columns = [pa.array([result[i] for result in results], pa.binary()) for i in range(len(made))]
            yield pa.RecordBatch.from_arrays(kept + columns, schema.names)

    return rows.mapInArrow(each, schema)


def encode_texts(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text",
                 offsets: bool = False) -> DataFrame:
    """Return id, n_tokens and ids for every row, in one pass without a shuffle.

    ``ids`` is binary: little-endian unsigned 32-bit integers.  With ``offsets``, ``starts`` has the same form and
    tells at which character of the text each token starts; tokens that split a character share its number.  No special
    tokens are added or recognised.  A null or empty text has no ids; repeated rows are encoded each on their own.
    """
    def encode(bpe: ByteBpe, text: str) -> tuple[bytes, ...]:
        ids = bpe.encode(text)
        return (ids, bpe.starts(text.encode(), ids)) if offsets else (ids,)

    made = ["ids", "starts"] if offsets else ["ids"]
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    return _convert(rows, ranks_path, made, encode).select(
        F.col("id").alias(id_col), F.expr("cast(octet_length(ids) div 4 AS bigint)").alias("n_tokens"), *made)


def decode_ids(encoded: DataFrame, ranks_path: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """Return id, ``decoded``, the exact bytes that the ids of each row stand for, and ``text``.

    Ids cut out of a longer text may begin or end inside a character; in ``text``, U+FFFD stands for what is left of it.
    Null ids are read as none.  An id that the vocabulary lacks fails the job.
    """
    rows = encoded.select(F.col(id_col).alias("id"), F.coalesce(ids_col, F.lit(b"")).alias("ids"))
    decoded = _convert(rows, ranks_path, ["decoded"], lambda bpe, ids: (bpe.decode(ids),))
    return decoded.select(F.col("id").alias(id_col), "decoded", F.make_valid_utf8(F.col("decoded").cast("string")).alias("text"))
