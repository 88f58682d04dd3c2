"""Harmonic packing: fill fixed-length training sequences with pieces of documents, each worker on its own.

A piece of length r belongs to class k if k pieces of its length, but not k + 1, fit a sequence; a sequence of class k
takes exactly k pieces.  A length that would leave much of its class's sequences empty is cut first: its leading part
gets the largest length that fills a class exactly, and the rest is classed anew.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.tokens import encoder
from tidemark.session import ship_package

MOST_EMPTY = 1 / 32  # of a sequence, for a piece to stay uncut
ROWS_PER_BATCH = 4096
SEQUENCES_PER_PARTITION = 1 << 33


def cut_lengths(length: int, capacity: int) -> Iterator[tuple[int, int]]:
    """Cut a document of ``length`` tokens into pieces: (length, class)."""
    while length >= capacity:
        yield capacity, 1
        length -= capacity
    while length:
        k = capacity // length
        if length * k >= capacity * (1 - MOST_EMPTY):
            yield length, k
            return
        yield capacity // (k + 1), k + 1
        length -= capacity // (k + 1)


class _Packer:
    """The open sequences of one worker: one for each class, so at most ``capacity`` tokens times the classes."""

    def __init__(self, capacity: int, first_id: int):
        self.capacity, self.next_id = capacity, first_id
        self.open: dict[int, list[tuple]] = {}
        self.rows: list[tuple] = []

    def add(self, k: int, piece: tuple) -> None:
        waiting = self.open.setdefault(k, [])
        waiting.append(piece)
        if len(waiting) == k:
            self.close(self.open.pop(k))

    def close(self, pieces: list[tuple]) -> None:
        offset = 0
        for piece in pieces:
            self.rows.append((*piece, self.next_id, offset))
            offset += piece[2]
        self.next_id += 1

    def finish(self) -> None:
        """Put the pieces of unfinished sequences together, the longest first, each where it first fits."""
        bins: list[tuple[int, list]] = []
        for piece in sorted((p for pieces in self.open.values() for p in pieces), key=lambda p: -p[2]):
            at = next((i for i, (used, _) in enumerate(bins) if used + piece[2] <= self.capacity), None)
            if at is None:
                bins.append((piece[2], [piece]))
            else:
                bins[at] = (bins[at][0] + piece[2], [*bins[at][1], piece])
        for _, pieces in bins:
            self.close(pieces)
        self.open = {}


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 1, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Pack the tokens of all documents, each closed by ``end_id``, into sequences of at most ``capacity`` tokens.

    Returns a row for each piece: id, start (the document's tokens before it), length, ids (binary, little-endian
    unsigned 32-bit), doc_tokens (of the whole document, with its end), sequence_id and offset in that sequence.
    Each worker packs what it reads; nothing is shuffled, and only its last sequence can be left with more than a little
    room.  A null or empty text is its end token alone.  Repeated rows are packed each on their own.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer = spark.sparkContext.broadcast(f.read())  # a vocabulary file of fixed size
    end = np.array([end_id], "<u4").tobytes()

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = T.StructType([
        rows.schema["id"], T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
        T.StructField("ids", T.BinaryType()), T.StructField("doc_tokens", T.LongType()),
        T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(tokenizer.value)
        packer = _Packer(capacity, TaskContext.get().partitionId() * SEQUENCES_PER_PARTITION)
        kind = None

        def made() -> pa.RecordBatch:
            columns = list(zip(*packer.rows, strict=True))
            packer.rows = []
            types = [kind, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                              schema.names)

        for batch in batches:
            kind = batch.column(0).type
            for doc, text in zip(batch.column(0), batch.column(1), strict=True):
                ids = b"".join(enc.encode(text.as_py() or "")) + end
                start, total, key = 0, len(ids) // 4, doc.as_py()
                for length, k in cut_lengths(total, capacity):
                    packer.add(k, (key, start, length, ids[4 * start:4 * (start + length)], total))
                    start += length
                if len(packer.rows) >= ROWS_PER_BATCH:
                    yield made()
        packer.finish()
        if packer.rows:
            yield made()

    return rows.mapInArrow(pack, schema).withColumnRenamed("id", id_col)
