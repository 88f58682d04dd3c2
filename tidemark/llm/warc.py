"""WARC archives with a Zstandard dictionary: each record is a frame of its own, so it can be read on its own.

An archive begins with a skippable frame that holds the dictionary, trained on the archive's first records.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import ship_package, stage_table

DICTIONARY_MAGIC = 0x184D2A5D  # of the skippable frame that holds a WARC dictionary
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
SAMPLE_BYTES, DICTIONARY_BYTES = 4 << 20, 100 << 10
ARCHIVE_BYTES = 256 << 20  # of records before compression
READERS = 10_000


def _open(uri: str) -> tuple[FileSystem, str]:
    """The file system and path of a URI; Hadoop writes local ones with a single slash."""
    return FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def _record(page_id: int | None, url: str | None, payload: bytes, size: int, digest: str, refers_to: int | None,
            date: str) -> bytes:
    """A response record, or a revisit record, which keeps the headers of the response and leaves out its payload."""
    name = lambda key: f"<urn:page:{'' if key is None else key}>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    headers = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
               f"WARC-Record-ID: {name(page_id)}", f"WARC-Date: {date}",
               f"WARC-Target-URI: {quote(url or '', safe=';/?:@&=+$,#%[]!~*()' + chr(39))}",
               f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
               f"Content-Length: {len(http) + len(payload)}"]
    if refers_to is not None:
        headers += [f"WARC-Refers-To: {name(refers_to)}", f"WARC-Profile: {REVISIT_PROFILE}"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + http + payload + b"\r\n\r\n"


def _train(records: list[bytes]) -> bytes:
    """A dictionary of at most a tenth of the records' size; empty if they are too few to train on."""
    size = min(DICTIONARY_BYTES, sum(map(len, records)) // 10)
    try:
        return zstandard.train_dictionary(size, records, k=1024, d=8).as_bytes()
    except zstandard.ZstdError:
        return b""


class _Archive:
    """One archive file being written.  It holds back the first records until it has enough to train on."""

    def __init__(self, folder: str):
        self.uri = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        self.waiting, self.size, self.records, self.stream = [], 0, 0, None

    def add(self, record: bytes) -> None:
        self.size += len(record)
        self.records += 1
        if self.stream:
            self.stream.write(self.compressor.compress(record))
        else:
            self.waiting.append(record)
            if self.size >= SAMPLE_BYTES:
                self.start()

    def start(self) -> None:
        dictionary = _train(self.waiting)
        files, path = _open(self.uri)
        self.stream = files.open_output_stream(path)
        frame = zstandard.ZstdCompressor(level=9).compress(dictionary) if dictionary else b""
        self.stream.write(struct.pack("<II", DICTIONARY_MAGIC, len(frame)) + frame)
        self.compressor = zstandard.ZstdCompressor(
            level=3, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        for record in self.waiting:
            self.stream.write(self.compressor.compress(record))
        self.waiting = []

    def close(self) -> tuple[str, int]:
        if not self.stream:
            self.start()
        self.stream.close()
        return self.uri, self.records


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, id_col: str = "page_id",
                   url_col: str = "url", payload_col: str = "html") -> DataFrame:
    """Write one WARC record for each row and return the archives written: uri, records.

    ``folder`` is a URI that all executors can write to, on a shared file system or an object store known to Arrow.  Of rows with equal payloads of at least ``min_revisit_bytes``, the one
    with the largest id becomes a response and the others become revisits of it.  A null payload is empty, a null URL
    too.  Rows that repeat the largest id are responses as well; rows without an id are revisits of one that has an id.
    A retried task writes new files, and only those of the attempt that ended well are returned.
    """
    spark = pages.sparkSession
    ship_package(spark)
    files, path = _open(folder)
    files.create_dir(path, recursive=True)
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"),
                        F.coalesce(F.encode(F.col(payload_col), "UTF-8"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload")).withColumn("size", F.length("payload"))
    # Stored first, so that Spark can split the join at a payload that very many rows have.
    repeated = stage_table(rows.where(F.col("size") >= min_revisit_bytes).groupBy("digest").agg(
        F.count("*").alias("n"), F.max("id").alias("kept")).where("n > 1").select("digest", "kept"), "repeated-payloads")
    refers_to = F.when(~F.col("kept").eqNullSafe(F.col("id")), F.col("kept"))
    records = rows.join(repeated, "digest", "left").select(
        "id", "url", F.when(refers_to.isNull(), F.col("payload")).alias("payload"), "size", "digest",
        refers_to.alias("refers_to"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, archive = [], None
        for batch in batches:
            for row in range(batch.num_rows):
                page, url, payload, size, digest, target = (c[row].as_py() for c in batch.columns)
                archive = archive or _Archive(folder)
                digest = base64.b32encode(bytes.fromhex(digest)).decode()
                archive.add(_record(page, url, payload or b"", size, digest, target, date))
                if archive.size >= ARCHIVE_BYTES:
                    done.append(archive.close())
                    archive = None
        if archive:
            done.append(archive.close())
        yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.string()),
                                          pa.array([d[1] for d in done], pa.int64())], ["uri", "records"])

    return stage_table(records.mapInArrow(write, "uri string, records long"), "archives")


def parse_archive(stream: io.RawIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and content of each record, one at a time."""
    magic, size = struct.unpack("<II", stream.read(8))
    if magic != DICTIONARY_MAGIC:
        raise ValueError("the archive does not begin with a dictionary frame")
    dictionary = zstandard.ZstdDecompressor().decompress(stream.read(size)) if size else b""
    reader = io.BufferedReader(zstandard.ZstdDecompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    ).stream_reader(stream, read_across_frames=True), 1 << 20)
    while line := reader.readline():
        headers = {}
        while (line := reader.readline().decode().rstrip("\r\n")):
            name, _, value = line.partition(":")
            headers[name] = value.strip()
        content = reader.read(int(headers["Content-Length"]))
        reader.read(4)
        yield headers, content


def read_archives(archives: DataFrame) -> DataFrame:
    """Read the records of archives (``uri``): page_id, url, record_type, refers_to, payload_bytes, payload_digest.

    Size and digest are those of the full payload: computed from it for a response, as archived for a revisit.
    """
    def page(name: str | None) -> int | None:
        found = re.fullmatch(r"<urn:page:(-?\d+)>", name or "")
        return int(found[1]) if found else None

    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string()]
    names = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest"]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (u.as_py() for batch in batches for u in batch.column(0)):
            files, path = _open(uri)
            rows = []
            with files.open_input_stream(path) as stream:
                for headers, content in parse_archive(stream):
                    http, _, payload = content.partition(b"\r\n\r\n")
                    kind = headers["WARC-Type"]
                    if kind == "response":
                        size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
                    else:
                        size = int(re.search(rb"Content-Length: (\d+)", http)[1])
                        digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                    rows.append((page(headers["WARC-Record-ID"]), headers["WARC-Target-URI"], kind,
                                 page(headers.get("WARC-Refers-To")), size, digest))
                    if len(rows) == 10_000:
                        yield batch_of(rows)
                        rows = []
            yield batch_of(rows)

    ship_package(archives.sparkSession)
    spread = archives.select("uri").repartition(max(1, min(archives.count(), READERS)))
    return spread.mapInArrow(read, "page_id long, url string, record_type string, refers_to long, payload_bytes long, "
                                   "payload_digest string")
