"""Web archives (WARC) in seekable Zstandard files.

Records are grouped into frames that decompress on their own, and a seek table
at the end of each file says where every frame lies. The index maps a record to
its file, its frame and its offset in there, so one record is read without the
rest of the archive. Pages with equal payloads store it once; the others are
revisit records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekit.llm.frames import stored, utf8

#: Uncompressed bytes after which a frame and a file are closed; a longer record has a frame of its own.
FRAME_BYTES, FILE_BYTES = 1 << 20, 1 << 28
#: Magic numbers of the seekable format: the skippable frame that holds the table, and its last four bytes.
TABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "page_id bigint, file string, frame int, frame_start bigint, frame_bytes bigint, offset bigint, length bigint"
RECORD = "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"


def digest_of(payload: bytes) -> str:
    """Base32 SHA-1, as WARC headers write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page_id: int | None) -> str:
    return f"<urn:page:{'none' if page_id is None else page_id}>"


def page_of(record: str) -> int | None:
    name = record.strip("<>").rpartition(":")[2]
    return None if name == "none" else int(name)


def make_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit without the payload when ``refers_to`` is given.

    Both keep the HTTP headers, which state the full payload's length. Control
    characters in the address are percent-encoded.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    headers = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", record_id(page_id)), ("WARC-Date", date)]
    if url is not None:
        headers.append(("WARC-Target-URI", "".join(f"%{ord(c):02X}" if ord(c) < 32 else c for c in url)))
    if refers_to is not None:
        headers += [("WARC-Refers-To", record_id(refers_to)), ("WARC-Profile", IDENTICAL)]
    headers += [("WARC-Payload-Digest", f"sha1:{digest_of(payload)}"), ("Content-Type", "application/http;msgtype=response"), ("Content-Length", str(len(block)))]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers).encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes, at: int = 0) -> tuple[dict, bytes, int]:
    """The record at ``at``: what it says of its page, its payload and where the next one begins."""
    head = data.index(b"\r\n\r\n", at)
    headers = dict(line.split(": ", 1) for line in data[at:head].decode().split("\r\n")[1:])
    block = data[head + 4 : head + 4 + int(headers["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    length = int(http.rpartition(b"Content-Length: ")[2])
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    revisit = headers["WARC-Type"] == "revisit"
    if not revisit and (len(payload) != length or digest_of(payload) != digest):
        raise ValueError(f"record {headers['WARC-Record-ID']} is damaged")
    page = {"page_id": page_of(headers["WARC-Record-ID"]), "url": headers.get("WARC-Target-URI"), "payload_bytes": length, "payload_digest": digest, "record_type": headers["WARC-Type"], "refers_to": page_of(headers["WARC-Refers-To"]) if revisit else None}
    return page, payload, head + 4 + len(block) + 4


class ArchiveWriter:
    """Writes one seekable file; ``add`` returns where the record will be found."""

    def __init__(self, folder: str, name: str):
        system, path = fs.FileSystem.from_uri(folder)
        system.create_dir(path, recursive=True)
        self.file, self.out = f"{folder}/{name}", system.open_output_stream(f"{path}/{name}", compression=None)
        self.compressor, self.frames, self.held, self.size, self.total = zstandard.ZstdCompressor(), [], [], 0, 0
        self.places: list[list] = []

    def add(self, page_id: int | None, record: bytes) -> None:
        self.places.append([page_id, self.file, len(self.frames), None, None, self.size, len(record)])
        self.held.append(record)
        self.size += len(record)
        if self.size >= FRAME_BYTES:
            self.end_frame()

    def end_frame(self) -> None:
        if self.held:
            frame = self.compressor.compress(b"".join(self.held))
            for place in reversed(self.places):
                if place[3] is not None:
                    break
                place[3:5] = self.total, len(frame)
            self.out.write(frame)
            self.frames.append((len(frame), self.size))
            self.total += len(frame)
            self.held, self.size = [], 0

    def close(self) -> list[list]:
        """Ends the file with its seek table and returns the places of its records."""
        self.end_frame()
        table = b"".join(struct.pack("<II", *frame) for frame in self.frames) + struct.pack("<IBI", len(self.frames), 0, SEEKABLE_MAGIC)
        self.out.write(struct.pack("<II", TABLE_MAGIC, len(table)) + table)
        self.out.close()
        return self.places


def read_seek_table(file: str) -> list[tuple[int, int]]:
    """Start and compressed length of each frame of an archive file."""
    system, path = fs.FileSystem.from_uri(file)
    with system.open_input_file(path) as source:
        frames, _, magic = struct.unpack("<IBI", source.read_at(9, source.size() - 9))
        if magic != SEEKABLE_MAGIC:
            raise ValueError(f"{file} has no seek table")
        sizes = struct.unpack(f"<{2 * frames}I", source.read_at(8 * frames, source.size() - 9 - 8 * frames))[::2]
    starts = [0]
    for size in sizes:
        starts.append(starts[-1] + size)
    return list(zip(starts, sizes, strict=False))


def read_frame(file: str, start: int, length: int) -> bytes:
    """The records of one frame, without touching the rest of the file."""
    system, path = fs.FileSystem.from_uri(file)
    with system.open_input_file(path) as source:
        return zstandard.ZstdDecompressor().decompressobj().decompress(source.read_at(length, start))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Writes every page (``page_id, url, html``) as a record below ``folder`` and returns the index.

    Of the pages with equal payloads, that with the largest id holds the
    payload. Null html is an empty payload. Rows that repeat this id and
    payload are all written in full. ``folder`` is a URI that all executors can
    write to. A repeated task writes a new file; only files that the index
    names count.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select("page_id", "url", utf8("html").alias("payload")).withColumn("digest", F.unhex(F.sha1("payload")))
    # Only payloads that occur again are looked up, mostly in a table small enough to be sent to
    # every executor; it is stored, so that a very common payload can be split where it isn't.
    keepers = rows.groupBy("digest").agg(F.max("page_id").alias("keeper"), F.count("*").alias("pages")).where("pages > 1")
    keepers = stored(keepers.select("digest", "keeper"), "repeated_payloads")
    kept = rows.join(keepers, "digest", "left").select("page_id", "url", "payload", F.when(~F.col("page_id").eqNullSafe(F.col("keeper")), F.col("keeper")).alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, files, writer = TaskContext.get(), 0, None
        for batch in batches:
            for page_id, url, payload, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if writer is None:
                    writer = ArchiveWriter(folder, f"pages-{task.partitionId():05d}-{task.taskAttemptId()}-{files}.warc.zst")
                    files += 1
                writer.add(page_id, make_record(page_id, url, payload, refers_to, date))
                if writer.total >= FILE_BYTES:
                    yield index(writer.close())
                    writer = None
        if writer is not None:
            yield index(writer.close())

    def index(places: list[list]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.string(), pa.int32(), *[pa.int64()] * 4]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*places, strict=True), kinds, strict=True)], INDEX.replace(" bigint", "").replace(" string", "").replace(" int", "").split(", "))

    return stored(kept.mapInArrow(run, INDEX), "archive_index")


def read_archives(index: DataFrame) -> DataFrame:
    """What the records of all files in ``index`` say of their pages (the columns of ``RECORD``), read frame by frame."""
    spark = index.sparkSession
    files = index.select("file").distinct()
    tasks = max(1, spark.sparkContext.defaultParallelism, files.count())

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.column(0).to_pylist():
                starts, sizes = zip(*read_seek_table(file), strict=True)
                yield pa.RecordBatch.from_arrays([pa.array([file] * len(starts)), pa.array(starts, pa.int64()), pa.array(sizes, pa.int64())], ["file", "start", "size"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])
        for batch in batches:
            for frame in batch.to_pylist():
                data, at, found = read_frame(**{"file": frame["file"], "start": frame["start"], "length": frame["size"]}), 0, []
                while at < len(data):
                    page, _, at = parse_record(data, at)
                    found.append(page)
                yield pa.RecordBatch.from_pylist(found, schema=schema)

    return files.mapInArrow(frames, "file string, start bigint, size bigint").repartition(tasks).mapInArrow(run, RECORD)
