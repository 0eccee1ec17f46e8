"""Web archives: WARC records, compressed one by one with a shared Zstandard dictionary.

Every archive starts with a skippable frame that holds the dictionary, built from
the archive's own first records. Each record follows as a frame of its own, so a
reader can start at any of them. Spark's text writer puts the frames into files, on any storage that Spark
writes to and with its protection against half-written files. The separator that
it needs between rows is an empty skippable frame, which readers pass over.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SEPARATOR = "P*M\x18\x00\x00\x00\x00"
DICTIONARY_MAGIC = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
#: Text from an archive's first records from which its dictionary is built.
SAMPLE_BYTES = 4 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_SCHEMA = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def payload_digest(payload: Column) -> Column:
    """SHA-1 in base32, as archives write it: four groups of 40 bits, eight characters each."""
    digits = F.sha1(payload.cast("binary"))
    groups = [F.lpad(F.conv(F.substring(digits, 1 + 10 * k, 10), 16, 32), 8, "0") for k in range(4)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def mark_revisits(pages: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """Add payload_digest and refers_to to rows (page_id, url, html).

    `refers_to` is the least page_id with the same payload, or null for that page itself, for payloads under
    min_revisit_bytes, and for pages without an id.
    """
    digested = pages.withColumn("payload_digest", payload_digest(F.col("html")))
    first = digested.groupBy("payload_digest").agg(F.min("page_id").alias("first"))
    revisit = (F.col("first") < F.col("page_id")) & (F.octet_length("html") >= min_revisit_bytes)
    return digested.join(first, "payload_digest").withColumn("refers_to", F.when(revisit, F.col("first"))).drop("first")


def _uri(page: int | None) -> str:
    return f"<urn:page:{'' if page is None else page}>"


def _record(page: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    # White space and control characters can't stand in a URI.
    target = "".join(c if c > " " else f"%{ord(c):02X}" for c in url or f"urn:page:{page}")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {_uri(page)}",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha1:{digest}",
        *([] if refers_to is None else [f"WARC-Refers-To: {_uri(refers_to)}", f"WARC-Profile: {PROFILE}"]),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def build_dictionary(records: list[bytes]) -> bytes:
    """A dictionary from sample records; the records themselves where there are too few to train one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records).as_bytes()
    except zstandard.ZstdError:
        return b"".join(r[:4096] for r in records)[-DICTIONARY_BYTES:]


def _frames(date: str):
    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor, waiting, size = None, [], 0
        batch_of = lambda frames: pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["frame"])

        def start() -> zstandard.ZstdCompressor:
            return zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))

        for rows in (batch.slice(k, 256) for batch in batches for k in range(0, batch.num_rows, 256)):
            records = [
                _record(r["page_id"], r["url"], (r["html"] or "").encode(), r["payload_digest"], r["refers_to"], date)
                for r in rows.to_pylist()
            ]
            if compressor is None:
                waiting += records
                size += sum(map(len, records))
                if size < SAMPLE_BYTES:
                    continue
                records, waiting = waiting, []
                dictionary = build_dictionary(records)
                yield batch_of([struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary])
                compressor = start()
            yield batch_of([compressor.compress(r) for r in records])
        if waiting:
            dictionary = build_dictionary(waiting)
            yield batch_of([struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary])
            compressor = start()
            yield batch_of([compressor.compress(r) for r in waiting])

    return frames


def write_archives(pages: DataFrame, path: str, *, min_revisit_bytes: int = 0, date: datetime | None = None) -> None:
    """Write one record per row of pages (page_id, url, html) to compressed archives under a new folder.

    Of pages with equal payloads, the one with the least page_id is a response and the others revisit it
    without a payload. A null html is an empty payload. Rows that repeat a page_id are written each; those
    without one are responses. Other columns are ignored. `date` is when the pages were fetched, by default now.
    """
    # Only the first record of a task brings the dictionary, so its file mustn't be cut.
    fetched = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    frames = mark_revisits(rows, min_revisit_bytes).mapInArrow(_frames(fetched), "frame binary")
    frames.select(F.col("frame").cast("string")).write.option("lineSep", SEPARATOR).option("maxRecordsPerFile", 0).text(path)


def _parse(stream) -> Iterator[tuple]:
    """Records of one archive, in order, from a buffered stream of its text."""
    page = lambda uri: int(uri[10:-1]) if uri and uri[10:-1] else None
    while stream.readline():
        lines = iter(stream.readline, b"\r\n")
        fields = dict(line.decode().rstrip("\r\n").split(": ", 1) for line in lines)
        block = stream.read(int(fields["Content-Length"]))
        stream.read(4)
        http, _, payload = block.partition(b"\r\n\r\n")
        size = int(http.rpartition(b"Content-Length: ")[2])
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        revisit = fields["WARC-Type"] == "revisit"
        if not revisit and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"the payload of {fields['WARC-Record-ID']} doesn't match its digest")
        yield page(fields["WARC-Record-ID"]), fields["WARC-Target-URI"], size, digest, fields["WARC-Type"], page(fields.get("WARC-Refers-To")), None if revisit else payload


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
    as_batch = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)
    for content in (item for batch in batches for item in batch.column("content")):
        archive = memoryview(content.as_buffer())
        magic, size = struct.unpack("<II", archive[:8])
        if magic != DICTIONARY_MAGIC:
            raise ValueError("an archive must start with its dictionary")
        dictionary = zstandard.ZstdCompressionDict(bytes(archive[8 : 8 + size]))
        rows = []
        decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
        with decompressor.stream_reader(archive[8 + size :], read_across_frames=True) as stream:
            for record in _parse(io.BufferedReader(stream, 1 << 16)):
                rows.append(record)
                if len(rows) == 256:
                    yield as_batch(rows)
                    rows = []
        if rows:
            yield as_batch(rows)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives under `path`: page_id, url, payload_bytes, payload_digest, record_type, refers_to, payload.

    Size and digest are those of the full payload, which itself is null for revisits. Responses are checked against their digest.
    """
    files = spark.read.format("binaryFile").load(path).where("length > 0")
    return files.select("content").mapInArrow(_read, _SCHEMA)
