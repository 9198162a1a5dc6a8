"""Web archives whose records are compressed one by one with a shared dictionary.

Every archive is a Zstandard file.  It begins with a skippable frame that holds a
dictionary trained on the archive's own records; each record then is a frame of its
own, so one record can be read without the others.  Spark's text writer puts the frames
into files, with an empty skippable frame as the separator that it needs between them:
archives so appear whole or not at all, in any store that Spark can write to.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DICTIONARY_FRAME = 0x184D2A5D
#: An empty skippable frame, which readers of Zstandard pass over.
SEPARATOR = struct.pack("<II", 0x184D2A50, 0).decode("ascii")

DICTIONARY_BYTES = 64 << 10
#: Records from which an archive's dictionary is trained: as many as fit, two at least.
TRAINING_BYTES = 4 << 20
LEVEL = 3

READ_SCHEMA = "page_id long, url string, record_type string, payload_digest string, payload_bytes long, refers_to long, payload binary"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode("ascii")


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record, or with ``refers_to`` a revisit record, which leaves the payload out."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "WARC-Refers-To": f"<urn:page:{refers_to}>" if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple:
    """The values of READ_SCHEMA; digest and length of a payload that is there come from its bytes."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(fields[name][len("<urn:page:") : -1]) if fields.get(name, "<urn:page:>") != "<urn:page:>" else None
    own = number("WARC-Record-ID"), fields.get("WARC-Target-URI"), fields["WARC-Type"]
    if own[2] == "revisit":
        length = next(int(line[16:]) for line in http.split(b"\r\n") if line.startswith(b"Content-Length: "))
        return *own, fields["WARC-Payload-Digest"].removeprefix("sha1:"), length, number("WARC-Refers-To"), None
    return *own, payload_digest(payload), len(payload), None, payload


def train_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A dictionary of what records share; of too few to train on, their own bytes serve."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(records)[:DICTIONARY_BYTES].ljust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def archive_frames(records: Iterator[bytes]) -> Iterator[bytes]:
    """The frames of one archive; none for no records."""
    first, size = [], 0
    for record in records:
        first.append(record)
        size += len(record)
        if size >= TRAINING_BYTES and len(first) > 1:
            break
    if not first:
        return
    shared = train_dictionary(first)
    held = shared.as_bytes()
    yield struct.pack("<II", DICTIONARY_FRAME, len(held)) + held
    compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=shared)
    for record in first:
        yield compressor.compress(record)
    for record in records:
        yield compressor.compress(record)


def read_frames(archive: bytes) -> Iterator[bytes]:
    """The records of an archive in order."""
    view, at, reader = memoryview(archive), 0, zstandard.ZstdDecompressor()
    while at + 8 <= len(view):
        magic, size = struct.unpack_from("<II", view, at)
        if magic & 0xFFFFFFF0 == 0x184D2A50:
            if magic == DICTIONARY_FRAME:
                reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(bytes(view[at + 8 : at + 8 + size])))
            at += 8 + size
            continue
        end = frame_end(view, at)
        yield reader.decompress(view[at:end])
        at = end


def frame_end(view: memoryview, at: int) -> int:
    """Where the frame that begins at ``at`` ends, found from its header and its blocks' headers."""
    checksum = zstandard.get_frame_parameters(view[at : at + 18]).has_checksum
    at += zstandard.frame_header_size(view[at : at + 18])
    last = False
    while not last:
        block = int.from_bytes(view[at : at + 3], "little")
        last = bool(block & 1)
        at += 3 + (1 if block >> 1 & 3 == 1 else block >> 3)
    return at + 4 * checksum


def find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """page_id and refers_to of every page whose payload another page archives."""
    html = F.coalesce("html", F.lit(""))
    payloads = pages.filter((F.octet_length(html) >= min_bytes) & F.col("page_id").isNotNull()).select("page_id", F.sha1(html.cast("binary")).alias("digest"))
    shared = payloads.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least")).filter("least < refers_to")
    return payloads.join(shared, "digest").filter("page_id < refers_to").select("page_id", "refers_to").distinct()


def write_archives(pages: DataFrame, path: str, work: str, min_revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write a record per page (page_id, url, html) below ``path``, one archive per partition.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with the
    largest page_id is archived in full and the others refer to it.  A null html is an
    empty payload.  Pages with a null id are archived in full and never referred to.
    Rows that repeat the id of the page archived in full are archived in full too.
    ``work`` is a folder for the table of revisits.
    """
    spark = pages.sparkSession
    find_revisits(pages, min_revisit_bytes).write.parquet(f"{work}/revisits")
    revisits = spark.read.parquet(f"{work}/revisits")

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records():
            for batch in batches:
                for page_id, url, html, refers_to in zip(*(column.to_pylist() for column in batch.columns)):
                    yield warc_record(page_id, url, (html or "").encode(), refers_to, date)

        for frame in archive_frames(records()):
            yield pa.RecordBatch.from_arrays([pa.array([frame], pa.binary())], ["frame"])

    (
        pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
        .join(revisits, "page_id", "left")
        .select("page_id", "url", "html", "refers_to")
        .mapInArrow(frames, "frame binary")
        .select(F.col("frame").cast("string"))
        .write.option("lineSep", SEPARATOR)
        .option("maxRecordsPerFile", 0)
        .text(path)
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """A row per record of all archives below ``path``; a revisit's payload is null."""

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in READ_SCHEMA.split(", ")]
        kinds = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.binary()]

        def batch_of(rows):
            return pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*rows), kinds)], names)

        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for record in read_frames(content.as_buffer()):
                    rows.append(parse_record(record))
                    size += len(record)
                    if size > 8 << 20:
                        yield batch_of(rows)
                        rows, size = [], 0
                if rows:
                    yield batch_of(rows)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(records, READ_SCHEMA)
