"""Conversion of legacy ARC archives to WARC, and reading of WARC archives.

Both kinds of file are a row of records, each led by a header that states the
record's length, so a file is read from its start by one task. Files may be
gzip-compressed, whole or record by record.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Fields of a record's header line by version of the ARC format.
ARC_FIELDS = {
    b"1": ("url", "ip", "date", "mime", "length"),
    b"2": ("url", "ip", "date", "mime", "status", "checksum", "location", "offset", "filename", "length"),
}
ARC_RECORDS = {
    "record_id": "string",
    "url": "string",
    "ip": "string",
    "date": "string",
    "mime": "string",
    "type": "string",
    "http": "binary",
    "payload": "binary",
    "payload_digest": "string",
    "whole": "boolean",
}
WARC_RECORDS = {
    "record_id": "string",
    "type": "string",
    "url": "string",
    "date": "string",
    "refers_to": "string",
    "payload_digest": "string",
    "http": "binary",
    "payload": "binary",
}
WARC_VERSION = b"WARC/1.1"
RECORD_END = "\r\n\r\n"
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BATCH_BYTES = 16 << 20
DAMAGED = "damaged"


def digest(data: bytes) -> str:
    """SHA-1 in upper-case base 32, as archives write it."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _opened(content: bytes) -> BinaryIO:
    file = io.BytesIO(content)
    return gzip.GzipFile(fileobj=file) if content[:2] == b"\x1f\x8b" else file


def _split_http(block: bytes) -> tuple[bytes, bytes]:
    """The HTTP header with its blank line, and the payload; no header if there is none."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    head, end, payload = block.partition(b"\r\n\r\n")
    return (head + end, payload) if end else (b"", block)


def _text(value: bytes | None) -> str | None:
    return None if value is None else value.decode("utf-8", "replace")


def parse_arc(file: BinaryIO, name: str) -> Iterator[dict]:
    """Records of an ARC file after its version block.

    The version block states which fields header lines have. A URL may hold spaces, as
    the other fields are counted from the right. A record cut off by the end of the file
    has ``whole`` false. A header line that does not end in a length raises ValueError.
    """
    fields = ARC_FIELDS[b"1"]
    number = 0
    while line := file.readline():
        if not line.strip():
            continue
        values = line.rstrip(b"\r\n").rsplit(b" ", len(fields) - 1)
        if number == 0 and line.startswith(b"filedesc:"):
            length = int(line.split()[-1])
            version = file.read(length).split(None, 1)[0]
            fields = ARC_FIELDS.get(version, ARC_FIELDS[b"1"])
            number += 1
            continue
        if len(values) != len(fields) or not values[-1].isdigit():
            raise ValueError(f"{name}: record {number} has no valid header line: {line[:200]!r}")
        found = dict(zip(fields, values, strict=True))
        length = int(found["length"])
        block = file.read(length)
        http, payload = _split_http(block)
        stamp = found["date"].decode("ascii", "replace").ljust(14, "0")
        yield {
            "record_id": f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{number}')}",
            "url": _text(found["url"]),
            "ip": _text(found["ip"]),
            "date": f"{stamp[:4]}-{stamp[4:6]}-{stamp[6:8]}T{stamp[8:10]}:{stamp[10:12]}:{stamp[12:14]}Z",
            "mime": _text(found["mime"]),
            "type": "response" if http or found["url"].startswith(b"dns:") else "resource",
            "http": http,
            "payload": payload,
            "payload_digest": digest(payload),
            "whole": len(block) == length,
        }
        number += 1


def parse_warc(file: BinaryIO, name: str) -> Iterator[dict]:
    """Records of a WARC file except those that describe the file itself."""
    while line := file.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"{name}: a record starts with {line[:200]!r}")
        header = {}
        while (line := file.readline()).strip():
            key, _, value = line.partition(b":")
            header[key.strip().lower()] = value.strip()
        block = file.read(int(header[b"content-length"]))
        kind = _text(header[b"warc-type"])
        if kind == "warcinfo":
            continue
        http, payload = _split_http(block)
        yield {
            "record_id": _text(header[b"warc-record-id"]).strip("<>"),
            "type": kind,
            "url": _text(header.get(b"warc-target-uri")),
            "date": _text(header.get(b"warc-date")),
            "refers_to": (_text(header.get(b"warc-refers-to")) or "").strip("<>") or None,
            "payload_digest": (_text(header.get(b"warc-payload-digest")) or "").removeprefix("sha1:") or None,
            "http": http,
            "payload": None if kind == "revisit" else payload,
        }


def _readable(records: Iterator[dict], name: str) -> Iterator[dict]:
    """Records up to the first that can't be read, then one of type ``damaged`` that says why."""
    try:
        yield from records
    except (EOFError, KeyError, OSError, ValueError, zlib.error) as error:
        yield {"type": DAMAGED, "url": f"{name}: {type(error).__name__}: {error}"}


def _read(spark: SparkSession, folder: str, parse, columns: dict[str, str]) -> DataFrame:
    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"], strict=True):
                rows, held = [], 0
                name = path.rpartition("/")[2]
                for row in _readable(parse(_opened(content), name), name):
                    rows.append(row)
                    held += len(row.get("payload") or b"")
                    if held > BATCH_BYTES:
                        yield pd.DataFrame(rows, columns=list(columns))
                        rows, held = [], 0
                yield pd.DataFrame(rows, columns=list(columns))

    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return files.mapInPandas(records, ", ".join(map(" ".join, columns.items())))


def read_arc(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the ARC files in a folder, with the identifiers and digests that WARC needs.

    A record's identifier follows from its file's name and its place there, so that
    reading a file again gives the same one. Where a file is cut off or damaged, its
    records up to there are followed by one of type ``damaged``, with the reason as its ``url``.
    """
    return _read(spark, folder, parse_arc, ARC_RECORDS)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the WARC files in a folder; a revisit has no payload of its own.

    Damaged files are read and reported as by :func:`read_arc`.
    """
    return _read(spark, folder, parse_warc, WARC_RECORDS)


def mark_revisits(records: DataFrame, order: Column, min_bytes: int = 0) -> DataFrame:
    """Turn responses into revisits of the one with an equal payload and the largest ``order``.

    Adds ``refers_to``, ``refers_to_url`` and ``refers_to_date``, null where a record stays
    as it is. Payloads under ``min_bytes`` stay. Of records with an equal and largest
    ``order``, that with the largest identifier is kept; a null order is the smallest.
    """
    response = (F.col("type") == "response") & (F.octet_length("payload") >= min_bytes)
    ranked = records.withColumn("rank", F.struct(order.alias("order"), "record_id", "url", "date"))
    latest = (
        ranked.where(response)
        .groupBy("payload_digest")
        .agg(F.max("rank").alias("latest"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    found = ranked.join(latest, "payload_digest", "left")
    revisit = response & (F.col("latest.record_id") != F.col("record_id"))
    return found.select(
        *[F.when(revisit, "revisit").otherwise(F.col(c)).alias(c) if c == "type" else c for c in records.columns],
        *[
            F.when(revisit, F.col(f"latest.{field}")).alias(name)
            for name, field in (("refers_to", "record_id"), ("refers_to_url", "url"), ("refers_to_date", "date"))
        ],
    )


def _warc_record(row: dict) -> bytes:
    """One record without the blank lines that end it."""
    revisit = row["type"] == "revisit"
    block = row["http"] + (b"" if revisit else row["payload"])
    http = bool(row["http"])
    header = {
        "WARC-Type": row["type"],
        "WARC-Record-ID": f"<{row['record_id']}>",
        "WARC-Date": row["date"],
        "WARC-Target-URI": row["url"],
        "WARC-IP-Address": row["ip"],
        "WARC-Payload-Digest": f"sha1:{row['payload_digest']}",
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "WARC-Truncated": None if row["whole"] else "unspecified",
        "Content-Type": "application/http; msgtype=response" if http else row["mime"],
        "Content-Length": str(len(block)),
    }
    if revisit:
        header |= {
            "WARC-Profile": IDENTICAL_PAYLOAD,
            "WARC-Refers-To": f"<{row['refers_to']}>",
            "WARC-Refers-To-Target-URI": row["refers_to_url"],
            "WARC-Refers-To-Date": row["refers_to_date"],
        }
    lines = [f"{name}: {value}".encode() for name, value in header.items() if value]
    return b"\r\n".join([WARC_VERSION, *lines, b"", block])


def write_warc(records: DataFrame, folder: str) -> None:
    """Write one gzip-compressed WARC file for each task, led by a record that describes it.

    Reports of damaged files are left out.
    """

    def rendered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fields = b"software: tillroll\r\nformat: WARC File Format 1.1\r\n"
        info = [
            WARC_VERSION,
            b"WARC-Type: warcinfo",
            f"WARC-Record-ID: <urn:uuid:{uuid.uuid4()}>".encode(),
            f"WARC-Date: {pd.Timestamp.now('UTC'):%Y-%m-%dT%H:%M:%SZ}".encode(),
            b"Content-Type: application/warc-fields",
            f"Content-Length: {len(fields)}".encode(),
            b"",
            fields,
        ]
        yield pd.DataFrame({"record": [b"\r\n".join(info)]})
        for batch in batches:
            yield pd.DataFrame({"record": [_warc_record(row) for row in batch.to_dict("records")]})

    # A record ends in two line breaks, which is what the writer puts after each row.
    lines = records.where(F.col("type") != DAMAGED).mapInPandas(rendered, "record binary").select(F.col("record").cast("string"))
    lines.write.option("lineSep", RECORD_END).option("compression", "gzip").text(folder)
