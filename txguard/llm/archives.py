"""Convert legacy ARC web archives to WARC, and read both.

An ARC file starts with a block that states its version and the fields of the
header lines; every record after it is one such line and as many bytes as the
line declares. The converter parses them and makes equivalent WARC records:
identifier, timestamp, type and digests are derived, and a payload that several
records share is stored once, the others become ``revisit`` records.

Archives are written by Spark's text writer, whose line separator is the end
of a record, so any file system Spark knows will do. The part files are named
``.txt.gz``; gunzipped, they are plain ARC or WARC files.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import uuid
from base64 import b32encode
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ARC_FIELDS = {
    1: ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"],
    2: [
        *("URL", "IP-address", "Archive-date", "Content-type", "Result-code"),
        *("Checksum", "Location", "Offset", "Filename", "Archive-length"),
    ],
}
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ARC_SCHEMA = (
    "archive string, position long, url string, ip string, date string, mime string, "
    "head binary, payload binary, payload_digest string"
)
_WARC_SCHEMA = (
    "record_id string, record_type string, refers_to_id string, url string, date string, "
    "payload_digest string, head string, payload binary"
)


def _open(content: bytes) -> BinaryIO:
    """A stream over an archive, plain or in gzip members."""
    return gzip.GzipFile(fileobj=io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)


def split_http(content: bytes) -> tuple[bytes, bytes]:
    """The head of an HTTP response, with its blank line, and the payload."""
    end = content.find(b"\r\n\r\n") if content.startswith(b"HTTP/") else -1
    return (content[: end + 4], content[end + 4 :]) if end >= 0 else (b"", content)


def arc_records(stream: BinaryIO) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Place, header fields by name and content of each record of an ARC file.

    The version block gives the fields; a header line is cut from its right
    end, as old URLs may hold spaces. Raises ValueError where a line or a
    declared length doesn't fit.
    """
    fields = ARC_FIELDS[1]
    place = 0
    while line := stream.readline():
        if line.strip():
            parts = line.decode("utf-8", "replace").rstrip("\r\n").rsplit(" ", len(fields) - 1)
            if line.startswith(b"filedesc:"):
                parts = line.decode("utf-8", "replace").split()
                parts = [*parts[: len(fields) - 1], parts[-1]]
            if len(parts) != len(fields) or not parts[-1].isdigit():
                raise ValueError(f"not an ARC header line at byte {place}: {line[:200]!r}")
            content = stream.read(int(parts[-1]))
            if len(content) < int(parts[-1]):
                raise ValueError(f"the record at byte {place} ends early")
            if line.startswith(b"filedesc:"):
                version, names = content.decode("utf-8", "replace").split("\n")[:2]
                fields = names.split() or ARC_FIELDS[int(version.split()[0])]
            else:
                yield place, dict(zip(fields, parts)), content
            line += content
        place += len(line)


def _digest(payload: bytes) -> str:
    return b32encode(hashlib.sha1(payload).digest()).decode()


def _table(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _reader(records: Callable[[str, bytes], Iterator[tuple]], schema: pa.Schema, most: int = 8_000_000):
    """Rows of archive files in batches of about ``most`` bytes."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                rows, size = [], 0
                for row in records(path.as_py(), content.as_py()):
                    rows.append(row)
                    size += sum(len(x) for x in row if isinstance(x, bytes))
                    if size > most:
                        yield _table(rows, schema)
                        rows, size = [], 0
                yield _table(rows, schema)

    return read


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).select("path", "content")


def _arc_rows(path: str, content: bytes) -> Iterator[tuple]:
    for place, fields, body in arc_records(_open(content)):
        head, payload = split_http(body)
        known = [fields.get(n) for n in ("URL", "IP-address", "Archive-date", "Content-type")]
        yield path, place, *known, head, payload, _digest(payload)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """The records of all ARC files below ``path``, one row each."""
    kinds = [pa.string(), pa.int64(), *[pa.string()] * 4, pa.binary(), pa.binary(), pa.string()]
    schema = pa.schema(list(zip([c.split()[0] for c in _ARC_SCHEMA.split(", ")], kinds)))
    return _files(spark, path).mapInArrow(_reader(_arc_rows, schema), _ARC_SCHEMA)


def _warc_date(date: str | None) -> str:
    """ARC's yyyyMMddHHmmss as an ISO instant; what is missing or odd is taken from 1970."""
    digits = date if date and re.fullmatch(r"\d{8,14}", date) else "19700101"
    d = digits.ljust(14, "0")
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:]}Z"


def _record_id(archive: str, place: int) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{archive}#{place}')}>"


def _warc_record(row: dict) -> bytes:
    """A WARC record but for the two line ends that close it."""
    first = (row["first_archive"], row["first_position"])
    revisit = first != (row["archive"], row["position"])
    block = row["head"] + (b"" if revisit else row["payload"])
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: {_record_id(row['archive'], row['position'])}",
        f"WARC-Date: {_warc_date(row['date'])}",
        f"WARC-Target-URI: {row['url']}",
        f"WARC-IP-Address: {row['ip']}" if row["ip"] and row["ip"] != "0.0.0.0" else "",
        f"WARC-Payload-Digest: sha1:{row['payload_digest']}",
        f"WARC-Block-Digest: sha1:{_digest(block)}",
        f"WARC-Refers-To: {_record_id(*first)}" if revisit else "",
        f"WARC-Profile: {_SAME_PAYLOAD}" if revisit else "",
        f"Content-Type: {'application/http;msgtype=response' if row['head'] else row['mime'] or 'application/octet-stream'}",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(x for x in lines if x).encode() + b"\r\n\r\n" + block


def _to_warc(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            rows = batch.slice(start, 256).to_pylist()
            yield pa.RecordBatch.from_arrays([pa.array([_warc_record(r) for r in rows], pa.binary())], ["value"])


def write_records(records: DataFrame, path: str, end: str) -> None:
    """Write the binary column ``value`` as gzipped archive files, ``end`` after each record."""
    text = records.select(F.col("value").cast("string").alias("value"))
    text.write.option("lineSep", end).option("compression", "gzip").text(path)


def convert_arc(records: DataFrame, path: str, prefer: Column | None = None) -> None:
    """Write the records of ``read_arc`` as WARC files to ``path``.

    Of records with equal payloads the one with the largest ``prefer`` (by
    default the latest) is a response; the others revisit it. Empty payloads
    are payloads like any other. Nulls come last, and the place in the archive
    decides ties, so that each payload has one response.
    """
    place = F.struct((F.col("date") if prefer is None else prefer).alias("by"), "archive", "position")
    firsts = records.groupBy("payload_digest").agg(F.max(place).alias("first"))
    firsts = firsts.select("payload_digest", F.col("first.archive").alias("first_archive"), F.col("first.position").alias("first_position"))
    write_records(records.join(firsts, "payload_digest").mapInArrow(_to_warc, "value binary"), path, "\r\n\r\n")


def warc_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of each record of a WARC file."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            if line.strip():
                raise ValueError(f"not a WARC record: {line[:200]!r}")
            continue
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        block = stream.read(int(fields["content-length"]))
        if len(block) < int(fields["content-length"]):
            raise ValueError(f"record {fields.get('warc-record-id')} ends early")
        yield fields, block


def _warc_rows(path: str, content: bytes) -> Iterator[tuple]:
    for fields, block in warc_records(_open(content)):
        head, payload = split_http(block)
        named = [fields.get(f"warc-{n}") for n in ("record-id", "type", "refers-to", "target-uri", "date", "payload-digest")]
        named[-1] = (named[-1] or "").removeprefix("sha1:") or None
        yield *named, head.decode("utf-8", "replace"), payload


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of all WARC files below ``path``: ``record_id``,
    ``record_type``, ``refers_to_id``, ``url``, ``date``, ``payload_digest``
    (base32 SHA-1), ``head`` (of the HTTP response) and ``payload``, which
    revisits don't have."""
    schema = pa.schema(list(zip([c.split()[0] for c in _WARC_SCHEMA.split(", ")], [*[pa.string()] * 7, pa.binary()])))
    return _files(spark, path).mapInArrow(_reader(_warc_rows, schema), _WARC_SCHEMA)
