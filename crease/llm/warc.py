"""WARC archives: one gzip member per record, repeated payloads as revisits.

Archives are written by Spark's text writer, which commits whole files and
reaches any file system the cluster does. Its rows are runs of gzip members,
and its line separator is the zero byte in which a member below 16 MB ends;
files are therefore plain archives although they are named ``.txt``.

The reader takes archives of any crawler: all record types, payload and block
digests in hexadecimal or base 32, and records that state neither.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.common import stored
from crease.runtime import fresh_path
from crease.sources.tables import read_table_file

REVISIT_BYTES = 100
_SEGMENT_BYTES = 1 << 22
_SEGMENTS_PER_FILE = 8
_READ_BYTES = 1 << 16
_EMPTY_MEMBER = zlib.compressobj(6, zlib.DEFLATED, 31).flush()
_ALGORITHMS = ("md5", "sha1", "sha256", "sha384", "sha512")
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_SCHEMA = (
    "record_id string, record_type string, target_uri string, refers_to string, payload binary, "
    "payload_bytes long, payload_digest string, digest_ok boolean"
)


def _name(page_id: int | None) -> str:
    return f"<urn:page:{page_id}>"


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One gzip member holding the page's response, or a revisit without the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {_name(page_id)}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha256:{hashlib.sha256(payload).hexdigest()}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        head.append(f"WARC-Target-URI: {''.join(url.split())}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: {_name(refers_to)}", f"WARC-Profile: {_PROFILE}"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def _archiver(date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def segment(members: list[bytes]) -> pa.RecordBatch:
            data = b"".join(members)
            if data[-1]:  # the last record is of 16 MB or more
                data += _EMPTY_MEMBER
            return pa.RecordBatch.from_arrays([pa.array([data[:-1]], pa.binary())], names=["members"])

        members, size = [], 0
        for batch in batches:
            for page_id, url, html, refers_to in zip(*(batch.column(k) for k in range(4))):
                payload = (html.as_py() or "").encode()
                members.append(record(page_id.as_py(), url.as_py(), payload, refers_to.as_py(), date))
                size += len(members[-1])
                if size >= _SEGMENT_BYTES:
                    yield segment(members)
                    members, size = [], 0
        if members:
            yield segment(members)

    return run


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``) to archives below ``path``.

    Of rows with equal payloads of ``REVISIT_BYTES`` or more, the one with the
    smallest ``page_id`` is a response and the others revisit it. A null
    ``html`` is an empty payload; a row with a null ``page_id`` is always a
    response. Rows that repeat a ``page_id`` become records with the same id.
    """
    pages = pages.select(F.col("page_id").cast("long"), "url", "html")
    payloads = pages.filter((F.octet_length("html") >= REVISIT_BYTES) & F.col("page_id").isNotNull()).select(
        "page_id", F.sha2("html", 256).alias("digest")
    )
    payloads = stored(payloads, "warc-payloads")
    firsts = payloads.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last"))
    firsts = stored(firsts.filter("refers_to != last").drop("last"), "warc-firsts")
    revisits = payloads.join(firsts, "digest").filter("page_id != refers_to").distinct().withColumnRenamed("page_id", "page")
    # A page_id may repeat with another payload, which is no revisit.
    same = (F.col("page_id") == F.col("page")) & (F.sha2("html", 256) == F.col("digest"))
    members = pages.join(revisits, same, "left").select("page_id", "url", "html", "refers_to").mapInArrow(
        _archiver(date), "members binary"
    )
    members.select(F.col("members").cast("string")).write.option("lineSep", "\0").option(
        "maxRecordsPerFile", _SEGMENTS_PER_FILE
    ).text(path)


def _fields(lines: list[bytes]) -> dict[str, str]:
    """Header fields by their names in lower case; a line that starts with white space goes on with the one before."""
    found, name = {}, ""
    for line in lines:
        text = line.decode(errors="replace")
        if name and text[:1] in (" ", "\t"):
            found[name] += " " + text.strip()
        else:
            name, _, value = text.partition(":")
            name = name.strip().lower()
            found[name] = value.strip()
    return found


def _digest(stated: str | None) -> tuple[str, str] | None:
    """The algorithm and the lower-case hexadecimal digits of a digest field, which may be in base 32."""
    algorithm, _, value = (stated or "").partition(":")
    algorithm = algorithm.lower().replace("-", "")
    if not value:
        return None
    if algorithm in _ALGORITHMS and len(value) != 2 * hashlib.new(algorithm).digest_size:
        try:
            value = base64.b32decode(value.upper() + "=" * (-len(value) % 8)).hex()
        except ValueError:  # neither form: it stays as it is and agrees with nothing
            pass
    return algorithm, value.lower()


def _agrees(digest: tuple[str, str] | None, data: bytes | None) -> bool | None:
    """Whether ``data`` has the digest; null if there is none, or none that can be computed."""
    if digest is None or data is None or digest[0] not in _ALGORITHMS:
        return None
    return hashlib.new(digest[0], data).hexdigest() == digest[1]


class _Archive:
    """Reads gzip members one after another, inflating no more than is asked for."""

    def __init__(self, data: memoryview):
        self.data, self.at, self.held, self.inflater = data, 0, bytearray(), None

    def _fill(self) -> bool:
        if self.inflater is None or self.inflater.eof:
            if self.inflater is not None:
                self.at -= len(self.inflater.unused_data)
            if self.at >= len(self.data):
                return False
            self.inflater = zlib.decompressobj(31)
        piece = self.data[self.at : self.at + _READ_BYTES]
        if not len(piece):
            raise ValueError("the archive ends inside a record")
        self.at += len(piece)
        self.held += self.inflater.decompress(piece)
        return True

    def line(self) -> bytes | None:
        """The next line without its end, or nothing at the end of the archive."""
        while (end := self.held.find(b"\r\n")) < 0:
            if not self._fill():
                if self.held:
                    raise ValueError("the archive ends inside a header")
                return None
        line = bytes(self.held[:end])
        del self.held[: end + 2]
        return line

    def take(self, size: int) -> bytes:
        while len(self.held) < size:
            if not self._fill():
                raise ValueError("a record is shorter than its Content-Length")
        block = bytes(self.held[:size])
        del self.held[:size]
        return block

    def fields(self) -> dict[str, str]:
        lines = []
        while line := self.line():
            lines.append(line)
        return _fields(lines)


def read_records(data: memoryview) -> Iterator[dict]:
    """The records of one archive in order, checked against the digests that they state.

    The payload of an HTTP message is what follows its header; that of any
    other record is the whole block. ``payload_digest`` is the stated digest as
    ``algorithm:hex``. ``digest_ok`` is false if the payload or the block has
    another digest than stated, and null if nothing could be compared.
    """
    archive = _Archive(data)
    while (version := archive.line()) is not None:
        if not version.startswith(b"WARC/"):
            raise ValueError("a record does not start with its version")
        fields = archive.fields()
        block = archive.take(int(fields["content-length"]))
        if archive.take(4) != b"\r\n\r\n":
            raise ValueError("a record is longer than its Content-Length")
        head, payload = b"", block
        if fields.get("content-type", "").lower().startswith("application/http"):
            head, _, payload = block.partition(b"\r\n\r\n")
        size = len(payload)
        if fields["warc-type"] == "revisit":
            stated = _fields(head.split(b"\r\n")[1:]).get("content-length", "")
            payload, size = None, int(stated) if stated.isdecimal() else None
        digest = _digest(fields.get("warc-payload-digest"))
        checks = [_agrees(digest, payload), _agrees(_digest(fields.get("warc-block-digest")), block)]
        yield {
            "record_id": fields.get("warc-record-id"),
            "record_type": fields["warc-type"],
            "target_uri": fields.get("warc-target-uri"),
            "refers_to": fields.get("warc-refers-to"),
            "payload": payload,
            "payload_bytes": size,
            "payload_digest": digest and ":".join(digest),
            "digest_ok": None if checks == [None, None] else False not in checks,
        }


def _reader(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = [pa.string()] * 4 + [pa.binary(), pa.int64(), pa.string(), pa.bool_()]
    schema = pa.schema(list(zip((x.split()[0] for x in RECORD_SCHEMA.split(", ")), types)))

    for batch in batches:
        for content in batch.column(0):
            rows, size = [], 0
            for row in read_records(memoryview(content.as_buffer())):
                rows.append(row)
                size += len(row["payload"] or b"")
                if size >= _SEGMENT_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row for each record of the archives in ``path``; revisits have no payload of their own.

    A task reads one archive at a time, which must be smaller than 2 GB.
    """
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(_reader, RECORD_SCHEMA)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each of the ``pages`` as its record in the archives tells it; a payload that does not match its digest is an error."""
    path = fresh_path(spark, "warc")
    write_archives(read_table_file(spark, tables_dir, "pages"), path)
    page = lambda name: F.regexp_extract(name, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    damaged = F.raise_error(F.concat(F.lit("wrong payload in record "), "record_id")).cast("string")
    digest = F.when(F.coalesce("digest_ok", F.lit(True)), F.substring_index("payload_digest", ":", -1)).otherwise(damaged)
    return read_archives(spark, path).select(
        page("record_id").alias("page_id"), "payload_bytes", digest.alias("payload_digest"), "record_type",
        page("refers_to").alias("refers_to"),
    )
