"""Web archives in ZIP packages: written by Spark tasks, read back by ranges without unpacking.

A package holds a stored (uncompressed) member with gzipped WARC records and
a stored index with each record's place. The reader finds both through the
ZIP central directory, in its plain or ZIP64 form, and then reads single
records as byte ranges. Packages lie in any store that ``pyarrow.fs`` opens.

Pages with equal payloads are stored once: the page with the largest id gets
a response record, the others revisit records that refer to it.
"""

from __future__ import annotations

import gzip
import json
import struct
import uuid
import zipfile
from base64 import b32encode
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from hashlib import sha1
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.storage import saved

PACKAGE_BYTES = 1 << 30
RECORDS = "archive/pages.warc.gz"
INDEX = "indexes/index.jsonl"
_RECORD_ID = "<urn:page:{}>"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


# ---- Packages -------------------------------------------------------------


@dataclass(frozen=True)
class Member:
    """A stored member's name and where its bytes begin and how many there are."""

    name: str
    start: int
    size: int


def _wide(extra: bytes, values: list[int]) -> list[int]:
    """``values`` (size, stored size, place) with those at their 32-bit limit taken from the ZIP64 extra field."""
    at = 0
    while at + 4 <= len(extra):
        kind, length = struct.unpack_from("<HH", extra, at)
        if kind == 1:
            numbers = iter(struct.unpack_from(f"<{length // 8}Q", extra, at + 4))
            return [next(numbers) if v == 0xFFFFFFFF else v for v in values]
        at += 4 + length
    return values


def members(file: pa.NativeFile) -> dict[str, Member]:
    """The stored members that a package's central directory lists."""
    size = file.size()
    tail_at = max(0, size - 65_557)
    tail = file.read_at(size - tail_at, tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("no end of central directory: this isn't a ZIP package")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    if end >= 20 and tail[end - 20 : end - 16] == b"PK\x06\x07":
        (wide_end,) = struct.unpack_from("<Q", tail, end - 12)
        count, length, start = struct.unpack("<QQQ", file.read_at(24, wide_end + 32))
    directory, at, found = file.read_at(length, start), 0, {}
    for _ in range(count):
        method = struct.unpack_from("<H", directory, at + 10)[0]
        stored, full, name_size, extra_size, comment_size = struct.unpack_from("<IIHHH", directory, at + 20)
        (place,) = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46 : at + 46 + name_size].decode()
        extra = directory[at + 46 + name_size : at + 46 + name_size + extra_size]
        full, stored, place = _wide(extra, [full, stored, place])
        at += 46 + name_size + extra_size + comment_size
        if method == 0:
            own_name, own_extra = struct.unpack("<HH", file.read_at(4, place + 26))
            found[name] = Member(name, place + 30 + own_name + own_extra, stored)
    return found


# ---- Records --------------------------------------------------------------


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, original: int | None, date: str) -> bytes:
    """One gzipped WARC record: a response, or a revisit of the page ``original``.

    A revisit keeps the response's HTTP header, whose Content-Length is the
    full payload's, but not the payload.
    """
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = head + payload if original is None else head
    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": _RECORD_ID.format("" if page_id is None else page_id),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": None if original is None else _RECORD_ID.format(original),
        "WARC-Profile": None if original is None else _PROFILE,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(body),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return gzip.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + body + b"\r\n\r\n", 3, mtime=0)


def _fields(head: bytes) -> dict[str, str]:
    return {k.lower(): v for k, _, v in (line.partition(": ") for line in head.decode().split("\r\n")[1:])}


def _page_of(record_id: str | None) -> int | None:
    number = (record_id or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def parsed(data: bytes) -> dict:
    """A record's page id, URL, type, payload (a revisit has none), full payload size and digest, and the page it refers to."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = rest[: int(fields["content-length"])].partition(b"\r\n\r\n")
    response = fields["warc-type"] == "response"
    return {
        "page_id": _page_of(fields["warc-record-id"]),
        "url": fields.get("warc-target-uri"),
        "record_type": fields["warc-type"],
        "payload": payload if response else None,
        "payload_bytes": len(payload) if response else int(_fields(http)["content-length"]),
        "payload_digest": fields["warc-payload-digest"].removeprefix("sha1:"),
        "refers_to": _page_of(fields.get("warc-refers-to")),
    }


# ---- Spark jobs -----------------------------------------------------------


def _write_package(folder: str, records: Iterator[bytes], package_bytes: int) -> tuple[str, int]:
    """Write records until the package is full. It gets its final name only when complete."""
    store, base = fs.FileSystem.from_uri(folder)
    path = f"{base}/{uuid.uuid4().hex}.zip"
    places, at = [], 0
    with store.open_output_stream(f"{path}.part") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
        with package.open(RECORDS, "w", force_zip64=True) as member:
            for data in records:
                member.write(data)
                places.append((at, len(data)))
                at += len(data)
                if at >= package_bytes:
                    break
        package.writestr(INDEX, "".join(json.dumps({"offset": a, "length": n}) + "\n" for a, n in places))
    store.move(f"{path}.part", path)
    return path.rsplit("/", 1)[1], len(places)


def written(pages: DataFrame, folder: str, least_bytes: int = 0, package_bytes: int = PACKAGE_BYTES) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as packages into ``folder``; returns each package's name and number of records.

    Null pages have an empty payload. Payloads of fewer than ``least_bytes``
    bytes are always stored. Only the returned packages count: what a lost
    task left behind isn't listed. Rows that share the largest page_id of
    their payload are all responses; so are rows of a payload without any id.
    """
    store, base = fs.FileSystem.from_uri(folder)
    store.create_dir(base, recursive=True)
    html = F.coalesce("html", F.lit(""))
    keyed = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("payload_key"))
    repeated = saved(
        keyed.where(F.octet_length("html") >= least_bytes)
        .groupBy("payload_key")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("pages"))
        .where("pages > 1")
        .drop("pages")
    )
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records() -> Iterator[bytes]:
            for batch in batches:
                for page_id, url, html, original in zip(*batch.columns, strict=True):
                    payload = html.as_py().encode()
                    digest = b32encode(sha1(payload).digest()).decode()
                    first = original.as_py()
                    yield record(page_id.as_py(), url.as_py(), payload, digest, None if first == page_id.as_py() else first, date)

        rows = records()
        for first in rows:
            name, count = _write_package(folder, chain([first], rows), package_bytes)
            yield pa.RecordBatch.from_pydict({"package": [name], "records": pa.array([count], pa.int64())})

    marked = keyed.join(repeated, "payload_key", "left").select("page_id", "url", "html", "original")
    return saved(marked.mapInArrow(run, "package string, records long"))


_COLUMNS = "page_id long, url string, record_type string, payload string, payload_bytes long, payload_digest string, refers_to long"


def stored_records(spark: SparkSession, packages: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """Every record of the listed packages, one task for each package, read range by range.

    A revisit's ``payload`` is null; its size and digest are those of the
    full payload. Without ``payloads`` that column is null throughout.
    """
    names = [field.split()[0] for field in _COLUMNS.split(", ")]
    kinds = pa.schema([(f.split()[0], pa.int64() if f.endswith("long") else pa.string()) for f in _COLUMNS.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        for package in (name for batch in batches for name in batch.column(0).to_pylist()):
            with store.open_input_file(f"{base}/{package}") as file:
                found = members(file)
                archive, index = found[RECORDS], found[INDEX]
                rows, size = [], 0
                for line in file.read_at(index.size, index.start).splitlines():
                    place = json.loads(line)
                    row = parsed(file.read_at(place["length"], archive.start + place["offset"]))
                    row["payload"] = row["payload"].decode() if payloads and row["payload"] is not None else None
                    rows.append(row)
                    size += len(row["payload"] or "") + 200
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, kinds)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, kinds)

    listed = packages.select("package").repartition(max(1, packages.count()))
    return listed.mapInArrow(run, _COLUMNS).select(*names)
