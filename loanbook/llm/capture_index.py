"""Web archives (WARC) with a two-level capture index.

Captures are sorted by their URL with the host reversed, so that pages of a site stand together, and written as index
files of compressed blocks. Each index file ends with a sparse directory: the first key, offset and length of every
block. A lookup finds the index file and the block by binary search and reads only that block, then only the records
themselves from the archives.

Files are written by tasks under names of their own, and only those of finished tasks are listed in what the job
returns, so a repeated or lost task leaves nothing that a reader could see.
"""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.llm.arrow_map import column
from loanbook.storage import stored

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


@dataclass(frozen=True)
class ArchiveSettings:
    #: A new archive file is begun beyond this size.
    archive_bytes: int = 256 << 20
    #: Captures in a compressed index block.
    block_lines: int = 2000
    #: Index files at most; their first keys are what a lookup holds in memory.
    index_files: int = 64


def url_key(url: str | None) -> str:
    """The URL with its host reversed: ``http://www.a.org/x?y`` becomes ``org,a,www)/x?y``."""
    try:
        parts = urlsplit(url or "")
        host = ",".join(reversed((parts.hostname or "").split(".")))
        port = f":{parts.port}" if parts.port else ""
    except ValueError:  # no URL, but still a text to look up
        return url or ""
    return f"{host}{port}){parts.path or '/'}{'?' + parts.query if parts.query else ''}" if host else url or ""


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """A WARC record; a revisit names the record with the same payload and has only the HTTP head itself."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "", safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        head |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": REVISIT_PROFILE}
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def read_record(data: bytes) -> dict:
    """The parts of a record; a response whose payload does not fit its digest is an error."""
    head, rest = data.split(b"\r\n\r\n", 1)
    named = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(named["Content-Length"])]
    http, payload = block.split(b"\r\n\r\n", 1)
    size = int(http.rpartition(b": ")[2])
    digest = named["WARC-Payload-Digest"].removeprefix("sha1:")
    page = lambda name: int(named[name][len("<urn:page:") : -1]) if name in named else None
    if named["WARC-Type"] == "response" and (len(payload) != size or payload_digest(payload) != digest):
        raise ValueError(f"damaged record {named['WARC-Record-ID']}")
    return {
        "page": page("WARC-Record-ID"), "payload": payload if named["WARC-Type"] == "response" else None,
        "payload_bytes": size, "payload_digest": digest, "record_type": named["WARC-Type"],
        "refers_to": page("WARC-Refers-To"),
    }


def _gzip(data: bytes) -> bytes:
    squeeze = zlib.compressobj(6, zlib.DEFLATED, 31)
    return squeeze.compress(data) + squeeze.flush()


def _gunzip(data: bytes) -> bytes:
    return zlib.decompress(data, 31)


def write_archives(
    pages: DataFrame, folder: str, date: str, settings: ArchiveSettings = ArchiveSettings(),
    id_column: str = "page_id", url_column: str = "url", text_column: str = "html",
) -> DataFrame:
    """Writes a record per page under ``folder`` and returns where each is: ``page``, ``key``, ``file``, ``at``, ``size``.

    Of pages with equal payloads the one with the smallest id is stored, the others revisit it. A null text is an empty
    payload. Page ids must be unique and not null.
    """
    source = pages.select(
        column(id_column).cast("long").alias("page"), column(url_column).cast("string").alias("url"),
        column(text_column).cast("string").alias("html"),
    )

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = [payload_digest(t.as_buffer().to_pybytes() if t.is_valid else b"") for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(digests, pa.string())], names=["page", "digest"])

    digests = stored(source.select("page", "html").mapInArrow(describe, "page bigint, digest string"), "digests")
    first = digests.groupBy("digest").agg(F.min("page").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = stored(
        digests.join(first, "digest").where("page <> refers_to").select(F.col("page").alias("again"), "refers_to"),
        "revisits",
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = fs.FileSystem.from_uri(folder)
        store.create_dir(top, recursive=True)
        name, out = "", None
        for batch in batches:
            places = []
            for page, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None or out.tell() > settings.archive_bytes:
                    if out is not None:
                        out.close()
                    name = f"{top}/{uuid.uuid4().hex}.warc.gz"
                    out = store.open_output_stream(name, compression=None)
                payload = (html or "").encode()
                data = _gzip(record(page, url, payload, payload_digest(payload), refers_to, date))
                places.append((page, url_key(url), name, out.tell(), len(data)))
                out.write(data)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in zip(*places)] if places else [pa.array([], t) for t in _PLACE.types],
                schema=_PLACE,
            )
        if out is not None:
            out.close()

    linked = source.join(revisits, F.col("page") == F.col("again"), "left").select("page", "url", "html", "refers_to")
    return stored(linked.mapInArrow(write, "page bigint, key string, file string, at bigint, size bigint"), "captures")


_PLACE = pa.schema(
    [("page", pa.int64()), ("key", pa.string()), ("file", pa.string()), ("at", pa.int64()), ("size", pa.int64())]
)


def write_index(captures: DataFrame, folder: str, settings: ArchiveSettings = ArchiveSettings()) -> list[tuple[str, str]]:
    """Writes the capture index and returns ``(first key, path)`` of its files, in the order of keys."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = fs.FileSystem.from_uri(folder)
        store.create_dir(top, recursive=True)
        name = f"{top}/{uuid.uuid4().hex}.cdx"
        out, directory, lines = None, [], []

        def flush() -> None:
            block = _gzip("\n".join(json.dumps(line) for line in lines).encode())
            directory.append((lines[0][0], out.tell(), len(block)))
            out.write(block)
            lines.clear()

        for batch in batches:
            for line in zip(*(c.to_pylist() for c in batch.columns)):
                out = out or store.open_output_stream(name, compression=None)
                lines.append(line)
                if len(lines) == settings.block_lines:
                    flush()
        if out is None:
            return
        if lines:
            flush()
        footer = _gzip(json.dumps(directory).encode())
        out.write(footer + len(footer).to_bytes(8, "big"))
        out.close()
        yield pa.RecordBatch.from_arrays([pa.array([directory[0][0]]), pa.array([name])], names=["first", "file"])

    # bytes, as Python's order of strings is that of UTF-8
    ordered = captures.repartitionByRange(settings.index_files, F.encode("key", "utf-8"), "page").sortWithinPartitions(
        F.encode("key", "utf-8"), "page"
    )
    files = ordered.select("key", "file", "at", "size").mapInArrow(write, "first string, file string")
    return sorted((r["first"], r["file"]) for r in stored(files, "index-files").collect())


def look_up(urls: DataFrame, index: list[tuple[str, str]], folder: str, url_column: str = "url") -> DataFrame:
    """The records of all captures of the given URLs, read from the archives by way of the index.

    Per record: ``page``, ``payload`` (null for a revisit), ``payload_bytes``, ``payload_digest``, ``record_type`` and
    ``refers_to``. A URL without a capture gives no row; repeated URLs are looked up once.
    """
    firsts = [first for first, _ in index]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [url_key(url) for url in batch.column(0).to_pylist()]
            # a key with very many captures can fill several files
            files = [list(range(max(0, bisect_left(firsts, k) - 1), bisect_right(firsts, k))) for k in keys]
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), pa.array(files, pa.list_(pa.int32()))], names=["key", "files"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        number, file, directory, starts, at, lines = -1, None, [], [], -1, []
        for batch in batches:
            found: list[tuple[str, int, int]] = []
            for wanted, key in zip(*(c.to_pylist() for c in batch.columns)):
                if wanted != number:
                    number, at, file = wanted, -1, store.open_input_file(index[wanted][1])
                    end = file.size() - 8
                    size = int.from_bytes(file.read_at(8, end), "big")
                    directory = json.loads(_gunzip(file.read_at(size, end - size)))
                    starts = [first for first, _, _ in directory]
                for block in range(max(0, bisect_left(starts, key) - 1), bisect_right(starts, key)):
                    if block != at:
                        data = _gunzip(file.read_at(directory[block][2], directory[block][1]))
                        at, lines = block, [json.loads(line) for line in data.split(b"\n")]
                    first = bisect_left(lines, key, key=lambda line: line[0])
                    last = bisect_right(lines, key, key=lambda line: line[0])
                    found += [tuple(line[1:]) for line in lines[first:last]]
            yield from _read_records(store, found)

    keys = urls.select(column(url_column).cast("string").alias("url")).distinct().mapInArrow(place, "key string, files array<int>")
    wanted = keys.distinct().select(F.explode("files").alias("file"), "key")
    # the keys are little, but what is read for them is not: a fixed number of tasks is never merged
    ordered = wanted.repartitionByRange(max(1, len(index)), "file", "key").sortWithinPartitions("file", F.encode("key", "utf-8"))
    return ordered.mapInArrow(
        read,
        "page bigint, payload binary, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint",
    )


_RECORD = pa.schema([
    ("page", pa.int64()), ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
    ("record_type", pa.string()), ("refers_to", pa.int64()),
])


def _read_records(store: fs.FileSystem, places: list[tuple[str, int, int]]) -> Iterator[pa.RecordBatch]:
    """Range reads in the order of the archives, a few hundred records at a time."""
    name, archive, rows = "", None, []
    for file, at, size in sorted(places):
        if file != name:
            name, archive = file, store.open_input_file(file)
        rows.append(read_record(_gunzip(archive.read_at(size, at))))
        if len(rows) == 500:
            yield pa.RecordBatch.from_pylist(rows, schema=_RECORD)
            rows = []
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema=_RECORD)
