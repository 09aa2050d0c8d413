"""WARC archives: writing, normalising and reading by offset.

Some crawlers compress an archive as one gzip stream, so that reading its last record means
inflating all of it. The normaliser inflates such a file once, writes every record as a gzip
member of its own, and lists the members' offsets in a sidecar file.

Tasks write under names of their own and report them, so files of a lost or repeated attempt
are never read.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.llm.staging import Staging

REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def open_path(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI or an absolute path, and the path in it."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path))


def record(page_id: int | None, url: str | None, date: str, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One record: a response, or a revisit of the record that holds the same payload.

    The record of a page without an id is named by a random UUID.
    """
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = head if refers_to is not None else head + payload
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<urn:uuid:{uuid.uuid4()}>" if page_id is None else f"<urn:page:{page_id}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", None if url is None else re.sub(r"[\r\n]+", "%0A", url)),
        ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("WARC-Refers-To", None if refers_to is None else f"<urn:page:{refers_to}>"),
        ("WARC-Profile", None if refers_to is None else REVISIT),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(body))),
    ]
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields if value is not None)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + body + b"\r\n\r\n"


def _headers(stream: BinaryIO) -> tuple[bytes, dict[str, str]]:
    """A block of header lines up to the empty line, as it stands and as a dictionary."""
    raw = []
    while (line := stream.readline()) and line != b"\r\n":
        raw.append(line)
    pairs = (line.decode().rstrip("\r\n").partition(":") for line in raw[1:])
    return b"".join([*raw, line]), {name.strip().lower(): value.strip() for name, _, value in pairs}


def records(stream: BinaryIO) -> Iterator[tuple[bytes, dict[str, str], bytes]]:
    """Header block, header fields and content of each record of an inflated archive."""
    while True:
        raw, fields = _headers(stream)
        if not raw:
            return
        size = int(fields["content-length"])
        content = stream.read(size)
        if len(content) < size or stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"the archive breaks off in record {fields.get('warc-record-id')}")
        yield raw, fields, content


def write_archives(rows: DataFrame, folder: str, date: str, roll_bytes: int = 64 << 20) -> DataFrame:
    """Write ``rows (page_id, url, payload, digest, refers_to)`` as whole-file gzip streams; returns ``(path)``.

    Each task begins a new file after ``roll_bytes`` of records.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, path, size = None, None, 0
        system, root = open_path(folder)
        system.create_dir(root)
        for batch in batches:
            for row in zip(*(batch[c] for c in ("page_id", "url", "payload", "digest", "refers_to"))):
                page_id, url, payload, digest, refers_to = (x.as_py() for x in row)
                if out is None:
                    name, size = f"{uuid.uuid4().hex}.warc.gz", 0
                    path = f"{folder}/{name}"
                    out = gzip.GzipFile(fileobj=system.open_output_stream(f"{root}/{name}", compression=None), mode="wb", compresslevel=3)
                data = record(page_id, url, date, payload or b"", digest, refers_to)
                out.write(data)
                size += len(data)
                if size >= roll_bytes:
                    _finish(out)
                    yield pa.RecordBatch.from_pydict({"path": [path]})
                    out = None
        if out is not None:
            _finish(out)
            yield pa.RecordBatch.from_pydict({"path": [path]})

    return rows.mapInArrow(write, "path string")


def _finish(out: gzip.GzipFile) -> None:
    below = out.fileobj
    out.close()
    below.close()


def normalise(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite ``archives (path)`` with one gzip member per record; returns ``(path, offset, length)``.

    Each archive is inflated once, as a stream. Beside each new file, ``<name>.idx`` lists
    offset, length and id of its records. Files that already have a member per record are
    read alike. A file that breaks off raises an error.
    """

    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        target, root = open_path(folder)
        target.create_dir(root)
        for path in (path for batch in batches for path in batch["path"]):
            system, place = open_path(path)
            name, offset, index = f"{uuid.uuid4().hex}.warc.gz", 0, []
            with (
                system.open_input_stream(place, compression=None) as source,
                gzip.GzipFile(fileobj=source) as stream,
                target.open_output_stream(f"{root}/{name}", compression=None) as out,
            ):
                for raw, fields, content in records(stream):
                    member = gzip.compress(raw + content + b"\r\n\r\n", mtime=0)
                    out.write(member)
                    index.append((offset, len(member), fields.get("warc-record-id", "")))
                    offset += len(member)
            with target.open_output_stream(f"{root}/{name}.idx") as out:
                out.write("".join(f"{at}\t{size}\t{key}\n" for at, size, key in index).encode())
            yield pd.DataFrame({"path": f"{folder}/{name}", "offset": [x[0] for x in index], "length": [x[1] for x in index]})

    return archives.mapInPandas(rewrite, "path string, offset long, length long")


def read_records(index: DataFrame) -> DataFrame:
    """The records at ``index (path, offset, length)``, each read on its own.

    Returns ``(page_id, url, record_type, payload_bytes, payload_digest, refers_to)``. Size and
    digest of a response are those of the payload read; a revisit has them in its headers. A
    payload that does not match its digest raises an error. Records not named after a page have
    a null ``page_id``.
    """
    page = re.compile("<urn:page:(-?[0-9]+)>")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        opened, source = None, None
        for batch in batches:
            found = []
            for path, offset, length in zip(batch["path"], batch["offset"], batch["length"]):
                if path != opened:
                    system, place = open_path(path)
                    opened, source = path, system.open_input_file(place)
                with gzip.GzipFile(fileobj=pa.BufferReader(source.read_at(length, offset))) as stream:
                    _, fields, content = next(records(stream))
                head, _, payload = content.partition(b"\r\n\r\n")
                size = int(re.search(rb"Content-Length: ([0-9]+)", head)[1])
                digest = fields["warc-payload-digest"].removeprefix("sha1:")
                if fields["warc-type"] == "response" and (len(payload), hashlib.sha1(payload).hexdigest()) != (size, digest):
                    raise ValueError(f"{path} is damaged at {offset}")
                of = page.match(fields.get("warc-refers-to", ""))
                key = page.match(fields["warc-record-id"])
                found.append((key and int(key[1]), fields.get("warc-target-uri"), fields["warc-type"], size, digest, of and int(of[1])))
            columns = ["page_id", "url", "record_type", "payload_bytes", "payload_digest", "refers_to"]
            yield pd.DataFrame(found, columns=columns, dtype=object).astype({"page_id": "Int64", "refers_to": "Int64"})

    return index.mapInPandas(
        read, "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long"
    )


def archived(pages: DataFrame, staging: Staging, date: str, shared_from: int = 1000) -> DataFrame:
    """Archive ``pages (page_id, url, html)`` and return the records as read back from the files.

    Of the pages with equal payloads of at least ``shared_from`` bytes, the one with the largest
    id is stored and the others refer to it. A null page is an empty payload; a null URL is
    left out of the record. Every row gives one record, also where rows repeat or ids are null;
    only a page with an id is referred to.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.cast("binary").alias("payload"), F.sha1(html).alias("digest"))
    keys = pages.select("page_id", F.sha1(html).alias("digest"), F.octet_length(html).alias("n")).where(F.col("n") >= shared_from)
    holders = keys.groupBy("digest").agg(F.max("page_id").alias("holder"), F.count("*").alias("n")).where("n > 1").drop("n")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("holder")), F.col("holder"))
    rows = rows.join(holders, "digest", "left").withColumn("refers_to", refers_to)
    monolithic = staging.keep(write_archives(rows, staging.folder("streams"), date), "stream-list")
    spread = monolithic.repartition(max(1, monolithic.count()))
    index = staging.keep(normalise(spread, staging.folder("archives")), "archive-index")
    staging.drop("streams", "stream-list")
    return read_records(index)
