"""Web archives: a writer that stores equal payloads once, and a reader that salvages damaged files.

Records are compressed one by one. The reader checks each record's framing and payload digest. Where a check fails it
searches for the next gzip member or version line from which a valid record can be read, goes on there, and returns
the bytes in between as a gap.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellsheaf.llm.common import slices
from cellsheaf.session import checkpoint_dir, cut_lineage

#: Size at which a task begins another archive; readers hold one archive at a time.
ARCHIVE_BYTES = 32 << 20
MEMBER, VERSION = b"\x1f\x8b\x08", re.compile(rb"WARC/1\.[01]\r\n")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ID = "urn:page:"


def digest_of(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit record whose HTTP header still tells the length of the payload left out."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    if refers_to is None:
        block += payload
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", f"<{ID}{page_id}>"), ("WARC-Date", date)]
    if url:
        fields.append(("WARC-Target-URI", re.sub(r"\s", "%20", url)))
    if refers_to is not None:
        fields += [("WARC-Refers-To", f"<{ID}{refers_to}>"), ("WARC-Profile", REVISIT_PROFILE)]
    fields += [("WARC-Payload-Digest", "sha1:" + digest_of(payload)), ("Content-Type", "application/http; msgtype=response"),
               ("Content-Length", str(len(block)))]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields).encode() + b"\r\n" + block + b"\r\n\r\n"


@dataclass
class Record:
    """A record, or with ``fields`` None a gap of bytes without one, at ``start`` to ``end`` of its archive."""

    start: int
    end: int
    fields: dict[str, str] | None
    payload_bytes: int = 0
    payload: bytes | None = None


def parsed(data: bytes, at: int) -> tuple[int, dict[str, str], int, bytes | None] | None:
    """End, header fields, payload length and payload (None for a revisit) of the record at ``at``; None if it fails a check."""
    if not VERSION.match(data, at):
        return None
    top = data.find(b"\r\n\r\n", at)
    if top < 0 or VERSION.search(data, at + 1, top):
        return None
    fields = {k.strip().lower(): v.strip() for k, _, v in
              (line.partition(":") for line in data[at:top].decode("utf-8", "replace").split("\r\n")[1:])}
    size = fields.get("content-length", "")
    end = top + 4 + int(size) if size.isdecimal() else -1
    if end < 0 or data[end:end + 4] != b"\r\n\r\n":
        return None
    head, _, payload = data[top + 4:end].partition(b"\r\n\r\n")
    length = re.search(rb"(?i)\r\ncontent-length: *(\d+)", head)
    if fields.get("warc-type") == "revisit":
        return end + 4, fields, int(length[1]) if length else 0, None
    wanted = fields.get("warc-payload-digest")
    if wanted and wanted != "sha1:" + digest_of(payload):
        return None
    return end + 4, fields, len(payload), payload


def inflated(data: memoryview, at: int) -> tuple[bytes, int] | None:
    """Content and end of the gzip member at ``at``; None if it is damaged or cut off."""
    stream, out = zlib.decompressobj(31), []
    try:
        while not stream.eof and at < len(data):
            out.append(stream.decompress(data[at:at + 65536]))
            at += 65536
    except zlib.error:
        return None
    return (b"".join(out), min(at, len(data)) - len(stream.unused_data)) if stream.eof else None


def salvage(data: bytes) -> Iterator[Record]:
    """Every valid record of an archive, compressed by record or plain, and every gap, in order."""
    view, at, lost = memoryview(data), 0, None
    while at < len(data):
        found = None
        if data.startswith(MEMBER, at):
            member = inflated(view, at)
            inner = member and parsed(member[0], 0)
            if inner and inner[0] == len(member[0]):
                found = (member[1], *inner[1:])
        else:
            found = parsed(data, at)
        if found:
            if lost is not None:
                yield Record(lost, at, None)
                lost = None
            yield Record(at, *found)
            at = found[0]
            continue
        lost = at if lost is None else lost
        line, member = VERSION.search(data, at + 1), data.find(MEMBER, at + 1)
        at = min([x for x in (line.start() if line else -1, member) if x >= 0], default=len(data))
    if lost is not None:
        yield Record(lost, len(data), None)


def write_archives(pages: DataFrame, folder: str, least: int = 0, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Writes a record for each row of ``pages`` (``page_id``, ``url``, ``html``) and returns the archives' ``path``.

    Among payloads of ``least`` bytes or more that are equal, the row with the smallest page_id is the response and
    the others revisit it. A null html is an empty payload. Only the listed archives count: a task that was run twice
    may leave another file. Rows that share a page_id each get a record.
    """
    # one row for each page, without its text
    known = cut_lineage(pages.select("page_id", F.coalesce("html", F.lit("")).cast("binary").alias("p"))
                        .select("page_id", F.unhex(F.sha1("p")).alias("digest"), F.octet_length("p").alias("size"))
                        .where(F.col("size") >= least))
    first = known.groupBy("digest", "size").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    again = known.join(first, ["digest", "size"]).where("page_id <> refers_to").select("page_id", "digest", "refers_to").distinct()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base)
        out = name = None
        for b in slices(batches, "html"):
            for page, url, html, refers in zip(*(b.column(i).to_pylist() for i in range(4))):
                if out is None:
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    out = store.open_output_stream(f"{base}/{name}", compression=None)
                packer = zlib.compressobj(1, wbits=31)
                out.write(packer.compress(record_bytes(page, url, (html or "").encode(), refers, date)) + packer.flush())
                if out.tell() > ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_arrays([pa.array([os.path.join(folder, name)])], ["path"])
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([os.path.join(folder, name)])], ["path"])

    return cut_lineage(
        pages.select("page_id", "url", "html", F.unhex(F.sha1(F.coalesce("html", F.lit("")).cast("binary"))).alias("digest"))
        .join(again, ["page_id", "digest"], "left").select("page_id", "url", "html", "refers_to").mapInArrow(write, "path string"))


READ = ("path string, start bigint, end bigint, record_type string, record_id string, refers_to string, url string, "
        "payload_bytes bigint, payload_digest string")


def read_archives(archives: DataFrame, payloads: bool = False) -> DataFrame:
    """Records and gaps (``record_type`` null) of the archives in ``path``; with ``payloads`` also the ``payload``.

    A revisit has the digest and length of the payload that it refers to, and no payload of its own.
    """
    schema = READ + ", payload binary" * payloads
    names = [c.split()[0] for c in schema.split(", ")]
    types = {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}
    kinds = [types[c.split()[1]] for c in schema.split(", ")]
    bare = lambda s: s.strip("<>") if s else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
        for path in (p for b in batches for p in b.column("path").to_pylist()):
            store, name = fs.FileSystem.from_uri(path)
            with store.open_input_stream(name, compression=None) as f:
                data = f.read()
            rows, held = [], 0
            for r in salvage(data):
                x = r.fields or {}
                digest = x.get("warc-payload-digest", "").removeprefix("sha1:") or (digest_of(r.payload) if r.payload is not None else None)
                rows.append((path, r.start, r.end, x.get("warc-type"), bare(x.get("warc-record-id")), bare(x.get("warc-refers-to")),
                             x.get("warc-target-uri"), r.payload_bytes if r.fields else None, digest, r.payload)[:len(names)])
                held += len(r.payload or b"") * payloads
                if len(rows) >= 5000 or held > 16 << 20:
                    yield batch(rows)
                    rows, held = [], 0
            if rows:
                yield batch(rows)

    return archives.select("path").repartition("path").mapInArrow(read, schema)


def page_number(record_id: Column) -> Column:
    return F.regexp_extract(record_id, f"^{ID}(-?[0-9]+)$", 1).try_cast("bigint")


def archive_round_trip(pages: DataFrame, least: int = 0) -> DataFrame:
    """Writes the pages to archives in the shared folder and returns what reading them back gives for each page."""
    folder = os.path.join(checkpoint_dir(pages.sparkSession), f"archives-{uuid.uuid4().hex}")
    records = read_archives(write_archives(pages, folder, least)).where("record_type is not null")
    return records.select(page_number(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          page_number(F.col("refers_to")).alias("refers_to"))
