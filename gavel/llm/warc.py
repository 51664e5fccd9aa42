"""Web pages as WARC archives, and a sequential reader for them.

An archive is a row of gzip members, one per record, so a reader can start at any
record. Pages with equal payloads are stored once: the one with the largest id is
a ``response`` record, the others are ``revisit`` records that name it.

The reader inflates a member piece by piece, takes as many bytes as the record's
length field names, and compares what it read with the record's digests. It holds
one piece at a time, and a payload only where payloads are asked for.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.session import cut_lineage, local_path

PIECE = 1 << 16  # bytes inflated at once
ARCHIVE_BYTES = 256 << 20  # an archive that has grown beyond this is closed, and its task begins another
COMMON_SHARE = 1000  # payloads that more than one in this many pages share are matched without a shuffle
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID = "urn:page:"


def storage(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI that every executor reaches, and the path within it."""
    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(), local_path(path)
    return fs.FileSystem.from_uri(path)


def sha1_field(digest: bytes) -> bytes:
    return b"sha1:" + base64.b32encode(digest)


def record(page_id: str | None, url: str | None, payload: bytes, size: int, digest: bytes, original: str | None,
           date: str) -> bytes:
    """One WARC record as a gzip member; with ``original`` it is a revisit of that page and holds no payload."""
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % size
    block = head if original is not None else head + payload
    name = PAGE_ID + quote(page_id or "", safe="")
    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": f"<{name}>",
        "WARC-Date": date,
        "WARC-Target-URI": "".join(quote(c) if c <= " " or c == "\x7f" else c for c in url) if url else name,
        "WARC-Payload-Digest": sha1_field(digest).decode(),
        "WARC-Block-Digest": sha1_field(hashlib.sha1(block).digest()).decode(),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    if original is not None:
        fields |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": f"<{PAGE_ID}{quote(original, safe='')}>"}
    lines = "".join(f"{key}: {value}\r\n" for key, value in fields.items())
    packer = zlib.compressobj(wbits=31)
    return packer.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


class Member:
    """The inflated bytes of one gzip member, in order. ``rest`` holds what follows it once it has ended."""

    def __init__(self, stream, begun: bytes):
        self.stream, self.packed, self.held = stream, begun, b""
        self.inflater, self.rest = zlib.decompressobj(wbits=31), b""

    def more(self) -> bool:
        """Inflate another piece; false at the end of the member."""
        while not self.inflater.eof:
            packed = self.packed or self.stream.read(PIECE)
            piece = self.inflater.decompress(packed, PIECE)
            self.packed, self.rest = self.inflater.unconsumed_tail, self.inflater.unused_data
            if piece:
                self.held += piece
                return True
            if not packed and not self.inflater.eof:
                raise ValueError("the archive ends inside a record")
        return False

    def head(self) -> bytes:
        """Everything up to the next empty line, which is taken as well."""
        while (end := self.held.find(b"\r\n\r\n")) < 0:
            if not self.more():
                raise ValueError("a record ends inside its header")
        out, self.held = self.held[:end], self.held[end + 4:]
        return out

    def take(self, size: int) -> Iterator[bytes]:
        """The next ``size`` bytes, piece by piece."""
        while size:
            if not self.held and not self.more():
                raise ValueError("a record is shorter than its length field says")
            piece, self.held = self.held[:size], self.held[size:]
            size -= len(piece)
            yield piece


def header_fields(head: bytes) -> dict[str, str]:
    """Fields below the first line, by lower-case name."""
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def read_records(stream, payloads: bool = True) -> Iterator[dict]:
    """Every HTTP record of an archive, in order, with its payload checked against its digests."""
    begun = stream.read(PIECE)
    while begun:
        member = Member(stream, begun)
        fields = header_fields(member.head())
        length, block, payload = int(fields["content-length"]), hashlib.sha1(), hashlib.sha1()
        http, kept = {}, []
        if fields.get("content-type", "").startswith("application/http"):
            head = member.head() + b"\r\n\r\n"
            http, length = header_fields(head[:-4]), length - len(head)
            block.update(head)
        for piece in member.take(length):
            block.update(piece)
            payload.update(piece)
            if payloads:
                kept.append(piece)
        if b"".join(member.take(4)) != b"\r\n\r\n" or member.held or member.more():
            raise ValueError("a record is longer than its length field says")
        begun = member.rest or stream.read(PIECE)
        if not http:
            continue
        revisit = fields["warc-type"] == "revisit"
        stated = fields.get("warc-payload-digest")
        yield {
            "page_id": _page(fields["warc-record-id"]), "url": fields.get("warc-target-uri"),
            "record_type": fields["warc-type"], "refers_to": _page(fields.get("warc-refers-to")),
            "payload_bytes": int(http["content-length"]) if revisit else length,
            "payload_digest": (stated or sha1_field(payload.digest()).decode()).removeprefix("sha1:"),
            "intact": (fields.get("warc-block-digest") in (None, sha1_field(block.digest()).decode())
                       and (revisit or stated in (None, sha1_field(payload.digest()).decode()))),
            "payload": b"".join(kept) if payloads and not revisit else None,
        }


def _page(name: str | None) -> str | None:
    return unquote(name.strip("<>").removeprefix(PAGE_ID)) or None if name else None


def with_originals(pages: DataFrame, least: int = 0) -> DataFrame:
    """Pages as ``page_id``, ``url``, ``payload``, ``size``, ``digest`` and ``original``.

    ``original`` is the largest id among the pages of equal payload if that is
    another page, else null. Payloads below ``least`` bytes are never matched.
    A payload that very many pages share would fill one task of the join; there
    are at most ``COMMON_SHARE`` such payloads, and these are broadcast.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = (pages.select("page_id", F.col("url").cast("string").alias("url"), payload.alias("payload"))
            .withColumns({"size": F.octet_length("payload").cast("long"), "digest": F.unhex(F.sha1("payload"))}))
    groups = rows.where(F.col("size") >= least).groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
    groups = cut_lineage(groups.where("copies > 1"), "equal-payloads")
    limit = pages.count() // COMMON_SHARE
    common = groups.where(F.col("copies") > limit).select("digest", F.col("original").alias("common"))
    others = groups.where(F.col("copies") <= limit).select(F.col("digest").alias("key"), "original")
    # Pages matched already get a key of their own, so that they spread over all tasks.
    own = F.concat("digest", F.coalesce(F.col("page_id").cast("string"), F.lit("")).cast("binary"))
    rows = rows.join(F.broadcast(common), "digest", "left").withColumn(
        "key", F.when(F.col("common").isNull(), F.col("digest")).otherwise(own))
    original = F.coalesce("common", "original")
    rows = rows.join(others, "key", "left").withColumn("original", F.when(~original.eqNullSafe(F.col("page_id")), original))
    return rows.select("page_id", "url", "payload", "size", "digest", "original")


def write_archives(pages: DataFrame, folder: str, least: int = 0) -> DataFrame:
    """Write every page (``page_id``, ``url``, ``html``) to archives in ``folder``; returns ``path`` and ``records``.

    Pages with equal payloads of at least ``least`` bytes are stored once. Null
    html is an empty payload, a null url becomes the record's own name, and white
    space in a url is percent-encoded. A repeated row gives a repeated record. A
    task that is run again writes new files, and only those of finished tasks are
    returned, so the result names each page once.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches):
        system, base = storage(folder)
        system.create_dir(base, recursive=True)
        out, name, size, count = None, None, 0, 0
        for batch in batches:
            for start in range(0, len(batch), 64):
                for row in batch.slice(start, 64).to_pylist():
                    if out is None:
                        name, size, count = f"pages-{uuid.uuid4().hex}.warc.gz", 0, 0
                        out = system.open_output_stream(f"{base}/{name}", compression=None)
                    packed = record(row["page_id"], row["url"], row["payload"], row["size"], row["digest"], row["original"], date)
                    out.write(packed)
                    size, count = size + len(packed), count + 1
                    if size >= ARCHIVE_BYTES:
                        out.close()
                        out = None
                        yield pa.record_batch({"path": [f"{folder}/{name}"], "records": [count]})
        if out is not None:
            out.close()
            yield pa.record_batch({"path": [f"{folder}/{name}"], "records": [count]})

    rows = with_originals(pages, least)
    rows = rows.withColumns({"page_id": F.col("page_id").cast("string"), "original": F.col("original").cast("string"),
                             "payload": F.when(F.col("original").isNull(), F.col("payload"))})
    return cut_lineage(rows.mapInArrow(write, "path string, records long"), "archives")


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """The pages in the archives that column ``path`` names, one task per archive.

    Returns ``page_id`` (text), ``url``, ``record_type``, ``refers_to``,
    ``payload_bytes`` and ``payload_digest`` of the full payload, ``intact``
    (every digest matched) and ``payload`` (null for revisits, and throughout
    without ``payloads``). A cut or wrongly framed archive is an error.
    """
    types = {"page_id": pa.string(), "url": pa.string(), "record_type": pa.string(), "refers_to": pa.string(),
             "payload_bytes": pa.int64(), "payload_digest": pa.string(), "intact": pa.bool_(), "payload": pa.binary()}

    def read(batches):
        for batch in batches:
            for path in batch.column(0).to_pylist():
                system, place = storage(path)
                with system.open_input_stream(place, compression=None) as stream:
                    held, size = [], 0
                    for row in read_records(stream, payloads):
                        held.append(row)
                        size += 256 + len(row["payload"] or b"")
                        if size >= 4 << 20:
                            yield pa.RecordBatch.from_pylist(held, pa.schema(types))
                            held, size = [], 0
                    yield pa.RecordBatch.from_pylist(held, pa.schema(types))

    paths = archives.select("path")
    return paths.repartition(max(paths.count(), 1)).mapInArrow(
        read, "page_id string, url string, record_type string, refers_to string, payload_bytes long, "
              "payload_digest string, intact boolean, payload binary")
