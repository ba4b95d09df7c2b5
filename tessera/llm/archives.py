"""Web archives as seekable Zstandard bundles.

WARC records are grouped into frames that decompress on their own. A table of the frame sizes
closes each archive, in the seekable Zstandard format, and an index maps every record id to
its frame and its place in the frame. One record can be read without reading the rest.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, unquote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import saved

# Values of the seekable Zstandard format: a skippable frame with the sizes of all frames, then
# their number, a descriptor byte and the closing magic number.
SKIPPABLE_FRAME = 0x184D2A5E
SEEKABLE = 0x8F92EAB1
_FOOTER = "<IBI"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INDEX = "id string, archive string, frame int, start bigint, length bigint"
_RECORD = ("id string, url string, record_type string, refers_to string, payload_digest string, "
           "payload_bytes bigint, payload binary")


def _urn(record: str) -> str:
    return f"<urn:record:{quote(record, safe='')}>"


def _record_of(urn: str | None) -> str | None:
    return None if urn is None else unquote(urn[len("<urn:record:"):-1])


def payload_digest(payload: bytes) -> str:
    """Base-32 SHA-1, as WARC files write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(record: str, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One record: a response with its payload, or a revisit with the response's HTTP header alone."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", _urn(record)),
              ("WARC-Date", date), ("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}")]
    if url is not None:
        fields.append(("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)))
    if refers_to is None:
        block += payload
    else:
        fields += [("WARC-Refers-To", _urn(refers_to)), ("WARC-Profile", _REVISIT_PROFILE)]
    fields += [("Content-Type", "application/http;msgtype=response"), ("Content-Length", str(len(block)))]
    head = "".join(f"{k}: {v}\r\n" for k, v in fields)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def parse_record(raw: bytes) -> dict:
    """The fields of one record; the payload of a revisit is None."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and payload_digest(payload) != digest:
        raise ValueError(f"damaged payload of {fields['WARC-Record-ID']}")
    return {"id": _record_of(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI"),
            "record_type": fields["WARC-Type"], "refers_to": _record_of(fields.get("WARC-Refers-To")),
            "payload_digest": digest, "payload_bytes": int(_fields(http)["Content-Length"]),
            "payload": None if revisit else payload}


def _write(folder: str, frame_bytes: int, date: str):
    """Task function: write the task's records as one archive and return their index rows."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        name = f"{uuid.uuid4().hex}.warc.zst"  # a repeated task writes another file; only returned rows count
        compressor = zstandard.ZstdCompressor()
        frame, index, sizes, out = bytearray(), [], [], None

        def close_frame():
            packed = compressor.compress(bytes(frame))
            sizes.append((len(packed), len(frame)))
            out.write(packed)
            frame.clear()

        for batch in batches:
            for record, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if out is None:
                    store.create_dir(root, recursive=True)
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                raw = warc_record(record, url, (html or "").encode(), refers_to, date)
                index.append((record, f"{folder}/{name}", len(sizes), len(frame), len(raw)))
                frame += raw
                if len(frame) >= frame_bytes:
                    close_frame()
            yield pa.RecordBatch.from_pylist(
                [dict(zip(("id", "archive", "frame", "start", "length"), row, strict=True)) for row in index],
                pa.schema([("id", pa.string()), ("archive", pa.string()), ("frame", pa.int32()),
                           ("start", pa.int64()), ("length", pa.int64())]))
            index.clear()
        if out is not None:
            if frame:
                close_frame()
            table = b"".join(struct.pack("<II", *s) for s in sizes) + struct.pack(_FOOTER, len(sizes), 0, SEEKABLE)
            out.write(struct.pack("<II", SKIPPABLE_FRAME, len(table)) + table)
            out.close()
    return write


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html",
                   min_revisit_bytes: int = 0, frame_bytes: int = 1 << 20) -> DataFrame:
    """Write ``pages`` as archives into ``folder`` and return the index of their records.

    ``folder`` is a URI or path that all tasks reach. Of pages with equal payloads of at least
    ``min_revisit_bytes`` bytes, the one with the smallest id is stored and the others refer to it. A NULL
    payload is empty, a NULL url is left out. Rows without an id are not archived; rows that repeat the
    smallest id are all stored. Files that a failed task leaves behind are in no index.
    """
    rows = pages.where(F.col(page_id).isNotNull()).select(
        F.col(page_id).alias("id"), F.col(url).alias("url"), F.coalesce(F.col(html), F.lit("")).alias("html"))
    keys = rows.where(F.octet_length("html") >= min_revisit_bytes).select("id", F.sha2("html", 256).alias("key"))
    stored = keys.groupBy("key").agg(F.min("id").alias("stored"), F.count("*").alias("n")).where("n > 1")
    revisits = keys.join(stored, "key").where("id != stored").select(
        F.col("id").alias("again"), "key", "stored").distinct()
    marked = rows.join(revisits, (F.col("id") == F.col("again")) & (F.sha2("html", 256) == F.col("key")), "left")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return saved(marked.select(F.col("id").cast("string"), "url", "html", F.col("stored").cast("string")).mapInArrow(
        _write(folder.rstrip("/"), frame_bytes, date), _INDEX), "archive-index")


def frame_offsets(source: pa.NativeFile) -> list[tuple[int, int]]:
    """Offset and compressed size of every frame, from the table at the end of an archive."""
    size, footer = source.size(), struct.calcsize(_FOOTER)
    frames, _, magic = struct.unpack(_FOOTER, source.read_at(footer, size - footer))
    if magic != SEEKABLE:
        raise ValueError("no seek table")
    table = source.read_at(8 * frames, size - footer - 8 * frames)
    found, at = [], 0
    for packed, _ in struct.iter_unpack("<II", table):
        found.append((at, packed))
        at += packed
    return found


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    opened = source = offsets = place = data = None
    schema = pa.schema([(name, {"bigint": pa.int64(), "binary": pa.binary()}.get(kind, pa.string()))
                        for name, kind in (x.split() for x in _RECORD.split(", "))])
    for batch in batches:
        records, size = [], 0
        for row in batch.to_pylist():
            if row["archive"] != opened:
                store, path = fs.FileSystem.from_uri(row["archive"])
                opened, source, place = row["archive"], store.open_input_file(path), None
                offsets = frame_offsets(source)
            if row["frame"] != place:
                place = row["frame"]
                at, packed = offsets[place]
                data = zstandard.ZstdDecompressor().decompress(source.read_at(packed, at))
            records.append(parse_record(data[row["start"]:row["start"] + row["length"]]))
            size += row["length"]
            if size > 1 << 24:
                yield pa.RecordBatch.from_pylist(records, schema)
                records, size = [], 0
        yield pa.RecordBatch.from_pylist(records, schema)


def read_records(index: DataFrame) -> DataFrame:
    """The records that ``index`` lists: all of an index, or the rows picked from it.

    Each frame is read and decompressed once, by one task. A damaged payload raises an error.
    """
    return index.repartition("archive", "frame").sortWithinPartitions("archive", "frame", "start").mapInArrow(_read, _RECORD)
