"""Web pages as WARC records in seekable Zstandard files.

A file is a row of independent Zstandard frames, each with some whole records, then a map
from record ids to places in frames, and a seek table as footer. Any Zstandard tool reads
it from start to end; a reader that wants single records opens only their frames.
"""

from __future__ import annotations

import base64
import hashlib
import json
import struct
from collections.abc import Iterable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_MAP, _SEEK_TABLE = 0x184D2A50, 0x184D2A5E  # skippable frames, which plain readers pass over
_FOOTER = struct.pack("<I", 0x8F92EAB1)  # ends every seekable file
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_READ = "page_id bigint, url string, payload binary, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"


def _uri(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page(uri: str | None) -> int | None:
    number = (uri or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit that names another's."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _uri(page_id),
        "WARC-Date": date,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if url:
        fields["WARC-Target-URI"] = url.replace("\r", "%0D").replace("\n", "%0A")
    if refers_to is not None:
        fields |= {"WARC-Refers-To": _uri(refers_to), "WARC-Profile": _REVISIT}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse(data: bytes) -> dict:
    """The fields of one record, its payload, and the full payload's length."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
    response = fields["WARC-Type"] == "response"
    if response and hashlib.sha1(payload).digest() != digest:
        raise ValueError(f"record {fields['WARC-Record-ID']} does not match its digest")
    return {
        "page_id": _page(fields["WARC-Record-ID"]),
        "url": fields.get("WARC-Target-URI"),
        "payload": payload if response else None,
        "payload_bytes": int(http.rpartition(b": ")[2]),
        "payload_digest": digest.hex(),
        "record_type": fields["WARC-Type"],
        "refers_to": _page(fields.get("WARC-Refers-To")),
    }


def bundle(records: Iterable[tuple[int | None, bytes]], frame_bytes: int) -> bytes:
    """A seekable file of these records, in frames of about ``frame_bytes`` of raw data."""
    out, sizes, places, held = [], [], [], []
    packer = zstandard.ZstdCompressor(level=3)

    def close() -> None:
        raw = b"".join(held)
        out.append(packer.compress(raw))
        sizes.append((len(out[-1]), len(raw)))
        held.clear()

    start = 0
    for page_id, data in records:
        places.append((page_id, len(sizes), start, len(data)))
        held.append(data)
        start += len(data)
        if start >= frame_bytes:
            close()
            start = 0
    if held:
        close()
    where = packer.compress(json.dumps(places).encode())
    out.append(struct.pack("<II", _MAP, len(where)) + where)
    sizes.append((len(out[-1]), 0))
    table = b"".join(struct.pack("<II", *s) for s in sizes) + struct.pack("<IB", len(sizes), 0) + _FOOTER
    return b"".join(out) + struct.pack("<II", _SEEK_TABLE, len(table)) + table


def unbundle(data: bytes, wanted: set[int] | None = None) -> Iterator[bytes]:
    """The records of a file, or those of ``wanted`` page ids, opening only their frames."""
    if data[-4:] != _FOOTER:
        raise ValueError("no seek table at the end of the file")
    n = struct.unpack("<I", data[-9:-5])[0]
    sizes = list(struct.iter_unpack("<II", data[-9 - 8 * n : -9]))
    starts = [0]
    for packed, _ in sizes:
        starts.append(starts[-1] + packed)
    opener = zstandard.ZstdDecompressor()
    opened, frame = -1, b""
    for page_id, k, start, length in json.loads(opener.decompress(data[starts[n - 1] + 8 : starts[n]])):
        if wanted is None or page_id in wanted:
            if k != opened:
                opened, frame = k, opener.decompress(data[starts[k] : starts[k + 1]])
            yield frame[start : start + length]


def write_archives(pages: DataFrame, path: str, date: str, least_bytes: int = 1000, bundle_bytes: int = 16 << 20, frame_bytes: int = 256 << 10) -> None:
    """Write a record for every row of ``pages`` (page_id, url, html) into a new folder.

    Of rows with the same html of ``least_bytes`` or more, the one with the largest id is
    a response; the others revisit it and carry no payload. A row that repeats that id
    is a response too. A null html is an empty one; rows without id can't be revisited.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    large = F.octet_length("payload") >= least_bytes
    # Small payloads get keys of their own, so that many equal ones do not meet in a task.
    rows = rows.withColumn("key", F.when(large, F.sha1("payload")).otherwise(F.concat(F.lit("-"), F.coalesce(F.col("page_id").cast("string"), F.lit("")))))
    first = rows.where(large).groupBy("key").agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n")
    rows = rows.join(first, "key", "left").withColumn("refers_to", F.when(F.coalesce(F.col("page_id") != F.col("original"), F.col("original").isNotNull()), F.col("original")))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for page_id, url, payload, refers_to in zip(*(batch[c] for c in ("page_id", "url", "payload", "refers_to"))):
                page_id = page_id.as_py()
                held.append((page_id, record(page_id, url.as_py(), payload.as_py(), refers_to.as_py(), date)))
                size += len(held[-1][1])
                if size >= bundle_bytes:
                    yield pa.record_batch([pa.array([bundle(held, frame_bytes)[:-1]], pa.binary())], names=["value"])
                    held, size = [], 0
        if held:
            yield pa.record_batch([pa.array([bundle(held, frame_bytes)[:-1]], pa.binary())], names=["value"])

    files = rows.select("page_id", "url", "payload", "refers_to").mapInArrow(build, "value binary")
    # Spark's text writer ends each row with a separator; here it is the footer's last byte.
    options = {"lineSep": chr(_FOOTER[-1]), "encoding": "ISO-8859-1", "maxRecordsPerFile": 1}
    files.select(F.col("value").cast("string")).write.options(**options).text(path)


def read_archives(spark: SparkSession, path: str, page_ids: list[int] | None = None, payloads: bool = True) -> DataFrame:
    """All records of a folder, or those of ``page_ids``; revisits have a null payload."""
    wanted = None if page_ids is None else set(page_ids)
    columns = [x.split() for x in _READ.split(", ") if payloads or not x.startswith("payload ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}
        for batch in batches:
            for content in batch["content"]:
                found = [parse(x) for x in unbundle(content.as_py(), wanted)]
                yield pa.record_batch([pa.array([r[c] for r in found], types[t]) for c, t in columns], names=[c for c, _ in columns])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    return files.mapInArrow(run, ", ".join(" ".join(c) for c in columns))
