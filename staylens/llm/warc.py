"""Web archives in seekable Zstandard bundles.

Pages become WARC records.  Records are grouped into frames that decompress by
themselves, frames into bundles, and each bundle ends with the seek table of the
seekable Zstandard format, so any Zstandard tool reads a bundle as one file and
a reader that knows a record's frame and offset decompresses that frame only.

A bundle is one file below the archive folder, ``bundle=<name>/``.  Spark
writes the files, so they appear whole or not at all, on any file system that
Spark knows, and a task that is repeated does not leave doubles.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SKIPPABLE = 0x184D2A5E
_SEEKABLE = struct.pack("<I", 0x8F92EAB1)
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URN = "urn:x-page:"

RECORDS = (
    "page_id long, record_type string, refers_to long, target_uri string, payload_digest string, payload_bytes long, payload binary, "
    "bundle string, frame int, offset long, length long"
)


def mark_revisits(pages: DataFrame, least: int = 1000) -> DataFrame:
    """Add ``payload_digest`` and ``refers_to``, the page that holds the same payload, where another one does.

    Of equal payloads of at least ``least`` bytes, the page with the largest
    ``page_id`` keeps it.  Repeated rows of that page all keep it, and NULL ids
    refer to it like any other; where every id is NULL, each keeps its own.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    hashed = pages.select("page_id", "url", "html", F.sha1(payload).alias("payload_digest"))
    keepers = (
        hashed.where(F.octet_length("html") >= least)
        .groupBy("payload_digest")
        .agg(F.max("page_id").alias("_keeper"), F.count(F.lit(1)).alias("_pages"))
        .where("_pages > 1")
        .drop("_pages")
    )
    other = ~F.col("page_id").eqNullSafe(F.col("_keeper"))
    return hashed.join(keepers, "payload_digest", "left").select(*hashed.columns, F.when(other, F.col("_keeper")).alias("refers_to"))


def _record(page: int | None, url: str | None, html: str | None, digest: str, refers_to: int | None, date: str) -> bytes:
    payload = (html or "").encode()
    name = f"{_URN}{'' if page is None else page}"
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{name}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {' '.join((url or name).split())}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type: application/http; msgtype=response",
    ]
    if refers_to is None:
        block += payload
    else:
        head += [f"WARC-Refers-To: <{_URN}{refers_to}>", f"WARC-Profile: {_PROFILE}"]
    return "\r\n".join([*head, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def seal(frames: list[tuple[bytes, int]]) -> bytes:
    """Join compressed frames, given with their decompressed sizes, and append the seek table."""
    table = b"".join(struct.pack("<II", len(frame), size) for frame, size in frames) + struct.pack("<IB", len(frames), 0) + _SEEKABLE
    return b"".join(frame for frame, _ in frames) + struct.pack("<II", _SKIPPABLE, len(table)) + table


def seek_table(bundle: bytes) -> list[tuple[int, int]]:
    """Start and compressed length of every frame, from the end of a bundle."""
    if bundle[-4:] != _SEEKABLE:
        raise ValueError("no seek table at the end")
    count, flags = struct.unpack("<IB", bundle[-9:-4])
    width = 12 if flags & 128 else 8
    out, at = [], 0
    for i in range(count):
        (size,) = struct.unpack_from("<I", bundle, len(bundle) - 9 - width * (count - i))
        out.append((at, size))
        at += size
    return out


def read_frame(bundle: bytes, frame: int) -> bytes:
    """Decompress one frame."""
    start, size = seek_table(bundle)[frame]
    return zstandard.ZstdDecompressor().decompress(bundle[start : start + size])


def write_archives(marked: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", frame_bytes: int = 1 << 18, bundle_bytes: int = 1 << 25) -> None:
    """Write a record for each row of :func:`mark_revisits` to bundles below ``path``, which must not exist yet.

    A frame is closed once it holds ``frame_bytes``, a bundle once its frames
    hold ``bundle_bytes`` compressed.  A page without a URL gets its record's name for one.
    """

    def bundled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number = TaskContext.get().partitionId(), 0
        compressor = zstandard.ZstdCompressor(level=3)
        frames: list[tuple[bytes, int]] = []
        records: list[bytes] = []
        held = packed = 0

        def close_frame() -> int:
            whole = b"".join(records)
            records.clear()
            frames.append((compressor.compress(whole), len(whole)))
            return len(frames[-1][0])

        def close_bundle() -> pa.RecordBatch:
            # Spark ends every row of a text file with a separator; here that is the format's closing mark.
            body = pa.array([seal(frames)[: -len(_SEEKABLE)]], pa.binary())
            frames.clear()
            return pa.RecordBatch.from_arrays([pa.array([f"{task:06d}-{number:06d}"]), body], names=["bundle", "body"])

        for batch in batches:
            for row in zip(*batch.columns, strict=True):
                records.append(_record(*[v.as_py() for v in row], date))
                held += len(records[-1])
                if held >= frame_bytes:
                    packed, held = packed + close_frame(), 0
                if packed >= bundle_bytes:
                    yield close_bundle()
                    number, packed = number + 1, 0
        if records:
            close_frame()
        if frames:
            yield close_bundle()

    rows = marked.select("page_id", "url", "html", "payload_digest", "refers_to").mapInArrow(bundled, "bundle string, body binary")
    writer = rows.select("bundle", F.col("body").cast("string")).write.partitionBy("bundle")
    writer.option("encoding", "ISO-8859-1").option("lineSep", _SEEKABLE.decode("latin-1")).text(path)


def _parsed(records: bytes) -> Iterator[dict]:
    """Every record of a decompressed frame."""
    at = 0
    while at < len(records):
        end = records.index(b"\r\n\r\n", at) + 4
        head = dict(line.split(": ", 1) for line in records[at : end - 4].decode().split("\r\n")[1:])
        size = int(head["Content-Length"])
        http, _, payload = records[end : end + size].partition(b"\r\n\r\n")
        full = int(http.rpartition(b"Content-Length: ")[2])
        revisit = head["WARC-Type"] == "revisit"
        page = head["WARC-Record-ID"][1 + len(_URN) : -1]
        digest = base64.b32decode(head["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
        if not revisit and hashlib.sha1(payload).hexdigest() != digest:
            raise ValueError(f"payload of page {page} does not have its digest")
        yield {
            "page_id": int(page) if page else None,
            "record_type": head["WARC-Type"],
            "refers_to": int(head["WARC-Refers-To"][1 + len(_URN) : -1]) if revisit else None,
            "target_uri": head["WARC-Target-URI"],
            "payload_digest": digest,
            "payload_bytes": full,
            "payload": None if revisit else payload,
            "offset": at,
            "length": end + size + 4 - at,
        }
        at = end + size + 4


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every record below ``path`` with its place: bundle, frame, and offset and length within the decompressed frame.

    Without ``payloads`` the column ``payload`` is NULL, which makes an index.
    A payload that does not have its recorded digest stops the job.
    """
    names = [field.split()[0] for field in RECORDS.split(", ")]

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = None
        for batch in batches:
            for bundle, content in zip(*batch.columns, strict=True):
                whole = content.as_py()
                for number, (start, size) in enumerate(seek_table(whole)):
                    frame = zstandard.ZstdDecompressor().decompress(whole[start : start + size])
                    rows = [r | {"bundle": bundle.as_py(), "frame": number} for r in _parsed(frame)]
                    if not payloads:
                        rows = [r | {"payload": None} for r in rows]
                    schema = schema or pa.schema([(n, _ARROW[t]) for n, t in (f.split() for f in RECORDS.split(", "))])
                    yield pa.RecordBatch.from_pylist([{n: r[n] for n in names} for r in rows], schema)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    bundle = F.regexp_extract("path", "bundle=([^/]+)/", 1)
    return files.select(bundle.alias("bundle"), "content").mapInArrow(parsed, RECORDS)


_ARROW = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}


def fetch_records(spark: SparkSession, path: str, index: DataFrame) -> DataFrame:
    """Page id and whole record for each row of ``index``, decompressing only the frames that are asked for."""

    def fetched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                frame = read_frame(row["content"], row["frame"])
                records = [frame[p["offset"] : p["offset"] + p["length"]] for p in row["places"]]
                yield pa.RecordBatch.from_arrays([pa.array([p["page_id"] for p in row["places"]], pa.int64()), pa.array(records, pa.binary())], names=["page_id", "record"])

    places = index.groupBy("bundle", "frame").agg(F.collect_list(F.struct("page_id", "offset", "length")).alias("places"))
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    named = files.select(F.regexp_extract("path", "bundle=([^/]+)/", 1).alias("bundle"), "content")
    return named.join(places, "bundle").mapInArrow(fetched, "page_id long, record binary")
