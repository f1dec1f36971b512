"""Store web pages as WARC records in seekable Zstandard bundles and read them back.

A bundle groups records into frames that decompress on their own and ends with a seek table in a
skippable frame, so standard tools read the file as one stream while `read_record` fetches one
record by decompressing one frame. Pages with a payload seen before become revisit records.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.session import materialize, scratch_dir
from botsieve.sources.tables import read_table

#: Uncompressed bytes after which a frame, and frames' bytes after which a bundle, is closed.
FRAME_BYTES, BUNDLE_BYTES = 1 << 20, 64 << 20
#: Numbers of the seekable format: the skippable frame's and the seek table's magic.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "page_id long, bundle string, frame int, record_start long, record_bytes long"
RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _record(page_id: int | None, url: str | None, html: str | None, refers_to: int | None) -> bytes:
    payload = (html or "").encode()
    head = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": _name(page_id),
            "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Target-URI": " ".join((url or "about:blank").split()),
            "WARC-Payload-Digest": f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
            "WARC-Payload-Length": str(len(payload)), "Content-Type": "application/http;msgtype=response"}
    if refers_to is not None:
        head |= {"WARC-Profile": IDENTICAL, "WARC-Refers-To": _name(refers_to)}
    block = HTTP_HEAD + (payload if refers_to is None else b"")
    head["Content-Length"] = str(len(block))
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in head.items()), "\r\n"]).encode() + block + b"\r\n\r\n"


class _Bundle:
    """One file that is being written. Its name is new for every attempt, so a repeated task cannot spoil it."""

    def __init__(self, folder: str):
        self.path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        files, inner = pa.fs.FileSystem.from_uri(self.path if "://" in self.path or ":/" in self.path else f"file://{self.path}")
        files.create_dir(inner.rsplit("/", 1)[0], recursive=True)
        self.file, self.frames, self.records, self.size, self.index = files.open_output_stream(inner, compression=None), [], [], 0, []

    def add(self, page_id: int | None, record: bytes) -> None:
        self.index.append((page_id, self.path, len(self.frames), self.size, len(record)))
        self.records.append(record)
        self.size += len(record)
        if self.size >= FRAME_BYTES:
            self.end_frame()

    def end_frame(self) -> None:
        if self.records:
            frame = zstandard.compress(b"".join(self.records))
            self.file.write(frame)
            self.frames.append((len(frame), self.size))
            self.records, self.size = [], 0

    def close(self) -> pa.RecordBatch:
        self.end_frame()
        table = b"".join(struct.pack("<II", *f) for f in self.frames) + struct.pack("<IBI", len(self.frames), 0, SEEKABLE)
        self.file.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.file.close()
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            zip(*self.index), (pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64()))],
            ["page_id", "bundle", "frame", "record_start", "record_bytes"])


def write_bundles(pages: DataFrame, folder: str) -> DataFrame:
    """Write one record for each row (page_id, url, html, refers_to) and return the index: where each record lies.

    The index is computed once and stored; only files that it names count, so files that a lost
    executor leaves behind are never read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("page_id", "url", "html", "refers_to"))):
                page_id, url, html, refers_to = (v.as_py() for v in row)
                bundle = bundle or _Bundle(folder)
                bundle.add(page_id, _record(page_id, url, html, refers_to))
                if sum(f[0] for f in bundle.frames) >= BUNDLE_BYTES:
                    yield bundle.close()
                    bundle = None
        if bundle:
            yield bundle.close()

    return materialize(pages.select("page_id", "url", "html", "refers_to").mapInArrow(run, INDEX))


def _open(path: str) -> pa.NativeFile:
    files, inner = pa.fs.FileSystem.from_uri(path if ":/" in path else f"file://{path}")
    return files.open_input_file(inner)


def seek_table(file: pa.NativeFile) -> list[tuple[int, int]]:
    """Start and compressed size of each frame, from the table at the end of the bundle."""
    file.seek(file.size() - 9)
    count, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != SEEKABLE:
        raise ValueError("the bundle has no seek table")
    file.seek(file.size() - 9 - 8 * count)
    sizes = [s for s, _ in struct.iter_unpack("<II", file.read(8 * count))]
    starts = [sum(sizes[:k]) for k in range(count)]
    return list(zip(starts, sizes, strict=True))


def _parse(record: bytes) -> dict[str, str | bytes]:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    return fields | {"payload": block.partition(b"\r\n\r\n")[2]}


def read_record(bundle: str, frame: int, record_start: int, record_bytes: int) -> dict[str, str | bytes]:
    """One record by its index entry: seeks to its frame and decompresses nothing else."""
    with _open(bundle) as file:
        start, size = seek_table(file)[frame]
        file.seek(start)
        raw = zstandard.ZstdDecompressor().decompress(file.read(size))
    return _parse(raw[record_start: record_start + record_bytes])


def read_bundles(index: DataFrame) -> DataFrame:
    """Read all records of the bundles that an index names, frame by frame; payloads of responses are checked against their digests."""
    def number(name: str | None) -> int | None:
        digits = (name or "").removeprefix("<urn:page:").removesuffix(">")
        return int(digits) if digits else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, frame, places in zip(*(batch.column(c).to_pylist() for c in ("bundle", "frame", "places"))):
                with _open(path) as file:
                    start, size = seek_table(file)[frame]
                    file.seek(start)
                    raw = zstandard.ZstdDecompressor().decompress(file.read(size))
                out = []
                for place in places:
                    record = _parse(raw[place["record_start"]: place["record_start"] + place["record_bytes"]])
                    digest = record["WARC-Payload-Digest"].removeprefix("sha1:")
                    if record["WARC-Type"] == "response" and base64.b32encode(hashlib.sha1(record["payload"]).digest()).decode() != digest:
                        raise ValueError(f"{path}: the payload of {record['WARC-Record-ID']} is damaged")
                    out.append((number(record["WARC-Record-ID"]), int(record["WARC-Payload-Length"]), digest,
                                record["WARC-Type"], number(record.get("WARC-Refers-To"))))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()))],
                    ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    frames = index.groupBy("bundle", "frame").agg(F.collect_list(F.struct("record_start", "record_bytes")).alias("places"))
    return frames.mapInArrow(run, RECORD)


def find_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """page_id and refers_to of pages whose payload (of `least_bytes` or more) a page with a smaller id has too."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    digests = pages.filter(F.length(payload) >= least_bytes).select("page_id", F.sha1(payload).alias("digest"))
    first = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1")
    return digests.join(first, "digest").filter("page_id > refers_to").select("page_id", "refers_to").distinct()


def archive_pages(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Archive pages below `folder`, with repeated payloads as revisits, and return the index.

    A null html is an empty payload, a null url becomes about:blank; a row without a page_id is
    archived as a response of its own. Rows that repeat a page_id and its payload are all responses if that id is the smallest.
    """
    revisits = find_revisits(pages, least_bytes)
    return write_bundles(pages.select("page_id", "url", "html").join(revisits, "page_id", "left"), folder)


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page and read all archives back: one row per record."""
    return read_bundles(archive_pages(read_table(spark, tables_dir, "pages"), scratch_dir(spark, "warc")))
