"""Web pages in WARC archives that can be read from any record.

A bundle is a file of independent Zstandard frames, each with a group of
records, and ends in a table of the frames' sizes in the public seekable
format, so any Zstandard reader can unpack it whole. The index names the
bundle and frame of each record and its place within the frame.

Pages with equal payloads are stored once; the others are revisit records.
"""

from __future__ import annotations

import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerhouse.llm.texts import slices
from layerhouse.session import run_dir, stored

#: Bytes of records in a frame and of frames in a bundle, above which a new one starts.
FRAME = 2**20
BUNDLE = 2**28
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
INDEX = "page_id long, bundle string, frame int, start int, length int"
READ = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, html string"
RECORD_ID = "<urn:page:{}>"


def record_types(pages: DataFrame, least_bytes: int = 100) -> DataFrame:
    """``pages`` as (page_id, url, html, digest, refers_to).

    Of pages with equal payloads of ``least_bytes`` or more, that with the
    smallest page_id is kept and the others refer to it; smaller payloads are
    all kept. So are rows that repeat the smallest page_id, and rows of a
    group without any id. Null payloads are empty.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("html"))
    rows = rows.withColumn("digest", F.sha2("html", 256))
    copies = (
        rows.where(F.octet_length("html") >= least_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .select("digest", "first")
    )
    return rows.join(stored(copies, "copies"), "digest", "left").select(
        "page_id", "url", "html", "digest", F.expr("if(page_id <=> first, null, first)").alias("refers_to")
    )


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit has headers only."""
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {RECORD_ID.format('' if page_id is None else page_id)}",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {re.sub(r'[\x00-\x20\x7f]', lambda m: f'%{ord(m[0]):02X}', url or '')}",
        f"WARC-Payload-Digest: sha256:{digest}",
        f"X-Payload-Length: {len(payload)}",
    ]
    block = b""
    if refers_to is None:
        head.append("Content-Type: application/http; msgtype=response")
        block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode() + payload
    else:
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        head.append(f"WARC-Refers-To: {RECORD_ID.format(refers_to)}")
    head.append(f"Content-Length: {len(block)}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class Bundle:
    """Writes records into one file of independent frames."""

    def __init__(self, folder: str):
        # Attempts of a task write files of their own; only the index says which count.
        self.uri = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        files, path = fs.FileSystem.from_uri(self.uri)
        self.file = files.open_output_stream(path, compression=None)
        self.pack = zstandard.ZstdCompressor(level=3, write_checksum=True).compress
        self.waiting, self.size, self.frames, self.index = [], 0, [], []

    def add(self, page_id: int | None, data: bytes) -> None:
        self.index.append((page_id, self.uri, len(self.frames), self.size, len(data)))
        self.waiting.append(data)
        self.size += len(data)
        if self.size >= FRAME:
            self.end_frame()

    def end_frame(self) -> None:
        if self.waiting:
            packed = self.pack(b"".join(self.waiting))
            self.file.write(packed)
            self.frames.append((len(packed), self.size))
            self.waiting, self.size = [], 0

    def close(self) -> None:
        self.end_frame()
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.frames) + struct.pack("<IBI", len(self.frames), 0, SEEKABLE)
        self.file.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.file.close()


def _written(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle, names = None, [c.split()[0] for c in INDEX.split(", ")]
        types = [pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.int32()]

        def closed() -> pa.RecordBatch:
            bundle.close()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*bundle.index), types)], names)

        for batch in slices(batches):
            for page_id, url, html, digest, refers_to in zip(*(batch[c].to_pylist() for c in ("page_id", "url", "html", "digest", "refers_to"))):
                bundle = bundle or Bundle(folder)
                bundle.add(page_id, record(page_id, url, html.encode(), digest, refers_to, date))
                if not bundle.waiting and sum(size for _, size in bundle.frames) >= BUNDLE:
                    yield closed()
                    bundle = None
        if bundle:
            yield closed()

    return run


def write_archive(pages: DataFrame, folder: str | None = None, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Writes a record for each row of ``pages`` (page_id, url, html) into new
    bundles in ``folder``, by default a new folder under the shared one, and
    returns their stored index (page_id, bundle, frame, start, length)."""
    folder = folder or run_dir(pages.sparkSession, "warc")
    files, path = fs.FileSystem.from_uri(folder)
    files.create_dir(path, recursive=True)
    return stored(record_types(pages).mapInArrow(_written(folder, date), INDEX), "warc_index")


def frame_sizes(file) -> list[tuple[int, int]]:
    """The packed and unpacked size of each frame, from the end of a bundle."""
    size = file.size()
    frames, _, magic = struct.unpack("<IBI", file.read_at(9, size - 9))
    if magic != SEEKABLE:
        raise ValueError("the file does not end in a seek table")
    return list(struct.iter_unpack("<II", file.read_at(8 * frames, size - 9 - 8 * frames)))


def parsed(data: bytes, at: int = 0) -> tuple[dict[str, str], bytes, int]:
    """Headers and block of the record at ``at``, and where the next one starts."""
    end = data.index(b"\r\n\r\n", at)
    head = dict(line.split(": ", 1) for line in data[at:end].decode().split("\r\n")[1:])
    stop = end + 4 + int(head["Content-Length"])
    return head, data[end + 4 : stop], stop + 4


def _page(name: str | None) -> int | None:
    digits = (name or "")[len("<urn:page:") : -1]
    return int(digits) if digits else None


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    unpack = zstandard.ZstdDecompressor().decompress
    names = [c.split()[0] for c in READ.split(", ")]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()]
    for batch in batches:
        for uri in batch["bundle"].to_pylist():
            files, path = fs.FileSystem.from_uri(uri)
            with files.open_input_file(path) as file:
                start = 0
                for packed, size in frame_sizes(file):
                    data, at, rows = unpack(file.read_at(packed, start)), 0, []
                    start += packed
                    while at < size:
                        head, block, at = parsed(data, at)
                        digest, length, html = head["WARC-Payload-Digest"].removeprefix("sha256:"), int(head["X-Payload-Length"]), None
                        if head["WARC-Type"] == "response":
                            payload = block[block.index(b"\r\n\r\n") + 4 :]
                            if hashlib.sha256(payload).hexdigest() != digest or len(payload) != length:
                                raise ValueError(f"damaged record {head['WARC-Record-ID']} in {uri}")
                            html = payload.decode()
                        rows.append((_page(head["WARC-Record-ID"]), length, digest, head["WARC-Type"], _page(head.get("WARC-Refers-To")), html))
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def read_archive(index: DataFrame) -> DataFrame:
    """Every record of the bundles that ``index`` names: (page_id, payload_bytes,
    payload_digest, record_type, refers_to, html). Figures are those of the
    full payload; the html of revisits is null. Damaged payloads stop the job."""
    bundles = stored(index.select("bundle").distinct(), "bundles")
    return bundles.repartition(max(1, bundles.count())).mapInArrow(_unpacked, READ)


def read_record(bundle: str, frame: int, start: int) -> tuple[dict[str, str], bytes]:
    """Headers and block of one record; unpacks its frame only."""
    files, path = fs.FileSystem.from_uri(bundle)
    with files.open_input_file(path) as file:
        sizes = frame_sizes(file)
        data = zstandard.ZstdDecompressor().decompress(file.read_at(sizes[frame][0], sum(packed for packed, _ in sizes[:frame])))
    return parsed(data, start)[:2]
