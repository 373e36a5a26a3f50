"""WARC archives as seekable Zstandard bundles.

Records are grouped into frames that decompress on their own. A bundle ends with
the seek table of the Zstandard seekable format, which tools can read without this
library, and an index maps every record to its frame and its place in that frame.
A page whose payload equals that of an earlier page is written as a revisit record
that names the earlier one.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from housegap.llm.common import stored
from housegap.session import ship_package, work_path
from housegap.sources.tables import read_table

#: Payloads shorter than this are always written in full.
LEAST_SHARED_BYTES = 100
#: Uncompressed bytes after which a frame is closed, and compressed bytes after which a bundle is.
FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 64 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

#: Magic numbers of the seekable format: the skippable frame and the footer.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1

INDEX_SCHEMA = ("page_id long, bundle string, frame_start long, frame_bytes long, "
                "record_start long, record_bytes long")


def _urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(urn: str) -> int | None:
    number = urn.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
                revisit: bool, date: str) -> bytes:
    """A response record, or a revisit record with the response's HTTP header only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if revisit else payload)
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {_urn(page_id)}",
            f"WARC-Date: {date}", f"WARC-Payload-Digest: sha256:{digest}"]
    if url:
        head.append("WARC-Target-URI: " + " ".join(url.split()))
    if revisit:
        head += [f"WARC-Refers-To: {_urn(refers_to)}", f"WARC-Profile: {REVISIT_PROFILE}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode("utf-8", "surrogatepass") + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[int | None, int, str, str, int | None]:
    """(page_id, payload bytes, payload digest, type, refers_to) of a record; a response's payload is hashed anew."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    if fields["WARC-Type"] == "revisit":
        digest, refers_to = fields["WARC-Payload-Digest"].removeprefix("sha256:"), _page_id(fields["WARC-Refers-To"])
    else:
        digest, refers_to = hashlib.sha256(payload).hexdigest(), None
    return _page_id(fields["WARC-Record-ID"]), size, digest, fields["WARC-Type"], refers_to


class _Bundle:
    """One archive file under construction; holds a single frame in memory."""

    def __init__(self, folder: str):
        self.uri = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        store, path = fs.FileSystem.from_uri(self.uri)
        store.create_dir(path.rpartition("/")[0], recursive=True)
        self._out = store.open_output_stream(path, compression=None)
        self._compressor = zstandard.ZstdCompressor(level=3)
        self._frame, self._size, self._ids = [], 0, []
        self._frames: list[tuple[int, int]] = []
        self.written = 0

    def add(self, page_id: int | None, record: bytes) -> pd.DataFrame | None:
        """Index rows of a frame that this record closes."""
        self._ids.append((page_id, self._size, len(record)))
        self._frame.append(record)
        self._size += len(record)
        return self.close_frame() if self._size >= FRAME_BYTES else None

    def close_frame(self) -> pd.DataFrame:
        start = self.written
        data = self._compressor.compress(b"".join(self._frame))
        self._out.write(data)
        self.written += len(data)
        self._frames.append((len(data), self._size))
        rows = [(i, self.uri, start, len(data), at, size) for i, at, size in self._ids]
        self._frame, self._size, self._ids = [], 0, []
        return pd.DataFrame(rows, columns=["page_id", "bundle", "frame_start", "frame_bytes", "record_start",
                                           "record_bytes"]).astype({"page_id": "Int64"})

    def close(self) -> pd.DataFrame:
        last = self.close_frame()
        table = b"".join(struct.pack("<II", *sizes) for sizes in self._frames)
        footer = struct.pack("<IBI", len(self._frames), 0, SEEKABLE_MAGIC)
        self._out.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table) + len(footer)) + table + footer)
        self._out.close()
        return last


def write_bundles(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record per page (page_id, url, html) below ``folder``; returns the index of all records.

    The folder must be shared by all executors. A task that is repeated writes new
    files and the index names only those of the attempt that counted. Of pages with
    equal payloads of at least 100 bytes the one with the smallest page_id is the
    response; a null page_id is a response unless a page with an id has its payload.
    """
    ship_package(pages.sparkSession)
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    long = rows.filter(F.octet_length("payload") >= LEAST_SHARED_BYTES).select("page_id", "digest")
    first = long.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1")
    revisits = (long.join(first, "digest").filter("NOT page_id <=> refers_to AND refers_to IS NOT NULL")
                .select(F.col("page_id").alias("again"), F.col("digest").alias("same"), "refers_to").distinct())
    marked = rows.join(revisits, F.col("page_id").eqNullSafe(F.col("again")) & (F.col("digest") == F.col("same")), "left")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bundle = None
        for pdf in batches:
            bundle = bundle or _Bundle(folder)
            for page_id, url, payload, digest, refers_to in pdf.itertuples(index=False):
                page_id = None if pd.isna(page_id) else int(page_id)
                revisit = not pd.isna(refers_to)
                record = warc_record(page_id, url, payload, digest, int(refers_to) if revisit else None, revisit, date)
                index = bundle.add(page_id, record)
                if index is not None:
                    yield index
                if bundle.written >= BUNDLE_BYTES:
                    yield bundle.close()
                    bundle = _Bundle(folder)
        if bundle:
            yield bundle.close()

    spread = marked.select(F.col("page_id").cast("string"), "url", "payload", "digest", F.col("refers_to").cast("string"))
    return stored(spread.mapInPandas(write, INDEX_SCHEMA), "warc-index")


def read_records(index: DataFrame) -> DataFrame:
    """The indexed records, read from their bundles frame by frame.

    One row (page_id, payload_bytes, payload_digest, record_type, refers_to) per record.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        unpacker = zstandard.ZstdDecompressor()
        for pdf in batches:
            for bundle, start, size, records in pdf.itertuples(index=False):
                store, path = fs.FileSystem.from_uri(bundle)
                with store.open_input_file(path) as f:
                    f.seek(start)
                    frame = unpacker.decompress(f.read(size))
                rows = [parse_record(frame[r["record_start"]:r["record_start"] + r["record_bytes"]]) for r in records]
                yield pd.DataFrame(rows, columns=["page_id", "payload_bytes", "payload_digest", "record_type",
                                                  "refers_to"]).astype({"page_id": "Int64", "refers_to": "Int64"})

    frames = (index.groupBy("bundle", "frame_start", "frame_bytes")
              .agg(F.collect_list(F.struct("record_start", "record_bytes")).alias("records")))
    return frames.mapInPandas(read, "page_id long, payload_bytes long, payload_digest string, "
                                    "record_type string, refers_to long")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive the whole pages table and read every record back."""
    return read_records(write_bundles(read_table(spark, root, "pages"), work_path(spark, "warc")))
