"""Read and write WARC files (ISO 28500) with one gzip member per record, the layout that crawlers produce.

Each task streams one file at a time and keeps one record in memory. Spark has no writer for this format, so tasks
use PyArrow for I/O: the directory must be on a shared file system that PyArrow supports (file, hdfs, s3, gs, abfs).
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import batched, chain
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, greatest, lit, regexp_replace, sequence
from pyspark.sql.pandas.types import from_arrow_schema

from outskirts.arguments import ArgumentError
from outskirts.llm.arrays import as_batch
from outskirts.sources.files import Folder

SUFFIX = ".warc.gz"

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_FRAMING = 16 + zlib.MAX_WBITS
_READ_BYTES = 1 << 14
_BUFFER_BYTES = 1 << 22
_RECORDS_PER_BATCH = 256
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


class Extent(NamedTuple):
    """A byte range (`offset`, `length`) and its decompressed `record`, which is None if the range is corrupt."""

    offset: int
    length: int
    record: bytes | None


def resolve_uri(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path."""
    return pyarrow.fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def build_response_record(
    page_id: object, url: str | None, html: str | None, date: str
) -> bytes:
    """Build a page's response record. The record ID is derived from `page_id` and `url`, so output is deterministic."""
    body = (html or "").encode()
    block = _HTTP_HEAD % len(body) + body
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {url}').urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20]", lambda match: quote(match[0]), url or "about:blank"
        ),
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(f"{field}: {value}\r\n" for field, value in fields.items())
    return f"WARC/1.1\r\n{header}\r\n".encode() + block + b"\r\n\r\n"


def compress(record: bytes) -> bytes:
    """Compress a record into a single gzip member."""
    return zlib.compress(record, zlib.Z_BEST_SPEED, _GZIP_FRAMING)


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a record into its header fields, keyed by lowercase name, and its content block."""
    header, _, rest = record.partition(b"\r\n\r\n")
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {
        name.lower(): value.strip(" \t") for name, _, value in lines
    }, rest.removesuffix(b"\r\n\r\n")


class WarcFile:
    """Buffered reader for a single WARC file."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file, self._size = file, file.size()
        self._window, self._window_start = b"", 0

    def read(self, start: int, stop: int) -> Iterator[bytes]:
        """Yield the bytes in [`start`, `stop`) in chunks."""
        while start < stop:
            if not 0 <= start - self._window_start < len(self._window):
                self._window, self._window_start = (
                    self._file.read_at(_BUFFER_BYTES, start),
                    start,
                )
            buffer_offset = start - self._window_start
            chunk = self._window[
                buffer_offset : buffer_offset + min(_READ_BYTES, stop - start)
            ]
            if not chunk:
                raise OSError("the file became shorter while it was read")
            start += len(chunk)
            yield chunk

    def extents(self, start: int = 0, stop: int | None = None) -> Iterator[Extent]:
        """Yield every record and every corrupt range between records, covering each byte exactly once.

        The split from `start` to `stop` includes the records that begin in it and any corrupt bytes following them.
        If a record spans the split start, a nested record stored uncompressed in it looks like a top-level record.
        """
        stop = self._size if stop is None else min(stop, self._size)
        extent = self._next_record(start, stop if start else self._size)
        if start and not extent:
            return
        position = extent.offset if start else 0
        while True:
            if position < (gap_end := extent.offset if extent else self._size):
                yield Extent(position, gap_end - position, None)
            if gap_end >= stop:
                return
            yield extent
            position = extent.offset + extent.length
            extent = self._next_record(position, self._size)

    def _next_record(self, offset: int, stop: int) -> Extent | None:
        while offset < stop:
            if extent := self._record_at(offset):
                return extent
            offset = self._next_member(offset + 1, stop)
        return None

    def _record_at(self, offset: int) -> Extent | None:
        decompressor = zlib.decompressobj(_GZIP_FRAMING)
        parts = []
        n_read = 0
        for chunk in self.read(offset, self._size):
            try:
                parts.append(decompressor.decompress(chunk))
            except zlib.error:
                return None
            n_read += len(chunk)
            if decompressor.eof:
                record = b"".join(parts)
                return (
                    Extent(offset, n_read - len(decompressor.unused_data), record)
                    if record[:5] == b"WARC/"
                    else None
                )
        return None

    def _next_member(self, offset: int, stop: int) -> int:
        tail = b""
        for chunk in self.read(offset, min(stop + len(_GZIP_MAGIC), self._size)):
            if (magic_index := (tail + chunk).find(_GZIP_MAGIC)) >= 0:
                return offset - len(tail) + magic_index
            offset = offset + len(chunk)
            tail = (tail + chunk)[1 - len(_GZIP_MAGIC) :]
        return self._size


def write_file(uri: str, members: Iterator[bytes]) -> None:
    """Write to a hidden temporary file and then rename it, so a failed task leaves no partial file at `uri`."""
    filesystem, path = resolve_uri(uri)
    temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as file:
        file.writelines(members)
    filesystem.move(temp_path, path)


def create_archive_dir(spark: SparkSession, path: str) -> str:
    """Create the archive directory, which must be new or empty, and return its URI."""
    folder = Folder(spark, path)
    if folder.names():
        raise ArgumentError(f"{path} is not empty; an archive is never written over")
    folder.make(".")
    return folder.uri


def write_warc(pages: DataFrame, path: str, date: str) -> int:
    """Write `pages` (`page_id`, `url`, `html`) as WARC files with `date` as the fetch time. Return the file count.

    Writes one record per row and one file per non-empty partition. A null `html` becomes an empty body, and a null
    `url` becomes about:blank.
    """
    archive_uri = create_archive_dir(pages.sparkSession, path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns))
        members = (
            compress(build_response_record(*(value.as_py() for value in row), date))
            for row in rows
        )
        if first_member := next(members, None):
            name = f"part-{TaskContext.get().partitionId():05}{SUFFIX}"
            write_file(f"{archive_uri}/{name}", chain([first_member], members))
            yield pa.record_batch({"file": [name]})

    return (
        pages.select("page_id", "url", "html")
        .mapInArrow(write_partition, "file string")
        .count()
    )


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively list the WARC files under `path` with their `uri`, `length` and relative path (`file`)."""
    listing = spark.read.load(
        path, "binaryFile", pathGlobFilter=f"*{SUFFIX}", recursiveFileLookup=True
    )
    uri = col("_metadata.file_path")
    depth = len(re.findall("[^/]+", Folder(spark, path).uri))
    relative_path = regexp_replace(uri, f"^([^/]+/+){{{depth}}}", "")
    return listing.select(uri.alias("uri"), "length", relative_path.alias("file"))


def list_splits(spark: SparkSession, path: str, split_bytes: int) -> DataFrame:
    """Expand `list_files` to one row per split `start` offset, repartitioning to spread large files across tasks."""
    starts = sequence(lit(0), greatest(col("length") - 1, lit(0)), lit(split_bytes))
    splits = list_files(spark, path).withColumn("start", explode(starts))
    first_splits = splits.where(col("start") == 0)
    extra_splits = splits.where(col("start") > 0)
    return (
        first_splits.union(extra_splits.repartition(n_extra))
        if (n_extra := extra_splits.count())
        else first_splits
    )


@contextmanager
def open_file(uri: str) -> Iterator[WarcFile]:
    """Open a WARC file for reading within a Spark task."""
    filesystem, path = resolve_uri(uri)
    with filesystem.open_input_file(path) as file:
        yield WarcFile(file)


def open_files(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, WarcFile]]:
    """Yield the file name and an open reader for each `list_files` row within a Spark task."""
    for batch in batches:
        for row in batch.to_pylist():
            with open_file(row["uri"]) as file:
                yield row["file"], file


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read all WARC records under `path` as `file`, `offset`, `length`, `fields` and `block`.

    A corrupt byte range produces a row with null `fields` and `block`; reading resumes at the next valid record.
    """
    columns = {"file": pa.string(), "offset": pa.int64(), "length": pa.int64()}
    schema = pa.schema(
        {**columns, "fields": pa.map_(pa.string(), pa.string()), "block": pa.binary()}
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, file in open_files(batches):
            rows = (
                (name, *span, *(parse_record(record) if record else (None, None)))
                for *span, record in file.extents()
            )
            yield from (
                as_batch(batch_rows, schema)
                for batch_rows in batched(rows, _RECORDS_PER_BATCH)
            )

    return list_files(spark, path).mapInArrow(read_partition, from_arrow_schema(schema))
