"""Write WARC files (ISO 28500) and split them back into records, tolerating corrupt data.

Tasks stream the files through Arrow's file systems (local and mounted folders, HDFS, S3, GCS and
Azure), because Spark's built-in readers would load an entire archive into one row.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import itertools
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tallyrank.llm.arrays import sizes_to_bounds
from tallyrank.llm.batches import limit_arrow_batch_size, map_batches
from tallyrank.scratch import write_table

RECORDS_SCHEMA = (
    "archive string, offset bigint, length bigint, record_id string, digest binary"
)

_BLANK_LINE = b"\r\n\r\n"
_GZIP_START = b"\x1f\x8b\x08"
_RECORD_START = b"WARC/"
_READ_BYTES = 1 << 13
_BUFFER_BYTES = 1 << 20
_MAX_HEADER_BYTES = 1 << 24
_ROWS_PER_BATCH = 4096


def folder_uri(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified URI of ``folder`` as resolved by Spark, in an Arrow-compatible form."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    qualified = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path)
    return re.sub("^s3a:", "s3:", qualified.toUri().toASCIIString())


def format_record(
    page_id: int | None, url: str | None, html: str | None, captured_at: datetime
) -> bytes:
    """Serialize a page as a WARC resource record, with a deterministic id derived from the page id and URL."""
    block = (html or "").encode()
    target_uri = quote(url or "about:blank", safe="%/:?#[]@!$&'()*+,;=")
    header = (
        "WARC/1.1",
        "WARC-Type: resource",
        f"WARC-Record-ID: <{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {target_uri}').urn}>",
        f"WARC-Date: {captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        f"WARC-Target-URI: {target_uri}",
        f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type: text/html; charset=utf-8",
        f"Content-Length: {len(block)}",
    )
    return "\r\n".join(header).encode() + _BLANK_LINE + block + _BLANK_LINE


def write_archives(pages: DataFrame, folder: str, captured_at: datetime) -> DataFrame:
    """Write each partition of ``pages`` as one WARC file in a new folder, with one gzip member per record.

    Returns each row's ``page_id``, ``archive``, ``offset`` and ``length``. Rows are not deduplicated.
    A null ``html`` is written as empty, and a null ``url`` as ``about:blank``. Each file is written to
    a temporary path and renamed on completion, so a retried task leaves a single complete file.
    """
    spark = pages.sparkSession
    uri = folder_uri(spark, folder)
    filesystem, root = fs.FileSystem.from_uri(uri)
    if filesystem.get_file_info(root).type != fs.FileType.NotFound:
        raise FileExistsError(folder)
    filesystem.create_dir(root)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        filesystem, root = fs.FileSystem.from_uri(uri)
        name = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
        temp_path = f"{root}/.{uuid.uuid4().hex}.open"
        with filesystem.open_output_stream(temp_path, compression=None) as file:
            for batch in itertools.chain([first_batch], batches):
                records = (
                    format_record(**page, captured_at=captured_at)
                    for page in batch.to_pylist()
                )
                members = [gzip.compress(record, 6, mtime=0) for record in records]
                lengths = [len(member) for member in members]
                offsets = file.tell() + sizes_to_bounds(lengths)[:-1]
                file.write(b"".join(members))
                columns = {
                    "archive": [name] * len(batch),
                    "offset": offsets,
                    "length": lengths,
                }
                yield pa.record_batch({"page_id": batch["page_id"], **columns})
        filesystem.move(temp_path, f"{root}/{name}")

    limit_arrow_batch_size(spark)
    rows = pages.selectExpr("bigint(page_id) AS page_id", "url", "html")
    return write_table(
        rows.mapInArrow(
            write_partition,
            "page_id bigint, archive string, offset bigint, length bigint",
        )
    )


def _parse_header(prefix: bytes) -> tuple[str, int] | None:
    """Parse the id and total size from a record's leading bytes, or return None if the header is invalid."""
    header, blank_line, _ = prefix.partition(_BLANK_LINE)
    record_id = re.search(rb"(?im)^WARC-Record-ID:[ \t]*([!-~]+)", header)
    content_length = re.search(
        rb"(?im)^Content-Length:[ \t]*(\d{1,18})[ \t\r]*$", header
    )
    if not (
        header.startswith(_RECORD_START) and blank_line and record_id and content_length
    ):
        return None
    return record_id[1].decode(), len(header) + int(content_length[1]) + 2 * len(
        _BLANK_LINE
    )


def _is_header_incomplete(prefix: bytes) -> bool:
    return _BLANK_LINE not in prefix and len(prefix) < _MAX_HEADER_BYTES


class _Archive:
    """Reader for an open WARC file, either uncompressed or with one gzip member per record."""

    def __init__(self, file: BinaryIO, is_compressed: bool):
        self.file = file
        self.size = file.seek(0, io.SEEK_END)
        self.marker = _GZIP_START if is_compressed else _RECORD_START
        self.record_at = self._member_at if is_compressed else self._plain_record_at

    def _plain_record_at(self, offset: int) -> tuple[str, int] | None:
        self.file.seek(offset)
        prefix = b""
        while _is_header_incomplete(prefix) and (
            chunk := self.file.read(_READ_BYTES + len(prefix))
        ):
            prefix += chunk
        header = _parse_header(prefix)
        if header is None or offset + header[1] > self.size:
            return None
        self.file.seek(offset + header[1] - len(_BLANK_LINE))
        return header if self.file.read(len(_BLANK_LINE)) == _BLANK_LINE else None

    def _member_at(self, offset: int) -> tuple[str, int] | None:
        self.file.seek(offset)
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        prefix = b""
        try:
            while not decompressor.eof and (chunk := self.file.read(_READ_BYTES)):
                content = decompressor.decompress(chunk)
                prefix += content if _is_header_incomplete(prefix) else b""
        except zlib.error:
            return None
        header = _parse_header(prefix) if decompressor.eof else None
        return header and (
            header[0],
            self.file.tell() - len(decompressor.unused_data) - offset,
        )

    def _next_record(self, offset: int) -> int:
        """Return the offset of the first valid record at or after ``offset``, or the file size if there is none."""
        while offset < self.size:
            self.file.seek(offset)
            marker_pos = self.file.read(_READ_BYTES + len(self.marker)).find(
                self.marker
            )
            if marker_pos >= 0 and self.record_at(offset + marker_pos):
                return offset + marker_pos
            offset += marker_pos + 1 if marker_pos >= 0 else _READ_BYTES
        return self.size

    def _digest(self, offset: int, length: int) -> bytes:
        self.file.seek(offset)
        digest = hashlib.sha256()
        for bytes_read in range(0, length, _BUFFER_BYTES):
            digest.update(self.file.read(min(_BUFFER_BYTES, length - bytes_read)))
        return digest.digest()

    def records(self) -> Iterator[tuple[int, int, str | None, bytes]]:
        """Yield the offset, length, id and digest of each record and of each corrupt byte range between records."""
        offset = 0
        while offset < self.size:
            record_id, length = self.record_at(offset) or (
                None,
                self._next_record(offset + 1) - offset,
            )
            yield offset, length, record_id, self._digest(offset, length)
            offset += length


def scan_records(spark: SparkSession, folder: str) -> DataFrame:
    """Index the records of all ``.warc`` and ``.warc.gz`` files under ``folder`` as `RECORDS_SCHEMA` rows.

    ``archive`` is the file's path relative to the folder, and ``digest`` is the SHA-256 of the stored
    bytes. Corrupt byte ranges produce rows with a null ``record_id``, so every byte belongs to exactly
    one row. Empty files produce no rows.
    """
    uri = folder_uri(spark, folder)
    types = pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()

    def iter_records(paths: list[str]) -> Iterator[tuple]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        for path in paths:
            name = path[path.index(root) + len(root) + 1 :]
            with io.BufferedReader(
                filesystem.open_input_file(f"{root}/{name}"), _BUFFER_BYTES
            ) as file:
                yield from (
                    (name, *record)
                    for record in _Archive(file, name.endswith(".gz")).records()
                )

    def scan_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for rows in itertools.batched(
            iter_records(batch["path"].to_pylist()), _ROWS_PER_BATCH
        ):
            columns = [
                pa.array(values, data_type)
                for values, data_type in zip(zip(*rows), types)
            ]
            yield pa.record_batch(
                columns, names=["archive", "offset", "length", "record_id", "digest"]
            )

    listing = spark.read.load(
        folder,
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    return map_batches(listing.select("path"), scan_batch, RECORDS_SCHEMA)
