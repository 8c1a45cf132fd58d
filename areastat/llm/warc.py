"""Write pages as WARC files, and hash WARC records directly from storage.

Tasks stream the files through ``pyarrow.fs``, so the folder must be accessible that way from every executor.
"""

import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Callable, Iterator
from itertools import batched, chain, count
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem, SubTreeFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from areastat.llm.frames import materialise
from areastat.sources import files

FILE_BYTES = 1 << 30
SPLIT_BYTES = 64 << 20

_CHUNK_BYTES = 1 << 14
_DOUBLE_CRLF = b"\r\n\r\n"
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"\r\nContent-Length: *(\d{1,15})\r\n", re.IGNORECASE
)
_TARGET_URI_PATTERN = re.compile(rb"\r\nWARC-Target-URI: *([^\r\n]*)", re.IGNORECASE)
_INDEX_SCHEMA = pa.schema(
    [
        ("file", pa.string()),
        ("offset", pa.int64()),
        ("length", pa.int64()),
        ("url", pa.string()),
    ]
)
_RECORD_SCHEMA = pa.schema(
    [*_INDEX_SCHEMA, ("readable", pa.bool_()), ("digest", pa.binary())]
)


def write_warc(
    pages: DataFrame, folder: str, date: str, file_bytes: int = FILE_BYTES
) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` to a new folder, one gzip member per record, and return the record index.

    ``date`` is the capture timestamp, such as ``2026-01-31T12:00:00Z``. The index has ``file``, ``offset``, ``length``
    and ``url``. Nulls are written as empty strings, control characters are stripped from URLs, duplicate rows produce
    duplicate records and other columns are ignored. Output rolls over to a new file on reaching ``file_bytes``.
    """
    create_folder(pages.sparkSession, folder)
    uri = to_qualified_uri(pages.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            zip(batch["url"].to_pylist(), batch["record"].to_pylist())
            for batch in batches
        )
        return _to_record_batches(
            _write_files(rows, open_filesystem(uri), file_bytes), _INDEX_SCHEMA
        )

    url = F.regexp_replace(F.coalesce("url", F.lit("")), r"\p{Cntrl}", "")
    html = F.coalesce("html", F.lit(""))
    record_id = F.md5(F.concat_ws(" ", "page_id", url, F.lit(date)))
    header = F.format_string(
        "WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:uuid:%s>\r\nWARC-Date: %s\r\nWARC-Target-URI: %s\r\n"
        "WARC-Block-Digest: sha256:%s\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d",
        F.regexp_replace(
            record_id, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
        ),
        F.lit(date),
        url,
        F.sha2(html, 256),
        F.octet_length(html),
    )
    record = F.concat(
        header.cast("binary"),
        F.lit(_DOUBLE_CRLF),
        html.cast("binary"),
        F.lit(_DOUBLE_CRLF),
    )
    index = pages.select(url.alias("url"), record.alias("record")).mapInArrow(
        write_partition, from_arrow_schema(_INDEX_SCHEMA)
    )
    return materialise(index, "warc-index")


def hash_records(
    spark: SparkSession, folder: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Compute the SHA-256 ``digest`` of each record's stored bytes in a folder's ``.warc`` and ``.warc.gz`` files.

    Rows also have ``file``, ``offset``, ``length``, ``url`` and ``readable``. Invalid bytes are reported as one
    unreadable record extending to the next valid record, so every byte is hashed. Large files are split across tasks.
    An archive nested inside a record may be listed again at a split boundary. An empty folder yields no rows.
    """
    uri = to_qualified_uri(spark, folder)

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splits = chain.from_iterable(batch.to_pylist() for batch in batches)
        rows = (
            _hash_split(
                open_filesystem(uri),
                split["file"],
                split["start"],
                split["start"] + split_bytes,
            )
            for split in splits
        )
        return _to_record_batches(chain.from_iterable(rows), _RECORD_SCHEMA)

    non_empty_files = list_files(spark, folder).where("length > 0")
    splits = non_empty_files.selectExpr(
        "file", f"explode(sequence(0, length - 1, {split_bytes})) AS start"
    )
    return splits.repartition(max(1, splits.count())).mapInArrow(
        hash_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list a folder's WARC files as ``file`` (relative path) and ``length``."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    file_system, path = files.located(spark, folder)
    prefix_length = len(file_system.makeQualified(path).toString()) + 1
    return reader.load(folder).selectExpr(
        f"substring(path, {prefix_length + 1}) AS file", "length"
    )


def create_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder for a new archive. Raise ``FileExistsError`` if it exists, so archives are never overwritten."""
    file_system, path = files.located(spark, folder)
    if file_system.exists(path):
        raise FileExistsError(f"{folder} exists already.")
    file_system.mkdirs(path)


def to_qualified_uri(spark: SparkSession, folder: str) -> str:
    """Return a folder's fully qualified URI, which resolves the same way on every node."""
    file_system, path = files.located(spark, folder)
    return file_system.makeQualified(path).toUri().toASCIIString()


def open_filesystem(uri: str) -> FileSystem:
    """Open a file system rooted at ``uri``, for use inside tasks."""
    file_system, path = FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
    return SubTreeFileSystem(path, file_system)


def _write_files(
    rows: Iterator[tuple[str, bytes]], file_system: FileSystem, file_bytes: int
) -> Iterator[tuple]:
    task_context = TaskContext.get()
    for file_number, first_row in zip(count(), rows):
        name = f"part-{task_context.partitionId():05}-{file_number:03}.warc.gz"
        # Write to a temporary name and rename when complete, so readers never see a failed task's partial file.
        temp_name = f".{name}.{task_context.taskAttemptId()}"
        with file_system.open_output_stream(
            temp_name, compression=None, buffer_size=1 << 20
        ) as stream:
            for url, record in chain([first_row], rows):
                yield name, stream.tell(), stream.write(
                    gzip.compress(record, compresslevel=3, mtime=0)
                ), url
                if stream.tell() >= file_bytes:
                    break
        file_system.move(temp_name, name)


def _hash_split(
    file_system: FileSystem, name: str, start: int, stop: int
) -> Iterator[tuple]:
    """Hash the records that begin in ``[start, stop)``, plus any unreadable bytes following the last one."""
    magic, read_record = (
        (b"\x1f\x8b\x08", _read_gzip_member)
        if name.endswith(".gz")
        else (b"WARC/", _read_uncompressed_record)
    )
    with file_system.open_input_file(name) as file:
        stream = io.BufferedReader(file, 1 << 20)
        size = file.size()
        offset = start and _find_next_record(stream, start, magic, read_record)
        while offset < size:
            record = read_record(stream, offset)
            if record and offset >= stop:
                break
            length, header = record or (
                _find_next_record(stream, offset + 1, magic, read_record) - offset,
                b"",
            )
            digest, uri_match = hashlib.sha256(), _TARGET_URI_PATTERN.search(header)
            stream.seek(offset)
            for remaining_bytes in range(length, 0, -_CHUNK_BYTES):
                digest.update(stream.read(min(remaining_bytes, _CHUNK_BYTES)))
            yield name, offset, length, uri_match and uri_match[1].decode(
                errors="replace"
            ), bool(record), digest.digest()
            offset += length


def _find_next_record(
    stream: BinaryIO, offset: int, magic: bytes, read_record: Callable
) -> int:
    """Return the offset of the first valid record at or after ``offset``, or the end of the file if there is none."""
    while True:
        stream.seek(offset)
        chunk = stream.read(_CHUNK_BYTES + len(magic) - 1)
        for match in re.finditer(re.escape(magic), chunk):
            if read_record(stream, offset + match.start()):
                return offset + match.start()
        if len(chunk) <= _CHUNK_BYTES:
            return offset + len(chunk)
        offset += _CHUNK_BYTES


def _read_gzip_member(stream: BinaryIO, offset: int) -> tuple[int, bytes] | None:
    """Return the compressed length and header of the record at ``offset``, or None if it or its checksum is invalid."""
    stream.seek(offset)
    decompressor = zlib.decompressobj(wbits=31)
    prefix = b""
    try:
        while not decompressor.eof and (chunk := stream.read(_CHUNK_BYTES)):
            prefix = (prefix + decompressor.decompress(chunk))[:_CHUNK_BYTES]
    except zlib.error:
        return None
    length = stream.tell() - len(decompressor.unused_data) - offset
    return (
        (length, prefix.partition(_DOUBLE_CRLF)[0])
        if decompressor.eof and prefix.startswith(b"WARC/")
        else None
    )


def _read_uncompressed_record(
    stream: BinaryIO, offset: int
) -> tuple[int, bytes] | None:
    """Return the length and header of the record at ``offset``, or None if its header or Content-Length is invalid."""
    stream.seek(offset)
    header, separator, _ = stream.read(4 * _CHUNK_BYTES).partition(_DOUBLE_CRLF)
    if not header.startswith(b"WARC/") or not (
        length_match := _CONTENT_LENGTH_PATTERN.search(header + separator)
    ):
        return None
    length = len(header) + int(length_match[1]) + 2 * len(_DOUBLE_CRLF)
    stream.seek(offset + length - len(_DOUBLE_CRLF))
    return (length, header) if stream.read(len(_DOUBLE_CRLF)) == _DOUBLE_CRLF else None


def _to_record_batches(
    rows: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    return (
        pa.record_batch(list(map(list, zip(*batch))), schema=schema)
        for batch in batched(rows, 4096)
    )
