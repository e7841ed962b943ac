"""Executor-side streaming I/O for WARC files: normalise compressed archives and read records by offset."""

from __future__ import annotations

import gzip
import io
import json
import posixpath
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import chain, groupby
from typing import Any, BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

INDEX_SUFFIX = ".idx"
TRUNCATED_SUFFIX = ".cut"
RECORD_END = b"\r\n\r\n"

# Maps index column names to WARC header fields.
INDEXED_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "refers_to": "warc-refers-to",
}

_RECORD_START = b"WARC/"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_CHUNK_BYTES = 2**20


class TruncatedArchiveError(ValueError):
    """Raised when a file ends partway through a record or gzip stream, after ``whole_records`` complete records."""

    def __init__(self, source: str, whole_records: int) -> None:
        super().__init__(f"{source} is cut off after {whole_records} records.")
        self.whole_records = whole_records


def normalise_file(source: str, target: str, level: int, salvage: bool = False) -> int:
    """Recompress ``source`` to ``target`` with one gzip member per record, index it, and return the record count.

    With ``salvage``, the complete records of a truncated file are kept and a truncation marker is written. A partial
    member cannot be rolled back from the output stream, so truncated files are decompressed twice instead of once.
    """
    try:
        return _rewrite_archive(source, target, level)
    except TruncatedArchiveError as exc:
        if not salvage:
            raise
        with _atomic_write(target + TRUNCATED_SUFFIX) as marker:
            marker.write(
                json.dumps(
                    {
                        "file": posixpath.basename(target),
                        "whole_records": exc.whole_records,
                    }
                ).encode()
            )
        return _rewrite_archive(source, target, level, exc.whole_records)


def is_normalised(target: str) -> bool:
    """Check whether an archive is fully written. The index is committed last, so its presence marks completion."""
    filesystem, path = _resolved(target + INDEX_SUFFIX)
    return filesystem.get_file_info(path).is_file


def read_members(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    """Read records by ``file``, ``offset`` and ``length``, yielding ``headers`` and ``block`` in bounded batches."""
    schema = pa.schema(
        {"headers": pa.map_(pa.string(), pa.string()), "block": pa.binary()}
    )
    records, batch_bytes = [], 0
    entries = (entry for batch in batches for entry in batch.to_pylist())
    for filename, file_entries in groupby(entries, lambda entry: entry["file"]):
        filesystem, path = _resolved(f"{folder}/{filename}")
        with filesystem.open_input_file(path) as archive:
            for member in file_entries:
                record = io.BytesIO(
                    zlib.decompress(
                        archive.read_at(member["length"], member["offset"]), _GZIP_WBITS
                    )
                )
                fields = parse_header_fields(_read_header(record))
                records.append(
                    {"headers": fields, "block": b"".join(_read_block(record, fields))}
                )
                if (batch_bytes := batch_bytes + record.tell()) >= 4 * _CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(records, schema)
                    records, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, schema)


def parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse header fields into a dict keyed by lowercase name, unfolding lines and keeping the last duplicate."""
    lines = (
        header.decode(errors="replace")
        .replace("\r\n", "\n")
        .replace("\n ", " ")
        .replace("\n\t", " ")
        .split("\n")
    )
    parts = (line.partition(":") for line in lines[1:] if line)
    return {name.lower(): value.strip(" \t") for name, _, value in parts}


def _rewrite_archive(
    source: str, target: str, level: int, max_records: int | None = None
) -> int:
    filesystem, path = _resolved(source)
    count = 0
    with (
        filesystem.open_input_stream(
            path, compression=None, buffer_size=_CHUNK_BYTES
        ) as compressed,
        gzip.GzipFile(fileobj=compressed) as stream,
        _atomic_write(target + INDEX_SUFFIX) as index,
        _atomic_write(target) as archive,
    ):
        try:
            while count != max_records and (header := _read_header(stream)):
                fields, offset = parse_header_fields(header), archive.tell()
                compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
                for chunk in chain([header], _read_block(stream, fields), [RECORD_END]):
                    archive.write(compressor.compress(chunk))
                archive.write(compressor.flush())
                entry = {
                    column: fields.get(name) for column, name in INDEXED_FIELDS.items()
                }
                location = {
                    "file": posixpath.basename(target),
                    "offset": offset,
                    "length": archive.tell() - offset,
                }
                index.write(json.dumps(entry | location).encode() + b"\n")
                count += 1
        except EOFError as exc:
            raise TruncatedArchiveError(source, count) from exc
    return count


def _read_header(stream: BinaryIO) -> bytes:
    """Read the next record header, including its terminating blank line. Return empty bytes at EOF."""
    while (line := stream.readline(_CHUNK_BYTES)) in (b"\r\n", b"\n"):
        continue
    if not _RECORD_START.startswith(line[: len(_RECORD_START)]):
        raise ValueError(f"Expected a WARC record, found {line[:40]!r}.")
    lines = [line]
    while lines[0] and lines[-1] not in (b"\r\n", b"\n"):
        lines.append(stream.readline())
        if not lines[-1]:
            raise EOFError("The archive ends within a record's header.")
    return b"".join(lines)


def _read_block(stream: BinaryIO, fields: dict[str, str]) -> Iterator[bytes]:
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("A record has no valid Content-Length.")
    remaining_bytes = int(fields["content-length"])
    while remaining_bytes:
        if not (chunk := stream.read(min(remaining_bytes, _CHUNK_BYTES))):
            raise EOFError("The archive ends within a record's block.")
        remaining_bytes -= len(chunk)
        yield chunk


@contextmanager
def _atomic_write(uri: str) -> Iterator[Any]:
    """Yield a stream to a hidden temp file and rename it on success, so a failed task leaves no partial output."""
    filesystem, path = _resolved(uri)
    temp_path = posixpath.join(posixpath.dirname(path), f"_draft-{uuid.uuid4().hex}")
    stream = filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_CHUNK_BYTES
    )
    try:
        with stream:
            yield stream
    except Exception:
        filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, path)


def _resolved(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI to a filesystem and path. Hadoop paths are unescaped, but Arrow expects percent-encoding."""
    return fs.FileSystem.from_uri(quote(uri, safe=":/@"))
