"""Executor-side file operations: size probes, downloads and integrity checks.

Python tasks cannot use the JVM's file systems, so storage is accessed through Arrow's.
"""

import csv
import io
import re
import shutil
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from http import HTTPStatus
from http.client import HTTPException
from typing import BinaryIO
from urllib import parse, request
from urllib.error import HTTPError

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, HadoopFileSystem, LocalFileSystem

from ridetally.sources.trips import PARQUET_SUFFIX
from ridetally.sources.zones import REQUIRED_HEADER

CHUNK_BYTES = 4 * 1024 * 1024
TIMEOUT_SECONDS = 60
RETRY_PAUSES_SECONDS = (1, 5)


class CorruptFileError(OSError):
    """Raised when a file is truncated or its format does not match its name."""


TRANSFER_ERRORS = (OSError, HTTPException)


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a local path or Hadoop-style URI."""
    if not parse.urlsplit(uri).scheme:
        return LocalFileSystem(), uri
    return FileSystem.from_uri(parse.quote(re.sub("^s3a:", "s3:", uri), safe=":/@%"))


def probe(url: str) -> tuple[bool, int | None]:
    """Return whether ``url`` may exist and its size, if reported, without reading its content."""
    try:
        with _open_source(url, "HEAD") as (_, size_bytes):
            return True, size_bytes
    except TRANSFER_ERRORS as error:
        return not _is_not_found_error(error), None


def get_file_stats(uri: str) -> tuple[int, int]:
    """Return a stored file's data row count and byte size, or raise ``CorruptFileError``."""
    fs, path = resolve_filesystem(uri)
    return _count_rows(fs, path, path), fs.get_file_info(path).size


def download(url: str, target_uri: str) -> tuple[int, int]:
    """Download ``url``, retrying transient errors, and return its data row count and byte size."""
    for retry_delay in RETRY_PAUSES_SECONDS:
        try:
            return _download_once(url, target_uri)
        except TRANSFER_ERRORS as error:
            if _is_not_found_error(error) or isinstance(error, CorruptFileError):
                raise
            time.sleep(retry_delay)
    return _download_once(url, target_uri)


def read_footer(fs: FileSystem, path: str) -> pq.FileMetaData:
    try:
        return pq.read_metadata(path, filesystem=fs)
    except pa.ArrowInvalid as error:
        raise CorruptFileError(f"not a whole Parquet file: {error}") from error


def _download_once(url: str, target_uri: str) -> tuple[int, int]:
    """Download to a temporary file, validate it, then commit it to ``target_uri``.

    The temporary file is hidden and unique to the attempt, so readers ignore it and two attempts
    of the same task cannot write to the same file.
    """
    fs, path = resolve_filesystem(target_uri)
    parent_dir, _, filename = path.rpartition("/")
    temp_path = f"{parent_dir}/.{filename}.{uuid.uuid4().hex}.part"
    try:
        with _open_source(url, "GET") as (source, expected_bytes):
            with fs.open_output_stream(temp_path, compression=None) as sink:
                shutil.copyfileobj(source, sink, CHUNK_BYTES)
                size_bytes = sink.tell()
        if expected_bytes not in (None, size_bytes):
            raise ConnectionError(f"received {size_bytes} of {expected_bytes} bytes")
        row_count = _count_rows(fs, temp_path, filename)
        _commit_file(fs, temp_path, path)
        return row_count, size_bytes
    finally:
        with suppress(OSError):
            fs.delete_file(temp_path)


def _commit_file(fs: FileSystem, temp_path: str, path: str) -> None:
    if isinstance(fs, HadoopFileSystem) and fs.get_file_info(path).is_file:
        # HDFS cannot rename over an existing file. A non-atomic copy is acceptable because the
        # target is already corrupt.
        fs.copy_file(temp_path, path)
    else:
        fs.move(temp_path, path)


@contextmanager
def _open_source(url: str, method: str) -> Iterator[tuple[BinaryIO, int | None]]:
    """Open ``url`` and yield the stream and its content length, if known."""
    if parse.urlsplit(url).scheme in ("http", "https"):
        http_request = request.Request(url, method=method)
        with request.urlopen(http_request, timeout=TIMEOUT_SECONDS) as response:
            if response.status != HTTPStatus.OK:
                raise ConnectionError(f"HTTP status {response.status}")
            content_length = response.headers.get("Content-Length", "")
            yield response, int(content_length) if content_length.isdigit() else None
    else:
        fs, path = resolve_filesystem(url)
        with fs.open_input_file(path) as stream:
            yield stream, stream.size()


def _is_not_found_error(error: Exception) -> bool:
    if isinstance(error, HTTPError):
        return error.code in (HTTPStatus.NOT_FOUND, HTTPStatus.GONE)
    return isinstance(error, FileNotFoundError)


def _count_rows(fs: FileSystem, path: str, final_name: str) -> int:
    if final_name.endswith(PARQUET_SUFFIX):
        return read_footer(fs, path).num_rows
    stream = fs.open_input_stream(path, compression=None)
    with io.TextIOWrapper(
        stream, encoding="utf-8-sig", errors="replace", newline=""
    ) as text:
        records = filter(None, csv.reader(text))
        try:
            if not set(next(records, ())).issuperset(REQUIRED_HEADER):
                raise CorruptFileError("does not begin with the lookup's header")
            return sum(1 for _ in records)
        except csv.Error as error:
            raise CorruptFileError(f"not a CSV file: {error}") from error
