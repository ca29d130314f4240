"""Executor-side file operations that Spark has no operator for: reading a header line and copying a byte range.

Tasks open files through Arrow, which supports local paths, HDFS, S3, GCS and Azure and reads credentials from the
executor's environment. This module is pickled by value, so executors do not need the package installed.
"""

import io
import sys
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as arrow_fs
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CHUNK_BYTES = 4 << 20
_SKIPPED_BY_CSV_READER = "".join(map(chr, range(ord(" ") + 1)))


def read_header_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read each ``path`` up to its first non-blank line and yield that ``line``, or the ``error`` if reading fails."""
    schema = pa.schema(dict.fromkeys(("path", "line", "error"), pa.string()))
    for batch in batches:
        yield pa.RecordBatch.from_pylist(
            [_try_read_header(path) for path in batch["path"].to_pylist()], schema
        )


def copy_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Copy lines starting in byte range ``[start, end)`` from each ``source`` to ``target`` and yield target sizes."""
    for batch in batches:
        sizes = [
            _copy_range(row["source"], row["start"], row["end"], row["target"])
            for row in batch.to_pylist()
        ]
        yield pa.record_batch(
            {
                "table_name": batch["table_name"],
                "size_bytes": pa.array(sizes, pa.int64()),
            }
        )


def _resolve_filesystem(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), path
    return arrow_fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, safe='/:@')}"
    )


def _try_read_header(uri: str) -> dict[str, str | None]:
    try:
        return {"path": uri, "line": _read_header_line(uri)}
    except OSError as error:
        return {"path": uri, "error": repr(error)}


def _read_header_line(uri: str) -> str | None:
    file_system, path = _resolve_filesystem(uri)
    with io.TextIOWrapper(
        file_system.open_input_stream(path), encoding="utf-8-sig", errors="replace"
    ) as lines:
        return next(
            (line.rstrip("\n") for line in lines if line.strip(_SKIPPED_BY_CSV_READER)),
            None,
        )


def _copy_range(source: str, start: int, end: int, target: str) -> int:
    source_fs, source_path = _resolve_filesystem(source)
    target_fs, target_path = _resolve_filesystem(target)
    folder = target_path.rpartition("/")[0]
    target_fs.create_dir(folder)
    # A task may fail or run twice, so write to a temporary file and rename it once complete.
    temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
    with source_fs.open_input_file(source_path) as reader, target_fs.open_output_stream(
        temp_path
    ) as writer:
        aligned_start = _find_next_line_start(reader, start)
        aligned_end = _find_next_line_start(reader, end)
        for offset in range(aligned_start, aligned_end, _CHUNK_BYTES):
            writer.write(
                reader.read_at(min(_CHUNK_BYTES, aligned_end - offset), offset)
            )
    target_fs.move(temp_path, target_path)
    return target_fs.get_file_info(target_path).size


def _find_next_line_start(reader: pa.NativeFile, offset: int) -> int:
    if offset == 0:
        return 0
    for chunk_start in range(offset - 1, reader.size(), _CHUNK_BYTES):
        newline_index = reader.read_at(_CHUNK_BYTES, chunk_start).find(b"\n")
        if newline_index >= 0:
            return chunk_start + newline_index + 1
    return reader.size()
