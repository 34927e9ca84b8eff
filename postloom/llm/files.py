"""Open files on shared storage from inside tasks, for formats that Spark has no reader or writer for."""

import re

import pyarrow as pa
from pyarrow import fs


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a local path or Hadoop-style URI to an Arrow filesystem and path."""
    path = re.sub(r"^file:/+", "/", uri)
    if "://" not in path:
        return fs.LocalFileSystem(use_mmap=True), path
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def create(uri: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_output_stream(path, compression=None, buffer_size=1 << 20)


def open_seekable(uri: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)
