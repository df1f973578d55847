"""Files of concatenated gzip members, as tasks write them and read ranges of them.

Tasks reach the shared store through Arrow's file systems: local or mounted, HDFS, S3 and GCS.
"""

import gzip
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs

_READ_CHUNK_BYTES = 1 << 16
_GZIP_WINDOW_BITS = 31


def generate_unique_filename(suffix: str) -> str:
    """A file name that no other attempt of any task uses."""
    return uuid.uuid4().hex + suffix


def create(folder: str, name: str) -> pa.NativeFile:
    """Open a new file for writing."""
    store, path = _resolve_filesystem(folder)
    store.create_dir(path)
    return store.open_output_stream(f"{path}/{name}", compression=None)


def append_member(output: pa.NativeFile, content: bytes) -> tuple[int, int]:
    """Write `content` as a gzip member of its own, and return that member's offset and length."""
    offset = output.tell()
    return offset, output.write(gzip.compress(content, compresslevel=6, mtime=0))


def read_range(folder: str, name: str, offset: int, length: int) -> bytes:
    """The stored bytes of one range of a file."""
    store, path = _resolve_filesystem(folder)
    with store.open_input_file(f"{path}/{name}") as source:
        return source.read_at(length, offset)


def read_members(folder: str, name: str) -> Iterator[tuple[int, int, bytes]]:
    """The offset, stored length and content of each member of a file, one member at a time."""
    store, path = _resolve_filesystem(folder)
    with store.open_input_stream(f"{path}/{name}", compression=None) as source:
        offset, pending = 0, b""
        while pending or (pending := source.read(_READ_CHUNK_BYTES)):
            inflater, parts, n_read = zlib.decompressobj(_GZIP_WINDOW_BITS), [], 0
            while not inflater.eof:
                if not (pending := pending or source.read(_READ_CHUNK_BYTES)):
                    raise EOFError(
                        f"{name} ends inside the gzip member at offset {offset}"
                    )
                parts.append(inflater.decompress(pending))
                n_read, pending = n_read + len(pending), inflater.unused_data
            length = n_read - len(pending)
            yield offset, length, b"".join(parts)
            offset += length


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Arrow's name for the folder with this Hadoop URI."""
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", folder)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", folder))
