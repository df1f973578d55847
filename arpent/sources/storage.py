"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import copy
import uuid
from collections.abc import Sequence
from contextlib import closing

from pyspark.sql import SparkSession

_COPY_BUFFER_BYTES = 1 << 20


class Location:
    """A file or directory path, with an interface modelled on `pathlib.Path`."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._hadoop = spark._jvm.org.apache.hadoop
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = self._hadoop.fs.Path(str(path))
        self._fs = self._path.getFileSystem(self._conf)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> "Location":
        return self._at(self._hadoop.fs.Path(self._path, name))

    @property
    def name(self) -> str:
        """The last component of the path."""
        return self._path.getName()

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        return self._fs.makeQualified(self._path).toString()

    @property
    def parent(self) -> "Location":
        """The parent directory."""
        return self._at(self._fs.makeQualified(self._path).getParent())

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether the path is a directory. The path must exist."""
        return self._fs.getFileStatus(self._path).isDirectory()

    def glob(self, pattern: str) -> list["Location"]:
        """List the paths under this directory that match a glob pattern."""
        matches = self._fs.globStatus((self / pattern)._path) or []
        return [self._at(status.getPath()) for status in matches]

    def mkdir(self) -> None:
        """Create this directory and any missing parents."""
        self._fs.mkdirs(self._path)

    def first_line(self) -> str:
        """Read the first line of a UTF-8 file, stripping the byte order mark and line ending."""
        java_io = self._spark._jvm.java.io
        stream = java_io.InputStreamReader(self._fs.open(self._path), "UTF-8")
        with closing(java_io.BufferedReader(stream)) as reader:
            return (reader.readLine() or "").removeprefix("\N{BYTE ORDER MARK}")

    def write_text(self, text: str) -> None:
        """Write a small UTF-8 file atomically, so readers never see partial content."""
        temp_file = self.parent / f"_draft-{uuid.uuid4().hex}"
        with closing(self._fs.create(temp_file._path)) as stream:
            stream.write(bytearray(text.encode()))
        temp_file.move_to(self)

    def write_parts(self, parts: Sequence["Location"]) -> None:
        """Create this file by concatenating `parts` in order. The part files may be consumed.

        File systems with native concat support, such as HDFS, copy no data. On others, the bytes
        are streamed through a fixed-size buffer.
        """
        parts = [
            part for part in parts if self._fs.getFileStatus(part._path).getLen() > 0
        ]
        if parts and self._fs.hasPathCapability(
            self._path, "fs.capability.paths.concat"
        ):
            self._join_blocks(parts)
            return
        with closing(self._fs.create(self._path)) as output:
            for part in parts:
                with closing(self._fs.open(part._path)) as source:
                    self._hadoop.io.IOUtils.copyBytes(
                        source, output, _COPY_BUFFER_BYTES
                    )

    def move_to(self, target: "Location") -> None:
        """Rename this path to `target`, creating its parent and overwriting any existing file."""
        target.parent.mkdir()
        rename = getattr(self._hadoop.fs, "Options$Rename")
        context = self._hadoop.fs.FileContext.getFileContext(
            self._fs.getUri(), self._conf
        )
        context.rename(
            self._path, target._path, self._array(rename, [rename.OVERWRITE])
        )

    def _join_blocks(self, parts: Sequence["Location"]) -> None:
        siblings = [self.parent / f"{self.name}.{index}" for index in range(len(parts))]
        for part, sibling in zip(parts, siblings):
            part.move_to(sibling)
        self._fs.create(self._path).close()
        paths = [sibling._path for sibling in siblings]
        self._fs.concat(self._path, self._array(self._hadoop.fs.Path, paths))

    def _at(self, path) -> "Location":
        location = copy.copy(self)
        location._path = path
        return location

    def _array(self, java_class, items: Sequence):
        array = self._spark.sparkContext._gateway.new_array(java_class, len(items))
        for index, item in enumerate(items):
            array[index] = item
        return array


class ManagedFolder:
    """A working directory created by this run, and therefore the only kind that it may delete.

    When used as a context manager, it is deleted on exit. Unless `durable` is set, it is also
    deleted when Spark shuts down.
    """

    def __init__(self, parent: Location, prefix: str, durable: bool = False):
        self.location = parent / f"{prefix}-{uuid.uuid4().hex}"
        self.location.mkdir()
        if not durable:
            self.location._fs.deleteOnExit(self.location._path)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self.location._fs.delete(self.location._path, True)
        self.location._fs.cancelDeleteOnExit(self.location._path)

    def __enter__(self) -> Location:
        return self.location

    def __exit__(self, *exc_info) -> None:
        self.remove()
