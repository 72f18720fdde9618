"""Utilities for listing and managing files on any file system that Spark supports."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from urllib.parse import quote

from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

# Maps Hadoop URI schemes to their Arrow equivalents where the names differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class Folder:
    """A folder accessed using the session's Hadoop configuration. ``path`` is fully qualified."""

    def __init__(self, spark: SparkSession, path: str):
        self._gateway = spark.sparkContext._gateway
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._fs.makeQualified(hadoop_path)
        self._made: set[str] = set()
        self.path: str = self._root.toString()

    def _child(self, name: str):
        return self._new_path(f"{self.path}/{name}")

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._fs.mkdirs(self._root)

    def has(self, name: str) -> bool:
        """Return whether the folder contains a file or subfolder with this name."""
        return self._fs.exists(self._child(name))

    def file_sizes(self) -> dict[str, int]:
        """Return file sizes in bytes by name (non-recursive), or an empty dict if the folder does not exist."""
        if not self._fs.exists(self._root):
            return {}
        return {
            status.getPath().getName(): status.getLen()
            for status in self._fs.listStatus(self._root)
            if status.isFile()
        }

    def subfolders(self) -> list[str]:
        """Return the names of immediate subfolders, or an empty list if the folder does not exist."""
        if not self._fs.exists(self._root):
            return []
        return [
            status.getPath().getName()
            for status in self._fs.listStatus(self._root)
            if status.isDirectory()
        ]

    def read(self, name: str) -> bytes:
        """Read a small file into memory."""
        with closing(self._fs.open(self._child(name))) as stream:
            return bytes(stream.readAllBytes())

    def write(self, name: str, content: bytes) -> None:
        """Create a small file, which must not exist yet."""
        with closing(self._fs.create(self._child(name), False)) as stream:
            stream.write(content)

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a subfolder."""
        return self._fs.getContentSummary(self._child(name)).getLength()

    def rename(self, source: str, target: str) -> None:
        """Rename a file or subfolder. The target must not exist."""
        self.move(source, self, target)

    def move(self, source: str, folder: Folder, target: str) -> None:
        """Move a file or subfolder into an existing folder on the same file system. The target must not exist."""
        if folder.has(target) or not self._fs.rename(
            self._child(source), folder._child(target)
        ):
            raise FileExistsError(f"{folder.path}/{target}")

    def can_concatenate(self) -> bool:
        """Return whether the file system concatenates files natively, as HDFS does without copying data."""
        return self._fs.hasPathCapability(self._root, "fs.capability.paths.concat")

    def concatenate(self, names: Sequence[str], target: str) -> None:
        """Concatenate files in this folder into a new file. The source files must be non-empty."""
        paths = self._gateway.new_array(self._new_path, len(names))
        for index, name in enumerate(names):
            paths[index] = self._child(name)
        self.write(target, b"")
        if names:
            self._fs.concat(self._child(target), paths)

    @contextmanager
    def temporary_subfolder(self) -> Iterator[str]:
        """Create a uniquely named temporary subfolder, yield its path and delete it on exit."""
        subfolder = self._child(f"_temporary-{uuid.uuid4().hex}")
        self._fs.mkdirs(subfolder)
        try:
            yield subfolder.toString()
        finally:
            self._fs.delete(subfolder, True)

    @contextmanager
    def new_subfolder(self, name: str) -> Iterator[str]:
        """Yield a staging path and rename it to subfolder ``name`` on success, so partial output is never visible."""
        with self.temporary_subfolder() as temp_dir:
            yield f"{temp_dir}/draft"
            self.rename(f"{temp_dir.rpartition('/')[2]}/draft", name)
        self._made.add(name)

    def withdraw(self, name: str) -> None:
        """Delete a subfolder only if this instance created it with ``new_subfolder``."""
        if name in self._made:
            self._made.remove(name)
            self._fs.delete(self._child(name), True)


def validate_file_name(name: str | None) -> str:
    """Validate an untrusted file name to prevent path traversal, and return it."""
    if name in (None, "", ".", "..") or "/" in name:
        raise ValueError(f"{name!r} is not a plain file name.")
    return name


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def arrow_location(path: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a qualified path to an Arrow file system and path for Python workers, which cannot call Hadoop."""
    if not (
        uri_match := re.fullmatch(r"([\w+.-]+):(?://([^/]*))?(/.*)", path, re.DOTALL)
    ):
        raise ValueError(f"{path} does not say which file system it is on.")
    scheme, authority, uri_path = uri_match.groups("")
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), uri_path
    return arrow_fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}{quote(uri_path)}"
    )
