"""Basic file operations on any file system that Spark can read.

This is the only module that calls Hadoop's ``FileSystem`` API directly.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from contextlib import closing
from typing import Self

from pyspark.sql import SparkSession

from mailsift.errors import OutputExistsError

# Spark's readers skip files whose names start with these prefixes.
HIDDEN_PREFIXES = (".", "_")

# Spark reader and writer options that disable checksums. On a mounted file system, Hadoop would
# otherwise write a sidecar checksum for each file, and the pair could not be replaced atomically.
NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def generate_unique_name(prefix: str) -> str:
    """Return a unique file name made of ``prefix`` and a random UUID."""
    return f"{prefix}-{uuid.uuid4().hex}"


def is_unique_name(name: str) -> bool:
    """Return whether ``name`` matches the format produced by ``generate_unique_name``."""
    return bool(re.fullmatch(".+-[0-9a-f]{32}", name))


class Location:
    """A file or folder, identified by a path or URI."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        hadoop_path = self._java("org.apache.hadoop.fs.Path")(str(path))
        fs = hadoop_path.getFileSystem(self._conf)
        # Local checksum files would make a model unreadable once it is edited by hand.
        self._system = fs.getRawFileSystem() if fs.getScheme() == "file" else fs
        self._path = fs.makeQualified(hadoop_path)
        self.path: str = self._path.toString()

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    @property
    def name(self) -> str:
        """The final path component."""
        return self._path.getName()

    @property
    def parent(self) -> Location:
        """The parent folder."""
        return Location(self.spark, self._path.getParent().toString())

    @property
    def pattern(self) -> str:
        """The path with glob characters escaped, so that Spark's readers do not expand them."""
        return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path)

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether this path is a folder."""
        return self._system.isDirectory(self._path)

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        return self._system.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._system.getContentSummary(self._path).getLength()

    def names(self, hidden: bool = False) -> list[str]:
        """Return this folder's sorted entry names, including hidden ones if ``hidden`` is set."""
        entry_names = (
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )
        return sorted(
            name
            for name in entry_names
            if hidden or not name.startswith(HIDDEN_PREFIXES)
        )

    def make_folder(self) -> None:
        """Create this folder and its parents."""
        self._system.mkdirs(self._path)

    def first_lines(self, count: int) -> list[str]:
        """Read up to ``count`` lines from the start of this UTF-8 file."""
        decoder = self._java("java.io.InputStreamReader")(
            self._system.open(self._path), "UTF-8"
        )
        with closing(self._java("java.io.BufferedReader")(decoder)) as reader:
            return [
                line for _ in range(count) if (line := reader.readLine()) is not None
            ]

    def read_text(self) -> str:
        """Read this entire UTF-8 file into memory. Intended for small files."""
        with closing(self._system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create(self, content: str | bytes) -> None:
        """Atomically create this file with ``content``. The file must not already exist."""
        temp_file = self.parent / generate_unique_name(".draft")
        with closing(self._system.create(temp_file._path, False)) as stream:
            stream.write(content.encode() if isinstance(content, str) else content)
        temp_file.move_to(self)

    def move_to(self, target: Location) -> None:
        """Move this file or folder to ``target``, which must not already exist."""
        if target.exists():
            raise OutputExistsError(f"{target} already exists")
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def supersede(self, target: Location) -> None:
        """Atomically move this file to ``target``, overwriting any existing file."""
        if not target.exists():
            self.move_to(target)
            return
        rename_enum = self._java("org.apache.hadoop.fs.Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context_class = self._java("org.apache.hadoop.fs.FileContext")
        context_class.getFileContext(self._path.toUri(), self._conf).rename(
            self._path, target._path, options
        )

    def can_concat(self) -> bool:
        """Return whether the file system has native concat, as HDFS does by relinking blocks."""
        has_concat = self._system.hasPathCapability(
            self._path, "fs.capability.paths.concat"
        )
        # The local file system reports the capability, but copies the bytes through this process.
        return has_concat and not self.path.startswith("file:")

    def concat(self, part_files: Sequence[Location]) -> None:
        """Create this file by natively concatenating non-empty files from the same folder."""
        path_class = self._java("org.apache.hadoop.fs.Path")
        paths = self.spark.sparkContext._gateway.new_array(path_class, len(part_files))
        for index, part_file in enumerate(part_files):
            paths[index] = part_file._path
        self._system.create(self._path, False).close()
        self._system.concat(self._path, paths)

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)


class ManagedFolder(Location):
    """A uniquely named temporary folder under ``parent``. The library deletes no other folders."""

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent.spark, f"{parent}/{generate_unique_name(prefix)}")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._system.delete(self._path, True)
