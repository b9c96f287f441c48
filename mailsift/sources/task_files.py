"""Read and write individual files inside Python tasks, using PyArrow file systems."""

from __future__ import annotations

import posixpath
import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import lru_cache

from pyarrow import NativeFile
from pyarrow.fs import FileSystem

from mailsift.sources.files import generate_unique_name

_URI = re.compile(r"(?s)([a-z][a-z0-9+.-]*):(//[^/]*)?(/.*)")


def to_absolute_uri(path: str, root: str, base: str) -> str:
    """Resolve ``path`` to a URI, against ``root`` if it is absolute or ``base`` if relative."""
    if _URI.fullmatch(path):
        return path
    return (
        root.removesuffix("/") + path
        if path.startswith("/")
        else posixpath.join(base, path)
    )


def is_mounted(uri: str) -> bool:
    """Return whether a URI refers to a locally mounted file system."""
    return uri.startswith("file:")


def resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Return the file system and path for a local path or an unescaped Hadoop-style URI."""
    match = _URI.fullmatch(uri) or _URI.fullmatch(f"file:{posixpath.abspath(uri)}")
    system, root = _connect_file_system(match[1], match[2] or "//")
    return system, root.rstrip("/") + match[3]


def read_file(uri: str) -> bytes:
    """Read a file's raw bytes, without inferring compression from its extension."""
    system, path = resolve_file_system(uri)
    with system.open_input_file(path) as file:
        return file.read()


@contextmanager
def replacing(system: FileSystem, path: str) -> Iterator[NativeFile]:
    """Yield a stream to a temporary file that is moved to ``path`` if the block succeeds."""
    temp_path = posixpath.join(posixpath.dirname(path), generate_unique_name(".draft"))
    with system.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    system.move(temp_path, path)


def write_file(
    system: FileSystem, path: str, chunks: Iterable[bytes | memoryview]
) -> None:
    """Write a file atomically, replacing any existing one."""
    with replacing(system, path) as stream:
        for chunk in chunks:
            stream.write(chunk)


@lru_cache(maxsize=16)
def _connect_file_system(scheme: str, authority: str) -> tuple[FileSystem, str]:
    # PyArrow uses the same URI schemes as Hadoop, except for s3a.
    return FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{authority}/")
