"""List mail folders on the executors, so that file names never reach the driver.

File names are hashed into *buckets*, and each task is assigned a subset of the buckets. A task
streams all names in the folder, which is cheap, but makes the expensive ``stat`` call only for its
own files. On a mounted file system, no process holds the full listing in memory. PyArrow cannot
stream listings from other file systems, so there each folder is listed by a single task.
"""

from __future__ import annotations

import hashlib
import os
import zlib
from collections.abc import Callable, Iterator, Mapping
from contextlib import suppress
from functools import partial
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from mailsift.errors import InputError
from mailsift.session import parallelism
from mailsift.shipping import ship_package
from mailsift.sources.files import HIDDEN_PREFIXES, Location
from mailsift.sources.task_files import resolve_file_system, is_mounted

BUCKETS = 1 << 16

# Every task scans all file names, so more tasks would only add load on the file server.
_MAX_TASKS = 64
_NAMES_PER_BATCH = 10_000
_LISTING_SCHEMA = pa.schema(
    dict.fromkeys(("path", "file_path", "label"), pa.string())
    | dict.fromkeys(("bucket", "mark", "size", "stamp"), pa.int64())
)

# A file name and a callable that returns the file's ``(size, stamp)``.
_FileEntry = tuple[str, Callable[[], tuple[int, int]]]


def require_folder(spark: SparkSession, path: str) -> Location:
    """Return the mail folder at ``path``, raising ``InputError`` if it is missing or is a file."""
    folder = Location(spark, path)
    if not folder.is_folder():
        reason = "is a file" if folder.exists() else "does not exist"
        raise InputError(f"the mail folder {path} {reason}")
    return folder


def list_messages(
    spark: SparkSession,
    labels: Mapping[str, str | None],
    bucket_checksums: Mapping[int, int] | None = None,
) -> DataFrame:
    """Return one row per message file in the folders in ``labels``, without opening any file.

    ``path`` is the file's URI, and ``file_path`` is the folder's base name plus the file name.
    ``bucket`` and ``mark`` (the fingerprint) are hashes of the file name. ``size`` or ``stamp``
    changes whenever the content does. A bucket is skipped if the XOR of its fingerprints still
    matches its entry in ``bucket_checksums``.
    """
    ship_package(spark)
    validated_folders = [
        (require_folder(spark, path), label) for path, label in labels.items()
    ]
    folders = [(folder.path, folder.name, label) for folder, label in validated_folders]
    num_tasks = min(parallelism(spark), _MAX_TASKS)

    def iter_file_rows(task: int) -> Iterator[tuple]:
        for index, (uri, folder_name, label) in enumerate(folders):
            if is_mounted(uri):
                iter_entries = partial(
                    _list_mounted_entries, resolve_file_system(uri)[1], task, num_tasks
                )
            else:
                iter_entries = partial(
                    iter, _list_remote_entries(uri) if index % num_tasks == task else []
                )
            unchanged_buckets = (
                _find_unchanged_buckets(iter_entries(), bucket_checksums)
                if bucket_checksums
                else ()
            )
            for name, get_metadata in iter_entries():
                # Skip files that are removed while the listing is in progress.
                with suppress(FileNotFoundError):
                    if (
                        _hash_to_bucket(name) not in unchanged_buckets
                        and (size_and_stamp := get_metadata())[0]
                    ):
                        paths = f"{uri}/{name}", f"{folder_name}/{name}"
                        yield *paths, label, _hash_to_bucket(
                            name
                        ), _compute_fingerprint(name), *size_and_stamp

    def list_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for task in (task for batch in batches for task in batch["id"].to_pylist()):
            for rows in batched(iter_file_rows(task), _NAMES_PER_BATCH):
                yield pa.record_batch(list(zip(*rows)), _LISTING_SCHEMA)

    return spark.range(num_tasks, numPartitions=num_tasks).mapInArrow(
        list_partition, from_arrow_schema(_LISTING_SCHEMA)
    )


def _list_mounted_entries(folder: str, task: int, tasks: int) -> Iterator[_FileEntry]:
    def get_metadata(entry: os.DirEntry) -> tuple[int, int]:
        # Include ctime because copy tools can preserve mtime but not ctime.
        file_stat = entry.stat()
        return file_stat.st_size, file_stat.st_mtime_ns + file_stat.st_ctime_ns

    with os.scandir(folder) as entries:
        for entry in entries:
            is_assigned = _hash_to_bucket(entry.name) % tasks == task
            if (
                is_assigned
                and not entry.name.startswith(HIDDEN_PREFIXES)
                and entry.is_file()
            ):
                yield entry.name, partial(get_metadata, entry)


def _list_remote_entries(uri: str) -> list[_FileEntry]:
    def get_metadata(file_info: FileInfo) -> tuple[int, int]:
        return file_info.size, file_info.mtime_ns

    fs, path = resolve_file_system(uri)
    return [
        (file_info.base_name, partial(get_metadata, file_info))
        for file_info in fs.get_file_info(FileSelector(path))
        if file_info.is_file and not file_info.base_name.startswith(HIDDEN_PREFIXES)
    ]


def _find_unchanged_buckets(
    entries: Iterator[_FileEntry], bucket_checksums: Mapping[int, int]
) -> set[int]:
    checksum_diffs = dict(bucket_checksums)
    for name, _ in entries:
        if (bucket := _hash_to_bucket(name)) in checksum_diffs:
            checksum_diffs[bucket] ^= _compute_fingerprint(name)
    return {bucket for bucket, diff in checksum_diffs.items() if not diff}


def _hash_to_bucket(name: str) -> int:
    return zlib.crc32(os.fsencode(name)) % BUCKETS


def _compute_fingerprint(name: str) -> int:
    return int.from_bytes(
        hashlib.blake2b(os.fsencode(name), digest_size=8).digest(), signed=True
    )
