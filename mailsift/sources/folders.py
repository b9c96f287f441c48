"""Read and write mail folders that store one message per file.

A message is a non-empty file directly inside the folder whose name does not start with "."
or "_". Unless charsets are given, it is decoded as UTF-8, with U+FFFD for each malformed sequence.
"""

from __future__ import annotations

import hashlib
import posixpath
from collections.abc import Iterator, Mapping
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.errors import InputError
from mailsift.session import parallelism
from mailsift.shipping import ship_package
from mailsift.sources.charsets import CharsetNames, Charsets
from mailsift.sources.files import Location
from mailsift.sources.listing import require_folder, list_messages
from mailsift.sources.task_files import (
    to_absolute_uri,
    resolve_file_system,
    is_mounted,
    read_file,
    write_file,
)

_FILES_PER_BATCH = 128
_TEXT_COLUMNS = ("raw", "charset", "digest")
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"

_READ_OPTIONS = {
    # Disable partition discovery, which would treat a subfolder like "year=2024" as a partition.
    "recursiveFileLookup": "true",
    "ignoreCorruptFiles": "false",
    "ignoreMissingFiles": "false",
}


def read_folders(
    spark: SparkSession, labels: Mapping[str, str | None], charsets: CharsetNames = None
) -> DataFrame:
    """Read the messages from each folder in ``labels`` as ``file_path, label, raw``.

    ``file_path`` is the folder's base name plus the file name, such as ``inbox/0001.eml``. Passing
    ``charsets`` adds the ``charset`` that decoded each message (see ``Charsets.decode``).

    Mounted folders are listed in parallel (see ``listing``). Others cannot be, and fall back to
    Spark's built-in reader, which supports any Hadoop file system but keeps all file names in one
    process.
    """
    decoder = Charsets.of(charsets)
    folders = {require_folder(spark, path): label for path, label in labels.items()}
    if all(is_mounted(folder.path) for folder in folders):
        mail_df = with_text(list_messages(spark, labels), decoder)
    else:
        mail_df = _read_folders_with_spark(spark, folders, decoder)
    return mail_df.select(
        "file_path", "label", "raw", *(["charset"] if charsets else [])
    )


def read_files(
    paths_df: DataFrame, base: str = ".", charsets: CharsetNames = None
) -> DataFrame:
    """Read the files listed in ``paths_df`` as ``file_path, raw``.

    Each ``file_path`` is a URI, an absolute path or a path relative to ``base``. Every listed file
    is read as a message, even if it is empty or hidden. Passing ``charsets`` adds ``charset``.
    """
    files = paths_df.selectExpr("file_path", "file_path AS path")
    mail_df = with_text(files, Charsets.of(charsets), base)
    return mail_df.select("file_path", "raw", *(["charset"] if charsets else []))


def with_text(files: DataFrame, charsets: Charsets, base: str = ".") -> DataFrame:
    """Replace ``path`` with the file's ``raw`` text, ``charset`` and a ``digest`` of its bytes.

    A missing or unreadable file fails the task with an error that includes its path.
    """
    spark = files.sparkSession
    ship_package(spark)
    root_uri = Location(spark, "/").path
    base_uri = Location(spark, base).path

    def read_message(path: str) -> tuple[str, str | None, str]:
        try:
            content = read_file(to_absolute_uri(path, root_uri, base_uri))
        except OSError as error:
            raise InputError(f"cannot read the message file {path}: {error}") from error
        return *charsets.decode(content), hashlib.sha256(content).hexdigest()

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _FILES_PER_BATCH):
                chunk = batch[start : start + _FILES_PER_BATCH]
                for name, values in zip(
                    _TEXT_COLUMNS, zip(*map(read_message, chunk["path"].to_pylist()))
                ):
                    chunk = chunk.append_column(name, pa.array(values, pa.string()))
                yield chunk.drop_columns("path")

    schema_df = files.drop("path").withColumns(dict.fromkeys(_TEXT_COLUMNS, F.lit("")))
    repartitioned_df = files.repartition(parallelism(spark), "path")
    return repartitioned_df.mapInArrow(read_batches, schema_df.schema.toNullable())


def unpack_files(archive_df: DataFrame, path: str) -> int:
    """Write each ``file_path, file_bytes`` row as a file under ``path`` and return the file count.

    Writes run on the executors. Each is atomic and idempotent, so task retries are safe.
    """
    ship_package(archive_df.sparkSession)
    root_uri = Location(archive_df.sparkSession, path).path

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = resolve_file_system(root_uri)
        for batch in batches:
            targets = [
                posixpath.normpath(f"{root}/{name}") for name in batch[0].to_pylist()
            ]
            if unsafe_paths := [
                target for target in targets if not target.startswith(f"{root}/")
            ]:
                raise ValueError(f"{unsafe_paths[0]} lies outside {root}")
            for parent in {posixpath.dirname(target) for target in targets}:
                fs.create_dir(parent)
            for target, content in zip(targets, batch[1].to_pylist()):
                write_file(fs, target, [content])
            yield pa.record_batch({"files": [batch.num_rows]})

    counts_df = archive_df.select("file_path", "file_bytes").mapInArrow(
        write_batches, "files bigint"
    )
    return counts_df.agg(F.sum("files")).first()[0] or 0


def _read_folders_with_spark(
    spark: SparkSession, labels: Mapping[Location, str | None], charsets: Charsets
) -> DataFrame:
    ship_package(spark)
    reader = (
        spark.read.format("binaryFile").schema(_FILE_SCHEMA).options(**_READ_OPTIONS)
    )
    file_name = F.substring_index("path", "/", -1)

    def read_folder(folder: Location) -> DataFrame:
        is_direct_child = F.col("path") == F.concat(F.lit(f"{folder}/"), file_name)
        files_df = reader.load(folder.pattern).filter(F.col("length") > 0)
        return files_df.filter(is_direct_child & ~file_name.rlike(r"\A[._]")).select(
            F.concat(F.lit(f"{folder.name}/"), file_name).alias("file_path"),
            F.lit(labels[folder]).cast("string").alias("label"),
            "content",
        )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            decoded = zip(*map(charsets.decode, batch["content"].to_pylist()))
            for column, values in zip(_TEXT_COLUMNS, decoded):
                batch = batch.append_column(column, pa.array(values, pa.string()))
            yield batch.drop_columns("content")

    # Coalesce because Spark packs only about 30 files into a partition, however small they are.
    files_df = reduce(DataFrame.union, map(read_folder, labels)).coalesce(
        parallelism(spark)
    )
    return files_df.mapInArrow(
        decode_batches, "file_path string, label string, raw string, charset string"
    )
