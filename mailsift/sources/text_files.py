"""Plain text files with fixed names, for consumers that cannot read Spark part files."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.errors import OutputExistsError
from mailsift.shipping import ship_package
from mailsift.sources.files import Location, ManagedFolder
from mailsift.sources.scratch import stage
from mailsift.sources.stripes import join_in_stripes
from mailsift.sources.tables import create_small_df
from mailsift.sources.task_files import resolve_file_system, is_mounted, write_file
from mailsift.sources.text_parts import stage_parts, encode_names


def write_text_files(
    lines: DataFrame, folder: Location, heads: Mapping[str, str]
) -> None:
    """Write (name, line) rows to a few large files, each starting with its header from ``heads``.

    Executors write part files, which are concatenated natively on HDFS and by parallel tasks on a
    mounted file system. Elsewhere a single task writes each file, so prefer ``write_text_parts``
    unless a single file is required. Each existing file is replaced atomically, and only after
    all the new files are complete.
    """
    names = list(heads)
    if conflicts := [name for name in names if (folder / name).is_folder()]:
        raise OutputExistsError(
            f"{folder / conflicts[0]} is a folder, so no file can be written there"
        )
    with ManagedFolder(folder, ".export") as work:
        write = (
            _write_and_concat_parts
            if folder.can_concat() or is_mounted(folder.path)
            else _write_single_part_files
        )
        for name, staged_file in zip(
            names, write(encode_names(lines, names), work, list(heads.values()))
        ):
            staged_file.supersede(folder / name)


def write_many_text_files(lines: DataFrame, path: str) -> DataFrame:
    """Write (name, place, line) rows to any number of files, and return each ``file_path``.

    Lines within a file are sorted by ``place``. Each file is streamed out by a single task and
    atomically replaces any existing file.
    """
    folder = Location(lines.sparkSession, path)
    folder.make_folder()
    ship_package(lines.sparkSession)
    uri = folder.path

    def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
        for batch in batches:
            runs, start = pc.run_end_encode(batch["name"]), 0
            for name, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
                yield name, "\n".join(
                    [*batch["line"][start:end].to_pylist(), ""]
                ).encode()
                start = end

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = resolve_file_system(uri)
        for name, file_chunks in groupby(
            iter_chunks(batches), key=lambda chunk: chunk[0]
        ):
            write_file(
                system, f"{root}/{name}", (content for _, content in file_chunks)
            )
            yield pa.record_batch({"file_path": [name]})

    partitioned_df = lines.toDF("name", "place", "line").repartition("name")
    paths_df = partitioned_df.sortWithinPartitions("name", "place").mapInArrow(
        write_partition, "file_path string"
    )
    return stage(paths_df, "written-files")


def _write_and_concat_parts(
    lines: DataFrame, work: Location, heads: list[str]
) -> list[Location]:
    files = []
    concat = Location.concat if work.can_concat() else join_in_stripes
    for index, (header, parts) in enumerate(
        zip(heads, stage_parts(lines, work, len(heads)))
    ):
        parts_dir = parts[0].parent if parts else work / str(index)
        (parts_dir / "head").create(header)
        if parts:
            concat(
                parts_dir / "whole", [parts_dir / "head", *parts] if header else parts
            )
        files.append(parts_dir / ("whole" if parts else "head"))
    return files


def _write_single_part_files(
    lines: DataFrame, work: Location, heads: list[str]
) -> list[Location]:
    header_rows = [
        (index, header.removesuffix("\n"), 0)
        for index, header in enumerate(heads)
        if header
    ]
    sorted_df = (
        create_small_df(work.spark, header_rows, "number int, line string, place int")
        .union(lines.withColumn("place", F.lit(1)))
        .repartitionById(len(heads), "number")
        .sortWithinPartitions("number", "place")
    )
    staged_parts = stage_parts(sorted_df.drop("place"), work, len(heads))
    for index, parts in enumerate(staged_parts):
        if not parts:
            parts.append(work / str(index))
            parts[0].create("")
    return [file for (file,) in staged_parts]
