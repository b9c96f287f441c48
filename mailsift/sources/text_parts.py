"""Text outputs of any size at a fixed path, with a folder of numbered part files per name.

::

    subjects/
      ham/part-00000.txt
      ham/part-00001.txt
      spam/part-00000.txt
      _state

Executors write all the text, and the driver only renames their files. Part files have fixed names,
so a new output replaces the old one part by part; the part count never decreases, though some
parts may be empty. ``_state`` either marks a replacement as in progress or identifies the run that
wrote the parts, so that readers can detect a concurrent overwrite.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import chain, repeat

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.errors import InputError, OutputExistsError
from mailsift.sources.files import (
    NO_CHECKSUM_OPTIONS,
    Location,
    ManagedFolder,
    generate_unique_name,
)
from mailsift.sources.scratch import stage

STATE_FILE = "_state"
COMPLETE, REPLACING = "complete\n", "replacing\n"

_PART = re.compile(r"part-(\d{5,})\.txt")
# Object stores implement a rename as a copy, so parts are renamed concurrently.
_RENAMES_AT_ONCE = 16


def encode_names(lines: DataFrame, names: Sequence[str]) -> DataFrame:
    """Convert (name, line) rows to ``number, line``, encoding names by index in ``names``."""
    name_index = (F.array_position(F.lit(list(names)), F.col("name")) - 1).cast("int")
    return lines.toDF("name", "line").select(name_index.alias("number"), "line")


def stage_parts(
    lines: DataFrame, staging_dir: Location, num_outputs: int
) -> list[list[Location]]:
    """Write ``encode_names`` rows to a new ``staging_dir``, and list each output's part files."""
    writer = lines.write.options(maxRecordsPerFile=0, **NO_CHECKSUM_OPTIONS)
    writer.partitionBy("number").text(staging_dir.path, lineSep="\n")
    partition_dirs = (staging_dir / f"number={index}" for index in range(num_outputs))
    return [
        [folder / part for part in folder.names()] if folder.exists() else []
        for folder in partition_dirs
    ]


def write_text_parts(lines: DataFrame, folder: Location, names: Sequence[str]) -> None:
    """Overwrite the output in ``folder`` with (name, line) rows, leaving other files untouched.

    Nothing is replaced until all the new parts are written. A run interrupted after that point
    leaves an incomplete output, which ``read_text_parts`` rejects and the next run repairs.
    """
    if conflicts := [name for name in names if (folder / name).is_file()]:
        raise OutputExistsError(
            f"{folder / conflicts[0]} is a file, so no parts can be written there"
        )
    with ManagedFolder(folder, ".export") as staging_dir:
        staged_parts = stage_parts(encode_names(lines, names), staging_dir, len(names))

        def replace_file(content: Location | str, target: Location) -> None:
            if isinstance(content, str):
                text = content
                content = staging_dir / generate_unique_name("small")
                content.create(text)
            content.supersede(target)

        replace_file(REPLACING, folder / STATE_FILE)
        for name, parts in zip(names, staged_parts):
            with ThreadPoolExecutor(_RENAMES_AT_ONCE) as pool:
                targets = _get_target_and_stale_paths(folder / name, len(parts))
                list(pool.map(replace_file, chain(parts, repeat("")), targets))
        replace_file(f"{COMPLETE}{generate_unique_name('run')}\n", folder / STATE_FILE)


def is_complete(folder: Location) -> bool:
    """Return whether ``folder`` holds an output whose most recent write completed."""
    return _state(folder).startswith(COMPLETE)


def read_text_parts(folder: Location, names: Sequence[str]) -> DataFrame:
    """Read an output as ``name, line`` rows, all written by the same run.

    The lines are materialized eagerly, so later runs do not affect the result. If another run
    replaces the parts during the read, this raises ``InputError`` and can be retried.
    """
    if not (state := _state(folder)).startswith(COMPLETE):
        raise InputError(f"{folder} holds no finished text output")
    reader = folder.spark.read.option(
        "pathGlobFilter", "part-[0-9][0-9][0-9][0-9][0-9]*.txt"
    )
    scans = (
        reader.text((folder / name).pattern, lineSep="\n").select(F.lit(name), "value")
        for name in names
    )
    lines = stage(reduce(DataFrame.union, scans).toDF("name", "line"), "text-parts")
    if _state(folder) != state:
        raise InputError(
            f"the text output in {folder} was replaced while it was being read"
        )
    return lines


def _get_target_and_stale_paths(folder: Location, parts: int) -> list[Location]:
    """Return the new parts' target paths, then those of any stale parts; always at least one."""
    folder.make_folder()
    existing = (
        int(match[1]) for match in map(_PART.fullmatch, folder.names()) if match
    )
    return [
        folder / f"part-{index:05d}.txt"
        for index in sorted({0, *range(parts), *existing})
    ]


def _state(folder: Location) -> str:
    state_file = folder / STATE_FILE
    return state_file.read_text() if state_file.is_file() else ""
