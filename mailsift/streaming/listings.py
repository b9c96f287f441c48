"""A streaming source that signals when a mail folder should be rescanned.

Spark's built-in file source either tracks every file name it has seen in driver memory, or skips
files with an old modification time, such as mail moved into the folder. This source tracks only a
marker of the folder's state, and never lists the folder. Consumers discover new files using a
manifest (see ``sources.manifest``).
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from mailsift.sources.files import Location
from mailsift.sources.task_files import resolve_file_system

# On these file systems, a folder's modification time changes whenever a file is added.
_FILE_SYSTEMS_WITH_DIR_MTIME = ("local", "hdfs")


def stream_folder_changes(folder: Location, poll_seconds: float = 10) -> DataFrame:
    """Stream a row whenever a folder changes, or every ``poll_seconds`` on object stores.

    Files must be added atomically: written elsewhere or under a hidden name, and then renamed.
    """
    source = _create_change_source(*resolve_file_system(folder.path), poll_seconds)
    folder.spark.dataSource.register(source)
    return folder.spark.readStream.format(source.name()).load()


def _create_change_source(
    file_system: FileSystem, path: str, poll_seconds: float
) -> type[DataSource]:
    """Create a data source class that watches one folder.

    Spark polls the source in a process that has no access to shipped packages. The classes are
    therefore defined locally, so they are pickled by value, and do not depend on this library.
    """
    format_name = f"mail_folder_{uuid.uuid4().hex}"

    class FolderChangeReader(DataSourceStreamReader):
        def initialOffset(self) -> dict:
            return {"marker": ""}

        def latestOffset(self) -> dict:
            if file_system.type_name in _FILE_SYSTEMS_WITH_DIR_MTIME:
                return {"marker": str(file_system.get_file_info(path).mtime_ns)}
            return {"marker": str(time.time() // poll_seconds)}

        def partitions(self, start: dict, end: dict) -> list[InputPartition]:
            return [InputPartition(end["marker"])]

        def read(self, partition: InputPartition) -> Iterator[tuple[str]]:
            yield (partition.value,)

    class FolderChangeSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return format_name

        def schema(self) -> str:
            return "marker string"

        def streamReader(self, schema: StructType) -> DataSourceStreamReader:
            return FolderChangeReader()

    return FolderChangeSource
