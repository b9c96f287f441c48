"""Versioned outputs with atomic commits.

An output folder holds named Parquet tables and their metadata::

    model/
      terms-1f0c.../          written once by Spark; only modified by data erasure
      _versions/1.json        the folders that make up each table, plus metadata
      _versions/2.json

A job writes new folders and then commits them by publishing a small version file. Readers use the
latest version file, so a job that fails midway leaves the previous output intact and is safe to
rerun. Nothing is overwritten or deleted: superseded table folders remain until they are expired
externally, and version files must be retained. Each output supports one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mailsift.errors import InputError
from mailsift.sources.buckets import BucketSpec
from mailsift.sources.files import (
    NO_CHECKSUM_OPTIONS,
    Location,
    is_unique_name,
    generate_unique_name,
)

# Optional boolean tombstone column in the input to ``upsert``: true deletes the row's key.
DELETED_COLUMN = "_deleted"

# Number of folders merged into one at each compaction level.
MERGE_FAN_IN = 8

_VERSIONS_DIR = "_versions"


@dataclass(frozen=True)
class _TableMetadata:
    schema: dict[str, Any]
    key: list[str]
    partition_by: list[str]
    file_format: str
    # Maps each folder name to the number of writes it contains, oldest folder first.
    folders: dict[str, int]
    # The ``BucketSpec`` of the first folder, if it is bucketed.
    buckets: Sequence[Any] | None = None


@dataclass(frozen=True)
class Snapshot:
    """A published version of an output folder, or a draft of the next version.

    Write methods return a draft that is visible only to the caller until ``publish`` is called.
    """

    root: Location
    version: int = 0
    info: dict[str, Any] = field(default_factory=dict)
    _tables: dict[str, _TableMetadata] = field(default_factory=dict)

    @classmethod
    def latest(cls, spark: SparkSession, path: str) -> Snapshot:
        """The newest version at ``path``; an empty version 0 if nothing is published there."""
        root = Location(spark, path)
        version = _find_latest_version(root)
        if not version:
            return cls(root)
        metadata = json.loads(_version_file(root, version).read_text())
        tables = {
            name: _TableMetadata(**table) for name, table in metadata["tables"].items()
        }
        return cls(root, version, metadata["info"], tables)

    @classmethod
    def blank(cls, spark: SparkSession, path: str) -> Snapshot:
        """Create an empty draft that replaces the output at ``path`` when published."""
        root = Location(spark, path)
        return cls(root, _find_latest_version(root))

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def table(self, name: str) -> DataFrame:
        """Return the current rows of a table, merging upserts and deletes on read."""
        if name not in self:
            raise InputError(f"no table '{name}' is published at {self.root}")
        table = self._tables[name]
        if not table.key:
            return self._scan(table, list(table.folders))
        base_folder, *delta_folders = table.folders
        df = self._scan(table, [base_folder])
        if delta_folders:
            # Only filter the large base, so that small deltas never cause it to be shuffled.
            changed_keys = self._scan(table, delta_folders).select(*table.key)
            unchanged_df = df.join(changed_keys, table.key, "left_anti").select(
                *df.columns
            )
            latest_df = self._newest_rows(table, delta_folders)
            buckets = self.buckets(name)
            df = (
                buckets.united(unchanged_df, latest_df)
                if buckets
                else unchanged_df.unionByName(latest_df)
            )
        return df.filter(f"{DELETED_COLUMN} IS NOT TRUE").drop(DELETED_COLUMN)

    def last_write(self, name: str) -> DataFrame:
        """Return the rows that were just appended to a table."""
        table = self._tables[name]
        return self._scan(table, list(table.folders)[-1:])

    def folders(self, name: str) -> list[str]:
        """List a table's folders, oldest first. Without upserts, the table is their union."""
        return [f"{self.root}/{folder}" for folder in self._tables[name].folders]

    def buckets(self, name: str) -> BucketSpec | None:
        """Return a table's bucket spec, or None if it is not bucketed."""
        spec = self._tables[name].buckets
        return BucketSpec(*spec) if spec else None

    def superseded_folders(self) -> list[str]:
        """List table folders unused by this version. Expire them only when no job is running."""
        referenced = {
            folder for table in self._tables.values() for folder in table.folders
        }
        names = (
            name
            for name in self.root.names()
            if is_unique_name(name) and name not in referenced
        )
        return [f"{self.root}/{name}" for name in names]

    def put(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        buckets: BucketSpec | None = None,
    ) -> Snapshot:
        """Create or replace a table with the contents of ``df``."""
        schema = df.drop(DELETED_COLUMN).schema.jsonValue()
        table = _TableMetadata(schema, [], list(partition_by), file_format, {}, buckets)
        return self._extend(name, table, df)

    def append(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> Snapshot:
        """Append rows to a table, creating it if it does not exist."""
        if name not in self:
            return self.put(name, df, partition_by)
        return self._extend(name, self._tables[name], df)

    def upsert(self, name: str, df: DataFrame, key: Sequence[str]) -> Snapshot:
        """Insert, update or delete rows by their unique, non-null key. Only ``df`` is written."""
        draft = self.append(name, df)
        return draft._with(name, replace(draft._tables[name], key=list(key)))

    def compact(self) -> Snapshot:
        """Merge consecutive small writes, so that a table with n writes has O(log n) folders."""
        draft = self
        for name in self._tables:
            draft = draft._compact(name)
        return draft

    def with_info(self, **info: Any) -> Snapshot:
        """Set entries in the JSON metadata that is published with the tables."""
        return replace(self, info={**self.info, **info})

    def publish(self) -> Snapshot:
        """Commit this draft as the latest version.

        Fails if another job has published since the draft was created. This is not a lock: on
        file systems where a rename overwrites, two simultaneous commits can both succeed.
        """
        tables = {name: asdict(table) for name, table in self._tables.items()}
        content = json.dumps({"info": self.info, "tables": tables})
        _version_file(self.root, self.version + 1).create(content)
        return replace(self, version=self.version + 1)

    def _with(self, name: str, table: _TableMetadata) -> Snapshot:
        return replace(self, _tables={**self._tables, name: table})

    def _extend(
        self, name: str, table: _TableMetadata, df: DataFrame, num_writes: int = 1
    ) -> Snapshot:
        folder = generate_unique_name(name)
        if table.buckets and not table.folders:
            BucketSpec(*table.buckets).write(df, self.root / folder)
        else:
            writer = df.write.format(table.file_format).partitionBy(*table.partition_by)
            writer.options(**NO_CHECKSUM_OPTIONS).save(f"{self.root}/{folder}")
        return self._with(
            name, replace(table, folders={**table.folders, folder: num_writes})
        )

    def _compact(self, name: str) -> Snapshot:
        table = self._tables[name]
        folders = list(table.folders.items())
        older = dict(folders[:-MERGE_FAN_IN])
        recent = dict(folders[-MERGE_FAN_IN:])
        if len(recent) < MERGE_FAN_IN or len(set(recent.values())) > 1:
            return self
        read = self._newest_rows if table.key else self._scan
        merged_df = read(table, list(recent))
        draft = self._extend(
            name, replace(table, folders=older), merged_df, sum(recent.values())
        )
        return draft._compact(name)

    def _scan(self, table: _TableMetadata, folders: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(table.schema)
        if table.key:
            schema.add(DELETED_COLUMN, "boolean")
        if table.buckets and list(folders) == list(table.folders)[:1]:
            return BucketSpec(*table.buckets).read(self.root / folders[0], schema)
        spark = self.root.spark
        reader = spark.read.format(table.file_format).schema(schema)
        reader = reader.options(**NO_CHECKSUM_OPTIONS)
        if not table.partition_by:
            return reader.load([f"{self.root.pattern}/{folder}" for folder in folders])
        # Partition discovery works on one folder at a time, and finds no values in an empty one.
        non_empty = [
            location for folder in folders if (location := self.root / folder).names()
        ]
        scans = [
            reader.load(folder.pattern).select(*schema.names) for folder in non_empty
        ]
        return (
            reduce(DataFrame.unionByName, scans)
            if scans
            else spark.createDataFrame([], schema)
        )

    def _newest_rows(self, table: _TableMetadata, folders: Sequence[str]) -> DataFrame:
        """Return the latest row for each key, with later folders taking precedence."""
        scans = [self._scan(table, [folder]) for folder in folders]
        if len(scans) == 1:
            return scans[0]
        value_columns = [
            column for column in scans[0].columns if column not in table.key
        ]
        indexed_scans = (
            scan.withColumn("_write", F.lit(i)) for i, scan in enumerate(scans)
        )
        return (
            reduce(DataFrame.unionByName, indexed_scans)
            .groupBy(*table.key)
            .agg(F.max_by(F.struct(*value_columns), "_write").alias("_newest"))
            .select(*table.key, "_newest.*")
        )


def publish_table(df: DataFrame, path: str, name: str) -> DataFrame:
    """Publish a single table at ``path``, replacing any previous output, and read it back."""
    return Snapshot.blank(df.sparkSession, path).put(name, df).publish().table(name)


def read_published(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a table from the latest version published at ``path``."""
    return Snapshot.latest(spark, path).table(name)


def _version_file(root: Location, version: int) -> Location:
    return root / f"{_VERSIONS_DIR}/{version}.json"


def _find_latest_version(root: Location) -> int:
    """Find the latest version. Versions are contiguous, so exponential search avoids a listing."""
    if not root.is_folder():
        return 0
    low, high = 0, 1
    while _version_file(root, high).exists():
        low, high = high, high * 2
    while high - low > 1:
        mid = (low + high) // 2
        if _version_file(root, mid).exists():
            low = mid
        else:
            high = mid
    return low
