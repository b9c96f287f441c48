"""Purge rows from every version of a published table, for data that must not be retained.

Publishing a new version would leave the rows in older versions, so this is the only exception to
the rule that table files are immutable: each affected file is atomically replaced by a copy without
those rows. No file or folder is deleted, and every version stays readable. A job that is reading
the table concurrently may fail and must then be rerun.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.session import parallelism
from mailsift.shipping import ship_package
from mailsift.sources.files import NO_CHECKSUM_OPTIONS, Location, is_unique_name
from mailsift.sources.snapshots import Snapshot
from mailsift.sources.task_files import resolve_file_system, replacing


def list_table_folders(snapshot: Snapshot, table_name: str) -> list[Location]:
    """List every folder written for a table, including unpublished ones."""
    folder_names = (name for name in snapshot.root.names() if is_unique_name(name))
    return [
        snapshot.root / name
        for name in folder_names
        if name.rpartition("-")[0] == table_name
    ]


def read_all_versions(
    snapshot: Snapshot, table_name: str, columns: Sequence[str]
) -> DataFrame:
    """Read ``columns`` from all folders in ``list_table_folders``, adding the source ``file``."""
    reader = snapshot.root.spark.read.schema(
        snapshot.table(table_name).select(*columns).schema
    )
    reader = reader.options(recursiveFileLookup="true", **NO_CHECKSUM_OPTIONS)
    df = reader.parquet(
        *(folder.pattern for folder in list_table_folders(snapshot, table_name))
    )
    return df.select("*", F.col("_metadata.file_path").alias("file"))


def redact(matches_df: DataFrame, key_column: str) -> int:
    """Rewrite each ``file`` in ``matches_df`` without its listed keys and return the file count.

    Rows are matched by ``key_column`` value rather than by position, so task retries are safe.
    """
    ship_package(matches_df.sparkSession)

    def rewrite_file(matches: pa.Table) -> pa.Table:
        fs, path = resolve_file_system(unquote(matches["file"][0].as_py()))
        keys = matches[key_column].combine_chunks()
        with replacing(fs, path) as sink, fs.open_input_file(path) as source:
            reader = pq.ParquetFile(source, coerce_int96_timestamp_unit="us")
            with pq.ParquetWriter(sink, reader.schema_arrow) as writer:
                for row_group in map(
                    reader.read_row_group, range(reader.num_row_groups)
                ):
                    if retained_rows := row_group.filter(
                        pc.invert(pc.is_in(row_group[key_column], keys))
                    ):
                        writer.write_table(retained_rows)
        return matches.select(["file"])[:1]

    repartitioned_df = matches_df.select("file", key_column).repartition(
        parallelism(matches_df.sparkSession), "file"
    )
    rewritten_df = repartitioned_df.groupBy("file").applyInArrow(
        rewrite_file, "file string"
    )
    return rewritten_df.agg(F.count("file")).first()[0]
