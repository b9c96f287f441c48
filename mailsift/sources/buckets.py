"""Read and write Parquet directories bucketed by one column, to avoid a shuffle in joins.

Spark only tracks bucketing through a catalog, so each directory is temporarily registered as an
external table with a unique name while it is being written or opened.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from mailsift.sources.files import NO_CHECKSUM_OPTIONS, Location, generate_unique_name


class BucketSpec(NamedTuple):
    """Bucketing layout of a table: ``files`` buckets, hashed and sorted by ``column``."""

    column: str
    files: int

    def write(self, rows: DataFrame, folder: Location) -> None:
        """Write ``rows`` to a new directory as bucketed Parquet."""
        writer = rows.repartition(self.files, self.column).write.options(
            **NO_CHECKSUM_OPTIONS
        )
        with _temp_catalog_table(rows.sparkSession) as table_name:
            writer.bucketBy(self.files, self.column).sortBy(self.column).saveAsTable(
                table_name, "parquet", path=folder.path
            )

    def read(self, folder: Location, schema: StructType) -> DataFrame:
        """Read a directory that was written with this bucket spec."""
        escaped_path = folder.path.replace("\\", "\\\\").replace("'", "\\'")
        with _temp_catalog_table(folder.spark) as table_name:
            folder.spark.sql(
                f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet"
                f" CLUSTERED BY (`{self.column}`) SORTED BY (`{self.column}`)"
                f" INTO {self.files:d} BUCKETS LOCATION '{escaped_path}'"
            )
            return folder.spark.table(table_name)

    def united(self, bucketed_df: DataFrame, other_df: DataFrame) -> DataFrame:
        """Union ``bucketed_df`` with ``other_df``, repartitioning the latter to preserve bucketing."""
        # A union only preserves partitioning if both inputs report it identically. Re-aliasing the
        # column on each side ensures that, and the metadata stops the optimizer removing the alias.
        left_df, right_df = (
            df.withMetadata(self.column, {"buckets": self.files})
            for df in (bucketed_df, other_df.repartition(self.files, self.column))
        )
        return left_df.unionByName(right_df)


@contextmanager
def _temp_catalog_table(spark: SparkSession) -> Iterator[str]:
    table_name = generate_unique_name("mailsift").replace("-", "_")
    try:
        yield table_name
    finally:
        # The table is external, so dropping it does not delete its files.
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
