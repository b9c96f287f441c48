"""The mail service's Parquet tables and their schemas. Timestamps are timezone-naive UTC."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCHEMAS = {
    # One row per labeled message. Only the labels "ham" and "spam" are used for training.
    "labeled_mail": (
        "msg_id bigint, label string, mailbox_id bigint, received_at timestamp_ntz, raw string"
    ),
    # One row per delivery. Rows with the same msg_id are duplicates.
    "inbox_mail": (
        "msg_id bigint, mailbox_id bigint, sent_at timestamp_ntz, received_at timestamp_ntz, "
        "raw string"
    ),
    # Labels reported by users. Rows with the same report_id are duplicates.
    "mail_reports": "report_id bigint, msg_id bigint, label string, reported_at timestamp_ntz",
    "mailboxes": "mailbox_id bigint, address string, mail_domain string, model_id bigint",
    # An archived folder tree, one row per file.
    "mail_files": "file_path string, file_bytes binary",
    # Word models in the text interchange format, one row per file.
    "model_files": "model_id bigint, model_text string",
    # Plain-text documents, and quality labels for a subset of them.
    "documents": "doc_id bigint, text string",
    "labels": "doc_id bigint, quality int",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its schema from ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables, returning them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of settings or metrics, that needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
