"""Helpers for building small synthetic mail tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from mailsift.sources.tables import SCHEMAS, create_small_df, table_path

BASE_TIME = datetime(2025, 3, 3)

SMALL_CORPUS = (
    ("spam", "Win cash now!"),
    ("spam", "Cheap pills, win big"),
    ("spam", "WIN a free prize"),
    ("ham", "Meeting agenda for Monday"),
    ("ham", "Re: meeting notes"),
    ("ham", "Free for lunch now?"),
    ("ham", "Notes on budget"),
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}


def timestamp_at(**offset: float) -> datetime:
    return BASE_TIME + timedelta(**offset)


def message(subject: str) -> str:
    return f"From: someone@example.test\nSubject: {subject}\n\nHello.\n"


def make_labeled_rows(corpus: Iterable[tuple[str, str]] = SMALL_CORPUS) -> list[tuple]:
    """Build ``labeled_mail`` rows with IDs starting at 1."""
    return [
        (msg_id, label, 1, timestamp_at(hours=msg_id), message(subject))
        for msg_id, (label, subject) in enumerate(corpus, start=1)
    ]


def make_inbox_rows(*subjects: str) -> list[tuple]:
    """Build ``inbox_mail`` rows with IDs starting at 101."""
    return [
        (msg_id, 1, None, timestamp_at(days=7), message(subject))
        for msg_id, subject in enumerate(subjects, start=101)
    ]


def frame(spark: SparkSession, table: str, rows: Iterable[Sequence]) -> DataFrame:
    return create_small_df(spark, rows, SCHEMAS[table])


def write_rows(path: Path, table: str, rows: Iterable[Sequence]) -> str:
    columns = [column.split() for column in SCHEMAS[table].split(", ")]
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)
    return str(path)


def write_data_dir(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write the given tables to a data directory, creating all other tables empty."""
    for name in SCHEMAS:
        write_rows(Path(table_path(str(folder), name)), name, tables.get(name, ()))
    return str(folder)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, table)).to_pylist()
