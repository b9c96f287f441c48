"""Load an entry point's input mail from a table or from folders into a common schema.

A table is a Parquet path or the output of ``import_folders``. Mail read from files uses its
``file_path`` as ``msg_id``, and includes the ``charset`` that decoded it if ``charsets`` is given.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.errors import InputError
from mailsift.labels import HAM, SPAM
from mailsift.sources.charsets import CharsetNames
from mailsift.sources.files import Location
from mailsift.sources.folders import read_files, read_folders
from mailsift.sources.snapshots import Snapshot
from mailsift.sources.tables import SCHEMAS, create_small_df

MESSAGES_TABLE = "messages"

# One message file path, a sequence of paths, or a single-column DataFrame with any number of paths.
MessageFiles = str | Sequence[str] | DataFrame


def get_folder_labels(ham_folder: str, spam_folder: str) -> dict[str, str]:
    """Map the ham and spam folders to their labels."""
    if ham_folder == spam_folder:
        raise InputError("the ham folder and the spam folder must differ")
    return {ham_folder: HAM, spam_folder: SPAM}


def labeled_input(
    spark: SparkSession,
    table: str | None = None,
    ham_folder: str | None = None,
    spam_folder: str | None = None,
    charsets: CharsetNames = None,
) -> DataFrame:
    """Read labeled training mail as ``msg_id, label, raw``."""
    if table and not (ham_folder or spam_folder):
        mail_df = _read_mail_table(spark, table, SCHEMAS["labeled_mail"], charsets)
    elif ham_folder and spam_folder and not table:
        mail_df = read_folders(
            spark, get_folder_labels(ham_folder, spam_folder), charsets
        )
    else:
        raise InputError("give either a table, or a ham folder and a spam folder")
    return _select_mail_columns(mail_df, "label")


def read_incoming_mail(
    spark: SparkSession,
    table: str | None = None,
    folder: str | Sequence[str] | None = None,
    files: MessageFiles | None = None,
    charsets: CharsetNames = None,
) -> DataFrame:
    """Read the mail to classify as ``msg_id, raw``, plus ``mailbox_id`` if the source has it."""
    if bool(table) + bool(folder) + (files is not None) != 1:
        raise InputError("give either a table or a mail folder or message files")
    if table:
        mail_df = _read_mail_table(spark, table, SCHEMAS["inbox_mail"], charsets)
    elif folder:
        folders = dict.fromkeys([folder] if isinstance(folder, str) else folder)
        if len({Location(spark, path).name for path in folders}) < len(folders):
            raise InputError(
                "the folders' own names must differ, as they identify the messages"
            )
        mail_df = read_folders(spark, folders, charsets)
    else:
        mail_df = read_files(_to_paths_df(spark, files).distinct(), charsets=charsets)
    return _select_mail_columns(mail_df, "mailbox_id")


def _select_mail_columns(df: DataFrame, extra_column: str) -> DataFrame:
    df = df.withColumnRenamed("file_path", "msg_id")
    return df.select(
        *(c for c in ("msg_id", extra_column, "charset", "raw") if c in df.columns)
    )


def _to_paths_df(spark: SparkSession, files: MessageFiles) -> DataFrame:
    if isinstance(files, DataFrame):
        return files.toDF("file_path")
    paths = [files] if isinstance(files, str) else files
    for path in paths:
        if not Location(spark, path).is_file():
            raise InputError(f"there is no message file {path}")
    return create_small_df(spark, zip(paths), "file_path string")


def _read_mail_table(
    spark: SparkSession, path: str, schema: str, charsets: CharsetNames
) -> DataFrame:
    if charsets:
        raise InputError(
            "charsets are for message files; the text in a table is decoded already"
        )
    snapshot = Snapshot.latest(spark, path)
    if snapshot.version:
        return snapshot.table(MESSAGES_TABLE)
    if not snapshot.root.exists():
        raise InputError(f"the mail table {path} does not exist")
    # Fail on a null msg_id: a schema column missing from the files is read as null, so all rows
    # would be treated as the same message.
    validated_id = F.coalesce(
        "msg_id", F.raise_error(F.lit(f"{path} has a row without a msg_id"))
    )
    mail_df = spark.read.schema(schema).parquet(snapshot.root.pattern)
    return mail_df.withColumn("msg_id", validated_id)
