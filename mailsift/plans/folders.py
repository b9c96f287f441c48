"""Ingest mail folders into a table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.functions.text import split_lines
from mailsift.sources.charsets import CharsetNames
from mailsift.sources.folders import read_folders
from mailsift.sources.mail import MESSAGES_TABLE
from mailsift.sources.snapshots import publish_table


def import_folders(
    spark: SparkSession,
    labels: Mapping[str, str | None],
    output_path: str,
    charsets: CharsetNames = None,
) -> DataFrame:
    """Publish the messages in the given folders as ``file_path, label, raw, line_count``.

    ``labels`` maps each folder to the label of its messages. Listing and opening small files
    costs far more than reading them, so a large corpus should be imported once.
    """
    mail = read_folders(spark, labels, charsets)
    output_df = mail.withColumn("line_count", F.array_size(split_lines("raw")))
    return publish_table(output_df, output_path, MESSAGES_TABLE)
