"""Track the mail files a job has processed in a manifest that is published with its output.

``IncrementalMessages`` handles append-only folders and inspects only the buckets that have changed.
``detect_folder_changes`` handles folders in which files are also modified, moved and deleted.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.sources.charsets import Charsets
from mailsift.sources.folders import with_text
from mailsift.sources.listing import BUCKETS, list_messages
from mailsift.sources.scratch import stage
from mailsift.sources.snapshots import Snapshot

FILES_TABLE = "files"
BUCKETS_TABLE = "file_buckets"
FILE_KEY = ("file_path", "label")

ADDED = "added"
CHANGED = "changed"
KEPT = "kept"
REMOVED = "removed"

# Above this many changed buckets, predicate pushdown would skip almost no manifest pages.
_MOST_BUCKETS_TO_NAME = BUCKETS // 16


@dataclass(frozen=True)
class IncrementalMessages:
    """A listing of the messages in a folder's changed buckets, each with an ``is_new`` flag."""

    listed: DataFrame

    @classmethod
    def find(cls, output: Snapshot, folder: str) -> IncrementalMessages:
        """Compare a folder with the manifest in ``output``, detecting new files by name only."""
        spark = output.root.spark
        if FILES_TABLE not in output:
            all_files_df = list_messages(spark, {folder: None})
            return cls(
                stage(all_files_df.withColumn("is_new", F.lit(True)), "arrivals")
            )
        bucket_checksums = dict(output.table(BUCKETS_TABLE).collect())
        listing_df = stage(
            list_messages(spark, {folder: None}, bucket_checksums), "listing"
        )
        changed_buckets = listing_df.agg(F.collect_set("bucket")).first()[0]
        manifest_df = output.table(FILES_TABLE)
        if len(changed_buckets) <= _MOST_BUCKETS_TO_NAME:
            manifest_df = manifest_df.filter(
                f"bucket IN ({', '.join(map(str, changed_buckets)) or 'NULL'})"
            )
        flagged_df = listing_df.join(
            manifest_df.selectExpr("file_path", "false AS is_new"), "file_path", "left"
        )
        return cls(stage(flagged_df.fillna({"is_new": True}), "arrivals"))

    @property
    def new(self) -> DataFrame:
        """The listing filtered to new files."""
        return self.listed.filter("is_new")

    def part(self, index: int, parts: int) -> IncrementalMessages:
        """Return one of ``parts`` even splits by bucket. Each can be recorded independently."""
        return IncrementalMessages(self.listed.filter(F.col("bucket") % parts == index))

    def recorded_in(self, output: Snapshot) -> Snapshot:
        """Return a draft snapshot with the new files appended and the bucket checksums upserted.

        Manifest rows are sorted by bucket within each partition to enable data skipping.
        """
        new_files_df = self.new.select("bucket", "file_path").sortWithinPartitions(
            "bucket"
        )
        checksums_df = self.listed.groupBy("bucket").agg(
            F.bit_xor("mark").alias("marks")
        )
        return output.append(FILES_TABLE, new_files_df).upsert(
            BUCKETS_TABLE, checksums_df, ["bucket"]
        )


def detect_folder_changes(
    manifest_df: DataFrame, labels: Mapping[str, str], charsets: Charsets
) -> DataFrame:
    """Return one row per file that was deleted or whose manifest entry is missing or stale.

    ``manifest_df`` has the ``FILE_KEY`` columns, ``size``, ``stamp`` and ``digest``. The result has
    their current values, plus ``raw``, the manifest entry as ``old``, and an ``outcome``. No other
    files are opened. A file whose timestamp changed but whose content did not is read again and
    reported as ``KEPT``.
    """
    previous_df = manifest_df.select(*FILE_KEY, F.struct("*").alias("old"))
    listing_df = list_messages(manifest_df.sparkSession, labels).drop("bucket", "mark")
    metadata_changed = (
        "size IS DISTINCT FROM old.size OR stamp IS DISTINCT FROM old.stamp"
    )
    candidates_df = stage(
        listing_df.join(previous_df, list(FILE_KEY), "full").filter(metadata_changed),
        "changed-files",
    )
    present_df = with_text(candidates_df.filter("path IS NOT NULL"), charsets)
    removed_df = candidates_df.filter("path IS NULL").drop("path")
    outcome = (
        F.when(F.isnull("old"), ADDED)
        .when(F.isnull("digest"), REMOVED)
        .when(F.col("digest") != F.col("old.digest"), CHANGED)
        .otherwise(KEPT)
    )
    return present_df.unionByName(removed_df, allowMissingColumns=True).withColumn(
        "outcome", outcome
    )
