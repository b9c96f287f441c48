"""Erase messages from all stored data and everything derived from it.

A message's rows are redacted in place, including in old versions. The model and subject lists are
then rebuilt from the remaining corpus rather than updated incrementally. As a result, no step needs
a record of the erased mail, and a run interrupted at any point can safely be retried.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, fields
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.errors import InputError, ModelError
from mailsift.labels import CLASSES
from mailsift.models import word
from mailsift.models.storage import open_model
from mailsift.models.word import TERMS_TABLE, WordModel
from mailsift.models.word_compat import count_compat_terms
from mailsift.operators.counting import count_terms
from mailsift.operators.lookup import Lookup
from mailsift.operators.records import (
    extract_distinct_subjects,
    build_training_records,
    strip_bodies,
)
from mailsift.plans import VERDICTS_TABLE, hashed
from mailsift.sources.files import Location
from mailsift.sources.mail import MESSAGES_TABLE
from mailsift.sources.redaction import redact, read_all_versions, list_table_folders
from mailsift.sources.scratch import scratch_scope, stage
from mailsift.sources.snapshots import Snapshot, read_published
from mailsift.sources.text_parts import STATE_FILE, is_complete

logger = logging.getLogger(__name__)

REPORTS_TABLE = "reports"


@dataclass(frozen=True)
class MailStores:
    """Paths to the corpus, its word model and subject lists, the verdicts and the reports."""

    corpus: str
    model: str
    subjects: str
    verdicts: str
    reports: str

    @classmethod
    def under(cls, base_path: str) -> MailStores:
        """Build the store paths as subfolders of ``base_path``, each named after its field."""
        return cls(*(f"{base_path}/{field.name}" for field in fields(cls)))


@dataclass(frozen=True)
class ErasureResult:
    """Summary of an erasure run, including anything that needs manual cleanup."""

    messages: int
    files_rewritten: int
    model_replaced: bool
    subjects_replaced: bool
    # Partial output left by other jobs that were killed. It may contain erased mail, cannot be
    # redacted, and must be deleted manually.
    unfinished_folders: list[str]


def find_closed_mailbox_mail(mailboxes: DataFrame, *mail_dfs: DataFrame) -> DataFrame:
    """Return the ``msg_id`` of each row whose non-null ``mailbox_id`` is not in ``mailboxes``."""
    open_mailboxes = Lookup.measured(
        mailboxes.selectExpr("mailbox_id", "true AS is_open"), "mailbox_id"
    )
    messages = reduce(
        DataFrame.union, (df.select("msg_id", "mailbox_id") for df in mail_dfs)
    )
    joined_df = open_mailboxes.attach(messages.filter("mailbox_id IS NOT NULL"))
    return joined_df.filter("is_open IS NULL").select("msg_id")


def erase_messages(stores: MailStores, messages: DataFrame) -> ErasureResult:
    """Erase the given messages by ``msg_id`` from all stores. Not safe with concurrent writers.

    The model and subject lists are rebuilt from the remaining corpus, even if a class is left
    empty. Files without erased data are not modified, so the job is idempotent. Its scratch
    tables are deleted when it ends.
    """
    spark = messages.sparkSession
    with open_model(spark, stores.model, word.KIND) as model:
        if model.info.get("pruned_by"):
            raise ModelError(
                "a pruned model cannot unlearn; erase from the full model instead"
            )
    paths = stores.corpus, stores.verdicts, stores.reports
    snapshots = [Snapshot.latest(spark, path) for path in paths]
    if missing := [snapshot.root for snapshot in snapshots if not snapshot.version]:
        raise InputError(f"nothing is published at {missing[0]}")
    subjects_folder = Location(spark, stores.subjects)
    if not (
        (subjects_folder / STATE_FILE).exists()
        or hashed.has_subject_files(subjects_folder)
    ):
        raise InputError(f"there are no subject lists at {subjects_folder}")

    # A corpus or model updated from reports also stores those reports by message ID.
    tables = [(snapshot, name) for snapshot in (*snapshots, model) for name in snapshot]
    with scratch_scope(spark):
        erased_ids = Lookup.measured(
            stage(messages.select("msg_id").distinct(), "erased"), "msg_id"
        )
        stored_dfs = (
            read_all_versions(snapshot, name, ["msg_id"])
            for snapshot, name in tables
            if "msg_id" in snapshot.table(name).columns
        )
        files_rewritten = redact(
            erased_ids.matching(reduce(DataFrame.union, stored_dfs)), "msg_id"
        )
        remaining_df = read_published(spark, stores.corpus, MESSAGES_TABLE)
        remaining_df = stage(
            strip_bodies(remaining_df.select("msg_id", "label", "raw")), "remaining"
        )
        updated_model = _rebuild_model_if_stale(model, remaining_df)
        files_rewritten += _redact_older_terms(updated_model)
        subjects_replaced = _rewrite_subject_lists_if_stale(
            subjects_folder, remaining_df
        )

    folders = (
        folder
        for snapshot, name in tables
        for folder in list_table_folders(snapshot, name)
    )
    unfinished = [folder.path for folder in folders if (folder / "_temporary").exists()]
    unfinished += [
        f"{subjects_folder}/{entry}"
        for entry in subjects_folder.names(hidden=True)
        if entry.startswith(".export-")
    ]
    for folder in unfinished:
        logger.warning(
            "%s was left by a killed job and may hold erased mail; remove it", folder
        )
    return ErasureResult(
        erased_ids.size.rows,
        files_rewritten,
        updated_model is not model,
        subjects_replaced,
        unfinished,
    )


def inventory(spark: SparkSession, stores: MailStores) -> DataFrame:
    """Return ``store, item, count`` for every item in the stores.

    ``count`` is the number of occurrences for terms and 1 for everything else.
    """

    def select_items(
        df: DataFrame, store_expr: str, item_expr: str, count_expr: str = "1L"
    ) -> DataFrame:
        return df.selectExpr(
            f"{store_expr} AS store",
            f"string({item_expr}) AS item",
            f"{count_expr} AS count",
        )

    terms = read_published(spark, stores.model, TERMS_TABLE)
    has_files = hashed.has_subject_files(Location(spark, stores.subjects))
    read_lists = hashed.read_subjects if has_files else hashed.read_subject_parts
    item_dfs = [
        select_items(
            read_published(spark, stores.corpus, MESSAGES_TABLE), "'corpus'", "msg_id"
        ),
        select_items(
            read_published(spark, stores.verdicts, VERDICTS_TABLE),
            "'verdicts'",
            "msg_id",
        ),
        select_items(
            read_published(spark, stores.reports, REPORTS_TABLE),
            "'reports'",
            "report_id",
        ),
        select_items(
            read_lists(spark, stores.subjects), "label || '_subjects'", "subject"
        ),
        *(
            select_items(terms, f"'{label}_terms'", "term", f"{label}_count")
            for label in CLASSES
        ),
    ]
    return reduce(DataFrame.union, item_dfs).filter("count > 0")


def _rebuild_model_if_stale(snapshot: Snapshot, corpus: DataFrame) -> Snapshot:
    """Return ``snapshot`` if it matches ``corpus``, or else publish and return a rebuilt one."""
    model = WordModel.of_snapshot(snapshot)
    count_fn = count_compat_terms if model.compat else count_terms
    counts = stage(count_fn(build_training_records(corpus, model.compat)), "counts")
    # Always rewrite an incrementally updated model, as its first folder still has the old counts.
    if len(snapshot.folders(TERMS_TABLE)) == 1 and _has_same_rows(model.terms, counts):
        return snapshot
    draft = snapshot.put(TERMS_TABLE, counts, buckets=snapshot.buckets(TERMS_TABLE))
    rebuilt_model = WordModel.over(
        draft.table(TERMS_TABLE), model.compat, model.smoothing
    )
    return draft.with_info(calibration=None, **rebuilt_model.description()).publish()


def _redact_older_terms(snapshot: Snapshot) -> int:
    """Redact terms from older versions unless their counts match the current version."""
    current_df = snapshot.table(TERMS_TABLE).select("term", "spam_count", "ham_count")
    stored_df = read_all_versions(snapshot, TERMS_TABLE, current_df.columns)
    return redact(stored_df.join(current_df, current_df.columns, "left_anti"), "term")


def _rewrite_subject_lists_if_stale(folder: Location, corpus: DataFrame) -> bool:
    """Rewrite stale subject lists in their existing formats, and return whether any were stale."""
    subjects = stage(extract_distinct_subjects(corpus), "subjects")
    read_args = (folder.spark, folder.path)
    stale_parts = (folder / STATE_FILE).exists() and not (
        is_complete(folder)
        and _has_same_rows(hashed.read_subject_parts(*read_args), subjects)
    )
    stale_files = hashed.has_subject_files(folder) and not (
        _has_same_rows(hashed.read_subjects(*read_args), subjects)
    )
    if stale_parts:
        hashed.write_subject_parts(subjects, folder.path)
    if stale_files:
        hashed.write_subjects(subjects, folder.path)
    return stale_parts or stale_files


def _has_same_rows(actual_df: DataFrame, expected_df: DataFrame) -> bool:
    columns = expected_df.columns
    signed_df = actual_df.selectExpr(*columns, "1 AS sign").union(
        expected_df.selectExpr(*columns, "-1")
    )
    count_diffs = signed_df.groupBy(*columns).agg(F.sum("sign").alias("balance"))
    return count_diffs.filter("balance != 0").isEmpty()
