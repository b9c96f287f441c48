"""Tests for erasing messages from all stores. All mail, including private terms, is synthetic."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from mailsift import MailStores, WordModel, erase_messages
from mailsift.errors import InputError
from mailsift.operators.records import extract_distinct_subjects, build_training_records
from mailsift.plans import VERDICTS_TABLE, feedback, hashed
from mailsift.plans.erasure import REPORTS_TABLE, find_closed_mailbox_mail, inventory
from mailsift.sources.snapshots import Snapshot, publish_table
from tests.support.compare import assert_same_rows
from tests.support.mail import timestamp_at, frame, message

CLOSED_MAILBOX_ID = 9
LABELED = [
    (1, "ham", 1, timestamp_at(), message("notes")),
    (2, "spam", None, timestamp_at(), message("shared")),
    (77701, "ham", CLOSED_MAILBOX_ID, timestamp_at(), message("shared")),
    (77702, "ham", CLOSED_MAILBOX_ID, timestamp_at(), message("private notes")),
]
INBOX = [
    (3, 1, None, timestamp_at(), message("hi")),
    (77703, CLOSED_MAILBOX_ID, None, timestamp_at(), message("private matter")),
]
REPORTS = [
    (1, 3, "ham", timestamp_at()),
    (2, 77703, "ham", timestamp_at()),
    (3, 77702, "spam", timestamp_at()),
]


def read_file_contents(root: Path) -> dict[Path, str]:
    def read_file(file: Path) -> object:
        return (
            pq.read_table(file).to_pylist()
            if file.suffix == ".parquet"
            else file.read_bytes()
        )

    return {file: str(read_file(file)) for file in root.rglob("*") if file.is_file()}


def contains_erased_data(root: Path) -> bool:
    return any(
        "private" in text or ": 7770" in text
        for text in read_file_contents(root).values()
    )


@pytest.fixture
def root(tmp_path) -> Path:
    return tmp_path / "all 100% stores"


@pytest.fixture
def stores(spark, root) -> MailStores:
    """Create the stores and update them so that they contain older versions."""
    stores = MailStores.under(str(root))
    table_names = ("labeled_mail", "inbox_mail", "mail_reports")
    labeled, inbox, reports = map(
        frame, [spark] * 3, table_names, (LABELED, INBOX, REPORTS)
    )
    corpus = feedback.store_corpus(labeled, stores.corpus)
    model = WordModel.fit(build_training_records(corpus), path=stores.model)
    for _ in range(2):
        publish_table(model.classify(inbox), stores.verdicts, VERDICTS_TABLE)
    publish_table(reports, stores.reports, REPORTS_TABLE)
    feedback.update_word_model(stores.model, labeled, inbox, reports)
    subjects = extract_distinct_subjects(
        feedback.merge_reports(stores.corpus, labeled, inbox, reports)
    )
    hashed.write_subject_parts(
        hashed.write_subjects(subjects, stores.subjects), stores.subjects
    )
    return stores


def test_erasure_purges_all_versions_after_interrupted_run(
    spark, root, stores, crash_on_publish
):
    mail_dfs = frame(spark, "labeled_mail", LABELED), frame(spark, "inbox_mail", INBOX)
    mail_to_erase = find_closed_mailbox_mail(
        frame(spark, "mailboxes", [(1, "a@example.test", None, 1)]), *mail_dfs
    )
    files_before = read_file_contents(root)
    crash_on_publish(after=True)
    with pytest.raises(RuntimeError, match="simulated crash"):
        erase_messages(stores, mail_to_erase)
    assert contains_erased_data(root)

    assert erase_messages(stores, mail_to_erase).messages == 3
    files_after = read_file_contents(root)
    assert not contains_erased_data(root) and files_before.keys() <= files_after.keys()
    remaining = {
        "corpus": "1 2 3",
        "verdicts": "3",
        "reports": "1",
        "ham_terms": "notes hi",
    }
    remaining |= {
        "ham_subjects": "notes hi",
        "spam_subjects": "shared",
        "spam_terms": "shared",
    }
    expected = [
        (store, item, 1) for store, items in remaining.items() for item in items.split()
    ]
    assert_same_rows(inventory(spark, stores), expected)
    assert WordModel.load(spark, stores.model).stats.vocab_size == 3

    rerun = erase_messages(stores, mail_to_erase)
    assert not (
        rerun.files_rewritten or rerun.model_replaced or rerun.subjects_replaced
    )
    assert read_file_contents(root) == files_after


def test_erasure_allows_empty_class_and_reports_incomplete_writes(spark, root, stores):
    spam_ids = spark.range(2, 3).toDF("msg_id")
    with pytest.raises(InputError, match="nothing is published"):
        erase_messages(
            MailStores(**vars(stores) | {"reports": f"{root}/absent"}), spam_ids
        )
    (root / "corpus" / f"messages-{'0' * 32}" / "_temporary").mkdir(parents=True)
    (unfinished_folder,) = erase_messages(stores, spam_ids).unfinished_folders
    assert unfinished_folder.endswith("0" * 32)
    erase_messages(stores, spark.range(77702, 77703).toDF("msg_id"))
    assert (
        WordModel.of_snapshot(Snapshot.latest(spark, stores.model)).stats.spam_terms
        == 0
    )
