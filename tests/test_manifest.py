"""Tests for distributed directory listing and file change detection, using synthetic mail."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from mailsift import WordModel, sync_word_model
from mailsift.sources import listing, manifest
from mailsift.sources.manifest import IncrementalMessages
from mailsift.sources.snapshots import Snapshot
from tests.support import plain
from tests.support.compare import assert_same_rows
from tests.support.mail import message


def write(root: Path, **subjects: str) -> None:
    """Write one message file per keyword argument, e.g. ``ham_1`` to ``root/ham/1``."""
    for name, subject in subjects.items():
        file = root / name.replace("_", "/")
        file.parent.mkdir(exist_ok=True)
        file.write_text(message(subject))


@pytest.fixture
def sync(spark, tmp_path, monkeypatch):
    """Provide a function that syncs and verifies a model, returning the result and files read."""
    original_with_text = manifest.with_text
    opened_paths = []

    def spy_with_text(files, charsets):
        opened_paths[:] = sorted(row.file_path for row in files.collect())
        return original_with_text(files, charsets)

    def run_sync(**options) -> tuple:
        paths = (f"{tmp_path}/{name}" for name in ("model", "ham", "spam"))
        result = sync_word_model(spark, *paths, **options)
        files = [*tmp_path.glob("ham/*"), *tmp_path.glob("spam/*")]
        texts = (
            (file.parent.name, file.read_text(options.get("charsets", "UTF-8")))
            for file in files
        )
        reference_model = plain.WordModel(texts)
        stats = result.model.stats
        assert_same_rows(result.model.terms, reference_model.rows())
        assert [stats.spam_terms, stats.ham_terms] == list(
            map(len, reference_model.counts.values())
        )
        return result, opened_paths

    monkeypatch.setattr(manifest, "with_text", spy_with_text)
    for name in ("ham", "spam"):
        (tmp_path / name).mkdir()
    return run_sync


def test_listing_is_distributed_and_returns_each_file_once(spark, tmp_path):
    write(tmp_path, **{f"inbox_{n}": "hello" for n in range(200)})
    (tmp_path / "inbox" / ".hidden").write_text("no message")
    files_df = listing.list_messages(spark, {f"{tmp_path}/inbox": None})
    rows = files_df.select("file_path", F.spark_partition_id().alias("task")).collect()
    assert sorted(row.file_path for row in rows) == sorted(
        f"inbox/{n}" for n in range(200)
    )
    assert len({row.task for row in rows}) >= 8
    entries = listing._list_remote_entries(f"file:{tmp_path}/inbox")
    assert {(name, get_status()[0]) for name, get_status in entries} == {
        (str(n), len(message("hello"))) for n in range(200)
    }


def test_incremental_listing_skips_most_unchanged_files(spark, tmp_path):
    def poll() -> tuple[list[str], int]:
        snapshot = Snapshot.latest(spark, f"{tmp_path}/output")
        increment = IncrementalMessages.find(snapshot, f"{tmp_path}/inbox")
        increment.recorded_in(snapshot).publish()
        return (
            sorted(row.file_path for row in increment.new.collect()),
            increment.listed.count(),
        )

    write(tmp_path, **{f"inbox_{n}": "old" for n in range(3000)})
    (tmp_path / "inbox" / "slow").touch()
    assert len(poll()[0]) == 3000
    colliding_id = next(
        n
        for n in range(3000, 10**7)
        if listing._hash_to_bucket(str(n)) == listing._hash_to_bucket("7")
    )
    write(tmp_path, inbox_slow="filled at last", **{f"inbox_{colliding_id}": "new"})
    new_paths, listed_count = poll()
    assert (
        new_paths == [f"inbox/{colliding_id}", "inbox/slow"] and 2 < listed_count < 10
    )
    assert poll() == ([], 0)


def test_sync_reads_only_changed_files_and_subtracts_deleted_files(
    spark, tmp_path, sync
):
    write(
        tmp_path,
        ham_1="notes",
        ham_2="lunch",
        ham_3="win win",
        ham_4="old",
        ham_5="same",
    )
    first, _ = sync()
    assert first.accuracy is None

    original_stat = (tmp_path / "ham/2").stat()
    write(tmp_path, ham_2="party", ham_5="same", spam_6="cash now")
    os.utime(
        tmp_path / "ham/2", ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns)
    )
    (tmp_path / "ham/3").rename(tmp_path / "spam/3")
    (tmp_path / "ham/4").unlink()
    second, opened_paths = sync()
    assert (second.accuracy, opened_paths) == (
        1,
        ["ham/2", "ham/5", "spam/3", "spam/6"],
    )
    expected = [("ham/1", "kept", 1), ("ham/2", "changed", 1), ("ham/3", "removed", 0)]
    expected += [("ham/4", "removed", 0), ("ham/5", "kept", 1)]
    expected += [("spam/3", "added", 2), ("spam/6", "added", 2)]
    assert_same_rows(second.files.drop("label"), expected)

    third, opened_paths = sync()
    assert not opened_paths and {row.outcome for row in third.files.collect()} == {
        "kept"
    }
    assert (third.accuracy, Snapshot.latest(spark, f"{tmp_path}/model").version) == (
        1,
        2,
    )
    assert WordModel.load(spark, f"{tmp_path}/model").stats == second.model.stats


def test_interrupted_sync_does_not_double_count_files(tmp_path, sync, crash_on_publish):
    sync()
    write(tmp_path, ham_1="café", spam_2="win")
    for after_publish in (False, True):
        crash_on_publish(after_publish)
        with pytest.raises(RuntimeError, match="simulated crash"):
            sync()
    assert not sync()[1]
    assert sync(charsets="ISO-8859-1")[1] == ["ham/1", "spam/2"]
