"""Tests for snapshot publishing and scratch storage."""

from __future__ import annotations

from pathlib import Path
from random import Random
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrameWriter

from mailsift.errors import InputError, OutputExistsError
from mailsift.session import changed_settings
from mailsift.sources.scratch import (
    CHECKPOINT_SETTING,
    RELEASE_SETTING,
    new_scratch_path,
    scratch_scope,
    stage,
    stage_large,
)
from mailsift.sources.snapshots import (
    DELETED_COLUMN,
    Snapshot,
    publish_table,
    read_published,
)
from mailsift.sources.tables import create_small_df
from tests.support.compare import assert_same_rows


def test_draft_snapshot_is_not_visible_until_published(spark, tmp_path):
    path = str(tmp_path)
    publish_table(spark.range(2), path, "numbers")
    draft = (
        Snapshot.latest(spark, path)
        .append("numbers", spark.range(2, 5))
        .with_info(note="new")
    )
    assert draft.table("numbers").count() == 5
    assert read_published(spark, path, "numbers").count() == 2

    draft.publish()
    latest = Snapshot.latest(spark, path)
    assert (latest.version, latest.info) == (2, {"note": "new"})
    assert spark.read.parquet(*latest.folders("numbers")).count() == 5


def test_overwriting_table_does_not_delete_existing_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    previous_df = publish_table(spark.range(2), str(tmp_path), "numbers")
    publish_table(spark.range(7), str(tmp_path), "numbers")
    assert (
        previous_df.count(),
        read_published(spark, str(tmp_path), "numbers").count(),
    ) == (2, 7)
    assert (tmp_path / "notes.txt").read_text() == "kept"
    (superseded_path,) = Snapshot.latest(spark, str(tmp_path)).superseded_folders()
    assert spark.read.parquet(superseded_path).count() == 2


def test_conflicting_concurrent_publish_is_rejected(spark, tmp_path):
    first, second = (
        Snapshot.latest(spark, str(tmp_path)).with_info(writer=n) for n in (1, 2)
    )
    first.publish()
    with pytest.raises(OutputExistsError):
        second.publish()
    assert Snapshot.latest(spark, str(tmp_path)).info == {"writer": 1}


def test_reading_unpublished_table_raises_input_error(spark, tmp_path):
    with pytest.raises(InputError, match="no table 'numbers'"):
        read_published(spark, str(tmp_path), "numbers")


def test_upserts_and_deletes_are_preserved_across_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("mailsift.sources.snapshots.MERGE_FAN_IN", 3)
    rng, expected = Random(1), {}
    for batch_id in range(14):
        changes = [
            (key, batch_id, rng.random() < 0.3) for key in rng.sample(range(12), 4)
        ]
        expected |= {key: None if deleted else value for key, value, deleted in changes}
        changes_df = create_small_df(
            spark, changes, f"key int, value int, {DELETED_COLUMN} boolean"
        ).coalesce(1)
        draft = Snapshot.latest(spark, str(tmp_path)).upsert(
            "pairs", changes_df, ["key"]
        )
        published = draft.append("log", changes_df.select("value")).compact().publish()
        active_rows = [
            (key, value) for key, value in expected.items() if value is not None
        ]
        assert_same_rows(published.table("pairs"), active_rows)

    assert published.version == 14 and published.table("log").count() == 14 * 4
    # Compaction leaves four directories, holding 9, 3, 1 and 1 writes.
    assert len(published.folders("pairs")) == len(published.folders("log")) == 4


def test_scratch_scope_deletes_only_data_staged_inside_it(spark):
    unscoped_df = stage(spark.range(3))
    with scratch_scope(spark):
        scoped_file = Path(urlparse(stage(spark.range(3)).inputFiles()[0]).path)
        assert scoped_file.exists()
    assert not scoped_file.exists() and unscoped_df.count() == 3


def test_stage_large_enables_shuffle_cleanup_unless_overridden(spark, monkeypatch):
    original_parquet = DataFrameWriter.parquet
    observed_settings = []

    def spy_parquet(*args, **kwargs):
        observed_settings.append(spark.conf.get(RELEASE_SETTING))
        original_parquet(*args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    stage_large(spark.range(3), "numbers")
    with changed_settings(spark, {RELEASE_SETTING: "false"}):
        stage_large(spark.range(3), "numbers")
    assert (
        observed_settings == ["true", "false"]
        and spark.conf.get(RELEASE_SETTING, None) is None
    )


def make_fake_cluster_session(settings: dict[str, str]) -> SimpleNamespace:
    context = SimpleNamespace(
        master="yarn", applicationId="app-1", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_scratch_path_on_cluster_requires_shared_checkpoint_dir():
    configured_session = make_fake_cluster_session(
        {CHECKPOINT_SETTING: "hdfs://cluster/shared/"}
    )
    assert new_scratch_path(configured_session, "x").startswith(
        "hdfs://cluster/shared/mailsift-app-1/x-"
    )
    with pytest.raises(InputError, match=CHECKPOINT_SETTING):
        new_scratch_path(make_fake_cluster_session({}), "x")
