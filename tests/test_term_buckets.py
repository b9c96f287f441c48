"""Tests for word models with a bucketed terms table."""

from __future__ import annotations

import re

import pytest

from mailsift import WordModel
from mailsift.models.word_updates import apply_count_deltas
from mailsift.operators.lookup import BUDGET_SETTING
from mailsift.queries.shared import corpus_records
from mailsift.session import changed_settings
from mailsift.sources.snapshots import Snapshot
from mailsift.sources.tables import read_table, create_small_df
from tests.support.compare import assert_same_rows
from tests.test_physical_plans import get_physical_plan, get_shuffled_columns

NO_BROADCAST_SETTINGS = {
    BUDGET_SETTING: "2000",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def paths(spark, awkward_dir, tmp_path) -> list[str]:
    """Return the paths of an unbucketed and a bucketed copy of the same model."""
    unbucketed_path = f"{tmp_path}/plain"
    bucketed_path = f"{tmp_path}/it's bucketed"
    WordModel.fit(corpus_records(spark, awkward_dir), path=unbucketed_path).save(
        bucketed_path, buckets=5
    )
    return [unbucketed_path, bucketed_path]


def test_shuffles_only_tokens_when_model_exceeds_broadcast_budget(
    spark, awkward_dir, paths
):
    inbox_df = read_table(spark, awkward_dir, "inbox_mail")
    with changed_settings(spark, NO_BROADCAST_SETTINGS):
        unbucketed_df, bucketed_df = (
            WordModel.load(spark, path).classify(inbox_df) for path in paths
        )
        assert any(
            "_log_spam" in columns for columns in get_shuffled_columns(unbucketed_df)
        )
        assert not any(
            "_log_spam" in columns for columns in get_shuffled_columns(bucketed_df)
        )
        assert "Bucketed: true" in get_physical_plan(bucketed_df)
        assert_same_rows(bucketed_df, unbucketed_df)
    assert not spark.catalog.listTables()


def test_shuffles_only_tokens_and_changed_terms_after_updates(
    spark, awkward_dir, paths
):
    inbox_df = read_table(spark, awkward_dir, "inbox_mail")
    schema = "term string, spam_count bigint, ham_count bigint"
    for deltas in (
        [("win", 7, 1), ("fresh", 2, 0)],
        [("fresh", -2, 0), ("notes", 0, 9)],
    ):
        for snapshot in (Snapshot.latest(spark, path) for path in paths):
            apply_count_deltas(
                snapshot, create_small_df(spark, deltas, schema)
            ).publish()
        expected = WordModel.load(spark, paths[0]).classify(inbox_df).collect()
        # Spark may or may not auto-broadcast the changed terms, so cover both cases.
        for threshold in ("-1", "600"):
            settings = NO_BROADCAST_SETTINGS | {
                "spark.sql.autoBroadcastJoinThreshold": threshold
            }
            with changed_settings(spark, settings):
                bucketed_df = WordModel.load(spark, paths[1]).classify(inbox_df)
                assert not any(
                    "_log_spam" in columns
                    for columns in get_shuffled_columns(bucketed_df)
                )
                assert set(
                    re.findall(r"Bucketed: (\w+)", get_physical_plan(bucketed_df))
                ) == {"true"}
                assert_same_rows(bucketed_df, expected)
    assert len(Snapshot.latest(spark, paths[1]).folders("terms")) == 3


def test_updates_and_compaction_preserve_bucketing_and_counts(
    spark, paths, monkeypatch
):
    monkeypatch.setattr("mailsift.sources.snapshots.MERGE_FAN_IN", 3)
    schema = "term string, spam_count bigint, ham_count bigint"
    tokens_df = create_small_df(
        spark, [("win",), ("fresh",), ("notes",), ("absent",)], "term string"
    )
    for deltas in ([("win", 1, 1), ("fresh", 2, 0)], [("fresh", -2, 0)]):
        for snapshot in (Snapshot.latest(spark, path) for path in paths):
            apply_count_deltas(
                snapshot, create_small_df(spark, deltas, schema)
            ).publish()
        with changed_settings(spark, NO_BROADCAST_SETTINGS):
            unbucketed_df, bucketed_df = (
                tokens_df.join(WordModel.load(spark, path).terms, "term")
                for path in paths
            )
            assert_same_rows(bucketed_df, unbucketed_df)
            assert "Bucketed: true" in get_physical_plan(bucketed_df)
    assert len(Snapshot.latest(spark, paths[1]).folders("terms")) == 1
