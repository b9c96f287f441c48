"""Tests for importing and merging model files. The malformed files are synthetic."""

from __future__ import annotations

from mailsift import WordModel
from mailsift.models.word import WordStats
from mailsift.models.word_sets import STATS_TABLE
from mailsift.plans.model_files import (
    REJECTS_TABLE,
    import_model_files,
    merge_model_files,
)
from tests.support.compare import assert_same_rows
from tests.support.mail import frame

FILES = [
    (1, "0.25\n0.75\n7\n8\n9\nwin;1;0\n\n;1;1\nwin;2\nwin;-2;1\nwin;4;0\nnil;0;0\n"),
    (2, "0.5\n0.5\n1\n1\n2\nwin;1;0\nnotes;0;3;ignored"),
    (3, "0.5\n0.5\n1\n0\n1\nwin;100;0\nbad line"),
    (4, None),
]


def test_import_records_reason_for_each_rejection(spark, tmp_path):
    imported = import_model_files(frame(spark, "model_files", FILES), str(tmp_path))
    stats_df = imported.table(STATS_TABLE)
    assert_same_rows(stats_df, [(1, 7, 8, 9, 0.75, 0.25), (2, 1, 1, 2, 0.5, 0.5)])
    assert_same_rows(
        imported.table(REJECTS_TABLE),
        [
            (1, 7, "", "blank line"),
            (1, 8, ";1;1", "empty term"),
            (1, 9, "win;2", "too few fields"),
            (1, 10, "win;-2;1", "invalid count"),
            (3, None, None, "invalid ham_terms"),
            (4, None, None, "invalid p_ham"),
        ],
    )


def test_merged_model_loads_as_word_model(spark, tmp_path):
    result = merge_model_files(frame(spark, "model_files", FILES), str(tmp_path))
    model = WordModel.load(spark, str(tmp_path))
    assert (result.unusable_models, model.stats) == (2, WordStats(1, 1, 2, 0.5, 0.5))
    assert_same_rows(model.terms, [("win", 5, 0, 2), ("notes", 0, 3, 1)])
