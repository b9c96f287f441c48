"""Tests for the word classifier in Spark ML pipelines. All mail is synthetic."""

from __future__ import annotations

import pytest
from pyspark.ml import Pipeline, PipelineModel

from mailsift import WordClassifier, WordClassifierModel, WordModel, scratch_scope
from mailsift.errors import InputError
from mailsift.session import changed_settings
from mailsift.sources.tables import read_tables, create_small_df
from tests.support import plain
from tests.support.compare import assert_same_rows
from tests.support.mail import message
from tests.test_physical_plans import get_physical_plan, get_shuffled_columns
from tests.test_term_buckets import NO_BROADCAST_SETTINGS

CORPUS = [
    ("ham", message("lunch notes")),
    ("spam", message("win win cash now")),
    ("unsure", message("lunch")),
    ("ham", None),
]


@pytest.fixture(scope="module")
def fitted(spark) -> WordClassifierModel:
    corpus_df = create_small_df(spark, CORPUS, "folder string, text string")
    return WordClassifier(inputCol="text", labelCol="folder").fit(corpus_df)


@pytest.mark.parametrize("settings", [{"smoothing": 0.5}, {"compat": True}])
def test_saved_pipeline_works_after_scratch_table_cleanup(
    spark, awkward_dir, tmp_path, settings
):
    labeled_df, inbox_df = read_tables(spark, awkward_dir, "labeled_mail", "inbox_mail")
    with scratch_scope(spark):
        pipeline = Pipeline(stages=[WordClassifier(termBuckets=3, **settings)]).fit(
            labeled_df
        )
        pipeline.save(f"{tmp_path}/pipeline")
        expected_df = pipeline.stages[0].word_model.classify(inbox_df)
        columns = expected_df.columns
        expected_rows = expected_df.collect()

    loaded_pipeline = PipelineModel.load(f"{tmp_path}/pipeline")
    model = loaded_pipeline.stages[0].word_model
    assert {name: getattr(model, name) for name in settings} == settings
    assert "Bucketed: true" in get_physical_plan(model.terms.groupBy("term").count())
    assert_same_rows(
        loaded_pipeline.transform(inbox_df).select(*columns).distinct(), expected_rows
    )


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST_SETTINGS])
def test_transform_preserves_duplicates_and_rows_without_ids(spark, fitted, settings):
    raw_messages = [message("win")] * 300 + [message(f"notes {n}") for n in range(40)]
    raw_messages += [None, "", message(""), message("cash " * 5000)]
    mail_df = create_small_df(
        spark, [(raw, "stale") for raw in raw_messages], "text string, verdict string"
    )
    reference_model = plain.WordModel(CORPUS)
    with changed_settings(spark, settings):
        actual_df = fitted.transform(mail_df)
        assert actual_df.columns == [
            "text",
            "subject",
            "log_spam",
            "log_ham",
            "verdict",
        ]
        assert bool(get_shuffled_columns(actual_df)) == bool(settings)
        assert_same_rows(
            actual_df,
            [
                (raw, plain.first(plain.subjects(raw)), *reference_model.score(raw))
                for raw in raw_messages
            ],
        )


def test_model_loaded_from_text_works_as_pipeline_stage(spark, fitted, tmp_path):
    fitted.word_model.export_text(f"{tmp_path}/model.txt")
    imported_model = WordClassifierModel(WordModel.load(spark, f"{tmp_path}/model.txt"))
    mail_df = create_small_df(
        spark, [(message("win"),), (message("notes"),)], "raw string"
    )
    verdicts_df = imported_model.transform(mail_df).select("subject", "verdict")
    assert_same_rows(verdicts_df, [("win", "spam"), ("notes", "ham")])
    assert imported_model.transform(mail_df.filter("false")).isEmpty()


def test_rejects_streaming_input_and_invalid_smoothing(spark, fitted):
    with pytest.raises(InputError, match="foreachBatch"):
        fitted.transform(spark.readStream.format("rate").load())
    for settings in ({"smoothing": 0}, {"smoothing": 2, "compat": True}):
        with pytest.raises(InputError, match="smoothing"):
            WordClassifier(**settings).fit(spark.range(0))
