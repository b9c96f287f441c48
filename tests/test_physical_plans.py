"""Tests for the physical plan properties that performance at scale depends on."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrame

from mailsift import HashedModel
from mailsift.operators.counting import count_terms
from mailsift.operators.feedback import KnownMail, apply_reports
from mailsift.queries import insights, shared, validation
from mailsift.session import changed_settings
from mailsift.sources.snapshots import Snapshot
from mailsift.sources.tables import read_table, read_tables


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    plan = buffer.getvalue()
    assert not re.search("CartesianProduct|BroadcastNestedLoopJoin|EvalPython", plan)
    return plan


def get_shuffled_columns(df: DataFrame) -> list[str]:
    """Return the input column list of each shuffle exchange in the physical plan."""
    return re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", get_physical_plan(df))


def test_count_terms_prunes_columns_and_shuffles_only_partial_sums(spark, sample_dir):
    counts_df = count_terms(shared.corpus_records(spark, sample_dir))
    plan = get_physical_plan(counts_df)
    assert "ReadSchema: struct<label:string,raw:string>" in plan
    assert "PushedFilters: [In(label" in plan
    assert plan.count("regexp_extract_all") == 1
    (columns,) = get_shuffled_columns(counts_df)
    assert re.fullmatch(r"\[term#\d+, sum#\d+L, sum#\d+L\]", columns)


@pytest.mark.parametrize("kind", ["word", "hashed"])
def test_classify_shuffles_once_without_message_bodies(spark, sample_dir, kind):
    if kind == "word":
        model = shared.word_model(spark, sample_dir)
    else:
        model = HashedModel.fit(shared.corpus_subjects(spark, sample_dir))
    verdicts_df = model.classify(read_table(spark, sample_dir, "inbox_mail"))
    assert len(get_shuffled_columns(verdicts_df)) == 1
    assert "partial_first(subject" in get_physical_plan(
        verdicts_df
    ) and "first(raw" not in get_physical_plan(verdicts_df)


def test_random_split_prunes_raw_text_and_avoids_shuffle(spark, sample_dir):
    split_df = validation.split_random(spark, sample_dir)
    assert "raw" not in get_physical_plan(split_df) and not get_shuffled_columns(
        split_df
    )


def test_shuffle_records_sends_only_block_totals_to_single_partition(spark, sample_dir):
    plan = get_physical_plan(validation.shuffle_records(spark, sample_dir))
    (columns,) = re.findall(r"Input \[\d+\]: (.*)\nArguments: SinglePartition", plan)
    assert "msg_id" not in columns


def test_digest_applies_per_mailbox_limit_before_shuffle(spark, sample_dir):
    assert "row_number(), 5, Partial" in get_physical_plan(
        insights.mailbox_spam_digest(spark, sample_dir)
    )


def test_apply_reports_does_not_shuffle_text_of_unchanged_mail(
    spark, sample_dir, tmp_path
):
    labeled_df, inbox_df, reports_df = read_tables(
        spark, sample_dir, "labeled_mail", "inbox_mail", "mail_reports"
    )
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        corpus = Snapshot.latest(spark, str(tmp_path))
        _, changed_df = apply_reports(
            corpus, KnownMail(labeled_df, inbox_df, "raw"), reports_df
        )
        plan_nodes = re.findall(
            r"(?m)^\(\d+\) (\w+).*\n(.*)", get_physical_plan(changed_df)
        )
    text_scan_indices = [
        i
        for i, (name, detail) in enumerate(plan_nodes)
        if name == "Scan" and "raw#" in detail
    ]
    assert len(text_scan_indices) == 2
    for scan_index in text_scan_indices:
        downstream_nodes = " ".join(name for name, _ in plan_nodes[scan_index:])
        assert (
            re.search(r"\w*Join|\bExchange|Aggregate|Sort", downstream_nodes)[0]
            == "BroadcastHashJoin"
        )
