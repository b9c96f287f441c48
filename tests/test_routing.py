"""Tests for the resumable backfill that partitions mail by verdict and date."""

from __future__ import annotations

import pytest

from mailsift import read_published
from mailsift.plans.routing import route_mail
from mailsift.queries.shared import word_model
from mailsift.sources.mail import MESSAGES_TABLE
from mailsift.sources.tables import read_table
from tests.support import plain
from tests.support.compare import assert_same_rows
from tests.support.mail import timestamp_at, frame, message, read_rows


def test_backfill_resumes_after_crash_and_routes_each_message_once(
    spark, awkward_dir, tmp_path, crash_on_publish
):
    model = word_model(spark, awkward_dir)
    inbox_df = read_table(spark, awkward_dir, "inbox_mail")
    output_path = str(tmp_path)
    first_days = route_mail(model, inbox_df, output_path, days_per_step=2, max_steps=1)
    crash_on_publish()
    with pytest.raises(RuntimeError):
        route_mail(model, inbox_df, output_path, days_per_step=2)
    remaining_days = route_mail(model, inbox_df, output_path, days_per_step=3)

    assert (len(first_days), len(remaining_days)) == (2, 5) and max(first_days) < min(
        remaining_days
    )
    assert len(list(tmp_path.glob(f"*/folder=spam/received_on={first_days[0]}"))) == 1
    files_before = set(tmp_path.rglob("*"))
    assert (
        route_mail(model, inbox_df, output_path) == []
        and set(tmp_path.rglob("*")) == files_before
    )

    reference_model = plain.WordModel(
        (m["label"], m["raw"]) for m in read_rows(awkward_dir, "labeled_mail")
    )
    expected = {
        (
            *row.values(),
            row["received_at"].date(),
            reference_model.score(row["raw"])[2] or "unsorted",
        )
        for row in read_rows(awkward_dir, "inbox_mail")
    }
    assert_same_rows(read_published(spark, output_path, MESSAGES_TABLE), expected)


def test_empty_inbox_produces_empty_table(spark, awkward_dir, tmp_path):
    inbox_df = read_table(spark, awkward_dir, "inbox_mail").limit(0)
    route_mail(word_model(spark, awkward_dir), inbox_df, str(tmp_path))
    assert read_published(spark, str(tmp_path), MESSAGES_TABLE).isEmpty()


def test_backfill_skips_days_after_cutoff_and_routes_late_arriving_mail(
    spark, awkward_dir, tmp_path, caplog
):
    def route(*ids_and_days: tuple[int, int]) -> list:
        rows = [
            (msg_id, 1, None, timestamp_at(days=day), message("win"))
            for msg_id, day in ids_and_days
        ]
        inbox_df = frame(spark, "inbox_mail", rows)
        return route_mail(
            model, inbox_df, str(tmp_path), last_day=timestamp_at(days=1).date()
        )

    model = word_model(spark, awkward_dir)
    assert route((1, 0), (2, 1), (3, 2)) == [
        timestamp_at().date(),
        timestamp_at(days=1).date(),
    ]
    assert route((1, 0), (2, 1), (3, 2), (4, 0), (1, 0)) == [timestamp_at().date()]
    assert f"finished days: {timestamp_at().date()}" in caplog.text
    routed_df = read_published(spark, str(tmp_path), MESSAGES_TABLE).select("msg_id")
    assert_same_rows(routed_df, [(1,), (2,), (4,)])
