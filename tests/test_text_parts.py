"""Tests for multi-part and single-file text output."""

from __future__ import annotations

from pathlib import Path
from threading import Barrier

import pytest

from mailsift import build_hashed_model
from mailsift.errors import InputError
from mailsift.plans.hashed import read_subject_parts
from mailsift.sources import stripes, text_files, text_parts
from mailsift.sources.files import Location
from mailsift.sources.text_parts import read_text_parts, write_text_parts
from tests.support.compare import assert_same_rows
from tests.support.mail import timestamp_at, make_labeled_rows, write_rows

NAMES = ("even", "odd")


def numbers(spark, start: int, end: int, parts: int):
    df = spark.range(start, end, numPartitions=parts)
    return df.selectExpr("IF(id % 2 = 0, 'even', 'odd')", "string(id)")


def read_part_lines(folder: Path) -> list[str]:
    return sorted(
        line
        for part in folder.rglob("part-*")
        for line in part.read_text().splitlines()
    )


def test_overwrite_with_smaller_output_removes_stale_lines(spark, tmp_path):
    folder = Location(spark, str(tmp_path))
    write_text_parts(numbers(spark, 0, 100, parts=5), folder, NAMES)
    assert len(list((tmp_path / "odd").iterdir())) == 5
    (tmp_path / "odd" / "notes.txt").write_text("unrelated")

    write_text_parts(numbers(spark, 200, 201, parts=1), folder, NAMES)
    assert_same_rows(read_text_parts(folder, NAMES), [("even", "200")])
    assert read_part_lines(tmp_path) == ["200"]
    assert (tmp_path / "odd" / "notes.txt").read_text() == "unrelated"


def test_failed_write_preserves_existing_output(spark, tmp_path):
    folder = Location(spark, str(tmp_path))
    write_text_parts(numbers(spark, 0, 2, parts=1), folder, NAMES)
    line_expr = "IF(id < 8, 'x', raise_error('crash'))"
    failing_df = spark.range(9, numPartitions=1).selectExpr("'odd'", line_expr)
    with pytest.raises(Exception, match="USER_RAISED"):
        write_text_parts(failing_df, folder, NAMES)
    assert (
        read_part_lines(tmp_path) == ["0", "1"]
        and read_text_parts(folder, NAMES).count() == 2
    )


def test_partially_overwritten_output_is_rejected_until_rewritten(
    spark, tmp_path, monkeypatch
):
    folder = Location(spark, str(tmp_path))
    original_supersede = Location.supersede

    def failing_supersede(part: Location, target: Location) -> None:
        if target.parent.name == "odd":
            raise RuntimeError("simulated crash")
        original_supersede(part, target)

    write_text_parts(numbers(spark, 0, 4, parts=2), folder, NAMES)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(Location, "supersede", failing_supersede)
        write_text_parts(numbers(spark, 4, 6, parts=1), folder, NAMES)
    with pytest.raises(InputError, match="no finished"):
        read_text_parts(folder, NAMES)
    write_text_parts(numbers(spark, 0, 0, parts=1), folder, NAMES)
    assert read_text_parts(folder, NAMES).isEmpty() and not read_part_lines(tmp_path)


def test_read_is_consistent_or_fails_on_concurrent_overwrite(
    spark, tmp_path, monkeypatch
):
    folder = Location(spark, str(tmp_path))
    original_stage = text_parts.stage

    def overwrite_then_stage(lines_df, purpose):
        write_text_parts(numbers(spark, 100, 200, parts=3), folder, NAMES)
        return original_stage(lines_df, purpose)

    write_text_parts(numbers(spark, 0, 2, parts=1), folder, NAMES)
    first_read_df = read_text_parts(folder, NAMES)
    with monkeypatch.context() as patch, pytest.raises(
        InputError, match="was replaced"
    ):
        patch.setattr(text_parts, "stage", overwrite_then_stage)
        read_text_parts(folder, NAMES)
    assert_same_rows(first_read_df, [("even", "0"), ("odd", "1")])
    assert_same_rows(read_text_parts(folder, NAMES), numbers(spark, 100, 200, parts=1))


def test_part_files_are_renamed_concurrently(spark, tmp_path, monkeypatch):
    barrier = Barrier(4, timeout=60)
    original_supersede = Location.supersede

    def blocking_supersede(part: Location, target: Location) -> None:
        if target.name.startswith("part-"):
            barrier.wait()
        original_supersede(part, target)

    monkeypatch.setattr(Location, "supersede", blocking_supersede)
    write_text_parts(
        numbers(spark, 0, 8, parts=4), Location(spark, str(tmp_path)), NAMES
    )
    assert read_part_lines(tmp_path) == [*map(str, range(8))]


def test_hashed_build_scans_input_once_without_concatenating_files(
    spark, tmp_path, monkeypatch
):
    rows = make_labeled_rows(
        [("ham", "  "), ("spam", "!"), ("spam", "a"), ("spam", "a"), ("x", "b")]
    )
    rows.append((9, "ham", 1, timestamp_at(), None))
    table_path = write_rows(tmp_path / "mail.parquet", "labeled_mail", rows)
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_scanned_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    mail_df = spark.read.parquet(table_path)
    mail_df = mail_df.mapInArrow(count_scanned_rows, mail_df.schema)
    monkeypatch.setattr("mailsift.plans.hashed.labeled_input", lambda *_: mail_df)
    monkeypatch.delattr(Location, "can_concat")
    build = build_hashed_model(
        spark, f"{tmp_path}/model", table=table_path, train_share=1
    )
    assert (build.messages_read, build.subjects.count()) == ({"spam": 3, "ham": 2}, 3)
    assert rows_scanned.value == 6
    subjects_df = read_subject_parts(spark, f"{tmp_path}/model/subjects")
    assert_same_rows(subjects_df, [("  ", "ham"), ("", "spam"), ("a", "spam")])


@pytest.mark.parametrize("storage", ["joining", "mounted", "neither"])
def test_single_file_output_contains_header_and_all_lines(
    spark, tmp_path, monkeypatch, storage
):
    monkeypatch.setattr(Location, "can_concat", lambda _: storage == "joining")
    monkeypatch.setattr(text_files, "is_mounted", lambda _: storage == "mounted")
    folder = Location(spark, str(tmp_path))
    headers = {"even": "z\na\n", "odd": "", "none": ""}
    text_files.write_text_files(numbers(spark, 10, 50, parts=4), folder, headers)
    lines = {file.name: file.read_text().splitlines() for file in tmp_path.iterdir()}
    assert lines.keys() == headers.keys() and (lines["even"][:2], lines["none"]) == (
        ["z", "a"],
        [],
    )
    assert sorted(lines["even"][2:]) == [*map(str, range(10, 50, 2))]
    assert sorted(lines["odd"]) == [*map(str, range(11, 50, 2))]


@pytest.mark.parametrize("sizes", [[0], [16, 16], [3, 0, 0, 70, 1, 22, 0]])
def test_stripes_can_span_parts_and_split_multibyte_characters(
    spark, tmp_path, monkeypatch, sizes
):
    monkeypatch.setattr(stripes, "STRIPE_BYTES", 32)
    folder = Location(spark, f"{tmp_path}/100% odd")
    texts = [f"{index}é" * size for index, size in enumerate(sizes)]
    parts = [folder / str(index) for index in range(len(texts))]
    for part, text in zip(parts, texts):
        part.create(text)
    stripes.join_in_stripes(folder / "whole", parts)
    assert (folder / "whole").read_text() == "".join(texts)


def test_concatenation_fails_on_truncated_part(spark, tmp_path, monkeypatch):
    folder = Location(spark, str(tmp_path))
    (folder / "piece").create("abc")
    monkeypatch.setattr(Location, "size", lambda _: 4)
    with pytest.raises(Exception, match="has become shorter"):
        stripes.join_in_stripes(folder / "whole", [folder / "piece"])
