"""Tests for the CLI, invoked as a scheduler would invoke it."""

from __future__ import annotations

import json
import os
from pathlib import Path

import pytest

from mailsift import read_published
from mailsift.cli import main
from mailsift.queries.catalog import all_queries
from tests.support.mail import SMALL_CORPUS, message


@pytest.fixture
def run(spark, capsys, tmp_path):
    """Return a CLI runner that expands ``@`` to a directory with ham, spam and inbox folders."""
    for index, (folder, subject) in enumerate(
        [*SMALL_CORPUS, ("inbox", "Win cash now")]
    ):
        (tmp_path / folder).mkdir(exist_ok=True)
        (tmp_path / folder / f"{index}.eml").write_text(message(subject))

    def run_command(command: str) -> tuple[int, dict]:
        status = main([arg.replace("@", f"{tmp_path}/") for arg in command.split()])
        return status, json.loads(capsys.readouterr().out)

    return run_command


@pytest.mark.parametrize("flags", [("", ""), ("--as-text --compat", "--compat-text")])
def test_word_build_and_predict(run, flags):
    status, report = run(
        f"word-build --ham @ham --spam @spam --model @model {flags[0]}"
    )
    assert (status, report["status"], report["accuracy"], report["vocab_size"]) == (
        0,
        "ok",
        1,
        18,
    )
    status, report = run(
        f"word-predict --model @model --folder @inbox --output @out {flags[1]}"
    )
    assert (status, report["verdicts"]) == (0, {"spam": 1})


@pytest.mark.parametrize("kind, flags", [("word", ""), ("hashed", "--train-share 1")])
def test_predict_accepts_one_or_more_files(run, kind, flags):
    run(f"{kind}-build --ham @ham --spam @spam --model @model {flags}")
    predict_cmd = f"{kind}-predict --model @model --output @out --file @ham/3.eml"
    assert run(predict_cmd)[1]["verdicts"] == {"ham": 1}
    assert run(f"{predict_cmd} @spam/0.eml @spam/0.eml")[1]["verdicts"] == {
        "ham": 1,
        "spam": 1,
    }
    status, report = run(f"{predict_cmd} @ham/absent.eml")
    assert status == 1 and "absent.eml" in report["error"]


def test_write_subjects_creates_subject_lists(run, tmp_path):
    _, report = run("write-subjects --ham @ham --spam @spam --output @lists")
    assert report["subjects"] == {"ham": 4, "spam": 3}
    assert "Win cash now\n" in (tmp_path / "lists" / "spam.txt").read_text()


def test_catch_up_classifies_only_new_files_regardless_of_mtime(run, spark, tmp_path):
    run("word-build --ham @ham --spam @spam --model @model")
    catch_up_cmd = "word-catch-up --model @model --folder @inbox --output @out"
    assert [run(catch_up_cmd)[1]["version"] for _ in range(2)] == [1, 1]

    backdated_file = tmp_path / "inbox" / "old.eml"
    backdated_file.write_text(message("meeting notes"))
    os.utime(backdated_file, (86_400, 86_400))
    run(catch_up_cmd)
    verdicts = read_published(spark, str(tmp_path / "out"), "verdicts")
    assert dict(verdicts.select("file_path", "verdict").collect()) == {
        "inbox/7.eml": "spam",
        "inbox/old.eml": "ham",
    }


def test_word_sync_and_predict_with_charsets(run, tmp_path):
    (tmp_path / "inbox" / "old.eml").write_bytes(
        message("café notes").encode("latin-1")
    )
    _, report = run(
        "word-sync --ham @ham --spam @spam --model @model --charset UTF-8 cp1252"
    )
    assert (report["files"], report["vocab_size"]) == ({"added": 7}, 18)
    predict_cmd = "word-predict --model @model --folder @inbox --output @out"
    _, report = run(f"{predict_cmd} --charset UTF-8 cp1252")
    assert report["charsets_read"] == {"inbox": {"UTF-8": 1, "cp1252": 1}}


def test_erase_closed_reports_missing_store(run, awkward_dir):
    store_args = "--corpus @c --model @absent --subjects @s --verdicts @v --reports @r"
    status, report = run(f"erase-closed --data {awkward_dir} {store_args}")
    assert status == 1 and "no model" in report["error"] and "absent" in report["error"]


def test_import_then_hashed_build_and_predict(run):
    assert (
        run("import-folders --ham @ham --spam @spam --output @mail")[1]["messages"] == 7
    )
    _, report = run(
        "hashed-build --table @mail --model @model --train-share 1 --buckets 1000"
    )
    assert report == {
        "status": "ok",
        "accuracy_pct": None,
        "messages_read": {"spam": 3, "ham": 4},
    }
    _, report = run("hashed-predict --model @model --folder @inbox --output @out")
    assert report["verdicts"] == {"spam": 1}


def test_data_directory_commands(run, awkward_dir):
    _, build_report = run(
        f"word-build --table {awkward_dir}/labeled_mail.parquet --model @model"
    )
    command = f"retrain --data {awkward_dir} --model @model --candidate @new --cutoff 2040-01-01"
    assert [model["live"] for model in run(command)[1]["models"]] == [True, False]
    assert (
        run(f"refresh-models --data {awkward_dir} --output @files")[1][
            "unusable_models"
        ]
        > 0
    )
    _, update_report = run(f"learn-reports --data {awkward_dir} --model @model")
    assert update_report["vocab_size"] != build_report["vocab_size"]
    assert (
        run(f"route --data {awkward_dir} --model @model --output @filed")[1][
            "days_filed"
        ]
        == 7
    )
    assert (
        run(f"query messages_per_class --data {awkward_dir} --output @out")[1]["rows"]
        == 4
    )


def test_failure_returns_status_1_and_error_message(run):
    status, report = run("word-build --ham @ham --spam @absent --model @model")
    assert (status, report["status"]) == (1, "failed") and "absent" in report["error"]


def test_query_docs_are_up_to_date():
    docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert all(
        f"| `{name}` | {query.__doc__} |" in docs
        for name, query in all_queries().items()
    )
