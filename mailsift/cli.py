"""The command line.

Every command prints one JSON line with its ``status`` and figures, and exits with 0 on success
or 1 on failure, so that a scheduler can act on it.
"""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date, datetime
from typing import Any, get_args

from pyspark.sql import DataFrame, SparkSession

from mailsift.errors import MailsiftError
from mailsift.functions.hashing import HASH_FUNCTIONS
from mailsift.functions.verdicts import folder_for
from mailsift.models.word import WordModel
from mailsift.operators.reading import count_charsets_by_folder
from mailsift.operators.records import extract_distinct_subjects
from mailsift.plans import (
    erasure,
    feedback,
    folders,
    hashed,
    model_files,
    promotion,
    routing,
    syncing,
    word,
)
from mailsift.queries.catalog import all_queries
from mailsift.session import build_session
from mailsift.sources.mail import get_folder_labels, labeled_input
from mailsift.sources.scratch import scratch_scope
from mailsift.sources.snapshots import Snapshot, publish_table
from mailsift.sources.tables import read_table, read_tables
from mailsift.streaming.batches import run_available_now
from mailsift.streaming.classify import write_file_verdicts

logger = logging.getLogger(__name__)

RESULT_TABLE = "result"

Report = dict[str, Any]


def word_build(spark: SparkSession, **options: Any) -> Report:
    """Build a word model from labelled mail."""
    build = word.build_word_model(spark, **options)
    return {
        "accuracy": build.accuracy,
        **asdict(build.model.stats),
        **_input_report(build),
    }


def word_sync(spark: SparkSession, **options: Any) -> Report:
    """Bring a word model up to date with its class folders, opening only the changed files."""
    sync = syncing.sync_word_model(spark, **options)
    outcomes = dict(sync.files.groupBy("outcome").count().collect())
    return {"accuracy": sync.accuracy, **asdict(sync.model.stats), "files": outcomes}


def word_predict(spark: SparkSession, **options: Any) -> Report:
    """Classify mail with a saved word model."""
    return _verdict_report(word.classify_with_word_model(spark, **options), options)


def word_catch_up(spark: SparkSession, model_path: str, **options: Any) -> Report:
    """Classify the files that have appeared in a folder since this command last ran."""
    model = WordModel.load(spark, model_path)
    run_available_now(write_file_verdicts(model, **options))
    return {"version": Snapshot.latest(spark, options["output_path"]).version}


def hashed_build(spark: SparkSession, **options: Any) -> Report:
    """Build a hashed model from labelled mail."""
    build = hashed.build_hashed_model(spark, **options)
    return {"accuracy_pct": build.accuracy_pct, **_input_report(build)}


def hashed_predict(spark: SparkSession, **options: Any) -> Report:
    """Classify mail with a saved hashed model."""
    return _verdict_report(hashed.classify_with_hashed_model(spark, **options), options)


def import_folders(
    spark: SparkSession, ham_folder: str, spam_folder: str, **options: Any
) -> Report:
    """Turn a ham and a spam folder into a table that the build commands accept."""
    mail = folders.import_folders(
        spark, get_folder_labels(ham_folder, spam_folder), **options
    )
    return {"messages": mail.count()}


def learn_reports(spark: SparkSession, model_path: str, data_dir: str) -> Report:
    """Update a saved word model from the users' reports that it has not seen yet."""
    tables = read_tables(spark, data_dir, "labeled_mail", "inbox_mail", "mail_reports")
    return asdict(feedback.update_word_model(model_path, *tables).model.stats)


def retrain(
    spark: SparkSession,
    model_path: str,
    candidate_path: str,
    data_dir: str,
    cutoff: datetime,
) -> Report:
    """Retrain on users' reports, and put the new word model live only if it tests better."""
    tables = read_tables(spark, data_dir, "labeled_mail", "inbox_mail", "mail_reports")
    trial = promotion.retrain_and_promote(model_path, candidate_path, *tables, cutoff)
    return {"models": [row.asDict() for row in trial.collect()]}


def refresh_models(spark: SparkSession, data_dir: str, output_path: str) -> Report:
    """Teach the deployed model files their mailboxes' reports, and write the new files."""
    tables = read_tables(
        spark, data_dir, "model_files", "mailboxes", "inbox_mail", "mail_reports"
    )
    refresh = model_files.refresh_model_files(*tables, output_path)
    return {
        "models_written": refresh.files.count(),
        "unusable_models": refresh.unusable_models,
        "overflowing_models": refresh.overflowing.count(),
    }


def erase_closed(spark: SparkSession, data_dir: str, **paths: str) -> Report:
    """Erase the mail of closed mailboxes from a corpus and all that goes with it."""
    stores = erasure.MailStores(
        **{name.removesuffix("_path"): it for name, it in paths.items()}
    )
    tables = read_tables(spark, data_dir, "mailboxes", "labeled_mail", "inbox_mail")
    return asdict(
        erasure.erase_messages(stores, erasure.find_closed_mailbox_mail(*tables))
    )


def write_subjects(spark: SparkSession, output_path: str, **options: Any) -> Report:
    """Replace a folder's ham.txt and spam.txt by the distinct subjects of labelled mail."""
    lists = hashed.write_subjects(
        extract_distinct_subjects(labeled_input(spark, **options)), output_path
    )
    return {"subjects": dict(lists.groupBy("label").count().collect())}


def route(
    spark: SparkSession, model_path: str, data_dir: str, **options: Any
) -> Report:
    """File incoming mail by verdict and day, resuming where an earlier run stopped."""
    model = WordModel.load(spark, model_path)
    inbox = read_table(spark, data_dir, "inbox_mail")
    finished = routing.finished_days(Snapshot.latest(spark, options["output_path"]))
    filed = routing.route_mail(model, inbox, **options)
    return {
        "days_filed": len(filed),
        "late_days": [str(day) for day in filed if day in finished],
    }


def query(spark: SparkSession, name: str, data_dir: str, output_path: str) -> Report:
    """Run a ready-made query on a data folder, and publish its result."""
    result = all_queries()[name](spark, data_dir)
    return {"rows": publish_table(result, output_path, RESULT_TABLE).count()}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command, and return its exit status."""
    options = vars(_parser().parse_args(arguments))
    command = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("mailsift").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        with scratch_scope(spark):
            report = command(spark, **options)
    except Exception as error:
        if not isinstance(error, MailsiftError):
            logger.exception("the job failed")
        print(json.dumps({"status": "failed", "error": str(error)}))
        return 1
    print(json.dumps({"status": "ok", **report}))
    return 0


def _input_report(build: word.WordBuild | hashed.HashedBuild) -> Report:
    by_charset = {"charsets_read": build.charsets_read} if build.charsets_read else {}
    return {"messages_read": build.messages_read, **by_charset}


def _verdict_report(verdicts: DataFrame, options: dict[str, Any]) -> Report:
    report = {
        "verdicts": dict(verdicts.groupBy(folder_for("verdict")).count().collect())
    }
    if {"folder", "charsets"} <= options.keys():
        report["charsets_read"] = count_charsets_by_folder(verdicts)
    return report


_build_parser: dict[str, dict[str, Any]] = {
    "--model": {"dest": "model_path", "help": "model folder or text file"},
    "--output": {"dest": "output_path", "help": "folder to publish to"},
    "--data": {"dest": "data_dir", "help": "folder of Parquet tables"},
    "--table": {"help": "table of mail"},
    "--folder": {"help": "folder of mail to classify, one message per file"},
    "--charset": {
        "dest": "charsets",
        "nargs": "+",
        "help": "charsets to try on each file in turn",
    },
    "--file": {"dest": "files", "nargs": "+", "help": "message files to classify"},
    "--ham": {"dest": "ham_folder", "help": "folder of ham, one message per file"},
    "--spam": {"dest": "spam_folder", "help": "folder of spam, one message per file"},
    "--compat": {"action": "store_true", "help": "follow the legacy filter's rules"},
    "--as-text": {"action": "store_true", "help": "save the model as one text file"},
    "--compat-text": {
        "action": "store_true",
        "help": "the text model file is a compat model",
    },
    "--unknown": {
        "choices": get_args(word.UnknownPolicy),
        "help": "what an unknown word does",
    },
    "--subjects": {"dest": "subjects_path", "help": "folder of the subjects as text"},
    "--train-share": {"type": float, "help": "share of the subjects to train on"},
    "--buckets": {"type": int, "help": "number of hash buckets"},
    "--hashing": {"choices": HASH_FUNCTIONS, "help": "how a word finds its bucket"},
    "--term-buckets": {"type": int, "help": "files to hash a large model's terms into"},
    "--corpus": {"dest": "corpus_path", "help": "folder of the stored corpus"},
    "--verdicts": {"dest": "verdicts_path", "help": "folder of the published verdicts"},
    "--reports": {"dest": "reports_path", "help": "folder of the published reports"},
    "--smoothing": {"type": float, "help": "count added to every bucket"},
    "--seed": {"type": int, "help": "seed of the split"},
    "--days-per-step": {
        "type": int,
        "help": "days to file between two points of resumption",
    },
    "--last-day": {
        "type": date.fromisoformat,
        "help": "the last day whose mail is complete",
    },
    "--candidate": {"dest": "candidate_path", "help": "folder for the retrained model"},
    "--cutoff": {
        "type": datetime.fromisoformat,
        "help": "UTC time that parts training from test",
    },
}

_LABELED_INPUT = ("--table", "--ham", "--spam", "--charset")
_INCOMING_INPUT = ("--table", "--folder", "--file", "--charset")
_HASHED_SETTINGS = ("--train-share", "--buckets", "--hashing", "--smoothing", "--seed")


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="mailsift", description="Sort mail into spam and ham."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable[..., Report], required: Sequence[str], *optional: str
    ) -> argparse.ArgumentParser:
        # Options that are left out stay unset, so the jobs' own defaults apply.
        subparser = commands.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            argument_default=argparse.SUPPRESS,
        )
        subparser.set_defaults(command=command)
        for flag in (*required, *optional):
            subparser.add_argument(
                flag, required=flag in required, **_build_parser[flag]
            )
        return subparser

    add(
        word_build,
        ["--model"],
        *_LABELED_INPUT,
        "--compat",
        "--as-text",
        "--term-buckets",
    )
    add(word_sync, ["--model", "--ham", "--spam"], "--charset")
    add(
        word_predict,
        ["--model", "--output"],
        *_INCOMING_INPUT,
        "--unknown",
        "--compat-text",
    )
    add(word_catch_up, ["--model", "--folder", "--output"], "--charset")
    add(
        hashed_build,
        ["--model"],
        *_LABELED_INPUT,
        "--compat",
        "--subjects",
        *_HASHED_SETTINGS,
    )
    add(hashed_predict, ["--model", "--output"], *_INCOMING_INPUT)
    add(import_folders, ["--ham", "--spam", "--output"], "--charset")
    add(learn_reports, ["--model", "--data"])
    add(retrain, ["--model", "--candidate", "--data", "--cutoff"])
    add(refresh_models, ["--data", "--output"])
    add(
        erase_closed,
        ["--data", "--corpus", "--model", "--subjects", "--verdicts", "--reports"],
    )
    add(write_subjects, ["--output"], *_LABELED_INPUT)
    add(route, ["--model", "--data", "--output"], "--days-per-step", "--last-day")
    add(query, ["--data", "--output"]).add_argument(
        "name", choices=all_queries(), metavar="name"
    )
    return parser
