"""The word classifier's two entry points: build a model, and classify mail with it."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, get_args

from pyspark.sql import DataFrame, SparkSession

from mailsift.errors import InputError, UnknownTermError
from mailsift.models.word import WordModel
from mailsift.operators.metrics import accuracy
from mailsift.operators.reading import (
    CharsetCounts,
    MessageCounter,
    count_charsets_by_folder,
)
from mailsift.plans import VERDICTS_TABLE
from mailsift.sources.charsets import CharsetNames
from mailsift.sources.mail import MessageFiles, read_incoming_mail, labeled_input
from mailsift.sources.snapshots import Snapshot, publish_table

logger = logging.getLogger(__name__)

UnknownPolicy = Literal["score", "hold", "fail"]


@dataclass(frozen=True)
class WordBuild:
    """A trained word model with its training accuracy and input message counts."""

    model: WordModel
    accuracy: float
    messages_read: dict[str, int]
    # Message counts per class and charset, if charsets were specified.
    charsets_read: CharsetCounts


def build_word_model(
    spark: SparkSession,
    model_path: str,
    *,
    table: str | None = None,
    ham_folder: str | None = None,
    spam_folder: str | None = None,
    compat: bool = False,
    as_text: bool = False,
    charsets: CharsetNames = None,
    term_buckets: int = 0,
) -> WordBuild:
    """Train a word model from a table or two class folders, overwriting any existing model.

    The model is saved as a folder, or with ``as_text`` as a single file in the exchange format.
    Each message file is decoded with the first of ``charsets`` that succeeds. For
    ``term_buckets``, see ``WordModel.from_counts``.
    """
    if as_text and term_buckets:
        raise InputError("a model that is one text file has no buckets")
    counter = MessageCounter(charsets)
    mail = labeled_input(spark, table, ham_folder, spam_folder, charsets)
    records = counter.stage_records(mail, compat)
    logger.info(
        "messages read per class: %s", counter.by_charset() or counter.by_class()
    )
    model = WordModel.fit(
        records, compat, None if as_text else model_path, term_buckets
    )
    if as_text:
        model.export_text(model_path)
    train_accuracy = accuracy(model.score_training_records(records))
    result = WordBuild(model, train_accuracy, counter.by_class(), counter.by_charset())
    logger.info(
        "word model saved at %s; training accuracy %.4f", model_path, result.accuracy
    )
    return result


def classify_with_word_model(
    spark: SparkSession,
    model_path: str,
    output_path: str,
    *,
    table: str | None = None,
    folder: str | Sequence[str] | None = None,
    files: MessageFiles | None = None,
    unknown: UnknownPolicy = "score",
    compat_text: bool = False,
    charsets: CharsetNames = None,
) -> DataFrame:
    """Classify a table, folders or named files with a saved model, and publish the verdicts.

    ``unknown`` controls how out-of-vocabulary terms are handled. "score" gives them a count
    of 0. "hold" quarantines the message and partitions the verdicts by ``status``.
    "fail" aborts the job before anything is published. If ``charsets`` is set, each verdict
    includes the charset used to decode its file.
    """
    if unknown not in get_args(UnknownPolicy):
        raise InputError(
            f"unknown must be one of {get_args(UnknownPolicy)}, not {unknown!r}"
        )
    model = WordModel.load(spark, model_path, compat_text)
    mail = read_incoming_mail(spark, table, folder, files, charsets)
    if unknown == "score":
        verdicts = publish_table(model.classify(mail), output_path, VERDICTS_TABLE)
    else:
        verdicts = _publish_strictly(model, mail, output_path, unknown)
    if folder and charsets:
        logger.info("messages read per folder: %s", count_charsets_by_folder(verdicts))
    return verdicts


def _publish_strictly(
    model: WordModel, mail: DataFrame, output_path: str, unknown: UnknownPolicy
) -> DataFrame:
    snapshot = Snapshot.blank(mail.sparkSession, output_path)
    snapshot = snapshot.put(VERDICTS_TABLE, model.classify_strictly(mail), ["status"])
    verdicts = snapshot.table(VERDICTS_TABLE)
    if unknown == "fail" and (
        row := verdicts.filter("status = 'unknown_term'").first()
    ):
        raise UnknownTermError(
            f"message {row.msg_id} has unknown token {row.first_unknown!r}"
        )
    snapshot.publish()
    return verdicts
