"""Apply the word classifier to any table of texts, treating each full text as a subject."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.functions.text import tokenize, trim_blanks
from mailsift.labels import CLASSES
from mailsift.models.word import WordModel
from mailsift.operators.records import filter_labeled


def classify_texts(
    df: DataFrame, id_column: str, text_column: str, label_column: str
) -> DataFrame:
    """Fit on the rows labelled ham or spam, and classify the remaining rows.

    Returns the id, which must be unique, with ``token_count, log_spam, log_ham, verdict``.
    Scores are computed in log space, so they stay finite for texts of any length.
    """
    records = df.select(
        F.col(id_column).alias("text_id"),
        F.col(label_column).alias("label"),
        tokenize(trim_blanks(text_column)).alias("tokens"),
    )
    model = WordModel.fit(filter_labeled(records))
    unlabeled = records.filter(F.isnull("label") | ~F.col("label").isin(*CLASSES)).drop(
        "label"
    )
    return model.score(unlabeled, ["text_id"]).withColumnRenamed("text_id", id_column)
