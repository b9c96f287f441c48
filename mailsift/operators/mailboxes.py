"""Enrich messages with attributes of the mailbox they were delivered to."""

from __future__ import annotations

from pyspark.sql import DataFrame

from mailsift.operators.lookup import Lookup


def with_mailbox(messages: DataFrame, mailboxes: DataFrame, *columns: str) -> DataFrame:
    """Add ``columns`` from ``mailboxes``, with nulls where the mailbox is null or unknown.

    Uses a skew-resistant join because a catch-all mailbox can receive much of the mail.
    """
    return Lookup.measured(
        mailboxes.select("mailbox_id", *columns), "mailbox_id"
    ).attach(messages)
