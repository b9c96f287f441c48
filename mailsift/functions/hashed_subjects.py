"""Subject extraction for the hashed classifier.

A subject line is any line whose first word contains "subject". With ``compat``, a line
containing only spaces ends the message, matching the legacy filter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mailsift.functions.text import clean_alphanumeric, split_at_line_ends

KEYWORD = "subject"
MARKER = "Subject: "

_KEYWORD_LINE = rf"[^ \r\n]*?(?i:{KEYWORD})[^\r\n]*"
_LINE_OF_SPACES = r" ++(?![^\r\n])"


def opens_with_keyword(line: Column | str) -> Column:
    """Check whether the text before a line's first space contains ``KEYWORD``, ignoring case."""
    return F.contains(F.lower(F.substring_index(line, " ", 1)), F.lit(KEYWORD))


def remove_marker(line: Column | str) -> Column:
    """Remove every occurrence of ``MARKER`` (case-sensitive) without trimming the line."""
    return F.replace(line, F.lit(MARKER), F.lit(""))


def extract_subject_lines(raw: Column | str, compat: bool = False) -> Column:
    """Return a message's full subject lines in their original order."""
    if compat:
        raw = F.get(F.split(_prepend_newline(raw), rf"[\r\n]{_LINE_OF_SPACES}", 2), 0)
    return F.filter(split_at_line_ends(raw), opens_with_keyword)


def extract_subjects(raw: Column | str, compat: bool = False) -> Column:
    """Return a message's distinct cleaned subjects."""
    return F.array_distinct(
        F.transform(extract_subject_lines(raw, compat), _clean_subject_line)
    )


def extract_first_subject(raw: Column | str, compat: bool = False) -> Column:
    """Return the first subject, cleaned for classification, or null if there is no subject line."""
    # A regex search stops at the first match, whereas splitting would scan the whole body.
    pattern = f"({_KEYWORD_LINE})|{_LINE_OF_SPACES}" if compat else f"({_KEYWORD_LINE})"
    line = F.regexp_extract(_prepend_newline(raw), rf"[\r\n](?:{pattern})", 1)
    return _clean_subject_line(F.nullif(line, F.lit("")))


def _clean_subject_line(line: Column) -> Column:
    return clean_alphanumeric(remove_marker(line))


def _prepend_newline(raw: Column | str) -> Column:
    """Prepend a newline so that patterns need no special case for the first line."""
    return F.concat(F.lit("\n"), raw)
