"""Text normalization and tokenization."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 17 punctuation marks that the word classifier removes from a subject.
PUNCTUATION_MARKS = ",#;\"'!.[]()+?:/-*"

# A three-character literal, not a regex, that compat mode treats as a space.
COMPAT_SPACE = r"\s+"


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.get(F.transform(F.array(value), func), 0)


def trim_blanks(text: Column | str) -> Column:
    """Strip leading and trailing spaces and control characters (U+0000 to U+0020)."""
    return F.regexp_extract(text, r"(?s)[^\x00-\x20](?:.*[^\x00-\x20])?", 0)


def normalize_whitespace(text: Column | str, compat: bool = False) -> Column:
    """Collapse whitespace to single spaces and trim. Compat mode only replaces ``COMPAT_SPACE``."""
    if compat:
        return trim_blanks(F.replace(text, F.lit(COMPAT_SPACE), F.lit(" ")))
    return trim_blanks(F.regexp_replace(text, r"\s+", " "))


def clean_punctuation(text: Column | str) -> Column:
    """Remove ``PUNCTUATION_MARKS`` without inserting spaces, and lowercase the result."""
    return F.lower(F.regexp_replace(text, f"[{re.escape(PUNCTUATION_MARKS)}]+", ""))


def clean_alphanumeric(text: Column | str) -> Column:
    """Keep only ASCII letters, digits and spaces, preserving case."""
    return F.regexp_replace(text, "[^a-zA-Z0-9 ]+", "")


def split_at_spaces(text: Column | str) -> Column:
    """Split on spaces and drop empty tokens."""
    return F.array_remove(F.split(text, " "), "")


def split_at_whitespace(text: Column | str) -> Column:
    """Split on spaces, tabs and line breaks (U+0009 to U+000D) and drop empty tokens."""
    # Splitting on a single literal character is much faster than splitting on a regex.
    return split_at_spaces(F.regexp_replace(text, r"[\t-\r]", " "))


def split_keeping_empty(text: Column | str) -> Column:
    """Split on single spaces for compat mode, dropping only trailing empty tokens.

    An empty string yields one empty token, and a string of only spaces yields none.
    """

    def split_tokens(value: Column) -> Column:
        return F.when(value.rlike(r"\A +\z"), F.array()).otherwise(
            F.split(F.rtrim(value), " ")
        )

    return evaluate_once(text, split_tokens)


def tokenize(text: Column | str) -> Column:
    """Tokenize text for the word classifier, preserving order and duplicates."""
    return split_at_whitespace(clean_punctuation(text))


def split_lines(text: Column | str) -> Column:
    """Split text on CRLF, CR or LF. A trailing line ending does not add an empty line."""

    def drop_trailing_empty(lines: Column) -> Column:
        is_last_empty = F.element_at(lines, -1) == ""
        return F.slice(lines, 1, F.array_size(lines) - is_last_empty.cast("int"))

    return evaluate_once(split_at_line_ends(text), drop_trailing_empty)


def split_at_line_ends(text: Column | str) -> Column:
    """Split text into lines. Cheaper than ``split_lines``, but keeps a trailing empty element."""
    return F.split(normalize_line_endings(text), "\n")


def normalize_line_endings(text: Column | str) -> Column:
    """Convert CRLF and CR line endings to LF."""
    line_feed = F.lit("\n")
    return F.replace(F.replace(text, F.lit("\r\n"), line_feed), F.lit("\r"), line_feed)
