"""Subject extraction for the word classifier. Any line with the marker matches, even in the body.

Headers are neither unfolded nor decoded. The ``compat_`` functions reproduce the legacy string
handling required by models built before the Spark migration. That logic parses a line
differently for training and for inference.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mailsift.functions.text import (
    clean_punctuation,
    normalize_whitespace,
    split_at_line_ends,
    split_keeping_empty,
    trim_blanks,
)

MARKER = "Subject:"

# Captures the rest of the line after a marker, excluding surrounding blanks (up to U+0020).
_SUBJECT = rf"{MARKER}[\x00-\x20&&[^\r\n]]*+((?:[^\r\n]*[^\x00-\x20])?)"


def has_marker(line: Column | str) -> Column:
    """Check whether a line contains the subject marker."""
    return F.contains(line, F.lit(MARKER))


def marked_lines(raw: Column | str) -> Column:
    """Return the full lines that contain the subject marker, in order."""
    return F.filter(split_at_line_ends(raw), has_marker)


def all_subjects(raw: Column | str) -> Column:
    """Extract the trimmed text after the first marker on each subject line."""
    return F.regexp_extract_all(raw, F.lit(_SUBJECT), 1)


def first_subject(raw: Column | str) -> Column:
    """Extract the trimmed rest of the line after the first marker, or null if there is no marker."""
    return F.when(has_marker(raw), F.regexp_extract(raw, _SUBJECT, 1))


def extract_subject_by_offset(line: Column | str) -> Column:
    """Drop the first ``len(MARKER)`` characters, regardless of the marker's position, and trim."""
    return trim_blanks(F.substr(line, F.lit(len(MARKER) + 1)))


def first_segment(subject: Column | str) -> Column:
    """Return the first non-empty pipe-delimited segment, or null if there is none."""
    return F.get(F.regexp_extract_all(subject, F.lit("[^|]+"), 0), 0)


def compat_training_tokens(line: Column | str) -> Column:
    """Tokenize a subject line for training. Tokens are untrimmed and may be empty."""
    segment = normalize_whitespace(
        first_segment(extract_subject_by_offset(line)), compat=True
    )
    return F.coalesce(split_keeping_empty(clean_punctuation(segment)), F.array())


def compat_first_subject(raw: Column | str) -> Column:
    """Return the cleaned subject used for inference, or null if there is no subject line."""
    line = F.get(marked_lines(raw), 0)
    return trim_blanks(
        clean_punctuation(
            normalize_whitespace(extract_subject_by_offset(line), compat=True)
        )
    )
