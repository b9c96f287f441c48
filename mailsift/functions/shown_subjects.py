"""Extract the subject as a mail client displays it: header only, unfolded and decoded (RFC 2047)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mailsift.functions.text import evaluate_once, trim_blanks, normalize_line_endings

_ENCODED_WORD = r"(?i)=\?(?:UTF-8|ISO-8859-1|US-ASCII)\?[BQ]\?[!->@-~]++\?="
# Matches an encoded word or plain text up to the next equals sign. The matches cover any input.
_HEADER_SEGMENT = rf"{_ENCODED_WORD}|(?s:.)[^=]*+"
_SUBJECT_FIELD = r"(?i)\nsubject:([^\n]*)"


def shown_subject(raw: Column | str) -> Column:
    """Return the trimmed subject as shown to the recipient, or null if the header has none.

    Encoded words in UTF-8, ISO-8859-1 or US-ASCII are decoded. Words with another charset,
    a malformed encoding or bytes that are invalid for their charset are left unchanged.
    """
    header = F.substring_index(
        F.concat(F.lit("\n"), normalize_line_endings(raw)), "\n\n", 1
    )
    unfolded = F.regexp_replace(header, r"\n(?=[ \t])", "")
    field = F.get(F.regexp_extract_all(unfolded, F.lit(_SUBJECT_FIELD), 1), 0)

    def decode_if_needed(text: Column) -> Column:
        return F.when(text.contains("=?"), _decode_header(text)).otherwise(text)

    return trim_blanks(evaluate_once(field, decode_if_needed))


def _decode_header(text: Column) -> Column:
    def join_segments(segments: Column) -> Column:
        def render_segment(segment: Column, index: Column) -> Column:
            prev_decoded, next_decoded = (
                F.get(segments, index + offset).decoded.isNotNull()
                for offset in (-1, 1)
            )
            is_separator = (
                prev_decoded & next_decoded & segment.text.rlike(r"\A[ \t]+\z")
            )
            return F.coalesce(segment.decoded, F.when(is_separator, ""), segment.text)

        return F.array_join(F.transform(segments, render_segment), "")

    def decode_segment(segment: Column) -> Column:
        is_encoded_word = segment.rlike(rf"\A{_ENCODED_WORD}\z")
        decoded = F.when(
            is_encoded_word,
            evaluate_once(F.split(segment, r"\?"), _decode_encoded_word),
        )
        return F.struct(segment.alias("text"), decoded.alias("decoded"))

    segments = F.regexp_extract_all(text, F.lit(_HEADER_SEGMENT), 0)
    return evaluate_once(F.transform(segments, decode_segment), join_segments)


def _decode_encoded_word(parts: Column) -> Column:
    """Decode an encoded word already split on question marks. Return null if it is malformed."""
    charset = F.upper(parts[1])
    encoding = F.upper(parts[2])
    payload = parts[3]

    def decode_bytes(content: Column) -> Column:
        latin1_text = F.decode(content, "ISO-8859-1")
        return F.when(
            charset == "UTF-8", F.try_validate_utf8(content.cast("string"))
        ).when(
            (charset == "ISO-8859-1") | ~latin1_text.rlike(r"[^\x00-\x7F]"), latin1_text
        )

    content = F.when(encoding == "B", _decode_base64(payload)).otherwise(
        _decode_quoted_printable(payload)
    )
    return evaluate_once(content, decode_bytes)


def _decode_base64(payload: Column) -> Column:
    is_valid = payload.rlike(r"\A[A-Za-z0-9+/]++={0,2}\z") & (
        F.length(payload) % 4 == 0
    )
    return F.when(is_valid, F.unbase64(payload))


def _decode_quoted_printable(payload: Column) -> Column:
    def to_hex(token: Column) -> Column:
        literal_hex = F.hex(F.translate(token, "_", " "))
        return F.when(token.startswith("="), F.substring(token, 2, 2)).otherwise(
            literal_hex
        )

    tokens = F.regexp_extract_all(payload, F.lit("=..|."), 0)
    is_valid = ~payload.rlike("=(?![0-9A-Fa-f]{2})")
    return F.when(is_valid, F.unhex(F.array_join(F.transform(tokens, to_hex), "")))
