"""Secret detection using only built-in Spark expressions, with no shuffle.

Three regular expressions match well-known secret formats. In addition, any long run of one
character class is a candidate unless it is allow-listed, and its windows with high Shannon entropy
are reported. As the window slides, one character's count decreases and another's increases, so the
entropy is updated incrementally from just those two terms.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.errors import InputError
from mailsift.functions.text import evaluate_once
from mailsift.llm.texts import document_id, document_text

ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_VALUE_LENGTH = 12
ACCESS_KEY = "AKIA[A-Z0-9]{14,}"
HEX_STRING = "[0-9a-f]{16,}"
PATTERN_KINDS = ("assign", "access", "hex")


@dataclass(frozen=True)
class CharacterClass:
    """An ASCII alphabet and the minimum entropy, in bits per character, to flag a window."""

    name: str
    alphabet: str
    min_entropy: float

    @property
    def pattern(self) -> str:
        """A regular expression matching one character of the class."""
        return f"[{re.escape(self.alphabet)}]"


# Narrowest first: a string is evaluated against the first class containing all its characters.
CHARACTER_CLASSES = (
    CharacterClass("hex", string.hexdigits, 3.0),
    CharacterClass("base32", string.ascii_uppercase + "234567", 3.5),
    CharacterClass("base64", string.ascii_letters + string.digits + "+/_-", 3.8),
)

# Candidates that fully match one of these patterns are ignored.
ALLOW_LIST = (
    # Numbers.
    r"[0-9+/_-]+",
    # Words, paths and identifiers in a single case, title case or camel case.
    r"[A-Z+/_-]+",
    r"(?!.*[A-Z][a-z]?[A-Z])[A-Za-z+/_-]+",
    # Slugs and paths: lower-case words and numbers, with no letter adjacent to a digit.
    r"(?!.*(?:[a-z][0-9]|[0-9][a-z]))[a-z0-9/_-]+",
    # UUIDs.
    r"(?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})",
)
# Windows overlapping these words (case-insensitive) are ignored; the rest of the run is scanned.
PLACEHOLDERS = ("example", "placeholder", "changeme", "abcdefgh", "01234567")

# Entropy uses fixed-point arithmetic so that rounding errors do not accumulate along a run.
_FIXED_POINT_SCALE = 2**40
_ENTROPY_SPAN_SCHEMA = "struct<start: int, end: int, least: bigint>"
_MATCHES_SCHEMA = "array<struct<start: int, value: string>>"


def scan_secrets(
    docs: DataFrame,
    window: int = 20,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    placeholders: Sequence[str] = PLACEHOLDERS,
) -> DataFrame:
    """Return ``doc_id`` and ``secrets``, an array of (kind, start, end, entropy), for every row.

    The kinds are ``PATTERN_KINDS`` followed by ``entropy_<class name>``. Offsets are zero-based, in
    code points, with exclusive ends; an assignment's span includes its keyword. Spans are sorted by
    start, then by kind in the order above, and spans of different kinds may overlap.
    An entropy span merges overlapping or adjacent high-entropy windows, and ``entropy`` is their
    maximum. Pattern matches have null ``entropy`` and are never suppressed.

    Null text is treated as empty and has no secrets. ``doc_id`` is passed through, so it may be
    null or duplicated. Other columns are ignored, and empty input gives empty output.
    """
    if window < 2:
        raise InputError("an entropy window needs two characters or more")
    texts = docs.select(document_id(), document_text())
    text = F.col("text")

    def has_min_length(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match.value, ASSIGNMENT, 2))
            >= MIN_ASSIGNED_VALUE_LENGTH
        )

    pattern_matches = (
        F.filter(_find_matches(text, ASSIGNMENT), has_min_length),
        _find_matches(text, ACCESS_KEY),
        _find_matches(text, HEX_STRING),
    )
    spans = [
        _matches_to_spans(matches, rank, PATTERN_KINDS[rank])
        for rank, matches in enumerate(pattern_matches)
    ]
    for index, char_class in enumerate(classes):
        ignore_patterns = [
            *allow_list,
            *(f"{narrower.pattern}+" for narrower in classes[:index]),
        ]
        spans.append(
            _find_high_entropy_strings(
                text, char_class, window, ignore_patterns, placeholders, len(spans)
            )
        )
    secrets = F.transform(
        F.sort_array(F.concat(*spans)),
        lambda span: F.struct(
            *(span[n].alias(n) for n in ("kind", "start", "end", "entropy"))
        ),
    )
    return texts.select("doc_id", secrets.alias("secrets"))


def find_high_entropy_spans(value: Column, window: int, min_entropy: float) -> Column:
    """Return ``start``, ``end`` and peak ``entropy`` of each high-entropy span in an ASCII string.

    A window's entropy is ``log2(window)`` minus the sum of ``c * log2(c) / window`` over its
    character counts ``c``. That sum is updated incrementally as the window slides. Windows that
    contain a space are never flagged.
    """
    terms = [
        round(_FIXED_POINT_SCALE * c * math.log2(max(c, 1)) / window)
        for c in range(window + 1)
    ]
    deltas = F.lit([after - before for before, after in pairwise(terms)])
    max_total = round(_FIXED_POINT_SCALE * (math.log2(window) - min_entropy)) + window

    def slide(data: Column, state: Column, end: Column) -> Column:
        start = F.greatest(end - window, F.lit(0))
        overlap = F.substring(data, start + 1, end - start - 1).cast("string")

        def get_delta(position: Column) -> Column:
            other_chars = F.replace(
                overlap, F.substring(data, position, 1).cast("string")
            )
            return F.get(deltas, end - start - 1 - F.octet_length(other_chars))

        def update_state(total: Column) -> Column:
            has_space = (
                F.substring(data, start + 1, window).cast("string").contains(" ")
            )
            span = state["open"]
            extended = _named_struct(
                start=span.start, end=end, least=F.least(span.least, total)
            )
            new_span = _named_struct(start=start, end=end, least=total)
            closed = state["closed"]
            should_skip = (total > max_total) | (end < window) | has_space
            return (
                F.when(
                    should_skip, _named_struct(total=total, open=span, closed=closed)
                )
                .when(
                    span.end >= start,
                    _named_struct(total=total, open=extended, closed=closed),
                )
                .otherwise(
                    _named_struct(
                        total=total,
                        open=new_span,
                        closed=F.concat(closed, F.array(span)),
                    )
                )
            )

        outgoing_delta = F.when(end > window, get_delta(start)).otherwise(0)
        return evaluate_once(
            state.total + get_delta(end) - outgoing_delta, update_state
        )

    def finish(state: Column) -> Column:
        def to_output_span(span: Column) -> Column:
            entropy = F.round(math.log2(window) - span.least / _FIXED_POINT_SCALE, 9)
            return _named_struct(start=span.start, end=span.end, entropy=entropy)

        spans = F.concat(state["closed"], F.array(state["open"]))
        return F.transform(
            F.filter(spans, lambda span: span.isNotNull()), to_output_span
        )

    def scan(data: Column) -> Column:
        schema = f"struct<total: bigint, open: {_ENTROPY_SPAN_SCHEMA}, closed: array<{_ENTROPY_SPAN_SCHEMA}>>"
        initial_state = F.struct(F.lit(0), F.lit(None), F.array()).cast(schema)
        ends = F.sequence(F.lit(1), F.length(data))
        return F.aggregate(
            ends, initial_state, lambda state, end: slide(data, state, end), finish
        )

    # Cast to binary for constant-time indexing; substring on a string scans from the start.
    return evaluate_once(value.cast("binary"), scan)


def _find_high_entropy_strings(
    text: Column,
    char_class: CharacterClass,
    window: int,
    ignore_patterns: Sequence[str],
    placeholders: Sequence[str],
    rank: int,
) -> Column:
    candidates = _find_matches(text, f"{char_class.pattern}{{{window},}}")
    if ignore_patterns:
        ignored = "|".join(f"(?:{pattern})" for pattern in ignore_patterns)
        candidates = F.filter(
            candidates, lambda match: ~match.value.rlike(rf"\A(?:{ignored})\z")
        )

    def find_spans(match: Column) -> Column:
        masked = match.value
        kind = f"entropy_{char_class.name}"
        for word in placeholders:
            masked = F.regexp_replace(masked, f"(?i){re.escape(word)}", " " * len(word))
        return F.transform(
            find_high_entropy_spans(masked, window, char_class.min_entropy),
            lambda span: _build_span(
                match.start + span.start,
                match.start + span.end,
                rank,
                kind,
                span.entropy,
            ),
        )

    return F.flatten(F.transform(candidates, find_spans))


def _matches_to_spans(matches: Column, rank: int, kind: str) -> Column:
    def to_span(match: Column) -> Column:
        end = match.start + F.length(match.value)
        return _build_span(match.start, end, rank, kind, F.lit(None).cast("double"))

    return F.transform(matches, to_span)


def _build_span(
    start: Column, end: Column, rank: int, kind: str, entropy: Column
) -> Column:
    return _named_struct(
        start=start, rank=F.lit(rank), kind=F.lit(kind), end=end, entropy=entropy
    )


def _named_struct(**fields: Column) -> Column:
    return F.struct(*(field.alias(name) for name, field in fields.items()))


def _find_matches(text: Column, pattern: str) -> Column:
    """Find the leftmost non-overlapping matches, deriving offsets from match and gap lengths."""

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        ends = _prefix_sums(
            F.zip_with(gaps, values, lambda a, b: F.length(a) + F.length(b))
        )
        matches = F.zip_with(
            ends, values, lambda end, v: F.struct(end - F.length(v), v)
        )
        empty = F.array().cast(_MATCHES_SCHEMA)
        return F.when(F.size(values) > 0, matches.cast(_MATCHES_SCHEMA)).otherwise(
            empty
        )

    return evaluate_once(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums by stride doubling. Appending to an array would take quadratic time."""

    def add_shifted(sums: Column, power: Column) -> Column:
        stride = F.pow(2, power).cast("int")
        return F.transform(sums, lambda x, i: x + F.zeroifnull(F.get(sums, i - stride)))

    def compute_sums(initial: Column) -> Column:
        powers = F.sequence(F.lit(0), F.log2(F.size(initial)).cast("int"))
        return F.aggregate(powers, initial, add_shifted)

    return evaluate_once(values, compute_sums)
