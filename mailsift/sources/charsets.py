"""Decode whole message files, trying a list of charsets in order."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress
from dataclasses import dataclass

from mailsift.errors import InputError

# A single charset, a sequence of charsets to try in order, or None for UTF-8.
CharsetNames = str | Sequence[str] | None


@dataclass(frozen=True)
class Charsets:
    """Charsets in fallback order. List strict ones first, since e.g. ISO-8859-1 accepts any bytes."""

    names: tuple[str, ...] = ("UTF-8",)

    @classmethod
    def of(cls, names: CharsetNames) -> Charsets:
        """Create an instance from ``names``, validating that each is a Python text codec."""
        if not names:
            return cls()
        names = tuple(dict.fromkeys([names] if isinstance(names, str) else names))
        for name in names:
            try:
                b" ".decode(name, "replace")
            except (LookupError, ValueError) as error:
                raise InputError(f"unknown charset {name!r}") from error
        return cls(names)

    def decode(self, content: bytes) -> tuple[str, str | None]:
        """Return ``(text, charset)`` for the first charset that decodes ``content`` without errors.

        If all fail, decode with the first, replacing malformed sequences with U+FFFD, and return
        None as the charset. Charsets declared in the message are ignored, and the text is not
        stripped or normalized.
        """
        for name in self.names:
            with suppress(UnicodeError):
                return content.decode(name), name
        return content.decode(self.names[0], "replace"), None
