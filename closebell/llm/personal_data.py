"""PII detection for sanitisation: email addresses, IP addresses, card numbers and phone numbers.

Matches of the same kind are leftmost and non-overlapping. A match that fails validation is dropped,
and none of its substrings are retried. Every search runs in linear time on any input.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

ENTITY_KINDS = ("email", "ip", "card", "phone")
LISTED_KIND = "listed"

# Every entity in ENTITY_KINDS contains a match of this pattern, so most texts can skip the full scan.
PREFILTER_PATTERN = (
    r"@[A-Za-z0-9-]|[0-9]\.[0-9]+\.[0-9]+\.[0-9]|[0-9]([ -]?[0-9]){12}|\+[0-9]"
)

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9]+(?:[ -][0-9]+)*")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGIT_PATTERN = re.compile(r"[^0-9]+")


class Span(NamedTuple):
    """A text span in code point offsets, with an exclusive end."""

    kind: str
    start: int
    end: int


def compile_listed_pattern(names: Sequence[str]) -> re.Pattern | None:
    """Compile a case-insensitive, whole-word pattern for custom entities (e.g. people or diagnoses), longest first."""
    alternatives = "|".join(
        map(re.escape, sorted(filter(None, names), key=len, reverse=True))
    )
    return (
        re.compile(rf"(?<!\w)(?:{alternatives})(?!\w)", re.IGNORECASE)
        if alternatives
        else None
    )


def find_mentions(text: str, listed_pattern: re.Pattern | None = None) -> list[Span]:
    """Return the protected entity spans, ordered by kind and then start. Spans of different kinds may overlap."""
    mentions = list(_find_emails(text))
    for kind, pattern, is_valid in (
        ("ip", _IP_PATTERN, _is_ip),
        ("card", _CARD_PATTERN, _is_card),
        ("phone", _PHONE_PATTERN, _is_phone),
    ):
        mentions += (
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )
    if listed_pattern:
        mentions += (
            Span(LISTED_KIND, *match.span()) for match in listed_pattern.finditer(text)
        )
    return mentions


def normalise_entity(text: str, span: Span) -> str:
    """Return a canonical key for an entity, ignoring case and card or phone number formatting."""
    mention = text[span.start : span.end]
    return f"{span.kind}:{_extract_digits(mention) if span.kind in ('card', 'phone') else mention.lower()}"


def _find_emails(text: str) -> Iterator[Span]:
    """Match each domain, then scan backwards for the local part. A forward search would be quadratic on long words."""
    previous_end = previous_at_sign = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        min_start = max(previous_end, previous_at_sign)
        previous_at_sign = domain.start()
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            previous_end = domain.end()
            yield Span("email", start, previous_end)


def _extract_digits(spelling: str) -> str:
    return _NON_DIGIT_PATTERN.sub("", spelling)


def _is_ip(spelling: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in spelling.split("."))


def _is_card(spelling: str) -> bool:
    """Return whether the value has 13 to 19 digits and passes the Luhn check."""
    digits = _extract_digits(spelling)[::-1]
    if not 13 <= len(digits) <= 19:
        return False
    return (
        sum(
            sum(divmod(int(digit) << position % 2, 10))
            for position, digit in enumerate(digits)
        )
        % 10
        == 0
    )


def _is_phone(spelling: str) -> bool:
    return 9 <= len(_extract_digits(spelling)) <= 15
