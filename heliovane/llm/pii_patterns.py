"""Regex-based PII detection for e-mail and IP addresses, card numbers and international phone numbers."""

import re
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")

# A failed attempt either consumes its whole run of characters or is anchored to the start of the run. This finds
# the same matches as retrying at every character, but in linear time.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9]+)+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")


class Span(NamedTuple):
    """A PII span, with offsets in code points and an exclusive end."""

    kind: str
    start: int
    end: int
    by_pattern: bool = False


def find_pattern_spans(text: str) -> list[Span]:
    """Return the valid leftmost, non-overlapping matches of each kind, sorted by start and then by kind.

    A match that fails validation is dropped, and its substrings are not retried. Different kinds may overlap.
    """
    matches = []
    if "@" in text:
        matches += [("email", match) for match in _EMAIL.finditer(text) if match[1]]
    if _DIGIT.search(text):
        matches += [
            ("ip", match)
            for match in _IP.finditer(text)
            if all(map(_is_octet, match[0].split(".")))
        ]
        matches += [
            ("card", match)
            for match in _CARD.finditer(text)
            if _is_card(_DIGIT.findall(match[0]))
        ]
        matches += [
            ("phone", match)
            for match in _PHONE.finditer(text)
            if 10 <= len(_DIGIT.findall(match[0])) <= 15
        ]
    return sorted(
        (Span(kind, *match.span(), True) for kind, match in matches),
        key=lambda span: span.start,
    )


def _is_octet(digits: str) -> bool:
    return not digits[:-3].strip("0") and int(digits[-3:]) <= 255


def _is_card(digits: list[str]) -> bool:
    """Return whether there are 14 to 19 digits and they pass the Luhn check."""
    if not 14 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0
