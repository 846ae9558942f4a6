"""Regex patterns for standard PII formats, and validators for each kind of PII."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

from tideline.llm.tagger import Span

# Maps each kind to (regex, prefilter characters). Group 1 captures the value, which always contains
# one of those characters. The second alternatives consume runs that cannot start a match, which
# keeps the search linear.
PATTERNS = {
    "email": (
        r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++)|[A-Za-z0-9._%+-]+",
        "@",
    ),
    "ip": (r"([0-9]++(?:\.[0-9]++){3})|[0-9]+", string.digits),
    "card": (r"([0-9](?:[\x20-]?[0-9])++)", string.digits),
    "phone": (r"(\+[0-9][\x20().0-9-]+[0-9])", "+"),
}
KINDS = tuple(PATTERNS)
OBFUSCATED_DOT_PATTERN = r"(?:\.| ?[\[(]dot[\])] ?| dot )"
OBFUSCATED_EMAIL_PATTERN = (
    rf"(?i)[\w.%+-]++ ?(?:@|[\[(]at[\])]) ?[\w-]++(?:{OBFUSCATED_DOT_PATTERN}[\w-]++)+"
)


def find_pattern_matches(text: str) -> Iterator[Span]:
    """Yield each kind's leftmost non-overlapping matches, unvalidated, ordered by kind and start."""
    for kind, (pattern, prefilter_chars) in PATTERNS.items():
        if any(char in text for char in prefilter_chars):
            yield from (
                Span(kind, *match.span())
                for match in re.finditer(pattern, text)
                if match[1]
            )


def is_valid(kind: str, value: str) -> bool:
    """Check whether a possibly obfuscated ``value`` is valid for ``kind``. Unknown kinds pass."""
    return has_valid_format(kind, value) and (
        kind != "card" or _passes_luhn(_extract_digits(value))
    )


def has_valid_format(kind: str, value: str) -> bool:
    """Like :func:`is_valid`, but check only the format and skip the Luhn checksum."""
    match kind:
        case "email":
            return re.fullmatch(OBFUSCATED_EMAIL_PATTERN, value) is not None
        case "ip":
            octets = [
                octet.lstrip("0").zfill(3) for octet in re.findall("[0-9]+", value)
            ]
            in_range = all(len(octet) == 3 and octet <= "255" for octet in octets)
            return (
                in_range
                and len(octets) == 4
                and len(re.findall(OBFUSCATED_DOT_PATTERN, value)) == 3
            )
        case "card":
            return 13 <= len(_extract_digits(value)) <= 19
        case "phone":
            return 9 <= len(_extract_digits(value)) <= 15 and not any(
                map(str.isalpha, value)
            )
    return True


def _extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def _passes_luhn(digits: list[int]) -> bool:
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0
