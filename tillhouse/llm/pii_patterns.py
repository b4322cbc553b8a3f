"""Rule-based detection of fixed-format PII using regexes and validators. Matching runs in linear time."""

from __future__ import annotations

from typing import NamedTuple

import regex


class Span(NamedTuple):
    """A labelled text span. Offsets are in code points, and `end` is exclusive."""

    kind: str
    start: int
    end: int


def passes_luhn(digits: str) -> bool:
    weighted_digits = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    )
    return sum(value // 10 + value % 10 for value in weighted_digits) % 10 == 0


def _digits(match: str) -> str:
    return "".join(filter(str.isdigit, match))


def _is_ip_address(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(match: str) -> bool:
    return 13 <= len(digits := _digits(match)) <= 19 and passes_luhn(digits)


# Maps each kind to (pattern, validator). The lookbehinds only avoid retrying inside a run that already failed to match.
_PII_RULES = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        bool,
    ),
    "ip": (r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip_address),
    "card": (r"[0-9]++(?:[ -][0-9]++)*+", _is_card_number),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda match: 9 <= len(_digits(match)) <= 15),
}
RULE_BASED_KINDS = tuple(_PII_RULES)


def find_rule_based_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches that pass validation. Different kinds may overlap."""
    return [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in _PII_RULES.items()
        for match in regex.finditer(pattern, text)
        if is_valid(match[0])
    ]
