"""Signature rules for license detection, loaded from `license_rules.txt` in this module's directory."""

from __future__ import annotations

import re
from pathlib import Path
from typing import NamedTuple

# Label confidence, out of 100, for each evidence type.
PRIORITIES = {
    "tag": 100,
    "link": 95,
    "text": 90,
    "notice": 80,
    "name": 65,
    "mention": 40,
}

# Optional prefix of a version number, abbreviated as "~" in rule patterns.
_VERSION = "(?:version |ver |v |v)?"


class Signature(NamedTuple):
    """A rule that matches a Java regex against lowercased words, joined by single spaces and without punctuation.

    The pattern matches whole words, which must include `keyword`. A rule without a `label` matches wording that
    grants no license. Matches of a `pinned` rule are always reported, regardless of overlaps.
    """

    label: str | None
    priority: int
    keyword: str
    pattern: str
    pinned: bool = False


def pinned_phrase(label: str, phrase: str) -> Signature:
    """Build a pinned rule that reports every occurrence of a lowercase phrase."""
    words = phrase.split()
    return Signature(
        label,
        PRIORITIES["notice"],
        max(words, key=len),
        " ".join(map(re.escape, words)),
        pinned=True,
    )


def read_signatures(path: Path | str) -> list[Signature]:
    """Read one rule per line: label ("-" for none), evidence type, keyword and pattern. Skip lines starting with #."""
    lines = (
        line.split(maxsplit=3)
        for line in Path(path).read_text(encoding="utf-8").splitlines()
    )
    return [
        Signature(
            None if label == "-" else label,
            PRIORITIES[evidence_type],
            keyword,
            pattern.replace("~", _VERSION),
        )
        for label, evidence_type, keyword, pattern in (
            line for line in lines if line and not line[0].startswith("#")
        )
    ]


SIGNATURES = tuple(read_signatures(Path(__file__).with_name("license_rules.txt")))
