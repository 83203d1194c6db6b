"""Pattern-based extraction of certain and candidate PII spans from text.

Every search runs in time linear in the text length, even on pathological input.
"""

import re
import string
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

CERTAIN_KINDS = ("email", "ip", "card", "phone")
KINDS = (
    *CERTAIN_KINDS,
    "national_id",
    "iban",
    "secret",
    "birth_date",
    "address",
    "name",
)

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_FROM_DIGIT_TO_LINE_END = re.compile(r"[0-9].*")
_CAPITALISED = r"[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]{1,24}"
# High-recall patterns for single-line values that contain a digit.
_NUMERIC_PATTERNS = [
    (kind, re.compile(rf"(?<![\w+-])(?:{pattern})(?![\w-])"))
    for kind, pattern in {
        "ip": r"[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){3,7}",
        "card": r"[0-9](?:[ -]?[0-9]){12,18}",
        "phone": r"(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-]?)[0-9]{3,4}[ .-]?[0-9]{4}",
        "national_id": r"[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}",
        "iban": r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?",
        "secret": r"(?=[A-Za-z_-]*[0-9])(?=[0-9_-]*[A-Za-z])[A-Za-z0-9_-]{20,}",
        "birth_date": r"[0-9]{1,2}[./-][0-9]{1,2}[./-][0-9]{4}|[0-9]{4}-[0-9]{2}-[0-9]{2}",
        "address": rf"[0-9]{{1,5}}(?: {_CAPITALISED}){{2,4}}",
    }.items()
]
_TWO_CAPITALISED = re.compile(rf"{_CAPITALISED}(?=(\.? )({_CAPITALISED})\b)")
_TITLES = frozenset("Mr Mrs Ms Mx Dr Prof".split())
_OBFUSCATED_AT_DOMAIN = re.compile(
    r"[\[(]at[\])] ?[\w-]+(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]+)+"
)


class Span(NamedTuple):
    """A code point range ``[start, end)``; ``certain`` if its format alone identifies it as PII."""

    kind: str
    start: int
    end: int
    certain: bool = False


def find_spans(text: str) -> list[Span]:
    """Return all certain spans, plus the candidate spans not contained in a certain span."""
    line_ranges = [
        (text.rfind("\n", 0, match.start()) + 1, match.end())
        for match in _FROM_DIGIT_TO_LINE_END.finditer(text)
    ]
    certain = sorted(
        _find_certain_spans(text, line_ranges), key=lambda span: span.start
    )
    starts = [span.start for span in certain]
    max_ends = [0, *accumulate((span.end for span in certain), max)]
    candidates = _find_candidate_spans(text, line_ranges)
    return certain + [
        s for s in candidates if s.end > max_ends[bisect_right(starts, s.start)]
    ]


def extract_digits(value: str) -> str:
    """Return only the ASCII digits of ``value``."""
    return re.sub("[^0-9]", "", value)


def passes_luhn(digits: str) -> bool:
    """Return whether ``digits`` ends in a valid Luhn check digit."""
    doubled = [sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def _find_certain_spans(
    text: str, line_ranges: list[tuple[int, int]]
) -> Iterator[Span]:
    """Yield each kind's leftmost non-overlapping matches, skipping those that fail validation."""
    for start, end in _find_email_offsets(text, _AT_DOMAIN):
        yield Span("email", start, end, True)
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, lambda value: 8 <= len(extract_digits(value)) <= 15),
    ):
        for line_range in line_ranges:
            matches = pattern.finditer(text, *line_range)
            yield from (
                Span(kind, *match.span(), True)
                for match in matches
                if is_valid(match[0])
            )


def _find_candidate_spans(
    text: str, line_ranges: list[tuple[int, int]]
) -> Iterator[Span]:
    if "[at]" in text or "(at)" in text:
        yield from (
            Span("email", *offsets)
            for offsets in _find_email_offsets(text, _OBFUSCATED_AT_DOMAIN, gap=" ")
        )
    for line_range in line_ranges:
        for kind, pattern in _NUMERIC_PATTERNS:
            yield from (
                Span(kind, *match.span())
                for match in pattern.finditer(text, *line_range)
            )
    for match in _TWO_CAPITALISED.finditer(text):
        if match[0] in _TITLES:
            yield Span("name", *match.span(2))
        elif match[1] == " ":
            yield Span("name", match.start(), match.end(2))


def _find_email_offsets(
    text: str, domain_pattern: re.Pattern, gap: str = ""
) -> Iterator[tuple[int, int]]:
    """Yield email offsets by matching each domain, then scanning backwards over the local part.

    A forward search would rescan every long word.
    """
    cursor = 0
    for domain in domain_pattern.finditer(text):
        prefix = text[cursor : domain.start()].removesuffix(gap)
        stripped = prefix.rstrip(_MAILBOX_CHARACTERS)
        if len(stripped) < len(prefix):
            yield cursor + len(stripped), domain.end()
            cursor = domain.end()
        else:
            cursor = domain.start()


def _is_ip(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    digits = extract_digits(value)
    return 16 <= len(digits) <= 19 and passes_luhn(digits)
