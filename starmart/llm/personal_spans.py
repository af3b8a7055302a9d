"""Find certain and candidate PII spans in text, and extract features for classifying them.

Every pattern runs in linear time on any input.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone", "national_id", "iban", "secret")


class Span(NamedTuple):
    """A range of code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


# Only matching lines are scanned. Every certain span contains one of these characters and never crosses a newline.
PREFILTER_PATTERN = re.compile(r"[0-9@\[(]")

EMAIL = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
NEXT_EMAIL = re.compile(r"(?<![A-Za-z0-9._%+-])" + EMAIL.pattern)
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# High-recall patterns. They produce many false positives and often match the same text under several kinds.
CANDIDATE_PATTERNS = [
    (kind, re.compile(pattern))
    for kind, pattern in [
        (
            "email",
            r"(?i)(?<![\w.%+-])[\w.%+-]++ ?(?:@|[\[(]at[\])]) ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
        ),
        ("ip", r"(?<![0-9])[0-9]{1,3}(?:(?:\.|\[\.\])[0-9]{1,3}){3}(?![0-9])"),
        ("ip", r"(?<![\w:])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}(?!\w)"),
        ("card", r"(?<![0-9])[0-9](?:[ .-]?[0-9]){12,18}(?![0-9])"),
        ("card", r"(?<![0-9])[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])"),
        ("phone", r"(?<![0-9])\+?\(?[0-9][0-9 ()./-]{5,18}[0-9](?![0-9])"),
        (
            "phone",
            r"(?<![0-9])(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        ),
        ("national_id", r"(?<![0-9])[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![0-9])"),
        (
            "iban",
            r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z]{4})?(?: ?[0-9]{4}){2,7}(?: ?[0-9]{1,3})?(?!\w)",
        ),
        (
            "secret",
            r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{16,}+={0,2}",
        ),
    ]
]

# Context keywords that typically precede PII and non-PII values, respectively.
PERSONAL_CUES = re.compile(
    r"(?<![a-z])(?:e?mail|contact|ip|host|client|login|card|visa|credit|paid|call|phone|tel|mobile|fax|ssn|social"
    r"|iban|account|token|key|secret|password|bearer)(?![a-z])"
)
NEUTRAL_CUES = re.compile(
    r"(?<![a-z])(?:order|invoice|isbn|tracking|serial|part|ref|version|release|section|commit|sha|checksum|build"
    r"|total|price|date|time|timestamp|pages?|population)(?![a-z])"
)
CONTEXT_CHARS = 32
DIGIT_RUNS = re.compile(r"[0-9]+")
DATE = re.compile(
    r"(?:19|20)[0-9]{2}[./-][0-9]|[0-9]{1,2}[./-][0-9]{1,2}[./-](?:19|20)[0-9]{2}"
)


def find_certain_spans(text: str) -> list[Span]:
    """Find well-formed emails, IPv4 addresses, Luhn-valid card numbers and international phone numbers.

    Each kind uses leftmost, non-overlapping matches. A match that fails validation is dropped, not shortened.
    """
    spans = []
    for line_range in _find_candidate_lines(text):
        matches_by_kind = {
            "email": _find_emails(text, *line_range),
            "ip": (
                match
                for match in IP.finditer(text, *line_range)
                if _max_digit_group(match[0]) <= 255
            ),
            "card": (
                match
                for match in CARD.finditer(text, *line_range)
                if _is_card(_extract_digits(match[0]))
            ),
            "phone": (
                match
                for match in PHONE.finditer(text, *line_range)
                if 10 <= len(_extract_digits(match[0])) <= 15
            ),
        }
        spans += [
            Span(kind, *match.span())
            for kind, matches in matches_by_kind.items()
            for match in matches
        ]
    return spans


def find_candidate_spans(text: str) -> list[Span]:
    """Return the deduplicated spans matched by the candidate patterns."""
    candidates = (
        Span(kind, *match.span())
        for line_range in _find_candidate_lines(text)
        for kind, pattern in CANDIDATE_PATTERNS
        for match in pattern.finditer(text, *line_range)
    )
    return list(dict.fromkeys(candidates))


def extract_span_features(text: str, span: Span) -> list[float]:
    """Build a feature vector from a span's format and surrounding context."""
    value = text[span.start : span.end]
    left_context = text[max(span.start - CONTEXT_CHARS, 0) : span.start].lower()
    right_context = text[span.end : span.end + 2]
    group_lengths = [len(run) for run in DIGIT_RUNS.findall(value)] or [0]
    digits = _extract_digits(value)
    char_probs = [count / len(value) for count in Counter(value).values()]
    return [
        *(span.kind == kind for kind in KINDS),
        len(value),
        len(digits),
        sum(map(str.isalpha, value)) / len(value),
        value != value.lower() and value != value.upper(),
        -sum(prob * math.log2(prob) for prob in char_probs),
        len(group_lengths),
        group_lengths[0],
        group_lengths[-1],
        max(group_lengths),
        min(group_lengths),
        *(value.count(separator) for separator in " .-/:(["),
        value[0] == "+",
        value[0] == "0",
        _max_digit_group(value) <= 255,
        _is_card(digits),
        span.kind == "iban" and iban_remainder(value) == 1,
        DATE.match(value) is not None,
        _continuation_score(left_context[:-3:-1]),
        _continuation_score(right_context),
        _cue_distance(PERSONAL_CUES, left_context),
        _cue_distance(NEUTRAL_CUES, left_context),
    ]


def luhn_remainder(digits: str) -> int:
    return (
        sum(
            sum(divmod(int(digit) << pos % 2, 10))
            for pos, digit in enumerate(reversed(digits))
        )
        % 10
    )


def iban_remainder(value: str) -> int:
    compact = value.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97


def _find_candidate_lines(text: str) -> Iterator[tuple[int, int]]:
    end = 0
    while match := PREFILTER_PATTERN.search(text, end):
        end = text.find("\n", match.end())
        end = len(text) if end < 0 else end
        yield text.rfind("\n", 0, match.start()) + 1, end


def _find_emails(text: str, pos: int, end: int) -> Iterator[re.Match]:
    """Yield emails starting at the end of the previous match or at the start of a run of local-part characters.

    Trying every start position would take quadratic time.
    """
    while match := EMAIL.match(text, pos, end) or NEXT_EMAIL.search(text, pos, end):
        yield match
        pos = match.end()


def _extract_digits(value: str) -> str:
    return "".join(DIGIT_RUNS.findall(value))


def _is_card(digits: str) -> bool:
    return 14 <= len(digits) <= 19 and luhn_remainder(digits) == 0


def _max_digit_group(value: str) -> int:
    """Return the largest number in ``value``, truncating each to four significant digits (enough for range checks)."""
    return max(
        (int(run.lstrip("0")[:4] or 0) for run in DIGIT_RUNS.findall(value)), default=0
    )


def _continuation_score(adjacent_chars: str) -> int:
    """Score from 0 to 3 how strongly two adjacent characters (nearest first) suggest a span is part of a longer token."""
    if adjacent_chars[:1].isalnum():
        return 3
    if adjacent_chars[:1] in ("-", ".", "/", ":", "_") and adjacent_chars[1:].isalnum():
        return 2
    return int(adjacent_chars[1:].isdigit())


def _cue_distance(cue_pattern: re.Pattern, left_context: str) -> int:
    return min(
        (
            len(left_context) - match.end()
            for match in cue_pattern.finditer(left_context)
        ),
        default=CONTEXT_CHARS,
    )
