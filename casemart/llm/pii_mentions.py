"""Scan text for PII in standard formats and for other candidate identifiers."""

from collections.abc import Iterator
from typing import NamedTuple

import regex
import xxhash

KINDS = ("email", "ip", "card", "phone")

# (*SKIP) skips a whole run of characters once a match from its start fails, which keeps the search linear-time.
_FORMATS = {
    "email": regex.compile(
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]++){3}"),
    "card": regex.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_DIGIT_OR_AT_SIGN = regex.compile(r"[0-9@]")
_DIGIT = regex.compile(r"[0-9]")
_CANDIDATE_HEAD = regex.compile(r"(?r)[(+]?(?:\w[\w.%+-]*)?")
_CANDIDATE_TAIL = regex.compile(
    r"(?:[\w@]++|[.%+:-]++(?=[\w@])|(?<=[0-9])\)? ?\(?(?=[0-9]))++"
)
_NUMBER = regex.compile(r"[0-9 ().+:-]+")
_DATE = regex.compile(
    r"(?:[0-9]{4}[.-][0-9]{2}[.-][0-9]{2}|[0-9]{2}[.-][0-9]{2}[.-][0-9]{4})(?: [0-9:]+)?"
)
_CONTEXT_WORD = regex.compile(r"\w+")
_CONTEXT_CHARS = 48
_MIN_LENGTH = 6
_MIN_DIGITS = 7
_HASH_SEED = 42


class Mention(NamedTuple):
    """A span in code points. ``kind`` is None if it has no standard format, and ``instance`` is a hash of its text."""

    kind: str | None
    start: int
    end: int
    is_base: bool
    instance: int
    patterns: list[str]


def find_mentions(text: str) -> list[Mention]:
    """Return the base spans (standard-format matches over the full text) and the candidate spans between them.

    A candidate can also have a standard format if an adjacent match masked it, e.g. a card number right after an IP.
    """
    if not _DIGIT_OR_AT_SIGN.search(text):
        return []
    base_spans, candidates, cursor = sorted(_find_formatted_spans(text)), [], 0
    for start, end, _ in [*base_spans, (len(text), len(text), None)]:
        candidates += (
            _find_candidate_spans(text, cursor, start) if cursor < start else []
        )
        cursor = max(cursor, end)
    return [
        Mention(
            kind,
            start,
            end,
            spans is base_spans,
            _hash_instance(text[start:end]),
            _extract_context_patterns(text, start, end),
        )
        for spans in (base_spans, candidates)
        for start, end, kind in spans
    ]


def _find_formatted_spans(text: str) -> Iterator[tuple[int, int, str]]:
    """Yield the leftmost non-overlapping matches of each kind. Invalid matches are dropped without a retry."""
    for kind, pattern in _FORMATS.items():
        if kind != "email" or "@" in text:
            yield from (
                (*match.span(), kind)
                for match in pattern.finditer(text)
                if _is_valid(kind, match[0])
            )


def _is_valid(kind: str, value: str) -> bool:
    match kind:
        case "ip":
            octets = [octet.lstrip("0") for octet in value.split(".")]
            return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)
        case "card":
            return 16 <= len(digits := _DIGIT.findall(value)) <= 19 and _passes_luhn(
                digits
            )
        case "phone":
            return 8 <= len(_DIGIT.findall(value)) <= 15
    return True


def _passes_luhn(digits: list[str]) -> bool:
    return (
        sum(
            sum(divmod(int(digit) << position % 2, 10))
            for position, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def _find_candidate_spans(
    text: str, gap_start: int, gap_end: int
) -> Iterator[tuple[int, int, str | None]]:
    """Yield long non-date numbers and words with a digit or ``@``, expanding each from its first such character."""
    end = gap_start
    while anchor := _DIGIT_OR_AT_SIGN.search(text, end, gap_end):
        start = _CANDIDATE_HEAD.match(text, end, anchor.start()).start()
        end = _CANDIDATE_TAIL.match(text, anchor.start(), gap_end).end()
        value = text[start:end]
        if len(value) < _MIN_LENGTH or _DATE.fullmatch(value):
            continue
        if not _NUMBER.fullmatch(value) or len(_DIGIT.findall(value)) >= _MIN_DIGITS:
            matching_kinds = (
                kind for kind, pattern in _FORMATS.items() if pattern.fullmatch(value)
            )
            yield start, end, next(
                (kind for kind in matching_kinds if _is_valid(kind, value)), None
            )


def _hash_instance(value: str) -> int:
    """Compute Spark's ``xxhash64(lower(value))``, so that stored mentions do not hold the identifier in plain text."""
    return int.from_bytes(
        xxhash.xxh64_digest(value.lower().encode(), _HASH_SEED), signed=True
    )


def _extract_context_patterns(text: str, start: int, end: int) -> list[str]:
    """Combine a span's placeholder with same-line context: one or two words before, two after, or one on each side."""
    placeholder = "<number>" if _NUMBER.fullmatch(text, start, end) else "<word>"
    words_before = _CONTEXT_WORD.findall(
        text[max(0, start - _CONTEXT_CHARS) : start].rpartition("\n")[2].lower()
    )
    words_after = _CONTEXT_WORD.findall(
        text[end : end + _CONTEXT_CHARS].partition("\n")[0].lower()
    )
    return [
        " ".join(
            [
                *words_before[len(words_before) - n_before :],
                placeholder,
                *words_after[:n_after],
            ]
        )
        for n_before, n_after in ((1, 0), (2, 0), (0, 2), (1, 1))
        if n_before <= len(words_before) and n_after <= len(words_after)
    ]
