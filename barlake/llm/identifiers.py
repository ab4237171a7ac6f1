"""PII detection within a single text: identifiers in known formats, and unclassified candidates."""

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import xxhash

PII_KINDS = ("email", "ip", "card", "phone")

# The email and IP patterns also match a bare prefix, leaving the "rest" group unset. The scan then skips the
# entire prefix instead of retrying at each of its characters, which would take quadratic time.
_PII_PATTERNS = {
    "email": re.compile(
        r"[A-Za-z0-9._%+-]++(?P<rest>@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"
    ),
    "ip": re.compile(r"[0-9]++(?P<rest>(?:\.[0-9]++){3})?"),
    "card": re.compile(r"[0-9](?P<rest>(?:[ -]?[0-9])++)"),
    "phone": re.compile(r"\+[0-9](?P<rest>[ ().0-9-]+[0-9])"),
}

# A candidate is a number of seven or more digits with optional separators, an email address obfuscated with
# "(at)" or "[at]", or a token containing a digit, an at sign, an underscore or an inner dot.
_CANDIDATE_PATTERN = re.compile(
    r"""(?<![\w@.+-])(?:
        [+(]?[0-9](?:[ ().-]{0,2}[0-9]){6,18}(?![\w@]|:\w)
      | [\w.+-]++[ ]?[(\[](?i:at)[)\]][ ]?[\w-]++(?:(?:\.|[ ]?[(\[](?i:dot)[)\]][ ]?)[\w-]++)++
      | (?=[\w.+-]*?(?:[0-9@_]|\w\.\w))[\w@]++(?:[.:+-]++[\w@]++)*+
    )""",
    re.VERBOSE,
)
_MIN_CANDIDATE_CHARS = 6

# Every identifier and candidate contains a match for this pattern, which is much cheaper to search for.
_PREFILTER_PATTERN = re.compile(r"[0-9@_(\[.](?:(?<!\.)|\w)")

_CONTEXT_WORD_PATTERN = re.compile(r"\b[^\W\d_]+\b")
_CONTEXT_CHARS = 60


class Mention(NamedTuple):
    """A text span in code point offsets, with the hash of its value and its context patterns."""

    start: int
    end: int
    kind: int | None
    instance: int
    patterns: list[str]


def mentions(text: str) -> list[Mention]:
    """Return known-format PII (``kind`` indexes ``PII_KINDS``) and candidates not overlapping it (``kind`` is None)."""
    if not _PREFILTER_PATTERN.search(text):
        return []
    pii_spans = sorted(_find_regex_spans(text))
    starts = [start for start, _, _ in pii_spans]
    running_max_end = list(accumulate((end for _, end, _ in pii_spans), max, initial=0))
    candidates = [
        (start, end, None)
        for start, end in (match.span() for match in _CANDIDATE_PATTERN.finditer(text))
        if end - start >= _MIN_CANDIDATE_CHARS
        and running_max_end[bisect_left(starts, end)] <= start
    ]
    return [
        Mention(
            start,
            end,
            kind,
            _hash_instance(text[start:end]),
            _extract_context_patterns(text, start, end),
        )
        for start, end, kind in pii_spans + candidates
    ]


def _find_regex_spans(text: str) -> Iterator[tuple[int, int, int]]:
    for index, kind in enumerate(PII_KINDS):
        if kind != "email" or "@" in text:
            matches = _PII_PATTERNS[kind].finditer(text)
            yield from (
                (*match.span(), index)
                for match in matches
                if match["rest"] and _is_valid(kind, match[0])
            )


def _is_valid(kind: str, value: str) -> bool:
    if kind == "ip":
        return all(
            len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
            for octet in value.split(".")
        )
    digits = [int(char) for char in value if char.isdigit()]
    if kind == "card":
        luhn_sum = sum(digits[::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def _hash_instance(value: str) -> int:
    return xxhash.xxh3_64_intdigest(value.lower().encode()) - 2**63


def _extract_context_patterns(text: str, start: int, end: int) -> list[str]:
    """Return context patterns with ``_`` for the span: one word before, two before, two after, and one on each side."""
    before = [
        word.lower()
        for word in _CONTEXT_WORD_PATTERN.findall(
            text, max(start - _CONTEXT_CHARS, 0), start
        )[-2:]
    ]
    after = [
        word.lower()
        for word in _CONTEXT_WORD_PATTERN.findall(text, end, end + _CONTEXT_CHARS)[:2]
    ]
    return [
        " ".join([*before[len(before) - left :], "_", *after[:right]])
        for left, right in ((1, 0), (2, 0), (0, 2), (1, 1))
        if left <= len(before) and right <= len(after)
    ]
