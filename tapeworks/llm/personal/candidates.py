"""Candidate span generation and feature extraction for PII detection."""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import regex

from tapeworks.llm.boosting import FEATURE_BINS
from tapeworks.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Matches of these patterns are always PII if they pass validation. The leading lookbehinds keep the search linear.
STRICT_PATTERNS = {
    "email": regex.compile(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
    ),
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[\x20-]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
PII_KINDS = (*STRICT_PATTERNS, "ssn", "iban", "birthdate", "address", "name")

# Loose patterns as (kind, cheap prefilter, full pattern). A regex scans fastest when it starts with a single plain
# character class, so the word boundary is checked after the first character.
_LOOSE_PATTERNS = tuple(
    (kind, re.compile(prefilter), re.compile(pattern))
    for kind, prefilter, pattern in (
        (
            "email",
            r"@|[\[(]at[\])]| dot ",
            r"(?<![\w.%+-])[\w.%+-]++(?: ?@ ?| ?[\[(]at[\])] ?| at )[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?| dot )[\w-]++)+",
        ),
        (
            "ip",
            r":[0-9a-fA-F]{0,4}:",
            r"(?<![\w:])(?:[0-9a-fA-F]{0,4}:){2,7}[0-9a-fA-F]{1,4}(?![\w:])",
        ),
        (
            "iban",
            r"[0-9][0-9]",
            r"[A-Z](?<!\w\w)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b",
        ),
        (
            "address",
            r"[0-9] [A-Z]",
            r"[0-9](?<!\w\w)[0-9]{0,4}(?: [A-Z][a-z]++){1,3} "
            r"(?:Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard|Court|Way)\b",
        ),
        (
            "name",
            r"Mr|Ms|Dr|Dear |ame is |ame: ",
            r"[MDNn](?<!\w\w)(?:(?<=M)(?:rs?|s)\.?|(?<=D)(?:r\.?|ear)|(?<=[Nn])ame(?: is|:)) "
            r"([A-Z][a-z]++(?: [A-Z][a-z]++)?)",
        ),
    )
)
# Allowed digit counts and digit group counts for each numeric PII kind.
_NUMBER_FORMATS = {
    "ip": (range(4, 13), (4,)),
    "card": (range(13, 20), (1, 3, 4, 5)),
    "phone": (range(7, 16), (1, 2, 3, 4, 5, 6)),
    "ssn": ((9,), (1, 3)),
    "birthdate": (range(6, 9), (3,)),
}
_MAX_GROUPS = max(max(group_counts) for _, group_counts in _NUMBER_FORMATS.values())
_NUMBER_KINDS = {
    (n_digits, n_groups): [
        kind
        for kind, (lengths, group_counts) in _NUMBER_FORMATS.items()
        if n_digits in lengths and n_groups in group_counts
    ]
    for n_digits in range(
        max(max(lengths) for lengths, _ in _NUMBER_FORMATS.values()) + 1
    )
    for n_groups in range(_MAX_GROUPS + 1)
}
_NUMBER_RUN = re.compile(r"[0-9][0-9]*+(?:[ ()./-]{1,2}[0-9]++)*+")
_DIGITS = re.compile(r"[0-9]+")
_LUHN_DOUBLED = str.maketrans("0123456789", "0246813579")

# Keywords that typically precede each PII kind. Those under "other" precede non-PII numbers.
CONTEXT_KEYWORDS = {
    "email": ("email", "mail", "contact", "write"),
    "ip": ("ip", "host", "client", "login"),
    "card": ("card", "visa", "mastercard", "amex", "credit"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "cell",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "ssn": ("ssn", "security", "taxpayer"),
    "iban": ("iban", "account", "bank", "konto"),
    "birthdate": ("born", "birth", "birthday", "dob", "geboren", "née", "nacido"),
    "other": (
        "order",
        "invoice",
        "serial",
        "isbn",
        "sku",
        "ticket",
        "version",
        "build",
        "total",
        "ref",
        "released",
    ),
}
# Words that can follow a greeting or title but are not personal names.
NAME_STOPWORDS = (
    "Sir",
    "Madam",
    "Customer",
    "Reader",
    "Team",
    "Friends",
    "Colleagues",
    "Editor",
    "Required",
    "Unknown",
)
_KIND_BY_KEYWORD = {
    word: kind for kind, words in CONTEXT_KEYWORDS.items() for word in words
}
_LETTERS = re.compile(r"[^\W\d_]+")
_CONTEXT_CHARS = 48
_PUNCTUATION = " .-/:(+@[),"
_KIND_ONE_HOT = {
    kind: bytes(kind == other for other in PII_KINDS) for kind in PII_KINDS
}
_DIGITS_TO_ZERO = str.maketrans("123456789", "0" * 9)
_MAX_CACHE_ENTRIES = 20_000


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def passes_luhn(digits: str) -> bool:
    return (
        sum(map(int, digits[-1::-2] + digits[-2::-2].translate(_LUHN_DOUBLED))) % 10
        == 0
    )


def iban_remainder(iban: str) -> int:
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _is_valid_match(kind: str, value: str) -> bool:
    groups = _DIGITS.findall(value)
    digits = "".join(groups)
    if kind == "ip":
        return ":" in value or all(
            int(group.lstrip("0")[:4] or 0) <= 255 for group in groups
        )
    if kind == "card":
        return 14 <= len(digits) <= 19 and passes_luhn(digits)
    if kind == "phone":
        return 10 <= len(digits) <= 15
    if kind == "iban":
        return iban_remainder(value.replace(" ", "")) == 1
    return kind != "name" or value.split()[0] not in NAME_STOPWORDS


def _email_bounds(text: str) -> tuple[int, int]:
    """Return the start and end offsets of the range covering all words that contain an @."""
    end = text.find(" ", text.rindex("@"))
    return text.rfind(" ", 0, text.index("@")) + 1, len(text) if end < 0 else end


def find_strict_spans(text: str) -> list[Span]:
    """Return the leftmost matches of each strict pattern that pass validation. Invalid matches are not rescanned."""
    has_digit = _DIGITS.search(text) is not None
    return [
        Span(kind, *match.span())
        for kind, pattern in STRICT_PATTERNS.items()
        if ("@" in text if kind == "email" else has_digit)
        for match in pattern.finditer(
            text, *(_email_bounds(text) if kind == "email" else ())
        )
        if _is_valid_match(kind, match[0])
    ]


def _find_numeric_candidates(text: str) -> Iterator[Span]:
    """Yield each range of consecutive digit groups for every kind it fits, so adjacent numbers can be separated."""
    for run in _NUMBER_RUN.finditer(text):
        groups = [group.span() for group in _DIGITS.finditer(text, *run.span())]
        for index, (start, _) in enumerate(groups):
            n_digits = 0
            for n_groups, (group_start, end) in enumerate(
                groups[index : index + _MAX_GROUPS], 1
            ):
                n_digits += end - group_start
                for kind in _NUMBER_KINDS.get((n_digits, n_groups), ()):
                    yield Span(
                        kind,
                        start
                        - (kind == "phone" and text[start - 1 : start] in ("+", "(")),
                        end,
                    )


def generate_candidates(text: str) -> Iterator[Span]:
    """Yield all candidate PII spans. Spans may overlap, and most are false positives."""
    yield from _find_numeric_candidates(text)
    for kind, prefilter, pattern in _LOOSE_PATTERNS:
        if prefilter.search(text):
            yield from (
                Span(kind, *match.span(pattern.groups))
                for match in pattern.finditer(text)
            )


def _memoize(function: Callable) -> Callable:
    """Cache results for short strings. Unlike ``lru_cache``, the wrapper can be pickled by value for executors."""
    cache = {}

    def wrapper(text: str):
        if (result := cache.get(text)) is None:
            result = function(text)
            if len(cache) >= _MAX_CACHE_ENTRIES:
                cache.clear()
            if len(text) <= _CONTEXT_CHARS:
                cache[text] = result
        return result

    return wrapper


@_memoize
def _char_class(char: str) -> int:
    return (
        0
        if char.isdigit()
        else (
            1
            if char.isalpha()
            else 3 + _PUNCTUATION.find(" " if char.isspace() else char)
        )
    )


@_memoize
def _extract_format_features(shape: str) -> tuple[bytes, bytes]:
    """Return a value's length and punctuation count features, which are independent of its specific digits."""
    sizes = [len(group) for group in _DIGITS.findall(shape)] or [0]
    lengths = (
        len(shape),
        len(sizes),
        sum(sizes),
        min(sizes),
        max(sizes),
        sizes[-1],
        *(sizes + [0, 0])[:3],
    )
    punct_counts = [shape.count(token) for token in (*_PUNCTUATION, "::", "dot")]
    return tuple(
        bytes(min(value, FEATURE_BINS - 1) for value in values)
        for values in (lengths, punct_counts)
    )


@_memoize
def _context_keyword_kinds(before: str) -> tuple[str | None, ...]:
    return tuple(map(_KIND_BY_KEYWORD.get, _LETTERS.findall(before.lower())[-4:]))


def features(text: str, span: Span) -> bytes:
    """Encode a span's format and context as a feature vector with one byte per feature."""
    kind, start, end = span
    value = text[start:end]
    before = text[max(start - _CONTEXT_CHARS, 0) : start].rjust(2)
    (lengths, punct_counts), digit_match, context_kinds = (
        _extract_format_features(value.translate(_DIGITS_TO_ZERO)),
        _DIGITS.search(value),
        _context_keyword_kinds(before),
    )
    feature_values = (
        _is_valid_match(kind, value),
        *lengths,
        int(digit_match[0][0]) if digit_match else 0,
        *punct_counts,
        *map(_char_class, before[-2:] + text[end : end + 2].ljust(2)),
        kind in context_kinds,
        "other" in context_kinds,
    )
    return _KIND_ONE_HOT[kind] + bytes(feature_values)


FEATURE_COUNT = len(features("0", Span("card", 0, 1)))
