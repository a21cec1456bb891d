"""PII kinds, regex patterns for four of them, and validation rules for each kind."""

from typing import NamedTuple

import regex

PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "national_id", "secret")

# Each pattern has a prefilter character that every match contains. (*SKIP) and the lookbehind don't
# affect the matches; they prevent retrying a long non-matching run at every position.
_PATTERNS = {
    "email": ("@", r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
    "ip": (".", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
    "card": ("", r"[0-9](?:[ -]?[0-9]++)++"),
    "phone": ("+", r"\+[0-9][ ().0-9-]+[0-9]"),
}
_COMPILED_PATTERNS = {
    kind: (prefilter, regex.compile(pattern))
    for kind, (prefilter, pattern) in _PATTERNS.items()
}


class Span(NamedTuple):
    """A PII span from code point ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def pattern_spans(text: str) -> list[Span]:
    """Return each pattern's valid leftmost non-overlapping matches, ordered by kind, then start."""
    return [
        Span(kind, *match.span())
        for kind, (prefilter, pattern) in _COMPILED_PATTERNS.items()
        if prefilter in text
        for match in pattern.finditer(text)
        if is_valid(kind, match[0])
    ]


def is_valid(kind: str, value: str) -> bool:
    """Check the format, range and checksum rules that the regexes and network cannot enforce."""
    digits = [int(char) for char in value if "0" <= char <= "9"]
    match kind:
        case "email":
            _, *domain = regex.split(r"(?i)@|[(\[]at[)\]]", value, maxsplit=1)
            return bool(regex.search(r"(?i)\.|\Wdot\W", "".join(domain)))
        case "ip" if ":" in value:
            return value.count(":") >= 3
        case "ip":
            octets = [
                part.lstrip("0").zfill(3) for part in value.split(".") if part.isdigit()
            ]
            return len(octets) == 4 and all(
                len(octet) == 3 and octet <= "255" for octet in octets
            )
        case "card":
            return 16 <= len(digits) <= 19 and luhn_sum(digits) % 10 == 0
        case "phone":
            return 8 <= len(digits) <= 15
        case "national_id":
            return len(digits) == 9
        case _:
            longest_token = max(value.split(), key=len, default="")
            return (
                len(longest_token) >= 16
                and bool(digits)
                and any(map(str.isalpha, longest_token))
            )


def luhn_sum(digits: list[int]) -> int:
    """Return the Luhn sum, which is a multiple of ten if the last digit is a valid check digit."""
    return sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
