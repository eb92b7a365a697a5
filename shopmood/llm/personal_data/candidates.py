"""Extract candidate PII spans. Every pattern runs in linear time on any input."""

import re
from collections.abc import Iterator
from typing import NamedTuple

# Matches of these kinds that pass validation are always treated as PII. The classifier decides all other candidates.
STRICT_KINDS = ("email", "ip", "card", "phone")
KINDS = (*STRICT_KINDS, "national_id", "iban", "birth_date", "address", "name")

_LOCAL_PART_CHARS = frozenset(
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
)
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_STRICT_NUMBER_PATTERNS = {
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9]+)(?:[ -][0-9]+)*"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_LOOSE_NUMBER_PATTERNS = {
    "phone": re.compile(
        r"(?<![\w.+-])(?:\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4}|0\d{1,4}(?:[ /-]\d{2,8}){1,4})\b"
    ),
    "national_id": re.compile(r"(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-])", re.ASCII),
    "iban": re.compile(
        r"\b[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?\b", re.ASCII
    ),
    "birth_date": re.compile(
        r"\b(?:\d\d?[./]\d\d?[./](?:19|20)\d\d|(?:19|20)\d\d-\d\d-\d\d)\b", re.ASCII
    ),
    "address": re.compile(r"\b\d{1,5}(?: [A-Z][a-z]{1,20}){2,4}\b", re.ASCII),
}
_DIGIT = re.compile("[0-9]")
_OBFUSCATED_EMAIL = re.compile(
    r"(?<![\w.+-])[\w.+-]{1,64} ?[\[(]at[\])] ?[\w-]{1,63}(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]{1,63})+"
)
# Match the second word with a lookahead so that it can also start the next pair, as in "Dear Jane Doe".
_FULL_NAME = re.compile(
    r"[A-ZÀ-ÖØ-Þ](?<!\w.)[a-zß-öø-ÿ]{1,20}(?=( [A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]{1,20})\b)"
)

# Shorter matches are not considered card number candidates.
_MIN_CARD_DIGITS = 13


class Span(NamedTuple):
    """A candidate PII span. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    certain: bool = False


def candidates(text: str) -> Iterator[Span]:
    if "@" in text:
        yield from _find_emails(text)
    if "[at]" in text or "(at)" in text:
        yield from (
            Span("email", *match.span()) for match in _OBFUSCATED_EMAIL.finditer(text)
        )
    if any(digit in text for digit in "0123456789"):
        for kind, pattern in _STRICT_NUMBER_PATTERNS.items():
            for match in pattern.finditer(text):
                if kind != "card" or len(match[0]) >= _MIN_CARD_DIGITS:
                    yield Span(kind, *match.span(), is_valid_number(kind, match[0]))
        for kind, pattern in _LOOSE_NUMBER_PATTERNS.items():
            yield from (Span(kind, *match.span()) for match in pattern.finditer(text))
    yield from (
        Span("name", match.start(), match.end(1)) for match in _FULL_NAME.finditer(text)
    )


def extract_digits(value: str) -> str:
    return "".join(_DIGIT.findall(value))


def is_valid_number(kind: str, value: str) -> bool:
    """Validate an IP address's octets, a card number's length and Luhn checksum, or a phone number's length."""
    if kind == "ip":
        octets = [octet.lstrip("0") for octet in value.split(".")]
        return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)
    digits = extract_digits(value)
    return (
        16 <= len(digits) <= 19 and passes_luhn(digits)
        if kind == "card"
        else 8 <= len(digits) <= 15
    )


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by scanning backward from each domain. Trying every start offset would be quadratic on long words."""
    last_end = 0
    for domain in _DOMAIN.finditer(text):
        start = domain.start()
        while start > last_end and text[start - 1] in _LOCAL_PART_CHARS:
            start -= 1
        if start < domain.start():
            last_end = domain.end()
            yield Span("email", start, last_end, True)
