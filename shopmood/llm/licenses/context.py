"""Detect whether a license notice is negated or qualified by the surrounding sentence."""

import re
from collections.abc import Iterator
from itertools import pairwise

import regex

_NEGATION = re.compile(
    r"(?i)\b(?:not|never|no|nor|neither|none|nothing|cannot|formerly|previously)\b|n['’]t\b"
)
_QUALIFIER = re.compile(
    r"\b(?:but|except|excluding|fee|however|non|noncommercial|not|unless)\b"
    r"|\b(?:provided\W+that|use\W+only|only\W+(?:for|if|to))\b"
    r"|\A\W*(?:and|or|plus|with)\b[\s\S]*?(?:licen[cs]e|gpl|clause)",
    re.IGNORECASE,
)

# A sentence ends at terminal punctuation, a blank line, or a line break before an uppercase letter.
# A clause also ends at a comma, colon, parenthesis or "but".
_SENTENCE_END = regex.compile(r"[.!?;](?!\w)|\n[^\w\n]*+(?:\n|(?=\p{Lu}))")
_CLAUSE_END = re.compile(r"[,:()]|\bbut\b", re.IGNORECASE)
_CONTRAST = re.compile(r"\bbut\b", re.IGNORECASE)


def iter_notice_contexts(
    text: str, spans: list[tuple[int, int]]
) -> Iterator[tuple[str, str]]:
    """Yield the text before and after each notice within its sentence, stopping at any adjacent notice.

    ``spans`` must be sorted by position in the text.
    """
    bounds = [0, *(offset for span in spans for offset in span), len(text)]
    # Include the next notice's first character to detect whether it starts a line with an uppercase letter.
    gaps = [
        _SENTENCE_END.split(text[start : end + 1])
        for start, end in zip(bounds[::2], bounds[1::2], strict=True)
    ]
    return ((before[-1][:-1], after[0]) for before, after in pairwise(gaps))


def is_negated(before: str) -> bool:
    """Return whether a negation precedes the notice in the same clause."""
    return bool(_NEGATION.search(_CLAUSE_END.split(before)[-1]))


def is_qualified(before: str, after: str) -> bool:
    """Return whether the notice's sentence has a more distant negation, an exception, a fee or a second license."""
    return bool(
        _NEGATION.search(_CONTRAST.split(before)[-1]) or _QUALIFIER.search(after)
    )
