"""Labeling functions that vote on a candidate span: 1 for personal data, -1 for non-personal data, 0 to abstain."""

import re
from typing import NamedTuple

from shopmood.llm.personal_data.candidates import (
    Span,
    extract_digits,
    is_valid_number,
    passes_luhn,
)


def _parse_word_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Gazetteers: common English, German, French and Spanish names, and typical components of other entity types.
GIVEN_NAMES = _parse_word_set(
    """alice ana andreas anna antonio barbara camille carlos carmen charles claire daniel david elena elizabeth emily
    emma francisco hans isabel jacques james jane javier jean jennifer john josé joseph juan julia jürgen karen klaus
    laura linda lucía luis manuel maria maría marie mary michael michel monika nathalie nicolas patricia paul pedro
    peter philippe pierre richard robert sabine sarah sophie stefan susan thomas ursula william wolfgang"""
)
SURNAMES = _parse_word_set(
    """anderson becker bernard brown clark davis díaz doe dubois dupont durand fernández fischer garcia garcía gómez
    gonzález harris hoffmann jackson johnson jones lefebvre leroy lópez martin martínez meyer miller moore moreau
    müller pérez rodríguez sánchez schmidt schneider schulz smith taylor thompson wagner weber williams wilson"""
)
NAME_STOPWORDS = _parse_word_set(
    """and at bank by church city college company dear for from hello hotel in license new of on public saint san school
    street the this to university with das der die und de des du et la le les del el los"""
)
STREET_TYPES = _parse_word_set(
    "ave avenue blvd boulevard court drive lane place rd road square st street way"
)
EMAIL_DOMAIN_WORDS = _parse_word_set(
    "com de edu es fr gmail gmx gov hotmail net org outlook uk yahoo"
)
CARD_ISSUER_PREFIXES = (
    "34",
    "35",
    "37",
    "4",
    "51",
    "52",
    "53",
    "54",
    "55",
    "6011",
    "65",
)
CALLING_CODES = (
    "+1",
    "+33",
    "+34",
    "+39",
    "+41",
    "+43",
    "+44",
    "+49",
    "+52",
    "+55",
    "+61",
    "+81",
    "+86",
    "+91",
)
RESERVED_IP_PREFIXES = ("0.", "10.", "127.", "192.168.", "255.")

# Context keywords that indicate each kind of personal data, and those that indicate a non-personal number or name.
PERSONAL_CUES = {
    "email": _parse_word_set("contact correo courriel email mail reach write"),
    "ip": _parse_word_set("address client host ip login visitor"),
    "card": _parse_word_set(
        "amex card carte credit debit kreditkarte mastercard tarjeta visa"
    ),
    "phone": _parse_word_set(
        "call cell fax handy mobile móvil phone tel tél telefon teléfono téléphone"
    ),
    "national_id": _parse_word_set("security social ssn taxpayer"),
    "iban": _parse_word_set("account compte cuenta iban konto transfer"),
    "birth_date": _parse_word_set(
        "birth birthday born dob geboren geburtsdatum nacida nacido naissance"
    ),
    "address": _parse_word_set("address deliver live lives living resides ship"),
    "name": _parse_word_set(
        "dear dr frau herr madame monsieur mr mrs ms name prof regards señor señora signed sincerely"
    ),
}
# Words after which two capitalised words are nearly always a name, even if it is not in a gazetteer.
TITLES = _parse_word_set(
    "dr frau herr madame monsieur mr mrs ms prof regards señor señora signed sincerely"
)
NON_PERSONAL_CUES = _parse_word_set(
    "build chapter invoice isbn order part release section serial sku tracking version"
)

# Context window before a span: the number of words to use, and the number of characters to search for them.
CONTEXT_WORDS, CONTEXT_CHARACTERS = 4, 48

_STANDARD_FORMATS = {
    "email": re.compile(r".*[A-Za-z]{2}"),
    "ip": re.compile(r"(?:(?:0|[1-9]\d{0,2})\.){3}(?:0|[1-9]\d{0,2})"),
    "card": re.compile(
        r"\d{15,16}|\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{4}([ -])\d{6}\2\d{5}"
    ),
    "phone": re.compile(
        r"\+\d{1,3}[ .-]?[\d ().-]{7,16}|\(\d{3}\) ?\d{3}-\d{4}|\d{3}-\d{3}-\d{4}|0\d(?: \d\d){4}"
    ),
}
_WORD = re.compile(r"[^\W\d_]+")


class Mention(NamedTuple):
    """A candidate span passed to the labeling functions. ``words`` and the preceding ``context`` are lowercased."""

    kind: str
    value: str
    words: list[str]
    context: list[str]


def usual_form(mention: Mention) -> int:
    pattern = _STANDARD_FORMATS.get(mention.kind)
    if pattern and pattern.fullmatch(mention.value):
        return 1
    return -1 if mention.kind in ("ip", "card") else 0


def checksum(mention: Mention) -> int:
    kind, value = mention.kind, mention.value
    if kind == "card":
        valid = passes_luhn(extract_digits(value))
    elif kind == "iban":
        compact = value.replace(" ", "")
        valid = (
            int(
                "".join(
                    str(int(character, 36)) for character in compact[4:] + compact[:4]
                )
            )
            % 97
            == 1
        )
    elif kind == "national_id":
        valid = not re.search(r"^(?:000|666|9)|-00-|0000$", value)
    else:
        return 0
    return 1 if valid else -1


def impossible_value(mention: Mention) -> int:
    if mention.kind in ("ip", "phone") and not is_valid_number(
        mention.kind, mention.value
    ):
        return -1
    parts = (
        mention.words
        if mention.kind in ("email", "address", "name")
        else extract_digits(mention.value)
    )
    return -1 if len(set(parts)) == 1 else 0


def known_start(mention: Mention) -> int:
    kind, value = mention.kind, mention.value
    if kind == "name":
        return int(mention.words[0] in GIVEN_NAMES)
    if kind == "card":
        return 1 if value.startswith(CARD_ISSUER_PREFIXES) else -1
    return (
        -int(value.startswith(RESERVED_IP_PREFIXES))
        if kind == "ip"
        else int(value.startswith(CALLING_CODES))
    )


def known_end(mention: Mention) -> int:
    suffixes = {
        "name": SURNAMES,
        "address": STREET_TYPES,
        "email": EMAIL_DOMAIN_WORDS,
    }.get(mention.kind, frozenset())
    return int(not suffixes.isdisjoint(mention.words[-1:]))


def ordinary_words(mention: Mention) -> int:
    return -int(mention.kind == "name" and not NAME_STOPWORDS.isdisjoint(mention.words))


def personal_context(mention: Mention) -> int:
    return int(not PERSONAL_CUES[mention.kind].isdisjoint(mention.context))


def after_title(mention: Mention) -> int:
    return int(mention.kind == "name" and not TITLES.isdisjoint(mention.context[-1:]))


def other_context(mention: Mention) -> int:
    return -int(not NON_PERSONAL_CUES.isdisjoint(mention.context))


# Three regex and checksum rules, three gazetteer lookups, and three context rules.
LABELERS = (
    usual_form,
    checksum,
    impossible_value,
    known_start,
    known_end,
    ordinary_words,
    personal_context,
    after_title,
    other_context,
)

# Classifier features in addition to the votes. No labeling function uses these.
TRAITS = ("opens_sentence", "inside_word", "after_colon")


def observe(text: str, span: Span) -> tuple[int, ...]:
    """Return a span's feature vector: the votes of `LABELERS`, followed by the `TRAITS` features."""
    value = text[span.start : span.end]
    before = text[max(span.start - CONTEXT_CHARACTERS, 0) : span.start]
    mention = Mention(
        span.kind,
        value,
        _WORD.findall(value.lower()),
        _WORD.findall(before.lower())[-CONTEXT_WORDS:],
    )
    prev_char = before.rstrip(" ")[-1:]
    inside_word = before[-1:].isalnum() or text[span.end : span.end + 1].isalnum()
    features = (prev_char in ("", ".", "!", "?", "\n"), inside_word, prev_char == ":")
    return (*(labeler(mention) for labeler in LABELERS), *map(int, features))


def has_votes(observation: tuple[int, ...]) -> bool:
    return any(observation[: len(LABELERS)])
