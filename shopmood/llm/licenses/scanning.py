"""Detect license notices by conditional compression, using each license template as a compression dictionary.

Blocks around license keywords (cues) are compressed once with each template as a raw zstandard dictionary. Templates
are ranked by bytes saved, and the best are then aligned with the block word by word, because a single word such as
"not" or a version number barely affects the compressed size but does change the license. Fillers such as "the" do the
opposite, so they are removed from both templates and blocks. A notice gets its template's terms only if no other word
differs and its sentence neither negates nor qualifies it.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from functools import lru_cache, partial
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_sort,
    col,
    get,
    lit,
)

from shopmood.llm.licenses.context import is_negated, is_qualified, iter_notice_contexts
from shopmood.llm.licenses.templates import (
    DECISIVE_WORDS,
    FILLERS,
    MODIFIED,
    SYNONYMS,
    TEMPLATES,
    TERMS,
    UNKNOWN,
    Template,
)
from shopmood.llm.tables import text_or_empty
from shopmood.llm.tasks import apply_arrow_udf

# Every template contains one of these cues, so text that is not near a cue can be skipped.
CUE_PATTERN = r"licen[cs]|copyright|rights|permission|redistribut|software|(?:available|distributed|published|released)\W+under"

# A template is aligned if it saves at least MIN_SAVING of the bytes it saves on its own text, and reported if at most
# MAX_DIFFERENCE of its words are missing or added. Fillers do not count as missing or added.
MIN_SAVING, MAX_DIFFERENCE = 0.3, 0.15

# A passage may be longer than its template by this many words on each side of its longest exact match.
MAX_GAP = 12

# Templates of up to this many words allow no added fillers, which would match plain prose: "all the rights reserved".
SET_PHRASE_WORDS = 3

# These settings disable entropy coding of literals. Huffman table size can vary by more than a short notice saves.
_MATCH_ONLY_ZSTD_PARAMS = zstandard.ZstdCompressionParameters(
    strategy=zstandard.STRATEGY_FAST,
    target_length=1,
    min_match=4,
    window_log=15,
    hash_log=12,
)
_MAX_COMPRESSED_WORD_LENGTH = 64

# Consume the rest of the word, so that a very long word yields at most one cue.
_CUE = re.compile(rf"(?:{CUE_PATTERN})[^\W_]*", re.IGNORECASE)
_WORD = re.compile(r"\d+(?:\.\d+)+|[^\W_]+")
_WORD_BEFORE = regex.compile(_WORD.pattern, regex.REVERSE)
_SPDX_TAG = re.compile(
    r"(?P<name>SPDX-License-Identifier:)(?P<expression>[\s(]*[\w.+-]+(?:[ \t()]+(?:AND|OR|WITH)[ \t()]+[\w.+-]+)*)",
    re.IGNORECASE,
)
_SPDX_OPERAND = re.compile(r"\w(?:[\w.-]*\w)?\+?")
_SPDX_RANGE = re.compile(r"(?:-only|-or-later|\+)$", re.IGNORECASE)
_FILLERS = [filler.split() for filler in FILLERS]
_FILLER_STARTS = {filler[0] for filler in _FILLERS}
_FILLER_WORDS = {word for filler in _FILLERS for word in filler}
_WORDS_TYPE = pa.list_(pa.string())
_NOTICES_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int64(),
            "end": pa.int64(),
            "license": pa.string(),
            "terms": pa.string(),
            "saving": pa.float64(),
            "missing": _WORDS_TYPE,
            "added": _WORDS_TYPE,
        }
    )
)


class Notice(NamedTuple):
    start: int
    end: int
    license: str
    terms: str
    saving: float
    missing: list[str]
    added: list[str]


class _Match(NamedTuple):
    """A passage matching the template at index ``number``. Offsets count words after filler removal."""

    start: int
    end: int
    number: int
    agreement: int
    saving: float


def license_notices(
    text: Column | str, templates: Sequence[Template] = TEMPLATES
) -> Column:
    """Return the license notices in a text in order of position, or an empty array for null or empty text.

    Each has ``start`` and exclusive ``end`` in code points, ``license``, ``terms``, the relative ``saving`` and the
    words that are ``missing`` or ``added``. Case, punctuation and line breaks are ignored. Fillers such as "the" and
    "terms of" are listed among the differences, but only prevent a match for set phrases of up to three words. If
    several templates match a passage, the one with the most matching words is chosen, with ties broken by saving.

    A passage that differs in any other word outside a slot, or whose sentence adds a condition, has the terms
    ``modified``. Negated passages are dropped. Each identifier in an SPDX expression is a separate notice, with the
    terms ``unknown`` if it has no template.
    """
    for template in templates:
        if template.terms not in TERMS or not _CUE.search(template.wording):
            raise ValueError(
                f"The template of {template.license} needs known terms, and a word that matches {CUE_PATTERN}"
            )
    scan = partial(_scan_batch, templates=tuple(templates))
    return apply_arrow_udf(scan, _NOTICES_TYPE, text_or_empty(text))


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Find and summarize the `license_notices` of every row, including duplicates and rows with a null id.

    Texts are scanned without truncation. Other columns are ignored, and empty input returns no rows.

    Returns ``doc_id``, the sorted distinct confirmed ``licenses``, the strictest ``terms`` of all notices (null if
    there are none) and ``notices``. Unknown and modified terms rank as the strictest, and a choice of licenses is
    treated as if all apply. "All rights reserved" commonly precedes a grant, so it has the lowest priority.
    """
    notices_df = docs.select(
        col(id_column).alias("doc_id"),
        license_notices(text_column, templates).alias("notices"),
    )
    terms_by_priority = lit([UNKNOWN, MODIFIED, *reversed(TERMS[:-1]), TERMS[-1]])
    confirmed = F.filter("notices", lambda notice: notice["terms"].isin(*TERMS))
    return notices_df.select(
        "doc_id",
        array_sort(array_distinct(confirmed["license"])).alias("licenses"),
        get(
            F.filter(
                terms_by_priority, lambda terms: array_contains("notices.terms", terms)
            ),
            0,
        ).alias("terms"),
        "notices",
    )


class LicenseScanner:
    """Match text against license templates, using one dictionary compressor per template."""

    def __init__(self, templates: Sequence[Template]):
        self._templates = templates
        self._whole_wordings = [
            _normalize_words(_WORD.findall(template.wording)) for template in templates
        ]
        self._wordings = [_remove_fillers(words) for words in self._whole_wordings]
        self._plain = _build_compressor(None)
        self._compressors = [
            _build_compressor(_encode_words(words)) for words in self._wordings
        ]
        self._full_savings = [
            max(*self._savings(words, [i]), 1) for i, words in enumerate(self._wordings)
        ]
        # Group templates by block size: in a long block, noise would mask the few bytes that a short template saves.
        self._by_reach = defaultdict(list)
        for template_id, words in enumerate(self._whole_wordings):
            self._by_reach[2 ** (len(words) + MAX_GAP).bit_length()].append(template_id)

    def notices(self, text: str) -> list[Notice]:
        results = [
            notice
            for tag in _SPDX_TAG.finditer(text)
            for notice in self._in_expression(tag)
        ]
        prose = _SPDX_TAG.sub(lambda tag: "." * len(tag[0]), text)
        prose_notices = sorted(
            notice
            for region in self._regions(prose)
            for notice in self._in_region(prose, *region)
        )
        for notice, (before, after) in zip(
            prose_notices,
            iter_notice_contexts(prose, [notice[:2] for notice in prose_notices]),
            strict=True,
        ):
            if not is_negated(before):
                results.append(
                    notice._replace(terms=MODIFIED)
                    if is_qualified(before, after)
                    else notice
                )
        return sorted(results)

    def _in_expression(self, tag: re.Match) -> Iterator[Notice]:
        """Scan each identifier in an SPDX expression separately, confirming only full matches."""
        for operand in _SPDX_OPERAND.finditer(tag.string, *tag.span("expression")):
            if operand[0].upper() not in ("AND", "OR", "WITH"):
                single_tag = f"{tag['name']} {_SPDX_RANGE.sub('', operand[0])}"
                full_matches = (
                    match
                    for match in self._in_region(single_tag, 0, len(single_tag))
                    if match.end == len(single_tag)
                )
                notice = next(
                    full_matches, Notice(0, 0, operand[0], UNKNOWN, 0.0, [], [])
                )
                yield notice._replace(start=operand.start(), end=operand.end())

    def _in_region(self, text: str, start: int, end: int) -> Iterator[Notice]:
        tokens = list(_WORD.finditer(text, start, end))
        words = _normalize_words([token[0] for token in tokens])
        positions = _find_non_filler_positions(words)
        for match in self._search([words[pos] for pos in positions]):
            template = self._templates[match.number]
            template_words = self._whole_wordings[match.number]
            first, last = _extend_span_over_fillers(
                template_words, words, positions[match.start], positions[match.end - 1]
            )
            missing, added = _diff_words(template_words, words[first : last + 1])
            if added and len(template_words) <= SET_PHRASE_WORDS:
                continue
            content_words = [words[pos] for pos in positions[match.start : match.end]]
            terms = (
                template.terms
                if _is_exact_match(
                    self._wordings[match.number], content_words, template.slots
                )
                else MODIFIED
            )
            span = tokens[first].start(), tokens[last].end()
            yield Notice(*span, template.license, terms, match.saving, missing, added)

    def rank(
        self, block: list[str], template_ids: Sequence[int]
    ) -> list[tuple[float, int]]:
        """Return (relative saving, template index) for templates that reach `MIN_SAVING` on a block, best first."""
        return self._rank(_remove_fillers(block), template_ids)

    def _rank(
        self, block: list[str], template_ids: Sequence[int]
    ) -> list[tuple[float, int]]:
        savings = zip(self._savings(block, template_ids), template_ids, strict=True)
        scores = [
            (bytes_saved / self._full_savings[template_id], template_id)
            for bytes_saved, template_id in savings
        ]
        return sorted(
            (score for score in scores if score[0] >= MIN_SAVING),
            key=lambda score: -score[0],
        )

    def _regions(self, text: str) -> list[list[int]]:
        """Return merged character ranges around cues, sized by word count to cover the largest block."""

        def find_boundary_word(words: Iterator[re.Match]) -> re.Match | None:
            return next(
                islice(
                    (word for word in words if word[0].lower() not in _FILLER_WORDS),
                    radius + 1,
                    None,
                ),
                None,
            )

        regions = []
        radius = max(self._by_reach, default=0)
        for cue in _CUE.finditer(text):
            first = find_boundary_word(_WORD_BEFORE.finditer(text, 0, cue.start()))
            last = find_boundary_word(_WORD.finditer(text, cue.end()))
            start = first.end() if first else 0
            end = last.start() if last else len(text)
            if not regions or start > regions[-1][1]:
                regions.append([start, end])
            regions[-1][1] = end
        return regions

    def _search(self, words: list[str]) -> Iterator[_Match]:
        cues = set(filter(_CUE.search, set(words)))
        for pos, word in enumerate(words):
            if word in cues and (
                match := max(self._aligned(words, pos), key=_score_match, default=None)
            ):
                words[match.start : match.end] = [""] * (match.end - match.start)
                yield match

    def _aligned(self, words: list[str], cue_pos: int) -> Iterator[_Match]:
        """Yield the candidate matches that contain the word at ``cue_pos``."""
        for radius, template_ids in self._by_reach.items():
            offset = max(cue_pos - radius, 0)
            block = words[offset : cue_pos + radius]
            block_vocab = set(block)
            for saving, template_id in self._rank(block, template_ids):
                template_words, max_edits = self._wordings[
                    template_id
                ], MAX_DIFFERENCE * len(self._whole_wordings[template_id])
                if sum(word not in block_vocab for word in template_words) > max_edits:
                    continue
                for start, end, missing, added in _find_alignments(
                    template_words, block
                ):
                    if start <= cue_pos - offset < end and _is_fuzzy_match(
                        missing, added, max_edits
                    ):
                        agreement = end - start - 2 * len(added) - len(missing)
                        yield _Match(
                            offset + start, offset + end, template_id, agreement, saving
                        )

    def _savings(self, words: list[str], template_ids: Sequence[int]) -> list[int]:
        data = _encode_words(words)
        baseline_size = len(self._plain.compress(data))
        return [
            baseline_size - len(self._compressors[template_id].compress(data))
            for template_id in template_ids
        ]


@lru_cache(maxsize=1)
def _get_scanner(templates: tuple[Template, ...]) -> LicenseScanner:
    return LicenseScanner(templates)


def _scan_batch(texts: pa.Array, templates: tuple[Template, ...]) -> pa.Array:
    scanner = _get_scanner(templates)
    cue_mask = pc.match_substring_regex(
        texts, CUE_PATTERN, ignore_case=True
    ).to_pylist()
    return pa.array(
        [
            scanner.notices(text.as_py()) if has_cue else []
            for text, has_cue in zip(texts, cue_mask)
        ],
        _NOTICES_TYPE,
    )


def _find_alignments(
    template_words: list[str], block: list[str]
) -> Iterator[tuple[int, int, list[str], list[str]]]:
    """Yield (start, end, missing, added) for each alignment with the template, anchored on its longest exact match."""
    block = list(block)
    while True:
        anchor = SequenceMatcher(
            None, template_words, block, autojunk=False
        ).find_longest_match()
        if anchor.size < min(3, len(template_words)):
            return
        offset = max(anchor.b - anchor.a - MAX_GAP, 0)
        passage = block[offset : anchor.b - anchor.a + len(template_words) + MAX_GAP]
        opcodes = SequenceMatcher(
            None, template_words, passage, autojunk=False
        ).get_opcodes()
        equal_ops = [op for op in opcodes if op[0] == "equal"]
        start, end = equal_ops[0][3], equal_ops[-1][4]
        changes = [op[1:] for op in opcodes if op[0] != "equal"]
        missing = [
            word for first, last, _, _ in changes for word in template_words[first:last]
        ]
        added = [
            word
            for _, _, first, last in changes
            for word in passage[max(first, start) : min(last, end)]
        ]
        yield offset + start, offset + end, missing, added
        block[anchor.b : anchor.b + anchor.size] = [""] * anchor.size


def _is_exact_match(
    template_words: list[str], passage: list[str], slots: Sequence[str]
) -> bool:
    opcodes = SequenceMatcher(
        None, template_words, passage, autojunk=False
    ).get_opcodes()
    return all(
        tag == "equal" or " ".join(template_words[first:last]) in slots
        for tag, first, last, _, _ in opcodes
    )


def _is_fuzzy_match(missing: list[str], added: list[str], max_edits: float) -> bool:
    within_limit = len(missing) + len(added) <= max_edits
    return (
        within_limit
        and DECISIVE_WORDS.isdisjoint(missing + added)
        and not any(word[0].isdigit() for word in missing)
    )


def _score_match(match: _Match) -> tuple[int, float]:
    return match.agreement, match.saving


def _diff_words(
    template_words: list[str], passage: list[str]
) -> tuple[list[str], list[str]]:
    """Return the words missing from and added to the passage, relative to the template."""
    opcodes = SequenceMatcher(
        None, template_words, passage, autojunk=False
    ).get_opcodes()
    changes = [op[1:] for op in opcodes if op[0] != "equal"]
    missing = [
        word for first, last, _, _ in changes for word in template_words[first:last]
    ]
    return missing, [
        word for _, _, first, last in changes for word in passage[first:last]
    ]


def _find_non_filler_positions(words: list[str]) -> list[int]:
    """Return the positions of words that are not part of a filler phrase."""
    filler_positions = set()
    for pos in (pos for pos, word in enumerate(words) if word in _FILLER_STARTS):
        for filler in _FILLERS:
            if words[pos : pos + len(filler)] == filler:
                filler_positions.update(range(pos, pos + len(filler)))
    return [pos for pos in range(len(words)) if pos not in filler_positions]


def _remove_fillers(words: list[str]) -> list[str]:
    return [words[pos] for pos in _find_non_filler_positions(words)]


def _extend_span_over_fillers(
    template_words: list[str], words: list[str], first: int, last: int
) -> tuple[int, int]:
    """Extend a span to include the template's leading and trailing fillers, if the text also has them."""
    positions = _find_non_filler_positions(template_words)
    prefix = template_words[: positions[0]]
    suffix = template_words[positions[-1] + 1 :]
    if words[max(first - len(prefix), 0) : first] == prefix:
        first -= len(prefix)
    if words[last + 1 : last + 1 + len(suffix)] == suffix:
        last += len(suffix)
    return first, last


def _normalize_words(words: list[str]) -> list[str]:
    return [SYNONYMS.get(word, word) for word in map(str.lower, words)]


def _encode_words(words: list[str]) -> bytes:
    # Truncate words: an encoded blob parsed as one word would push the dictionary out of the compressor's window.
    return (
        f" {' '.join(word[:_MAX_COMPRESSED_WORD_LENGTH] for word in words)} ".encode()
    )


def _build_compressor(dictionary: bytes | None) -> zstandard.ZstdCompressor:
    raw_dict = dictionary and zstandard.ZstdCompressionDict(
        dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(
        dict_data=raw_dict, compression_params=_MATCH_ONLY_ZSTD_PARAMS
    )
