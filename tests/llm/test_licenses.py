"""Tests for license scanning. The modified notices are synthetic test data."""

import random
import re
import textwrap

import pytest

from shopmood.llm import queries
from shopmood.llm.licenses import TEMPLATES, Template, scan_licenses
from shopmood.llm.licenses.scanning import LicenseScanner
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import read_rows, get_sample_folder, collect_sorted_tuples

SCANNER = LicenseScanner(TEMPLATES)
MIT = TEMPLATES[0].wording
LICENSE_BY_LINE = {
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": "All-Rights-Reserved",
}


def licenses(text):
    return [notice.license for notice in SCANNER.notices(text)]


def test_identifies_every_template_inside_a_comment():
    for template in TEMPLATES:
        comment = "\n# ".join(textwrap.wrap(template.wording.upper(), 40))
        assert licenses(
            f"{generate_text(1, 300)}\n# {comment}\n{generate_text(2, 300)}"
        ) == [template.license]


def test_matching_template_dictionary_compresses_best():
    block = (
        f"{generate_text(1, 50)} {MIT} {generate_text(2, 50)}".lower()
        .translate(str.maketrans('",.():/', " " * 7))
        .split()
    )
    compression_gain, template_index = SCANNER.rank(block, range(len(TEMPLATES)))[0]
    assert TEMPLATES[template_index].wording == MIT and compression_gain > 0.7


def test_differences_in_wording_are_reported_with_the_span():
    altered = MIT.replace("any person", "any friendly user").rstrip(".")
    (notice,) = SCANNER.notices(f"😀 Intro. {altered}. Outro")
    assert (notice.start, notice.end) == (9, 9 + len(altered))
    assert (notice.license, notice.missing, notice.added) == (
        "MIT",
        ["person"],
        ["friendly", "user"],
    )


@pytest.mark.parametrize(
    ("line", "name", "missing", "added"),
    [
        (
            "Licensed under the terms of the MIT License",
            "MIT",
            [],
            ["of", "terms", "the"],
        ),
        ("Released under MIT License", "MIT", ["the"], []),
        ("Available under an ISC license", "ISC", ["the"], ["an"]),
        ("Licensed under the CC BY-NC 4.0", "CC-BY-NC-4.0", [], ["the"]),
    ],
)
def test_filler_word_differences_are_reported_and_still_match(
    line, name, missing, added
):
    (notice,) = SCANNER.notices(f"The intro. {line}. The end")
    assert (notice.start, notice.end) == (11, 11 + len(line))
    assert (notice.license, notice.missing, sorted(notice.added)) == (
        name,
        missing,
        added,
    )


@pytest.mark.parametrize(
    "filler", ["", "the terms of the", "the terms and conditions of the"]
)
def test_identifies_every_named_license_with_different_filler_words(filler):
    for template in TEMPLATES:
        if template.wording.startswith("Licensed under "):
            name = (
                template.wording.removeprefix("Licensed under ")
                .removeprefix("the ")
                .removeprefix("a ")
            )
            assert licenses(
                f"{generate_text(1, 99)} Distributed under {filler} {name}. {generate_text(2, 99)}"
            ) == [template.license]


def test_span_includes_leading_and_trailing_template_filler_words():
    template = Template(
        "Harbour", "restricted", "The copyright stays with Harbour Club A"
    )
    (notice,) = LicenseScanner([template]).notices(f"Note: {template.wording}.")
    assert (notice.start, notice.end, notice.missing, notice.added) == (
        6,
        6 + len(template.wording),
        [],
        [],
    )


@pytest.mark.parametrize(
    "text",
    [
        MIT.replace("is hereby granted", "is not hereby granted"),
        MIT[: len(MIT) // 2],
        "Licensed under the GNU General Public License, version 4",
        "This is not licensed under the MIT License",
        "This is not distributed under the terms of the MIT License",
        "Distributed under the terms of the GNU General Public License, version 4",
        "Licensed under the terms of the License",
        "They enjoy all the rights reserved for members",
        "He lost his driving license and all his rights",
    ],
)
def test_rejects_near_misses(text):
    assert licenses(text) == []


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "SPDX-License-Identifier: MIT AND GPL-3.0-only",
            [("MIT", "permissive"), ("GPL-3.0", "copyleft")],
        ),
        (
            "/* SPDX-License-Identifier: (MIT OR Own-1.0) */",
            [("MIT", "permissive"), ("Own-1.0", "unknown")],
        ),
        (
            "SPDX-License-Identifier: BSD-3-Clause-No-Military",
            [("BSD-3-Clause-No-Military", "unknown")],
        ),
        ("This isn't licensed under the MIT License", []),
        ("It is no longer\nlicensed under the MIT License.", []),
        ("It was never actually released under the MIT License", []),
        ("It is not, however, licensed under the MIT License", [("MIT", "modified")]),
        (
            "Licensed under the MIT License, but not for commercial use",
            [("MIT", "modified")],
        ),
        (
            "Licensed under the MIT License and the Harbour License",
            [("MIT", "modified")],
        ),
        (
            MIT.replace("free of charge", "for a fee of 500 dollars"),
            [("MIT", "modified")],
        ),
        (
            MIT.replace("and/or sell copies", "but excluding the right to sell copies"),
            [("MIT", "modified")],
        ),
        ("Licensed under the License, Version 2.0", [("Apache-2.0", "modified")]),
        (
            "# Do not edit\n# Licensed under the MIT License\n# Not tested",
            [("MIT", "permissive")],
        ),
        (
            "It is not sold but released under the MIT License and kept up by us",
            [("MIT", "permissive")],
        ),
        (
            TEMPLATES[3].wording.replace("the copyright holder", "Harbour Club Inc."),
            [("BSD-3-Clause", "permissive")],
        ),
        ("Licensed under CC BY-NC 2.0", [("CC-BY-NC-2.0", "restricted")]),
        ("Licensed under GPLv3", [("GPL-3.0", "copyleft")]),
        (f"Licensed under CC BY-NC{' ' * 50_000}4.0", [("CC-BY-NC-4.0", "restricted")]),
    ],
    ids=lambda value: str(value)[:30],
)
def test_only_exact_unqualified_notices_get_template_terms(text, expected):
    assert [
        (notice.license, notice.terms) for notice in SCANNER.notices(text)
    ] == expected


def test_confirmed_notices_match_brute_force_search():
    def extract_content_words(text):
        words = re.findall(
            r"\d+(?:\.\d+)+|[^\W_]+", re.sub(r"(?i)\bterms\s+of\b", "", text).lower()
        )
        return [word for word in words if word not in ("a", "an", "the")]

    def add_noise(wording):
        words = wording.split(" ")
        words.insert(
            rng.randrange(1, len(words)), rng.choice(["", "", "\t" * 3000, "perhaps"])
        )
        return " ".join(words)

    rng = random.Random(1)
    patterns = sorted(
        (
            (extract_content_words(template.wording), template.license)
            for template in TEMPLATES
        ),
        key=lambda pair: -len(pair[0]),
    )
    # Adding noise to one of these cannot produce an exact match for a shorter template.
    short_notices = [
        template.wording
        for template in TEMPLATES
        if len(template.wording) < 100 and "SPDX" not in template.wording
    ]
    for seed in range(40):
        intact_notices = [rng.choice(TEMPLATES).wording, TEMPLATES[seed % 12].wording]
        parts = [*map(add_noise, rng.sample([*short_notices, MIT], 4)), *intact_notices]
        text = ". ".join(
            f"{part}. {generate_text(seed, rng.choice([1, 20, 400]))}"
            for part in rng.sample(parts, len(parts))
        )
        words, pos, expected = extract_content_words(text), 0, []
        while pos < len(words):
            matched_words, name = next(
                (
                    pair
                    for pair in patterns
                    if words[pos : pos + len(pair[0])] == pair[0]
                ),
                ("x", None),
            )
            expected, pos = expected + [name] * bool(name), pos + len(matched_words)
        assert [
            notice.license
            for notice in SCANNER.notices(text)
            if notice.terms != "modified"
        ] == expected


def test_long_word_of_repeated_keywords_is_scanned_once():
    assert licenses(f"{'license' * 200_000}. Licensed under the MIT License") == ["MIT"]


def test_adjacent_notices_are_each_detected_once():
    lines = list(LICENSE_BY_LINE) * 30
    assert licenses("\n".join(lines)) == [LICENSE_BY_LINE[line] for line in lines]


def test_query_detects_notices_in_sample_data(spark):
    folder = get_sample_folder("sf0.01")
    licenses_by_doc = dict(
        queries.license_scan(spark, folder).select("doc_id", "licenses").collect()
    )
    for doc in read_rows(folder, "documents"):
        detected, text = (
            set(licenses_by_doc.pop(doc["doc_id"]).split(",")) - {""},
            (doc["text"] or "").lower(),
        )
        assert detected >= {
            name for line, name in LICENSE_BY_LINE.items() if line.lower() in text
        }
        assert not detected or "license" in text or "rights" in text
    assert not licenses_by_doc


def test_resolves_document_terms_and_handles_edge_case_rows(spark):
    rows = [
        (100, f"All rights reserved. {MIT}"),
        (101, " ".join(LICENSE_BY_LINE)),
        (102, "All rights reserved"),
    ]
    scanned_df = scan_licenses(documents(spark, rows + make_edge_case_rows()))
    assert scanned_df.count() == len(rows + make_edge_case_rows())
    matched_df = scanned_df.filter("terms IS NOT NULL OR size(notices) != 0").select(
        "doc_id", "terms"
    )
    assert collect_sorted_tuples(matched_df) == [
        (100, "permissive"),
        (101, "restricted"),
        (102, "reserved"),
    ]
    assert scan_licenses(documents(spark, [])).collect() == []


def test_custom_templates(spark):
    docs = documents(
        spark, [(1, "Note: copyright stays with the harbour club for ever.")]
    )
    template = Template(
        "Harbour", "restricted", "Copyright stays with the Harbour Club for ever"
    )
    assert scan_licenses(docs, [template]).first().licenses == ["Harbour"]
    with pytest.raises(ValueError):
        scan_licenses(docs, [template._replace(wording="no legal word at all")])
