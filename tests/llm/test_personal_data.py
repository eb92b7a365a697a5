"""Tests for PII detection and redaction. All names, numbers and addresses are synthetic."""

import hashlib
import random
import re
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shopmood.llm import queries
from shopmood.llm.personal_data import find_personal_data, fit_span_classifier, redact
from shopmood.llm.personal_data.candidates import candidates
from shopmood.llm.personal_data.label_model import estimate_reliabilities
from shopmood.llm.personal_data.labelers import GIVEN_NAMES, SURNAMES
from shopmood.llm.tables import read_table
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import read_rows, collect_sorted_tuples

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [*"a@.+- ()0é٣", "a@b.c", "25", "256", "1.2", "0000", "4111111111111111"]

REDACTIONS = {
    "😀 Write to a.b@mail.example.com.": "😀 Write to [EMAIL].",
    "Pay with 4111 1111 1111 1111 from 203.0.113.9": "Pay with [CARD] from [IP]",
    "Either +1 (202) 555-0143 or call 202-555-0178": "Either [PHONE] or call [PHONE]",
    "Both at once: +12.34.56.78": "Both at once: [PHONE]",
    "Dear Jane Smith, born 03/04/1985": "Dear [NAME], born [BIRTH_DATE]",
    "Her SSN is 123-45-6789, IBAN DE89 3704 0044 0532 0130 00.": "Her SSN is [NATIONAL_ID], IBAN [IBAN].",
    "He lives at 12 Maple Street; mail jo [at] example [dot] com": "He lives at [ADDRESS]; mail [EMAIL]",
}
NON_PII_TEXTS = [
    "Use version 1.2.300.4 of New York",
    "order 1234567812345678",
    "On 2020-01-01 The The Quiet Harbour sank",
]

PERSON_TEMPLATES = [
    "we met {} yesterday",
    "{} said that it was late",
    "a novel written with {}, who teaches",
    "thank {}!",
]
PLACE_TEMPLATES = [
    "the ferry leaves near {} at noon",
    "{} lies on the coast",
    "snow fell across {}.",
    "north towards {}",
]


def generate_unlisted_names(seed, count):
    return [
        re.sub("[,.]", "", generate_text(seed * 1000 + i, 2)).title()
        for i in range(count)
    ]


def fill_templates(templates, names):
    return [templates[i % len(templates)].format(name) for i, name in enumerate(names)]


def make_partially_labeled_corpus():
    """Generate person and place names in typical contexts. The labelers cover a third of each and abstain on the rest."""
    rng = random.Random(0)
    people = [
        f"{rng.choice(sorted(GIVEN_NAMES))} {rng.choice(sorted(SURNAMES))}".title()
        for _ in range(200)
    ]
    places = [
        f"{rng.choice(['New', 'San', 'Saint'])} {name.split()[0]}"
        for name in generate_unlisted_names(1, 200)
    ]
    return fill_templates(
        PERSON_TEMPLATES, people + generate_unlisted_names(2, 400)
    ) + fill_templates(PLACE_TEMPLATES, places + generate_unlisted_names(3, 400))


def compute_redaction_rate(spark, classifier, texts):
    return redact(documents(spark, enumerate(texts)), classifier).filter(
        "contains(text, '[NAME]')"
    ).count() / len(texts)


def reference_spans(text):
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])]
            luhn_sum = sum(
                sum(divmod(digit * (1 + i % 2), 10))
                for i, digit in enumerate(reversed(digits))
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 16 <= len(digits) <= 19 and luhn_sum % 10 == 0)
                or (kind == "phone" and 8 <= len(digits) <= 15)
            ):
                yield kind, *match.span()


@pytest.fixture(scope="module")
def classifier(spark, sample_dir):
    return fit_span_classifier(read_table(spark, sample_dir, "documents"))


@settings(deadline=None, max_examples=1000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=20))
def test_spans_marked_certain_match_reference_patterns(fragments):
    text = "".join(fragments)
    assert [span[:3] for span in candidates(text) if span.certain] == list(
        reference_spans(text)
    )


def test_query_counts_and_hashes_spans_marked_certain(spark, sample_dir):
    rows_by_doc = {
        row.doc_id: row
        for row in queries.personal_data_spans(spark, sample_dir).collect()
    }
    for doc in read_rows(sample_dir, "documents"):
        spans, row = list(reference_spans(doc["text"] or "")), rows_by_doc.pop(
            doc["doc_id"]
        )
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in PATTERNS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert not row.spans or re.search("[0-9@]", doc["text"])
    assert not rows_by_doc


def test_expectation_maximisation_recovers_reliabilities():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.95, 0.9, 0.75, 0.6])
    labels = np.where(rng.random((20_000, 1)) < 0.25, 1, -1)
    votes = np.where(rng.random((20_000, 4)) < true_reliabilities, labels, -labels) * (
        rng.random((20_000, 4)) < 0.7
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    reliabilities, priors, _ = estimate_reliabilities(
        np.zeros(len(counts), int), patterns, counts
    )
    assert reliabilities == pytest.approx(true_reliabilities, abs=0.02) and priors[
        0
    ] == pytest.approx(0.25, abs=0.02)


def test_redaction_replaces_only_personal_data(spark, classifier):
    docs = documents(
        spark, [*enumerate([*REDACTIONS, *NON_PII_TEXTS], 100), *make_edge_case_rows()]
    )
    redacted_df = redact(docs, classifier)
    assert redacted_df.dtypes == docs.dtypes
    assert collect_sorted_tuples(redacted_df) == [
        (doc_id, REDACTIONS.get(text, text), *rest)
        for doc_id, text, *rest in collect_sorted_tuples(docs)
    ]


def test_names_outside_gazetteers_are_detected_only_after_a_title_or_sign_off(
    spark, classifier
):
    names = [
        "Priya Raman",
        "Oluwaseun Adeyemi",
        "Wei Zhang",
        "Åsa Lindqvist",
        "Tariq Haddad",
    ]
    cue_templates = [
        "Ask Dr. {} today",
        "Signed: {}",
        "Kind regards,\n{}",
        "sagte Frau {}",
        "with Prof. {}",
        "and Mrs {}",
    ]
    templates = enumerate([*cue_templates, "we met {}"])
    docs = documents(
        spark,
        [
            (doc_id, template.format(name))
            for doc_id, template in templates
            for name in names
        ],
    )
    redacted_df = (
        redact(docs, classifier)
        .filter("contains(text, '[NAME]')")
        .select("doc_id", "text")
    )
    assert collect_sorted_tuples(redacted_df) == [
        (doc_id, template.format("[NAME]"))
        for doc_id, template in enumerate(cue_templates)
        for _ in names
    ]


def test_context_distinguishes_held_out_people_from_places(spark):
    trained_classifier = fit_span_classifier(
        documents(spark, enumerate(make_partially_labeled_corpus()))
    )
    assert (
        compute_redaction_rate(
            spark,
            trained_classifier,
            fill_templates(PERSON_TEMPLATES, generate_unlisted_names(4, 200)),
        )
        >= 0.9
    )
    assert (
        compute_redaction_rate(
            spark,
            trained_classifier,
            fill_templates(PLACE_TEMPLATES, generate_unlisted_names(4, 200)),
        )
        == 0
    )
    assert (
        compute_redaction_rate(
            spark,
            trained_classifier,
            fill_templates(["they sell {} cheaply"], generate_unlisted_names(4, 200)),
        )
        == 0
    )


def test_name_often_seen_after_a_title_is_detected_without_one(spark):
    titled_texts = [
        f"ask Dr. Priya Raman {word}" for word in generate_text(5, 40).split()
    ]
    trained_classifier = fit_span_classifier(
        documents(spark, enumerate(make_partially_labeled_corpus() + titled_texts))
    )
    docs = documents(
        spark, [(1, "only Priya Raman knows"), (2, "only Quiet Harbour knows")]
    )
    assert collect_sorted_tuples(
        redact(docs, trained_classifier).select("doc_id", "text")
    ) == [
        (1, "only [NAME] knows"),
        (2, "only Quiet Harbour knows"),
    ]


def test_classifier_does_not_overfit_to_duplicate_lines(spark):
    duplicates = ["hosted under John Smith since 2001"] * 3000
    trained_classifier = fit_span_classifier(
        documents(spark, enumerate(make_partially_labeled_corpus() + duplicates))
    )
    assert (
        compute_redaction_rate(
            spark, trained_classifier, ["docked under Quiet Harbour since May"]
        )
        == 0
    )


@pytest.mark.parametrize(
    "unit", ["a", "1", "1 ", "1.", "a@", "+1", "Ab ", "a[at]", "AB12 "]
)
def test_long_repetitive_texts_take_linear_time(unit):
    start = time.process_time()
    list(candidates(unit * 100_000 + "@"))
    assert time.process_time() - start < 10


def test_empty_table_and_null_text(spark):
    untrained_classifier = fit_span_classifier(documents(spark, []))
    assert (
        find_personal_data(documents(spark, []), untrained_classifier).collect() == []
    )
    assert collect_sorted_tuples(
        find_personal_data(documents(spark, [(None, None)]), untrained_classifier)
    ) == [(None, [], "")]
