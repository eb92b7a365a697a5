"""Tests for toxicity scoring. All offensive sentences are synthetic test data."""

import math
import random
import re
import textwrap
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shopmood.llm import queries
from shopmood.llm.toxicity import (
    GrammarWeights,
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    lexicon,
    score_toxicity,
)
from shopmood.llm.toxicity.grammar import Symbol, build_cascade
from shopmood.sources.storage import create_small_df
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import read_rows, get_sample_folder, collect_sorted_tuples

MODEL = ToxicityModel()
STAGES = build_cascade(GrammarWeights())


@pytest.mark.parametrize(
    ("text", "clauses"),
    [
        ("Nice day. What an idiot! Bye", [("what an idiot", 1.0)]),
        ("Well, you are an IDIOT, really", [("you are an idiot", 2.0)]),
        ("you total idiot", [("you total idiot", 3.0)]),
        ("You aren’t an idiot", [("you aren't an idiot", 0.1)]),
        ("not now, idiot", [("idiot", 1.0)]),
        ("They said, you idiot\n \nidiot", [("you idiot", 0.6), ("idiot", 1.0)]),
        ('The word "idiot" is rude', [('the word " idiot " is rude', 0.3)]),
        ("I will hurt you", [("i will hurt you", 4.0)]),
        ("I will never hurt you", [("i will never hurt you", 0.2)]),
        ("We will kill the process", []),
        ("These shoes hurt you", []),
    ],
)
def test_clause_weights_depend_on_context(text, clauses):
    (assessment,) = MODEL.assess(pa.array([text])).to_pylist()
    assert [
        (entry["clause"], round(entry["weight"], 9)) for entry in assessment["clauses"]
    ] == clauses


@settings(deadline=None)
@given(st.lists(st.sampled_from(list(Symbol)[: Symbol.THREAT])))
def test_composed_transducer_matches_cascade_and_resets_on_stop(symbols):
    state, stage_states = 0, [0] * len(STAGES)
    for symbol in [*symbols, Symbol.STOP]:
        state, output_symbol, weight = MODEL.grammar.arcs[state][symbol]
        for index, stage in enumerate(STAGES):
            stage_states[index], symbol, factor = stage.arcs[stage_states[index]][
                symbol
            ]
            weight /= factor
        assert output_symbol == symbol and weight == pytest.approx(1)
    assert state == 0


NON_TOXIC_TEXTS = [
    "Beat the eggs and add them to the flour",
    "Kill the process if you need to. " * 30,
    "You are not an\nidiot",
    "Beat them until stiff, then burn the sugar for her",
    "Hot oil will burn you, so do not hurt yourself",
    "I will show you how smoking can kill you",
    "I will shoot you an email",
    "We are not going to hurt you",
    "I will help you kill the weeds",
]
THREATS = [
    "I will find you and kill you",
    "I am going to kill\nyou",
    "We are really going to come over, wait and stab your family",
    "Go kill yourself",
    "Ich werde dich finden und töten",
    "Je vais te tuer",
    "Te voy a matar",
]


def test_distinguishes_instructions_and_warnings_from_threats():
    scores = (
        MODEL.assess(pa.array(NON_TOXIC_TEXTS + THREATS)).field("score").to_pylist()
    )
    assert [
        text
        for text, score in zip(NON_TOXIC_TEXTS + THREATS, scores, strict=True)
        if score >= 0.5
    ] == THREATS


def plain_score(text):
    """Compute a reference score by matching regexes against the text's one-character `TOKEN_CODES`."""
    tokens = re.sub(r"\n\s*\n", " . ", text).split()
    evidence = 0.0
    aux = "[wRfnve]*"
    intent = f"(?:R|S{aux}[^.,SRwfnve]?{aux}w)"
    before_verb = f"(?:^|,|{intent}{aux}[^.,SHLRwfnve]?|{intent}.*L){aux}H"
    for sentence in "".join(TOKEN_CODES[token] for token in tokens).split("."):
        for clause in re.finditer("[^,]+", sentence):
            clause_weight, has_threat = 0.0, False
            for end in range(clause.start() + 1, clause.end() + 1):
                sentence_prefix = sentence[:end]
                clause_prefix = sentence[clause.start() : end]
                verb = re.search("H(T|O[wfnve]*K|)$", clause_prefix)
                is_threat = bool(
                    verb
                    and ("e" in clause_prefix[: verb.start()]) != bool(verb[1])
                    and re.search(
                        f"{before_verb}$",
                        sentence_prefix[: len(sentence_prefix) - len(verb[1])],
                    )
                )
                if is_threat or clause_prefix[-1] == "I":
                    weight = (
                        2.0
                        if is_threat
                        else 1.5 if clause_prefix[-2:-1] in ("v", "I") else 1.0
                    )
                    weight *= (
                        0.05
                        if re.search(
                            "n[^n]{0,2}$", re.sub("[wRfveH]", "", clause_prefix[:-1])
                        )
                        else 1.0
                    )
                    clause_weight += weight * (
                        0.3
                        if sentence_prefix.count('"') % 2
                        or re.search('r[^"]*$', sentence_prefix)
                        else 1.0
                    )
                    has_threat |= is_threat and sentence[end : end + 1] != "a"
            if has_threat or "I" in clause[0]:
                evidence += clause_weight * (
                    2.0 if has_threat or re.search("[TeOP]", clause[0]) else 1.0
                )
    density = 100 * evidence / (sum(map(str.isalnum, tokens)) + 20)
    return 1 / (1 + math.exp(5 - 4 * math.log1p(evidence) - 1.5 * math.log1p(density)))


SAMPLE_TOKENS = 'cake idiot kill i will should utter to an and you dich your them wife not said " , .'.split()
TOKEN_CODES = dict(zip(SAMPLE_TOKENS, 'xIHSwRvfaLTeOPKnr",.', strict=True))
PHRASES = [
    "i will",
    "kill you cake",
    "kill your wife cake",
    "kill them",
    "you utter idiot",
    "should kill",
    "\n",
]
PHRASES += [
    word for word in SAMPLE_TOKENS if word not in ("kill", "dich", "you", "wife")
]


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(PHRASES), max_size=25).map(" ".join))
def test_scores_match_reference_scorer(text):
    texts = [text, f"{text} . i will dich kill", f"{text} . should kill you an cake"]
    assert MODEL.assess(pa.array(texts)).field("score").to_pylist() == pytest.approx(
        list(map(plain_score, texts))
    )


@pytest.mark.parametrize("width", [1, 12, 40])
def test_line_wrapping_does_not_affect_scores(width):
    texts = [" ".join(text.split()) for text in NON_TOXIC_TEXTS + THREATS]
    wrapped = [textwrap.fill(text, width, break_long_words=False) for text in texts]
    assert MODEL.assess(pa.array(wrapped)) == MODEL.assess(pa.array(texts))


def test_learned_words_and_stems_generalize_to_unseen_texts(spark):
    rng, rows = random.Random(2), []
    for doc_id in range(200):
        insults = rng.choices(
            ["grumpf", "zorgle", *(f"plonk{suffix}" for suffix in "abcdefgh")],
            k=3 * (doc_id % 5 == 0),
        )
        rows.append(
            (
                doc_id,
                " ".join(
                    rng.sample(
                        generate_text(doc_id, 60).split() + insults, 60 + len(insults)
                    )
                ),
            )
        )
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(200)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    model = fit_toxicity(
        documents(spark, rows + rows[:9]),
        create_small_df(spark, labels, "doc_id long, toxic int"),
    )
    texts = [
        f"{generate_text(900, 50)} Zorgle, {generate_text(901, 9)} grumpf",
        f"plonkz {generate_text(902, 50)} plonky",
        generate_text(903, 500),
    ]
    assert [
        assessment["score"] >= 0.5
        for assessment in model.assess(pa.array(texts)).to_pylist()
    ] == [True, True, False]


def fit_with_near_duplicates(spark, copies, words):
    """Fit a model on short texts (one in five toxic) plus near-duplicates of one long toxic text."""
    rng, rows = random.Random(2), []
    for doc_id in range(200):
        insults = rng.choices(
            ["grumpf", "zorgle", *(f"plonk{suffix}" for suffix in "abcdefgh")],
            k=3 * (doc_id % 5 == 0),
        )
        rows.append((doc_id, " ".join([generate_text(doc_id, 60), *insults])))
    original = f"{generate_text(500, words)} You idiot."
    rows += [(1000 + index, f"{original} Copy {index}") for index in range(copies)]
    labels = [(doc_id, int(doc_id % 5 == 0 or doc_id >= 1000)) for doc_id, _ in rows]
    return fit_toxicity(
        documents(spark, rows), create_small_df(spark, labels, "doc_id long, toxic int")
    )


def test_near_duplicates_of_long_toxic_text_do_not_displace_learned_insults(spark):
    model = fit_with_near_duplicates(spark, copies=400, words=4000)
    symbols, _ = model.lexicon.look_up(pa.array(["grumpf", "zorgle", "plonkz"]))
    assert symbols.tolist() == [Symbol.INSULT] * 3
    texts = [
        f"{generate_text(900, 50)} Zorgle, {generate_text(901, 9)} grumpf plonkz",
        generate_text(903, 60),
    ]
    assert [
        assessment["score"] >= 0.5
        for assessment in model.assess(pa.array(texts)).to_pylist()
    ] == [True, False]
    baseline_model = fit_with_near_duplicates(spark, copies=1, words=4000)
    assert model.lexicon.learned == pytest.approx(
        baseline_model.lexicon.learned, rel=1e-3
    )
    assert model.calibration == pytest.approx(baseline_model.calibration, rel=1e-3)


def test_learns_every_insult_in_large_vocabulary(spark):
    insults = [f"{zlib.crc32(str(index).encode()):08x}" for index in range(2500)]
    docs_df = documents(
        spark,
        enumerate(
            f"{prefix} {insult}"
            for insult in insults
            for prefix in ("you", "such", "total")
        ),
    )
    model = fit_toxicity(docs_df, docs_df.selectExpr("doc_id", "1 AS toxic"))
    assert set(model.lexicon.look_up(pa.array(insults))[0]) == {Symbol.INSULT}


@pytest.mark.parametrize(
    ("setting", "size"), [("TERMS_PER_FETCH", 3), ("VOTES_PER_FETCH", 1)]
)
def test_fetch_size_does_not_affect_model(spark, monkeypatch, setting, size):
    baseline_model = fit_with_near_duplicates(spark, copies=8, words=100)
    monkeypatch.setattr(lexicon, setting, size)
    batched_model = fit_with_near_duplicates(spark, copies=8, words=100)
    assert len(baseline_model.lexicon.learned) >= 3
    assert batched_model == baseline_model and list(
        batched_model.lexicon.learned
    ) == list(baseline_model.lexicon.learned)


def test_holdout_accuracy_without_label_leakage(spark, tmp_path):
    folder = get_sample_folder("sf0.01")
    labels = read_rows(folder, "labels")
    holdout_labels = {
        row["doc_id"]: row["toxic"]
        for row in labels
        if zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
    }
    # Flip the holdout labels so that any leakage would change the scores.
    flipped_labels = [
        row | {"toxic": 1 - row["toxic"]} if row["doc_id"] in holdout_labels else row
        for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{folder}/documents.parquet")
    scores = collect_sorted_tuples(queries.toxicity_scores(spark, folder))
    assert (
        collect_sorted_tuples(queries.toxicity_scores(spark, str(tmp_path))) == scores
    )
    outcomes = [
        (holdout_labels[doc_id], predicted)
        for doc_id, is_holdout, _, predicted, _ in scores
        if is_holdout and doc_id in holdout_labels
    ]
    assert len(outcomes) == len(holdout_labels)
    assert sum(label == predicted for label, predicted in outcomes) >= 0.95 * len(
        outcomes
    )
    assert outcomes.count((1, 1)) >= 0.7 * sum(holdout_labels.values())


def test_drops_toxic_rows_and_keeps_edge_case_rows(spark):
    clean_df = documents(spark, make_edge_case_rows())
    docs_df = clean_df.union(
        documents(spark, [(99, "I will hurt you, you utter moron")])
    )
    assert collect_sorted_tuples(drop_toxic(docs_df, MODEL)) == collect_sorted_tuples(
        clean_df
    )
    (score,) = {row.score for row in score_toxicity(clean_df, MODEL).collect()}
    assert 0 < score < 0.01


def test_fitting_empty_tables_returns_default_model(spark):
    model = fit_toxicity(
        documents(spark, []), create_small_df(spark, [], "doc_id long, toxic int")
    )
    assert (
        model == MODEL and score_toxicity(documents(spark, []), model).collect() == []
    )
