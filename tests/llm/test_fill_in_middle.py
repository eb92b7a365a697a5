import hashlib
import re

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shopmood.llm import queries
from shopmood.llm.fill_in_middle import (
    GRAPHEME_PATTERN,
    LINE_PATTERN,
    WORD_PATTERN,
    Sentinels,
    cut_offsets,
    apply_fim_transform,
    restore_text,
)
from shopmood.llm.statements import FILL_IN_MIDDLE_SQL
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    run_reference_sql,
)
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_tuples

# Synthetic texts containing sentinels, partial sentinels and every kind of line ending.
FIM_EDGE_CASES = [
    "a <P> b\nc",
    "<S>",
    "x\n<M>",
    "<\nS>\n<M\n>\n<P",
    "\n",
    "\n\n\n",
    "a\r\nb\rc\u2028d\n",
    "😀\né\n漢\n\x00\n",
]
ROWS = [
    *make_edge_case_rows(),
    *((100 + i, FIM_EDGE_CASES[i % len(FIM_EDGE_CASES)]) for i in range(80)),
    *((200 + i, generate_text(i, 60).replace(". ", ".\n")) for i in range(60)),
    (2**63 - 1, "line\n" * 200_000),
]


def reference_example(
    doc_id, text, unit=LINE_PATTERN, percent=100, spm_percent=50, seed=7
):
    text = text or ""
    units = re.findall(unit, text)
    digest = hashlib.sha256(
        f"{seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    draws = [int(digest[start : start + 8], 16) for start in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= percent:
        return doc_id, len(units), "plain", None, None, text
    middle_start, middle_end = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = map(
        "".join,
        (units[:middle_start], units[middle_start:middle_end], units[middle_end:]),
    )
    if draws[3] % 100 < spm_percent:
        return (
            doc_id,
            len(units),
            "spm",
            len(prefix),
            len(middle),
            f"<S>{suffix}<P>{prefix}<M>{middle}",
        )
    return (
        doc_id,
        len(units),
        "psm",
        len(prefix),
        len(middle),
        f"<P>{prefix}<S>{suffix}<M>{middle}",
    )


@pytest.mark.parametrize(
    "options", [{}, {"unit": WORD_PATTERN, "percent": 60, "spm_percent": 20, "seed": 1}]
)
def test_examples_match_python_reference(spark, options):
    examples = apply_fim_transform(documents(spark, ROWS), **options)
    expected = [
        dict(zip(examples.columns, reference_example(*row, **options), strict=True))
        for row in ROWS
    ]
    assert_same_rows(examples, expected)
    assert {example["form"] for example in expected} == {"plain", "psm", "spm"}


@pytest.mark.parametrize(
    "sentinels",
    [Sentinels(), Sentinels("<|fim_prefix|>", "<|fim_suffix|>", "<|fim_middle|>")],
)
@pytest.mark.parametrize("unit", [LINE_PATTERN, GRAPHEME_PATTERN])
def test_text_round_trips_from_output_and_form(spark, unit, sentinels):
    examples = apply_fim_transform(
        documents(spark, ROWS), unit=unit, sentinels=sentinels
    ).select("doc_id", "output", "form")
    restored = examples.select(
        "doc_id", restore_text(sentinels=sentinels).alias("text")
    )
    assert_same_rows(
        restored, [{"doc_id": doc_id, "text": text or ""} for doc_id, text in ROWS]
    )


@given(st.text("a\n\r 😀"), st.integers(0, 2**32 - 1), st.integers(0, 2**32 - 1))
def test_cut_offsets_match_full_regex_scan(text, first_draw, second_draw):
    boundaries = [0, *(line.end() for line in re.finditer(LINE_PATTERN, text))]
    (offsets,) = cut_offsets(
        LINE_PATTERN, pa.array([text]), pa.array([first_draw]), pa.array([second_draw])
    ).to_pylist()
    assert list(offsets.values()) == [
        len(boundaries) - 1,
        *sorted(
            boundaries[draw % len(boundaries)] for draw in (first_draw, second_draw)
        ),
    ]


def test_skips_text_not_fully_matched_by_unit_pattern(spark):
    examples = apply_fim_transform(
        documents(spark, [(1, "a;b;"), (2, "a;b" * 50_000)]), unit="[^;]*;"
    )
    assert collect_sorted_tuples(
        examples.selectExpr("doc_id", "n", "form = 'plain'")
    ) == [(1, 2, False), (2, None, True)]


@pytest.mark.parametrize(
    "options",
    [
        {"unit": "a*"},
        *(
            {"sentinels": Sentinels(*tokens)}
            for tokens in (["##"], ["<S>"], [""], ["ab", "bc"], ["S"])
        ),
    ],
)
def test_rejects_lossy_unit_patterns_and_sentinels(spark, options):
    with pytest.raises(ValueError):
        apply_fim_transform(documents(spark, []), **options)


def test_empty_table_returns_no_rows(spark):
    assert apply_fim_transform(documents(spark, [])).collect() == []


def test_query_matches_reference_sql_in_one_pass_without_shuffle(spark, sample_dir):
    result = queries.fill_in_middle(spark, sample_dir)
    assert_same_rows(result, run_reference_sql(sample_dir, FILL_IN_MIDDLE_SQL))
    plan = get_physical_plan(result)
    assert "Exchange" not in plan and plan.count(") ArrowEvalPython") == 1
