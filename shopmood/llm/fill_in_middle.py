"""Build fill-in-the-middle (FIM) examples by splitting a text at two unit boundaries and moving the middle to the end.

The ``regex`` library captures every repetition of a group, so one full match of ``(unit)*`` yields every unit's end
offset. Python returns only the unit count and the two split offsets; Spark derives the random draws from the document
id, and splits, reorders and restores the text. No shuffle is needed, and task retries produce the same rows.
"""

from functools import partial, reduce
from itertools import product
from operator import or_
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    left,
    lit,
    sha2,
    substr,
    substring,
    substring_index,
    when,
    zeroifnull,
)

from shopmood.llm.tables import select_texts
from shopmood.llm.tasks import apply_arrow_udf

# Split units: lines including the newline, words including trailing whitespace, and grapheme clusters.
LINE_PATTERN = r"[^\n]*\n|[^\n]+"
WORD_PATTERN = r"\S+\s*|\s+"
GRAPHEME_PATTERN = r"\X"

# Output formats: prefix-suffix-middle, suffix-prefix-middle, or untransformed.
PSM, SPM, PLAIN = "psm", "spm", "plain"
_LAYOUTS = {PSM: ("prefix", "suffix", "middle"), SPM: ("suffix", "prefix", "middle")}

_SPLIT_POINTS_TYPE = pa.struct(
    [("n", pa.int64()), ("prefix_end", pa.int64()), ("middle_end", pa.int64())]
)


class Sentinels(NamedTuple):
    """Sentinel tokens that mark the start of each part of a FIM example."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"


DEFAULT_SENTINELS = Sentinels()


def apply_fim_transform(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    unit: str = LINE_PATTERN,
    percent: int = 100,
    spm_percent: int = 50,
    seed: int = 7,
    sentinels: Sentinels = DEFAULT_SENTINELS,
) -> DataFrame:
    """Convert ``percent`` of the documents to FIM examples, with ``spm_percent`` of those in suffix-first order.

    ``unit`` is a regex that must not match the empty string. Units are matched left to right without backtracking. The
    split points and format derive from the SHA-256 of ``<seed>:<id>``, so duplicate rows give identical examples and a
    new seed gives a new epoch. A null id is treated as empty, and equal split points produce an empty middle.

    A text stays plain if it is null or empty, contains a sentinel, or is not a sequence of units (then ``n`` is null).
    Texts are never truncated. Other columns are ignored, and empty input returns no rows.

    Returns for each row ``doc_id``, ``n`` (unit count), ``form``, ``prefix_chars`` and ``middle_chars`` (code points,
    null if plain) and ``output``.
    """
    _validate_sentinels(sentinels)
    if regex.fullmatch(unit, ""):
        raise ValueError("A unit must not match the empty text")
    digest = sha2(concat_ws("", lit(f"{seed}:"), col("doc_id").cast("string")), 256)
    first_draw, second_draw, fim_draw, spm_draw = (
        conv(substring("digest", pos, 8), 16, 10).cast("long") for pos in (1, 9, 17, 25)
    )
    texts = select_texts(docs, id_column, text_column).withColumn("digest", digest)
    text = col("text")
    with_splits = texts.withColumn(
        "cuts",
        apply_arrow_udf(
            partial(cut_offsets, unit),
            _SPLIT_POINTS_TYPE,
            text,
            first_draw,
            second_draw,
        ),
    )

    ineligible = reduce(or_, map(text.contains, sentinels), zeroifnull("cuts.n") == 0)
    form = (
        when(ineligible | (fim_draw % 100 >= percent), PLAIN)
        .when(spm_draw % 100 < spm_percent, SPM)
        .otherwise(PSM)
    )
    prefix_end = col("cuts.prefix_end")
    middle_end = col("cuts.middle_end")
    parts = {
        "prefix": left(text, prefix_end),
        "middle": substr(text, prefix_end + 1, middle_end - prefix_end),
        "suffix": substr(text, middle_end + 1),
    }
    tagged = {
        name: concat(lit(getattr(sentinels, name)), part)
        for name, part in parts.items()
    }
    examples = (
        when(col("form") == name, concat(*map(tagged.get, layout)))
        for name, layout in _LAYOUTS.items()
    )
    return with_splits.withColumn("form", form).select(
        "doc_id",
        "cuts.n",
        "form",
        when(col("form") != PLAIN, prefix_end).alias("prefix_chars"),
        when(col("form") != PLAIN, middle_end - prefix_end).alias("middle_chars"),
        coalesce(*examples, text).alias("output"),
    )


def restore_text(
    output_column: str = "output",
    form_column: str = "form",
    sentinels: Sentinels = DEFAULT_SENTINELS,
) -> Column:
    """Reconstruct the exact original text using only the output and form columns of `apply_fim_transform`."""

    def restore_order(layout: tuple[str, ...]) -> Column:
        tokens = [getattr(sentinels, name) for name in layout]
        remainders = [substring_index(output_column, token, -1) for token in tokens]
        segments = [
            *map(substring_index, remainders, tokens[1:], (1, 1)),
            remainders[-1],
        ]
        parts = dict(zip(layout, segments, strict=True))
        return concat(parts["prefix"], parts["middle"], parts["suffix"])

    texts = (
        when(col(form_column) == name, restore_order(layout))
        for name, layout in _LAYOUTS.items()
    )
    return coalesce(*texts, output_column)


def cut_offsets(
    unit: str, texts: pa.Array, first_draws: pa.Array, second_draws: pa.Array
) -> pa.Array:
    """Return each text's unit count and the offsets of the two unit boundaries selected by its random draws."""
    # The possessive quantifier stores no backtracking positions, so matching is linear in the text length.
    pattern = regex.compile(f"((?>{unit}))*+")

    def find_splits(
        text: str, first_draw: int, second_draw: int
    ) -> tuple[int, int, int] | None:
        match = pattern.fullmatch(text)
        if match is None:
            return None
        offsets = match.ends(1)
        offsets.insert(0, 0)
        return len(offsets) - 1, *sorted(
            (offsets[first_draw % len(offsets)], offsets[second_draw % len(offsets)])
        )

    return pa.array(
        map(
            find_splits,
            texts.to_pylist(),
            first_draws.to_pylist(),
            second_draws.to_pylist(),
        ),
        _SPLIT_POINTS_TYPE,
    )


def _validate_sentinels(sentinels: Sentinels) -> None:
    """Reject sentinels that could form accidentally at a sentinel/text boundary, making the transform irreversible."""
    for (index, token), (other_index, other_token) in product(
        enumerate(sentinels), repeat=2
    ):
        overlaps = any(
            other_token.startswith(token[start:]) for start in range(1, len(token))
        )
        if overlaps or (index != other_index and token in other_token):
            raise ValueError(f"The sentinels {token!r} and {other_token!r} can overlap")
