"""Two-pass PII detection: the first pass aggregates labeler votes, and the second classifies and redacts spans."""

from collections import Counter
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, when

from shopmood.llm.personal_data.candidates import KINDS, Span, candidates
from shopmood.llm.personal_data.label_model import SpanClassifier
from shopmood.llm.personal_data.labelers import LABELERS, TRAITS, has_votes, observe
from shopmood.llm.personal_data.wording import Wording, hash_name_features
from shopmood.llm.tables import stored_steps, text_or_empty
from shopmood.llm.tasks import Batches, apply_arrow_udf, map_arrow_batches
from shopmood.sources.storage import create_small_df

_OBSERVATION_SIZE = len(LABELERS) + len(TRAITS)
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "certain": pa.bool_(),
        "probability": pa.float64(),
    }
)
_VOTE_COUNT_SCHEMA = pa.schema(
    {
        "observation": pa.list_(pa.int32()),
        "clues": pa.list_(pa.int32()),
        "candidates": pa.int64(),
    }
)
_FINDINGS_TYPE = pa.struct({"spans": pa.list_(_SPAN_TYPE), "redacted": pa.string()})


def fit_span_classifier(docs: DataFrame, text_column: str = "text") -> SpanClassifier:
    """Train a classifier on the labeler votes for all candidate spans, falling back to the priors if there are none.

    Names with identical features are deduplicated for the wording model, so that boilerplate does not dominate it.
    """
    texts_df = docs.select(text_or_empty(text_column).alias("text"))
    vote_counts_df = map_arrow_batches(
        texts_df,
        _tally_votes,
        "observation array<int>, clues array<int>, candidates long",
    )
    with stored_steps(docs.sparkSession) as materialize:
        mentions = materialize(
            vote_counts_df.groupBy("observation", "clues").agg(
                F.sum("candidates").alias("candidates")
            )
        )
        rows = sorted(mentions.groupBy("observation").sum("candidates").collect())
        table = np.array(
            [[*observation, count] for observation, count in rows], np.int64
        ).reshape(-1, _OBSERVATION_SIZE + 2)
        fit_wording = partial(
            _fit_wording_model, mentions, [row.observation for row in rows]
        )
        return SpanClassifier.train(
            table[:, 0], table[:, 1:-1], table[:, -1], fit_wording
        )


def personal_data(
    text: Column | str, classifier: SpanClassifier, threshold: float = 0.5
) -> Column:
    """Return a struct of the detected PII ``spans`` and the ``redacted`` text, with placeholders such as ``[EMAIL]``.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and the classifier's ``probability``.
    Spans are sorted in `KINDS` order, then by start. ``certain`` spans are always kept, even if they overlap. Any other
    span must reach ``threshold``, and is dropped if it overlaps an accepted span; certain spans take precedence, then
    higher probability, then earlier start. A null text yields no spans and an empty redacted string.
    """
    return apply_arrow_udf(
        partial(_detect_and_redact_batch, classifier=classifier, threshold=threshold),
        _FINDINGS_TYPE,
        text_or_empty(text),
    )


def find_personal_data(
    docs: DataFrame,
    classifier: SpanClassifier,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id`` and the `personal_data` fields for every row, including duplicates and rows with a null id.

    Texts are scanned without truncation. Other columns are ignored, and empty input returns no rows.
    """
    findings_df = docs.select(
        col(id_column).alias("doc_id"),
        personal_data(text_column, classifier).alias("found"),
    )
    return findings_df.select("doc_id", "found.*")


def redact(
    docs: DataFrame, classifier: SpanClassifier, text_column: str = "text"
) -> DataFrame:
    """Replace PII in the text column with placeholders. Null texts stay null, and all other columns are preserved."""
    redacted = personal_data(text_column, classifier)["redacted"]
    return docs.withColumn(text_column, when(col(text_column).isNotNull(), redacted))


def _tally_votes(batches: Batches) -> Batches:
    for batch in batches:
        counts = Counter(
            _extract_features(text, span)
            for text in batch["text"].to_pylist()
            for span in candidates(text)
        )
        if counts:
            yield pa.record_batch(
                [*zip(*counts, strict=True), list(counts.values())],
                schema=_VOTE_COUNT_SCHEMA,
            )


def _extract_features(text: str, span: Span) -> tuple[tuple[int, ...], tuple[int, ...]]:
    """Return a candidate's kind, votes and traits, plus `hash_name_features` if it is a name with at least one vote."""
    observation = observe(text, span)
    is_labeled_name = span.kind == "name" and has_votes(observation)
    return (KINDS.index(span.kind), *observation), (
        hash_name_features(text, span) if is_labeled_name else ()
    )


def _fit_wording_model(
    mentions: DataFrame, observations: Sequence[list[int]], soft_labels: np.ndarray
) -> Wording:
    """Fit on soft labels summed by hash bucket. Broadcasts one row per observation and collects one per bucket."""
    rows = zip(observations, soft_labels.tolist(), strict=True)
    labels_df = create_small_df(
        mentions.sparkSession, rows, "observation array<int>, personal double"
    )
    labeled_df = mentions.join(broadcast(labels_df), "observation").select(
        explode("clues").alias("bucket"), "personal"
    )
    bucket_totals = (
        labeled_df.groupBy("bucket").agg(F.count("*"), F.sum("personal")).toArrow()
    )
    return Wording.train(*(column.to_numpy() for column in bucket_totals.columns))


def _detect_and_redact_batch(
    batch: pa.Array, classifier: SpanClassifier, threshold: float
) -> pa.Array:
    findings = []
    for text in batch.to_pylist():
        span_probabilities = _classify_candidates(text, classifier, threshold)
        sorted_spans = sorted(
            span_probabilities, key=lambda span: (KINDS.index(span.kind), span.start)
        )
        findings.append(
            (
                [(*span, span_probabilities[span]) for span in sorted_spans],
                _redact_spans(text, sorted_spans),
            )
        )
    return pa.array(findings, _FINDINGS_TYPE)


def _classify_candidates(
    text: str, classifier: SpanClassifier, threshold: float
) -> dict[Span, float]:
    if not (spans := list(candidates(text))):
        return {}
    probabilities = classifier.probabilities(text, spans)
    ranked = sorted(
        zip(spans, probabilities),
        key=lambda pair: (not pair[0].certain, -pair[1], pair[0].start),
    )
    accepted, covered = {}, np.zeros(len(text), bool)
    for span, probability in ranked:
        if span.certain or (
            probability >= threshold and not covered[span.start : span.end].any()
        ):
            accepted[span] = probability
            covered[span.start : span.end] = True
    return accepted


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, last_end = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= last_end:
            parts += [text[last_end : span.start], f"[{span.kind.upper()}]"]
        last_end = max(last_end, span.end)
    return "".join([*parts, text[last_end:]])
