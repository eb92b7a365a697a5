"""Convert clause scores to a document's toxicity probability, and calibrate it against labels."""

from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from shopmood.llm.logistic import fit_logistic, sigmoid
from shopmood.llm.ragged import Ragged, concat_ranges
from shopmood.llm.tables import select_texts, stored_steps, text_or_empty
from shopmood.llm.tasks import apply_arrow_udf
from shopmood.llm.toxicity.families import with_duplicate_clusters
from shopmood.llm.toxicity.grammar import (
    TRIGGERS,
    GrammarWeights,
    Symbol,
    Transducer,
    build_grammar,
)
from shopmood.llm.toxicity.lexicon import Lexicon, learn_lexicon, tokenize

# Prior coefficients, used before fitting to labels: intercept, total clause score, and clause score per 100 words.
PRIOR_CALIBRATION = (-5.0, 4.0, 1.5)
PRIOR_STRENGTH = 0.3

# Smoothing term added to the word count, so that a weak match does not flag a very short text as toxic.
_PADDING_WORDS = 20

_ASSESSMENT_SCHEMA = "score double, evidence double, words long, clauses array<struct<clause:string,weight:double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity scorer that uses only the seed words by default. Use `fit_toxicity` to train one on labels."""

    lexicon: Lexicon = field(default_factory=Lexicon)
    grammar: Transducer = field(default_factory=lambda: build_grammar(GrammarWeights()))
    calibration: tuple[float, ...] = PRIOR_CALIBRATION

    def assess(self, texts: pa.Array) -> pa.Array:
        token_ids, tokens = tokenize(texts)
        token_symbols, token_weights = self.lexicon.look_up(tokens)
        symbols = token_symbols[token_ids.values]
        positions = _find_candidate_sentences(symbols)
        matches = list(
            self.grammar.matches(
                symbols[positions].tolist(), token_weights[token_ids.values[positions]]
            )
        )
        match_starts, match_ends, weights = np.array(matches).reshape(-1, 3).T
        starts = positions[match_starts.astype(int)]
        lengths = (match_ends - match_starts).astype(int)

        weights_by_text = Ragged(weights, np.searchsorted(starts, token_ids.offsets))
        evidence = np.bincount(weights_by_text.owners(), weights, len(texts)).astype(
            float
        )
        word_counts = token_ids.filter(
            pc.utf8_is_alnum(tokens).to_numpy(zero_copy_only=False)[token_ids.values]
        ).lengths
        clause_tokens = Ragged.from_lengths(
            tokens.take(token_ids.values[concat_ranges(starts, lengths)]), lengths
        ).to_lists()
        clauses = pa.StructArray.from_arrays(
            [pc.binary_join(clause_tokens, " "), weights], ["clause", "weight"]
        )
        columns = {
            "score": sigmoid(_features(evidence, word_counts) @ self.calibration),
            "evidence": evidence,
            "words": word_counts,
            "clauses": Ragged(clauses, weights_by_text.offsets).to_lists(),
        }
        return pa.record_batch(columns).to_struct_array()


def toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """Return a struct of ``score`` (0 to 1), matched ``clauses``, their total ``evidence`` and the count of ``words``.

    The result depends only on the text. Null or empty text gets the minimum score, like any text with no matches.
    """
    return apply_arrow_udf(
        model.assess, f"struct<{_ASSESSMENT_SCHEMA}>", text_or_empty(text)
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id`` and the `toxicity` fields for every row, including duplicates and rows with a null id.

    Texts are never truncated. Other columns are ignored, and empty input returns no rows.
    """
    scored = docs.select(
        col(id_column).alias("doc_id"), toxicity(text_column, model).alias("found")
    )
    return scored.select("doc_id", "found.*")


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Filter to rows that score below ``threshold``, preserving all columns."""
    return docs.filter(toxicity(text_column, model)["score"] < threshold)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    weights: GrammarWeights = GrammarWeights(),
    max_examples: int = 30_000,
) -> ToxicityModel:
    """Learn the insult lexicon and score calibration from 0/1 ``labels`` for a subset of document ids.

    At most ``max_examples`` labels are sampled by id hash. Any word in the sampled texts may be learned.
    Null and unmatched labels are ignored. Examples are deduplicated by id and by text, and are toxic if any of their
    labels is. Near duplicates with the same label share the weight of one example. With no labels, the result is the
    seed-word model.
    """
    valid_labels = labels.select(
        col(id_column).cast("long").alias("doc_id"),
        col(label_column).cast("int").alias("label"),
    )
    valid_labels = (
        valid_labels.dropna().groupBy("doc_id").agg((F.max("label") > 0).alias("toxic"))
    )
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    labelled_docs = select_texts(docs, id_column, text_column).join(
        broadcast(sampled_labels), "doc_id"
    )
    with stored_steps(docs.sparkSession) as materializer:
        examples = materializer(
            labelled_docs.groupBy("text").agg(
                F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")
            )
        )
        examples = with_duplicate_clusters(examples)
        model = ToxicityModel(
            learn_lexicon(examples, materializer), build_grammar(weights)
        )
        scored = examples.select(
            col("toxic").cast("int"), "share", toxicity("text", model).alias("found")
        )
        calibration_data = (
            scored.groupBy("toxic", "found.evidence", "found.words")
            .agg(F.sum("share").alias("count"))
            .toArrow()
        )
    calibration_data = calibration_data.sort_by(
        [(name, "ascending") for name in calibration_data.column_names]
    )
    toxic, evidence, word_counts, sample_weights = (
        column.to_numpy() for column in calibration_data.columns
    )
    calibration = fit_logistic(
        _features(evidence, word_counts),
        toxic,
        sample_weights,
        np.array(PRIOR_CALIBRATION),
        PRIOR_STRENGTH,
    )
    return replace(model, calibration=tuple(calibration.tolist()))


def _find_candidate_sentences(symbols: np.ndarray) -> np.ndarray:
    """Return token positions of sentences with a trigger. The grammar resets after each stop, so no match is missed."""
    bounds = np.append(0, np.flatnonzero(symbols == Symbol.STOP) + 1)
    sentences = np.unique(
        np.searchsorted(bounds, np.flatnonzero(np.isin(symbols, TRIGGERS)), "right") - 1
    )
    return concat_ranges(bounds[sentences], bounds[sentences + 1] - bounds[sentences])


def _features(evidence: np.ndarray, words: np.ndarray) -> np.ndarray:
    density = 100 * evidence / (words + _PADDING_WORDS)
    return np.column_stack(
        [np.ones(len(evidence)), np.log1p(evidence), np.log1p(density)]
    )
