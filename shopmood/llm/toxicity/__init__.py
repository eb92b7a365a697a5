"""Clause-level toxicity scoring with a weighted finite-state grammar and a lexicon learned from labelled data."""

from shopmood.llm.toxicity.grammar import GrammarWeights
from shopmood.llm.toxicity.model import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
    toxicity,
)

__all__ = [
    "GrammarWeights",
    "ToxicityModel",
    "drop_toxic",
    "fit_toxicity",
    "score_toxicity",
    "toxicity",
]
