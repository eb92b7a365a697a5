"""Classify names on which every labeling function abstains, using lexical features of names that received votes.

Gazetteer matches and names after a title provide positive examples, and phrases such as "New York" provide negative
ones. Naive Bayes over hashed features generalises to names outside the gazetteers, in any language of the corpus.
"""

import re
from dataclasses import dataclass

import numpy as np
import xxhash

from shopmood.llm.logistic import logit, sigmoid
from shopmood.llm.personal_data.candidates import Span
from shopmood.llm.personal_data.labelers import CONTEXT_CHARACTERS

# Feature hashing caps the model size at 8 MB for any corpus.
NUM_HASH_BUCKETS = 1 << 20

# Prior probability that two capitalised words are a name, without any other evidence.
UNVOTED_SHARE = 0.1

# Pseudo-count that smooths each feature weight towards zero, so that rare features have little influence.
PRIOR_MENTION_COUNT = 10

_TOKEN = re.compile(r"\w+|[^\w\s]")


def hash_name_features(text: str, span: Span) -> tuple[int, ...]:
    """Return the hash buckets for a name's two words, the token on either side, and those tokens' shapes."""
    before = "".join(
        _TOKEN.findall(text, max(span.start - CONTEXT_CHARACTERS, 0), span.start)[-1:]
    )
    after = "".join(_TOKEN.findall(text, span.end, span.end + CONTEXT_CHARACTERS)[:1])
    first, last = text[span.start : span.end].split(" ")
    features = {
        "first": first,
        "last": last,
        "before": before,
        "after": after,
        "shapes": _get_token_shape(before) + _get_token_shape(after),
    }
    return tuple(
        xxhash.xxh32_intdigest(f"{name} {value.lower()}".encode()) % NUM_HASH_BUCKETS
        for name, value in features.items()
    )


@dataclass(frozen=True, eq=False)
class Wording:
    """Naive Bayes name model with a log-odds weight for each of the sorted ``buckets``. Unseen buckets add zero."""

    buckets: np.ndarray
    weights: np.ndarray

    @classmethod
    def train(
        cls, buckets: np.ndarray, counts: np.ndarray, label_sums: np.ndarray
    ) -> "Wording":
        """Fit each bucket's weight from its mention count and the sum of those mentions' soft labels."""
        # Floor the base rate so that, in a corpus with very few names, a single one cannot inflate its feature weights.
        base_rate = max(label_sums.sum() / max(counts.sum(), 1), UNVOTED_SHARE)
        weights = logit(
            (label_sums + PRIOR_MENTION_COUNT * base_rate)
            / (counts + PRIOR_MENTION_COUNT)
        ) - logit(base_rate)
        order = np.argsort(buckets)
        return cls(buckets[order].astype(np.int32), weights[order].astype(np.float32))

    def probability(self, text: str, span: Span) -> float:
        feature_buckets = np.array(hash_name_features(text, span), np.int32)
        starts, ends = (
            np.searchsorted(self.buckets, feature_buckets, side)
            for side in ("left", "right")
        )
        return float(
            sigmoid(logit(UNVOTED_SHARE) + self.weights[starts[starts < ends]].sum())
        )


def _get_token_shape(token: str) -> str:
    """Return "c" for a capitalised word, "w" for another word, "n" for a number, or "m" for punctuation or no token."""
    if token[:1].isalpha():
        return "c" if token[0].isupper() else "w"
    return "n" if token[:1].isdigit() else "m"
