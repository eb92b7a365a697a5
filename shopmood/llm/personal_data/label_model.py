"""Estimate labeler reliability from votes alone, and train a span classifier on the resulting soft labels.

Both steps use the counts of distinct observations. Their cardinality is bounded by the kinds, labelers and traits, so
the table stays small regardless of corpus size, and every candidate contributes without sampling.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

from shopmood.llm.logistic import fit_logistic, logit, sigmoid
from shopmood.llm.personal_data.candidates import KINDS, Span
from shopmood.llm.personal_data.labelers import LABELERS, TRAITS, has_votes, observe
from shopmood.llm.personal_data.wording import Wording

# Priors for labeler reliability and the positive rate, and their weight as a pseudo-count of candidates.
START_RELIABILITY = 0.85
START_SHARE = 0.3
BELIEF_WEIGHT = 20

# Labelers are assumed to be better than random, which prevents label switching. Positive rates are bounded so that no
# kind is classified as PII without evidence, and many false candidates cannot suppress the true ones of their kind.
RELIABILITY_RANGE = (0.55, 0.99)
SHARE_RANGE = (0.1, 0.4)

_MAX_STEPS = 500


@dataclass(frozen=True)
class SpanClassifier:
    """A logistic classifier of PII spans.

    ``reliabilities`` holds each labeler's estimated accuracy, and ``weights`` the classifier's coefficients. Names
    without any votes are scored by the ``wording`` model instead.
    """

    reliabilities: dict[str, float]
    weights: tuple[float, ...]
    wording: Wording

    @classmethod
    def train(
        cls,
        kinds: np.ndarray,
        observations: np.ndarray,
        counts: np.ndarray,
        fit_wording: Callable[[np.ndarray], Wording],
    ) -> "SpanClassifier":
        """Convert votes to soft labels, and fit a logistic classifier to them with kinds, votes and traits as features.

        ``fit_wording`` receives the same soft labels, one per observation.
        """
        reliabilities, positive_rates, soft_labels = estimate_reliabilities(
            kinds, observations[:, : len(LABELERS)], counts
        )
        # Use the label model's weights as the prior, so that the classifier falls back to it for unseen features.
        prior = np.concatenate(
            [logit(positive_rates), logit(reliabilities), np.zeros(len(TRAITS))]
        )
        weights = fit_logistic(
            _features(kinds, observations), soft_labels, counts, prior, stiffness=1.0
        )
        labeler_names = (labeler.__name__ for labeler in LABELERS)
        reliability_by_labeler = dict(
            zip(labeler_names, reliabilities.tolist(), strict=True)
        )
        return cls(
            reliability_by_labeler, tuple(weights.tolist()), fit_wording(soft_labels)
        )

    def probabilities(self, text: str, spans: Sequence[Span]) -> list[float]:
        kinds = [KINDS.index(span.kind) for span in spans]
        observations = [observe(text, span) for span in spans]
        vote_probabilities = sigmoid(
            _features(np.array(kinds), np.array(observations)) @ self.weights
        ).tolist()
        return [
            (
                self.wording.probability(text, span)
                if span.kind == "name" and not has_votes(observation)
                else probability
            )
            for span, observation, probability in zip(
                spans, observations, vote_probabilities, strict=True
            )
        ]


def estimate_reliabilities(
    kinds: np.ndarray, votes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run expectation-maximization assuming independent labeler errors, following Dawid and Skene (1979).

    Returns each labeler's reliability, each kind's positive rate, and each row's posterior probability of being PII.
    """
    reliabilities = np.full(votes.shape[1], START_RELIABILITY)
    positive_rates = np.full(len(KINDS), START_SHARE)
    vote_counts = counts @ (votes != 0)
    kind_counts = np.bincount(kinds, counts, len(KINDS))
    posteriors = np.zeros(len(counts))
    for _ in range(_MAX_STEPS):
        prev_posteriors = posteriors
        posteriors = sigmoid(
            logit(positive_rates)[kinds] + votes @ logit(reliabilities)
        )
        if np.allclose(posteriors, prev_posteriors, rtol=0, atol=1e-9):
            break
        correct_votes = (counts * posteriors) @ (votes > 0) + (
            counts * (1 - posteriors)
        ) @ (votes < 0)
        reliabilities = _smooth_with_prior(
            correct_votes, vote_counts, START_RELIABILITY
        ).clip(*RELIABILITY_RANGE)
        positive_rates = _smooth_with_prior(
            np.bincount(kinds, counts * posteriors, len(KINDS)),
            kind_counts,
            START_SHARE,
        ).clip(*SHARE_RANGE)
    return reliabilities, positive_rates, posteriors


def _smooth_with_prior(
    successes: np.ndarray, totals: np.ndarray, prior: float
) -> np.ndarray:
    return (successes + BELIEF_WEIGHT * prior) / (totals + BELIEF_WEIGHT)


def _features(kinds: np.ndarray, observations: np.ndarray) -> np.ndarray:
    return np.hstack([np.eye(len(KINDS))[kinds], observations])
