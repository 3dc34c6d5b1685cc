"""Estimate the accuracy of heuristic labeling functions from their agreement alone.

Errors are assumed conditionally independent given a text's class (Dawid and Skene, 1979). There is
one good class but several bad ones, since defects such as repeated words and excessive symbols
trigger different labeling functions. Agreement cannot distinguish a single correct BAD vote from a
false positive, so the functions must overlap: a bad text is assumed to get at least two BAD votes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: The votes that a labeling function can return.
GOOD, ABSTAIN, BAD = 1, 0, -1

# Prior accuracy on good and bad texts, and the prior's weight as a pseudo-count. A labeling
# function rarely flags a good text and catches only some of the bad ones.
_PRIOR_ON_GOOD = 0.98
_PRIOR_ON_BAD = 0.3
_PRIOR_TEXTS = 2.0

_MOST_ITERATIONS, _TOLERANCE = 500, 1e-8


@dataclass(frozen=True)
class LabelModel:
    """Class priors and each labeling function's BAD vote rate per class. Class 0 is the good one."""

    shares: np.ndarray
    objection_rates: np.ndarray

    @property
    def accuracy_on_good(self) -> np.ndarray:
        """Each labeling function's accuracy on good texts, excluding abstentions."""
        return 1 - self.objection_rates[0]

    @property
    def accuracy_on_bad(self) -> np.ndarray:
        """Each labeling function's accuracy on bad texts, excluding abstentions."""
        return (
            self.shares[1:]
            @ self.objection_rates[1:]
            / max(self.shares[1:].sum(), _TOLERANCE)
        )

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return posterior class probabilities for each row of votes, ignoring abstentions."""
        rates = self.objection_rates.T
        likelihood = np.exp(
            (votes == BAD) @ np.log(rates) + (votes == GOOD) @ np.log1p(-rates)
        )
        joint = likelihood * self.shares
        joint[~_has_multiple_bad_votes(votes), 1:] = 0
        return joint / joint.sum(axis=1, keepdims=True)


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, bad_classes: int = 8
) -> LabelModel:
    """Fit the model by expectation-maximization on distinct vote patterns and their text counts."""
    # Initialize the bad classes from the most frequent patterns with multiple BAD votes.
    candidates = np.flatnonzero(_has_multiple_bad_votes(votes))
    seeds = candidates[np.argsort(-counts[candidates], kind="stable")[:bad_classes]]
    posterior = np.zeros((len(votes), 1 + len(seeds)))
    posterior[:, 0] = ~_has_multiple_bad_votes(votes)
    posterior[seeds, 1:] = np.eye(len(seeds))
    prior_rates = np.array([[1 - _PRIOR_ON_GOOD]] + [[_PRIOR_ON_BAD]] * len(seeds))

    for _ in range(_MOST_ITERATIONS):
        expected_counts = posterior.T * counts
        class_sizes = expected_counts.sum(axis=1) + _PRIOR_TEXTS
        bad_vote_counts = expected_counts @ (votes == BAD) + prior_rates * _PRIOR_TEXTS
        rates = bad_vote_counts / (expected_counts @ (votes != ABSTAIN) + _PRIOR_TEXTS)
        model = LabelModel(class_sizes / class_sizes.sum(), rates)
        prev_posterior = posterior
        posterior = model.posterior(votes)
        if np.allclose(prev_posterior, posterior, rtol=0, atol=_TOLERANCE):
            break
    return model


def _has_multiple_bad_votes(votes: np.ndarray) -> np.ndarray:
    return (votes == BAD).sum(axis=1) >= 2
