"""Weak supervision from noisy labeler votes, without ground truth (Ratner and others, 2016)."""

from dataclasses import dataclass

import numpy as np

# Prior on labeler accuracy, and its strength as a pseudo-count of votes.
_PRESUMED_RELIABILITY, _PRESUMED_VOTES = 0.8, 20
# Votes alone cannot distinguish an always-wrong labeler from an always-right one, or consensus from
# truth. These bounds keep labelers better than chance and spans without votes likely negative.
_RELIABILITIES, _PRIORS = (0.6, 0.99), (0.2, 0.4)
_MAX_ITERATIONS = 500


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return (1 + np.tanh(log_odds / 2)) / 2


@dataclass(frozen=True)
class LabelModel:
    """Each labeler's accuracy when it does not abstain, and the positive class prior per kind."""

    reliabilities: np.ndarray
    priors: np.ndarray

    def posteriors(self, kinds: np.ndarray, votes: np.ndarray) -> np.ndarray:
        """Return the probability each example is positive, given its kind and votes (1, 0, -1)."""
        prior_logits, weights = (
            np.log(p / (1 - p)) for p in (self.priors, self.reliabilities)
        )
        return sigmoid(prior_logits[kinds] + votes @ weights)


def fit_label_model(
    kinds: np.ndarray, votes: np.ndarray, counts: np.ndarray, num_kinds: int
) -> LabelModel:
    """Fit a label model by expectation-maximisation on example `counts` per kind and vote pattern.

    A single vote carries no information about its labeler, so reliabilities are estimated only from
    examples with multiple votes.
    """
    overlap_votes = votes * (np.count_nonzero(votes, axis=1) > 1)[:, None]
    model = LabelModel(
        np.full(votes.shape[1], _PRESUMED_RELIABILITY), np.full(num_kinds, 0.4)
    )
    for _ in range(_MAX_ITERATIONS):
        positives = counts * model.posteriors(kinds, votes)
        correct_votes = positives @ (overlap_votes > 0) + (counts - positives) @ (
            overlap_votes < 0
        )
        total_votes = counts @ (overlap_votes != 0) + _PRESUMED_VOTES
        reliabilities = (
            correct_votes + _PRESUMED_RELIABILITY * _PRESUMED_VOTES
        ) / total_votes
        kind_counts = [
            np.bincount(kinds, weights, num_kinds) for weights in (positives, counts)
        ]
        priors = (kind_counts[0] + 1) / (kind_counts[1] + 2)
        previous = model
        model = LabelModel(reliabilities.clip(*_RELIABILITIES), priors.clip(*_PRIORS))
        if np.allclose(
            model.posteriors(kinds, votes), previous.posteriors(kinds, votes), 0, 1e-9
        ):
            break
    return model


def fit_classifier(
    example_ids: np.ndarray,
    feature_ids: np.ndarray,
    soft_labels: np.ndarray,
    num_features: int,
    steps: int = 300,
) -> np.ndarray:
    """Fit a logistic regression on soft labels with AdaGrad and return its `num_features` weights.

    The input is sparse: example `example_ids[i]` has feature `feature_ids[i]`. `soft_labels` holds
    each example's probability of being positive.
    """
    active_features, columns = np.unique(feature_ids, return_inverse=True)
    weights = np.zeros(len(active_features))
    grad_sq_sum = np.ones(len(active_features))
    for _ in range(steps):
        errors = (
            sigmoid(np.bincount(example_ids, weights[columns], len(soft_labels)))
            - soft_labels
        )
        gradient = (
            np.bincount(columns, errors[example_ids], len(active_features))
            + 0.05 * weights
        )
        grad_sq_sum += gradient**2
        weights -= 0.3 * gradient / np.sqrt(grad_sq_sum)
    return np.bincount(active_features, weights, num_features)
