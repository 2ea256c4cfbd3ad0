"""Convert votes to probabilities with Platt scaling (Platt, "Probabilistic outputs", 1999)."""

from typing import NamedTuple, Self

import numpy as np

# Candidate pseudocounts for each class. Larger values reduce the influence of weak similarities.
PRIOR_VOTES = (1.0, 0.1, 0.01, 0.001, 0.0001)

# Weak L2 regularization towards this slope and intercept stabilizes an underdetermined fit. With no
# training examples, every text is scored as more likely clean than toxic.
_DEFAULT_COEFFICIENTS = np.array([1.0, -2.0])
_REGULARIZATION = 0.01

_TOLERANCE = 1e-9


class Calibration(NamedTuple):
    """A logistic curve over the log ratio of toxic to clean votes, given as (clean, toxic) rows."""

    prior_vote: float
    slope: float
    intercept: float

    @classmethod
    def fit(cls, votes: np.ndarray, is_toxic: np.ndarray) -> Self:
        """Fit a curve for each of `PRIOR_VOTES` and return the one with the lowest loss."""
        targets = np.where(
            is_toxic, 1 - 1 / (is_toxic.sum() + 2), 1 / ((~is_toxic).sum() + 2)
        )
        fits = {
            prior: _fit_logistic_curve(_vote_log_odds(votes, prior), targets)
            for prior in PRIOR_VOTES
        }
        prior = min(fits, key=fits.get)
        return cls(prior, *fits[prior][1:])

    def probability(self, votes: np.ndarray) -> np.ndarray:
        """Return the calibrated toxicity probability for each row of votes."""
        return _logistic(
            self.slope * _vote_log_odds(votes, self.prior_vote) + self.intercept
        )


def _vote_log_odds(votes: np.ndarray, prior: float) -> np.ndarray:
    return np.log((votes[:, 1] + prior) / (votes[:, 0] + prior))


def _logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _fit_logistic_curve(
    log_odds: np.ndarray, targets: np.ndarray
) -> tuple[float, float, float]:
    """Return the minimum loss, slope and intercept, using Newton's method with step halving."""
    features = np.column_stack([log_odds, np.ones(len(log_odds))])

    def compute_loss(coefs: np.ndarray) -> float:
        logits = features @ coefs
        penalty = _REGULARIZATION / 2 * np.sum((coefs - _DEFAULT_COEFFICIENTS) ** 2)
        return np.sum(np.logaddexp(0, logits) - targets * logits) + penalty

    coefs = _DEFAULT_COEFFICIENTS
    while True:
        probs = _logistic(features @ coefs)
        best_loss = compute_loss(coefs)
        gradient = features.T @ (probs - targets) + _REGULARIZATION * (
            coefs - _DEFAULT_COEFFICIENTS
        )
        hessian = (
            features.T * probs * (1 - probs)
        ) @ features + _REGULARIZATION * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        while compute_loss(coefs - step) >= best_loss:
            step /= 2
            if np.abs(step).max() < _TOLERANCE:
                return best_loss, *coefs.tolist()
        coefs = coefs - step
