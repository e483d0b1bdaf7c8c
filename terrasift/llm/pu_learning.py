"""Positive-unlabelled (PU) learning with the non-negative risk estimator (Kiryo et al., 2017).

The risk depends on the unlabelled rows only through their mean loss. The model is therefore fitted on a sample first,
then refined with the full-data loss and gradient, which need one pass for many steps (SVRG; Johnson and Zhang, 2013).
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

from terrasift.llm.descent import minimise

# Each feature is expanded into ramp functions starting at these distances from its centre, in robust standard deviations.
KNOTS = np.array([2.0, 4.0, 8.0, 16.0])
# Lower bound on a feature's spread, for when the positives barely vary. All features are ratios or logarithms.
MIN_SPREAD = 0.01
# Cap on the relative downward adjustment of an estimated prior.
MAX_CONFIDENCE_PENALTY = 0.15
WEIGHT_DECAY = 6e-3
STEPS = 300
LEARNING_RATE = 0.1
FINE_TUNING_STEPS = 60
FINE_TUNING_LEARNING_RATE = 0.02
# The last feature measures novelty. No sample covers every type of negative, so the weight of its highest ramp decays
# towards this value instead of zero: extreme outliers are penalised unless the training data show otherwise.
NOVELTY_WEIGHT = -8.0
# Losses are summed as integer multiples of this value, so the total does not depend on row order.
LOSS_RESOLUTION = 2.0**-24


@dataclass(frozen=True)
class PuModel:
    """An additive logistic model and the class ``prior`` (fraction of positives) it was fitted with."""

    centres: np.ndarray
    spreads: np.ndarray
    weights: np.ndarray
    prior: float

    @classmethod
    def fit(
        cls, positive: np.ndarray, unlabelled: np.ndarray, prior: float | None = None
    ) -> PuModel:
        """Fit a model, estimating ``prior`` if it is not given. If either sample is empty, every row scores 0.5."""
        if prior is not None and not 0 < prior <= 1:
            raise ValueError("the prior must be above 0 and at most 1")
        if not len(positive) or not len(unlabelled):
            ones = np.ones(positive.shape[1])
            return cls(
                ones,
                ones,
                np.zeros(_expand_basis(positive, ones, ones).shape[1]),
                prior or 0.5,
            )
        prior = prior or estimate_prior(positive, unlabelled)
        centres, spreads = _scale(positive)
        positive = _expand_basis(positive, centres, spreads)
        unlabelled = _expand_basis(unlabelled, centres, spreads)
        return cls(centres, spreads, _minimise_risk(positive, unlabelled, prior), prior)

    def refined(
        self, positive: np.ndarray, sample: np.ndarray, mean_loss: np.ndarray
    ) -> PuModel:
        """Return a model fine-tuned on the risk over all unlabelled rows, whose mean ``loss_totals`` is ``mean_loss``.

        The unlabelled ``sample`` is only used to estimate how the loss and gradient change as the weights are updated.
        """
        loss_offset, *grad_offset = (
            mean_loss - self.loss_totals(sample) / len(sample)
        ) * LOSS_RESOLUTION
        grad_offset = np.array(grad_offset, np.float32)
        positive, sample = (
            _expand_basis(features, self.centres, self.spreads)
            for features in (positive, sample)
        )

        def gradient(weights: np.ndarray) -> np.ndarray:
            correction = (
                loss_offset + grad_offset @ (weights - self.weights),
                grad_offset,
            )
            return risk_gradient(
                weights, positive, sample, self.prior, correction
            ) + _weight_decay_gradient(weights)

        return replace(
            self,
            weights=minimise(
                gradient, self.weights, FINE_TUNING_STEPS, FINE_TUNING_LEARNING_RATE
            ),
        )

    def loss_totals(self, features: np.ndarray) -> np.ndarray:
        """Return the total loss of labelling all rows negative, followed by its gradient, in ``LOSS_RESOLUTION`` units."""
        basis = _expand_basis(features, self.centres, self.spreads)
        logits = (basis * self.weights).sum(axis=1).astype(np.float64)
        terms = np.column_stack(
            [np.logaddexp(0, logits), _sigmoid(logits)[:, None] * basis]
        )
        return np.rint(terms / LOSS_RESOLUTION).astype(np.int64).sum(axis=0)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        # Sum row by row: a matrix product may round a row differently depending on its position in the batch.
        return _sigmoid(
            (_expand_basis(features, self.centres, self.spreads) * self.weights).sum(
                axis=1
            )
        )


def risk_gradient(
    weights: np.ndarray,
    positive: np.ndarray,
    unlabelled: np.ndarray,
    prior: float,
    correction: tuple = (0, 0),
) -> np.ndarray:
    """Compute the gradient of prior * R+(P) + max(0, R-(U) - prior * R-(P)) under the logistic loss.

    R-(U) - prior * R-(P) is an unbiased estimate of the loss on the negatives, which have no labels. A value below
    zero means the model is overfitting the positives, so the step increases it instead. ``correction`` holds the
    loss and gradient offsets from the ``unlabelled`` sample's R-(U) to the full-data R-(U).
    """
    pos_logits = positive @ weights
    unlabelled_logits = unlabelled @ weights
    negative_risk = (
        np.logaddexp(0, unlabelled_logits).mean()
        + correction[0]
        - prior * np.logaddexp(0, pos_logits).mean()
    )
    pos_as_negative_grad = prior * _sigmoid(pos_logits) @ positive / len(positive)
    negative_grad = (
        _sigmoid(unlabelled_logits) @ unlabelled / len(unlabelled)
        + correction[1]
        - pos_as_negative_grad
    )
    if negative_risk < 0:
        return -negative_grad
    return negative_grad - prior * _sigmoid(-pos_logits) @ positive / len(positive)


class PriorEstimator:
    """Estimates the fraction of positives in the unlabelled data using best-bin estimation (Garg et al., 2021).

    Above a score threshold that no negative reaches, the fraction of unlabelled rows equals the prior times the
    fraction of positive rows. Scores are out-of-fold predictions from two-fold cross-fitting, and the chosen threshold
    minimises the upper confidence bound on that ratio. ``folds`` assigns each unlabelled row to fold 0 or 1.

    The estimate only needs a histogram of the unlabelled rows, so it can cover far more rows than were used for fitting.
    """

    def __init__(self, positive: np.ndarray, unlabelled: np.ndarray, folds: np.ndarray):
        self._scale = _scale(positive)
        pos_basis = _expand_basis(positive, *self._scale)
        unlabelled_basis = _expand_basis(unlabelled, *self._scale)
        self._models = np.array(
            [
                _minimise_risk(
                    pos_basis[1 - fold :: 2], unlabelled_basis[folds != fold], 0.5
                )
                for fold in (0, 1)
            ]
        )
        self._cuts = np.sort(self._scores(positive, np.arange(len(positive)) % 2))

    def bins(self, features: np.ndarray, folds: np.ndarray) -> np.ndarray:
        """Return each row's histogram bin: the number of positives with an equal or lower score."""
        return np.searchsorted(self._cuts, self._scores(features, folds), side="right")

    def estimate(self, bins: np.ndarray, counts: np.ndarray) -> float:
        """Estimate the prior from the number of unlabelled rows in each bin.

        The result is biased downwards by its sampling error. Overestimating the prior makes the negative risk appear
        to be zero while some negatives are still accepted; underestimating only makes scores slightly more conservative.
        """
        thresholds, n_rows = self._cuts, counts.sum()
        positive_above = 1 - np.searchsorted(thresholds, thresholds) / len(thresholds)
        unlabelled_above = (
            1 - np.cumsum(np.bincount(bins, counts, len(thresholds) + 1))[:-1] / n_rows
        )
        margin = sum(np.sqrt(np.log(40) / (2 * n)) for n in (len(thresholds), n_rows))
        best = np.argmin((unlabelled_above + margin) / positive_above)
        return float(
            np.clip(unlabelled_above[best] / positive_above[best], 0.01, 1)
            / (1 + min(margin, MAX_CONFIDENCE_PENALTY))
        )

    def _scores(self, features: np.ndarray, folds: np.ndarray) -> np.ndarray:
        return (_expand_basis(features, *self._scale) * self._models[folds]).sum(axis=1)


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """Estimate the class prior with a ``PriorEstimator`` when all unlabelled rows are in memory."""
    if min(len(positive), len(unlabelled)) < 2:
        return 0.5
    folds = np.arange(len(unlabelled)) % 2
    estimator = PriorEstimator(positive, unlabelled, folds)
    return estimator.estimate(
        *np.unique(estimator.bins(unlabelled, folds), return_counts=True)
    )


def _scale(positive: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the median and robust standard deviation of each feature."""
    low, centres, high = np.quantile(positive, [0.16, 0.5, 0.84], axis=0)
    return centres, np.maximum((high - low) / 2, MIN_SPREAD)


def _minimise_risk(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    positive, unlabelled = np.ascontiguousarray(positive), np.ascontiguousarray(
        unlabelled
    )
    initial_weights = _default_weights(positive.shape[1])
    return minimise(
        lambda w: risk_gradient(w, positive, unlabelled, prior)
        + _weight_decay_gradient(w),
        initial_weights,
        STEPS,
        LEARNING_RATE,
    )


def _default_weights(size: int) -> np.ndarray:
    return np.append(np.zeros(size - 1), NOVELTY_WEIGHT).astype(np.float32)


def _weight_decay_gradient(weights: np.ndarray) -> np.ndarray:
    """Compute the gradient of the L2 penalty, which excludes the intercept."""
    grad = WEIGHT_DECAY * (weights - _default_weights(len(weights)))
    grad[0] = 0
    return grad


def _expand_basis(
    features: np.ndarray, centres: np.ndarray, spreads: np.ndarray
) -> np.ndarray:
    """Build an intercept plus one ramp per feature, sign and knot, rising from 0 at the knot to 1 at twice the knot."""
    z_scores = ((features - centres) / spreads).astype(np.float32)
    ramps = [
        np.clip(sign * z_scores / knot - 1, 0, 1)
        for sign in (-1, 1)
        for knot in KNOTS.tolist()
    ]
    return np.hstack([np.ones((len(features), 1), np.float32), *ramps])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
