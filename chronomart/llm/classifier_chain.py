"""A chain of sparse logistic regression models (Read et al., "Classifier chains", 2011).

Each model takes a document's term frequencies and the probabilities of the preceding categories.
Training uses out-of-fold probabilities, so that later models learn how reliable the earlier ones
are on unseen text.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

from chronomart.llm.arrays import find_parent_indices

FEATURE_BITS = 22

THRESHOLD = 0.5
TRAINING_STEPS = 80
FIRST_STEP, LARGEST_STEP = 0.02, 1.0

# The L1 penalty on word weights and the L2 penalty on all weights, in units of one example's loss.
SPARSITY = 0.3
SHRINKAGE = 1.0

# A word is selected if its absolute log odds ratio reaches both this value and this many
# standard errors.
MIN_LOG_RATIO = 1.0
MIN_STANDARD_ERRORS = 2.0


@dataclass(frozen=True)
class TermFrequencies:
    """Each document's distinct hashed words and their ``rates``, delimited by ``offsets``."""

    features: np.ndarray
    rates: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def occurrences(
        self, feature_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each matching entry's document, index in the sorted ``feature_ids`` and rate."""
        feature_mask = np.zeros(2**FEATURE_BITS, bool)
        feature_mask[feature_ids] = True
        match_indices = np.flatnonzero(feature_mask[self.features])
        columns = np.searchsorted(feature_ids, self.features[match_indices])
        return (
            find_parent_indices(self.offsets, match_indices),
            columns,
            self.rates[match_indices],
        )

    def document_counts(self, doc_mask: np.ndarray) -> np.ndarray:
        """Return each feature's document frequency among the documents in ``doc_mask``."""
        counts = np.zeros(2**FEATURE_BITS, np.int32)
        np.add.at(
            counts, self.features[doc_mask.repeat(np.diff(self.offsets))], np.int32(1)
        )
        return counts


@dataclass(frozen=True)
class LinearModel:
    """A logistic model over word features, an intercept and earlier categories' probabilities."""

    features: np.ndarray
    word_weights: np.ndarray
    input_weights: np.ndarray

    def predict(self, term_freqs: TermFrequencies, inputs: np.ndarray) -> np.ndarray:
        rows, columns, rates = term_freqs.occurrences(self.features)
        word_logits = np.bincount(
            rows, self.word_weights[columns] * rates, len(term_freqs)
        )
        return _sigmoid(word_logits + inputs @ self.input_weights)


@dataclass(frozen=True)
class ValidationMetrics:
    """Precision and recall of a category's out-of-fold predictions."""

    precision: float
    recall: float


@dataclass(frozen=True)
class ClassifierChain:
    models: Mapping[str, LinearModel]
    held_out: Mapping[str, ValidationMetrics]

    def predict(self, term_freqs: TermFrequencies) -> list[np.ndarray]:
        """Return the predicted probabilities for each category, in chain order."""
        probabilities = []
        for model in self.models.values():
            inputs = np.column_stack([np.ones(len(term_freqs)), *probabilities])
            probabilities.append(model.predict(term_freqs, inputs))
        return probabilities


def fit_chain(
    term_freqs: TermFrequencies, labels: Mapping[str, np.ndarray], folds: int
) -> ClassifierChain:
    """Fit a model per category, in order. Labels are 0, 1 or NaN for unknown."""
    fold_ids = np.arange(len(term_freqs)) % folds
    inputs = np.ones((len(term_freqs), 1))
    models = {}
    metrics = {}
    for category, y_true in labels.items():
        models[category] = _fit_logistic_regression(term_freqs, inputs, y_true)
        oof_probabilities = np.zeros(len(term_freqs))
        for fold in range(folds):
            is_held_out = fold_ids == fold
            model = _fit_logistic_regression(
                term_freqs, inputs, np.where(is_held_out, np.nan, y_true)
            )
            oof_probabilities[is_held_out] = model.predict(term_freqs, inputs)[
                is_held_out
            ]
        metrics[category] = _evaluate_predictions(
            oof_probabilities >= THRESHOLD, y_true
        )
        inputs = np.column_stack([inputs, oof_probabilities])
    return ClassifierChain(models, metrics)


def _fit_logistic_regression(
    term_freqs: TermFrequencies, inputs: np.ndarray, y_true: np.ndarray
) -> LinearModel:
    """Fit a regularised logistic regression with Rprop (Riedmiller and Braun, 1993).

    Word features are scaled by their log odds ratios (Wang and Manning, "Baselines and Bigrams",
    2012) and their weights cannot reverse the ratios' signs, so the least informative words are
    penalised most.
    """
    is_positive = y_true == 1
    is_negative = y_true == 0
    features, log_ratios = _select_features(term_freqs, is_positive, is_negative)
    rows, columns, rates = term_freqs.occurrences(features)
    values = rates * log_ratios[columns]
    n_features = len(features)
    weights = np.zeros(n_features + inputs.shape[1])
    weights[n_features] = np.log((is_positive.sum() + 0.5) / (is_negative.sum() + 1))
    prior = weights.copy()
    step_sizes = np.full(len(weights), FIRST_STEP)
    prev_sign = 0
    for _ in range(TRAINING_STEPS):
        word_logits = np.bincount(rows, weights[columns] * values, len(term_freqs))
        errors = (is_positive | is_negative) * (
            _sigmoid(word_logits + inputs @ weights[n_features:]) - is_positive
        )
        word_grad = np.bincount(columns, errors[rows] * values, n_features) + SPARSITY
        grad_sign = np.sign(
            np.append(word_grad, errors @ inputs) + SHRINKAGE * (weights - prior)
        )
        grad_sign[:n_features][(weights[:n_features] == 0) & (word_grad > 0)] = 0
        sign_product = grad_sign * prev_sign
        step_sizes = np.minimum(
            step_sizes * np.select([sign_product > 0, sign_product < 0], [1.2, 0.5], 1),
            LARGEST_STEP,
        )
        prev_sign = grad_sign * (sign_product >= 0)
        weights -= step_sizes * prev_sign
        np.maximum(weights[:n_features], 0, out=weights[:n_features])
    is_nonzero = weights[:n_features] > 0
    return LinearModel(
        features[is_nonzero],
        (weights[:n_features] * log_ratios)[is_nonzero],
        weights[n_features:],
    )


def _select_features(
    term_freqs: TermFrequencies, is_positive: np.ndarray, is_negative: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features significantly more frequent in one class, and their log ratios."""
    doc_counts = [
        term_freqs.document_counts(mask) for mask in (is_positive, is_negative)
    ]
    features = np.flatnonzero(doc_counts[0] + doc_counts[1] > 1)
    pos_counts, neg_counts = (counts[features] + 0.5 for counts in doc_counts)
    log_ratios = np.log(
        pos_counts / (is_positive.sum() + 1) / (neg_counts / (is_negative.sum() + 1))
    )
    standard_errors = np.sqrt(1 / pos_counts + 1 / neg_counts)
    is_significant = np.abs(log_ratios) >= np.maximum(
        MIN_LOG_RATIO, MIN_STANDARD_ERRORS * standard_errors
    )
    return features[is_significant], log_ratios[is_significant]


def _evaluate_predictions(y_pred: np.ndarray, y_true: np.ndarray) -> ValidationMetrics:
    true_pos, false_pos = (int(np.sum(y_pred & (y_true == label))) for label in (1, 0))
    return ValidationMetrics(
        true_pos / max(true_pos + false_pos, 1),
        true_pos / max(int(np.sum(y_true == 1)), 1),
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
