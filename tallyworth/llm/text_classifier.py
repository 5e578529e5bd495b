"""An additive logistic classifier on surface text statistics that requires no vocabulary."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallyworth.llm.batches import from_binary
from tallyworth.llm.shingles import unique_per_row, hash_words

# ASCII character classes. Non-ASCII bytes, including most scripts' letters, form one extra class.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    ".,",
    "!?",
)
_CHAR_CLASSES += (
    "".join(sorted(set(map(chr, range(128))) - set("".join(_CHAR_CLASSES)))),
)
_BYTE_CLASS_LOOKUP = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_CHAR_CLASSES)
            if chr(byte) in chars
        ),
        len(_CHAR_CLASSES),
    )
    for byte in range(256)
)

FEATURE_COUNT = len(_CHAR_CLASSES) + 6

# Quantiles used as linear spline knots. A feature's effect is constant beyond the outer two.
_KNOT_QUANTILES = (0.005, 0.05, 0.25, 0.5, 0.75, 0.9, 0.95, 0.975, 0.995)


def text_features(texts: pa.Array) -> np.ndarray:
    """Return a `(text, feature)` matrix: byte class ratios, then length and repetition metrics."""
    content = from_binary(texts)
    n_texts = len(texts)
    n_classes = len(_CHAR_CLASSES) + 1
    bins = np.repeat(np.arange(n_texts) * n_classes, content.sizes)
    bins += np.frombuffer(
        content.values.tobytes().translate(_BYTE_CLASS_LOOKUP), np.uint8
    )
    class_counts = np.bincount(bins, minlength=n_texts * n_classes).reshape(
        n_texts, n_classes
    )

    words = hash_words(texts)
    text_ids = words.owners
    n_words = np.maximum(words.sizes, 1)

    def repetition_rate(lag: int) -> np.ndarray:
        is_repeat = (words.values[lag:] == words.values[:-lag]) & (
            text_ids[lag:] == text_ids[:-lag]
        )
        return np.bincount(text_ids[lag:][is_repeat], minlength=n_texts) / n_words

    return np.column_stack(
        [
            class_counts / np.maximum(content.sizes, 1)[:, None],
            np.log(n_words),
            np.log1p(content.sizes / n_words),
            unique_per_row(words).sizes / n_words,
            repetition_rate(1),
            repetition_rate(2),
        ]
    )


@dataclass(frozen=True)
class TextClassifier:
    """A text quality model in which each feature adds a piecewise linear term to the log-odds."""

    bends: np.ndarray
    weights: np.ndarray
    prior_log_odds: float

    def evidence(self, features: np.ndarray) -> np.ndarray:
        """Return the log-likelihood ratio: the posterior log-odds minus the prior log-odds."""
        return _piecewise_linear_basis(features, self.bends) @ self.weights


def fit_text_classifier(
    features: np.ndarray, labels: np.ndarray, l2_penalty: float
) -> TextClassifier:
    """Fit by Newton's method with L2 regularization. An empty training set gives zero weights."""
    prior = float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
    knots = np.quantile(
        features if len(labels) else np.zeros((1, FEATURE_COUNT)),
        _KNOT_QUANTILES,
        axis=0,
    )
    design = _piecewise_linear_basis(features, knots)
    weights = np.zeros(design.shape[1])
    ridge = l2_penalty * np.eye(design.shape[1])

    def loss(coefs: np.ndarray) -> float:
        log_odds = prior + design @ coefs
        return (
            np.logaddexp(0, log_odds).sum()
            - labels @ log_odds
            + coefs @ ridge @ coefs / 2
        )

    while True:
        probs = 0.5 + 0.5 * np.tanh((prior + design @ weights) / 2)
        gradient = design.T @ (probs - labels) + ridge @ weights
        step = np.linalg.solve(
            (design.T * (probs * (1 - probs))) @ design + ridge, gradient
        )
        if gradient @ step < 1e-6:
            return TextClassifier(knots, weights, prior)
        current_loss = loss(weights)
        while loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step


def _piecewise_linear_basis(features: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """Build the design matrix: an intercept plus a clipped ramp per feature and knot interval."""
    scaled = (features[:, None] - knots[:-1]) / np.maximum(np.diff(knots, axis=0), 0.01)
    ramps = scaled.clip(0, 1).reshape(len(features), knots[1:].size)
    return np.column_stack([np.ones(len(features)), ramps])
