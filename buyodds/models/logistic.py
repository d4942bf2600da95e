"""Helpers for log-odds and probabilities."""

import math

import numpy as np


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def prior_log_odds(positives: float, negatives: float) -> float:
    """Return a model's initial log-odds. A pseudocount of 0.5 per class keeps it finite when a class is absent."""
    return math.log((positives + 0.5) / (negatives + 0.5))
