"""Error-correcting output codes: multiclass classification with a few binary classifiers (Dietterich and Bakiri, 1995).

Each class has a codeword of +1/-1 signs, and each classifier predicts one bit of it. Decoding is loss-weighted
(Escalera, Pujol and Radeva, 2010): the distance to a class is the weighted mean of the per-bit losses against its
codeword, with each bit weighted by its accuracy on that class.
"""

import math
from dataclasses import dataclass, replace

import numpy as np

_MAX_EXHAUSTIVE_CLASSES = 6
_NUM_RANDOM_CODE_TRIALS = 200
_SHARPNESS_GRID = 2.0 ** np.arange(-1, 3.1, 0.25)


def build_code_matrix(n_classes: int, seed: int = 0) -> np.ndarray:
    """Build ``signs[class, bit]``: an exhaustive code for few classes, otherwise the best of several random codes."""
    if n_classes <= _MAX_EXHAUSTIVE_CLASSES:
        splits = np.arange(1, 2 ** max(n_classes - 1, 1))
        return 2.0 * (splits >> np.arange(n_classes)[:, None] & 1) - 1
    balanced_signs = np.repeat(
        np.resize([1.0, -1.0], (n_classes, 1)),
        math.ceil(10 * math.log2(n_classes)),
        axis=1,
    )
    rng = np.random.default_rng(seed)
    return max(
        (rng.permuted(balanced_signs, axis=0) for _ in range(_NUM_RANDOM_CODE_TRIALS)),
        key=least_distance,
    )


def least_distance(signs: np.ndarray) -> int:
    """Return the minimum Hamming distance between codewords. Fewer than half that many bit errors can be corrected."""
    distances = (signs.shape[1] - signs @ signs.T) / 2
    return int(distances[np.triu_indices(len(signs), 1)].min(initial=signs.shape[1]))


@dataclass(frozen=True)
class Decoder:
    """A loss-weighted decoder: codewords, loss ``weights[class, bit]`` and inverse temperature (``sharpness``)."""

    signs: np.ndarray
    weights: np.ndarray
    sharpness: float = 2.0

    @classmethod
    def fit(
        cls, signs: np.ndarray, margins: np.ndarray, labels: np.ndarray
    ) -> "Decoder":
        """Fit the bit weights and calibrate the probabilities on held-out ``margins[row, bit]``."""
        correct_counts = np.zeros(signs.shape)
        np.add.at(correct_counts, labels, margins * signs[labels] > 0)
        # Add-one smoothing gives uniform weights to a class with no held-out rows.
        decoder = cls(
            signs,
            (correct_counts + 1) / (correct_counts + 1).sum(axis=1, keepdims=True),
        )

        def log_likelihood(candidate: Decoder) -> float:
            return np.log(
                candidate.probabilities(margins)[np.arange(len(labels)), labels] + 1e-12
            ).sum()

        return max(
            [
                decoder,
                *(
                    replace(decoder, sharpness=sharpness)
                    for sharpness in _SHARPNESS_GRID.tolist()
                ),
            ],
            key=log_likelihood,
        )

    def distances(self, margins: np.ndarray) -> np.ndarray:
        """Return ``distances[row, class]``, the weighted logistic loss of the margins against each codeword."""
        positive_loss = np.logaddexp(0, -margins)
        negative_loss = np.logaddexp(0, margins)
        return (
            positive_loss @ (self.weights * (self.signs > 0)).T
            + negative_loss @ (self.weights * (self.signs < 0)).T
        )

    def probabilities(self, margins: np.ndarray) -> np.ndarray:
        """Return ``probabilities[row, class]``, a softmax over scaled negative distances to the codewords."""
        distances = self.distances(margins)
        odds = np.exp(
            -self.sharpness * (distances - distances.min(axis=1, keepdims=True))
        )
        return odds / odds.sum(axis=1, keepdims=True)
