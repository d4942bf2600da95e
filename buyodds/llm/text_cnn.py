"""A convolutional text classifier with hashed word embeddings, multi-width filters and max pooling (Kim, 2014).

A word vector is the sum of two hash table rows, one for the word and one for its stem, so the model generalises to
unseen forms of known words. Each slot stores its owner's hash to detect collisions: with max pooling, a neutral word
colliding with a predictive one would otherwise cause a false positive for every long text that contains it.

The first embedding channel is computed from counts rather than trained: it holds the word's log-odds evidence for
label 1. This guides pooling to the few predictive words among thousands from the first step. During training, each
text uses only out-of-fold evidence, so the filters learn how reliable it is on unseen texts.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from buyodds.llm.fitting import Adam, Sample, TrainingConfig, Weights
from buyodds.llm.ragged import lengths_to_offsets, owners, concat_ranges
from buyodds.llm.texts import Words, text_batch_slices
from buyodds.models.logistic import sigmoid

_STEM_LENGTH = 5
_NUM_FOLDS = 8
_WINDOWS_PER_BATCH = 1 << 13
_EMBEDDING_LEARNING_RATE = 0.5
_WEIGHT_DECAY = 0.1
_CONFIDENCE_Z_SCORE = 2.5


@dataclass(frozen=True)
class CnnConfig:
    """Network dimensions, which are independent of the data."""

    slots: int = 1 << 18
    channels: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8


@dataclass(frozen=True)
class TextCnn:
    """Model weights and the hash assigned to each slot. Unknown words map to an extra all-zero last embedding row.

    ``filters`` has shape (filter, position, channel); the ``taps`` mask zeroes the unused positions of narrow filters.
    """

    slot_owners: np.ndarray
    taps: np.ndarray
    weights: Weights

    @classmethod
    def train(
        cls, sample: Sample, training: TrainingConfig, shape: CnnConfig
    ) -> "TextCnn":
        """Train on mini-batches to minimise log-loss. If a class is missing, the model always predicts the prior."""
        rng = np.random.default_rng(training.seed)
        model = cls._untrained(shape, sample.prior, rng)
        if len(set(sample.labels)) < 2:
            model.weights["output"][:] = 0
            return model
        model._assign_slots(sample)
        embedding_ids, bounds = model.look_up(sample.texts)
        folds = np.arange(len(sample.labels)) % _NUM_FOLDS
        counts = np.zeros((_NUM_FOLDS, 2, shape.slots + 1), np.int32)
        for fold, label, (start, stop) in zip(
            folds, sample.labels, pairwise(bounds), strict=True
        ):
            counts[fold, label, embedding_ids[start:stop]] += 1
        counts = counts[:, :, :-1]
        out_of_fold_log_odds = [
            _log_odds_lower_bound(counts.sum(axis=0) - fold_counts)
            for fold_counts in counts
        ]

        embeddings = model.weights["embeddings"]
        row_weights = sample.weights() / training.batch_size
        dense_weights = {
            name: value
            for name, value in model.weights.items()
            if value is not embeddings
        }
        optimiser = Adam(dense_weights, training, _WEIGHT_DECAY)
        for fold in rng.choice(folds, training.steps):
            embeddings[:-1, 0] = out_of_fold_log_odds[fold]
            batch = rng.choice(np.flatnonzero(folds == fold), training.batch_size)
            windows = np.stack(
                [
                    model.strongest_windows(embedding_ids[bounds[i] : bounds[i + 1]])
                    for i in batch
                ]
            )
            gradients, grad_vectors = model.gradients(
                windows, sample.labels[batch], row_weights[batch]
            )
            optimiser.step(gradients)
            # Use plain SGD for embeddings, since Adam would update rare words as much as frequent ones.
            np.subtract.at(
                embeddings,
                windows,
                _EMBEDDING_LEARNING_RATE * grad_vectors[..., None, :],
            )
            embeddings[-1] = 0
        embeddings[:-1, 0] = _log_odds_lower_bound(counts.sum(axis=0))
        return model

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text, max-pooling over all of its word windows."""
        embedding_ids, bounds = self.look_up(texts)
        overlap = self.taps.shape[1] - 1
        text_idx = owners(bounds)[: len(embedding_ids) - overlap]
        max_responses = np.zeros((len(self.taps), len(texts)))
        for start in range(0, len(text_idx), _WINDOWS_PER_BATCH):
            batch_text_idx = text_idx[start : start + _WINDOWS_PER_BATCH]
            text_starts = np.flatnonzero(np.diff(batch_text_idx, prepend=-1))
            responses = self._responses(
                embedding_ids[start : start + len(batch_text_idx) + overlap], np.float64
            )
            batch_max = np.maximum.reduceat(responses, text_starts, axis=1)
            max_responses[:, batch_text_idx[text_starts]] = np.maximum(
                max_responses[:, batch_text_idx[text_starts]], batch_max
            )
        return self._output(max_responses.T)[1]

    def look_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return two embedding ids per word and the text offsets, zero-padding both ends by the max filter width."""
        unknown_id = len(self.slot_owners)
        padding = self.taps.shape[1]
        chunks, lengths = [], []
        for batch_slice in text_batch_slices(texts):
            hashes, counts = _word_and_stem_hashes(texts[batch_slice])
            slots = (hashes % np.uint64(unknown_id)).view(np.int64)
            lengths.append(counts + 2 * padding)
            chunks.append(np.full((lengths[-1].sum(), 2), unknown_id, np.int32))
            positions = concat_ranges(
                lengths_to_offsets(lengths[-1])[:-1] + padding, counts
            )
            chunks[-1][positions] = np.where(
                self.slot_owners.take(slots) == hashes, slots, unknown_id
            )
        return np.concatenate(chunks), lengths_to_offsets(np.concatenate(lengths))

    def strongest_windows(self, embedding_ids: np.ndarray) -> np.ndarray:
        """Return the embedding ids of the window that max pooling selects for each filter in a single text."""
        return embedding_ids[
            self._responses(embedding_ids).argmax(axis=1)[:, None]
            + np.arange(self.taps.shape[1])
        ]

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray, row_weights: np.ndarray
    ) -> tuple[Weights, np.ndarray]:
        """Compute weighted log-loss gradients with respect to the dense weights and the windows' word vectors."""
        filters = self.weights["filters"]
        vectors = self.weights["embeddings"][windows].sum(axis=-2)
        pooled, scores = self._output(np.einsum("bfpc,fpc->bf", vectors, filters))
        grad_logit = ((scores - labels) * row_weights).astype(filters.dtype)
        grad_response = np.outer(grad_logit, self.weights["output"]) * (pooled > 0)
        gradients = {
            "filters": np.einsum("bf,bfpc->fpc", grad_response, vectors) * self.taps,
            "filter_bias": grad_response.sum(axis=0),
            "output": grad_logit @ pooled,
            "output_bias": grad_logit.sum(keepdims=True),
        }
        return gradients, grad_response[:, :, None, None] * filters

    def _responses(
        self, embedding_ids: np.ndarray, dtype: type = np.float32
    ) -> np.ndarray:
        """Compute each filter's response to the window starting at each word."""
        embeddings = self.weights["embeddings"]
        filters = self.weights["filters"]
        vectors = np.add(
            embeddings.take(embedding_ids[:, 0], axis=0),
            embeddings.take(embedding_ids[:, 1], axis=0),
            dtype=dtype,
        )
        n_windows = len(embedding_ids) - filters.shape[1] + 1
        return sum(
            filters[:, offset] @ vectors[offset : offset + n_windows].T
            for offset in range(filters.shape[1])
        )

    def _output(self, max_responses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pooled = np.maximum(max_responses + self.weights["filter_bias"], 0)
        return pooled, sigmoid(
            (pooled @ self.weights["output"] + self.weights["output_bias"]).astype(
                float
            )
        )

    def _assign_slots(self, sample: Sample) -> None:
        """Assign each slot to the colliding word or stem with the highest log-odds, breaking ties by frequency."""
        hashes_by_label = ([], [])
        for batch_slice in text_batch_slices(sample.texts):
            hashes, lengths = _word_and_stem_hashes(sample.texts[batch_slice])
            for label, (start, stop) in zip(
                sample.labels[batch_slice],
                pairwise(lengths_to_offsets(lengths)),
                strict=True,
            ):
                hashes_by_label[label].append(np.unique(hashes[start:stop]))
        vocab_by_label = [
            np.unique(np.concatenate(label_hashes), return_counts=True)
            for label_hashes in hashes_by_label
        ]
        hashes = np.union1d(*(label_hashes for label_hashes, _ in vocab_by_label))
        counts = np.zeros((2, len(hashes)), np.int32)
        for label_counts, (label_hashes, doc_freqs) in zip(
            counts, vocab_by_label, strict=True
        ):
            label_counts[np.searchsorted(hashes, label_hashes)] = doc_freqs
        ranked_hashes = hashes[
            np.lexsort((counts.sum(axis=0), _log_odds_lower_bound(counts)))[::-1]
        ]
        slots, first_idx = np.unique(
            ranked_hashes % np.uint64(len(self.slot_owners)), return_index=True
        )
        self.slot_owners[slots] = ranked_hashes[first_idx]

    @classmethod
    def _untrained(
        cls, shape: CnnConfig, prior: float, rng: np.random.Generator
    ) -> "TextCnn":
        widths = np.repeat(shape.widths, shape.filters_per_width)
        taps = (np.arange(widths.max()) < widths[:, None])[:, :, None]
        filters = rng.normal(0, 0.3, (*taps.shape[:2], shape.channels))
        filters[:, :, 0] = np.abs(filters[:, :, 0])
        weights = {
            "embeddings": np.pad(
                rng.normal(0, 0.01, (shape.slots, shape.channels)), ((0, 1), (0, 0))
            ),
            "filters": filters * taps,
            "filter_bias": np.zeros(len(widths)),
            "output": rng.normal(0.1, 0.1, len(widths)),
            "output_bias": np.log([prior / (1 - prior)]),
        }
        return cls(
            np.zeros(shape.slots, np.uint64),
            taps,
            {name: x.astype(np.float32) for name, x in weights.items()},
        )


def _word_and_stem_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hash and stem hash of every word, and the word count of each text."""
    words = Words.normalised(texts)
    return np.column_stack([words.hashes(), ~words.hashes(_STEM_LENGTH)]), np.diff(
        words.bounds
    )


def _log_odds_lower_bound(counts: np.ndarray) -> np.ndarray:
    """Return a lower bound on each word's log-odds lift for label 1; ``counts[label, word]`` is document frequency.

    Uses the lower bound of the Wilson interval for the word's positive rate, so rare words contribute little evidence.
    """
    positive = counts[1].astype(float)
    total = np.maximum(counts.sum(axis=0), 1)
    z = _CONFIDENCE_Z_SCORE
    wilson_lower = (
        positive + z**2 / 2 - z * np.sqrt(positive * counts[0] / total + z**2 / 4)
    ) / (total + z**2)
    baseline_odds = (counts[1].sum() + 1) / (counts[0].sum() + 1)
    return np.log(
        np.maximum(wilson_lower / (1 - wilson_lower) / baseline_odds, 1)
    ).astype(np.float32)
