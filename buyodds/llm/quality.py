"""A document quality classifier that learns passage importance from document-level labels.

Each document is a bag of passages. Passages are encoded independently, pooled with gated attention, and the pooled
vector is scored (Ilse et al., "Attention-based deep multiple instance learning", ICML 2018).
A few low-quality passages can therefore determine the score without any passage-level labels.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyodds.llm.fitting import (
    Adam,
    Sample,
    TrainingConfig,
    Weights,
    clean_binary_labels,
    fit_on_sample,
    sample_training_rows,
    score_text,
)
from buyodds.llm.frames import BroadcastObject, column, clean_text_column
from buyodds.llm.passages import NUM_FEATURES, Passages
from buyodds.llm.ragged import lengths_to_offsets, owners, concat_ranges, to_lists
from buyodds.llm.texts import text_batch_slices
from buyodds.models.logistic import sigmoid

QUALITY_TRAINING_CONFIG = TrainingConfig(max_rows=6_000, max_bytes=16 << 20)
MIN_QUALITY = 0.3
_ENCODING_UNITS = 32
_ATTENTION_UNITS = 16
_WEIGHT_DECAY = 0.1


@dataclass(frozen=True)
class QualityModel:
    """Quality classifier holding the weights of the passage encoder, gated attention and output layers."""

    weights: Weights

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        training: TrainingConfig = QUALITY_TRAINING_CONFIG,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> "QualityModel":
        """Fit on a sample of documents capped by ``training``; ``labels`` uses 1 for good and 0 for bad.

        Null ids and non-binary or conflicting labels are ignored, and rows are deduplicated. Unless both classes
        remain, every score is the smoothed positive rate, or 0.5 if there are no labels.
        """
        valid_labels = clean_binary_labels(labels, id_col, label_col)
        sample = sample_training_rows(docs, valid_labels, training, id_col, text_col)
        return cls(
            **fit_on_sample(partial(cls.train, training=training), sample, valid_labels)
        )

    @classmethod
    def train(cls, sample: Sample, training: TrainingConfig) -> "QualityModel":
        """Train on mini-batches to minimise the document-level log-loss."""
        rng = np.random.default_rng(training.seed)
        model = cls(_init_weights(rng, sample.prior))
        if len(set(sample.labels)) < 2:
            return model
        chunks = [
            Passages.of(sample.texts[batch_slice])
            for batch_slice in text_batch_slices(sample.texts)
        ]
        features = np.concatenate([chunk.features for chunk in chunks])
        counts = np.concatenate([np.diff(chunk.bounds) for chunk in chunks])
        offsets = lengths_to_offsets(counts)
        row_weights = sample.weights() / training.batch_size
        optimiser = Adam(model.weights, training, _WEIGHT_DECAY)
        for batch in rng.integers(
            len(counts), size=(training.steps, training.batch_size)
        ):
            bags = features[
                concat_ranges(offsets[batch], counts[batch])
            ], lengths_to_offsets(counts[batch])
            optimiser.step(
                model.gradients(*bags, sample.labels[batch], row_weights[batch])
            )
        return model

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add or replace a ``score`` column in [0, 1]. Null or empty text is treated as a single empty passage.

        Duplicate rows get the same score, long texts are not truncated, and empty input produces empty output.
        """
        return docs.withColumn("score", score_text(self, docs, text_col))

    def keep_good(
        self, docs: DataFrame, threshold: float = MIN_QUALITY, text_col: str = "text"
    ) -> DataFrame:
        """Filter to rows that score at least ``threshold``, preserving all columns."""
        return docs.filter(score_text(self, docs, text_col) >= threshold)

    def explain(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return ``(id_col, span_start, span_end, attention)`` for each passage; attention sums to 1 per text."""
        broadcast_model = BroadcastObject(docs.sparkSession, self)

        @F.arrow_udf(
            "array<struct<span_start: long, span_end: long, attention: double>>"
        )
        def attention_udf(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    broadcast_model.value.weigh_passages(texts[batch_slice])
                    for batch_slice in text_batch_slices(texts)
                ]
            )

        return docs.select(
            column(docs, id_col),
            F.inline(attention_udf(clean_text_column(docs, text_col))),
        )

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is high quality."""
        passages = Passages.of(texts)
        return _ForwardPass(
            self.weights, passages.features.astype(float), passages.bounds
        ).scores

    def weigh_passages(self, texts: pa.Array) -> pa.ListArray:
        """Return the passage spans and attention weights for each text."""
        passages = Passages.of(texts)
        attention = _ForwardPass(
            self.weights, passages.features, passages.bounds
        ).attention.astype(float)
        fields = pa.StructArray.from_arrays(
            [*passages.spans, attention], ["span_start", "span_end", "attention"]
        )
        return to_lists(fields, passages.bounds)

    def gradients(
        self,
        features: np.ndarray,
        bounds: np.ndarray,
        labels: np.ndarray,
        row_weights: np.ndarray,
    ) -> Weights:
        """Compute the gradients of the weighted log-loss for a batch of passage bags."""
        weights = self.weights
        forward = _ForwardPass(self.weights, features, bounds)
        grad_logit = ((forward.scores - labels) * row_weights).astype(features.dtype)
        grad_passage = grad_logit[forward.bags] * forward.attention
        grad_energy = grad_passage * (
            (forward.encoded - forward.pooled[forward.bags]) @ weights["output"]
        )
        grad_gated = np.outer(grad_energy, weights["energy"])
        grad_key = grad_gated * forward.gates * (1 - forward.keys**2)
        grad_gate = grad_gated * forward.keys * forward.gates * (1 - forward.gates)
        grad_encoded = (
            np.outer(grad_passage, weights["output"])
            + grad_key @ weights["key"].T
            + grad_gate @ weights["gate"].T
        )
        grad_encoder = grad_encoded * (1 - forward.encoded**2)
        return {
            "encoder": features.T @ grad_encoder,
            "encoder_bias": grad_encoder.sum(axis=0),
            "key": forward.encoded.T @ grad_key,
            "gate": forward.encoded.T @ grad_gate,
            "energy": grad_energy @ (forward.keys * forward.gates),
            "output": grad_logit @ forward.pooled,
            "output_bias": grad_logit.sum(keepdims=True),
        }


class _ForwardPass:
    """Activations of every layer for a batch of bags. All bags must be non-empty."""

    def __init__(self, weights: Weights, features: np.ndarray, bounds: np.ndarray):
        self.bags = owners(bounds)
        self.encoded = np.tanh(features @ weights["encoder"] + weights["encoder_bias"])
        self.keys = np.tanh(self.encoded @ weights["key"])
        self.gates = sigmoid(self.encoded @ weights["gate"])
        energy = (self.keys * self.gates) @ weights["energy"]
        exp_energy = np.exp(
            energy - np.maximum.reduceat(energy, bounds[:-1])[self.bags]
        )
        self.attention = (
            exp_energy / np.add.reduceat(exp_energy, bounds[:-1])[self.bags]
        )
        self.pooled = np.add.reduceat(
            self.attention[:, None] * self.encoded, bounds[:-1]
        )
        self.scores = sigmoid(
            (self.pooled @ weights["output"] + weights["output_bias"]).astype(float)
        )


def _init_weights(rng: np.random.Generator, prior: float) -> Weights:
    weights = {
        "encoder": rng.normal(0, 0.1, (NUM_FEATURES, _ENCODING_UNITS)),
        "encoder_bias": np.zeros(_ENCODING_UNITS),
        "key": rng.normal(0, 0.2, (_ENCODING_UNITS, _ATTENTION_UNITS)),
        "gate": rng.normal(0, 0.2, (_ENCODING_UNITS, _ATTENTION_UNITS)),
        "energy": np.zeros(_ATTENTION_UNITS),
        "output": np.zeros(_ENCODING_UNITS),
        "output_bias": np.log([prior / (1 - prior)]),
    }
    return {name: value.astype(np.float32) for name, value in weights.items()}
