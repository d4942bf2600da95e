"""Architectures, serialisation and inference for networks over token sequences, tabular features or both."""

from collections import defaultdict
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from buyodds.functions.event_codes import LEVELS, TOKENS_PER_LEVEL
from buyodds.functions.literals import text
from buyodds.models.logistic import sigmoid
from buyodds.models.neural.layers import GradientTape, Weights
from buyodds.operators.vectors import SparseBatch
from buyodds.runtime import create_small_dataframe

RECURRENT_UNITS = 12
SEQUENCE_LAYERS = (256, 16)
SEQUENCE_DROPOUT = 0.3
NUM_CLASSES = 2
INPUT_SCALING_TENSORS = ("input_centre", "input_spread")

_PER_LEVEL_TENSORS = ("emb", "w", "u", "b")
# Well above the row count of any network, even if every possible token is a feature.
MAX_STORED_ROWS = 100_000

TabularFeatures = np.ndarray | SparseBatch


@dataclass(frozen=True)
class Architecture:
    """Configuration of a network's branches.

    If ``embedding`` (the embedding dimension) is set, GRUs and ``SEQUENCE_LAYERS`` reduce the three sequences to
    a two-class score. If ``head_layers`` is set, those hidden layers take the tabular features, along with the
    sequence score if there is one. If ``scaled_inputs`` is set, the tabular features are standardised first.
    """

    embedding: int = 0
    head_layers: tuple[int, ...] = ()
    head_dropout: float = 0.0
    batch_norm: bool = False
    scaled_inputs: bool = True

    def shapes(self, tabular_width: int = 0) -> dict[str, tuple[int, ...]]:
        """Return the shape of each tensor. Per-level tensors have the level as their first axis."""
        shapes, layer_dims = {}, []
        if self.embedding:
            n_levels = len(LEVELS)
            gate_dim = 3 * RECURRENT_UNITS
            shapes["emb"] = n_levels, TOKENS_PER_LEVEL, self.embedding
            shapes["w"] = n_levels, self.embedding, gate_dim
            shapes["u"] = n_levels, RECURRENT_UNITS, gate_dim
            shapes["b"] = n_levels, 1, gate_dim
            layer_dims += pairwise(
                (n_levels * RECURRENT_UNITS, *SEQUENCE_LAYERS, NUM_CLASSES)
            )
        if self.batch_norm:
            shapes |= dict.fromkeys(
                ("norm_scale", "norm_shift", "norm_mean", "norm_variance"),
                (1, NUM_CLASSES),
            )
        if self.head_layers:
            shapes |= dict.fromkeys(
                INPUT_SCALING_TENSORS if self.scaled_inputs else (), (1, tabular_width)
            )
            layer_dims += pairwise(
                (
                    tabular_width + (NUM_CLASSES if self.embedding else 0),
                    *self.head_layers,
                    NUM_CLASSES,
                )
            )
        for layer_num, (in_dim, out_dim) in enumerate(layer_dims, 1):
            shapes |= {
                f"dense{layer_num}": (in_dim, out_dim),
                f"bias{layer_num}": (1, out_dim),
            }
        return shapes

    def logits(
        self,
        tape: GradientTape,
        tokens: np.ndarray | None,
        tabular: TabularFeatures | None,
    ) -> np.ndarray:
        """Run the forward pass and return the two class logits."""

        def apply_mlp(
            x: np.ndarray, first_layer: int, n_hidden: int, dropout: float
        ) -> np.ndarray:
            for layer_num in range(first_layer, first_layer + n_hidden):
                x = tape.dropout(
                    tape.relu(tape.dense(x, layer_num)),
                    dropout if layer_num == first_layer else 0,
                )
            return tape.dense(x, first_layer + n_hidden)

        def preprocess(
            values: np.ndarray, feature_indices: np.ndarray | slice = slice(None)
        ) -> np.ndarray:
            if self.scaled_inputs:
                mean, scale = (
                    tape.weights[name][0, feature_indices]
                    for name in INPUT_SCALING_TENSORS
                )
                # arcsinh is nearly linear for typical values and compresses heavy tails.
                values = np.arcsinh((values - mean) / scale)
            return values.astype(tape.weights["dense1"].dtype)

        if self.embedding:
            sequence_logits = apply_mlp(
                tape.recurrent(tokens), 1, len(SEQUENCE_LAYERS), SEQUENCE_DROPOUT
            )
            if not self.head_layers:
                return sequence_logits
        x, first_layer = (
            tabular.dense(preprocess)
            if isinstance(tabular, SparseBatch)
            else preprocess(tabular)
        ), 1
        if self.embedding:
            score = tape.sigmoid(sequence_logits)
            x, first_layer = (
                tape.beside(tape.batch_norm(score) if self.batch_norm else score, x),
                len(SEQUENCE_LAYERS) + 2,
            )
        return apply_mlp(x, first_layer, len(self.head_layers), self.head_dropout)


# Layer widths of the four standard networks.
PERCEPTRON = Architecture(head_layers=(128, 16))
SEQUENCE = Architecture(embedding=50)
HYBRID = Architecture(embedding=40, head_layers=(256, 16), batch_norm=True)
DEEP_HYBRID = Architecture(embedding=40, head_layers=(256, 64, 16), head_dropout=0.3)


def _stored_tensor_names(tensor_name: str) -> list[str]:
    return (
        [f"{tensor_name}{level}" for level in LEVELS]
        if tensor_name in _PER_LEVEL_TENSORS
        else [tensor_name]
    )


def _validate_matrix(
    name: str, rows: list[tuple[int, list]], height: int, width: int
) -> np.ndarray:
    if not rows:
        raise ValueError(f"Stored tensor {name} is absent")
    has_expected_rows = len(rows) == height and {row_no for row_no, _ in rows} == set(
        range(height)
    )
    if not has_expected_rows or any(len(values or ()) != width for _, values in rows):
        raise ValueError(
            f"Stored tensor {name} is misshapen: expected {height} rows of {width} values"
        )
    matrix = np.array([values for _, values in sorted(rows)], np.float64)
    if not np.isfinite(matrix).all():
        raise ValueError(f"Stored tensor {name} is not finite")
    return matrix


@dataclass(frozen=True)
class Network:
    """An architecture with its weights."""

    architecture: Architecture
    weights: Weights

    @classmethod
    def from_table(
        cls,
        df: DataFrame,
        architecture: Architecture = SEQUENCE,
        tabular_width: int = 0,
    ) -> "Network":
        """Load weights from a ``(tensor_name, row_no, weights)`` table.

        Raises ``ValueError`` if a tensor is missing, has the wrong shape or is not finite.
        """
        names_sql = ", ".join(
            text(name)
            for tensor_name in architecture.shapes()
            for name in _stored_tensor_names(tensor_name)
        )
        rows = (
            df.filter(f"tensor_name IN ({names_sql})")
            .limit(MAX_STORED_ROWS + 1)
            .toArrow()
            .to_pylist()
        )
        if len(rows) > MAX_STORED_ROWS:
            raise ValueError(
                f"Stored tensors are misshapen: they have over {MAX_STORED_ROWS} rows"
            )
        return cls.from_rows(rows, architecture, tabular_width)

    @classmethod
    def from_rows(
        cls,
        rows: list[dict],
        architecture: Architecture = SEQUENCE,
        tabular_width: int = 0,
    ) -> "Network":
        """Load weights from rows that have already been collected; see ``from_table``."""
        rows_by_tensor = defaultdict(list)
        for row in rows:
            rows_by_tensor[row["tensor_name"]].append((row["row_no"], row["weights"]))
        weights = {}
        for tensor_name, shape in architecture.shapes(tabular_width).items():
            matrices = [
                _validate_matrix(name, rows_by_tensor[name], *shape[-2:])
                for name in _stored_tensor_names(tensor_name)
            ]
            weights[tensor_name] = np.reshape(matrices, shape)
        return cls(architecture, weights)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the weights in the schema that ``from_table`` reads, with one row per matrix row."""
        rows = [
            (name, row_no, values)
            for tensor_name, tensor in self.weights.items()
            for name, matrix in zip(
                _stored_tensor_names(tensor_name),
                tensor.reshape(-1, *tensor.shape[-2:]),
                strict=True,
            )
            for row_no, values in enumerate(matrix)
        ]
        return create_small_dataframe(
            spark, rows, "tensor_name string, row_no int, weights array<double>"
        )

    def class_scores(
        self, tokens: np.ndarray | None, tabular: TabularFeatures | None
    ) -> np.ndarray:
        """Return ``[negative, positive]`` scores per user from ``tokens[user, level, time]`` and tabular features."""
        return sigmoid(
            self.architecture.logits(GradientTape(self.weights), tokens, tabular)
        )
