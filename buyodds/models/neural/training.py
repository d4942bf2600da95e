"""Data-parallel network training with local updates and periodic model averaging.

The training rows are partitioned into shards. In each wave (synchronisation round), every shard takes mini-batch
steps from the same weights, Spark averages the weight deltas, and the next wave starts from the averaged model.
Only weights are transferred between waves; rows stay in their partitions.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buyodds.functions.literals import quoted
from buyodds.models.batches import score_with_models
from buyodds.models.logistic import prior_log_odds, sigmoid
from buyodds.models.neural.layers import GradientTape, Weights
from buyodds.models.neural.network import (
    NUM_CLASSES,
    DEEP_HYBRID,
    HYBRID,
    INPUT_SCALING_TENSORS,
    PERCEPTRON,
    SEQUENCE,
    Architecture,
    Network,
)
from buyodds.models.neural.scoring import (
    input_columns,
    build_network_inputs,
    score_with_network,
)
from buyodds.models.shards import MAX_CONCURRENT_FITS, dealt, get_num_shards
from buyodds.operators import thresholds
from buyodds.operators.partitions import reduce_partitions
from buyodds.operators.vectors import FeatureSpace, explode_vector_entries
from buyodds.runtime import run_concurrently, create_small_dataframe, spread


@dataclass(frozen=True)
class TrainingSchedule:
    """Training duration, learning rate and parallelism settings.

    The learning rate changes geometrically from ``rate`` to ``final_rate``, if set. ``shards`` local models are
    trained and averaged; see ``get_num_shards``. Each takes at most about ``steps_per_wave`` steps before averaging,
    which limits drift between them regardless of table size. ``solver`` is Adam or Nadam (Adam with Nesterov momentum).
    """

    epochs: int = 5
    batch_size: int = 128
    rate: float = 0.005
    final_rate: float | None = None
    steps_per_wave: int = 256
    shards: int = 0
    solver: Literal["adam", "nadam"] = "adam"

    def __post_init__(self):
        if self.solver not in ("adam", "nadam"):
            raise ValueError(
                f"Unknown solver {self.solver!r}; choose 'adam' or 'nadam'"
            )
        for name in ("epochs", "batch_size", "rate", "steps_per_wave"):
            if getattr(self, name) <= 0:
                raise ValueError(f"{name} must be positive")

    def deal(self, n_rows: int) -> tuple[int, int]:
        """Return the number of shards and the number of waves per epoch for ``n_rows`` rows."""
        n_shards = get_num_shards(n_rows, self.shards)
        return n_shards, math.ceil(
            max(n_rows, 1) / (n_shards * self.steps_per_wave * self.batch_size)
        )


class NetworkTrainingConfig(NamedTuple):
    """The settings that fully determine the training result for a given dataset."""

    architecture: Architecture
    schedule: TrainingSchedule
    seed: int


# Epochs, batch sizes and learning rates of the four standard networks.
DEFAULT_SCHEDULES = {
    PERCEPTRON: TrainingSchedule(epochs=8, batch_size=64, rate=0.001),
    SEQUENCE: TrainingSchedule(epochs=5),
    HYBRID: TrainingSchedule(epochs=2),
    DEEP_HYBRID: TrainingSchedule(epochs=5, final_rate=0.001),
}


@dataclass(frozen=True)
class TrainedNetwork:
    """Snapshots of a network after each training epoch."""

    epochs: Sequence[Network]
    space: FeatureSpace | None

    @property
    def final(self) -> Network:
        """The network after the last epoch."""
        return self.epochs[-1]

    def score(self) -> Column:
        """Return the positive-class probability, rounded to float32 as in training so that equal inputs tie exactly."""
        return score_with_network(self.final, self.space).cast("float").cast("double")

    def with_score(self, rows: DataFrame, name: str) -> DataFrame:
        """Add ``score`` as the column ``name``."""
        return rows.withColumn(name, self.score())

    def history(self, rows: DataFrame, label: str) -> DataFrame:
        """Return per-epoch row count, log loss and accuracy for the training and ``held_out`` splits, in one scan."""
        scores = [score_with_network(network, self.space) for network in self.epochs]
        scored_df = score_with_models(spread(rows), scores).withColumnRenamed(
            label, "label"
        )
        split_filters = {"fit": "NOT held_out", "held_out": "held_out"}
        metrics_df = (
            thresholds.compute_error_metrics(scored_df, ["model_no", "held_out"])
            .groupBy(F.expr("model_no + 1 AS epoch"))
            .agg(
                *(
                    F.expr(f"max(n) FILTER (WHERE {condition}) AS n_{split}")
                    for split, condition in split_filters.items()
                ),
                *(
                    F.expr(
                        f"max({metric}) FILTER (WHERE {condition}) AS {split}_{metric}"
                    )
                    for metric in ("logloss", "accuracy")
                    for split, condition in split_filters.items()
                ),
            )
        )
        epochs_df = create_small_dataframe(
            rows.sparkSession,
            [(epoch + 1,) for epoch in range(len(self.epochs))],
            "epoch int",
        )
        return epochs_df.join(metrics_df, "epoch", "left").fillna(
            0, ["n_fit", "n_held_out"]
        )


def init_network_weights(
    architecture: Architecture, tabular_width: int, log_odds: float, seed: int
) -> Weights:
    """Initialise small random weights, with the output biases set to predict the base rate."""
    rng = np.random.default_rng(abs(seed))
    weights = {}
    for name, shape in architecture.shapes(tabular_width).items():
        if name in ("emb", "w", "u") or name.startswith("dense"):
            limit = 0.05 if name == "emb" else math.sqrt(6 / (shape[-2] + shape[-1]))
            weights[name] = rng.uniform(-limit, limit, shape)
        else:
            weights[name] = np.full(
                shape, float(name in ("norm_scale", "norm_variance", "input_spread"))
            )
    output_bias = next(reversed(weights))
    return weights | {output_bias: np.array([[-log_odds, log_odds]])}


def _compute_input_scaling(
    rows: DataFrame, n_rows: int, space: FeatureSpace
) -> Weights:
    """Compute each feature's mean and standard deviation.

    Integer-valued features are never scaled up, so that a rare count cannot dominate the other features.
    """
    stats_df = (
        explode_vector_entries(rows)
        .groupBy("idx")
        .agg(
            F.expr("count(*)"),
            F.expr("avg(val)"),
            F.expr("if(min(val) < max(val), var_pop(val), 0D)"),
            F.expr("bool_and(val = rint(val))"),
        )
    )
    means = np.full((1, space.width), float(space.gap))
    scales = np.ones((1, space.width))
    for feature_idx, count, mean, variance, is_integer in stats_df.collect():
        # Rows with no entry for a feature implicitly hold the fill value ``space.gap``.
        density, offset = count / n_rows, mean - space.gap
        std = math.sqrt(density * variance + density * (1 - density) * offset * offset)
        if math.isfinite(std):
            means[0, feature_idx] += density * offset
            scales[0, feature_idx] = max(std, float(is_integer)) or 1.0
    return {"input_centre": means, "input_spread": scales}


class _Adam:
    """In-place Adam optimiser. Embedding updates are sparse: only the rows used in the batch change."""

    MEAN_DECAY, SQUARE_DECAY, EPSILON = 0.9, 0.999, 1e-7

    def __init__(self, tensors: Weights, rate: float, nesterov: bool):
        self.tensors = tensors
        self.rate = rate
        self.looks_ahead = nesterov
        self.moments = {
            name: (np.zeros_like(tensor), np.zeros_like(tensor))
            for name, tensor in tensors.items()
        }
        self.steps = 0

    def step(self, gradients: dict[str, tuple]) -> None:
        self.steps += 1
        for name, (indices, gradient) in gradients.items():
            first_moments, second_moments = self.moments[name]
            m = first_moments[indices]
            v = second_moments[indices]
            # Reuse one buffer for all intermediate results, since allocation costs more than the arithmetic.
            buffer = gradient - m
            m += np.multiply(buffer, 1 - self.MEAN_DECAY, out=buffer)
            np.subtract(np.square(gradient, out=buffer), v, out=buffer)
            v += np.multiply(buffer, 1 - self.SQUARE_DECAY, out=buffer)
            first_moments[indices], second_moments[indices] = m, v
            update = self._momentum(m, gradient, buffer)
            np.sqrt(
                np.divide(v, 1 - self.SQUARE_DECAY**self.steps, out=buffer), out=buffer
            )
            update /= np.add(buffer, self.EPSILON, out=buffer)
            self.tensors[name][indices] -= update

    def _momentum(
        self, first_moment: np.ndarray, gradient: np.ndarray, buffer: np.ndarray
    ) -> np.ndarray:
        """Return the learning rate times the bias-corrected first moment, or its Nesterov look-ahead (Dozat, 2016)."""
        decay = self.MEAN_DECAY
        step_size, next_step_size = (
            self.rate / (1 - decay**steps) for steps in (self.steps, self.steps + 1)
        )
        momentum = (
            next_step_size * decay if self.looks_ahead else step_size
        ) * first_moment
        if self.looks_ahead:
            momentum += np.multiply(gradient, step_size * (1 - decay), out=buffer)
        return momentum


def _train_shard(
    start: Network,
    space: FeatureSpace | None,
    schedule: TrainingSchedule,
    rate: float,
    entropy: Sequence[int],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Weights]]:
    """Train for one pass over a shard's wave. Yield the row count and the weight deltas multiplied by that count."""
    if not (batches := list(batches)):
        return
    rows = pa.concat_batches(batches)
    rng = np.random.default_rng([*entropy, TaskContext.get().partitionId()])
    initial_weights = {
        name: tensor.astype(np.float32)
        for name, tensor in start.weights.items()
        if name not in INPUT_SCALING_TENSORS
    }
    optimiser = _Adam(
        {name: tensor.copy() for name, tensor in initial_weights.items()},
        rate,
        schedule.solver == "nadam",
    )
    weights = start.weights | optimiser.tensors
    rows = rows.take(order := rng.permutation(len(rows)))
    targets = np.eye(NUM_CLASSES, dtype=np.float32)[rows["label"].to_numpy()]
    batch_sizes = map(
        len, np.array_split(order, math.ceil(len(rows) / schedule.batch_size))
    )
    for begin, end in pairwise(np.cumsum([0, *batch_sizes]).tolist()):
        tape = GradientTape(weights, rng)
        logits = start.architecture.logits(
            tape, *build_network_inputs(start.architecture, space, rows[begin:end])
        )
        optimiser.step(
            tape.gradients((sigmoid(logits) - targets[begin:end]) / logits.size)
        )
    yield len(rows), {
        name: len(rows) * (weights[name] - tensor)
        for name, tensor in initial_weights.items()
    }


def _sum_weight_deltas(
    left: tuple[int, Weights], right: tuple[int, Weights]
) -> tuple[int, Weights]:
    return left[0] + right[0], {
        name: delta + right[1][name] for name, delta in left[1].items()
    }


def fit_network(
    rows: DataFrame,
    key: str,
    label: str,
    architecture: Architecture,
    seed: int,
    space: FeatureSpace | None = None,
    schedule: TrainingSchedule | None = None,
) -> TrainedNetwork:
    """Train with cross-entropy loss on the 0/1 ``label``. Every epoch uses all rows, so pass only training data."""
    config = NetworkTrainingConfig(
        architecture,
        schedule or DEFAULT_SCHEDULES.get(architecture, TrainingSchedule()),
        seed,
    )
    return fit_networks(rows, key, label, [config], space)[0]


def fit_networks(
    rows: DataFrame,
    key: str,
    label: str,
    configs: Sequence[NetworkTrainingConfig],
    space: FeatureSpace | None = None,
    subset_cols: Sequence[str] = (),
) -> list[TrainedNetwork]:
    """Train several configs concurrently, with the same results as separate ``fit_network`` calls.

    ``subset_cols`` may name one boolean column per config, which selects its training rows. Statistics are computed
    once per subset, and configs with the same partitioning share one cached copy of the data.
    """
    spark = rows.sparkSession
    architectures = [config.architecture for config in configs]
    runs = list(
        zip(
            configs, [*map(quoted, subset_cols)] or ["true"] * len(configs), strict=True
        )
    )
    input_cols = dict.fromkeys(
        [
            *(
                name
                for architecture in architectures
                for name in input_columns(architecture)
            ),
            *map(quoted, subset_cols),
        ]
    )
    row_counts, log_odds, scalings = {}, {}, {}

    def compute_stats(subset: str) -> None:
        subset_df = rows.filter(subset)
        is_tabular = any(architecture.head_layers for architecture in architectures)
        [(n_rows, positives)] = subset_df.selectExpr(
            "count(*)", f"count_if({quoted(label)} = 1)"
        ).collect()
        row_counts[subset], log_odds[subset] = n_rows, prior_log_odds(
            positives, n_rows - positives
        )
        scalings[subset] = (
            _compute_input_scaling(subset_df, n_rows, space) if is_tabular else {}
        )

    def train(
        train_df: DataFrame, config: NetworkTrainingConfig, subset: str
    ) -> TrainedNetwork:
        is_tabular = bool(config.architecture.head_layers)
        weights = init_network_weights(
            config.architecture,
            space.width if is_tabular else 0,
            log_odds[subset],
            config.seed,
        )
        weights |= scalings[subset] if is_tabular else {}
        return TrainedNetwork(
            list(
                _train_epochs(
                    train_df.filter(subset), row_counts[subset], config, weights, space
                )
            ),
            space,
        )

    run_concurrently(
        spark,
        *(partial(compute_stats, subset) for subset in {subset for _, subset in runs}),
    )
    partitionings, networks = {
        (config, subset): config.schedule.deal(row_counts[subset])
        for config, subset in runs
    }, {}
    for partitioning in set(partitionings.values()):
        matching_runs = [
            run for run in partitionings if partitionings[run] == partitioning
        ]
        with dealt(
            rows, key, [f"int({quoted(label)}) AS label", *input_cols], *partitioning
        ) as train_df:
            fit_fns = (partial(train, train_df, *run) for run in matching_runs)
            networks |= zip(
                matching_runs,
                run_concurrently(spark, *fit_fns, at_once=MAX_CONCURRENT_FITS),
                strict=True,
            )
    return [networks[run] for run in runs]


def _train_epochs(
    train_df: DataFrame,
    n_rows: int,
    config: NetworkTrainingConfig,
    weights: Weights,
    space: FeatureSpace | None,
) -> Iterator[Network]:
    """Train on the sharded data, yielding the network after each epoch."""
    architecture, schedule, seed = config
    n_shards, n_waves = schedule.deal(n_rows)
    rates = np.geomspace(
        schedule.rate, schedule.final_rate or schedule.rate, schedule.epochs * n_waves
    )
    for iteration, rate in enumerate(rates.tolist()):
        train_fn = partial(
            _train_shard,
            Network(architecture, weights),
            space,
            schedule,
            rate,
            (abs(seed), iteration),
        )
        wave_df = train_df.filter(f"_wave = {iteration % n_waves}").select(
            "label", *input_columns(architecture)
        )
        if totals := reduce_partitions(wave_df, n_shards, train_fn, _sum_weight_deltas):
            n_trained, deltas = totals
            weights = weights | {
                name: weights[name] + delta / n_trained
                for name, delta in deltas.items()
            }
        if (iteration + 1) % n_waves == 0:
            yield Network(architecture, weights)
