"""Shared text classifier utilities: bounded sampling of labelled texts, an optimiser, and distributed scoring."""

import ctypes
import gc
import pickle
import platform
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buyodds.llm.frames import BroadcastObject, column, clean_text_column
from buyodds.llm.texts import text_batch_slices
from buyodds.runtime import checkpoint

Weights = dict[str, np.ndarray]

_SAMPLE_SCHEMA = pa.schema(
    {"text": pa.string(), "label": pa.int64(), "draw": pa.int64()}
)


@dataclass(frozen=True)
class TrainingConfig:
    """Classifier training settings. The sample is capped at ``max_rows`` labelled texts and ``max_bytes`` in total."""

    max_rows: int
    max_bytes: int
    steps: int = 400
    batch_size: int = 64
    rate: float = 0.02
    seed: int = 0


@dataclass(frozen=True)
class Sample:
    """Deduplicated, untruncated texts and their labels. ``prior`` is the positive rate before sampling."""

    texts: pa.Array
    labels: np.ndarray
    prior: float

    @classmethod
    def of(cls, batches: Iterable[pa.RecordBatch], prior: float) -> "Sample":
        """Build a sample from ``sample_training_rows`` output, sorted by ``draw`` to be independent of partitioning."""
        table = pa.Table.from_batches(
            (batch.cast(_SAMPLE_SCHEMA) for batch in batches), _SAMPLE_SCHEMA
        ).sort_by("draw")
        return cls(table["text"].combine_chunks(), table["label"].to_numpy(), prior)

    def take(self, indices: np.ndarray) -> "Sample":
        """Return the rows at the given indices."""
        return Sample(self.texts.take(indices), self.labels[indices], self.prior)

    def weights(self) -> np.ndarray:
        """Return sample weights, averaging about 1, that restore the class distribution of the full label set."""
        class_fractions = np.bincount(self.labels, minlength=2)[self.labels] / len(
            self.labels
        )
        return (
            np.where(self.labels == 1, self.prior, 1 - self.prior) / class_fractions
        ).astype(np.float32)


def clean_binary_labels(labels: DataFrame, id_col: str, label_col: str) -> DataFrame:
    """Return one ``(id, label)`` row per id, dropping null ids, non-binary labels and ids with conflicting labels."""
    label = column(labels, label_col).try_cast("double")
    return (
        labels.select(column(labels, id_col).alias("id"), label.alias("label"))
        .filter("id IS NOT NULL AND label IN (0, 1)")
        .groupBy("id")
        .agg(F.avg("label").alias("label"))
        .filter("label IN (0, 1)")
        .selectExpr("id", "int(label) AS label")
    )


def sample_training_rows(
    docs: DataFrame,
    labels: DataFrame,
    training: TrainingConfig,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Sample deduplicated, untruncated ``(text, label, draw)`` rows within the limits of ``training``.

    ``labels`` has columns ``(id, label)``. Sampling uses a seeded hash of the id and is stratified by class, with
    up to half of ``max_rows`` taken from each.
    """
    hashed_labels_df = labels.withColumn("draw", F.xxhash64("id", F.lit(training.seed)))
    class_samples = (
        hashed_labels_df.filter(F.col("label") == label)
        .orderBy("draw")
        .limit(training.max_rows // 2)
        for label in (0, 1)
    )
    texts_df = docs.select(
        column(docs, id_col).alias("id"),
        clean_text_column(docs, text_col).alias("text"),
    )
    sample_df = checkpoint(
        texts_df.join(F.broadcast(reduce(DataFrame.union, class_samples)), "id")
        .filter(F.octet_length("text") <= training.max_bytes)
        .groupBy("text", "label")
        .agg(F.xxhash64(F.min("draw"), "text").alias("draw"))
    )
    sizes_df = (
        sample_df.selectExpr("draw", "octet_length(text) AS size")
        .orderBy("draw")
        .limit(training.max_rows)
    )
    cumulative_df = sizes_df.selectExpr(
        "draw", "sum(size) OVER (ORDER BY draw) AS size"
    )
    [(max_draw,)] = (
        cumulative_df.filter(F.col("size") <= training.max_bytes)
        .select(F.max("draw"))
        .collect()
    )
    return sample_df.filter(F.col("draw") <= F.lit(max_draw))


def fit_on_sample(
    train_fn: Callable[[Sample], object], sample_df: DataFrame, labels: DataFrame
) -> dict:
    """Run ``train_fn`` on the output of ``sample_training_rows`` and return the fitted model's fields.

    Training runs as a single deterministic task, so a retry after executor loss gives the same result. Only the
    weights are collected to the driver.
    """
    [(prior,)] = labels.selectExpr(
        "(count_if(label = 1) + 0.5D) / (count(*) + 1)"
    ).collect()

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pickled_fields = pickle.dumps(vars(train_fn(Sample.of(batches, prior))))
        release_memory()
        yield pa.record_batch({"fields": [pickled_fields]})

    results = sample_df.coalesce(1).mapInArrow(fit_partition, "fields binary").collect()
    # Spark launches no task for a DataFrame it knows is empty, so train on the driver in that case.
    return (
        pickle.loads(results[0].fields)
        if results
        else vars(train_fn(Sample.of([], prior)))
    )


def release_memory() -> None:
    """Return memory freed after training to the OS. The allocators would otherwise retain it until the job ends."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


class Adam:
    """In-place Adam optimiser with decoupled weight decay on matrices and linear learning rate decay to zero."""

    def __init__(
        self, weights: Weights, training: TrainingConfig, weight_decay: float = 0.0
    ):
        self._weights = weights
        self._training = training
        self._decay = weight_decay
        self._moments = {
            name: np.zeros((2, *param.shape), param.dtype)
            for name, param in weights.items()
        }
        self._steps = 0

    def step(self, gradients: Weights) -> None:
        """Apply one update to each weight that has a gradient."""
        learning_rate = self._training.rate * (1 - self._steps / self._training.steps)
        self._steps += 1
        for name, gradient in gradients.items():
            param, (exp_avg, exp_avg_sq) = self._weights[name], self._moments[name]
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.01 * (gradient**2 - exp_avg_sq)
            update = (
                exp_avg
                / (1 - 0.9**self._steps)
                / (np.sqrt(exp_avg_sq / (1 - 0.99**self._steps)) + 1e-6)
            )
            param -= learning_rate * (update + self._decay * (param.ndim > 1) * param)


class TextModel(Protocol):
    """A fitted text classifier of bounded size."""

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return the positive-class probability for each text. ``texts`` must not contain nulls."""


def score_text(model: TextModel, docs: DataFrame, text_col: str = "text") -> Column:
    """Return a column with the model's probability for each full text, treating null as empty. Requires no shuffle.

    Scores are computed in double precision and rounded to single precision, so identical texts get identical scores
    regardless of batching.
    """
    broadcast_model = BroadcastObject(docs.sparkSession, model)
    release_memory()

    @F.arrow_udf("double")
    def score_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    np.empty(0),
                    *(
                        broadcast_model.value.predict(texts[batch])
                        for batch in text_batch_slices(texts)
                    ),
                ]
            )
        )

    return score_udf(clean_text_column(docs, text_col)).cast("float").cast("double")
