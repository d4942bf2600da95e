"""Batch inference over a DataFrame with a network or a caller-supplied model."""

import os
import posixpath
from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from buyodds.functions.arrays import sparse_to_dense
from buyodds.functions.event_codes import LEVEL_COLUMNS
from buyodds.functions.literals import double
from buyodds.models.batches import score_in_batches
from buyodds.models.neural.network import Architecture, Network
from buyodds.operators.sequences import SEQUENCE_LENGTH
from buyodds.operators.vectors import VECTOR_COLUMNS, FeatureSpace, SparseBatch
from buyodds.runtime import new_scratch_path
from buyodds.sources import storage

ExternalModel = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def extract_batch_tokens(batch: pa.RecordBatch) -> np.ndarray:
    """Return the padded sequences as ``tokens[user, level, time]``."""
    return np.stack(
        [
            batch[name].flatten().to_numpy().reshape(len(batch), -1)
            for name in LEVEL_COLUMNS
        ],
        axis=1,
    )


def input_columns(architecture: Architecture) -> list[str]:
    """Return the names of the input columns that the architecture requires."""
    return [
        *(LEVEL_COLUMNS if architecture.embedding else ()),
        *(VECTOR_COLUMNS if architecture.head_layers else ()),
    ]


def build_network_inputs(
    architecture: Architecture, space: FeatureSpace | None, batch: pa.RecordBatch
) -> tuple:
    """Return a batch's tokens and tabular features. Each is None if the network has no such branch."""
    tokens = extract_batch_tokens(batch) if architecture.embedding else None
    return tokens, SparseBatch(space, batch) if architecture.head_layers else None


def score_with_network(
    network: Network,
    space: FeatureSpace | None = None,
    batch_size: int = 128,
    input_exprs: Mapping[str, Column] | None = None,
) -> Column:
    """Return the network's positive-class probability. ``space`` describes the tabular features, if it uses any.

    ``input_exprs`` maps the ``input_columns`` to expressions, for DataFrames that lack columns with those names.
    """

    def score(batch: pa.RecordBatch) -> np.ndarray:
        return network.class_scores(
            *build_network_inputs(network.architecture, space, batch)
        )[:, 1]

    columns = [
        input_exprs[name].alias(name) if input_exprs else name
        for name in input_columns(network.architecture)
    ]
    return score_in_batches(score, columns, batch_size)


def score_with_external_model(
    model: ExternalModel, space: FeatureSpace, batch_size: int = 128
) -> Column:
    """Return the positive-class score from a caller-supplied model.

    ``model(l1, l2, l3, tabular)`` takes a batch as matrices and must return ``[negative, positive]`` scores per user.
    """

    def score(batch: pa.RecordBatch) -> np.ndarray:
        return _positive_class_score(
            model, *extract_batch_tokens(batch).swapaxes(0, 1), space.dense(batch)
        )

    return score_in_batches(score, [*LEVEL_COLUMNS, *VECTOR_COLUMNS], batch_size)


def model_file_score(
    spark: SparkSession,
    path: str,
    load_model: Callable[[str], ExternalModel],
    space: FeatureSpace,
    batch_size: int = 128,
) -> Column:
    """Like ``score_with_external_model``, but load the model from a file or folder, so it need not be picklable.

    ``path`` may be any location that Spark can read. Each executor fetches a snapshot, so overwriting the file does not
    affect a running job. Each Python worker calls ``load_model`` once, with the path of its local copy.
    """
    if batch_size < 1:
        raise ValueError("batch_size must be positive")
    # On a cluster, Spark cannot distribute a folder from a mounted file system, but it can distribute an archive.
    archive_path = f"{new_scratch_path(spark)}.zip"
    model_name = f"model{posixpath.splitext(path.rstrip('/'))[1]}"
    folders = storage.write_zip_archive(spark, path, archive_path, model_name)
    spark.sparkContext.addArchive(storage.qualify_path(spark, archive_path))

    def make_predict_fn() -> Callable[..., np.ndarray]:
        extract_dir = SparkFiles.get(posixpath.basename(archive_path))
        # Recreate empty folders, which are skipped during extraction.
        for folder in folders:
            os.makedirs(os.path.join(extract_dir, folder), exist_ok=True)
        model = load_model(os.path.join(extract_dir, model_name))
        return lambda l1, l2, l3, tabular: _positive_class_score(
            model, l1, l2, l3, tabular
        )

    shapes = [[SEQUENCE_LENGTH]] * len(LEVEL_COLUMNS) + [[space.width]]
    score_udf = predict_batch_udf(
        make_predict_fn,
        return_type=DoubleType(),
        batch_size=batch_size,
        input_tensor_shapes=shapes,
    )
    return score_udf(
        *LEVEL_COLUMNS,
        F.expr(sparse_to_dense(*VECTOR_COLUMNS, space.width, double(space.gap))),
    )


def _positive_class_score(model: ExternalModel, *inputs: np.ndarray) -> np.ndarray:
    scores = np.asarray(model(*inputs))
    n_users = len(inputs[0])
    if scores.shape != (n_users, 2):
        raise ValueError(
            f"The model must return two scores for each of {n_users} users, not {scores.shape}"
        )
    return scores[:, 1]
