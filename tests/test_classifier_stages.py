"""Test neural network, early-stopped tree and ensemble stages: reference results, persistence and edge cases."""

import json
import os
import shutil

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from buyodds.models.logistic import sigmoid
from buyodds.models.neural import training
from buyodds.models.sweep import run_holdout_sweep
from buyodds.operators.sampling import with_holdout
from buyodds.plans import networks
from buyodds.runtime import create_small_dataframe
from tests.support import to_pandas, to_sorted_tuples

_rng = np.random.default_rng(4)
FEATURES = _rng.normal(size=(400, 3)) * (_rng.random((400, 3)) < 0.8)
LABELS = (
    _rng.random(400)
    < sigmoid(2 * FEATURES[:, 0] + 3 * (np.abs(FEATURES[:, 1]) > 0.7) - 1)
).astype(int)
SMALL_NETWORK_PARAMS = {
    "layers": [8],
    "maxIter": 2,
    "batchSize": 8,
    "stepSize": 0.02,
    "shards": 1,
    "keyCol": "id",
}


@pytest.fixture(scope="module")
def rows(spark):
    records = zip(range(400), LABELS.tolist(), FEATURES.tolist(), strict=True)
    df = create_small_dataframe(
        spark, records, "id int, label int, vals array<double>"
    ).coalesce(1)
    return df.withColumn("features", array_to_vector("vals"))


def save_and_reload(model, tmp_path) -> PipelineModel:
    PipelineModel([model]).save(str(tmp_path / "model"))
    return PipelineModel.load(str(tmp_path / "model"))


def get_holdout_mask(df, seed: int) -> np.ndarray:
    return (
        to_pandas(with_holdout(df.select("id"), "id", seed, 0.8))
        .sort_values("id")
        .held_out.to_numpy()
    )


@pytest.mark.parametrize("looks_ahead", [False, True])
def test_adam_and_nadam_match_published_update_rules(looks_ahead):
    optimiser = training._Adam({"w": np.ones(1)}, 0.1, looks_ahead)
    expected = 1.0
    first_moment = 0.0
    second_moment = 0.0
    for step, gradient in enumerate([2.0, -1.0, 0.5], 1):
        optimiser.step({"w": (..., np.array([gradient]))})
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        nesterov_moment = 0.9 * first_moment / (
            1 - 0.9 ** (step + 1)
        ) + 0.1 * gradient / (1 - 0.9**step)
        expected -= (
            0.1
            * (nesterov_moment if looks_ahead else first_moment / (1 - 0.9**step))
            / (second_moment / (1 - 0.999**step)) ** 0.5
        )
    assert optimiser.tensors["w"] == pytest.approx([expected])


@pytest.mark.parametrize(
    ("kept", "auc"), [("held_out OR label = 0", 0.5), ("false", None)]
)
def test_sweep_reports_every_run_for_single_class_or_empty_training_set(
    rows, kept, auc
):
    split_df = rows.withColumn("held_out", F.expr("id >= 300")).where(kept)
    report_df = run_holdout_sweep(
        split_df, "id", "label", LogisticRegression(), {"regParam": [0.1, 0.0]}
    )
    assert to_sorted_tuples(report_df.select("run_no", "auc", "is_best")) == [
        (1, auc, True),
        (2, auc, False),
    ]


def test_seed_sweep_uses_given_seeds_and_rejects_duplicates(spark, planted_data):
    [run] = networks.perceptron_seed_sweep(spark, planted_data, seeds=[7]).collect()
    assert (run.seed, run.n_fit, run.n_held_out) == (7, 1050, 450) and run.auc > 0.8
    with pytest.raises(ValueError, match="none twice"):
        networks.perceptron_seed_sweep(spark, planted_data, seeds=[7, 7])
