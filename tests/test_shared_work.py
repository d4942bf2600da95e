"""Test model fits that share training data, trees or memory. All test data is synthetic."""

import threading
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier

from buyodds.models import shards
from buyodds.models.boosted.settings import BoostingConfig
from buyodds.models.neural import training
from buyodds.models.neural.network import PERCEPTRON
from buyodds.operators.vectors import FeatureSpace
from buyodds.runtime import get_cache_capacity_bytes, create_small_dataframe
from tests.support import to_sorted_tuples

FEATURE_SPACE = FeatureSpace(("a", "b", "c"))
BOOSTING_CONFIGS = [
    replace(BoostingConfig(max_trees=2, max_depth=2), positive_weight=weight)
    for weight in (1, 3)
]


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(3)
    values = rng.normal(size=(240, 3))
    labels = (values.sum(axis=1) + rng.normal(size=240) > 0).astype(int).tolist()
    records = [
        (row_id, labels[row_id], row_id >= 180, [0, 1, 2], features)
        for row_id, features in enumerate(values.tolist())
    ]
    return create_small_dataframe(
        spark,
        records,
        "id int, y int, held_out boolean, indices array<int>, vals array<double>",
    )


@pytest.fixture
def fits(monkeypatch):
    """Record the requested tree count and the number of concurrent fits at the start of each GBT fit."""
    fit_calls = []
    active_threads = set()
    original_fit = GBTClassifier._fit

    def fit_spy(classifier, train_df):
        active_threads.add(threading.get_ident())
        fit_calls.append((classifier.getMaxIter(), len(active_threads)))
        model = original_fit(classifier, train_df)
        active_threads.remove(threading.get_ident())
        return model

    monkeypatch.setattr(GBTClassifier, "_fit", fit_spy)
    return fit_calls


def test_fit_concurrency_decreases_as_data_outgrows_cache(spark):
    cache_capacity_rows = get_cache_capacity_bytes(spark) // (4 * 1000)
    row_counts = (
        0,
        cache_capacity_rows // 100,
        cache_capacity_rows // 4,
        10 * cache_capacity_rows,
    )
    assert [
        shards.max_concurrent_tree_fits(spark, n_rows, 1000) for n_rows in row_counts
    ] == [6, 6, 2, 1]


def record_calls(monkeypatch, target: object, name: str) -> list:
    """Spy on the named function and return a list that records one entry per call."""
    calls, original_fn = [], getattr(target, name)
    monkeypatch.setattr(
        target,
        name,
        lambda *args, **kwargs: calls.append(name) or original_fn(*args, **kwargs),
    )
    return calls


def test_networks_on_different_subsets_share_data_and_match_separate_fits(
    rows, monkeypatch
):
    schedule = training.TrainingSchedule(epochs=2, batch_size=16)
    subsets = ["even", "early"]
    flagged_df = rows.selectExpr(
        "*", "id % 2 = 0 AS even", "id < 170 AS early"
    ).coalesce(1)
    separate_fits = [
        training.fit_network(
            flagged_df.filter(name), "id", "y", PERCEPTRON, 7, FEATURE_SPACE, schedule
        )
        for name in subsets
    ]
    shard_calls = record_calls(monkeypatch, training, "dealt")
    shared_fits = training.fit_networks(
        flagged_df,
        "id",
        "y",
        [training.NetworkTrainingConfig(PERCEPTRON, schedule, 7)] * 2,
        FEATURE_SPACE,
        subsets,
    )
    np.testing.assert_equal(
        [fit.final.weights for fit in shared_fits],
        [fit.final.weights for fit in separate_fits],
    )
    assert len(shard_calls) == 1
