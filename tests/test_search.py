"""Test hyperparameter search AUCs and which trials are fitted, stored and reused."""

import json
import threading

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from buyodds.plans.order_scoring import resumable_model_search
from buyodds.runtime import iter_completed, create_small_dataframe
from tests.planted_tables import NUM_ORDERS
from tests.support import to_pandas, to_sorted_tuples


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(5)
    values = rng.integers(0, 6, (200, 2))
    labels = (values.sum(axis=1) + rng.normal(0, 1.5, 200) > 6).astype(int).tolist()
    records = [
        (row_id, labels[row_id], *features)
        for row_id, features in enumerate(values.tolist())
    ]
    return create_small_dataframe(
        spark,
        [*records, (-1, None, 0, 0), (-2, 2, 0, 0)],
        "id int, label int, a double, b double",
    )


@pytest.fixture
def fits(monkeypatch):
    """Record the max depth of each tree fit. The first fit with depth 9 raises to simulate a failure."""
    depths = []
    original_fit = DecisionTreeClassifier._fit

    def fit_spy(classifier, train_df):
        if classifier.getMaxDepth() == 9 and 9 not in depths:
            depths.append(9)
            raise RuntimeError("stopped")
        depths.append(classifier.getMaxDepth())
        return original_fit(classifier, train_df)

    monkeypatch.setattr(DecisionTreeClassifier, "_fit", fit_spy)
    return depths


def build_pipeline(classifier) -> Pipeline:
    return Pipeline(
        stages=[VectorAssembler(inputCols=["a", "b"], outputCol="features"), classifier]
    )


def test_iter_completed_yields_results_before_slower_actions_finish(spark):
    first_result_received = threading.Event()
    results = iter_completed(
        spark, [lambda: first_result_received.wait(30), lambda: "quick"], at_once=2
    )
    assert next(results) == ["quick"]
    first_result_received.set()
    assert list(results) == [[True]]


def test_order_model_search_reports_all_trials_and_refits_best_candidate(
    spark, planted_data, folder
):
    grids = [
        {"maxIter": [2, 3], "maxDepth": [3]},
        {"maxIter": [2, 3], "maxDepth": [1, 3]},
    ]
    trials = to_pandas(resumable_model_search(spark, planted_data, folder.root, grids))
    by_candidate = trials.groupby(["n_trees", "max_depth"])
    assert (
        len(trials) == 12
        and (trials.search_no == np.where(trials.max_depth == 3, 1, 2)).all()
    )
    assert (
        set(by_candidate.n_scored.sum()) == {NUM_ORDERS}
        and np.ptp(trials.positives) <= 1
    )
    n_trees, depth = by_candidate.auc.mean().idxmax()
    assert (
        trials.is_best == ((trials.n_trees == n_trees) & (trials.max_depth == depth))
    ).all()
    best_result = folder.bundle("best").read_table("parameters").first()
    model = folder.bundle("best").read_model("model")
    assert json.loads(best_result.parameters) == {"maxIter": n_trees, "maxDepth": depth}
    assert best_result.mean_auc == pytest.approx(by_candidate.auc.mean().max())
    assert model.stages[-1].getNumTrees == n_trees
