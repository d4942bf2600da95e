"""Test the boosted model against a brute-force reference, along with early stopping, tuning and persistence."""

from dataclasses import replace

import numpy as np
import pytest

from buyodds.models.boosted import staged, training
from buyodds.models.boosted.model import BoostedModel
from buyodds.models.boosted.settings import BoostingConfig
from buyodds.models.boosted.training import (
    best_round,
    fit_boosted,
    fit_each,
    fit_lengths,
)
from buyodds.models.logistic import sigmoid
from buyodds.operators.vectors import FeatureSpace
from buyodds.runtime import create_small_dataframe
from tests.support import to_pandas, pairwise_auc, get_physical_plan, to_sorted_tuples

FEATURE_SPACE = FeatureSpace(("a", "b", "rare", "constant"))
NO_SUBSAMPLING_PARAMS = BoostingConfig(
    row_share=1, column_share=1, max_depth=2, stop_on=None
)

_rng = np.random.default_rng(2)
FEATURES = np.column_stack(
    [
        _rng.integers(-3, 4, (400, 2)),
        _rng.choice([-1, -1, -1, 1, 2], 400),
        np.full(400, -1),
    ]
)
LABELS = (
    _rng.random(400) < sigmoid(FEATURES[:, 0] * (FEATURES[:, 1] > 0) + FEATURES[:, 2])
).astype(int)
HOLDOUT_MASK = np.arange(400) >= 300


@pytest.fixture(scope="module")
def rows(spark):
    records = [
        (
            row_id,
            int(label),
            bool(held_out),
            np.flatnonzero(values != -1).tolist(),
            values[values != -1].tolist(),
        )
        for row_id, (label, held_out, values) in enumerate(
            zip(LABELS, HOLDOUT_MASK, FEATURES, strict=True)
        )
    ]
    return create_small_dataframe(
        spark,
        records,
        "id int, y int, held_out boolean, indices array<int>, vals array<double>",
    )


def scores(df, model: BoostedModel) -> np.ndarray:
    return to_pandas(model.with_score(df, "score")).sort_values("id").score.to_numpy()


def fitted(df, config: BoostingConfig) -> BoostedModel:
    return fit_boosted(df, "id", "y", FEATURE_SPACE, config).model


def brute_force_tree_predictions(
    node_mask: np.ndarray, targets: np.ndarray, weights: np.ndarray, depth: int
) -> np.ndarray:
    """Return per-row predictions from a regression tree fitted by trying every split of the raw feature values."""

    def score_node(mask):
        return (weights * targets)[mask].sum() ** 2 / weights[mask].sum()

    splits = [
        (node_mask & (column <= threshold), node_mask & (column > threshold))
        for column in FEATURES.T
        for threshold in set(column)
    ]
    splits = [
        split for split in splits if depth and min(mask.sum() for mask in split) >= 8
    ]
    best_split = max(
        splits, key=lambda split: sum(map(score_node, split)), default=None
    )
    if best_split is None or sum(map(score_node, best_split)) <= score_node(node_mask):
        return node_mask * np.average(targets[node_mask], weights=weights[node_mask])
    return sum(
        brute_force_tree_predictions(mask, targets, weights, depth - 1)
        for mask in best_split
    )


def test_each_tree_matches_brute_force_fit_to_pseudo_residuals(rows):
    model = fitted(
        rows, replace(NO_SUBSAMPLING_PARAMS, max_trees=4, rate=0.3, positive_weight=3)
    )
    signs = 2 * LABELS - 1
    weights = np.where(LABELS, 3, 1)
    margins = brute_force_tree_predictions(~HOLDOUT_MASK, signs, weights, depth=2)
    for n_trees in range(1, 5):
        np.testing.assert_allclose(
            scores(rows, model.first(n_trees))[~HOLDOUT_MASK],
            sigmoid(2 * margins)[~HOLDOUT_MASK],
        )
        margins += 0.3 * brute_force_tree_predictions(
            ~HOLDOUT_MASK, 4 * signs * sigmoid(-2 * signs * margins), weights, depth=2
        )
    # Depth-2 trees with identical splits would produce at most four distinct scores.
    assert len(set(scores(rows, model.first(2)))) > 4


@pytest.mark.parametrize(
    ("losses", "best"),
    [([3, 2, 2, 2, 1], 2), ([3, 2, 2, 1, 1], 4), ([None] * 5, 1), ([5, 4, 3], 3)],
)
def test_best_round_returns_earliest_minimum_within_patience(losses, best):
    assert best_round(losses, patience=2) == best


def test_fit_lengths_double_up_to_max_trees_and_large_tables_fit_once():
    lengths = [
        list(fit_lengths(BoostingConfig(max_trees=700), n_rows))
        for n_rows in (130, 10**6)
    ]
    assert lengths == [[68, 136, 272, 700], [700]]


@pytest.mark.parametrize(
    ("stop_on", "best_of"), [("auc", np.argmax), ("logloss", np.argmin)]
)
def test_learning_curve_matches_scores_and_ends_at_early_stop(rows, stop_on, best_of):
    run = fit_boosted(
        rows,
        "id",
        "y",
        FEATURE_SPACE,
        BoostingConfig(max_depth=1, rate=0.3, patience=3, stop_on=stop_on),
    )
    curve = to_pandas(run.learning_curve(rows, "y")).set_index("round_no").sort_index()
    assert (
        run.model.n_trees == 1 + best_of(curve[f"held_out_{stop_on}"]) == len(curve) - 3
    )
    probs = scores(rows, run.model)
    aucs = [
        pairwise_auc(LABELS[mask], probs[mask])
        for mask in (~HOLDOUT_MASK, HOLDOUT_MASK)
    ]
    losses = [
        -np.log(np.where(LABELS, probs, 1 - probs))[mask].mean()
        for mask in (~HOLDOUT_MASK, HOLDOUT_MASK)
    ]
    assert curve[curve.is_best].iloc[0, :4].tolist() == pytest.approx(aucs + losses)


def test_longer_fit_reproduces_initial_trees_after_cache_eviction(
    spark, rows, monkeypatch
):
    config = BoostingConfig(max_trees=4, max_depth=2, stop_on=None)
    original_estimator = BoostingConfig.estimator
    baseline_model = fitted(rows, config)

    def clear_cache_and_build_estimator(*args):
        spark.catalog.clearCache()
        return original_estimator(*args)

    monkeypatch.setattr(BoostingConfig, "estimator", clear_cache_and_build_estimator)
    assert (
        scores(rows, fitted(rows, replace(config, max_trees=9)).first(4))
        == scores(rows, baseline_model)
    ).all()


def test_holdout_rows_and_row_order_do_not_affect_bins_or_trees(rows):
    config = BoostingConfig(max_trees=6, max_depth=2, max_bins=3, stop_on=None)
    shift_expr = "if(held_out, transform(vals, value -> value + 9), vals) AS vals"
    perturbed_df = rows.selectExpr(
        "id", "if(held_out, 1 - y, y) AS y", "held_out", "indices", shift_expr
    ).repartition(3)
    baseline_model, perturbed_model = (
        fitted(df, config) for df in (rows, perturbed_df)
    )
    assert (
        baseline_model.n_trees == 6
        and (scores(rows, baseline_model) == scores(rows, perturbed_model)).all()
    )


def test_staged_auc_runs_in_jvm_and_matches_truncated_models_across_bands(
    rows, monkeypatch
):
    monkeypatch.setattr(staged, "BAND_ROUNDS", 2)
    model = fitted(
        rows, BoostingConfig(max_trees=5, max_depth=3, rate=0.3, stop_on=None)
    )
    expected = [
        pairwise_auc(LABELS, scores(rows, model.first(n_trees)))
        for n_trees in range(1, 6)
    ]
    assert model.by_round(rows, "y", "auc") == pytest.approx(expected)
    outputs_df = model.tree_outputs(rows.repartition(2), "y")
    plans = get_physical_plan(outputs_df) + get_physical_plan(
        staged.StagedAuc({0: outputs_df}).margins([0], range(1, 3))
    )
    assert (
        "Python" not in plans
        and "Arrow" not in plans
        and "from_json(ArrayType" not in plans
    )


def test_extending_short_fit_does_not_change_best_round(rows, monkeypatch):
    configs = [
        BoostingConfig(max_trees=12, max_depth=1, rate=0.3, patience=patience)
        for patience in (1, 4)
    ]
    expected = [
        run.best_round for run in fit_each(rows, "id", "y", FEATURE_SPACE, configs)
    ]
    monkeypatch.setattr(
        training, "fit_lengths", lambda config, n_rows: iter([2, 6, 12])
    )
    assert [
        run.best_round for run in fit_each(rows, "id", "y", FEATURE_SPACE, configs)
    ] == expected


def test_reloaded_model_preserves_config_features_and_scores(spark, rows, folder):
    model = fitted(rows, replace(NO_SUBSAMPLING_PARAMS, max_trees=3)).first(2)
    model.save(folder)
    loaded = BoostedModel.load(folder)
    assert (loaded.settings, loaded.space, loaded.n_trees) == (
        model.settings,
        FEATURE_SPACE,
        2,
    )
    assert (scores(rows, loaded) == scores(rows, model)).all()
    assert to_sorted_tuples(loaded.importances(spark)) == to_sorted_tuples(
        model.importances(spark)
    )


def test_single_class_yields_one_tree_with_zero_importances(spark, rows):
    run = fit_boosted(
        rows.where("y = 0"),
        "id",
        "y",
        FEATURE_SPACE,
        BoostingConfig(max_depth=1, patience=3),
    )
    assert (
        run.model.n_trees,
        run.watched.by_round(rows.where("y = 0"), "y", "auc"),
    ) == (1, [None] * 4)
    assert to_pandas(run.model.importances(spark)).weight.eq(0).all()


def test_empty_training_set_predicts_one_half(spark, rows, folder):
    run = fit_boosted(
        rows.where("held_out"), "id", "y", FEATURE_SPACE, BoostingConfig()
    )
    run.model.save(folder)
    assert (
        set(scores(rows, BoostedModel.load(folder))) == {0.5}
        and run.learning_curve(rows, "y").count() == 1
    )
    assert to_pandas(run.model.importances(spark)).weight.eq(0).all()


@pytest.mark.parametrize("setting", [{"stop_on": "accuracy"}, {"max_depth": 0}])
def test_rejects_invalid_config(setting):
    with pytest.raises(ValueError):
        BoostingConfig(**setting)
