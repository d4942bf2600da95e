"""Test that model training jobs recover synthetic signals and write the expected outputs."""

import os
import shutil
from functools import partial

import numpy as np
import pandas as pd
import pytest
from buyodds.plans import boosting, networks, order_risk
from tests.planted_tables import NUM_LABELLED_USERS, NUM_ORDERS
from tests.support import to_pandas, pairwise_auc, to_sorted_tuples

NUM_FIT_USERS = int(0.7 * NUM_LABELLED_USERS)
# Use few trees: the synthetic signal is simple, and each tree takes five Spark jobs.
SMALL_TREE_COUNT = 6


# The achievable AUC is about 0.85 from either the attribute or the event order alone, and about 0.93 from both.


def copy_tables_with_transforms(source_dir: str, target_dir, **transforms) -> str:
    """Copy a data directory, apply each transform to the named table and return the new path."""
    shutil.copytree(source_dir, target_dir)
    for name, transform in transforms.items():
        transform(pd.read_parquet(f"{source_dir}/{name}.parquet")).to_parquet(
            target_dir / f"{name}.parquet", index=False
        )
    return str(target_dir)


def test_early_stopping_triggers_thirty_rounds_after_best_round(spark, tiny_data):
    curve = (
        to_pandas(boosting.boosted_learning_curve(spark, tiny_data))
        .set_index("round_no")
        .sort_index()
    )
    assert (
        curve.index[curve.is_best].tolist()
        == [curve.held_out_auc.idxmax()]
        == [len(curve) - 30]
    )
    assert curve.fit_logloss.iloc[-1] < curve.fit_logloss.iloc[0]


def test_logloss_preset_scores_with_best_round(spark, planted_data, folder):
    held_out = to_pandas(
        boosting.boosted_logloss_scores(
            spark, planted_data, folder.root, max_trees=SMALL_TREE_COUNT
        )
    )
    held_out = held_out.query("held_out")
    losses = (
        to_pandas(folder.read_table("learning_curve"))
        .set_index("round_no")
        .held_out_logloss
    )
    assert set(held_out.best_round) == {losses.idxmin()}
    assert -np.log(
        held_out.rst.where(held_out.flag == 1, 1 - held_out.rst)
    ).mean() == pytest.approx(losses.min())


def test_importance_covers_every_feature(spark, planted_data):
    ranking = to_pandas(
        boosting.boosted_feature_importance(
            spark, planted_data, max_trees=SMALL_TREE_COUNT
        )
    )
    weights = ranking.sort_values("place").set_index("name").weight
    assert (
        len(weights) == 30 + 3 * 6
        and weights.is_monotonic_decreasing
        and weights.sum() == pytest.approx(1)
    )
    assert weights.index[0] == "v1" and weights["v30"] == weights["l1_9"] == 0


@pytest.mark.parametrize(
    ("job", "setting", "values"),
    [
        (boosting.boosted_parameter_sweep, "positive_weight", {0.1, 0.5, 3}),
        (boosting.boosted_child_weight_sweep, "min_child_weight", {1, 2, 3, 4, 5}),
    ],
)
def test_sweeps_flag_value_with_highest_auc(spark, planted_data, job, setting, values):
    sweep = to_pandas(job(spark, planted_data, max_trees=SMALL_TREE_COUNT)).set_index(
        setting
    )
    assert set(sweep.index) == values and set(sweep.n_fit) == {NUM_FIT_USERS}
    assert (
        sweep.index[sweep.is_best].tolist() == [sweep.auc.idxmax()]
        and sweep.auc.min() > 0.8
    )


def test_grid_search_flags_highest_mean_auc(spark, planted_data, folder):
    grid = to_pandas(
        boosting.boosted_grid_search(spark, planted_data, folder.root, max_trees=25)
    )
    assert (
        np.stack(grid.fold_aucs).shape == (4, 3)
        and 0.78 < grid.mean_auc.min() <= grid.mean_auc.max() < 0.89
    )
    assert grid.mean_auc.tolist() == pytest.approx(
        np.stack(grid.fold_aucs).mean(axis=1)
    )
    assert grid.index[grid.is_best].tolist() == [grid.mean_auc.idxmax()]
    assert folder.bundle("model").has("learning_curve")


def test_training_loss_decreases_over_epochs(spark, planted_data):
    curve = (
        to_pandas(networks.perceptron_epoch_curve(spark, planted_data))
        .set_index("epoch")
        .sort_index()
    )
    assert curve.index.tolist() == list(range(1, 9)) and set(
        curve.n_fit + curve.n_held_out
    ) == {NUM_LABELLED_USERS}
    assert (
        curve.fit_logloss[8] < curve.fit_logloss[1] and curve.held_out_accuracy[8] > 0.7
    )


def test_seed_sweep_gives_distinct_auc_per_seed(spark, planted_data):
    sweep = to_pandas(networks.perceptron_seed_sweep(spark, planted_data))
    assert (
        sweep.auc.nunique() == 10
        and sweep.auc.mean() > 0.8
        and set(sweep.n_fit) == {NUM_FIT_USERS}
    )


def rescore_training_users(spark, data_dir: str, folder, job) -> pd.DataFrame:
    """Score the training users as test data with the network saved in `folder`, and join their labels."""
    for suffix in ("agg", "log"):
        shutil.copy(
            f"{data_dir}/train_{suffix}.parquet", f"{folder.root}/test_{suffix}.parquet"
        )
    labels = pd.read_parquet(f"{data_dir}/train_flg.parquet").query("flag in (0, 1)")
    return to_pandas(job(spark, folder.root)).merge(labels)


def test_scoring_job_uses_exported_recurrent_weights(spark, planted_data, folder):
    networks.train_recurrent_network(spark, planted_data, folder.root)
    shutil.copytree(folder.path("net_weights"), f"{folder.root}/net_weights.parquet")
    users = rescore_training_users(
        spark, planted_data, folder, networks.stored_network_scores
    )
    assert (
        pairwise_auc(users.flag, users.rst) > 0.8
        and folder.read_table("epochs").count() == 5
    )


def test_saved_hybrid_weights_reproduce_final_epoch_loss(spark, planted_data, folder):
    networks.train_joint_hybrid_network(spark, planted_data, folder.root)
    last_epoch = max(folder.read_table("epochs").collect())
    job = partial(networks.saved_hybrid_scores, output_dir=folder.root)
    users = rescore_training_users(spark, planted_data, folder, job)
    loss = -np.log(users.rst.where(users.flag == 1, 1 - users.rst)).sum()
    assert loss == pytest.approx(
        last_epoch.n_fit * last_epoch.fit_logloss
        + last_epoch.n_held_out * last_epoch.held_out_logloss
    )


def test_leaf_features_match_after_reload_and_for_identical_new_orders(
    spark, planted_data, folder
):
    fitted_df = order_risk.fit_leaf_features(spark, planted_data, folder.root)
    transformed_df = order_risk.apply_leaf_features(spark, planted_data, folder.root)
    fitted_rows = to_sorted_tuples(fitted_df.drop("label"))
    leaf_features = to_pandas(fitted_df)
    expected_new_rows = [
        ("new", order_id + 10_000, *leaves) for order_id, *leaves in fitted_rows[:100]
    ]
    assert (
        to_sorted_tuples(transformed_df)
        == [("fit", *row) for row in fitted_rows] + expected_new_rows
    )
    assert (
        leaf_features.shape == (NUM_ORDERS, 42)
        and leaf_features.filter(like="gf_").nunique().max() <= 32
    )
    assert (
        pairwise_auc(
            leaf_features.label, leaf_features.groupby("gf_0").label.transform("mean")
        )
        > 0.85
    )


def test_risk_model_ranks_held_out_orders_and_scores_identical_orders_equally(
    spark, planted_data, folder
):
    risks = (
        to_pandas(order_risk.order_risk_model(spark, planted_data, folder.root))
        .set_index("order_id")
        .sort_index()
    )
    held_out = risks[risks.held_out.eq(True)]
    auc = pairwise_auc(held_out.label, held_out.risk)
    assert 0.8 < auc < 1 and folder.read_table(
        "held_out_summary"
    ).first().auc == pytest.approx(auc)
    assert risks.risk[risks.side == "new"].tolist() == risks.risk.iloc[:100].tolist()


@pytest.mark.parametrize(("n_orders", "fitted_on"), [(1, "no_rows"), (5, "one_class")])
def test_risk_model_reports_empty_or_single_class_training_data(
    spark, planted_data, tmp_path, folder, n_orders, fitted_on
):
    data_dir = copy_tables_with_transforms(
        planted_data,
        tmp_path / "data",
        order_features=lambda orders: orders[orders.label == 0][:n_orders],
    )
    risks = to_pandas(order_risk.order_risk_model(spark, data_dir, folder.root)).risk
    assert (
        len(risks) == n_orders + 100
        and risks.nunique() == 1
        and risks.between(0, 1).all()
    )
    assert folder.read_table("held_out_summary").first().fitted_on == fitted_on


def test_trees_have_single_leaf_without_labelled_orders(spark, planted_data, tmp_path):
    data_dir = copy_tables_with_transforms(
        planted_data, tmp_path / "data", order_features=lambda orders: orders[:0]
    )
    assert {
        row[2:]
        for row in to_sorted_tuples(order_risk.apply_leaf_features(spark, data_dir))
    } == {(0,) * 40}
