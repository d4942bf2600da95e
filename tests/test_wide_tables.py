"""Tests for sparse vectors, tiled moments and vector-based Lasso, up to the full width of 13,200 tokens."""

import numpy as np
import pandas as pd
import pytest

from buyodds.models.boosted.settings import BoostingConfig
from buyodds.models.boosted.training import fit_boosted
from buyodds.operators import gram
from buyodds.operators.collinearity import compute_vif
from buyodds.operators.lasso import fit_lasso_from_moments, fit_lasso_from_vectors
from buyodds.operators.moments import Moments
from buyodds.operators.vectors import FeatureSpace
from buyodds.plans import selection
from buyodds.plans.user_inputs import TRAINING_TABLES, UserInputs, split_users
from buyodds.runtime import create_small_dataframe
from buyodds.sources.schemas import ATTRIBUTES
from tests.support import to_pandas, pairwise_auc

NUM_WIDE_USERS = 1500


def make_sparse_vectors_df(spark, values: np.ndarray, fill_value: float, labels=None):
    labels = np.zeros(len(values)) if labels is None else labels
    sparse_rows = [
        (np.flatnonzero(row != fill_value).tolist(), row[row != fill_value].tolist())
        for row in values
    ]
    records = [
        (*entries, float(label))
        for entries, label in zip(sparse_rows, labels, strict=True)
    ]
    return create_small_dataframe(
        spark, records, "indices array<int>, vals array<double>, y double"
    )


def make_feature_space(
    n_features: int, fill_value: float, n_counts: int
) -> FeatureSpace:
    return FeatureSpace(tuple(f"f{i}" for i in range(n_features)), fill_value, n_counts)


@pytest.fixture(scope="module")
def mixed():
    """Labelled data with five edge-case attributes and count columns of varying sparsity (one empty, one duplicate)."""
    rng = np.random.default_rng(3)
    noise = rng.normal(size=(300, 4))
    attributes = np.column_stack(
        [noise * [1, 1, 1e200, 1e-200] + [0, 1e9, 0, 0], [0.1] * 300]
    )
    counts = np.where(
        rng.random((300, 14)) < np.linspace(0, 0.9, 14),
        rng.integers(1, 9, (300, 14)),
        -1,
    )
    values = np.column_stack([attributes, counts, counts[:, 2]])
    return values, (noise[:, 0] + (counts[:, 5] > 0) + rng.normal(size=300) > 1).astype(
        int
    )


def standardise(values: np.ndarray) -> np.ndarray:
    shifted = (values - values[0]) / np.where(
        np.ptp(values, axis=0) > 0, np.ptp(values, axis=0), 1
    )
    return (shifted - shifted.mean(axis=0)) / np.where(
        shifted.any(axis=0), shifted.std(axis=0), 1
    )


def test_sparse_vector_stores_all_attributes_and_omits_missing_counts(spark):
    values = np.array([[0.1 + 0.2, -1, -1, 3, -1], [-1] * 5, [0, 1e-300, 1, -1, 2]])
    rows = (
        make_feature_space(5, -1, 3)
        .with_vector(make_sparse_vectors_df(spark, values, -1), "vector")
        .collect()
    )
    stored_entries = [
        dict(zip(row.vector.indices.tolist(), row.vector.values.tolist(), strict=True))
        for row in rows
    ]
    assert stored_entries == [
        {0: 0.1 + 0.2, 1: -1, 3: 4},
        {0: -1, 1: -1},
        {0: 0, 1: 1e-300, 2: 2, 4: 3},
    ]
    for n_counts, expected in ((0, values), (5, values + 1)):
        rows = (
            make_feature_space(5, -1, n_counts)
            .with_vector(make_sparse_vectors_df(spark, values, -1), "vector")
            .collect()
        )
        assert np.array_equal([row.vector.toArray() for row in rows], expected)


@pytest.mark.parametrize(("tile", "advantage"), [(8, 0), (8, 10**6), (1024, 0)])
def test_tiled_moments_match_dense_moments(spark, mixed, monkeypatch, tile, advantage):
    monkeypatch.setattr(gram, "_DENSE_ADVANTAGE", advantage)
    monkeypatch.setattr(gram, "_PRODUCTS_AT_ONCE", 100)
    values, labels = mixed
    moments = Moments.of_vectors(
        make_sparse_vectors_df(spark, values, -1, labels),
        make_feature_space(20, -1, 15),
        ["y"],
        tile,
    )
    scaled = standardise(np.column_stack([values, labels]))
    np.testing.assert_allclose(moments.correlation, scaled.T @ scaled / 300, atol=1e-12)
    np.testing.assert_allclose(moments.mean[:-1], values.mean(axis=0), rtol=1e-12)
    np.testing.assert_allclose(
        moments.spread[5:-1], values[:, 5:].std(axis=0), rtol=1e-12
    )
    assert (
        set(moments.names) - set(moments.varied) == {"f4", "f5"}
        and moments.n_rows == 300
    )
    assert {name for name, vif in compute_vif(moments).items() if vif > 10} == {
        "f7",
        "f19",
    }


def compute_moments(values: np.ndarray) -> Moments:
    scaled = standardise(values)
    names = tuple(f"f{i}" for i in range(values.shape[1]))
    return Moments(
        names,
        values.mean(axis=0),
        values.std(axis=0),
        scaled.T @ scaled / len(values),
        len(values),
    )


@pytest.mark.parametrize("tile", [1, 7, 16, 1024])
@pytest.mark.parametrize("n_rows", [25, 400])
def test_tiled_vif_matches_per_feature_regression(tile, n_rows):
    values = np.random.default_rng(9).poisson(2, (n_rows, 40)).astype(float)
    values[:, 0], values[:, 30], values[:, 3] = (
        5,
        values[:, 1],
        values[:, 20] + values[:, 38],
    )
    values[:, 9] = values[:, 25] + values[:, 9] / 100
    scaled, expected = standardise(values), {}
    for i in range(1, 40):
        predictors = np.delete(scaled, i, axis=1)
        target = scaled[:, i]
        residual_variance = np.mean(
            (target - predictors @ np.linalg.lstsq(predictors, target)[0]) ** 2
        )
        expected[f"f{i}"] = (
            1 / residual_variance if residual_variance >= 1e-6 else np.inf
        )
    assert np.isinf(list(expected.values())).sum() == (5 if n_rows > 40 else 39)
    assert compute_vif(compute_moments(values), tile) == pytest.approx(
        expected, rel=1e-7
    )


def test_vif_tolerates_rounding_errors_but_rejects_invalid_correlations():
    def vif_for_correlation(r: float) -> dict[str, float]:
        matrix = np.array([[1, r, 0], [r, 1, 0], [0, 0, 1]])
        return compute_vif(
            Moments(("a", "b", "c"), np.zeros(3), np.ones(3), matrix), tile=2
        )

    assert vif_for_correlation(1 + 1e-12) == pytest.approx(
        {"a": np.inf, "b": np.inf, "c": 1}
    )
    with pytest.raises(ArithmeticError, match="contradict"):
        vif_for_correlation(1.1)


def test_gram_matrix_aggregates_at_most_one_tile_per_task(spark, monkeypatch):
    original_reduce_partitions = gram.reduce_partitions
    shapes = []

    def spy_reduce_partitions(*args):
        total = original_reduce_partitions(*args)
        shapes.append(total.shape)
        return total

    monkeypatch.setattr(gram, "reduce_partitions", spy_reduce_partitions)
    values = np.random.default_rng(0).poisson(0.01, (200, 2100)).astype(float)
    assert np.array_equal(
        gram.compute_gram_matrix(make_sparse_vectors_df(spark, values, 0), 2100),
        values.T @ values,
    )
    assert len(shapes) == 6 and np.max(shapes) == gram.TILE_SIZE


def test_lasso_coefficients_are_zero_for_empty_input_or_constant_label(spark, mixed):
    space = make_feature_space(20, -1, 15)
    assert (
        Moments.of_vectors(
            make_sparse_vectors_df(spark, mixed[0][:0], -1), space
        ).varied
        == []
    )
    for values in (mixed[0][:0], mixed[0]):
        assert {
            term.coefficient
            for term in fit_lasso_from_vectors(
                make_sparse_vectors_df(spark, values, -1), space, "y"
            )
        } == {0}


def test_vector_lasso_matches_moment_lasso_or_raises_on_non_convergence(spark, mixed):
    vectors_df = make_sparse_vectors_df(spark, mixed[0][:, :-1], -1, mixed[1]).coalesce(
        2
    )
    space = make_feature_space(19, -1, 14)
    moment_terms = fit_lasso_from_moments(
        Moments.of_vectors(vectors_df, make_feature_space(19, -1, 0), ["y"]), "y", 0.01
    )
    vector_terms = fit_lasso_from_vectors(vectors_df, space, "y", 0.01)
    np.testing.assert_allclose(
        [term[1:3] for term in vector_terms],
        [term[1:3] for term in moment_terms],
        rtol=1e-9,
    )
    np.testing.assert_allclose(
        [term[3] for term in vector_terms],
        [term[3] for term in moment_terms],
        atol=1e-5,
    )
    with pytest.raises(ArithmeticError, match="did not converge"):
        fit_lasso_from_vectors(vectors_df, space, "y", 0.01, max_iterations=1)


@pytest.fixture(scope="module")
def wide_data(tmp_path_factory):
    """Synthetic users whose log covers every possible token. Buyers tend to have a high ``v1`` and event code 7-8-9."""
    rng = np.random.default_rng(8)
    data_dir = tmp_path_factory.mktemp("wide")
    user_ids = np.arange(NUM_WIDE_USERS)
    labels = (rng.random(NUM_WIDE_USERS) < 0.3).astype("int32")
    users_pdf = pd.DataFrame(
        rng.normal(size=(NUM_WIDE_USERS, 30)), columns=list(ATTRIBUTES)
    )
    users_pdf.assign(usrid=user_ids, v1=users_pdf.v1 + labels).to_parquet(
        data_dir / "train_agg.parquet"
    )
    pd.DataFrame({"usrid": user_ids, "flag": labels}).to_parquet(
        data_dir / "train_flg.parquet"
    )
    tokens = np.column_stack([rng.permutation(5 * 4400) % 4400 for _ in range(3)])
    events = [
        (rng.integers(NUM_WIDE_USERS), "-".join(map(str, code))) for code in tokens
    ]
    events += [
        (user_id, "7-8-9")
        for user_id in user_ids[rng.random(NUM_WIDE_USERS) < 0.1 + 0.6 * labels]
    ]
    pd.DataFrame(events, columns=["usrid", "evt_lbl"]).reset_index(
        names="seq"
    ).to_parquet(data_dir / "train_log.parquet")
    return str(data_dir)


def test_boosted_trees_fit_full_width_sparse_vectors(spark, wide_data):
    inputs = UserInputs(spark, wide_data, TRAINING_TABLES)
    users_df = split_users(inputs.vectors("train"), 1)
    space = inputs.space()
    vector = space.with_vector(users_df, "vector").first().vector
    assert vector.size == 13_230 and len(vector.indices) < 150
    model = fit_boosted(
        users_df, "usrid", "flag", space, BoostingConfig(max_trees=3, rate=0.3)
    ).model
    holdout_pdf = to_pandas(model.with_score(users_df.where("held_out"), "score"))
    assert pairwise_auc(holdout_pdf.flag, holdout_pdf.score) > 0.75
    assert model.importances(spark).where("place = 1").first().name in (
        "l1_7",
        "l2_8",
        "l3_9",
    )


def test_lasso_reaches_optimum_at_full_width_without_correlation_matrix(
    spark, wide_data, monkeypatch, folder
):
    monkeypatch.delattr(Moments, "of_vectors")
    report_pdf = to_pandas(
        selection.lasso_select_user_features(
            spark, wide_data, folder.root, penalty=0.01
        )
    )
    inputs = UserInputs(spark, wide_data, TRAINING_TABLES)
    user_batch = inputs.vectors("train").toArrow().combine_chunks().to_batches()[0]
    features = standardise(inputs.space().dense(user_batch))
    labels = user_batch["flag"].to_numpy()
    coefficients = (
        report_pdf.set_index("feature")
        .coefficient[list(inputs.space().names)]
        .to_numpy()
    )
    neg_gradient = (
        features.T @ (labels - labels.mean() - features @ coefficients) / NUM_WIDE_USERS
    )
    active_mask = coefficients != 0
    assert (
        np.abs(
            neg_gradient[active_mask] - 0.01 * np.sign(coefficients[active_mask])
        ).max()
        <= 2e-5
    )
    assert (
        np.abs(neg_gradient[~active_mask]).max() <= 0.01 + 2e-5
        and len(report_pdf) == 13_230
    )
    selected_cols = report_pdf[report_pdf.kept].sort_values("place").feature.tolist()
    assert (
        folder.read_table("selected_features").columns
        == [*selected_cols, "usrid", "flag"]
        and "v1" in selected_cols[:4]
    )


def test_scorecard_selects_signal_attribute_with_soft_thresholded_slope(
    spark, planted_data
):
    [row] = selection.lasso_scorecard(spark, planted_data, penalty=0.05).collect()
    users_pdf = to_pandas(
        UserInputs(spark, planted_data, TRAINING_TABLES).users("train")
    )
    v1 = np.stack(users_pdf.attributes)[:, 0]
    expected_slope = (
        np.cov(v1, users_pdf.flag, bias=True)[0, 1] / v1.std() - 0.05
    ) / v1.std()
    assert (row.feature, row.centre, row.slope) == (
        "v1",
        pytest.approx(v1.mean()),
        pytest.approx(expected_slope, abs=1e-4),
    )
