"""Test feature filters against reference computations on the full table."""

import math
from itertools import product

import numpy as np
import pandas as pd
import pytest

from buyodds.operators.collinearity import build_stepwise_vif_report, build_vif_report
from buyodds.operators.imputation import Fills
from buyodds.operators.lasso import build_lasso_report
from buyodds.operators.moments import Moments
from buyodds.operators.selection import (
    select_ranked_features,
    build_pearson_report,
    drop_rejected_features,
)
from buyodds.plans import events_sql, order_scoring, selection, user_tables_sql
from buyodds.plans.order_columns_sql import ORDER_FEATURES
from buyodds.runtime import create_small_dataframe
from buyodds.sources.schemas import ATTRIBUTES
from tests.support import to_pandas, run_sql, to_sorted_tuples


@pytest.fixture
def cube(spark):
    rows = [(a, b, c, 2 * a - 3 * b) for a, b, c in product([-1.0, 1.0], repeat=3)]
    return create_small_dataframe(spark, rows, "a double, b double, c double, y double")


def read_orders(data_dir: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/order_features.parquet").replace(
        [np.inf, -np.inf], np.nan
    )


def read_users(data_dir: str) -> tuple[pd.DataFrame, pd.Series]:
    users = to_pandas(run_sql(data_dir, user_tables_sql.USER_FEATURE_TABLE))
    feature_names = [
        *ATTRIBUTES,
        *to_pandas(run_sql(data_dir, events_sql.TOKEN_VOCABULARY))
        .sort_values("idx")
        .feature,
    ]
    return (
        pd.DataFrame(
            np.hstack([np.stack(users.attributes), np.stack(users.counts)]),
            columns=feature_names,
        ),
        users.flag,
    )


def standardise(features: pd.DataFrame) -> pd.DataFrame:
    non_constant = features.loc[:, features.nunique() > 1]
    return (non_constant - non_constant.mean()) / non_constant.std(ddof=0)


def reference_vif(features: pd.DataFrame, every: int = 1) -> dict[str, float]:
    """Compute variance inflation factors with one least-squares regression per feature."""
    scaled, vifs = standardise(features), {}
    for name in scaled.columns[::every]:
        predictors = scaled.drop(columns=name).to_numpy()
        residual_variance = (
            (
                scaled[name]
                - predictors @ np.linalg.lstsq(predictors, scaled[name], rcond=1e-11)[0]
            )
            ** 2
        ).mean()
        vifs[name] = 1 / residual_variance if residual_variance > 1e-6 else math.inf
    return vifs


def assert_optimal_lasso(
    report: pd.DataFrame, features: pd.DataFrame, labels: pd.Series, n_kept: int
) -> None:
    report = report.set_index("feature").loc[features.columns].rename_axis("feature")
    np.testing.assert_allclose(report.centre, features.mean(), rtol=1e-9, atol=1e-12)
    np.testing.assert_allclose(
        report.spread, features.std(ddof=0), rtol=1e-9, atol=1e-12
    )
    scaled = standardise(features).reindex(columns=features.columns, fill_value=0.0)
    neg_gradient = (
        scaled.T @ (labels - labels.mean() - scaled @ report.coefficient) / len(labels)
    )
    assert (
        (neg_gradient - 0.001 * np.sign(report.coefficient)).abs()
        <= 1e-6 + 0.001 * (report.coefficient == 0)
    ).all()
    ranked = report.sort_values(["coefficient", "feature"], ascending=[False, True])
    assert ranked.place.tolist() == list(range(1, len(ranked) + 1))
    assert ranked.kept.tolist() == (ranked.place <= n_kept).tolist()


def test_correlation_and_significance_on_factorial_design(spark, cube):
    report_df = build_pearson_report(cube, ["a", "b", "c", "y"], "y", max_p_value=0.05)
    assert to_pandas(report_df).sort_values(
        "feature"
    ).p_value.tolist() == pytest.approx([0.1536, 0.0104, 1, 0], abs=1e-4)
    assert drop_rejected_features(cube, report_df).columns == ["b", "y"]
    assert drop_rejected_features(
        cube, build_pearson_report(cube, ["a", "b", "c"], "y")
    ).columns == ["a", "b", "y"]


@pytest.mark.parametrize(
    ("changed", "spread"),
    [("a + 1e15", 1), ("a * 1.7e308", 1.7e308), ("a * 1e-250", 1e-250)],
)
def test_correlation_is_numerically_stable_for_large_mean_or_extreme_scale(
    cube, changed, spread
):
    df = cube.selectExpr(f"{changed} AS a", "y")
    expected = pytest.approx(2 / math.sqrt(13), rel=1e-12)
    moments = Moments.of_columns(df, ["a", "y"])
    assert build_pearson_report(df, ["a"], "y").first().r == expected
    assert (moments.correlation[0, 1], moments.spread[0] / spread) == (
        expected,
        pytest.approx(1, rel=1e-12),
    )


def test_constant_label_gives_null_correlation_despite_rounding(spark):
    df = spark.range(0, 3 * 49, 1, 3).selectExpr("double(id) AS x", "1 AS y")
    assert to_sorted_tuples(build_pearson_report(df, ["x"], "y")) == [
        ("x", 147, None, False)
    ]


def test_p_values_match_numerical_integration(spark, any_data):
    orders = read_orders(any_data).query("target in (0, 1)")
    for row in selection.pearson_significance_filter(spark, any_data).collect():
        pairs = orders[[row.feature, "target"]].dropna()
        assert row.n_pairs == len(pairs)
        if pairs.nunique().min() < 2:
            assert (row.r, row.p_value, row.kept) == (None, None, False)
            continue
        assert row.r == pytest.approx(np.corrcoef(pairs.T)[0, 1], abs=1e-10)
        grids = (np.linspace(start, 1, 200_001) for start in (abs(row.r), 0))
        tail_area, total_area = (
            np.trapezoid((1 - r * r) ** (len(pairs) / 2 - 2), r) for r in grids
        )
        assert row.p_value == pytest.approx(tail_area / total_area, rel=1e-5, abs=1e-9)
        assert row.kept == (abs(row.r) > 0.001 and row.p_value <= 0.05)


def test_single_pass_vif_drops_both_collinear_features_and_stepwise_drops_one(
    spark, cube
):
    moments = Moments.of_columns(
        cube.selectExpr("a", "a + b / 4 AS b", "c", "7D AS d"), ["a", "b", "c", "d"]
    )
    approx = pytest.approx
    assert to_sorted_tuples(build_vif_report(spark, moments)) == [
        ("a", approx(17), False),
        ("b", approx(17), False),
        ("c", approx(1), True),
        ("d", None, True),
    ]
    assert to_sorted_tuples(build_stepwise_vif_report(spark, moments).drop("vif")) == [
        ("a", None),
        ("b", 1),
        ("c", None),
        ("d", None),
    ]


def test_order_feature_vif_matches_reference(spark, any_data, folder):
    orders = read_orders(any_data)
    report = to_pandas(
        selection.vif_filter(spark, any_data, folder.root, mode="suffix")
    ).set_index("feature")
    assert report.vif.dropna().to_dict() == pytest.approx(
        reference_vif(orders[ORDER_FEATURES].fillna(-1)), rel=1e-7
    )
    patterns = {
        "all": "",
        "prefix": "^(?:paid_|als_)",
        "suffix": "(?:_total|_fee)$",
        "contains": "amount",
    }
    for mode, pattern in patterns.items():
        assert (
            report[f"kept_{mode}"]
            != (report.index.str.contains(pattern) & (report.vif > 10))
        ).all()
    expected_cols = [name for name in orders if report.kept_suffix.get(name, True)]
    assert folder.read_table("selected_features").columns == expected_cols


def test_stepwise_vif_elimination_matches_reference(spark, any_data):
    features = read_orders(any_data)[ORDER_FEATURES].fillna(-1)
    dropped = {}
    while (
        highest_vif := max(
            (vifs := reference_vif(features.drop(columns=list(dropped)))).values()
        )
    ) > 10:
        dropped[
            max(name for name in vifs if vifs[name] >= highest_vif * (1 - 1e-6))
        ] = highest_vif
    report = to_pandas(selection.stepwise_vif_elimination(spark, any_data)).set_index(
        "feature"
    )
    assert report.dropped_in.dropna().sort_values().index.tolist() == list(dropped)
    assert report.vif.dropna().to_dict() == pytest.approx(vifs | dropped, rel=1e-6)


def test_user_feature_vif_matches_reference(spark, any_data):
    features, _ = read_users(any_data)
    report = to_pandas(selection.user_feature_vif(spark, any_data)).set_index("feature")
    expected = reference_vif(features, every=12)
    assert report.vif[list(expected)].to_dict() == pytest.approx(expected, rel=1e-6)
    assert (report.kept != (report.index.str.startswith("l") & (report.vif > 10))).all()


def test_lasso_ranks_by_signed_or_absolute_coefficient(spark, cube):
    moments = Moments.of_columns(cube, cube.columns)
    signed_df = build_lasso_report(spark, moments, "y", n_features=2)
    assert [row[3] for row in sorted(signed_df.collect())] == pytest.approx(
        [1.999, -2.999, 0]
    )
    assert select_ranked_features(cube, signed_df, ["y"]).columns == ["a", "c", "y"]
    absolute_df = build_lasso_report(
        spark, moments, "y", n_features=9, rank_by="absolute"
    )
    assert select_ranked_features(cube, absolute_df, []).columns == ["b", "a", "c"]


def test_lasso_fits_satisfy_optimality_conditions(spark, any_data):
    orders = read_orders(any_data).query("label in (0, 1)")
    report = to_pandas(selection.lasso_select(spark, any_data))
    assert_optimal_lasso(
        report, orders[ORDER_FEATURES].fillna(-1), orders.label, n_kept=10
    )
    report = to_pandas(selection.lasso_select_user_features(spark, any_data))
    assert_optimal_lasso(report, *read_users(any_data), n_kept=100)


def test_order_feature_preparation_matches_pandas(spark, any_data, folder):
    orders = (
        read_orders(any_data)
        .query("label in (0, 1)")
        .set_index("order_id")
        .sort_index()
    )
    features = orders.drop(columns=["label", "target"])
    codes = pd.read_parquet(f"{any_data}/value_codes.parquet")
    for name in ("channel", "device"):
        features[name] = (
            features[name]
            .map(codes[codes.col_name == name].set_index("raw_value").new_code)
            .fillna(1)
        )
    features = features.mask(features == -1)
    for prefix, agg_func in {
        "als_week_": "sum",
        "als_month_": "sum",
        "sl_phone_": "min",
        "sl_card_": "min",
    }.items():
        feature_group = features.filter(regex=f"^{prefix}")
        features = features.drop(columns=feature_group.columns).assign(
            **{f"{prefix}ttl": feature_group.agg(agg_func, axis=1)}
        )
    for name, values in features.items():
        fill_value = values.median() if values.nunique() > 6 else values.mode().min()
        should_impute = values.notna().mean() > 0.8 and not name.startswith(
            ("als_", "sl_", "report")
        )
        features[name] = values.fillna(fill_value if should_impute else -1)
    correlated = standardise(features).loc[
        :, lambda scaled: scaled.corrwith(orders.label).abs() > 0.001
    ]
    selected_cols = sorted(
        name for name, vif in reference_vif(correlated).items() if vif <= 10
    )

    prepared = to_pandas(
        order_scoring.order_feature_preparation(spark, any_data, folder.root)
    ).sort_values("order_id")
    assert (
        prepared.features.iloc[0].tolist() == selected_cols == Fills.load(folder).names
    )
    np.testing.assert_allclose(
        np.stack(prepared.vals), features[selected_cols], rtol=1e-12
    )
    assert folder.read_table("prepared_orders").columns == [
        "order_id",
        "label",
        *selected_cols,
    ]
    assert set(to_pandas(folder.read_table("dropped_features")).feature) == set(
        features
    ) - set(selected_cols)
