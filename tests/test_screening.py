"""Test four-stage feature selection against NumPy and on synthetic tables."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from buyodds import cli
from buyodds.operators.screening import ScreeningThresholds
from buyodds.plans import selection, user_tables
from tests.support import to_pandas, to_sorted_tuples

LIMITS = ScreeningThresholds(
    min_correlation=0.02, max_p_value=0.05, max_vif=5, max_features=1
)


@pytest.fixture(scope="module")
def table(spark):
    """Build a DataFrame from orthogonal cosine waves so that every correlation is known."""
    basis = [
        np.cos(2 * np.pi * frequency * np.arange(64) / 64) for frequency in range(1, 8)
    ]
    columns = {
        "up": basis[0],
        "down": -basis[1],
        "twin.a": basis[2],
        "twin.b": basis[2] + 0.1 * basis[3],
        "faint": basis[4],
        "none": basis[5],
    }
    target = basis[0] + basis[1] + basis[2] + 0.1 * basis[4] + basis[6]
    return spark.createDataFrame(
        pd.DataFrame({"id": range(64), "note": "x", **columns, "flat": 3, "y": target})
    )


def verdicts(df, thresholds: ScreeningThresholds, output_dir=None) -> pd.DataFrame:
    return to_pandas(
        selection.select_features(df, "y", ["id"], output_dir, thresholds)
    ).set_index("feature")


def test_report_records_rejection_stage_and_omits_later_stage_metrics(table, folder):
    report = verdicts(table, LIMITS, folder.root)
    stages = [
        "kept",
        "lasso",
        "collinear",
        "collinear",
        "correlation",
        "correlation",
        "constant",
    ]
    assert report.verdict.tolist() == stages
    assert report.notna().sum(axis=1).tolist() == [6, 6, 4, 4, 3, 3, 1]
    assert report.r["up"] == pytest.approx(4.01**-0.5) and report.vif[
        "twin.a"
    ] == pytest.approx(101)
    assert report.coefficient[:2].tolist() == pytest.approx(
        [0.5**0.5 - 0.001, 0.001 - 0.5**0.5]
    )
    bundle = folder.bundle("selection")
    assert bundle.read_table("selected_features").columns == ["up", "id", "y"]
    assert (
        to_sorted_tuples(bundle.read_table("kept_columns")) == [(1, "up")]
        and bundle.read_table("verdicts").count() == 7
    )


@pytest.mark.parametrize(
    ("changes", "kept"),
    [
        ({"max_p_value": None}, {"up", "down", "faint"}),
        (
            {"max_p_value": None, "min_correlation": None},
            {"up", "down", "faint", "none"},
        ),
        ({"vif_mode": "suffix", "vif_patterns": [".b"]}, {"up", "down", "twin.a"}),
        ({"max_vif": 200}, {"up", "down", "twin.a", "twin.b"}),
        ({"min_correlation": 0.9}, set()),
    ],
)
def test_thresholds_are_configurable(table, changes, kept):
    report = verdicts(table, replace(LIMITS, max_features=9, **changes))
    assert set(report.index[report.verdict == "kept"]) == kept


def test_selects_no_features_with_too_few_rows_or_constant_label(table):
    assert set(verdicts(table.where("false"), LIMITS).verdict) == {"constant"}
    for df in (table.where("id < 2"), table.drop("y").selectExpr("*", "1 AS y")):
        report = verdicts(df, LIMITS).drop("flat")
        assert set(report.verdict) == {"correlation"} and report.r.isna().all()


@pytest.mark.parametrize(
    "limit", [{"vif_mode": "regex"}, {"rank_by": "size"}, {"penalty": -1}]
)
def test_invalid_thresholds_raise_value_error(limit):
    with pytest.raises(ValueError):
        ScreeningThresholds(**limit)


def test_selection_job_matches_numpy_on_dense_user_table(spark, small_data, folder):
    report = to_pandas(
        selection.feature_selection_job(spark, small_data, folder.root)
    ).set_index("feature")
    user_tables.user_feature_table(spark, small_data, folder.root)
    users = (
        to_pandas(folder.read_table("user_features")).set_index("usrid").sort_index()
    )
    labels = users.flag
    non_constant = users.drop(columns="flag").loc[
        :, lambda features: features.nunique() > 1
    ]
    assert (
        set(report.index[report.verdict != "constant"]) == set(non_constant)
        and len(report) == users.shape[1] - 1
    )
    r = non_constant.corrwith(labels)
    np.testing.assert_allclose(report.r[r.index], r, atol=1e-12)
    assert (
        report.verdict.eq("correlation")
        == (report.r.abs().le(0.001) | report.p_value.gt(0.05))
    ).all()
    scaled = non_constant[report.index[report.vif.notna()]].apply(
        lambda column: (column - column.mean()) / column.std(ddof=0)
    )
    for name in scaled:
        predictors = scaled.drop(columns=name)
        residual_variance = np.mean(
            (scaled[name] - predictors @ np.linalg.lstsq(predictors, scaled[name])[0])
            ** 2
        )
        assert report.vif[name] == (
            np.inf if residual_variance < 1e-6 else pytest.approx(1 / residual_variance)
        )
    ranked = report[report.vif <= 5].sort_values("place")
    assert (
        ranked.coefficient.is_monotonic_decreasing
        and (ranked.verdict.eq("kept") == (ranked.place <= 20)).all()
    )
    neg_gradient = (
        scaled[ranked.index].T
        @ (labels - labels.mean() - scaled[ranked.index] @ ranked.coefficient)
        / len(users)
    )
    assert (
        (neg_gradient - 0.001 * np.sign(ranked.coefficient)).abs()
        <= np.where(ranked.coefficient, 2e-5, 0.00102)
    ).all()
    written = to_pandas(folder.bundle("selection").read_table("selected_features"))
    assert list(written) == [*ranked.index[:20], "usrid", "flag"]
    assert (
        written.set_index("usrid")
        .sort_index()
        .equals(users[[*ranked.index[:20], "flag"]])
    )


def test_cli_can_set_and_disable_thresholds(spark, tiny_data, folder):
    threshold_args = [
        "--max-p-value",
        "null",
        "--max-features",
        "3",
        "--vif-mode",
        "prefix",
        "--vif-patterns",
        '["l"]',
    ]
    cli.main(
        [
            "feature_selection_job",
            "--input",
            tiny_data,
            "--output",
            folder.root,
            *threshold_args,
        ]
    )
    report = to_pandas(folder.read_table("result"))
    assert (
        report.verdict.eq("kept").sum() == 3
        and report.p_value[report.place.notna()].max() > 0.05
    )
    assert report.feature[report.verdict == "collinear"].str.startswith("l").all()
