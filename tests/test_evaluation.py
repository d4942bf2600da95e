"""Test ranking metrics, thresholds and blending against their definitions."""

from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from buyodds.operators import roc, thresholds
from buyodds.plans import evaluation, evaluation_sql
from buyodds.runtime import create_small_dataframe
from tests.support import (
    assert_tables_equal,
    to_pandas,
    pairwise_auc,
    read_text_files,
    run_sql,
    to_sorted_tuples,
)


def make_scored_runs_df(spark, **runs):
    rows = [
        (name, *row)
        for name, run in runs.items()
        for row in zip(*(column.tolist() for column in run), strict=True)
    ]
    return create_small_dataframe(
        spark, rows, "run string, label int, net_score double, tree_score double"
    )


def reference_blend_aucs(labels, net_scores, tree_scores) -> np.ndarray:
    return np.array(
        [
            pairwise_auc(
                labels, net_scores * (i * 0.001) + tree_scores * (1 - i * 0.001)
            )
            for i in range(1000)
        ]
    )


def test_metrics_match_known_values_with_tied_scores(spark):
    df = create_small_dataframe(
        spark,
        [(1, 0.9), (1, 0.7), (0, 0.7), (1, 0.4), (0, 0.3), (0, 0.1)],
        "label int, score double",
    )
    assert tuple(roc.auc_ks(df).first()) == pytest.approx((3, 3, 5 / 6, 2 / 3, 0.4))
    assert to_sorted_tuples(
        thresholds.sweep_thresholds(df)
        .where("step = 40")
        .select("tp", "fp", "fn", "tn")
    ) == [(2, 1, 1, 2)]
    assert thresholds.compute_recommended_threshold(df).first().pass_ratio == 0.5
    assert tuple(thresholds.compute_error_metrics(df).first()) == pytest.approx(
        (6, 0.418330, 0.507389, 2 / 3), abs=1e-6
    )


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.integers(0, 1), st.floats(-2, 2, width=16)),
        min_size=10,
        max_size=60,
    )
)
def test_auc_matches_pairwise_definition(spark, rows):
    rows = [*rows, (0, 0.0), (1, -0.0)]
    summary = roc.auc_ks(
        create_small_dataframe(spark, rows, "label int, score double")
    ).first()
    assert summary.auc == pytest.approx(pairwise_auc(*zip(*rows, strict=True)))


def test_pair_counts_stay_exact_beyond_bigint_range(spark):
    rows = [(0.9, 3 * 10**12, 10**12), (0.1, 10**12, 3 * 10**12)]
    counts_df = create_small_dataframe(
        spark, rows, "score double, pos bigint, neg bigint"
    )
    assert tuple(
        roc.summarise_roc_points(roc.compute_roc_points(counts_df)).first()
    ) == (4 * 10**12, 4 * 10**12, 0.75, 0.5, 0.9)


def test_approx_metrics_handle_clustered_scores_ties_and_rare_positives(spark):
    df = spark.range(60_000).selectExpr(
        "int(rand(1) < 0.2) AS common", "int(id < 5) AS rare", "randn(2) AS noise"
    )
    cases_df = df.selectExpr(
        """stack(3, 'crowded', common, 0.5D + (common + noise) * 1e-9, 'tied', common, rint(common + noise),
                    'rare', rare, rare + noise) AS (run, label, score)"""
    )
    exact, approx = (
        to_pandas(metric_fn(cases_df, ["run"])).set_index("run")
        for metric_fn in (roc.auc_ks, roc.sketched_auc_ks)
    )
    assert ((approx - exact[approx.columns]).abs() <= 0.0012).all(axis=None)


def test_approx_report_is_within_tolerance_of_exact_report(spark, any_data):
    exact = to_pandas(run_sql(any_data, evaluation_sql.EVALUATION_SUMMARY)).sort_values(
        ["run_name", "model"]
    )
    approx = to_pandas(evaluation.approx_auc_ks(spark, any_data)).sort_values(
        ["run_name", "model"]
    )
    metric_cols = ["n", "positives", "auc", "ks"]
    np.testing.assert_allclose(
        approx.eval("n = positives + negatives")[metric_cols],
        exact[metric_cols],
        atol=0.0012,
    )


def test_approx_blend_weight_is_exact_for_small_runs(spark, awkward_data):
    best_weight_sql = f"SELECT run_name, weight, auc FROM ({evaluation_sql.BLEND_WEIGHT_SEARCH}) WHERE is_best"
    assert to_sorted_tuples(
        evaluation.approx_blend_weight(spark, awkward_data).drop("n")
    ) == to_sorted_tuples(run_sql(awkward_data, best_weight_sql))


def test_evaluation_report_writes_threshold_table(spark, tiny_data, folder):
    evaluation.evaluation_report(spark, tiny_data, folder.root)
    assert_tables_equal(
        folder.read_table("thresholds"),
        run_sql(tiny_data, evaluation_sql.THRESHOLD_SWEEP),
    )


def test_run_history_is_append_only(spark, tiny_data, folder):
    first = to_sorted_tuples(
        evaluation.append_run_history(spark, tiny_data, folder.root)
    )
    second = to_sorted_tuples(
        evaluation.append_run_history(spark, tiny_data, folder.root)
    )
    assert second == first + [(entry_no + 2, *rest) for entry_no, *rest in first]


def test_write_predictions_overwrites_previous_output(
    spark, awkward_data, tiny_data, folder
):
    evaluation.write_predictions(spark, awkward_data, folder.root)
    published = to_pandas(
        evaluation.write_predictions(spark, tiny_data, folder.root)
    ).query("file_format == 'tsv'")
    bundle = folder.bundle("predictions")
    runs = to_sorted_tuples(bundle.read_table("runs"))
    assert len(list(Path(bundle.path("predictions_tsv")).glob("run=*"))) == len(runs)
    for run, name in runs:
        written = read_text_files(f"{bundle.path('predictions_tsv')}/run={run}", "\t")
        expected = published[published.run_name == name]
        assert (
            written.set_index("USRID").RST.to_dict()
            == expected.set_index("usrid").rst.to_dict()
        )


def test_failed_write_preserves_committed_predictions(
    spark, tiny_data, folder, monkeypatch
):
    def get_committed_paths() -> list[str]:
        return [
            folder.bundle("predictions").path(name)
            for name in ("runs", "predictions_tsv", "predictions_csv")
        ]

    def fail_on_csv(self, name, *args, **kwargs):
        if name == "predictions_csv":
            raise OSError("no space left")
        write_text(self, name, *args, **kwargs)

    evaluation.write_predictions(spark, tiny_data, folder.root)
    paths_before = get_committed_paths()
    write_text = type(folder).write_text
    monkeypatch.setattr(type(folder), "write_text", fail_on_csv)
    with pytest.raises(OSError, match="no space left"):
        evaluation.write_predictions(spark, tiny_data, folder.root)
    assert get_committed_paths() == paths_before
