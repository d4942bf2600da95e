"""Tests for pipeline stages on handcrafted rows, stage persistence, and the order model built from the stages."""

import os
import shutil

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression
from buyodds.plans import order_scoring
from buyodds.runtime import create_small_dataframe
from buyodds.sources.tables import read_tables
from tests.support import assert_tables_equal, to_pandas, pairwise_auc, to_sorted_tuples

KEYS = ["id", "label"]
ROWS = [
    (1, 0, "web", 1.0, 2.0, 5.0, 3.0, 0.0, 7.0),
    (2, 1, "app", -1.0, 4.0, 5.0, 6.0, 1.0, 7.0),
    (3, 1, "App", None, None, 9.0, 6.0, 2.0, 7.0),
    (4, 0, None, 3.0, float("nan"), 5.0, 9.0, 1.0, 7.0),
    (5, 1, "app", 2.0, 2.0, 8.0, 3.0, 0.0, 7.0),
    (6, 0, "web", 0.0, 1.0, -1.0, None, None, 7.0),
]
SCHEMA = "id int, label int, channel string, x_a double, x_b double, age double, term double, tier double, same double"


@pytest.fixture(scope="module")
def rows(spark):
    return create_small_dataframe(spark, ROWS, SCHEMA)


def test_scoring_job_uses_prepared_features_for_train_and_new_orders(
    spark, tiny_data, tmp_path, folder
):
    data_dir = tmp_path / "data"
    data_dir.mkdir()
    for name in ("order_features", "value_codes"):
        shutil.copyfile(f"{tiny_data}/{name}.parquet", data_dir / f"{name}.parquet")
    # Reuse labelled orders as new orders, with each row duplicated and the column order reversed.
    labelled_pdf = (
        pd.read_parquet(data_dir / "order_features.parquet")
        .query("label in (0, 1)")[:40]
        .iloc[:, ::-1]
    )
    pd.concat([labelled_pdf, labelled_pdf]).drop(
        columns=["label", "target"]
    ).to_parquet(data_dir / "new_orders.parquet", index=False)
    classifier = {"type": "LogisticRegression", "regParam": 0.1, "maxIter": 10}
    result_df = order_scoring.order_scoring_job(
        spark, str(data_dir), folder.root, classifier
    )
    prepared_df = result_df.where("side = 'train'").select(
        "order_id", "label", "features", "vals"
    )
    assert_tables_equal(
        prepared_df, order_scoring.order_feature_preparation(spark, tiny_data)
    )
    scores_pdf = to_pandas(result_df).set_index(["side", "order_id"]).sort_index()
    train_pdf = scores_pdf.loc["train"]
    new_pdf = scores_pdf.loc["new"]
    holdout_pdf = scores_pdf[scores_pdf.held_out.eq(True)]
    assert (
        len(new_pdf) == 40
        and new_pdf.risk.tolist() == train_pdf.risk[new_pdf.index].tolist()
        and new_pdf.label.isna().all()
    )
    assert len(train_pdf) - len(holdout_pdf) == int(0.7 * len(train_pdf))
    run_bundle = folder.bundle("run")
    assert run_bundle.read_table("held_out_summary").first().auc == pytest.approx(
        pairwise_auc(holdout_pdf.label, holdout_pdf.risk)
    )
    for name in ("order_features", "value_codes"):
        os.remove(data_dir / f"{name}.parquet")
    rescored_df = order_scoring.saved_order_scores(spark, str(data_dir), folder.root)
    assert (
        to_sorted_tuples(rescored_df)
        == to_sorted_tuples(run_bundle.read_table("new_order_risks"))
        == list(new_pdf.risk.items())
    )


def test_saving_model_preserves_scores_and_replaces_previous_model(
    spark, tiny_data, folder
):
    orders_df, value_codes_df, new_orders_df = read_tables(
        spark, tiny_data, "order_features", "value_codes", "new_orders"
    )
    for classifier in (
        LogisticRegression(maxIter=2),
        {"type": "GBTClassifier", "maxIter": 3},
    ):
        fitted_model, _ = order_scoring.fit_order_model(
            orders_df, value_codes_df, classifier, 1, folder.root
        )
    reloaded_model = order_scoring.load_order_model(spark, folder.root)
    fitted_scores, reloaded_scores = (
        to_sorted_tuples(order_scoring.score_orders(model, new_orders_df))
        for model in (fitted_model, reloaded_model)
    )
    assert (
        fitted_scores == reloaded_scores and reloaded_model.stages[-1].getNumTrees == 3
    )
    conflicting_cols_df = new_orders_df.selectExpr(
        "*", "'x' AS features", "'x' AS probability", "'x' AS prediction"
    )
    assert (
        to_sorted_tuples(
            order_scoring.score_orders(reloaded_model, conflicting_cols_df)
        )
        == reloaded_scores
    )


def test_default_order_model_meets_auc_threshold_on_largest_sample(spark):
    scores_df = order_scoring.order_scoring_job(
        spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    )
    holdout_pdf = to_pandas(scores_df.where("held_out"))
    assert (
        pairwise_auc(holdout_pdf.label, holdout_pdf.risk) >= 0.72
        and np.isfinite(np.stack(holdout_pdf.vals)).all()
    )
