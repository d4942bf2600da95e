"""Tests that run jobs on small synthetic datasets and compare against hand-computed results."""

import math

import pandas as pd
import pytest

from buyodds.plans import (
    evaluation,
    events,
    ingest,
    order_columns,
    selection,
    user_tables,
)
from buyodds.sources.schemas import ATTRIBUTES
from tests.support import to_pandas, to_sorted_tuples

DELIVERY_FILES = {
    "d1/train_agg.csv": [
        "USRID\t" + "\t".join(f"V{n}" for n in range(1, 31)),
        "1" + "\t9" * 30,
        "2" + "\tNA" * 30,
    ],
    "d2/train_agg.csv": [
        "USRID\t" + "\t".join(f"V{n}" for n in range(1, 31)),
        "1" + "\t0.5" * 30,
        "3" + "\t1" * 30,
    ],
    "d1/train_flg.csv": ["USRID\tFLAG", "1\t0", "2\t0", "1\t1", "4\t1"],
    "d1/train_log.csv": ["EVT_LBL\tUSRID", "10-2-3\t1", "9-2-3\t1", "9-2\t2"],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("worked")
    delivery_rows = [
        (name, line_no, line)
        for name, lines in DELIVERY_FILES.items()
        for line_no, line in enumerate(lines, 1)
    ]
    scores = {"net_score": [0.9, 0.7, 0.7, 0.4, 0.3, 0.1], "tree_score": 0.5}
    event_codes = ["7-1-1", "7-1-1", "7-1-2", "8-1-2", "8-1-2", "x"]
    zero_attributes = dict.fromkeys(ATTRIBUTES[1:], 0.0)
    tables = {
        "train_agg": {
            "usrid": [1, 2, 3, 4, 4, 5],
            "v1": [4.0, 2, 3, 1, 1, 0],
            **zero_attributes,
        },
        "train_flg": {"usrid": [1, 2, 3, 4, 9], "flag": [1, 1, 0, 0, 1]},
        "train_log": {
            "seq": range(6),
            "usrid": [1, 1, 2, 3, 8, 4],
            "evt_lbl": event_codes,
        },
        "test_agg": {"usrid": [5, 6], "v1": [3.0, 5], **zero_attributes},
        "test_log": {"seq": [0], "usrid": [6], "evt_lbl": ["7-1-1"]},
        "scored_rows": {
            "usrid": range(6),
            "run_name": "run",
            "label": [1, 1, 0, 1, 0, 0],
            **scores,
        },
        "delivery_lines": dict(
            zip(
                ("file_name", "line_no", "line_text"),
                zip(*delivery_rows, strict=True),
                strict=True,
            )
        ),
        "order_features": {
            "order_id": range(40),
            "label": [0, 1] * 20,
            "target": [0, 1] * 20,
            "telling": [0.0, 3, 1, 4] * 10,
            "twice": [0.0, 6, 2, 8] * 10,
            "unrelated": [0.0, 0, 0, 0, 1, 1, 1, 1] * 5,
            "constant": 2.0,
        },
    }
    for name, columns in tables.items():
        pd.DataFrame(columns).to_parquet(base_dir / f"{name}.parquet")
    return str(base_dir)


def test_interpolated_roc_is_linear_across_ties_and_uses_max_tpr_at_steps(
    spark, data_dir
):
    tpr = (
        to_pandas(evaluation.roc_interpolated(spark, data_dir))
        .set_index(["model", "step"])
        .tpr
    )
    assert tpr["net"][[0, 11, 32, 33, 99]].tolist() == pytest.approx(
        [1 / 3, 4 / 9, 65 / 99, 1, 1]
    )
    assert tpr["tree", 50] == pytest.approx(50 / 99)


def test_pass_ratio_cutoff_includes_all_tied_scores(spark, data_dir):
    cutoffs_df = evaluation.pass_ratio_cuts(spark, data_dir).where(
        "model = 'net' AND percent IN (16, 17, 51)"
    )
    expected = [
        (16, 0.9, 1 / 6, 1, 1 / 3, 2),
        (17, 0.7, 1 / 2, 2 / 3, 2 / 3, 4 / 3),
        (51, 0.4, 2 / 3, 3 / 4, 1, 3 / 2),
    ]
    assert [row[2:] for row in to_sorted_tuples(cutoffs_df)] == list(
        map(pytest.approx, expected)
    )


def test_auc_and_ks_are_computed_per_feature(spark, data_dir):
    metrics = {
        row[0]: row[1:] for row in selection.feature_auc_ks(spark, data_dir).collect()
    }
    assert [metrics[name] for name in ("v1", "l1_7", "l1_8", "l3_2")] == [
        (0.75, 0.5),
        (1, 1),
        (0.25, 0),
        (0.5, 0),
    ]


def test_feature_shift_is_probability_that_scoring_value_exceeds_training_value(
    spark, data_dir
):
    shifts = dict(selection.scoring_feature_shift(spark, data_dir).collect())
    assert (shifts["v1"], shifts["l1_8"]) == (6.5 / 8, 3 / 8)


def test_count_screening_treats_missing_tokens_as_zero(spark, data_dir):
    results = {
        row[0]: row[1:]
        for row in selection.count_feature_screening(spark, data_dir).collect()
    }
    assert results["f_l1_7"] == (pytest.approx(3 / math.sqrt(11)), True) and results[
        "f_l3_2"
    ] == (0, False)


def test_integrity_report_counts_duplicate_and_unmatched_records(spark, data_dir):
    report = to_sorted_tuples(user_tables.input_integrity_report(spark, data_dir))
    assert report == [
        ("test", 2, 0, 1, 1, 1, 0, 0, None, None),
        ("train", 5, 1, 1, 2, 6, 1, 1, 1, 1),
    ]


def test_delivery_features_use_latest_attributes_and_label(spark, data_dir):
    assert to_sorted_tuples(ingest.delivery_feature_table(spark, data_dir)) == [
        (1, 1, [0.5] * 30, ["l1_9", "l1_10", "l2_2", "l3_3"], [1, 1, 2, 2]),
        (2, 0, [-1] * 30, [], []),
    ]


def write_tables(path, **tables: dict) -> str:
    for name, columns in tables.items():
        pd.DataFrame(columns).to_parquet(path / f"{name}.parquet")
    return str(path)


def test_vocabulary_alignment_classifies_tokens_per_level(spark, tmp_path):
    train_log = {"seq": [1, 2, 3], "usrid": 1, "evt_lbl": ["1-2-3", "1-2-3", "9-9"]}
    input_dir = write_tables(
        tmp_path,
        train_log=train_log,
        test_log={"seq": [1], "usrid": 2, "evt_lbl": "01-3-3"},
    )
    expected = [
        (1, 1, 2, 1, "shared"),
        (2, 2, 2, 0, "filled"),
        (2, 3, 0, 1, "dropped"),
        (3, 3, 2, 1, "shared"),
    ]
    assert (
        to_sorted_tuples(events.vocabulary_alignment_report(spark, input_dir))
        == expected
    )


def test_active_users_require_valid_event_in_same_split(spark, data_dir):
    active_users = to_sorted_tuples(
        events.active_users(spark, data_dir).select("side", "usrid", "v1")
    )
    assert active_users == [
        ("test", 6, 5),
        ("train", 1, 4),
        ("train", 2, 2),
        ("train", 3, 3),
    ]


def test_quality_report_assigns_one_outcome_per_data_line(spark, data_dir):
    assert to_sorted_tuples(ingest.delivery_quality_report(spark, data_dir)) == [
        ("d1/train_agg.csv", "accepted", 2),
        ("d1/train_flg.csv", "accepted", 4),
        ("d1/train_log.csv", "accepted", 2),
        ("d1/train_log.csv", "bad_code", 1),
        ("d2/train_agg.csv", "accepted", 2),
    ]


def test_train_and_test_share_screened_count_features(spark, data_dir):
    users = {
        (row.side, row.usrid): row
        for row in selection.screened_user_features(spark, data_dir).collect()
    }
    assert {tuple(row.features) for row in users.values()} == {
        (*ATTRIBUTES, "f_l1_7", "f_l1_8", "f_l2_1", "f_l3_1")
    }
    counts = [
        users[key].vals[30:]
        for key in [("train", 1), ("train", 3), ("test", 5), ("test", 6)]
    ]
    assert counts == [[2, 0, 2, 2], [0, 1, 1, 0], [0, 0, 0, 0], [1, 0, 1, 1]]


def test_numeric_values_are_recoded_by_exact_match(spark, data_dir):
    recoded_df = order_columns.recode_numeric_values(
        spark, data_dir, {"telling": {0: 7, 3: 8, 4.5: 9}, "absent": {1: 2}}
    )
    assert recoded_df.columns == ["order_id", "telling"] and to_sorted_tuples(
        recoded_df
    )[:4] == [(0, 7), (1, 8), (2, 1), (3, 1)]


def test_saved_fill_values_apply_to_batch_with_schema_drift(spark, tmp_path):
    features = {
        "many": [1.0, 2, 3, 4, 5, 6, 7, 80],
        "flat": 1.0,
        "few": [2.0, 2, 2, 1, 1, 1, 9, -1],
    }
    new_orders = {"extra": 5.0, "few": [-1.0, 4, 4], "order_id": [1, 2, 2]}
    orders = {"order_id": range(8), "label": 0, "target": 0, **features}
    transformed_df = order_columns.apply_saved_feature_state(
        spark, write_tables(tmp_path, order_features=orders, new_orders=new_orders)
    )
    assert to_sorted_tuples(transformed_df) == [
        (1, ["many", "few"], [4.5, 1]),
        (2, ["many", "few"], [4.5, 4]),
    ]


def test_blend_applies_smallest_optimal_weight_to_all_users(spark, tmp_path):
    # The buyer outranks the non-buyer when w > 0.5 * (1 - w), which first holds at w = 0.334.
    scores = {"net_score": [1, 0, 0.5], "tree_score": [0, 0.5, 1]}
    input_dir = write_tables(
        tmp_path,
        scored_rows={
            "usrid": [1, 2, 3],
            "run_name": "run",
            "label": [1, 0, -1],
            **scores,
        },
    )
    blended_rows = [
        row[1:] for row in to_sorted_tuples(evaluation.blend_scores(spark, input_dir))
    ]
    assert blended_rows == list(
        map(pytest.approx, [(1, 0.334, 0.334), (2, 0.334, 0.333), (3, 0.334, 0.833)])
    )


@pytest.mark.parametrize(
    ("job", "choices"),
    [
        (selection.drop_constant_columns, [{"telling", "twice", "unrelated"}]),
        (selection.pearson_filter, [{"telling", "twice"}]),
        (selection.pearson_significance_filter, [{"telling", "twice"}]),
        (
            selection.stepwise_vif_elimination,
            [{feature, "unrelated", "constant"} for feature in ("telling", "twice")],
        ),
        (selection.lasso_select, [{"telling", "twice", "unrelated", "constant"}]),
    ],
)
def test_feature_selection_writes_all_rows_with_selected_features(
    spark, data_dir, folder, job, choices
):
    job(spark, data_dir, folder.root)
    selected_df = folder.read_table("selected_features")
    assert (
        set(selected_df.columns) ^ {"order_id", "label", "target"} in choices
        and selected_df.count() == 40
    )
