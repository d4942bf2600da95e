"""Tests for stored-model jobs: incremental delivery scoring and scoring from a model file loaded by each worker."""

import os
import shutil
import threading
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from buyodds.plans import ingest, networks
from buyodds.sources import batch_log
from buyodds.sources.schemas import ATTRIBUTES
from tests.support import (
    assert_tables_equal,
    to_pandas,
    read_text_files,
    to_sorted_tuples,
)

HEADER = "\t".join(["USRID", *map(str.upper, ATTRIBUTES)])


def make_attribute_line(user_id: int, value: float) -> str:
    return "\t".join(map(str, [user_id, *[value] * 30]))


# Synthetic deliveries with malformed lines. The first has a duplicate user, a user with no events, and orphan events.
INITIAL_DELIVERIES = {
    "a/test_agg.csv": [
        HEADER,
        make_attribute_line(1, 9),
        make_attribute_line(2, 0.25),
        make_attribute_line(1, 0.5),
        "1\tshort",
    ],
    "a/test_log.csv": [
        "USRID\tEVT_LBL",
        "1\t5-6-7",
        "1\t5-6-7",
        "3\t1-1-1",
        "1\tbad",
        "1\t2-3-4",
    ],
    "a/train_agg.csv": [HEADER, make_attribute_line(8, 1)],
    "events only/test_log.csv": ["USRID\tEVT_LBL", "1\t9-9-9", "x\t9-9-9"],
}
EDGE_CASE_DELIVERY_NAMES = ("b", "007", "", "2024/03 ü+%41=x")
LATER_DELIVERIES = {
    f"{name}/test_agg.csv": [HEADER, make_attribute_line(1, 0.25)]
    for name in EDGE_CASE_DELIVERY_NAMES
}


@pytest.fixture
def data_dir(tiny_data, tmp_path):
    for name in ("hybrid_weights", "hybrid_features"):
        shutil.copyfile(f"{tiny_data}/{name}.parquet", tmp_path / f"{name}.parquet")
    return tmp_path


def run_delivery_scoring(
    spark, data_dir: Path, folder, files: dict[str, list[str]]
) -> list[tuple]:
    rows = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    pd.DataFrame(rows, columns=["file_name", "line_no", "line_text"]).to_parquet(
        data_dir / "delivery_lines.parquet"
    )
    return to_sorted_tuples(
        ingest.delivery_scoring_job(spark, str(data_dir), folder.root)
    )


def test_delivery_scoring_matches_table_scoring_for_accepted_lines(
    spark, data_dir, folder
):
    users_pdf = pd.DataFrame(
        {"usrid": [1, 2], **dict.fromkeys(ATTRIBUTES, [0.5, 0.25])}
    )
    users_pdf.to_parquet(data_dir / "test_agg.parquet")
    events_pdf = pd.DataFrame(
        {"seq": [1, 2, 3], "usrid": 1, "evt_lbl": ["5-6-7", "5-6-7", "2-3-4"]}
    )
    events_pdf.to_parquet(data_dir / "test_log.parquet")
    expected = to_sorted_tuples(networks.stored_hybrid_scores(spark, str(data_dir)))
    assert run_delivery_scoring(spark, data_dir, folder, INITIAL_DELIVERIES) == [
        ("a", user_id, pytest.approx(score)) for user_id, score in expected
    ]
    [partition_dir] = Path(folder.root).glob("published/*/*/scores/delivery=a")
    assert read_text_files(partition_dir, "\t").set_index(
        "USRID"
    ).RST.to_dict() == pytest.approx(dict(expected))
    quarantine_df = ingest.open_delivery_results(spark, folder.root).read("quarantine")
    assert sorted(to_pandas(quarantine_df).reason) == [
        "bad_code",
        "bad_user",
        "field_count",
    ]


def test_deliveries_are_published_atomically_and_exactly_once_across_failures_and_reruns(
    spark, data_dir, folder, monkeypatch
):
    initial_scores = run_delivery_scoring(spark, data_dir, folder, INITIAL_DELIVERIES)
    results_log = ingest.open_delivery_results(spark, folder.root)
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(batch_log.storage, "touch")
        run_delivery_scoring(
            spark, data_dir, folder, INITIAL_DELIVERIES | LATER_DELIVERIES
        )
    assert to_sorted_tuples(results_log.read("scores")) == initial_scores
    modified_files = {"a/test_agg.csv": [HEADER, make_attribute_line(5, 1), "bad"]}
    all_scores = run_delivery_scoring(
        spark, data_dir, folder, INITIAL_DELIVERIES | modified_files | LATER_DELIVERIES
    )
    # Events are scoped to their delivery, so user 1 in later deliveries scores the same as user 2 in the first.
    assert all_scores == sorted(
        [
            *initial_scores,
            *(
                (name, 1, pytest.approx(initial_scores[1][2]))
                for name in EDGE_CASE_DELIVERY_NAMES
            ),
        ]
    )
    assert run_delivery_scoring(spark, data_dir, folder, LATER_DELIVERIES) == all_scores
    assert results_log.next_batch() == 2 and results_log.read("quarantine").count() == 3


def test_delivery_scoring_reads_files_from_directory(spark, data_dir):
    (data_dir / "deliveries/b").mkdir(parents=True)
    (data_dir / "deliveries/b/test_log.csv").write_text("USRID\tEVT_LBL\n")
    assert to_sorted_tuples(ingest.delivery_scoring_job(spark, str(data_dir))) == []
    (data_dir / "deliveries/b/test_agg.csv").write_text(
        "\n".join(LATER_DELIVERIES["b/test_agg.csv"])
    )
    assert [
        row[:2]
        for row in to_sorted_tuples(ingest.delivery_scoring_job(spark, str(data_dir)))
    ] == [("b", 1)]


def test_worker_loaded_network_matches_driver_loaded_network(spark, tiny_data):
    scores_df = networks.score_with_model_file(spark, tiny_data, batch_size=7)
    assert_tables_equal(scores_df, networks.stored_network_scores(spark, tiny_data))


def test_unpicklable_model_is_loaded_once_per_worker_from_snapshot(
    spark, tiny_data, tmp_path
):
    load_log_path = tmp_path / "loads"
    model_file = tmp_path / "model.txt"

    def load_model(path: str):
        with load_log_path.open("a") as log_file:
            print(os.getpid(), file=log_file)
        lock = threading.Lock()
        factor = float(Path(path).read_text())

        def predict(*inputs: np.ndarray) -> np.ndarray:
            with lock:
                return factor * networks.position_weighted_model(*inputs)

        return predict

    model_file.write_text("0.5")
    scores_df = networks.score_with_model_file(
        spark, tiny_data, str(model_file), load_model, batch_size=3
    )
    model_file.write_text("replaced")
    expected_df = networks.score_with_supplied_model(spark, tiny_data).selectExpr(
        "usrid", "rst / 2 AS rst"
    )
    for _ in range(2):
        assert_tables_equal(scores_df.select("*"), expected_df)
    worker_pids = load_log_path.read_text().split()
    assert (
        len(worker_pids) == len(set(worker_pids))
        and str(os.getpid()) not in worker_pids
    )


def test_model_directory_is_distributed_intact_as_single_file(
    spark, planted_data, tmp_path, monkeypatch
):
    original_add_file = spark.sparkContext.addFile
    model_dir = tmp_path / "model [1]"

    def fake_cluster_add_file(path: str, recursive: bool = False) -> None:
        assert not Path(
            path.removeprefix("file:")
        ).is_dir(), "A cluster refuses local folders"
        original_add_file(path, recursive)

    def load_model(path: str):
        factor = (
            float(Path(path, "parts", "_factor").read_text())
            * Path(path, "empty").is_dir()
        )
        return lambda *inputs: factor * networks.position_weighted_model(*inputs)

    for name in ("parts", "empty"):
        (model_dir / name).mkdir(parents=True)
    (model_dir / "parts" / "_factor").write_text("0.5")
    monkeypatch.setattr(spark.sparkContext, "addFile", fake_cluster_add_file)
    expected_df = networks.score_with_supplied_model(spark, planted_data).selectExpr(
        "usrid", "rst / 2 AS rst"
    )
    assert_tables_equal(
        networks.score_with_model_file(spark, planted_data, str(model_dir), load_model),
        expected_df,
    )
