"""Tests for reading tables and text files and writing results. All malformed lines are synthetic."""

import shutil
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler

from buyodds.plans import (
    events,
    events_sql,
    ingest,
    ingest_sql,
    networks,
    user_tables,
    user_tables_sql,
)
from buyodds.runtime import create_small_dataframe
from buyodds.sources.deliveries import LABEL_FILE_SPEC, parse_lines
from buyodds.sources.delivery_log import DeliveryLog
from buyodds.sources.schemas import REQUIRED_COLUMNS, SchemaError, enforce_schema
from buyodds.sources.tables import read_table
from tests.support import (
    assert_tables_equal,
    run_sql,
    session_settings,
    to_sorted_tuples,
)

SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "20000",
    "spark.sql.files.openCostInBytes": "100",
}


def write_deliveries(base_dir: Path, files: dict[str, list[str]]) -> None:
    for name, lines in files.items():
        path = base_dir / "deliveries" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes("".join(f"{line}\n" for line in lines).encode())


def test_schema_error_lists_missing_and_mistyped_columns(spark):
    log_df = create_small_dataframe(spark, [], "seq bigint, usrid string")
    message = (
        "train_log: column usrid is string, expected bigint; column evt_lbl is absent"
    )
    with pytest.raises(SchemaError, match=message):
        enforce_schema(log_df, REQUIRED_COLUMNS["train_log"], "train_log")


def test_enforce_schema_casts_numeric_types(spark):
    labels_df = enforce_schema(
        create_small_dataframe(spark, [(1, 1)], "usrid int, flag bigint"),
        REQUIRED_COLUMNS["train_flg"],
        "train_flg",
    )
    assert labels_df.dtypes == [("usrid", "bigint"), ("flag", "int")]


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="train_agg"):
        read_table(spark, str(tmp_path), "train_agg")


def test_tsv_and_parquet_inputs_produce_same_results(spark, tiny_data, tmp_path):
    for name in ("train_agg", "train_log", "train_flg", "test_agg", "test_log"):
        table = pq.read_table(f"{tiny_data}/{name}.parquet")
        table = (
            table.sort_by("seq").drop_columns("seq") if name.endswith("log") else table
        )
        lines = [map(str.upper, table.column_names)]
        lines += [
            ("" if value is None else str(value) for value in row.values())
            for row in table.to_pylist()
        ]
        (tmp_path / f"{name}.csv").write_text(
            "".join("\t".join(line) + "\n" for line in lines), encoding="utf-8"
        )
    with session_settings(spark, SMALL_SPLITS_CONF):
        sequences_df = events.padded_sequences(spark, str(tmp_path))
        assert_tables_equal(
            sequences_df, run_sql(tiny_data, events_sql.PADDED_SEQUENCES)
        )
    features_df = user_tables.user_feature_table(spark, str(tmp_path))
    assert_tables_equal(
        features_df, run_sql(tiny_data, user_tables_sql.USER_FEATURE_TABLE)
    )


def test_tsv_null_markers_are_parsed_as_null(spark, tmp_path):
    lines = ["\ufeffFLAG\tUSRID", "1.0\t1", "NA\t2", "\t3", "null\t4", "NaN\t5"]
    (tmp_path / "train_flg.csv").write_bytes(
        "".join(f"{line}\r\n" for line in lines).encode()
    )
    assert to_sorted_tuples(read_table(spark, str(tmp_path), "train_flg")) == [
        *((None, user_id) for user_id in (2, 3, 4, 5)),
        (1, 1),
    ]


@pytest.mark.parametrize(
    ("name", "lines", "message"),
    [
        (
            "train_agg",
            ["USRID\tV1\tV2", "1\t0.5\tNA", "2\tabc\tabc"],
            "without a usable v1 .*abc",
        ),
        ("train_agg", ["USRID\tV1\tV2", "1\t0.5"], "does not have 3 fields"),
        ("train_flg", ["USRID\tFLAG", "1\tyes"], "without a usable flag .*yes"),
        ("train_flg", ["USRID\tFLAG", "1\t0.5"], "without a usable flag"),
        ("train_flg", ["USRID\tFLAG", "1\t0", "nobody\t1"], "without a usable usrid"),
        ("train_flg", ["USRID\tFLAG", "\t1"], "without a usable usrid"),
        (
            "train_log",
            ["USRID\tEVT_LBL", "1\t1-2-3\tsurplus"],
            "does not have 2 fields",
        ),
    ],
)
def test_malformed_tsv_line_raises_schema_error(spark, tmp_path, name, lines, message):
    (tmp_path / f"{name}.csv").write_text("".join(f"{line}\n" for line in lines))
    with pytest.raises(SchemaError, match=message):
        read_table(spark, str(tmp_path), name)


def test_non_numeric_attribute_raises_schema_error(spark, tmp_path):
    users_df = create_small_dataframe(
        spark, [], "usrid bigint, v1 int, v2 string, note string"
    )
    users_df.write.parquet(f"{tmp_path}/train_agg.parquet")
    with pytest.raises(
        SchemaError, match="train_agg: column v2 is string, expected double$"
    ):
        read_table(spark, str(tmp_path), "train_agg")


def test_integrity_report_raises_on_attribute_missing_from_one_split(
    spark, tiny_data, tmp_path
):
    for name in ("train_log", "train_flg", "test_agg", "test_log"):
        shutil.copyfile(f"{tiny_data}/{name}.parquet", tmp_path / f"{name}.parquet")
    pq.write_table(
        pq.read_table(f"{tiny_data}/train_agg.parquet").drop_columns("v7"),
        tmp_path / "train_agg.parquet",
    )
    with pytest.raises(SchemaError, match="train_agg: column v7 is absent"):
        user_tables.input_integrity_report(spark, str(tmp_path))


def test_declared_attributes_are_required_and_extra_columns_are_ignored(
    spark, tiny_data, tmp_path
):
    for name in ("train_log", "train_flg", "test_log"):
        shutil.copyfile(f"{tiny_data}/{name}.parquet", tmp_path / f"{name}.parquet")
    attribute_tables = {
        name: pq.read_table(f"{tiny_data}/{name}.parquet")
        for name in ("train_agg", "test_agg")
    }
    for name, table in attribute_tables.items():
        pq.write_table(
            table.append_column("v31", table["v1"]), tmp_path / f"{name}.parquet"
        )
    features_df = user_tables.user_feature_table(spark, str(tmp_path))
    assert_tables_equal(
        features_df, run_sql(tiny_data, user_tables_sql.USER_FEATURE_TABLE)
    )
    for name, table in attribute_tables.items():
        pq.write_table(table.drop_columns("v7"), tmp_path / f"{name}.parquet")
    for job in (user_tables.input_integrity_report, user_tables.scoring_feature_table):
        with pytest.raises(SchemaError, match="column v7 is absent"):
            job(spark, str(tmp_path))
    assert (
        user_tables.input_integrity_report(
            spark, str(tmp_path), attributes=["v1", "v8"]
        ).count()
        == 2
    )


def test_text_file_is_parsed_once_and_all_malformed_lines_are_counted(spark, tmp_path):
    (tmp_path / "train_log.csv").write_text("USRID\tEVT_LBL\n7\t1-2-3\n8\t4-5-6\n")
    log_df = read_table(spark, str(tmp_path), "train_log")
    (tmp_path / "train_log.csv").write_text(
        "USRID\tEVT_LBL\nx\t1-2-3\n8\t4-5-6\n9\ny\t1-2-3\n"
    )
    assert to_sorted_tuples(log_df) == [(1, 7, "1-2-3"), (2, 8, "4-5-6")]
    with pytest.raises(SchemaError, match="has 3 bad line"):
        read_table(spark, str(tmp_path), "train_log")
    (tmp_path / "train_log.csv").write_text("USRID\tEVT_LBL\n")
    assert to_sorted_tuples(read_table(spark, str(tmp_path), "train_log")) == []


def test_delivery_directory_and_table_produce_same_results(spark, tiny_data, tmp_path):
    files = defaultdict(list)
    for name, _, line in to_sorted_tuples(
        pq.read_table(f"{tiny_data}/delivery_lines.parquet")
    ):
        files[name].append(line)
    write_deliveries(tmp_path, files)
    with session_settings(
        spark, SMALL_SPLITS_CONF | {"spark.sql.files.maxPartitionBytes": "4000"}
    ):
        accepted_df = ingest.ingest_log_files(spark, str(tmp_path))
    assert_tables_equal(accepted_df, run_sql(tiny_data, ingest_sql.ACCEPTED_LOG_LINES))


def test_rejected_lines_include_rejection_reason(spark):
    lines = [
        ("a", line_no, line)
        for line_no, line in enumerate(
            ["USRID\tFLAG", "1\t1", "", "1", "x\t1", "1\t2"], 1
        )
    ]
    lines += [("b", 1, "USRID\tflag"), ("b", 2, "1\t1"), ("c", 2, "1\t1")]
    parsed = parse_lines(
        create_small_dataframe(
            spark, lines, "file_name string, line_no bigint, line_text string"
        ),
        LABEL_FILE_SPEC,
    )
    assert to_sorted_tuples(parsed.accepted) == [("a", 2, 1, 1)]
    assert to_sorted_tuples(parsed.rejected) == [
        ("a", 4, "field_count", "1"),
        ("a", 5, "bad_user", "x\t1"),
        ("a", 6, "bad_flag", "1\t2"),
        ("b", 2, "bad_header", "1\t1"),
        ("c", 2, "no_header", "1\t1"),
    ]


def test_ingestion_is_incremental_and_idempotent(spark, tmp_path, folder):
    write_deliveries(
        tmp_path, {"d 1+/train_flg.csv": ["USRID\tFLAG", "1\t1", "1\t1", "1\tyes"]}
    )
    initial_rows = [("d 1+/train_flg.csv", 2, 1, 1), ("d 1+/train_flg.csv", 3, 1, 1)]
    for _ in range(2):
        assert (
            to_sorted_tuples(
                ingest.ingest_label_files(spark, str(tmp_path), folder.root)
            )
            == initial_rows
        )
    write_deliveries(tmp_path, {"d2/train_flg.csv": ["FLAG\tUSRID", "0\t2"]})
    all_rows = [*initial_rows, ("d2/train_flg.csv", 2, 2, 0)]
    assert (
        to_sorted_tuples(ingest.ingest_label_files(spark, str(tmp_path), folder.root))
        == all_rows
    )
    quarantine_df = DeliveryLog(spark, folder.subfolder("delivered_labels")).read(
        "quarantine"
    )
    assert to_sorted_tuples(quarantine_df) == [
        ("d 1+/train_flg.csv", 4, "bad_flag", "1\tyes")
    ]


def test_event_count_merge_is_idempotent_and_order_independent(spark, tmp_path, folder):
    log_df = create_small_dataframe(
        spark, [(1, 5, "1-2-3")], "seq bigint, usrid bigint, evt_lbl string"
    )
    log_df.write.parquet(str(tmp_path / "train_log.parquet"))
    for delivery, line in ("d2", "5\t1-2-4"), ("d1", "6\t1-1-1"), ("d1", "6\t1-1-1"):
        write_deliveries(
            tmp_path, {f"{delivery}/train_log.csv": ["USRID\tEVT_LBL", line]}
        )
        counts_df = ingest.merge_event_counts(spark, str(tmp_path), folder.root)
    assert to_sorted_tuples(counts_df.where("usrid = 5")) == [
        (5, 1, 1, 2),
        (5, 2, 2, 2),
        (5, 3, 3, 1),
        (5, 3, 4, 1),
    ]
    assert to_sorted_tuples(counts_df.where("usrid = 6")) == [
        (6, 1, 1, 1),
        (6, 2, 1, 1),
        (6, 3, 1, 1),
    ]


@pytest.mark.parametrize(
    "job",
    [
        ingest.ingest_log_files,
        ingest.merge_event_counts,
        networks.upsert_network_scores,
    ],
)
def test_incremental_runs_on_growing_files_match_full_refresh(
    spark, tiny_data, tmp_path, folder, job
):
    lines = pq.read_table(f"{tiny_data}/delivery_lines.parquet")
    line_nos = lines["line_no"].to_numpy()
    file_ids = lines["file_name"].to_pandas().factorize(sort=True)[0]
    for name in ("train_log", "test_log", "test_agg", "net_weights"):
        shutil.copyfile(f"{tiny_data}/{name}.parquet", tmp_path / f"{name}.parquet")
    # In the first run, some files are truncated and the rest have non-contiguous lines with no header.
    for arrived_mask in (
        np.where(file_ids % 2, line_nos <= 9, line_nos % 3 == 0),
        line_nos % 5 < 2,
        line_nos > 0,
    ):
        pq.write_table(lines.filter(arrived_mask), tmp_path / "delivery_lines.parquet")
        incremental_df = job(spark, str(tmp_path), folder.root)
    assert_tables_equal(incremental_df, job(spark, tiny_data))


def test_truncated_line_is_ingested_once_complete_or_raises_if_already_accepted(
    spark, tmp_path, folder
):
    path = tmp_path / "deliveries" / "d1" / "train_log.csv"
    path.parent.mkdir(parents=True)
    content = "USRID\tEVT_LBL\n5\t1-2-3\n6\t4-5-67\n"
    for length in 9, 19, 29:
        path.write_text(content[:length])
        accepted_df = ingest.ingest_log_files(spark, str(tmp_path), folder.root)
    assert to_sorted_tuples(accepted_df.drop("file_name")) == [
        (2, 5, 1, 2, 3),
        (3, 6, 4, 5, 6),
    ]
    path.write_text(content)
    with pytest.raises(
        ValueError, match="Line 3 of d1/train_log.csv was accepted before it was whole"
    ):
        ingest.ingest_log_files(spark, str(tmp_path), folder.root)


def test_write_table_replaces_result_without_deleting_files(spark, folder):
    previous_df = folder.write_table("numbers", spark.range(100).repartition(3))
    notes_path = Path(folder.subfolder("numbers")) / "notes.txt"
    notes_path.write_text("keep me")
    folder.write_table("numbers", spark.range(1))
    assert (
        folder.read_table("numbers").count(),
        previous_df.count(),
        notes_path.read_text(),
    ) == (1, 100, "keep me")


def test_failed_write_preserves_previous_result(spark, folder):
    with pytest.raises(FileNotFoundError, match="no complete result numbers"):
        folder.read_table("numbers")
    folder.write_table("numbers", spark.range(2))
    with pytest.raises(PySparkException, match="machine lost"):
        folder.write_table(
            "numbers",
            spark.range(9).where("assert_true(id < 8, 'machine lost') IS NULL"),
        )
    assert folder.read_table("numbers").count() == 2
    folder.write_table("numbers", spark.range(3))
    assert folder.read_table("numbers").count() == 3


def test_write_bundle_is_atomic(spark, folder):
    def failing_writer(bundle):
        raise RuntimeError("machine lost")

    folder.write_bundle(
        "model", lambda bundle: bundle.write_table("weights", spark.range(1))
    )
    with pytest.raises(RuntimeError, match="machine lost"):
        folder.write_bundle(
            "model",
            lambda bundle: bundle.write_table("weights", spark.range(2)),
            failing_writer,
        )
    assert folder.bundle("model").read_table("weights").count() == 1


def test_newly_fitted_logistic_regression_scores_after_text_file_read(spark, tmp_path):
    (tmp_path / "train_flg.csv").write_text("USRID\tFLAG\n1\t0\n2\t1\n")
    labels_df = read_table(spark, str(tmp_path), "train_flg")
    features_df = VectorAssembler(inputCols=["usrid"], outputCol="features").transform(
        labels_df
    )
    scored_df = (
        LogisticRegression(labelCol="flag", maxIter=5)
        .fit(features_df)
        .transform(features_df)
    )
    assert to_sorted_tuples(scored_df.select("usrid", "prediction")) == [
        (1, 0.0),
        (2, 1.0),
    ]
