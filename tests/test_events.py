"""Test event code parsing, the token vocabulary and the per-user tables."""

import json
from pathlib import Path

import pandas as pd
import pytest
from pyspark.errors import PySparkException

from buyodds.operators.events import (
    Vocabulary,
    split_codes,
    token_counts,
    get_valid_events,
)
from buyodds.operators.sequences import with_sequences
from buyodds.operators.users import to_dense_counts, with_token_counts
from buyodds.plans import events, events_sql, user_tables
from buyodds.runtime import create_small_dataframe
from buyodds.sources import tables
from buyodds.sources.schemas import ATTRIBUTES
from tests.support import to_pandas, read_text_files, run_sql, to_sorted_tuples

LOG_SCHEMA = "seq bigint, usrid bigint, evt_lbl string"


@pytest.mark.parametrize("code", [None, "1-2"])
def test_strict_mode_fails_on_null_or_short_code(spark, code):
    with pytest.raises(PySparkException, match="null or short"):
        split_codes(
            create_small_dataframe(spark, [(1, 1, code)], LOG_SCHEMA), strict=True
        ).collect()


def test_strict_mode_flags_bad_tokens_and_ignores_extra_levels(spark):
    log_df = create_small_dataframe(
        spark, [(1, 1, "1-2-3-4"), (2, 1, "1-2-x")], LOG_SCHEMA
    )
    assert to_sorted_tuples(
        split_codes(log_df, strict=True).select("l3", "status")
    ) == [(None, "bad_token"), (3, "valid")]


def test_out_of_vocabulary_tokens_are_dropped_from_counts_but_kept_in_sequences(spark):
    vocabulary = Vocabulary.fit(
        get_valid_events(
            create_small_dataframe(
                spark, [(0, 9, "7-7-7"), (1, 9, "10-7-7")], LOG_SCHEMA
            )
        )
    )
    assert vocabulary.names() == ["l1_7", "l1_10", "l2_7", "l3_7"]
    log_df = get_valid_events(
        create_small_dataframe(
            spark,
            [(9, 1, "10-7-3"), (2, 1, "10-5-2"), (1, 1, "4-5-1"), (5, 2, "1-1-7")],
            LOG_SCHEMA,
        )
    )
    users_df = spark.range(1, 4).toDF("usrid")
    features_df = with_sequences(
        to_dense_counts(
            with_token_counts(users_df, token_counts(log_df), vocabulary), vocabulary
        ),
        log_df,
        length=2,
    )
    assert to_sorted_tuples(features_df.select("usrid", "counts", "l3")) == [
        (1, [-1, 2, 1, -1], [2, 3]),
        (2, [-1, -1, -1, 1], [0, 7]),
        (3, [-1, -1, -1, -1], [0, 4399]),
    ]


def test_approx_token_reach_covers_all_tokens_within_tolerance(spark, any_data):
    exact = to_pandas(run_sql(any_data, events_sql.TOKEN_VOCABULARY))
    joined = exact.merge(
        to_pandas(events.approx_token_reach(spark, any_data)), how="outer"
    )
    assert len(joined) == len(exact)
    assert (
        (joined.approx_users - joined.n_users).abs()
        <= (0.05 * joined.n_users).clip(lower=2)
    ).all()


def test_written_tables_share_saved_vocabulary(spark, awkward_data, folder):
    events.token_vocabulary(spark, awkward_data, folder.root)
    feature_names = [*ATTRIBUTES, *Vocabulary.load(folder).names()]
    user_tables.scoring_feature_table(spark, awkward_data, folder.root)
    packed_df = user_tables.user_feature_table(spark, awkward_data, folder.root)
    assert folder.read_table("scoring_features").columns == ["usrid", *feature_names]
    assert folder.read_table("user_features").columns == [
        "usrid",
        "flag",
        *feature_names,
    ]
    assert to_sorted_tuples(folder.read_table("user_features")) == [
        (*row[:2], *row[2], *row[3]) for row in to_sorted_tuples(packed_df)
    ]
    status_counts_sql = f"SELECT side, status, count(*) FROM ({events_sql.SPLIT_EVENT_CODES}) WHERE side = 'train' GROUP BY ALL"
    expected = [
        row
        for row in to_sorted_tuples(run_sql(awkward_data, status_counts_sql))
        if row[1] != "valid"
    ]
    assert to_sorted_tuples(folder.read_table("invalid_event_counts")) == expected


def test_vector_metadata_includes_feature_names(spark, tiny_data):
    vectors_df = user_tables.perceptron_input_vectors(spark, tiny_data)
    count_features = (
        to_pandas(run_sql(tiny_data, events_sql.TOKEN_VOCABULARY))
        .sort_values("idx")
        .feature
    )
    assert vectors_df.schema["vals"].metadata["feature_names"] == [
        *ATTRIBUTES,
        *("f_" + count_features),
    ]


def test_feature_sample_is_single_sorted_csv_with_json_arrays(
    spark, awkward_data, folder
):
    returned = to_pandas(
        user_tables.write_feature_sample(spark, awkward_data, folder.root)
    ).sort_values("usrid")
    written = read_text_files(folder.path("labelled_sample"))
    assert written.index.is_unique and written.usrid.tolist() == returned.usrid.tolist()
    assert [json.loads(cell) for cell in written.l2] == [
        tokens.tolist() for tokens in returned.l2
    ]


def test_user_with_over_a_million_events_is_written_as_single_csv_row(
    spark, tmp_path, folder
):
    n_events = 1_100_000
    log_df = spark.range(n_events).selectExpr(
        "3 * id AS seq", "1L AS usrid", "concat(id % 7, '-1-2') AS evt_lbl"
    )
    log_df.write.parquet(f"{tmp_path}/train_log.parquet")
    users_df = spark.range(1, 3).selectExpr(
        "id AS usrid", *(f"id / 2 AS {name}" for name in ATTRIBUTES)
    )
    users_df.write.parquet(f"{tmp_path}/train_agg.parquet")
    spark.range(1, 3).selectExpr("id AS usrid", "1 AS flag").write.parquet(
        f"{tmp_path}/train_flg.parquet"
    )
    returned = to_pandas(
        user_tables.write_feature_sample(spark, str(tmp_path), folder.root)
    ).sort_values("usrid")
    [csv_path] = Path(folder.path("labelled_sample")).glob("*.csv")
    written = pd.read_csv(csv_path)
    assert written.usrid.tolist() == [1, 2] and "part" not in written
    expected = [[event % 7 for event in range(n_events)], [4399]]
    assert (
        [json.loads(cell) for cell in written.l1]
        == [tokens.tolist() for tokens in returned.l1]
        == expected
    )


@pytest.mark.parametrize(("job", "scans"), [(user_tables.user_feature_table, 2)])
def test_raw_log_is_scanned_at_most_twice(spark, tiny_data, monkeypatch, job, scans):
    rows_scanned = spark.sparkContext.accumulator(0)
    read_table = tables.read_table

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(batch.num_rows)
            yield batch

    def read_table_spy(session, data_dir, name, attributes):
        df = read_table(session, data_dir, name, attributes)
        return df.mapInArrow(count_rows, df.schema) if name == "train_log" else df

    monkeypatch.setattr(tables, "read_table", read_table_spy)
    job(spark, tiny_data).collect()
    assert (
        rows_scanned.value == scans * read_table(spark, tiny_data, "train_log").count()
    )
