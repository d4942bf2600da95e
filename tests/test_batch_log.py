"""Test that batches are committed atomically and exactly once."""

import pytest
from pyspark.errors import PySparkException

from buyodds.runtime import create_small_dataframe
from buyodds.sources.batch_log import BatchLog, TableSpec, sum_by_key, upsert_by_key
from tests.support import to_sorted_tuples

SCHEMA = "name string, n bigint"
TABLES = {
    "totals": TableSpec(SCHEMA, sum_by_key(["name"], "n")),
    "greatest": TableSpec(SCHEMA, upsert_by_key(["name"], "n")),
    "everything": TableSpec(SCHEMA),
}


def test_empty_log_returns_empty_tables(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path / "log"), TABLES)
    assert (
        log.next_batch(),
        log.has("totals"),
        to_sorted_tuples(log.read("totals")),
    ) == (0, False, [])


def test_batches_merge_consistently_across_snapshots(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path / "log [1]"), TABLES, snapshot_after=2)
    for batch_id in range(3):
        df = create_small_dataframe(
            spark, [("a", batch_id + 1), (f"only {batch_id}", 1)], SCHEMA
        ).coalesce(1)
        log.commit(batch_id, totals=df, greatest=df, everything=df)
    assert to_sorted_tuples(log.read("totals")) == [
        ("a", 6),
        ("only 0", 1),
        ("only 1", 1),
        ("only 2", 1),
    ]
    assert len(log.read("totals").inputFiles()) == 2
    assert to_sorted_tuples(
        log.read(
            "greatest", only=create_small_dataframe(spark, [("a",)], "name string")
        )
    ) == [("a", 3)]
    assert log.read("everything").count() == 6


def test_reads_all_batches_with_non_contiguous_ids(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), TABLES)
    for batch_id in (0, 499, 500, 12_000):
        log.commit(batch_id, totals=create_small_dataframe(spark, [("a", 1)], SCHEMA))
    assert (log.next_batch(), to_sorted_tuples(log.read("totals"))) == (
        12_001,
        [("a", 4)],
    )


def test_commit_is_atomic_and_idempotent(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), TABLES)
    df = create_small_dataframe(spark, [("a", 1)], SCHEMA)
    with pytest.raises(PySparkException, match="machine lost"):
        log.commit(
            0, totals=df, everything=df.filter("raise_error('machine lost') IS NULL")
        )
    assert (log.next_batch(), to_sorted_tuples(log.read("totals"))) == (0, [])
    for _ in range(2):
        log.commit(0, totals=df, everything=df)
    assert (log.next_batch(), to_sorted_tuples(log.read("totals"))) == (1, [("a", 1)])


def test_commit_rejects_unknown_table(spark, tmp_path):
    with pytest.raises(ValueError, match="no table other"):
        BatchLog(spark, str(tmp_path), TABLES).commit(0, other=spark.range(1))


def test_key_lookup_prunes_buckets_after_bucket_count_increases(spark, tmp_path):
    df = spark.range(400).selectExpr("string(id) AS name", "1L AS n")
    for batch_id, num_buckets in enumerate([8, 16]):
        spec = TableSpec(
            SCHEMA, sum_by_key(["name"], "n"), key="name", buckets=num_buckets
        )
        log = BatchLog(spark, str(tmp_path), {"totals": spec})
        log.commit(batch_id, totals=df)
    result_df = log.read(
        "totals", only=create_small_dataframe(spark, [("7",)], "name string")
    )
    assert (
        to_sorted_tuples(result_df),
        len(result_df.inputFiles()),
        len(log.read("totals").inputFiles()),
    ) == ([("7", 2)], 2, 24)
