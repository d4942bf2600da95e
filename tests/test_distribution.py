"""Test the operators that keep large and skewed inputs distributed across the cluster."""

import operator
import re
from itertools import accumulate
from types import SimpleNamespace

import numpy as np
import pytest

from buyodds.models.batches import score_in_batches, score_with_models
from buyodds.operators.lookup import Lookup
from buyodds.operators.partitions import FAN_IN, reduce_partitions
from buyodds.operators.ranking import (
    SLICE_COLUMN,
    Slices,
    with_running_totals,
    get_num_slices,
    get_values_at_ranks,
)
from buyodds.plans import evaluation, events, order_columns
from buyodds.runtime import get_shared_dir, create_small_dataframe
from tests.support import assert_tables_equal, get_physical_plan, to_sorted_tuples


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_lookup_shuffle_join_matches_broadcast_join(spark, how):
    df = spark.range(300).selectExpr("id", "if(id < 100, 0, nullif(id % 7, 6)) AS code")
    lookup_df = spark.range(4).selectExpr("id AS code", "id * 10 AS meaning")
    broadcast_lookup = Lookup.measure(lookup_df)
    shuffle_lookup = Lookup.measure(lookup_df, limit=10)
    assert broadcast_lookup.is_small and not shuffle_lookup.is_small
    assert "Broadcast" not in get_physical_plan(shuffle_lookup.join(df, ["code"], how))
    assert_tables_equal(
        shuffle_lookup.join(df, ["code"], how), broadcast_lookup.join(df, ["code"], how)
    )


def test_tree_reduce_preserves_partition_order(spark):
    num_partitions = FAN_IN + 3

    def extract_ids(batches):
        return (batch["id"].to_pylist() for batch in batches)

    df = spark.range(0, 100, 1, num_partitions)
    assert reduce_partitions(df, num_partitions, extract_ids, operator.add) == list(
        range(100)
    )
    assert (
        reduce_partitions(
            spark.range(0, 2, 1, 2).filter("id < 0"), 2, extract_ids, operator.add
        )
        is None
    )


def test_slices_stay_balanced_for_tightly_clustered_values(spark):
    df = spark.range(20_000).selectExpr(
        "if(id % 100 = 0, id, 0.5D + id * 1e-13) AS score"
    )
    sizes_df = Slices.fit(df, "score").assign(df).groupBy(SLICE_COLUMN).count()
    assert max(size for _, size in sizes_df.collect()) < 2000


def test_hot_keys_fall_on_slice_boundaries(spark):
    df = spark.range(20_000).selectExpr(
        "CASE id % 6 WHEN 0 THEN -5 WHEN 1 THEN 777 ELSE id END AS `user.id`"
    )
    boundary_keys = {
        user_id
        for (user_id,) in df.filter(Slices.fit(df, "user.id").on_a_bound())
        .distinct()
        .collect()
    }
    assert {-5, 777} <= boundary_keys and len(boundary_keys) <= get_num_slices(spark)


@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_match_reference_cumulative_sum(spark, descending):
    rng = np.random.default_rng(1)
    group_sizes = {"large": 500, "lone": 1, None: 40}
    rows = [
        (name, float(value), int(rng.integers(5)))
        for name, n in group_sizes.items()
        for value in rng.normal(size=n)
    ]
    df = create_small_dataframe(spark, rows, "name string, value double, n bigint")
    expected = []
    for name in group_sizes:
        group_rows = sorted(
            (row for row in rows if row[0] == name),
            key=lambda row: row[1],
            reverse=descending,
        )
        totals = list(accumulate(row[2] for row in group_rows))
        expected += [
            (*row, total, totals[-1])
            for row, total in zip(group_rows, totals, strict=True)
        ]
    result_df = with_running_totals(
        Slices.fit(df, "value").assign(df), ["name"], "value", ["n"], descending
    )
    assert set(to_sorted_tuples(result_df)) == set(expected)


def test_order_statistics_respect_weights_and_ignore_out_of_range_ranks(spark):
    df = spark.range(1, 101).selectExpr("id AS value", "if(id = 10, 1000, 1) AS n")
    ranks = ["0", "9", "10", "1009", "1010", "n_total", "n_total + 1"]
    result_df = get_values_at_ranks(
        Slices.fit(df, "value").assign(df), [], "value", ranks
    )
    assert to_sorted_tuples(result_df) == [(1, 9), (2, 10), (3, 10), (4, 11), (5, 100)]


def test_latest_events_limit_is_applied_before_shuffle(spark, tiny_data):
    assert re.search(
        r"WindowGroupLimit .* 40, Partial",
        get_physical_plan(events.padded_sequences(spark, tiny_data)),
    )


@pytest.mark.parametrize(
    "job", [events.event_sequences, evaluation.roc_curve, evaluation.pooled_auc_ks]
)
def test_ranking_windows_are_partitioned_by_slice_and_run_in_jvm(spark, tiny_data, job):
    plan = get_physical_plan(job(spark, tiny_data))
    assert not re.search("SinglePartition|Python|Arrow|Cartesian|NestedLoop", plan)
    assert all(
        SLICE_COLUMN in line for line in plan.splitlines() if "- Window " in line
    )


def test_score_with_models_evaluates_each_model_once(spark):
    scores = [
        score_in_batches(lambda batch: batch["id"].to_numpy() / 2, ["id"], batch_size=2)
    ] * 2
    scored_df = score_with_models(spark.range(3), scores).filter("score > 0.5")
    assert get_physical_plan(scored_df).count("ArrowEvalPython") == 1
    assert to_sorted_tuples(scored_df) == [(2, 0, 1.0), (2, 1, 1.0)]


def test_projections_prune_columns_and_do_not_shuffle(spark, tiny_data):
    plan = get_physical_plan(order_columns.one_hot_fixed_classes(spark, tiny_data))
    assert "Exchange" not in plan and "income" not in plan
