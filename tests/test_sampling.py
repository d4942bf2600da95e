"""Test that random splits have exact sizes and depend only on the seed and the keys."""

import pytest

from buyodds.operators.sampling import (
    undersample_majority,
    with_stratified_folds,
    with_holdout,
)
from buyodds.plans import sampling, user_tables_sql
from buyodds.runtime import create_small_dataframe
from tests.support import to_pandas, pairwise_auc, run_sql, to_sorted_tuples


def make_labelled_df(spark, labels):
    return create_small_dataframe(spark, enumerate(labels), "id bigint, label int")


@pytest.mark.parametrize(("rows", "fitting"), [(0, 0), (1, 0), (10, 7), (90, 62)])
def test_training_set_size_is_rounded_down(spark, rows, fitting):
    assert (
        with_holdout(spark.range(rows), "id", seed=1).where("NOT held_out").count()
        == fitting
    )


def test_split_depends_on_seed_but_not_partitioning_or_key_order(spark):
    df = spark.range(2000)
    split_df = with_holdout(df, "id", seed=1)
    assert to_sorted_tuples(split_df) == to_sorted_tuples(
        with_holdout(df.repartition(7), "id", seed=1)
    )
    assert to_sorted_tuples(split_df) != to_sorted_tuples(
        with_holdout(df, "id", seed=2)
    )
    ids, held_out = zip(*to_sorted_tuples(split_df), strict=True)
    assert pairwise_auc(held_out, ids) == pytest.approx(0.5, abs=0.05)


@pytest.mark.parametrize(("positives", "negatives"), [(6, 9), (1, 2), (4, 200)])
def test_fold_sizes_are_balanced_within_each_class(spark, positives, negatives):
    folds = to_pandas(
        with_stratified_folds(
            make_labelled_df(spark, [1] * positives + [0] * negatives + [None]),
            "id",
            "label",
            seed=3,
        )
    )
    sizes = (
        folds.groupby(["label", "fold"])
        .size()
        .unstack(fill_value=0)
        .reindex(columns=range(3), fill_value=0)
    )
    assert sizes.sum(axis=1).tolist() == [negatives, positives]
    assert (sizes.max(axis=1) - sizes.min(axis=1) <= 1).all()


@pytest.mark.parametrize(
    ("given", "kept"),
    [((20, 3), (6, 3)), ((3, 20), (3, 6)), ((5, 4), (5, 4)), ((5, 0), (0, 0))],
)
def test_undersampling_keeps_all_minority_class_rows(spark, given, kept):
    df = make_labelled_df(spark, [0] * given[0] + [1] * given[1] + [None, 2])
    labels = [
        label
        for _, label in undersample_majority(
            df, "id", "label", max_ratio=2, seed=1
        ).collect()
    ]
    assert sorted(labels) == [0] * kept[0] + [1] * kept[1]


def test_user_splits_cover_each_labelled_user_once(spark, awkward_data):
    users = [
        row[:2]
        for row in to_sorted_tuples(
            run_sql(awkward_data, user_tables_sql.USER_FEATURE_TABLE)
        )
    ]
    split, folds = (
        to_sorted_tuples(job(spark, awkward_data))
        for job in (sampling.train_valid_split, sampling.stratified_folds)
    )
    assert [row[:2] for row in split] == [row[:2] for row in folds] == users
    assert sum(not row[2] for row in split) == int(0.7 * len(users))
    assert {row[2] for row in folds} == {0, 1, 2}


def test_balanced_orders_are_written_with_all_columns(spark, awkward_data, folder):
    sample_flags = to_pandas(sampling.balance_labels(spark, awkward_data, folder.root))
    written = to_pandas(folder.read_table("balanced_orders"))
    assert sample_flags.kept.sum() == 4 * sample_flags.label.sum()
    assert (
        set(written.order_id) == set(sample_flags.order_id[sample_flags.kept])
        and written.shape[1] == 42
    )
