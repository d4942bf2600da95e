"""Holdout sweep: train a classifier across hyperparameters or seeds on one split and evaluate all runs together."""

import json
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import partial, reduce
from statistics import stdev

from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyodds.functions.literals import quoted
from buyodds.models.classifiers import positive_score
from buyodds.models.search import combinations, mean_of_known, param_maps
from buyodds.models.shards import MAX_CONCURRENT_FITS, dealt, get_num_tree_shards
from buyodds.operators import roc
from buyodds.operators.sampling import filter_by_classes
from buyodds.runtime import checkpoint, run_concurrently, create_small_dataframe
from buyodds.stages.learning import PriorModel

_REPORT_SCHEMA = """run_no int, parameters string, n_fit bigint, n_held_out bigint, auc double, ks double,
             mean_auc double, auc_deviation double, is_best boolean"""


def run_holdout_sweep(
    df: DataFrame,
    key_col: str,
    label_col: str,
    classifier: Estimator,
    param_grid: Mapping[str, Sequence],
    seed: int = 0,
    num_shards: int = 0,
) -> DataFrame:
    """Return one row per grid combination, with its ``parameters`` as JSON and exact holdout ``auc`` and ``ks``.

    Labelled rows that are not ``held_out`` are partitioned once by the unique ``key_col``, and ``fitMultiple`` trains
    all runs on them. Runs that differ only in ``seed`` share a ``mean_auc`` and its sample standard deviation
    ``auc_deviation``. ``is_best`` marks the first such group with the highest mean, so selection does not depend on a
    single seed. Metrics are null if the holdout set is missing a class, and all scores tie if the training set is.
    """
    spark, run_params, df = (
        df.sparkSession,
        param_maps(classifier, param_grid, seed),
        filter_by_classes(df, label_col),
    )
    count_exprs = (
        "count_if(NOT held_out)",
        f"count_if(NOT held_out AND {quoted(label_col)} = 1)",
        "count_if(held_out)",
    )
    [(n_train, n_positive, n_held_out)] = df.selectExpr(*count_exprs).collect()
    models = dict.fromkeys(range(len(run_params)), PriorModel(chance=0.5))
    if 0 < n_positive < n_train:
        with dealt(
            df.filter("NOT held_out"),
            key_col,
            ["*"],
            get_num_tree_shards(n_train, num_shards),
        ) as train_df:
            model_iter = classifier.fitMultiple(train_df, run_params)
            models = dict(
                run_concurrently(
                    spark,
                    *[partial(next, model_iter)] * len(run_params),
                    at_once=MAX_CONCURRENT_FITS,
                )
            )
    score_dfs = (
        model.transform(df.filter("held_out")).select(
            F.lit(run_idx), quoted(label_col), positive_score(model)
        )
        for run_idx, model in models.items()
    )
    metrics_df = roc.auc_ks(
        checkpoint(reduce(DataFrame.union, score_dfs).toDF("run", "label", "score")),
        ["run"],
    )
    metrics = defaultdict(
        lambda: (None, None),
        {row.run: (row.auc, row.ks) for row in metrics_df.collect()},
    )
    runs = combinations(param_grid)
    seed_stats = _aggregate_across_seeds(
        runs, [metrics[run_idx][0] for run_idx in range(len(runs))]
    )
    report_rows = [
        (
            run_idx + 1,
            json.dumps(run),
            n_train,
            n_held_out,
            *metrics[run_idx],
            *seed_stats[run_idx],
        )
        for run_idx, run in enumerate(runs)
    ]
    return create_small_dataframe(spark, report_rows, _REPORT_SCHEMA)


def _aggregate_across_seeds(
    runs: Sequence[dict], aucs: Sequence[float | None]
) -> list[tuple[float | None, float | None, bool]]:
    """Return ``(mean AUC, standard deviation, is_best)`` for each run, grouping runs that differ only in seed."""
    group_keys = [json.dumps(run | {"seed": None}) for run in runs]
    aucs_by_group = {key: [] for key in group_keys}
    for key, auc in zip(group_keys, aucs, strict=True):
        if auc is not None:
            aucs_by_group[key].append(auc)
    best_key = max(
        aucs_by_group, key=lambda key: mean_of_known(aucs_by_group[key]) or 0
    )
    stddevs = {
        key: stdev(group_aucs)
        for key, group_aucs in aucs_by_group.items()
        if len(group_aucs) > 1
    }
    return [
        (mean_of_known(aucs_by_group[key]), stddevs.get(key), key == best_key)
        for key in group_keys
    ]
