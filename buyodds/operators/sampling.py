"""Deterministic random splits of exact sizes that depend only on the seed and the row keys.

Rows are ranked by a seeded 64-bit hash of their unique key. The cutoff hashes at the target ranks are computed once,
and each row is assigned by comparing its hash with them, so the table itself is never sorted or shuffled. The input
is read more than once, so pass a stored or checkpointed table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from buyodds.functions.literals import double, quoted, text
from buyodds.operators.ranking import SLICE_COLUMN, get_num_slices, get_values_at_ranks

TRAIN_FRACTION = 0.7


def _random_hash_expr(salt: str, seed: int | str, key_column: str) -> str:
    """Return SQL for a seeded row hash. The salt keeps splits, folds and undersampling independent under one seed."""
    return f"xxhash64({text(salt)}, bigint({seed}), {quoted(key_column)})"


def _find_hash_cutoffs(
    hashes_df: DataFrame, group_column: str, rank_exprs: Sequence[str]
) -> list[Row]:
    """Return the hash (``draw``) at each rank per group. Hashes are uniform, so their top bits give even slices."""
    n_bits = get_num_slices(hashes_df.sparkSession).bit_length()
    sliced_df = hashes_df.selectExpr(
        "*", "1 AS n", f"shiftright(draw, {64 - n_bits}) AS {SLICE_COLUMN}"
    )
    return get_values_at_ranks(sliced_df, [group_column], "draw", rank_exprs).collect()


def filter_by_classes(
    df: DataFrame, label_column: str, classes: Sequence[int] = (0, 1)
) -> DataFrame:
    """Keep the rows whose label is one of ``classes``."""
    return df.filter(f"{quoted(label_column)} IN ({', '.join(map(str, classes))})")


def build_holdout_conditions(
    df: DataFrame,
    key_column: str,
    seeds: Sequence[int],
    train_fraction: float = TRAIN_FRACTION,
) -> dict[int, Column]:
    """Build a holdout condition per seed that is false for exactly ``floor(train_fraction * n)`` training rows."""
    hashes_df = df.selectExpr(
        quoted(key_column),
        f"explode(array({', '.join(map(str, set(seeds)))})) AS _seed",
    ).selectExpr(
        "_seed AS seed", f"{_random_hash_expr('holdout', '_seed', key_column)} AS draw"
    )
    train_cutoffs = {
        cutoff.seed: cutoff.draw
        for cutoff in _find_hash_cutoffs(
            hashes_df, "seed", [f"floor({double(train_fraction)} * n_total)"]
        )
    }
    return {
        seed: F.expr(
            f"{_random_hash_expr('holdout', seed, key_column)} > {train_cutoffs[seed]}L"
            if seed in train_cutoffs
            else "true"
        )
        for seed in seeds
    }


def with_holdout(
    df: DataFrame, key_column: str, seed: int, train_fraction: float = TRAIN_FRACTION
) -> DataFrame:
    """Add a ``held_out`` flag that is false for ``floor(train_fraction * n)`` random rows, without stratification."""
    return df.withColumn(
        "held_out",
        build_holdout_conditions(df, key_column, [seed], train_fraction)[seed],
    )


def with_stratified_folds(
    df: DataFrame, key_column: str, label_column: str, seed: int, folds: int = 3
) -> DataFrame:
    """Keep the rows labelled 0 or 1 and add a random ``fold``. Within a class, fold sizes differ by at most one."""
    if folds < 2:
        raise ValueError("Cross-validation needs at least two folds")
    df = filter_by_classes(df, label_column)
    hash_expr = _random_hash_expr("folds", seed, key_column)
    rank_exprs = [
        f"(n_total * {fold} + {folds - 1}) div {folds}" for fold in range(1, folds)
    ]
    cutoffs = _find_hash_cutoffs(
        df.selectExpr(f"int({quoted(label_column)}) AS label", f"{hash_expr} AS draw"),
        "label",
        rank_exprs,
    )
    above_cutoff_exprs = [
        f"int({quoted(label_column)} = {cutoff.label} AND {hash_expr} > {cutoff.draw}L)"
        for cutoff in cutoffs
    ]
    return df.selectExpr("*", f"{' + '.join(above_cutoff_exprs) or '0'} AS fold")


def with_undersampling_flag(
    df: DataFrame, key_column: str, label_column: str, max_ratio: float, seed: int
) -> DataFrame:
    """Keep the rows labelled 0 or 1 and add a ``kept`` flag for undersampling.

    The flag is true for all minority-class rows and for at most ``max_ratio`` times as many randomly sampled
    majority-class rows. Class 1 is the majority on a tie.
    """
    df = filter_by_classes(df, label_column)
    label_expr = quoted(label_column)
    hash_expr = _random_hash_expr("balance", seed, key_column)
    [class_counts] = df.selectExpr(
        f"count_if({label_expr} = 0)", f"count_if({label_expr} = 1)"
    ).collect()
    majority = int(class_counts[1] >= class_counts[0])
    max_majority_rows = int(class_counts[1 - majority] * max_ratio)
    if max_majority_rows >= class_counts[majority]:
        return df.selectExpr("*", "true AS kept")
    hashes_df = filter_by_classes(df, label_column, [majority]).selectExpr(
        f"{label_expr} AS label", f"{hash_expr} AS draw"
    )
    sample_conditions = [
        f"{hash_expr} <= {cutoff.draw}L"
        for cutoff in _find_hash_cutoffs(hashes_df, "label", [f"{max_majority_rows}L"])
    ]
    return df.selectExpr(
        "*",
        f"{' OR '.join([f'{label_expr} != {majority}', *sample_conditions])} AS kept",
    )


def undersample_majority(
    df: DataFrame, key_column: str, label_column: str, max_ratio: float, seed: int
) -> DataFrame:
    """Return the rows of both classes selected by ``with_undersampling_flag``, with the schema unchanged."""
    return (
        with_undersampling_flag(df, key_column, label_column, max_ratio, seed)
        .filter("kept")
        .drop("kept")
    )
