"""Integrity checks for rows that joins between users, events and labels would silently drop, duplicate or fill."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyodds.operators.events import IS_VALID_EVENT

_COUNT_COLUMNS = (
    "train_rows",
    "train_valid",
    "train_invalid",
    "test_rows",
    "test_valid",
    "test_invalid",
    "flags",
    "bad_flags",
)


def _build_checks_expr(split: str, other_split: str) -> str:
    user_exists = f"{split}_rows > 0"

    def sum_or_zero(expr: str) -> str:
        return f"coalesce(sum({expr}), 0)"

    def null_unless_train(expr: str) -> str:
        return expr if split == "train" else "bigint(NULL)"

    return f"""struct('{split}' AS side,
        count_if({user_exists}) AS n_users,
        {sum_or_zero(f"greatest({split}_rows - 1, 0)")} AS repeated_rows,
        count_if({user_exists} AND {other_split}_rows > 0) AS shared_users,
        count_if({user_exists} AND {split}_valid = 0) AS users_without_events,
        {sum_or_zero(f"{split}_valid + {split}_invalid")} AS n_events,
        {sum_or_zero(f"{split}_invalid")} AS invalid_events,
        {sum_or_zero(f"if({user_exists}, 0, {split}_valid)")} AS orphan_events,
        {null_unless_train(f"count_if({user_exists} AND flags = 0)")} AS unlabelled_users,
        {null_unless_train(f"count_if(NOT {user_exists} AND flags + bad_flags > 0)")} AS orphan_labels)"""


def build_integrity_report(
    user_dfs: Mapping[str, DataFrame],
    log_dfs: Mapping[str, DataFrame],
    labels_df: DataFrame,
) -> DataFrame:
    """Return one row of integrity counts per split. ``user_dfs`` and ``log_dfs`` are keyed by ``train`` and ``test``.

    All five tables are unioned and counted per user in one aggregation, which avoids join skew from high-volume users.
    """
    tagged_dfs = [
        labels_df.selectExpr(
            "usrid", "if(flag IN (0, 1), 'flags', 'bad_flags') AS source"
        )
    ]
    for split in ("train", "test"):
        tagged_dfs.append(
            user_dfs[split].selectExpr("usrid", f"'{split}_rows' AS source")
        )
        source_expr = f"if({IS_VALID_EVENT}, '{split}_valid', '{split}_invalid')"
        tagged_dfs.append(
            log_dfs[split].selectExpr("usrid", f"{source_expr} AS source")
        )
    count_exprs = (
        F.expr(f"count_if(source = '{source}') AS {source}")
        for source in _COUNT_COLUMNS
    )
    user_counts_df = (
        reduce(DataFrame.unionByName, tagged_dfs).groupBy("usrid").agg(*count_exprs)
    )
    checks_df = user_counts_df.selectExpr(
        f"array({_build_checks_expr('train', 'test')}, {_build_checks_expr('test', 'train')}) AS sides"
    )
    return checks_df.selectExpr("inline(sides)")
