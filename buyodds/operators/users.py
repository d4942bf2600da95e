"""Feature tables with one row per user: attributes, label and event counts.

Counts are stored in sparse form, as vocabulary indices (``count_places``) and values (``count_values``). They are
converted to dense form, with one value per vocabulary entry, only after the last shuffle.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyodds.functions.arrays import sparse_to_dense
from buyodds.functions.literals import typed_array, quoted
from buyodds.functions.missing import finite_or_default
from buyodds.operators.columns import align_features, unpack_columns
from buyodds.operators.events import Vocabulary
from buyodds.operators.vectors import FeatureSpace
from buyodds.runtime import create_small_dataframe
from buyodds.sources.outputs import OutputFolder

MISSING_VALUE = -1
COUNT_PREFIX = "f_"
SPLITS = ("train", "test")


@dataclass(frozen=True)
class Layout:
    """The order of user features: the attributes, followed by one count per vocabulary entry."""

    attributes: tuple[str, ...]
    vocabulary: Vocabulary

    @classmethod
    def of_names(cls, feature_names: Sequence[str]) -> "Layout":
        """Infer a layout from feature names. Names like ``l2_17`` are counts; all others are attributes."""
        count_matches = {
            name: match
            for name in feature_names
            if (match := re.fullmatch("l([123])_(0|[1-9][0-9]{0,8})", name))
        }
        entries = sorted(
            (int(match[1]), int(match[2])) for match in count_matches.values()
        )
        return cls(
            tuple(name for name in feature_names if name not in count_matches),
            Vocabulary(tuple(entries)),
        )

    @classmethod
    def load(cls, folder: OutputFolder) -> "Layout":
        """Load a saved layout from ``folder``."""
        return cls(
            tuple(folder.read_table("attributes").first().names),
            Vocabulary.load(folder),
        )

    def save(self, folder: OutputFolder) -> None:
        """Write the ``attributes`` and ``vocabulary`` to ``folder``."""
        folder.write_table(
            "attributes",
            create_small_dataframe(
                folder.spark, [(self.attributes,)], "names array<string>"
            ),
        )
        self.vocabulary.save(folder)

    def space(self, gap: int = MISSING_VALUE, count_prefix: str = "") -> FeatureSpace:
        """Return the ``FeatureSpace`` for this layout, with ``gap`` as its fill value."""
        return FeatureSpace(
            (*self.attributes, *self.vocabulary.names(count_prefix)),
            gap,
            len(self.vocabulary),
        )


def deduplicate_users(users: DataFrame) -> DataFrame:
    """Deduplicate on ``usrid``, assuming that all rows for a user are identical."""
    return users.dropDuplicates(["usrid"])


def user_ids(df: DataFrame) -> DataFrame:
    """Return the distinct ``usrid`` values."""
    return df.select("usrid").distinct()


def build_user_attributes(
    users: DataFrame, attribute_cols: Sequence[str], gap: float = MISSING_VALUE
) -> DataFrame:
    """Build one ``attributes`` array per distinct user, using ``gap`` for null, NaN, infinity and missing columns."""
    attributes_expr = typed_array(
        (finite_or_default(quoted(name), gap) for name in attribute_cols), "double"
    )
    return deduplicate_users(
        align_features(users, ["usrid"], attribute_cols).selectExpr(
            "usrid", f"{attributes_expr} AS attributes"
        )
    )


def with_labels(users: DataFrame, labels: DataFrame) -> DataFrame:
    """Join users to the deduplicated labels, keeping only those with a ``flag`` of 0 or 1."""
    return users.join(
        deduplicate_users(labels.filter("flag IN (0, 1)").select("usrid", "flag")),
        "usrid",
    )


def filter_active_users(users: DataFrame, events: DataFrame) -> DataFrame:
    """Keep users with at least one row in ``events``."""
    return users.join(user_ids(events), "usrid", "left_semi")


def with_token_counts(
    users: DataFrame, token_counts: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Add each user's ``token_counts`` in sparse form, dropping out-of-vocabulary tokens.

    The broadcast table and each user's list are bounded by the vocabulary size, even for high-volume users.
    """
    counts = (
        token_counts.join(
            F.broadcast(vocabulary.table(users.sparkSession)), ["lvl", "token"]
        )
        .groupBy("usrid")
        .agg(F.expr("sort_array(collect_list(struct(idx, n))) AS entries"))
    )
    return users.join(counts, "usrid", "left").selectExpr(
        "* EXCEPT (entries)",
        "coalesce(entries.idx, array()) AS count_places",
        "coalesce(entries.n, array()) AS count_values",
    )


def to_dense_counts(
    users: DataFrame, vocabulary: Vocabulary, gap: int = MISSING_VALUE
) -> DataFrame:
    """Replace the sparse counts with a dense ``counts`` array, filling absent tokens with ``gap``."""
    counts_expr = sparse_to_dense(
        "count_places", "count_values", len(vocabulary), f"{gap}L"
    )
    return users.selectExpr(
        "* EXCEPT (count_places, count_values)", f"{counts_expr} AS counts"
    )


def to_tabular_features(
    users: DataFrame, vocabulary: Vocabulary, gap: int = MISSING_VALUE
) -> DataFrame:
    """Replace the attributes and sparse counts with a single dense ``tabular`` array."""
    return to_dense_counts(users, vocabulary, gap).selectExpr(
        "* EXCEPT (attributes, counts)",
        "concat(attributes, CAST(counts AS array<double>)) AS tabular",
    )


def to_sparse_features(users: DataFrame, gap: int = MISSING_VALUE) -> DataFrame:
    """Replace attributes and counts with sparse ``indices`` and ``vals``, using ``gap`` as the implicit fill value."""
    return users.selectExpr(
        "* EXCEPT (attributes, count_places, count_values)",
        f"""concat(filter(transform(attributes, (entry, place) -> place), place -> attributes[place] != {gap}),
                   transform(count_places, place -> place + size(attributes))) AS indices""",
        f"concat(filter(attributes, entry -> entry != {gap}), CAST(count_values AS array<double>)) AS vals",
    )


def to_wide_features(
    users: DataFrame, layout: Layout, gap: int = MISSING_VALUE
) -> DataFrame:
    """Replace the attributes and sparse counts with one named column per feature."""
    dense_df = to_dense_counts(users, layout.vocabulary, gap)
    return unpack_columns(
        dense_df, {"attributes": layout.attributes, "counts": layout.vocabulary.names()}
    )


def union_train_test(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union the train and test sets, tagging the split in a leading ``side`` column. Missing columns become null."""
    return train.selectExpr("'train' AS side", "*").unionByName(
        test.selectExpr("'test' AS side", "*"), allowMissingColumns=True
    )
