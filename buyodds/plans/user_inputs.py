"""Load users, events and labels from a data directory, and build the derived tables shared across jobs."""

from collections.abc import Sequence
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buyodds.functions.event_codes import LEVEL_COLUMNS
from buyodds.operators.events import (
    Vocabulary,
    get_invalid_events,
    split_codes,
    token_counts,
    get_valid_events,
)
from buyodds.operators.sampling import with_holdout
from buyodds.operators.sequences import with_full_histories, with_sequences
from buyodds.operators.users import (
    MISSING_VALUE,
    Layout,
    to_sparse_features,
    build_user_attributes,
    user_ids,
    to_wide_features,
    with_token_counts,
    with_labels,
)
from buyodds.operators.vectors import FeatureSpace
from buyodds.runtime import checkpoint, run_concurrently
from buyodds.sources.outputs import OutputFolder
from buyodds.sources.schemas import ATTRIBUTES, get_attribute_columns
from buyodds.sources.tables import (
    has_table,
    read_table,
    read_tables,
    count_parquet_rows,
)

SEED = 2018
SAMPLE_ROWS = 1000
TRAINING_TABLES = ("train_agg", "train_log", "train_flg")
SCORING_TABLES = ("test_agg", "test_log")
ALL_TABLES = (*TRAINING_TABLES, *SCORING_TABLES)


class UserInputs:
    """Schema-validated input tables. A ``split`` is either ``train`` or ``test``.

    The user tables must contain the declared ``attributes``; other columns are ignored. If None, attributes are
    inferred from the training users' numeric columns, and any that the test users lack are treated as missing values.
    The features are the attributes and the training log's tokens, unless ``layout`` is set to a saved or filtered one.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        names: Sequence[str] = ALL_TABLES,
        attributes: Sequence[str] | None = ATTRIBUTES,
    ):
        self.tables = dict(
            zip(
                names,
                read_tables(spark, data_dir, *names, attributes=attributes),
                strict=True,
            )
        )
        self._spark = spark
        self._data_dir = data_dir
        self._declared = attributes
        self._parsed_logs: dict[str, DataFrame] = {}
        self._training_counts: DataFrame | None = None

    def parse_logs(self, *splits: str) -> "UserInputs":
        """Parse the event codes in these splits' logs and materialise the result to avoid repeated parsing."""

        def parse_log(split: str) -> None:
            select_exprs = (
                "seq",
                "usrid",
                "if(status = 'valid', NULL, evt_lbl) AS evt_lbl",
                "status",
                *LEVEL_COLUMNS,
            )
            self._parsed_logs[split] = self._stored(
                split_codes(self.tables[f"{split}_log"]).selectExpr(*select_exprs)
            )

        run_concurrently(self._spark, *(partial(parse_log, split) for split in splits))
        return self

    def events(self, split: str) -> DataFrame:
        """Return the split's valid events."""
        if split in self._parsed_logs:
            return (
                self._parsed_logs[split]
                .filter("status = 'valid'")
                .select("seq", "usrid", *LEVEL_COLUMNS)
            )
        return get_valid_events(
            self.tables[f"{split}_log"].select("seq", "usrid", "evt_lbl")
        )

    def token_counts(self, split: str) -> DataFrame:
        """Count events per user and token. Training counts are materialised and reused to build the vocabulary."""
        if split != "train":
            return self._count_tokens(split)
        if self._training_counts is None:
            self._training_counts = self._stored(self._count_tokens(split))
        return self._training_counts

    @cached_property
    def attributes(self) -> tuple[str, ...]:
        """The declared attributes, or those inferred from ``train_agg`` (``test_agg`` if it does not exist)."""
        if self._declared is not None:
            return tuple(self._declared)
        table_name = (
            "train_agg"
            if has_table(self._spark, self._data_dir, "train_agg")
            else "test_agg"
        )
        return get_attribute_columns(
            self.tables.get(table_name)
            or read_table(self._spark, self._data_dir, table_name)
        )

    @cached_property
    def layout(self) -> Layout:
        """The feature layout for both splits: ``attributes`` and the vocabulary of the full training log."""
        if self._training_counts is None:
            return Layout(self.attributes, Vocabulary.fit(self.events("train")))
        return Layout(
            self.attributes,
            Vocabulary.from_table(
                self._training_counts.select("lvl", "token").distinct()
            ),
        )

    def space(self, gap: int = MISSING_VALUE) -> FeatureSpace:
        """Return the feature space of ``vectors``."""
        return self.layout.space(gap)

    def users(self, split: str, gap: int = MISSING_VALUE) -> DataFrame:
        """Return users and their ``attributes`` for modelling: all test users, or labelled users with ``flag``."""
        return self._modelled(
            split,
            build_user_attributes(
                self.tables[f"{split}_agg"], self.layout.attributes, gap
            ),
        )

    def user_ids(self, split: str) -> DataFrame:
        """Return ``users`` without their attributes."""
        return self._modelled(split, user_ids(self.tables[f"{split}_agg"]))

    def counted(self, split: str, gap: int = MISSING_VALUE) -> DataFrame:
        """Return ``users`` with their sparse token counts."""
        counts_df = self.token_counts(split)
        return with_token_counts(
            self.users(split, gap), counts_df, self.layout.vocabulary
        )

    def vectors(self, split: str, gap: int = MISSING_VALUE) -> DataFrame:
        """Return ``users`` with attributes and counts assembled into one sparse feature vector."""
        return to_sparse_features(self.counted(split, gap), gap)

    def sequences(self, split: str) -> DataFrame:
        """Return ``user_ids`` with their three padded token sequences."""
        return with_sequences(self.user_ids(split), self.events(split))

    def vectors_and_sequences(self, split: str) -> DataFrame:
        """Return ``vectors`` with the three padded token sequences."""
        return with_sequences(self.vectors(split), self.events(split))

    def set_aside_invalid_events(self, folder: OutputFolder, *splits: str) -> None:
        """Quarantine the invalid events excluded from the features, and write their counts by rejection reason."""
        invalid_dfs = (
            self._invalid_events(split).selectExpr(f"'{split}' AS side", "*")
            for split in splits
        )
        quarantined_df = folder.write_table(
            "invalid_events", reduce(DataFrame.unionByName, invalid_dfs)
        )
        folder.write_table(
            "invalid_event_counts",
            quarantined_df.groupBy("side", "status").agg(F.expr("count(*) AS n")),
        )

    def write_sample(
        self, folder: OutputFolder, name: str, labelled: bool = True
    ) -> DataFrame:
        """Write the training users with the lowest IDs to a single CSV file, and read it back.

        The file has one row per user and one column per feature, with the full token histories serialised as JSON.
        """
        users_df = (
            self.users("train")
            if labelled
            else build_user_attributes(self.tables["train_agg"], self.layout.attributes)
        )
        sample_df = checkpoint(
            users_df.selectExpr("* EXCEPT (attributes)", "attributes")
            .orderBy("usrid")
            .limit(SAMPLE_ROWS)
        )
        # Safe to broadcast: only one row per sampled user.
        events_df = checkpoint(
            self.events("train").join(
                F.broadcast(sample_df.select("usrid")), "usrid", "left_semi"
            )
        )
        enriched_df = with_full_histories(
            with_token_counts(
                sample_df, token_counts(events_df), self.layout.vocabulary
            ),
            events_df,
        )
        wide_df = to_wide_features(
            enriched_df.repartition(1).sortWithinPartitions("usrid"), self.layout
        )
        folder.write_text(name, wide_df)
        return folder.read_text(name, wide_df.schema.toDDL())

    def _count_tokens(self, split: str) -> DataFrame:
        return token_counts(
            self.events(split), log_rows=count_parquet_rows(self.tables[f"{split}_log"])
        )

    def _invalid_events(self, split: str) -> DataFrame:
        if split in self._parsed_logs:
            return (
                self._parsed_logs[split]
                .filter("status != 'valid'")
                .drop(*LEVEL_COLUMNS)
            )
        return get_invalid_events(self.tables[f"{split}_log"])

    def _modelled(self, split: str, users_df: DataFrame) -> DataFrame:
        return (
            with_labels(users_df, self.tables["train_flg"])
            if split == "train"
            else users_df
        )

    def _stored(self, df: DataFrame) -> DataFrame:
        """Materialise ``df`` as Parquet in shared storage, which is far smaller than a checkpoint for small integers."""
        return OutputFolder(self._spark).write_table("rows", df)


def split_users(labelled_df: DataFrame, seed: int) -> DataFrame:
    """Checkpoint the labelled users to avoid recomputation, and flag a random 30% as ``held_out``."""
    return with_holdout(checkpoint(labelled_df), "usrid", seed)
