"""Missing value imputation: fit fill values on one table, then apply them to that table and to later batches."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from buyodds.functions.literals import double, quoted
from buyodds.functions.missing import SENTINEL, null_if_missing
from buyodds.operators.columns import align_features, get_columns_of_type
from buyodds.operators.encoding import with_expressions
from buyodds.operators.profile import compute_coverage_profile, compute_mode_or_median
from buyodds.runtime import create_small_dataframe
from buyodds.sources.outputs import OutputFolder

# Columns from external registries, where a missing record is informative and must not be imputed with a typical value.
SENTINEL_PREFIXES = ("als_", "sl_", "report")
SPARSE_COVERAGE_THRESHOLD = 0.8


class ColumnFill(NamedTuple):
    """A column's fill value, the rule that selected it, and whether the column had at least two distinct values."""

    feature: str
    fill_rule: str
    fill_value: float
    is_varied: bool


@dataclass(frozen=True)
class Fills:
    """An ordered list of feature columns and their fill values."""

    columns: tuple[ColumnFill, ...]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        feature_cols: Sequence[str] | None = None,
        sentinel_prefixes: Sequence[str] = SENTINEL_PREFIXES,
    ) -> "Fills":
        """Compute fill values for ``feature_cols`` (default: all double columns).

        High-coverage columns use the median, or the mode if they have low cardinality. Columns where missing values
        are common or informative use the sentinel so that they stay identifiable; value counts are skipped for these.
        """
        feature_cols = (
            get_columns_of_type(df, "double") if feature_cols is None else feature_cols
        )
        profiles = {
            profile.feature: profile
            for profile in compute_coverage_profile(df, feature_cols).collect()
        }
        fills = {}
        for name in feature_cols:
            coverage = profiles[name].coverage if profiles else 0
            if name.startswith(tuple(sentinel_prefixes)):
                fills[name] = "prefix", SENTINEL
            elif coverage <= SPARSE_COVERAGE_THRESHOLD:
                fills[name] = "sparse" if coverage else "empty", SENTINEL
        fills |= compute_mode_or_median(
            df, [name for name in feature_cols if name not in fills]
        )
        non_constant_cols = {
            name for name, profile in profiles.items() if profile.is_varied
        }
        return cls(
            tuple(
                ColumnFill(name, *fills[name], name in non_constant_cols)
                for name in feature_cols
            )
        )

    @classmethod
    def load(cls, folder: OutputFolder) -> "Fills":
        """Load the fill values saved in ``folder``."""
        rows = (
            folder.read_table("fills").select("position", *ColumnFill._fields).collect()
        )
        return cls(tuple(ColumnFill(*row[1:]) for row in sorted(rows)))

    def save(self, folder: OutputFolder) -> None:
        """Save the columns, their order and their fill values to ``folder``, overwriting any existing ones."""
        folder.write_table("fills", self.table(folder.spark).coalesce(1))

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the fill values as a DataFrame with one row per column, including its ``position``."""
        rows = [(position, *column) for position, column in enumerate(self.columns)]
        schema = "position int, feature string, fill_rule string, fill_value double, is_varied boolean"
        return create_small_dataframe(spark, rows, schema)

    @property
    def names(self) -> list[str]:
        """The feature column names, in order."""
        return [column.feature for column in self.columns]

    def only(self, feature_cols: Sequence[str]) -> "Fills":
        """Return the fills for ``feature_cols``, in the given order."""
        fills_by_name = {column.feature: column for column in self.columns}
        return Fills(tuple(fills_by_name[name] for name in feature_cols))

    def varied(self) -> "Fills":
        """Return the fills for the columns that had at least two distinct values."""
        return Fills(tuple(column for column in self.columns if column.is_varied))

    def fill(self, df: DataFrame) -> DataFrame:
        """Impute null, NaN, infinity and the sentinel in the feature columns, leaving everything else unchanged."""
        fill_exprs = {
            column.feature: f"coalesce({null_if_missing(quoted(column.feature))}, {double(column.fill_value)})"
            for column in self.columns
        }
        return with_expressions(df, fill_exprs)

    def shape(self, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Project a batch or stream to ``key_cols`` and the imputed feature columns, adding any missing features."""
        return self.fill(align_features(df, key_cols, self.names))
