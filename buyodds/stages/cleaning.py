"""Pipeline stages that encode, combine and impute columns."""

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasInputCols
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from buyodds.operators.encoding import (
    UNMAPPED_CODE,
    combine_columns,
    get_family_columns,
    one_hot_encode,
    recode_column,
    recode_string_columns,
)
from buyodds.operators.imputation import SENTINEL_PREFIXES, ColumnFill, Fills
from buyodds.operators.lookup import Lookup
from buyodds.runtime import checkpoint
from buyodds.stages.base import HasExcludedCols, Stage, param, with_absent_as_null


class _HasDictionaries(Stage):
    """Base for stages with a ``(col_name, raw_value, new_code)`` lookup table of any size, saved as Parquet."""

    unmapped = param(
        "unmapped",
        "the code of null and of every unlisted spelling",
        TypeConverters.toInt,
    )
    defaults = {"unmapped": UNMAPPED_CODE}

    def __init__(self, dictionaries: DataFrame | None = None, **kwargs):
        super().__init__(**kwargs)
        self.dictionaries = dictionaries

    def save_parts(self, path: str) -> None:
        self.dictionaries.write.parquet(f"{path}/dictionaries")

    def load_parts(self, spark: SparkSession, path: str) -> None:
        self.dictionaries = spark.read.parquet(f"{path}/dictionaries")

    def described_parts(self) -> list:
        fingerprint = "string(sum(CAST(xxhash64(col_name, raw_value, new_code) AS decimal(38, 0))))"
        return list(self.dictionaries.selectExpr(fingerprint).first())


class TextRecoder(_HasDictionaries, HasExcludedCols, Estimator):
    """Encodes string columns as integer codes. The fitted model stores its own copy of the mappings it needs."""

    def _fit(self, dataset: DataFrame) -> "TextRecoderModel":
        input_cols = self._features(dataset, StringType)
        lookup_df = self.dictionaries.filter(F.col("col_name").isin(input_cols)).select(
            "col_name", "raw_value", "new_code"
        )
        return self._copyValues(
            TextRecoderModel(checkpoint(lookup_df.distinct()), inputCols=input_cols)
        )


class TextRecoderModel(_HasDictionaries, HasInputCols, Model):
    """Model fitted by ``TextRecoder``. Stores the input string columns and their code mappings."""

    _measured: Lookup | None = None

    def _transform(self, dataset: DataFrame) -> DataFrame:
        self._measured = self._measured or Lookup.measure(self.dictionaries)
        df = with_absent_as_null(dataset, self.getInputCols(), "string")
        return recode_string_columns(
            df, self._measured, self.getOrDefault("unmapped"), self.getInputCols()
        )


class ValueRecoder(Stage, HasInputCol, Transformer):
    """Recodes a column of any type using a short list of (value, code) pairs. No-op if the column is missing."""

    codes = param("codes", "pairs of a value and its code", TypeConverters.toList)
    unmapped = param(
        "unmapped", "the code of null and of every unlisted value", TypeConverters.toInt
    )
    defaults = {"unmapped": UNMAPPED_CODE}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        codes = dict(self.getOrDefault("codes"))
        return recode_column(
            dataset, self.getInputCol(), codes, self.getOrDefault("unmapped")
        )


class FixedOneHot(Stage, HasInputCols, Transformer):
    """Replaces columns with one-hot indicators for a fixed list of classes, so every batch has the same schema."""

    classes = param(
        "classes", "the values that get an indicator", TypeConverters.toList
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        df = with_absent_as_null(dataset, self.getInputCols(), "void")
        return one_hot_encode(df, self.getInputCols(), self.getOrDefault("classes"))


class _FamilyCombinerParams(Stage):
    mode = param("mode", "min, max or sum", TypeConverters.toString)
    dropSources = param(
        "dropSources", "whether the combined columns go", TypeConverters.toBoolean
    )
    defaults = {"mode": "min", "dropSources": True}


class FamilyCombiner(_FamilyCombinerParams, Estimator):
    """Combines each ``<prefix><suffix>`` column family into ``<prefix>ttl``. Source columns are fixed at fit time."""

    prefixes = param("prefixes", "one per family", TypeConverters.toListString)
    suffixes = param(
        "suffixes", "one per possible member of a family", TypeConverters.toListString
    )

    def _fit(self, dataset: DataFrame) -> "FamilyCombinerModel":
        families = get_family_columns(
            dataset.columns,
            self.getOrDefault("prefixes"),
            self.getOrDefault("suffixes"),
        )
        return self._copyValues(FamilyCombinerModel(families=families))


class FamilyCombinerModel(_FamilyCombinerParams, Model):
    """Model fitted by ``FamilyCombiner``. Combines the column families resolved at fit time."""

    families = param("families", "the source columns of each total")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        families = self.getOrDefault("families")
        df = with_absent_as_null(
            dataset,
            (name for source_cols in families.values() for name in source_cols),
            "double",
        )
        return combine_columns(
            df, families, self.getOrDefault("mode"), self.getOrDefault("dropSources")
        )


class MissingValueImputer(Stage, HasExcludedCols, Estimator):
    """Computes a fill value for each numeric column using ``Fills.fit``."""

    sentinelPrefixes = param(
        "sentinelPrefixes",
        "of the columns whose gaps stay visible",
        TypeConverters.toListString,
    )
    defaults = {"sentinelPrefixes": SENTINEL_PREFIXES}

    def _fit(self, dataset: DataFrame) -> "GapFillerModel":
        fills = Fills.fit(
            dataset,
            self._features(dataset, NumericType),
            self.getOrDefault("sentinelPrefixes"),
        )
        return GapFillerModel(
            columnFills=[list(column_fill) for column_fill in fills.columns]
        )


class GapFillerModel(Stage, Model):
    """Casts the fitted columns to double and imputes null, NaN and infinite values."""

    columnFills = param("columnFills", "the fields of ColumnFill for each column")

    @property
    def fills(self) -> Fills:
        """The fitted fill values and their imputation rules."""
        return Fills(
            tuple(ColumnFill(*fields) for fields in self.getOrDefault("columnFills"))
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.fills.shape(
            dataset, [name for name in dataset.columns if name not in self.fills.names]
        )
