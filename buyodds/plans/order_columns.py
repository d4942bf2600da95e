"""Jobs that clean and encode the columns of the order table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from buyodds.functions.literals import quoted, text
from buyodds.operators.columns import drop_columns, pack_columns, select_by_name
from buyodds.operators.encoding import (
    build_family_total_exprs,
    replace_sentinel_with_null,
    one_hot_encode,
    recode_column,
    recode_string_columns,
)
from buyodds.operators.imputation import Fills
from buyodds.sources.outputs import OutputFolder
from buyodds.sources.tables import read_table, read_tables

# Column families for external applications (als_) and watch-list distances (sl_), with one column per lender type.
FAMILY_PREFIXES = (
    "als_week_",
    "als_month_",
    "als_year_",
    "sl_phone_",
    "sl_card_",
    "sl_mail_",
)
LENDERS = ("bank", "shop", "web")
WATCH_LIST_COLUMNS = (
    "sl_phone_bank",
    "sl_phone_shop",
    "sl_phone_web",
    "sl_card_bank",
    "sl_card_shop",
)
WATCH_LIST_DISTANCES = (0, 1, 2)
# Value-to-category mapping for each numerically coded column.
NUMERIC_CODES = {
    "term_months": {3: 0, 6: 0, 9: 2, 12: 2, 18: 3, 24: 3},
    "city_tier": {1: 0, 2: 0, 3: 2, 4: 2, 5: 3, 6: 3},
    "sl_phone_bank": {-1: 0, 0: 4, 1: 3, 2: 2},
    "promo_rate": {0.1: 2},
}


def prune_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the order ID, label, credit report, bank and amount columns, excluding watch-list columns."""
    orders = drop_columns(
        read_table(spark, data_dir, "order_features"),
        ["target", "amount_fee", "report_loans"],
    )
    return select_by_name(
        orders,
        names=["order_id", "label"],
        prefixes=["report"],
        suffixes=["_bank"],
        substrings=["amount"],
        excluded_prefixes=["sl_"],
    )


def sentinel_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace all numeric missing-value markers in the order table with null."""
    return replace_sentinel_with_null(read_table(spark, data_dir, "order_features"))


def combine_column_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each column family across lender types, returning a min, a max and a sum row per order."""
    orders = read_table(spark, data_dir, "order_features")

    def build_totals_struct(mode: str) -> str:
        total_exprs = build_family_total_exprs(orders, FAMILY_PREFIXES, LENDERS, mode)
        columns = (f"{expr} AS {name}" for name, expr in total_exprs.items())
        return f"struct({', '.join([f'{text(mode)} AS combine_mode', *columns])})"

    return orders.selectExpr(
        "order_id",
        f"inline(array({', '.join(map(build_totals_struct, ('min', 'max', 'sum')))}))",
    )


def one_hot_fixed_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode watch-list distances using fixed categories so that every batch has the same schema."""
    orders = read_table(spark, data_dir, "order_features").select(
        "order_id", *WATCH_LIST_COLUMNS
    )
    return one_hot_encode(orders, WATCH_LIST_COLUMNS, WATCH_LIST_DISTANCES)


def recode_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each order's channel and device using the ``value_codes`` lookup table. Unmapped values default to 1."""
    orders, value_codes = read_tables(spark, data_dir, "order_features", "value_codes")
    return recode_string_columns(
        orders.select("order_id", "channel", "device"), value_codes
    )


def recode_numeric_values(
    spark: SparkSession, data_dir: str, codes: Mapping[str, Mapping] = NUMERIC_CODES
) -> DataFrame:
    """Map numeric order columns to categories by exact match in ``codes``. Unmapped values default to 1.

    Mappings for columns that are not in the table are ignored.
    """
    orders = read_table(spark, data_dir, "order_features")
    for name, mapping in codes.items():
        orders = recode_column(
            orders, name, {float(value) + 0.0: code for value, code in mapping.items()}
        )
    return orders.select(
        "order_id", *(quoted(name) for name in codes if name in orders.columns)
    )


def imputation_fill_values(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each numeric feature's fill value and imputation rule, saved as ``fills`` for later batches."""
    imputer = Fills.fit(read_table(spark, data_dir, "order_features"))
    imputer.save(OutputFolder(spark, output_dir))
    return imputer.table(spark).select("feature", "fill_rule", "fill_value")


def impute_missing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing values in the order table and save the fitted fill values as ``fills``."""
    orders = read_table(spark, data_dir, "order_features")
    imputer = Fills.fit(orders)
    imputer.save(OutputFolder(spark, output_dir))
    return imputer.fill(orders)


def apply_saved_feature_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save ``fills`` for the non-constant order features, then align and impute new orders using only that state."""
    orders, new_orders = read_tables(spark, data_dir, "order_features", "new_orders")
    folder = OutputFolder(spark, output_dir)
    Fills.fit(orders).varied().save(folder)
    imputer = Fills.load(folder)
    imputed_orders = imputer.shape(
        new_orders.dropDuplicates(["order_id"]), ["order_id"]
    )
    return pack_columns(imputed_orders, ["order_id"], imputer.names)
