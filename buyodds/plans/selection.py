"""Feature selection jobs.

Each filter returns a report with one row per feature. If ``output_dir`` is set, it also writes the filtered table
to ``selected_features``.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType

from buyodds.operators import selection
from buyodds.operators.collinearity import (
    VIF_THRESHOLD,
    build_stepwise_vif_report,
    build_vif_report,
)
from buyodds.operators.columns import (
    get_columns_of_type,
    pack_columns,
    prefix_columns,
    select_columns,
)
from buyodds.operators.events import Vocabulary
from buyodds.operators.lasso import (
    MAX_ITERATIONS,
    DEFAULT_PENALTY,
    fit_lasso_from_moments,
    fit_lasso_from_vectors,
    build_ranking_table,
)
from buyodds.operators.moments import Moments
from buyodds.operators.sampling import filter_by_classes
from buyodds.operators.screening import (
    ScreeningThresholds,
    ScreeningResult,
    get_kept_features,
    screen_features,
    build_screening_report,
)
from buyodds.operators.selection import (
    MIN_CORRELATION,
    select_ranked_features,
    drop_rejected_features,
)
from buyodds.operators.users import (
    COUNT_PREFIX,
    SPLITS,
    Layout,
    union_train_test,
    to_wide_features,
)
from buyodds.operators.vectors import VECTOR_COLUMNS
from buyodds.plans.user_inputs import TRAINING_TABLES, UserInputs
from buyodds.runtime import checkpoint, create_small_dataframe
from buyodds.sources.outputs import OutputFolder
from buyodds.sources.tables import read_table


def _write_selection_outputs(
    report_df: DataFrame,
    output_dir: str | None,
    select_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    if output_dir is None:
        return report_df
    report_df = checkpoint(report_df)
    OutputFolder(report_df.sparkSession, output_dir).write_table(
        "selected_features", select_fn(report_df)
    )
    return report_df


def drop_constant_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Identify empty or constant columns in the order table."""
    orders_df = read_table(spark, data_dir, "order_features")
    report_df = selection.build_constant_report(
        orders_df, [name for name in orders_df.columns if name != "order_id"]
    )
    return _write_selection_outputs(
        report_df,
        output_dir,
        lambda results_df: drop_rejected_features(orders_df, results_df),
    )


def pearson_filter(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_correlation: float = MIN_CORRELATION,
) -> DataFrame:
    """Identify order features with negligible Pearson correlation with the late-payment label."""
    orders_df = read_table(spark, data_dir, "order_features")
    feature_cols = get_columns_of_type(orders_df, "double")
    report_df = selection.build_pearson_report(
        filter_by_classes(orders_df, "label"), feature_cols, "label", min_correlation
    )
    return _write_selection_outputs(
        report_df,
        output_dir,
        lambda results_df: drop_rejected_features(orders_df, results_df),
    )


def pearson_significance_filter(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_correlation: float | None = MIN_CORRELATION,
    max_p_value: float = 0.05,
) -> DataFrame:
    """Select order features significantly correlated with payment default (at the 5% level unless overridden)."""
    orders_df = read_table(spark, data_dir, "order_features")
    labelled_df = filter_by_classes(orders_df, "target")
    feature_cols = get_columns_of_type(orders_df, "double")
    report_df = selection.build_pearson_report(
        labelled_df, feature_cols, "target", min_correlation, max_p_value
    )
    return _write_selection_outputs(
        report_df,
        output_dir,
        lambda results_df: drop_rejected_features(orders_df, results_df),
    )


def vif_filter(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    mode: str = "all",
    max_vif: float = VIF_THRESHOLD,
    prefixes: Sequence[str] = ("paid_", "als_"),
    suffixes: Sequence[str] = ("_total", "_fee"),
    substrings: Sequence[str] = ("amount",),
) -> DataFrame:
    """Report each order feature's variance inflation factor (VIF) and whether each name-matching mode keeps it.

    ``mode`` sets which features may be dropped from the written table: ``all``, ``prefix``, ``suffix`` or ``contains``.
    """
    patterns_by_mode = {
        "all": (),
        "prefix": prefixes,
        "suffix": suffixes,
        "contains": substrings,
    }
    if mode not in patterns_by_mode:
        raise ValueError(
            f"Unknown mode {mode!r}; choose from {', '.join(patterns_by_mode)}"
        )
    orders_df = read_table(spark, data_dir, "order_features")
    moments = Moments.of_columns(orders_df, get_columns_of_type(orders_df, "double"))
    report_df = build_vif_report(
        spark,
        moments,
        {
            f"kept_{name}": (name, patterns)
            for name, patterns in patterns_by_mode.items()
        },
        max_vif,
    )
    return _write_selection_outputs(
        report_df,
        output_dir,
        lambda results_df: drop_rejected_features(
            orders_df, results_df, f"kept_{mode}"
        ),
    )


def stepwise_vif_elimination(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_vif: float = VIF_THRESHOLD,
) -> DataFrame:
    """Remove collinear order features one at a time, retaining one from each collinear group."""
    orders_df = read_table(spark, data_dir, "order_features")
    report_df = build_stepwise_vif_report(
        spark,
        Moments.of_columns(orders_df, get_columns_of_type(orders_df, "double")),
        max_vif,
    )
    return _write_selection_outputs(
        report_df,
        output_dir,
        lambda results_df: drop_rejected_features(
            orders_df, results_df, "dropped_in IS NULL"
        ),
    )


def lasso_select(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_features: int = 10,
    penalty: float = DEFAULT_PENALTY,
    max_iterations: int = MAX_ITERATIONS,
    rank_by: str = "signed",
) -> DataFrame:
    """Select the top ``max_features`` order features by Lasso coefficient for the late-payment label."""
    orders_df = read_table(spark, data_dir, "order_features")
    moments = Moments.of_columns(
        filter_by_classes(orders_df, "label"),
        [*get_columns_of_type(orders_df, "double"), "label"],
    )
    report_df = build_ranking_table(
        spark,
        fit_lasso_from_moments(moments, "label", penalty, max_iterations),
        max_features,
        rank_by,
    )
    return _write_selection_outputs(
        report_df,
        output_dir,
        lambda ranking_df: select_ranked_features(
            orders_df, ranking_df, ["order_id", "label", "target"]
        ),
    )


def _select_user_features(inputs: UserInputs, feature_cols: Sequence[str]) -> DataFrame:
    """Return the labelled users in wide format with only the requested features, out of potentially thousands."""
    inputs.layout = Layout.of_names(feature_cols)
    return to_wide_features(inputs.counted("train"), inputs.layout)


def _select_kept_user_features(inputs: UserInputs, report_df: DataFrame) -> DataFrame:
    kept_features = {row.feature for row in report_df.filter("kept").collect()}
    return _select_user_features(
        inputs, [name for name in inputs.space().names if name in kept_features]
    )


def user_feature_vif(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_vif: float = VIF_THRESHOLD,
) -> DataFrame:
    """Compute VIFs for the user features, where the three event code levels overlap. Only counts may be dropped."""
    inputs = UserInputs(spark, data_dir, TRAINING_TABLES)
    moments = Moments.of_vectors(inputs.vectors("train"), inputs.space())
    report_df = build_vif_report(
        spark, moments, {"kept": ("prefix", ["l1_", "l2_", "l3_"])}, max_vif
    )
    return _write_selection_outputs(
        report_df,
        output_dir,
        lambda results_df: _select_kept_user_features(inputs, results_df),
    )


def lasso_select_user_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_features: int = 100,
    penalty: float = DEFAULT_PENALTY,
    max_iterations: int = MAX_ITERATIONS,
    rank_by: str = "signed",
    max_matrix_width: int = 4096,
) -> DataFrame:
    """Select the top ``max_features`` attributes and counts by Lasso coefficient for the purchase label.

    With up to ``max_matrix_width`` features, the fit uses their correlation matrix to minimise scans. Above that, it
    uses the sparse vectors to limit memory use. Both methods solve the same optimisation problem.
    """
    inputs = UserInputs(spark, data_dir, TRAINING_TABLES)
    users_df = inputs.vectors("train")
    feature_space = inputs.space()
    if feature_space.width <= max_matrix_width:
        terms = fit_lasso_from_moments(
            Moments.of_vectors(users_df, feature_space, ["flag"]),
            "flag",
            penalty,
            max_iterations,
        )
    else:
        terms = fit_lasso_from_vectors(
            checkpoint(users_df), feature_space, "flag", penalty, max_iterations
        )
    report_df = build_ranking_table(spark, terms, max_features, rank_by)
    key_cols = ["usrid", "flag"]
    return _write_selection_outputs(
        report_df,
        output_dir,
        lambda ranking_df: select_ranked_features(
            _select_kept_user_features(inputs, ranking_df), ranking_df, key_cols
        ),
    )


def lasso_scorecard(
    spark: SparkSession, data_dir: str, penalty: float = 0.01
) -> DataFrame:
    """Build an interpretable linear scorecard from the non-zero coefficients of a strongly regularised Lasso.

    A user's score is the base purchase rate plus the sum of ``slope * (value - centre)`` over the listed features.
    The fit uses sparse vectors, so memory use does not grow quadratically with vocabulary size.
    """
    inputs = UserInputs(spark, data_dir, TRAINING_TABLES)
    terms = fit_lasso_from_vectors(
        checkpoint(inputs.vectors("train")), inputs.space(), "flag", penalty
    )
    nonzero_df = build_ranking_table(spark, terms, len(terms), "absolute").filter(
        "coefficient != 0"
    )
    return nonzero_df.selectExpr(
        "place", "feature", "centre", "coefficient / spread AS slope", "coefficient"
    )


def _publish_selection(
    folder: OutputFolder,
    results: Sequence[ScreeningResult],
    rows: DataFrame,
    non_feature_cols: Sequence[str],
) -> DataFrame:
    kept_features = get_kept_features(results)
    report_df = build_screening_report(folder.spark, results)
    kept_columns_df = create_small_dataframe(
        folder.spark, enumerate(kept_features, 1), "place int, feature string"
    )
    folder.write_bundle(
        "selection",
        lambda bundle: bundle.write_table(
            "selected_features",
            select_columns(rows, [*kept_features, *non_feature_cols]),
        ),
        lambda bundle: bundle.write_table("kept_columns", kept_columns_df.coalesce(1)),
        lambda bundle: bundle.write_table("verdicts", report_df.coalesce(1)),
    )
    return report_df


def select_features(
    rows: DataFrame,
    label: str,
    passthrough_cols: Sequence[str],
    output_dir: str | None,
    thresholds: ScreeningThresholds,
) -> DataFrame:
    """Screen any table's numeric features against ``thresholds``, and return each one's result and statistics.

    The statistics treat null, NaN and infinity as the sentinel value and exclude rows without a finite label. The
    ``selection`` bundle contains ``verdicts``, ``kept_columns``, and all input rows as ``selected_features``:
    the selected features in rank order, then the passthrough columns (which are not screened), then the label.
    """
    spark = rows.sparkSession
    non_feature_cols = [*(name for name in passthrough_cols if name != label), label]
    if missing_cols := [name for name in non_feature_cols if name not in rows.columns]:
        raise ValueError(f"The table has no column {', '.join(missing_cols)}")
    numeric_cols = (
        field.name for field in rows.schema if isinstance(field.dataType, NumericType)
    )
    moments = Moments.of_labelled(
        rows, [name for name in numeric_cols if name not in non_feature_cols], label
    )
    return _publish_selection(
        OutputFolder(spark, output_dir),
        screen_features(spark, moments, label, thresholds),
        rows,
        non_feature_cols,
    )


def feature_selection_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_correlation: float | None = MIN_CORRELATION,
    max_p_value: float | None = 0.05,
    max_vif: float | None = 5.0,
    vif_mode: str = "all",
    vif_patterns: Sequence[str] = (),
    max_features: int | None = 20,
    penalty: float = DEFAULT_PENALTY,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Select user attributes and counts by correlation, significance, collinearity and Lasso.

    Equivalent to ``select_features`` on the user table, but the data stays sparse until selection is complete.
    """
    thresholds = ScreeningThresholds(
        min_correlation,
        max_p_value,
        max_vif,
        vif_mode,
        vif_patterns,
        max_features,
        penalty,
        max_iterations,
    )
    inputs = UserInputs(spark, data_dir, TRAINING_TABLES)
    results = screen_features(
        spark,
        Moments.of_vectors(inputs.vectors("train"), inputs.space(), ["flag"]),
        "flag",
        thresholds,
    )
    users_df = _select_user_features(inputs, get_kept_features(results))
    return _publish_selection(
        OutputFolder(spark, output_dir), results, users_df, ["usrid", "flag"]
    )


def _build_count_screening_report(inputs: UserInputs) -> DataFrame:
    labels_df = checkpoint(inputs.user_ids("train"))
    report_df = selection.compute_count_correlations(
        inputs.token_counts("train"), labels_df, COUNT_PREFIX
    )
    return report_df.selectExpr("*", "(abs(r) >= 0.05D) IS TRUE AS kept")


def screen_count_features(inputs: UserInputs) -> DataFrame:
    """Remove the count features that fail screening from ``inputs.layout``, and return them as ``(feature, r)``."""
    report_df = checkpoint(_build_count_screening_report(inputs))
    inputs.layout = Layout(
        inputs.attributes, Vocabulary.from_table(report_df.filter("kept"))
    )
    return report_df.filter("NOT kept").select("feature", "r")


def count_feature_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag token counts as ``kept`` if their absolute correlation with the purchase label is at least 0.05."""
    return _build_count_screening_report(
        UserInputs(spark, data_dir, TRAINING_TABLES)
    ).select("feature", "r", "kept")


def screened_user_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build zero-filled train and test features from the attributes and the token counts that pass screening.

    Writes ``screened_features`` with one column per feature, and returns the feature names and values as arrays.
    """
    inputs = UserInputs(spark, data_dir)
    key_cols = ["side", "usrid", "flag"]
    screen_count_features(inputs)
    users_df = union_train_test(*(inputs.counted(split, gap=0) for split in SPLITS))
    wide_df = prefix_columns(
        to_wide_features(users_df, inputs.layout, gap=0),
        COUNT_PREFIX,
        [*key_cols, *inputs.attributes],
    )
    feature_cols = inputs.layout.space(count_prefix=COUNT_PREFIX).names
    screened_df = OutputFolder(spark, output_dir).write_table(
        "screened_features", select_columns(wide_df, [*key_cols, *feature_cols])
    )
    return pack_columns(screened_df, key_cols, feature_cols)


def feature_auc_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the univariate AUC and KS of every attribute and count feature."""
    inputs = UserInputs(spark, data_dir, TRAINING_TABLES)
    return selection.compute_univariate_auc_ks(
        checkpoint(inputs.vectors("train")), inputs.space(), "flag"
    )


def scoring_feature_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's AUC for separating test users from labelled users. An AUC far from 0.5 indicates drift."""
    inputs = UserInputs(spark, data_dir)
    users_df = union_train_test(*map(inputs.vectors, SPLITS)).selectExpr(
        "int(side = 'test') AS to_score", *VECTOR_COLUMNS
    )
    return selection.compute_univariate_auc_ks(
        checkpoint(users_df), inputs.space(), "to_score"
    ).drop("ks")
