"""Jobs that evaluate, blend and publish the scores of past campaigns."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from buyodds.functions.missing import is_finite
from buyodds.operators import blending, roc, thresholds
from buyodds.operators.lookup import Lookup
from buyodds.runtime import checkpoint, run_concurrently, create_small_dataframe
from buyodds.sources.batch_log import BatchLog, TableSpec
from buyodds.sources.outputs import SEPARATORS, OutputFolder
from buyodds.sources.tables import read_table

MODEL_NAMES = ("net", "tree")
RUN_MODEL_KEYS = ("run_name", "model")
HISTORY_TABLES = {
    "entries": TableSpec(
        "entry_no int, run_name string, model string, n bigint, auc double"
    )
}

# A folder name that is readable, valid on any file system, and distinct for run names that differ only in case.
_RUN_FOLDER_EXPR = "concat(left(regexp_replace(run_name, '[^A-Za-z0-9]+', '_'), 40), '-', sha2(run_name, 224))"


def unpivot_model_scores(scored_rows: DataFrame) -> DataFrame:
    """Unpivot the score columns into one ``(run_name, label, model, score)`` row per scored user and model."""
    stack_args = ", ".join(f"'{model}', {model}_score" for model in MODEL_NAMES)
    return scored_rows.selectExpr(
        "run_name",
        "label",
        f"stack({len(MODEL_NAMES)}, {stack_args}) AS (model, score)",
    )


def _read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return unpivot_model_scores(read_table(spark, data_dir, "scored_rows"))


def evaluation_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute exact AUC, KS and the KS threshold per campaign and model. Writes ``summary`` and ``thresholds``."""
    scores = _read_scores(spark, data_dir)
    folder = OutputFolder(spark, output_dir)
    summary = roc.auc_ks(scores, RUN_MODEL_KEYS).selectExpr(
        *RUN_MODEL_KEYS,
        "positives + negatives AS n",
        "positives",
        "auc",
        "ks",
        "ks_threshold",
    )
    return run_concurrently(
        spark,
        lambda: folder.write_table("summary", summary),
        lambda: folder.write_table(
            "thresholds", thresholds.sweep_thresholds(scores, RUN_MODEL_KEYS)
        ),
    )[0]


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC curve per campaign and model, with one point per distinct score."""
    return roc.compute_roc_curve(_read_scores(spark, data_dir), RUN_MODEL_KEYS)


def roc_interpolated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate every ROC curve at the same 100 false positive rates, for comparing, averaging or plotting."""
    return roc.interpolate_roc_curve(_read_scores(spark, data_dir), RUN_MODEL_KEYS)


def pooled_auc_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact AUC and KS per model, pooled across all campaigns."""
    summary = roc.auc_ks(_read_scores(spark, data_dir), ["model"]).drop("ks_threshold")
    models = create_small_dataframe(
        spark, [(model,) for model in MODEL_NAMES], "model string"
    )
    return models.join(summary, "model", "left").fillna(0, ["positives", "negatives"])


def approx_auc_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate AUC and KS per campaign and model to within 0.0012, in one scan and without sorting the scores."""
    return roc.sketched_auc_ks(_read_scores(spark, data_dir), RUN_MODEL_KEYS)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, pass ratio, precision, recall and F1 per campaign and model at 99 thresholds."""
    return thresholds.sweep_thresholds(_read_scores(spark, data_dir), RUN_MODEL_KEYS)


def operating_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recommended threshold per campaign and model, with its precision, recall and pass ratio."""
    return thresholds.compute_recommended_threshold(
        _read_scores(spark, data_dir), RUN_MODEL_KEYS
    )


def pass_ratio_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the threshold, precision, recall and lift for targeting the top 1% to 100% of a campaign's users."""
    return roc.compute_pass_ratio_thresholds(
        _read_scores(spark, data_dir), RUN_MODEL_KEYS
    )


def score_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE, log-loss and accuracy per campaign and model."""
    return thresholds.compute_error_metrics(
        _read_scores(spark, data_dir), RUN_MODEL_KEYS
    )


def blend_weight_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact AUC for 1,000 blends of the network and tree scores per campaign, and flag the best one."""
    return blending.weight_search(
        read_table(spark, data_dir, "scored_rows"), "run_name"
    )


def approx_blend_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the best blend weight per campaign, for tables where the exact search would shuffle too much data."""
    return blending.estimated_best_weight(
        read_table(spark, data_dir, "scored_rows"), "run_name"
    )


def blend_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's blended score, using the weight that performs best on the campaign's labelled users."""
    blended = blending.blend_at_best_weight(
        read_table(spark, data_dir, "scored_rows"), "run_name"
    )
    return blended.select("run_name", "usrid", "weight", "rst").dropDuplicates(
        ["run_name", "usrid"]
    )


def append_run_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append one evaluation entry per model (network, then trees) to ``run_history`` and return all entries."""
    scored_rows = read_table(spark, data_dir, "scored_rows")
    history = BatchLog(
        spark, OutputFolder(spark, output_dir).subfolder("run_history"), HISTORY_TABLES
    )
    summary = checkpoint(roc.auc_ks(unpivot_model_scores(scored_rows), RUN_MODEL_KEYS))
    for model in MODEL_NAMES:
        batch_id = history.next_batch()
        entry = summary.filter(f"model = '{model}'").selectExpr(
            f"{batch_id + 1} AS entry_no",
            *RUN_MODEL_KEYS,
            "positives + negatives AS n",
            "auc",
        )
        history.commit(batch_id, entries=entry)
    return history.read("entries")


def write_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each campaign's network scores to files with ``USRID`` and ``RST`` columns, and return their contents.

    ``predictions_tsv`` and ``predictions_csv`` are partitioned by campaign, and the ``runs`` table maps partitions
    to campaigns. All three are committed atomically as the ``predictions`` bundle.
    """
    scores = read_table(spark, data_dir, "scored_rows").filter(is_finite("net_score"))
    user_scores = checkpoint(
        scores.select("run_name", "usrid", "net_score").dropDuplicates(
            ["run_name", "usrid"]
        )
    )
    predictions = user_scores.selectExpr(
        f"{_RUN_FOLDER_EXPR} AS run", "usrid AS USRID", "net_score AS RST"
    )

    def write_run_lookup(folder: OutputFolder) -> Lookup:
        runs = (
            scores.select("run_name")
            .distinct()
            .selectExpr(f"{_RUN_FOLDER_EXPR} AS run", "run_name")
        )
        return Lookup.measure(folder.write_table("runs", runs))

    def write_and_read_back(folder: OutputFolder, file_format: str) -> DataFrame:
        folder.write_text(
            f"predictions_{file_format}", predictions, file_format, folder_by="run"
        )
        written_df = folder.read_text(
            f"predictions_{file_format}",
            "USRID bigint, RST double, run string",
            file_format,
        )
        return written_df.selectExpr(
            "run", f"'{file_format}' AS file_format", "USRID AS usrid", "RST AS rst"
        )

    with OutputFolder(spark, output_dir).new_bundle("predictions") as bundle:
        writers = (
            partial(write_and_read_back, bundle, file_format)
            for file_format in SEPARATORS
        )
        run_lookup, *written_dfs = run_concurrently(
            spark, partial(write_run_lookup, bundle), *writers
        )
    published_df = run_lookup.join(
        reduce(DataFrame.unionByName, written_dfs), ["run"], "inner"
    )
    return published_df.select("run_name", "file_format", "usrid", "rst")
