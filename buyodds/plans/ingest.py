"""Jobs that ingest delivered text files."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buyodds.functions.event_codes import count_feature_name
from buyodds.models.neural.network import Network
from buyodds.models.neural.scoring import score_with_network
from buyodds.operators import roc, thresholds
from buyodds.operators.columns import unpack_columns
from buyodds.operators.events import token_counts, get_valid_events
from buyodds.operators.lookup import Lookup
from buyodds.operators.sequences import with_sequences
from buyodds.operators.users import (
    MISSING_VALUE,
    Layout,
    to_sparse_features,
    build_user_attributes,
    with_token_counts,
)
from buyodds.plans.networks import load_hybrid_network
from buyodds.runtime import checkpoint, run_concurrently
from buyodds.sources.batch_log import BatchLog, FileExportSpec, TableSpec
from buyodds.sources.deliveries import (
    ATTRIBUTE_FILE_SPEC,
    FILE_SPECS,
    LABEL_FILE_SPEC,
    LOG_FILE_SPEC,
    FileFormatSpec,
    ParsedLines,
    filter_file_lines,
    parse_lines,
)
from buyodds.sources.delivery_log import QUARANTINE_TABLE, DeliveryLog
from buyodds.sources.outputs import OutputFolder
from buyodds.sources.schemas import ATTRIBUTES
from buyodds.sources.tables import read_table
from buyodds.streaming.counts import TOKEN_COUNTS

_DELIVERY_EXPR = r"regexp_replace(file_name, '/[^/]*\\z', '') AS delivery"
_PUBLISHED_TABLES = {
    "scores": FileExportSpec("delivery string, usrid bigint, rst double"),
    "deliveries": TableSpec("delivery string", lambda df: df.distinct()),
    "quarantine": QUARANTINE_TABLE,
}


def _ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    kind: FileFormatSpec,
    name: str,
) -> DataFrame:
    """Append new valid lines to the typed table ``name``, quarantine invalid lines, and return the table."""
    delivery_log = DeliveryLog(
        spark,
        OutputFolder(spark, output_dir).subfolder(name),
        rows=TableSpec(kind.schema),
    )
    lines = filter_file_lines(read_table(spark, data_dir, "delivery_lines"), kind)
    delivery_log.take_in(lines, kind, lambda accepted: {"rows": accepted})
    return delivery_log.read("rows")


def ingest_attribute_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest new attribute files into the typed table ``delivered_attributes``, quarantining invalid lines."""
    return _ingest(
        spark, data_dir, output_dir, ATTRIBUTE_FILE_SPEC, "delivered_attributes"
    )


def ingest_log_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest new event files into the typed table ``delivered_events``, quarantining invalid lines."""
    return _ingest(spark, data_dir, output_dir, LOG_FILE_SPEC, "delivered_events")


def ingest_label_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest new label files into the typed table ``delivered_labels``, quarantining invalid lines."""
    return _ingest(spark, data_dir, output_dir, LABEL_FILE_SPEC, "delivered_labels")


def _parse_all_file_types(
    spark: SparkSession, data_dir: str, side: str | None = None
) -> list[ParsedLines]:
    lines = read_table(spark, data_dir, "delivery_lines")
    return run_concurrently(
        spark,
        *(
            partial(parse_lines, filter_file_lines(lines, spec, side), spec)
            for spec in FILE_SPECS
        ),
    )


def delivery_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's data lines by ``outcome`` (``accepted`` or the rejection reason) without ingesting them."""
    outcomes = []
    for parsed in _parse_all_file_types(spark, data_dir):
        outcomes.append(
            parsed.accepted.selectExpr("file_name", "'accepted' AS outcome")
        )
        outcomes.append(parsed.rejected.selectExpr("file_name", "reason AS outcome"))
    return (
        reduce(DataFrame.unionByName, outcomes)
        .groupBy("file_name", "outcome")
        .agg(F.expr("count(*) AS n"))
    )


def _get_latest_per_user(accepted: DataFrame, column: str) -> DataFrame:
    return accepted.groupBy("usrid").agg(
        F.expr(f"max_by({column}, struct(file_name, line_no)) AS {column}")
    )


def delivery_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a labelled table of attributes and named token counts directly from all delivered training files.

    Uses each user's latest attributes and label. Writes ``delivery_features`` and ``quarantine``.
    """
    parse_results = _parse_all_file_types(spark, data_dir, "train")
    folder = OutputFolder(spark, output_dir)
    attributes, labels, events = (parsed.accepted for parsed in parse_results)
    sorted_counts_expr = F.expr(
        "sort_array(collect_list(struct(lvl, token, n))) AS used"
    )
    counts = token_counts(events).groupBy("usrid").agg(sorted_counts_expr)
    features = (
        _get_latest_per_user(labels, "flag")
        .join(_get_latest_per_user(attributes, "attributes"), "usrid")
        .join(counts, "usrid", "left")
        .selectExpr(
            "usrid",
            "flag",
            f"transform(attributes, entry -> coalesce(entry, {MISSING_VALUE})) AS attributes",
            f"coalesce(transform(used, entry -> {count_feature_name('entry.lvl', 'entry.token')}), array()) AS features",
            "coalesce(used.n, array()) AS counts",
        )
    )
    rejected = reduce(
        DataFrame.unionByName, (parsed.rejected for parsed in parse_results)
    )
    return run_concurrently(
        spark,
        lambda: folder.write_table("delivery_features", features),
        lambda: folder.write_table("quarantine", rejected),
    )[0]


def _with_delivery_user_key(accepted: DataFrame) -> DataFrame:
    """Replace ``usrid`` with a composite (delivery, user) key so that each delivery is processed independently."""
    return accepted.withColumn("usrid", F.expr(f"struct({_DELIVERY_EXPR}, usrid)"))


def _build_delivery_users(attributes: DataFrame, layout: Layout) -> DataFrame:
    latest_attributes = unpack_columns(
        _get_latest_per_user(attributes, "attributes"), {"attributes": ATTRIBUTES}
    )
    return build_user_attributes(latest_attributes, layout.attributes)


def _with_hybrid_score(
    users: DataFrame, events: DataFrame, network: Network, layout: Layout
) -> DataFrame:
    vectors = to_sparse_features(
        with_token_counts(users, token_counts(events), layout.vocabulary)
    )
    inputs = with_sequences(vectors, events.withColumnRenamed("line_no", "seq"))
    return inputs.withColumn("score", score_with_network(network, layout.space()))


def open_delivery_results(spark: SparkSession, output_dir: str | None) -> BatchLog:
    """Open the batch log of ``scores``, ``deliveries`` and ``quarantine`` written by ``delivery_scoring_job``."""
    return BatchLog(
        spark, OutputFolder(spark, output_dir).subfolder("published"), _PUBLISHED_TABLES
    )


def delivery_scoring_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    network_dir: str = "",
) -> DataFrame:
    """Score the unlabelled users in each unpublished delivery and return all published scores.

    Each delivery is assumed to be complete and is scored independently. The stored hybrid network is read from
    ``network_dir``, which defaults to ``data_dir``. ``USRID`` and ``RST`` are written as tab-separated files under
    ``published``, one directory per delivery. The scores, delivery record and quarantined lines are committed
    atomically, so an interrupted run publishes nothing and a resubmitted delivery is skipped before parsing.
    """
    network, layout = load_hybrid_network(spark, network_dir or data_dir)
    batch_log = open_delivery_results(spark, output_dir)
    lines = read_table(spark, data_dir, "delivery_lines")
    new_lines = Lookup.measure(batch_log.read("deliveries")).join(
        lines.selectExpr("*", _DELIVERY_EXPR), ["delivery"], "left_anti"
    )
    lines_by_spec = {
        spec: filter_file_lines(new_lines, spec, "test")
        for spec in (ATTRIBUTE_FILE_SPEC, LOG_FILE_SPEC)
    }
    deliveries = checkpoint(
        reduce(DataFrame.union, lines_by_spec.values()).select("delivery").distinct()
    )
    if not deliveries.isEmpty():
        parse_results = run_concurrently(
            spark,
            *(partial(parse_lines, df, spec) for spec, df in lines_by_spec.items()),
        )
        attributes, events = (
            _with_delivery_user_key(parsed.accepted) for parsed in parse_results
        )
        scored = _with_hybrid_score(
            _build_delivery_users(attributes, layout), events, network, layout
        )
        batch_log.commit(
            batch_log.next_batch(),
            scores=scored.selectExpr(
                "usrid.delivery", "usrid.usrid AS USRID", "score AS RST"
            ),
            deliveries=deliveries,
            quarantine=reduce(
                DataFrame.union, (parsed.rejected for parsed in parse_results)
            ),
        )
    return batch_log.read("scores")


def delivery_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    network_dir: str = "",
) -> DataFrame:
    """Backtest a stored hybrid network on each labelled delivery to detect when it needs retraining.

    Each delivery is evaluated independently, using only its own events and the users with both attributes and a
    label in it. The network is read from ``network_dir``, which defaults to ``data_dir``. Writes the ``backtest``
    bundle, containing the returned ``summary`` and the ``quarantine`` table.
    """
    network, layout = load_hybrid_network(spark, network_dir or data_dir)
    parse_results = _parse_all_file_types(spark, data_dir, "train")
    attributes, labels, events = (
        _with_delivery_user_key(parsed.accepted) for parsed in parse_results
    )
    users = _build_delivery_users(attributes, layout).join(
        _get_latest_per_user(labels, "flag"), "usrid"
    )
    scored = _with_hybrid_score(users, events, network, layout)
    scores = checkpoint(scored.selectExpr("usrid.delivery", "flag AS label", "score"))
    summary = (
        scores.groupBy("delivery")
        .agg(F.expr("avg(score) AS mean_rst"))
        .join(thresholds.compute_error_metrics(scores, ["delivery"]), "delivery")
        .join(roc.auc_ks(scores, ["delivery"]), "delivery")
        .select("delivery", "n", "positives", "mean_rst", "rmse", "auc", "ks")
    )
    with OutputFolder(spark, output_dir).new_bundle("backtest") as folder:
        folder.write_table(
            "quarantine",
            reduce(
                DataFrame.unionByName, (parsed.rejected for parsed in parse_results)
            ),
        )
        return folder.write_table("summary", summary)


def merge_event_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Initialise ``event_counts`` from the training log on the first run, then add each delivered line exactly once."""
    delivery_log = DeliveryLog(
        spark,
        OutputFolder(spark, output_dir).subfolder("event_counts"),
        counts=TOKEN_COUNTS,
    )
    if delivery_log.next_batch() == 0:
        delivery_log.commit(
            0,
            counts=token_counts(
                get_valid_events(read_table(spark, data_dir, "train_log"))
            ),
        )
    lines = filter_file_lines(
        read_table(spark, data_dir, "delivery_lines"), LOG_FILE_SPEC, "train"
    )
    delivery_log.take_in(
        lines, LOG_FILE_SPEC, lambda events: {"counts": token_counts(events)}
    )
    return delivery_log.read("counts")
