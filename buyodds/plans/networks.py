"""Network training, evaluation and scoring jobs. ``shards`` sets the training task count; see ``get_num_shards``."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial, reduce

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from buyodds.models.neural.imported import import_hybrid
from buyodds.models.neural.network import (
    HYBRID,
    PERCEPTRON,
    SEQUENCE,
    Architecture,
    Network,
)
from buyodds.models.neural.scoring import (
    ExternalModel,
    model_file_score,
    score_with_network,
    score_with_external_model,
)
from buyodds.models.neural.training import (
    DEFAULT_SCHEDULES,
    NetworkTrainingConfig,
    TrainedNetwork,
    fit_network,
    fit_networks,
)
from buyodds.operators import roc
from buyodds.operators.sampling import build_holdout_conditions
from buyodds.operators.sequences import build_sequence_state, pad_recent_events
from buyodds.operators.users import Layout
from buyodds.operators.vectors import FeatureSpace
from buyodds.plans.user_inputs import (
    SCORING_TABLES,
    SEED,
    TRAINING_TABLES,
    UserInputs,
    split_users,
)
from buyodds.runtime import checkpoint, run_concurrently, create_small_dataframe
from buyodds.sources.batch_log import TableUpdate, TableSpec, upsert_by_key
from buyodds.sources.deliveries import LOG_FILE_SPEC, filter_file_lines
from buyodds.sources.delivery_log import DeliveryLog
from buyodds.sources.outputs import OutputFolder
from buyodds.sources.tables import read_table, read_tables
from buyodds.streaming.sequences import (
    USER_BUCKETS,
    merge_event_tails,
    build_tails_table,
)

SWEEP_SEEDS = tuple(range(990, 1020, 3))


def _train_network(
    users: DataFrame,
    architecture: Architecture,
    seed: int,
    shards: int,
    feature_space: FeatureSpace | None = None,
) -> TrainedNetwork:
    schedule = replace(DEFAULT_SCHEDULES[architecture], shards=shards)
    return fit_network(
        users, "usrid", "flag", architecture, seed, feature_space, schedule
    )


def perceptron_epoch_curve(
    spark: SparkSession, data_dir: str, seed: int = SEED, shards: int = 0
) -> DataFrame:
    """Train the feed-forward network for eight epochs and return training and holdout loss and accuracy per epoch."""
    inputs = UserInputs(spark, data_dir, TRAINING_TABLES)
    users = split_users(inputs.vectors("train", gap=0), seed)
    trained = _train_network(
        users.filter("NOT held_out"), PERCEPTRON, seed, shards, inputs.space(gap=0)
    )
    return trained.history(users, "flag")


def perceptron_seed_sweep(
    spark: SparkSession,
    data_dir: str,
    shards: int = 0,
    seeds: Sequence[int] = SWEEP_SEEDS,
) -> DataFrame:
    """Compute the feed-forward network's holdout AUC for each seed to measure run-to-run variance.

    Each seed also determines its own holdout split, whereas ``user_classifier_sweep`` varies only the model.
    """
    if not seeds or len(set(seeds)) < len(seeds):
        raise ValueError("Name at least one seed, and none twice")
    inputs = UserInputs(spark, data_dir, TRAINING_TABLES)
    users = checkpoint(inputs.vectors("train", gap=0))
    feature_space = inputs.space(gap=0)
    holdout_conditions = build_holdout_conditions(users, "usrid", seeds)
    train_masks = {
        f"_fits_{index}": ~holdout_conditions[seed] for index, seed in enumerate(seeds)
    }
    configs = [
        NetworkTrainingConfig(
            PERCEPTRON, replace(DEFAULT_SCHEDULES[PERCEPTRON], shards=shards), seed
        )
        for seed in seeds
    ]
    networks = fit_networks(
        users.withColumns(train_masks),
        "usrid",
        "flag",
        configs,
        feature_space,
        list(train_masks),
    )

    def score_holdout(seed: int, trained: TrainedNetwork) -> DataFrame:
        scored = users.filter(holdout_conditions[seed]).withColumn(
            "score", trained.score()
        )
        return checkpoint(
            scored.selectExpr(f"{seed} AS seed", "flag AS label", "score")
        )

    scoring_tasks = (
        partial(score_holdout, *run) for run in zip(seeds, networks, strict=True)
    )
    n_users, *scores = run_concurrently(spark, users.count, *scoring_tasks)
    summary = roc.auc_ks(reduce(DataFrame.unionByName, scores), ["seed"])
    runs = create_small_dataframe(spark, [(seed,) for seed in seeds], "seed int")
    holdout_count_expr = "coalesce(positives + negatives, 0)"
    return runs.join(summary, "seed", "left").selectExpr(
        "seed",
        f"{n_users} - {holdout_count_expr} AS n_fit",
        f"{holdout_count_expr} AS n_held_out",
        "auc",
    )


def train_recurrent_network(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = SEED,
    shards: int = 0,
) -> DataFrame:
    """Train the sequence network on 70% of the labelled users and return its weights, one row per matrix row.

    Writes the weights to ``net_weights`` in the format the scoring jobs expect, and loss and accuracy to ``epochs``.
    """
    users = split_users(
        UserInputs(spark, data_dir, TRAINING_TABLES).sequences("train"), seed
    )
    trained = _train_network(users.filter("NOT held_out"), SEQUENCE, seed, shards)
    folder = OutputFolder(spark, output_dir)
    folder.write_table("epochs", trained.history(users, "flag"))
    return folder.write_table("net_weights", trained.final.to_table(spark))


def train_joint_hybrid_network(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = SEED,
    shards: int = 0,
) -> DataFrame:
    """Train the sequence and tabular branches as one network, with dropout and batch normalisation.

    Returns the weights, input scaling and normalisation statistics, one row per matrix row. Writes them to
    ``hybrid_model`` with the vocabulary that defines the feature order, and loss and accuracy to ``epochs``.
    """
    inputs = UserInputs(spark, data_dir, TRAINING_TABLES)
    folder = OutputFolder(spark, output_dir)
    users = split_users(inputs.vectors_and_sequences("train"), seed)
    trained = _train_network(
        users.filter("NOT held_out"), HYBRID, seed, shards, inputs.space()
    )
    folder.write_table("epochs", trained.history(users, "flag"))
    weights = trained.final.to_table(spark)
    folder.write_bundle(
        "hybrid_model",
        inputs.layout.save,
        lambda bundle: bundle.write_table("weights", weights),
    )
    return folder.bundle("hybrid_model").read_table("weights")


def saved_hybrid_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the test users with the hybrid network saved in the output folder, without reading the training tables.

    Runs ``train_joint_hybrid_network`` first if no saved model exists.
    """
    folder = OutputFolder(spark, output_dir)
    if not folder.has("hybrid_model"):
        train_joint_hybrid_network(spark, data_dir, folder.root)
    bundle = folder.bundle("hybrid_model")
    layout = Layout.load(bundle)
    network = Network.from_table(
        bundle.read_table("weights"), HYBRID, layout.space().width
    )
    return _score_with_hybrid(spark, data_dir, network, layout)


def load_hybrid_network(spark: SparkSession, data_dir: str) -> tuple[Network, Layout]:
    """Load the hybrid network from the ``hybrid_weights`` and ``hybrid_features`` tables, validating each tensor."""
    return import_hybrid(
        *read_tables(spark, data_dir, "hybrid_weights", "hybrid_features")
    )


def stored_hybrid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every test user with the stored hybrid network, treating absent features as missing values."""
    return _score_with_hybrid(spark, data_dir, *load_hybrid_network(spark, data_dir))


def _score_with_hybrid(
    spark: SparkSession, data_dir: str, network: Network, layout: Layout
) -> DataFrame:
    inputs = UserInputs(spark, data_dir, SCORING_TABLES, attributes=None)
    inputs.layout = layout
    users = inputs.vectors_and_sequences("test")
    return users.withColumn("rst", score_with_network(network, inputs.space())).select(
        "usrid", "rst"
    )


def stored_network(spark: SparkSession, data_dir: str) -> Network:
    """Load the sequence network from the ``net_weights`` table, validating each tensor."""
    return Network.from_table(read_table(spark, data_dir, "net_weights"))


def stored_network_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every test user with the stored sequence network."""
    users = UserInputs(spark, data_dir, SCORING_TABLES, attributes=()).sequences("test")
    return users.withColumn(
        "rst", score_with_network(stored_network(spark, data_dir))
    ).select("usrid", "rst")


def position_weighted_model(
    l1: np.ndarray, l2: np.ndarray, l3: np.ndarray, tabular: np.ndarray
) -> np.ndarray:
    """Compute class probabilities with fixed positional weights, so that misordered inputs change the score."""
    sequence_length = l1.shape[1]
    n_features = tabular.shape[1]
    token_logits = (l1 + 2.0 * l2 + 3.0 * l3) @ np.arange(1, sequence_length + 1) / 1e7
    tabular_logits = (
        np.tanh(tabular) * np.arange(1, n_features + 1) / n_features
    ).mean(axis=1)
    probabilities = 1 / (1 + np.exp(-(token_logits + tabular_logits)))
    return np.column_stack([1 - probabilities, probabilities])


def score_with_supplied_model(
    spark: SparkSession,
    data_dir: str,
    model: ExternalModel = position_weighted_model,
    batch_size: int = 128,
) -> DataFrame:
    """Score every test user with a caller-supplied model.

    ``model`` takes three token matrices and one tabular matrix and returns two class scores per user.
    """
    inputs = UserInputs(spark, data_dir, [*SCORING_TABLES, "train_log"])
    score_expr = score_with_external_model(model, inputs.space(), batch_size)
    return (
        inputs.vectors_and_sequences("test")
        .withColumn("rst", score_expr)
        .select("usrid", "rst")
    )


def load_sequence_network(path: str) -> ExternalModel:
    """Load the sequence network from a local copy of ``net_weights`` as a model that ignores tabular features."""
    network = Network.from_rows(pq.read_table(path).to_pylist())
    return lambda l1, l2, l3, tabular: network.class_scores(
        np.stack([l1, l2, l3], axis=1), None
    )


def score_with_model_file(
    spark: SparkSession,
    data_dir: str,
    model_path: str = "",
    load: Callable[[str], ExternalModel] = load_sequence_network,
    batch_size: int = 128,
) -> DataFrame:
    """Score every test user with a model that each worker loads from a file, by default the stored sequence network.

    ``load`` reads a local copy of the file and returns a model as described in ``score_with_supplied_model``. It may
    use any runtime available on the executors, since the model is never pickled or loaded on the driver.
    """
    inputs = UserInputs(spark, data_dir, [*SCORING_TABLES, "train_log"])
    score_expr = model_file_score(
        spark,
        model_path or f"{data_dir}/net_weights.parquet",
        load,
        inputs.space(),
        batch_size,
    )
    return (
        inputs.vectors_and_sequences("test")
        .withColumn("rst", score_expr)
        .select("usrid", "rst")
    )


def upsert_network_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int = USER_BUCKETS,
) -> DataFrame:
    """Upsert ``network_scores``, rescoring only users with newly delivered events.

    The first run scores all test users. Each user's latest events are persisted, so the event log is read only once.
    This state is bucketed by user into ``buckets`` directories (a power of two); a delivery reads only affected ones.
    """
    score_expr = score_with_network(stored_network(spark, data_dir))
    order_by = ["file_name", "line_no"]
    delivery_log = DeliveryLog(
        spark,
        OutputFolder(spark, output_dir).subfolder("network_scores"),
        scores=TableSpec(
            "usrid bigint, rst double, batch_no bigint",
            upsert_by_key(["usrid"], "batch_no"),
        ),
        tails=build_tails_table("file_name string, line_no bigint", buckets),
    )

    def score_sequences(sequence_state: DataFrame) -> DataFrame:
        return (
            pad_recent_events(sequence_state)
            .withColumn("rst", score_expr)
            .selectExpr("usrid", "rst", f"{delivery_log.next_batch()}L AS batch_no")
        )

    def rescore(events: DataFrame) -> dict[str, TableUpdate]:
        return {
            "tails": build_sequence_state(events, order_by),
            "scores": lambda updates: score_sequences(
                merge_event_tails(delivery_log, updates["tails"])
            ),
        }

    if delivery_log.next_batch() == 0:
        inputs = UserInputs(spark, data_dir, SCORING_TABLES, attributes=())
        # Use an empty file name so that the original log sorts before every delivery.
        events = inputs.events("test").selectExpr(
            "*", "'' AS file_name", "seq AS line_no"
        )
        users = inputs.user_ids("test")
        sequence_state = build_sequence_state(events, order_by)
        delivery_log.commit(
            0,
            tails=sequence_state,
            scores=lambda updates: score_sequences(
                users.join(updates["tails"], "usrid", "left")
            ),
        )
    lines = filter_file_lines(
        read_table(spark, data_dir, "delivery_lines"), LOG_FILE_SPEC, "test"
    )
    delivery_log.take_in(lines, LOG_FILE_SPEC, rescore)
    return delivery_log.read("scores").selectExpr(
        "usrid", "rst", "batch_no > 0 AS refreshed"
    )
