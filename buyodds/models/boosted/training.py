"""Training for boosted trees, with early stopping on held-out rows.

MLlib supports neither early-stopping patience nor warm starts. However, a longer fit with the same seed begins with
the same trees, so the model is refitted with twice as many trees until early stopping triggers.
"""

import logging
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame

from buyodds.functions.literals import quoted
from buyodds.models.boosted.model import BoostedModel
from buyodds.models.boosted.settings import BoostingConfig
from buyodds.models.boosted.staged import StagedAuc, iter_round_ranges
from buyodds.models.shards import dealt, max_concurrent_tree_fits, get_num_tree_shards
from buyodds.operators.vectors import FeatureSpace
from buyodds.runtime import run_concurrently

logger = logging.getLogger(__name__)

MetricHistory = Sequence[float | None]

# At a learning rate of 1, this factor times sqrt(training rows) is a rough upper estimate of the best round.
_ROUNDS_SQRT_FACTOR = 0.065


@dataclass(frozen=True)
class BoostingRun:
    """A training result: all fitted trees, and the held-out ``stop_on`` metric for each evaluated round."""

    fitted: BoostedModel
    figures: MetricHistory = ()

    @property
    def best_round(self) -> int:
        """The round selected by early stopping, or the last round if none were evaluated."""
        config = self.fitted.settings
        if not self.figures:
            return self.fitted.n_trees
        losses = (
            [auc and -auc for auc in self.figures]
            if config.stop_on == "auc"
            else self.figures
        )
        return best_round(losses, config.patience)

    @property
    def has_stopped(self) -> bool:
        """Whether early stopping triggered within the evaluated rounds."""
        return self.best_round + self.fitted.settings.patience <= len(self.figures)

    @property
    def needs_more_trees(self) -> bool:
        """Whether the fit ended before early stopping triggered or ``max_trees`` was reached."""
        return (
            not self.has_stopped
            and self.fitted.n_trees < self.fitted.settings.max_trees
        )

    @cached_property
    def model(self) -> BoostedModel:
        """The model truncated to the best round."""
        return self.fitted.first(self.best_round)

    @cached_property
    def watched(self) -> BoostedModel:
        """The model truncated to the best round plus ``patience`` rounds."""
        return self.fitted.first(self.best_round + self.fitted.settings.patience)

    def learning_curve(
        self,
        rows: DataFrame,
        label: str,
        metrics: Sequence[str] = ("auc", "logloss"),
        same_rows: bool = False,
    ) -> DataFrame:
        """Return per-round metrics for ``watched``. Set ``same_rows`` to reuse ``figures`` if the data is unchanged."""
        cached_metrics = (
            {self.fitted.settings.stop_on: self.figures} if same_rows else None
        )
        return self.watched.learning_curve(
            rows, label, metrics, self.best_round, cached_metrics
        )


def best_round(losses: MetricHistory, patience: int) -> int:
    """Return the earliest 1-based round with the lowest loss, stopping after ``patience`` non-improving rounds."""
    best_index = 0
    for index, loss in enumerate(losses):
        if index - best_index > patience:
            break
        if loss is not None and loss < losses[best_index]:
            best_index = index
    return best_index + 1


def fit_lengths(config: BoostingConfig, n_rows: int) -> Iterator[int]:
    """Yield the tree count for each successive fit. This affects only how much work is repeated, not the best round.

    More rows and a lower learning rate both delay overfitting. A shorter fit is tried only if it would save over half
    of the trees, so large datasets are fitted once.
    """
    n_trees = (
        config.patience + 1 + int(_ROUNDS_SQRT_FACTOR * math.sqrt(n_rows) / config.rate)
    )
    while config.stop_on and 2 * n_trees < config.max_trees:
        yield n_trees
        n_trees *= 2
    yield config.max_trees


def fit_boosted(
    rows: DataFrame, key: str, label: str, space: FeatureSpace, config: BoostingConfig
) -> BoostingRun:
    """Fit boosted trees to the 0/1 ``label``. The ``held_out`` rows affect only early stopping, not bins or trees.

    Training rows are sharded by their unique ``key``, so the model does not depend on the input partitioning.
    """
    return fit_each(rows, key, label, space, [config])[0]


def fit_each(
    rows: DataFrame,
    key: str,
    label: str,
    space: FeatureSpace,
    configs: Sequence[BoostingConfig],
) -> list[BoostingRun]:
    """Run ``fit_boosted`` for several configs concurrently. They share one cached dataset, so ``shards`` must match."""
    if len({config.shards for config in configs}) != 1:
        raise ValueError(
            "Name at least one model, and give all the same number of shards"
        )
    train_df = rows.filter("NOT held_out")
    if not space.width or not (n_rows := train_df.count()):
        return [BoostingRun(BoostedModel(config, space, None)) for config in configs]
    columns = [f"double({quoted(label)}) AS _label", "_features"]
    n_shards = get_num_tree_shards(n_rows, configs[0].shards)
    schedules = {config: fit_lengths(config, n_rows) for config in configs}
    runs, pending = {}, list(schedules)
    with dealt(
        space.with_vector(train_df, "_features"), key, columns, n_shards
    ) as sharded_df:
        while pending:
            tree_counts = {config: next(schedules[config]) for config in pending}
            max_concurrency = max_concurrent_tree_fits(
                rows.sparkSession, n_rows, space.width
            )
            models = _fit_concurrently(sharded_df, space, tree_counts, max_concurrency)
            runs |= _evaluate_models(models, rows.filter("held_out"), label)
            pending = [config for config, run in runs.items() if run.needs_more_trees]
    logger.info(
        "The best rounds are %s", [runs[config].best_round for config in configs]
    )
    return [runs[config] for config in configs]


def _fit_concurrently(
    train_df: DataFrame,
    space: FeatureSpace,
    tree_counts: Mapping[BoostingConfig, int],
    at_once: int,
) -> list[BoostedModel]:
    logger.info("Fitting %s trees", list(tree_counts.values()))
    configs = list(tree_counts)
    estimator = configs[0].estimator(1)
    weight_exprs = []
    param_maps = []
    for index, (config, n_trees) in enumerate(tree_counts.items()):
        weight_exprs.append(f"{config.row_weight()} AS _weight_{index}")
        params = config.params(n_trees) | {"weightCol": f"_weight_{index}"}
        param_maps.append(
            {estimator.getParam(name): value for name, value in params.items()}
        )
    fits = estimator.fitMultiple(train_df.selectExpr("*", *weight_exprs), param_maps)
    ensembles = dict(
        run_concurrently(
            train_df.sparkSession,
            *[partial(next, fits)] * len(configs),
            at_once=at_once,
        )
    )
    return [
        BoostedModel(config, space, ensembles[index])
        for index, config in enumerate(configs)
    ]


def _evaluate_models(
    models: Sequence[BoostedModel], held_out: DataFrame, label: str
) -> dict[BoostingConfig, BoostingRun]:
    """Compute each model's held-out metrics. AUC is evaluated one round range at a time, skipping stopped models."""
    runs = {model.settings: BoostingRun(model) for model in models}
    for model in models:
        if model.settings.stop_on == "logloss":
            runs[model.settings] = BoostingRun(
                model, model.by_round(held_out, label, "logloss")
            )
    if active_configs := [config for config in runs if config.stop_on == "auc"]:
        outputs = {
            config: runs[config].fitted.tree_outputs(held_out, label)
            for config in active_configs
        }
        evaluator = StagedAuc(
            outputs, n_rounds := max(model.n_trees for model in models)
        )
        for rounds in iter_round_ranges(n_rounds):
            for config, aucs in evaluator.judge(active_configs, rounds).items():
                run = runs[config]
                runs[config] = run = BoostingRun(
                    run.fitted, [*run.figures, *aucs][: run.fitted.n_trees]
                )
                if run.has_stopped or len(run.figures) == run.fitted.n_trees:
                    active_configs.remove(config)
            if not active_configs:
                break
    return runs
