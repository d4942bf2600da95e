"""Exact AUC after every boosting round, computed for multiple models at once.

Each row is scored once, and every tree's contribution to its margin is persisted. Rounds are then evaluated in ranges,
which bounds each shuffle to a fixed multiple of the row count and skips the ranges after an early stop. Each range is
stored in separate columns along with its starting margin, so later ranges cost no more than the first. Margins are
computed in the JVM and shuffled as sorted arrays rather than individual rows. Each round's margins are
range-partitioned into slices that are ranked independently.
"""

import math
from collections.abc import Hashable, Iterator, Mapping, Sequence
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyodds.functions.arrays import prefix_sums
from buyodds.operators.partitions import Batches
from buyodds.runtime import get_parallelism, spread
from buyodds.sources.outputs import OutputFolder

BAND_ROUNDS = 100
ROWS_PER_SLICE = 500_000
MARGINS_PER_TASK = 4_000_000

_SAMPLE_ROWS_PER_SLICE = 32
_SLICE_KEY_COLUMNS = ("run", "step", "slice")
_CLASS_COUNTS_SCHEMA = "run bigint, step bigint, slice bigint, pos bigint, neg bigint"

# Maps (run, step within a round range) to the distinct margins used as slice boundaries.
SliceBounds = Mapping[tuple[int, int], np.ndarray]


def iter_round_ranges(n_rounds: int) -> Iterator[range]:
    """Split rounds 1 to ``n_rounds`` into consecutive ranges of at most ``BAND_ROUNDS``."""
    return (
        range(start, min(start + BAND_ROUNDS, n_rounds + 1))
        for start in range(1, n_rounds + 1, BAND_ROUNDS)
    )


class StagedAuc:
    """Per-round AUC evaluator for named runs, each a ``(label, outputs)`` DataFrame with one array element per tree.

    ``n_rounds`` is the length of the longest run. It affects only the storage layout, not the results.
    """

    def __init__(self, runs: Mapping[Hashable, DataFrame], n_rounds: int = 1):
        self._numbers = {name: run_id for run_id, name in enumerate(runs)}
        self._firsts = [rounds.start for rounds in iter_round_ranges(n_rounds)]
        run_dfs = [
            df.selectExpr(f"{run_id} AS run", "*")
            for run_id, df in enumerate(runs.values())
        ]
        scratch_folder = OutputFolder(run_dfs[0].sparkSession)
        split_df = _split_outputs_by_round_range(
            reduce(DataFrame.union, run_dfs), self._firsts
        )
        outputs_df = scratch_folder.write_table("outputs", split_df).filter(
            "label IN (0, 1)"
        )
        self._outputs = spread(outputs_df)
        self._sizes = dict(outputs_df.groupBy("run").count().collect())

    def margins(
        self, names: Sequence[Hashable], rounds: range, fraction: float = 1.0
    ) -> DataFrame:
        """Return ``(run, label, margins)`` for a ``fraction`` of rows, with a margin per available round in range."""
        range_start = max(start for start in self._firsts if start <= rounds.start)
        columns = [
            f"outputs_{start}"
            for start in self._firsts
            if range_start <= start < rounds.stop
        ]
        outputs = f"concat({', '.join(columns)})"
        offset = rounds.start - range_start
        base_margin = _cumulative_margin(
            f"slice({outputs}, 1, {offset})", f"before_{range_start}"
        )
        margins = prefix_sums(
            f"slice({outputs}, {offset + 1}, {len(rounds)})", base_margin
        )
        selected_df = self._outputs.filter(
            F.col("run").isin([self._numbers[name] for name in names])
        )
        return selected_df.sample(fraction=fraction, seed=0).selectExpr(
            "run", "label", f"{margins} AS margins"
        )

    def pieces(self, names: Sequence[Hashable], rounds: range) -> DataFrame:
        """Return partial aggregates per batch, run, round and slice: the class counts and each class's margins."""
        map_fn = partial(_partition_margins, self._bounds(names, rounds))
        return self.margins(names, rounds).mapInArrow(
            map_fn, f"{_CLASS_COUNTS_SCHEMA}, positives binary, negatives binary"
        )

    def judge(
        self, names: Sequence[Hashable], rounds: range
    ) -> dict[Hashable, list[float | None]]:
        """Compute each run's AUC after each of ``rounds`` in one grouped ranking, or None where it is undefined."""
        partials_df = self.pieces(names, rounds).repartition(
            self._ranking_tasks(names, rounds), *_SLICE_KEY_COLUMNS
        )
        auc_df = (
            partials_df.groupBy(*_SLICE_KEY_COLUMNS)
            .applyInArrow(_rank_slice, f"{_CLASS_COUNTS_SCHEMA}, won double")
            .selectExpr(
                "*",
                "sum(neg) OVER (PARTITION BY run, step ORDER BY slice) - neg AS below",
            )
            .groupBy("run", "step")
            .agg(
                F.expr(
                    "try_divide(sum(won + double(pos) * below), double(sum(pos)) * sum(neg)) AS auc"
                )
            )
        )
        aucs = {(row.run, row.step): row.auc for row in auc_df.collect()}
        return {
            name: [aucs.get((self._numbers[name], step)) for step in range(len(rounds))]
            for name in names
        }

    def _ranking_tasks(self, names: Sequence[Hashable], rounds: range) -> int:
        """Use one task per core, and more for large inputs. Python task startup outweighs ranking a few margins."""
        spark = self._outputs.sparkSession
        n_rows = sum(self._sizes.get(self._numbers[name], 0) for name in names)
        n_tasks = math.ceil(n_rows * len(rounds) / MARGINS_PER_TASK)
        return min(
            max(n_tasks, spark.sparkContext.defaultParallelism), get_parallelism(spark)
        )

    def _bounds(self, names: Sequence[Hashable], rounds: range) -> SliceBounds:
        """Estimate slice boundaries from a small sample. They affect only load balancing, not the results."""
        n_rows = max(self._sizes.get(self._numbers[name], 0) for name in names)
        if (n_slices := math.ceil(n_rows / ROWS_PER_SLICE)) < 2:
            return {}
        sample = self.margins(
            names, rounds, min(_SAMPLE_ROWS_PER_SLICE * n_slices / n_rows, 1.0)
        ).toArrow()
        return {
            (run, step): np.unique(
                np.quantile(
                    step_margins, np.arange(1, n_slices) / n_slices, method="lower"
                )
            )
            for batch in sample.combine_chunks().to_batches()
            for run, _, margins in _iter_run_margins(batch)
            for step, step_margins in enumerate(margins.T)
        }


def _cumulative_margin(outputs: str, base_margin: str) -> str:
    return f"aggregate({outputs}, {base_margin}, (margin, output) -> margin + output)"


def _split_outputs_by_round_range(rows: DataFrame, starts: Sequence[int]) -> DataFrame:
    """Split ``outputs`` into an ``outputs_n`` column per range start ``n``, and add its base margin ``before_n``."""
    rows = rows.selectExpr("*", "0D AS before_1")
    for start, stop in pairwise(starts):
        rows = rows.selectExpr(
            "*", f"slice(outputs, {start}, {stop - start}) AS outputs_{start}"
        )
        rows = rows.selectExpr(
            "*",
            f"{_cumulative_margin(f'outputs_{start}', f'before_{start}')} AS before_{stop}",
        )
    return rows.selectExpr(
        "* EXCEPT (outputs)",
        f"slice(outputs, {starts[-1]}, size(outputs)) AS outputs_{starts[-1]}",
    )


def _iter_run_margins(
    batch: pa.RecordBatch,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(run, labels, margins[row, step])`` for each run in the batch."""
    runs = batch["run"].to_numpy()
    for run in np.unique(runs).tolist():
        group = batch.filter(runs == run)
        yield run, group["label"].to_numpy(), group[
            "margins"
        ].flatten().to_numpy().reshape(len(group), -1)


def _partition_margins(bounds: SliceBounds, batches: Batches) -> Batches:
    """Range-partition margins. Ties on a boundary get their own odd-numbered slice, which only needs their counts."""

    def split_margins(margins: np.ndarray, cuts: Sequence[float]) -> list[np.ndarray]:
        ordered = np.sort(margins)
        return np.split(
            ordered,
            np.ravel(
                [ordered.searchsorted(cuts, side) for side in ("left", "right")], "F"
            ),
        )

    for run, labels, margins in (
        group for batch in batches for group in _iter_run_margins(batch)
    ):
        records = []
        for step, class_margins in enumerate(
            zip(margins[labels == 1].T, margins[labels == 0].T, strict=True)
        ):
            slices = zip(
                *(
                    split_margins(values, bounds.get((run, step), ()))
                    for values in class_margins
                ),
                strict=True,
            )
            records += [
                (
                    run,
                    step,
                    slice_id,
                    *map(len, parts),
                    *(b"" if slice_id % 2 else part.tobytes() for part in parts),
                )
                for slice_id, parts in enumerate(slices)
                if any(map(len, parts))
            ]
        if records:
            columns = list(map(pa.array, zip(*records, strict=True)))
            yield pa.record_batch(
                columns, [*_SLICE_KEY_COLUMNS, "pos", "neg", "positives", "negatives"]
            )


def _rank_slice(pieces: pa.Table) -> pa.Table:
    """Return a slice's class counts and its Mann-Whitney U statistic ``won``: concordant pairs plus half the ties."""
    n_pos, n_neg = (int(pieces[name].to_numpy().sum()) for name in ("pos", "neg"))
    buffers = (
        b"".join(pieces[name].to_pylist()) for name in ("positives", "negatives")
    )
    positives, negatives = (np.sort(np.frombuffer(buffer)) for buffer in buffers)
    net_wins = (
        negatives.searchsorted(positives)
        + negatives.searchsorted(positives, "right")
        - len(negatives)
    ).sum()
    totals = {
        "pos": [n_pos],
        "neg": [n_neg],
        "won": [(n_pos * n_neg + int(net_wins)) / 2],
    }
    return pa.table({name: pieces[name][:1] for name in _SLICE_KEY_COLUMNS} | totals)
