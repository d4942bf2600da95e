"""Tree aggregation with matrix-valued state: NumPy summarises each partition and Spark shuffles the summaries.

Executors merge level by level in partition order. No task receives more than ``FAN_IN`` summaries, the caller
collects either one summary or a few megabytes of small ones, and floating-point rounding is deterministic. Summaries
must consist of built-in types and NumPy arrays.
"""

import math
import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from buyodds.runtime import checkpoint

Summary = TypeVar("Summary")
Batches = Iterator[pa.RecordBatch]

FAN_IN = 32
_MAX_DIRECT_COLLECT_BYTES = 4 << 20
_SUMMARY_SCHEMA = "part bigint, size bigint, packed binary"


def _serialise_summary(partition_id: int, summary) -> pa.RecordBatch:
    pickled = pickle.dumps(summary, pickle.HIGHEST_PROTOCOL)
    return pa.record_batch(
        {
            "part": [partition_id],
            "size": [len(pickled)],
            "packed": [pa.compress(pickled, "lz4", asbytes=True)],
        }
    )


def _deserialise_summary(row):
    return pickle.loads(pa.decompress(row["packed"], row["size"], "lz4"))


def reduce_partitions(
    rows: DataFrame,
    partitions: int,
    summarise: Callable[[Batches], Iterator[Summary]],
    merge: Callable[[Summary, Summary], Summary],
    summary_bytes: float = math.inf,
) -> Summary | None:
    """Apply ``summarise`` to each partition of ``rows`` and merge the results, or return None if there are none.

    ``partitions`` is an upper bound on the partition count. Pass ``summary_bytes``, the size of one summary, to skip
    the final shuffle when the summaries are small enough to collect directly.
    """

    def summarise_partition(batches: Batches) -> Batches:
        summaries = iter(summarise(batch for batch in batches if batch.num_rows))
        if (first := next(summaries, None)) is not None:
            yield _serialise_summary(
                TaskContext.get().partitionId(), reduce(merge, summaries, first)
            )

    def merge_group(group: pa.Table) -> pa.Table:
        summary_rows = group.sort_by("part").to_pylist()
        return pa.table(
            _serialise_summary(
                summary_rows[0]["parent"],
                reduce(merge, map(_deserialise_summary, summary_rows)),
            )
        )

    summaries_df = rows.mapInArrow(summarise_partition, _SUMMARY_SCHEMA)
    while partitions > 1 and partitions * summary_bytes > _MAX_DIRECT_COLLECT_BYTES:
        partitions = math.ceil(partitions / FAN_IN)
        repartitioned_df = summaries_df.selectExpr(
            "*", f"part div {FAN_IN} AS parent"
        ).repartition(partitions, "parent")
        summaries_df = repartitioned_df.groupBy("parent").applyInArrow(
            merge_group, _SUMMARY_SCHEMA
        )
    summary_rows = summaries_df.collect()
    return (
        reduce(merge, map(_deserialise_summary, sorted(summary_rows)))
        if summary_rows
        else None
    )


@contextmanager
def pinned(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for repeated passes. Partitions lost with an executor are reloaded from a checkpoint."""
    cached_df = checkpoint(rows).persist()
    try:
        yield cached_df
    finally:
        cached_df.unpersist()
