"""Cluster runtime helpers for shared storage, parallelism and concurrent Spark actions."""

import math
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ROWS_PER_GROUPING_TASK = 500_000


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all machines can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not shared_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every machine of the cluster can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="buyodds-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/buyodds-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so the result survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks the session is configured to use for a large shuffle."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    num_partitions = initial_partitions or spark.conf.get(
        "spark.sql.shuffle.partitions"
    )
    return max(int(num_partitions), spark.sparkContext.defaultParallelism)


def get_cache_capacity_bytes(spark: SparkSession) -> int:
    """Return a lower bound on the executors' total storage memory, in bytes."""
    executors = spark.sparkContext._jsc.sc().statusTracker().getExecutorInfos()
    capacities = sorted(executor.totalOnHeapStorageMemory() for executor in executors)
    # On a cluster the list includes the driver, which caches no rows. It is not identified, so drop the largest entry.
    return sum(capacities[:-1] or capacities)


def get_num_grouping_tasks(spark: SparkSession, num_rows: int) -> int:
    """Return the task count that keeps a high-cardinality groupBy's hash tables small; 0 if one per core is enough."""
    num_tasks = math.ceil(num_rows / ROWS_PER_GROUPING_TASK)
    return num_tasks if num_tasks > spark.sparkContext.defaultParallelism else 0


def spread(df: DataFrame) -> DataFrame:
    """Ensure a stored or checkpointed DataFrame has at least one partition per core, for expensive per-row work."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if df.rdd.getNumPartitions() < num_cores else df


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame of fitted state or report rows via Arrow, so reading it does not start a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, schema=to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], at_once: int = 8
) -> list:
    """Run independent Spark actions concurrently in the caller's job group and return their results in order."""
    with ThreadPoolExecutor(max_workers=at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def iter_completed(
    spark: SparkSession, actions: Iterable[Callable[[], Any]], at_once: int
) -> Iterator[list]:
    """Run Spark actions concurrently and yield batches of results as they complete.

    Once a failure is detected, queued actions are cancelled. The error is raised after the last results are yielded.
    """
    pool = ThreadPoolExecutor(max_workers=at_once)
    errors = []
    try:
        pending = {
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        }
        while pending:
            done, pending = wait(pending, return_when=FIRST_COMPLETED)
            errors += [future.exception() for future in done if future.exception()]
            if errors:
                pending = {future for future in pending if not future.cancel()}
            if results := [
                future.result() for future in done if not future.exception()
            ]:
                yield results
    finally:
        pool.shutdown(cancel_futures=True)
    if errors:
        raise errors[0]
