"""DataFrame utilities shared by the corpus operators."""

import math
import pickle
from functools import cached_property

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from buyodds.functions.literals import quoted
from buyodds.operators.lookup import BROADCAST_THRESHOLD_BYTES, Lookup
from buyodds.runtime import checkpoint, new_scratch_path
from buyodds.sources.storage import literal_glob

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class BroadcastObject:
    """A broadcast object of bounded size, serialised with its code so executors do not need this package installed."""

    def __init__(self, spark: SparkSession, value: object):
        self._pickled = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    @cached_property
    def value(self):
        """The broadcast value, deserialised once per task."""
        return pickle.loads(self._pickled.value)

    def release(self) -> None:
        """Unpersist the executor copies. The broadcast stays valid, as even a checkpointed plan may reference it."""
        self._pickled.unpersist()


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(literal_glob(f"{data_dir}/{name}.parquet"))


def column(df: DataFrame, name: str) -> Column:
    """Return the column with this literal name, bound to ``df`` so it stays unambiguous after a join."""
    return df[quoted(name)]


def clean_text_column(df: DataFrame, name: str) -> Column:
    """Return the column as a string, replacing nulls with the empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column(df, name).cast("string"), F.lit("")))


def compute_task_count(
    spark: SparkSession, total_size: int | None, max_per_task: int
) -> int:
    """Return the task count needed to keep each task within ``max_per_task``, and at least the default parallelism."""
    return max(
        math.ceil((total_size or 0) / max_per_task),
        spark.sparkContext.defaultParallelism,
    )


def materialise_parquet(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet, by default to a scratch path in shared storage, and read it back.

    Unlike a checkpoint, the result supports column pruning. Upstream shuffle files are cleaned up immediately
    rather than at the next JVM garbage collection.
    """
    spark = df.sparkSession
    path = path or new_scratch_path(spark)
    previous_cleanup = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_cleanup)
    return spark.read.schema(df.schema).parquet(literal_glob(path))


def prepare_join_side(
    df: DataFrame, broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES
) -> DataFrame:
    """Checkpoint ``df`` for a join with the corpus, and add a broadcast hint only if its measured size is small.

    Larger tables use a sort-merge join, where adaptive query execution splits skewed partitions.
    """
    df = checkpoint(df)
    return df.hint(
        "broadcast" if Lookup.measure(df, broadcast_bytes).is_small else "merge"
    )
