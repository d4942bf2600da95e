"""Hash partitioning of training data into cached shards."""

import math
from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from buyodds.functions.literals import quoted
from buyodds.operators.partitions import pinned
from buyodds.runtime import get_cache_capacity_bytes

# Fits that share the sharded data still each cache their own working copy.
MAX_CONCURRENT_FITS = 6

# The rest of the cache is reserved for the sharded data and running tasks.
_USABLE_MEMORY_FRACTION = 0.7
_BIN_BYTES, _ROW_BYTES = 4, 200


def get_num_shards(n_rows: int, requested: int = 0) -> int:
    """Return the number of training partitions: ``requested`` (e.g. the cluster's core count), or a smaller default.

    Every shard sends a model-sized summary per pass, so by default both shard count and shard size grow with the
    square root of the row count. The default ignores cluster size, so a row maps to the same shard on any cluster.
    """
    if requested < 0:
        raise ValueError("shards must be positive, or 0 for the default")
    return requested or max(2, math.ceil(math.sqrt(n_rows) / 24))


def get_num_tree_shards(n_rows: int, requested: int = 0) -> int:
    """Like ``get_num_shards``, but default to half as many shards, since tree training makes many short passes."""
    return get_num_shards(n_rows, requested or math.ceil(get_num_shards(n_rows) / 2))


def max_concurrent_tree_fits(spark: SparkSession, n_rows: int, n_features: int) -> int:
    """Return how many tree models can be trained concurrently in memory. This never affects the fitted models.

    MLlib caches a bin index for every row and feature, even for sparse vectors, and scans them all at each level of
    each tree. Cached copies that evict one another would be reread from disk on every pass.
    """
    bytes_per_fit = max(n_rows, 1) * (_BIN_BYTES * n_features + _ROW_BYTES)
    return min(
        max(
            int(
                _USABLE_MEMORY_FRACTION
                * get_cache_capacity_bytes(spark)
                / bytes_per_fit
            ),
            1,
        ),
        MAX_CONCURRENT_FITS,
    )


def dealt(
    df: DataFrame, key: str, columns: Sequence[str], n_shards: int, n_waves: int = 1
) -> AbstractContextManager[DataFrame]:
    """Hash-partition ``columns`` by ``key`` into evenly sized shards and cache them in a deterministic order.

    Adds ``_draw`` (a hash of the key) and ``_wave`` (the row's training round within an epoch). Shards are sorted by
    wave, so filtering on it prunes the cached batches of other waves.
    """
    hashed_df = df.selectExpr(
        f"xxhash64('shard', {quoted(key)}) AS _draw",
        f"int(pmod(xxhash64('wave', {quoted(key)}), {n_waves})) AS _wave",
        *columns,
    )
    return pinned(
        hashed_df.repartition(n_shards, "_draw").sortWithinPartitions("_wave", "_draw")
    )
