"""Parquet tables updated incrementally in numbered batches, with exactly-once semantics.

Each batch writes only its own rows, so its cost is independent of table size. Batches are merged on read, and
periodic snapshots of the merged state limit how many have to be merged. Data is never overwritten: every attempt
writes to its own directory and becomes visible only once its commit marker exists. A log supports only one
writer at a time.
"""

import posixpath
import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from buyodds.runtime import (
    run_concurrently,
    get_num_grouping_tasks,
    create_small_dataframe,
)
from buyodds.sources import storage

_COMMIT_MARKER = "_COMMITTED"
# Spark's directory name for an empty partition value.
_DEFAULT_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"
_BATCHES_PER_DIRECTORY = 500
MAX_BUCKETS = 1 << 16

MergeFunction = Callable[[DataFrame], DataFrame]
# A table's new rows, or a function that derives them from the rows written to other tables in the same batch.
TableUpdate = DataFrame | Callable[[Mapping[str, DataFrame]], DataFrame]


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and the function that merges its batches. Without a ``fold``, the table is append-only.

    If ``key`` is set, rows are hash-partitioned by it into ``buckets`` directories so key lookups can prune
    buckets. The bucket count must be a power of two and may be increased between batches as the table grows.
    """

    schema: str
    fold: MergeFunction | None = None
    key: str | None = None
    buckets: int = 16

    def __post_init__(self):
        if self.buckets < 1 or MAX_BUCKETS % self.buckets:
            raise ValueError(f"buckets must be a power of two up to {MAX_BUCKETS}")

    def write(self, rows: DataFrame, path: str) -> None:
        """Write ``rows`` as Parquet, bucketed by ``key`` if it is set."""
        if self.key is None:
            rows.write.parquet(path)
        else:
            bucket_expr = f"concat(pmod(xxhash64({self.key}), {self.buckets}), '-of-{self.buckets}') AS bucket"
            rows.selectExpr("*", bucket_expr).hint(
                "rebalance", "bucket"
            ).write.partitionBy("bucket").parquet(path)

    def read(self, spark: SparkSession, paths: Sequence[str]) -> DataFrame:
        """Read the Parquet files under ``paths``."""
        reader = spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return reader.parquet(*map(storage.literal_glob, paths))


@dataclass(frozen=True)
class FileExportSpec(TableSpec):
    """A table exported for external consumers as TSV files with headers, partitioned by its first column.

    The partition column must be a non-null string.
    """

    def write(self, rows: DataFrame, path: str) -> None:
        """Write ``rows`` as partitioned TSV, rebalancing to avoid small files."""
        partition_column = rows.columns[0]
        rows.hint("rebalance", partition_column).write.partitionBy(
            partition_column
        ).csv(path, sep="\t", header=True)

    def read(self, spark: SparkSession, paths: Sequence[str]) -> DataFrame:
        """Read the TSV files under ``paths``, restoring the partition column from each file path."""
        partition_field, *data_fields = StructType.fromDDL(self.schema)
        reader = spark.read.options(
            sep="\t", header=True, mode="FAILFAST", recursiveFileLookup=True
        )
        rows = reader.csv(
            [storage.literal_glob(path) for path in paths], StructType(data_fields)
        )
        # The directory name is percent-encoded twice: as a partition value and again as part of the file URI.
        value_expr = f"substr(element_at(split(_metadata.file_path, '/'), -2), {len(partition_field.name) + 2})"
        for _ in range(2):
            value_expr = f"url_decode(replace({value_expr}, '+', '%2B'))"
        return rows.selectExpr(
            f"nvl(nullif({value_expr}, '{_DEFAULT_PARTITION_NAME}'), '') AS {partition_field.name}",
            "*",
        )


def sum_by_key(keys: Sequence[str], *measures: str) -> MergeFunction:
    """Merge by summing measures per key. Keys are unique within a batch, so large inputs are repartitioned first."""

    def merge(rows: DataFrame) -> DataFrame:
        if num_tasks := get_num_grouping_tasks(rows.sparkSession, rows.count()):
            rows = rows.repartition(num_tasks, *keys)
        return rows.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in measures))

    return merge


def upsert_by_key(keys: Sequence[str], version_column: str) -> MergeFunction:
    """Merge by keeping the latest row for each key, ordered by ``version_column``."""

    def merge(rows: DataFrame) -> DataFrame:
        value_columns = [name for name in rows.columns if name not in keys]
        return rows.groupBy(*keys).agg(
            *(F.max_by(name, version_column).alias(name) for name in value_columns)
        )

    return merge


class BatchLog:
    """A set of tables under ``root`` that are updated together in atomic batches."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        tables: Mapping[str, TableSpec],
        snapshot_after: int = 32,
    ):
        self.spark = spark
        self.root = root
        self.tables = tables
        self.snapshot_after = snapshot_after

    def next_batch(self) -> int:
        """Return the last committed batch ID plus one, or 0 for a new log."""
        latest_dir = next(self._batches(), None)
        return (
            0
            if latest_dir is None
            else int(posixpath.basename(latest_dir).split("-")[0]) + 1
        )

    def commit(self, batch_id: int, **rows: TableUpdate) -> None:
        """Commit a batch of updates keyed by table name. Does nothing if the batch is already committed."""
        if unknown_tables := rows.keys() - self.tables.keys():
            raise ValueError(
                f"The log has no table {', '.join(sorted(unknown_tables))}"
            )
        if batch_id < self.next_batch():
            return
        batch_dir = f"{self.root}/{batch_id // _BATCHES_PER_DIRECTORY:09d}/{batch_id:012d}-{uuid.uuid4().hex}"

        def write_tables(updates: Mapping[str, DataFrame]) -> None:
            run_concurrently(
                self.spark,
                *(
                    partial(self.tables[n].write, df, f"{batch_dir}/{n}")
                    for n, df in updates.items()
                ),
            )

        write_tables(
            base_updates := {
                name: update
                for name, update in rows.items()
                if isinstance(update, DataFrame)
            }
        )
        if derived_tables := rows.keys() - base_updates.keys():
            written_dfs = {
                name: self._scan(name, [f"{batch_dir}/{name}"]) for name in base_updates
            }
            write_tables({name: rows[name](written_dfs) for name in derived_tables})
        storage.touch(self.spark, f"{batch_dir}/{_COMMIT_MARKER}")
        if (batch_id + 1) % self.snapshot_after == 0:
            for name, spec in self.tables.items():
                if spec.fold:
                    spec.write(self.read(name), f"{batch_dir}/{name}.snapshot")
                    storage.touch(
                        self.spark, f"{batch_dir}/{name}.snapshot/{_COMMIT_MARKER}"
                    )

    def has(self, name: str) -> bool:
        """Return whether any committed batch has written to the table."""
        return any(self._live_parts(name))

    def read(self, name: str, only: DataFrame | None = None) -> DataFrame:
        """Read the current state of a table, optionally filtered to the keys in ``only``."""
        spec = self.tables[name]
        data_dirs = list(self._live_parts(name))
        if only is None:
            rows = self._scan(name, data_dirs)
        else:
            paths = (
                self._buckets_with(only, spec.key, data_dirs)
                if data_dirs and spec.key in only.columns
                else data_dirs
            )
            rows = self._scan(name, paths).join(only, only.columns, "left_semi")
        return spec.fold(rows) if spec.fold and len(data_dirs) > 1 else rows

    def _scan(self, name: str, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return create_small_dataframe(self.spark, [], self.tables[name].schema)
        return self.tables[name].read(self.spark, paths)

    def _buckets_with(
        self, keys_df: DataFrame, key: str, data_dirs: Sequence[str]
    ) -> list[str]:
        """Prune ``data_dirs`` to the buckets that may contain the keys. Unbucketed directories are read in full."""
        hashes = [
            row[0]
            for row in keys_df.selectExpr(f"pmod(xxhash64({key}), {MAX_BUCKETS})")
            .distinct()
            .collect()
        ]
        get_bucket_ids = cache(
            lambda num_buckets: {key_hash % num_buckets for key_hash in hashes}
        )
        paths = []
        for data_dir in data_dirs:
            matches = (
                re.search(r"/bucket=(\d+)-of-(\d+)\Z", path)
                for path in storage.list_directory(self.spark, data_dir)
            )
            bucket_matches = [match for match in matches if match]
            bucket_paths = [
                match.string
                for match in bucket_matches
                if int(match[1]) in get_bucket_ids(int(match[2]))
            ]
            paths += bucket_paths if bucket_matches else [data_dir]
        return paths

    def _batches(self) -> Iterator[str]:
        """Yield committed batch directories, newest first. Older parent directories are listed lazily."""
        for parent_dir in reversed(storage.list_directory(self.spark, self.root)):
            for attempt_dir in reversed(storage.list_directory(self.spark, parent_dir)):
                if storage.exists(self.spark, f"{attempt_dir}/{_COMMIT_MARKER}"):
                    yield attempt_dir

    def _live_parts(self, name: str) -> Iterator[str]:
        """Yield the table's directory in each batch since its latest snapshot, followed by that snapshot."""
        for batch_dir in self._batches():
            if storage.exists(
                self.spark, f"{batch_dir}/{name}.snapshot/{_COMMIT_MARKER}"
            ):
                yield f"{batch_dir}/{name}.snapshot"
                return
            if storage.exists(self.spark, f"{batch_dir}/{name}"):
                yield f"{batch_dir}/{name}"
