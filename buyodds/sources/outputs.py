"""Versioned storage for job outputs."""

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from buyodds.runtime import run_concurrently, new_scratch_path
from buyodds.sources.storage import list_directory, exists, literal_glob, touch

SEPARATORS = {"tsv": "\t", "csv": ","}
_SUCCESS_MARKER = "_SUCCESS"
_CSV_OPTIONS = {"header": True, "escape": '"'}


class OutputFolder:
    """A directory of named, versioned outputs: ``<root>/<name>/v000001`` and so on.

    The current version is the highest one with a ``_SUCCESS`` marker. Each write therefore replaces the previous
    output atomically: readers never see partial data, a failed write leaves the previous version current, and
    nothing is deleted. If ``root`` is omitted, outputs go to a new scratch directory in shared storage, so pass
    a root for outputs that must be retained.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_scratch_path(spark)

    def subfolder(self, name: str) -> str:
        """Return the subdirectory for an output's versions, or for a table that manages its own files."""
        return f"{self.root}/{name}"

    def has(self, name: str) -> bool:
        """Return whether the output has a committed version."""
        return self._current(name) is not None

    def path(self, name: str) -> str:
        """Return the path of the output's current version."""
        if (current_path := self._current(name)) is None:
            raise FileNotFoundError(f"{self.root} holds no complete result {name}")
        return current_path

    def write_table(self, name: str, rows: DataFrame) -> DataFrame:
        """Write a Parquet table and return a DataFrame backed by the written files."""
        return self.spark.read.schema(rows.schema).parquet(
            literal_glob(self._publish(name, rows.write.parquet))
        )

    def read_table(self, name: str) -> DataFrame:
        """Read the current version of a Parquet table."""
        return self.spark.read.parquet(literal_glob(self.path(name)))

    def write_model(self, name: str, model: PipelineModel) -> None:
        """Write a fitted MLlib model."""
        self._publish(name, model.save)

    def read_model(self, name: str) -> PipelineModel:
        """Load the current version of a model."""
        return PipelineModel.load(literal_glob(self.path(name)))

    def write_text(
        self,
        name: str,
        rows: DataFrame,
        file_format: str = "csv",
        folder_by: str | None = None,
    ) -> None:
        """Write UTF-8 ``csv`` or ``tsv`` files with headers, partitioned by ``folder_by`` if given."""
        writer = rows.write.partitionBy(folder_by) if folder_by else rows.write
        self._publish(
            name, partial(writer.csv, sep=SEPARATORS[file_format], **_CSV_OPTIONS)
        )

    def read_text(self, name: str, schema: str, file_format: str = "csv") -> DataFrame:
        """Read the output of ``write_text``, failing on any line that does not match the schema."""
        path = literal_glob(self.path(name))
        return self.spark.read.csv(
            path, schema, sep=SEPARATORS[file_format], mode="FAILFAST", **_CSV_OPTIONS
        )

    def write_bundle(
        self, name: str, *writers: Callable[["OutputFolder"], object]
    ) -> None:
        """Write interdependent outputs, such as a model and its vocabulary, as a single version."""
        with self.new_bundle(name) as bundle:
            run_concurrently(
                self.spark, *(partial(writer, bundle) for writer in writers)
            )

    @contextmanager
    def new_bundle(self, name: str) -> Iterator["OutputFolder"]:
        """Yield an ``OutputFolder`` whose outputs are committed atomically when the block exits without an error."""
        path = self._next_version(name)
        yield OutputFolder(self.spark, path)
        touch(self.spark, f"{path}/{_SUCCESS_MARKER}")

    def bundle(self, name: str) -> "OutputFolder":
        """Return the ``OutputFolder`` for a bundle's current version."""
        return OutputFolder(self.spark, self.path(name))

    def _versions(self, name: str) -> dict[int, str]:
        matches = (
            re.search(r"/v([0-9]{6,})\Z", path)
            for path in list_directory(self.spark, self.subfolder(name))
        )
        return {int(match[1]): match.string for match in matches if match}

    def _current(self, name: str) -> str | None:
        version_paths = (
            path for _, path in sorted(self._versions(name).items(), reverse=True)
        )
        return next(
            (
                path
                for path in version_paths
                if exists(self.spark, f"{path}/{_SUCCESS_MARKER}")
            ),
            None,
        )

    def _next_version(self, name: str) -> str:
        return f"{self.subfolder(name)}/v{max(self._versions(name), default=0) + 1:06d}"

    def _publish(self, name: str, write: Callable[[str], None]) -> str:
        path = self._next_version(name)
        write(path)
        if not exists(self.spark, f"{path}/{_SUCCESS_MARKER}"):
            touch(self.spark, f"{path}/{_SUCCESS_MARKER}")
        return path
